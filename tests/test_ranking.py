"""Global positions, tiles and running sums against SQL window functions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import with_position, with_tile


@pytest.mark.parametrize("n,slices", [(0, 4), (1, 4), (7, 3), (10, 10), (97, 8), (1000, 13)])
def test_tiles_match_ntile(spark, n, slices):
    rng = random.Random(n)
    # Made-up totals with many ties; the id makes the order total.
    rows = [(f"c{i:05d}", rng.randint(-5, 20)) for i in range(n)]
    df = spark.createDataFrame(rows, "id string, total long")
    order = [F.col("total").desc(), F.col("id").asc()]
    for tiles in (5, 10):
        got = {r["id"]: r["t"] for r in with_tile(df, order, tiles, "t", num_slices=slices).collect()}
        want = {
            r["id"]: r["t"]
            for r in df.withColumn("t", F.ntile(tiles).over(Window.orderBy(*order))).collect()
        }
        assert got == want


def test_positions_and_running_sums(spark):
    rng = random.Random(1)
    rows = [(f"p{i:04d}", rng.randint(-100, 1000)) for i in range(500)]
    df = spark.createDataFrame(rows, "id string, v long")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = with_position(
        df, order, running_sum="v", sum_before_col="before", grand_sum_col="grand", num_slices=7
    ).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    total = sum(v for _, v in rows)
    by_id = {r["id"]: r for r in got}
    running = 0
    for pos, (pid, v) in enumerate(expected):
        assert by_id[pid]["position"] == pos
        assert by_id[pid]["before"] == running
        assert by_id[pid]["grand"] == total
        running += v


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_tiles_of_many_rows(spark, reuse):
    """More rows than Spark samples to choose the slices' bounds."""
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(120_000).select("id", (F.xxhash64("id") % 5000).alias("v"))
        order = [F.col("v").desc(), F.col("id").asc()]
        got = with_tile(df, order, 5, "tile", num_slices=16)
        got = with_position(got, order, running_sum="v", num_slices=16)
        everything = Window.orderBy(*order)
        want = df.select(
            "id",
            F.ntile(5).over(everything).alias("tile_"),
            (F.row_number().over(everything) - 1).alias("position_"),
            (F.sum("v").over(everything.rowsBetween(Window.unboundedPreceding, 0)) - F.col("v")).alias("before_"),
        )
        right = got.join(want, "id").where("tile = tile_ and position = position_ and sum_before = before_")
        assert right.count() == 120_000
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)

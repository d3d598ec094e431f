"""Positions, tiles and running sums over a total order, without one-partition windows.

A window with no ``partitionBy`` moves every row into one task. Here the rows are
range-partitioned on the order instead; each task numbers its own slice, and a
table of per-slice counts and sums (one row per slice, so its size is bounded by
the partition count) turns local numbers into global ones.

Spark samples the rows to choose the slices' bounds, and chooses anew whenever it
runs the shuffle again. The numbered slices are therefore stored once, and both the
counts and the rows are read from that copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import stored_copy

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _slices(df: DataFrame, order: Sequence[Column], num_slices: int | None) -> DataFrame:
    n = num_slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_slice", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
        .drop("_mid")
    )
    return stored_copy(sliced, "ranked-slices")


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    position_col: str = "position",
    total_col: str | None = None,
    running_sum: str | None = None,
    sum_before_col: str = "sum_before",
    grand_sum_col: str | None = None,
    num_slices: int | None = None,
) -> DataFrame:
    """Add the 0-based position of each row in ``order``.

    ``total_col`` adds the row count; ``running_sum`` names a numeric column whose
    sum over all earlier rows is added as ``sum_before_col`` (and its sum over all
    rows as ``grand_sum_col``, when named). ``order`` should be
    total (end it with a unique key) for repeatable positions.
    """
    sliced = _slices(df, order, num_slices)
    per_slice_aggs = [F.count(F.lit(1)).alias("_n")]
    if running_sum:
        per_slice_aggs.append(F.sum(running_sum).alias("_s"))
    stats = sliced.groupBy("_slice").agg(*per_slice_aggs)
    # One row per slice: these windows and the broadcast stay small at any scale.
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    stats = stats.withColumn("_total", F.sum("_n").over(everything))
    if running_sum:
        stats = stats.withColumn("_s_offset", F.coalesce(F.sum("_s").over(before), F.lit(0)))
        stats = stats.withColumn("_s_total", F.sum("_s").over(everything))
    keep = ["_slice", "_offset", "_total"] + (["_s_offset", "_s_total"] if running_sum else [])
    out = sliced.join(F.broadcast(stats.select(*keep)), "_slice")
    out = out.withColumn(position_col, F.col("_offset") + F.col("_local"))
    if running_sum:
        local_before = Window.partitionBy("_slice").orderBy("_local").rowsBetween(
            Window.unboundedPreceding, -1
        )
        out = out.withColumn(
            sum_before_col,
            F.col("_s_offset") + F.coalesce(F.sum(running_sum).over(local_before), F.lit(0)),
        )
    if running_sum and grand_sum_col:
        out = out.withColumn(grand_sum_col, F.col("_s_total"))
    if total_col:
        out = out.withColumn(total_col, F.col("_total"))
    return out.drop(*keep, "_local")


def tile_of(position: str, total: str, tiles: int) -> Column:
    """Tile number 1..tiles of the 0-based ``position`` among ``total`` rows.

    Tiles are as even as possible and the first ``total % tiles`` hold one row
    more, as SQL ``ntile`` does; with fewer rows than tiles they run 1..total.
    Integer arithmetic throughout (``div``), so no rounding at any size.
    """
    q = f"({total} div {tiles})"
    r = f"({total} % {tiles})"
    big = f"({r} * ({q} + 1))"
    return F.expr(
        f"CAST(CASE WHEN {position} < {big} THEN {position} div ({q} + 1) + 1 "
        f"ELSE {r} + ({position} - {big}) div nullif({q}, 0) + 1 END AS INT)"
    )


def with_tile(
    df: DataFrame, order: Sequence[Column], tiles: int, tile_col: str, num_slices: int | None = None
) -> DataFrame:
    """Add ``tile_col``: the row's tile 1..``tiles`` in ``order`` (like ``ntile``)."""
    pos, tot = f"_{tile_col}_pos", f"_{tile_col}_total"
    out = with_position(df, order, position_col=pos, total_col=tot, num_slices=num_slices)
    return out.withColumn(tile_col, tile_of(pos, tot, tiles)).drop(pos, tot)

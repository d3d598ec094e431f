"""Bad-row policy, top-k and bucket assignment on small made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillroll.functions import codes
from tillroll.operators.rows import grouped, keep_one, require, rows_where, top_k


def test_require_drops_or_fails(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, None)], "x long, y string")
    assert require(df, ["x"]).count() == 2
    assert require(df, ["x", "y"]).count() == 1
    with pytest.raises(Exception):
        require(df, ["x"], on_error="fail").collect()
    with pytest.raises(ValueError):
        require(df, ["x"], on_error="skip")


def test_top_k_within_groups_and_overall(spark):
    rows = [("g1", i, f"p{i}") for i in range(8)] + [("g2", 5, "q1"), ("g2", 5, "q2")]
    df = spark.createDataFrame(rows, "g string, v long, id string")
    order = [F.col("v").desc(), F.col("id").desc()]
    per_group = {(r["g"], r["id"], r["rank"]) for r in top_k(df, order, 2, within=["g"], rank_col="rank").collect()}
    assert per_group == {("g1", "p7", 1), ("g1", "p6", 2), ("g2", "q2", 1), ("g2", "q1", 2)}
    overall = [r["id"] for r in top_k(df, order, 3, rank_col="rank").orderBy("rank").collect()]
    assert overall == ["p7", "p6", "q2"]
    one = {(r["v"], r["id"]) for r in keep_one(df, ["v"], [F.col("id").desc()]).collect()}
    assert (5, "q2") in one and len(one) == 8


@pytest.fixture
def code_lists(spark):
    rows = [("area", c, i, False) for i, c in enumerate("ABCDE")] + [("area", None, 5, True)]
    return spark.createDataFrame(rows, "list_name string, code string, bucket int, catch_all boolean")


def _buckets(df):
    return {r["area"]: r["bucket"] for r in df.collect()}


def test_buckets_of_listed_and_other_codes(spark, code_lists):
    df = spark.createDataFrame([("A",), (" B ",), ("e",), ("H",), (None,)], "area string")
    twice = code_lists.union(code_lists.selectExpr("list_name", "code", "bucket + 3", "false").limit(1))
    for listed in (code_lists, twice):
        got = _buckets(codes.assign_bucket(df, "area", listed, "area"))
        assert got == {"A": 0, " B ": 1, "e": 5, "H": 5, None: 5}


def test_grouped_masked_equals_filtered(spark):
    rows = [("a", 1, 10), ("a", None, 5), (None, 2, 3), ("b", 4, None), ("b", 1, 1), ("c", None, None)]
    df = spark.createDataFrame(rows, "k string, q long, s long")
    def run(mask):
        out = grouped(
            df, ["k", "q", "s"], {"k": F.col("k")}, {"tq": F.col("q"), "ts": F.col("s")},
            line_count="n", distinct={"d": F.col("q")}, mask=mask,
        )
        return out.columns, sorted(map(tuple, out.collect()))

    assert run(True) == run(False) == (["k", "tq", "ts", "n", "d"], [("a", 1, 10, 1, 1), ("b", 1, 1, 1, 1)])


def test_rows_where_keeps_matching_rows(spark):
    df = spark.createDataFrame([(1, "x"), (None, "y"), (3, None)], "a long, b string")
    kept = rows_where(df, F.col("a").isNotNull())
    assert kept.columns == ["a", "b"]
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "x"), (3, None)]
    assert rows_where(df, F.lit(False)).count() == 0

"""Invariants: totals agree across reports, and reordering or repartitioning the
input changes no result."""

from __future__ import annotations

import calendar as cal

import pytest
from pyspark.sql import functions as F

from tillroll.operators.rows import require
from tillroll.plans import periods, products
from tillroll.plans import reports as R
from tillroll.sources.tables import read_purchases


@pytest.fixture(scope="module")
def purchases(spark, small_dir):
    return read_purchases(spark, small_dir)


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_sales_totals_agree(purchases):
    clean = require(purchases, ["txn_ts", "qty", "sales", "customer_id"])
    want = _total(clean, "sales")
    assert _total(R.customer_totals(clean), "total_sales") == want
    assert _total(R.monthly_sales(clean), "total_sales") == want
    assert _total(R.weekday_sales(clean), "total_sales") == want
    assert _total(periods.year_month_sales(clean), "total_sales") == want
    rollup = periods.sales_rollup_calendar(clean)
    for level in range(4):
        assert _total(rollup.where(F.col("level") == level), "total_sales") == want


def test_line_counts_add_up(purchases):
    with_area = purchases.where(F.col("area").isNotNull()).count()
    assert _total(R.area_counts(purchases), "line_count") == with_area
    cube = products.age_area_cube(purchases)
    grand = cube.where(F.col("level") == 3).first()["line_count"]
    for level in range(3):
        assert _total(cube.where(F.col("level") == level), "line_count") == grand


def test_monthly_is_year_month_summed(purchases):
    by_month = {r["month_name"]: r["total_sales"] for r in R.monthly_sales(purchases).collect()}
    ym = periods.year_month_sales(purchases).groupBy("month").agg(F.sum("total_sales").alias("s"))
    names = {r["month"]: r["s"] for r in ym.collect()}
    assert {cal.month_name[m]: s for m, s in names.items()} == by_month


@pytest.mark.parametrize(
    "report",
    [
        R.top_products,
        R.top_products_by_age,
        R.top_transaction,
        R.top_records_by_key,
        R.product_margin_compat,
        products.product_abc_classes,
    ],
)
def test_shuffled_input_gives_the_same_result(purchases, report):
    shuffled = purchases.orderBy(F.rand(7)).repartition(13)
    got = sorted(map(tuple, report(shuffled).collect()), key=str)
    want = sorted(map(tuple, report(purchases).collect()), key=str)
    assert got == want

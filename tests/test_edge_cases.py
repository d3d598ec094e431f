"""Edge cases on made-up rows: wide sums, zero divisors, padded codes, text
ordering of keys, empty ids and empty input."""

from __future__ import annotations

import datetime
import inspect

import pytest

from tillroll import schema
from tillroll.plans import (
    landing,
)
from tillroll.plans import reports as R

TS = datetime.datetime(2001, 1, 5)


def purchases(spark, rows):
    full = [
        (r.get("ts", TS), r.get("c", "001"), r.get("age", "A"), r.get("area", "A"),
         r.get("f4", "10"), r.get("p", "P01"), r.get("qty", 2), r.get("cost", 7), r.get("sales", 10))
        for r in rows
    ]
    return spark.createDataFrame(full, schema.PURCHASE_SCHEMA)


def test_sums_are_64_bit(spark):
    df = purchases(spark, [{"sales": 2_000_000_000}, {"sales": 2_000_000_000}])
    (row,) = R.customer_totals(df).collect()
    assert row["total_sales"] == 4_000_000_000
    (month,) = R.monthly_sales(df).collect()
    assert month["total_sales"] == 4_000_000_000


def test_large_sales_line_parses_and_wins(spark):
    arrived = datetime.datetime(2001, 2, 1)
    lines = spark.createDataFrame(
        [("f", 1, arrived, "2001-01-05 00:00:00;001;A;A;10;P01;2;7;2147483648"),
         ("f", 2, arrived, "2001-01-05 00:00:00;001;A;A;10;P01;2;7;10")],
        schema.LINE_SCHEMA,
    )
    (top,) = R.top_transaction(landing.parse_lines(lines).select(*schema.PURCHASE_COLUMNS)).collect()
    assert top["sales"] == 2147483648


def test_zero_quantity_and_zero_cost(spark):
    df = purchases(spark, [{"qty": 2, "cost": 10}, {"qty": -2, "cost": 4}])
    assert R.product_unit_cost(df).first()["unit_cost"] is None
    assert R.product_unit_cost_compat(df).first()["unit_cost"] is None
    zero_cost = purchases(spark, [{"cost": 0, "sales": 50, "qty": 5}])
    assert R.product_margin(zero_cost).first()["margin_pct"] is None
    assert R.product_margin_compat(zero_cost).first()["margin_pct"] == 5000.0


def test_truncation_toward_zero(spark):
    df = purchases(spark, [{"qty": 60, "cost": -2000}])
    assert R.product_unit_cost_compat(df).first()["unit_cost"] == -33.0
    assert R.product_unit_cost(df).first()["unit_cost"] == pytest.approx(-2000 / 60)


def test_padded_codes(spark):
    df = purchases(spark, [{"area": "A", "age": "A"}, {"area": "A ", "age": "A "}, {"area": "a", "age": "a"}])
    areas = sorted(r["area"] for r in R.area_counts(df).collect())
    assert areas == ["A", "A ", "a"]
    ages = sorted(r["age_group"] for r in R.top_products_by_age(df).collect())
    assert ages == ["A", "a"]


def test_key_order_is_text_order(spark):
    df = purchases(spark, [{"age": "9"}, {"age": "10"}, {"age": "k"}, {"age": "K"}, {"age": " K"}])
    got = [r["age_group"] for r in R.top_records_by_key(df, k=3).collect()]
    assert sorted(got) == sorted(["k", "K", "9"])


def test_empty_customer_id_is_a_customer(spark):
    df = purchases(spark, [{"c": ""}, {"c": ""}, {"c": "001"}])
    got = {r["customer_id"]: r["total_qty"] for r in R.customer_totals(df).collect()}
    assert got == {"": 4, "001": 2}


def test_empty_input_keeps_the_schema(spark):
    df = spark.createDataFrame([], schema.PURCHASE_SCHEMA)
    for report in (R.customer_totals, R.product_margin, R.top_products, R.top_transaction):
        out = report(df)
        assert out.count() == 0 and len(out.columns) >= 2
    lines = spark.createDataFrame([], schema.LINE_SCHEMA)
    assert landing.line_quality_audit(lines).count() == 0
    assert landing.ingest_transaction_lines(lines).columns == landing.PARSED_COLUMNS

"""Each classic report against plain SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tillroll.plans import reports as R

CASES = [
    ("customer_totals", R.customer_totals_from_tables, R.CUSTOMER_TOTALS_SQL),
    ("monthly_sales", R.monthly_sales_from_tables, R.MONTHLY_SALES_SQL),
    ("weekday_sales", R.weekday_sales_from_tables, R.WEEKDAY_SALES_SQL),
    ("weekday_sales_compat", R.weekday_sales_compat_from_tables, R.WEEKDAY_SALES_COMPAT_SQL),
    ("area_counts", R.area_counts_from_tables, R.AREA_COUNTS_SQL),
    ("product_unit_cost", R.product_unit_cost_from_tables, R.PRODUCT_UNIT_COST_SQL),
    ("product_unit_cost_compat", R.product_unit_cost_compat_from_tables, R.PRODUCT_UNIT_COST_COMPAT_SQL),
    ("product_margin", R.product_margin_from_tables, R.PRODUCT_MARGIN_SQL),
    ("product_margin_compat", R.product_margin_compat_from_tables, R.PRODUCT_MARGIN_COMPAT_SQL),
    ("top_products", R.top_products_from_tables, R.TOP_PRODUCTS_SQL),
    ("top_products_compat", R.top_products_compat_from_tables, R.TOP_PRODUCTS_COMPAT_SQL),
    ("top_products_by_age", R.top_products_by_age_from_tables, R.TOP_PRODUCTS_BY_AGE_SQL),
    (
        "top_products_by_age_compat",
        R.top_products_by_age_compat_from_tables,
        R.TOP_PRODUCTS_BY_AGE_COMPAT_SQL,
    ),
    ("top_transaction", R.top_transaction_from_tables, R.TOP_TRANSACTION_SQL),
    ("top_records_by_key", R.top_records_by_key_from_tables, R.TOP_RECORDS_BY_KEY_SQL),
]

ORDERED = {"weekday_sales", "weekday_sales_compat", "product_margin", "product_margin_compat"}


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_small(spark, small_dir, name, run, sql):
    assert_same_rows(run(spark, small_dir), sql, small_dir, ordered=name in ORDERED)


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd_rows(spark, odd_dir, name, run, sql):
    assert_same_rows(run(spark, odd_dir), sql, odd_dir, ordered=name in ORDERED)

"""Landing-line parse, ingest, audit and report jobs against DuckDB SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tillroll.plans import jobs as J
from tillroll.plans import landing as L
from tillroll.plans import legacy

CASES = [
    ("delimited_line_parse", L.delimited_line_parse_from_tables, L.DELIMITED_LINE_PARSE_SQL),
    ("ingest_transaction_lines", L.ingest_transaction_lines_from_tables, L.INGEST_TRANSACTION_LINES_SQL),
    ("line_quality_audit", L.line_quality_audit_from_tables, L.LINE_QUALITY_AUDIT_SQL),
    ("late_arrival_profile", L.late_arrival_profile_from_tables, L.LATE_ARRIVAL_PROFILE_SQL),
    ("quarantine_reason_counts", L.quarantine_reason_counts_from_tables, L.QUARANTINE_REASON_COUNTS_SQL),
    ("all_reports_job", J.all_reports_job_from_tables, J.ALL_REPORTS_JOB_SQL),
    ("legacy_reports_job", legacy.legacy_reports_job_from_tables, legacy.LEGACY_REPORTS_JOB_SQL),
    ("customer_totals_job", J.customer_totals_job_from_tables, J.CUSTOMER_TOTALS_JOB_SQL),
    ("monthly_sales_job", J.monthly_sales_job_from_tables, J.MONTHLY_SALES_JOB_SQL),
    ("weekday_sales_job", J.weekday_sales_job_from_tables, J.WEEKDAY_SALES_JOB_SQL),
    ("area_counts_job", J.area_counts_job_from_tables, J.AREA_COUNTS_JOB_SQL),
    ("product_unit_cost_job", J.product_unit_cost_job_from_tables, J.PRODUCT_UNIT_COST_JOB_SQL),
    ("product_margin_job", J.product_margin_job_from_tables, J.PRODUCT_MARGIN_JOB_SQL),
    ("top_products_job", J.top_products_job_from_tables, J.TOP_PRODUCTS_JOB_SQL),
    ("top_products_by_age_job", J.top_products_by_age_job_from_tables, J.TOP_PRODUCTS_BY_AGE_JOB_SQL),
    ("top_transaction_job", J.top_transaction_job_from_tables, J.TOP_TRANSACTION_JOB_SQL),
    (
        "top_records_by_age_code_job",
        J.top_records_by_age_code_job_from_tables,
        J.TOP_RECORDS_BY_AGE_CODE_JOB_SQL,
    ),
]

ORDERED = {"weekday_sales_job", "product_margin_job"}


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_small(spark, small_dir, name, run, sql):
    assert_same_rows(run(spark, small_dir), sql, small_dir, ordered=name in ORDERED)


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd_rows(spark, odd_dir, name, run, sql):
    assert_same_rows(run(spark, odd_dir), sql, odd_dir, ordered=name in ORDERED)

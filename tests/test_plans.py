"""Physical plans: pruned scans, pushed filters, partial aggregation, bounded
top-k, and no Python evaluation in the reports' hot path."""

from __future__ import annotations

import pytest

from tillroll.plans import jobs, reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_used_columns_with_pushed_filters(spark, small_dir):
    plan = plan_of(reports.customer_totals_from_tables(spark, small_dir))
    assert "FileScan parquet [customer_id" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "area" not in scan and "txn_ts" not in scan
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(qty), IsNotNull(sales)]" in plan
    assert "partial_sum" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, small_dir):
    plan = plan_of(reports.top_products_by_age_from_tables(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_global_top_k_is_bounded(spark, small_dir):
    assert "TakeOrderedAndProject" in plan_of(reports.top_products_from_tables(spark, small_dir))
    assert "TakeOrderedAndProject" in plan_of(reports.top_transaction_from_tables(spark, small_dir))


def test_distinct_count_is_planned_in_two_steps(spark, small_dir):
    plan = plan_of(reports.area_counts_from_tables(spark, small_dir))
    assert "hashpartitioning(area#" in plan
    assert "partial_count(distinct" in plan


@pytest.mark.parametrize(
    "run",
    [
        jobs.customer_totals_job_from_tables,
        jobs.monthly_sales_job_from_tables,
        jobs.area_counts_job_from_tables,
        jobs.product_margin_job_from_tables,
        jobs.top_products_by_age_job_from_tables,
    ],
)
def test_jobs_parse_each_line_once(spark, small_dir, run):
    # Bad lines are dropped after grouping, so no filter repeats the parse.
    plan = plan_of(run(spark, small_dir))
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("split(" in line for line in filters)

"""The old text reports, value for value, for readers that still expect them.

Five reports used to differ from the corrected ones in :mod:`tillroll.plans.jobs`:
ratios were truncated integers, weekdays came from dates moved to January, and of all
keys with the same total only the greatest was kept. This job writes them from landing
lines exactly as they were, so that the programs that made them can be switched off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schema
from tillroll.functions import codes
from tillroll.functions.parse import parsed_columns
from tillroll.operators.ranking import with_position
from tillroll.plans import reports
from tillroll.plans.jobs import JOBS, LineCounts, count_lines, stop_at_bad_lines
from tillroll.plans.landing import KEY_COLUMNS, PARSED_LINES_CTE
from tillroll.session import refuse_existing, stored_copy, temporary_copy
from tillroll.sources import text_reports as sink
from tillroll.sources.tables import read_code_lists, read_lines

BUCKETED = "top_products_by_age"
LEGACY_REPORTS = (
    "product_unit_cost",
    "weekday_sales",
    "product_margin",
    "top_products",
    BUCKETED,
)


def _numbered(df: DataFrame, name: str, number, line, file_no="0") -> DataFrame:
    return df.select(
        F.lit(name).alias("report"),
        F.expr(file_no).cast("int").alias("file_no"),
        number.cast("bigint").alias("line_no"),
        line.alias("line"),
    )


def legacy_report_lines(purchases: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Every line of the five old reports: ``report``, ``file_no`` (the age bucket, else
    0), ``line_no`` from 1 within the file, and ``line``.

    Reports with one line per product are numbered by a range-partitioned sort; the
    others have at most ten lines a file.
    """
    cost = with_position(reports.product_unit_cost_compat(purchases), [F.col("product_id")])
    text = sink.keyed_line("product_id", [sink.fixed_decimals("unit_cost", 2)])
    # Each cost line ended in a line break of its own, which left an empty line after it.
    cost = cost.select("position", F.posexplode(F.array(text, F.lit(""))).alias("blank", "text"))
    margin = with_position(reports.product_margin_compat(purchases), [F.col("margin_pct")])
    weekdays = reports.weekday_sales_compat(purchases)
    best = reports.top_products_compat(purchases)
    by_age = reports.top_products_by_age_compat(purchases, code_lists)
    by_total = F.row_number().over(Window.orderBy("total_sales"))
    parts = [
        _numbered(
            cost, "product_unit_cost", F.col("position") * 2 + F.col("blank") + 1, F.col("text")
        ),
        _numbered(
            weekdays, "weekday_sales", by_total, sink.keyless_line(["weekday_name", "total_sales"])
        ),
        _numbered(
            margin,
            "product_margin",
            F.col("position") + 1,
            sink.keyless_line(
                ["product_id", "profit", sink.fixed_decimals("margin_pct", 6), "total_qty"]
            ),
        ),
        _numbered(
            best, "top_products", by_total, sink.keyless_line(["product_id", "total_sales"])
        ),
        _numbered(
            by_age,
            BUCKETED,
            F.row_number().over(Window.partitionBy("bucket").orderBy("total_sales")),
            sink.keyless_line(["product_id", "age_group", "total_sales"]),
            "bucket",
        ),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def parsed_purchases(lines: DataFrame) -> DataFrame:
    """The parsed columns that the old reports and their line counts read."""
    columns = sorted({c for name in LEGACY_REPORTS for c in JOBS[name].used})
    parsed = lines.select(*KEY_COLUMNS, *parsed_columns(F.col("line")))
    return parsed.select(*KEY_COLUMNS, *columns)


def write_legacy_reports(
    lines: DataFrame, code_lists: DataFrame, output_dir: str, on_error: str = "drop"
) -> dict[str, LineCounts]:
    """Write the five old reports, each into its own subfolder of ``output_dir`` (which
    must not exist), and return what each accepted and rejected.

    The report per age bucket has a file for every bucket, empty where no line falls
    into it. ``on_error='fail'`` stops at the first bad line, before anything is written.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError(f"unknown on_error policy {on_error!r}")
    spark = lines.sparkSession
    refuse_existing(spark, output_dir)
    used = {name: JOBS[name].used for name in LEGACY_REPORTS}
    with temporary_copy(parsed_purchases(lines), "parsed-lines") as rows:
        counts = count_lines(rows, used)
        if on_error == "fail":
            stop_at_bad_lines(counts, used)
        with temporary_copy(legacy_report_lines(rows, code_lists), "legacy-lines") as text:
            for name in LEGACY_REPORTS:
                path = f"{output_dir}/{name}"
                report = text.where(F.col("report") == name)
                if name == BUCKETED:
                    report = report.withColumnRenamed("file_no", "bucket")
                    sink.write_bucketed_lines(report, F.col("line"), "bucket", path, ["line_no"])
                    numbers = codes.bucket_numbers(code_lists, schema.AGE_LIST)
                    sink.add_empty_buckets(spark, path, "bucket", numbers)
                else:
                    sink.write_lines(report, F.col("line"), path, ["line_no"])
    return counts


def legacy_reports_job_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = stored_copy(parsed_purchases(read_lines(spark, data_dir)), "parsed-lines")
    return legacy_report_lines(rows, read_code_lists(spark, data_dir))


# The typed reports' statements read ``retail_txn``, which here names the parsed lines.
LEGACY_REPORTS_JOB_SQL = f"""
WITH {PARSED_LINES_CTE}, retail_txn AS (SELECT * FROM parsed),
cost AS ({reports.PRODUCT_UNIT_COST_COMPAT_SQL}), weekdays AS ({reports.WEEKDAY_SALES_COMPAT_SQL}),
margin AS ({reports.PRODUCT_MARGIN_COMPAT_SQL}), best AS ({reports.TOP_PRODUCTS_COMPAT_SQL}),
by_age AS ({reports.TOP_PRODUCTS_BY_AGE_COMPAT_SQL}),
cost_lines AS (
  SELECT 2 * row_number() OVER (ORDER BY product_id) AS n,
         product_id || chr(9) || coalesce(printf('%.2f', unit_cost), '') AS line FROM cost
)
SELECT 'product_unit_cost' AS report, 0 AS file_no, n - 1 AS line_no, line FROM cost_lines
UNION ALL SELECT 'product_unit_cost', 0, n, '' FROM cost_lines
UNION ALL
SELECT 'weekday_sales', 0, row_number() OVER (ORDER BY total_sales), weekday_name || ',' || total_sales
FROM weekdays
UNION ALL
SELECT 'product_margin', 0, row_number() OVER (ORDER BY margin_pct),
       product_id || ',' || profit || ',' || printf('%.6f', margin_pct) || ',' || total_qty
FROM margin
UNION ALL
SELECT 'top_products', 0, row_number() OVER (ORDER BY total_sales), product_id || ',' || total_sales
FROM best
UNION ALL
SELECT 'top_products_by_age', bucket, row_number() OVER (PARTITION BY bucket ORDER BY total_sales),
       product_id || ',' || age_group || ',' || total_sales
FROM by_age
"""

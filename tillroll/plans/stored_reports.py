"""Reports that are stored once and then brought up to date day by day.

The store keeps mergeable partial results per report and key: counts, sums, and an HLL
sketch of the customers. ``build_store`` writes those of all lines so far, ``refresh_store``
adds those of one arrival date, and ``read_store`` merges them. Nothing earlier is read again
to add a day. Each addition is written to a folder of its own and logged when it is
complete; nothing is overwritten. The reader takes the latest one logged for each date, so a
date can be refreshed any number of times and a failed refresh leaves no trace.
"""

from __future__ import annotations

import datetime
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schema
from tillroll.functions.parse import field_count, parsed_columns
from tillroll.operators.rows import all_present, rows_where
from tillroll.plans.landing import FIELDS, PARSED_LINES_CTE
from tillroll.session import refuse_existing, shared_path
from tillroll.sources.tables import read_lines

REFRESH_DATE = datetime.date(2024, 12, 16)
SKETCH_BITS = 12  # sketches of up to 4 KB, off by 1.6% on average
KEYS = ["report", "report_key"]
SUMS = ["line_count", "total_qty", "total_cost", "total_sales"]
_FIRST = datetime.date(1970, 1, 1)  # the date that stands for all lines the store was built from


def partial_reports(lines: DataFrame) -> DataFrame:
    """One row per report and key over the readable lines, with a sketch of the customers.

    Sketches skip empty texts, so they take hashes of the ids.
    """
    parsed = lines.select(field_count(F.col("line")).alias("n_fields"), *parsed_columns("line"))
    parsed = parsed.select("n_fields", "txn_ts", "customer_id", "area", "product_id", *schema.MEASURE_COLUMNS)
    used = (F.col("n_fields") >= FIELDS) & all_present(["txn_ts", *schema.MEASURE_COLUMNS])
    keys = {
        "customer": F.col("customer_id"),
        "product": F.col("product_id"),
        "area": F.col("area"),
        "month": F.date_format("txn_ts", "yyyy-MM"),
    }
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("report"), key.alias("report_key")) for name, key in keys.items()]))
    return (
        rows_where(parsed, used)
        .select(each.alias("of"), "customer_id", *schema.MEASURE_COLUMNS)
        .groupBy("of.report", "of.report_key")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            *[F.sum(c).alias(f"total_{c}") for c in schema.MEASURE_COLUMNS],
            F.hll_sketch_agg(F.xxhash64("customer_id"), F.lit(SKETCH_BITS)).alias("customers"),
        )
    )


def _add(lines: DataFrame, store: str, day: datetime.date) -> None:
    version = time.time_ns()
    partial_reports(lines).write.parquet(f"{store}/partials/day={day}/version={version}")
    log = lines.sparkSession.createDataFrame([(day, version)], "day date, version long")
    log.coalesce(1).write.mode("append").parquet(f"{store}/log")


def build_store(lines: DataFrame, store: str) -> None:
    """Write the reports over all ``lines`` to the new folder ``store``, with the arrival dates
    that they include."""
    refuse_existing(lines.sparkSession, store)
    lines.select(F.to_date("arrived_at").alias("day")).distinct().write.parquet(f"{store}/included")
    _add(lines, store, _FIRST)


def refresh_store(lines: DataFrame, store: str, day: datetime.date) -> None:
    """Add the lines that arrived on ``day``; all others in ``lines`` are left out.

    A date that is refreshed again replaces what it added before. A date that the store was
    built with is included for good, and refreshing it changes nothing.
    """
    included = lines.sparkSession.read.parquet(f"{store}/included")
    if included.where(F.col("day") == F.lit(day)).isEmpty():
        start = F.lit(datetime.datetime.combine(day, datetime.time())).cast("timestamp_ntz")
        arrived = (F.col("arrived_at") >= start) & (F.col("arrived_at") < start + F.expr("INTERVAL 1 DAY"))
        _add(lines.where(arrived), store, day)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The reports as of the last refresh: report, report_key, line_count, total_qty,
    total_cost, total_sales and approx_customers."""
    partials = spark.read.parquet(f"{store}/partials")
    # One row per date; the join leaves out the folders of earlier versions.
    latest = spark.read.parquet(f"{store}/log").groupBy("day").agg(F.max("version").alias("version"))
    return (
        partials.join(F.broadcast(latest), ["day", "version"])
        .groupBy(*KEYS)
        .agg(*[F.sum(c).alias(c) for c in SUMS], F.hll_union_agg("customers").alias("customers"))
        .select(*KEYS, *SUMS, F.hll_sketch_estimate("customers").cast("double").alias("approx_customers"))
    )


def stored_reports_refresh_from_tables(
    spark: SparkSession, data_dir: str, refresh_date: datetime.date = REFRESH_DATE
) -> DataFrame:
    """Store the reports without the lines of ``refresh_date``, and refresh them with these."""
    lines, store = read_lines(spark, data_dir), shared_path(spark, "stored-reports")
    build_store(lines.where(F.to_date("arrived_at") != F.lit(refresh_date)), store)
    refresh_store(lines, store, refresh_date)
    return read_store(spark, store)


STORED_REPORTS_SQL = f"""
WITH {PARSED_LINES_CTE}, used AS (
  SELECT *, strftime(txn_ts, '%Y-%m') AS month FROM parsed
  WHERE n_fields >= 9 AND txn_ts IS NOT NULL AND qty IS NOT NULL AND cost IS NOT NULL AND sales IS NOT NULL
), keyed AS (
  SELECT 'customer' AS report, customer_id AS report_key, * FROM used
  UNION ALL SELECT 'product', product_id, * FROM used
  UNION ALL SELECT 'area', area, * FROM used
  UNION ALL SELECT 'month', month, * FROM used
)
SELECT report, report_key, count(*) AS line_count, CAST(sum(qty) AS BIGINT) AS total_qty,
       CAST(sum(cost) AS BIGINT) AS total_cost, CAST(sum(sales) AS BIGINT) AS total_sales,
       CAST(count(DISTINCT customer_id) AS DOUBLE) AS approx_customers
FROM keyed GROUP BY report, report_key
"""

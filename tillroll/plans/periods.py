"""Sales over calendar periods: months, days, hours and roll-ups.

Purchase timestamps are zone-free, so a calendar field is the field of the
written local time and never moves with the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import calendar, codes
from tillroll.operators.rows import require
from tillroll.sources.tables import read_purchases

MOVING_AVERAGE_DAYS = 7


def _year_month(ts: str = "txn_ts") -> list:
    return [
        calendar.year_of(F.col(ts)).alias("year"),
        calendar.month_of(F.col(ts)).alias("month"),
    ]


def year_month_sales(purchases: DataFrame) -> DataFrame:
    """Units, sales and rows per calendar (year, month); years stay apart."""
    return (
        require(purchases, ["txn_ts", "qty", "sales"])
        .groupBy(*_year_month())
        .agg(
            F.sum("qty").alias("total_qty"),
            F.sum("sales").alias("total_sales"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )


def year_month_sales_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_month_sales(read_purchases(spark, data_dir))


YEAR_MONTH_SALES_SQL = """
SELECT CAST(year(txn_ts) AS INTEGER) AS year, CAST(month(txn_ts) AS INTEGER) AS month,
       CAST(sum(qty) AS BIGINT) AS total_qty, CAST(sum(sales) AS BIGINT) AS total_sales,
       count(*) AS line_count
FROM retail_txn WHERE txn_ts IS NOT NULL AND qty IS NOT NULL AND sales IS NOT NULL
GROUP BY 1, 2
"""


def customer_monthly_totals(purchases: DataFrame) -> DataFrame:
    """Units, sales and rows per (customer, year, month)."""
    return (
        require(purchases, ["customer_id", "txn_ts", "qty", "sales"])
        .groupBy("customer_id", *_year_month())
        .agg(
            F.sum("qty").alias("total_qty"),
            F.sum("sales").alias("total_sales"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )


def customer_monthly_totals_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_monthly_totals(read_purchases(spark, data_dir))


CUSTOMER_MONTHLY_TOTALS_SQL = """
SELECT customer_id, CAST(year(txn_ts) AS INTEGER) AS year, CAST(month(txn_ts) AS INTEGER) AS month,
       CAST(sum(qty) AS BIGINT) AS total_qty, CAST(sum(sales) AS BIGINT) AS total_sales,
       count(*) AS line_count
FROM retail_txn
WHERE customer_id IS NOT NULL AND txn_ts IS NOT NULL AND qty IS NOT NULL AND sales IS NOT NULL
GROUP BY 1, 2, 3
"""


def area_monthly_sales(purchases: DataFrame) -> DataFrame:
    """Sales and rows per (trimmed area code, year, month); case is kept."""
    return (
        require(purchases, ["area", "txn_ts", "sales"])
        .groupBy(codes.trimmed_code(F.col("area")).alias("area"), *_year_month())
        .agg(F.sum("sales").alias("total_sales"), F.count(F.lit(1)).alias("line_count"))
    )


def area_monthly_sales_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_monthly_sales(read_purchases(spark, data_dir))


AREA_MONTHLY_SALES_SQL = """
SELECT trim(area) AS area, CAST(year(txn_ts) AS INTEGER) AS year, CAST(month(txn_ts) AS INTEGER) AS month,
       CAST(sum(sales) AS BIGINT) AS total_sales, count(*) AS line_count
FROM retail_txn WHERE area IS NOT NULL AND txn_ts IS NOT NULL AND sales IS NOT NULL
GROUP BY 1, 2, 3
"""


def sales_rollup_calendar(purchases: DataFrame) -> DataFrame:
    """Sales and rows per day (level 0), month (1), year (2) and overall (3).

    Rows are first summed per day, so the roll-up's fourfold expansion runs over
    one row per calendar day instead of one per purchase.
    """
    daily = (
        require(purchases, ["txn_ts", "sales"])
        .groupBy(*_year_month(), F.dayofmonth("txn_ts").alias("day"))
        .agg(F.sum("sales").alias("day_sales"), F.count(F.lit(1)).alias("day_lines"))
    )
    rolled = daily.rollup("year", "month", "day").agg(
        F.sum("day_sales").alias("total_sales"),
        F.sum("day_lines").alias("line_count"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, 0)
        .when(F.col("_gid") == 1, 1)
        .when(F.col("_gid") == 3, 2)
        .otherwise(3)
    )
    return rolled.select(
        level.cast("int").alias("level"), "year", "month", "day", "total_sales", "line_count"
    )


def sales_rollup_calendar_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_rollup_calendar(read_purchases(spark, data_dir))


SALES_ROLLUP_CALENDAR_SQL = """
WITH r AS (
  SELECT CAST(year(txn_ts) AS INTEGER) AS year, CAST(month(txn_ts) AS INTEGER) AS month,
         CAST(day(txn_ts) AS INTEGER) AS day, sales
  FROM retail_txn WHERE txn_ts IS NOT NULL AND sales IS NOT NULL
)
SELECT 0 AS level, year, month, day, CAST(sum(sales) AS BIGINT) AS total_sales, count(*) AS line_count
FROM r GROUP BY year, month, day
UNION ALL
SELECT 1, year, month, NULL, CAST(sum(sales) AS BIGINT), count(*) FROM r GROUP BY year, month
UNION ALL
SELECT 2, year, NULL, NULL, CAST(sum(sales) AS BIGINT), count(*) FROM r GROUP BY year
UNION ALL
SELECT 3, NULL, NULL, NULL, CAST(sum(sales) AS BIGINT), count(*) FROM r
"""


def daily_sales_moving_average(purchases: DataFrame, days: int = MOVING_AVERAGE_DAYS) -> DataFrame:
    """Sales per calendar date over the whole date range (empty days as 0) with
    the mean of the trailing ``days`` days, counting only days inside the range.

    The calendar comes from the data's first and last date. Instead of a window
    over all dates (one task), every day sends its sales to itself and the next
    ``days - 1`` dates, and a grouped sum per target date gives the average:
    a fixed fan-out that any number of tasks can share.
    """
    daily = (
        require(purchases, ["txn_ts", "sales"])
        .groupBy(F.to_date("txn_ts").alias("txn_date"))
        .agg(F.sum("sales").alias("day_sales"))
    )
    span = daily.agg(F.min("txn_date").alias("first"), F.max("txn_date").alias("last"))
    days_in_range = span.select(
        F.explode(F.sequence("first", "last")).alias("txn_date"), "last"
    )
    filled = days_in_range.join(daily, "txn_date", "left").select(
        "txn_date", "last", F.coalesce("day_sales", F.lit(0)).cast("bigint").alias("day_sales")
    )
    spread = (
        filled.select(
            "txn_date",
            "last",
            "day_sales",
            F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("offset"),
        )
        .select(F.date_add("txn_date", F.col("offset")).alias("target"), "last", "day_sales")
        .where(F.col("target") <= F.col("last"))
    )
    trailing = spread.groupBy(F.col("target").alias("txn_date")).agg(
        (F.sum("day_sales") / F.count(F.lit(1))).alias("avg_7d")
    )
    return filled.join(trailing, "txn_date").select("txn_date", "day_sales", "avg_7d")


def daily_sales_moving_average_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_sales_moving_average(read_purchases(spark, data_dir))


DAILY_SALES_MOVING_AVERAGE_SQL = """
WITH d AS (
  SELECT CAST(txn_ts AS DATE) AS txn_date, CAST(sum(sales) AS BIGINT) AS day_sales
  FROM retail_txn WHERE txn_ts IS NOT NULL AND sales IS NOT NULL GROUP BY 1
), cal AS (
  SELECT CAST(unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY)) AS DATE) AS txn_date FROM d
), f AS (
  SELECT cal.txn_date, coalesce(d.day_sales, 0) AS day_sales FROM cal LEFT JOIN d USING (txn_date)
)
SELECT txn_date, CAST(day_sales AS BIGINT) AS day_sales,
       avg(day_sales) OVER (ORDER BY txn_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM f
"""


def weekday_hour_sales(purchases: DataFrame) -> DataFrame:
    """Sales and rows per (weekday name, hour 0-23); midnight is hour 0."""
    return (
        require(purchases, ["txn_ts", "sales"])
        .groupBy(
            calendar.weekday_name(F.col("txn_ts")).alias("weekday_name"),
            F.hour("txn_ts").alias("hour"),
        )
        .agg(F.sum("sales").alias("total_sales"), F.count(F.lit(1)).alias("line_count"))
    )


def weekday_hour_sales_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_hour_sales(read_purchases(spark, data_dir))


WEEKDAY_HOUR_SALES_SQL = """
SELECT dayname(txn_ts) AS weekday_name, CAST(hour(txn_ts) AS INTEGER) AS hour,
       CAST(sum(sales) AS BIGINT) AS total_sales, count(*) AS line_count
FROM retail_txn WHERE txn_ts IS NOT NULL AND sales IS NOT NULL
GROUP BY 1, 2
"""

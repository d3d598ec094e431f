"""Data-quality reports over the purchase table: copies, column profile and the
raw spellings of age and area codes. No row is ignored here."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schema
from tillroll.functions import codes
from tillroll.sources.tables import read_purchases


def duplicate_row_report(purchases: DataFrame) -> DataFrame:
    """Rows that occur more than once (all nine columns equal, nulls equal to
    nulls), with their number of copies."""
    return (
        purchases.groupBy(*schema.PURCHASE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def duplicate_row_report_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_row_report(read_purchases(spark, data_dir))


DUPLICATE_ROW_REPORT_SQL = f"""
SELECT {", ".join(schema.PURCHASE_COLUMNS)}, count(*) AS copies FROM retail_txn
GROUP BY ALL HAVING count(*) >= 2
"""


def column_profile(purchases: DataFrame) -> DataFrame:
    """Row, null and distinct-value counts for every column of the table.

    The columns are unpivoted into (column_name, value as text) in one scan;
    text forms are exact, so distinct texts are distinct values. The distinct
    count is planned in two steps ((column, value) first), so a column with a
    single hot value never lands in one task.
    """
    names = schema.PURCHASE_COLUMNS
    stack_args = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in names)
    long = purchases.select(
        F.expr(f"stack({len(names)}, {stack_args}) AS (column_name, value)")
    )
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).cast("bigint").alias("null_count"),
        F.count_distinct("value").alias("distinct_count"),
    )


def column_profile_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(read_purchases(spark, data_dir))


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count, "
    f"count(DISTINCT {c}) AS distinct_count FROM retail_txn"
    for c in schema.PURCHASE_COLUMNS
)


def code_variant_audit(purchases: DataFrame) -> DataFrame:
    """Every raw spelling of the age and area codes (null included), its row
    count, its cleaned form (spaces removed, upper case) and whether it is
    already clean (exactly one capital letter)."""
    long = purchases.select(
        F.expr(
            f"stack(2, '{schema.AGE_LIST}', age_group, '{schema.AREA_LIST}', area) "
            "AS (list_name, raw_value)"
        )
    )
    counts = long.groupBy("list_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "list_name",
        "raw_value",
        "rows",
        codes.clean_code(F.col("raw_value")).alias("clean_code"),
        codes.is_clean_code(F.col("raw_value")).alias("is_clean"),
    )


def code_variant_audit_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return code_variant_audit(read_purchases(spark, data_dir))


CODE_VARIANT_AUDIT_SQL = """
WITH v AS (
  SELECT 'age_group' AS list_name, age_group AS raw_value FROM retail_txn
  UNION ALL
  SELECT 'area', area FROM retail_txn
)
SELECT list_name, raw_value, count(*) AS rows, upper(replace(raw_value, ' ', '')) AS clean_code,
       coalesce(regexp_full_match(raw_value, '[A-Z]'), false) AS is_clean
FROM v GROUP BY list_name, raw_value
"""

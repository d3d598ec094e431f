"""Age and area codes: cleaning and mapping onto output buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def trimmed_code(code: Column) -> Column:
    """The code with leading and trailing spaces removed; case is kept."""
    return F.trim(code)


def clean_code(code: Column) -> Column:
    """The code with every space removed and upper-cased (null stays null)."""
    return F.upper(F.regexp_replace(code, " ", ""))


def is_clean_code(code: Column) -> Column:
    """True when the raw value is exactly one capital letter A-Z; false for null."""
    return F.coalesce(code.rlike(r"^[A-Z]\z"), F.lit(False))


def _list_rows(code_lists: DataFrame, list_name: str) -> DataFrame:
    return code_lists.where(F.col("list_name") == list_name).select("code", "bucket", "catch_all")


def catch_all_bucket(code_lists: DataFrame, list_name: str) -> int:
    """The bucket of the list's catch-all row (every value not listed)."""
    row = _list_rows(code_lists, list_name).where(F.col("catch_all")).select("bucket").first()
    if row is None:
        raise ValueError(f"code list {list_name!r} has no catch-all row")
    return int(row["bucket"])


def bucket_numbers(code_lists: DataFrame, list_name: str) -> list[int]:
    """Every bucket of a code list, the catch-all one included, in order. A report has
    one output file for each, so there are few."""
    rows = _list_rows(code_lists, list_name).select("bucket").distinct().collect()
    return sorted(int(r["bucket"]) for r in rows)


def assign_bucket(
    df: DataFrame, code_col: str, code_lists: DataFrame, list_name: str, out: str = "bucket"
) -> DataFrame:
    """Add the bucket of ``code_col`` (trimmed, case kept) from a code list.

    The list is joined on the trimmed code; Spark broadcasts it while it is small. A
    code listed twice has its smallest bucket, and codes not listed the catch-all one.
    """
    catch_all = catch_all_bucket(code_lists, list_name)
    listed = (
        _list_rows(code_lists, list_name)
        .where(~F.col("catch_all") & F.col("code").isNotNull())
        .groupBy(F.col("code").alias("_listed_code"))
        .agg(F.min("bucket").alias("_listed_bucket"))
    )
    key = "_trimmed_code"
    return (
        df.withColumn(key, trimmed_code(F.col(code_col)))
        .join(listed, F.col(key) == F.col("_listed_code"), "left")
        .withColumn(out, F.coalesce(F.col("_listed_bucket"), F.lit(catch_all)).cast("int"))
        .drop(key, "_listed_code", "_listed_bucket")
    )

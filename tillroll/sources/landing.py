"""Readers for landing lines: raw ``;``-delimited text as it arrives.

Landing data comes in two stored forms. The line table keeps one row per
physical line with ``file_name``, ``line_no`` and ``arrived_at``. Raw text files
are read with Spark's text source; their file name comes from the scan's file
metadata. Spark's text source has no line numbers, so ``line_no`` and
``arrived_at`` are null for raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schema
from tillroll.functions.parse import parsed_columns


def read_landing(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Landing lines from a line table (Parquet) or from raw text files.

    ``fmt`` is ``'parquet'`` or ``'text'``; by default a path ending in
    ``.parquet`` is a line table and anything else (a file, folder or glob) is
    raw text.
    """
    fmt = fmt or ("parquet" if path.rstrip("/").endswith(".parquet") else "text")
    if fmt == "parquet":
        return spark.read.parquet(path).select(*schema.LINE_SCHEMA.fieldNames())
    if fmt == "text":
        raw = spark.read.text(path)
        return raw.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.lit(None).cast("timestamp_ntz").alias("arrived_at"),
            F.col("value").alias("line"),
        )
    raise ValueError(f"unknown landing format {fmt!r}")


def read_transactions(
    spark: SparkSession,
    path: str,
    fmt: str | None = None,
    keep_raw: bool = False,
) -> DataFrame:
    """Typed purchase rows parsed from landing lines (text files or a line table).

    Every line becomes a row; unreadable fields are null, so apply
    :func:`tillroll.operators.rows.require` with the columns a report uses.
    ``keep_raw`` adds the untouched line as ``raw``, for reports that output it.
    """
    lines = read_landing(spark, path, fmt)
    extra = [F.col("line").alias("raw")] if keep_raw else []
    return lines.select(*parsed_columns(F.col("line")), *extra)

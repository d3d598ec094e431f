"""Readers for the Parquet tables the reports run on.

Each reader returns a lazy DataFrame; Catalyst prunes the columns a report does
not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll import schema


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed purchase rows: the nine columns of :data:`schema.PURCHASE_SCHEMA`."""
    return read_table(spark, data_dir, schema.PURCHASE_TABLE).select(
        *schema.PURCHASE_COLUMNS
    )


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing lines as stored: file_name, line_no, arrived_at, line."""
    return read_table(spark, data_dir, schema.LINE_TABLE).select(
        *schema.LINE_SCHEMA.fieldNames()
    )


def read_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket codes: list_name, code, bucket, catch_all."""
    return read_table(spark, data_dir, schema.CODE_LIST_TABLE).select(
        *schema.CODE_LIST_SCHEMA.fieldNames()
    )

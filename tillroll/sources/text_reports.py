"""Text report sinks: keyed lines, plain comma-joined lines and one file per bucket.

Reports are written the way the legacy text reports looked:
``key<TAB>v1,v2`` for keyed reports and ``v1,v2,...`` for keyless ones. A null
value is written as an empty field (``concat_ws`` alone would skip it and shift
the later fields). An existing output folder is an error, never overwritten.

Large reports are never squeezed into one task: a global ``orderBy`` range-
partitions the rows, so the part files, read in name order, are the sorted report.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import path_exists


def text_field(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(""))


def fixed_decimals(col: Column | str, places: int) -> Column:
    """A double printed with ``places`` decimals and no grouping; '' for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit("")).otherwise(F.format_string(f"%.{places}f", c))


def keyed_line(key: Column | str, values: Sequence[Column | str]) -> Column:
    """``key<TAB>v1,v2,...``."""
    return F.concat(text_field(key), F.lit("\t"), F.concat_ws(",", *[text_field(v) for v in values]))


def keyless_line(values: Sequence[Column | str]) -> Column:
    """``v1,v2,...``."""
    return F.concat_ws(",", *[text_field(v) for v in values])


def write_lines(df: DataFrame, line: Column, path: str, order: Sequence[Column | str]) -> None:
    """Write one text line per row, globally ordered by ``order``."""
    (
        df.orderBy(*order)
        .select(line.alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def write_bucketed_lines(
    df: DataFrame, line: Column, bucket: str, path: str, order: Sequence[Column | str]
) -> None:
    """Write one folder per bucket (``<bucket>=<n>/``), each holding one file
    whose lines follow ``order``.

    All rows of a bucket go to one task, which suits small reports (a handful of
    rows per bucket) but not raw rows. A bucket without rows gets no folder here; see
    :func:`add_empty_buckets`.
    """
    (
        df.repartition(F.col(bucket))
        .sortWithinPartitions(bucket, *order)
        .select(F.col(bucket), line.alias("value"))
        .write.mode("errorifexists")
        .partitionBy(bucket)
        .text(path)
    )


def add_empty_buckets(
    spark: SparkSession, path: str, bucket: str, numbers: Iterable[int]
) -> None:
    """Write an empty file for each of ``numbers`` that has no folder under ``path``."""
    for number in numbers:
        folder = f"{path}/{bucket}={number}"
        if not path_exists(spark, folder):
            spark.createDataFrame([], "value string").write.text(folder)


def line_count(spark: SparkSession, path: str) -> int:
    """Number of lines of a written report, over all its files."""
    return spark.read.option("lineSep", "\n").text(path).count()


def write_report(
    df: DataFrame,
    path: str,
    values: Sequence[Column | str],
    key: Column | str | None = None,
    partition_by: str | None = None,
    order_by: Sequence[Column | str] = (),
) -> None:
    """Write a text report: ``key<TAB>v1,v2`` lines when ``key`` is given, else
    ``v1,v2`` lines; one folder per value of ``partition_by`` when given. Lines
    follow ``order_by`` (globally, or within each bucket)."""
    line = keyed_line(key, values) if key is not None else keyless_line(values)
    if partition_by:
        write_bucketed_lines(df, line, partition_by, path, order_by)
    else:
        write_lines(df, line, path, order_by)

"""Spark session set-up and the shared folder used to cut lineage."""

from __future__ import annotations

import gc
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Adaptive execution coalesces small shuffle
# partitions and splits skewed ones at run time; timestamps are zone-free
# (TIMESTAMP_NTZ) from the parse onwards, so the session zone never shifts them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tillroll",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write there, so that a lost
    executor never takes the only copy with it. The folder must be one every
    node can reach; it is read from the session, never invented here.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on the cluster's distributed file system)"
        )
    return folder


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` only when none is set."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not folder:
        folder = fallback
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def release_shuffles(spark: SparkSession) -> None:
    """Free the disk of shuffles that no DataFrame needs any more.

    Spark deletes their files when the driver's JVM collects its garbage, which it may not
    do for a long time. Jobs of many large steps ask for it between them.
    """
    gc.collect()
    spark._jvm.System.gc()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system it names."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def refuse_existing(spark: SparkSession, output_dir: str) -> None:
    if path_exists(spark, output_dir):
        raise FileExistsError(f"output folder {output_dir} exists already")


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path under the shared checkpoint folder."""
    return "/".join([checkpoint_dir(spark).rstrip("/"), "stored", f"{name}-{uuid.uuid4().hex}"])


def stored_copy(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the input once
    (``checkpoint()`` on an uncached plan computes it twice) and stores it
    columnar and compressed. Later stages and retries after a lost executor read
    the stored copy instead of recomputing the plan. Each call writes a new
    folder; nothing existing is overwritten.
    """
    spark = df.sparkSession
    path = shared_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def remove_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself wrote in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def temporary_copy(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """A stored copy that is removed when the block ends, for jobs that write all
    their results inside it."""
    spark = df.sparkSession
    path = shared_path(spark, name)
    try:
        df.write.mode("errorifexists").parquet(path)
        yield spark.read.parquet(path)
    finally:
        remove_made(spark, path)

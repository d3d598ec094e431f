"""Nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs and a fast Hadamard transform, three times) turns
each unit vector; its hash is the nearest of the signed axes. Near vectors share a
hash more often than others. Several tables use different signs, and a query looks
into several buckets of each, the nearest axes first. All vectors in these buckets
are compared with the query by their exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import group_pieces, shuffle_partitions, usable_vectors
from tillroll.session import stored_copy
from tillroll.sources.tables import read_table

NEIGHBOURS = 20
TABLES = 8
PROBES = 24
BLOCK_ROWS = 20_000


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Hadamard transform of each row; its length is a power of two."""
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        rows = rows.reshape(n, width)
        half *= 2
    return rows / np.sqrt(width)


def nearest_axes(vectors: np.ndarray, tables: int, probes: int, seed: int = 42) -> np.ndarray:
    """For each vector and table the ``probes`` nearest signed axes, nearest first.

    Axis i is the positive axis i, and axis width + i its opposite.
    """
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    rows = np.zeros((len(vectors), width))
    rows[:, : vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    signs = np.random.default_rng([seed, width]).choice([-1.0, 1.0], (tables, 3, width))
    out = np.empty((len(vectors), tables, min(probes, 2 * width)), np.int32)
    for table in range(tables):
        turned = rows
        for sign in signs[table]:
            turned = hadamard(turned * sign)
        near = np.concatenate([turned, -turned], axis=1)
        out[:, table] = np.argsort(-near, axis=1, kind="stable")[:, : out.shape[2]]
    return out


def _hash(tables: int, probes: int):
    def axes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sizes = frame["vector"].map(len)
            for size in sizes.unique():  # vectors of another length have tables of their own
                part = frame[sizes == size]
                found = nearest_axes(np.stack(part["vector"]).astype(float), tables, probes)
                keys = (int(size) << 40) | (np.arange(tables)[:, None] << 32) | found.astype(np.int64)
                yield part.assign(buckets=list(keys.reshape(len(part), -1)))

    return axes


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` greatest scores, ties to the smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def _search(k: int):
    """Compare each query with one block of one bucket.

    The rows of a block come first and are held; queries stream past them.
    """

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, ids, vectors, blocks = None, None, None, []
        for key, rows in group_pieces(frames, ["bucket", "block"]):
            if key != held:
                held, ids, vectors, blocks = key, None, None, []
            asks = rows["asks"].to_numpy(bool)
            if (~asks).any():
                blocks.append(rows[~asks])
            if not asks.any() or not blocks:
                continue
            if vectors is None:
                ids = np.concatenate([b["id"].to_numpy(np.int64) for b in blocks])
                vectors = np.concatenate([np.stack(b["vector"]) for b in blocks]).astype(float)
                # Rows that repeat an id stand together and count once, by the best of them.
                order = np.argsort(ids, kind="stable")
                ids, first = np.unique(ids[order], return_index=True)
                vectors = vectors[order]
            queries = rows[asks]
            out = []
            for query, vector in zip(queries["id"], queries["vector"]):
                # einsum adds up each row alike, so that equal vectors tie exactly.
                scores = np.einsum("ij,j->i", vectors, np.asarray(vector, float))
                scores = np.maximum.reduceat(scores, first)
                scores[ids == query] = -np.inf
                best = best_of(scores, ids, k)
                best = best[scores[best] > -np.inf]
                out.append((query, ids[best], scores[best]))
            yield pd.DataFrame(out, columns=["query_id", "ids", "scores"])

    return search


def _merge(k: int):
    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        ids, scores = np.concatenate(list(rows["ids"])), np.concatenate(list(rows["scores"]))
        order = np.lexsort((-scores, ids))
        ids, first = np.unique(ids[order], return_index=True)
        scores = scores[order][first]
        best = best_of(scores, ids, k)
        return pd.DataFrame(
            {
                "query_id": rows["query_id"].iloc[0],
                "rank": np.arange(1, len(best) + 1),
                "vec_id": ids[best],
                "score": scores[best],
            }
        )

    return merge


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = NEIGHBOURS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tables: int = TABLES,
    probes: int = PROBES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` rows found nearest to each
    query by inner product, the query's own id left out, ties to the smaller id.

    Vectors that are null, zero or hold null or non-finite components take no part.
    Rows that repeat an id give one result. A query for which fewer than ``k`` are found
    is compared with all vectors of its length. Vectors are hashed by direction, so
    recall is meant for vectors of similar length. Large buckets are cut into blocks of
    about ``block_rows`` vectors that are searched apart.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    rows = usable_vectors(rows.where("id is not null"), "vector")
    schema = "id long, vector array<float>, asks boolean, buckets array<long>"
    base = rows.withColumn("asks", F.lit(False)).mapInPandas(_hash(tables, 1), schema)
    base = base.withColumn("bucket", F.explode("buckets")).drop("buckets")
    base = stored_copy(base, "hashed-vectors")
    queries = rows.where("asks").mapInPandas(_hash(tables, probes), schema)
    queries = queries.withColumn("bucket", F.explode("buckets")).drop("buckets")
    # One row per table and signed axis, whatever the number of vectors.
    sizes = base.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_rows).cast("int").alias("blocks")
    )
    sizes = stored_copy(sizes, "bucket-sizes")
    base = base.join(sizes, "bucket").withColumn("block", F.expr("pmod(xxhash64(id), blocks)"))
    columns = ["bucket", "block", "asks", "id", "vector"]

    def compare(queries: DataFrame) -> DataFrame:
        queries = queries.withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1L)")))
        return (
            base.select(columns)
            .union(queries.select(columns))
            .repartition(shuffle_partitions(vectors), "bucket", "block")
            .sortWithinPartitions("bucket", "block", "asks")
            .mapInPandas(_search(k), "query_id long, ids array<long>, scores array<double>")
            .groupBy("query_id")
            .applyInPandas(_merge(k), "query_id long, rank int, vec_id long, score double")
        )

    found = stored_copy(compare(queries.join(sizes, "bucket")), "neighbours")
    complete = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = rows.where("asks").join(complete, "id", "left_anti")
    if short.isEmpty():
        return found
    # The first table's buckets hold every vector once.
    whole = sizes.where("(shiftright(bucket, 32) & 255) = 0")
    more = compare(short.join(whole, F.size("vector") == F.shiftright("bucket", 40)))
    return found.join(complete.withColumnRenamed("id", "query_id"), "query_id", "left_semi").union(more)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)

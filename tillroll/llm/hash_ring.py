"""Deal rows into shards on a consistent-hash ring with bounded loads.

Every shard has many virtual nodes on a ring of hash values. A row belongs to the first
node at or after its own place. No shard takes more than its capacity: the rows that
overflow a full shard continue clockwise to the next node whose shard has room. When a
shard is added, most rows therefore stay where they are.

The ring has a fixed number of places, and only the row count of each place reaches the
driver. It settles which stretch of the ring goes to which shard; a row finds its stretch
by its position in ring order, which comes from a distributed sort.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ranking import with_position
from tillroll.sources.tables import read_table

SHARDS = 24
VIRTUAL_NODES = 256  # of each shard
_PLACE_BITS = 16


def ring_nodes(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(place, shard) of all virtual nodes in ring order. Those of a shard do not depend on
    how many other shards there are."""
    place = lambda name: xxhash.xxh64_intdigest(name.encode()) >> (64 - _PLACE_BITS)
    return sorted((place(f"{s}:{v}"), s) for s in range(shards) for v in range(virtual_nodes))


def capacities(rows: int, shards: int, slack: float = 0.0) -> list[int]:
    """The most rows that each shard takes. Without slack they add up to ``rows``."""
    if slack > 0:
        return [int((1 + slack) * rows / shards) + 1] * shards
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def deal_ring(counts: np.ndarray, nodes: list[tuple[int, int]], room: list[int]) -> pd.DataFrame:
    """Stretches of the ring with their shards: ``start``, the first position in ring order,
    ``shard``, and ``slot``, the number of the shard's rows before the stretch.

    ``counts`` has the rows of each place and ``room`` the capacity of each shard. All rows
    go to their own node while its shard has room; then the rest moves on, in ring order.
    """
    room, taken, places = list(room), [0] * len(room), [place for place, _ in nodes]
    before = np.concatenate([[0], np.cumsum(counts)])
    cuts = [0, *(place + 1 for place in sorted(set(places))), len(counts)]
    stretches, overflow = [], []

    def take(start: int, end: int, shard: int) -> int:
        """Give the shard what it has room for; returns where the rest starts."""
        size = min(end - start, room[shard])
        if size:
            stretches.append((start, shard, taken[shard]))
            room[shard] -= size
            taken[shard] += size
        return start + size

    for first, after in zip(cuts, cuts[1:]):
        start, end = int(before[first]), int(before[after])
        at = bisect_left(places, first) % len(nodes)
        start = take(start, end, nodes[at][1])
        if start < end:
            overflow.append((start, end, at))
    for start, end, at in overflow:
        while start < end:
            at = (at + 1) % len(nodes)
            start = take(start, end, nodes[at][1])
    return pd.DataFrame(sorted(stretches), columns=["start", "shard", "slot"], dtype="int64")


def assign_shards(
    rows: DataFrame,
    shards: int = SHARDS,
    id_column: str = "doc_id",
    virtual_nodes: int = VIRTUAL_NODES,
    slack: float = 0.0,
) -> DataFrame:
    """``rows`` with their ``shard`` (from 0) and ``slot`` (its row number there, from 0).

    Without ``slack`` the shards' row counts differ by one at most. With it a shard may hold
    that much more than the mean, and fewer rows move when a shard is added.

    All rows are kept. A null id counts as an empty one, and rows that repeat an id start
    from the same place but may overflow to different shards. Columns named ``shard`` or
    ``slot`` are replaced. The rows are sorted once, so leave out wide columns.
    """
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    ring = rows.select(
        F.struct(*kept).alias("row"),
        F.xxhash64(F.coalesce(F.col(id_column).cast("string"), F.lit(""))).alias("hash"),
        F.monotonically_increasing_id().alias("tie"),
    )
    ring = with_position(ring, [F.col("hash"), F.col("tie")])
    place = F.shiftright("hash", 64 - _PLACE_BITS) + (1 << (_PLACE_BITS - 1))
    found = ring.groupBy(place.cast("int").alias("place")).count().toArrow()
    counts = np.zeros(1 << _PLACE_BITS, np.int64)
    counts[found["place"].to_numpy()] = found["count"].to_numpy()
    room = capacities(int(counts.sum()), shards, slack)
    dealt = deal_ring(counts, ring_nodes(shards, virtual_nodes), room)
    start, shard, slot = (dealt[c].to_numpy() for c in dealt)

    @F.pandas_udf("shard int, slot long")
    def deal(positions: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(start, positions, "right") - 1
        return pd.DataFrame({"shard": shard[at], "slot": slot[at] + positions.to_numpy() - start[at]})

    return ring.select("row", deal("position").alias("dealt")).select("row.*", "dealt.*")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard and a slot for every document, with the shards' row counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

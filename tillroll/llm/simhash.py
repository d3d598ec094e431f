"""Near-duplicate texts by SimHash fingerprints, found through Golay codewords.

A fingerprint has 64 bits, cut into three segments. Two fingerprints that differ
in at most two bits have, for some segment, no error in it and at most one in the
segment after it (cyclically). So each fingerprint gets keys made of one segment
as it is and a codeword near the next one. The binary Golay code is perfect:
every 23-bit word lies within three bits of exactly one codeword. Taking all
codewords within four bits (one, or six when the nearest is three bits away) makes
words that differ in one bit share a codeword.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import words
from tillroll.llm.components import connected_components
from tillroll.session import stored_copy
from tillroll.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width of each segment
GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1 of the (23, 12) code
_BLOCK = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: bit i is set when more than half of its
    shingles' XXH64 hashes (seed 42) have bit i set.

    Shingles are runs of ``shingle_words`` words, repeats included; a shorter text
    is one shingle, and a text without words has fingerprint 0.
    """
    found = words(text)
    if not found:
        return 0
    size = min(shingle_words, len(found))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(size))))
    count = len(found) - size + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, 42) for s in shingles), ">u8", count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, _BLOCK):
        bits = np.unpackbits(hashes[at : at + _BLOCK].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count).view(">u8")[0])


@cache
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Per bit of a 23-bit word its remainder by the generator; per remainder the
    error patterns of up to four bits that have it, padded with -1."""
    remainders = []
    value = 1
    for _ in range(23):
        remainders.append(value)
        value <<= 1
        if value >> 11:
            value ^= GENERATOR
    near: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            syndrome = 0
            for b in bits:
                syndrome ^= remainders[b]
            near[syndrome].append(sum(1 << b for b in bits))
    patterns = np.full((1 << 11, max(map(len, near))), -1, np.int64)
    for syndrome, errors in enumerate(near):
        patterns[syndrome, : len(errors)] = errors
    return np.array(remainders, np.int64), patterns


def near_codewords(values: np.ndarray) -> np.ndarray:
    """For each 23-bit value the indices (12 bits) of all codewords within four
    bits, padded with -1."""
    remainders, patterns = _golay()
    syndrome = np.zeros(len(values), np.int64)
    for bit, remainder in enumerate(remainders):
        syndrome ^= ((values >> bit) & 1) * remainder
    errors = patterns[syndrome]
    return np.where(errors < 0, -1, (values[:, None] ^ errors) >> 11)


def _search_keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        signed = frame["fp"].to_numpy(np.int64)
        value = signed.view(np.uint64)
        parts = [
            ((value >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64)
            for at, width in SEGMENTS
        ]
        for i in range(3):
            codes = near_codewords(parts[(i + 1) % 3])
            row, column = np.nonzero(codes >= 0)
            key = (i << 34) | (parts[i][row] << 12) | codes[row, column]
            yield pd.DataFrame({"key": key, "fp": signed[row]})


def link_bucket(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the position of the first one it reaches through steps
    of at most ``max_bits`` bits within ``values``."""
    label = np.arange(len(values))
    if len(values) == 2:
        if int(values[0] ^ values[1]).bit_count() <= max_bits:
            label[1] = 0
        return label
    rows = max(1, (1 << 22) // len(values))
    changed = True
    while changed:
        changed = False
        for at in range(0, len(values), rows):
            near = np.bitwise_count(values[at : at + rows, None] ^ values) <= max_bits
            least = np.where(near, label, len(values)).min(axis=1)
            if (least < label[at : at + rows]).any():
                label[at : at + rows] = least
                changed = True
        label = label[label]
    return label


def _bucket_links(max_bits: int):
    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out_a, out_b = [], []
            for members in frame["fps"]:
                signed = np.sort(np.asarray(members, np.int64))
                label = link_bucket(signed.view(np.uint64), max_bits)
                moved = np.flatnonzero(label != np.arange(len(label)))
                out_a.append(signed[moved])
                out_b.append(signed[label[moved]])
            if out_a:
                yield pd.DataFrame({"a": np.concatenate(out_a), "b": np.concatenate(out_b)})

    return links


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``id_column``, ``fingerprint`` (64 bits as a long) and ``component_id`` per row.

    Rows are linked when their fingerprints differ in at most ``max_bits`` (0, 1 or
    2) bits; ``component_id`` is the smallest id reachable by links, the row's own
    included. Texts that are null or have no word share fingerprint 0 and link like
    any others. Repeated rows are all returned. A null id never names a component,
    so a component of such rows alone has none.

    Equal fingerprints meet once: the search works on distinct fingerprints, and
    only the small (id, fingerprint) table is joined back. A bucket holds 8 bytes
    for each distinct fingerprint that shares its 33-bit key, and yields at most one
    link per member.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("the search keys find up to 2 differing bits")

    def fingerprints(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = np.fromiter(
                (fingerprint(t, shingle_words) for t in frame["text"]), np.uint64, len(frame)
            )
            yield pd.DataFrame({"id": frame["id"], "fp": found.view(np.int64)})

    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    rows = stored_copy(rows.mapInPandas(fingerprints, f"id {kind}, fp long"), "fingerprints")
    distinct = rows.groupBy("fp").agg(F.min("id").alias("first_id"), F.count("*").alias("rows"))
    distinct = stored_copy(distinct, "distinct-fingerprints")
    buckets = (
        distinct.select("fp")
        .mapInPandas(_search_keys, "key long, fp long")
        .groupBy("key")
        .agg(F.collect_list("fp").alias("fps"))
        .where(F.size("fps") > 1)
        .select("fps")
    )
    links = buckets.mapInPandas(_bucket_links(max_bits), "a long, b long")
    linked = connected_components(links).withColumnRenamed("node", "fp")
    shared = distinct.join(linked, "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    # Only fingerprints of several rows or with a link can point to another row.
    least = shared.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.sum("rows").alias("members")
    )
    shared = shared.join(least.where("members > 1"), "component").select("fp", "component_id")
    return rows.join(stored_copy(shared, "fingerprint-components"), "fp", "left").select(
        F.col("id").alias(id_column),
        F.col("fp").alias("fingerprint"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint in hex and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored_copy


def words(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8, with A-Z in lower case.

    A word is a run of characters other than the space and U+0009 to U+000D,
    which are exactly the characters at which ``bytes.split`` splits. Null and
    blank texts have none.
    """
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def word_hashes(found: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))


def _rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _hashes_between(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """XXH64 of the bytes from each start to its end, for all words at once."""
    p1, p2, p3, p4, p5 = _PRIMES
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from each place on
    at, left = starts.copy(), ends - starts
    long = np.flatnonzero(left >= 32)
    left[long] = 0
    found = left.astype(np.uint64) + p5
    while len(some := np.flatnonzero(left >= 8)):
        found[some] = _rotated(found[some] ^ (_rotated(eights[at[some]] * p2, 31) * p1), 27) * p1 + p4
        at[some] += 8
        left[some] -= 8
    some = np.flatnonzero(left >= 4)
    found[some] = _rotated(found[some] ^ ((eights[at[some]] & np.uint64(2**32 - 1)) * p1), 23) * p2 + p3
    at[some] += 4
    left[some] -= 4
    for i in range(3):
        some = np.flatnonzero(left > i)
        found[some] = _rotated(found[some] ^ (padded[at[some] + i] * p5), 11) * p1
    for shift, prime in ((33, p2), (29, p3)):
        found = (found ^ (found >> np.uint64(shift))) * prime
    found ^= found >> np.uint64(32)
    found[long] = word_hashes([data[a:b].tobytes() for a, b in zip(starts[long], ends[long])])
    return found


_PRIMES = np.array(
    [0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], np.uint64
)
_HASHED_TEXTS = 64  # at once, so that their arrays stay in the processor's cache


def hashes_of_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``word_hashes`` of the ``words`` of all texts in turn, and how many each text has."""
    found, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for start in range(0, len(texts), _HASHED_TEXTS):
        part = pc.fill_null(texts[start : start + _HASHED_TEXTS].cast(pa.large_string()), "")
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        data = data + (data - np.uint8(ord("A")) < 26) * np.uint8(32)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = (data != 32) & (data - np.uint8(9) > 4)
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        edge |= inside[1:] != inside[:-1]
        starts, ends = np.flatnonzero(edge & inside[1:]), np.flatnonzero(edge & inside[:-1])
        found.append(_hashes_between(data, starts, ends))
        sizes.append(np.diff(np.searchsorted(starts, offsets)))
    return np.concatenate(found), np.concatenate(sizes)


def id_remainder(id_column: str, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``; a null id counts as ''."""
    text = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    return F.crc32(text) % divisor


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def repeatable_rows(df: DataFrame) -> DataFrame:
    """``df``, read straight from Parquet files, so that a task that is run again gets the same
    rows in the same order. Rows that come from elsewhere are stored first."""
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        df = stored_copy(df, "rows")
    return df


def with_row_key(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a text of its own for each row, the same whenever the rows are read.

    Rows are known by file and place, however the files are split over tasks.
    """
    df = repeatable_rows(df)
    file = F.hex(F.xxhash64("_metadata.file_path"))
    return df.select("*", F.concat_ws(":", file, "_metadata.row_index").alias(name))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def group_pieces(
    frames: Iterable[pd.DataFrame], keys: Sequence[str]
) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Cut frames that are sorted by ``keys`` where a key changes.

    Yields (key, rows); consecutive pieces may share a key, so a group is read as
    a stream and never has to fit in memory.
    """
    for frame in frames:
        if frame.empty:
            continue
        changed = np.zeros(len(frame), bool)
        changed[0] = True
        for key in keys:
            values = frame[key].to_numpy()
            changed[1:] |= values[1:] != values[:-1]
        starts = np.flatnonzero(changed)
        for a, b in zip(starts, [*starts[1:], len(frame)]):
            piece = frame.iloc[a:b]
            yield tuple(piece[k].iloc[0] for k in keys), piece


def usable_vectors(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has only finite components and is not all zeros."""
    fine = F.forall(
        vector,
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))),
    ) & F.exists(vector, lambda x: x != 0)
    return df.where(F.coalesce(fine, F.lit(False)))

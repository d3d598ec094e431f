"""Score texts with a probabilistic suffix tree over words.

The tree's states are contexts of up to ``longest`` words. A context is kept when the
words that follow it diverge enough from those that follow its own suffix. Its
next-word distribution is smoothed: observed continuations give up a little mass,
which goes to all other words in proportion to the suffix state's distribution. The
root is the word distribution of the whole training corpus. Each word of a text is
scored in the state of the longest kept suffix of the words before it.

Every n-gram seen ``min_count`` times takes part, however large the corpus, so the tree
grows with it and stays distributed. What a state adds to a text's score is written as
a sum over the text's n-grams: each context adds its escape, and each continuation adds
the difference that takes the place of its context's escape and of what the shorter
states say. So texts are joined with the tree by n-gram, in any order. The most frequent
words and n-grams, a bounded number, are sent to every task instead, so that no common one
gathers in one task of the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import (
    group_pieces,
    hashes_of_texts,
    id_remainder,
    repeatable_rows,
    shuffle_partitions,
    word_hashes,
)
from tillroll.session import release_shuffles, stored_copy, temporary_copy
from tillroll.sources.tables import read_table

MIN_COUNT = 8
MIN_DIVERGENCE = 20.0  # nats: count of the context times its divergence from the suffix
LONGEST = 4  # words in a context
PSEUDO_COUNT = 0.1
DISCOUNT = 0.5
END = b"\n"  # no word holds a line feed
_END_HASH = word_hashes([END])[0]
_PLACE_BITS = 10
_SLICE = 1000  # texts whose results are held at once; their places fit in ``_PLACE_BITS``
_SLICE_BYTES = 4_000_000  # of their text, beyond the first one
_HELD_GRAMS = 2_000_000  # counted at once
_FILTER_BITS = 27
_BUCKET_GRAMS = 2_000_000
_SHARED = 2_000_000  # words and n-grams that are sent to every task


def text_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, with an end mark after each text, and how many each has."""
    hashes, sizes = hashes_of_texts(texts)
    return np.insert(hashes, np.cumsum(sizes), _END_HASH), sizes + 1


# --- n-grams -----------------------------------------------------------------------


def followed_by(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of the n-grams made of a context and a next word; a word is its own key."""
    key = (context ^ (context >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word
    key = (key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return key ^ (key >> np.uint64(29))


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch that are small however many or long its texts are, with their hashes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(batch):
        size = min(_SLICE, int(np.searchsorted(ends, ends[at] + _SLICE_BYTES, "right")) - at)
        part = batch.slice(at, size)
        yield part, *text_hashes(part["text"])
        at += size


def _parts(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each word, the part of the corpus that its text is in: one of 256, told by its words."""
    sums = np.add.reduceat(hashes, np.cumsum(sizes) - sizes)
    return np.repeat(followed_by(sums, _END_HASH) >> np.uint64(56), sizes)


def _grams(hashes: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For 2 to ``longest`` words: the length, the places where n-grams end, their keys and
    the keys of all places one word shorter. None reaches over the end of a text."""
    inside = hashes[:-1] != _END_HASH
    keys, whole = hashes, np.ones(len(hashes), bool)
    for length in range(2, longest + 1):
        shorter = keys
        keys = np.concatenate([keys[:1], followed_by(keys[:-1], hashes[1:])])
        whole = np.concatenate([[False], whole[:-1] & inside])
        at = np.flatnonzero(whole)
        yield length, at, keys[at], shorter


def _filter_of(keys: DataFrame) -> Broadcast:
    """A bitmap of fixed size that holds at least the given keys (column ``key``), each by its
    lowest and by its highest bits."""
    low = F.col("key").bitwiseAND(F.lit((1 << _FILTER_BITS) - 1))
    slots = keys.select(F.explode(F.array(low, F.shiftrightunsigned("key", 64 - _FILTER_BITS))).alias("slot"))
    bits = slots.groupBy(F.shiftright("slot", 6).cast("int").alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(slot & 63 AS int)))").alias("bits")
    )
    found, bitmap = bits.toArrow(), np.zeros(1 << (_FILTER_BITS - 6), np.uint64)
    bitmap[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def _passes(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    holds = lambda slot: (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
    found = holds(keys & np.uint64((1 << _FILTER_BITS) - 1))
    maybe = np.flatnonzero(found)
    found[maybe] = holds(keys[maybe] >> np.uint64(64 - _FILTER_BITS))
    return found


def _bucket_bits(total: int, partitions: int) -> int:
    """How many leading bits of a key name its bucket, so that no bucket is large and each
    partition gets several."""
    return max(4 * partitions, total // _BUCKET_GRAMS).bit_length()


def _cuts(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where rising keys pass from one bucket to the next."""
    return np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))


def sort_with(keys: list[np.ndarray], notes: list[np.ndarray], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All keys in rising order, and the note of ``bits`` bits that goes with each.

    Keys are dealt out by their first bits, whose room the notes take while each share is
    sorted. That takes less than half the time of ``argsort``.
    """
    both = np.concatenate(keys)
    first = (both >> np.uint64(64 - bits)).astype(np.uint16)
    both <<= np.uint64(bits)
    both |= np.concatenate(notes)
    both = both[np.argsort(first, kind="stable")]
    sizes, end = np.bincount(first, minlength=1 << bits), 0
    for size in sizes.tolist():
        both[end : end + size].sort()
        end += size
    sorted_notes = both & np.uint64((1 << bits) - 1)
    both >>= np.uint64(bits)
    both |= np.repeat(np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits), sizes)
    return both, sorted_notes


def pack(values: np.ndarray) -> bytes:
    """Numbers as bytes: the lowest byte of each, then the next ones. High bytes that are all
    zero then take no room once Spark compresses them."""
    return values.view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()


def unpack(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return planes.T.copy().view(kind).ravel()


def pack_rising(keys: np.ndarray) -> bytes:
    """Rising keys, packed as the steps between them."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_rising(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64), dtype=np.uint64)


_GATHERED = pa.schema({"bucket": pa.int32(), "keys": pa.binary(), "seen": pa.binary()})


def _batch(frame: pd.DataFrame, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pandas(frame, schema, preserve_index=False)


def _dealt(found: list[np.ndarray], parts: list[np.ndarray], bits: int) -> pa.RecordBatch:
    """N-grams counted and dealt into buckets, with a part of the corpus that has them."""
    keys, part = sort_with(found, parts, 8)
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    seen = np.diff(first, append=len(keys)) << 8 | part[first].view(np.int64)
    keys = keys[first]
    # Keys are sorted, so that each bucket is one run of them.
    cuts = _cuts(keys, bits)
    runs = zip(range(1 << bits), np.split(keys, cuts), np.split(seen, cuts))
    runs = [(bucket, pack_rising(k), pack(s)) for bucket, k, s in runs if len(k)]
    return _batch(pd.DataFrame(runs, columns=_GATHERED.names), _GATHERED)


def _gather(shared: Broadcast | None, lengths: range, bits: int):
    """Keys of n-grams, dealt into buckets, with their counts and a part of the corpus that has
    them. Left out are those of which a piece, as long as the bitmap's n-grams, is not in the
    bitmap. Without a bitmap, words are counted."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, parts = [], []
        for batch in batches:
            for _, hashes, sizes in _slices(batch):
                if shared is None:
                    found.append(hashes)
                    parts.append(np.zeros(len(hashes), np.uint8))
                else:
                    part, piece_length = _parts(hashes, sizes).astype(np.uint8), lengths[0] - 1
                    fine = frequent = _passes(shared.value, hashes)
                    for length, at, keys, _ in _grams(hashes, lengths[-1]):
                        if length <= piece_length:
                            fine = np.zeros(len(hashes), bool)
                            fine[at] = _passes(shared.value, keys)
                            frequent = fine
                        else:
                            frequent = np.concatenate([[False], frequent[:-1]]) & fine
                            found.append(keys[frequent[at]])
                            parts.append(part[at[frequent[at]]])
                if sum(map(len, found)) >= _HELD_GRAMS:
                    yield _dealt(found, parts, bits)
                    found, parts = [], []
        if found:
            yield _dealt(found, parts, bits)

    return gather


def _add_up(min_count: int):
    """N-grams of a bucket that are seen often enough in all batches together, and the key that
    each has in a part of the corpus where it is found."""

    def total(parts: list[pd.DataFrame]) -> pd.DataFrame:
        keys = np.concatenate([unpack_rising(k) for p in parts for k in p["keys"]])
        seen = np.concatenate([unpack(s, np.int64) for p in parts for s in p["seen"]])
        order = np.argsort(keys)
        keys, first = np.unique(keys[order], return_index=True)
        seen = seen[order]
        n = np.add.reduceat(seen >> 8, first)
        there = followed_by(keys, (seen[first] & 255).view(np.uint64))
        return pd.DataFrame({"key": keys.view(np.int64), "n": n, "there": there.view(np.int64)})[n >= min_count]

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, parts = None, []
        for key, rows in group_pieces(frames, ["bucket"]):
            if key != held and parts:
                yield total(parts)
                parts = []
            held = key
            parts.append(rows)
        if parts:
            yield total(parts)

    return add_up


def _count(texts: DataFrame, shared: Broadcast | None, lengths: range, bits: int, min_count: int) -> DataFrame:
    partitions = shuffle_partitions(texts)
    gathered = texts.mapInArrow(_gather(shared, lengths, bits), "bucket int, keys binary, seen binary")
    gathered = gathered.repartition(partitions, "bucket").sortWithinPartitions("bucket")
    return gathered.mapInPandas(_add_up(min_count), "key long, n long, there long")


_TAKEN_APART = pa.schema({c: pa.int64() for c in ("key", "context", "word", "suffix")} | {"length": pa.int32()})


def _take_apart(shared: Broadcast, longest: int):
    """Context, next word and suffix of the n-grams that pass the bitmap in their text's part of
    the corpus. So not every task reports every frequent n-gram."""

    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, sizes in _slices(batch):
                part = _parts(hashes, sizes)
                for length, at, keys, shorter in _grams(hashes, longest):
                    fine = _passes(shared.value, followed_by(keys, part[at]))
                    keys, first = np.unique(keys[fine], return_index=True)
                    at = at[fine][first]
                    columns = [c.view(np.int64) for c in (keys, shorter[at - 1], hashes[at], shorter[at])]
                    columns.append(np.full(len(at), length, np.int32))
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=_TAKEN_APART)

    return take_apart


# --- the tree ----------------------------------------------------------------------


def learn_tree(
    texts: DataFrame,
    counts: DataFrame,
    total: int,
    root_total: float,
    min_count: int = MIN_COUNT,
    min_divergence: float = MIN_DIVERGENCE,
    longest: int = LONGEST,
) -> DataFrame:
    """What n-grams add to the log10 probability of a text that holds them.

    ``texts`` has the training texts and ``counts`` their words (``word``, ``n``). The root
    gives a word of count c the probability (c + ``PSEUDO_COUNT``) / ``root_total``.
    Returns ``key``, its count ``n``, ``gain`` and ``is_state``: true for what a context adds
    wherever it stands, false for what a continuation adds.
    """
    bits = _bucket_bits(total, shuffle_partitions(texts))

    with ExitStack() as scratch:

        def frequent(parts: DataFrame, lengths: range) -> DataFrame:
            counted = _count(texts, _filter_of(parts), lengths, bits, min_count)
            return scratch.enter_context(temporary_copy(counted, "n-grams"))

        single = counts.where(F.col("n") >= min_count).select(F.col("word").alias("key"), "n")
        grams = pairs = frequent(single, range(2, 3))
        if longest > 1:
            grams = pairs.union(frequent(pairs, range(3, longest + 2)))
        release_shuffles(texts.sparkSession)
        parts = texts.mapInArrow(
            _take_apart(_filter_of(grams.select(F.col("there").alias("key"))), longest + 1),
            "key long, context long, word long, suffix long, length int",
        )
        names = ["context", "word", "suffix", "length"]
        parts = parts.groupBy("key").agg(*[F.max(c).alias(c) for c in names])
        sizes = single.union(grams.select("key", "n")).select(F.col("key").alias("context"), F.col("n").alias("size"))
        root = F.log((F.col("n") + PSEUDO_COUNT) / root_total)
        steps = (
            parts.join(grams.select("key", "n"), "key")
            .join(sizes, "context")
            .join(single.select(F.col("key").alias("word"), root.alias("root")), "word")
            .withColumn("own", F.log((F.col("n") - DISCOUNT) / F.col("size")))
            .drop("word")
        )
        steps = scratch.enter_context(temporary_copy(steps, "continuations"))
        release_shuffles(texts.sparkSession)

        found, shorter = [], None
        for length in range(2, longest + 2):
            # ``above``: log probability in the suffix state over the one at the root. An
            # n-gram's suffix is at least as common, so it is always among the shorter ones.
            level = steps.where(F.col("length") == length)
            if shorter is None:
                level = level.withColumn("above", F.lit(0.0))
            else:
                level = level.join(shorter.select(F.col("key").alias("suffix"), F.col("value").alias("above")), "suffix")
            base = F.col("root") + F.col("above")
            states = level.groupBy("context").agg(
                F.max("size").alias("n"),
                F.greatest(1 - F.sum(F.exp("own")), F.lit(1e-9)).alias("rest"),
                F.greatest(1 - F.sum(F.exp(base)), F.lit(1e-9)).alias("rest_above"),
                F.sum(F.exp("own") * (F.col("own") - base)).alias("diverged"),
            )
            states = states.withColumn("escape", F.log(F.col("rest") / F.col("rest_above")))
            diverged = F.col("diverged") + F.col("rest") * F.col("escape")
            states = states.where(F.col("n") * diverged >= min_divergence).select("context", "n", "escape")
            states = stored_copy(states, "states")
            gain = F.col("own") - F.col("root")
            shorter = level.join(states.drop("n"), "context", "left").select(
                "key",
                "n",
                F.when(F.col("escape").isNull(), F.col("above")).otherwise(gain).alias("value"),
                (gain - F.col("escape") - F.col("above")).alias("gain"),
            )
            shorter = stored_copy(shorter, "steps")
            found.append(shorter.where("gain is not null").select("key", "n", "gain", F.lit(False).alias("is_state")))
            found.append(states.select(F.col("context").alias("key"), "n", F.col("escape").alias("gain"), F.lit(True)))
    tree = found[0]
    for more in found[1:]:
        tree = tree.union(more)
    return tree.withColumn("gain", F.col("gain") / float(np.log(10)))


def _find(sorted_values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(sorted_values):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return at, sorted_values[at] == wanted


def _sorted_arrays(df: DataFrame) -> tuple[np.ndarray, list[np.ndarray]]:
    """The columns of a bounded table, keys and their values, by rising key."""
    keys, *values = (column.to_numpy() for column in df.toArrow().columns)
    keys = keys.view(np.uint64)
    order = np.argsort(keys)
    return keys[order], [v[order] for v in values]


def _least_shared(counts: DataFrame, min_count: int) -> int:
    """The lowest count, ``min_count`` or a power of two times it, that at most ``_SHARED`` rows reach."""
    doublings = F.length(F.bin(F.floor(F.col("n") / min_count)))
    sizes = counts.where(F.col("n") >= min_count).groupBy(doublings.alias("doublings")).count()
    reached = 0
    for doublings, size in sorted(sizes.collect(), reverse=True):
        reached += size
        if reached > _SHARED:
            return min_count << doublings
    return min_count


_QUESTIONS = 100  # answered at once
_ADDED = ["n_known", "logs", "gain"]
_SUMS = ["n_tokens", *_ADDED]
_TEXT = ["row", "id", "train", *_SUMS]
_ASKED = pa.schema(
    {"bucket": pa.int32(), "row": pa.int64(), "id": pa.string(), "train": pa.bool_()}
    | {"n_tokens": pa.int64(), "n_known": pa.int64(), "logs": pa.float64(), "gain": pa.float64()}
    | {"keys": pa.binary(), "texts": pa.binary()}
)


def _score_batches(common: Broadcast, shared: Broadcast, longest: int, bits: int):
    """Per text what common words and n-grams add to its score. What rare ones add is asked for:
    per bucket, the keys of a slice's rare words and of its other n-grams that can be in the
    tree, and the places of their texts in the slice."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, added = common.value
        for batch in batches:
            for part, hashes, sizes in _slices(batch):
                text = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
                keys, of = [hashes], [text]
                for _, ends, grams, _ in _grams(hashes, longest + 1):
                    fine = _passes(shared.value, grams)
                    keys.append(grams[fine])
                    of.append(text[ends[fine]])
                # Sorted keys are found several times faster.
                keys, of = sort_with(keys, of, _PLACE_BITS)
                of = of.view(np.int64)
                at, hit = _find(known, keys)
                out = {c: np.bincount(of[hit], values[at[hit]], len(sizes)) for c, values in zip(_ADDED, added)}
                row = part["row"].to_numpy()
                out |= {"n_tokens": sizes, "row": row, "bucket": row % (1 << bits), "keys": None, "texts": None}
                out |= {c: part[c].to_pandas() for c in ("id", "train")}
                yield _batch(pd.DataFrame(out), _ASKED)

                keys, of = keys[~hit], of[~hit].astype(np.uint16)
                cuts = _cuts(keys, bits)
                runs = zip(range(1 << bits), np.split(keys, cuts), np.split(of, cuts))
                runs = [(bucket, pack_rising(k), pack(t)) for bucket, k, t in runs if len(k)]
                asked = pd.DataFrame(runs, columns=["bucket", "keys", "texts"])
                yield _batch(asked.assign(row=row[0], id=None, train=None, **dict.fromkeys(_SUMS, 0)), _ASKED)

    return score


def _answer(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What rare words and n-grams add to the texts that ask for them.

    Each bucket starts with its part of the tree, which is held; the questions pass by. Rows
    of texts are handed on.
    """
    held, parts, table = None, [], None
    for (bucket, kind), rows in group_pieces(frames, ["bucket", "kind"]):
        if bucket != held:
            held, parts, table = bucket, [], None
        if kind == 0:
            parts.append(rows[["key", *_ADDED]])
            continue
        if table is None:
            table = pd.concat(parts or [rows[:0][["key", *_ADDED]]])
            table = table.assign(key=table["key"].to_numpy().view(np.uint64)).groupby("key").sum()
            known, added = table.index.to_numpy(), table.to_numpy(float).T
        asks = rows["keys"].notna()
        yield rows.loc[~asks, _TEXT]
        asked = rows.loc[asks, ["row", "keys", "texts"]]
        for start in range(0, len(asked), _QUESTIONS):
            first, keys, texts = (asked[c].to_numpy()[start : start + _QUESTIONS] for c in asked)
            at, hit = _find(known, np.concatenate([unpack_rising(k) for k in keys]))
            of = np.concatenate([unpack(t, np.uint16).astype(np.int64) + i * _SLICE for i, t in enumerate(texts)])[hit]
            found = np.flatnonzero(np.bincount(of))
            sums = {c: np.bincount(of, values[at[hit]])[found] for c, values in zip(_ADDED, added)}
            row = first[found // _SLICE] + found % _SLICE
            yield pd.DataFrame({"row": row, "id": None, "train": None, "n_tokens": 0, **sums})


# --- the operator ------------------------------------------------------------------


def score_texts(
    docs: DataFrame,
    train: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_share: float | None = None,
    min_count: int = MIN_COUNT,
    min_divergence: float = MIN_DIVERGENCE,
    longest: int = LONGEST,
) -> DataFrame:
    """Log10 probability of every text under a tree learned from the ``train`` rows.

    Returns ``id_column``, ``trained``, ``n_tokens`` (words and one end mark),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (the root
    alone) and ``score``. A null text is empty: its end mark is scored. A null
    ``train`` means false. Repeated rows are all returned, and all count in training.
    Without training rows every word is unknown and both scores are equal.
    ``min_share`` decides only how n-grams reach the texts, not the scores: those of at least
    this share of the corpus are sent to every task. By default the most frequent ones are.
    """
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.col(text_column).alias("text"),
        F.coalesce(train, F.lit(False)).alias("train"),
    )
    texts = rows.where("train").select("text")
    counts = _count(texts, None, range(1, 2), _bucket_bits(0, shuffle_partitions(docs)), 1)
    counts = counts.select(F.col("key").alias("word"), "n")
    counts = stored_copy(counts, "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    root_total = total + PSEUDO_COUNT * (distinct + 1)
    tree = learn_tree(texts, counts, total, root_total, min_count, min_divergence, longest)
    release_shuffles(docs.sparkSession)

    if min_share is None:
        least = _least_shared(counts.select("n").union(tree.select("n")), min_count)
    else:
        least = max(min_count, min_share * total)
    log = F.log10(F.col("n") + PSEUDO_COUNT)
    zero, is_common = F.lit(0.0), F.col("n") >= least
    added = counts.select(
        F.col("word").alias("key"), "n", F.lit(1).cast("byte").alias("n_known"), log.alias("logs"), zero.alias("gain")
    )
    added = added.union(tree.select("key", "n", F.lit(0).cast("byte"), zero, "gain"))
    common = added.where(is_common).groupBy("key").agg(
        F.max("n_known").alias("n_known"), F.sum("logs").alias("logs"), F.sum("gain").alias("gain")
    )
    common = docs.sparkSession.sparkContext.broadcast(_sorted_arrays(common))

    # A text's questions name it by its row number; rows of a partition are numbered in turn.
    # Ids travel as text, because pandas turns whole numbers among nulls into inexact ones.
    partitions = shuffle_partitions(docs)
    bits = _bucket_bits(total, partitions)
    columns = "row long, id string, train boolean, n_tokens long, n_known long, logs double, gain double"
    numbered = repeatable_rows(rows).select(
        F.monotonically_increasing_id().alias("row"), F.col("id").cast("string").alias("id"), "text", "train"
    )
    asked = numbered.mapInArrow(
        _score_batches(common, _filter_of(tree), longest, bits),
        f"bucket int, {columns}, keys binary, texts binary",
    )
    rare = added.where(~is_common).select(
        "key",
        *_ADDED,
        F.shiftrightunsigned("key", 64 - bits).cast("int").alias("bucket"),
        F.lit(0).alias("kind"),
        F.lit(0).alias("row"),
    )
    asked = asked.withColumns({"kind": F.lit(1), "key": F.lit(0)})
    both = rare.unionByName(asked, allowMissingColumns=True)
    both = both.repartition(partitions, "bucket").sortWithinPartitions("bucket", "kind")
    scored = both.mapInPandas(_answer, columns).groupBy("row").agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in ("id", "train")],
        *[F.sum(c).alias(c) for c in _SUMS],
    )
    logs = F.col("logs") + (F.col("n_tokens") - F.col("n_known")) * float(np.log10(PSEUDO_COUNT))
    base = logs - F.col("n_tokens") * F.lit(float(np.log10(root_total)))
    return scored.select(
        F.col("id").cast(docs.schema[id_column].dataType).alias(id_column),
        F.col("train").alias("trained"),
        "n_tokens",
        "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + F.col("gain")).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; one in ten is held out of the training corpus."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_texts(docs, id_remainder("doc_id", 10) != 0)
    columns = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), *columns)

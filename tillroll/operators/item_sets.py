"""Frequent item sets: all sets of items that occur together often enough.

Items are numbered by falling frequency. For each item of a basket, the more frequent items
after it are sent to the item's own group, so that every set is counted in one group only,
that of its rarest item. A group that holds more than ``group_slots`` items is divided by a
further item, and so on, so that no task ever holds a large one, however often an item is bought.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import with_position
from tillroll.session import stored_copy

GROUP_SLOTS = 1_000_000  # items in the baskets of a group that one task searches at once
_PLACES = pa.list_(pa.field("element", pa.int32()))


def _longer_sets(
    sets: np.ndarray, of: np.ndarray, sizes: np.ndarray, items: np.ndarray, min_support: int, group_slots: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Frequent sets that begin with one of ``sets`` (a row each), and their basket counts.

    For each basket, ``of`` is the row of the set that it holds, ``sizes`` how many items follow.
    ``items`` has these items, one basket after the other.
    """
    waiting = [(sets, of, np.cumsum(sizes) - sizes, sizes, items)]
    while waiting:
        sets, of, starts, sizes, items = waiting.pop()
        ends = np.cumsum(sizes)
        items = items[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())]
        pairs = (np.repeat(of, sizes) << 32) | items
        pairs, pair, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        fine = counts >= min_support
        if not fine.any():
            continue
        sets = np.column_stack([sets[pairs[fine] >> 32], pairs[fine] & 0xFFFFFFFF])
        yield sets, counts[fine]

        # Each item left starts a longer set, followed by the items after it in its basket.
        left = np.flatnonzero(fine[pair])
        items, of = items[left], (np.cumsum(fine) - 1)[pair[left]]
        basket = np.repeat(np.arange(len(sizes)), sizes)[left]
        starts = np.arange(1, len(left) + 1)
        sizes = np.searchsorted(basket, basket, side="right") - starts
        order = np.argsort(of, kind="stable")
        order = order[sizes[order] > 0]
        of, starts, sizes = of[order], starts[order], sizes[order]
        # Sets are searched in parts of bounded size; a set's baskets stay together.
        first = np.flatnonzero(np.diff(of, prepend=-1))
        part = (np.cumsum(sizes) - sizes)[first] // group_slots
        cuts = first[np.flatnonzero(np.diff(part, prepend=-1))]
        for a, b in zip(cuts, [*cuts[1:], len(of)]):
            waiting.append((sets, of[a:b], starts[a:b], sizes[a:b], items))


def _search(min_support: int, group_slots: int):
    """Frequent sets of whole groups; a group's baskets come one after the other."""

    def found(begins: np.ndarray, sizes: np.ndarray, items: np.ndarray) -> Iterator[pa.RecordBatch]:
        changed = np.append(True, (begins[1:] != begins[:-1]).any(axis=1))
        of = np.cumsum(changed) - 1
        for sets, counts in _longer_sets(begins[changed], of, sizes, items, min_support, group_slots):
            ends = np.arange(len(sets) + 1, dtype=np.int32) * sets.shape[1]
            places = pa.ListArray.from_arrays(ends, sets.ravel().astype(np.int32), type=_PLACES)
            yield pa.RecordBatch.from_arrays([places, pa.array(counts, pa.int64())], ["places", "support"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, slots = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            begins, rest = batch.column("begin"), batch.column("rest")
            begins = begins.flatten().to_numpy().reshape(batch.num_rows, -1)
            sizes, items = rest.value_lengths().to_numpy().astype(np.int64), rest.flatten().to_numpy()
            held.append((begins, sizes, items.astype(np.int64)))
            slots += len(items)
            if slots > 2 * group_slots:
                begins, sizes, items = (np.concatenate(c) for c in zip(*held))
                # The last group may go on in the next batch.
                last = np.flatnonzero((begins != begins[-1]).any(axis=1))[-1] + 1
                at = sizes[:last].sum()
                yield from found(begins[:last], sizes[:last], items[:at])
                held, slots = [(begins[last:], sizes[last:], items[at:])], len(items) - at
        if held:
            yield from found(*(np.concatenate(c) for c in zip(*held)))

    return search


def _begun(baskets: DataFrame) -> DataFrame:
    """Each way to add one item of ``rest`` to ``begin``, with the items after it."""
    longer = F.concat("begin", F.array(F.col("rest")[F.col("at")]))
    return baskets.select("begin", "rest", F.posexplode("rest").alias("at", "item")).select(
        longer.alias("begin"), F.expr("slice(rest, at + 2, size(rest))").alias("rest")
    )


def frequent_item_sets(baskets: DataFrame, min_support: int, group_slots: int = GROUP_SLOTS) -> DataFrame:
    """All item sets contained in at least ``min_support`` baskets: ``items`` (sorted
    ascending), ``size`` and ``support`` (basket count).

    ``baskets`` has an array ``items`` for each basket. The sets found are stored once, so
    that using them twice does not search twice.
    """
    partitions = max(
        baskets.sparkSession.sparkContext.defaultParallelism,
        int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    baskets = baskets.select(F.monotonically_increasing_id().alias("basket"), F.array_distinct("items").alias("items"))
    slots = stored_copy(baskets, "basket-items").select("basket", F.explode("items").alias("item"))
    singles = slots.groupBy("item").agg(F.count("item").alias("support")).where(F.col("support") >= min_support)
    singles = with_position(singles, [F.desc("support"), F.col("item")], position_col="place")
    singles = stored_copy(singles.withColumn("place", F.col("place").cast("int")), "frequent-items")
    found = singles.select(F.array("place").alias("places"), "support")

    # The rarest item comes first, so that groups of frequent items get few others.
    rest = F.sort_array(F.collect_list("place"), asc=False)
    rows = slots.join(singles, "item").groupBy("basket").agg(rest.alias("rest"))
    rows = _begun(rows.select(F.array().cast("array<int>").alias("begin"), "rest"))
    while True:
        rows = stored_copy(rows.where(F.size("rest") > 0), "begun-sets")
        large = rows.groupBy("begin").agg(F.sum(F.size("rest")).alias("slots"))
        large = stored_copy(large.where(F.col("slots") > group_slots).select("begin"), "large-groups")
        groups = rows.join(large, "begin", "left_anti").repartition(partitions, "begin")
        search = _search(min_support, group_slots)
        found = found.union(groups.sortWithinPartitions("begin").mapInArrow(search, "places array<int>, support long"))
        if large.isEmpty():
            break
        begun = _begun(rows.join(large, "begin", "left_semi"))
        longer = begun.groupBy("begin").agg(F.count("begin").alias("support"))
        longer = stored_copy(longer.where(F.col("support") >= min_support), "longer-sets")
        found = found.union(longer)
        rows = begun.join(longer, "begin", "left_semi")

    named = found.select("*", F.explode("places").alias("place")).join(singles.select("place", "item"), "place")
    sets = named.groupBy("places").agg(
        F.array_sort(F.collect_list("item")).alias("items"), F.first("support").alias("support")
    )
    return stored_copy(sets.select("items", F.size("items").alias("size"), "support"), "frequent-sets")

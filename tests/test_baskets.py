"""Basket reports: SQL checks, and frequent sets against a brute-force count."""

from __future__ import annotations

import datetime
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tillroll import schema
from tillroll.operators import item_sets
from tillroll.plans import baskets as B

CASES = [
    ("basket_summary", B.basket_summary_from_tables, B.BASKET_SUMMARY_SQL),
    ("basket_size_distribution", B.basket_size_distribution_from_tables, B.BASKET_SIZE_DISTRIBUTION_SQL),
    ("frequent_product_pairs", B.frequent_product_pairs_from_tables, B.FREQUENT_PRODUCT_PAIRS_SQL),
    ("product_pair_rules", B.product_pair_rules_from_tables, B.PRODUCT_PAIR_RULES_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_small(spark, small_dir, name, run, sql):
    assert_same_rows(run(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_odd_rows(spark, odd_dir, name, run, sql):
    assert_same_rows(run(spark, odd_dir), sql, odd_dir)


def _row(customer, minute, product, qty=1, sales=10):
    ts = datetime.datetime(2024, 1, 1, 10, minute)
    return (ts, customer, "A", "B", "100000", product, qty, 5, sales)


def test_frequent_sets_match_brute_force(spark):
    # Made-up baskets: repeated rows, a null product and a null moment included.
    baskets = [
        ["p1", "p2", "p3"],
        ["p1", "p2", "p3"],
        ["p1", "p2"],
        ["p2", "p3", "p4"],
        ["p1", "p3"],
        ["p1", "p2", "p3", "p4"],
    ]
    rows = []
    for i, items in enumerate(baskets):
        for p in items:
            rows.append(_row(f"c{i % 2}", i, p))
    rows.append(_row("c0", 0, "p1"))  # a copy of a row
    rows.append(_row("c0", 0, None))  # product missing: ignored
    rows.append((None, "c9", "A", "B", "1", "p1", 1, 1, 1))  # moment missing: ignored
    df = spark.createDataFrame(rows, schema.PURCHASE_SCHEMA)

    min_support = 3
    got = {
        tuple(r["items"]): r["support"]
        for r in B.frequent_product_sets(df, min_support).collect()
    }
    counts: Counter = Counter()
    for items in baskets:
        distinct = sorted(set(items))
        for size in range(1, len(distinct) + 1):
            for combo in combinations(distinct, size):
                counts[combo] += 1
    want = {k: v for k, v in counts.items() if v >= min_support}
    assert got == want
    # Every subset of a returned set is returned with at least its support.
    for items, support in got.items():
        for size in range(1, len(items)):
            for sub in combinations(items, size):
                assert got[sub] >= support


def test_frequent_sets_are_found_in_divided_groups(spark):
    """Made-up baskets whose groups are far larger than a task may hold at once."""
    rng = random.Random(4)
    baskets = [sorted(rng.sample("abcdefghijkl", rng.randint(1, 8))) for _ in range(400)]
    counts = Counter(s for b in baskets for size in range(1, 9) for s in combinations(b, size))
    rows = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    for group_slots in (20, 300):
        got = B.frequent_item_sets(rows, 10, group_slots).collect()
        assert len(got) == len({tuple(r["items"]) for r in got})
        assert {tuple(r["items"]): r["support"] for r in got} == {s: n for s, n in counts.items() if n >= 10}
        assert all(r["size"] == len(r["items"]) for r in got)


def test_memory_for_frequent_sets_does_not_grow_with_the_baskets():
    """A search reads its baskets as a stream and holds no more than a few groups."""
    pa = pytest.importorskip("pyarrow")
    read, held = [], []

    def batches():
        for group in range(50):
            read.append(group)
            rows = {"begin": [[group + 9]] * 40, "rest": [[3, 2, 1]] * 40}
            yield pa.RecordBatch.from_pydict(rows, pa.schema({c: pa.list_(pa.int32()) for c in rows}))

    found = 0
    for batch in item_sets._search(10, 200)(batches()):
        held.append(len(read))
        found += batch.num_rows
    assert found == 50 * 7
    assert held[0] < 6


def test_frequent_sets_of_empty_input(spark):
    df = spark.createDataFrame([], schema.PURCHASE_SCHEMA)
    assert B.frequent_product_sets(df).count() == 0


def test_pairs_of_a_basket_with_several_hundred_products(spark):
    """A made-up huge basket, ten times at different minutes, among small ones."""
    names = [f"P{i:03d}" for i in range(400)]
    rows = [_row("0000000000", minute, p) for minute in range(10) for p in names]
    rows += [_row("c1", minute, p) for minute in range(5) for p in ("P000", "P001", "rare")]
    pairs = B.frequent_product_pairs(spark.createDataFrame(rows, schema.PURCHASE_SCHEMA), 10)
    assert pairs.count() == 400 * 399 // 2
    top = pairs.orderBy(F.desc("support")).first()
    assert tuple(top) == ("P000", "P001", 15)

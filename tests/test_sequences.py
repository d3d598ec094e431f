"""Purchase sequences against a plain search on small made-up histories."""

from __future__ import annotations

import datetime
import itertools
import random

import pytest

from tillroll.plans import sequences


def made_up_histories(customers=14):
    rng = random.Random(5)
    return {
        f"c{c}": [set(rng.sample("abcd", rng.randint(1, 2))) for _ in range(rng.randint(2, 7))]
        for c in range(customers)
    }


def follows(baskets, steps):
    at = 0
    for basket in baskets:
        if at < len(steps) and set(steps[at]) <= basket:
            at += 1
    return at == len(steps)


def all_sequences(histories, min_support):
    """Grows each frequent sequence by every possible step."""
    steps = [s for n in (1, 2) for s in itertools.combinations("abcd", n)]
    found, grown = {}, [()]
    while grown:
        longer = [begin + (s,) for begin in grown for s in steps]
        support = {q: sum(follows(b, q) for b in histories.values()) for q in longer}
        grown = [q for q in longer if support[q] >= min_support]
        found |= {q: support[q] for q in grown}
    return found


@pytest.mark.parametrize("long_history", [100, 4])
def test_sequences_equal_a_plain_search(spark, long_history):
    """With ``long_history`` of 4, some customers are followed with joins."""
    histories = made_up_histories()
    start = datetime.datetime(2024, 1, 1)
    rows = [
        (c, start + datetime.timedelta(days=day), product)
        for c, baskets in histories.items()
        for day, basket in enumerate(baskets)
        for product in [*basket, *basket]
    ]
    rows.append(("nobody", None, "a"))
    purchases = spark.createDataFrame(rows, "customer_id string, txn_ts timestamp_ntz, product_id string")
    found = sequences.frequent_purchase_sequences(purchases, 0.3, 2, long_history).collect()
    got = {tuple(tuple(s) for s in r.steps): r.support for r in found}
    assert len(got) == len(found) and all(r.length == len(r.steps) for r in found)
    assert got == all_sequences(histories, 5)
    assert any(len(q) > 2 for q in got)


def test_no_purchases(spark):
    purchases = spark.createDataFrame([], "customer_id string, txn_ts timestamp_ntz, product_id string")
    assert sequences.frequent_purchase_sequences(purchases).count() == 0

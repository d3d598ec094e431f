"""Product recommendations on made-up customers with known tastes and on stored purchases."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll import schema
from tillroll.plans import recommendations as R
from tillroll.sources.tables import read_purchases


def made_up_purchases(spark, customers=300):
    """Customers of five tastes; everybody also buys some of the same best sellers."""
    rng = random.Random(21)
    rows = []
    for c in range(customers):
        own = [f"t{c % 5}-{i}" for i in range(20)]
        for product in rng.sample(own, 9) + rng.sample([f"best-{i}" for i in range(12)], 6):
            ts = datetime.datetime(2024, 1, 1) + datetime.timedelta(hours=rng.randint(0, 5000))
            rows.append((ts, f"{c:010d}x", "A", "A", "1", product, 1, 5, 10))
    return spark.createDataFrame(rows, schema.PURCHASE_SCHEMA)


def test_recommendations_beat_best_sellers(spark):
    train, last = R.split_last_products(made_up_purchases(spark))
    last = last.where(F.col("product_id").startswith("t"))
    found = R.product_recommendations(train)
    bought = R.bought_products(train)
    popular = R._best_sellers(bought, found.limit(0), R.RECOMMENDED)
    assert R.hit_rate(found, last) > 2 * R.hit_rate(popular, last)


def check_lists(purchases, found, k=R.RECOMMENDED):
    bought = R.bought_products(purchases)
    assert found.join(bought, ["customer_id", "product_id"], "left_semi").count() == 0
    assert found.where(F.col("customer_id") == R.WALK_IN).count() == 0
    assert found.select("customer_id", "product_id").distinct().count() == found.count()
    products = bought.select("product_id").distinct().count()
    lists = found.groupBy("customer_id").agg(F.count("*").alias("n"), F.max("rank").alias("last"))
    wanted = bought.groupBy("customer_id").agg(F.least(F.lit(k), products - F.count("*")).alias("wanted"))
    wrong = wanted.where("wanted > 0").join(lists, "customer_id", "full")
    assert wrong.where("n IS NULL OR wanted IS NULL OR n <> wanted OR last <> wanted").count() == 0


def test_every_customer_gets_new_products(spark, small_dir):
    purchases = read_purchases(spark, small_dir)
    check_lists(purchases, R.product_recommendations(purchases))


def test_customers_with_little_left_to_buy(spark):
    """Made-up purchases: one customer has bought all, one nearly all, one shares nothing."""
    rows = [("all", p) for p in "abcdef"] + [("most", p) for p in "abcd"] + [("new", "z"), (R.WALK_IN, "y"), ("all", "z")]
    purchases = spark.createDataFrame(
        [(None, c, None, None, None, p, 1, 1, 1) for c, p in rows], schema.PURCHASE_SCHEMA
    )
    found = R.product_recommendations(purchases, k=4)
    check_lists(purchases, found, k=4)
    assert {r.product_id for r in found.where("customer_id = 'most'").collect()} == {"e", "f", "z"}
    assert R.product_recommendations(purchases.limit(0)).count() == 0


def expected_lists(purchases, k):
    """Related products of each customer, found with plain loops over few purchases."""
    taken = defaultdict(list)
    for row in sorted(R.bought_products(purchases).collect(), key=lambda r: (r.since, r.product_id)):
        taken[row.customer_id].append(row.product_id)
    buyers = Counter(p for products in taken.values() for p in products)
    together = defaultdict(Counter)
    for products in taken.values():
        for i, p in enumerate(products):
            for other in products[i + 1 : i + 1 + R.WINDOW]:
                together[p][other] += 1
                together[other][p] += 1
    lists = {}
    for customer, products in taken.items():
        scores = Counter()
        for p in products:
            best = sorted(((n, other) for other, n in together[p].items()), reverse=True)[: R.RELATED]
            for n, other in best:
                scores[other] += n / (buyers[p] + R.SHRINKAGE)
        new = sorted((round(-s, 9) for p, s in scores.items() if p not in products))[:k]
        lists[customer] = [-s for s in new]
    return lists


def test_common_and_rare_products_count_alike(spark):
    """Scores are the same whether relations are sent to every task, joined, or some of each."""
    purchases = made_up_purchases(spark, 60)
    wanted = expected_lists(purchases, 5)
    for common in (0, 20, 1000):
        lists = defaultdict(list)
        for row in R.product_recommendations(purchases, 5, common).orderBy("customer_id", "rank").collect():
            lists[row.customer_id].append(round(row.score, 9))
        assert lists == wanted


def test_neighbours_of_a_popular_product_are_added_up_in_parts(monkeypatch):
    pa = pytest.importorskip("pyarrow")
    monkeypatch.setattr(R, "_SLOTS", 10)
    rows = [(1, [2, 3])] * 30 + [(1, [3])] * 5 + [(4, [1])] * 3
    batches = [
        pa.RecordBatch.from_arrays(
            [pa.array([n for n, _ in part], pa.int32()), pa.array([near for _, near in part], pa.list_(pa.int32()))],
            ["number", "near"],
        )
        for part in (rows[i : i + 7] for i in range(0, len(rows), 7))
    ]
    found = [row for batch in R._most_frequent(2)(iter(batches)) for row in batch.to_pylist()]
    assert found == [
        {"number": 1, "others": [3, 2], "together": [35, 30]},
        {"number": 4, "others": [1], "together": [3]},
    ]

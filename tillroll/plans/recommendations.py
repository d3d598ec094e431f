"""Product recommendations: what customers with similar purchases buy.

Two products are related when customers buy them near each other: each product that a
customer takes up is paired with the next ``WINDOW`` products new to the same customer. So
the pairs grow with the purchases and not with the square of a customer's products. A
product is recommended for all products of a customer that it is related to.

Products are numbered, and tasks count and add up in arrays of these numbers. What the most
bought products are related to is sent to every task; only rarer ones are joined.

Customers with too few related products get the best sellers that they have not bought.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.ranking import with_position
from tillroll.operators.rows import top_k
from tillroll.plans.models import WALK_IN
from tillroll.session import stored_copy
from tillroll.sources.tables import read_purchases

RECOMMENDED = 10
WINDOW = 20
RELATED = 50  # products kept for each product
SHRINKAGE = 5.0  # buyers that a relation needs before it counts for half
COMMON = 50_000  # most bought products, whose relations every task holds
_SLOTS = 1_000_000  # numbers that a task adds up at once
_NUMBERS = pa.list_(pa.field("element", pa.int32()))


def bought_products(purchases: DataFrame) -> DataFrame:
    """``customer_id``, ``product_id`` and ``since``, the first purchase moment (null if none
    is readable), without the walk-in account, which is many customers."""
    rows = purchases.where((F.col("customer_id") != WALK_IN) & F.col("product_id").isNotNull())
    return rows.groupBy("customer_id", "product_id").agg(F.min("txn_ts").alias("since"))


def _numbered(bought: DataFrame) -> DataFrame:
    """Each product's ``buyers``, its ``place`` among the most bought ones and its ``number``
    in the order of product ids."""
    products = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    products = with_position(products, [F.desc("buyers"), F.desc("product_id")], "place")
    products = with_position(products, [F.col("product_id")], "number")
    return products.withColumn("number", F.col("number").cast("int"))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of all ranges, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
    return pa.ListArray.from_arrays(ends, values.astype(np.int32), type=_NUMBERS)


def _neighbours(window: int):
    """For each product of a customer those taken up up to ``window`` products before or after."""

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            products = batch.column("products").flatten().to_numpy()
            sizes = batch.column("products").value_lengths().to_numpy().astype(np.int64)
            ends = np.repeat(np.cumsum(sizes), sizes)
            starts = ends - np.repeat(sizes, sizes)
            step = _SLOTS // (2 * window + 1) + 1
            for a in range(0, len(products), step):
                at = np.arange(a, min(a + step, len(products)))
                first = np.maximum(starts[at], at - window)
                near = np.minimum(ends[at], at + window + 1) - first
                places = _ranges(first, near)
                near_by = products[places[places != np.repeat(at, near)]]
                yield pa.RecordBatch.from_arrays([pa.array(products[at]), _lists(near_by, near - 1)], ["number", "near"])

    return neighbours


def _most_frequent(related: int):
    """The ``related`` most frequent neighbours of each product, from rows sorted by product."""

    def add_up(pairs: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        found, at = np.unique(np.concatenate(pairs), return_inverse=True)
        return found, np.bincount(at, np.concatenate(counts), len(found)).astype(np.int64)

    def best(pairs: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        pairs, counts = pairs[::-1], counts[::-1]  # of equally frequent ones the last id wins
        order = np.lexsort((-counts, pairs >> 32))
        number, first, sizes = np.unique(pairs[order] >> 32, return_index=True, return_counts=True)
        sizes = np.minimum(sizes, related)
        kept = order[_ranges(first, sizes)]
        columns = [_lists(pairs[kept] & 0xFFFFFFFF, sizes), _lists(counts[kept], sizes)]
        return pa.RecordBatch.from_arrays([pa.array(number.astype(np.int32)), *columns], ["number", "others", "together"])

    def most_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, waiting = [], [], 0
        for batch in batches:
            number = batch.column("number").to_numpy().astype(np.int64)
            near = batch.column("near")
            pairs.append((np.repeat(number, near.value_lengths().to_numpy()) << 32) | near.flatten().to_numpy())
            counts.append(np.ones(len(pairs[-1]), np.int64))
            waiting += len(pairs[-1])
            if waiting > max(_SLOTS, len(pairs[0])):
                found, n = add_up(pairs, counts)
                # The last product may go on in the next batch.
                last = np.searchsorted(found, found[-1] >> 32 << 32)
                if last:
                    yield best(found[:last], n[:last])
                pairs, counts, waiting = [found[last:]], [n[last:]], 0
        if any(map(len, pairs)):
            yield best(*add_up(pairs, counts))

    return most_frequent


def related_products(
    histories: DataFrame, products: DataFrame, window: int = WINDOW, related: int = RELATED
) -> DataFrame:
    """For each product the ``related`` most related ones: ``number``, ``place``, ``others`` and
    ``relations``, the shares of its buyers who took up the others around the same time, held
    back where there are few buyers."""
    partitions = int(histories.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = histories.select("products").mapInArrow(_neighbours(window), "number int, near array<int>")
    near = near.repartition(partitions, "number").sortWithinPartitions("number")
    found = near.mapInArrow(_most_frequent(related), "number int, others array<int>, together array<int>")
    relations = F.transform("together", lambda n: n / (F.col("buyers") + SHRINKAGE))
    return found.join(products, "number").select("number", "place", "others", relations.alias("relations"))


def _add_up(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    products, at = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
    return products, np.bincount(at, np.concatenate([f[1] for f in found]), len(products))


def _recommend(common: Broadcast, k: int):
    """The ``k`` best products for each customer, from rows sorted by customer: one with the
    customer's products, and one with the relations of each that is not common."""

    def relations_of(bought: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        numbers, starts, others, relations = common.value
        for a in range(0, len(bought) if len(numbers) else 0, _SLOTS // RELATED):
            part = bought[a : a + _SLOTS // RELATED]
            at = np.minimum(np.searchsorted(numbers, part), len(numbers) - 1)
            at = at[numbers[at] == part]
            places = _ranges(starts[at], starts[at + 1] - starts[at])
            yield others[places], relations[places]

    def best(rows: Iterator[tuple]) -> tuple[np.ndarray, np.ndarray]:
        found, slots, had = [(np.empty(0, np.int32), np.empty(0))], 0, np.empty(0, np.int32)
        for _, bought, others, relations in rows:
            if bought is not None:
                had = bought
            for part in [(others, relations)] if bought is None else relations_of(bought):
                found.append(part)
                slots += len(part[0])
                if slots > max(_SLOTS, len(found[0][0])):
                    found, slots = [_add_up(found)], 0
        products, scores = _add_up(found)
        new = ~np.isin(products, had)
        products, scores = products[new], scores[new]
        if len(scores) > k:
            high = scores >= np.partition(scores, -k)[-k]
            products, scores = products[high], scores[high]
        order = np.lexsort((products, scores))[::-1][:k]
        return products[order], scores[order]

    def recommend(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(f.itertuples(index=False, name=None) for f in frames)
        lists = []
        for customer, group in groupby(rows, key=itemgetter(0)):
            products, scores = best(group)
            lists.append((customer, products, scores))
            if len(lists) == 10_000:
                yield pd.DataFrame(lists, columns=["customer_id", "numbers", "scores"])
                lists = []
        yield pd.DataFrame(lists, columns=["customer_id", "numbers", "scores"])

    return recommend


def _common_relations(related: DataFrame, common: int) -> Broadcast:
    """Relations of the ``common`` most bought products: their numbers, rising, where the
    relations of each start, and the other products and relations of all."""
    found = related.where(F.col("place") < common).select("number", "others", "relations").toArrow()
    found = found.sort_by("number")
    starts = np.append(0, np.cumsum(pc.list_value_length(found["others"]).to_numpy())).astype(np.int64)
    others, relations = (pc.list_flatten(found[name]).to_numpy() for name in ("others", "relations"))
    return related.sparkSession.sparkContext.broadcast((found["number"].to_numpy(), starts, others, relations))


def product_recommendations(purchases: DataFrame, k: int = RECOMMENDED, common: int = COMMON) -> DataFrame:
    """Up to ``k`` products for each customer that the customer has not bought, best first.

    Columns: customer_id, rank, product_id, score, related (false for a best seller that
    fills up the list). Every customer but the walk-in account has ``k`` rows, unless fewer
    products are left to buy. ``common`` decides only how relations reach the customers.
    """
    bought = stored_copy(bought_products(purchases), "bought-products")
    products = stored_copy(_numbered(bought), "numbered-products")
    in_order = F.array_sort(F.collect_list(F.struct("since", "number")))
    histories = bought.join(products, "product_id").groupBy("customer_id").agg(in_order.alias("taken_up"))
    histories = stored_copy(histories.select("customer_id", F.col("taken_up.number").alias("products")), "histories")
    related = stored_copy(related_products(histories, products), "related-products")

    rare = related.where(F.col("place") >= common).select("number", "others", "relations")
    rare = histories.select("customer_id", F.explode("products").alias("number")).join(rare, "number")
    rows = histories.unionByName(rare.drop("number"), allowMissingColumns=True)
    partitions = int(purchases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(partitions, "customer_id").sortWithinPartitions("customer_id")
    best = rows.mapInPandas(
        _recommend(_common_relations(related, common), k),
        "customer_id string, numbers array<int>, scores array<double>",
    )
    best = best.select("customer_id", "scores", F.posexplode("numbers").alias("at", "number"))
    best = best.join(products, "number").select(
        "customer_id",
        (F.col("at") + 1).alias("rank"),
        "product_id",
        F.col("scores")[F.col("at")].alias("score"),
        F.lit(True).alias("related"),
    )
    best = stored_copy(best, "related-recommendations")
    return best.union(_best_sellers(bought, best, k))


COLUMNS = ["customer_id", "rank", "product_id", "score", "related"]


def _best_sellers(bought: DataFrame, best: DataFrame, k: int) -> DataFrame:
    """Best sellers that fill up the lists of customers with fewer than ``k`` rows in ``best``.

    Among the first ``k`` + n best sellers are always ``k`` that a customer with n products,
    recommended ones included, does not have.
    """
    sellers = bought.groupBy("product_id").agg(F.count("*").alias("buyers"))
    sellers = with_position(sellers, [F.desc("buyers"), F.desc("product_id")])
    listed = best.groupBy("customer_id").agg(F.count("*").alias("listed"))
    short = bought.groupBy("customer_id").agg(F.count("*").alias("products"))
    short = short.join(listed, "customer_id", "left").withColumn("listed", F.coalesce("listed", F.lit(0)))
    short = short.where(F.col("listed") < k)
    places = F.sequence(F.lit(0), F.col("products") + k - 1)
    had = bought.select("customer_id", "product_id").union(best.select("customer_id", "product_id"))
    more = (
        short.select("customer_id", "listed", F.explode(places).alias("position"))
        .join(sellers, "position")
        .join(had, ["customer_id", "product_id"], "left_anti")
    )
    more = top_k(more, [F.col("position")], k, within=["customer_id"], rank_col="place")
    more = more.withColumn("rank", (F.col("place") + F.col("listed")).cast("int")).where(F.col("rank") <= k)
    return more.select("customer_id", "rank", "product_id", F.lit(0.0).alias("score"), F.lit(False).alias("related"))


def product_recommendations_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_recommendations(read_purchases(spark, data_dir))


def split_last_products(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Purchases without each customer's latest new product, and these products
    (``customer_id``, ``product_id``), to measure recommendations on what came next."""
    bought = bought_products(purchases).where("since IS NOT NULL")
    last = top_k(bought, [F.desc("since"), F.desc("product_id")], 1, within=["customer_id"])
    last = last.select("customer_id", "product_id")
    return purchases.join(last, ["customer_id", "product_id"], "left_anti").select(*purchases.columns), last


def hit_rate(recommended: DataFrame, wanted: DataFrame) -> float:
    """The share of ``wanted`` products among those recommended to the same customer, over
    customers with recommendations."""
    asked = wanted.join(recommended.select("customer_id").distinct(), "customer_id", "left_semi")
    hits = asked.join(recommended, ["customer_id", "product_id"], "left_semi").count()
    return hits / max(asked.count(), 1)

"""Basket analytics: basket summaries, sizes, frequent product sets and rules.

A basket is the set of purchase rows sharing one customer id and one moment.

Frequent product sets are searched in one group per product, of baskets cut to the products
more frequent than it; large groups are divided further. So no step pairs up every two
products of a basket, and no task's memory grows with the purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.item_sets import frequent_item_sets
from tillroll.operators.rows import require
from tillroll.session import stored_copy
from tillroll.sources.tables import read_purchases

MIN_SUPPORT = 10
BASKET_KEYS = ["customer_id", "txn_ts"]


def basket_summary(purchases: DataFrame) -> DataFrame:
    """One row per basket: rows (copies included), distinct products, units and
    sales (sums of non-null values; null when all are null)."""
    return (
        require(purchases, ["customer_id", "txn_ts", "product_id"])
        .groupBy(*BASKET_KEYS)
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("product_id").alias("product_count"),
            F.sum("qty").alias("total_qty"),
            F.sum("sales").alias("total_sales"),
        )
    )


def basket_summary_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_summary(read_purchases(spark, data_dir))


BASKET_SUMMARY_SQL = """
SELECT customer_id, txn_ts, count(*) AS line_count, count(DISTINCT product_id) AS product_count,
       CAST(sum(qty) AS BIGINT) AS total_qty, CAST(sum(sales) AS BIGINT) AS total_sales
FROM retail_txn WHERE customer_id IS NOT NULL AND txn_ts IS NOT NULL AND product_id IS NOT NULL
GROUP BY customer_id, txn_ts
"""


def basket_size_distribution(purchases: DataFrame) -> DataFrame:
    """How many baskets have each number of rows."""
    sizes = (
        require(purchases, BASKET_KEYS)
        .groupBy(*BASKET_KEYS)
        .agg(F.count(F.lit(1)).alias("basket_lines"))
    )
    return sizes.groupBy("basket_lines").agg(F.count(F.lit(1)).alias("baskets"))


def basket_size_distribution_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return basket_size_distribution(read_purchases(spark, data_dir))


BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT basket_lines, count(*) AS baskets FROM (
  SELECT count(*) AS basket_lines FROM retail_txn
  WHERE customer_id IS NOT NULL AND txn_ts IS NOT NULL GROUP BY customer_id, txn_ts
) GROUP BY basket_lines
"""


def basket_item_sets(purchases: DataFrame) -> DataFrame:
    """Each basket's distinct products as a sorted array, column ``items``.

    Purchases of the walk-in account at the same second form one basket, so the
    largest baskets grow slowly with the data (38 products in 300,000 rows).
    """
    return (
        require(purchases, ["customer_id", "txn_ts", "product_id"])
        .groupBy(*BASKET_KEYS)
        .agg(F.array_sort(F.collect_set("product_id")).alias("items"))
    )


def frequent_product_sets(purchases: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Every non-empty product set found in at least ``min_support`` baskets."""
    return frequent_item_sets(basket_item_sets(purchases), min_support)


def frequent_product_sets_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_product_sets(read_purchases(spark, data_dir))


def _singles_and_pairs(
    purchases: DataFrame, min_support: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Products per basket, and the frequent products and pairs with their basket counts.

    A pair is never more frequent than its products, so infrequent products leave the
    baskets before any pair is formed. Pairs are counted within each task before the
    shuffle.
    """
    items = require(purchases, ["customer_id", "txn_ts", "product_id"])
    items = stored_copy(items.select(*BASKET_KEYS, "product_id").distinct(), "basket-products")
    singles = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("support"))
    singles = stored_copy(singles.where(F.col("support") >= min_support), "frequent-products")
    baskets = (
        items.join(singles.select("product_id"), "product_id", "left_semi")
        .groupBy(*BASKET_KEYS)
        .agg(F.array_sort(F.collect_list("product_id")).alias("items"))
        .where(F.size("items") > 1)
    )
    firsts = baskets.select("items", F.posexplode("items").alias("at", "product_a"))
    pairs = (
        firsts.select("product_a", F.explode(F.expr("slice(items, at + 2, size(items))")).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("support"))
        .where(F.col("support") >= min_support)
    )
    return items, singles, pairs


def frequent_product_pairs(purchases: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Pairs of different products (a < b as text) bought together in at least
    ``min_support`` baskets, with their basket count."""
    return _singles_and_pairs(purchases, min_support)[2]


def frequent_product_pairs_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_product_pairs(read_purchases(spark, data_dir))


_BASKET_ITEMS_SQL = """
bi AS (
  SELECT DISTINCT customer_id, txn_ts, product_id FROM retail_txn
  WHERE customer_id IS NOT NULL AND txn_ts IS NOT NULL AND product_id IS NOT NULL
)"""

FREQUENT_PRODUCT_PAIRS_SQL = f"""
WITH {_BASKET_ITEMS_SQL}
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS support
FROM bi a JOIN bi b ON a.customer_id = b.customer_id AND a.txn_ts = b.txn_ts AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 10
"""


def product_pair_rules(purchases: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Rules 'buyers of A also buy B' for product pairs found together in at least
    ``min_support`` baskets, both directions, with support, confidence
    (support / baskets with A) and lift (confidence / share of baskets with B).

    Every product of a frequent pair is itself frequent, so the join partners are
    exact counts.
    """
    items, singles, pairs = _singles_and_pairs(purchases, min_support)
    n = items.select(*BASKET_KEYS).distinct().count()
    singles = singles.toDF("product", "baskets_with")
    pairs = stored_copy(pairs.toDF("a", "b", "support"), "frequent-pairs")
    both_ways = pairs.select(
        F.col("a").alias("antecedent"), F.col("b").alias("consequent"), "support"
    ).unionByName(
        pairs.select(F.col("b").alias("antecedent"), F.col("a").alias("consequent"), "support")
    )
    ante = singles.select(F.col("product").alias("antecedent"), F.col("baskets_with").alias("_na"))
    cons = singles.select(F.col("product").alias("consequent"), F.col("baskets_with").alias("_nc"))
    rules = both_ways.join(ante, "antecedent").join(cons, "consequent")
    confidence = F.col("support").cast("double") / F.col("_na")
    return rules.select(
        "antecedent",
        "consequent",
        "support",
        confidence.alias("confidence"),
        (confidence / (F.col("_nc").cast("double") / F.lit(n))).alias("lift"),
    )


def product_pair_rules_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_pair_rules(read_purchases(spark, data_dir))


PRODUCT_PAIR_RULES_SQL = f"""
WITH {_BASKET_ITEMS_SQL},
n AS (SELECT count(*) AS baskets FROM (SELECT DISTINCT customer_id, txn_ts FROM bi)),
single AS (SELECT product_id, count(*) AS c FROM bi GROUP BY product_id),
pair AS (
  SELECT a.product_id AS antecedent, b.product_id AS consequent, count(*) AS support
  FROM bi a JOIN bi b ON a.customer_id = b.customer_id AND a.txn_ts = b.txn_ts AND a.product_id <> b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 10
)
SELECT p.antecedent, p.consequent, p.support,
       CAST(p.support AS DOUBLE) / sa.c AS confidence,
       (CAST(p.support AS DOUBLE) / sa.c) / (CAST(sc.c AS DOUBLE) / n.baskets) AS lift
FROM pair p JOIN single sa ON sa.product_id = p.antecedent JOIN single sc ON sc.product_id = p.consequent, n
"""

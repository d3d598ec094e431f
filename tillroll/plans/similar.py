"""Members who buy nearly the same products, such as one person with two cards.

Two members are compared only when they agree on a few MinHash values of their products, so
the work follows the number of alike members and not of all pairs. Members with exactly the
same products are compared as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import stored_copy
from tillroll.sources.tables import read_table

MEMBER_TABLE = "member_txn"
MIN_PRODUCTS = 5
MIN_SIMILARITY = 0.5
# Members agree on one MinHash value as often as they are similar. With 60 keys of 4 values,
# 98% of the pairs at a similarity of 0.5 share a key, and 12% of those at 0.2.
KEYS = 60
VALUES_PER_KEY = 4


def member_products(purchases: DataFrame, min_products: int = MIN_PRODUCTS) -> DataFrame:
    """``customer_id`` and ``products``, the sorted distinct products, of members with enough."""
    bought = purchases.select("customer_id", "product_id").where("product_id IS NOT NULL").distinct()
    members = bought.groupBy("customer_id").agg(F.array_sort(F.collect_list("product_id")).alias("products"))
    return members.where((F.size("products") >= min_products) & F.col("customer_id").isNotNull())


def _with_keys(sets: DataFrame) -> DataFrame:
    """One row for each of the ``KEYS`` keys of a product set."""

    def least_hash(seed):
        return F.array_min(F.transform("products", lambda product: F.xxhash64(seed, product)))

    def key(number):
        values = [least_hash(number * VALUES_PER_KEY + i) for i in range(VALUES_PER_KEY)]
        return F.xxhash64(number, *values)

    keys = F.transform(F.sequence(F.lit(0), F.lit(KEYS - 1)), key)
    return sets.select("set_id", F.size("products").alias("n"), F.explode(keys).alias("key"))


def similar_members(purchases: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Pairs of members whose products overlap by ``min_similarity`` (shared products among
    all products of the two) or more.

    Columns: customer_a, customer_b (a < b as text), shared_products, similarity. Values are
    exact. About 2% of the pairs just at 0.5 can be missing, fewer of more similar ones.
    """
    members = stored_copy(member_products(purchases), "member-products")
    sets = members.groupBy("products").agg(F.min("customer_id").alias("set_id"))
    sets = stored_copy(sets, "product-sets")
    keyed = stored_copy(_with_keys(sets), "product-set-keys")
    left, right = keyed.toDF("set_a", "n_a", "key"), keyed.toDF("set_b", "n_b", "key")
    alike_in_size = F.least("n_a", "n_b") >= min_similarity * F.greatest("n_a", "n_b")
    pairs = left.join(right, "key").where((F.col("set_a") < F.col("set_b")) & alike_in_size)
    pairs = pairs.select("set_a", "set_b").distinct()
    pairs = pairs.join(sets.toDF("products_a", "set_a"), "set_a").join(sets.toDF("products_b", "set_b"), "set_b")
    shared = F.size(F.array_intersect("products_a", "products_b"))
    either = F.size("products_a") + F.size("products_b") - shared
    pairs = pairs.select("set_a", "set_b", shared.alias("shared"), either.alias("either"))
    same = sets.select("set_id", "set_id", F.size("products"), F.size("products"))
    pairs = pairs.where(F.col("shared") >= min_similarity * F.col("either")).union(same)

    of_set = stored_copy(members.join(sets, "products").select("set_id", "customer_id"), "members-of-sets")
    found = pairs.join(of_set.toDF("set_a", "one"), "set_a").join(of_set.toDF("set_b", "other"), "set_b")
    # Within one set each pair comes up twice; keep it once.
    found = found.where((F.col("set_a") != F.col("set_b")) | (F.col("one") < F.col("other")))
    return found.select(
        F.least("one", "other").alias("customer_a"),
        F.greatest("one", "other").alias("customer_b"),
        F.col("shared").cast("bigint").alias("shared_products"),
        (F.col("shared") / F.col("either")).alias("similarity"),
    )


def similar_members_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_members(read_table(spark, data_dir, MEMBER_TABLE))


# Every pair of members with a product in common, without MinHash.
SIMILAR_MEMBERS_SQL = """
WITH bought AS (SELECT DISTINCT customer_id, product_id FROM member_txn),
sizes AS (SELECT customer_id, count(*) AS n FROM bought GROUP BY customer_id HAVING count(*) >= 5),
pairs AS (
  SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, count(*) AS shared_products
  FROM bought a JOIN bought b ON a.product_id = b.product_id AND a.customer_id < b.customer_id
  GROUP BY 1, 2
)
SELECT customer_a, customer_b, shared_products,
       CAST(shared_products AS DOUBLE) / (x.n + y.n - shared_products) AS similarity
FROM pairs JOIN sizes x ON x.customer_id = customer_a JOIN sizes y ON y.customer_id = customer_b
WHERE 2 * shared_products >= x.n + y.n - shared_products
"""

"""Product sequences that many customers' baskets follow: what they buy first and what they
come back for.

Spark ML's PrefixSpan finds the sequences. It holds each customer's baskets in one row, which
suits people but not an account that many share. The customers with the most baskets are
therefore left out of the search, which looks for rarer sequences instead, and each sequence
found is then followed through their baskets with joins. The counts are the same, as long as
those left out alone can't make a sequence frequent; so they are at most half as many as that.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import with_position
from tillroll.operators.rows import require
from tillroll.session import stored_copy
from tillroll.sources.tables import read_purchases

MIN_SHARE = 0.02
MIN_CUSTOMERS = 10
LONG_HISTORY = 2000  # baskets above which a customer can be left out of the search
NO_LIMIT = 2**31 - 1


def _search(bought: DataFrame, min_support: int) -> DataFrame:
    """``steps`` and ``freq`` of all sequences that ``min_support`` customers follow."""
    baskets = bought.groupBy("customer_id", "txn_ts").agg(F.collect_list("product_id").alias("items"))
    in_order = F.array_sort(F.collect_list(F.struct("txn_ts", "items")))
    histories = baskets.groupBy("customer_id").agg(in_order.alias("baskets"))
    histories = stored_copy(histories.select(F.col("baskets.items").alias("sequence")), "basket-histories")
    customers = histories.count()
    if customers < min_support:
        return bought.sparkSession.createDataFrame([], "steps array<array<string>>, freq bigint")
    # Half a customer of slack keeps rounding from raising the threshold.
    search = PrefixSpan(minSupport=(min_support - 0.5) / customers, maxPatternLength=NO_LIMIT)
    found = search.findFrequentSequentialPatterns(histories).where(F.col("freq") >= min_support)
    return found.select(F.transform("sequence", lambda step: F.array_sort(step)).alias("steps"), "freq")


def followers(bought: DataFrame, sequences: DataFrame) -> DataFrame:
    """``steps`` and ``customer_id`` for each customer in ``bought`` who follows a sequence.

    ``sequences`` must also hold the beginnings of each sequence. A customer follows a sequence
    if its last step comes after the earliest moment at which the steps before it are complete.
    """
    last = F.element_at("steps", -1)
    sets = sequences.select(last.alias("step")).distinct()
    parts = sets.select("step", F.explode("step").alias("product_id"))
    moments = bought.join(parts, "product_id").groupBy("customer_id", "step", "txn_ts").agg(F.count("*").alias("n"))
    moments = stored_copy(moments.where(F.col("n") == F.size("step")).drop("n"), "step-moments")
    first = moments.groupBy("customer_id", "step").agg(F.min("txn_ts").alias("done_at"))
    single = sequences.where(F.size("steps") == 1).select("steps", last.alias("step"))
    done = first.join(single, "step").select("steps", "customer_id", "done_at")
    done = stored_copy(done, "followed-sequences")
    found = done
    later = Window.partitionBy("customer_id", "step").orderBy(F.desc("at"), "asks")
    later = later.rowsBetween(Window.unboundedPreceding, 0)
    for length in range(2, (sequences.agg(F.max(F.size("steps"))).first()[0] or 0) + 1):
        longer = sequences.where(F.size("steps") == length)
        longer = longer.select(F.slice("steps", 1, length - 1).alias("begin"), "steps", last.alias("step"))
        asked = done.withColumnRenamed("steps", "begin").join(longer, "begin")
        asked = asked.select("customer_id", "step", F.col("done_at").alias("at"), "steps", F.lit(0).alias("asks"))
        no_steps = F.lit(None).cast("array<array<string>>")
        given = moments.select("customer_id", "step", F.col("txn_ts"), no_steps, F.lit(1))
        # From the latest moment backwards, the last one passed is the next one in time.
        moment = F.when(F.col("asks") == 1, F.col("at"))
        rows = asked.union(given).withColumn("done_at", F.last(moment, ignorenulls=True).over(later))
        rows = rows.where("asks = 0 AND done_at IS NOT NULL").select("steps", "customer_id", "done_at")
        done = stored_copy(rows, "followed-sequences")
        found = found.union(done)
    return found.select("steps", "customer_id")


def frequent_purchase_sequences(
    purchases: DataFrame,
    min_share: float = MIN_SHARE,
    min_customers: int = MIN_CUSTOMERS,
    long_history: int = LONG_HISTORY,
) -> DataFrame:
    """Every sequence of product sets that at least ``min_share`` of all customers with a
    basket follow, and at least ``min_customers``: ``steps``, ``length``, ``support``.

    A basket is what a customer buys at one moment. A customer follows a sequence if
    different baskets, one after the other but not always adjacent, contain its steps.
    """
    bought = require(purchases, ["customer_id", "txn_ts", "product_id"])
    bought = stored_copy(bought.select("customer_id", "txn_ts", "product_id").distinct(), "products-by-moment")
    customers = bought.select("customer_id").distinct().count()
    min_support = max(min_customers, math.ceil(min_share * customers))
    buyers = bought.select("product_id", "customer_id").distinct().groupBy("product_id").count()
    # A sequence is never more frequent than its products.
    bought = bought.join(buyers.where(F.col("count") >= min_support), "product_id", "left_semi")
    bought = stored_copy(bought, "frequent-products-by-moment")
    long = bought.groupBy("customer_id").agg(F.count_distinct("txn_ts").alias("baskets"))
    long = with_position(long.where(F.col("baskets") > long_history), [F.desc("baskets"), F.col("customer_id")])
    long = stored_copy(long.where(F.col("position") < min_support // 2).select("customer_id"), "long-histories")
    found = _search(bought.join(long, "customer_id", "left_anti"), min_support - long.count())
    found = stored_copy(found, "sequences")
    more = followers(bought.join(long, "customer_id", "left_semi"), found.select("steps"))
    support = found.union(more.groupBy("steps").count()).groupBy("steps").agg(F.sum("freq").alias("support"))
    support = support.where(F.col("support") >= min_support)
    return support.select("steps", F.size("steps").cast("int").alias("length"), "support")


def frequent_purchase_sequences_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_purchase_sequences(read_purchases(spark, data_dir))

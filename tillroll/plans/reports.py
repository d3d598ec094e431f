"""The ten classic purchase reports and their legacy-compatible variants.

Each report takes typed purchase rows (see :mod:`tillroll.schema`) and ignores a
row only when a column that the report uses is null; repeated rows all count.
Sums are 64-bit and never wrap.

Default reports give the evident intent: true division, true weekdays, and tied
totals kept as separate rows. The ``*_compat`` variants reproduce what the legacy
MapReduce reports printed: truncated integer ratios, weekdays of the date moved to
January, one row kept per distinct measure, and age codes outside A-I merged into
one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schema
from tillroll.functions import calendar, codes
from tillroll.operators.rows import grouped, keep_one, require, row_tie_break, top_k
from tillroll.sources.tables import read_code_lists, read_purchases

TOP_PRODUCTS_K = 10
TOP_PER_AGE_K = 5
TOP_RECORDS_K = 5


# --- Units and sales per customer -------------------------------------------


def customer_totals(purchases: DataFrame, mask: bool = False) -> DataFrame:
    """Units and sales per customer id (exact text; the empty string is a customer).

    Partial aggregation sums each map task's rows before the shuffle, so a walk-in
    account holding a tenth of all rows ships one partial row per task. ``mask``
    drops bad rows after grouping instead of before (see
    :func:`tillroll.operators.rows.grouped`); use it over freshly parsed text.
    """
    return grouped(
        purchases,
        ["customer_id", "qty", "sales"],
        {"customer_id": F.col("customer_id")},
        {"total_qty": F.col("qty"), "total_sales": F.col("sales")},
        mask=mask,
    )


def customer_totals_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_totals(read_purchases(spark, data_dir))


CUSTOMER_TOTALS_SQL = """
SELECT customer_id, CAST(sum(qty) AS BIGINT) AS total_qty, CAST(sum(sales) AS BIGINT) AS total_sales
FROM retail_txn
WHERE customer_id IS NOT NULL AND qty IS NOT NULL AND sales IS NOT NULL
GROUP BY customer_id
"""


# --- Units and sales per month name -----------------------------------------


def monthly_sales(purchases: DataFrame, mask: bool = False) -> DataFrame:
    """Units and sales per English month name; the same month of all years merges."""
    return grouped(
        purchases,
        ["txn_ts", "qty", "sales"],
        {"month_name": calendar.month_name(F.col("txn_ts"))},
        {"total_qty": F.col("qty"), "total_sales": F.col("sales")},
        mask=mask,
    )


def monthly_sales_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_sales(read_purchases(spark, data_dir))


MONTHLY_SALES_SQL = """
SELECT monthname(txn_ts) AS month_name, CAST(sum(qty) AS BIGINT) AS total_qty,
       CAST(sum(sales) AS BIGINT) AS total_sales
FROM retail_txn
WHERE txn_ts IS NOT NULL AND qty IS NOT NULL AND sales IS NOT NULL
GROUP BY 1
"""


# --- Sales per weekday -------------------------------------------------------


def weekday_sales(purchases: DataFrame, mask: bool = False) -> DataFrame:
    """Sales per weekday name of the true date, ascending by total then name."""
    return grouped(
        purchases,
        ["txn_ts", "sales"],
        {"weekday_name": calendar.weekday_name(F.col("txn_ts"))},
        {"total_sales": F.col("sales")},
        mask=mask,
    ).orderBy("total_sales", "weekday_name")


def weekday_sales_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_sales(read_purchases(spark, data_dir))


WEEKDAY_SALES_SQL = """
SELECT dayname(txn_ts) AS weekday_name, CAST(sum(sales) AS BIGINT) AS total_sales
FROM retail_txn
WHERE txn_ts IS NOT NULL AND sales IS NOT NULL
GROUP BY 1
ORDER BY total_sales, weekday_name
"""


def weekday_sales_compat(purchases: DataFrame) -> DataFrame:
    """Legacy weekday report: each date moved to January of its year, and one
    weekday (the greatest name) kept per distinct total, ascending by total."""
    per_label = (
        require(purchases, ["txn_ts", "sales"])
        .groupBy(calendar.january_weekday_name(F.col("txn_ts")).alias("weekday_name"))
        .agg(F.sum("sales").alias("total_sales"))
    )
    return (
        per_label.groupBy("total_sales")
        .agg(F.max("weekday_name").alias("weekday_name"))
        .select("weekday_name", "total_sales")
        .orderBy("total_sales")
    )


def weekday_sales_compat_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_sales_compat(read_purchases(spark, data_dir))


WEEKDAY_SALES_COMPAT_SQL = """
WITH per_label AS (
  SELECT dayname(make_date(year(txn_ts), 1, day(txn_ts))) AS weekday_name,
         CAST(sum(sales) AS BIGINT) AS total_sales
  FROM retail_txn
  WHERE txn_ts IS NOT NULL AND sales IS NOT NULL
  GROUP BY 1
)
SELECT max(weekday_name) AS weekday_name, total_sales
FROM per_label GROUP BY total_sales ORDER BY total_sales
"""


# --- Lines and customers per area --------------------------------------------


def area_counts(purchases: DataFrame, mask: bool = False) -> DataFrame:
    """Rows and distinct customers per exact area value ('E', 'E ' and 'e' differ).

    The distinct count is planned in two steps (first on (area, customer), then
    per area), so a hot area never gathers its customer ids in one task.
    """
    return grouped(
        purchases,
        ["area", "customer_id"],
        {"area": F.col("area")},
        line_count="line_count",
        distinct={"customer_count": F.col("customer_id")},
        mask=mask,
    )


def area_counts_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_counts(read_purchases(spark, data_dir))


AREA_COUNTS_SQL = """
SELECT area, count(*) AS line_count, count(DISTINCT customer_id) AS customer_count
FROM retail_txn WHERE area IS NOT NULL AND customer_id IS NOT NULL
GROUP BY area
"""


# --- Cost per unit -----------------------------------------------------------


def _product_cost_sums(purchases: DataFrame, mask: bool = False) -> DataFrame:
    return grouped(
        purchases,
        ["product_id", "qty", "cost"],
        {"product_id": F.col("product_id")},
        {"total_cost": F.col("cost"), "total_qty": F.col("qty")},
        mask=mask,
    )


def product_unit_cost(purchases: DataFrame, mask: bool = False) -> DataFrame:
    """Quantity-weighted cost per unit: sum(cost) / sum(qty), null when sum(qty) is 0.

    Returns take part in both sums; this is not the mean of per-row ratios.
    """
    return _product_cost_sums(purchases, mask).select(
        "product_id",
        F.try_divide(F.col("total_cost").cast("double"), F.col("total_qty")).alias("unit_cost"),
    )


def product_unit_cost_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_unit_cost(read_purchases(spark, data_dir))


PRODUCT_UNIT_COST_SQL = """
SELECT product_id,
       CASE WHEN sum(qty) <> 0 THEN CAST(sum(cost) AS DOUBLE) / CAST(sum(qty) AS DOUBLE) END AS unit_cost
FROM retail_txn WHERE product_id IS NOT NULL AND qty IS NOT NULL AND cost IS NOT NULL
GROUP BY product_id
"""


def product_unit_cost_compat(purchases: DataFrame) -> DataFrame:
    """Legacy cost per unit: integer division truncated toward zero, as a double."""
    return _product_cost_sums(purchases).select(
        "product_id",
        F.expr("CAST(total_cost div nullif(total_qty, 0) AS DOUBLE)").alias("unit_cost"),
    )


def product_unit_cost_compat_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_unit_cost_compat(read_purchases(spark, data_dir))


PRODUCT_UNIT_COST_COMPAT_SQL = """
SELECT product_id,
       CAST(CAST(sum(cost) AS BIGINT) // nullif(CAST(sum(qty) AS BIGINT), 0) AS DOUBLE) AS unit_cost
FROM retail_txn WHERE product_id IS NOT NULL AND qty IS NOT NULL AND cost IS NOT NULL
GROUP BY product_id
"""


# --- Profit and markup per product -------------------------------------------


def _product_margin_sums(purchases: DataFrame, mask: bool = False) -> DataFrame:
    return grouped(
        purchases,
        ["product_id", "qty", "cost", "sales"],
        {"product_id": F.col("product_id")},
        {"total_sales": F.col("sales"), "total_cost": F.col("cost"), "total_qty": F.col("qty")},
        mask=mask,
    ).withColumn("profit", F.col("total_sales") - F.col("total_cost"))


def product_margin(purchases: DataFrame, mask: bool = False) -> DataFrame:
    """Profit, markup on cost (profit * 100 / cost) and units per product.

    Markup is null when total cost is 0. Ordered by markup ascending (nulls last),
    then product id; equal markups keep all their products.
    """
    return (
        _product_margin_sums(purchases, mask)
        .select(
            "product_id",
            "profit",
            F.try_divide(F.col("profit").cast("double") * 100, F.col("total_cost")).alias(
                "margin_pct"
            ),
            "total_qty",
        )
        .orderBy(F.col("margin_pct").asc_nulls_last(), "product_id")
    )


def product_margin_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_margin(read_purchases(spark, data_dir))


PRODUCT_MARGIN_SQL = """
WITH s AS (
  SELECT product_id, CAST(sum(sales) AS BIGINT) AS ts, CAST(sum(cost) AS BIGINT) AS tc,
         CAST(sum(qty) AS BIGINT) AS total_qty
  FROM retail_txn
  WHERE product_id IS NOT NULL AND qty IS NOT NULL AND cost IS NOT NULL AND sales IS NOT NULL
  GROUP BY product_id
)
SELECT product_id, ts - tc AS profit,
       CASE WHEN tc <> 0 THEN CAST(ts - tc AS DOUBLE) * 100 / CAST(tc AS DOUBLE) END AS margin_pct,
       total_qty
FROM s ORDER BY margin_pct ASC NULLS LAST, product_id
"""


def product_margin_compat(purchases: DataFrame) -> DataFrame:
    """Legacy margin: truncated integer markup, profit * 100 when cost is 0, and
    one product (the greatest id) kept per distinct markup, ascending."""
    sums = _product_margin_sums(purchases).withColumn(
        "margin_pct",
        F.expr(
            "CAST(CASE WHEN total_cost <> 0 THEN (profit * 100) div total_cost "
            "ELSE profit * 100 END AS DOUBLE)"
        ),
    )
    return (
        keep_one(sums, ["margin_pct"], [F.col("product_id").desc()])
        .select("product_id", "profit", "margin_pct", "total_qty")
        .orderBy("margin_pct")
    )


def product_margin_compat_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_margin_compat(read_purchases(spark, data_dir))


PRODUCT_MARGIN_COMPAT_SQL = """
WITH s AS (
  SELECT product_id, CAST(sum(sales) AS BIGINT) - CAST(sum(cost) AS BIGINT) AS profit,
         CAST(sum(cost) AS BIGINT) AS tc, CAST(sum(qty) AS BIGINT) AS total_qty
  FROM retail_txn
  WHERE product_id IS NOT NULL AND qty IS NOT NULL AND cost IS NOT NULL AND sales IS NOT NULL
  GROUP BY product_id
), m AS (
  SELECT product_id, profit, total_qty,
         CAST(CASE WHEN tc <> 0 THEN (profit * 100) // tc ELSE profit * 100 END AS DOUBLE) AS margin_pct
  FROM s
), r AS (
  SELECT *, row_number() OVER (PARTITION BY margin_pct ORDER BY product_id DESC) AS rn FROM m
)
SELECT product_id, profit, margin_pct, total_qty FROM r WHERE rn = 1 ORDER BY margin_pct
"""


# --- Best-selling products ---------------------------------------------------


def _product_sales(purchases: DataFrame, mask: bool = False) -> DataFrame:
    return grouped(
        purchases,
        ["product_id", "sales"],
        {"product_id": F.col("product_id")},
        {"total_sales": F.col("sales")},
        mask=mask,
    )


def top_products(purchases: DataFrame, k: int = TOP_PRODUCTS_K, mask: bool = False) -> DataFrame:
    """The ``k`` products with the greatest total sales; a tie at the cut goes to
    the greater product id. Planned as a bounded TakeOrderedAndProject."""
    return top_k(
        _product_sales(purchases, mask),
        [F.col("total_sales").desc(), F.col("product_id").desc()],
        k,
    )


def top_products_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products(read_purchases(spark, data_dir))


TOP_PRODUCTS_SQL = """
SELECT product_id, CAST(sum(sales) AS BIGINT) AS total_sales
FROM retail_txn WHERE product_id IS NOT NULL AND sales IS NOT NULL
GROUP BY product_id ORDER BY total_sales DESC, product_id DESC LIMIT 10
"""


def top_products_compat(purchases: DataFrame, k: int = TOP_PRODUCTS_K) -> DataFrame:
    """Legacy top products: one product (the greatest id) per distinct total,
    chosen before the limit, then the ``k`` greatest totals."""
    one_per_total = (
        _product_sales(purchases)
        .groupBy("total_sales")
        .agg(F.max("product_id").alias("product_id"))
    )
    return top_k(one_per_total, [F.col("total_sales").desc()], k).select(
        "product_id", "total_sales"
    )


def top_products_compat_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_compat(read_purchases(spark, data_dir))


TOP_PRODUCTS_COMPAT_SQL = """
WITH p AS (
  SELECT product_id, CAST(sum(sales) AS BIGINT) AS total_sales
  FROM retail_txn WHERE product_id IS NOT NULL AND sales IS NOT NULL GROUP BY product_id
)
SELECT max(product_id) AS product_id, total_sales FROM p
GROUP BY total_sales ORDER BY total_sales DESC LIMIT 10
"""


def top_products_by_age(
    purchases: DataFrame, k: int = TOP_PER_AGE_K, mask: bool = False
) -> DataFrame:
    """The ``k`` best-selling products within each age code.

    The code is trimmed with case kept ('G ' joins 'G'; 'g' stays apart) and
    every code is ranked on its own. Sales are summed per (code, product) before
    ranking, so a hot code costs one row per product, not one per purchase.
    """
    sums = grouped(
        purchases,
        ["age_group", "product_id", "sales"],
        {"age_group": codes.trimmed_code(F.col("age_group")), "product_id": F.col("product_id")},
        {"total_sales": F.col("sales")},
        mask=mask,
    )
    return top_k(
        sums, [F.col("total_sales").desc(), F.col("product_id").desc()], k, within=["age_group"]
    )


def top_products_by_age_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_by_age(read_purchases(spark, data_dir))


TOP_PRODUCTS_BY_AGE_SQL = """
WITH s AS (
  SELECT trim(age_group) AS age_group, product_id, CAST(sum(sales) AS BIGINT) AS total_sales
  FROM retail_txn WHERE age_group IS NOT NULL AND product_id IS NOT NULL AND sales IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY age_group ORDER BY total_sales DESC, product_id DESC) AS rn
  FROM s
)
SELECT age_group, product_id, total_sales FROM r WHERE rn <= 5
"""


def top_products_by_age_compat(
    purchases: DataFrame, code_lists: DataFrame, k: int = TOP_PER_AGE_K
) -> DataFrame:
    """Legacy top products per age bucket.

    The trimmed code picks a bucket from the age code list (0-8 for A-I, the
    catch-all for every other value, so J, K and 'g' share it). Sales are summed
    per (bucket, product) and labelled with the greatest raw code seen; within a
    bucket one product (the greatest id) is kept per distinct total before the
    ``k`` greatest totals are taken.
    """
    rows = codes.assign_bucket(
        require(purchases, ["age_group", "product_id", "sales"]),
        "age_group",
        code_lists,
        schema.AGE_LIST,
    )
    sums = rows.groupBy("bucket", "product_id").agg(
        F.max("age_group").alias("age_group"), F.sum("sales").alias("total_sales")
    )
    one_per_total = keep_one(sums, ["bucket", "total_sales"], [F.col("product_id").desc()])
    return top_k(one_per_total, [F.col("total_sales").desc()], k, within=["bucket"]).select(
        "bucket", "product_id", "age_group", "total_sales"
    )


def top_products_by_age_compat_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_by_age_compat(
        read_purchases(spark, data_dir), read_code_lists(spark, data_dir)
    )


TOP_PRODUCTS_BY_AGE_COMPAT_SQL = """
WITH rows AS (
  SELECT t.age_group, t.product_id, t.sales,
         coalesce(c.bucket, (SELECT bucket FROM code_lists WHERE list_name = 'age_group' AND catch_all)) AS bucket
  FROM retail_txn t
  LEFT JOIN code_lists c
    ON c.list_name = 'age_group' AND NOT c.catch_all AND c.code = trim(t.age_group)
  WHERE t.age_group IS NOT NULL AND t.product_id IS NOT NULL AND t.sales IS NOT NULL
), s AS (
  SELECT bucket, product_id, max(age_group) AS age_group, CAST(sum(sales) AS BIGINT) AS total_sales
  FROM rows GROUP BY bucket, product_id
), one AS (
  SELECT *, row_number() OVER (PARTITION BY bucket, total_sales ORDER BY product_id DESC) AS rn1 FROM s
), r AS (
  SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY total_sales DESC) AS rn FROM one WHERE rn1 = 1
)
SELECT CAST(bucket AS INTEGER) AS bucket, product_id, age_group, total_sales FROM r WHERE rn <= 5
"""


# --- Whole records -----------------------------------------------------------


def top_transaction(purchases: DataFrame) -> DataFrame:
    """The one purchase row with the greatest sales, ties broken by the nine
    columns in table order, each descending with nulls last."""
    rows = require(purchases, ["sales"]).select(*schema.PURCHASE_COLUMNS)
    return top_k(rows, [F.col("sales").desc(), *row_tie_break()], 1)


def top_transaction_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_transaction(read_purchases(spark, data_dir))


_ROW_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in schema.PURCHASE_COLUMNS)

TOP_TRANSACTION_SQL = f"""
SELECT * FROM retail_txn WHERE sales IS NOT NULL
ORDER BY sales DESC, {_ROW_ORDER_SQL} LIMIT 1
"""


def top_records_by_key(
    purchases: DataFrame, key: str = "age_group", k: int = TOP_RECORDS_K
) -> DataFrame:
    """One whole row for each of the ``k`` greatest distinct values of ``key``.

    Values compare as exact text in byte order (so 'k' > 'K' > ' K'); a numeric
    key orders numerically. For each value the row kept is the first in the
    row tie-break order. The greatest row per value is found with a ``max`` of a
    struct, which aggregates partially on the map side, so a value held by a
    third of all rows still ships one row per task.
    """
    rows = require(purchases, [key]).select(*schema.PURCHASE_COLUMNS)
    # Struct order compares fields left to right with nulls lowest, so the max
    # is the first row under "each column descending, nulls last".
    best = rows.groupBy(F.col(key).alias("_key")).agg(
        F.max(F.struct(*schema.PURCHASE_COLUMNS)).alias("_row")
    )
    return top_k(best, [F.col("_key").desc()], k).select("_row.*")


def top_records_by_key_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_records_by_key(read_purchases(spark, data_dir))


TOP_RECORDS_BY_KEY_SQL = f"""
WITH keys AS (
  SELECT DISTINCT age_group FROM retail_txn WHERE age_group IS NOT NULL
  ORDER BY age_group DESC LIMIT 5
), r AS (
  SELECT *, row_number() OVER (PARTITION BY age_group ORDER BY {_ROW_ORDER_SQL}) AS rn
  FROM retail_txn WHERE age_group IN (SELECT age_group FROM keys)
)
SELECT {", ".join(schema.PURCHASE_COLUMNS)} FROM r WHERE rn = 1
"""

"""Product and code-group analytics: trends, prices, returns, classes, losses,
best sellers per group and sales by age and area code.

Every report sums to one row per product (or per product and period) with
partial aggregation before ranking or windowing, so a product holding a large
share of all rows still costs one shuffled row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schema
from tillroll.functions import calendar, codes
from tillroll.operators.ranking import with_position
from tillroll.operators.rows import require, top_k
from tillroll.sources.tables import read_purchases

TOP_PER_GROUP_K = 5
CLASS_A_SHARE = 0.8
CLASS_B_SHARE = 0.95


def product_month_over_month(purchases: DataFrame) -> DataFrame:
    """Sales per product and month, the previous calendar month's sales and the
    percentage change (null when there is no previous month or it is 0)."""
    monthly = (
        require(purchases, ["product_id", "txn_ts", "sales"])
        .groupBy(
            "product_id",
            calendar.year_of(F.col("txn_ts")).alias("year"),
            calendar.month_of(F.col("txn_ts")).alias("month"),
        )
        .agg(F.sum("sales").alias("total_sales"))
        .withColumn("_m", F.col("year") * 12 + F.col("month") - 1)
    )
    prior = Window.partitionBy("product_id").orderBy("_m")
    prev_m = F.lag("_m").over(prior)
    prev_total = F.lag("total_sales").over(prior)
    out = monthly.withColumn(
        "prev_sales", F.when(prev_m == F.col("_m") - 1, prev_total)
    )
    return out.select(
        "product_id",
        "year",
        "month",
        "total_sales",
        "prev_sales",
        F.when(
            F.col("prev_sales") != 0,
            (F.col("total_sales") - F.col("prev_sales")).cast("double") * 100 / F.col("prev_sales"),
        ).alias("change_pct"),
    )


def product_month_over_month_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_month_over_month(read_purchases(spark, data_dir))


PRODUCT_MONTH_OVER_MONTH_SQL = """
WITH m AS (
  SELECT product_id, CAST(year(txn_ts) AS INTEGER) AS year, CAST(month(txn_ts) AS INTEGER) AS month,
         CAST(sum(sales) AS BIGINT) AS total_sales
  FROM retail_txn WHERE product_id IS NOT NULL AND txn_ts IS NOT NULL AND sales IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT a.product_id, a.year, a.month, a.total_sales, b.total_sales AS prev_sales,
       CASE WHEN b.total_sales <> 0
            THEN CAST(a.total_sales - b.total_sales AS DOUBLE) * 100 / CAST(b.total_sales AS DOUBLE) END
         AS change_pct
FROM m a LEFT JOIN m b
  ON a.product_id = b.product_id AND a.year * 12 + a.month - 1 = b.year * 12 + b.month
"""


def product_unit_price_stats(purchases: DataFrame) -> DataFrame:
    """Least, greatest and mean unit price (sales / qty) over a product's sale
    rows (qty > 0), and their number."""
    rows = require(purchases, ["product_id", "qty", "sales"]).where(F.col("qty") > 0)
    price = F.col("sales").cast("double") / F.col("qty")
    return (
        rows.select("product_id", price.alias("_price"))
        .groupBy("product_id")
        .agg(
            F.min("_price").alias("min_price"),
            F.max("_price").alias("max_price"),
            F.avg("_price").alias("avg_price"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )


def product_unit_price_stats_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_unit_price_stats(read_purchases(spark, data_dir))


PRODUCT_UNIT_PRICE_STATS_SQL = """
SELECT product_id, min(CAST(sales AS DOUBLE) / qty) AS min_price, max(CAST(sales AS DOUBLE) / qty) AS max_price,
       avg(CAST(sales AS DOUBLE) / qty) AS avg_price, count(*) AS line_count
FROM retail_txn WHERE product_id IS NOT NULL AND qty IS NOT NULL AND sales IS NOT NULL AND qty > 0
GROUP BY product_id
"""


def returns_by_product(purchases: DataFrame) -> DataFrame:
    """Per product with returns (qty < 0): returned lines, units and refunds, units
    sold (qty > 0) and the return rate of units."""
    rows = require(purchases, ["product_id", "qty", "sales"])
    is_return = F.col("qty") < 0
    sums = rows.groupBy("product_id").agg(
        F.sum(F.when(is_return, 1).otherwise(0)).cast("bigint").alias("return_lines"),
        (-F.sum(F.when(is_return, F.col("qty")))).alias("returned_units"),
        (-F.sum(F.when(is_return, F.col("sales")))).alias("refunded"),
        F.coalesce(F.sum(F.when(F.col("qty") > 0, F.col("qty"))), F.lit(0))
        .cast("bigint")
        .alias("sold_units"),
    )
    return sums.where(F.col("return_lines") > 0).withColumn(
        "return_rate",
        F.when(
            F.col("sold_units") != 0, F.col("returned_units").cast("double") / F.col("sold_units")
        ),
    )


def returns_by_product_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns_by_product(read_purchases(spark, data_dir))


RETURNS_BY_PRODUCT_SQL = """
WITH s AS (
  SELECT product_id,
         CAST(sum(CASE WHEN qty < 0 THEN 1 ELSE 0 END) AS BIGINT) AS return_lines,
         CAST(-sum(CASE WHEN qty < 0 THEN qty END) AS BIGINT) AS returned_units,
         CAST(-sum(CASE WHEN qty < 0 THEN sales END) AS BIGINT) AS refunded,
         CAST(coalesce(sum(CASE WHEN qty > 0 THEN qty END), 0) AS BIGINT) AS sold_units
  FROM retail_txn WHERE product_id IS NOT NULL AND qty IS NOT NULL AND sales IS NOT NULL
  GROUP BY product_id
)
SELECT *, CASE WHEN sold_units <> 0 THEN CAST(returned_units AS DOUBLE) / sold_units END AS return_rate
FROM s WHERE return_lines > 0
"""


def _product_sales(purchases: DataFrame) -> DataFrame:
    return (
        require(purchases, ["product_id", "sales"])
        .groupBy("product_id")
        .agg(F.sum("sales").alias("total_sales"))
    )


def product_abc_classes(purchases: DataFrame) -> DataFrame:
    """Products ranked by sales (ties by id) and classed A, B or C by the share of
    all sales held by the products strictly before them: A below 80%, B below
    95%, C otherwise (C for all when the grand total is not positive).

    Ranks and running sums come from a range-partitioned sort with per-slice
    offsets, so no single task ever holds the whole product list.
    """
    ranked = with_position(
        _product_sales(purchases),
        [F.col("total_sales").desc(), F.col("product_id").asc()],
        position_col="_pos",
        running_sum="total_sales",
        sum_before_col="_before",
        grand_sum_col="_grand",
    )
    share = F.col("_before").cast("double") / F.col("_grand")
    abc = (
        F.when(F.col("_grand") <= 0, "C")
        .when(share < CLASS_A_SHARE, "A")
        .when(share < CLASS_B_SHARE, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "total_sales",
        (F.col("_pos") + 1).alias("sales_rank"),
        abc.alias("abc_class"),
    )


def product_abc_classes_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_abc_classes(read_purchases(spark, data_dir))


PRODUCT_ABC_CLASSES_SQL = """
WITH t AS (
  SELECT product_id, CAST(sum(sales) AS BIGINT) AS total_sales
  FROM retail_txn WHERE product_id IS NOT NULL AND sales IS NOT NULL GROUP BY product_id
), r AS (
  SELECT product_id, total_sales,
         row_number() OVER (ORDER BY total_sales DESC, product_id) AS sales_rank,
         coalesce(sum(total_sales) OVER (ORDER BY total_sales DESC, product_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
         sum(total_sales) OVER () AS grand
  FROM t
)
SELECT product_id, total_sales, CAST(sales_rank AS BIGINT) AS sales_rank,
       CASE WHEN grand <= 0 THEN 'C'
            WHEN CAST(before AS DOUBLE) / CAST(grand AS DOUBLE) < 0.8 THEN 'A'
            WHEN CAST(before AS DOUBLE) / CAST(grand AS DOUBLE) < 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM r
"""


def loss_making_products(purchases: DataFrame) -> DataFrame:
    """Products whose total cost exceeds their total sales, with the loss."""
    sums = (
        require(purchases, ["product_id", "cost", "sales"])
        .groupBy("product_id")
        .agg(F.sum("sales").alias("total_sales"), F.sum("cost").alias("total_cost"))
    )
    return sums.where(F.col("total_cost") > F.col("total_sales")).withColumn(
        "loss", F.col("total_cost") - F.col("total_sales")
    )


def loss_making_products_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return loss_making_products(read_purchases(spark, data_dir))


LOSS_MAKING_PRODUCTS_SQL = """
WITH s AS (
  SELECT product_id, CAST(sum(sales) AS BIGINT) AS total_sales, CAST(sum(cost) AS BIGINT) AS total_cost
  FROM retail_txn WHERE product_id IS NOT NULL AND cost IS NOT NULL AND sales IS NOT NULL
  GROUP BY product_id
)
SELECT product_id, total_sales, total_cost, total_cost - total_sales AS loss FROM s
WHERE total_cost > total_sales
"""


def loss_lines(purchases: DataFrame) -> DataFrame:
    """Every sale row (qty > 0) whose cost exceeds its sales, with the loss;
    copies in the input give as many output rows. A filter and a projection,
    so it streams through the scan with no shuffle."""
    rows = require(purchases, ["qty", "cost", "sales"])
    return rows.where((F.col("qty") > 0) & (F.col("cost") > F.col("sales"))).select(
        *schema.PURCHASE_COLUMNS, (F.col("cost") - F.col("sales")).alias("loss")
    )


def loss_lines_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return loss_lines(read_purchases(spark, data_dir))


LOSS_LINES_SQL = f"""
SELECT {", ".join(schema.PURCHASE_COLUMNS)}, cost - sales AS loss FROM retail_txn
WHERE qty IS NOT NULL AND cost IS NOT NULL AND sales IS NOT NULL AND qty > 0 AND cost > sales
"""


def top_products_by_area(purchases: DataFrame, k: int = TOP_PER_GROUP_K) -> DataFrame:
    """The ``k`` best-selling products in each trimmed area code, ranked 1..k."""
    sums = (
        require(purchases, ["area", "product_id", "sales"])
        .groupBy(codes.trimmed_code(F.col("area")).alias("area"), "product_id")
        .agg(F.sum("sales").alias("total_sales"))
    )
    best = top_k(
        sums,
        [F.col("total_sales").desc(), F.col("product_id").desc()],
        k,
        within=["area"],
        rank_col="rank",
    )
    return best.select("area", "rank", "product_id", "total_sales")


def top_products_by_area_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_by_area(read_purchases(spark, data_dir))


TOP_PRODUCTS_BY_AREA_SQL = """
WITH s AS (
  SELECT trim(area) AS area, product_id, CAST(sum(sales) AS BIGINT) AS total_sales
  FROM retail_txn WHERE area IS NOT NULL AND product_id IS NOT NULL AND sales IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY area ORDER BY total_sales DESC, product_id DESC) AS rn FROM s
)
SELECT area, CAST(rn AS INTEGER) AS rank, product_id, total_sales FROM r WHERE rn <= 5
"""


def top_products_by_month(purchases: DataFrame, k: int = TOP_PER_GROUP_K) -> DataFrame:
    """The ``k`` best-selling products in each calendar (year, month), ranked."""
    sums = (
        require(purchases, ["txn_ts", "product_id", "sales"])
        .groupBy(
            calendar.year_of(F.col("txn_ts")).alias("year"),
            calendar.month_of(F.col("txn_ts")).alias("month"),
            "product_id",
        )
        .agg(F.sum("sales").alias("total_sales"))
    )
    best = top_k(
        sums,
        [F.col("total_sales").desc(), F.col("product_id").desc()],
        k,
        within=["year", "month"],
        rank_col="rank",
    )
    return best.select("year", "month", "rank", "product_id", "total_sales")


def top_products_by_month_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_by_month(read_purchases(spark, data_dir))


TOP_PRODUCTS_BY_MONTH_SQL = """
WITH s AS (
  SELECT CAST(year(txn_ts) AS INTEGER) AS year, CAST(month(txn_ts) AS INTEGER) AS month, product_id,
         CAST(sum(sales) AS BIGINT) AS total_sales
  FROM retail_txn WHERE txn_ts IS NOT NULL AND product_id IS NOT NULL AND sales IS NOT NULL
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY total_sales DESC, product_id DESC) AS rn
  FROM s
)
SELECT year, month, CAST(rn AS INTEGER) AS rank, product_id, total_sales FROM r WHERE rn <= 5
"""


def field_4_totals(purchases: DataFrame) -> DataFrame:
    """Units, sales and distinct products per exact product class code (field 4)."""
    return (
        require(purchases, ["field_4", "qty", "sales"])
        .groupBy("field_4")
        .agg(
            F.sum("qty").alias("total_qty"),
            F.sum("sales").alias("total_sales"),
            F.count_distinct("product_id").alias("product_count"),
        )
    )


def field_4_totals_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return field_4_totals(read_purchases(spark, data_dir))


FIELD_4_TOTALS_SQL = """
SELECT field_4, CAST(sum(qty) AS BIGINT) AS total_qty, CAST(sum(sales) AS BIGINT) AS total_sales,
       count(DISTINCT product_id) AS product_count
FROM retail_txn WHERE field_4 IS NOT NULL AND qty IS NOT NULL AND sales IS NOT NULL
GROUP BY field_4
"""


# --- Age and area codes --------------------------------------------------------


def age_group_monthly_margin(purchases: DataFrame) -> DataFrame:
    """Sales, cost, profit and markup per (trimmed age code, year, month)."""
    sums = (
        require(purchases, ["age_group", "txn_ts", "cost", "sales"])
        .groupBy(
            codes.trimmed_code(F.col("age_group")).alias("age_group"),
            calendar.year_of(F.col("txn_ts")).alias("year"),
            calendar.month_of(F.col("txn_ts")).alias("month"),
        )
        .agg(F.sum("sales").alias("total_sales"), F.sum("cost").alias("total_cost"))
    )
    profit = F.col("total_sales") - F.col("total_cost")
    return sums.select(
        "age_group",
        "year",
        "month",
        "total_sales",
        "total_cost",
        profit.alias("profit"),
        F.when(F.col("total_cost") != 0, profit.cast("double") * 100 / F.col("total_cost")).alias(
            "margin_pct"
        ),
    )


def age_group_monthly_margin_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_group_monthly_margin(read_purchases(spark, data_dir))


AGE_GROUP_MONTHLY_MARGIN_SQL = """
WITH s AS (
  SELECT trim(age_group) AS age_group, CAST(year(txn_ts) AS INTEGER) AS year,
         CAST(month(txn_ts) AS INTEGER) AS month,
         CAST(sum(sales) AS BIGINT) AS total_sales, CAST(sum(cost) AS BIGINT) AS total_cost
  FROM retail_txn
  WHERE age_group IS NOT NULL AND txn_ts IS NOT NULL AND cost IS NOT NULL AND sales IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT age_group, year, month, total_sales, total_cost, total_sales - total_cost AS profit,
       CASE WHEN total_cost <> 0
            THEN CAST(total_sales - total_cost AS DOUBLE) * 100 / CAST(total_cost AS DOUBLE) END AS margin_pct
FROM s
"""


def _age_area_sums(purchases: DataFrame) -> DataFrame:
    return (
        require(purchases, ["age_group", "area", "sales"])
        .groupBy(
            codes.trimmed_code(F.col("age_group")).alias("age_group"),
            codes.trimmed_code(F.col("area")).alias("area"),
        )
        .agg(F.sum("sales").alias("total_sales"), F.count(F.lit(1)).alias("line_count"))
    )


def age_area_cube(purchases: DataFrame) -> DataFrame:
    """Sales and rows for every (age code, area code) pair, per age code, per
    area code and overall (levels 0-3).

    Pairs are summed first; the cube then expands one row per pair, not one
    per purchase.
    """
    cubed = (
        _age_area_sums(purchases)
        .cube("age_group", "area")
        .agg(
            F.sum("total_sales").alias("total_sales"),
            F.sum("line_count").alias("line_count"),
            F.grouping_id().alias("_gid"),
        )
    )
    return cubed.select(
        F.col("_gid").cast("int").alias("level"), "age_group", "area", "total_sales", "line_count"
    )


def age_area_cube_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_area_cube(read_purchases(spark, data_dir))


AGE_AREA_CUBE_SQL = """
WITH r AS (
  SELECT trim(age_group) AS age_group, trim(area) AS area, sales FROM retail_txn
  WHERE age_group IS NOT NULL AND area IS NOT NULL AND sales IS NOT NULL
)
SELECT 0 AS level, age_group, area, CAST(sum(sales) AS BIGINT) AS total_sales, count(*) AS line_count
FROM r GROUP BY age_group, area
UNION ALL SELECT 1, age_group, NULL, CAST(sum(sales) AS BIGINT), count(*) FROM r GROUP BY age_group
UNION ALL SELECT 2, NULL, area, CAST(sum(sales) AS BIGINT), count(*) FROM r GROUP BY area
UNION ALL SELECT 3, NULL, NULL, CAST(sum(sales) AS BIGINT), count(*) FROM r
"""


def age_share_by_area(purchases: DataFrame) -> DataFrame:
    """Each trimmed age code's share (percent) of sales within each trimmed area
    code; null when the area's total is 0."""
    pairs = _age_area_sums(purchases)
    area_total = F.sum("total_sales").over(Window.partitionBy("area"))
    return pairs.select(
        "area",
        "age_group",
        "total_sales",
        F.when(area_total != 0, F.col("total_sales").cast("double") * 100 / area_total).alias(
            "share_pct"
        ),
    )


def age_share_by_area_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_share_by_area(read_purchases(spark, data_dir))


AGE_SHARE_BY_AREA_SQL = """
WITH s AS (
  SELECT trim(area) AS area, trim(age_group) AS age_group, CAST(sum(sales) AS BIGINT) AS total_sales
  FROM retail_txn WHERE age_group IS NOT NULL AND area IS NOT NULL AND sales IS NOT NULL
  GROUP BY 1, 2
)
SELECT area, age_group, total_sales,
       CASE WHEN sum(total_sales) OVER (PARTITION BY area) <> 0
            THEN CAST(total_sales AS DOUBLE) * 100 / CAST(sum(total_sales) OVER (PARTITION BY area) AS DOUBLE)
       END AS share_pct
FROM s
"""


def mispriced_lines(purchases: DataFrame, factor: int = 10) -> DataFrame:
    """Purchase rows whose unit price is at least ``factor`` times the median price of their
    product, or at most that part of it, as a slipped digit makes them.

    The median is exact. It comes from counts per product and price, so a popular
    product is sorted by its different prices, not by its rows.
    """
    rows = require(purchases, ["product_id", "qty", "sales"]).where(F.col("qty") != 0)
    rows = rows.withColumn("unit_price", F.col("sales").cast("double") / F.col("qty"))
    prices = rows.groupBy("product_id", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    product = Window.partitionBy("product_id")
    upto = F.sum("n").over(product.orderBy("unit_price"))
    prices = prices.withColumn("upto", upto).withColumn("total", F.sum("n").over(product))
    medians = prices.groupBy("product_id").agg(
        (
            F.min(F.when(F.expr("upto >= (total + 1) div 2"), F.col("unit_price")))
            + F.min(F.when(F.expr("upto >= total div 2 + 1"), F.col("unit_price")))
        ).alias("two_medians")
    )
    medians = medians.select("product_id", (F.col("two_medians") / 2).alias("median_price"))
    price, median = F.col("unit_price"), F.col("median_price")
    odd = (price >= median * factor) | (price <= median / factor)
    return (
        rows.join(medians.where(median > 0), "product_id")
        .where(odd)
        .select("txn_ts", "customer_id", "product_id", "qty", "sales", "unit_price", "median_price")
    )


def mispriced_lines_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return mispriced_lines(read_purchases(spark, data_dir))


MISPRICED_LINES_SQL = """
WITH p AS (
  SELECT txn_ts, customer_id, product_id, qty, sales, CAST(sales AS DOUBLE) / qty AS unit_price
  FROM retail_txn WHERE qty <> 0 AND sales IS NOT NULL
), m AS (SELECT product_id, median(unit_price) AS median_price FROM p GROUP BY 1)
SELECT txn_ts, customer_id, product_id, qty, sales, unit_price, median_price
FROM p JOIN m USING (product_id)
WHERE median_price > 0 AND (unit_price >= median_price * 10 OR unit_price <= median_price / 10)
"""

"""tillroll: retail purchase analytics on Apache Spark.

The library turns retail purchase lines (typed Parquet rows or raw ``;``-delimited
landing text) into reports: totals per customer, month, weekday and area, product
cost and margin, best sellers overall and per group, basket and cohort analysis,
data-quality audits, approximate sketches, models and streaming aggregates.

Every report is a lazy ``DataFrame -> DataFrame`` function built from Spark's own
DataFrame operations, so Catalyst and adaptive execution plan the work and the same
code runs on a laptop or a cluster.
"""

__all__ = ["schema", "session"]

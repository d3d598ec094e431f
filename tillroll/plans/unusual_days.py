"""Days on which an area sold unusually much or little.

Each area's daily sales are split into a level that moves slowly, a factor for each weekday,
and what the same calendar day brings every year. Medians are used throughout, so unusual days
don't shape the pattern that they are compared with. What is left is judged by its usual size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import codes
from tillroll.operators.rows import require
from tillroll.session import stored_copy
from tillroll.sources.tables import read_purchases

LEVEL_DAYS = 57  # eight weeks around a day, itself included
MIN_DAYS = 57
UNUSUAL = 5.0
LEAST_SHARE = 0.02  # of the usual sales; days with less, or with more returns than sales, count as this
_NORMAL = 1.4826  # median distance from the median, as a standard deviation
_SCHEMA = "area string, day date, total_sales bigint, expected_sales double, deviation double"


def split_pattern(sales: pd.Series) -> tuple[pd.Series, pd.Series]:
    """The expected sales of each day, and the logarithm of the day's share of them.

    ``sales`` has one value for each calendar day. A day's level is the median of the eight
    weeks around it. What all years have in common on a calendar day counts as expected; with
    one year of history nothing does.
    """
    factors = pd.Series(1.0, index=sales.index)
    for _ in range(2):  # the second time the level is free of the weekdays
        level = (sales / factors).rolling(LEVEL_DAYS, center=True, min_periods=LEVEL_DAYS // 2).median()
        level = level.where(level > 0)
        share = (sales / level).groupby(sales.index.dayofweek)
        factors = share.transform("median").clip(lower=LEAST_SHARE)
    usual = level * factors
    left = np.log((sales / usual).clip(lower=LEAST_SHARE))
    of_day = left.groupby([sales.index.month, sales.index.day])
    common = of_day.transform("min").clip(lower=0) + of_day.transform("max").clip(upper=0)
    common = common.where(of_day.transform("count") > 1, 0.0)
    return usual * np.exp(common), left - common


def _judge(last_day: pd.Timestamp):
    def run(history: pd.DataFrame) -> pd.DataFrame:
        days = history.assign(day=pd.to_datetime(history["day"])).set_index("day")["total_sales"]
        sales = days.reindex(pd.date_range(days.index.min(), last_day), fill_value=0)
        out = pd.DataFrame({"area": history["area"].iloc[0], "day": sales.index.date, "total_sales": sales.to_numpy()})
        out["expected_sales"], out["deviation"] = np.nan, np.nan
        if len(sales) >= MIN_DAYS:
            usual, left = split_pattern(sales.astype(float))
            size = _NORMAL * (left - left.median()).abs().median()
            out["expected_sales"] = usual.to_numpy()
            out["deviation"] = (left / size).to_numpy() if size > 0 else np.nan
        return out[out["deviation"].abs() >= UNUSUAL]

    return run


def unusual_sales_days(purchases: DataFrame) -> DataFrame:
    """Unusual days per cleaned area code: ``area``, ``day``, ``total_sales``,
    ``expected_sales`` and ``deviation`` (negative: sold too little), in standard deviations of
    the logarithm, since sales differ by factors and not by amounts.

    Days without a purchase count as zero from the area's first day to the last day of all.
    Areas with less than eight weeks of history, or too few sales to have a pattern, have no
    unusual days. Spark sums the days; one area's days, not its purchases, meet in one task.
    """
    daily = (
        require(purchases, ["area", "txn_ts", "sales"])
        .groupBy(codes.clean_code(F.col("area")).alias("area"), F.to_date("txn_ts").alias("day"))
        .agg(F.sum("sales").alias("total_sales"))
    )
    daily = stored_copy(daily.where("area IS NOT NULL"), "daily-sales")
    last = daily.agg(F.max("day")).first()[0]
    return daily.groupBy("area").applyInPandas(_judge(pd.Timestamp(last)), _SCHEMA)


def unusual_sales_days_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return unusual_sales_days(read_purchases(spark, data_dir))

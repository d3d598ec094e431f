"""Unusual days planted in made-up sales, and spending forecasts on what came next."""

from __future__ import annotations

import datetime

import numpy as np

from tillroll import schema
from tillroll.plans import unusual_days

START = datetime.date(2022, 1, 1)


def purchases_of(spark, rows):
    """Purchases from (day, customer, area, sales)."""
    at = datetime.time(12)
    rows = [(datetime.datetime.combine(d, at), c, "A", a, "1", "P", 1, 1, int(s)) for d, c, a, s in rows]
    return spark.createDataFrame(rows, schema.PURCHASE_SCHEMA)


def test_planted_days_are_found_and_patterns_are_not(spark):
    """Two areas with busy weekends, a summer peak, growth and a feast every 24 December."""
    rng, rows = np.random.default_rng(3), []
    planted = {("A", datetime.date(2022, 5, 4)): 2.5, ("A", datetime.date(2023, 8, 12)): 0.0, ("B", datetime.date(2024, 2, 29)): 2.0}
    for area, size in [("A", 10_000), ("B", 50_000)]:
        for i in range(3 * 365 + 1):
            day = START + datetime.timedelta(days=i)
            usual = size * (1 + i / 1500) * (1.6 if day.weekday() > 4 else 1.0)
            usual *= 1 + 0.4 * np.sin(2 * np.pi * (i - 100) / 365.25)
            usual *= 3 if (day.month, day.day) == (12, 24) else 1
            share = planted.get((area, day), 1.0)
            if share:
                rows.append((day, "c", area, usual * share * rng.normal(1, 0.05)))
    rows += [(START, "c", "small", 5), (START, "c", None, 5)]
    found = unusual_days.unusual_sales_days(purchases_of(spark, rows)).collect()
    assert {(r.area, r.day) for r in found} == set(planted)
    assert all((r.deviation > 0) == (planted[r.area, r.day] > 1) for r in found)


def test_unusual_days_without_purchases(spark):
    assert unusual_days.unusual_sales_days(purchases_of(spark, [])).count() == 0

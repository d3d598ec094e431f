"""Stored reports after refreshes against a full calculation, and the repurchase curve."""

from __future__ import annotations

import datetime
import random

import pytest

from pyspark.sql import functions as F

from tests.compare import duckdb_result
from tillroll import schema
from tillroll.plans import stored_reports as S
from tillroll.session import shared_path
from tillroll.sources.tables import read_lines


def assert_up_to_date(found, data_dir):
    """Exact but for the number of customers, which is within a tenth."""
    got = {(r.report, r.report_key): tuple(r)[2:] for r in found.collect()}
    expected = duckdb_result(S.STORED_REPORTS_SQL, data_dir)
    assert len(got) == len(expected)
    for report, key, *values in expected.itertuples(index=False, name=None):
        own = got[report, None if key != key else key]
        assert list(own[:4]) == values[:4]
        assert abs(own[4] - values[4]) <= 0.1 * values[4]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_refreshed_reports_equal_a_full_calculation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_up_to_date(S.stored_reports_refresh_from_tables(spark, data_dir), data_dir)


def test_days_in_any_order_and_again(spark, small_dir):
    lines, store = read_lines(spark, small_dir), shared_path(spark, "stored-reports-test")
    days = [datetime.date(2024, 5, 1), datetime.date(2023, 2, 3)]
    S.build_store(lines.where(~F.to_date("arrived_at").isin(days)), store)
    for day in [days[1], days[0], days[1], datetime.date(2023, 6, 1)]:  # the last was included
        S.refresh_store(lines, store, day)
    assert_up_to_date(S.read_store(spark, store), small_dir)
    # A delivery that turns out to be incomplete can be replaced.
    S.refresh_store(lines.limit(0), store, days[0])
    count = S.read_store(spark, store).where("report = 'month'").agg(F.sum("line_count")).first()[0]
    S.refresh_store(lines, store, days[0])
    assert S.read_store(spark, store).where("report = 'month'").agg(F.sum("line_count")).first()[0] > count
    with pytest.raises(FileExistsError):
        S.build_store(lines, store)

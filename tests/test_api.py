"""Small user-facing helpers: typed reads of landing text, calendar columns and
report writing."""

from __future__ import annotations

import datetime
import glob
import os

from tillroll import schema
from tillroll.functions.calendar import with_calendar
from tillroll.operators.rows import rejected, require
from tillroll.sources.landing import read_transactions
from tillroll.sources.text_reports import write_report


def _lines(path):
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part) as f:
            out += f.read().splitlines()
    return out


def test_read_transactions_from_text(spark, scratch):
    # Made-up landing text: one good line, one short line, one with a bad number.
    folder = os.path.join(scratch, "api-text")
    os.makedirs(folder)
    with open(os.path.join(folder, "feed.txt"), "w") as f:
        f.write("2024-02-14 10:00:00;0001;A ;B;100;P1;2;5;9\n2024-02-14 10:00:00;0002\nx;0003;A;B;1;P2;1;1;1.5\n")
    rows = read_transactions(spark, folder, keep_raw=True).orderBy("raw").collect()
    assert len(rows) == 3
    good = [r for r in rows if r["customer_id"] == "0001"][0]
    assert good["txn_ts"] == datetime.datetime(2024, 2, 14, 10, 0)
    assert good["age_group"] == "A " and good["sales"] == 9
    assert good["raw"].startswith("2024-02-14 10:00:00;0001")
    df = read_transactions(spark, folder)
    assert df.columns == schema.PURCHASE_COLUMNS
    assert require(df, ["customer_id", "sales"]).count() == 1
    assert rejected(df, ["customer_id", "sales"]).count() == 2


def test_with_calendar(spark):
    df = spark.createDataFrame(
        [(datetime.datetime(2024, 2, 14, 0, 0),)], "txn_ts timestamp_ntz"
    )
    row = with_calendar(df).first()
    assert (row["month_name"], row["weekday_name"]) == ("February", "Wednesday")


def test_write_report_keyed_and_bucketed(spark, scratch):
    df = spark.createDataFrame(
        [("b", 2, 1), ("a", 1, None), ("c", 3, 1)], "k string, v long, bucket int"
    )
    keyed = os.path.join(scratch, "api-keyed")
    write_report(df, keyed, ["v", "bucket"], key="k", order_by=["k"])
    assert _lines(keyed) == ["a\t1,", "b\t2,1", "c\t3,1"]
    bucketed = os.path.join(scratch, "api-bucketed")
    write_report(df.fillna(0, ["bucket"]), bucketed, ["k", "v"], partition_by="bucket", order_by=["v"])
    assert _lines(os.path.join(bucketed, "bucket=1")) == ["b,2", "c,3"]
    assert _lines(os.path.join(bucketed, "bucket=0")) == ["a,1"]

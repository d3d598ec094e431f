"""Golden values on a 13-line fixture, for both the legacy-compatible reports and
the defaults, plus the exact text the report jobs write."""

from __future__ import annotations

import datetime
import glob
import os

import pytest
from tillroll import schema
from tillroll.plans import jobs, landing, legacy
from tillroll.plans import reports as R
from tillroll.sources.tables import read_code_lists
from tillroll.sources.tables import read_code_lists

# Made-up purchase lines for the test. They cover tied totals and margins,
# eviction from every top-k, zero cost, a loss, both catch-all buckets, repeat
# customers, one month in two years and dates outside January.
GOLDEN = """\
2000-11-01 00:00:00;001;A;A;10;P01;2;7;10
2000-11-01 00:00:00;001;A;A;10;P02;1;15;20
2000-12-25 12:30:00;001;A;A;10;P03;3;20;30
2001-01-01 00:00:00;002;A;B;20;P04;1;60;40
2001-01-02 23:59:59;002;A;B;20;P05;5;0;50
2001-02-14 13:00:00;002;A;B;20;P06;2;40;60
2001-02-14 00:00:00;003;B;E;30;P07;1;50;70
2001-02-17 00:00:00;003;B;E;30;P08;4;70;70
2001-11-04 00:00:00;004;C;F;40;P09;3;80;90
2001-01-05 00:00:00;005;D;G;40;P10;1;75;100
2001-01-05 00:00:00;006;J;H;50;P11;2;99;110
2001-01-06 00:00:00;007;K;H;50;P11;1;50;55
2001-01-07 00:00:00;007;K;H;50;P12;6;100;120""".split("\n")


@pytest.fixture(scope="module")
def lines(spark):
    arrived = datetime.datetime(2001, 12, 1)
    rows = [("golden.txt", i + 1, arrived, text) for i, text in enumerate(GOLDEN)]
    return spark.createDataFrame(rows, schema.LINE_SCHEMA)


@pytest.fixture(scope="module")
def purchases(lines):
    return landing.parse_lines(lines).select(*schema.PURCHASE_COLUMNS)


@pytest.fixture(scope="module")
def code_lists(spark, small_dir):
    return read_code_lists(spark, small_dir)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_customer_totals(purchases):
    got = sorted(rows(R.customer_totals(purchases), "customer_id", "total_qty", "total_sales"))
    assert got == [
        ("001", 6, 60), ("002", 8, 150), ("003", 5, 140), ("004", 3, 90),
        ("005", 1, 100), ("006", 2, 110), ("007", 7, 175),
    ]


def test_monthly_sales(purchases):
    got = sorted(rows(R.monthly_sales(purchases), "month_name", "total_qty", "total_sales"))
    assert got == [("December", 3, 30), ("February", 7, 200), ("January", 16, 475), ("November", 6, 120)]


def test_weekday_sales_compat_in_order(purchases):
    got = rows(R.weekday_sales_compat(purchases), "weekday_name", "total_sales")
    assert got == [
        ("Monday", 40), ("Wednesday", 70), ("Tuesday", 80), ("Saturday", 85),
        ("Thursday", 90), ("Friday", 210), ("Sunday", 250),
    ]


def test_weekday_sales_default_in_order(purchases):
    got = rows(R.weekday_sales(purchases), "weekday_name", "total_sales")
    assert got == [
        ("Tuesday", 50), ("Monday", 70), ("Saturday", 125), ("Wednesday", 160),
        ("Friday", 210), ("Sunday", 210),
    ]


def test_area_counts(purchases):
    got = sorted(rows(R.area_counts(purchases), "area", "line_count", "customer_count"))
    assert got == [("A", 3, 1), ("B", 3, 1), ("E", 2, 1), ("F", 1, 1), ("G", 1, 1), ("H", 3, 2)]


def test_unit_cost_compat(purchases):
    got = dict(rows(R.product_unit_cost_compat(purchases), "product_id", "unit_cost"))
    assert got == {
        "P01": 3.0, "P02": 15.0, "P03": 6.0, "P04": 60.0, "P05": 0.0, "P06": 20.0,
        "P07": 50.0, "P08": 17.0, "P09": 26.0, "P10": 75.0, "P11": 49.0, "P12": 16.0,
    }


def test_unit_cost_default(purchases):
    got = dict(rows(R.product_unit_cost(purchases), "product_id", "unit_cost"))
    want = {
        "P01": 3.5, "P02": 15.0, "P03": 20 / 3, "P04": 60.0, "P05": 0.0, "P06": 20.0,
        "P07": 50.0, "P08": 17.5, "P09": 80 / 3, "P10": 75.0, "P11": 149 / 3, "P12": 100 / 6,
    }
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_margin_compat_in_order(purchases):
    got = rows(R.product_margin_compat(purchases), "product_id", "profit", "margin_pct", "total_qty")
    assert got == [
        ("P04", -20, -33.0, 1), ("P08", 0, 0.0, 4), ("P11", 16, 10.0, 3), ("P09", 10, 12.0, 3),
        ("P12", 20, 20.0, 6), ("P10", 25, 33.0, 1), ("P07", 20, 40.0, 1), ("P01", 3, 42.0, 2),
        ("P06", 20, 50.0, 2), ("P05", 50, 5000.0, 5),
    ]


def test_margin_default(purchases):
    got = {r[0]: r[1:] for r in rows(R.product_margin(purchases), "product_id", "profit", "margin_pct")}
    assert len(got) == 12
    assert got["P09"] == (10, pytest.approx(12.5))
    assert got["P04"] == (-20, pytest.approx(-100 / 3))
    assert got["P05"] == (50, None)
    ordered = [r[0] for r in rows(R.product_margin(purchases), "product_id")]
    assert ordered[0] == "P04" and ordered[-1] == "P05"


def test_top_products_compat(purchases):
    got = sorted(rows(R.top_products_compat(purchases), "total_sales", "product_id"))
    assert got == [
        (20, "P02"), (30, "P03"), (40, "P04"), (50, "P05"), (60, "P06"),
        (70, "P08"), (90, "P09"), (100, "P10"), (120, "P12"), (165, "P11"),
    ]


def test_top_products_default_keeps_ties(purchases):
    got = {r[0] for r in rows(R.top_products(purchases), "product_id")}
    assert "P07" in got and "P08" in got and "P02" not in got
    assert len(got) == 10


def test_top_products_by_age_compat(purchases, code_lists):
    got = sorted(
        rows(R.top_products_by_age_compat(purchases, code_lists), "bucket", "product_id", "age_group", "total_sales")
    )
    assert got == [
        (0, "P02", "A", 20), (0, "P03", "A", 30), (0, "P04", "A", 40), (0, "P05", "A", 50),
        (0, "P06", "A", 60), (1, "P08", "B", 70), (2, "P09", "C", 90), (3, "P10", "D", 100),
        (9, "P11", "K", 165), (9, "P12", "K", 120),
    ]


def test_top_products_by_age_default(purchases):
    got = sorted(rows(R.top_products_by_age(purchases), "age_group", "product_id", "total_sales"))
    assert len(got) == 12
    assert ("B", "P07", 70) in got and ("B", "P08", 70) in got
    assert ("J", "P11", 110) in got
    assert ("K", "P11", 55) in got and ("K", "P12", 120) in got


def test_top_transaction_is_line_13(purchases):
    (row,) = R.top_transaction(purchases).collect()
    assert (row["customer_id"], row["product_id"], row["sales"]) == ("007", "P12", 120)


def test_top_records_by_key(purchases):
    got = sorted((r["age_group"], r["product_id"]) for r in R.top_records_by_key(purchases).collect())
    # lines 8, 9, 10, 11 and 13
    assert got == [("B", "P08"), ("C", "P09"), ("D", "P10"), ("J", "P11"), ("K", "P12")]


# --- Written text reports ------------------------------------------------------------


def _written(path):
    out = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part) as f:
            out += f.read().splitlines()
    return out


def _run(spark, lines, name, scratch, code_lists_dir=None):
    src = os.path.join(scratch, f"golden-{name}.parquet")
    if not os.path.exists(src):
        lines.write.parquet(src)
    out = os.path.join(scratch, f"golden-out-{name}")
    code_lists = os.path.join(code_lists_dir, "code_lists.parquet") if code_lists_dir else None
    rejected = jobs.run_job(spark, name, src, out, code_lists)
    return out, rejected


def test_keyed_customer_report(spark, lines, scratch):
    out, rejected = _run(spark, lines, "customer_totals", scratch)
    assert rejected == 0
    assert _written(out) == [
        "001\t6,60", "002\t8,150", "003\t5,140", "004\t3,90", "005\t1,100", "006\t2,110", "007\t7,175",
    ]


def test_keyed_month_report_is_alphabetical(spark, lines, scratch):
    out, _ = _run(spark, lines, "monthly_sales", scratch)
    assert _written(out) == ["December\t3,30", "February\t7,200", "January\t16,475", "November\t6,120"]


def test_weekday_report_by_total(spark, lines, scratch):
    out, _ = _run(spark, lines, "weekday_sales", scratch)
    assert _written(out) == [
        "Tuesday,50", "Monday,70", "Saturday,125", "Wednesday,160", "Friday,210", "Sunday,210",
    ]


def test_unit_cost_report_two_decimals(spark, lines, scratch):
    out, _ = _run(spark, lines, "product_unit_cost", scratch)
    got = _written(out)
    assert got[:3] == ["P01\t3.50", "P02\t15.00", "P03\t6.67"]
    assert "P05\t0.00" in got and len(got) == 12


def test_margin_report_six_decimals_null_last(spark, lines, scratch):
    out, _ = _run(spark, lines, "product_margin", scratch)
    got = _written(out)
    assert got[0] == "P04,-20,-33.333333,1"
    assert got[-1] == "P05,50,,5"


def test_top_products_report_best_last(spark, lines, scratch):
    out, _ = _run(spark, lines, "top_products", scratch)
    got = _written(out)
    assert len(got) == 10 and got[-1] == "P11,165"


def test_area_report_one_file_per_bucket(spark, lines, scratch, small_dir):
    out, _ = _run(spark, lines, "area_counts", scratch, small_dir)
    per_bucket = {
        os.path.basename(d): _written(d) for d in sorted(glob.glob(os.path.join(out, "bucket=*")))
    }
    assert per_bucket == {
        "bucket=0": ["A\t3"],
        "bucket=1": ["B\t3"],
        "bucket=2": [],
        "bucket=3": [],
        "bucket=4": ["E\t2"],
        "bucket=5": ["F\t1", "G\t1", "H\t3"],
    }
    for d in glob.glob(os.path.join(out, "bucket=*")):
        assert len(glob.glob(os.path.join(d, "part-*"))) == 1


def test_age_report_bucket_files(spark, lines, scratch, small_dir):
    out, _ = _run(spark, lines, "top_products_by_age", scratch, small_dir)
    assert _written(os.path.join(out, "bucket=1")) == ["P07,B,70", "P08,B,70"]
    assert _written(os.path.join(out, "bucket=9")) == ["P11,K,55", "P11,J,110", "P12,K,120"]


def test_raw_line_reports(spark, lines, scratch):
    out, _ = _run(spark, lines, "top_transaction", scratch)
    assert _written(out) == [GOLDEN[12]]
    out, _ = _run(spark, lines, "top_records_by_age_code", scratch)
    assert _written(out) == [GOLDEN[7], GOLDEN[8], GOLDEN[9], GOLDEN[10], GOLDEN[12]]


def test_existing_output_is_refused(spark, lines, scratch):
    out = os.path.join(scratch, "golden-out-top_products")
    if not os.path.exists(out):
        _run(spark, lines, "top_products", scratch)
    with pytest.raises(Exception):
        jobs.run_job(spark, "top_products", os.path.join(scratch, "golden-top_products.parquet"), out)


def test_rejected_lines_are_counted(spark, scratch):
    # Made-up damaged lines: a header, a blank line, a short line, a bad date and a bad number.
    bad = [
        "txn_ts;customer_id;age_group;area;field_4;product_id;qty;cost;sales",
        "",
        "2001-01-01 00:00:00;001;A",
        "2001-02-30 00:00:00;001;A;A;10;P01;2;7;10",
        "2001-01-01 00:00:00;001;A;A;10;P01;2;7;1,200",
        "2001-01-01 00:00:00;001;A;A;10;P01; 2;7;10",
    ]
    arrived = datetime.datetime(2001, 12, 1)
    df = spark.createDataFrame(
        [("bad.txt", i + 1, arrived, t) for i, t in enumerate(bad)], schema.LINE_SCHEMA
    )
    src = os.path.join(scratch, "bad-lines.parquet")
    df.write.parquet(src)
    out = os.path.join(scratch, "bad-out")
    assert jobs.run_job(spark, "customer_totals", src, out) == 4
    assert _written(out) == ["001\t4,20"]
    refused = os.path.join(scratch, "bad-refused")
    with pytest.raises(ValueError, match="line 1 of bad.txt"):
        jobs.run_job(spark, "customer_totals", src, refused, on_error="fail")
    assert not os.path.exists(refused)
    parsed = landing.parse_lines(df).orderBy("line_no").collect()
    assert parsed[5]["qty"] == 2
    assert parsed[3]["txn_ts"] is None and parsed[3]["sales"] == 10
    assert parsed[1]["txn_ts"] is None and parsed[1]["customer_id"] is None
    quarantine = landing.quarantined_lines(df).orderBy("line_no").collect()
    assert [r["reason"] for r in quarantine] == ["bad_date", "blank", "short", "bad_date", "bad_number"]
    assert landing.ingest_transaction_lines(df).count() == 1


def test_legacy_reports_as_written(spark, lines, scratch, small_dir):
    out = os.path.join(scratch, "golden-legacy")
    code_lists = read_code_lists(spark, small_dir)
    counts = legacy.write_legacy_reports(lines, code_lists, out)
    assert {c.rejected for c in counts.values()} == {0}
    costs = _written(os.path.join(out, "product_unit_cost"))
    assert costs[:6] == ["P01\t3.00", "", "P02\t15.00", "", "P03\t6.00", ""]
    files = sorted(glob.glob(os.path.join(out, "top_products_by_age", "bucket=*", "part-*")))
    assert len(files) == 10
    # Of two products with the same total only the greater id is left.
    assert _written(os.path.join(out, "top_products_by_age", "bucket=1")) == ["P08,B,70"]
    assert os.listdir(out) and not glob.glob(os.path.join(scratch, "**/legacy-lines-*"), recursive=True)
    with pytest.raises(FileExistsError):
        legacy.write_legacy_reports(lines, code_lists, out)


def test_all_reports_match_single_jobs(spark, lines, scratch, small_dir):
    out = os.path.join(scratch, "golden-all")
    summary = jobs.all_reports_job(lines, read_code_lists(spark, small_dir), out)
    rows = {r["report"]: r for r in summary.collect()}
    assert set(rows) == set(jobs.JOBS) == set(os.listdir(out))
    assert {r["accepted_lines"] for r in rows.values()} == {lines.count()}
    assert _written(os.path.join(out, "top_transaction")) == [GOLDEN[12]]
    assert rows["product_unit_cost"]["report_lines"] == 12
    assert len(glob.glob(os.path.join(out, "area_counts", "bucket=*", "part-*"))) == 6

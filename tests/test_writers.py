"""Written outputs: ingest with quarantine, the audit table and the command line."""

from __future__ import annotations

import glob
import os

import pytest

from tillroll import cli
from tillroll.plans import jobs, landing
from tillroll.sources.landing import read_landing
from tillroll.sources.tables import read_lines, table_path


def test_ingest_writes_typed_rows_and_quarantine(spark, small_dir, scratch):
    lines = read_lines(spark, small_dir)
    out = os.path.join(scratch, "ingest-out")
    paths = landing.write_ingest(lines, out)
    typed = spark.read.parquet(paths["purchases"])
    quarantine = spark.read.parquet(paths["quarantine"])
    assert typed.columns == landing.PARSED_COLUMNS
    assert typed.count() + quarantine.count() == lines.count()
    keys = typed.select("file_name", "line_no").union(quarantine.select("file_name", "line_no"))
    assert keys.distinct().count() == lines.count()
    reasons = {r["reason"] for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"blank", "short", "bad_date", "bad_number"} and None not in reasons
    # Running twice on the same input gives the same rows.
    again = landing.ingest_transaction_lines(lines)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, typed.collect()), key=str)
    with pytest.raises(Exception):
        landing.write_ingest(lines, out)


def test_audit_table(spark, small_dir, scratch):
    path = os.path.join(scratch, "audit-out")
    landing.write_audit(landing.line_quality_audit(read_lines(spark, small_dir)), path)
    audit = spark.read.parquet(path)
    totals = audit.groupBy().sum("total_lines", "accepted_lines").first()
    assert totals[0] == read_lines(spark, small_dir).count()
    assert totals[1] == landing.ingest_transaction_lines(read_lines(spark, small_dir)).count()


def test_command_line_job(spark, small_dir, scratch, capsys):
    out = os.path.join(scratch, "cli-area")
    code = cli.main(
        [
            "area_counts",
            table_path(small_dir, "txn_lines"),
            out,
            "--code-lists",
            table_path(small_dir, "code_lists"),
        ]
    )
    assert code == 0
    assert "rejected lines:" in capsys.readouterr().out
    buckets = sorted(os.path.basename(p) for p in glob.glob(os.path.join(out, "bucket=*")))
    assert buckets == [f"bucket={b}" for b in range(6)]


def test_text_landing_input(spark, small_dir, scratch):
    # The same lines as raw text files give the same report as the line table.
    text_dir = os.path.join(scratch, "landing-text")
    read_lines(spark, small_dir).select("line").write.text(text_dir)
    from_text = jobs.customer_totals_job(read_landing(spark, text_dir, "text"))
    from_table = jobs.customer_totals_job(read_lines(spark, small_dir))
    assert sorted(map(tuple, from_text.collect())) == sorted(map(tuple, from_table.collect()))


def test_ingest_refuses_any_existing_folder(spark, small_dir, scratch):
    out = os.path.join(scratch, "kept")
    os.makedirs(out)
    with pytest.raises(FileExistsError):
        landing.write_ingest(read_lines(spark, small_dir), out)
    assert os.listdir(out) == []

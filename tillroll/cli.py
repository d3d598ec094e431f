"""Command-line entry for the batch jobs.

    python -m tillroll.cli <job> <input> <output> [--code-lists PATH] [--format parquet|text]
        [--on-bad-line drop|fail]

``<job>`` is one of the report jobs (customer_totals, monthly_sales,
weekday_sales, area_counts, product_unit_cost, product_margin, top_products,
top_products_by_age, top_transaction, top_records_by_age_code), ``all_reports``
(all ten, each in its own subfolder), ``legacy_reports`` (the five whose old values
differ, as they used to be), ``ingest`` (typed table plus quarantine) or ``audit``
(per-file line quality). ``<input>`` is a landing line table (``*.parquet``) or raw
text files; ``<output>`` must not exist. The report jobs print the number of rejected
lines, or stop at the first one with ``--on-bad-line fail``.

Working copies go to ``spark.checkpoint.dir`` or, where that is not set, to
``<output>-work`` on the file system of the output.
"""

from __future__ import annotations

import argparse
import sys

from tillroll.plans import jobs, landing, legacy
from tillroll.session import build_session, ensure_checkpoint_dir
from tillroll.sources.landing import read_landing


SETS = ("all_reports", "legacy_reports")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted([*jobs.JOBS, *SETS, "ingest", "audit"]))
    parser.add_argument("input", help="landing line table (*.parquet) or raw text files")
    parser.add_argument("output", help="output folder; must not exist")
    parser.add_argument("--code-lists", help="code list table, for the bucketed reports")
    parser.add_argument("--format", choices=["parquet", "text"], help="input format")
    parser.add_argument(
        "--on-bad-line",
        choices=["drop", "fail"],
        default="drop",
        help="leave out lines that a report cannot read, or stop at the first one",
    )
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    if args.job in SETS and not args.code_lists:
        parser.error(f"{args.job} needs --code-lists")

    spark = build_session("tillroll-" + args.job, master=args.master)
    ensure_checkpoint_dir(spark, args.output.rstrip("/") + "-work")
    if args.job == "ingest":
        paths = landing.write_ingest(read_landing(spark, args.input, args.format), args.output)
        print(f"typed rows: {paths['purchases']}\nquarantine: {paths['quarantine']}")
    elif args.job == "audit":
        landing.write_audit(
            landing.line_quality_audit(read_landing(spark, args.input, args.format)), args.output
        )
    elif args.job in SETS:
        lines = read_landing(spark, args.input, args.format)
        code_lists = spark.read.parquet(args.code_lists)
        if args.job == "all_reports":
            jobs.all_reports_job(lines, code_lists, args.output, args.on_bad_line).show(
                truncate=False
            )
        else:
            counts = legacy.write_legacy_reports(lines, code_lists, args.output, args.on_bad_line)
            for name, found in counts.items():
                print(f"{name}: rejected lines: {found.rejected}")
    else:
        rejected = jobs.run_job(
            spark,
            args.job,
            args.input,
            args.output,
            args.code_lists,
            args.format,
            args.on_bad_line,
        )
        print(f"rejected lines: {rejected}")
    return 0


if __name__ == "__main__":
    sys.exit(main())

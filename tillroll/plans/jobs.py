"""Batch jobs from landing lines to text reports.

Each job parses the landing lines, leaves out a line only when a field the job
uses is null after parsing (and counts those rejected lines), builds its report
with the typed report of :mod:`tillroll.plans.reports` in its masked form (bad
lines are dropped after grouping, so each line is parsed once), and writes the
legacy text layout. An existing output folder is an error.

Run one from the command line with ``python -m tillroll.cli <job> <input> <output>``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schema
from tillroll.functions import codes
from tillroll.functions.parse import field, parse_long, parsed_columns, split_fields
from tillroll.operators.rows import all_present, require, rows_where, top_k
from tillroll.plans import reports
from tillroll.plans.landing import KEY_COLUMNS, PARSED_LINES_CTE, parse_lines
from tillroll.session import refuse_existing, shared_path, temporary_copy
from tillroll.sources import text_reports as sink
from tillroll.sources.landing import read_landing
from tillroll.sources.tables import read_code_lists, read_lines, table_path

TOP_RECORDS_K = 5


# --- Reports from parsed lines -------------------------------------------------


def customer_totals_job(lines: DataFrame) -> DataFrame:
    return reports.customer_totals(parse_lines(lines), mask=True)


def monthly_sales_job(lines: DataFrame) -> DataFrame:
    return reports.monthly_sales(parse_lines(lines), mask=True)


def weekday_sales_job(lines: DataFrame) -> DataFrame:
    return reports.weekday_sales(parse_lines(lines), mask=True)


def bucketed_area_counts(
    rows: DataFrame, code_lists: DataFrame, mask: bool = False
) -> DataFrame:
    """Lines and distinct customers per exact area value, with the area's output
    bucket (trimmed code looked up in the area code list)."""
    counts = reports.area_counts(rows, mask=mask)
    return codes.assign_bucket(counts, "area", code_lists, schema.AREA_LIST)


def area_counts_job(lines: DataFrame, code_lists: DataFrame) -> DataFrame:
    return bucketed_area_counts(parse_lines(lines), code_lists, mask=True)


def product_unit_cost_job(lines: DataFrame) -> DataFrame:
    return reports.product_unit_cost(parse_lines(lines), mask=True)


def product_margin_job(lines: DataFrame) -> DataFrame:
    return reports.product_margin(parse_lines(lines), mask=True)


def top_products_job(lines: DataFrame) -> DataFrame:
    return reports.top_products(parse_lines(lines), mask=True)


def bucketed_top_products_by_age(
    rows: DataFrame, code_lists: DataFrame, mask: bool = False
) -> DataFrame:
    """Top five products per trimmed age code, with the code's output bucket."""
    best = reports.top_products_by_age(rows, mask=mask)
    return codes.assign_bucket(best, "age_group", code_lists, schema.AGE_LIST)


def top_products_by_age_job(lines: DataFrame, code_lists: DataFrame) -> DataFrame:
    return bucketed_top_products_by_age(parse_lines(lines), code_lists, mask=True)


def greatest_sale(rows: DataFrame) -> DataFrame:
    """The raw line with the greatest sales; ties go to the greatest line text in
    byte order."""
    return top_k(rows.select("line", "sales"), [F.col("sales").desc(), F.col("line").desc()], 1)


def top_transaction_job(lines: DataFrame) -> DataFrame:
    """The accepted line of :func:`greatest_sale`. Only the sales field is parsed."""
    rows = lines.select("line", parse_long(field(split_fields("line"), 8)).alias("sales"))
    return greatest_sale(rows_where(rows, F.col("sales").isNotNull()))


def greatest_lines_by_age_code(rows: DataFrame, k: int = TOP_RECORDS_K) -> DataFrame:
    """One raw line for each of the ``k`` greatest distinct untrimmed age codes:
    the greatest line text among the lines with that code.

    ``max(line)`` per code aggregates partially in each map task, so a code held
    by a third of all lines still ships one row per task.
    """
    best = rows.groupBy("age_group").agg(F.max("line").alias("line"))
    return top_k(best, [F.col("age_group").desc()], k)


def top_records_by_age_code_job(lines: DataFrame, k: int = TOP_RECORDS_K) -> DataFrame:
    """:func:`greatest_lines_by_age_code` of the accepted lines."""
    coded = lines.select(field(split_fields("line"), 2).alias("age_group"), "line")
    return greatest_lines_by_age_code(rows_where(coded, F.col("age_group").isNotNull()), k)


# --- Entry points over stored tables --------------------------------------------


def customer_totals_job_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_totals_job(read_lines(spark, data_dir))


def monthly_sales_job_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_sales_job(read_lines(spark, data_dir))


def weekday_sales_job_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_sales_job(read_lines(spark, data_dir))


def area_counts_job_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_counts_job(read_lines(spark, data_dir), read_code_lists(spark, data_dir))


def product_unit_cost_job_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_unit_cost_job(read_lines(spark, data_dir))


def product_margin_job_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_margin_job(read_lines(spark, data_dir))


def top_products_job_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_job(read_lines(spark, data_dir))


def top_products_by_age_job_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_by_age_job(read_lines(spark, data_dir), read_code_lists(spark, data_dir))


def top_transaction_job_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_transaction_job(read_lines(spark, data_dir))


def top_records_by_age_code_job_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_records_by_age_code_job(read_lines(spark, data_dir))


# --- Writing the reports -----------------------------------------------------------


@dataclass(frozen=True)
class Job:
    """A text report from parsed lines.

    A line counts when its ``used`` fields are all present; ``also_reads`` names
    further columns of the report. ``build`` takes the parsed lines, and the code
    lists too when ``code_list`` names the one that gives the output buckets.
    """

    used: tuple[str, ...]
    build: Callable[..., DataFrame]
    write: Callable[[DataFrame, str], None]
    also_reads: tuple[str, ...] = ()
    code_list: str | None = None


def _write_customer_totals(df: DataFrame, path: str) -> None:
    sink.write_lines(
        df, sink.keyed_line("customer_id", ["total_qty", "total_sales"]), path, ["customer_id"]
    )


def _write_monthly_sales(df: DataFrame, path: str) -> None:
    sink.write_lines(
        df, sink.keyed_line("month_name", ["total_qty", "total_sales"]), path, ["month_name"]
    )


def _write_weekday_sales(df: DataFrame, path: str) -> None:
    sink.write_lines(
        df,
        sink.keyless_line(["weekday_name", "total_sales"]),
        path,
        ["total_sales", "weekday_name"],
    )


def _write_area_counts(df: DataFrame, path: str) -> None:
    sink.write_bucketed_lines(
        df, sink.keyed_line("area", ["line_count"]), "bucket", path, ["area"]
    )


def _write_product_unit_cost(df: DataFrame, path: str) -> None:
    sink.write_lines(
        df,
        sink.keyed_line("product_id", [sink.fixed_decimals("unit_cost", 2)]),
        path,
        ["product_id"],
    )


def _write_product_margin(df: DataFrame, path: str) -> None:
    sink.write_lines(
        df,
        sink.keyless_line(
            ["product_id", "profit", sink.fixed_decimals("margin_pct", 6), "total_qty"]
        ),
        path,
        [F.col("margin_pct").asc_nulls_last(), "product_id"],
    )


def _write_top_products(df: DataFrame, path: str) -> None:
    sink.write_lines(
        df,
        sink.keyless_line(["product_id", "total_sales"]),
        path,
        ["total_sales", "product_id"],
    )


def _write_top_products_by_age(df: DataFrame, path: str) -> None:
    sink.write_bucketed_lines(
        df,
        sink.keyless_line(["product_id", "age_group", "total_sales"]),
        "bucket",
        path,
        ["total_sales", "age_group", "product_id"],
    )


def _write_raw_line(df: DataFrame, path: str) -> None:
    sink.write_lines(df, F.col("line"), path, ["line"])


def _write_raw_lines_by_age(df: DataFrame, path: str) -> None:
    sink.write_lines(df, F.col("line"), path, ["age_group"])


JOBS: dict[str, Job] = {
    "customer_totals": Job(
        ("customer_id", "qty", "sales"), reports.customer_totals, _write_customer_totals
    ),
    "monthly_sales": Job(("txn_ts", "qty", "sales"), reports.monthly_sales, _write_monthly_sales),
    "weekday_sales": Job(("txn_ts", "sales"), reports.weekday_sales, _write_weekday_sales),
    "area_counts": Job(
        ("area",),
        bucketed_area_counts,
        _write_area_counts,
        also_reads=("customer_id",),
        code_list=schema.AREA_LIST,
    ),
    "product_unit_cost": Job(
        ("product_id", "qty", "cost"), reports.product_unit_cost, _write_product_unit_cost
    ),
    "product_margin": Job(
        ("product_id", "qty", "cost", "sales"), reports.product_margin, _write_product_margin
    ),
    "top_products": Job(("product_id", "sales"), reports.top_products, _write_top_products),
    "top_products_by_age": Job(
        ("age_group", "product_id", "sales"),
        bucketed_top_products_by_age,
        _write_top_products_by_age,
        code_list=schema.AGE_LIST,
    ),
    "top_transaction": Job(("sales",), greatest_sale, _write_raw_line, also_reads=("line",)),
    "top_records_by_age_code": Job(
        ("age_group",), greatest_lines_by_age_code, _write_raw_lines_by_age, also_reads=("line",)
    ),
}


@dataclass(frozen=True)
class LineCounts:
    """Lines that a report accepts and rejects, and the first rejected one by file
    name and line number."""

    accepted: int
    rejected: int
    first_bad_file: str | None
    first_bad_line: int | None


def count_lines(rows: DataFrame, used: dict[str, tuple[str, ...]]) -> dict[str, LineCounts]:
    """For each report named in ``used``, how many parsed lines have all its fields.
    One pass over the rows serves all reports."""
    aggs = []
    for name, columns in used.items():
        bad = ~all_present(columns)
        first = F.min(F.when(bad, F.struct("file_name", "line_no")))
        aggs.append(F.struct(F.count_if(~bad), F.count_if(bad), first).alias(name))
    row = rows.agg(*aggs).first()
    return {n: LineCounts(row[n][0], row[n][1], *(row[n][2] or (None, None))) for n in used}


def stop_at_bad_lines(counts: dict[str, LineCounts], used: dict[str, tuple[str, ...]]) -> None:
    """Raise a ValueError that names the first line some report rejects, if any."""
    for name, found in counts.items():
        if found.rejected:
            raise ValueError(
                f"{name}: line {found.first_bad_line} of {found.first_bad_file} has no "
                f"readable value in one of {', '.join(used[name])}"
            )


def write_reports(
    lines: DataFrame,
    targets: dict[str, str],
    code_lists: DataFrame | None = None,
    on_error: str = "drop",
) -> dict[str, LineCounts]:
    """Write the text report of each job named in ``targets`` to its folder there,
    which must not exist, and return what each accepted and rejected.

    The lines are read and parsed once, into a typed copy of the columns needed that
    is removed at the end. With ``on_error='fail'`` the first bad line stops the run
    before anything is written. A bucketed report has a file for every bucket of its
    code list, empty where no line falls into it.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError(f"unknown on_error policy {on_error!r}")
    spark = lines.sparkSession
    chosen = {name: JOBS[name] for name in targets}
    for name, path in targets.items():
        refuse_existing(spark, path)
        if chosen[name].code_list and code_lists is None:
            raise ValueError(f"job {name!r} needs the code lists table")
    used = {name: job.used for name, job in chosen.items()}
    needed = {c for job in chosen.values() for c in (*job.used, *job.also_reads)}
    parsed = lines.select(*KEY_COLUMNS, "line", *parsed_columns(F.col("line")))
    with temporary_copy(parsed.select(*KEY_COLUMNS, *sorted(needed)), "parsed-lines") as rows:
        counts = count_lines(rows, used)
        if on_error == "fail":
            stop_at_bad_lines(counts, used)
        for name, job in chosen.items():
            accepted = require(rows, job.used)
            if job.code_list:
                job.write(job.build(accepted, code_lists), targets[name])
                numbers = codes.bucket_numbers(code_lists, job.code_list)
                sink.add_empty_buckets(spark, targets[name], "bucket", numbers)
            else:
                job.write(job.build(accepted), targets[name])
    return counts


def run_job(
    spark: SparkSession,
    name: str,
    input_path: str,
    output_dir: str,
    code_lists_path: str | None = None,
    fmt: str | None = None,
    on_error: str = "drop",
) -> int:
    """Run job ``name`` over the landing lines at ``input_path``, write its text
    report to ``output_dir`` (which must not exist) and return the number of
    rejected lines."""
    code_lists = spark.read.parquet(code_lists_path) if code_lists_path else None
    lines = read_landing(spark, input_path, fmt)
    return write_reports(lines, {name: output_dir}, code_lists, on_error)[name].rejected


def all_reports_job(
    lines: DataFrame, code_lists: DataFrame, output_dir: str, on_error: str = "drop"
) -> DataFrame:
    """Write all ten text reports, each into its own subfolder of ``output_dir`` (which
    must not exist), and return one row per report: the lines it accepted and rejected,
    its first rejected line, and the number of lines written."""
    spark = lines.sparkSession
    refuse_existing(spark, output_dir)
    targets = {name: f"{output_dir}/{name}" for name in JOBS}
    counts = write_reports(lines, targets, code_lists, on_error)
    rows = [
        (
            name,
            found.accepted,
            found.rejected,
            found.first_bad_file,
            found.first_bad_line,
            sink.line_count(spark, targets[name]),
        )
        for name, found in counts.items()
    ]
    return spark.createDataFrame(
        rows,
        "report string, accepted_lines bigint, rejected_lines bigint, first_bad_file string, "
        "first_bad_line bigint, report_lines bigint",
    )


def all_reports_job_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`all_reports_job` into a new folder of the shared checkpoint folder."""
    return all_reports_job(
        read_lines(spark, data_dir),
        read_code_lists(spark, data_dir),
        shared_path(spark, "all-reports"),
    )


def default_code_lists_path(data_dir: str) -> str:
    return table_path(data_dir, schema.CODE_LIST_TABLE)


# --- SQL statements of the job reports ----------------------------------------------

CUSTOMER_TOTALS_JOB_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT customer_id, CAST(sum(qty) AS BIGINT) AS total_qty, CAST(sum(sales) AS BIGINT) AS total_sales
FROM parsed WHERE customer_id IS NOT NULL AND qty IS NOT NULL AND sales IS NOT NULL
GROUP BY customer_id
"""

MONTHLY_SALES_JOB_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT monthname(txn_ts) AS month_name, CAST(sum(qty) AS BIGINT) AS total_qty,
       CAST(sum(sales) AS BIGINT) AS total_sales
FROM parsed WHERE txn_ts IS NOT NULL AND qty IS NOT NULL AND sales IS NOT NULL
GROUP BY 1
"""

WEEKDAY_SALES_JOB_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT dayname(txn_ts) AS weekday_name, CAST(sum(sales) AS BIGINT) AS total_sales
FROM parsed WHERE txn_ts IS NOT NULL AND sales IS NOT NULL
GROUP BY 1 ORDER BY total_sales, weekday_name
"""

AREA_COUNTS_JOB_SQL = f"""
WITH {PARSED_LINES_CTE}, counts AS (
  SELECT area, count(*) AS line_count, count(DISTINCT customer_id) AS customer_count
  FROM parsed WHERE area IS NOT NULL GROUP BY area
)
SELECT n.area, n.line_count, n.customer_count,
       CAST(coalesce(c.bucket, (SELECT bucket FROM code_lists WHERE list_name = 'area' AND catch_all)) AS INTEGER)
         AS bucket
FROM counts n
LEFT JOIN code_lists c ON c.list_name = 'area' AND NOT c.catch_all AND c.code = trim(n.area)
"""

PRODUCT_UNIT_COST_JOB_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT product_id,
       CASE WHEN sum(qty) <> 0 THEN CAST(sum(cost) AS DOUBLE) / CAST(sum(qty) AS DOUBLE) END AS unit_cost
FROM parsed WHERE product_id IS NOT NULL AND qty IS NOT NULL AND cost IS NOT NULL
GROUP BY product_id
"""

PRODUCT_MARGIN_JOB_SQL = f"""
WITH {PARSED_LINES_CTE}, s AS (
  SELECT product_id, CAST(sum(sales) AS BIGINT) AS ts, CAST(sum(cost) AS BIGINT) AS tc,
         CAST(sum(qty) AS BIGINT) AS total_qty
  FROM parsed
  WHERE product_id IS NOT NULL AND qty IS NOT NULL AND cost IS NOT NULL AND sales IS NOT NULL
  GROUP BY product_id
)
SELECT product_id, ts - tc AS profit,
       CASE WHEN tc <> 0 THEN CAST(ts - tc AS DOUBLE) * 100 / CAST(tc AS DOUBLE) END AS margin_pct,
       total_qty
FROM s ORDER BY margin_pct ASC NULLS LAST, product_id
"""

TOP_PRODUCTS_JOB_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT product_id, CAST(sum(sales) AS BIGINT) AS total_sales
FROM parsed WHERE product_id IS NOT NULL AND sales IS NOT NULL
GROUP BY product_id ORDER BY total_sales DESC, product_id DESC LIMIT 10
"""

TOP_PRODUCTS_BY_AGE_JOB_SQL = f"""
WITH {PARSED_LINES_CTE}, s AS (
  SELECT trim(age_group) AS age_group, product_id, CAST(sum(sales) AS BIGINT) AS total_sales
  FROM parsed WHERE age_group IS NOT NULL AND product_id IS NOT NULL AND sales IS NOT NULL
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY age_group ORDER BY total_sales DESC, product_id DESC) AS rn
  FROM s
)
SELECT r.age_group, r.product_id, r.total_sales,
       CAST(coalesce(c.bucket, (SELECT bucket FROM code_lists WHERE list_name = 'age_group' AND catch_all))
            AS INTEGER) AS bucket
FROM r
LEFT JOIN code_lists c ON c.list_name = 'age_group' AND NOT c.catch_all AND c.code = trim(r.age_group)
WHERE rn <= 5
"""

TOP_TRANSACTION_JOB_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT line, sales FROM parsed WHERE sales IS NOT NULL
ORDER BY sales DESC, line DESC LIMIT 1
"""

TOP_RECORDS_BY_AGE_CODE_JOB_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT age_group, max(line) AS line FROM parsed WHERE age_group IS NOT NULL
GROUP BY age_group ORDER BY age_group DESC LIMIT 5
"""

ALL_REPORTS_JOB_SQL = f"""
WITH {PARSED_LINES_CTE}, checked AS (
  SELECT file_name, line_no, unnest([
    {{'report': 'customer_totals', 'k': customer_id,
      'ok': customer_id IS NOT NULL AND qty IS NOT NULL AND sales IS NOT NULL}},
    {{'report': 'monthly_sales', 'k': monthname(txn_ts),
      'ok': txn_ts IS NOT NULL AND qty IS NOT NULL AND sales IS NOT NULL}},
    {{'report': 'weekday_sales', 'k': dayname(txn_ts), 'ok': txn_ts IS NOT NULL AND sales IS NOT NULL}},
    {{'report': 'area_counts', 'k': area, 'ok': area IS NOT NULL}},
    {{'report': 'product_unit_cost', 'k': product_id,
      'ok': product_id IS NOT NULL AND qty IS NOT NULL AND cost IS NOT NULL}},
    {{'report': 'product_margin', 'k': product_id,
      'ok': product_id IS NOT NULL AND qty IS NOT NULL AND cost IS NOT NULL AND sales IS NOT NULL}},
    {{'report': 'top_products', 'k': product_id, 'ok': product_id IS NOT NULL AND sales IS NOT NULL}},
    {{'report': 'top_products_by_age', 'k': '',
      'ok': age_group IS NOT NULL AND product_id IS NOT NULL AND sales IS NOT NULL}},
    {{'report': 'top_transaction', 'k': '', 'ok': sales IS NOT NULL}},
    {{'report': 'top_records_by_age_code', 'k': age_group, 'ok': age_group IS NOT NULL}}
  ]) AS c FROM parsed
), counted AS (
  SELECT c.report AS report, count(*) FILTER (c.ok) AS accepted_lines,
         count(*) FILTER (NOT c.ok) AS rejected_lines,
         min({{'f': file_name, 'l': line_no}}) FILTER (NOT c.ok) AS bad,
         count(DISTINCT c.k) FILTER (c.ok) AS n_keys
  FROM checked GROUP BY 1
), by_age AS (
  SELECT least(5, count(DISTINCT product_id)) AS n FROM parsed
  WHERE age_group IS NOT NULL AND product_id IS NOT NULL AND sales IS NOT NULL GROUP BY trim(age_group)
)
SELECT report, accepted_lines, rejected_lines, bad.f AS first_bad_file, bad.l AS first_bad_line,
       CAST(CASE report WHEN 'top_products' THEN least(10, n_keys)
                        WHEN 'top_records_by_age_code' THEN least(5, n_keys)
                        WHEN 'top_products_by_age' THEN (SELECT coalesce(sum(n), 0) FROM by_age)
                        ELSE n_keys END AS BIGINT) AS report_lines
FROM counted
"""

"""Landing lines: parse, ingest with quarantine, and a per-file quality audit.

All three apply the parse rule of :mod:`tillroll.functions.parse` to every line.
Parsing is a projection, so it runs inside the scan's code-generated stage with
no shuffle; only the audit groups (by file).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schema
from tillroll.functions.parse import (
    field,
    field_count,
    parse_timestamp,
    parsed_columns,
    split_fields,
)
from tillroll.operators.rows import all_present, grouped, rows_where
from tillroll.session import refuse_existing
from tillroll.sources.tables import read_lines

FIELDS = len(schema.PURCHASE_COLUMNS)
KEY_COLUMNS = ["file_name", "line_no"]
PARSED_COLUMNS = KEY_COLUMNS + schema.PURCHASE_COLUMNS
PARSED_VALUES = ["txn_ts", "qty", "cost", "sales"]

# Quarantine reasons, first match wins.
REASON_BLANK = "blank"
REASON_SHORT = "short"
REASON_BAD_DATE = "bad_date"
REASON_BAD_NUMBER = "bad_number"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every landing line as file_name, line_no and the nine parsed columns.

    One output row per input row, headers, blank and short lines included; a
    missing field is null, an empty one the empty string.
    """
    return lines.select(*KEY_COLUMNS, *parsed_columns(F.col("line")))


def delimited_line_parse_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(read_lines(spark, data_dir))


# The parse rule in DuckDB SQL, shared by the statements below.
PARSED_LINES_CTE = """
split_lines AS (
  SELECT file_name, line_no, line, string_split(line, ';') AS f FROM txn_lines
), parsed AS (
  SELECT file_name, line_no, line, len(f) AS n_fields,
    CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S') END AS txn_ts,
    f[2] AS customer_id, f[3] AS age_group, f[4] AS area, f[5] AS field_4, f[6] AS product_id,
    CASE WHEN regexp_full_match(trim(f[7]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[7]) AS BIGINT) END AS qty,
    CASE WHEN regexp_full_match(trim(f[8]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[8]) AS BIGINT) END AS cost,
    CASE WHEN regexp_full_match(trim(f[9]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[9]) AS BIGINT) END AS sales
  FROM split_lines
)"""

DELIMITED_LINE_PARSE_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, line_no, txn_ts, customer_id, age_group, area, field_4, product_id, qty, cost, sales
FROM parsed
"""


def _with_checks(lines: DataFrame) -> DataFrame:
    return lines.select(
        *KEY_COLUMNS,
        "line",
        field_count(F.col("line")).alias("_n_fields"),
        *parsed_columns(F.col("line")),
    )


def _accepted(n_fields: Column) -> Column:
    return (n_fields >= FIELDS) & all_present(PARSED_VALUES)


def _reason(n_fields: Column, line: Column) -> Column:
    numbers_ok = all_present(schema.MEASURE_COLUMNS)
    return (
        F.when(line == "", F.lit(REASON_BLANK))
        .when(n_fields < FIELDS, F.lit(REASON_SHORT))
        .when(F.col("txn_ts").isNull(), F.lit(REASON_BAD_DATE))
        .when(~numbers_ok, F.lit(REASON_BAD_NUMBER))
    )


def ingest_transaction_lines(lines: DataFrame) -> DataFrame:
    """Accepted lines as typed purchase rows (nine columns plus file_name, line_no).

    A line is accepted when it has all nine fields and its date and three
    numbers parse. Text keeps its spaces and case; repeated lines are all kept.
    """
    checked = _with_checks(lines)
    return rows_where(checked, _accepted(F.col("_n_fields"))).select(*PARSED_COLUMNS)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Every line that is not accepted, with file_name, line_no, the raw line and
    a reason: blank, short, bad_date or bad_number (first that applies)."""
    checked = _with_checks(lines)
    return rows_where(checked, ~_accepted(F.col("_n_fields"))).select(
        *KEY_COLUMNS, "line", _reason(F.col("_n_fields"), F.col("line")).alias("reason")
    )


def ingest_transaction_lines_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_transaction_lines(read_lines(spark, data_dir))


INGEST_TRANSACTION_LINES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, line_no, txn_ts, customer_id, age_group, area, field_4, product_id, qty, cost, sales
FROM parsed
WHERE n_fields >= 9 AND txn_ts IS NOT NULL AND qty IS NOT NULL AND cost IS NOT NULL AND sales IS NOT NULL
"""


def write_ingest(lines: DataFrame, output_dir: str) -> dict[str, str]:
    """Write accepted rows as a typed Parquet table and rejected lines to a
    quarantine folder, both under ``output_dir``, which must not exist yet.

    Each output is one scan with the parse as a projection, each line parsed
    once: no shuffle and no cache of the input, whose size is unbounded.
    Returns the paths written.
    """
    refuse_existing(lines.sparkSession, output_dir)
    accepted_path = os.path.join(output_dir, "purchases")
    quarantine_path = os.path.join(output_dir, "quarantine")
    ingest_transaction_lines(lines).write.mode("errorifexists").parquet(accepted_path)
    quarantined_lines(lines).write.mode("errorifexists").parquet(quarantine_path)
    return {"purchases": accepted_path, "quarantine": quarantine_path}


# --- Per-file quality audit ----------------------------------------------------


def line_quality_audit(lines: DataFrame) -> DataFrame:
    """Per landing file: total, blank, short, badly dated, badly numbered,
    repeated and accepted lines.

    A header line counts as both badly dated and badly numbered. A repeated line
    is one whose exact text already occurs at a lower line number in the file,
    so repeats = lines - distinct texts; the distinct count is planned in two
    steps and never gathers a file's lines in one place.
    """
    checked = _with_checks(lines)
    n = F.col("_n_fields")
    full = n >= FIELDS
    numbers_bad = ~all_present(schema.MEASURE_COLUMNS)

    def count_if(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total_lines"),
        count_if(F.col("line") == "").alias("blank_lines"),
        count_if((F.col("line") != "") & (n < FIELDS)).alias("short_lines"),
        count_if(full & F.col("txn_ts").isNull()).alias("bad_date_lines"),
        count_if(full & numbers_bad).alias("bad_number_lines"),
        (F.count(F.lit(1)) - F.count_distinct("line")).alias("repeated_lines"),
        count_if(_accepted(n)).alias("accepted_lines"),
    )


def line_quality_audit_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return line_quality_audit(read_lines(spark, data_dir))


def write_audit(audit: DataFrame, path: str) -> None:
    """Write the audit as a Parquet table (an existing path is an error)."""
    audit.write.mode("errorifexists").parquet(path)


LINE_QUALITY_AUDIT_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name,
  count(*) AS total_lines,
  CAST(sum(CASE WHEN line = '' THEN 1 ELSE 0 END) AS BIGINT) AS blank_lines,
  CAST(sum(CASE WHEN line <> '' AND n_fields < 9 THEN 1 ELSE 0 END) AS BIGINT) AS short_lines,
  CAST(sum(CASE WHEN n_fields >= 9 AND txn_ts IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS bad_date_lines,
  CAST(sum(CASE WHEN n_fields >= 9 AND (qty IS NULL OR cost IS NULL OR sales IS NULL) THEN 1 ELSE 0 END) AS BIGINT)
    AS bad_number_lines,
  count(*) - count(DISTINCT line) AS repeated_lines,
  CAST(sum(CASE WHEN n_fields >= 9 AND txn_ts IS NOT NULL AND qty IS NOT NULL AND cost IS NOT NULL
                 AND sales IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT) AS accepted_lines
FROM parsed GROUP BY file_name
"""


# --- Arrival lag and quarantine counts ------------------------------------------------

LATE_HOURS = 72


def late_arrival_profile(lines: DataFrame, late_hours: int = LATE_HOURS) -> DataFrame:
    """Per arrival date: lines landed, lines with a readable purchase moment, lines
    that landed more than ``late_hours`` after their purchase, and the largest
    lag in whole days. It shows how far behind purchases arrive, which is what a
    streaming watermark must allow for."""
    checked = lines.select(
        F.to_date("arrived_at").alias("arrival_date"),
        "arrived_at",
        parse_timestamp(field(split_fields("line"), 0)).alias("txn_ts"),
    )
    late = F.col("arrived_at") > F.col("txn_ts") + F.expr(f"INTERVAL {late_hours} HOURS")
    return checked.groupBy("arrival_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("txn_ts").alias("dated_lines"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_lines"),
        F.max(F.datediff(F.col("arrived_at"), F.col("txn_ts"))).alias("max_lag_days"),
    )


def late_arrival_profile_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrival_profile(read_lines(spark, data_dir))


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH {PARSED_LINES_CTE}, t AS (
  SELECT CAST(l.arrived_at AS DATE) AS arrival_date, l.arrived_at, p.txn_ts
  FROM parsed p JOIN txn_lines l ON l.file_name = p.file_name AND l.line_no = p.line_no
)
SELECT arrival_date, count(*) AS lines, count(txn_ts) AS dated_lines,
       CAST(sum(CASE WHEN arrived_at > txn_ts + INTERVAL 72 HOUR THEN 1 ELSE 0 END) AS BIGINT) AS late_lines,
       CAST(max(date_diff('day', CAST(txn_ts AS DATE), CAST(arrived_at AS DATE))) AS INTEGER) AS max_lag_days
FROM t GROUP BY arrival_date
"""


def quarantine_reason_counts(lines: DataFrame) -> DataFrame:
    """Per landing file and reason (blank, short, bad_date, bad_number): the
    number of lines ingest would quarantine."""
    return (
        quarantined_lines(lines)
        .groupBy("file_name", "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def quarantine_reason_counts_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_reason_counts(read_lines(spark, data_dir))


QUARANTINE_REASON_COUNTS_SQL = f"""
WITH {PARSED_LINES_CTE}, q AS (
  SELECT file_name,
         CASE WHEN line = '' THEN 'blank'
              WHEN n_fields < 9 THEN 'short'
              WHEN txn_ts IS NULL THEN 'bad_date'
              ELSE 'bad_number' END AS reason
  FROM parsed
  WHERE NOT (n_fields >= 9 AND txn_ts IS NOT NULL AND qty IS NOT NULL AND cost IS NOT NULL AND sales IS NOT NULL)
)
SELECT file_name, reason, count(*) AS lines FROM q GROUP BY file_name, reason
"""


def missing_feed_days(lines: DataFrame) -> DataFrame:
    """Unbroken runs of dates on which a feed delivered no file.

    A feed is expected to deliver daily from its own first file to the latest file of any
    feed. Names that are not ``landing/YYYY/MM/DD/feed-NNNN.txt`` with a real date are
    ignored. Only the file names are read, and each counts once.
    """
    pattern = r"^landing/([0-9]{4})/([0-9]{2})/([0-9]{2})/(feed-[0-9]{4})\.txt\z"
    part = lambda i: F.regexp_extract("file_name", pattern, i)
    files = lines.select("file_name").distinct().where(F.col("file_name").rlike(pattern))
    day = F.concat_ws("-", part(1), part(2), part(3)).try_cast("date")
    files = files.select(part(4).alias("feed"), day.alias("day")).where("day is not null").distinct()
    latest = files.agg(F.max("day")).first()[0]
    following = F.lead("day").over(Window.partitionBy("feed").orderBy("day"))
    following = F.coalesce(following, F.date_add(F.lit(latest), 1))
    return (
        files.withColumn("following", following)
        .where(F.datediff("following", "day") > 1)
        .select(
            "feed",
            F.date_add("day", 1).alias("first_missing"),
            F.date_sub("following", 1).alias("last_missing"),
            (F.datediff("following", "day") - 1).cast("long").alias("missing_days"),
        )
    )


def missing_feed_days_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_feed_days(read_lines(spark, data_dir))


MISSING_FEED_DAYS_SQL = """
WITH f AS (
  SELECT DISTINCT regexp_extract(file_name, '(feed-[0-9]{4})[.]txt$', 1) AS feed,
         try_strptime(file_name[9:18], '%Y/%m/%d')::DATE AS day
  FROM txn_lines WHERE regexp_full_match(file_name, 'landing/[0-9]{4}/[0-9]{2}/[0-9]{2}/feed-[0-9]{4}[.]txt')
), expected AS (
  SELECT feed, unnest(generate_series(min(day), (SELECT max(day) FROM f), INTERVAL 1 DAY))::DATE AS day
  FROM f WHERE day IS NOT NULL GROUP BY feed
), missing AS (
  SELECT e.feed, e.day, e.day - CAST(row_number() OVER (PARTITION BY e.feed ORDER BY e.day) AS INTEGER) AS run
  FROM expected e ANTI JOIN f ON f.feed = e.feed AND f.day = e.day
)
SELECT feed, min(day) AS first_missing, max(day) AS last_missing, count(*) AS missing_days
FROM missing GROUP BY feed, run
"""


def daily_sales_as_known(lines: DataFrame) -> DataFrame:
    """How each purchase date's sales grew as lines landed: per landing date the lines and
    sales added, and the sales known by its end."""
    wanted = [c for c, name in zip(parsed_columns("line"), schema.PURCHASE_COLUMNS) if name in ("txn_ts", "sales")]
    added = grouped(
        lines.select("arrived_at", *wanted),
        ["txn_ts", "sales"],
        {"purchase_date": F.to_date("txn_ts"), "landed_date": F.to_date("arrived_at")},
        sums={"added_sales": F.col("sales")},
        line_count="added_lines",
        mask=True,
    )
    landed = Window.partitionBy("purchase_date").orderBy("landed_date")
    return added.select(
        "purchase_date",
        "landed_date",
        "added_lines",
        "added_sales",
        F.sum("added_sales").over(landed).alias("known_sales"),
    )


def daily_sales_as_known_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_sales_as_known(read_lines(spark, data_dir))


DAILY_SALES_AS_KNOWN_SQL = f"""
WITH {PARSED_LINES_CTE}, a AS (
  SELECT CAST(p.txn_ts AS DATE) AS purchase_date, CAST(l.arrived_at AS DATE) AS landed_date,
         count(*) AS added_lines, CAST(sum(p.sales) AS BIGINT) AS added_sales
  FROM parsed p JOIN txn_lines l USING (file_name, line_no)
  WHERE p.txn_ts IS NOT NULL AND p.sales IS NOT NULL GROUP BY 1, 2
)
SELECT *, CAST(sum(added_sales) OVER (PARTITION BY purchase_date ORDER BY landed_date) AS BIGINT) AS known_sales
FROM a
"""

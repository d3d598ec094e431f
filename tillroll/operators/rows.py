"""Row-level operators: the bad-row policy, one row per key and top-k."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll import schema


def all_present(columns: Sequence[str]) -> Column:
    """True when none of ``columns`` is null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns], F.lit(True))


def require(df: DataFrame, columns: Sequence[str], on_error: str = "drop") -> DataFrame:
    """Keep rows whose ``columns`` are all present.

    Only the columns a report uses are judged, so a row with a bad date still
    counts in a per-customer total. ``on_error='fail'`` stops the job at the
    first bad row instead of dropping it.
    """
    valid = all_present(columns)
    if on_error == "drop":
        return df.where(valid)
    if on_error == "fail":
        message = F.lit(f"row has a null in one of {list(columns)}")
        return df.where(F.when(valid, F.lit(True)).otherwise(F.raise_error(message)))
    raise ValueError(f"unknown on_error policy {on_error!r}")


def rejected(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows :func:`require` drops."""
    return df.where(~all_present(columns))


def descending_nulls_last(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in columns]


def row_tie_break() -> list[Column]:
    """Tie-break for whole purchase rows: the nine columns in table order, each
    descending with nulls last, so repeated runs pick the same row."""
    return descending_nulls_last(schema.PURCHASE_COLUMNS)


def top_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    within: Sequence[str] | None = None,
    rank_col: str | None = None,
) -> DataFrame:
    """The first ``k`` rows in ``order``, overall or within each ``within`` group.

    Per group this is ``row_number() <= k``; Spark inserts a partial
    WindowGroupLimit before the shuffle, so each map task ships at most ``k`` rows
    per group. Overall it is ``orderBy().limit()``, planned as a bounded
    TakeOrderedAndProject. ``order`` should be total for repeatable results.
    """
    rn = rank_col or "_top_k_rank"
    if within:
        w = Window.partitionBy(*within).orderBy(*order)
        out = df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) <= k)
    else:
        out = df.orderBy(*order).limit(k)
        if rank_col:
            # At most k rows remain, so numbering them in one partition is cheap.
            out = out.withColumn(rn, F.row_number().over(Window.orderBy(*order)))
    if rank_col is None:
        out = out.drop(rn)
    else:
        out = out.withColumn(rn, F.col(rn).cast("int"))
    return out


def keep_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first in ``order``."""
    return top_k(df, order, 1, within=keys)


def grouped(
    df: DataFrame,
    used: Sequence[str],
    keys: dict[str, Column],
    sums: dict[str, Column] | None = None,
    line_count: str | None = None,
    distinct: dict[str, Column] | None = None,
    mask: bool = False,
) -> DataFrame:
    """Group rows whose ``used`` columns are all present by ``keys`` and add
    ``sums``, a row count named ``line_count`` and ``distinct`` counts.

    By default bad rows are filtered first. With ``mask`` nothing is filtered
    before grouping: keys and values of a bad row become null, and groups made
    only of bad rows are dropped after the aggregation. The rows are the same;
    the plan differs. When the columns come out of a text parse, Catalyst pushes
    an early filter below the parse and evaluates the parse again inside it;
    masking keeps it to one evaluation per row, which halves the parse cost of
    reports that run straight from landing text. All bad rows share the null
    key; partial aggregation folds them to one row per task before the shuffle.
    """
    sums = sums or {}
    distinct = distinct or {}
    order = [*keys, *sums, *([line_count] if line_count else []), *distinct]
    if not mask:
        aggs = [F.sum(v).alias(n) for n, v in sums.items()]
        if line_count:
            aggs.append(F.count(F.lit(1)).alias(line_count))
        aggs += [F.count_distinct(v).alias(n) for n, v in distinct.items()]
        out = require(df, used).groupBy(*[c.alias(n) for n, c in keys.items()]).agg(*aggs)
        return out.select(*order)
    ok = "_all_present"
    flagged = df.withColumn(ok, all_present(used))

    def only_ok(c: Column) -> Column:
        return F.when(F.col(ok), c)

    aggs = [F.sum(only_ok(v)).alias(n) for n, v in sums.items()]
    aggs += [F.count_distinct(only_ok(v)).alias(n) for n, v in distinct.items()]
    aggs.append(F.count_if(F.col(ok)).alias("_ok_rows"))
    out = flagged.groupBy(*[only_ok(c).alias(n) for n, c in keys.items()]).agg(*aggs)
    out = out.where(F.col("_ok_rows") > 0)
    if line_count:
        out = out.withColumnRenamed("_ok_rows", line_count)
    return out.select(*order)


def rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """The rows of ``df`` where ``condition`` holds, kept without a Filter.

    Each row becomes an array of itself, or null where the condition fails, and
    ``explode`` emits the kept rows. Catalyst pushes an ordinary filter on
    computed columns below the projection that computes them and evaluates those
    expressions again inside the filter. Use this when the columns come from an
    expensive projection such as a text parse; over stored typed columns prefer a
    plain ``where``, which can reach the Parquet scan.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.explode(F.when(condition, F.array(row))).alias("_kept")).select("_kept.*")

"""The parse rule for ``;``-delimited purchase lines, as column expressions.

A line is split at every ``;``. Field *i* is the (i+1)-th piece; pieces after the
ninth are ignored and a missing piece is null. Text fields are kept untrimmed.
``txn_ts`` is null unless field 0 is exactly ``yyyy-MM-dd HH:mm:ss`` with a real
calendar date and time. ``qty``, ``cost`` and ``sales`` are null unless the field,
after removing leading and trailing spaces, is an optional sign and ASCII digits
whose value fits in a signed 64-bit integer.

Everything here is a built-in expression, so parsing runs inside whole-stage
code generation with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll import schema

# Exact shape of a timestamp field and of an integer field (after trimming spaces).
# `$` would also match before a final line break; `\z` matches at the very end only.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def split_fields(line: Column | str) -> Column:
    """All pieces of the line, trailing empty pieces kept."""
    return F.split(F.col(line) if isinstance(line, str) else line, schema.FIELD_SEPARATOR, -1)


def field(pieces: Column, index: int) -> Column:
    """Piece ``index`` (0-based), or null when the line has fewer pieces."""
    return F.get(pieces, index)


def parse_timestamp(text: Column) -> Column:
    """Zone-free timestamp, or null unless the text is a valid ``yyyy-MM-dd HH:mm:ss``.

    The pattern check rejects the looser forms a cast would accept (a bare date,
    a ``T`` separator, fractions); the cast rejects impossible dates such as
    30 February instead of rolling them over.
    """
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_long(text: Column) -> Column:
    """64-bit integer, or null unless the trimmed text is a signed run of digits."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("bigint"))


def parsed_columns(line: Column | str = "line") -> list[Column]:
    """The nine typed purchase columns parsed from a raw line."""
    pieces = split_fields(line)
    out = [parse_timestamp(field(pieces, 0)).alias("txn_ts")]
    for i, name in enumerate(schema.TEXT_COLUMNS, start=1):
        out.append(field(pieces, i).alias(name))
    for i, name in enumerate(schema.MEASURE_COLUMNS, start=6):
        out.append(parse_long(field(pieces, i)).alias(name))
    return out


def field_count(line: Column | str = "line") -> Column:
    """Number of pieces the line splits into (1 for an empty line)."""
    return F.size(split_fields(line))

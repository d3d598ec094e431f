"""The parse rule against the same rule written by hand in Python, on
generated lines that mix valid and damaged fields."""

from __future__ import annotations

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll import schema
from tillroll.plans.landing import parse_lines

INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1


def parse_by_hand(line: str):
    pieces = line.split(";")
    fields = [pieces[i] if i < len(pieces) else None for i in range(9)]
    ts = None
    f0 = fields[0]
    if f0 is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", f0):
        try:
            ts = datetime.datetime.strptime(f0, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            ts = None
    numbers = []
    for f in fields[6:9]:
        value = None
        if f is not None:
            t = f.strip(" ")
            if re.fullmatch(r"[+-]?[0-9]+", t):
                v = int(t)
                value = v if INT64_MIN <= v <= INT64_MAX else None
        numbers.append(value)
    return (ts, *fields[1:6], *numbers)


dates = st.one_of(
    st.datetimes(
        min_value=datetime.datetime(1900, 1, 1), max_value=datetime.datetime(2100, 12, 31)
    ).map(lambda d: d.strftime("%Y-%m-%d %H:%M:%S")),
    st.sampled_from(
        ["2023-02-30 10:15:00", "2024/03/01 09:00:00", "2024-03-01", "n/a", "", "2024-13-01 00:00:00",
         "2024-01-01 24:00:00", "2024-01-01 10:00:00 ", "2024-01-01T10:00:00", "2024-02-29 23:59:59"]
    ),
)
numbers = st.one_of(
    st.integers(min_value=-(10**6), max_value=10**6).map(str),
    st.integers(min_value=INT64_MIN, max_value=INT64_MAX).map(str),
    st.sampled_from(
        ["x", "12.5", "1,200", "", "NaN", "12345678901234567890", " 7", "7 ", "+5", "-0", "--1",
         "9223372036854775807", "9223372036854775808", "-9223372036854775808", "\t3", "٣"]
    ),
)
texts = st.text(alphabet="AaBbKk 019-_", max_size=4)


@st.composite
def lines(draw):
    fields = [draw(dates)] + [draw(texts) for _ in range(5)] + [draw(numbers) for _ in range(3)]
    keep = draw(st.integers(min_value=0, max_value=11))
    pieces = fields[:keep] if keep <= 9 else fields + ["promo"] * (keep - 9)
    return ";".join(pieces)


@settings(max_examples=25, deadline=None)
@given(st.lists(lines(), min_size=1, max_size=40))
def test_parse_matches_the_rule_by_hand(spark, batch):
    arrived = datetime.datetime(2025, 1, 1)
    df = spark.createDataFrame(
        [("f.txt", i, arrived, line) for i, line in enumerate(batch)], schema.LINE_SCHEMA
    )
    got = {r["line_no"]: tuple(r[c] for c in schema.PURCHASE_COLUMNS) for r in parse_lines(df).collect()}
    assert len(got) == len(batch)
    for i, line in enumerate(batch):
        assert got[i] == parse_by_hand(line), line


def test_a_final_line_break_is_part_of_the_field(spark):
    # Made-up lines that end in a carriage return or hold one inside.
    lines = ["2024-01-01 10:00:00;1;A;B;1;P;1;5;5\r", "2024-01-01 10:00:00\n;1;A;B;1;P;1\r;5;5"]
    df = spark.createDataFrame([("f", i, None, x) for i, x in enumerate(lines)], schema.LINE_SCHEMA)
    first, second = parse_lines(df).orderBy("line_no").collect()
    assert (first["qty"], first["sales"]) == (1, None)
    assert (second["txn_ts"], second["qty"], second["sales"]) == (None, None, 5)

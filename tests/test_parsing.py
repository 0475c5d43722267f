"""Strict cell parsing against a plain-Python statement of the same rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from demandcast.functions.parsing import parse_date, parse_int

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
ASCII_DIGITS = "0123456789"


def expected_int(text):
    if text is None:
        return None
    s = text.strip(" ")
    body = s[1:] if s[:1] in "+-" else s
    if not body or any(ch not in ASCII_DIGITS for ch in body):
        return None
    value = int(s)
    return value if INT_MIN <= value <= INT_MAX else None


def expected_date(text):
    if text is None:
        return None
    s = text.strip(" ")
    if len(s) != 10 or s[4] != "-" or s[7] != "-":
        return None
    parts = (s[:4], s[5:7], s[8:])
    if any(ch not in ASCII_DIGITS for p in parts for ch in p):
        return None
    try:
        return dt.date(int(parts[0]), int(parts[1]), int(parts[2]))
    except ValueError:
        return None


pieces = st.sampled_from(["", " ", "  ", "+", "-", "0", "7", "00", "12", "2147483647", "2147483648", "-2147483648",
                          "99999999999", "2.5", "1e2", "２", "abc", "\t", "#"])
int_cells = st.one_of(st.none(), st.lists(pieces, max_size=4).map("".join), st.integers(-(2**40), 2**40).map(str))
date_cells = st.one_of(
    st.none(),
    st.builds(
        lambda pad1, y, m, d, pad2, sep: f"{pad1}{y:04d}{sep}{m:02d}{sep}{d:02d}{pad2}",
        st.sampled_from(["", " ", "  ", "\t"]),
        st.integers(1, 9999),
        st.integers(0, 13),
        st.integers(0, 32),
        st.sampled_from(["", " ", "x"]),
        st.sampled_from(["-", "-", "/", "."]),
    ),
    st.text(alphabet="0123456789-/ .０", max_size=12),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(int_cells, date_cells), min_size=1, max_size=40))
def test_parsers_follow_the_rules(spark, cells):
    df = spark.createDataFrame(cells, "i string, d string")
    got = df.select("i", "d", parse_int("i").alias("pi"), parse_date("d").alias("pd")).collect()
    for row in got:
        assert row.pi == expected_int(row.i), row.i
        assert row.pd == expected_date(row.d), row.d

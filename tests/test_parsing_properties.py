"""The strict landing parser against a plain-Python statement of the same rules."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.sources.landing import parse_amount, parse_timestamp

AMOUNT_RULE = re.compile(r"-?[0-9]+(\.[0-9]+)?")
TIMESTAMP_RULE = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-5][0-9])(\.[0-9]{1,6})?Z?"
)


def expected_amount(text):
    if text is None or text == "":
        return None
    trimmed = text.strip(" ")
    return float(trimmed) if AMOUNT_RULE.fullmatch(trimmed) else None


def expected_timestamp(text):
    if text is None or text == "":
        return None
    m = TIMESTAMP_RULE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    micros = int((m.group(7) or ".0")[1:].ljust(6, "0"))
    try:
        return dt.datetime(y, mo, d, h, mi, s, micros, tzinfo=dt.timezone.utc)
    except ValueError:
        return None


# Generated strings mix digits, signs, separators and spaces, including a no-break space and a tab.
amount_text = st.one_of(
    st.text(alphabet="0123456789.-, $aN\u00a0\tE", max_size=10),
    st.builds(lambda sign, a, b, pad: f"{pad}{sign}{a}.{b}{pad}",
              st.sampled_from(["", "-", "+"]), st.integers(0, 99999), st.integers(0, 999),
              st.sampled_from(["", " ", "  ", "\u00a0"])),
)

two = st.integers(0, 99).map(lambda v: f"{v:02d}")
timestamp_text = st.one_of(
    st.builds(
        lambda y, mo, d, sep, h, mi, s, frac, z: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{z}",
        st.integers(1900, 2100), st.sampled_from(["00", "01", "02", "06", "12", "13"]),
        st.sampled_from(["00", "01", "28", "29", "30", "31", "32"]), st.sampled_from([" ", "T", "  ", "t"]),
        st.sampled_from(["00", "08", "23", "24"]), two, two,
        st.sampled_from(["", ".1", ".123456", ".1234567", "."]), st.sampled_from(["", "Z", "z", "+00:00"]),
    ),
    st.text(alphabet="0123456789-: T/NA", max_size=20),
)


@settings(max_examples=4, deadline=None)
@given(st.lists(amount_text, min_size=40, max_size=120))
def test_amount_parser_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_amount(F.nullif("t", F.lit(""))).alias("v")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == expected_amount(text), repr(text)


@settings(max_examples=4, deadline=None)
@given(st.lists(timestamp_text, min_size=40, max_size=120))
def test_timestamp_parser_follows_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", F.unix_micros(parse_timestamp(F.nullif("t", F.lit("")))).alias("v")).collect()
    got = {r.i: r.v for r in rows}
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    for i, text in enumerate(texts):
        want = expected_timestamp(text)
        want = None if want is None else (want - epoch) // dt.timedelta(microseconds=1)
        assert got[i] == want, repr(text)

"""Property tests: generated inputs checked against plain-Python statements of the rules."""

from __future__ import annotations

import math
import re
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions.dates import parse_iso_utc
from shelfwise.functions.numbers import lenient_double
from shelfwise.operators import quality as Q
from shelfwise.operators.dedup import dedup_latest
from shelfwise.operators.validate import structure_quarantine, validate_structure
from shelfwise.plans import inputs
from shelfwise.specs import FEEDS, SALES

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

_digits = st.integers(min_value=0, max_value=99).map(lambda n: f"{n:02d}")
_date_text = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y:04d}-{mo}-{d}" + (
        "" if sep is None else f"{sep}{h}:{mi}:{s}{frac}{zone}"),
    st.integers(min_value=0, max_value=9999), _digits, _digits,
    st.sampled_from([None, "T", " ", "t"]), _digits, _digits, _digits,
    st.sampled_from(["", ".5", ".123456", ".1234567"]),
    st.sampled_from(["", "Z", "+03:00", "-05:30", "+3:00"]),
)


def python_parse(text: str):
    """The date rule, stated directly: shape, calendar validity, year range, offset to UTC."""
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?)?", text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    if not 1678 <= int(y) <= 2261:
        return None
    try:
        t = datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                     int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


@SETTINGS
@given(st.lists(_date_text, min_size=20, max_size=60))
def test_date_parse_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(parse_iso_utc(F.col("s")).alias("t")).collect()]
    assert got == [python_parse(t) for t in texts]


_number_text = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(min_value=-10**12, max_value=10**12).map(str),
    st.sampled_from(["1234.5", " 12 ", "\t7\t", "12,5", "n/a", "", "1e5", "-0.0", ".5", "5.", "12d", "0x10",
                     "NaN", "Infinity", "1" * 250, "+3"]),
)


def python_number(text: str):
    if not re.fullmatch(r"\s*[+-]?(\d{1,200}(\.\d*)?|\.\d+)([eE][+-]?\d{1,2})?\s*", text):
        return None
    x = float(text)
    return None if math.isnan(x) or math.isinf(x) else x


@SETTINGS
@given(st.lists(_number_text, min_size=20, max_size=60))
def test_lenient_numbers_match_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.x for r in df.select(lenient_double(F.col("s")).alias("x")).collect()]
    assert got == [python_number(t) for t in texts]


def test_kept_plus_quarantined_is_every_record(spark, sf001):
    for name, spec in FEEDS.items():
        records = inputs.feed(spark, sf001, name)
        kept = validate_structure(records, spec).select("record_id")
        rejected = structure_quarantine(records, spec).select("record_id")
        both = kept.unionByName(rejected)
        assert both.count() == records.count() == both.distinct().count()


def test_uniqueness_after_dedup_is_one(spark, sf001):
    from shelfwise.operators.clean import clean_feed

    rows = dedup_latest(clean_feed(inputs.feed(spark, sf001, "sales"), SALES), SALES.business_key)
    p = Q.profile_source(rows, SALES, None)
    assert p.k_uniqueness == 1.0 and 0.0 <= p.k_completeness <= 1.0


_rows = st.lists(st.tuples(
    st.sampled_from(["a", "b", None]), st.sampled_from(["1", "2", None]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=3)),
), min_size=1, max_size=40)


@SETTINGS
@given(_rows)
def test_dedup_matches_brute_force(spark, rows):
    data = [(i, k1, k2, None if v is None else datetime(2026, 1, 1) + timedelta(days=v))
            for i, (k1, k2, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "record_id bigint, k1 string, k2 string, lastChangeDate timestamp")
    best = {}
    for rid, k1, k2, v in data:
        rank = (v is not None, v or datetime.min, -rid)
        if (k1, k2) not in best or rank > best[(k1, k2)][0]:
            best[(k1, k2)] = (rank, rid)
    got = sorted(r.record_id for r in dedup_latest(df, ["k1", "k2"]).collect())
    assert got == sorted(rid for _, rid in best.values())

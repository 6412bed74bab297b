"""Queries without reference SQL, checked against brute-force computations in Python."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from shelfwise.plans import analytics, audit, ingest, inputs, staging


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    return json.dumps(v)


def test_parse_records_matches_python_json(spark, small):
    rows = inputs.feed(spark, small, "sales").select("record_id", "payload").collect()
    required = {"srid", "date", "nmId", "supplierArticle", "priceWithDisc", "saleID"}
    expected = {}
    for r in rows:
        try:
            obj = json.loads(r.payload)
        except (TypeError, ValueError):
            continue
        if isinstance(obj, dict) and required <= obj.keys():
            expected[r.record_id] = {k: _text(v) for k, v in obj.items()}
    got = ingest.sales_as_columns(spark, small)
    keys = [c for c in got.columns if c != "record_id"]
    assert set(keys) == {k for d in expected.values() for k in d}
    actual = {r.record_id: {k: r[k] for k in keys} for r in got.collect()}
    assert actual.keys() == expected.keys()
    for rid, d in expected.items():
        assert {k: v for k, v in actual[rid].items() if v is not None} == {k: v for k, v in d.items() if v is not None}


def test_approx_uniqueness_within_two_percent(spark, sf001):
    exact = {r.source: r.k_uniqueness for r in audit.uniqueness(spark, sf001).collect()}
    for r in staging.approx_key_uniqueness(spark, sf001).collect():
        assert abs(r.k_uniqueness_est - exact[r.source]) <= 0.02 * exact[r.source]


def test_logical_validity_is_the_sum_of_its_parts(spark, sf001):
    rng = defaultdict(int)
    for r in audit.range_violations(spark, sf001).collect():
        rng[r.source] += r.n_out
    bad = defaultdict(int)
    for r in audit.invalid_dates(spark, sf001).collect():
        bad[r.source] += r.n_invalid
    for r in audit.logical_validity(spark, sf001).collect():
        assert (r.n_out_of_range, r.n_invalid_dates) == (rng[r.source], bad[r.source])
        assert all(int(e.rsplit(":", 1)[1]) > 0 for e in r.errors)


def test_quality_log_entry_is_the_audit_as_json(spark, sf001):
    rows = {r.source: r for r in audit.staging_audit(spark, sf001).collect()}
    entry = audit.logged_audit(spark, sf001).collect()
    assert len(entry) == 1
    doc = json.loads(entry[0].report)
    assert doc["analytics_readiness"] == {"ready": rows["analytics_readiness"].analytics_ready,
                                          "issues": list(rows["analytics_readiness"].issues)}
    for source in ("orders", "sales", "stocks"):
        assert doc[source]["total"] == rows[source].total
        assert doc[source]["k_uniqueness"] == rows[source].k_uniqueness
        assert doc[source]["logical_errors"] == list(rows[source].logical_errors)


def test_schema_findings_on_text_dates(spark, sf001):
    got = sorted((r.source, r.column, r.code) for r in audit.schema_conformance(spark, sf001).collect())
    assert got == [("orders", "date", "not_datetime"), ("orders", "lastChangeDate", "not_datetime"),
                   ("sales", "date", "not_datetime")]


def _parse(text):
    from shelfwise.plans.reference_sql import _DATE_SHAPE  # the accepted shape, as a regex
    import re

    if text is None or not re.fullmatch(_DATE_SHAPE, text):
        return None
    s = text.replace(" ", "T")
    if len(s) == 10:
        s += "T00:00:00"
    if not (s.endswith("Z") or re.search(r"[+-]\d{2}:\d{2}$", s)):
        s += "+00:00"
    try:
        d = datetime.fromisoformat(s.replace("Z", "+00:00"))
    except ValueError:
        return None
    if not 1678 <= int(text[:4]) <= 2261:
        return None
    return (d - d.utcoffset()).replace(tzinfo=None)


def test_weekly_profit_matches_a_python_computation(spark, small):
    staged = [r.asDict() for r in inputs.staged(spark, small, "sales").collect()]
    sheet = [r.asDict() for r in inputs.reference(spark, small).collect()]

    def canon(x):
        if x is None:
            return None
        x = x.strip()
        while x.endswith("0") and "." in x:
            x = x[:-1]
        x = x[:-1] if x.endswith(".") else x
        return None if x.lower() in ("none", "nan", "") else x

    latest = {}
    for r in staged:
        key = (r["srid"], canon(r["nmId"]), r["saleID"])
        version = (_parse(r["lastChangeDate"]) is not None, _parse(r["lastChangeDate"]) or datetime.min,
                   r["stg_loaded_at"])
        if key not in latest or version > latest[key][0]:
            latest[key] = (version, r)
    costs = defaultdict(list)
    for c in sheet:
        costs[c["nm_id"]].append((c["valid_from"], c["cost_price"]))

    def cost_at(nm, d):
        vs = costs.get(nm, [])
        if d is None:
            nulls = [p for v, p in vs if v is None]
            if nulls:
                return max(nulls)
            dated = [(v, p) for v, p in vs if v is not None]
            return max(dated)[1] if dated else None
        ok = [(v, p) for v, p in vs if v is not None and v <= d]
        return max(ok)[1] if ok else None

    expected = defaultdict(lambda: [0.0, 0.0, 0.0])
    for _, r in latest.values():
        d = _parse(r["date"])
        sign = {"sale": 1.0, "return": -1.0}.get(r["operation_type"])
        week = d and (d - timedelta(days=d.weekday())).replace(hour=0, minute=0, second=0, microsecond=0)
        nm = canon(r["nmId"])
        c = cost_at(nm, d)
        acc = expected[(nm, week)]
        if sign is not None:
            acc[0] += sign * r["priceWithDisc"]
            if c is not None:
                acc[1] += sign * r["priceWithDisc"]
                acc[2] += sign * c
    got = {(r.nmId, r.week_start): r for r in analytics.weekly_profit(spark, small).collect()}
    assert got.keys() == expected.keys() and any(week is None for _, week in got)
    for k, (rev, rev_c, cost) in expected.items():
        r = got[k]
        assert (r.revenue or 0.0) == pytest.approx(rev, abs=1e-6)
        assert (r.revenue_with_cost or 0.0) == pytest.approx(rev_c, abs=1e-6)
        assert (r.cost or 0.0) == pytest.approx(cost, abs=1e-6)

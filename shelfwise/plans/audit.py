"""Catalogue queries that score staging tables (or fresh batches) for quality and readiness.

Each source is profiled with one aggregate (see :mod:`shelfwise.operators.quality`); the
outputs below are assembled from those few figures.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, LongType, StringType, StructField, StructType, TimestampType,
)

from shelfwise.operators import quality as Q
from shelfwise.plans import inputs, params
from shelfwise.plans.preprocess import prepare_feed, run_preprocessing, scheduled_run, staged_table
from shelfwise.sources import layers
from shelfwise.sources.workspace import new_workspace
from shelfwise.specs import FEEDS

REPORT_SCHEMA = StructType([
    StructField("source", StringType()),
    StructField("total", LongType()),
    StructField("k_completeness", DoubleType()),
    StructField("k_uniqueness", DoubleType()),
    StructField("n_duplicates", LongType()),
    StructField("schema_errors", ArrayType(StringType())),
    StructField("n_out_of_range", LongType()),
    StructField("n_invalid_dates", LongType()),
    StructField("logical_errors", ArrayType(StringType())),
    StructField("analytics_ready", BooleanType()),
    StructField("missing_for_analytics", ArrayType(StringType())),
    StructField("issues", ArrayType(StringType())),
    StructField("checked_at", TimestampType()),
])


def _staged_tables(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {n: inputs.staged(spark, base_dir, n) for n in inputs.FEED_NAMES}


def _profiles(tables: dict[str, DataFrame], now: datetime | None = params.CHECKED_AT,
              figures: frozenset[str] = Q.FIGURES) -> dict[str, Q.SourceProfile]:
    """Profile the sources side by side (one aggregate job each, submitted concurrently)."""
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = {n: pool.submit(Q.profile_source, df, FEEDS[n], now, figures) for n, df in tables.items()}
        return {n: f.result() for n, f in futures.items()}


def completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filled analytics cells over required cells, per staging table."""
    ps = _profiles(_staged_tables(spark, base_dir), figures=frozenset({"filled"}))
    return spark.createDataFrame(
        [(n, p.n_required, p.n_filled, p.k_completeness) for n, p in ps.items()],
        "source string, n_required bigint, n_filled bigint, k_completeness double")


def uniqueness(spark: SparkSession, base_dir: str) -> DataFrame:
    """One minus the share of rows repeating a business key, per staging table."""
    ps = _profiles(_staged_tables(spark, base_dir), figures=frozenset({"keys"}))
    return spark.createDataFrame(
        [(n, p.n_duplicates, p.k_uniqueness) for n, p in ps.items()],
        "source string, n_duplicates bigint, k_uniqueness double")


def schema_conformance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected staging columns that are missing or of the wrong type family."""
    rows = [(n, c, code) for n, df in _staged_tables(spark, base_dir).items()
            for c, code in Q.schema_findings(df, FEEDS[n])]
    return spark.createDataFrame(rows, "source string, column string, code string")


def range_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    ps = _profiles(_staged_tables(spark, base_dir), figures=frozenset({"ranges"}))
    return spark.createDataFrame(
        [(n, c, k) for n, p in ps.items() for c, k in p.out_of_range.items()],
        "source string, column string, n_out bigint")


def invalid_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    ps = _profiles(_staged_tables(spark, base_dir), figures=frozenset({"dates"}))
    return spark.createDataFrame(
        [(n, c, k) for n, p in ps.items() for c, k in p.invalid_dates.items()],
        "source string, column string, n_invalid bigint")


def future_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    sales = Q.profile_source(inputs.staged(spark, base_dir, "sales"), FEEDS["sales"], params.CHECKED_AT, frozenset({"future"}))
    return spark.createDataFrame([(sales.n_future or 0,)], "n_future bigint")


def logical_validity(spark: SparkSession, base_dir: str) -> DataFrame:
    ps = _profiles(_staged_tables(spark, base_dir), figures=frozenset({"ranges", "dates", "future"}))
    return spark.createDataFrame(
        [(n, sum(p.out_of_range.values()), sum(p.invalid_dates.values()), Q.logical_errors(p))
         for n, p in ps.items()],
        "source string, n_out_of_range bigint, n_invalid_dates bigint, errors array<string>")


def missing_for_analytics(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = []
    for n, df in _staged_tables(spark, base_dir).items():
        missing = Q.missing_for_analytics(df.columns, FEEDS[n])
        rows.append((n, missing, not missing))
    return spark.createDataFrame(rows, "source string, missing array<string>, analytics_ready boolean")


def sales_date_span(spark: SparkSession, base_dir: str) -> DataFrame:
    p = Q.profile_source(inputs.staged(spark, base_dir, "sales"), FEEDS["sales"], None, frozenset({"span"}))
    to_ts = (lambda m: None if m is None else datetime.fromtimestamp(m / 1e6, tz=params.CHECKED_AT.tzinfo))
    return spark.createDataFrame(
        [(to_ts(p.min_date_micros), to_ts(p.max_date_micros), p.span_days)],
        "min_date timestamp, max_date timestamp, span_days bigint")


def _reference_rows(spark: SparkSession, base_dir: str) -> int | None:
    ref = inputs.reference_or_none(spark, base_dir)
    return None if ref is None else ref.count()


def analytics_readiness(spark: SparkSession, base_dir: str) -> DataFrame:
    ps = _profiles(_staged_tables(spark, base_dir), figures=frozenset({"span", "cost"}))
    issues = Q.readiness_issues(ps, _reference_rows(spark, base_dir))
    return spark.createDataFrame([(not issues, issues)], "ready boolean, issues array<string>")


# --------------------------------------------------------------------------- full report

def report_rows(profiles: dict[str, Q.SourceProfile], tables: dict[str, DataFrame],
                reference_rows: int | None, checked_at: datetime) -> list[tuple]:
    """Per-source rows then the readiness verdict row, as in the quality report."""
    rows = []
    for name, p in profiles.items():
        spec = FEEDS[name]
        if p.total == 0:
            rows.append((name, 0, 0.0, 0.0, 0, [], 0, 0, [], False, [], [], checked_at))
            continue
        missing = Q.missing_for_analytics(p.columns, spec)
        rows.append((
            name, p.total, Q.round_half_up(p.k_completeness), Q.round_half_up(p.k_uniqueness),
            p.n_duplicates, [f"{code}:{c}" for c, code in Q.schema_findings(tables[name], spec)],
            sum(p.out_of_range.values()), sum(p.invalid_dates.values()), Q.logical_errors(p),
            not missing, missing, [], checked_at,
        ))
    issues = Q.readiness_issues(profiles, reference_rows)
    rows.append(("analytics_readiness", None, None, None, None, None, None, None, None,
                 not issues, None, issues, checked_at))
    return rows


def _report(spark: SparkSession, tables: dict[str, DataFrame], reference_rows: int | None) -> list[tuple]:
    profiles = _profiles(tables, params.CHECKED_AT)
    return report_rows(profiles, tables, reference_rows, params.CHECKED_AT)


def batch_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality report over freshly prepared batches of the three feeds."""
    reference = inputs.reference_or_none(spark, base_dir)
    tables = inputs.per_feed(lambda n: prepare_feed(inputs.feed(spark, base_dir, n), FEEDS[n],
                                                    reference if FEEDS[n].costed else None))
    rows = _report(spark, tables, None if reference is None else reference.count())
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def report_document(rows: list[tuple]) -> str:
    """The report as one JSON object: a member per source and the readiness verdict."""
    doc: dict = {}
    names = [f.name for f in REPORT_SCHEMA.fields]
    for row in rows:
        d = dict(zip(names, row))
        if d["source"] == "analytics_readiness":
            doc["analytics_readiness"] = {"ready": d["analytics_ready"], "issues": d["issues"]}
        else:
            d["checked_at"] = d["checked_at"].isoformat()
            doc[d["source"]] = d
    return json.dumps(doc, ensure_ascii=False)


def audit_tables(spark: SparkSession, tables: dict[str, DataFrame], reference_rows: int | None, root: str,
                 checked_at: datetime) -> list[tuple]:
    """Audit the tables and append one entry to the quality log under ``root``; earlier entries stay."""
    rows = report_rows(_profiles(tables, checked_at), tables, reference_rows, checked_at)
    entry = spark.createDataFrame([(checked_at, report_document(rows))], "checked_at timestamp, report string")
    layers.append_quality_log(entry, root)
    return rows


def _audit(spark: SparkSession, base_dir: str) -> tuple[list[tuple], str]:
    """Audit all staged loads, append one quality-log entry; return rows and the log root."""
    root = new_workspace(spark, "quality_audit")
    rows = audit_tables(spark, _staged_tables(spark, base_dir), _reference_rows(spark, base_dir), root, params.CHECKED_AT)
    return rows, root


def staging_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit every staged load against the cost sheet; logs one entry as a side output."""
    rows, _ = _audit(spark, base_dir)
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def logged_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality-log entry an audit appends, read back from the log."""
    _, root = _audit(spark, base_dir)
    return layers.read_quality_log(spark, root).select("checked_at", "report")


def audited_weekly_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two scheduled runs a week apart into the same layers, everything staged audited after each.

    The first run takes all records that had arrived, the second those changed in the week before it.
    """
    root = new_workspace(spark, "weekly_runs")
    feeds, reference = inputs.feeds(spark, base_dir), inputs.reference_or_none(spark, base_dir)
    reference_rows = None if reference is None else reference.count()
    counts = []
    for loaded_at in (params.LOADED_AT - timedelta(days=7), params.LOADED_AT):
        arrived = {n: df.where(F.col("fetched_at") <= F.lit(loaded_at)) for n, df in feeds.items()}
        job = scheduled_run if counts else run_preprocessing
        runs = job(spark, arrived, reference, root, loaded_at)
        counts += [(loaded_at, r.feed, r.rows_extracted, r.rows_extracted - r.rows_clean, r.rows_staged) for r in runs]
        audit_tables(spark, {n: staged_table(spark, root, n) for n in feeds}, reference_rows, root, loaded_at)
    runs = spark.createDataFrame(
        counts, "checked_at timestamp, source string, rows_extracted bigint, rows_rejected bigint, rows_staged bigint")
    figures = F.from_json("report", "map<string, struct<total: bigint, n_duplicates: bigint, k_uniqueness: double>>")
    return runs.join(layers.read_quality_log(spark, root), "checked_at").withColumn("audit", figures[F.col("source")]).select(
        *runs.columns, "audit.*")

"""The preprocessing job: extract, land raw, validate, clean, deduplicate, attach cost, stage.

A run first notes down which records it takes from every feed.  Then there are three writes per feed:
the raw landing of these records, the rejected ones with their reasons, and the staging append of the
deduplicated rows.  All but the landing work from what the raw layer holds, and all row counts and
cursors are read from what was committed.  One load time stamps the whole run.

A run started again with the same load time finishes with the records it first took, whatever has
arrived since.  It skips the writes that are committed and redoes one that was cut off halfway.
Cursors are stored only after all staging writes.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from shelfwise.functions.dates import parse_iso_utc
from shelfwise.functions.json import whole_numbers
from shelfwise.operators.asof import asof_cost_join
from shelfwise.operators.clean import accepted, applying_reasons, clean_feed, discover_keys, present_keys, reject_reasons, undeclared_fields
from shelfwise.operators.dedup import dedup_latest
from shelfwise.operators.validate import PAYLOAD_MAP, parsed_payload, validate_structure, with_payload_map
from shelfwise.sources import layers
from shelfwise.sources.tables import spread_small_input
from shelfwise.specs import FEEDS, ID_FIELDS, STAGED_COLUMNS, FeedSpec

def select_changed(records: DataFrame, since: datetime | None) -> DataFrame:
    """Records changed at or after ``since``; records without a usable change time are kept
    too, so nothing is silently lost (validation rejects them later if they are broken).

    Records of the raw layer have their change time as a column; that of others is parsed.
    """
    if since is None:
        return records
    if "changed_at" in records.columns:
        changed_at = F.col("changed_at")
    else:
        if PAYLOAD_MAP not in records.columns:
            # How ids are written doesn't matter here.
            records = parsed_payload(records, F.col("payload"))
        changed_at = parse_iso_utc(F.element_at(F.col(PAYLOAD_MAP), F.lit("lastChangeDate")))
    return records.where(changed_at.isNull() | (changed_at >= F.lit(since).cast(TimestampType())))


def last_week(loaded_at: datetime) -> datetime:
    """Midnight UTC seven days before the load's date: where a run starts if nothing else is said."""
    day = loaded_at.astimezone(timezone.utc).replace(hour=0, minute=0, second=0, microsecond=0)
    return day - timedelta(days=7)


def staged_rows(clean: DataFrame, spec: FeedSpec, reference: DataFrame | None,
                tiebreak: Sequence[Column] | None = None) -> DataFrame:
    """Newest version per business key, then (orders, sales) the cost in force."""
    return with_costs(dedup_latest(clean, spec.business_key, spec.version_column, tiebreak), spec, reference)


def with_costs(rows: DataFrame, spec: FeedSpec, reference: DataFrame | None) -> DataFrame:
    """The rows with the cost in force, if the feed has costs."""
    return asof_cost_join(rows, reference) if spec.costed else rows


def prepare_feed(records: DataFrame, spec: FeedSpec, reference: DataFrame | None) -> DataFrame:
    """The staged rows for a batch of records, before the load stamp (no writes)."""
    clean = clean_feed(records, spec)
    rows = staged_rows(clean, spec, reference)
    return rows.select(*[c for c in STAGED_COLUMNS[spec.name] if c != "stg_loaded_at"])


def staged_table(spark: SparkSession, root: str, feed: str, loaded_at: datetime | None = None) -> DataFrame:
    """The staged rows of all loads, or of one; an empty table with their columns if there are none."""
    try:
        return layers.read_staging(spark, root, feed, loaded_at)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    records = spark.createDataFrame([], "record_id bigint, payload string")
    costs = spark.createDataFrame([], "nm_id string, cost_price double, valid_from timestamp")
    rows = staged_rows(clean_feed(records, FEEDS[feed], ()), FEEDS[feed], costs)
    return rows.withColumn("stg_loaded_at", F.lit(loaded_at).cast(TimestampType()))


@dataclass
class FeedRun:
    feed: str
    since: datetime | None
    rows_extracted: int
    rows_valid: int
    rows_clean: int
    rows_staged: int
    next_cursor: datetime | None


def take_records(records: DataFrame, feed: str, root: str, loaded_at: datetime, since: datetime | None = None,
                 run: str = "", untaken: bool = False) -> DataFrame:
    """The ids of the records that a run takes from a feed, fixed by its first attempt.

    It takes what changed since ``since``, or with ``untaken`` what no run has taken yet.
    """
    spark = records.sparkSession
    taken = layers.read_load(spark, root, layers.TAKEN, feed, loaded_at, run)
    if taken is not None:
        return taken
    chosen = select_changed(records if since is None else spread_small_input(records), since).select("record_id")
    earlier = layers.read_taken(spark, root, feed) if untaken else None
    if earlier is not None:
        # A cut-off attempt of this very run may have left some ids; they are chosen again.
        others = earlier.where(F.col("load_id") != layers.load_id(loaded_at, run))
        chosen = chosen.join(others, "record_id", "left_anti")
    layers.store_taken(chosen, root, feed, loaded_at, run)
    return layers.read_load(spark, root, layers.TAKEN, feed, loaded_at, run)


def landed_keys(landed: DataFrame, spec: FeedSpec) -> list[str]:
    """The keys that valid records of a raw load carry, in the order in which payloads first have them."""
    valid = F.size(F.array_except(F.array(*map(F.lit, spec.required_keys)), "fields")) == 0
    rows = landed.where(valid).select(F.posexplode("fields").alias("place", "key")).groupBy("key").agg(F.min("place").alias("place"))
    return [r["key"] for r in sorted(rows.collect(), key=lambda r: (r["place"], r["key"]))]


def run_feed(
    spark: SparkSession,
    records: DataFrame,
    spec: FeedSpec,
    reference: DataFrame | None,
    root: str,
    loaded_at: datetime,
    since: datetime | None = None,
    stages: tuple[str, ...] = ("raw", "rejects", "stage"),
    rules: tuple[str, ...] | None = None,
    run: str = "",
    all_fields: bool = False,
) -> FeedRun:
    """Run one feed: land its extracted records raw, set rejected ones aside, stage its cleaned rows.

    ``stages`` limits the run to some of the three writes.  Writes already committed for this
    load are not redone.  ``rules``: the bounds rules to apply; by default those whose field
    some valid record of the batch carries.  ``run`` tells loads with the same load time apart.
    ``all_fields`` stages every field that the records carry, not only those the feed declares;
    of a key's equally new records it keeps the one with the greatest ``record_id``.
    """
    extracted = select_changed(spread_small_input(records), since)
    if "raw" in stages:
        taken = take_records(records, spec.name, root, loaded_at, since, run)
        if taken.isEmpty():
            return FeedRun(spec.name, since, 0, 0, 0, 0, since)
        extracted = layers.read_load(spark, root, layers.RAW, spec.name, loaded_at, run)
        if extracted is None:
            layers.land_raw(records.join(taken, "record_id", "left_semi"), root, spec.name, loaded_at, run)
            extracted = layers.read_load(spark, root, layers.RAW, spec.name, loaded_at, run)
    keys = None
    if all_fields or (rules is None and "raw" in stages):
        keys = landed_keys(extracted, spec) if "raw" in stages else discover_keys(validate_structure(extracted, spec))
    if rules is None:
        rules = [r for r in spec.bound_rules if r in keys] if keys is not None else present_keys(records, spec.bound_rules, spec)

    # The raw layer knows each record's faults and business key.
    known = "faults" in extracted.columns and set(rules) <= set(spec.bound_rules)
    n_structure = n_bounds = 0
    if "rejects" in stages:
        if known:
            judged, reasons = extracted, applying_reasons(F.col("faults"), rules)
        else:
            judged, reasons = with_payload_map(extracted), reject_reasons(spec, rules)
        rejects = judged.select(F.lit(spec.name).alias("feed"), "record_id", "payload", reasons.alias("reasons"))
        layers.quarantine(rejects.where(F.size("reasons") > 0), root, "rejects", loaded_at, run)
        n_structure, n_bounds = layers.rejected_rows(spark, root, spec.name, loaded_at, run)

    staged = layers.read_load(spark, root, layers.STAGING, spec.name, loaded_at, run) if "stage" in stages else None
    if "stage" in stages and staged is None:
        batch, applying, tiebreak = extracted, rules, [F.col("record_id").desc()] if all_fields else None
        if known:
            # Rejected records and older versions go first, so that only payloads that are staged are parsed again.
            batch = dedup_latest(extracted.where(accepted(F.col("faults"), rules)), ["business_key"], "changed_at", tiebreak)
            batch, applying = batch.select("record_id", "payload"), ()
        if all_fields:
            ids_whole = batch.drop(PAYLOAD_MAP).withColumn("payload", whole_numbers(F.col("payload"), ID_FIELDS))
            batch = with_payload_map(ids_whole, literal_numbers=True)
        clean = clean_feed(batch if known else validate_structure(batch, spec), spec, applying, validated=True,
                           extra=undeclared_fields(keys, spec) if all_fields else None)
        rows = with_costs(clean, spec, reference) if known else staged_rows(clean, spec, reference, tiebreak)
        if not all_fields:
            rows = rows.select(*[c for c in STAGED_COLUMNS[spec.name] if c != "stg_loaded_at"])
        layers.stage(rows, root, spec.name, loaded_at, run)
        staged = layers.read_load(spark, root, layers.STAGING, spec.name, loaded_at, run)

    # Counted from written files, so the figures stay exact when lost tasks ran again.
    n_extracted, cursor = (extracted.agg(F.count(F.lit(1)), F.max("changed_at")).first() if "raw" in stages else (extracted.count(), None))
    n_valid = n_extracted - n_structure
    return FeedRun(spec.name, since, n_extracted, n_valid, n_valid - n_bounds, staged.count() if staged else 0,
                   cursor if since is not None and cursor is not None else since)


def run_preprocessing(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    reference: DataFrame | None,
    root: str,
    loaded_at: datetime,
    since: datetime | None | dict[str, datetime | None] = None,
    only: tuple[str, ...] | None = None,
    rules: dict[str, tuple[str, ...]] | None = None,
    run: str = "",
    all_fields: bool = True,
    untaken: bool = False,
) -> list[FeedRun]:
    """Run the feeds (orders, sales, stocks) with one load time; results come in that order.

    ``since``: one cursor for all feeds or one per feed; None takes every record.
    ``only``: restrict to some feeds (the others are left for a later run of the same load).
    ``rules``: fixed bounds rules per feed (see :func:`run_feed`); absent feeds discover theirs.
    ``all_fields``: stage every field that the records carry, or only those the feeds declare.
    ``untaken``: take every record that no run has taken yet, however old its change.
    """
    names = [n for n in ("orders", "sales", "stocks") if n in feeds]

    def start(name: str) -> datetime | None:
        return since.get(name) if isinstance(since, dict) else since

    def one(name: str) -> FeedRun:
        return run_feed(spark, feeds[name], FEEDS[name], reference, root, loaded_at, start(name),
                        rules=(rules or {}).get(name), run=run, all_fields=all_fields)

    # The feeds are independent: their jobs are submitted side by side, so one feed's small
    # jobs and single-task stages overlap with another's.
    with ThreadPoolExecutor(max_workers=max(1, len(names))) as pool:
        # What the run takes is settled for all feeds before anything else is written, in a fixed order,
        # so that a run stopped here leaves the same feeds open every time.
        for name in names:
            take_records(feeds[name], name, root, loaded_at, start(name), run, untaken)
        return list(pool.map(one, [n for n in names if only is None or n in only]))


def scheduled_run(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    reference: DataFrame | None,
    root: str,
    loaded_at: datetime,
    since: datetime | None = None,
) -> list[FeedRun]:
    """Preprocess what changed since ``since``, by default in the week before the load."""
    return run_preprocessing(spark, feeds, reference, root, loaded_at, since or last_week(loaded_at))


def incremental_run(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    reference: DataFrame | None,
    root: str,
    loaded_at: datetime,
    initial_cursor: datetime,
) -> list[FeedRun]:
    """Preprocess what changed since each feed's stored cursor, then store the next cursors.

    Cursors are stored only after every feed is staged, so a run that stops earlier is
    repeated from the old cursors.  It then also keeps its number, finds what it had written and
    does the rest; the next run has a new number and adds its own load, even at the same load time.
    """
    run = layers.finished_runs(spark, root) + 1
    stored = layers.read_cursors(spark, root)
    since = {name: stored.get(name, initial_cursor) for name in feeds}
    runs = run_preprocessing(spark, feeds, reference, root, loaded_at, since, run=str(run))
    layers.store_cursors(spark, root, {r.feed: r.next_cursor for r in runs}, run)
    return runs

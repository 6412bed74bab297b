"""Measurements over raw feeds: field inventory, late versions, reject counts, paging."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from shelfwise.functions.dates import parse_iso_utc
from shelfwise.functions.json import json_type_name, payload_variant_map
from shelfwise.operators.clean import bound_ok, typed_fields
from shelfwise.operators.ordering import global_row_number
from shelfwise.operators.validate import PAYLOAD_MAP, is_structurally_valid, with_payload_map
from shelfwise.specs import FeedSpec


def json_objects(records: DataFrame, *keep: str) -> DataFrame:
    """``m``, the payload's members with their JSON types, of every record that is a JSON object.

    The map comes out of a generator, so that each payload is parsed once (see ``with_payload_map``).
    """
    return records.select(*keep, F.explode(F.array(payload_variant_map(F.col("payload")))).alias("m")).where("m is not null")


def field_changes(records: DataFrame, feed: str) -> DataFrame:
    """Every payload field that appears, vanishes or changes its JSON types from one fetch to the next.

    A null value has no type, and a field without any type in a fetch is absent there.  Only one row per
    fetch and field is left after the first aggregate, however many records there are.
    """
    objects = json_objects(records, "fetch_id")
    # A record without members still makes its fetch one to compare.
    typed = objects.select("fetch_id", F.explode_outer("m").alias("field", "value")).select(
        "fetch_id", "field", json_type_name(F.col("value")).alias("type"))
    seen = typed.groupBy("fetch_id", "field").agg(
        F.array_sort(F.collect_set(F.when(F.col("type") != "null", F.col("type")))).alias("types"))
    in_turn = Window.partitionBy(F.lit(feed)).orderBy("fetch_id")
    fetches = seen.select("fetch_id").distinct().select(
        "fetch_id", F.row_number().over(in_turn).alias("nth"), F.lead("fetch_id").over(in_turn).alias("next_id"))
    present = seen.where("field is not null and size(types) > 0").join(fetches, "fetch_id")
    along, none = Window.partitionBy("field").orderBy("nth"), F.array().cast("array<string>")
    follows = F.coalesce(F.lag("nth").over(along) == F.col("nth") - 1, F.lit(False))
    goes_on = F.coalesce(F.lead("nth").over(along) == F.col("nth") + 1, F.lit(False))
    steps = present.withColumns({"old": F.when(follows, F.lag("types").over(along)).otherwise(none), "goes_on": goes_on})
    came = steps.where("nth > 1 and old <> types").select("fetch_id", "field", F.col("old").alias("old_types"), F.col("types").alias("new_types"))
    went = steps.where("not goes_on and next_id is not null").select(F.col("next_id"), "field", "types", none)
    change = F.when(F.size("old_types") == 0, "appeared").when(F.size("new_types") == 0, "vanished").otherwise("type")
    return came.union(went).select(F.lit(feed).alias("feed"), "fetch_id", "field", change.alias("change"), "old_types", "new_types")


def field_inventory(records: DataFrame, feed: str) -> DataFrame:
    """Per payload key: records that are objects, records having the key, and JSON types."""
    objs = json_objects(records)
    n_records = objs.agg(F.count(F.lit(1)).alias("n_records"))
    kv = objs.select(F.explode("m").alias("field", "v")).select("field", json_type_name(F.col("v")).alias("t"))
    per_key = kv.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_present"),
        F.count_if(F.col("t") == "null").alias("n_null"),
        F.count_if(F.col("t") == "string").alias("n_string"),
        F.count_if(F.col("t") == "number").alias("n_number"),
        F.count_if(F.col("t") == "boolean").alias("n_boolean"),
    )
    # n_records is one row: attach it as a broadcast join on a constant key.
    return per_key.withColumn("_k", F.lit(1)).join(
        F.broadcast(n_records.withColumn("_k", F.lit(1))), "_k").select(
        F.lit(feed).alias("feed"), "field", "n_records", "n_present", "n_null", "n_string",
        "n_number", "n_boolean")


def payload_fingerprint(payload) -> "Column":
    """A 96-bit fingerprint of the payload text plus its length, standing in for the text as a
    grouping key: shuffling ~20 bytes per record instead of the whole payload.  For 10^11
    distinct payloads the expected number of merged pairs is below 10^-6."""
    return F.struct(F.xxhash64(payload).alias("h64"), F.hash(payload).alias("h32"),
                    F.length(payload).alias("len"))


def late_versions(records: DataFrame, feed: str, max_lag: timedelta = timedelta(days=7)) -> DataFrame:
    """Versions (distinct payload texts) whose first fetch came more than ``max_lag`` after
    their change time.

    The change time is read map-side (identical payloads give identical change times), so
    the shuffle carries a fingerprint, the change time, the fetch time and the record id.
    """
    timed = with_payload_map(records).select(
        payload_fingerprint(F.col("payload")).alias("_version"),
        parse_iso_utc(F.element_at(F.col(PAYLOAD_MAP), F.lit("lastChangeDate"))).alias("lastChangeDate"),
        "fetched_at", "record_id",
    ).where(F.col("lastChangeDate").isNotNull())
    versions = timed.groupBy("_version").agg(
        F.min("fetched_at").alias("first_fetched_at"), F.min("record_id").alias("record_id"),
        F.max("lastChangeDate").alias("lastChangeDate"))
    lag_micros = F.unix_micros("first_fetched_at") - F.unix_micros("lastChangeDate")
    limit = int(max_lag.total_seconds() * 1_000_000)
    return versions.where(lag_micros > F.lit(limit)).select(
        F.lit(feed).alias("feed"), "record_id", "lastChangeDate", "first_fetched_at",
        (lag_micros / F.lit(3_600_000_000.0)).alias("lag_hours"))


def reject_counts(records: DataFrame, spec: FeedSpec, rules: Sequence[str]) -> DataFrame:
    """Records lost to structure, to each applying bound (counted independently) and to
    deduplication, in one aggregate over the feed.

    The per-rule flags are computed once as columns, so the aggregate (whose distinct key
    would otherwise repeat every bound test) works on plain booleans.
    """
    parsed = with_payload_map(records)
    valid = is_structurally_valid(spec)
    typed = typed_fields(parsed.withColumn("_valid", valid), spec).withColumn("_valid", valid)
    flags = {f"_fail_{i}": F.col("_valid") & ~bound_ok(f) for i, f in enumerate(rules)}
    clean = F.col("_valid")
    for name in flags:
        clean = clean & ~F.col(name)
    keyed = typed.select("_valid", *[e.alias(n) for n, e in flags.items()],
                         *[F.col(k) for k in spec.business_key])
    keyed = keyed.withColumn("_clean", clean)
    exprs = [F.count_if(~F.col("_valid")).alias("structure")]
    exprs += [F.count_if(F.col(f"_fail_{i}")).alias(f"bound:{f}") for i, f in enumerate(rules)]
    keys = F.struct(*[F.col(k) for k in spec.business_key])
    exprs += [F.count_if(F.col("_clean")).alias("_clean"),
              F.count_distinct(F.when(F.col("_clean"), keys)).alias("_keys")]
    agg = keyed.agg(*exprs)
    reasons = ["structure"] + [f"bound:{f}" for f in rules]
    pairs = [F.struct(F.lit(r).alias("reason"), F.col(f"`{r}`").alias("n")) for r in reasons]
    pairs.append(F.struct(F.lit("duplicate").alias("reason"), (F.col("_clean") - F.col("_keys")).alias("n")))
    return agg.select(F.explode(F.array(*pairs)).alias("r")).select(
        F.lit(spec.name).alias("feed"), "r.reason", F.col("r.n").cast("bigint").alias("n"))


def paged(records: DataFrame, since: datetime, page_size: int = 1000) -> DataFrame:
    """Pages of records changed at or after ``since``, in (change time, record_id) order.

    Equivalent to paging with an inclusive cursor that skips records already returned:
    page k holds ranks (k-1)*size+1 .. k*size of the global order.
    """
    timed = with_payload_map(records).withColumn(
        "lastChangeDate", parse_iso_utc(F.element_at(F.col(PAYLOAD_MAP), F.lit("lastChangeDate"))))
    eligible = timed.where(F.col("lastChangeDate") >= F.lit(since).cast(TimestampType())).select(
        "record_id", "lastChangeDate")
    numbered = global_row_number(eligible, [F.col("lastChangeDate"), F.col("record_id")], "_rank")
    return numbered.select(
        "record_id",
        (F.floor((F.col("_rank") - 1) / F.lit(page_size)) + 1).cast("bigint").alias("page"),
        "lastChangeDate",
    )

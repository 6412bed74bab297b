"""Catalogue queries over the raw feeds: validation, parsing, cleaning and feed measurements.

Every function takes ``(spark, base_dir)``, reads the tables it needs from ``base_dir`` and
returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import clean as C
from shelfwise.operators import feed_metrics
from shelfwise.operators.validate import structure_quarantine as quarantine_records
from shelfwise.operators.validate import validate_structure, with_payload_map
from shelfwise.plans import inputs, params
from shelfwise.plans.preprocess import select_changed
from shelfwise.sources import layers
from shelfwise.sources.tables import spread_small_input
from shelfwise.sources.workspace import new_workspace
from shelfwise.specs import FEEDS, ORDERS, SALES, STOCKS, FeedSpec


def valid_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records of the three feeds that pass structure validation: ``feed, record_id``."""
    return inputs.union_all([
        _valid(spark, base_dir, n).select(F.lit(n).alias("feed"), "record_id")
        for n in inputs.FEED_NAMES
    ])


def structure_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records failing validation with the reason and the missing required keys, written to
    the structure quarantine table and read back from it."""
    root = new_workspace(spark, "structure_quarantine")
    rejects = {n: quarantine_records(inputs.feed(spark, base_dir, n), FEEDS[n]) for n in inputs.FEED_NAMES}
    inputs.per_feed(lambda n: layers.quarantine(rejects[n], root, "structure", params.LOADED_AT))
    return layers.read_quarantine(spark, root, "structure", rejects["orders"].schema).select(
        "feed", "record_id", "payload", "reason", "missing")


def _valid(spark: SparkSession, base_dir: str, name: str, literal_numbers: bool = False) -> DataFrame:
    parsed = with_payload_map(spread_small_input(inputs.feed(spark, base_dir, name)), literal_numbers=literal_numbers)
    return validate_structure(parsed, FEEDS[name])


def sales_as_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid sales with one text column per payload key found in any record."""
    valid = _valid(spark, base_dir, "sales", literal_numbers=True)
    keys = C.discover_keys(valid)
    return C.parse_records(valid, keys).drop(C.PAYLOAD_MAP)


def sales_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized product ids and articles of valid sales."""
    df = C.parse_records(_valid(spark, base_dir, "sales"), ["nmId", "supplierArticle"])
    return C.normalize_ids(df).select("record_id", "nmId", "supplierArticle")


def order_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date-named fields of valid orders parsed to UTC timestamps."""
    cols = [k for k, _ in ORDERS.fields if "date" in k.lower()]
    df = C.parse_records(_valid(spark, base_dir, "orders"), cols)
    return C.normalize_dates(df, cols).select("record_id", *cols)


def sales_within_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid sales passing every applying bound, with the bounded values as numbers."""
    rules = C.present_keys(inputs.feed(spark, base_dir, "sales"), SALES.bound_rules, SALES)
    valid = _valid(spark, base_dir, "sales")
    fields = ["priceWithDisc", "totalPrice", "quantity", "discountPercent"]
    df = C.filter_bounds(C.parse_records(valid, fields), rules)
    df = C.coerce_numbers(df, {k: t for k, t in SALES.fields if k in fields})
    return df.select("record_id", *fields)


def bounds_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (order or sales record, failed bound rule) with the offending value, written
    to the bounds quarantine table and read back from it."""
    root = new_workspace(spark, "bounds_quarantine")

    def set_aside(name: str) -> None:
        rules = C.present_keys(inputs.feed(spark, base_dir, name), FEEDS[name].bound_rules, FEEDS[name])
        valid = _valid(spark, base_dir, name, literal_numbers=True)
        parsed = C.parse_records(valid, list(rules))
        failures = C.bound_failures(parsed, rules).select(F.lit(name).alias("feed"), "record_id", "field", "value")
        layers.quarantine(failures, root, "bounds", params.LOADED_AT)

    inputs.per_feed(set_aside, ("orders", "sales"))
    schema = "feed string, record_id bigint, field string, value string"
    return layers.read_quarantine(spark, root, "bounds", schema).select("feed", "record_id", "field", "value")


def lost_records(records: DataFrame, spec: FeedSpec, rules: Sequence[str], id_key: str) -> DataFrame:
    """The ids (payload key ``id_key``) of which every record was rejected, with the reasons."""
    judged = with_payload_map(records).select(
        F.element_at(C.PAYLOAD_MAP, F.lit(id_key)).alias("id"), "fetched_at", C.reject_reasons(spec, rules).alias("reasons"))
    # There are only a few different lists of reasons, so an id's set of them stays small.
    return (judged.where("id is not null").groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_records"), F.collect_set("reasons").alias("reasons"),
                 F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"))
            .where(F.forall("reasons", lambda r: F.size(r) > 0))
            .select(F.lit(spec.name).alias("feed"), "id", "n_records",
                    F.array_sort(F.array_distinct(F.flatten("reasons"))).alias("reasons"), "first_fetched_at", "last_fetched_at"))


def never_staged(spark: SparkSession, base_dir: str) -> DataFrame:
    """The orders, sales and returns that preprocessing loses altogether, and why."""
    def lost(name: str) -> DataFrame:
        rules = C.present_keys(inputs.feed(spark, base_dir, name), FEEDS[name].bound_rules, FEEDS[name])
        return lost_records(spread_small_input(inputs.feed(spark, base_dir, name)), FEEDS[name], rules,
                            "srid" if name == "orders" else "saleID")

    frames = inputs.per_feed(lost, ("orders", "sales"))
    return frames["orders"].unionByName(frames["sales"])


def order_cancel_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    df = C.parse_records(_valid(spark, base_dir, "orders"), ["isCancel"])
    return C.cancel_flag(df).select("record_id", "is_cancel")


def sales_operation_types(spark: SparkSession, base_dir: str) -> DataFrame:
    df = C.parse_records(_valid(spark, base_dir, "sales"), ["saleID"])
    return C.operation_type(df).select("record_id", "saleID", "operation_type")


def cleaned_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.clean_feed(inputs.feed(spark, base_dir, "orders"), ORDERS)


def cleaned_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.clean_feed(inputs.feed(spark, base_dir, "sales"), SALES)


def cleaned_stocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return C.clean_feed(inputs.feed(spark, base_dir, "stocks"), STOCKS)


def payload_field_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and payload key: how often it is present, null, or of each JSON type."""
    return inputs.union_all([feed_metrics.field_inventory(spread_small_input(inputs.feed(spark, base_dir, n)), n)
                             for n in inputs.FEED_NAMES])


def payload_field_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The payload fields that changed between neighbouring fetches of each feed."""
    return inputs.union_all([feed_metrics.field_changes(spread_small_input(inputs.feed(spark, base_dir, n)), n)
                             for n in inputs.FEED_NAMES])


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions first fetched more than seven days after their change time."""
    return inputs.union_all([feed_metrics.late_versions(spread_small_input(inputs.feed(spark, base_dir, n)), n)
                             for n in inputs.FEED_NAMES])


def feed_reject_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records each feed loses to structure, to each bound and to deduplication."""
    def counts(n: str) -> DataFrame:
        records = inputs.feed(spark, base_dir, n)
        rules = C.present_keys(records, FEEDS[n].bound_rules, FEEDS[n])
        return feed_metrics.reject_counts(spread_small_input(records), FEEDS[n], rules)

    frames = inputs.per_feed(counts)
    return inputs.union_all([frames[n] for n in inputs.FEED_NAMES])


def changed_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales records changed since the cursor (inclusive) with the next cursor on every row.

    They are looked up in the raw layer, whose files are sorted by change time, so that only parts that
    can hold changes are read.
    """
    root = new_workspace(spark, "incremental_extract")
    layers.land_raw(inputs.feed(spark, base_dir, "sales"), root, "sales", params.LOADED_AT)
    selected = select_changed(layers.read_raw(spark, root, "sales"), params.SINCE)
    cursor = selected.agg(F.max("changed_at")).first()[0] or params.SINCE
    return selected.select("record_id", "fetched_at", "payload",
                           F.lit(cursor).cast("timestamp").alias("next_cursor"))


def sales_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales feed read in pages of 1000 by change time from the cursor on."""
    return feed_metrics.paged(inputs.feed(spark, base_dir, "sales"), params.SINCE, params.PAGE_SIZE)

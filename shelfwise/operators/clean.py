"""Cleaning of validated feed records into typed rows.

The chain is narrow (no shuffle): parse the payload once, project the spec's fields as text,
normalize ids and dates, coerce numbers, apply the bounds rules, derive flags.  Which bounds
rules apply depends on the batch: a rule is skipped when no valid record carries its key at
all, so a batch from an endpoint that never sends ``totalPrice`` is not emptied.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, TimestampType

from shelfwise.functions.dates import is_date_column, parse_iso_utc
from shelfwise.functions.numbers import DECIMAL_PATTERN, lenient_double
from shelfwise.functions.text import strip_unicode_space, truthy_flag
from shelfwise.operators.validate import PAYLOAD_MAP, is_structurally_valid, validate_structure, with_payload_map
from shelfwise.sources.tables import spread_small_input
from shelfwise.specs import CLEAN_COLUMNS, INGEST_BOUNDS, STAGED_COLUMNS, FeedSpec

_NUMERIC_TYPES = {"double": DoubleType(), "bigint": LongType()}
FIRST_RECORDS = 1000
#: Where staging keeps fields whose names differ from a column's only in upper or lower case.
OTHER_FIELDS = "other_fields"


# --------------------------------------------------------------------------- parse

def parse_records(valid: DataFrame, keys: Sequence[str], keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """One string column per payload key: the value's text, null when absent or null."""
    texts = [F.element_at(PAYLOAD_MAP, F.lit(k)).alias(k) for k in keys]
    return with_payload_map(valid).select(*keep, *texts, F.col(PAYLOAD_MAP))


def discover_keys(valid: DataFrame) -> list[str]:
    """The top-level keys found in any record, ordered by where they first appear.

    Only key names reach the driver (one row per distinct key), like a schema.
    """
    keyed = with_payload_map(valid).select(F.posexplode(F.map_keys(PAYLOAD_MAP)).alias("pos", "key"))
    rows = keyed.groupBy("key").agg(F.min("pos").alias("pos"), F.count("*").alias("n")).collect()
    return [r["key"] for r in sorted(rows, key=lambda r: (r["pos"], -r["n"], r["key"]))]


def present_keys(records: DataFrame, candidates: Iterable[str], spec: FeedSpec | None = None) -> list[str]:
    """Which of the candidate keys at least one record carries (one that is valid by ``spec``, if given).

    The first records usually carry most of them.  The other keys are looked for only in payloads whose
    text may hold them, so a key that the feed never sends costs a search for its name and no parse.
    The answer doesn't depend on the order of the records.
    """
    candidates = list(candidates)

    def found(rows: DataFrame, keys: list[str]) -> set[str]:
        parsed = with_payload_map(rows)
        if spec is not None:
            parsed = parsed.where(is_structurally_valid(spec))
        has = [F.bool_or(F.map_contains_key(F.col(PAYLOAD_MAP), F.lit(k))) for k in keys]
        return {k for k, there in zip(keys, parsed.agg(*has).first(), strict=True) if there}

    if not candidates:
        return candidates
    present = found(records.limit(FIRST_RECORDS), candidates)
    rest = [k for k in candidates if k not in present]
    if rest:
        # A key is written plainly or with escaped letters.
        named = F.lit(False)
        for k in rest:
            named = named | F.col("payload").contains(f'"{k}"')
        present |= found(records.where(named | F.col("payload").rlike(r"\\u00[4-7]")), rest)
    return [k for k in candidates if k in present]


# --------------------------------------------------------------------------- normalize

def normalize_ids(df: DataFrame, columns: Sequence[str] = ("nmId", "supplierArticle")) -> DataFrame:
    """Ids and articles become comparable text: surrounding Unicode white space removed."""
    return df.withColumns({c: strip_unicode_space(F.col(c)) for c in columns if c in df.columns})


def normalize_dates(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Parse date-named string columns (name contains 'date', any case) to UTC timestamps."""
    if columns is None:
        columns = [f.name for f in df.schema.fields
                   if is_date_column(f.name) and isinstance(f.dataType, StringType)]
    return df.withColumns({c: parse_iso_utc(F.col(c)) for c in columns if c in df.columns})


def coerce_numbers(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Replace numeric text with numbers; non-numbers, NaN and infinities become null."""
    out = {}
    for c, t in types.items():
        if c in df.columns:
            out[c] = lenient_double(F.col(c)).try_cast(_NUMERIC_TYPES[t])
    return df.withColumns(out) if out else df


# --------------------------------------------------------------------------- bounds

def bound_ok(field: str, value: Column | None = None) -> Column:
    """True when the field is a number inside its inclusive bound; never null."""
    lo, hi = INGEST_BOUNDS[field]
    text = (F.col(field) if value is None else value).cast("string")
    # The pattern, the costly part, is tried once; it lets only finite numbers pass.
    inside = text.try_cast(DoubleType()).between(F.lit(float(lo)), F.lit(float(hi)))
    return F.coalesce(text.rlike(DECIMAL_PATTERN) & inside, F.lit(False))


def filter_bounds(df: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Keep rows that pass every applying rule (absent, null, non-numeric or out of range fails).

    ``rules`` are the bounded fields that apply to this batch; fields the frame lacks are
    treated as absent in every row.
    """
    cond = F.lit(True)
    for field in rules:
        cond = cond & (bound_ok(field) if field in df.columns else F.lit(False))
    return df.where(cond)


def bound_failures(df: DataFrame, rules: Sequence[str], keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """One row per (row, failed rule): the field name and its value as text."""
    failures = F.array_compact(F.array(*[
        F.when(~bound_ok(f), F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")))
        for f in rules
    ]).cast("array<struct<field:string,value:string>>"))
    return df.select(*keep, F.explode(failures).alias("f")).select(*keep, "f.field", "f.value")


def reject_reasons(spec: FeedSpec, rules: Sequence[str]) -> Column:
    """Why a parsed record is rejected: 'structure', or 'bound:<field>' for every rule it fails.

    The array is empty for a record that passes.
    """
    none = F.array().cast("array<string>")
    # Joined arrays run as compiled code, unlike a filter that drops nulls.
    failed = F.concat(none, *[F.when(bound_ok(f, F.element_at(F.col(PAYLOAD_MAP), F.lit(f))), none).otherwise(
        F.array(F.lit(f"bound:{f}"))) for f in rules])
    return F.when(is_structurally_valid(spec), failed).otherwise(F.array(F.lit("structure")))


def applying_reasons(faults: Column, rules: Sequence[str]) -> Column:
    """Those of a record's ``faults``, found by :func:`reject_reasons` for more rules, that count under ``rules``."""
    return F.filter(faults, lambda reason: reason.isin("structure", *[f"bound:{f}" for f in rules]))


def accepted(faults: Column, rules: Sequence[str]) -> Column:
    """True when none of a record's ``faults`` counts under ``rules``."""
    return ~F.arrays_overlap(faults, F.array(F.lit("structure"), *[F.lit(f"bound:{f}") for f in rules]))


# --------------------------------------------------------------------------- derived

def cancel_flag(df: DataFrame, source: str = "isCancel") -> DataFrame:
    """is_cancel: true only for a true / 'true' flag; missing or unreadable means false."""
    flag = truthy_flag(F.col(source)) if source in df.columns else F.lit(False)
    return df.withColumn("is_cancel", flag.cast(BooleanType()))


def operation_type(df: DataFrame, source: str = "saleID") -> DataFrame:
    """'sale' for a saleID starting with 'S', 'return' for 'R', otherwise 'unknown'."""
    first = F.substring(F.col(source), 1, 1) if source in df.columns else F.lit(None)
    return df.withColumn(
        "operation_type",
        F.when(first == "S", "sale").when(first == "R", "return").otherwise("unknown"),
    )


# --------------------------------------------------------------------------- the chain

def typed_fields(valid: DataFrame, spec: FeedSpec, keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """Project the spec's fields from the payload as text, then normalize ids and dates."""
    keys = [k for k, _ in spec.fields]
    df = parse_records(valid, keys, keep)
    df = normalize_ids(df, [k for k, t in spec.fields if t == "id"])
    df = normalize_dates(df, [k for k, t in spec.fields if t == "timestamp" or is_date_column(k)])
    return df


def key_parts(spec: FeedSpec) -> Column:
    """The business key of a parsed record as an array of texts, equal when the cleaned key columns are."""
    def part(key: str) -> Column:
        text, kind = F.element_at(PAYLOAD_MAP, F.lit(key)), spec.field_type(key)
        if kind == "timestamp":
            return F.unix_micros(parse_iso_utc(text)).cast("string")
        return strip_unicode_space(text) if kind == "id" else text

    return F.array(*map(part, spec.business_key))


def undeclared_fields(keys: Iterable[str], spec: FeedSpec) -> list[str]:
    """The payload keys that the feed's specification doesn't name."""
    declared = {k for k, _ in spec.fields}
    return [k for k in keys if k not in declared]


def extra_columns(extra: Iterable[str], taken: Iterable[str]) -> list[Column]:
    """A column for each further payload key: text, or a timestamp if its name says date.

    A table can't hold two names that differ only in upper or lower case.  Keys whose name is
    ``taken`` in that sense keep their texts in one map column, ``other_fields``.
    """
    names, columns, others = {c.lower() for c in taken}, [], []
    for key in extra:
        value = F.element_at(PAYLOAD_MAP, F.lit(key))
        if key.lower() in names:
            others.append(key)
            continue
        names.add(key.lower())
        columns.append((parse_iso_utc(value) if is_date_column(key) else value).alias(key))
    if others:
        columns.append(F.map_filter(PAYLOAD_MAP, lambda k, _: k.isin(others)).alias(OTHER_FIELDS))
    return columns


def clean_feed(records: DataFrame, spec: FeedSpec, rules: Sequence[str] | None = None,
               validated: bool = False, keep: Sequence[str] = ("record_id",),
               extra: Sequence[str] | None = None) -> DataFrame:
    """Validate (unless already done), parse, normalize, bound and derive, in one narrow stage.

    ``rules``: the bounds rules applying to this batch; by default discovered from it.
    ``keep``: columns of ``records`` that stay.  ``extra``: further payload keys, which become
    columns by :func:`extra_columns`; with them come all fields that the specification declares.
    """
    if rules is None:
        rules = present_keys(records, spec.bound_rules, spec)
    # The parse is the heavy part, so a small input is first spread over all cores.
    valid = records if validated else validate_structure(spread_small_input(records), spec)
    df = typed_fields(valid, spec, keep)
    df = filter_bounds(df, rules)
    df = coerce_numbers(df, {k: t for k, t in spec.fields if t in _NUMERIC_TYPES})
    if spec.name == "orders":
        df = cancel_flag(df)
    if spec.name == "sales":
        df = operation_type(df)
    columns = CLEAN_COLUMNS.get(spec.name)
    if columns is None:
        return df.drop(PAYLOAD_MAP)
    wanted = dict.fromkeys([*keep, *columns])
    if extra is not None:
        wanted |= dict.fromkeys(k for k, t in spec.fields if t != "flag")
    return df.select(*[_typed_or_null(df, c, spec) for c in wanted],
                     *extra_columns(extra or (), {*wanted, *dict(spec.fields), *STAGED_COLUMNS[spec.name], OTHER_FIELDS, "load_id"}))


def _typed_or_null(df: DataFrame, c: str, spec: FeedSpec) -> Column:
    if c in df.columns:
        return F.col(c)
    t = spec.field_type(c)
    dt = {"timestamp": TimestampType(), "double": DoubleType(), "bigint": LongType(),
          "flag": BooleanType()}.get(t or "", StringType())
    return F.lit(None).cast(dt).alias(c)

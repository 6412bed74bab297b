"""Structure validation of raw feed records.

A record passes when its payload is a JSON object holding every required key at top level;
a key whose value is null still counts as present.  Rejected records are not lost: the
quarantine view names why each one failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.json import payload_pair, quoted_numbers, sole_object, whole_numbers
from shelfwise.specs import ID_FIELDS, FeedSpec

PAYLOAD_MAP = "_payload"
_PAIR = "_payload_pair"


def with_payload_map(records: DataFrame, payload_col: str = "payload", literal_numbers: bool = False) -> DataFrame:
    """Attach the parsed payload (``map<string,string>``, null when not a JSON object).

    Ids sent as decimal numbers (61000017.0) become digits.  ``literal_numbers`` keeps every number
    as it was written instead, where its text itself is output.

    The parse is the costliest step of the whole job, so it must run once per record.  A
    plain column would be copied by the optimizer into every filter pushed beneath it (key
    checks, bounds), parsing each payload many times.  Producing the map through a one-element
    ``explode`` makes it a generator output, which filters are not pushed through, so every
    later step reads the one parsed map.
    """
    if PAYLOAD_MAP in records.columns:
        return records
    payload = F.col(payload_col)
    return parsed_payload(records, quoted_numbers(payload) if literal_numbers else whole_numbers(payload, ID_FIELDS))


def parsed_payload(records: DataFrame, payload: Column) -> DataFrame:
    """Attach the map of a payload text as it is, parsed once per record."""
    pairs = records.select("*", F.explode(F.array(payload_pair(payload))).alias(_PAIR))
    return pairs.select("*", F.explode(F.array(sole_object(F.col(_PAIR)))).alias(PAYLOAD_MAP)).drop(_PAIR)


def missing_keys(spec: FeedSpec, parsed: Column | None = None) -> Column:
    """Array of the required keys absent from the payload, in the spec's order."""
    m = F.col(PAYLOAD_MAP) if parsed is None else parsed
    return F.array_compact(
        F.array(*[F.when(~F.map_contains_key(m, F.lit(k)), F.lit(k)) for k in spec.required_keys])
    )


def is_structurally_valid(spec: FeedSpec, parsed: Column | None = None) -> Column:
    """True when the payload is an object holding every required key; never null."""
    m = F.col(PAYLOAD_MAP) if parsed is None else parsed
    cond = m.isNotNull()
    for k in spec.required_keys:
        cond = cond & F.map_contains_key(m, F.lit(k))
    return F.coalesce(cond, F.lit(False))


def validate_structure(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Keep the records that pass; the parsed payload stays attached for the cleaning steps."""
    parsed = with_payload_map(records)
    return parsed.where(is_structurally_valid(spec))


def structure_quarantine(records: DataFrame, spec: FeedSpec) -> DataFrame:
    """The failing records with ``reason`` ('malformed' or 'missing_keys') and ``missing``."""
    parsed = with_payload_map(records)
    failed = parsed.where(~is_structurally_valid(spec))
    malformed = F.col(PAYLOAD_MAP).isNull()
    return failed.select(
        F.lit(spec.name).alias("feed"),
        "record_id",
        "payload",
        F.when(malformed, F.lit("malformed")).otherwise(F.lit("missing_keys")).alias("reason"),
        F.when(malformed, F.lit(None)).otherwise(missing_keys(spec)).alias("missing"),
    )

"""JSON payload access.

A payload is parsed once per record into ``map<string,string>``: key presence
(``map_contains_key``) tells an absent key from a null value, and each value keeps its text
(a string's content, a number's literal, 'true'/'false').  Payloads that are not a JSON
object -- truncated text, arrays, scalars -- parse to null.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, VariantType

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}
# The parser ignores what follows a complete value.  As the first of exactly two elements of an
# array, with the second as given here, a payload has to be one complete value itself.
_LAST = "last element"


def payload_pair(payload: Column, value_type: DataType = StringType()) -> Column:
    """The parsed payload with what follows it; :func:`sole_object` takes the payload's map from it."""
    return F.from_json(F.concat(F.lit("["), payload, F.lit(f',{{"{_LAST}": null}}]')),
                       ArrayType(MapType(StringType(), value_type)), _STRICT)


def sole_object(pair: Column) -> Column:
    """The map of a payload parsed by :func:`payload_pair`; null when it is not exactly one JSON object."""
    return F.when((F.size(pair) == 2) & F.map_contains_key(F.get(pair, F.lit(1)), F.lit(_LAST)), F.get(pair, F.lit(0)))


def _object(payload: Column, value_type: DataType) -> Column:
    """The payload as a map of its members; null when it is not exactly one JSON object."""
    # The transform names the parsed pair, so that it is parsed once.
    return F.element_at(F.transform(F.array(payload_pair(payload, value_type)), sole_object), 1)


def payload_map(payload: Column) -> Column:
    """Parse a JSON object to ``map<string,string>``; null when it is not an object."""
    return _object(payload, StringType())


# What stands between two numbers: whole texts, or anything that is neither text nor digit.
_BETWEEN = r'(?:[^"\d-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"


def quoted_numbers(payload: Column) -> Column:
    """The payload with every number value as text, so that parsing keeps it as it was written.

    The parser alone would turn 1.50 into 1.5.  Malformed payloads stay malformed.
    """
    return F.regexp_replace(payload, rf"\G({_BETWEEN})({_NUMBER})(?=\s*+[,}}\]])", '$1"$2"')


def whole_numbers(payload: Column, keys: Iterable[str]) -> Column:
    """The payload with whole numbers under ``keys``, such as 61000017.0 or 6.1E7, written as digits only."""
    keys = list(keys)
    plain = F.regexp_replace(payload, rf'("(?:{"|".join(keys)})"\s*+:\s*+-?\d++)\.0++(?=\s*+[,}}])', "$1")
    digits = plain
    for key in keys:
        pattern = rf'("{key}"\s*+:\s*+)(-?\d++(?:\.\d++)?[eE][+-]?\d++)(?=\s*+[,}}])'
        number = F.regexp_extract(digits, pattern, 2).try_cast("decimal(28,8)")
        whole = number.try_cast("decimal(20,0)")
        digits = F.when(number == whole, F.regexp_replace(digits, F.lit(pattern), F.concat(F.lit("$1"), whole.cast("string")))).otherwise(digits)
    # Hardly any payload needs these steps, which cost more than the parse.  A pattern that starts with
    # plain text is found fastest, so there is one for each key.
    needed = reduce(Column.__or__, [payload.rlike(rf'"{key}"\s*+:\s*+-?\d++[.eE]') for key in keys])
    return F.when(needed, digits).otherwise(payload)


def payload_variant_map(payload: Column) -> Column:
    """Parse a JSON object to ``map<string,variant>``, keeping each value's JSON type."""
    return _object(payload, VariantType())


def json_type_name(value: Column) -> Column:
    """JSON type of a variant value: 'null', 'string', 'number', 'boolean', 'object' or 'array'."""
    t = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(t == "VOID", F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )

"""Column-expression builders shared by the operators (text, numbers, dates, JSON)."""

from shelfwise.functions.dates import is_date_column, parse_iso_utc, to_utc_timestamp_column
from shelfwise.functions.json import json_type_name, payload_map, payload_variant_map, quoted_numbers, whole_numbers
from shelfwise.functions.numbers import finite_or_null, lenient_double, lenient_bigint
from shelfwise.functions.text import strip_unicode_space, truthy_flag

__all__ = [
    "finite_or_null",
    "is_date_column",
    "json_type_name",
    "lenient_bigint",
    "lenient_double",
    "parse_iso_utc",
    "payload_map",
    "payload_variant_map",
    "quoted_numbers",
    "whole_numbers",
    "strip_unicode_space",
    "to_utc_timestamp_column",
    "truthy_flag",
]

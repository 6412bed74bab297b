"""Strict ISO-8601 date parsing to UTC timestamps.

Spark's own string-to-timestamp cast is lenient: it accepts '2026-1-5', surrounding blanks,
year 1 and seven fraction digits.  The feeds need a strict rule, so every value is first
checked against the accepted shape and a year range, then handed to the cast in a canonical
form that always carries a zone, which makes the result independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType, DataType

# Accepted shape: yyyy-MM-dd, optionally 'T' or one space and HH:mm:ss with up to six
# fraction digits, optionally followed by 'Z' or an offset +HH:MM / -HH:MM.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?\z"
_ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"

# Years outside this range are treated as sentinels (for example 0001-01-01) and give null.
MIN_YEAR = 1678
MAX_YEAR = 2261


def parse_iso_utc(value: Column) -> Column:
    """Parse a string column to a UTC timestamp; anything off the accepted shape gives null.

    Naive values are read as UTC, offsets are applied, impossible calendar dates
    ('2026-02-30') and years outside 1678-2261 give null.
    """
    s = value.cast(StringType())
    with_time = F.when(F.length(s) == 10, F.concat(s, F.lit("T00:00:00"))).otherwise(s)
    with_zone = F.when(with_time.rlike(_ZONE_SUFFIX), with_time).otherwise(F.concat(with_time, F.lit("Z")))
    year = F.substring(s, 1, 4).try_cast("int")
    return F.when(
        s.rlike(ISO_DATE_PATTERN) & year.between(MIN_YEAR, MAX_YEAR),
        with_zone.try_cast(TimestampType()),
    )


def is_date_column(name: str) -> bool:
    """The date-column rule: a column is a date when its name contains 'date' in any case."""
    return "date" in name.lower()


def to_utc_timestamp_column(col: Column, data_type: DataType) -> Column:
    """Turn a date-named column of any stored type into a UTC timestamp.

    Strings follow :func:`parse_iso_utc`; timestamps pass unchanged; wall-clock
    (TIMESTAMP_NTZ) values are read as UTC wall-clock time; other types give null.
    """
    if isinstance(data_type, TimestampType):
        return col
    if isinstance(data_type, TimestampNTZType):
        return ntz_as_utc(col)
    if isinstance(data_type, StringType):
        return parse_iso_utc(col)
    return F.lit(None).cast(TimestampType())


def ntz_as_utc(col: Column) -> Column:
    """Read a TIMESTAMP_NTZ value as a UTC wall-clock time, whatever the session zone."""
    # The cast reads the wall clock in the session zone; shifting by that zone's offset
    # lands on the same wall clock in UTC.
    return F.from_utc_timestamp(col.cast(TimestampType()), F.current_timezone())

"""Lenient numeric coercion: JSON numbers and numeric strings become numbers, anything else null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

# A decimal number with optional sign, fraction and exponent, with optional surrounding blanks.
# Spark's cast alone would also take 'NaN', 'Infinity' and Java suffixes such as '12d'.  At
# most 200 integer digits and a two-digit exponent keep every match below 1e300, so a match
# always casts to a finite double and needs no NaN or infinity check afterwards.
DECIMAL_PATTERN = r"^\s*[+-]?(\d{1,200}(\.\d*)?|\.\d+)([eE][+-]?\d{1,2})?\s*$"


def finite_or_null(x: Column) -> Column:
    """Null out NaN and infinite doubles, which count as 'not a number' everywhere here."""
    return F.when(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), x)


def lenient_double(value: Column) -> Column:
    """A string column holding a decimal number becomes a finite double; anything else null.

    The value is referenced once per use on purpose: filters are not deduplicated by the
    code generator, so every extra reference would parse the text again.
    """
    s = value.cast("string")
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast(DoubleType()))


def lenient_bigint(value: Column) -> Column:
    """Like :func:`lenient_double`, then truncated to a 64-bit integer when it fits."""
    return lenient_double(value).try_cast(LongType())

"""Text helpers: Unicode-aware trimming and boolean flags written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex with Unicode classes, so \s also covers tabs and no-break spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_unicode_space(value: Column) -> Column:
    """Cast to text and remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(value.cast("string"), _EDGE_SPACE, "")


def truthy_flag(value: Column) -> Column:
    """True only for the JSON value true or the text 'true' (any case, blanks around);
    false for everything else, including null and absent values."""
    return F.coalesce(F.lower(strip_unicode_space(value)) == F.lit("true"), F.lit(False))


def product_id(value: Column) -> Column:
    """The product that a stored id stands for.

    Some loads wrote ids as decimal numbers ('61000017.0') and missing ids as 'None' or 'nan'.
    Applying this again changes nothing.
    """
    text = strip_unicode_space(value)
    return F.when(~text.isin("None", "nan"), F.regexp_replace(text, r"^(\d+)\.0+\z", "$1"))


def exact_column(name: str) -> Column:
    """The column of this name, which may hold dots and other signs."""
    return F.col("`" + name.replace("`", "``") + "`")

"""Quality scoring of staged (or freshly prepared) tables.

Each source is profiled by ONE aggregate over its rows: filled cells of the analytics
columns, distinct business keys, values outside the audit bounds, null or unparseable dates,
future-dated sales, the sales date range and the share with a known cost.  Only that one row
of figures reaches the driver; findings, scores and the readiness verdict are derived from it.
Schema checks read the table's schema only.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType, DateType, DoubleType, FloatType, NumericType, StringType, TimestampNTZType,
    TimestampType,
)

from shelfwise.functions.dates import is_date_column, to_utc_timestamp_column
from shelfwise.functions.numbers import finite_or_null, lenient_double
from shelfwise.specs import AUDIT_BOUNDS, FeedSpec

MICROS_PER_DAY = 86_400_000_000

#: What a profile can hold besides the row count.
FIGURES = frozenset({"filled", "keys", "ranges", "dates", "future", "span", "cost"})


def numeric_value(col: Column, data_type: DataType) -> Column:
    """A column as a double: numbers as they are (NaN nulled), text leniently parsed."""
    if isinstance(data_type, NumericType):
        return F.nanvl(col.cast(DoubleType()), F.lit(None).cast(DoubleType()))
    if isinstance(data_type, StringType):
        return lenient_double(col)
    return F.lit(None).cast(DoubleType())


def finite_value(col: Column, data_type: DataType) -> Column:
    """Like :func:`numeric_value`, with infinities nulled as well."""
    return finite_or_null(numeric_value(col, data_type))


def out_of_range(name: str, data_type: DataType) -> Column:
    """True when a bounded column's value is a number outside its audit bounds; null when it is none."""
    lo, hi = AUDIT_BOUNDS[name]
    x = numeric_value(F.col(name), data_type)
    return (x < F.lit(float(lo))) | (x > F.lit(float(hi)))


def filled(col: Column, data_type: DataType) -> Column:
    """Non-null cell; a NaN in a floating column counts as missing."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return col.isNotNull() & ~F.isnan(col)
    return col.isNotNull()


def date_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if is_date_column(c)]


@dataclass
class SourceProfile:
    """The figures one aggregate over a source yields."""

    source: str
    columns: list[str]
    total: int = 0
    n_required: int = 0
    n_filled: int = 0
    n_keys: int | None = None
    out_of_range: dict[str, int] = field(default_factory=dict)
    invalid_dates: dict[str, int] = field(default_factory=dict)
    n_future: int | None = None
    min_date_micros: int | None = None
    max_date_micros: int | None = None
    n_with_cost: int | None = None

    @property
    def k_completeness(self) -> float:
        return self.n_filled / self.n_required if self.n_required else 0.0

    @property
    def n_duplicates(self) -> int:
        return 0 if self.n_keys is None or self.total == 0 else self.total - self.n_keys

    @property
    def k_uniqueness(self) -> float:
        return 1.0 - self.n_duplicates / self.total if self.total else 1.0

    @property
    def span_days(self) -> int | None:
        if self.min_date_micros is None or self.max_date_micros is None:
            return None
        return (self.max_date_micros - self.min_date_micros) // MICROS_PER_DAY

    @property
    def pct_with_cost(self) -> float | None:
        if self.n_with_cost is None:
            return None
        return 100.0 * self.n_with_cost / self.total if self.total else 0.0


def profile_source(df: DataFrame, spec: FeedSpec, now: datetime | None = None,
                   figures: frozenset[str] = FIGURES) -> SourceProfile:
    """Compute the wanted figures of one source in a single aggregate.

    Only the columns behind ``figures`` are read; the other figures keep their defaults.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs: list[Column] = [F.count(F.lit(1)).alias("total")]
    required_present = [c for c in spec.analytics_required if c in types and "filled" in figures]
    for i, c in enumerate(required_present):
        exprs.append(F.count_if(F.col(c).isNotNull()).alias(f"filled_{i}"))
    keys = [k for k in spec.business_key if k in types and "keys" in figures]
    if keys:
        exprs.append(F.count_distinct(F.struct(*[F.col(k) for k in keys])).alias("n_keys"))
    bounded = [c for c in AUDIT_BOUNDS if c in types and "ranges" in figures]
    for i, c in enumerate(bounded):
        exprs.append(F.count_if(out_of_range(c, types[c])).alias(f"oor_{i}"))
    dates = date_columns(df) if "dates" in figures else []
    for i, c in enumerate(dates):
        exprs.append(F.count_if(to_utc_timestamp_column(F.col(c), types[c]).isNull()).alias(f"bad_{i}"))
    is_sales = spec.name == "sales"
    if is_sales and "date" in types:
        d = to_utc_timestamp_column(F.col("date"), types["date"])
        if now is not None and "future" in figures:
            exprs.append(F.count_if(d > F.lit(now).cast(TimestampType())).alias("n_future"))
        if "span" in figures:
            exprs.append(F.min(F.unix_micros(d)).alias("min_d"))
            exprs.append(F.max(F.unix_micros(d)).alias("max_d"))
    if is_sales and "cost_price" in types and "cost" in figures:
        exprs.append(F.count_if(filled(F.col("cost_price"), types["cost_price"])).alias("n_cost"))

    row = df.agg(*exprs).first().asDict()
    p = SourceProfile(spec.name, list(df.columns), total=row["total"])
    p.n_required = len(spec.analytics_required) * p.total
    p.n_filled = sum(row[f"filled_{i}"] for i in range(len(required_present)))
    if keys:
        p.n_keys = row["n_keys"]
    p.out_of_range = {c: row[f"oor_{i}"] for i, c in enumerate(bounded)}
    p.invalid_dates = {c: row[f"bad_{i}"] for i, c in enumerate(dates)}
    p.n_future = row.get("n_future")
    p.min_date_micros, p.max_date_micros = row.get("min_d"), row.get("max_d")
    p.n_with_cost = row.get("n_cost")
    return p


# --------------------------------------------------------------------------- schema

def schema_findings(df: DataFrame, spec: FeedSpec) -> list[tuple[str, str]]:
    """(column, code) per expected column that is 'missing', 'not_datetime' or 'not_numeric'."""
    types = {f.name: f.dataType for f in df.schema.fields}
    found = []
    for c in spec.expected_columns:
        if c not in types:
            found.append((c, "missing"))
        elif c in spec.expected_timestamps and not isinstance(
                types[c], (TimestampType, TimestampNTZType, DateType)):
            found.append((c, "not_datetime"))
        elif c in spec.expected_numbers and not isinstance(types[c], NumericType):
            found.append((c, "not_numeric"))
    return found


def missing_for_analytics(columns: list[str], spec: FeedSpec) -> list[str]:
    present = set(columns)
    return [c for c in spec.analytics_required if c not in present]


# --------------------------------------------------------------------------- findings

def logical_errors(p: SourceProfile) -> list[str]:
    """Findings in order: bounds, invalid dates (table column order), future sales dates."""
    errors = [f"out_of_range:{c}:{n}" for c, n in p.out_of_range.items() if n > 0]
    errors += [f"invalid_dates:{c}:{n}" for c, n in p.invalid_dates.items() if n > 0]
    if p.n_future:
        errors.append(f"future_dates:date:{p.n_future}")
    return errors


def readiness_issues(profiles: dict[str, SourceProfile], reference_rows: int | None,
                     min_span_days: int = 7, min_cost_pct: float = 50.0) -> list[str]:
    """Every issue that blocks weekly and profit analytics, in a fixed order.

    ``reference_rows``: rows of the cost reference, None when there is no reference.
    """
    from shelfwise.specs import FEEDS

    issues = []
    for name in ("orders", "sales", "stocks"):
        p = profiles[name]
        issues += [f"missing:{name}:{c}" for c in missing_for_analytics(p.columns, FEEDS[name])]
    sales = profiles["sales"]
    if "date" in sales.columns and sales.total > 0 and sales.span_days is not None:
        if sales.span_days < min_span_days:
            issues.append(f"short_span:{sales.span_days}")
    if not reference_rows:
        issues.append("no_cost_reference")
    elif "cost_price" in sales.columns and sales.total > 0:
        if (sales.pct_with_cost or 0.0) < min_cost_pct:
            issues.append("low_cost_coverage")
    return issues


def round_half_up(x: float, digits: int = 4) -> float:
    """Round like Spark's ``round``: half away from zero on the decimal text of the double."""
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))

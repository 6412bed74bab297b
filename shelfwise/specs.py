"""Feed specifications: what each feed must carry, how it is typed, bounded and keyed.

The generic operators take a :class:`FeedSpec`; ORDERS, SALES and STOCKS are the presets for
the marketplace's three feeds.  Required keys are checked on the raw payload (a key holding
null still counts as present); the analytics set is what the quality audit expects in staging.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Inclusive numeric bounds applied when cleaning feeds (a failing record is dropped).
INGEST_BOUNDS: dict[str, tuple[float, float]] = {
    "priceWithDisc": (0.0, 10_000_000.0),
    "totalPrice": (0.0, 10_000_000.0),
    "quantity": (0, 100_000),
    "discountPercent": (0, 100),
}

# Inclusive bounds the quality audit counts violations of (nothing is dropped).
AUDIT_BOUNDS: dict[str, tuple[float, float]] = {
    **INGEST_BOUNDS,
    "cost_price": (0.0, 10_000_000.0),
}


@dataclass(frozen=True)
class FeedSpec:
    """Everything the generic operators need to know about one feed."""

    name: str
    required_keys: tuple[str, ...]
    # Payload keys taken into the typed table, with their type:
    # 'string' (text as sent), 'id' (normalized text id), 'timestamp', 'double', 'bigint', 'flag'.
    fields: tuple[tuple[str, str], ...]
    bound_rules: tuple[str, ...]
    business_key: tuple[str, ...]
    version_column: str = "lastChangeDate"
    # Staging/audit expectations.
    analytics_required: tuple[str, ...] = ()
    expected_timestamps: tuple[str, ...] = ()
    expected_numbers: tuple[str, ...] = ()
    expected_columns: tuple[str, ...] = ()
    costed: bool = False
    derived: tuple[str, ...] = field(default_factory=tuple)

    def field_type(self, name: str) -> str | None:
        return dict(self.fields).get(name)


ORDERS = FeedSpec(
    name="orders",
    required_keys=("srid", "date", "nmId", "supplierArticle", "priceWithDisc"),
    fields=(
        ("srid", "string"),
        ("date", "timestamp"),
        ("lastChangeDate", "timestamp"),
        ("nmId", "id"),
        ("supplierArticle", "id"),
        ("priceWithDisc", "double"),
        ("totalPrice", "double"),
        ("discountPercent", "double"),
        ("warehouseName", "string"),
        ("isCancel", "flag"),
        ("cancelDate", "timestamp"),
        ("quantity", "bigint"),
    ),
    bound_rules=("priceWithDisc", "totalPrice", "quantity", "discountPercent"),
    business_key=("srid", "nmId", "date"),
    analytics_required=("srid", "date", "nmId", "priceWithDisc"),
    expected_timestamps=("date", "lastChangeDate"),
    expected_numbers=("priceWithDisc",),
    expected_columns=(
        "srid", "date", "lastChangeDate", "nmId", "supplierArticle",
        "priceWithDisc", "warehouseName", "is_cancel",
    ),
    costed=True,
    derived=("is_cancel",),
)

SALES = FeedSpec(
    name="sales",
    required_keys=("srid", "date", "nmId", "supplierArticle", "priceWithDisc", "saleID"),
    fields=(
        ("srid", "string"),
        ("date", "timestamp"),
        ("lastChangeDate", "timestamp"),
        ("nmId", "id"),
        ("supplierArticle", "id"),
        ("saleID", "string"),
        ("priceWithDisc", "double"),
        ("totalPrice", "double"),
        ("discountPercent", "double"),
        ("quantity", "bigint"),
        ("warehouseName", "string"),
        ("forPay", "double"),
    ),
    bound_rules=("priceWithDisc", "totalPrice", "quantity", "discountPercent"),
    business_key=("srid", "nmId", "saleID"),
    analytics_required=("srid", "date", "nmId", "priceWithDisc", "saleID", "operation_type"),
    expected_timestamps=("date",),
    expected_numbers=("priceWithDisc",),
    expected_columns=(
        "srid", "date", "nmId", "supplierArticle", "saleID", "priceWithDisc", "operation_type",
    ),
    costed=True,
    derived=("operation_type",),
)

STOCKS = FeedSpec(
    name="stocks",
    required_keys=("nmId", "supplierArticle", "quantity", "warehouseName"),
    fields=(
        ("nmId", "id"),
        ("supplierArticle", "id"),
        ("warehouseName", "string"),
        ("quantity", "bigint"),
        ("lastChangeDate", "timestamp"),
        ("inWayToClient", "bigint"),
        ("quantityFull", "bigint"),
    ),
    bound_rules=("quantity",),
    business_key=("nmId", "warehouseName"),
    analytics_required=("nmId", "quantity", "warehouseName"),
    expected_timestamps=(),
    expected_numbers=("quantity",),
    expected_columns=("nmId", "supplierArticle", "quantity", "warehouseName"),
    costed=False,
)

FEEDS: dict[str, FeedSpec] = {s.name: s for s in (ORDERS, SALES, STOCKS)}

# Fields that hold ids, in any feed.
ID_FIELDS = sorted({k for s in FEEDS.values() for k, t in s.fields if t == "id"})

# Output column order of the cleaned tables (payload fields plus derived flags).
CLEAN_COLUMNS: dict[str, tuple[str, ...]] = {
    "orders": (
        "record_id", "srid", "date", "lastChangeDate", "nmId", "supplierArticle",
        "priceWithDisc", "totalPrice", "discountPercent", "warehouseName", "is_cancel", "cancelDate",
    ),
    "sales": (
        "record_id", "srid", "date", "lastChangeDate", "nmId", "supplierArticle", "saleID",
        "operation_type", "priceWithDisc", "totalPrice", "discountPercent", "quantity", "warehouseName",
    ),
    "stocks": ("record_id", "nmId", "supplierArticle", "warehouseName", "quantity", "lastChangeDate"),
}

# Column order of the staged rows each feed job produces.
STAGED_COLUMNS: dict[str, tuple[str, ...]] = {
    "orders": (
        "record_id", "srid", "nmId", "date", "lastChangeDate", "supplierArticle", "priceWithDisc",
        "totalPrice", "discountPercent", "warehouseName", "is_cancel", "cancelDate", "cost_price",
        "stg_loaded_at",
    ),
    "sales": (
        "record_id", "srid", "nmId", "saleID", "date", "lastChangeDate", "supplierArticle",
        "operation_type", "priceWithDisc", "totalPrice", "discountPercent", "quantity",
        "warehouseName", "cost_price", "stg_loaded_at",
    ),
    "stocks": (
        "record_id", "nmId", "warehouseName", "supplierArticle", "quantity", "lastChangeDate",
        "stg_loaded_at",
    ),
}

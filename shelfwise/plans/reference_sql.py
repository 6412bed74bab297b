"""Reference SQL (DuckDB dialect) stating what the catalogue queries return.

Each constant is one SELECT over the input tables registered as views under their own names
(order_feed, sale_feed, stock_feed, cost_sheet, staged_orders, staged_sales, staged_stocks).
They are written independently of the Spark plans -- for example the cost lookup is a
correlated "latest version on or before" subquery rather than an interval join -- and the
tests compare each query with its statement.  Timestamps come out as naive UTC values.
"""

from __future__ import annotations

# ----------------------------------------------------------------------------- expressions

_WS = r"[\s\x0B\pZ\x{85}]"
_DATE_SHAPE = r"\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?"
_NUMBER_SHAPE = r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _ts(x: str) -> str:
    canon = (f"(CASE WHEN length({x}) = 10 THEN {x} || 'T00:00:00' ELSE {x} END"
             f" || CASE WHEN regexp_matches({x}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN '' ELSE 'Z' END)")
    return (f"(CASE WHEN regexp_full_match({x}, '{_DATE_SHAPE}') "
            f"AND TRY_CAST(substr({x}, 1, 4) AS INTEGER) BETWEEN 1678 AND 2261 "
            f"THEN timezone('UTC', TRY_CAST({canon} AS TIMESTAMPTZ)) END)")


def _num(x: str) -> str:
    v = f"TRY_CAST(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({x}, '{_NUMBER_SHAPE}') AND isfinite({v}) THEN {v} END)"


def _j(key: str) -> str:
    return f"(payload->>'$.{key}')"


def _ok(field: str, lo: float, hi: float) -> str:
    return f"coalesce({_num(_j(field))} BETWEEN {lo} AND {hi}, false)"


_BOUNDS = {"priceWithDisc": (0, 10000000), "totalPrice": (0, 10000000),
           "quantity": (0, 100000), "discountPercent": (0, 100)}
_REQUIRED = {
    "orders": ["srid", "date", "nmId", "supplierArticle", "priceWithDisc"],
    "sales": ["srid", "date", "nmId", "supplierArticle", "priceWithDisc", "saleID"],
    "stocks": ["nmId", "supplierArticle", "quantity", "warehouseName"],
}
_TABLE = {"orders": "order_feed", "sales": "sale_feed", "stocks": "stock_feed"}
_RULES = {"orders": list(_BOUNDS), "sales": list(_BOUNDS), "stocks": ["quantity"]}
_KEY = {"orders": "srid, nmId, date", "sales": "srid, nmId, saleID", "stocks": "nmId, warehouseName"}
_LOADED_AT = "TIMESTAMP '2026-07-01 06:00:00'"


def _valid_ctes(feed: str, source: str | None = None) -> str:
    req = ", ".join(f"'{k}'" for k in _REQUIRED[feed])
    return f"""{feed}_obj AS (
  SELECT record_id, fetched_at, payload,
         CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_obj
  FROM {source or _TABLE[feed]}),
{feed}_keys AS (
  SELECT *, CASE WHEN is_obj THEN json_keys(payload) END AS keys FROM {feed}_obj),
{feed}_valid AS (
  SELECT * FROM {feed}_keys WHERE is_obj AND list_has_all(keys, [{req}])),
{feed}_rules AS (
  SELECT {", ".join(f"coalesce(bool_or(list_contains(keys, '{r}')), false) AS r_{r}" for r in _RULES[feed])}
  FROM {feed}_valid)"""


def _bounds_pass(feed: str) -> str:
    return " AND ".join(f"(NOT r_{r} OR {_ok(r, *_BOUNDS[r])})" for r in _RULES[feed])


_CLEAN_SELECT = {
    "orders": f"""record_id, {_j('srid')} AS srid, {_ts(_j('date'))} AS date,
  {_ts(_j('lastChangeDate'))} AS lastChangeDate, {_trim(_j('nmId'))} AS nmId,
  {_trim(_j('supplierArticle'))} AS supplierArticle, {_num(_j('priceWithDisc'))} AS priceWithDisc,
  {_num(_j('totalPrice'))} AS totalPrice, {_num(_j('discountPercent'))} AS discountPercent,
  {_j('warehouseName')} AS warehouseName,
  coalesce(lower({_trim(_j('isCancel'))}) = 'true', false) AS is_cancel,
  {_ts(_j('cancelDate'))} AS cancelDate""",
    "sales": f"""record_id, {_j('srid')} AS srid, {_ts(_j('date'))} AS date,
  {_ts(_j('lastChangeDate'))} AS lastChangeDate, {_trim(_j('nmId'))} AS nmId,
  {_trim(_j('supplierArticle'))} AS supplierArticle, {_j('saleID')} AS saleID,
  CASE WHEN starts_with({_j('saleID')}, 'S') THEN 'sale'
       WHEN starts_with({_j('saleID')}, 'R') THEN 'return' ELSE 'unknown' END AS operation_type,
  {_num(_j('priceWithDisc'))} AS priceWithDisc, {_num(_j('totalPrice'))} AS totalPrice,
  {_num(_j('discountPercent'))} AS discountPercent,
  CAST(trunc({_num(_j('quantity'))}) AS BIGINT) AS quantity, {_j('warehouseName')} AS warehouseName""",
    "stocks": f"""record_id, {_trim(_j('nmId'))} AS nmId, {_trim(_j('supplierArticle'))} AS supplierArticle,
  {_j('warehouseName')} AS warehouseName, CAST(trunc({_num(_j('quantity'))}) AS BIGINT) AS quantity,
  {_ts(_j('lastChangeDate'))} AS lastChangeDate""",
}


def _clean_ctes(feed: str, source: str | None = None) -> str:
    return f"""{_valid_ctes(feed, source)},
{feed}_clean AS (
  SELECT {_CLEAN_SELECT[feed]}
  FROM {feed}_valid, {feed}_rules
  WHERE {_bounds_pass(feed)}),
{feed}_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {_KEY[feed]}
                                 ORDER BY lastChangeDate DESC NULLS LAST, record_id) AS rn
    FROM {feed}_clean) WHERE rn = 1)"""


_COST_REF_CTE = f"""cost_ref AS (
  SELECT nm_id, cost_price, valid_from FROM (
    SELECT CASE WHEN {_trim('nm_id')} <> '' THEN {_trim('nm_id')} END AS nm_id,
           {_num('cost_price')} AS cost_price, {_ts('valid_from')} AS valid_from
    FROM cost_sheet)
  WHERE nm_id IS NOT NULL AND cost_price IS NOT NULL)"""


def _costed(feed: str) -> str:
    return f"""{feed}_costed AS (
  SELECT f.*,
    CASE WHEN f.date IS NOT NULL THEN
      (SELECT c.cost_price FROM cost_ref c WHERE c.nm_id = f.nmId AND c.valid_from <= f.date
       ORDER BY c.valid_from DESC, c.cost_price DESC LIMIT 1)
    ELSE
      (SELECT c.cost_price FROM cost_ref c WHERE c.nm_id = f.nmId
       ORDER BY (c.valid_from IS NULL) DESC, c.valid_from DESC, c.cost_price DESC LIMIT 1)
    END AS cost_price
  FROM {feed}_latest f)"""


# ----------------------------------------------------------------------------- queries

VALID_RECORDS_SQL = "WITH " + ",\n".join(_valid_ctes(f) for f in _TABLE) + """
SELECT 'orders' AS feed, record_id FROM orders_valid
UNION ALL SELECT 'sales', record_id FROM sales_valid
UNION ALL SELECT 'stocks', record_id FROM stocks_valid"""


def _quarantine(feed: str) -> str:
    missing = "list_filter([" + ", ".join(f"'{k}'" for k in _REQUIRED[feed]) + "], lambda k: NOT list_contains(keys, k))"
    return f"""SELECT '{feed}' AS feed, record_id, payload,
  CASE WHEN is_obj THEN 'missing_keys' ELSE 'malformed' END AS reason,
  CASE WHEN is_obj THEN {missing} END AS missing
FROM {feed}_keys WHERE NOT is_obj OR NOT list_has_all(keys, [{", ".join(f"'{k}'" for k in _REQUIRED[feed])}])"""


STRUCTURE_REJECTS_SQL = "WITH " + ",\n".join(_valid_ctes(f) for f in _TABLE) + "\n" + \
    "\nUNION ALL\n".join(_quarantine(f) for f in _TABLE)

SALES_IDS_SQL = f"WITH {_valid_ctes('sales')}\nSELECT record_id, {_trim(_j('nmId'))} AS nmId, " \
                f"{_trim(_j('supplierArticle'))} AS supplierArticle FROM sales_valid"

ORDER_DATES_SQL = f"WITH {_valid_ctes('orders')}\nSELECT record_id, {_ts(_j('date'))} AS date, " \
                  f"{_ts(_j('lastChangeDate'))} AS lastChangeDate, {_ts(_j('cancelDate'))} AS cancelDate FROM orders_valid"

ORDER_CANCEL_FLAGS_SQL = f"WITH {_valid_ctes('orders')}\nSELECT record_id, " \
                         f"coalesce(lower({_trim(_j('isCancel'))}) = 'true', false) AS is_cancel FROM orders_valid"

SALES_OPERATION_TYPES_SQL = f"""WITH {_valid_ctes('sales')}
SELECT record_id, {_j('saleID')} AS saleID,
  CASE WHEN starts_with({_j('saleID')}, 'S') THEN 'sale'
       WHEN starts_with({_j('saleID')}, 'R') THEN 'return' ELSE 'unknown' END AS operation_type
FROM sales_valid"""

SALES_WITHIN_BOUNDS_SQL = f"""WITH {_valid_ctes('sales')}
SELECT record_id, {_num(_j('priceWithDisc'))} AS priceWithDisc, {_num(_j('totalPrice'))} AS totalPrice,
  CAST(trunc({_num(_j('quantity'))}) AS BIGINT) AS quantity, {_num(_j('discountPercent'))} AS discountPercent
FROM sales_valid, sales_rules WHERE {_bounds_pass('sales')}"""


def _bound_rejects(feed: str) -> str:
    parts = [f"""SELECT '{feed}' AS feed, record_id, '{r}' AS field, {_j(r)} AS value
FROM {feed}_valid, {feed}_rules WHERE r_{r} AND NOT {_ok(r, *_BOUNDS[r])}""" for r in _RULES[feed]]
    return "\nUNION ALL\n".join(parts)


BOUNDS_REJECTS_SQL = "WITH " + _valid_ctes("orders") + ",\n" + _valid_ctes("sales") + "\n" + \
    _bound_rejects("orders") + "\nUNION ALL\n" + _bound_rejects("sales")

CLEANED_ORDERS_SQL = f"WITH {_clean_ctes('orders')}\nSELECT * FROM orders_clean"
CLEANED_SALES_SQL = f"WITH {_clean_ctes('sales')}\nSELECT * FROM sales_clean"
CLEANED_STOCKS_SQL = f"WITH {_clean_ctes('stocks')}\nSELECT * FROM stocks_clean"

LATEST_SALES_SQL = f"""WITH {_clean_ctes('sales')}
SELECT record_id, srid, nmId, saleID, date, lastChangeDate, supplierArticle, operation_type,
       priceWithDisc, quantity FROM sales_latest"""

CLEAN_COST_REFERENCE_SQL = f"WITH {_COST_REF_CTE}\nSELECT * FROM cost_ref"

COST_SHEET_REJECTS_SQL = f"""SELECT nm_id, cost_price, valid_from, reason FROM (
  SELECT nm_id, cost_price, valid_from,
    CASE WHEN nm_id IS NULL OR {_trim('nm_id')} = '' THEN 'no_id'
         WHEN {_num('cost_price')} IS NULL THEN 'bad_cost' END AS reason
  FROM cost_sheet) WHERE reason IS NOT NULL"""

COST_VALIDITY_INTERVALS_SQL = f"""WITH {_COST_REF_CTE}
SELECT nm_id, cost_price, valid_from,
  CASE WHEN valid_from IS NOT NULL THEN
    (SELECT min(c2.valid_from) FROM cost_ref c2 WHERE c2.nm_id = c.nm_id AND c2.valid_from > c.valid_from)
  END AS valid_to,
  row_number() OVER (PARTITION BY nm_id ORDER BY (valid_from IS NULL) DESC, valid_from DESC, cost_price DESC) = 1 AS is_last
FROM cost_ref c"""

AMBIGUOUS_COST_DATES_SQL = f"""WITH {_COST_REF_CTE}
SELECT nm_id, valid_from, count(*) AS n_rows, count(DISTINCT cost_price) AS n_prices,
       min(cost_price) AS min_cost, max(cost_price) AS max_cost
FROM cost_ref GROUP BY nm_id, valid_from HAVING count(DISTINCT cost_price) >= 2"""

SALES_WITH_COST_SQL = f"""WITH {_clean_ctes('sales')}, {_COST_REF_CTE}, {_costed('sales')}
SELECT record_id, nmId, date, cost_price FROM sales_costed"""

STAGED_ORDERS_SQL = f"""WITH {_clean_ctes('orders')}, {_COST_REF_CTE}, {_costed('orders')}
SELECT record_id, srid, nmId, date, lastChangeDate, supplierArticle, priceWithDisc, totalPrice,
       discountPercent, warehouseName, is_cancel, cancelDate, cost_price, {_LOADED_AT} AS stg_loaded_at
FROM orders_costed"""

STAGED_SALES_SQL = f"""WITH {_clean_ctes('sales')}, {_COST_REF_CTE}, {_costed('sales')}
SELECT record_id, srid, nmId, saleID, date, lastChangeDate, supplierArticle, operation_type,
       priceWithDisc, totalPrice, discountPercent, quantity, warehouseName, cost_price,
       {_LOADED_AT} AS stg_loaded_at
FROM sales_costed"""

STAGED_STOCKS_SQL = f"""WITH {_clean_ctes('stocks')}
SELECT record_id, nmId, warehouseName, supplierArticle, quantity, lastChangeDate,
       {_LOADED_AT} AS stg_loaded_at FROM stocks_latest"""

STAGED_COST_COVERAGE_SQL = f"""WITH {_clean_ctes('orders')}, {_clean_ctes('sales')}, {_COST_REF_CTE},
{_costed('orders')}, {_costed('sales')}
SELECT 'orders' AS feed, count(*) AS n_rows, count(cost_price) AS n_with_cost,
       CASE WHEN count(*) > 0 THEN 100.0 * count(cost_price) / count(*) ELSE 0.0 END AS pct_with_cost
FROM orders_costed
UNION ALL
SELECT 'sales', count(*), count(cost_price),
       CASE WHEN count(*) > 0 THEN 100.0 * count(cost_price) / count(*) ELSE 0.0 END
FROM sales_costed"""

SALES_COST_BY_TYPE_SQL = f"""WITH {_clean_ctes('sales')}, {_COST_REF_CTE}, {_costed('sales')}
SELECT operation_type, count(*) AS n_rows, count(cost_price) AS n_with_cost
FROM sales_costed GROUP BY operation_type"""

PRODUCTS_WITHOUT_COST_SQL = f"""WITH {_clean_ctes('sales')}, {_COST_REF_CTE}, {_costed('sales')}
SELECT nmId, count(*) AS n_rows, count(*) - count(cost_price) AS n_without_cost,
       coalesce(nmId IN (SELECT nm_id FROM cost_ref), false) AS in_reference
FROM sales_costed GROUP BY nmId HAVING count(*) - count(cost_price) > 0"""


def _reject_rows(feed: str) -> str:
    rows = [f"SELECT '{feed}' AS feed, 'structure' AS reason, "
            f"(SELECT count(*) FROM {feed}_keys WHERE NOT is_obj OR NOT list_has_all(keys, "
            f"[{', '.join(repr(k) for k in _REQUIRED[feed])}])) AS n"]
    for r in _RULES[feed]:
        rows.append(f"SELECT '{feed}', 'bound:{r}', (SELECT count(*) FROM {feed}_valid WHERE NOT {_ok(r, *_BOUNDS[r])}) "
                    f"FROM {feed}_rules WHERE r_{r}")
    rows.append(f"SELECT '{feed}', 'duplicate', (SELECT count(*) FROM {feed}_clean) - (SELECT count(*) FROM {feed}_latest)")
    return "\nUNION ALL\n".join(rows)


FEED_REJECT_COUNTS_SQL = "WITH " + ",\n".join(_clean_ctes(f) for f in _TABLE) + "\n" + \
    "\nUNION ALL\n".join(_reject_rows(f) for f in _TABLE)

STREAM_REJECT_COUNTS_SQL = "WITH " + ",\n".join(_clean_ctes(f) for f in _TABLE) + \
    "\nSELECT * FROM (" + "\nUNION ALL\n".join(_reject_rows(f) for f in _TABLE) + ") WHERE reason <> 'duplicate'"

CHANGED_SALES_SQL = f"""WITH timed AS (
  SELECT record_id, fetched_at, payload,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
              THEN {_ts(_j('lastChangeDate'))} END AS lcd
  FROM sale_feed),
picked AS (SELECT * FROM timed WHERE lcd IS NULL OR lcd >= TIMESTAMP '2026-06-01 00:00:00')
SELECT record_id, fetched_at, payload,
       coalesce((SELECT max(lcd) FROM picked), TIMESTAMP '2026-06-01 00:00:00') AS next_cursor
FROM picked"""

SALES_PAGES_SQL = f"""WITH timed AS (
  SELECT record_id, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                         THEN {_ts(_j('lastChangeDate'))} END AS lastChangeDate
  FROM sale_feed)
SELECT record_id,
       CAST((row_number() OVER (ORDER BY lastChangeDate, record_id) - 1) // 1000 + 1 AS BIGINT) AS page,
       lastChangeDate
FROM timed WHERE lastChangeDate >= TIMESTAMP '2026-06-01 00:00:00'"""

LANDED_RECORDS_SQL = f"""SELECT 'orders' AS source_type, record_id, {_LOADED_AT} AS loaded_at, payload FROM order_feed
UNION ALL SELECT 'sales', record_id, {_LOADED_AT}, payload FROM sale_feed
UNION ALL SELECT 'stocks', record_id, {_LOADED_AT}, payload FROM stock_feed"""

RESTARTED_LANDING_COUNTS_SQL = """SELECT 'orders' AS source_type, record_id, CAST(1 AS BIGINT) AS n_landed FROM order_feed
UNION ALL SELECT 'sales', record_id, 1 FROM sale_feed
UNION ALL SELECT 'stocks', record_id, 1 FROM stock_feed"""

REBUILT_FROM_RAW_SQL = f"""WITH {_clean_ctes('orders')}, {_clean_ctes('sales')}, {_clean_ctes('stocks')},
{_COST_REF_CTE}, {_costed('orders')}, {_costed('sales')}
SELECT 'orders' AS source_type, srid, nmId, NULL::VARCHAR AS saleID, NULL::VARCHAR AS warehouseName,
       lastChangeDate, cost_price FROM orders_costed
UNION ALL SELECT 'sales', srid, nmId, saleID, NULL, lastChangeDate, cost_price FROM sales_costed
UNION ALL SELECT 'stocks', NULL, nmId, NULL, warehouseName, lastChangeDate, NULL FROM stocks_latest"""

RESUMED_RUN_SQL = f"""WITH {_clean_ctes('orders')}, {_clean_ctes('sales')}, {_clean_ctes('stocks')}
SELECT 'raw' AS target, record_id FROM order_feed
UNION ALL SELECT 'raw', record_id FROM sale_feed
UNION ALL SELECT 'raw', record_id FROM stock_feed
UNION ALL SELECT 'orders', record_id FROM orders_latest
UNION ALL SELECT 'sales', record_id FROM sales_latest
UNION ALL SELECT 'stocks', record_id FROM stocks_latest"""

FULL_PREPROCESSING_RUN_SQL = "WITH " + ",\n".join(_clean_ctes(f) for f in _TABLE) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS feed, (SELECT count(*) FROM {_TABLE[f]}) AS rows_extracted,
  (SELECT count(*) FROM {f}_valid) AS rows_valid, (SELECT count(*) FROM {f}_clean) AS rows_clean,
  (SELECT count(*) FROM {f}_latest) AS rows_staged, {_LOADED_AT} AS loaded_at""" for f in _TABLE)

LATE_ARRIVALS_SQL = "\nUNION ALL\n".join(f"""SELECT '{f}' AS feed, record_id, lastChangeDate, first_fetched_at,
  (epoch_us(first_fetched_at) - epoch_us(lastChangeDate)) / 3600000000.0 AS lag_hours
FROM (
  SELECT min(record_id) AS record_id, min(fetched_at) AS first_fetched_at,
         CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
              THEN {_ts(_j('lastChangeDate'))} END AS lastChangeDate
  FROM {_TABLE[f]} GROUP BY payload)
WHERE lastChangeDate IS NOT NULL
  AND epoch_us(first_fetched_at) - epoch_us(lastChangeDate) > 7 * 86400000000""" for f in _TABLE)

PAYLOAD_FIELD_INVENTORY_SQL = "\nUNION ALL\n".join(f"""SELECT '{f}' AS feed, field,
  (SELECT count(*) FROM {_TABLE[f]} WHERE json_valid(payload) AND json_type(payload) = 'OBJECT') AS n_records,
  count(*) AS n_present,
  count(*) FILTER (WHERE t = 'NULL') AS n_null,
  count(*) FILTER (WHERE t = 'VARCHAR') AS n_string,
  count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')) AS n_number,
  count(*) FILTER (WHERE t = 'BOOLEAN') AS n_boolean
FROM (
  SELECT k.field, json_type(payload, '$."' || k.field || '"') AS t
  FROM (SELECT payload FROM {_TABLE[f]} WHERE json_valid(payload) AND json_type(payload) = 'OBJECT') p,
       unnest(json_keys(p.payload)) AS k(field))
GROUP BY field""" for f in _TABLE)

# --------------------------------------------------------------------------- staging tables

_ANALYTICS = {
    "orders": ["srid", "date", "nmId", "priceWithDisc"],
    "sales": ["srid", "date", "nmId", "priceWithDisc", "saleID", "operation_type"],
    "stocks": ["nmId", "quantity", "warehouseName"],
}
_STAGED = {"orders": "staged_orders", "sales": "staged_sales", "stocks": "staged_stocks"}

COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS source, {len(cols)} * count(*) AS n_required,
  {" + ".join(f"count({c})" for c in cols)} AS n_filled,
  CASE WHEN count(*) > 0 THEN ({" + ".join(f"count({c})" for c in cols)}) / ({len(cols)} * count(*)) ELSE 0.0 END
    AS k_completeness
FROM {_STAGED[f]}""" for f, cols in _ANALYTICS.items())

UNIQUENESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS source, count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_KEY[f]} FROM {_STAGED[f]})) AS n_duplicates,
  CASE WHEN count(*) > 0 THEN 1.0 - (count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_KEY[f]} FROM {_STAGED[f]}))) / count(*)
       ELSE 1.0 END AS k_uniqueness
FROM {_STAGED[f]}""" for f in _STAGED)

_STAGED_BOUNDED = {
    "orders": ["priceWithDisc", "totalPrice", "discountPercent", "cost_price"],
    "sales": ["priceWithDisc", "discountPercent", "cost_price"],
    "stocks": ["quantity"],
}
_AUDIT_BOUNDS = {**_BOUNDS, "cost_price": (0, 10000000)}

RANGE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS source, '{c}' AS column, count(*) FILTER (WHERE NOT isnan({c}) AND ({c} < {_AUDIT_BOUNDS[c][0]} "
    f"OR {c} > {_AUDIT_BOUNDS[c][1]})) AS n_out FROM {_STAGED[f]}"
    for f, cols in _STAGED_BOUNDED.items() for c in cols)

_STAGED_DATES = {"orders": ["date", "lastChangeDate", "cancelDate"], "sales": ["date", "lastChangeDate"],
                 "stocks": ["lastChangeDate"]}

INVALID_DATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS source, '{c}' AS column, count(*) FILTER (WHERE {_ts(c)} IS NULL) AS n_invalid FROM {_STAGED[f]}"
    for f, cols in _STAGED_DATES.items() for c in cols)

FUTURE_DATES_SQL = f"""SELECT count(*) FILTER (WHERE {_ts('date')} > TIMESTAMP '2026-07-01 00:00:00') AS n_future
FROM staged_sales"""

SALES_DATE_SPAN_SQL = f"""SELECT min(d) AS min_date, max(d) AS max_date,
  CAST((epoch_us(max(d)) - epoch_us(min(d))) // 86400000000 AS BIGINT) AS span_days
FROM (SELECT {_ts('date')} AS d FROM staged_sales)"""

SCAN_ALL_LOADS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS source, nmId, supplierArticle, warehouseName, lastChangeDate, stg_loaded_at FROM {_STAGED[f]}"
    for f in _STAGED)

CURRENT_SALES_SQL = f"""SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY srid, nmId, saleID
                               ORDER BY {_ts('lastChangeDate')} DESC NULLS LAST, stg_loaded_at DESC) AS rn
  FROM staged_sales) WHERE rn = 1"""

LOAD_DUPLICATES_SQL = "\nUNION ALL\n".join(f"""SELECT '{f}' AS source, sum(n) AS n_rows,
  (SELECT count(DISTINCT stg_loaded_at) FROM {_STAGED[f]}) AS n_loads,
  count(*) AS n_keys, count(*) FILTER (WHERE n > 1) AS n_repeated_keys, sum(n) - count(*) AS n_extra_rows
FROM (SELECT {_KEY[f]}, count(*) AS n FROM {_STAGED[f]} GROUP BY {_KEY[f]})""" for f in _STAGED)

APPENDED_SALES_SQL = f"""WITH {_clean_ctes('sales')}, {_COST_REF_CTE}, {_costed('sales')}
SELECT srid, {_ts('date')} AS date, {_ts('lastChangeDate')} AS lastChangeDate, warehouseName, nmId,
       supplierArticle, saleID, priceWithDisc, discountPercent, forPay, operation_type, cost_price, stg_loaded_at
FROM staged_sales
UNION ALL
SELECT srid, date, lastChangeDate, warehouseName, nmId, supplierArticle, saleID, priceWithDisc,
       discountPercent, NULL, operation_type, cost_price, {_LOADED_AT}
FROM sales_costed"""

UPSERTED_SALES_SQL = f"""WITH {_clean_ctes('sales')}, {_COST_REF_CTE}, {_costed('sales')},
both_rows AS (
  SELECT srid, nmId, saleID, {_ts('date')} AS date, {_ts('lastChangeDate')} AS lastChangeDate,
         supplierArticle, warehouseName, operation_type, priceWithDisc, discountPercent, cost_price,
         stg_loaded_at, NULL::BIGINT AS record_id, 0 AS from_batch
  FROM staged_sales
  UNION ALL
  SELECT srid, nmId, saleID, date, lastChangeDate, supplierArticle, warehouseName, operation_type,
         priceWithDisc, discountPercent, cost_price, {_LOADED_AT}, record_id, 1
  FROM sales_costed)
SELECT * EXCLUDE (rn, from_batch) FROM (
  SELECT *, row_number() OVER (PARTITION BY srid, nmId, saleID
                               ORDER BY lastChangeDate DESC NULLS LAST, from_batch DESC, stg_loaded_at DESC) AS rn
  FROM both_rows) WHERE rn = 1"""

# Query name -> statement.
ORACLE_SQL: dict[str, str] = {
    "validate_structure": VALID_RECORDS_SQL,
    "structure_quarantine": STRUCTURE_REJECTS_SQL,
    "normalize_ids": SALES_IDS_SQL,
    "normalize_dates": ORDER_DATES_SQL,
    "cancel_flag": ORDER_CANCEL_FLAGS_SQL,
    "operation_type": SALES_OPERATION_TYPES_SQL,
    "filter_bounds": SALES_WITHIN_BOUNDS_SQL,
    "bounds_quarantine": BOUNDS_REJECTS_SQL,
    "clean_orders": CLEANED_ORDERS_SQL,
    "clean_sales": CLEANED_SALES_SQL,
    "clean_stocks": CLEANED_STOCKS_SQL,
    "dedup_latest": LATEST_SALES_SQL,
    "cost_reference": CLEAN_COST_REFERENCE_SQL,
    "cost_quarantine": COST_SHEET_REJECTS_SQL,
    "cost_intervals": COST_VALIDITY_INTERVALS_SQL,
    "cost_date_conflicts": AMBIGUOUS_COST_DATES_SQL,
    "asof_cost_join": SALES_WITH_COST_SQL,
    "order_preprocess": STAGED_ORDERS_SQL,
    "sale_preprocess": STAGED_SALES_SQL,
    "stock_preprocess": STAGED_STOCKS_SQL,
    "cost_coverage": STAGED_COST_COVERAGE_SQL,
    "sales_cost_coverage_by_type": SALES_COST_BY_TYPE_SQL,
    "uncosted_products": PRODUCTS_WITHOUT_COST_SQL,
    "reject_counts": FEED_REJECT_COUNTS_SQL,
    "stream_reject_counts": STREAM_REJECT_COUNTS_SQL,
    "incremental_extract": CHANGED_SALES_SQL,
    "paged_extract": SALES_PAGES_SQL,
    "raw_append": LANDED_RECORDS_SQL,
    "stream_restart_exactly_once": RESTARTED_LANDING_COUNTS_SQL,
    "reprocess_from_raw": REBUILT_FROM_RAW_SQL,
    "preprocess_restart": RESUMED_RUN_SQL,
    "preprocess_run": FULL_PREPROCESSING_RUN_SQL,
    "late_records": LATE_ARRIVALS_SQL,
    "field_inventory": PAYLOAD_FIELD_INVENTORY_SQL,
    "completeness": COMPLETENESS_SQL,
    "uniqueness": UNIQUENESS_SQL,
    "range_violations": RANGE_VIOLATIONS_SQL,
    "invalid_dates": INVALID_DATES_SQL,
    "future_dates": FUTURE_DATES_SQL,
    "sales_date_span": SALES_DATE_SPAN_SQL,
    "staging_scan": SCAN_ALL_LOADS_SQL,
    "staging_current_view": CURRENT_SALES_SQL,
    "cross_load_duplicates": LOAD_DUPLICATES_SQL,
    "staging_append": APPENDED_SALES_SQL,
    "staging_upsert": UPSERTED_SALES_SQL,
}

# --------------------------------------------------------------------------- audit findings

_EXPECTED = {
    "orders": [("srid", "any"), ("date", "ts"), ("lastChangeDate", "ts"), ("nmId", "any"),
               ("supplierArticle", "any"), ("priceWithDisc", "num"), ("warehouseName", "any"),
               ("is_cancel", "any")],
    "sales": [("srid", "any"), ("date", "ts"), ("nmId", "any"), ("supplierArticle", "any"), ("saleID", "any"),
              ("priceWithDisc", "num"), ("operation_type", "any")],
    "stocks": [("nmId", "any"), ("supplierArticle", "any"), ("quantity", "num"), ("warehouseName", "any")],
}
_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INTEGER|BIGINT|HUGEINT|UTINYINT|USMALLINT|UINTEGER|UBIGINT|FLOAT|REAL|DOUBLE|DECIMAL.*)$"

_EXPECTED_CTE = "expected(source, col, ord, kind) AS (VALUES " + ", ".join(
    f"('{s}', '{c}', {i}, '{k}')" for s, cols in _EXPECTED.items() for i, (c, k) in enumerate(cols)) + ")"
_NEEDED_CTE = "needed(source, col, ord) AS (VALUES " + ", ".join(
    f"('{s}', '{c}', {i})" for s, cols in _ANALYTICS.items() for i, c in enumerate(cols)) + ")"
_COLUMNS_CTE = """table_columns AS (
  SELECT table_name, column_name, data_type FROM information_schema.columns
  WHERE table_name IN ('staged_orders', 'staged_sales', 'staged_stocks'))"""

_FINDINGS_CTE = f"""findings AS (
  SELECT e.source, e.col AS "column", e.ord,
    CASE WHEN c.column_name IS NULL THEN 'missing'
         WHEN e.kind = 'ts' AND NOT (c.data_type LIKE 'TIMESTAMP%' OR c.data_type = 'DATE') THEN 'not_datetime'
         WHEN e.kind = 'num' AND NOT regexp_matches(c.data_type, '{_NUMERIC_TYPES}') THEN 'not_numeric'
    END AS code
  FROM expected e LEFT JOIN table_columns c ON c.table_name = 'staged_' || e.source AND c.column_name = e.col)"""

_MISSING_CTE = """missing AS (
  SELECT n.source, coalesce(list(n.col ORDER BY n.ord) FILTER (WHERE c.column_name IS NULL), []) AS missing
  FROM needed n LEFT JOIN table_columns c ON c.table_name = 'staged_' || n.source AND c.column_name = n.col
  GROUP BY n.source)"""

SCHEMA_FINDINGS_SQL = f"""WITH {_EXPECTED_CTE}, {_COLUMNS_CTE}, {_FINDINGS_CTE}
SELECT source, "column", code FROM findings WHERE code IS NOT NULL"""

MISSING_FOR_ANALYTICS_SQL = f"""WITH {_NEEDED_CTE}, {_COLUMNS_CTE}, {_MISSING_CTE}
SELECT source, missing, len(missing) = 0 AS analytics_ready FROM missing"""


def _logic_select(feed: str) -> str:
    outs = [f"count(*) FILTER (WHERE NOT isnan({c}) AND ({c} < {_AUDIT_BOUNDS[c][0]} OR {c} > {_AUDIT_BOUNDS[c][1]})) AS o_{c}"
            for c in _STAGED_BOUNDED[feed]]
    bads = [f"count(*) FILTER (WHERE {_ts(c)} IS NULL) AS b_{c}" for c in _STAGED_DATES[feed]]
    fut = [f"count(*) FILTER (WHERE {_ts('date')} > TIMESTAMP '2026-07-01 00:00:00') AS f_date"] if feed == "sales" else []
    errors = [f"CASE WHEN o_{c} > 0 THEN 'out_of_range:{c}:' || o_{c} END" for c in _STAGED_BOUNDED[feed]]
    errors += [f"CASE WHEN b_{c} > 0 THEN 'invalid_dates:{c}:' || b_{c} END" for c in _STAGED_DATES[feed]]
    if feed == "sales":
        errors.append("CASE WHEN f_date > 0 THEN 'future_dates:date:' || f_date END")
    return f"""SELECT '{feed}' AS source, {" + ".join(f"o_{c}" for c in _STAGED_BOUNDED[feed])} AS n_out_of_range,
  {" + ".join(f"b_{c}" for c in _STAGED_DATES[feed])} AS n_invalid_dates,
  list_filter([{", ".join(errors)}], lambda x: x IS NOT NULL) AS errors
FROM (SELECT {", ".join(outs + bads + fut)} FROM {_STAGED[feed]})"""


LOGICAL_VALIDITY_SQL = "\nUNION ALL\n".join(_logic_select(f) for f in _STAGED)

_VERDICT_CTE = f"""sales_figures AS (
  SELECT count(*) AS n, count(cost_price) FILTER (WHERE NOT isnan(cost_price)) AS n_cost,
         CAST((epoch_us(max(d)) - epoch_us(min(d))) // 86400000000 AS BIGINT) AS span
  FROM (SELECT {_ts('date')} AS d, cost_price FROM staged_sales)),
reference_rows AS (SELECT count(*) AS n FROM cost_ref),
verdict AS (
  SELECT list_filter(
    (SELECT coalesce(list('missing:' || n.source || ':' || n.col ORDER BY n.source = 'stocks', n.source = 'sales', n.ord)
                     FILTER (WHERE c.column_name IS NULL), [])
     FROM needed n LEFT JOIN table_columns c ON c.table_name = 'staged_' || n.source AND c.column_name = n.col)
    || [CASE WHEN s.n > 0 AND s.span IS NOT NULL AND s.span < 7 THEN 'short_span:' || s.span END,
        CASE WHEN r.n = 0 THEN 'no_cost_reference'
             WHEN s.n > 0 AND 100.0 * s.n_cost / s.n < 50 THEN 'low_cost_coverage' END],
    lambda x: x IS NOT NULL) AS issues
  FROM sales_figures s, reference_rows r)"""

ANALYTICS_READINESS_SQL = f"""WITH {_NEEDED_CTE}, {_COLUMNS_CTE}, {_COST_REF_CTE}, {_VERDICT_CTE}
SELECT len(issues) = 0 AS ready, issues FROM verdict"""


def _audit_row(feed: str) -> str:
    cols = _ANALYTICS[feed]
    filled = " + ".join(f"count({c})" for c in cols)
    return f"""SELECT '{feed}' AS source, t.total,
  round(CASE WHEN t.total > 0 THEN t.filled / ({len(cols)} * t.total) ELSE 0.0 END, 4) AS k_completeness,
  round(CASE WHEN t.total > 0 THEN 1.0 - (t.total - t.n_keys) / t.total ELSE 1.0 END, 4) AS k_uniqueness,
  t.total - t.n_keys AS n_duplicates,
  (SELECT coalesce(list(code || ':' || "column" ORDER BY ord) FILTER (WHERE code IS NOT NULL), [])
   FROM findings WHERE source = '{feed}') AS schema_errors,
  l.n_out_of_range, l.n_invalid_dates, l.errors AS logical_errors,
  len(m.missing) = 0 AS analytics_ready, m.missing AS missing_for_analytics,
  []::VARCHAR[] AS issues, TIMESTAMP '2026-07-01 00:00:00' AS checked_at
FROM (SELECT count(*) AS total, {filled} AS filled,
             (SELECT count(*) FROM (SELECT DISTINCT {_KEY[feed]} FROM {_STAGED[feed]})) AS n_keys
      FROM {_STAGED[feed]}) t,
     ({_logic_select(feed)}) l,
     (SELECT missing FROM missing WHERE source = '{feed}') m"""


STAGING_AUDIT_SQL = f"""WITH {_EXPECTED_CTE}, {_NEEDED_CTE}, {_COLUMNS_CTE}, {_FINDINGS_CTE}, {_MISSING_CTE},
{_COST_REF_CTE}, {_VERDICT_CTE}
{" UNION ALL ".join(_audit_row(f) for f in _STAGED)}
UNION ALL
SELECT 'analytics_readiness', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, len(issues) = 0, NULL, issues,
       TIMESTAMP '2026-07-01 00:00:00'
FROM verdict"""

ORACLE_SQL.update({
    "schema_conformance": SCHEMA_FINDINGS_SQL,
    "missing_for_analytics": MISSING_FOR_ANALYTICS_SQL,
    "logical_validity": LOGICAL_VALIDITY_SQL,
    "analytics_readiness": ANALYTICS_READINESS_SQL,
    "quality_audit": STAGING_AUDIT_SQL,
})

# --------------------------------------------------------------------------- batch report

_BATCH = {"orders": "orders_costed", "sales": "sales_costed", "stocks": "stocks_latest"}
_BATCH_BOUNDED = {
    "orders": ["priceWithDisc", "totalPrice", "discountPercent", "cost_price"],
    "sales": ["priceWithDisc", "totalPrice", "quantity", "discountPercent", "cost_price"],
    "stocks": ["quantity"],
}
_BATCH_DATES = {"orders": ["date", "lastChangeDate", "cancelDate"], "sales": ["date", "lastChangeDate"],
                "stocks": ["lastChangeDate"]}


def _batch_row(feed: str) -> str:
    cols = _ANALYTICS[feed]
    table = _BATCH[feed]
    outs = [f"count(*) FILTER (WHERE NOT isnan({c}) AND ({c} < {_AUDIT_BOUNDS[c][0]} OR {c} > {_AUDIT_BOUNDS[c][1]}))"
            for c in _BATCH_BOUNDED[feed]]
    bads = [f"count(*) FILTER (WHERE {c} IS NULL)" for c in _BATCH_DATES[feed]]
    errors = [f"CASE WHEN o{i} > 0 THEN 'out_of_range:{c}:' || o{i} END" for i, c in enumerate(_BATCH_BOUNDED[feed])]
    errors += [f"CASE WHEN b{i} > 0 THEN 'invalid_dates:{c}:' || b{i} END" for i, c in enumerate(_BATCH_DATES[feed])]
    fut = ""
    if feed == "sales":
        fut = ", count(*) FILTER (WHERE date > TIMESTAMP '2026-07-01 00:00:00') AS f"
        errors.append("CASE WHEN f > 0 THEN 'future_dates:date:' || f END")
    return f"""SELECT '{feed}' AS source, total,
  round(CASE WHEN total > 0 THEN filled / ({len(cols)} * total) ELSE 0.0 END, 4) AS k_completeness,
  round(CASE WHEN total > 0 THEN 1.0 - (total - n_keys) / total ELSE 0.0 END, 4) AS k_uniqueness,
  total - n_keys AS n_duplicates, []::VARCHAR[] AS schema_errors,
  {" + ".join(f"o{i}" for i in range(len(outs)))} AS n_out_of_range,
  {" + ".join(f"b{i}" for i in range(len(bads)))} AS n_invalid_dates,
  list_filter([{", ".join(errors)}], lambda x: x IS NOT NULL) AS logical_errors,
  total > 0 AS analytics_ready, []::VARCHAR[] AS missing_for_analytics, []::VARCHAR[] AS issues,
  TIMESTAMP '2026-07-01 00:00:00' AS checked_at
FROM (SELECT count(*) AS total, {" + ".join(f"count({c})" for c in cols)} AS filled,
             (SELECT count(*) FROM (SELECT DISTINCT {_KEY[feed]} FROM {table})) AS n_keys,
             {", ".join(f"{e} AS o{i}" for i, e in enumerate(outs))},
             {", ".join(f"{e} AS b{i}" for i, e in enumerate(bads))}{fut}
      FROM {table})"""


BATCH_QUALITY_REPORT_SQL = f"""WITH {_clean_ctes('orders')}, {_clean_ctes('sales')}, {_clean_ctes('stocks')},
{_COST_REF_CTE}, {_costed('orders')}, {_costed('sales')},
batch_verdict AS (
  SELECT list_filter([
    CASE WHEN s.n > 0 AND s.span IS NOT NULL AND s.span < 7 THEN 'short_span:' || s.span END,
    CASE WHEN r.n = 0 THEN 'no_cost_reference'
         WHEN s.n > 0 AND 100.0 * s.n_cost / s.n < 50 THEN 'low_cost_coverage' END],
    lambda x: x IS NOT NULL) AS issues
  FROM (SELECT count(*) AS n, count(cost_price) AS n_cost,
               CAST((epoch_us(max(date)) - epoch_us(min(date))) // 86400000000 AS BIGINT) AS span
        FROM sales_costed) s,
       (SELECT count(*) AS n FROM cost_ref) r)
{" UNION ALL ".join(_batch_row(f) for f in _BATCH)}
UNION ALL
SELECT 'analytics_readiness', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, len(issues) = 0, NULL, issues,
       TIMESTAMP '2026-07-01 00:00:00'
FROM batch_verdict"""

ORACLE_SQL["quality_report"] = BATCH_QUALITY_REPORT_SQL


def _changed_cte(feed: str) -> str:
    return f"""{feed}_changed AS (
  SELECT * FROM (
    SELECT record_id, fetched_at, payload,
           CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
                THEN {_ts(_j('lastChangeDate'))} END AS lcd
    FROM {_TABLE[feed]})
  WHERE lcd IS NULL OR lcd >= TIMESTAMP '2026-06-01 00:00:00')"""


CURSOR_RUN_SQL = "WITH " + ",\n".join(
    _changed_cte(f) + ",\n" + _clean_ctes(f, f"{f}_changed") for f in _TABLE) + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{f}' AS feed, TIMESTAMP '2026-06-01 00:00:00' AS since,
  coalesce((SELECT max(lcd) FROM {f}_changed), TIMESTAMP '2026-06-01 00:00:00') AS next_cursor,
  (SELECT count(*) FROM {f}_changed) AS rows_extracted, (SELECT count(*) FROM {f}_latest) AS rows_staged"""
    for f in _TABLE)

ORACLE_SQL["incremental_run"] = CURSOR_RUN_SQL

# The top-level keys of the sales payloads in these tables, in payload order.
_SALES_KEYS = ["date", "lastChangeDate", "warehouseName", "supplierArticle", "nmId", "barcode", "totalPrice",
               "discountPercent", "quantity", "spp", "finishedPrice", "priceWithDisc", "forPay", "incomeID",
               "gNumber", "saleID", "srid"]

SALES_AS_COLUMNS_SQL = f"""WITH {_valid_ctes('sales')}
SELECT record_id, {", ".join(f"{_j(k)} AS {k}" for k in _SALES_KEYS)} FROM sales_valid"""

ORACLE_SQL["parse_records"] = SALES_AS_COLUMNS_SQL


def _product(x: str) -> str:
    return (f"(CASE WHEN {_trim(x)} NOT IN ('None', 'nan') THEN CASE WHEN regexp_full_match({_trim(x)}, '[0-9]+\\.0+') "
            f"THEN split_part({_trim(x)}, '.', 1) ELSE {_trim(x)} END END)")


STAGED_PRODUCT_IDS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{source}' AS source, {srid} AS srid, {sale} AS saleID, {date} AS date, warehouseName,
  nmId AS stored_nmId, {_product('nmId')} AS nmId, stg_loaded_at FROM staged_{source}"""
    for source, srid, sale, date in (("orders", "srid", "NULL", "date"), ("sales", "srid", "saleID", "date"),
                                     ("stocks", "NULL", "NULL", "NULL")))

ORACLE_SQL["staging_canonical_ids"] = STAGED_PRODUCT_IDS_SQL


def _restated(source: str, sale: str) -> str:
    return f"""SELECT '{source}' AS source, srid, {sale} AS saleID, nmId, date, stg_loaded_at, old_cost_price, cost_price,
  old_cost_price IS DISTINCT FROM cost_price AS changed
FROM (SELECT f.* EXCLUDE (cost_price), f.cost_price AS old_cost_price,
        CASE WHEN (SELECT count(*) FROM cost_ref) = 0 THEN f.cost_price
             WHEN {_ts('f.date')} IS NOT NULL THEN
               (SELECT c.cost_price FROM cost_ref c WHERE c.nm_id = {_product('f.nmId')} AND c.valid_from <= {_ts('f.date')}
                ORDER BY c.valid_from DESC, c.cost_price DESC LIMIT 1)
             ELSE (SELECT c.cost_price FROM cost_ref c WHERE c.nm_id = {_product('f.nmId')}
                   ORDER BY (c.valid_from IS NULL) DESC, c.valid_from DESC, c.cost_price DESC LIMIT 1) END AS cost_price
      FROM staged_{source} f)"""


RESTATED_COSTS_SQL = f"WITH {_COST_REF_CTE}\n{_restated('orders', 'NULL')}\nUNION ALL\n{_restated('sales', 'saleID')}"

ORACLE_SQL["restate_costs"] = RESTATED_COSTS_SQL

DAILY_STOCK_SQL = f"""WITH rows_seen AS (
  SELECT {_product('nmId')} AS nmId, warehouseName, quantity, {_ts('lastChangeDate')} AS lastChangeDate, stg_loaded_at
  FROM staged_stocks),
days AS (
  SELECT CAST(unnest(generate_series(min(date_trunc('day', stg_loaded_at)), max(date_trunc('day', stg_loaded_at)),
                                     INTERVAL 1 DAY)) AS DATE) AS snapshot_date FROM staged_stocks)
SELECT snapshot_date, nmId, warehouseName, quantity, lastChangeDate FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, nmId, warehouseName
                               ORDER BY lastChangeDate DESC NULLS LAST, stg_loaded_at DESC, quantity DESC NULLS LAST) AS rn
  FROM days JOIN rows_seen ON coalesce(lastChangeDate, stg_loaded_at) < snapshot_date + INTERVAL 1 DAY)
WHERE rn = 1"""

ORACLE_SQL["current_stock_snapshot_by_day"] = DAILY_STOCK_SQL

ORDER_OUTCOMES_SQL = f"""WITH {_clean_ctes('orders')}, {_clean_ctes('sales')},
ranked AS (
  SELECT srid, is_cancel, rank() OVER (PARTITION BY srid ORDER BY lastChangeDate DESC NULLS LAST) AS r
  FROM orders_clean WHERE srid IS NOT NULL),
ordered AS (SELECT srid, bool_or(is_cancel) AS is_cancel FROM ranked WHERE r = 1 GROUP BY srid),
sold AS (
  SELECT srid, count(DISTINCT saleID) FILTER (operation_type = 'sale') AS n_sales,
         count(DISTINCT saleID) FILTER (operation_type = 'return') AS n_returns
  FROM sales_clean WHERE srid IS NOT NULL GROUP BY srid)
SELECT srid, is_cancel, coalesce(n_sales, 0) AS n_sales, coalesce(n_returns, 0) AS n_returns,
  CASE WHEN is_cancel IS NULL THEN 'no_order' WHEN n_returns > 0 THEN 'returned' WHEN n_sales > 0 THEN 'sold'
       WHEN is_cancel THEN 'cancelled' ELSE 'open' END AS outcome
FROM ordered FULL JOIN sold USING (srid)"""

ORACLE_SQL["order_outcomes"] = ORDER_OUTCOMES_SQL


def _never_staged(feed: str, key: str) -> str:
    failed = ", ".join(f"CASE WHEN is_ok AND r_{r} AND NOT {_ok(r, *_BOUNDS[r])} THEN 'bound:{r}' END" for r in _RULES[feed])
    required = ", ".join(f"'{k}'" for k in _REQUIRED[feed])
    return f"""SELECT '{feed}' AS feed, id, count(DISTINCT record_id) AS n_records,
  list_sort(list_distinct(flatten(list(reasons)))) AS reasons,
  min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM (SELECT *, {_j(key)} AS id,
        list_filter([CASE WHEN NOT is_ok THEN 'structure' END, {failed}], lambda x: x IS NOT NULL) AS reasons
      FROM (SELECT *, list_has_all(keys, [{required}]) AS is_ok FROM {feed}_keys WHERE is_obj), {feed}_rules)
WHERE id IS NOT NULL GROUP BY id HAVING min(len(reasons)) > 0"""


NEVER_STAGED_SQL = f"WITH {_valid_ctes('orders')}, {_valid_ctes('sales')}\n" \
                   f"{_never_staged('orders', 'srid')}\nUNION ALL\n{_never_staged('sales', 'saleID')}"

ORACLE_SQL["never_staged"] = NEVER_STAGED_SQL

SALES_WITH_ALL_FIELDS_SQL = f"""WITH {_clean_ctes('sales')}, {_COST_REF_CTE},
newest AS (
  SELECT * FROM sales_clean
  QUALIFY row_number() OVER (PARTITION BY {_KEY['sales']} ORDER BY lastChangeDate DESC NULLS LAST, record_id DESC) = 1),
{_costed('sales').replace('sales_latest', 'newest')}
SELECT c.*, {_num(_j('forPay'))} AS forPay, {", ".join(f"{_j(k)} AS {k}" for k in ('finishedPrice', 'spp', 'barcode', 'incomeID', 'gNumber'))},
  {_LOADED_AT} AS stg_loaded_at
FROM sales_costed c JOIN sale_feed USING (record_id)"""

ORACLE_SQL["stage_full_records"] = SALES_WITH_ALL_FIELDS_SQL


def _history(feed: str) -> str:
    has = ", ".join(f"bool_or(list_contains(keys, '{r}')) AS r_{r}" for r in _RULES[feed])
    return f"""SELECT fetch_id, '{feed}' AS feed, loaded_at, rows_extracted, coalesce(rows_valid, 0) AS rows_valid,
  coalesce(rows_clean, 0) AS rows_clean, coalesce(rows_staged, 0) AS rows_staged, coalesce(new_keys, 0) AS new_keys
FROM (
  WITH {_valid_ctes(feed)},
  valid AS (SELECT v.*, t.fetch_id FROM {feed}_valid v JOIN {_TABLE[feed]} t USING (record_id)),
  rules AS (SELECT fetch_id, {has} FROM valid GROUP BY fetch_id),
  clean AS (SELECT fetch_id, {_CLEAN_SELECT[feed]} FROM valid JOIN rules USING (fetch_id) WHERE {_bounds_pass(feed)}),
  staged AS (SELECT DISTINCT fetch_id, {_KEY[feed]} FROM clean),
  first_seen AS (SELECT min(fetch_id) AS fetch_id FROM staged GROUP BY {_KEY[feed]})
  SELECT * FROM (SELECT fetch_id, count(*) AS rows_extracted FROM {_TABLE[feed]} GROUP BY 1)
  LEFT JOIN (SELECT fetch_id, count(*) AS rows_valid FROM valid GROUP BY 1) USING (fetch_id)
  LEFT JOIN (SELECT fetch_id, count(*) AS rows_clean FROM clean GROUP BY 1) USING (fetch_id)
  LEFT JOIN (SELECT fetch_id, count(*) AS rows_staged FROM staged GROUP BY 1) USING (fetch_id)
  LEFT JOIN (SELECT fetch_id, count(*) AS new_keys FROM first_seen GROUP BY 1) USING (fetch_id))
JOIN stamps USING (fetch_id)"""


STAGING_HISTORY_SQL = "WITH stamps AS (SELECT fetch_id, max(fetched_at) AS loaded_at FROM (" + " UNION ALL ".join(
    f"SELECT fetch_id, fetched_at FROM {t}" for t in _TABLE.values()) + ") GROUP BY 1)\n" + \
    "\nUNION ALL\n".join(_history(f) for f in _TABLE)

ORACLE_SQL["backfill_by_fetch"] = STAGING_HISTORY_SQL


def _weekly_audit(feed: str) -> str:
    changed = (f"CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN {_ts(_j('lastChangeDate'))} END")
    loads = (("2026-06-24 06:00:00", "true"),
             ("2026-07-01 06:00:00", f"coalesce({changed} >= TIMESTAMP '2026-06-24 00:00:00', true)"))
    runs = " UNION ALL ".join(f"""SELECT * FROM (
    WITH {_clean_ctes(feed, f"(SELECT * FROM {_TABLE[feed]} WHERE fetched_at <= TIMESTAMP '{at}' AND {taken})")}
    SELECT TIMESTAMP '{at}' AS checked_at, (SELECT count(*) FROM {feed}_obj) AS rows_extracted,
      (SELECT count(*) FROM {feed}_clean) AS rows_clean,
      (SELECT list(({_KEY[feed]})) FROM {feed}_latest) AS keys)""" for at, taken in loads)
    return f"""SELECT checked_at, '{feed}' AS source, rows_extracted, rows_extracted - rows_clean AS rows_rejected,
  len(keys) AS rows_staged, len(all_keys) AS total, len(all_keys) - len(list_distinct(all_keys)) AS n_duplicates,
  round(1 - (len(all_keys) - len(list_distinct(all_keys))) / len(all_keys), 4) AS k_uniqueness
FROM (SELECT *, flatten(list(keys) OVER (ORDER BY checked_at)) AS all_keys FROM ({runs}))"""


AUDITED_WEEKLY_RUNS_SQL = "\nUNION ALL\n".join(_weekly_audit(f) for f in _TABLE)

ORACLE_SQL["preprocess_and_audit"] = AUDITED_WEEKLY_RUNS_SQL


def _outcomes(feed: str) -> str:
    runs = (("2026-06-01 06:00:00", "<="), ("2026-07-01 06:00:00", ">"))
    return "\nUNION ALL\n".join(f"""SELECT * FROM (
  WITH {_clean_ctes(feed, f"(SELECT * FROM {_TABLE[feed]} WHERE fetched_at {after} TIMESTAMP '2026-06-01 06:00:00')")},
  newest AS (SELECT record_id FROM {feed}_clean
             QUALIFY row_number() OVER (PARTITION BY {_KEY[feed]} ORDER BY lastChangeDate DESC NULLS LAST, record_id DESC) = 1)
  SELECT '{feed}' AS feed, record_id, TIMESTAMP '{at}' AS loaded_at,
    CASE WHEN record_id NOT IN (SELECT record_id FROM {feed}_valid) THEN 'structure'
         WHEN record_id NOT IN (SELECT record_id FROM {feed}_clean) THEN 'bounds'
         WHEN record_id IN (SELECT record_id FROM newest) THEN 'staged' ELSE 'superseded' END AS outcome
  FROM {feed}_obj)""" for at, after in runs)


RUNS_BETWEEN_ARRIVALS_SQL = "\nUNION ALL\n".join(_outcomes(f) for f in _TABLE)

ORACLE_SQL["runs_with_arrivals"] = RUNS_BETWEEN_ARRIVALS_SQL

_COMMA = r"regexp_replace(cost_price, '^(\s*-?[0-9]+),([0-9]+\s*)$', '\1.\2')"
_DOTTED = """CASE WHEN regexp_full_match(valid_from, '[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}') AND try_strptime(valid_from, '%d.%m.%Y') IS NOT NULL
                THEN strftime(try_strptime(valid_from, '%d.%m.%Y'), '%Y-%m-%d') ELSE valid_from END"""
_CORRECTED_REF_CTE = _COST_REF_CTE.replace("cost_ref", "corrected_ref").replace(
    "FROM cost_sheet", f"FROM (SELECT nm_id, {_COMMA} AS cost_price, {_DOTTED} AS valid_from FROM cost_sheet)")


def _corrected(source: str, sale: str) -> str:
    old, new = _restated(source, sale), _restated(source, sale).replace("cost_ref", "corrected_ref")
    same = " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in ("srid", "saleID", "nmId", "date", "stg_loaded_at"))
    return f"""SELECT n.source, n.srid, n.saleID, n.nmId, n.date, n.stg_loaded_at, o.cost_price AS old_cost_price, n.cost_price
FROM ({old}) o JOIN ({new}) n ON {same}
WHERE o.cost_price IS DISTINCT FROM n.cost_price"""


CORRECTED_COSTS_SQL = f"WITH {_COST_REF_CTE},\n{_CORRECTED_REF_CTE}\n{_corrected('orders', 'NULL')}\nUNION ALL\n{_corrected('sales', 'saleID')}"

ORACLE_SQL["apply_cost_corrections"] = CORRECTED_COSTS_SQL


def _versions(source: str) -> str:
    parts = [_product("nmId") if c == "nmId" else c if c in _KEY[source].split(", ") else "NULL"
             for c in ("srid", "saleID", "nmId", "date", "warehouseName")]
    return f"""SELECT '{source}' AS source, {parts[0]} AS srid, {parts[1]} AS saleID, {parts[2]} AS nmId, {parts[3]} AS date,
  {parts[4]} AS warehouseName, {_ts('lastChangeDate')} AS lastChangeDate, min(stg_loaded_at) AS first_loaded_at,
  max(stg_loaded_at) AS stg_loaded_at, count(*) AS n_rows
FROM staged_{source} GROUP BY 1, 2, 3, 4, 5, 6, 7"""


COMPACTED_STAGING_SQL = "\nUNION ALL\n".join(_versions(f) for f in _TABLE)

ORACLE_SQL["staging_compaction"] = COMPACTED_STAGING_SQL

_STAGED_DATES = {"orders": ["date", "lastChangeDate", "cancelDate"], "sales": ["date", "lastChangeDate"], "stocks": ["lastChangeDate"]}
_STAGED_BOUNDED = {"orders": ["priceWithDisc", "totalPrice", "discountPercent", "cost_price"],
                   "sales": ["priceWithDisc", "discountPercent", "cost_price"], "stocks": ["quantity"]}


def _quality_so_far(source: str) -> str:
    fields = _ANALYTICS[source]
    out = " + ".join(f"count(*) FILTER (WHERE NOT isnan({c}::DOUBLE) AND ({c} < {_AUDIT_BOUNDS[c][0]} OR {c} > {_AUDIT_BOUNDS[c][1]}))"
                     for c in _STAGED_BOUNDED[source])
    bad = " + ".join(f"count(*) FILTER (WHERE {_ts('t.' + c)} IS NULL)" for c in _STAGED_DATES[source])
    return f"""SELECT '{source}' AS source, l.stg_loaded_at, count(*) FILTER (WHERE t.stg_loaded_at = l.stg_loaded_at) AS n_loaded,
  count(*) AS total, ({" + ".join(f"count({c})" for c in fields)}) / ({len(fields)} * count(*)) AS k_completeness,
  count(*) - count(DISTINCT ({_KEY[source]})) AS n_duplicates, count(DISTINCT ({_KEY[source]})) / count(*) AS k_uniqueness,
  {out} AS n_out_of_range, {bad} AS n_invalid_dates
FROM (SELECT DISTINCT stg_loaded_at FROM staged_{source}) l JOIN staged_{source} t ON t.stg_loaded_at <= l.stg_loaded_at
GROUP BY l.stg_loaded_at"""


QUALITY_HISTORY_SQL = "\nUNION ALL\n".join(_quality_so_far(f) for f in _TABLE)

ORACLE_SQL["quality_history"] = QUALITY_HISTORY_SQL

ORDER_HISTORY_SQL = f"""WITH {_clean_ctes('orders')},
versions AS (
  SELECT * FROM orders_clean
  QUALIFY row_number() OVER (PARTITION BY {_KEY['orders']}, lastChangeDate ORDER BY record_id DESC) = 1)
SELECT srid, nmId, date, lastChangeDate AS valid_from, lead(lastChangeDate) OVER later AS valid_to,
  lead(record_id) OVER later IS NULL AS is_current, record_id, priceWithDisc, warehouseName, is_cancel
FROM versions WINDOW later AS (PARTITION BY {_KEY['orders']} ORDER BY lastChangeDate NULLS FIRST)"""

ORACLE_SQL["order_history"] = ORDER_HISTORY_SQL


def _newest(feed: str) -> str:
    return f"""SELECT * FROM {feed}_clean
  QUALIFY row_number() OVER (PARTITION BY {_KEY[feed]} ORDER BY lastChangeDate DESC NULLS LAST, record_id DESC) = 1"""


STOCK_COVER_SQL = f"""WITH {_clean_ctes('stocks')}, {_clean_ctes('sales')},
stock AS (SELECT nmId, sum(quantity)::BIGINT AS stock FROM ({_newest('stocks')}) WHERE nmId IS NOT NULL GROUP BY 1),
sold AS (SELECT nmId, sum(quantity)::BIGINT AS units FROM ({_newest('sales')})
         WHERE nmId IS NOT NULL AND operation_type = 'sale'
           AND date >= TIMESTAMP '2026-06-24 00:00:00' AND date < TIMESTAMP '2026-07-01 00:00:00' GROUP BY 1)
SELECT nmId, stock, coalesce(units, 0) AS units_sold, CASE WHEN units > 0 THEN stock / units END AS weeks_of_cover
FROM stock FULL JOIN sold USING (nmId)"""

ORACLE_SQL["stock_cover"] = STOCK_COVER_SQL


def _drift(feed: str) -> str:
    kind = "json_type(payload, '$.\"' || key || '\"')"
    return f"""SELECT * FROM (
  WITH objects AS (SELECT fetch_id, payload FROM {_TABLE[feed]} WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
  fetches AS (SELECT fetch_id, lag(fetch_id) OVER (ORDER BY fetch_id) AS before_id FROM (SELECT DISTINCT fetch_id FROM objects)),
  types AS (
    SELECT fetch_id, key AS field, list_sort(list(DISTINCT CASE {kind} WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
      WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END)) AS types
    FROM (SELECT fetch_id, payload, unnest(json_keys(payload)) AS key FROM objects) WHERE {kind} <> 'NULL' GROUP BY 1, 2),
  pairs AS (
    SELECT f.fetch_id, k.field, coalesce(o.types, []) AS old_types, coalesce(n.types, []) AS new_types
    FROM fetches f CROSS JOIN (SELECT DISTINCT field FROM types) k
    LEFT JOIN types o ON o.fetch_id = f.before_id AND o.field = k.field
    LEFT JOIN types n ON n.fetch_id = f.fetch_id AND n.field = k.field WHERE f.before_id IS NOT NULL)
  SELECT '{feed}' AS feed, fetch_id, field, CASE WHEN old_types = [] THEN 'appeared' WHEN new_types = [] THEN 'vanished'
    ELSE 'type' END AS change, old_types, new_types
  FROM pairs WHERE old_types <> new_types)"""


FIELD_CHANGES_SQL = "\nUNION ALL\n".join(_drift(f) for f in _TABLE)

ORACLE_SQL["schema_drift"] = FIELD_CHANGES_SQL


def _overlap(source: str) -> str:
    key = ", ".join(_product(c) if c == "nmId" else c for c in _KEY[source].split(", "))
    return f"""SELECT '{source}' AS source, stg_loaded_at, previous_loaded_at, len(keys)::DOUBLE AS n_keys_est,
  len(list_intersect(keys, previous))::DOUBLE AS n_shared_est
FROM (SELECT stg_loaded_at, keys, lag(stg_loaded_at) OVER loads AS previous_loaded_at, lag(keys) OVER loads AS previous
      FROM (SELECT stg_loaded_at, list(DISTINCT ({key})::VARCHAR) AS keys FROM staged_{source} GROUP BY 1)
      WINDOW loads AS (ORDER BY stg_loaded_at))
WHERE previous_loaded_at IS NOT NULL"""


# Exact counts; the estimates equal them as long as two loads together have fewer keys than a sketch holds.
LOAD_OVERLAP_SQL = "\nUNION ALL\n".join(_overlap(f) for f in _TABLE)

ORACLE_SQL["load_overlap"] = LOAD_OVERLAP_SQL


def _current(source: str) -> str:
    parts = {c: _product("nmId") if c == "nmId" else c if c in _KEY[source].split(", ") else "NULL"
             for c in ("srid", "saleID", "nmId", "date", "warehouseName")}
    return f"""SELECT '{source}' AS source, {", ".join(f"{x} AS {c}" for c, x in parts.items())},
  {_ts('lastChangeDate')} AS lastChangeDate, stg_loaded_at
FROM staged_{source}
QUALIFY row_number() OVER (PARTITION BY {", ".join(x for x in parts.values() if x != "NULL")}
                           ORDER BY {_ts('lastChangeDate')} DESC NULLS LAST, stg_loaded_at DESC) = 1"""


CURRENT_STATE_SQL = "\nUNION ALL\n".join(_current(f) for f in _TABLE)

ORACLE_SQL["staging_bucketed_state"] = CURRENT_STATE_SQL

COST_MARGIN_ALERTS_SQL = f"""WITH {_COST_REF_CTE},
sales_latest AS (
  SELECT * REPLACE ({_product('nmId')} AS nmId, {_ts('date')} AS date) FROM (SELECT * EXCLUDE (cost_price) FROM staged_sales)
  QUALIFY row_number() OVER (PARTITION BY srid, {_product('nmId')}, saleID
                             ORDER BY {_ts('lastChangeDate')} DESC NULLS LAST, stg_loaded_at DESC) = 1),
{_costed('sales')},
lost AS (SELECT *, cost_price - priceWithDisc AS loss FROM sales_costed
         WHERE operation_type = 'sale' AND NOT isnan(cost_price - priceWithDisc))
SELECT nmId, date_trunc('week', date)::TIMESTAMP AS week_start, count(*) AS n_sales, count(*) FILTER (loss > 0) AS n_below,
  sum(loss) FILTER (loss > 0) AS loss, arg_max(priceWithDisc, (loss, priceWithDisc)) AS worst_price,
  arg_max(cost_price, (loss, priceWithDisc)) AS worst_cost
FROM lost GROUP BY 1, 2 HAVING n_below > 0"""

ORACLE_SQL["cost_margin_alerts"] = COST_MARGIN_ALERTS_SQL

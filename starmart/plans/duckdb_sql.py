"""SQL for DuckDB stating what each query returns, over the raw tables as views.

Each constant states, in DuckDB's dialect, what one query returns, written
independently of the Spark code (DuckDB's own ``strptime``, ``printf`` and
RE2 regular expressions instead of the Spark expressions). The tests run
both and compare. Columns that the generic clean drops because they are
mostly empty are written out here by name, since SQL cannot drop columns
by their fill rate.
"""

from __future__ import annotations

# -- column rules as SQL text ------------------------------------------------------------

# White space Python's str.strip removes: ASCII space and controls, U+0085
# and the Unicode separators.
_WS = r"[\t\n\x0b\f\r \x1c-\x1f\x85\p{Z}]"


def strip(x: str) -> str:
    return f"regexp_replace(CAST({x} AS VARCHAR), '^{_WS}+|{_WS}+$', '', 'g')"


def null_junk(x: str) -> str:
    s = strip(x)
    return (
        f"(CASE WHEN regexp_matches({s}, 'N/A|NULL') OR (regexp_full_match({s}, '[A-Z0-9]{{4,}}') "
        f"AND regexp_matches({s}, '[A-Z]') AND regexp_matches({s}, '[0-9]')) THEN NULL ELSE {s} END)"
    )


def digits_only(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]+') THEN {x} END)"


def allowed(x: str, values: tuple[str, ...]) -> str:
    listed = ", ".join("'" + v.replace("'", "''") + "'" for v in values)
    return f"(CASE WHEN {x} IN ({listed}) THEN {x} END)"


def upper_full(x: str) -> str:
    # DuckDB upper-cases the sharp s to the capital sharp s; full case mapping gives SS
    return f"upper(replace({x}, 'ß', 'ss'))"


def address(x: str) -> str:
    return upper_full(f"replace({x}, chr(10), ',')")


def phone(x: str) -> str:
    return f"regexp_replace(regexp_replace({x}, '\\+4[0-9]', '0', 'g'), '[() -]', '', 'g')"


def card_number(x: str) -> str:
    d = f"regexp_replace({x}, '[^0-9]', '', 'g')"
    return f"(CASE WHEN length({d}) >= 6 THEN {d} END)"


def staff(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_replace({x}, '[^0-9]', '', 'g'), '') AS INTEGER)"


def price(x: str) -> str:
    t = f"replace({x}, '£', '')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)\\s*') "
        f"THEN TRY_CAST(trim({t}) AS DECIMAL(12,2)) END)"
    )


def weight(x: str) -> str:
    pack = "^([0-9]+)x([0-9]+)(kg|g)$"
    num = "^\\s*([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)\\s*(kg|g|ml|oz)$"
    a = f"CAST(regexp_extract({x}, '{pack}', 1) AS DOUBLE)"
    b = f"CAST(regexp_extract({x}, '{pack}', 2) AS DOUBLE)"
    pu = f"regexp_extract({x}, '{pack}', 3)"
    v = f"CAST(regexp_extract({x}, '{num}', 1) AS DOUBLE)"
    u = f"regexp_extract({x}, '{num}', 4)"
    kg = (
        f"(CASE WHEN regexp_matches({x}, '{pack}') AND {pu} = 'kg' THEN {a} * {b} "
        f"WHEN regexp_matches({x}, '{pack}') THEN {a} * {b} / 1000.0 "
        f"WHEN regexp_matches({x}, '{num}') AND {u} = 'kg' THEN {v} "
        f"WHEN regexp_matches({x}, '{num}') AND {u} IN ('g', 'ml') THEN {v} / 1000.0 "
        f"WHEN regexp_matches({x}, '{num}') AND {u} = 'oz' THEN {v} / 35.274 END)"
    )
    return f"CAST(printf('%.2f', {kg}) AS DOUBLE)"


# (strptime format, shape the text must have so that years have four digits)
_DATE_FORMS = (
    ("%Y-%m-%d", "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"),
    ("%Y-%m-%d %H:%M:%S", "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"),
    ("%Y-%m-%dT%H:%M:%S", "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"),
    ("%Y/%m/%d", "[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}"),
    ("%m/%d/%Y", "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"),
    ("%d/%m/%Y", "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}"),
    ("%Y %B %d", "[0-9]{4} [A-Za-z]+ [0-9]{1,2}"),
    ("%Y %b %d", "[0-9]{4} [A-Za-z]+ [0-9]{1,2}"),
    ("%B %Y %d", "[A-Za-z]+ [0-9]{4} [0-9]{1,2}"),
    ("%b %Y %d", "[A-Za-z]+ [0-9]{4} [0-9]{1,2}"),
    ("%d %B %Y", "[0-9]{1,2} [A-Za-z]+ [0-9]{4}"),
    ("%d %b %Y", "[0-9]{1,2} [A-Za-z]+ [0-9]{4}"),
    ("%B %d, %Y", "[A-Za-z]+ [0-9]{1,2}, [0-9]{4}"),
    ("%b %d, %Y", "[A-Za-z]+ [0-9]{1,2}, [0-9]{4}"),
)


def mixed_date(x: str) -> str:
    parts = [
        f"CASE WHEN regexp_full_match({x}, '{shape}') THEN try_strptime({x}, '{fmt}') END"
        for fmt, shape in _DATE_FORMS
    ]
    return "CAST(COALESCE(" + ", ".join(parts) + ") AS TIMESTAMP)"


def sale_instant() -> str:
    t = "\"timestamp\""
    shape = f"regexp_full_match({t}, '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')"
    h = f"TRY_CAST(split_part({t}, ':', 1) AS INTEGER)"
    m = f"TRY_CAST(split_part({t}, ':', 2) AS INTEGER)"
    s = f"TRY_CAST(split_part({t}, ':', 3) AS INTEGER)"
    y, mo, d = ("TRY_CAST(year AS INTEGER)", "TRY_CAST(month AS INTEGER)", "TRY_CAST(day AS INTEGER)")
    ok = f"{shape} AND {h} BETWEEN 0 AND 23 AND {m} BETWEEN 0 AND 59 AND {s} BETWEEN 0 AND 59"
    date = f"try_strptime(printf('%04d-%02d-%02d', {y}, {mo}, {d}), '%Y-%m-%d')"
    return (
        f"(CASE WHEN {ok} AND {y} BETWEEN 1 AND 9999 THEN {date} + to_seconds({h} * 3600 + {m} * 60 + {s}) END)"
    )


CARD_PROVIDERS = (
    "American Express", "Diners Club / Carte Blanche", "Discover", "JCB 15 digit",
    "JCB 16 digit", "Maestro", "Mastercard", "VISA 13 digit", "VISA 16 digit", "VISA 19 digit",
)
COUNTRY_CODES = ("GB", "US", "DE")
COUNTRIES = ("Germany", "United Kingdom", "United States")


_REMAPPED = "(CASE WHEN country_code = 'GGB' THEN 'GB' ELSE country_code END)"


def _not_all_null(cols: tuple[str, ...]) -> str:
    return "(" + " OR ".join(f"\"{c}\" IS NOT NULL" for c in cols) + ")"


# -- the six star loads as common table expressions -----------------------------------------

ORDER_COLS = ("index", "level_0", "date_uuid", "first_name", "last_name", "user_uuid",
              "card_number", "store_code", "product_code", "col_1", "product_quantity")
TIME_COLS = ("date_uuid", "timestamp", "month", "year", "day", "time_period")
USER_COLS = ("index", "first_name", "last_name", "date_of_birth", "company", "email_address",
             "address", "country", "country_code", "phone_number", "join_date", "user_uuid")
CARD_COLS = ("card_number", "expiry_date", "card_provider", "date_payment_confirmed",
             "card_number_expiry_date")
STORE_COLS = ("index", "address", "longitude", "lat", "locality", "store_code", "staff_numbers",
              "opening_date", "store_type", "latitude", "country_code", "continent")
PRODUCT_COLS = ("unnamed_0", "product_name", "product_price", "weight", "category", "ean",
                "date_added", "uuid", "removed", "product_code")

ORDERS_CTE = f"""orders_t AS (
  SELECT date_uuid, user_uuid, card_number, store_code, product_code,
         TRY_CAST(product_quantity AS INTEGER) AS product_quantity
  FROM (SELECT DISTINCT * FROM order_lines) d WHERE {_not_all_null(ORDER_COLS)})"""

TIMES_CTE = f"""times_t AS (
  SELECT {null_junk('date_uuid')} AS date_uuid, {null_junk('"timestamp"')} AS "timestamp",
         {digits_only(null_junk('month'))} AS month, {digits_only(null_junk('year'))} AS year,
         {digits_only(null_junk('day'))} AS day, {null_junk('time_period')} AS time_period
  FROM (SELECT DISTINCT * FROM sale_times) d
  WHERE {_not_all_null(TIME_COLS)}
    AND regexp_matches(date_uuid, '[0-9a-f]{{8}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{12}}'))"""

USERS_CTE = f"""users_t AS (
  SELECT first_name, last_name, {mixed_date('date_of_birth')} AS date_of_birth, company,
         email_address, {address('address')} AS address, {allowed('country', COUNTRIES)} AS country,
         {allowed(_REMAPPED, COUNTRY_CODES)} AS country_code,
         {phone('phone_number')} AS phone_number, {mixed_date('join_date')} AS join_date,
         {null_junk('user_uuid')} AS user_uuid
  FROM (SELECT DISTINCT * FROM user_records) d
  WHERE {_not_all_null(USER_COLS)} AND {null_junk('user_uuid')} IS NOT NULL)"""

_N = card_number("card_number")
_PARTS = "string_split(card_number_expiry_date, ' ')"
_TWO = f"(card_number_expiry_date IS NOT NULL AND len({_PARTS}) = 2)"

CARDS_CTE = f"""cards_r AS (
  SELECT CASE WHEN {_TWO} AND regexp_full_match({_PARTS}[1], '[0-9]+') THEN {_PARTS}[1] ELSE {_N} END
           AS card_number,
         CASE WHEN {_TWO} AND regexp_matches({_PARTS}[2], '^[0-9]') THEN {_PARTS}[2] ELSE expiry_date END
           AS expiry_date,
         card_provider, date_payment_confirmed, card_number_expiry_date
  FROM card_records),
cards_t AS (
  SELECT card_number, {null_junk('expiry_date')} AS expiry_date,
         {allowed('card_provider', CARD_PROVIDERS)} AS card_provider,
         {mixed_date('date_payment_confirmed')} AS date_payment_confirmed
  FROM (SELECT DISTINCT * FROM cards_r) d
  WHERE {_not_all_null(CARD_COLS)} AND card_number IS NOT NULL)"""

STORES_CTE = f"""stores_t AS (
  SELECT {null_junk(address('address'))} AS address, {null_junk('longitude')} AS longitude,
         {null_junk('locality')} AS locality, store_code,
         {staff(null_junk('staff_numbers'))} AS staff_numbers,
         {mixed_date(null_junk('opening_date'))} AS opening_date,
         {null_junk('store_type')} AS store_type, {null_junk('latitude')} AS latitude,
         {allowed(null_junk('country_code'), COUNTRY_CODES)} AS country_code,
         replace({null_junk('continent')}, 'ee', '') AS continent
  FROM (SELECT DISTINCT * FROM store_details) d WHERE {_not_all_null(STORE_COLS)})"""

PRODUCTS_CTE = f"""products_s AS (
  SELECT {", ".join(f"{null_junk(c)} AS {c}" for c in PRODUCT_COLS[1:])}
  FROM (SELECT DISTINCT * FROM product_records) d WHERE {_not_all_null(PRODUCT_COLS)}),
products_t AS (
  SELECT product_name, {price('product_price')} AS product_price, {weight('weight')} AS weight,
         category, ean, {mixed_date('date_added')} AS date_added, uuid, removed, product_code
  FROM products_s
  WHERE product_code IS NOT NULL AND uuid IS NOT NULL AND product_name IS NOT NULL)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


MONEY = "CAST(SUM(o.product_quantity * p.product_price) AS DECIMAL(38,2))"

# -- column rules ---------------------------------------------------------------------------

NORMALIZE_PHONE = f"SELECT index, {phone('phone_number')} AS phone_number FROM user_records"
NORMALIZE_ADDRESS = f"SELECT index, {address('address')} AS address FROM user_records"
NORMALIZE_CARD_NUMBER = f"SELECT card_number, {_N} AS clean_card_number FROM card_records"
SPLIT_FUSED_COLUMN = (
    "SELECT card_number_expiry_date, card_number, expiry_date FROM "
    "(SELECT card_number_expiry_date, "
    f"CASE WHEN {_TWO} AND regexp_full_match({_PARTS}[1], '[0-9]+') THEN {_PARTS}[1] ELSE {_N} END AS card_number, "
    f"CASE WHEN {_TWO} AND regexp_matches({_PARTS}[2], '^[0-9]') THEN {_PARTS}[2] ELSE expiry_date END AS expiry_date "
    "FROM card_records) t"
)
STRIP_NOISE = "SELECT index, replace(continent, 'ee', '') AS continent FROM store_details"
EXTRACT_INTEGER = f"SELECT index, {staff('staff_numbers')} AS staff_numbers FROM store_details"
PARSE_PRICE = f"SELECT unnamed_0, {price('product_price')} AS product_price FROM product_records"
WEIGHT_TO_KG = f"SELECT unnamed_0, {weight('weight')} AS weight FROM product_records"
_PACK = "^([0-9]+)x([0-9]+)(kg|g)$"
MULTIPACK_WEIGHT = (
    "SELECT unnamed_0, CASE WHEN regexp_matches(weight, '" + _PACK + "') THEN "
    "CAST(printf('%.2f', CAST(regexp_extract(weight, '" + _PACK + "', 1) AS DOUBLE) * "
    "CAST(regexp_extract(weight, '" + _PACK + "', 2) AS DOUBLE) / "
    "CASE WHEN regexp_extract(weight, '" + _PACK + "', 3) = 'kg' THEN 1.0 ELSE 1000.0 END) AS DOUBLE) "
    "END AS weight FROM product_records"
)
PARSE_MIXED_DATES = f"SELECT index, {mixed_date('opening_date')} AS opening_date FROM store_details"
ASSEMBLE_TIMESTAMP = f"SELECT date_uuid, {sale_instant()} AS date_time FROM sale_times"
NULL_JUNK = (
    f"SELECT unnamed_0, {null_junk('product_code')} AS product_code, "
    f"{null_junk('product_name')} AS product_name FROM product_records"
)
VALID_UUID = (
    "SELECT date_uuid, CASE WHEN regexp_matches(date_uuid, "
    "'[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}') THEN date_uuid END "
    "AS valid_date_uuid FROM sale_times"
)
DIGITS_ONLY = (
    f"SELECT date_uuid, \"timestamp\", {digits_only('month')} AS month, "
    f"{digits_only('year')} AS year, {digits_only('day')} AS day, time_period FROM sale_times"
)
REMAP_VALUES = (
    f"SELECT index, {allowed(_REMAPPED, COUNTRY_CODES)} AS country_code FROM user_records"
)
ALLOW_LIST = (
    f"SELECT card_number, expiry_date, {allowed('card_provider', CARD_PROVIDERS)} AS card_provider, "
    "date_payment_confirmed, card_number_expiry_date FROM card_records"
)

# -- table rules ----------------------------------------------------------------------------

CLEAN_GENERIC = (
    "SELECT date_uuid, user_uuid, card_number, store_code, product_code, product_quantity "
    f"FROM (SELECT DISTINCT * FROM order_lines) d WHERE {_not_all_null(ORDER_COLS)}"
)
DROP_DUPLICATE_ROWS = "SELECT DISTINCT * FROM order_lines"
DROP_EMPTY_ROWS = f"SELECT * FROM sale_times WHERE {_not_all_null(TIME_COLS)}"
DROP_SPARSE_COLUMNS = (
    "SELECT index, address, longitude, locality, store_code, staff_numbers, opening_date, "
    "store_type, latitude, country_code, continent FROM store_details"
)
DROP_INDEX_COLUMNS = (
    "SELECT date_uuid, first_name, last_name, user_uuid, card_number, store_code, product_code, "
    "col_1, product_quantity FROM order_lines"
)
REQUIRE_KEYS = (
    "SELECT * FROM product_records WHERE product_code IS NOT NULL AND uuid IS NOT NULL "
    "AND product_name IS NOT NULL"
)
SCRUB_TABLE = "SELECT " + ", ".join(
    c if c in ("index", "store_code") else f"{null_junk(c)} AS {c}" for c in STORE_COLS
) + " FROM store_details"
PARSE_DATE_COLUMNS = "SELECT " + ", ".join(
    f"{mixed_date(c)} AS {c}" if c in ("date_of_birth", "join_date") else c for c in USER_COLS
) + " FROM user_records"
UNION_BY_NAME = (
    "SELECT card_number, expiry_date, card_provider, date_payment_confirmed, "
    "CAST(NULL AS VARCHAR) AS card_number_expiry_date FROM card_records "
    "WHERE card_number_expiry_date IS NULL UNION ALL "
    "SELECT NULL, NULL, card_provider, date_payment_confirmed, card_number_expiry_date "
    "FROM card_records WHERE card_number_expiry_date IS NOT NULL"
)

# -- loads -----------------------------------------------------------------------------------

LOAD_ORDERS_TABLE = _with(ORDERS_CTE) + "SELECT * FROM orders_t"
LOAD_DIM_DATE_TIMES = _with(TIMES_CTE) + "SELECT * FROM times_t"
LOAD_DIM_USERS = _with(USERS_CTE) + "SELECT * FROM users_t"
LOAD_DIM_CARD_DETAILS = _with(CARDS_CTE) + "SELECT * FROM cards_t"
LOAD_DIM_STORE_DETAILS = _with(STORES_CTE) + "SELECT * FROM stores_t"
LOAD_DIM_PRODUCTS = _with(PRODUCTS_CTE) + "SELECT * FROM products_t"

CLEAN_USERS = LOAD_DIM_USERS
CLEAN_CARDS = LOAD_DIM_CARD_DETAILS
CLEAN_STORES = LOAD_DIM_STORE_DETAILS
CLEAN_PRODUCTS = LOAD_DIM_PRODUCTS
CLEAN_ORDERS = LOAD_ORDERS_TABLE
CLEAN_SALE_TIMES = LOAD_DIM_DATE_TIMES


def _violations(table: str, cte: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, CAST({key} AS VARCHAR) AS key_value, "
        f"COUNT(*) AS row_count FROM {cte} GROUP BY {key} "
        f"HAVING {key} IS NULL OR COUNT(*) >= 2"
    )


CHECK_PRIMARY_KEYS = _with(USERS_CTE, CARDS_CTE, STORES_CTE, PRODUCTS_CTE, TIMES_CTE) + (
    "\nUNION ALL\n".join([
        _violations("dim_users", "users_t", "user_uuid"),
        _violations("dim_card_details", "cards_t", "card_number"),
        _violations("dim_store_details", "stores_t", "store_code"),
        _violations("dim_products", "products_t", "product_code"),
        _violations("dim_date_times", "times_t", "date_uuid"),
    ])
)


def _summary(table: str, cte: str, key: str | None) -> str:
    if key is None:
        return f"SELECT '{table}' AS table_name, COUNT(*) AS rows, CAST(0 AS BIGINT) AS key_violations FROM {cte}"
    return (
        f"SELECT '{table}' AS table_name, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows, "
        f"CAST(COALESCE(SUM(CASE WHEN k IS NULL OR n >= 2 THEN n END), 0) AS BIGINT) AS key_violations "
        f"FROM (SELECT {key} AS k, COUNT(*) AS n FROM {cte} GROUP BY {key}) g"
    )


BUILD_STAR = _with(ORDERS_CTE, TIMES_CTE, USERS_CTE, CARDS_CTE, STORES_CTE, PRODUCTS_CTE) + (
    "\nUNION ALL\n".join([
        _summary("orders_table", "orders_t", None),
        _summary("dim_date_times", "times_t", "date_uuid"),
        _summary("dim_users", "users_t", "user_uuid"),
        _summary("dim_card_details", "cards_t", "card_number"),
        _summary("dim_store_details", "stores_t", "store_code"),
        _summary("dim_products", "products_t", "product_code"),
    ])
)


def _keyed(table: str, cte: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, COUNT(*) AS rows, COUNT(*) - (SELECT COUNT(*) FROM "
        f"(SELECT DISTINCT * FROM {cte})) AS copies, COUNT(DISTINCT {key}) AS kept, (SELECT COUNT(*) FROM "
        f"(SELECT DISTINCT * FROM {cte})) - COUNT(DISTINCT {key}) AS set_aside FROM {cte}"
    )


ADD_PRIMARY_KEYS = _with(TIMES_CTE, USERS_CTE, CARDS_CTE, STORES_CTE, PRODUCTS_CTE) + "\nUNION ALL\n".join([
    _keyed("dim_date_times", "times_t", "date_uuid"),
    _keyed("dim_users", "users_t", "user_uuid"),
    _keyed("dim_card_details", "cards_t", "card_number"),
    _keyed("dim_store_details", "stores_t", "store_code"),
    _keyed("dim_products", "products_t", "product_code"),
])


# Rows that each source returned, next to the star built from them.
LOAD_STAR_FROM_SOURCES = (
    "SELECT table_name, rows_read, rows, key_violations FROM (\n" + BUILD_STAR + ") AS built JOIN (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, COUNT(*) AS rows_read FROM {raw}"
        for table, raw in (
            ("orders_table", "order_lines"), ("dim_date_times", "sale_times"), ("dim_users", "user_records"),
            ("dim_card_details", "card_records"), ("dim_store_details", "store_details"),
            ("dim_products", "product_records"),
        )
    ) + ") AS arrived USING (table_name)"
)


def _rejected(table: str, columns: tuple[str, ...], failed: dict[str, str]) -> str:
    names = ", ".join(f"CASE WHEN {test} THEN '{key}' END" for key, test in failed.items())
    values = ", ".join(f"CAST({c} AS VARCHAR)" for c in columns)
    return (
        f"SELECT '{table}' AS source_table, list_filter([{names}], lambda x: x IS NOT NULL) AS failed_keys, "
        f"[{values}] AS raw_values FROM (SELECT DISTINCT * FROM {table}) d "
        f"WHERE {_not_all_null(columns)} AND ({' OR '.join(failed.values())})"
    )


REJECTED_ROWS = "\nUNION ALL\n".join([
    _rejected("user_records", USER_COLS, {"user_uuid": f"{null_junk('user_uuid')} IS NULL"}),
    _rejected("card_records", CARD_COLS, {
        "card_number": f"(CASE WHEN {_TWO} AND regexp_full_match({_PARTS}[1], '[0-9]+') THEN {_PARTS}[1] "
        f"ELSE {_N} END) IS NULL"
    }),
    _rejected("product_records", PRODUCT_COLS, {
        k: f"{null_junk(k)} IS NULL" for k in ("product_code", "uuid", "product_name")
    }),
    _rejected("sale_times", TIME_COLS, {
        "date_uuid": "NOT coalesce(regexp_matches(date_uuid, "
        "'[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'), FALSE)"
    }),
])


def _lost(table: str, column: str, target: str, before: str, after: str, frm: str, where: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{target}' AS target_type, "
        f"COUNT(*) AS rows, COUNT(CASE WHEN ({before}) IS NOT NULL AND ({after}) IS NULL THEN 1 END) "
        f"AS failed FROM {frm} WHERE {where}"
    )


_USERS_D = f"(SELECT DISTINCT * FROM user_records) d"
_USERS_W = f"{_not_all_null(USER_COLS)} AND {null_junk('user_uuid')} IS NOT NULL"
_STORES_D = "(SELECT DISTINCT * FROM store_details) d"
_PRODUCTS_W = "product_code IS NOT NULL AND uuid IS NOT NULL AND product_name IS NOT NULL"
CONFORM_TYPES = _with(CARDS_CTE.replace(
    f"{mixed_date('date_payment_confirmed')} AS date_payment_confirmed",
    f"{mixed_date('date_payment_confirmed')} AS date_payment_confirmed, "
    "date_payment_confirmed AS pre_date",
), PRODUCTS_CTE.replace("FROM products_s", "FROM products_s p0").replace(
    "removed, product_code\n  FROM products_s p0",
    "removed, product_code, product_price AS pre_price, weight AS pre_weight, "
    "date_added AS pre_date\n  FROM products_s p0",
)) + "\nUNION ALL\n".join([
    _lost("dim_users", "date_of_birth", "timestamp_ntz", "date_of_birth", mixed_date("date_of_birth"),
          _USERS_D, _USERS_W),
    _lost("dim_users", "join_date", "timestamp_ntz", "join_date", mixed_date("join_date"), _USERS_D, _USERS_W),
    _lost("dim_card_details", "date_payment_confirmed", "timestamp_ntz", "pre_date",
          "date_payment_confirmed", "cards_t", "TRUE"),
    _lost("dim_store_details", "staff_numbers", "int", null_junk("staff_numbers"),
          staff(null_junk("staff_numbers")), _STORES_D, _not_all_null(STORE_COLS)),
    _lost("dim_store_details", "opening_date", "timestamp_ntz", null_junk("opening_date"),
          mixed_date(null_junk("opening_date")), _STORES_D, _not_all_null(STORE_COLS)),
    _lost("dim_products", "product_price", "decimal(12,2)", "pre_price", "product_price", "products_t", "TRUE"),
    _lost("dim_products", "weight", "double", "pre_weight", "weight", "products_t", "TRUE"),
    _lost("dim_products", "date_added", "timestamp_ntz", "pre_date", "date_added", "products_t", "TRUE"),
    _lost("orders_table", "product_quantity", "int", "product_quantity",
          "TRY_CAST(product_quantity AS INTEGER)", "(SELECT DISTINCT * FROM order_lines) d",
          _not_all_null(ORDER_COLS)),
])

# -- reports ---------------------------------------------------------------------------------

STORES_BY_COUNTRY = _with(STORES_CTE) + (
    "SELECT country_code, COUNT(*) AS total_no_stores FROM stores_t GROUP BY country_code"
)
STORES_BY_LOCALITY = _with(STORES_CTE) + (
    "SELECT locality, COUNT(*) AS total_no_stores FROM stores_t GROUP BY locality "
    "ORDER BY total_no_stores DESC, locality ASC NULLS FIRST"
)
STAFF_BY_COUNTRY = _with(STORES_CTE) + (
    "SELECT CAST(SUM(staff_numbers) AS BIGINT) AS total_staff_numbers, country_code "
    "FROM stores_t GROUP BY country_code "
    "ORDER BY total_staff_numbers DESC NULLS FIRST, country_code ASC NULLS FIRST"
)
_OPT = (
    "FROM orders_t o JOIN products_t p ON o.product_code = p.product_code "
    "JOIN times_t t ON o.date_uuid = t.date_uuid "
)
_OPS = (
    "FROM orders_t o JOIN products_t p ON o.product_code = p.product_code "
    "JOIN stores_t s ON o.store_code = s.store_code "
)
SALES_BY_MONTH = _with(ORDERS_CTE, PRODUCTS_CTE, TIMES_CTE) + (
    f"SELECT {MONEY} AS total_sales, t.month AS month {_OPT}GROUP BY t.month "
    "ORDER BY total_sales DESC NULLS FIRST, month ASC NULLS FIRST"
)
SALES_BY_CHANNEL = _with(ORDERS_CTE, PRODUCTS_CTE, STORES_CTE) + (
    "SELECT COUNT(*) AS number_of_sales, CAST(SUM(o.product_quantity) AS BIGINT) AS product_quantity_count, "
    "CASE WHEN s.store_type = 'Web Portal' THEN 'Web' ELSE 'Offline' END AS location "
    f"{_OPS}GROUP BY location ORDER BY number_of_sales DESC, location"
)
SALES_SHARE_BY_STORE_TYPE = _with(ORDERS_CTE, PRODUCTS_CTE, STORES_CTE) + (
    "SELECT store_type, total_sales, "
    "CAST(total_sales AS DOUBLE) * 100.0 / CAST(SUM(total_sales) OVER () AS DOUBLE) AS \"percentage_total(%)\" "
    f"FROM (SELECT s.store_type, {MONEY} AS total_sales {_OPS}GROUP BY s.store_type) x "
    "ORDER BY total_sales DESC NULLS FIRST, store_type ASC NULLS FIRST"
)
TOP_SALES_MONTHS = _with(ORDERS_CTE, PRODUCTS_CTE, TIMES_CTE) + (
    f"SELECT {MONEY} AS total_sales, t.year AS year, t.month AS month {_OPT}GROUP BY t.year, t.month "
    "ORDER BY total_sales DESC NULLS FIRST, year ASC NULLS FIRST, month ASC NULLS FIRST LIMIT 10"
)
COUNTRY_SALES_BY_STORE_TYPE = _with(ORDERS_CTE, PRODUCTS_CTE, STORES_CTE) + (
    f"SELECT {MONEY} AS total_sales, s.store_type AS store_type, 'DE' AS country_code "
    f"{_OPS}WHERE s.country_code = 'DE' GROUP BY s.store_type"
)
COUNTRY_STORE_TYPE_SALES = _with(ORDERS_CTE, PRODUCTS_CTE, STORES_CTE) + (
    f"SELECT {MONEY} AS total_sales, s.store_type AS store_type, s.country_code AS country_code "
    f"{_OPS}GROUP BY s.store_type, s.country_code"
)
REVENUE_BY_STORE = _with(ORDERS_CTE, PRODUCTS_CTE, STORES_CTE) + (
    "SELECT s.store_code AS store_code, s.store_type AS store_type, s.country_code AS country_code, "
    f"{MONEY} AS total_sales, CAST(SUM(o.product_quantity) AS BIGINT) AS units, "
    f"COUNT(*) AS order_rows {_OPS}GROUP BY s.store_code, s.store_type, s.country_code"
)
REVENUE_BY_COUNTRY_YEAR = _with(ORDERS_CTE, PRODUCTS_CTE, STORES_CTE, TIMES_CTE) + (
    f"SELECT s.country_code AS country_code, t.year AS year, {MONEY} AS total_sales "
    f"{_OPS}JOIN times_t t ON o.date_uuid = t.date_uuid GROUP BY s.country_code, t.year "
    "ORDER BY country_code ASC NULLS FIRST, year ASC NULLS FIRST"
)
SALES_BY_TIME_PERIOD = _with(ORDERS_CTE, PRODUCTS_CTE, TIMES_CTE) + (
    f"SELECT t.time_period AS time_period, {MONEY} AS total_sales, COUNT(*) AS order_rows "
    f"{_OPT}GROUP BY t.time_period ORDER BY total_sales DESC NULLS FIRST, time_period ASC NULLS FIRST"
)
MONTHLY_SALES = _with(ORDERS_CTE, PRODUCTS_CTE, TIMES_CTE) + (
    f"SELECT t.year AS year, t.month AS month, {MONEY} AS total_sales, "
    f"CAST(SUM(o.product_quantity) AS BIGINT) AS units {_OPT}GROUP BY t.year, t.month "
    "ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST"
)
TOP_PRODUCTS_BY_REVENUE = _with(ORDERS_CTE, PRODUCTS_CTE) + (
    "SELECT o.product_code AS product_code, MIN(p.product_name) AS product_name, "
    f"{MONEY} AS total_sales, CAST(SUM(o.product_quantity) AS BIGINT) AS units "
    "FROM orders_t o JOIN products_t p ON o.product_code = p.product_code GROUP BY o.product_code "
    "ORDER BY total_sales DESC NULLS FIRST, product_code ASC LIMIT 10"
)
SALES_BY_CATEGORY = _with(ORDERS_CTE, PRODUCTS_CTE) + (
    f"SELECT p.category AS category, {MONEY} AS total_sales, "
    "CAST(SUM(o.product_quantity) AS BIGINT) AS units "
    "FROM orders_t o JOIN products_t p ON o.product_code = p.product_code GROUP BY p.category "
    "ORDER BY total_sales DESC NULLS FIRST, category ASC NULLS FIRST"
)
CHANNEL_SALES_BY_YEAR = _with(ORDERS_CTE, PRODUCTS_CTE, STORES_CTE, TIMES_CTE) + (
    "SELECT t.year AS year, CASE WHEN s.store_type = 'Web Portal' THEN 'Web' ELSE 'Offline' END AS location, "
    f"COUNT(*) AS number_of_sales, {MONEY} AS total_sales "
    f"{_OPS}JOIN times_t t ON o.date_uuid = t.date_uuid GROUP BY t.year, location "
    "ORDER BY year ASC NULLS FIRST, location"
)
_DAY = (
    "try_strptime(printf('%04d-%02d-%02d', TRY_CAST(year AS INTEGER), TRY_CAST(month AS INTEGER), "
    "TRY_CAST(day AS INTEGER)), '%Y-%m-%d')"
)
SALES_BY_WEEKDAY = _with(ORDERS_CTE, PRODUCTS_CTE, TIMES_CTE) + (
    f"SELECT CAST(isodow({_DAY}) AS INTEGER) AS day_number, dayname({_DAY}) AS weekday, "
    f"{MONEY} AS total_sales, COUNT(*) AS order_rows {_OPT}"
    "GROUP BY day_number, weekday ORDER BY day_number ASC NULLS FIRST"
)
REVENUE_BY_BUYER_COUNTRY = _with(ORDERS_CTE, PRODUCTS_CTE, USERS_CTE) + (
    f"SELECT u.country_code AS country_code, {MONEY} AS total_sales, "
    "CAST(SUM(o.product_quantity) AS BIGINT) AS units, COUNT(*) AS order_rows "
    "FROM orders_t o JOIN products_t p ON o.product_code = p.product_code "
    "JOIN users_t u ON o.user_uuid = u.user_uuid GROUP BY u.country_code "
    "ORDER BY total_sales DESC NULLS FIRST, country_code ASC NULLS FIRST"
)
SALES_BY_STORE_OPENING_YEAR = _with(ORDERS_CTE, PRODUCTS_CTE, STORES_CTE) + (
    f"SELECT CAST(year(s.opening_date) AS INTEGER) AS opening_year, {MONEY} AS total_sales, "
    "CAST(SUM(o.product_quantity) AS BIGINT) AS units, COUNT(*) AS order_rows "
    f"{_OPS}GROUP BY opening_year ORDER BY opening_year ASC NULLS FIRST"
)
BASKET_SIZE_BY_CHANNEL = _with(ORDERS_CTE, STORES_CTE) + (
    "SELECT location, COUNT(*) AS sales, CAST(SUM(lines) AS BIGINT) AS lines, "
    "CAST(SUM(units) AS BIGINT) AS units, SUM(lines) / COUNT(*) AS lines_per_sale, "
    "CAST(SUM(units) AS DOUBLE) / COUNT(*) AS units_per_sale FROM ("
    "SELECT CASE WHEN s.store_type = 'Web Portal' THEN 'Web' ELSE 'Offline' END AS location, "
    "o.date_uuid, COUNT(*) AS lines, SUM(o.product_quantity) AS units "
    "FROM orders_t o JOIN stores_t s ON o.store_code = s.store_code GROUP BY location, o.date_uuid) b "
    "GROUP BY location ORDER BY location"
)
IMPOSSIBLE_SALE_DATES = _with(TIMES_CTE) + (
    "SELECT year, COUNT(*) AS sale_rows, COUNT(CASE WHEN year IS NOT NULL AND month IS NOT NULL "
    f"AND day IS NOT NULL AND \"timestamp\" IS NOT NULL AND {sale_instant()} IS NULL THEN 1 END) "
    "AS impossible_rows FROM times_t GROUP BY year ORDER BY year ASC NULLS FIRST"
)
REPEAT_BUYERS = _with(ORDERS_CTE, PRODUCTS_CTE, USERS_CTE) + (
    "SELECT o.user_uuid AS user_uuid, COUNT(DISTINCT o.date_uuid) AS sales, COUNT(*) AS order_rows, "
    f"{MONEY} AS total_sales FROM orders_t o JOIN products_t p ON o.product_code = p.product_code "
    "WHERE o.user_uuid IN (SELECT user_uuid FROM users_t WHERE user_uuid IS NOT NULL) "
    "GROUP BY o.user_uuid HAVING COUNT(DISTINCT o.date_uuid) >= 2 "
    "ORDER BY sales DESC, total_sales DESC NULLS FIRST, user_uuid"
)
STORE_DENSITY_BY_LOCALITY = _with(ORDERS_CTE, PRODUCTS_CTE, STORES_CTE) + (
    "SELECT d.locality AS locality, d.n AS total_no_stores, d.staff AS total_staff_numbers, r.total_sales "
    "FROM (SELECT locality, COUNT(*) AS n, CAST(SUM(staff_numbers) AS BIGINT) AS staff FROM stores_t "
    f"GROUP BY locality) d LEFT JOIN (SELECT s.locality AS locality, {MONEY} AS total_sales {_OPS}"
    "GROUP BY s.locality) r ON d.locality IS NOT DISTINCT FROM r.locality"
)
PRODUCT_REMOVAL_IMPACT = _with(ORDERS_CTE, PRODUCTS_CTE, TIMES_CTE) + (
    f"SELECT t.year AS year, p.removed AS removed, {MONEY} AS total_sales {_OPT}GROUP BY t.year, p.removed"
)
BUYER_RETENTION = _with(
    ORDERS_CTE, TIMES_CTE, USERS_CTE,
    "active AS (SELECT DISTINCT o.user_uuid AS buyer, TRY_CAST(t.year AS INTEGER) AS year FROM orders_t o "
    "JOIN times_t t ON o.date_uuid = t.date_uuid WHERE TRY_CAST(t.year AS INTEGER) IS NOT NULL "
    "AND o.user_uuid IN (SELECT user_uuid FROM users_t WHERE user_uuid IS NOT NULL))",
    "won AS (SELECT buyer, MIN(year) AS first_year FROM active GROUP BY buyer)",
    "cohorts AS (SELECT first_year, COUNT(*) AS buyers FROM won GROUP BY first_year)",
) + (
    "SELECT w.first_year AS first_year, a.year AS year, c.buyers AS cohort_buyers, COUNT(*) AS active_buyers "
    "FROM active a JOIN won w ON a.buyer = w.buyer JOIN cohorts c ON w.first_year = c.first_year "
    "GROUP BY w.first_year, a.year, c.buyers"
)
PRODUCTS_BOUGHT_TOGETHER = _with(
    ORDERS_CTE, PRODUCTS_CTE,
    "baskets AS (SELECT DISTINCT date_uuid, product_code FROM orders_t WHERE date_uuid IS NOT NULL "
    "AND product_code IN (SELECT product_code FROM products_t))",
    "sold AS (SELECT product_code, COUNT(*) AS sales FROM baskets GROUP BY product_code)",
    "pairs AS (SELECT a.product_code AS product_a, b.product_code AS product_b, COUNT(*) AS sales_together "
    "FROM baskets a JOIN baskets b ON a.date_uuid = b.date_uuid AND a.product_code < b.product_code "
    "GROUP BY a.product_code, b.product_code)",
) + (
    "SELECT product_a, product_b, sales_together, a.sales AS sales_a, b.sales AS sales_b, "
    "CAST(sales_together AS DOUBLE) * (SELECT COUNT(DISTINCT date_uuid) FROM baskets) "
    "/ (CAST(a.sales AS DOUBLE) * b.sales) AS lift "
    "FROM pairs JOIN sold a ON a.product_code = product_a JOIN sold b ON b.product_code = product_b"
)
CARD_EXPIRY_PROFILE = _with(CARDS_CTE) + (
    "SELECT CASE WHEN regexp_full_match(expiry_date, '[0-9]{2}/[0-9]{2}') "
    "THEN 2000 + CAST(split_part(expiry_date, '/', 2) AS INTEGER) END AS expiry_year, "
    "card_provider, COUNT(*) AS card_rows, COUNT(DISTINCT card_number) AS cards FROM cards_t "
    "GROUP BY expiry_year, card_provider ORDER BY expiry_year ASC NULLS FIRST, card_provider ASC NULLS FIRST"
)
CARD_PROVIDER_MIX = _with(CARDS_CTE) + (
    "SELECT card_provider, COUNT(*) AS card_rows, COUNT(DISTINCT card_number) AS cards "
    "FROM cards_t GROUP BY card_provider"
)
USERS_BY_COUNTRY = _with(USERS_CTE) + (
    "SELECT country_code, COUNT(*) AS user_rows, COUNT(DISTINCT user_uuid) AS users "
    "FROM users_t GROUP BY country_code"
)


def _orphans(name: str, cte: str, key: str) -> str:
    return (
        f"SELECT '{name}' AS dimension, CAST(o.{key} AS VARCHAR) AS key_value, COUNT(*) AS order_rows, "
        f"CAST(SUM(o.product_quantity) AS BIGINT) AS units FROM orders_t o "
        f"WHERE o.{key} IS NULL OR o.{key} NOT IN (SELECT {key} FROM {cte} WHERE {key} IS NOT NULL) "
        f"GROUP BY o.{key}"
    )


ORPHAN_ORDER_LINES = _with(ORDERS_CTE, PRODUCTS_CTE, STORES_CTE, TIMES_CTE) + "\nUNION ALL\n".join([
    _orphans("product", "products_t", "product_code"),
    _orphans("store", "stores_t", "store_code"),
    _orphans("date_time", "times_t", "date_uuid"),
])

_INSTANTS = (
    f"inst AS (SELECT date_uuid, year, {sale_instant()} AS date_time FROM times_t), "
    "lines AS (SELECT o.date_uuid, i.year, i.date_time FROM orders_t o "
    "JOIN inst i ON o.date_uuid = i.date_uuid)"
)
MEAN_SALE_GAP_BY_YEAR = _with(ORDERS_CTE, TIMES_CTE, _INSTANTS) + (
    "SELECT year, CASE WHEN n >= 2 THEN to_microseconds((2 * span + (n - 1)) // (2 * (n - 1))) END "
    "AS actual_time_taken FROM (SELECT year, COUNT(date_time) AS n, "
    "epoch_us(MAX(date_time)) - epoch_us(MIN(date_time)) AS span FROM lines GROUP BY year) g "
    "ORDER BY actual_time_taken DESC NULLS FIRST, year ASC NULLS FIRST"
)
NEXT_SALE_GAP = _with(ORDERS_CTE, TIMES_CTE, _INSTANTS) + (
    "SELECT date_uuid, year, date_time, next_date_time, next_date_time - date_time AS time_difference "
    "FROM (SELECT date_uuid, year, date_time, LEAD(date_time) OVER (PARTITION BY year "
    "ORDER BY date_time ASC NULLS FIRST, date_uuid ASC) AS next_date_time FROM lines) x"
)

# -- profiles ----------------------------------------------------------------------------------

_RAW = {
    "order_lines": (ORDER_COLS, ("col_1",)),
    "sale_times": (TIME_COLS, ()),
    "user_records": (USER_COLS, ()),
    "card_records": (CARD_COLS, ()),
    "store_details": (STORE_COLS, ()),
    "product_records": (PRODUCT_COLS, ()),
}
_INTEGER_COLS = {"index", "level_0", "product_quantity", "unnamed_0", "col_1"}
_INDEX_NAMES = ("index", "level_0", "unnamed_0", "unnamed", "Unnamed: 0")


def _profile(table: str) -> str:
    cols, floats = _RAW[table]
    parts = []
    for c in cols:
        filled = f"COUNT(CASE WHEN NOT isnan(\"{c}\") THEN 1 END)" if c in floats else f"COUNT(\"{c}\")"
        kept = "FALSE" if c in _INDEX_NAMES else f"{filled} >= (COUNT(*) * 9) // 10"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) AS rows, "
            f"{filled} AS non_null, {kept} AS kept FROM "
            f"(SELECT DISTINCT * FROM {table}) d WHERE {_not_all_null(cols)}"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE = "\nUNION ALL\n".join(_profile(t) for t in _RAW)


def _junk(table: str) -> str:
    cols, _ = _RAW[table]
    parts = []
    for c in cols:
        if c in _INTEGER_COLS:
            continue
        q = f"\"{c}\""
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT({q}) AS non_null, "
            f"COUNT(CASE WHEN {q} IS NOT NULL AND {null_junk(q)} IS NULL THEN 1 END) AS junk, "
            f"COUNT(CASE WHEN {strip(q)} = '' THEN 1 END) AS blank FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


JUNK_VALUE_REPORT = "\nUNION ALL\n".join(_junk(t) for t in _RAW)

# -- sources and sinks -------------------------------------------------------------------------

_NULL_TOKENS = ("", "N/A", "NA", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A", "n/a")


def _token_null(c: str) -> str:
    listed = ", ".join("'" + t + "'" for t in _NULL_TOKENS)
    return f"CASE WHEN CAST({c} AS VARCHAR) IN ({listed}) THEN NULL ELSE CAST({c} AS VARCHAR) END AS {c}"


SOURCE_CSV = "SELECT " + ", ".join(_token_null(c) for c in PRODUCT_COLS) + " FROM product_records"
SOURCE_JDBC = "SELECT * FROM product_records"
SOURCE_JSON = "SELECT * FROM sale_times"
SOURCE_REST_FANOUT = "SELECT * FROM store_details"
SINK_REPLACE_TABLE = "SELECT * FROM product_records WHERE removed = 'Removed'"
STREAM_LOAD_ORDERS = LOAD_ORDERS_TABLE
STREAM_SALES_BY_MONTH = _with(ORDERS_CTE, PRODUCTS_CTE, TIMES_CTE) + (
    f"SELECT {MONEY} AS total_sales, t.month AS month {_OPT}GROUP BY t.month"
)


def _answers(name: str, report: str, groups: tuple[str, ...], measures: dict[str, str]) -> str:
    """A report's rows as report, groups, measure and value; ``measures`` maps a name to its number."""
    group = [f"CAST({g} AS VARCHAR)" for g in groups] + ["NULL"]
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report, {group[0]} AS group_1, {group[1]} AS group_2, '{m}' AS measure, "
        f"CAST({number} AS DOUBLE) AS value FROM ({report}) r"
        for m, number in measures.items()
    )


SALES_INSIGHTS = "\nUNION ALL\n".join([
    _answers("stores_by_country", STORES_BY_COUNTRY, ("country_code",), {"total_no_stores": "total_no_stores"}),
    _answers("stores_by_locality", STORES_BY_LOCALITY, ("locality",), {"total_no_stores": "total_no_stores"}),
    _answers("sales_by_month", SALES_BY_MONTH, ("month",), {"total_sales": "total_sales"}),
    _answers(
        "sales_by_channel", SALES_BY_CHANNEL, ("location",),
        {"number_of_sales": "number_of_sales", "product_quantity_count": "product_quantity_count"},
    ),
    _answers(
        "sales_share_by_store_type", SALES_SHARE_BY_STORE_TYPE, ("store_type",),
        {"total_sales": "total_sales", "percentage_total(%)": '"percentage_total(%)"'},
    ),
    _answers("top_sales_months", TOP_SALES_MONTHS, ("year", "month"), {"total_sales": "total_sales"}),
    _answers(
        "staff_by_country", STAFF_BY_COUNTRY, ("country_code",), {"total_staff_numbers": "total_staff_numbers"}
    ),
    _answers(
        "country_sales_by_store_type", COUNTRY_SALES_BY_STORE_TYPE, ("store_type", "country_code"),
        {"total_sales": "total_sales"},
    ),
    _answers(
        "mean_sale_gap_by_year", MEAN_SALE_GAP_BY_YEAR, ("year",), {"actual_time_taken": "epoch(actual_time_taken)"}
    ),
])

_ATTRIBUTES = ("year", "country_code", "store_type", "category")
SALES_CUBE = _with(ORDERS_CTE, PRODUCTS_CTE, STORES_CTE, TIMES_CTE) + (
    "SELECT concat_ws(',', " + ", ".join(f"CASE WHEN GROUPING({a}) = 0 THEN '{a}' END" for a in _ATTRIBUTES)
    + f") AS grouped_by, {', '.join(_ATTRIBUTES)}, {MONEY} AS total_sales, "
    "CAST(SUM(o.product_quantity) AS BIGINT) AS units, COUNT(*) AS order_rows "
    "FROM orders_t o JOIN products_t p USING (product_code) JOIN stores_t s USING (store_code) "
    f"JOIN times_t t USING (date_uuid) GROUP BY CUBE ({', '.join(_ATTRIBUTES)}) HAVING COUNT(*) > 0"
)

# Null figures come first, as in the scores' order.
SCORE_BUYERS = _with(ORDERS_CTE, PRODUCTS_CTE, TIMES_CTE, USERS_CTE) + (
    f", buyers AS (SELECT o.user_uuid, MAX({sale_instant()}) AS last_sale, "
    f"COUNT(DISTINCT o.date_uuid) AS sales, {MONEY} AS total_sales "
    "FROM orders_t o JOIN products_t p USING (product_code) JOIN times_t t USING (date_uuid) "
    "WHERE o.user_uuid IN (SELECT user_uuid FROM users_t) GROUP BY o.user_uuid) SELECT *, "
    + ", ".join(
        f"CAST(ceil(5.0 * COUNT(*) OVER (ORDER BY {figure} NULLS FIRST RANGE UNBOUNDED PRECEDING) "
        f"/ COUNT(*) OVER ()) AS INTEGER) AS {score}"
        for figure, score in (
            ("last_sale", "recency_score"), ("sales", "frequency_score"), ("total_sales", "value_score")
        )
    ) + " FROM buyers"
)

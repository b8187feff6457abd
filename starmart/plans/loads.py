"""The six star loads: raw source table in, cleaned and typed star table out.

Each cleaning plan is a ``DataFrame -> DataFrame`` function. After the
generic clean, every per-column rule of a table is applied in a single
projection, followed by the table's row filter, so Catalyst sees one flat
plan per table rather than a chain of ``withColumn`` steps.

With ``audit=True`` a plan also keeps, for each typed column, the value just
before its typing rule as ``__pre__<column>``; the type-loss report uses it.
With ``distinct=True`` a plan takes raw rows that already went through
``distinct_rows`` (every plan but the cards', whose repair comes first), and
``filled`` are their ``fill_counts``, if known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import parse_mixed_dates
from starmart.functions.numbers import parse_price, weight_to_kg
from starmart.functions.text import (
    CARD_PROVIDERS,
    COUNTRIES,
    COUNTRY_CODE_FIXES,
    COUNTRY_CODES,
    UUID,
    allow_list,
    digits_only,
    extract_integer,
    normalize_address,
    normalize_card_number,
    normalize_phone,
    null_junk,
    remap_values,
    split_fused_column,
    strip_noise,
)
from starmart.operators.tables import FillCounts, clean_generic, col, is_date_column, with_columns

# Star tables and the key each dimension is identified by (the fact has none).
STAR_KEYS = {
    "orders_table": None,
    "dim_date_times": "date_uuid",
    "dim_users": "user_uuid",
    "dim_card_details": "card_number",
    "dim_store_details": "store_code",
    "dim_products": "product_code",
}

# Columns that change type on the way into the star, with their final type.
TYPED_COLUMNS = {
    "dim_users": [("date_of_birth", "timestamp_ntz"), ("join_date", "timestamp_ntz")],
    "dim_card_details": [("date_payment_confirmed", "timestamp_ntz")],
    "dim_store_details": [("staff_numbers", "int"), ("opening_date", "timestamp_ntz")],
    "dim_products": [
        ("product_price", "decimal(12,2)"),
        ("weight", "double"),
        ("date_added", "timestamp_ntz"),
    ],
    "orders_table": [("product_quantity", "int")],
}

# Columns the orders source carries that do not belong in the fact table.
ORDER_EXTRA_COLUMNS = ("first_name", "last_name", "col_1", "1")

PRE = "__pre__"

# Name of the column where card extraction fused number and expiry together.
FUSED_CARD_COLUMN = "card_number_expiry_date"
FUSED_CARD_HEADER = "card_number expiry_date"


def _typed(
    df: DataFrame, exprs: dict[str, Column], typed: dict[str, tuple[Column, Column]], audit: bool
) -> DataFrame:
    """Apply column rules in one projection.

    ``typed`` maps a column to (its value before typing, its typed value);
    with ``audit`` the value before typing is kept as ``__pre__<column>``.
    """
    out = {k: v for k, v in exprs.items() if k in df.columns}
    extra: dict[str, Column] = {}
    for name, (before, after) in typed.items():
        out[name] = after
        if audit:
            extra[PRE + name] = before
    return with_columns(df, {**out, **extra})


def clean_users(
    raw: DataFrame, stage: bool = True, audit: bool = False, distinct: bool = False,
    filled: FillCounts | None = None,
) -> DataFrame:
    """Buyers: generic clean, dates parsed, junk ids dropped, codes and contacts normalised."""
    df = clean_generic(raw, stage=stage, distinct=distinct, filled=filled)
    exprs: dict[str, Column] = {}
    if "user_uuid" in df.columns:
        exprs["user_uuid"] = null_junk(col("user_uuid"))
    if "country_code" in df.columns:
        exprs["country_code"] = allow_list(
            remap_values(col("country_code"), COUNTRY_CODE_FIXES), COUNTRY_CODES
        )
    if "country" in df.columns:
        exprs["country"] = allow_list(col("country"), COUNTRIES)
    if "phone_number" in df.columns:
        exprs["phone_number"] = normalize_phone(col("phone_number"))
    if "address" in df.columns:
        exprs["address"] = normalize_address(col("address"))
    typed = {
        n: (col(n), parse_mixed_dates(col(n))) for n in df.columns if is_date_column(n)
    }
    out = _typed(df, exprs, typed, audit)
    return out.filter(F.col("user_uuid").isNotNull())


def repair_card_numbers(raw: DataFrame) -> DataFrame:
    """Normalise card numbers, then recover number and expiry from the fused cell.

    A number recovered from the fused cell skips the length rule.
    """
    number = normalize_card_number(col("card_number"))
    # Rows read from documents say where they stood and keep the printed header.
    raw = raw.drop("path", "page", "table", "row")
    raw = raw.withColumnRenamed(FUSED_CARD_HEADER, FUSED_CARD_COLUMN)
    if FUSED_CARD_COLUMN not in raw.columns:
        return with_columns(raw, {"card_number": number})
    num, exp = split_fused_column(col(FUSED_CARD_COLUMN), number, col("expiry_date"))
    return with_columns(raw, {"card_number": num, "expiry_date": exp})


def clean_cards(raw: DataFrame, stage: bool = True, audit: bool = False) -> DataFrame:
    """Cards: repair numbers, generic clean, expiry scrubbed, date parsed, providers checked.

    The repair comes before the generic clean, so raw rows that become equal
    after it are kept once.
    """
    df = clean_generic(repair_card_numbers(raw), stage=stage)
    exprs: dict[str, Column] = {}
    if "expiry_date" in df.columns:
        exprs["expiry_date"] = null_junk(col("expiry_date"))
    if "card_provider" in df.columns:
        exprs["card_provider"] = allow_list(col("card_provider"), CARD_PROVIDERS)
    typed = {}
    if "date_payment_confirmed" in df.columns:
        c = col("date_payment_confirmed")
        typed["date_payment_confirmed"] = (c, parse_mixed_dates(c))
    out = _typed(df, exprs, typed, audit)
    return out.filter(F.col("card_number").isNotNull())


def clean_stores(
    raw: DataFrame, stage: bool = True, audit: bool = False, distinct: bool = False,
    filled: FillCounts | None = None,
) -> DataFrame:
    """Stores: generic clean, address normalised, junk nulled (not the code), values typed.

    No row is dropped for its key: junk rows stay with only ``store_code``.
    """
    df = clean_generic(raw, stage=stage, distinct=distinct, filled=filled)
    exprs: dict[str, Column] = {}
    for n in df.columns:
        if n == "store_code":
            continue
        value = normalize_address(col(n)) if n == "address" else col(n)
        exprs[n] = null_junk(value)
    if "continent" in df.columns:
        exprs["continent"] = strip_noise(exprs["continent"])
    if "country_code" in df.columns:
        exprs["country_code"] = allow_list(exprs["country_code"], COUNTRY_CODES)
    typed = {}
    if "opening_date" in df.columns:
        typed["opening_date"] = (exprs["opening_date"], parse_mixed_dates(exprs["opening_date"]))
    if "staff_numbers" in df.columns:
        typed["staff_numbers"] = (exprs["staff_numbers"], extract_integer(exprs["staff_numbers"]))
    return _typed(df, exprs, typed, audit)


PRODUCT_KEYS = ("product_code", "uuid", "product_name")


def clean_products(
    raw: DataFrame, stage: bool = True, audit: bool = False, distinct: bool = False,
    filled: FillCounts | None = None,
) -> DataFrame:
    """Products: generic clean, junk nulled everywhere, keyless rows dropped, values typed."""
    df = clean_generic(raw, stage=stage, distinct=distinct, filled=filled)
    scrubbed = {n: null_junk(col(n)) for n in df.columns}
    typed = {}
    if "date_added" in df.columns:
        typed["date_added"] = (scrubbed["date_added"], parse_mixed_dates(scrubbed["date_added"]))
    if "product_price" in df.columns:
        typed["product_price"] = (scrubbed["product_price"], parse_price(scrubbed["product_price"]))
    if "weight" in df.columns:
        typed["weight"] = (scrubbed["weight"], weight_to_kg(scrubbed["weight"]))
    out = _typed(df, scrubbed, typed, audit)
    keys = [k for k in PRODUCT_KEYS if k in df.columns]
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return out.filter(cond)


def clean_orders(
    raw: DataFrame, stage: bool = True, audit: bool = False, distinct: bool = False,
    filled: FillCounts | None = None,
) -> DataFrame:
    """Order lines: generic clean, extra columns dropped, quantity typed as int.

    Lines repeated under a new index both stay: identical lines can be real
    sales. There is no key check and no join here.
    """
    df = clean_generic(raw, stage=stage, distinct=distinct, filled=filled)
    df = df.select(*[col(n) for n in df.columns if n not in ORDER_EXTRA_COLUMNS])
    typed = {}
    if "product_quantity" in df.columns:
        q = col("product_quantity")
        typed["product_quantity"] = (q, q.try_cast("int"))
    return _typed(df, {}, typed, audit)


DATE_PARTS = ("year", "month", "day")


def clean_sale_times(
    raw: DataFrame, stage: bool = True, audit: bool = False, distinct: bool = False,
    filled: FillCounts | None = None,
) -> DataFrame:
    """Sale times: generic clean, rows without a valid sale id dropped, parts scrubbed.

    Year, month and day stay text, kept only when made of ASCII digits.
    """
    df = clean_generic(raw, stage=stage, distinct=distinct, filled=filled)
    df = df.filter(col("date_uuid").rlike(UUID))
    exprs = {
        n: digits_only(null_junk(col(n))) if n in DATE_PARTS else null_junk(col(n))
        for n in df.columns
    }
    return with_columns(df, exprs)


# Plans that accept rows already made distinct (the cards plan repairs first).
TAKES_DISTINCT = {"orders_table", "dim_date_times", "dim_users", "dim_store_details", "dim_products"}

# Load plan of each star table, and the raw table it reads.
LOADS = {
    "orders_table": ("order_lines", clean_orders),
    "dim_date_times": ("sale_times", clean_sale_times),
    "dim_users": ("user_records", clean_users),
    "dim_card_details": ("card_records", clean_cards),
    "dim_store_details": ("store_details", clean_stores),
    "dim_products": ("product_records", clean_products),
}

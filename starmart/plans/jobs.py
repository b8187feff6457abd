"""End-to-end jobs: raw source folder in, one report or table out.

Each job takes ``(spark, source_dir)``: ``source_dir`` holds the landed raw
tables as ``<table>.parquet``. Jobs read the raw tables they need, run the
star loads, and return a lazy DataFrame; jobs that store tables write under
``target_dir``, by default a ``star`` folder in the session's shared work
folder.

Jobs over single column rules return the key of each input row next to the
rule's result, so that a rule can be checked row by row.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import runtime
from starmart.functions import dates, numbers, text
from starmart.operators import tables
from starmart.plans import gaps, keys, loads, refresh, rejects, releases, reports, star
from starmart.sources.html import html_tables
from starmart.sources.raw import raw_path, read_raw
from starmart.sources.sink import replace_table


def default_target(spark: SparkSession) -> str:
    """Where jobs store star tables when no target is given."""
    return f"{runtime.work_dir(spark)}/star"


def source_version(spark: SparkSession, path: str) -> tuple:
    """What tells one state of the files under ``path`` from another.

    Only the file listing is read (the binary file source prunes the
    content) and one row reaches the driver.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    listed = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    return tuple(files.agg(F.count("*"), F.max("modificationTime"), F.sum(listed)).first())


def counted_raw(
    spark: SparkSession, source_dir: str, raw_name: str, version: tuple | None = None
) -> tuple[DataFrame, tables.FillCounts]:
    """A raw table with repeats kept once and empty rows dropped, staged once per version.

    Both the generic clean of the loads and the column profile start from
    this, so the whole-row de-duplication runs once per table and session.
    Its filled cells are counted while it is staged.
    """
    if version is None:
        version = source_version(spark, raw_path(source_dir, raw_name))

    def build() -> tuple[DataFrame, tables.FillCounts]:
        rows = tables.distinct_rows(read_raw(spark, source_dir, raw_name))
        return tables.stage_counted(rows, f"distinct-{raw_name}")

    return runtime.remembered(spark, ("distinct", source_dir.rstrip("/"), raw_name, version), build)


def distinct_raw(spark: SparkSession, source_dir: str, raw_name: str) -> DataFrame:
    """The rows of ``counted_raw``."""
    return counted_raw(spark, source_dir, raw_name)[0]


def cleaned_table(
    spark: SparkSession, source_dir: str, table: str, audit: bool = False, once: bool = False
) -> DataFrame:
    """The star table ``table`` cleaned from ``source_dir``, computed once per version.

    The first call runs the table's load plan (which stages the generic clean
    in the work folder); later calls in the same session get the same
    DataFrame while the raw files are unchanged. Cleaned dimensions are
    staged as well, so their text rules run once rather than in every
    report; the fact table is a plain projection of its staged clean and is
    not written again. The cleaned table keeps, for each typed column, its
    value before typing; ``audit=True`` returns those ``__pre__`` columns,
    which the type-loss report reads. With ``once`` the caller reads the table
    a single time, as when storing it, so a dimension isn't staged for it. If
    ``source_dir`` is a folder that ``build_star`` stored, the stored table is
    read as it is.
    """
    stored = releases.read_release(spark, source_dir)
    if stored:
        if audit:
            raise ValueError(f"{source_dir} holds a stored star, not raw tables")
        return stored[table]
    raw_name, plan = loads.LOADS[table]
    version = source_version(spark, raw_path(source_dir, raw_name))

    def build() -> DataFrame:
        if table in loads.TAKES_DISTINCT:
            rows, filled = counted_raw(spark, source_dir, raw_name, version)
            return plan(rows, audit=True, distinct=True, filled=filled)
        return plan(read_raw(spark, source_dir, raw_name), audit=True)

    state = (source_dir.rstrip("/"), table, version)
    planned = runtime.remembered(spark, ("planned", *state), build)
    if once or loads.STAR_KEYS.get(table) is None:
        audited = planned
    else:
        audited = runtime.remembered(
            spark, ("cleaned", *state), lambda: runtime.stage(planned, f"clean-{table}")
        )
    if audit:
        return audited
    return audited.select(*[c for c in audited.columns if not c.startswith(loads.PRE)])


def release(spark: SparkSession) -> int:
    """Forget this session's reused results and delete the folders staged for them.

    Returns the number of staged folders removed. Later jobs clean and
    stage again from the sources.
    """
    runtime.forget(spark)
    return runtime.remove_staged(spark)


def cleaned_tables(
    spark: SparkSession, source_dir: str, tables: list[str], once: bool = False
) -> list[DataFrame]:
    """Several cleaned star tables; the missing ones are built as concurrent Spark jobs.

    The loads are independent, so submitting them from separate driver
    threads lets the scheduler run their stages side by side instead of
    leaving cores idle while one small table is cleaned. Tables of a stored
    star all come from one release of it. ``once`` is as in ``cleaned_table``.
    """
    stored = releases.read_release(spark, source_dir)
    if stored:
        return [stored[t] for t in tables]
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        return list(pool.map(lambda t: cleaned_table(spark, source_dir, t, once=once), tables))


def _clean(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return cleaned_table(spark, source_dir, table)


# Column rules, one raw table each -------------------------------------------------


def run_normalize_phone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace ``+40``..``+49`` dialling codes by ``0``, then drop ``()-`` and spaces."""
    users = read_raw(spark, source_dir, "user_records")
    return users.select("index", text.normalize_phone("phone_number").alias("phone_number"))


def run_normalize_address(spark: SparkSession, source_dir: str) -> DataFrame:
    """Put an address on one line (newline to comma) and upper-case it."""
    users = read_raw(spark, source_dir, "user_records")
    return users.select("index", text.normalize_address("address").alias("address"))


def run_normalize_card_number(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep only the digits of a card number; null when fewer than ``min_digits``."""
    cards = read_raw(spark, source_dir, "card_records")
    return cards.select(
        "card_number", text.normalize_card_number("card_number").alias("clean_card_number")
    )


def run_split_fused_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card number and expiry recovered from the fused cell, per card row."""
    cards = read_raw(spark, source_dir, "card_records")
    number, expiry = text.split_fused_column(
        loads.FUSED_CARD_COLUMN, text.normalize_card_number("card_number"), "expiry_date"
    )
    return cards.select(
        loads.FUSED_CARD_COLUMN, number.alias("card_number"), expiry.alias("expiry_date")
    )


def run_strip_noise(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete every literal occurrence of ``noise``, left to right."""
    stores = read_raw(spark, source_dir, "store_details")
    return stores.select("index", text.strip_noise("continent").alias("continent"))


def run_extract_integer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join all digits of a text into one int; null without digits or beyond int."""
    stores = read_raw(spark, source_dir, "store_details")
    return stores.select("index", text.extract_integer("staff_numbers").alias("staff_numbers"))


def run_parse_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turn price text such as ``£12.34`` into an exact decimal."""
    products = read_raw(spark, source_dir, "product_records")
    return products.select("unnamed_0", numbers.parse_price("product_price").alias("product_price"))


def run_weight_to_kg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Convert weight text with a unit into kilograms, rounded to 2 places."""
    products = read_raw(spark, source_dir, "product_records")
    return products.select("unnamed_0", numbers.weight_to_kg("weight").alias("weight"))


def run_multipack_weight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kilograms of a multipack such as ``12x100g`` or ``2x3kg``; null for anything else."""
    products = read_raw(spark, source_dir, "product_records")
    return products.select("unnamed_0", numbers.multipack_weight("weight").alias("weight"))


def run_parse_mixed_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse a date whose written form varies by row; failures give null."""
    stores = read_raw(spark, source_dir, "store_details")
    return stores.select("index", dates.parse_mixed_dates("opening_date").alias("opening_date"))


def run_assemble_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a sale's local instant from text year, month, day and ``H:M:S``."""
    times = read_raw(spark, source_dir, "sale_times")
    return times.select(
        "date_uuid",
        dates.assemble_timestamp("year", "month", "day", "timestamp").alias("date_time"),
    )


def run_null_junk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue codes and names with sentinels and generated codes nulled."""
    products = read_raw(spark, source_dir, "product_records")
    return products.select(
        "unnamed_0",
        text.null_junk("product_code").alias("product_code"),
        text.null_junk("product_name").alias("product_name"),
    )


def run_valid_uuid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep a value only if it contains a lower-case hex UUID."""
    times = read_raw(spark, source_dir, "sale_times")
    return times.select("date_uuid", text.valid_uuid("date_uuid").alias("valid_date_uuid"))


def run_digits_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale times with year, month and day kept only when plain digits."""
    times = read_raw(spark, source_dir, "sale_times")
    return tables.with_columns(times, {p: text.digits_only(p) for p in loads.DATE_PARTS})


def run_remap_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country codes with the GGB typo repaired and codes outside the markets nulled."""
    users = read_raw(spark, source_dir, "user_records")
    code = text.allow_list(
        text.remap_values("country_code", text.COUNTRY_CODE_FIXES), text.COUNTRY_CODES
    )
    return users.select("index", code.alias("country_code"))


def run_allow_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card rows with providers outside the known list nulled."""
    cards = read_raw(spark, source_dir, "card_records")
    return tables.with_columns(
        cards, {"card_provider": text.allow_list("card_provider", text.CARD_PROVIDERS)}
    )


# Table rules ------------------------------------------------------------------------


def run_clean_generic(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first clean every source gets."""
    rows, filled = counted_raw(spark, source_dir, "order_lines")
    return tables.clean_generic(rows, distinct=True, filled=filled)


def run_drop_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep each distinct row once, comparing all columns; nulls and NaNs compare equal."""
    return tables.drop_duplicate_rows(read_raw(spark, source_dir, "order_lines"))


def run_drop_empty_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove rows in which every column is null (or NaN)."""
    return tables.drop_empty_rows(read_raw(spark, source_dir, "sale_times"))


def run_drop_sparse_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep a column only if at least ``floor(fraction * rows)`` cells are filled."""
    return tables.drop_sparse_columns(read_raw(spark, source_dir, "store_details"))


def run_drop_index_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove row-number columns that are present; absent names are ignored."""
    return tables.drop_index_columns(read_raw(spark, source_dir, "order_lines"))


def run_require_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop rows with a null in any of ``keys``."""
    return tables.require_keys(read_raw(spark, source_dir, "product_records"), loads.PRODUCT_KEYS)


def run_scrub_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the junk rule to every column except ``exempt``, in one projection."""
    return tables.scrub_table(
        read_raw(spark, source_dir, "store_details"), exempt=("index", "store_code")
    )


def run_parse_date_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse every date-named column with the mixed-form date rule."""
    return tables.parse_date_columns(read_raw(spark, source_dir, "user_records"))


# Cleaning pipelines: the cleaned table of each load, not stored -----------------------


def run_clean_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned buyer table, not stored."""
    return _clean(spark, source_dir, "dim_users")


def run_clean_cards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned cards table, not stored."""
    return _clean(spark, source_dir, "dim_card_details")


def run_clean_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned store table, not stored."""
    return _clean(spark, source_dir, "dim_store_details")


def run_clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned catalogue, not stored."""
    return _clean(spark, source_dir, "dim_products")


def run_clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned order lines, not stored."""
    return _clean(spark, source_dir, "orders_table")


def run_clean_sale_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaned sale times, not stored."""
    return _clean(spark, source_dir, "dim_date_times")


# Star loads, build and checks -----------------------------------------------------------


def _load(
    spark: SparkSession, source_dir: str, table: str, target_dir: str | None,
) -> DataFrame:
    target = target_dir or default_target(spark)
    return star.store_table(_clean(spark, source_dir, table), table, target)


def run_load_dim_users(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Clean the buyer records and store them as dim_users."""
    return _load(spark, source_dir, "dim_users", target_dir)


def run_load_dim_card_details(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Clean the card records and store them as dim_card_details."""
    return _load(spark, source_dir, "dim_card_details", target_dir)


def run_load_dim_store_details(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Clean the store records and store them as dim_store_details."""
    return _load(spark, source_dir, "dim_store_details", target_dir)


def run_load_dim_products(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Clean the catalogue and store it as dim_products."""
    return _load(spark, source_dir, "dim_products", target_dir)


def run_load_orders_table(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Clean the order lines and store them as orders_table."""
    return _load(spark, source_dir, "orders_table", target_dir)


def run_load_dim_date_times(spark: SparkSession, source_dir: str, target_dir: str | None = None) -> DataFrame:
    """Clean the sale times and store them as dim_date_times."""
    return _load(spark, source_dir, "dim_date_times", target_dir)


def run_build_star(
    spark: SparkSession, source_dir: str, target_dir: str | None = None,
) -> DataFrame:
    """Store all six cleaned star tables and report rows and key violations per table."""
    tables = list(loads.LOADS)
    cleaned = dict(zip(tables, cleaned_tables(spark, source_dir, tables, once=True)))
    return star.build_star(cleaned, target_dir or default_target(spark))


def run_refresh_star(
    spark: SparkSession, source_dir: str, target_dir: str | None = None,
) -> DataFrame:
    """Bring the stored star up to the tables in ``source_dir`` and count what changed."""
    tables = list(loads.LOADS)
    cleaned = dict(zip(tables, cleaned_tables(spark, source_dir, tables, once=True)))
    return refresh.refresh_star(spark, cleaned, target_dir or default_target(spark))


def run_build_bucketed_star(
    spark: SparkSession, source_dir: str, database: str = "starmart",
    location: str | None = None, buckets: int | None = None, replace_existing: bool = False,
) -> dict[str, DataFrame]:
    """Clean all six tables and store them as catalog tables bucketed for the reports."""
    tables = list(loads.LOADS)
    cleaned = dict(zip(tables, cleaned_tables(spark, source_dir, tables)))
    where = location or f"{runtime.work_dir(spark)}/bucketed-star"
    return star.store_bucketed_star(cleaned, database, where, buckets, replace_existing)


def run_check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dimension, every key value that is null or not unique, with its row count."""
    names = ["dim_users", "dim_card_details", "dim_store_details", "dim_products", "dim_date_times"]
    return star.check_primary_keys(dict(zip(names, _star(spark, source_dir, *names))))


def run_add_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Give the dimensions of the star stored in ``source_dir`` unique, non-null keys."""
    return keys.add_primary_keys(spark, source_dir)


def run_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows that cleaning drops for a missing or broken key, as they came."""
    names = ("user_records", "card_records", "product_records", "sale_times")
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        rows = list(pool.map(lambda t: distinct_raw(spark, source_dir, t), names))
    return rejects.rejected_rows(dict(zip(names, rows)))


def run_conform_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per typed star column, the rows whose value was lost by its typing rule."""
    tables = list(star.TYPED_COLUMNS)
    cleaned_tables(spark, source_dir, tables)
    audited = {t: cleaned_table(spark, source_dir, t, audit=True) for t in tables}
    return star.type_losses(audited)


def run_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill profile of every raw column and whether the generic clean keeps it."""
    with ThreadPoolExecutor(max_workers=len(star.RAW_TABLES)) as pool:
        rows = list(pool.map(lambda t: distinct_raw(spark, source_dir, t), star.RAW_TABLES))
    return star.profile_distinct(dict(zip(star.RAW_TABLES, rows)))


def run_junk_value_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw text column: filled values, values the junk rule erases, blank values."""
    return star.junk_value_report(spark, source_dir)


# Reports ------------------------------------------------------------------------------


def run_stores_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores per country code; null codes form one group. Unordered."""
    return reports.stores_by_country(_clean(spark, source_dir, "dim_store_details"))


def run_stores_by_locality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores per locality, most first; ties by locality, null first."""
    return reports.stores_by_locality(_clean(spark, source_dir, "dim_store_details"))


def run_staff_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total staff per country code, highest first with null totals first."""
    return reports.staff_by_country(_clean(spark, source_dir, "dim_store_details"))


def _star(spark: SparkSession, source_dir: str, *tables: str) -> list[DataFrame]:
    """The cleaned star tables a report needs, built side by side when missing."""
    return cleaned_tables(spark, source_dir, list(tables))


def run_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per calendar month with all years pooled, highest first."""
    o, p, t = _star(spark, source_dir, "orders_table", "dim_products", "dim_date_times")
    return reports.sales_by_month(o, p, t)


def run_sales_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines and units sold on the web versus offline, most lines first."""
    o, p, s = _star(spark, source_dir, "orders_table", "dim_products", "dim_store_details")
    return reports.sales_by_channel(o, p, s)


def run_sales_share_by_store_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per store type and its percentage of all revenue, highest first."""
    o, p, s = _star(spark, source_dir, "orders_table", "dim_products", "dim_store_details")
    return reports.sales_share_by_store_type(o, p, s)


def run_top_sales_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``n`` year-month pairs with the highest revenue overall."""
    o, p, t = _star(spark, source_dir, "orders_table", "dim_products", "dim_date_times")
    return reports.top_sales_months(o, p, t)


def run_country_sales_by_store_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per store type among stores of one country. Unordered."""
    o, p, s = _star(spark, source_dir, "orders_table", "dim_products", "dim_store_details")
    return reports.country_sales_by_store_type(o, p, s)


def run_country_store_type_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per store type and country, every country at once."""
    o, p, s = _star(spark, source_dir, "orders_table", "dim_products", "dim_store_details")
    return reports.country_store_type_sales(o, p, s)


def run_revenue_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and lines per store, with its type and country."""
    o, p, s = _star(spark, source_dir, "orders_table", "dim_products", "dim_store_details")
    return reports.revenue_by_store(o, p, s)


def run_revenue_by_country_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per store country and sale year, in key order with nulls first."""
    o, p, s, t = _star(
        spark, source_dir, "orders_table", "dim_products", "dim_store_details", "dim_date_times"
    )
    return reports.revenue_by_country_year(o, p, s, t)


def run_sales_by_time_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and lines per part of the day, highest revenue first."""
    o, p, t = _star(spark, source_dir, "orders_table", "dim_products", "dim_date_times")
    return reports.sales_by_time_period(o, p, t)


def run_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and units for every year and month found, as a time series."""
    o, p, t = _star(spark, source_dir, "orders_table", "dim_products", "dim_date_times")
    return reports.monthly_sales(o, p, t)


def run_top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``n`` products with the highest revenue, with their smallest name."""
    o, p = _star(spark, source_dir, "orders_table", "dim_products")
    return reports.top_products_by_revenue(o, p)


def run_sales_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and units per product category, highest revenue first."""
    o, p = _star(spark, source_dir, "orders_table", "dim_products")
    return reports.sales_by_category(o, p)


def run_channel_sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web versus offline lines and revenue for each sale year."""
    o, p, s, t = _star(
        spark, source_dir, "orders_table", "dim_products", "dim_store_details", "dim_date_times"
    )
    return reports.channel_sales_by_year(o, p, s, t)


def run_sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and lines per day of the week of the sale, Monday first."""
    o, p, t = _star(spark, source_dir, "orders_table", "dim_products", "dim_date_times")
    return reports.sales_by_weekday(o, p, t)


def run_revenue_by_buyer_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and lines per country of the buyer, highest revenue first."""
    o, p, u = _star(spark, source_dir, "orders_table", "dim_products", "dim_users")
    return reports.revenue_by_buyer_country(o, p, u)


def run_sales_by_store_opening_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and lines per opening year of the selling store, oldest first."""
    o, p, s = _star(spark, source_dir, "orders_table", "dim_products", "dim_store_details")
    return reports.sales_by_store_opening_year(o, p, s)


def run_basket_size_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, lines and units per channel, with the mean lines and units per sale."""
    o, s = _star(spark, source_dir, "orders_table", "dim_store_details")
    return reports.basket_size_by_channel(o, s)


def run_impossible_sale_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sale year, sale-time rows and those whose date or time cannot exist."""
    return gaps.impossible_sale_dates(_clean(spark, source_dir, "dim_date_times"))


def run_repeat_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered buyers with two or more sales: sales, lines and revenue, most sales first."""
    o, p, u = _star(spark, source_dir, "orders_table", "dim_products", "dim_users")
    return reports.repeat_buyers(o, p, u)


def run_card_expiry_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card rows and distinct cards per expiry year (20YY from MM/YY) and provider."""
    return reports.card_expiry_profile(_clean(spark, source_dir, "dim_card_details"))


def run_card_provider_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Card rows and distinct card numbers per provider; unknown providers are null."""
    return reports.card_provider_mix(_clean(spark, source_dir, "dim_card_details"))


def run_users_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """User rows and distinct user ids per country code."""
    return reports.users_by_country(_clean(spark, source_dir, "dim_users"))


def run_orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose product, store or sale time has no dimension row."""
    o, p, s, t = _star(
        spark, source_dir, "orders_table", "dim_products", "dim_store_details", "dim_date_times"
    )
    return reports.orphan_order_lines(o, p, s, t)


def run_mean_sale_gap_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean gap between consecutive instants per year, longest first."""
    return gaps.mean_sale_gap_by_year(*_star(spark, source_dir, "orders_table", "dim_date_times"))


def run_next_sale_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each joined line, the next instant in its year and the gap to it."""
    return gaps.next_sale_gap(*_star(spark, source_dir, "orders_table", "dim_date_times"))


def run_approx_median_sale_gap_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median gap per year, in seconds, with the exact gap count."""
    return gaps.approx_median_sale_gap_by_year(
        *_star(spark, source_dir, "orders_table", "dim_date_times")
    )


def run_store_density_by_locality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores, staff and revenue per locality. Unordered."""
    o, p, s = _star(spark, source_dir, "orders_table", "dim_products", "dim_store_details")
    return reports.store_density_by_locality(o, p, s)


def run_product_removal_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per year from products since removed and those still available."""
    o, p, t = _star(spark, source_dir, "orders_table", "dim_products", "dim_date_times")
    return reports.product_removal_impact(o, p, t)


def run_buyer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of the buyers won in each year buy in that year and later ones."""
    o, t, u = _star(spark, source_dir, "orders_table", "dim_date_times", "dim_users")
    return reports.buyer_retention(o, t, u)


def run_products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products sold in one sale, and how much more often than chance."""
    return reports.products_bought_together(*_star(spark, source_dir, "orders_table", "dim_products"))


def run_sales_cube(
    spark: SparkSession, source_dir: str, target_dir: str | None = None,
) -> DataFrame:
    """Store sales by year, country, store type and category, with all subtotals, for dashboards."""
    o, p, s, t = _star(
        spark, source_dir, "orders_table", "dim_products", "dim_store_details", "dim_date_times"
    )
    cube = reports.sales_cube(o, p, s, t)
    return replace_table(cube, f"{(target_dir or default_target(spark)).rstrip('/')}/sales_cube")


def run_score_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered buyers with scores from 1 to 5 for their last sale, sales and revenue."""
    o, p, t, u = _star(
        spark, source_dir, "orders_table", "dim_products", "dim_date_times", "dim_users"
    )
    return reports.score_buyers(o, p, t, u)


def run_sales_insights(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine sales questions in one table: report, groups, measure and value.

    Meant for a stored star. Order lines are read once and summed per sale and
    store; from those sums come small totals per month and per kind of store,
    and from these the answers.
    """
    o, p, s, t = _star(
        spark, source_dir, "orders_table", "dim_products", "dim_store_details", "dim_date_times"
    )
    sums = runtime.stage(reports.sales_sums(o, p), "sales-sums")
    known = sums.where("lines > 0")
    measures = [F.sum(c).alias(c) for c in ("revenue", "units", "lines")]
    months = runtime.stage(
        known.groupBy("date_uuid").agg(*measures)
        .join(t.select("date_uuid", "year", "month"), "date_uuid")
        .groupBy("year", "month").agg(*measures),
        "month-sums",
    )
    kinds = runtime.stage(
        known.groupBy("store_code").agg(*measures)
        .join(s.select("store_code", "store_type", "country_code"), "store_code")
        .groupBy("store_type", "country_code").agg(*measures),
        "store-sums",
    )
    per_sale = sums.where("date_uuid is not null").groupBy("date_uuid").agg(F.sum("all_lines").alias("lines"))
    found = [
        reports.answers(reports.stores_by_country(s), "stores_by_country", ["country_code"], ["total_no_stores"]),
        reports.answers(reports.stores_by_locality(s), "stores_by_locality", ["locality"], ["total_no_stores"]),
        reports.answers(reports.month_totals(months), "sales_by_month", ["month"], ["total_sales"]),
        reports.answers(
            reports.channel_totals(kinds.withColumn("location", reports.channel())), "sales_by_channel",
            ["location"], ["number_of_sales", "product_quantity_count"],
        ),
        reports.answers(
            reports.type_shares(kinds), "sales_share_by_store_type", ["store_type"],
            ["total_sales", "percentage_total(%)"],
        ),
        reports.answers(reports.best_months(months), "top_sales_months", ["year", "month"], ["total_sales"]),
        reports.answers(reports.staff_by_country(s), "staff_by_country", ["country_code"], ["total_staff_numbers"]),
        reports.answers(
            reports.type_sales_in(kinds.where("country_code = 'DE'"), "DE"), "country_sales_by_store_type",
            ["store_type", "country_code"], ["total_sales"],
        ),
        reports.answers(
            gaps.mean_gaps(gaps.counted_keys(per_sale, t)), "mean_sale_gap_by_year", ["year"], ["actual_time_taken"]
        ),
    ]
    return reduce(DataFrame.union, found)


# Saved web pages ------------------------------------------------------------------------


def run_source_html_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every table row of the saved store pages as cell texts."""
    pages = read_raw(spark, source_dir, "store_pages")
    return html_tables(pages.select("page_id", "html"))

"""Every job whose result SQL can state, against DuckDB's reading of the same tables."""

from __future__ import annotations

import pytest

from starmart.plans import duckdb_sql as sql
from starmart.plans import jobs
from tests.conftest import assert_same_rows, data_dir, duck, rows_of

CASES = {
    "normalize_phone": (jobs.run_normalize_phone, sql.NORMALIZE_PHONE),
    "normalize_address": (jobs.run_normalize_address, sql.NORMALIZE_ADDRESS),
    "normalize_card_number": (jobs.run_normalize_card_number, sql.NORMALIZE_CARD_NUMBER),
    "split_fused_column": (jobs.run_split_fused_column, sql.SPLIT_FUSED_COLUMN),
    "strip_noise": (jobs.run_strip_noise, sql.STRIP_NOISE),
    "extract_integer": (jobs.run_extract_integer, sql.EXTRACT_INTEGER),
    "parse_price": (jobs.run_parse_price, sql.PARSE_PRICE),
    "weight_to_kg": (jobs.run_weight_to_kg, sql.WEIGHT_TO_KG),
    "parse_mixed_dates": (jobs.run_parse_mixed_dates, sql.PARSE_MIXED_DATES),
    "multipack_weight": (jobs.run_multipack_weight, sql.MULTIPACK_WEIGHT),
    "clean_users": (jobs.run_clean_users, sql.CLEAN_USERS),
    "clean_cards": (jobs.run_clean_cards, sql.CLEAN_CARDS),
    "clean_stores": (jobs.run_clean_stores, sql.CLEAN_STORES),
    "clean_products": (jobs.run_clean_products, sql.CLEAN_PRODUCTS),
    "clean_orders": (jobs.run_clean_orders, sql.CLEAN_ORDERS),
    "clean_sale_times": (jobs.run_clean_sale_times, sql.CLEAN_SALE_TIMES),
    "assemble_timestamp": (jobs.run_assemble_timestamp, sql.ASSEMBLE_TIMESTAMP),
    "null_junk": (jobs.run_null_junk, sql.NULL_JUNK),
    "valid_uuid": (jobs.run_valid_uuid, sql.VALID_UUID),
    "digits_only": (jobs.run_digits_only, sql.DIGITS_ONLY),
    "remap_values": (jobs.run_remap_values, sql.REMAP_VALUES),
    "allow_list": (jobs.run_allow_list, sql.ALLOW_LIST),
    "clean_generic": (jobs.run_clean_generic, sql.CLEAN_GENERIC),
    "drop_duplicate_rows": (jobs.run_drop_duplicate_rows, sql.DROP_DUPLICATE_ROWS),
    "drop_empty_rows": (jobs.run_drop_empty_rows, sql.DROP_EMPTY_ROWS),
    "drop_sparse_columns": (jobs.run_drop_sparse_columns, sql.DROP_SPARSE_COLUMNS),
    "drop_index_columns": (jobs.run_drop_index_columns, sql.DROP_INDEX_COLUMNS),
    "require_keys": (jobs.run_require_keys, sql.REQUIRE_KEYS),
    "scrub_table": (jobs.run_scrub_table, sql.SCRUB_TABLE),
    "parse_date_columns": (jobs.run_parse_date_columns, sql.PARSE_DATE_COLUMNS),
    "load_dim_users": (jobs.run_load_dim_users, sql.LOAD_DIM_USERS),
    "load_dim_card_details": (jobs.run_load_dim_card_details, sql.LOAD_DIM_CARD_DETAILS),
    "load_dim_store_details": (jobs.run_load_dim_store_details, sql.LOAD_DIM_STORE_DETAILS),
    "load_dim_products": (jobs.run_load_dim_products, sql.LOAD_DIM_PRODUCTS),
    "load_orders_table": (jobs.run_load_orders_table, sql.LOAD_ORDERS_TABLE),
    "load_dim_date_times": (jobs.run_load_dim_date_times, sql.LOAD_DIM_DATE_TIMES),
    "build_star": (jobs.run_build_star, sql.BUILD_STAR),
    "check_primary_keys": (jobs.run_check_primary_keys, sql.CHECK_PRIMARY_KEYS),
    "column_profile": (jobs.run_column_profile, sql.COLUMN_PROFILE),
    "conform_types": (jobs.run_conform_types, sql.CONFORM_TYPES),
    "junk_value_report": (jobs.run_junk_value_report, sql.JUNK_VALUE_REPORT),
    "stores_by_country": (jobs.run_stores_by_country, sql.STORES_BY_COUNTRY),
    "stores_by_locality": (jobs.run_stores_by_locality, sql.STORES_BY_LOCALITY),
    "sales_by_month": (jobs.run_sales_by_month, sql.SALES_BY_MONTH),
    "sales_by_channel": (jobs.run_sales_by_channel, sql.SALES_BY_CHANNEL),
    "sales_share_by_store_type": (jobs.run_sales_share_by_store_type, sql.SALES_SHARE_BY_STORE_TYPE),
    "top_sales_months": (jobs.run_top_sales_months, sql.TOP_SALES_MONTHS),
    "staff_by_country": (jobs.run_staff_by_country, sql.STAFF_BY_COUNTRY),
    "country_sales_by_store_type": (jobs.run_country_sales_by_store_type, sql.COUNTRY_SALES_BY_STORE_TYPE),
    "mean_sale_gap_by_year": (jobs.run_mean_sale_gap_by_year, sql.MEAN_SALE_GAP_BY_YEAR),
    "next_sale_gap": (jobs.run_next_sale_gap, sql.NEXT_SALE_GAP),
    "card_provider_mix": (jobs.run_card_provider_mix, sql.CARD_PROVIDER_MIX),
    "users_by_country": (jobs.run_users_by_country, sql.USERS_BY_COUNTRY),
    "orphan_order_lines": (jobs.run_orphan_order_lines, sql.ORPHAN_ORDER_LINES),
    "revenue_by_store": (jobs.run_revenue_by_store, sql.REVENUE_BY_STORE),
    "revenue_by_country_year": (jobs.run_revenue_by_country_year, sql.REVENUE_BY_COUNTRY_YEAR),
    "sales_by_time_period": (jobs.run_sales_by_time_period, sql.SALES_BY_TIME_PERIOD),
    "country_store_type_sales": (jobs.run_country_store_type_sales, sql.COUNTRY_STORE_TYPE_SALES),
    "monthly_sales": (jobs.run_monthly_sales, sql.MONTHLY_SALES),
    "top_products_by_revenue": (jobs.run_top_products_by_revenue, sql.TOP_PRODUCTS_BY_REVENUE),
    "sales_by_category": (jobs.run_sales_by_category, sql.SALES_BY_CATEGORY),
    "channel_sales_by_year": (jobs.run_channel_sales_by_year, sql.CHANNEL_SALES_BY_YEAR),
    "sales_by_weekday": (jobs.run_sales_by_weekday, sql.SALES_BY_WEEKDAY),
    "revenue_by_buyer_country": (jobs.run_revenue_by_buyer_country, sql.REVENUE_BY_BUYER_COUNTRY),
    "sales_by_store_opening_year": (jobs.run_sales_by_store_opening_year, sql.SALES_BY_STORE_OPENING_YEAR),
    "basket_size_by_channel": (jobs.run_basket_size_by_channel, sql.BASKET_SIZE_BY_CHANNEL),
    "impossible_sale_dates": (jobs.run_impossible_sale_dates, sql.IMPOSSIBLE_SALE_DATES),
    "repeat_buyers": (jobs.run_repeat_buyers, sql.REPEAT_BUYERS),
    "card_expiry_profile": (jobs.run_card_expiry_profile, sql.CARD_EXPIRY_PROFILE),
    "store_density_by_locality": (jobs.run_store_density_by_locality, sql.STORE_DENSITY_BY_LOCALITY),
    "product_removal_impact": (jobs.run_product_removal_impact, sql.PRODUCT_REMOVAL_IMPACT),
    "buyer_retention": (jobs.run_buyer_retention, sql.BUYER_RETENTION),
    "products_bought_together": (jobs.run_products_bought_together, sql.PRODUCTS_BOUGHT_TOGETHER),
    "sales_cube": (jobs.run_sales_cube, sql.SALES_CUBE),
    "score_buyers": (jobs.run_score_buyers, sql.SCORE_BUYERS),
    "sales_insights": (jobs.run_sales_insights, sql.SALES_INSIGHTS),
}

# Reports whose row order is part of the result (with a total order on their keys).
ORDERED = {
    "stores_by_locality", "sales_by_month", "sales_by_channel", "sales_share_by_store_type",
    "top_sales_months", "staff_by_country", "mean_sale_gap_by_year", "revenue_by_country_year",
    "sales_by_time_period", "monthly_sales", "top_products_by_revenue", "sales_by_category",
    "channel_sales_by_year", "sales_by_weekday", "revenue_by_buyer_country",
    "sales_by_store_opening_year", "basket_size_by_channel", "impossible_sale_dates",
    "repeat_buyers", "card_expiry_profile",
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb(spark, scale, name):
    job, text = CASES[name]
    result = job(spark, data_dir(scale))
    actual = rows_of(result.collect())
    con = duck(scale)
    cur = con.execute(text)
    expected = rows_of(cur.fetchall())
    assert [d[0] for d in cur.description] == result.columns
    assert_same_rows(actual, expected, ordered=name in ORDERED)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_median_gap_rank_is_within_one_percent(spark, scale):
    gaps_by_year: dict = {}
    for year, diff in duck(scale).execute(
        f"SELECT year, epoch(time_difference) FROM ({sql.NEXT_SALE_GAP}) g WHERE time_difference IS NOT NULL"
    ).fetchall():
        gaps_by_year.setdefault(year, []).append(float(diff))
    got = {r.year: r for r in jobs.run_approx_median_sale_gap_by_year(spark, data_dir(scale)).collect()}
    assert set(got) == set(gaps_by_year)
    for year, values in gaps_by_year.items():
        values.sort()
        n = len(values)
        assert got[year].gaps == n
        middle = -(-n // 2)
        ranks = [i + 1 for i, v in enumerate(values) if abs(v - got[year].median_gap_seconds) < 1e-6]
        assert ranks and min(abs(r - middle) for r in ranks) <= 0.01 * n

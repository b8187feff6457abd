"""Table rules and the cleaning plans on small tables built by the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.operators import tables
from starmart.plans import loads


def names(df):
    return list(df.columns)


def test_sparse_threshold_is_floored(spark):
    # 20 rows: a column with 18 values stays (18 >= 18), one with 17 goes
    rows = [(i, "a" if i < 18 else None, "b" if i < 17 else None) for i in range(20)]
    df = spark.createDataFrame(rows, "k int, c18 string, c17 string")
    assert names(tables.drop_sparse_columns(df)) == ["k", "c18"]
    # 11 rows: floor(9.9) = 9, so 9 values are enough
    rows = [(i, "a" if i < 9 else None) for i in range(11)]
    df = spark.createDataFrame(rows, "k int, c9 string")
    assert names(tables.drop_sparse_columns(df)) == ["k", "c9"]


def test_sparse_with_zero_or_one_row_keeps_everything(spark):
    empty = spark.createDataFrame([], "a string, b string")
    assert names(tables.drop_sparse_columns(empty)) == ["a", "b"]
    one = spark.createDataFrame([("x", None)], "a string, b string")
    assert names(tables.drop_sparse_columns(one)) == ["a", "b"]


def test_sentinel_text_counts_as_filled_and_nan_does_not(spark):
    df = spark.createDataFrame(
        [("NULL", float("nan")), ("NULL", float("nan")), ("NULL", 1.0)], "t string, d double"
    )
    assert names(tables.drop_sparse_columns(df)) == ["t"]


def test_generic_clean_order_of_steps(spark):
    rows = [
        (0, "a", "x"), (1, "a", "x"),  # equal apart from index: both stay
        (2, None, None),  # empty apart from index: stays as an all-null row
        (2, None, None),  # exact repeat: goes
    ]
    df = spark.createDataFrame(rows, "index long, v string, w string")
    out = tables.clean_generic(df)
    assert names(out) == ["v", "w"]
    got = sorted(out.collect(), key=lambda r: (r.v is None, r.v or ""))
    assert [tuple(r) for r in got] == [("a", "x"), ("a", "x"), (None, None)]


def test_generic_clean_drops_all_null_rows_before_profiling(spark):
    rows = [("a", "x")] + [(None, None)] * 5 + [("b", None)]
    df = spark.createDataFrame(rows, "v string, w string")
    # after de-duplication and dropping empty rows: ("a","x"), ("b",None): both columns stay
    assert names(tables.clean_generic(df)) == ["v", "w"]


def test_drop_index_columns_ignores_absent_names(spark):
    df = spark.createDataFrame([(1, 2, 3, "v")], "`index` long, level_0 long, unnamed_0 long, v string")
    assert names(tables.drop_index_columns(df)) == ["v"]


def test_union_by_name_fills_missing_columns(spark):
    a = spark.createDataFrame([("1", "x")], "a string, b string")
    b = spark.createDataFrame([("y", "z"), ("y", "z")], "b string, c string")
    got = [tuple(r) for r in tables.union_by_name(a, b).collect()]
    assert sorted(got, key=str) == sorted([("1", "x", None), (None, "y", "z"), (None, "y", "z")], key=str)


def test_users_plan(spark):
    # made-up buyers for the test
    rows = [
        (0, "2001-10-14", "GGB", "United Kingdom", "+44 20 7946 0000", "1 High St\nLeeds", "u-1"),
        (1, "14 Oct 2001", "gb", "Germany", "(020) 7946-0000", "Hauptstraße 2", "Q7ZK2M9XWB"),
        (2, "2001-02-30", "DE", "France", None, None, " u-2 "),
        (3, None, "US", "United States", "+1-555", "x", None),
        (4, "2001-10-14", "GGB", "United Kingdom", "+44 20 7946 0000", "1 High St\nLeeds", "u-1"),
    ]
    df = spark.createDataFrame(
        rows, "index long, join_date string, country_code string, country string, "
        "phone_number string, address string, user_uuid string",
    )
    out = loads.clean_users(df)
    assert names(out) == ["join_date", "country_code", "country", "phone_number", "address", "user_uuid"]
    got = sorted((tuple(r) for r in out.collect()), key=lambda r: r[-1])
    assert len(got) == 3  # junk and null ids dropped; the user inserted twice stays twice
    assert got[0][1:] == ("GB", "United Kingdom", "02079460000", "1 HIGH ST,LEEDS", "u-1")
    assert got[2][1:] == ("DE", None, None, None, "u-2")
    assert got[2][0] is None


def test_cards_plan(spark):
    rows = [
        ("??4000123412341234", "09/27", "VISA 16 digit", "2020-01-02", None),
        ("4000123412341234", "09/27", "VISA 16 digit", "2020-01-02", None),  # same after repair
        (None, None, "Maestro", "2020/1/3", "675900123456 10/26"),
        ("card_number", "expiry_date", "card_provider", "date_payment_confirmed", None),
        ("NULL", "NULL", "NULL", "NULL", None),
        ("12345", "01/25", "Unknown", "March 2020 5", None),
    ]
    # enough ordinary cards that no column falls under the fill threshold
    rows += [(f"50000000000000{i:02d}", "01/30", "Mastercard", "2021-05-06", None) for i in range(40)]
    df = spark.createDataFrame(
        rows, "card_number string, expiry_date string, card_provider string, "
        "date_payment_confirmed string, card_number_expiry_date string",
    )
    out = loads.clean_cards(df)
    assert names(out) == ["card_number", "expiry_date", "card_provider", "date_payment_confirmed"]
    got = {r.card_number: r for r in out.collect()}
    assert len(got) == 42 and out.count() == 42
    assert got["675900123456"].expiry_date == "10/26"
    assert got["675900123456"].card_provider == "Maestro"
    assert "12345" not in got


def test_stores_plan_keeps_junk_rows_and_orders_rules(spark):
    rows = [
        (0, "1 Road\nTown", "Town", "S-1", "J780", "2001-10-14", "Local", "GGB", "eeEurope"),
        (1, "ABCD1234", "ZZ99AA11", "JUNK99ZZ", "QW12ER34", "TY56UI78", "OP90AS12", "DF34GH56", "JK78LZ90"),
        (2, "Nullarbor Road", "N/A", "W-1", "34", "N/A", "Web Portal", "GB", "Europe"),
    ]
    df = spark.createDataFrame(
        rows, "index long, address string, locality string, store_code string, staff_numbers string, "
        "opening_date string, store_type string, country_code string, continent string",
    )
    out = {r.store_code: r for r in loads.clean_stores(df).collect()}
    assert out["S-1"].staff_numbers is None and out["S-1"].country_code is None
    assert out["S-1"].continent == "Europe" and out["S-1"].address == "1 ROAD,TOWN"
    junk = out["JUNK99ZZ"]
    assert all(v is None for k, v in junk.asDict().items() if k != "store_code")
    assert out["W-1"].address is None and out["W-1"].locality is None and out["W-1"].staff_numbers == 34


def test_products_plan(spark):
    rows = [
        (0, "Rope", "£9.99", "12x100g", "diy", "123", "2001-10-14", "u1", "Removed", "A1-1a"),
        (1, "Kite", "£1,299.00", "1.6kg", "toys", "456", "bad", "u2", "Still_available", "AB12"),
        (2, "Cord", "£5", "16oz", "diy", "789", "2001/1/2", "u3", "Still_available", "C3-3c"),
    ]
    df = spark.createDataFrame(
        rows, "unnamed_0 long, product_name string, product_price string, weight string, "
        "category string, ean string, date_added string, uuid string, removed string, product_code string",
    )
    out = loads.clean_products(df)
    assert names(out) == ["product_name", "product_price", "weight", "category", "ean",
                          "date_added", "uuid", "removed", "product_code"]
    got = {r.product_code: r for r in out.collect()}
    assert set(got) == {"A1-1a", "C3-3c"}  # AB12 looks like a generated code
    assert float(got["A1-1a"].product_price) == 9.99 and got["A1-1a"].weight == 1.2
    assert got["C3-3c"].weight == 0.45


def test_orders_plan_drops_extra_columns_even_when_filled(spark):
    rows = [(i, i, "d", "Ann", "Lee", "u", "c", "s", "p", None, 2) for i in range(3)]
    rows.append((0, 0, "d", "Ann", "Lee", "u", "c", "s", "p", None, 2))  # exact repeat
    df = spark.createDataFrame(
        rows, "index long, level_0 long, date_uuid string, first_name string, last_name string, "
        "user_uuid string, card_number string, store_code string, product_code string, "
        "col_1 double, product_quantity long",
    )
    out = loads.clean_orders(df)
    assert names(out) == ["date_uuid", "user_uuid", "card_number", "store_code", "product_code",
                          "product_quantity"]
    assert out.count() == 3
    assert dict(out.dtypes)["product_quantity"] == "int"


def test_sale_times_plan(spark):
    u = "0a1b2c3d-0000-4000-8000-00000000abcd"
    rows = [
        (u, "10:00:00", "07", "2020", "1", "Morning"),
        (u.upper(), "10:00:00", "7", "2020", "1", "Morning"),
        ("NULL", "NULL", "NULL", "NULL", "NULL", "NULL"),
        (u + "x", "11:00:00", "7.0", "20AB", "30", "Late_Hours"),
        (None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "date_uuid string, timestamp string, month string, "
                                     "year string, day string, time_period string")
    got = sorted(tuple(r) for r in loads.clean_sale_times(df).collect())
    assert got == [(u, "10:00:00", "07", "2020", "1", "Morning"),
                   (u + "x", "11:00:00", None, None, "30", "Late_Hours")]


def test_audit_columns_report_lost_values(spark):
    rows = [(0, "£9.99", "1kg", "2001-10-14", "u1", "Rope", "P-1"),
            (1, "£1,299.00", "2lb", "yesterday", "u2", "Kite", "P-2")]
    df = spark.createDataFrame(rows, "unnamed_0 long, product_price string, weight string, "
                                     "date_added string, uuid string, product_name string, product_code string")
    out = loads.clean_products(df, audit=True)
    failed = out.agg(*[
        F.count_if(F.col(loads.PRE + c).isNotNull() & F.col(c).isNull()).alias(c)
        for c in ("product_price", "weight", "date_added")
    ]).first()
    assert tuple(failed) == (1, 1, 1)


def test_repeated_rows_are_found_without_moving_the_others(spark, capsys):
    nan = float("nan")
    rows = [(1, "a", nan), (1, "a", nan), (None, "a", 0.0), (None, "a", -0.0), (None, None, None), (None, None, None),
            (2, None, 1.0), (2, "", 1.0), (3, "b", 2.0)]
    df = spark.createDataFrame(rows, "`n.1` int, s string, d double")
    found = tables.drop_duplicate_rows(df)
    assert found.schema == df.schema
    assert sorted(map(str, found.collect())) == sorted(map(str, df.dropDuplicates().collect()))
    found.explain()
    alone = capsys.readouterr().out.partition("Union")[2].partition("BroadcastExchange")[0]
    assert "Join" in alone and "Exchange" not in alone


def test_members_are_marked_and_few_others(spark):
    numbers = spark.range(20_000).select(F.xxhash64("id").alias("h"), "id")
    marked = tables.mark_members(numbers, F.col("h"), numbers.where("id < 10000").select("h"), "there")
    assert marked.where("id < 10000 and not there").isEmpty()
    assert marked.where("id >= 10000 and there").count() < 100


def test_staging_a_table_counts_its_filled_cells(spark):
    schema = "k int, `n.1` double, t string"
    rows = [(1, float("nan"), ""), (2, None, None), (2, None, None), (None, 0.5, "NULL")]
    for df, expected in (
        (spark.createDataFrame(rows, schema), (4, {"k": 3, "n.1": 1, "t": 2})),
        (spark.createDataFrame(rows, schema).repartition(3).dropDuplicates(), (3, {"k": 2, "n.1": 1, "t": 2})),
        (spark.createDataFrame([], schema), (0, {"k": 0, "n.1": 0, "t": 0})),
        (spark.createDataFrame(rows, schema).where("k > 5").dropDuplicates(), (0, {"k": 0, "n.1": 0, "t": 0})),
    ):
        staged, filled = tables.stage_counted(df, "counted")
        assert filled == tables.fill_counts(staged) == expected

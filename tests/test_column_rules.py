"""Column rules on hand-written value vectors, including awkward values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions import dates, numbers, text


def apply(spark, rule, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r.out for r in df.select("i", rule(F.col("v")).alias("out")).orderBy("i").collect()]


def check(spark, rule, cases, dtype="string"):
    inputs = [c[0] for c in cases] + [None]
    expected = [c[1] for c in cases] + [None]
    assert apply(spark, rule, inputs, dtype) == expected


def test_null_junk(spark):
    check(spark, text.null_junk, [
        ("\t ok \n", "ok"), ("N/A", None), ("NULL", None), ("ANNULLED", None),
        ("null", "null"), ("Q7ZK2M9XWB", None), ("SW1A", None), ("J78", "J78"),
        ("ABCD", "ABCD"), ("2020", "2020"), ("AB-12", "AB-12"), ("", ""),
        (" AB12 ", None), ("x N/A y", None), ("\u00a0AB12\u2003", None),
        ("\u00a0ok\u2003\x1f", "ok"),
    ])


def test_null_junk_keeps_inner_space_and_lower_case(spark):
    check(spark, text.null_junk, [("  a b  ", "a b"), ("ab12cd", "ab12cd"), ("AB12 CD", "AB12 CD")])


def test_normalize_phone(spark):
    check(spark, text.normalize_phone, [
        ("+44 20 7946 0000", "02079460000"), ("+49(0)30-1234", "00301234"),
        ("(020) 7946-0000", "02079460000"), ("+1-555-0100x12", "+15550100x12"),
        ("555.0100", "555.0100"), ("+4", "+4"), ("+40+41", "00"),
    ])


def test_normalize_address(spark):
    check(spark, text.normalize_address, [
        ("1 High St\nLeeds", "1 HIGH ST,LEEDS"), ("Hauptstraße 2", "HAUPTSTRASSE 2"),
        ("a\tb\r\nc", "A\tB\r,C"),
    ])


def test_normalize_card_number(spark):
    check(spark, text.normalize_card_number, [
        ("??4000123412341234", "4000123412341234"), ("123456", "123456"), ("12345", None),
        ("NULL", None), ("A1B2C3D4E5F6", "123456"), ("0000001", "0000001"),
        ("4012888888881881999", "4012888888881881999"),
    ])


def test_split_fused_column(spark):
    rows = [
        ("400012 09/27", None, None), ("12 09/27", "999999", "01/25"),
        ("?400012 09/27", None, None), ("1 2 3", "999999", "01/25"),
        (None, "999999", "01/25"), ("400012 ", None, "01/25"), ("x 09/27", "777777", "01/24"),
        ("", "888888", "02/26"), (" 09/27", "666666", "03/23"),
    ]
    df = spark.createDataFrame(
        [(i, *r) for i, r in enumerate(rows)], "i int, f string, n string, e string"
    )
    num, exp = text.split_fused_column("f", "n", "e")
    got = [tuple(r)[1:] for r in df.select("i", num, exp).orderBy("i").collect()]
    assert got == [
        ("400012", "09/27"), ("12", "09/27"), (None, "09/27"), ("999999", "01/25"),
        ("999999", "01/25"), ("400012", "01/25"), ("777777", "09/27"), ("888888", "02/26"),
        ("666666", "09/27"),
    ]


def test_strip_noise(spark):
    check(spark, text.strip_noise, [
        ("eeEurope", "Europe"), ("America", "America"), ("Greenland", "Grnland"), ("eee", "e"),
    ])


def test_extract_integer(spark):
    check(spark, text.extract_integer, [
        ("34", 34), ("J78", 78), ("3n9", 39), ("-1.5", 15), ("many", None), ("", None),
        ("99999999999", None), ("007", 7),
    ])


def test_parse_price(spark):
    from decimal import Decimal as D
    check(spark, numbers.parse_price, [
        ("£9.99", D("9.99")), ("12", D("12.00")), ("£1,299.00", None), ("$5", None),
        ("£1.005", D("1.01")), (" £3.10 ", D("3.10")), ("1e3", None), ("£", None),
        ("-2.5", D("-2.50")), ("£.5", D("0.50")), ("£99999999999.99", None),
    ])


def test_weight_to_kg(spark):
    check(spark, numbers.weight_to_kg, [
        ("1.6kg", 1.6), ("590g", 0.59), ("100 g", 0.1), ("500ml", 0.5), ("16oz", 0.45),
        ("125g", 0.12), ("25g", 0.03), ("2675g", 2.67), ("1500kg", 1500.0), ("77g .", None),
        ("1KG", None), ("2lb", None), ("500mg", None), ("12x100g", 1.2), ("2x3kg", 6.0),
        ("12 x 100g", None), ("2x1.5kg", None), ("2x3x4g", None), ("6x330ml", None),
        ("", None), ("kg", None),
    ])


def test_weight_rounding_matches_exact_binary_half_even(spark):
    grams = list(range(1, 20001, 7))
    got = apply(spark, numbers.weight_to_kg, [f"{g}g" for g in grams])
    assert got == [round(g / 1000, 2) for g in grams]


def test_parse_mixed_dates(spark):
    def midnight(y, m, d):
        return dt.datetime(y, m, d)

    check(spark, dates.parse_mixed_dates, [
        ("2001-10-14", midnight(2001, 10, 14)), ("2001/10/4", midnight(2001, 10, 4)),
        ("2001 October 14", midnight(2001, 10, 14)), ("October 2001 14", midnight(2001, 10, 14)),
        ("14 Oct 2001", midnight(2001, 10, 14)), ("02/03/2001", midnight(2001, 2, 3)),
        ("13/02/2001", midnight(2001, 2, 13)), ("2001-02-30", None), ("NULL", None),
        ("October 14, 2001", midnight(2001, 10, 14)), ("2001-10-14 10:11:12", dt.datetime(2001, 10, 14, 10, 11, 12)),
        ("2001-10-14T23:59:59", dt.datetime(2001, 10, 14, 23, 59, 59)), ("2001-10-14 24:00:00", None),
        ("201-10-14", None), ("2001 Sept 14", None), ("2001-10-14 ", None), ("29 feb 2000", midnight(2000, 2, 29)),
        ("29 Feb 2001", None),
    ])


def test_assemble_timestamp(spark):
    rows = [
        ("2020", "1", "1", "10:00:00", dt.datetime(2020, 1, 1, 10)),
        ("2020", "2", "30", "10:00:00", None), ("2020", "13", "1", "10:00:00", None),
        ("2020", "1", "1", "24:00:00", None), ("2020", "1", "1", "10:60:00", None),
        ("2020", "1", "1", "10:00:60", None), ("2020", "01", "05", "9:3:7", dt.datetime(2020, 1, 5, 9, 3, 7)),
        (None, "1", "1", "10:00:00", None), ("2020", "1", "1", "ten", None),
        ("2020", "1", "1", None, None), ("2O20", "1", "1", "10:00:00", None),
    ]
    df = spark.createDataFrame(
        [(i, *r[:4]) for i, r in enumerate(rows)], "i int, y string, m string, d string, t string"
    )
    got = [r.ts for r in df.select("i", dates.assemble_timestamp("y", "m", "d", "t").alias("ts")).orderBy("i").collect()]
    assert got == [r[4] for r in rows]


def test_country_code_repair_then_allow_list(spark):
    def rule(c):
        return text.allow_list(text.remap_values(c, text.COUNTRY_CODE_FIXES), text.COUNTRY_CODES)

    check(spark, rule, [("GGB", "GB"), ("DE", "DE"), ("gb", None), (" GB", None), ("FR", None)])


def test_valid_uuid(spark):
    u = "0a1b2c3d-0000-4000-8000-00000000abcd"
    check(spark, text.valid_uuid, [(u, u), ("x" + u, "x" + u), (u.upper(), None), ("NULL", None)])


def test_digits_only(spark):
    check(spark, text.digits_only, [
        ("07", "07"), ("13", "13"), ("7.0", None), ("-1", None), ("", None), ("٣", None),
        ("1 ", None),
    ])


def test_interval_seconds(spark):
    df = spark.sql(
        "SELECT timestamp_ntz'2020-01-02 00:00:01.5' - timestamp_ntz'2020-01-01 00:00:00' AS iv"
    )
    assert df.select(dates.interval_seconds(F.col("iv")).alias("s")).first().s == pytest.approx(86401.5)

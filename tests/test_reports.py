"""Reports on a small hand-computed star, and the gap operators against brute force."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.ordered import expand_counts, next_in_group
from starmart.plans import gaps, reports


@pytest.fixture(scope="module")
def star(spark):
    stores = spark.createDataFrame(
        [("W1", "Web Portal", None, "GB", 100), ("G1", "Local", "Leeds", "GB", 10),
         ("D1", "Local", "Bonn", "DE", 20), ("D2", "Kiosk", "Bonn", "DE", 5),
         ("U1", "Local", "Reno", "US", None)],
        "store_code string, store_type string, locality string, country_code string, staff_numbers int",
    )
    products = spark.createDataFrame(
        [("A", Decimal("10.00"), "Alpha", "toys"), ("B", Decimal("2.50"), "Beta", "diy")],
        "product_code string, product_price decimal(12,2), product_name string, category string",
    )
    times = spark.createDataFrame(
        [("t1", "2020", "1", "1", "10:00:00", "Morning"), ("t2", "2020", "1", "1", "12:00:00", "Midday"),
         ("t3", "2020", "2", "1", "10:00:00", "Morning"), ("t4", "2021", "1", "5", "09:30:00", "Morning")],
        "date_uuid string, year string, month string, day string, timestamp string, time_period string",
    )
    orders = spark.createDataFrame(
        [("t1", "A", "W1", 2), ("t1", "B", "G1", 4), ("t2", "A", "D1", 3), ("t3", "B", "D2", 8),
         ("t4", "A", "D1", 2), ("t2", "Z", "G1", 1)],
        "date_uuid string, product_code string, store_code string, product_quantity int",
    )
    return orders, products, stores, times


def values(df):
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()]


def test_stores_by_country(star):
    _, _, stores, _ = star
    assert sorted(values(reports.stores_by_country(stores))) == [("DE", 2), ("GB", 2), ("US", 1)]


def test_stores_by_locality_order(star):
    _, _, stores, _ = star
    assert values(reports.stores_by_locality(stores)) == [("Bonn", 2), (None, 1), ("Leeds", 1), ("Reno", 1)]


def test_sales_by_month(star):
    o, p, _, t = star
    assert values(reports.sales_by_month(o, p, t)) == [(80.0, "1"), (20.0, "2")]


def test_sales_by_channel(star):
    o, p, s, _ = star
    assert values(reports.sales_by_channel(o, p, s)) == [(4, 17, "Offline"), (1, 2, "Web")]


def test_sales_share_by_store_type(star):
    o, p, s, _ = star
    got = values(reports.sales_share_by_store_type(o, p, s))
    assert got == [("Local", 60.0, 60.0), ("Kiosk", 20.0, 20.0), ("Web Portal", 20.0, 20.0)]


def test_top_sales_months(star):
    o, p, _, t = star
    got = values(reports.top_sales_months(o, p, t))
    assert got == [(60.0, "2020", "1"), (20.0, "2020", "2"), (20.0, "2021", "1")]
    assert values(reports.top_sales_months(o, p, t, n=1)) == [(60.0, "2020", "1")]


def test_staff_by_country_puts_null_totals_first(star):
    _, _, s, _ = star
    assert values(reports.staff_by_country(s)) == [(None, "US"), (110, "GB"), (25, "DE")]


def test_country_sales_by_store_type(star):
    o, p, s, _ = star
    got = sorted(values(reports.country_sales_by_store_type(o, p, s)))
    assert got == [(20.0, "Kiosk", "DE"), (50.0, "Local", "DE")]
    both = values(reports.country_store_type_sales(o, p, s))
    assert sorted(r for r in both if r[2] == "DE") == got


def test_mean_sale_gap_by_year(star):
    o, _, _, t = star
    got = gaps.mean_sale_gap_by_year(o, t).collect()
    assert [r.year for r in got] == ["2021", "2020"]
    assert got[0].actual_time_taken is None
    assert got[1].actual_time_taken == dt.timedelta(seconds=669600)


def test_orphans_and_other_reports(star):
    o, p, s, t = star
    orphans = values(reports.orphan_order_lines(o, p, s, t))
    assert orphans == [("product", "Z", 1, 1)]
    assert values(reports.sales_by_category(o, p)) == [("toys", 70.0, 7), ("diy", 30.0, 12)]
    top = values(reports.top_products_by_revenue(o, p))
    assert top == [("A", "Alpha", 70.0, 7), ("B", "Beta", 30.0, 12)]
    by_year = values(reports.channel_sales_by_year(o, p, s, t))
    assert by_year == [("2020", "Offline", 3, 60.0), ("2020", "Web", 1, 20.0), ("2021", "Offline", 1, 20.0)]


def test_duplicate_dimension_keys_multiply_lines(spark, star):
    o, p, _, t = star
    doubled = p.unionByName(p.where(F.col("product_code") == "A"))
    assert values(reports.sales_by_month(o, doubled, t)) == [(150.0, "1"), (20.0, "2")]


def brute_force_next(spark, df):
    """The per-year window the distributed operator replaces."""
    w = Window.partitionBy("year").orderBy(F.col("date_time").asc_nulls_first(), "date_uuid")
    return df.select("date_uuid", "year", "date_time", F.lead("date_time").over(w).alias("next_date_time"))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_next_in_group_matches_window(spark, seed):
    rnd = random.Random(seed)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(400):
        year = rnd.choice(["2020", "2021", None])
        when = None if rnd.random() < 0.05 else base + dt.timedelta(minutes=rnd.randrange(0, 300))
        rows.append((f"u{i:04d}", year, when))
    keys = spark.createDataFrame(rows, "date_uuid string, year string, date_time timestamp_ntz")
    got = next_in_group(keys, "year", ["date_time", "date_uuid"], ["date_time"], num_ranges=7)
    mine = sorted(tuple(r) for r in got.select("date_uuid", "next_date_time").collect())
    want = sorted(tuple(r) for r in brute_force_next(spark, keys).select("date_uuid", "next_date_time").collect())
    assert mine == want


def test_expand_counts_spreads_large_counts(spark):
    df = spark.createDataFrame([("a", 5), ("b", 1), ("c", 23)], "k string, n long")
    out = expand_counts(df, "n", chunk=4)
    got = sorted((r["k"], r["__copy"]) for r in out.select("k", "__copy").collect())
    assert got == sorted([("a", i) for i in range(5)] + [("b", 0)] + [("c", i) for i in range(23)])


def test_next_sale_gap_matches_brute_force(spark):
    rnd = random.Random(7)
    times, orders = [], []
    for i in range(120):
        y = rnd.choice(["2019", "2020"])
        mo = str(rnd.randint(1, 12))
        d = str(rnd.randint(1, 31))  # some impossible dates give null instants
        ts = f"{rnd.randint(0, 23):02d}:{rnd.randint(0, 59):02d}:00"
        times.append((f"s{i}", y, mo, d, ts))
        for _ in range(rnd.randint(1, 4)):
            orders.append((f"s{i}",))
    orders.append(("missing",))
    t = spark.createDataFrame(times, "date_uuid string, year string, month string, day string, timestamp string")
    o = spark.createDataFrame(orders, "date_uuid string")
    got = gaps.next_sale_gap(o, t)
    inst = gaps.sale_instants(t)
    lines = o.join(inst, "date_uuid")
    want = brute_force_next(spark, lines).withColumn(
        "time_difference", F.col("next_date_time") - F.col("date_time")
    )
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)

    mean = {r.year: r.actual_time_taken for r in gaps.mean_sale_gap_by_year(o, t).collect()}
    diffs = {}
    for r in want.collect():
        if r.time_difference is not None:
            diffs.setdefault(r.year, []).append(r.time_difference)
    for y, ds in diffs.items():
        exact = sum(ds, dt.timedelta()) / len(ds)
        assert abs(mean[y] - exact) <= dt.timedelta(microseconds=1)

    med = {r.year: r for r in gaps.approx_median_sale_gap_by_year(o, t).collect()}
    for y, ds in diffs.items():
        secs = sorted(d.total_seconds() for d in ds)
        assert med[y].gaps == len(secs)
        middle = -(-len(secs) // 2)
        ranks = [i + 1 for i, v in enumerate(secs) if v == med[y].median_gap_seconds]
        assert ranks and min(abs(r - middle) for r in ranks) <= 0.01 * len(secs)


def test_results_do_not_depend_on_partition_counts(spark):
    rnd = random.Random(11)
    orders = [(f"t{rnd.randint(0, 40)}", rnd.choice("ABC"), rnd.choice(["W1", "G1", "D1"]), rnd.randint(1, 9))
              for _ in range(500)]
    o = spark.createDataFrame(orders, "date_uuid string, product_code string, store_code string, product_quantity int")
    p = spark.createDataFrame([("A", Decimal("1.10")), ("B", Decimal("2.25")), ("C", Decimal("0.99"))],
                              "product_code string, product_price decimal(12,2)")
    s = spark.createDataFrame([("W1", "Web Portal", "GB"), ("G1", "Local", "GB"), ("D1", "Kiosk", "DE")],
                              "store_code string, store_type string, country_code string")
    t = spark.createDataFrame([(f"t{i}", str(2019 + i % 3), str(1 + i % 12), "1", "10:00:00") for i in range(41)],
                              "date_uuid string, year string, month string, day string, timestamp string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append((
                values(reports.monthly_sales(o.repartition(int(parts)), p, t)),
                values(reports.sales_share_by_store_type(o, p, s)),
                sorted(map(tuple, gaps.next_sale_gap(o, t).collect()), key=str),
            ))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
    shares = results[0][1]
    assert abs(sum(r[2] for r in shares) - 100.0) < 1e-9


def test_global_row_number_is_dense_and_ordered(spark):
    from starmart.operators.ordered import global_row_number

    rnd = random.Random(5)
    keys = rnd.sample(range(100000), 777)
    df = spark.createDataFrame([(k, f"v{k}") for k in keys], "k long, v string")
    got = sorted((r.k, r.row_number) for r in global_row_number(df, ["k"], num_ranges=9).collect())
    assert got == [(k, i) for i, k in enumerate(sorted(keys))]


def test_gaps_follow_a_replaced_star(spark, tmp_path):
    from starmart.sources.sink import read_table, replace_table

    def stored(minutes):
        sales = [(f"s{m}", "2020", "1", "1", f"10:{m:02d}:00") for m in range(minutes)]
        times = spark.createDataFrame(
            sales, "date_uuid string, year string, month string, day string, timestamp string"
        )
        replace_table(times, f"{tmp_path}/dim_date_times")
        replace_table(times.select("date_uuid"), f"{tmp_path}/orders_table")
        tables = [read_table(spark, f"{tmp_path}/{t}") for t in ("orders_table", "dim_date_times")]
        return gaps.next_sale_gap(*tables).count(), gaps.approx_median_sale_gap_by_year(*tables).first().gaps

    assert stored(5) == (5, 4)
    assert stored(20) == (20, 19)


@pytest.mark.parametrize("lines_per_sale", [1, 2])
def test_median_gap_is_exact_for_small_years(spark, lines_per_sale):
    times, orders = [], []
    for i, minute in enumerate([0, 3, 4, 10, 30, 31, 45]):
        times.append((f"s{i}", "2020", "1", "1", f"10:{minute:02d}:00"))
        orders += [(f"s{i}",)] * lines_per_sale
    t = spark.createDataFrame(times, "date_uuid string, year string, month string, day string, timestamp string")
    o = spark.createDataFrame(orders, "date_uuid string")
    row = gaps.approx_median_sale_gap_by_year(o, t).first()
    between = sorted([180.0, 60.0, 360.0, 1200.0, 60.0, 840.0])
    values = sorted(between + [0.0] * (7 * (lines_per_sale - 1)))
    assert row.gaps == len(values)
    assert row.median_gap_seconds == values[-(-len(values) // 2) - 1]


def test_median_gap_for_single_sale_years(spark):
    t = spark.createDataFrame(
        [("a", "2019", "1", "1", "10:00:00"), ("b", "2020", "1", "1", "10:00:00")],
        "date_uuid string, year string, month string, day string, timestamp string",
    )
    o = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "date_uuid string")
    rows = {r.year: (r.gaps, r.median_gap_seconds) for r in gaps.approx_median_sale_gap_by_year(o, t).collect()}
    assert rows == {"2019": (2, 0.0)}
    means = {r.year: r.actual_time_taken for r in gaps.mean_sale_gap_by_year(o, t).collect()}
    assert means == {"2019": dt.timedelta(0), "2020": None}

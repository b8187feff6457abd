"""Keeping a stored star right: releases, keys, refreshes, rejected rows and whole sources."""

from __future__ import annotations

from collections import Counter
import hmac
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from starmart import runtime
from starmart.operators import tables
from starmart.plans import jobs, keys, loads, refresh, releases, share
from starmart.plans import duckdb_sql as sql
from starmart.sources.raw import read_raw
from tests.conftest import assert_same_rows, data_dir, duck, rows_of


@pytest.fixture
def star_dir(spark, tmp_path):
    jobs.run_build_star(spark, data_dir("odd"), str(tmp_path))
    return str(tmp_path)


def test_reports_see_the_old_star_until_the_new_one_is_released(spark, star_dir):
    before = jobs.run_sales_by_channel(spark, star_dir).collect()
    stored = releases.read_release(spark, star_dir)
    half = {"orders_table": stored["orders_table"].limit(5), "dim_products": stored["dim_products"].limit(0)}
    versions = releases.write_tables(half, star_dir)
    assert jobs.run_sales_by_channel(spark, star_dir).collect() == before
    releases.publish(spark, star_dir, {**releases.released(spark, star_dir), **versions})
    assert jobs.run_sales_by_channel(spark, star_dir).collect() == []


def test_a_source_table_is_staged_once_on_its_way_into_the_star(spark, tmp_path, monkeypatch):
    source, star, labels, stage = str(tmp_path / "source"), str(tmp_path / "star"), [], runtime.stage
    os.symlink(data_dir("odd"), source)
    monkeypatch.setattr(runtime, "stage", lambda df, label: labels.append(label) or stage(df, label))
    monkeypatch.setattr(tables, "fill_counts", lambda df: pytest.fail("a scan of its own to count filled cells"))
    jobs.run_build_star(spark, source, star)
    assert len(labels) == len(loads.LOADS)
    assert all(tuple(r)[2:4] == (0, 0) for r in jobs.run_refresh_star(spark, source, star).collect())
    assert len(labels) == len(loads.LOADS)


def test_loading_one_table_replaces_it_in_the_star(spark, star_dir):
    jobs.run_load_dim_products(spark, data_dir("sf0.001"), star_dir)
    stored = releases.read_release(spark, star_dir)
    assert set(stored) == set(loads.LOADS)
    assert stored["dim_products"].count() == jobs.run_clean_products(spark, data_dir("sf0.001")).count()


def test_keys_are_unique_afterwards_and_nothing_is_lost(spark, star_dir):
    before = releases.read_release(spark, star_dir)
    result = rows_of(jobs.run_add_primary_keys(spark, star_dir).collect())
    assert_same_rows(result, rows_of(duck("odd").execute(sql.ADD_PRIMARY_KEYS).fetchall()))
    assert jobs.run_check_primary_keys(spark, star_dir).isEmpty()
    after = releases.read_release(spark, star_dir)
    aside = after[keys.SET_ASIDE].collect()
    for name, _, _, kept, set_aside in result:
        assert after[name].count() == kept and sum(r.table_name == name for r in aside) == set_aside
        assert after[name].subtract(before[name]).isEmpty()
    again = jobs.run_add_primary_keys(spark, star_dir).collect()
    assert all(r.copies == 0 and r.set_aside == 0 and r.rows == r.kept for r in again)
    assert releases.read_release(spark, star_dir)[keys.SET_ASIDE].count() == len(aside)


def test_only_rows_that_share_a_key_or_lack_one_are_copied_and_compared(spark, tmp_path, monkeypatch):
    star, schema, staged = str(tmp_path), "{} string, v string", Counter()
    own = [(f"own-{i}", None if i % 2 else "x") for i in range(500)]
    others = [("a", "x"), ("a", "x"), ("b", "x"), ("b", None), ("", None), ("", None), (None, "x"), (None, "x"), (None, None)]
    held = dict.fromkeys((name for name, key in loads.STAR_KEYS.items() if key), own + others)
    held |= {"dim_users": [], "dim_products": own, "dim_store_details": [(None, None)]}
    dims = {name: spark.createDataFrame(rows, schema.format(loads.STAR_KEYS[name])) for name, rows in held.items()}
    releases.publish(spark, star, releases.write_tables(dims, star))

    def noted(df, label):
        out = runtime.stage(df, label)
        staged["rows"] += out.where(F.col(out.columns[0]).cast("string").startswith("own-")).count()
        return out

    monkeypatch.setattr(keys, "stage", noted)
    found = {r.table_name: tuple(r)[1:] for r in keys.add_primary_keys(spark, star).collect()}
    assert staged["rows"] == 0
    assert found == {
        "dim_date_times": (509, 3, 503, 3), "dim_card_details": (509, 3, 503, 3), "dim_users": (0, 0, 0, 0),
        "dim_products": (500, 0, 500, 0), "dim_store_details": (1, 0, 0, 1),
    }
    kept = releases.read_release(spark, star)["dim_date_times"]
    assert Counter(map(tuple, kept.collect())) == Counter([*own, ("a", "x"), ("b", "x"), ("", None)])


def test_the_fullest_row_of_a_key_stays_whole(spark):
    rows = [("a", None, 2), ("a", "x", 3), ("a", "x", 4), ("", None, None), (None, "y", 1)]
    df = spark.createDataFrame(rows, "k string, v string, `n.1` int")
    assert sorted(map(tuple, keys.one_row_per_key(df, "k").collect())) == [("", None, None), ("a", "x", 3)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rejected_and_loaded_rows_make_up_the_source(spark, scale):
    rejected = jobs.run_rejected_rows(spark, data_dir(scale))
    assert_same_rows(rows_of(rejected.collect()), rows_of(duck(scale).execute(sql.REJECTED_ROWS).fetchall()))
    count = Counter(r.source_table for r in rejected.collect())
    for table in ("dim_users", "dim_products", "dim_date_times"):
        raw = loads.LOADS[table][0]
        kept = jobs.cleaned_table(spark, data_dir(scale), table).count()
        assert count[raw] + kept == jobs.distinct_raw(spark, data_dir(scale), raw).count()


def test_refresh_counts_copies_one_by_one(spark, tmp_path):
    star, schema = str(tmp_path), "k string, v int"
    old = {"one": spark.createDataFrame([("a", 1), ("a", 1), (None, None), ("b", 2)], schema)}
    new = {"one": spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), (None, None), ("b", 3)], schema)}
    releases.publish(spark, star, releases.write_tables(old, star))
    assert refresh.refresh_star(spark, new, star).collect() == [("one", 4, 2, 1, 5)]
    assert refresh.refresh_star(spark, new, star).collect() == [("one", 5, 0, 0, 5)]
    assert releases.read_release(spark, star)["one"].count() == 5
    wider = {"one": new["one"].withColumn("w", F.lit(None).cast("int"))}
    assert refresh.refresh_star(spark, wider, star).collect() == [("one", 5, 0, 0, 5)]


def test_shared_star_answers_alike_and_names_nobody(spark, star_dir, tmp_path_factory):
    copy, secret = str(tmp_path_factory.mktemp("copy")), b"made up for the test" * 5
    orders = share.share_star(spark, star_dir, copy, secret)
    own = releases.read_release(spark, star_dir)

    def key(value):
        return None if value is None else hmac.new(secret, value.encode(), "sha256").hexdigest()

    rows = [(r.date_uuid, key(r.user_uuid), key(r.card_number), r.store_code, r.product_code, r.product_quantity)
            for r in own["orders_table"].collect()]
    columns = ["date_uuid", "buyer_key", "card_key", "store_code", "product_code", "product_quantity"]
    assert Counter(map(tuple, orders.select(columns).collect())) == Counter(rows)
    shared = releases.read_release(spark, copy)
    assert set(shared["dim_users"].columns) == {"buyer_key", "country", "country_code", "join_date"}
    assert "expiry_date" not in shared["dim_card_details"].columns
    for dim, old, new in (("dim_users", "user_uuid", "buyer_key"), ("dim_card_details", "card_number", "card_key")):
        assert orders.join(shared[dim], new).count() == own["orders_table"].join(own[dim], old).count()
    for job in (jobs.run_sales_by_month, jobs.run_sales_share_by_store_type):
        assert job(spark, copy).collect() == job(spark, star_dir).collect()


def test_compared_rows_are_shuffled_as_hashes(spark, capsys):
    old = spark.createDataFrame([("a", None), (None, "a"), ("b", "b")], "k string, v string")
    new = spark.createDataFrame([(None, "a"), (None, "a"), ("b", "b")], "k string, v string")
    counts = refresh.compared_rows(old, new)
    assert sorted((r.copies_before, r.copies_after) for r in counts.collect()) == [(1, 0), (1, 1), (1, 2)]
    counts.explain()
    moved = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert moved and all("hash_1" in line or "_groupingexpression" in line for line in moved)

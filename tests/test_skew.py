"""Hot keys: one sale holding a third of all lines must give whole, exact results."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators.ordered import expand_counts
from starmart.plans import gaps, reports


def skewed_star(spark, lines=3000):
    hot = lines // 3
    orders = [("hot", "P1", "S1", 1)] * hot
    orders += [(f"s{i % 500}", f"P{i % 7}", f"S{i % 3}", 2) for i in range(lines - hot)]
    o = spark.createDataFrame(orders, "date_uuid string, product_code string, store_code string, product_quantity int")
    p = spark.createDataFrame([(f"P{i}", Decimal(i + 1)) for i in range(7)], "product_code string, product_price decimal(12,2)")
    times = [("hot", "2020", "6", "1", "12:00:00", "Midday")]
    times += [(f"s{i}", "2020", str(1 + i % 12), str(1 + i % 28), f"{i % 24:02d}:00:00", "Morning") for i in range(500)]
    t = spark.createDataFrame(times, "date_uuid string, year string, month string, day string, timestamp string, time_period string")
    return o, p, t


def test_hot_sale_keeps_every_line(spark):
    o, p, t = skewed_star(spark)
    got = gaps.next_sale_gap(o, t)
    assert got.count() == 3000
    lines = o.join(gaps.sale_instants(t), "date_uuid")
    w = Window.partitionBy("year").orderBy(F.col("date_time").asc_nulls_first(), "date_uuid")
    want = lines.select("date_uuid", "year", "date_time", F.lead("date_time").over(w).alias("next_date_time"))
    want = want.withColumn("time_difference", F.col("next_date_time") - F.col("date_time"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_hot_sale_revenue_is_exact(spark):
    o, p, t = skewed_star(spark)
    got = {r.month: r.total_sales for r in reports.sales_by_month(o, p, t).collect()}
    rows = o.join(p, "product_code").join(t, "date_uuid").select(
        "month", (F.col("product_quantity") * F.col("product_price")).alias("rev")
    )
    want = {r.month: r.s for r in rows.groupBy("month").agg(F.sum("rev").alias("s")).collect()}
    assert got == want


def test_large_counts_are_spread_over_tasks(spark):
    df = spark.createDataFrame([("hot", 1000), ("cold", 3)], "k string, n long")
    out = expand_counts(df, "n", chunk=50)
    per_task = out.where(F.col("k") == "hot").groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert sum(r["count"] for r in per_task) == 1000
    assert len(per_task) > 1

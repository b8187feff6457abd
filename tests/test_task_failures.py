"""Jobs give exact results when tasks fail and are retried.

Runs in its own Spark application (local mode with task retries), where the
first attempt of every even-numbered task of the order scan fails on purpose.
"""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import textwrap

SCRIPT = textwrap.dedent(
    """
    import sys, tempfile
    from pyspark import TaskContext
    from pyspark.sql import SparkSession, Window
    from pyspark.sql import functions as F

    spark = (SparkSession.builder.master("local[4,3]")
             .config("spark.sql.shuffle.partitions", "6")
             .config("spark.ui.enabled", "false").getOrCreate())
    spark.sparkContext.setLogLevel("OFF")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    from starmart.plans import gaps, loads, reports
    from starmart.sources.raw import read_raw

    src = sys.argv[1]

    def flaky(batches):
        ctx = TaskContext.get()
        if ctx.attemptNumber() == 0 and ctx.partitionId() % 2 == 0:
            raise RuntimeError("failure injected by the test")
        yield from batches

    raw = read_raw(spark, src, "order_lines").repartition(6)
    orders = loads.clean_orders(raw.mapInPandas(flaky, raw.schema))
    times = loads.clean_sale_times(read_raw(spark, src, "sale_times"))
    products = loads.clean_products(read_raw(spark, src, "product_records"))

    got = sorted(map(tuple, gaps.next_sale_gap(orders, times).collect()), key=str)
    lines = orders.join(gaps.sale_instants(times), "date_uuid")
    w = Window.partitionBy("year").orderBy(F.col("date_time").asc_nulls_first(), "date_uuid")
    want = lines.select("date_uuid", "year", "date_time", F.lead("date_time").over(w).alias("n"))
    want = want.select("date_uuid", "year", "date_time", "n", (F.col("n") - F.col("date_time")))
    assert got == sorted(map(tuple, want.collect()), key=str), "next gap differs"

    month = {r.month: r.total_sales for r in reports.sales_by_month(orders, products, times).collect()}
    rows = orders.join(products, "product_code").join(times, "date_uuid")
    plain = rows.groupBy("month").agg(F.sum(F.col("product_quantity") * F.col("product_price")).alias("s"))
    assert month == {r.month: r.s for r in plain.collect()}, "revenue differs"
    print("exact after retries")
    """
)


def test_results_are_exact_when_tasks_are_retried():
    script = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "retries.py")
    with open(script, "w") as f:
        f.write(SCRIPT)
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ)
    env["PYTHONPATH"] = repo + os.pathsep + env.get("PYTHONPATH", "")
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    done = subprocess.run(
        [sys.executable, script, src], env=env, capture_output=True, text=True, timeout=900
    )
    assert done.returncode == 0, done.stderr[-3000:]
    assert "exact after retries" in done.stdout

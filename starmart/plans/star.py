"""The star build and its checks: key violations, type losses and source profiles."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.text import is_junk, strip_text
from starmart.operators.tables import (
    FILL_THRESHOLD,
    INDEX_COLUMNS,
    col,
    distinct_rows,
    present,
)
from starmart.plans import releases
from starmart.plans.loads import LOADS, PRE, STAR_KEYS, TYPED_COLUMNS
from starmart.runtime import made_here, note_made
from starmart.sources.raw import read_raw

# Raw tables the star is built from, in load order.
RAW_TABLES = (
    "order_lines", "sale_times", "user_records", "card_records", "store_details",
    "product_records",
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def key_violations(df: DataFrame, key: str | None) -> DataFrame:
    """Key values that are null or held by two or more rows, with their row counts."""
    if key is None:
        return df.sparkSession.createDataFrame([], "key_value string, row_count bigint")
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col(key).isNull() | (F.col("row_count") >= 2))
        .select(F.col(key).cast("string").alias("key_value"), "row_count")
    )


def check_primary_keys(dims: Mapping[str, DataFrame]) -> DataFrame:
    """Per dimension, every key value that is null or not unique, with its row count.

    Keys compare as exact text. Dimensions without violations give no rows.
    """
    parts = [
        key_violations(df, STAR_KEYS[name]).select(
            F.lit(name).alias("table_name"), "key_value", "row_count"
        )
        for name, df in dims.items()
        if STAR_KEYS.get(name)
    ]
    return _union(parts)


def table_summary(name: str, df: DataFrame) -> DataFrame:
    """One row: table name, its row count and the rows whose key is null or shared."""
    key = STAR_KEYS.get(name)
    if key is None:
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.lit(0).cast("bigint").alias("key_violations"),
        )
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    bad = F.col(key).isNull() | (F.col("n") >= 2)
    return per_key.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(bad, F.col("n"))), F.lit(0)).cast("bigint").alias("key_violations"),
    )


def store_table(cleaned: DataFrame, table: str, target_dir: str) -> DataFrame:
    """Store one cleaned star table in ``target_dir``; return it read back.

    If ``target_dir`` holds a released star, the table replaces the star's.
    """
    spark = cleaned.sparkSession
    version = releases.write_tables({table: cleaned}, target_dir)
    others = releases.released(spark, target_dir)
    if others:
        releases.publish(spark, target_dir, {**others, **version})
    return spark.read.parquet(f"{target_dir.rstrip('/')}/{table}/{version[table]}")


def build_star(
    cleaned: Mapping[str, DataFrame], target_dir: str
) -> DataFrame:
    """Store all six cleaned star tables, register them, and check their keys.

    Every table is written whole as a new version, and reports see all six
    at once when the last is stored; a rerun after a stop starts clean. The
    tables are also registered as temporary views under their names. Returns
    one row per table: its row count and the number of rows whose key is null
    or shared. The summary is computed before returning, so it stays valid
    when a later run replaces the tables.
    """
    spark = next(iter(cleaned.values())).sparkSession
    releases.publish(spark, target_dir, releases.write_tables({t: cleaned[t] for t in LOADS}, target_dir))
    stored = releases.read_release(spark, target_dir)
    for table, df in stored.items():
        df.createOrReplaceTempView(table)
    rows = _union([table_summary(t, stored[t]) for t in LOADS]).collect()
    return spark.createDataFrame(rows, "table_name string, rows bigint, key_violations bigint")


# Tables bucketed on the sale key, so the fact and the sale times join, and
# the fact is summed per sale, without a shuffle.
BUCKET_KEYS = {"orders_table": "date_uuid", "dim_date_times": "date_uuid"}


def store_bucketed_star(
    cleaned: Mapping[str, DataFrame],
    database: str,
    location: str,
    buckets: int | None = None,
    replace_existing: bool = False,
) -> dict[str, DataFrame]:
    """Store the star as catalog tables ``database.<table>`` under ``location``.

    The fact and the sale times are bucketed and sorted by ``date_uuid`` into
    ``buckets`` buckets (by default the shuffle partition count). Rows are
    hash-partitioned on the key before writing, which is the bucketing hash,
    so each bucket is one file. Reports reading these tables through the
    catalog then sum lines per sale and join them to the sale times with
    no exchange on either side. A table this process stored is replaced;
    older data under ``location`` only with ``replace_existing``.
    """
    first = next(iter(cleaned.values()))
    spark = first.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    out = {}
    for table in LOADS:
        df = cleaned[table]
        path = f"{location.rstrip('/')}/{table}"
        name = f"{database}.{table}"
        mode = "overwrite" if (replace_existing or made_here(path)) else "errorifexists"
        key = BUCKET_KEYS.get(table)
        if key is not None:
            writer = df.repartition(n, key).write.bucketBy(n, key).sortBy(key)
        else:
            writer = df.write
        writer.mode(mode).option("path", path).saveAsTable(name)
        note_made(path)
        out[table] = spark.table(name)
    return out


def read_star(spark: SparkSession, star_dir: str) -> dict[str, DataFrame]:
    """The six stored star tables under ``star_dir``, by table name.

    Reports take these DataFrames directly, so a star built once serves any
    number of reports without cleaning the sources again.
    """
    stored = releases.read_release(spark, star_dir)
    if not stored:
        raise FileNotFoundError(f"no finished star at {star_dir}")
    return {table: stored[table] for table in LOADS}


def type_losses(audited: Mapping[str, DataFrame]) -> DataFrame:
    """Per typed column of the audited cleaned tables, the rows that lost their value.

    ``audited`` maps a star table name to its cleaned table carrying the
    ``__pre__`` value of each typed column. A value is lost when it was
    non-null just before its typing rule and is null after it.
    """
    parts = []
    for table, columns in TYPED_COLUMNS.items():
        aggs = [F.count(F.lit(1)).alias("rows")] + [
            F.count_if(col(PRE + c).isNotNull() & col(c).isNull()).alias(f"f{i}")
            for i, (c, _t) in enumerate(columns)
        ]
        counted = audited[table].agg(*aggs)
        rows = F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(t).alias("target_type"),
                F.col(f"f{i}").cast("bigint").alias("failed"),
            )
            for i, (c, t) in enumerate(columns)
        ])
        parts.append(
            counted.select(F.col("rows"), F.explode(rows).alias("r")).select(
                F.lit(table).alias("table_name"),
                F.col("r.column_name").alias("column_name"),
                F.col("r.target_type").alias("target_type"),
                F.col("rows").cast("bigint").alias("rows"),
                F.col("r.failed").alias("failed"),
            )
        )
    return _union(parts)


def conform_types(spark: SparkSession, source_dir: str, stage: bool = True) -> DataFrame:
    """Per typed star column, the rows whose value was lost by its typing rule.

    Runs each load with its pre-typing values kept. Rows that a load drops
    do not count.
    """
    audited = {
        table: LOADS[table][1](read_raw(spark, source_dir, LOADS[table][0]), stage=stage, audit=True)
        for table in TYPED_COLUMNS
    }
    return type_losses(audited)


def _per_column_rows(table: str, df: DataFrame, measures: dict[str, callable]) -> DataFrame:
    """One aggregate over ``df``, unpivoted to one row per column of ``df``."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, name in enumerate(df.columns):
        for m, fn in measures.items():
            aggs.append(fn(df, name).alias(f"__{m}{i}"))
    counted = df.agg(*aggs)
    cells = F.array(*[
        F.struct(
            F.lit(name).alias("column_name"),
            *[F.col(f"__{m}{i}").cast("bigint").alias(m) for m in measures],
        )
        for i, name in enumerate(df.columns)
    ])
    return counted.select(F.col("__rows").cast("bigint").alias("rows"), F.explode(cells).alias("c")).select(
        F.lit(table).alias("table_name"), F.col("c.column_name").alias("column_name"), "rows",
        *[F.col(f"c.{m}").alias(m) for m in measures],
    )


def profile_distinct(
    distinct: Mapping[str, DataFrame],
    fraction: float = FILL_THRESHOLD,
    index_columns=INDEX_COLUMNS,
) -> DataFrame:
    """Fill profile of tables whose repeats and empty rows are already removed.

    One row per table and column: rows, filled cells (NaN is not filled,
    text such as ``NULL`` is), and whether the generic clean keeps the
    column under the same fill threshold and index-column rule.
    """
    frac = Fraction(str(fraction))
    parts = []
    for table, df in distinct.items():
        prof = _per_column_rows(table, df, {"non_null": lambda d, n: F.count_if(present(d, n))})
        need = F.expr(f"rows * {frac.numerator} div {frac.denominator}")
        kept = (F.col("non_null") >= need) & ~F.col("column_name").isin(list(index_columns))
        parts.append(prof.select("table_name", "column_name", "rows", "non_null", kept.alias("kept")))
    return _union(parts)


def column_profile(
    spark: SparkSession,
    source_dir: str,
    tables=RAW_TABLES,
    fraction: float = FILL_THRESHOLD,
    index_columns=INDEX_COLUMNS,
) -> DataFrame:
    """Fill profile of every raw column and whether the generic clean keeps it.

    Rows are counted after repeats are kept once and empty rows removed, as
    in the generic clean; ``kept`` applies the same fill threshold and
    index-column rule, so kept columns are exactly those it returns.
    """
    distinct = {t: distinct_rows(read_raw(spark, source_dir, t)) for t in tables}
    return profile_distinct(distinct, fraction, index_columns)


def junk_value_report(spark: SparkSession, source_dir: str, tables=RAW_TABLES) -> DataFrame:
    """Per raw text column: filled values, values the junk rule erases, blank values.

    All rows count, repeats included. Integer and double columns are left out.
    """
    parts = []
    for table in tables:
        raw = read_raw(spark, source_dir, table)
        text_cols = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)]
        df = raw.select(*[col(c) for c in text_cols])
        prof = _per_column_rows(table, df, {
            "non_null": lambda d, n: F.count(col(n)),
            "junk": lambda d, n: F.count_if(col(n).isNotNull() & is_junk(strip_text(col(n)))),
            "blank": lambda d, n: F.count_if(strip_text(col(n)) == F.lit("")),
        })
        parts.append(prof.select("table_name", "column_name", "non_null", "junk", "blank"))
    return _union(parts)

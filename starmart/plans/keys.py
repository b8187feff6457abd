"""Gives the dimensions of a stored star real primary keys.

A key that stands on two rows of a dimension makes every order line with that
key count twice. One whole row stays for each key; the others are set aside in
a table of their own, so that nothing is lost and their owners can be asked.
"""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.tables import col, drop_duplicate_rows, mark_members
from starmart.plans import releases
from starmart.plans.loads import STAR_KEYS
from starmart.runtime import stage

# Rows set aside, as part of the release that lacks them.
SET_ASIDE = "rows_set_aside"


def one_row_per_key(rows: DataFrame, key: str) -> DataFrame:
    """One whole row for each value of ``key`` that isn't null.

    Of several rows the one with the fewest nulls stays, then the one whose
    values are smallest, so equal tables keep equal rows. ``rows`` holds no
    row twice. Each task keeps one row per key before anything is shuffled.
    """
    others = [c for c in rows.columns if c != key]
    nulls = sum((col(c).isNull().cast("int") for c in others), F.lit(0))
    packed = F.struct(nulls.alias("nulls"), F.struct(*map(col, others)).alias("row") if others else F.lit(0).alias("row"))
    best = rows.where(col(key).isNotNull()).groupBy(col(key)).agg(F.min(packed).alias("best"))
    return best.select(*[col(c) if c == key else F.col("best.row")[c].alias(c) for c in rows.columns])


def add_primary_keys(spark: SparkSession, star_dir: str) -> DataFrame:
    """Release the star with unique, non-null keys in every dimension.

    Rows set aside are kept with their dimension's name and as JSON; those
    of earlier runs on the same star stay listed. Returns per dimension its
    ``rows`` before, ``copies`` removed, rows ``kept`` and rows ``set_aside``.
    Until the last table is written, reports read the star as it was.
    """
    stored = releases.read_release(spark, star_dir)
    if not stored:
        raise FileNotFoundError(f"no finished star at {star_dir}")
    dimensions = [name for name, key in STAR_KEYS.items() if key is not None]

    def split(name: str) -> tuple[DataFrame, dict[str, DataFrame]]:
        """Rows with a key of their own, and stored apart the few others: all, distinct and best ones.

        Equal rows share their key, so only the others can hold copies. To
        find them, only the key column is read.
        """
        rows, key = stored[name], col(STAR_KEYS[name])
        hashes = rows.groupBy(F.xxhash64(key).alias("key_hash")).count()
        shared = stage(hashes.where("count > 1").select("key_hash"), "shared")
        marked = mark_members(rows, F.xxhash64(key), shared, "__shared")
        doubtful = F.col("__shared") | key.isNull()
        others = stage(marked.where(doubtful).drop("__shared"), "doubtful")
        distinct = stage(drop_duplicate_rows(others), "distinct")
        best = stage(one_row_per_key(distinct, STAR_KEYS[name]), "kept")
        return marked.where(~doubtful).drop("__shared"), {"all": others, "distinct": distinct, "best": best}

    with ThreadPoolExecutor(max_workers=len(dimensions)) as pool:
        parts = dict(zip(dimensions, pool.map(split, dimensions)))
    schema = "table_name string, key_value string, row string"
    aside = stored.get(SET_ASIDE, spark.createDataFrame([], schema))
    for name, (_, others) in parts.items():
        left = others["distinct"].subtract(others["best"])
        whole = F.to_json(F.struct(*map(col, left.columns)), {"ignoreNullFields": "false"})
        aside = aside.union(left.select(F.lit(name), col(STAR_KEYS[name]).cast("string"), whole))
    tables = {name: own.union(others["best"]) for name, (own, others) in parts.items()}
    tables[SET_ASIDE] = aside.distinct()
    versions = releases.write_tables(tables, star_dir)

    frames = [(name, part, df) for name, (_, others) in parts.items() for part, df in others.items()]
    frames += [(name, "kept", spark.read.parquet(f"{star_dir.rstrip('/')}/{name}/{versions[name]}")) for name in parts]
    parts_of_rows = [df.select(F.lit(name).alias("name"), F.lit(part).alias("part")) for name, part, df in frames]
    counts = reduce(DataFrame.union, parts_of_rows).groupBy("name", "part").count().collect()
    n = Counter({(r["name"], r["part"]): r["count"] for r in counts})
    rows = []
    for name in dimensions:
        others, distinct, best, kept = (n[name, part] for part in ("all", "distinct", "best", "kept"))
        rows.append((name, kept - best + others, others - distinct, kept, distinct - best))
    releases.publish(spark, star_dir, {**releases.released(spark, star_dir), **versions})
    return spark.createDataFrame(
        rows, "table_name string, rows bigint, copies bigint, kept bigint, set_aside bigint"
    )

"""Which stored versions of the star tables belong together.

A star is stored table by table, so while it is rebuilt its folder holds old
and new tables side by side. A release is a small table that names one version
of every star table. It is written after all of them, and reports read only the
versions that the newest release names: the old star or the new one, never a
mix. A rebuild that stops halfway changes nothing.

One process at a time may write to a star.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.sink import latest_version, read_table, replace_table, write_version

RELEASES = "releases"


def write_tables(tables: Mapping[str, DataFrame], star_dir: str) -> dict[str, str]:
    """Write a new version of each table, side by side; return the versions' names.

    Nobody reads them before ``publish`` names them.
    """
    root = star_dir.rstrip("/")
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        paths = pool.map(lambda name: write_version(tables[name], f"{root}/{name}"), tables)
        return {name: path.rsplit("/", 1)[1] for name, path in zip(tables, paths)}


def released(spark: SparkSession, star_dir: str) -> dict[str, str]:
    """The version of each table in the newest release; empty if there is none."""
    record = f"{star_dir.rstrip('/')}/{RELEASES}"
    if latest_version(spark, record) is None:
        return {}
    return {row["table_name"]: row["version"] for row in read_table(spark, record).collect()}


def publish(spark: SparkSession, star_dir: str, versions: Mapping[str, str]) -> None:
    """Make ``versions`` the tables that reports read from now on, all at once."""
    rows = spark.createDataFrame(sorted(versions.items()), "table_name string, version string")
    replace_table(rows.coalesce(1), f"{star_dir.rstrip('/')}/{RELEASES}")


def read_release(spark: SparkSession, star_dir: str) -> dict[str, DataFrame]:
    """The tables of the newest release, by name; empty if there is none."""
    root = star_dir.rstrip("/")
    return {
        name: spark.read.parquet(f"{root}/{name}/{version}")
        for name, version in released(spark, star_dir).items()
    }

"""Table sink: store a DataFrame under a name, replacing what was there.

Stored tables have exactly the DataFrame's columns, names, types and
values; Spark never adds an index column. Every write goes to a new
``version-`` folder under the table's path, and readers take the newest one
whose write finished. So any process can replace a table, a stopped write
changes nothing, running readers keep their files, and no folder is ever
deleted: whoever owns the path removes old versions.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and were written to the end."""
    glob = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    system = glob.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getParent().toString() for f in system.globStatus(glob) or ()]


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest finished version of the table at ``path``, if any."""
    return max(finished_folders(spark, f"{path.rstrip('/')}/version-*"), default=None)


def write_version(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of the table at ``path``; return the version's folder.

    The write runs in parallel, one file per partition.
    """
    version = f"{path.rstrip('/')}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.format(fmt)
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    writer.save(version)
    return version


def replace_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Store ``df`` as the table at ``path`` and return the stored table read back."""
    return df.sparkSession.read.format(fmt).load(write_version(df, path, fmt))


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The newest finished version of the table at ``path``."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no finished table at {path}")
    return spark.read.format(fmt).load(version)


def replace_catalog_table(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the managed catalog table ``name``; return the table.

    The catalog owns a managed table's storage and replaces it.
    """
    df.write.mode("overwrite").saveAsTable(name)
    return df.sparkSession.table(name)


def replace_jdbc_table(
    df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
    num_partitions: int | None = None,
) -> None:
    """Create or replace a database table over JDBC, writing partitions in parallel.

    Connection settings (user, password, driver) come in ``properties``;
    nothing about the connection is stored in code.
    """
    out = df if num_partitions is None else df.repartition(num_partitions)
    out.write.mode("overwrite").jdbc(url, table, properties=dict(properties or {}))

"""Intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart import runtime

# Deletes a query's shuffle files as soon as the query ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    The written table replaces the shuffles that made it, so their files are
    deleted at once: text corpora would otherwise fill the executors' disks
    with several copies of themselves.
    """
    conf = df.sparkSession.conf
    before = conf.get(_CLEANUP, "false")
    conf.set(_CLEANUP, "true")
    try:
        return runtime.stage(df, label)
    finally:
        conf.set(_CLEANUP, before)

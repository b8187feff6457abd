"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.staging import stage


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every id that has a link.

    ``links`` has two columns of ids. Returns ``id`` and ``component_id``.
    Alternates large-star and small-star steps (Kiveris et al., 2014): each
    step hangs neighbours under the smallest id seen so far, so the links
    never outnumber the first table's and the number of steps grows with the
    logarithm of the component size. Every step is written to the shared
    work folder, so a lost executor costs a re-read. Nulls and self-links
    are ignored.
    """
    a, b = links.columns[:2]
    pairs = links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("id"), F.least(a, b).alias("low")
    )
    pairs = stage(pairs.distinct(), "links")
    mark = _mark(pairs)
    while mark[0]:
        pairs = stage(_small_star(_large_star(pairs)), "links")
        last, mark = mark, _mark(pairs)
        if mark == last:
            break
    members = pairs.select("id", F.col("low").alias("component_id"))
    tops = pairs.select(F.col("low").alias("id"), F.col("low").alias("component_id"))
    return members.union(tops.distinct())


def _mark(pairs: DataFrame) -> tuple:
    """Row count and a sum of row hashes, to tell when a step changed nothing."""
    row = pairs.agg(
        F.count("*"), F.sum(F.xxhash64("id", "low").cast("decimal(20,0)"))
    ).first()
    return tuple(row)


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.union(pairs.select("low", "id"))
    lowest = both.groupBy("id").agg(F.min("low").alias("to"))
    return (
        both.join(lowest, "id")
        .where(F.col("low") > F.col("id"))
        .select(F.col("low").alias("id"), F.least("id", "to").alias("low"))
        .distinct()
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    lowest = pairs.groupBy("id").agg(F.min("low").alias("to"))
    moved = pairs.join(lowest, "id").where(F.col("low") != F.col("to")).select(
        F.col("low").alias("id"), F.col("to").alias("low")
    )
    return moved.union(lowest.select("id", F.col("to").alias("low"))).distinct()

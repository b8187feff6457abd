"""Positions of rows in tables and groups that may be very large."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.staging import stage


def position_in_group(
    df: DataFrame, group: str, part: Column, order: Sequence[str], name: str
) -> DataFrame:
    """Number the rows of each ``group`` 0, 1, 2, ... in column ``name``.

    Rows are ordered by ``part``, an integer that deals a group over tasks,
    and then by ``order``. Only the row count of each part is summed over a
    group, so no task ever sees a whole group.
    """
    dealt = df.withColumn("__part", part)
    sizes = dealt.groupBy(group, "__part").agg(F.count("*").alias("__size"))
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        group, "__part", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset")
    )
    own = Window.partitionBy(group, "__part").orderBy(*order)
    return (
        dealt.withColumn("__at", F.row_number().over(own) - 1)
        .join(offsets, [group, "__part"])
        .select(*df.columns, (F.col("__offset") + F.col("__at")).cast("long").alias(name))
    )


def with_row_key(df: DataFrame, id_col: str, text_col: str, name: str) -> DataFrame:
    """Give every row a number of its own in column ``name``, and write the table.

    Numbers ascend with the id, rows without one come last, and rows with
    equal ids follow each other by a hash of their text. Numbers have gaps.
    Both columns may be fields of a struct.
    """
    # The last key only spreads equal rows over tasks.
    keyed = df.withColumns({"__text": F.xxhash64(text_col), "__copy": F.monotonically_increasing_id()})
    order = [F.col(id_col).asc_nulls_last(), F.col("__text"), F.col("__copy")]
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = keyed.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
    return stage(ranged.select(*df.columns, F.monotonically_increasing_id().alias(name)), "row-keys")

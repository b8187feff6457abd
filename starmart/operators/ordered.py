"""Ordered operators that stay distributed when one group is very large.

``LEAD(x) OVER (PARTITION BY g ORDER BY o)`` makes Spark sort every group in
a single task. When a group is a whole year of sales, that task holds a
large share of the table. ``next_in_group`` computes the same "value of the
following row" by range-partitioning on the full sort key instead: each
range is sorted by its own task, and only one boundary row per range is
exchanged to stitch neighbouring ranges together. The range assignment is
written once to the shared work folder, which also cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart import runtime


def next_in_group(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    carry: Sequence[str],
    num_ranges: int | None = None,
    prefix: str = "next_",
) -> DataFrame:
    """Attach, for each row, ``carry`` columns of the following row in its group.

    Rows are ordered within ``group`` by ``order`` ascending with nulls first;
    the order must be total (no two rows share the group and order values),
    which callers get by aggregating identical keys first. The last row of a
    group gets nulls. Adds ``prefix + c`` for each ``c`` in ``carry``.
    """
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(group).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in order]
    key = [group, *order]

    # Range bounds come from a sample, so two evaluations of the same plan may
    # cut differently; the assignment is written once and both branches below
    # read the same ranges.
    ranged = runtime.stage(
        df.repartitionByRange(n, *sort_cols).withColumn("__range", F.spark_partition_id()),
        "ranges",
    )
    # One range per task: hashing the range numbers would double up some.
    placed = ranged.repartitionById(n, F.col("__range"))

    # The sort key and the carried values of a row, packed as one struct whose
    # field order is the sort order, so struct comparison follows it.
    packed = F.struct(
        *[F.col(c).alias(f"__k{i}") for i, c in enumerate(key)],
        *[F.col(c).alias(f"__v{i}") for i, c in enumerate(carry)],
    )

    # Following row inside the same range.
    w = Window.partitionBy("__range").orderBy(*sort_cols)
    local = placed.select("*", F.lead(packed).over(w).alias("__lead"))

    # First row of every non-empty range: one small row per range.
    firsts = ranged.groupBy("__range").agg(F.min(packed).alias("__first"))
    # First row of the next non-empty range; at most one row per range, so
    # the single-partition window and the broadcast below are bounded.
    following = firsts.select(
        "__range",
        F.lead("__first").over(Window.orderBy("__range")).alias("__boundary"),
    )

    joined = local.join(F.broadcast(following), "__range", "left")
    nxt = F.coalesce(F.col("__lead"), F.col("__boundary"))
    same_group = F.col(group).eqNullSafe(nxt["__k0"])
    out_cols: list[Column] = [
        F.when(same_group, nxt[f"__v{i}"]).alias(prefix + c) for i, c in enumerate(carry)
    ]
    return joined.select(*[F.col(c) for c in df.columns], *out_cols)


def expand_counts(
    df: DataFrame, count_col: str, chunk: int = 100_000
) -> DataFrame:
    """Repeat each row ``count_col`` times, spreading large counts over tasks.

    A row with a very large count is first cut into chunks of at most
    ``chunk`` rows; the chunk descriptors are shuffled round-robin before
    they are exploded, so no single task emits a hot key's rows alone.
    Replaces ``count_col`` by ``__copy``, the 0-based copy number, and
    ``__n``, the row's count, so callers can tell the last copy.
    """
    keep = [F.col(c) for c in df.columns if c != count_col]
    chunks = df.select(
        *keep,
        F.col(count_col).alias("__n"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(count_col) - 1) / chunk)))
        .alias("__chunk"),
    )
    spread = chunks.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    start = F.col("__chunk").cast("long") * chunk
    size = F.least(F.lit(chunk), F.col("__n") - start)
    return spread.select(
        *[F.col(c) for c in df.columns if c != count_col],
        F.explode(F.sequence(start, start + size - 1)).alias("__copy"),
        F.col("__n"),
    )


def global_row_number(
    df: DataFrame, order: Sequence[str], name: str = "row_number", num_ranges: int | None = None
) -> DataFrame:
    """Number rows 0, 1, 2, ... in ``order`` without moving all rows to one task.

    Rows are range-partitioned on ``order`` (written once, so the ranges are
    fixed), numbered inside each range, and shifted by the row counts of
    the ranges before it; only one count per range reaches the driver.
    ``order`` should be unique for the numbering to be deterministic.
    """
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(c).asc_nulls_first() for c in order]
    ranged = runtime.stage(
        df.repartitionByRange(n, *sort_cols).withColumn("__range", F.spark_partition_id()),
        "numbering",
    )
    counts = sorted((r["__range"], r["count"]) for r in ranged.groupBy("__range").count().collect())
    offsets, total = [], 0
    for rng, count in counts:
        offsets.append((rng, total))
        total += count
    start = spark.createDataFrame(offsets, "__range int, __offset long")
    w = Window.partitionBy("__range").orderBy(*sort_cols)
    numbered = ranged.repartitionById(n, F.col("__range")).join(F.broadcast(start), "__range").select(
        *[F.col(c) for c in df.columns],
        (F.col("__offset") + F.row_number().over(w) - F.lit(1)).alias(name),
    )
    return numbered


def running_total(df: DataFrame, order: str, amount: str, name: str) -> DataFrame:
    """Sum of ``amount`` up to and including each row, in ascending ``order``, nulls first.

    Rows are range-partitioned and summed inside each range; only one sum
    per range reaches the driver. ``order`` should be unique.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by = F.col(order).asc_nulls_first()
    ranged = runtime.stage(
        df.repartitionByRange(n, by).withColumn("__range", F.spark_partition_id()), "totals"
    )
    before, offsets = 0, []
    for row in ranged.groupBy("__range").agg(F.sum(amount).alias("s")).orderBy("__range").collect():
        offsets.append((row["__range"], before))
        before += row["s"] or 0
    start = spark.createDataFrame(offsets, "__range int, __offset long")
    own = F.sum(amount).over(Window.partitionBy("__range").orderBy(by))
    return ranged.join(F.broadcast(start), "__range").select(
        *df.columns, (F.col("__offset") + F.coalesce(own, F.lit(0))).alias(name)
    )

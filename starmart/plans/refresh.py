"""Brings a stored star up to a new delivery and says what changed."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.tables import col
from starmart.plans import releases


def compared_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every distinct row of two versions of a table, as ``copies_before`` and ``copies_after``.

    Rows compare whole, and nulls are equal. A column that only one version
    has is null in the other. Only 128 bits of hashes stand for a row in the
    shuffle: unlike rows with equal ones aren't to be expected in any table.
    """
    marked = before.withColumn("copies_before", F.lit(1)).unionByName(
        after.withColumn("copies_after", F.lit(1)), allowMissingColumns=True
    )
    counts = ("copies_before", "copies_after")
    cells = [col(c) for c in marked.columns if c not in counts]
    # Hashes skip nulls, so where they stand is hashed too.
    cells += [cell.isNull() for cell in cells]
    hashes = [F.xxhash64(F.lit(k), *cells).alias(f"hash_{k}") for k in (1, 2)]
    return marked.groupBy(*hashes).agg(*[F.count(c).alias(c) for c in counts])


def refresh_star(spark: SparkSession, cleaned: Mapping[str, DataFrame], star_dir: str) -> DataFrame:
    """Replace the star in ``star_dir`` by ``cleaned`` and count the differences.

    The new tables are written and compared first. Then reports switch to
    all of them at once; a run that stops earlier leaves the old star in use.
    Returns per table ``rows_before``, ``rows_added``, ``rows_removed`` and
    ``rows_after``. A changed row is one removed and one added.
    """
    before = releases.read_release(spark, star_dir)
    if not before:
        raise FileNotFoundError(f"no finished star at {star_dir}")
    versions = releases.write_tables(cleaned, star_dir)
    counts = []
    for name, version in versions.items():
        after = spark.read.parquet(f"{star_dir.rstrip('/')}/{name}/{version}")
        old = before.get(name, after.limit(0))
        more = F.col("copies_after") - F.col("copies_before")
        totals = {
            "rows_before": F.col("copies_before"),
            "rows_added": F.greatest(more, F.lit(0)),
            "rows_removed": F.greatest(-more, F.lit(0)),
            "rows_after": F.col("copies_after"),
        }
        sums = [F.coalesce(F.sum(value), F.lit(0)).alias(total) for total, value in totals.items()]
        counts.append(compared_rows(old, after).agg(F.lit(name).alias("table_name"), *sums))
    rows = reduce(DataFrame.union, counts).collect()
    releases.publish(spark, star_dir, versions)
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_added bigint, rows_removed bigint, rows_after bigint"
    )

"""Time between consecutive sales within a year.

The instants come from the sale times (text year, month, day and time of
day) joined to the order lines on ``date_uuid``; every joined line is one
instant, so lines of one sale give zero gaps between them.

Lines are first counted per sale with a map-side partial aggregate, so a
sale with very many lines is one row from then on. Distinct
``(year, instant, sale)`` keys carry their line count, and every result is
derived from those keys:

* the mean gap telescopes to ``(latest - earliest) / (instants - 1)``, a plain
  aggregate with no sort at all;
* the per-line gaps need the next key in time order, which
  ``next_in_group`` finds with a range-partitioned sort instead of one task
  per year, and ``expand_counts`` turns keys back into lines;
* the median gap weighs the zero gaps inside each key by count and takes
  approximate percentiles of the gaps between keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import assemble_timestamp, interval_seconds
from starmart.operators.ordered import expand_counts, next_in_group


def sale_instants(times: DataFrame) -> DataFrame:
    """Each sale-time row with its assembled local instant."""
    return times.select(
        "date_uuid",
        "year",
        assemble_timestamp("year", "month", "day", "timestamp").alias("date_time"),
    )


def sale_keys(orders: DataFrame, times: DataFrame) -> DataFrame:
    """Distinct ``(year, date_time, date_uuid)`` keys of joined lines, with ``lines``."""
    per_sale = (
        orders.where(F.col("date_uuid").isNotNull())
        .groupBy("date_uuid")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return counted_keys(per_sale, times)


def counted_keys(per_sale: DataFrame, times: DataFrame) -> DataFrame:
    """The same keys from ``lines`` already counted per ``date_uuid``."""
    joined = per_sale.join(sale_instants(times), "date_uuid")
    return joined.groupBy("year", "date_time", "date_uuid").agg(
        F.sum("lines").alias("lines")
    )


def mean_sale_gap_by_year(orders: DataFrame, times: DataFrame) -> DataFrame:
    """Mean gap between consecutive instants per year, longest first.

    Equals ``(latest - earliest) / (instants - 1)`` over non-null instants,
    exact to the microsecond; null for a year with fewer than two.
    """
    return mean_gaps(sale_keys(orders, times))


def mean_gaps(keys: DataFrame) -> DataFrame:
    """Mean gap per year from sale keys, longest first."""
    per_year = keys.groupBy("year").agg(
        F.min("date_time").alias("first"),
        F.max("date_time").alias("last"),
        F.sum(F.when(F.col("date_time").isNotNull(), F.col("lines"))).alias("instants"),
    )
    mean = F.when(
        F.col("instants") >= 2,
        (F.col("last") - F.col("first")) / (F.col("instants") - F.lit(1)),
    )
    return per_year.select("year", mean.alias("actual_time_taken")).orderBy(
        F.col("actual_time_taken").desc_nulls_first(), F.col("year").asc_nulls_first()
    )


def keys_with_next(orders: DataFrame, times: DataFrame) -> DataFrame:
    """Sale keys with the instant of the following key in the same year."""
    return next_in_group(
        sale_keys(orders, times), "year", ["date_time", "date_uuid"], ["date_time"]
    )


def next_sale_gap(orders: DataFrame, times: DataFrame) -> DataFrame:
    """For each joined line, the next instant in its year and the gap to it.

    Lines are ordered by instant (null first) and then ``date_uuid``; the
    last line of a year has no next instant.
    """
    expanded = expand_counts(keys_with_next(orders, times), "lines")
    is_last_copy = F.col("__copy") == F.col("__n") - F.lit(1)
    next_dt = F.when(is_last_copy, F.col("next_date_time")).otherwise(F.col("date_time"))
    return expanded.select(
        "date_uuid",
        "year",
        "date_time",
        next_dt.alias("next_date_time"),
        (next_dt - F.col("date_time")).alias("time_difference"),
    )


def _grid(steps: int) -> Column:
    return F.array(*[F.lit(i / steps) for i in range(steps + 1)])


def approx_median_sale_gap_by_year(
    orders: DataFrame, times: DataFrame, accuracy: int = 10_000, steps: int = 1_000
) -> DataFrame:
    """Approximate median gap per year, in seconds, with the exact gap count.

    Gaps inside a key (lines sharing year, instant and sale) are zeros and
    are counted, not materialised. The gaps between keys feed one
    ``percentile_approx`` sketch per year evaluated on a grid of ``steps + 1``
    percentages; the wanted rank is read off the grid. The rank is exact
    for years with fewer than ``steps`` gaps between keys; beyond that the
    error stays below ``1/(2 steps) + 1/accuracy`` of the year's gaps.
    """
    keys = keys_with_next(orders, times)
    has_dt = F.col("date_time").isNotNull()
    gap = F.when(
        has_dt & F.col("next_date_time").isNotNull(),
        interval_seconds(F.col("next_date_time") - F.col("date_time")),
    )
    per_year = keys.groupBy("year").agg(
        F.sum(F.when(has_dt, F.col("lines") - F.lit(1)).otherwise(F.lit(0))).alias("zeros"),
        F.count(gap).alias("between"),
        F.percentile_approx(gap, _grid(steps), accuracy).alias("grid"),
    )
    gaps = F.col("zeros") + F.col("between")
    middle = F.ceil(gaps / F.lit(2))
    rank_in_between = middle - F.col("zeros")
    # percentile_approx(p) returns the value of rank ceil(p * n); reading the
    # grid at (rank - 1/2) / n lands on the exact rank while n < steps.
    index = F.round((rank_in_between - F.lit(0.5)) / F.col("between") * F.lit(steps)).cast("int")
    index = F.least(F.greatest(index, F.lit(0)), F.lit(steps))
    median = F.when(middle <= F.col("zeros"), F.lit(0.0)).otherwise(F.get(F.col("grid"), index))
    return per_year.where(gaps > 0).select(
        "year",
        gaps.cast("bigint").alias("gaps"),
        median.cast("double").alias("median_gap_seconds"),
    )


def impossible_sale_dates(times: DataFrame) -> DataFrame:
    """Per sale year, sale-time rows and those whose date or time cannot exist.

    A row counts as impossible when year, month, day and time of day are
    all present but do not form a real instant (30 February, month 13,
    hour 24).
    """
    parts_present = (
        F.col("year").isNotNull() & F.col("month").isNotNull()
        & F.col("day").isNotNull() & F.col("timestamp").isNotNull()
    )
    instant = assemble_timestamp("year", "month", "day", "timestamp")
    return (
        times.groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("sale_rows"),
            F.count_if(parts_present & instant.isNull()).alias("impossible_rows"),
        )
        .orderBy(F.col("year").asc_nulls_first())
    )

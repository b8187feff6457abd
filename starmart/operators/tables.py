"""Table rules: ``DataFrame -> DataFrame`` steps shared by the cleaning plans.

The order of the generic clean matters: repeated rows go first, then empty
rows, then mostly empty columns (judged on what is left), then row-number
columns left over from earlier exports.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
import math

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import runtime
from starmart.functions.dates import DATE_FORMATS, parse_mixed_dates
from starmart.functions.text import null_junk

# Row-number columns that earlier exports leave behind.
INDEX_COLUMNS = ("index", "level_0", "unnamed_0", "unnamed", "Unnamed: 0")

# A column survives the generic clean when at least this share of rows fill it.
FILL_THRESHOLD = 0.9


def col(name: str) -> Column:
    """Reference a column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def _is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def present(df: DataFrame, name: str) -> Column:
    """True when the cell holds a value: not null and, for floats, not NaN."""
    c = col(name)
    if _is_float(df.schema[name].dataType):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


# 64-bit words in the filter of ``mark_members``; its size bounds what is broadcast.
FILTER_WORDS = 1 << 20


def mark_members(df: DataFrame, value: Column, members: DataFrame, name: str) -> DataFrame:
    """Add ``name``: false for rows whose ``value`` is surely not in ``members``.

    ``value`` and the only column of ``members`` are 64-bit hashes. The members
    set bits in a filter of bounded size that is sent to every task, so no row
    of ``df`` is moved. A few rows that are no members are marked true as well:
    whoever uses the mark checks those rows exactly.
    """
    def word(h: Column) -> Column:
        return F.pmod(h, F.lit(FILTER_WORDS))

    def bit(h: Column) -> Column:
        return F.shiftrightunsigned(h, 58).cast("int")

    member = col(members.columns[0])
    one = F.lit(1).cast("bigint")
    bits = members.groupBy(word(member).alias("__word")).agg(
        F.bit_or(F.call_function("shiftleft", one, bit(member))).alias("__bits")
    )
    keyed = df.withColumn("__value", value).withColumn("__word", word(F.col("__value")))
    found = F.getbit(F.col("__bits"), bit(F.col("__value"))) == 1
    return keyed.join(F.broadcast(bits), "__word", "left").select(
        *[col(c) for c in df.columns], F.coalesce(found, F.lit(False)).alias(name)
    )


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep each distinct row once, comparing all columns; nulls and NaNs compare equal.

    Only hashes of the rows are shuffled to find out which may repeat. Those
    rows are then compared whole; all others stay where they are. ``df`` is
    read three times, so stage it first if it is costly to compute.
    """
    row_hash = F.xxhash64(*[col(c) for c in df.columns])
    repeated = (
        df.select(row_hash.alias("row_hash")).groupBy("row_hash").agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1").select("row_hash")
    )
    marked = mark_members(df, row_hash, repeated, "__repeated")
    single = marked.where(~F.col("__repeated")).drop("__repeated")
    return single.union(marked.where(F.col("__repeated")).drop("__repeated").dropDuplicates())


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Remove rows in which every column is null (or NaN)."""
    return df.na.drop(how="all")


# Row count of a table, and the number of filled cells in each column.
FillCounts = tuple[int, dict[str, int]]


def _fill_measures(df: DataFrame) -> list[Column]:
    filled = [F.count(F.when(present(df, name), 1)).alias(f"__c{i}") for i, name in enumerate(df.columns)]
    return [F.count(F.lit(1)).alias("__rows"), *filled]


def _named_counts(df: DataFrame, measured: Mapping[str, int]) -> FillCounts:
    return int(measured["__rows"]), {name: int(measured[f"__c{i}"]) for i, name in enumerate(df.columns)}


def fill_counts(df: DataFrame) -> FillCounts:
    """Row count and per-column count of filled cells, in one aggregate job.

    Only one row of counts reaches the driver.
    """
    return _named_counts(df, df.agg(*_fill_measures(df)).first().asDict())


def stage_counted(df: DataFrame, label: str) -> tuple[DataFrame, FillCounts]:
    """Stage ``df`` and take its ``fill_counts`` while it is written, not in a scan of their own."""
    seen = Observation()
    staged = runtime.stage(df.observe(seen, *_fill_measures(df)), label)
    return staged, _named_counts(df, seen.get)


def fill_threshold(rows: int, fraction: float = FILL_THRESHOLD) -> int:
    """Smallest filled count a column needs to stay: ``floor(fraction * rows)``."""
    return math.floor(Fraction(str(fraction)) * rows)


def drop_sparse_columns(
    df: DataFrame, fraction: float = FILL_THRESHOLD, filled: FillCounts | None = None
) -> DataFrame:
    """Keep a column only if at least ``floor(fraction * rows)`` cells are filled.

    Text such as ``NULL`` counts as filled. With 0 or 1 rows every column stays.
    The result's schema depends on the data. Without ``filled``, the table's
    ``fill_counts``, this runs one aggregate job; feed it staged data then to
    avoid computing the input twice.
    """
    rows, counts = filled or fill_counts(df)
    need = fill_threshold(rows, fraction)
    keep = [name for name in df.columns if counts[name] >= need]
    return df.select(*[col(name) for name in keep])


def drop_index_columns(df: DataFrame, names: Iterable[str] = INDEX_COLUMNS) -> DataFrame:
    """Remove row-number columns that are present; absent names are ignored."""
    drop = set(names)
    return df.select(*[col(name) for name in df.columns if name not in drop])


def distinct_rows(df: DataFrame) -> DataFrame:
    """Repeated rows kept once, then rows with every column null dropped."""
    return drop_empty_rows(drop_duplicate_rows(df))


def clean_generic(
    df: DataFrame,
    fraction: float = FILL_THRESHOLD,
    index_columns: Iterable[str] = INDEX_COLUMNS,
    stage: bool = True,
    distinct: bool = False,
    filled: FillCounts | None = None,
) -> DataFrame:
    """The first clean every source gets.

    In order: repeated rows kept once (index columns included in the
    comparison), all-empty rows dropped, mostly empty columns dropped, then
    row-number columns dropped. With ``stage`` the de-duplicated rows are
    written once to the shared work folder, and every later consumer reads
    them back instead of repeating the shuffle. With ``distinct`` the input
    already went through ``distinct_rows`` (and is usually staged), so the
    first two steps are skipped; ``filled`` are its ``fill_counts``, if known.
    """
    deduped = df if distinct else distinct_rows(df)
    if stage and not distinct:
        deduped, filled = stage_counted(deduped, "clean-generic")
    return drop_index_columns(drop_sparse_columns(deduped, fraction, filled), index_columns)


def require_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``keys``."""
    return df.na.drop(how="any", subset=list(keys))


def scrub_table(df: DataFrame, exempt: Iterable[str] = ()) -> DataFrame:
    """Apply the junk rule to every column except ``exempt``, in one projection."""
    skip = set(exempt)
    return df.select(
        *[col(n) if n in skip else null_junk(col(n)).alias(n) for n in df.columns]
    )


def is_date_column(name: str) -> bool:
    """Date-named columns: ``date_*`` or ``*_date``."""
    return name.startswith("date_") or name.endswith("_date")


def parse_date_columns(df: DataFrame, formats=DATE_FORMATS) -> DataFrame:
    """Parse every date-named column with the mixed-form date rule."""
    return df.select(
        *[
            parse_mixed_dates(col(n), formats).alias(n) if is_date_column(n) else col(n)
            for n in df.columns
        ]
    )


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Stack tables by column name, keeping every row; missing columns are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def with_columns(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Replace or add columns in one projection, keeping the column order."""
    names = list(df.columns)
    out = [exprs[n].alias(n) if n in exprs else col(n) for n in names]
    out += [e.alias(n) for n, e in exprs.items() if n not in names]
    return df.select(*out)

"""Runs a function on every document together with the one that follows it."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import runtime

runtime.ship_with_tasks(__name__)

# Rows handed to the function at once.
ROWS = 1000


def map_with_next(
    texts: DataFrame,
    function: Callable[[pa.Array, pa.Array, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to runs of ``id``, ``text`` in ascending order of id.

    Rows with equal ids are ordered by a hash of their text, and so are rows
    without an id, which come last. The function gets a run's ids and texts
    and the positions in it whose predecessor is to be handled. Texts are
    dealt once, by ranges of ids; only the first text of each range also goes
    to the range before it, and the first of all to the last range. Nothing
    else crosses ranges.
    """
    spark = texts.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [k / ranges for k in range(1, ranges)]
    bounds = np.unique(texts.select("id").approxQuantile("id", steps, 0.1 / ranges)) if steps else []
    bounds = np.array(bounds, np.float64)
    hashed = F.xxhash64("text")
    placed = texts.select("id", "text", F.coalesce("id", hashed).alias("place"), hashed.alias("tie"))
    firsts = {
        row["range"]: row["first"]
        for row in placed.select("id", "place")
        .mapInArrow(lambda b: _ranges(b, bounds, ranges), "range int, place long")
        .groupBy("range")
        .agg(F.min("place").alias("first"))
        .collect()
    }
    order = sorted(firsts)
    # The first place of every range, and the range before it.
    head, before = np.zeros((2, len(bounds) + 1 + ranges), np.int64)
    for k, r in enumerate(order):
        head[r], before[r] = firsts[r], order[k - 1]
    return (
        placed.mapInArrow(
            lambda b: _dealt(b, bounds, ranges, head, before),
            "range int, extra boolean, id long, text string, place long, tie long",
        )
        .repartitionById(ranges, F.col("range"))
        .sortWithinPartitions("range", "extra", "place", "tie")
        .select("extra", "id", "text")
        .mapInArrow(lambda b: _runs(b, function), schema)
    )


def _range(batch: pa.RecordBatch, bounds: np.ndarray, ranges: int) -> np.ndarray:
    """Range of every row; those without an id have ``ranges`` of their own, after all others."""
    place = batch.column("place").to_numpy()
    unknown = batch.column("id").is_null().to_numpy(zero_copy_only=False)
    share = ((place >> 32) + (1 << 31)) * ranges >> 32
    return np.where(unknown, len(bounds) + 1 + share, np.searchsorted(bounds, place, "right")).astype(np.int32)


def _ranges(batches: Iterator[pa.RecordBatch], bounds: np.ndarray, ranges: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own = _range(batch, bounds, ranges)
        yield pa.RecordBatch.from_arrays([pa.array(own), batch.column("place")], ["range", "place"])


def _dealt(
    batches: Iterator[pa.RecordBatch], bounds: np.ndarray, ranges: int, head: np.ndarray, before: np.ndarray
) -> Iterator[pa.RecordBatch]:
    names = ["range", "extra", "id", "text", "place", "tie"]
    for batch in batches:
        own = _range(batch, bounds, ranges)
        no = pa.array(np.zeros(len(own), dtype=bool))
        yield pa.RecordBatch.from_arrays([pa.array(own), no, *batch.columns], names)
        again = np.flatnonzero(batch.column("place").to_numpy() == head[own])
        if len(again):
            copied = batch.take(pa.array(again))
            to = pa.array(before[own[again]], pa.int32())
            yes = pa.array(np.ones(len(again), dtype=bool))
            yield pa.RecordBatch.from_arrays([to, yes, *copied.columns], names)


def _runs(
    batches: Iterator[pa.RecordBatch],
    function: Callable[[pa.Array, pa.Array, np.ndarray], pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    last = None
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            run = pa.Table.from_batches([part] if last is None else [last, part]).combine_chunks()
            run = run.to_batches()[0]
            last = run.slice(run.num_rows - 1)
            extra = run.column("extra").to_numpy(zero_copy_only=False)
            following = np.flatnonzero(~extra[:-1]) + 1
            if len(following):
                yield function(run.column("id"), run.column("text"), following)

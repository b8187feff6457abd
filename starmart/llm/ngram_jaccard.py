"""Groups documents whose sets of word n-grams are alike, by a heavy-light join.

Two documents link when the Jaccard similarity of their shingle sets reaches
a threshold. The join treats sets by size:

- *Light* sets (few shingles) list all their subsets of the size that a
  linked pair must share. Two sets with a common subset are linked, so the
  subset itself is the proof and no pair is ever formed.
- *Heavy* sets scan inverted lists. A set's sketch is its smallest hashes;
  linked sets share most of their sketches, so each set needs only the
  rarest part of its sketch, counted over all documents, to meet every
  partner in some list. Lists with the same first member form one cell, and
  the sets of a cell are compared exactly, in blocks.

The size that divides light from heavy is the cheapest for the sizes present.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations
from math import ceil, comb, floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import runtime
from starmart.llm import text_arrays as ta
from starmart.llm.cells import PLACED, links
from starmart.llm.components import components
from starmart.llm.prefilter import with_partner
from starmart.llm.staging import stage

runtime.ship_with_tasks(__name__)

SKETCH = 32
# Chance that a linked pair shares fewer sketch entries than relied on.
MISS = 1e-9


def ngram_jaccard_join(
    docs: DataFrame,
    words: int = 5,
    threshold: Fraction = Fraction(4, 5),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Shingle count and group of every document.

    Texts are lower-cased (A to Z) and split at white space; a text with
    fewer than ``words`` words is one shingle, and a null, empty or blank
    text has none and links with nothing. Returns ``id_col``, ``n_shingles``
    and ``component_id``, the smallest id reachable by links. Ids must be
    unique; a row without one links with nothing, but gets the group of its
    exact copies. Other columns are ignored. Every document is returned, also
    when no document links. Linked pairs are found but for a
    chance of about ``MISS`` each; whatever is linked was compared exactly.
    """
    threshold = Fraction(threshold)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = stage(
        texts.mapInArrow(
            lambda batches: _sketches(batches, words),
            "id long, n int, a long, b long, sketch array<long>",
        ),
        "sets",
    )
    same = stage(
        sets.where("n > 0 and id is not null")
        .groupBy("n", "a", "b")
        .agg(F.min(F.struct("id", "sketch")).alias("low"))
        .select("n", "a", "b", "low.id", "low.sketch"),
        "distinct-sets",
    )
    light = _boundary(same, threshold)
    heavy_links = _heavy(texts, same, light, words, threshold)
    groups = components(_light(same, light, threshold).union(heavy_links))
    named = same.join(groups, "id", "left").select(
        "n", "a", "b", F.coalesce("component_id", "id").alias("component_id")
    )
    return sets.join(named, ["n", "a", "b"], "left").select(
        F.col("id").alias(id_col),
        F.col("n").cast("long").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def _shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for first, last, data, offsets in ta.slices(column):
        row, word = ta.word_hashes(ta.LOWER[data], offsets, ta.NOT_SPACE)
        row, value, _ = ta.shingles(row, word, width, last - first)
        yield first, last, *ta.distinct(row, value)


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, row, value in _shingle_sets(batch.column("text"), width):
            rows = last - first
            count = np.bincount(row, minlength=rows)
            rank = np.arange(len(row)) - (np.cumsum(count) - count)[row]
            kept = rank < SKETCH
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").slice(first, rows),
                    pa.array(count, pa.int32()),
                    pa.array(ta.sums(row, ta.mix(value), rows).view(np.int64)),
                    pa.array(ta.sums(row, ta.mix(value ^ ta.mix(value)), rows).view(np.int64)),
                    ta.lists(row[kept], value[kept], rows),
                ],
                ["id", "n", "a", "b", "sketch"],
            )


def _needed(n: int, m: int, threshold: Fraction) -> int:
    """Shingles that sets of n and m must share to link."""
    return ceil(threshold * (n + m) / (1 + threshold))


def _partners(n: int, threshold: Fraction) -> list[tuple[int, int]]:
    """Sizes a set of n can link with, other than as its equal, and what they share."""
    sizes = range(ceil(threshold * n), floor(n / threshold) + 1)
    shared = [(m, _needed(n, m, threshold)) for m in sizes]
    return [(m, c) for m, c in shared if c <= min(n, m) and not (n == m == c)]


def _boundary(same: DataFrame, threshold: Fraction) -> int:
    """Largest size for which listing subsets costs less than scanning lists.

    A light set costs its subsets; a heavy one its list entries and its
    shingles, which are sent to be compared. Only sizes up to SKETCH can be
    light, as the sketch then holds the whole set.
    """
    sizes = {r["n"]: r["count"] for r in same.where(F.col("n") <= SKETCH).groupBy("n").count().collect()}
    best, cheapest, cost = 0, 0, 0
    for n in range(1, SKETCH + 1):
        subsets = sum(comb(n, c) for _, c in _partners(n, threshold))
        cost += sizes.get(n, 0) * (subsets - 2 * n)
        if subsets > 1000:
            break
        if cost <= cheapest:
            best, cheapest = n, cost
    return best


def _light(same: DataFrame, light: int, threshold: Fraction) -> DataFrame:
    """Links among light sets, through equal subsets."""

    def subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("n").to_numpy()
            ids = batch.column("id").to_numpy()
            values = batch.column("sketch").flatten().to_numpy().view(np.uint64)
            begin = np.cumsum(sizes) - sizes
            for n in np.unique(sizes).tolist():
                chosen = np.flatnonzero(sizes == n)
                tokens = ta.mix(values[begin[chosen][:, None] + np.arange(n)])
                for m, c in _partners(n, threshold):
                    if m > light:
                        continue
                    gone = np.array(list(combinations(range(n), n - c)), dtype=np.int64)
                    rest = tokens.sum(axis=1)[:, None] - tokens[:, gone].sum(axis=2)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.repeat(ids[chosen], len(gone))),
                            pa.array(np.full(rest.size, n), pa.int32()),
                            pa.array(np.full(rest.size, min(n, m)), pa.int32()),
                            pa.array(np.full(rest.size, max(n, m)), pa.int32()),
                            pa.array(rest.ravel().view(np.int64)),
                        ],
                        ["id", "n", "small", "large", "subset"],
                    )

    key = ["small", "large", "subset"]
    # A subset proves links between sets of the two sizes it was listed for.
    listed = (
        same.where(F.col("n") <= light)
        .select("id", "n", "sketch")
        .mapInArrow(subsets, "id long, n int, small int, large int, subset long")
    )
    tops = (
        listed.groupBy(*key)
        .agg(F.min("id").alias("top"), F.max("id").alias("end"), F.min("n").alias("lo"), F.max("n").alias("hi"))
        .where("top < end and lo = small and hi = large")
    )
    return listed.join(tops, key).where("id != top").select("id", "top").distinct()


def _shared_entries(threshold: Fraction) -> int:
    """Sketch entries that a linked pair shares but for a chance of MISS."""
    p, below, least = float(threshold), 0.0, 0
    while True:
        below += comb(SKETCH, least) * p**least * (1 - p) ** (SKETCH - least)
        if below > MISS:
            return max(least, 1)
        least += 1


def _heavy(
    texts: DataFrame, same: DataFrame, light: int, words: int, threshold: Fraction
) -> DataFrame:
    """Links with at least one heavy set, through inverted lists of sketch entries."""
    large = same.where(F.col("n") >= ceil(threshold * (light + 1)))
    entries = large.select("id", "n", F.explode("sketch").alias("entry"))
    often = entries.groupBy("entry").agg(F.count("*").alias("df")).where("df > 1")
    size = F.least(F.col("n"), F.lit(SKETCH))
    shared = F.least(F.lit(_shared_entries(threshold)), F.ceil(F.col("n") * float(threshold) - 1e-9))
    # Entries of one document only come first in the order and meet nobody.
    spare = (size - shared + 1) - (size - F.size("met"))
    listed = stage(
        entries.join(often, "entry")
        .groupBy("id", "n")
        .agg(F.array_sort(F.collect_list(F.struct("df", "entry"))).alias("met"))
        .where(spare > 0)
        .select("id", "n", F.explode(F.slice("met", F.lit(1), spare.cast("int"))).alias("e"))
        .select("id", "n", "e.entry"),
        "lists",
    )
    heads = (
        listed.groupBy("entry")
        .agg(F.min("id").alias("cell"), F.max("id").alias("end"))
        .where("cell < end")
        .select("entry", "cell")
    )
    cells = stage(listed.join(heads, "entry").select("cell", "id", "n").distinct(), "cells")

    def sent(places: DataFrame) -> DataFrame:
        return (
            with_partner(texts, places)
            .join(places, "id")
            .mapInArrow(lambda batches: _placed_sets(batches, words), PLACED)
        )

    return links(cells, sent, threshold)


def _placed_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, row, value in _shingle_sets(batch.column("text"), width):
            rows = last - first
            spots = batch.column("places").slice(first, rows)
            which = np.repeat(np.arange(rows), spots.value_lengths().to_numpy())
            taken = pa.array(which)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").slice(first, rows).take(taken),
                    spots.flatten(),
                    ta.lists(row, value, rows).take(taken),
                ],
                ["id", "place", "shingles"],
            )

"""Finds benchmark items inside documents, by MinHash containment search.

A short item inside a long document has a tiny Jaccard similarity to it, so
the search measures containment: the share of the item's word shingles that
the document holds. Items are partitioned by size. Each partition keeps as
many of an item's smallest shingle hashes as its size needs: if the item is
contained, the document holds at least one of them (always for short items,
but for a chance of MISS for long ones). Documents that hold one are checked
against the item's complete shingle set.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import runtime
from starmart.llm import text_arrays as ta
from starmart.llm.staging import stage

runtime.ship_with_tasks(__name__)

MISS = 1e-9
# Item shingles that a task holds at once; more items take more passes.
PASS_SHINGLES = 2_000_000


def find_contained(
    docs: DataFrame,
    items: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Every document and item of which the document holds ``threshold`` or more.

    Words are runs of digits, letters (A to Z lower-cased) and characters
    outside ASCII, so case and punctuation don't matter. An item with fewer
    than ``words`` words counts as one shingle and is found only in a text
    that is those words alone; null and empty texts match nothing. Returns
    ``id_col``, ``item_col``, ``containment``, ``n_shared`` and
    ``n_shingles`` (of the item), one row per match; repeated item rows are
    one item each. Extra columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    wanted = stage(
        items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
        .dropDuplicates()
        .mapInArrow(lambda batches: _item_sets(batches, words), "item long, shingles array<long>"),
        "items",
    )
    size = wanted.agg(F.sum(F.size("shingles"))).first()[0] or 0
    passes = max(1, ceil(size / PASS_SHINGLES))
    found = None
    for k in range(passes):
        part = wanted.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == k).toArrow()
        lists = part.column("shingles").combine_chunks()
        index = _Index(part.column("item").to_numpy(), lists, threshold)
        matches = texts.mapInArrow(
            lambda batches, index=index: _search(batches, index, words, threshold),
            "id long, item long, containment double, n_shared long, n_shingles long",
        )
        found = matches if found is None else found.union(matches)
    return found.withColumnsRenamed({"id": id_col, "item": item_col})


def _shingles(column: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for first, last, data, offsets in ta.slices(column):
        row, word = ta.word_hashes(ta.LOWER[data], offsets, ta.ALPHANUMERIC)
        row, value, _ = ta.shingles(row, word, words, last - first)
        yield first, last, row, value


def _item_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, row, value in _shingles(batch.column("text"), words):
            sets = ta.lists(*ta.distinct(row, value), last - first)
            yield pa.RecordBatch.from_arrays(
                [batch.column("item").slice(first, last - first), sets], ["item", "shingles"]
            )


class _Index:
    """Sorted sketch entries of items and the items' complete shingle sets."""

    def __init__(self, items: np.ndarray, lists: pa.ListArray, threshold: float) -> None:
        self.items = items
        self.sizes = lists.value_lengths().to_numpy().astype(np.int64)
        self.values = lists.flatten().to_numpy().view(np.uint64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        # A contained item lacks at most this many shingles; one more entry must meet.
        lacking = self.sizes - np.ceil(threshold * self.sizes - 1e-9).astype(np.int64)
        entries = np.minimum(lacking + 1, ceil(log(MISS) / log(1 - threshold)) if threshold < 1 else 1)
        owner = np.repeat(np.arange(len(items)), self.sizes)
        kept = np.arange(len(owner)) - self.begins[owner] < entries[owner]
        order = np.argsort(self.values[kept], kind="stable")
        self.entry, self.owner = self.values[kept][order], owner[kept][order]
        self.seen = np.zeros(1 << 16, dtype=bool)
        self.seen[self.entry & np.uint64(0xFFFF)] = True


def _search(
    batches: Iterator[pa.RecordBatch], index: _Index, words: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, found = batch.column("id").to_pylist(), []
        for first, last, row, value in _shingles(batch.column("text"), words):
            maybe = np.flatnonzero(index.seen[value & np.uint64(0xFFFF)])
            low = np.searchsorted(index.entry, value[maybe], "left")
            high = np.searchsorted(index.entry, value[maybe], "right")
            pairs = {
                (r, o)
                for r, a, b in zip(row[maybe].tolist(), low.tolist(), high.tolist())
                if b > a
                for o in index.owner[a:b].tolist()
            }
            text, whole = -1, None
            for r, o in sorted(pairs):
                if r != text:
                    a, b = np.searchsorted(row, [r, r + 1])
                    text, whole = r, np.unique(value[a:b])
                own = index.values[index.begins[o] : index.begins[o] + index.sizes[o]]
                shared = len(np.intersect1d(own, whole, assume_unique=True))
                if shared >= threshold * len(own) - 1e-9:
                    found.append((ids[first + r], int(index.items[o]), shared / len(own), shared, len(own)))
        columns = list(zip(*found)) if found else [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds)],
            ["id", "item", "containment", "n_shared", "n_shingles"],
        )

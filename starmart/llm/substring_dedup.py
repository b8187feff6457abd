"""Finds passages that repeat across the documents of a corpus, exactly or nearly.

Two searches see different repeats:

- Whole paragraphs (lines of text) may have been edited. Equal paragraphs
  form a class. The classes' MinHash signatures are cut into bands, as many as
  the wanted recall needs; classes that collide in a band are compared exactly,
  and links join them into components.
- Equal passages may stand anywhere, inside longer lines or across short ones.
  Stretches of a fixed number of words begin wherever a run of five words has
  the smallest hash of its neighbourhood. That depends on the words alone, so
  two documents that share a passage have the same stretches in it.

What also stands in an earlier document is a repeat, and repeats of a document
that overlap or touch are one passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart import runtime
from starmart.llm import text_arrays as ta
from starmart.llm.cells import PLACED, links
from starmart.llm.components import components
from starmart.llm.prefilter import with_partner
from starmart.llm.ranks import with_row_key
from starmart.llm.staging import stage

runtime.ship_with_tasks(__name__)

# Two rows a band: unlike paragraphs rarely collide, and few bands reach a high recall.
BAND_ROWS = 2
RECALL = 0.999
# Length of a stretch, as a share of the shortest passage to be found. The
# rest of the passage is where a stretch has to begin.
STRETCH = Fraction(4, 5)

_BREAK = np.ones(256, dtype=bool)
_BREAK[[10, 13]] = False


def band_count(threshold: float, recall: float = RECALL, rows: int = BAND_ROWS) -> int:
    """Bands with which a pair at the threshold collides with probability ``recall``."""
    return ceil(log(1 - recall) / log(1 - threshold**rows)) if threshold < 1 else 1


def find_repeats(
    docs: DataFrame,
    min_words: int = 50,
    words: int = 5,
    threshold: Fraction = Fraction(4, 5),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Every passage that repeats one of an earlier document.

    Found are passages of ``min_words`` equal words (A to Z lower-cased, split
    at white space), some that are up to a fifth shorter, and paragraphs of
    ``min_words`` words that share ``threshold`` of their shingles of ``words``
    words. Returns one row per passage: ``id_col``, ``start`` and ``end``
    (bytes of the text in UTF-8), ``n_words``, and ``first_doc_id`` and
    ``first_start``, where its beginning stands first.

    A document without repeats has no row, and repeats inside one document
    don't count. Documents without an id come after all others, and rows with
    equal ids are documents of their own. Null texts and extra columns are
    ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sizes = texts.agg(F.count("*"), F.countDistinct("id")).first()
    keyed = sizes[0] != sizes[1]
    if keyed:
        named = with_row_key(texts.withColumnRenamed("id", "own_id"), "own_id", "text", "id")
        texts = named.select("id", "text")
    repeats = _edited(texts, min_words, words, Fraction(threshold)).union(_equal(texts, min_words, words))
    found = _passages(repeats)
    if keyed:
        own = named.select(F.col("id").alias("doc"), "own_id")
        earlier = own.select(F.col("doc").alias("first_doc"), F.col("own_id").alias("first_id"))
        found = found.join(own, "doc").join(earlier, "first_doc").drop("doc", "first_doc")
        found = found.withColumnsRenamed({"own_id": "doc", "first_id": "first_doc"})
    return found.select(
        F.col("doc").alias(id_col), "start", "end", "n_words", F.col("first_doc").alias("first_doc_id"), "first_start"
    )


def _passages(repeats: DataFrame) -> DataFrame:
    """Repeats of a document that overlap or touch, as one row."""
    in_order = Window.partitionBy("doc").orderBy("word", "n_words", "start", "first")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col("word") > F.max(F.col("word") + F.col("n_words")).over(before), F.lit(True))
    return (
        repeats.withColumn("begins", begins.cast("int"))
        .withColumn("passage", F.sum("begins").over(in_order))
        .groupBy("doc", "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max(F.col("word") + F.col("n_words")) - F.min("word")).cast("long").alias("n_words"),
            F.min(F.struct("word", "first")).alias("low"),
        )
        .select(
            "doc", "start", "end", "n_words", F.col("low.first.doc").alias("first_doc"),
            F.col("low.first.start").alias("first_start"),
        )
    )


def _equal(texts: DataFrame, min_words: int, words: int) -> DataFrame:
    """Stretches of equal words that an earlier document holds."""
    length = max(words, int(min_words * STRETCH))
    stretches = stage(
        texts.mapInArrow(
            lambda batches: _stretches(batches, words, length, min_words - length + 1),
            "doc long, word int, start int, end int, id long",
        ),
        "stretches",
    )
    shared = (
        stretches.groupBy("id")
        .agg(F.min(F.struct("doc", "start")).alias("first"), F.max("doc").alias("last"))
        .where("first.doc < last")
        .select("id", "first")
    )
    return (
        stretches.join(shared, "id")
        .where("doc > first.doc")
        .select("doc", "word", F.lit(length).alias("n_words"), "start", "end", "first")
    )


def _edited(texts: DataFrame, min_words: int, words: int, threshold: Fraction) -> DataFrame:
    """Paragraphs that are like one of an earlier document."""
    bands = band_count(float(threshold))
    paragraphs = stage(
        texts.mapInArrow(
            lambda batches: _paragraphs(batches, words, bands, min_words),
            "doc long, word int, start int, end int, n int, id long, bands array<long>",
        ),
        "paragraphs",
    )
    classes = stage(
        paragraphs.groupBy("id")
        .agg(F.min(F.struct("doc", "start", "end", "n", "bands")).alias("low"))
        .select("id", "low.*"),
        "paragraph-classes",
    )
    entries = classes.select("id", F.explode("bands").alias("band"))
    heads = (
        entries.groupBy("band")
        .agg(F.min("id").alias("cell"), F.max("id").alias("last"))
        .where("cell < last")
        .select("band", "cell")
    )
    cells = stage(
        entries.join(heads, "band").select("cell", "id").distinct().join(classes.select("id", "n"), "id"),
        "cells",
    )

    def sent(places: DataFrame) -> DataFrame:
        spots = stage(
            places.join(classes.select("id", "doc", "start", "end"), "id")
            .groupBy("doc")
            .agg(F.collect_list(F.struct("id", "start", "end", "places")).alias("parts"))
            .withColumnRenamed("doc", "id"),
            "places",
        )
        return (
            with_partner(texts, spots)
            .join(spots, "id")
            .mapInArrow(lambda batches: _placed_sets(batches, words), PLACED)
        )

    groups = components(links(cells, sent, threshold))
    named = classes.join(groups, "id", "left").select(
        "id", F.coalesce("component_id", "id").alias("component_id"), "doc", "start"
    )
    kept = named.groupBy("component_id").agg(F.min(F.struct("doc", "start")).alias("first"))
    first = named.select("id", "component_id").join(kept, "component_id")
    return (
        paragraphs.select("id", "doc", "word", (F.col("n") + words - 1).alias("n_words"), "start", "end")
        .join(first, "id")
        .where("doc > first.doc")
        .select("doc", "word", "n_words", "start", "end", "first")
    )


def _shingles(data: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Paragraph number and hash of every shingle of full width."""
    bounds = np.append(starts, len(data))
    row, word = ta.word_hashes(ta.LOWER[data], bounds, ta.NOT_SPACE)
    count = np.bincount(row, minlength=len(starts))
    row, value, _ = ta.shingles(row, word, width, len(starts))
    full = count[row] >= width
    return row[full], value[full]


def _paragraphs(
    batches: Iterator[pa.RecordBatch], width: int, bands: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in ta.slices(batch.column("text")):
            doc, starts, lengths = ta.words(data, offsets, _BREAK)
            if not len(doc):
                continue
            row, value = _shingles(data, starts, width)
            n = np.bincount(row, minlength=len(starts))
            own = np.flatnonzero(n > max(min_words - width, 0))
            if not len(own):
                continue
            keep = np.isin(row, own)
            row, value = row[keep], value[keep]
            begin = np.searchsorted(row, own)
            # Equal paragraphs have equal shingles in equal order.
            place = np.arange(len(row)) - np.repeat(begin, n[own])
            name = np.add.reduceat(ta.mix(value + ta.mix(place.astype(np.uint64))), begin)
            keys = np.empty((len(own), bands), np.uint64)
            for band in range(bands):
                key = np.full(len(own), band, np.uint64)
                for k in range(BAND_ROWS):
                    seed = ta.mix(np.array([band * BAND_ROWS + k + 1], np.uint64))
                    key = ta.mix(key ^ np.minimum.reduceat(ta.mix(value ^ seed), begin))
                keys[:, band] = key
            _, word, _ = ta.words(data, offsets, ta.NOT_SPACE)
            before = np.searchsorted(word, starts[own]) - np.searchsorted(word, offsets[doc[own]])
            ids = batch.column("id").slice(first, last - first)
            inside = starts[own] - offsets[doc[own]]
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(doc[own])),
                    pa.array(before, pa.int32()),
                    pa.array(inside, pa.int32()),
                    pa.array(inside + lengths[own], pa.int32()),
                    pa.array(n[own], pa.int32()),
                    pa.array(name.view(np.int64)),
                    ta.lists(np.repeat(np.arange(len(own)), bands), keys.ravel(), len(own)),
                ],
                ["doc", "word", "start", "end", "n", "id", "bands"],
            )


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values


def _stretches(
    batches: Iterator[pa.RecordBatch], width: int, length: int, spread: int
) -> Iterator[pa.RecordBatch]:
    """Stretches of ``length`` words, one or more from any ``spread`` places where one fits."""
    inside = length - width + 1
    for batch in batches:
        for first, last, data, offsets in ta.slices(batch.column("text")):
            row, starts, lengths = ta.words(data, offsets, ta.NOT_SPACE)
            if len(row) < length + spread - 1:
                continue
            word = ta.hash_spans(ta.LOWER[data], starts, lengths)
            value = np.zeros(len(word) - width + 1, np.uint64)
            for k in range(width):
                value = value * ta.STEP + word[k : k + len(value)]
            value = ta.mix(value)
            at = _begins(value, row, length, spread)
            name = ta.mix(value[at + inside - 1])
            for k in range(0, inside, width):
                name = ta.mix(name ^ value[at + k])
            begin, end = offsets[row[at]], at + length - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").slice(first, last - first).take(pa.array(row[at])),
                    pa.array(at - np.searchsorted(row, row[at]), pa.int32()),
                    pa.array(starts[at] - begin, pa.int32()),
                    pa.array(starts[end] + lengths[end] - begin, pa.int32()),
                    pa.array(name.view(np.int64)),
                ],
                ["doc", "word", "start", "end", "id"],
            )


def _begins(value: np.ndarray, row: np.ndarray, length: int, spread: int) -> np.ndarray:
    """Words at which a stretch begins: the smallest hash of some ``spread`` neighbours.

    In a run of equal words, any stretch is like the next. There one in
    ``spread`` begins, counted from the start of the run and from its end,
    since a passage may hold only one of the two.
    """
    most = len(row) - length + 1
    low = _lowest(value, spread)
    # A value is the smallest of some neighbourhood if the largest of their minima equals it.
    padded = np.concatenate([np.zeros(spread - 1, np.uint64), low, np.zeros(spread - 1, np.uint64)])
    chosen = value == ~_lowest(~padded, spread)
    changes = np.concatenate([[True], value[1:] != value[:-1], [True]])
    place = np.arange(len(value))
    since = place - np.maximum.accumulate(np.where(changes[:-1], place, 0))
    ends = np.where(changes[1:], place, len(place))
    until = np.minimum.accumulate(ends[::-1])[::-1] - place
    chosen &= (since % spread == 0) | (until % spread == 0)
    at = np.flatnonzero(chosen[:most])
    return at[row[at] == row[at + length - 1]]


def _placed_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The shingle sets of the chosen paragraphs, once for every place."""
    for batch in batches:
        data, offsets = ta.text_bytes(batch.column("text"))
        parts = batch.column("parts")
        owner = np.repeat(np.arange(batch.num_rows), parts.value_lengths().to_numpy())
        flat = parts.flatten()
        starts = flat.field("start").to_numpy() + offsets[owner]
        ends = flat.field("end").to_numpy() + offsets[owner]
        for k in range(0, len(owner), 10_000):
            some = slice(k, k + 10_000)
            text = np.concatenate([data[a:b] for a, b in zip(starts[some], ends[some])])
            length = ends[some] - starts[some]
            row, value = _shingles(text, np.cumsum(length) - length, width)
            sets = ta.lists(*ta.distinct(row, value), len(length))
            spots = flat.field("places").slice(k, len(length))
            which = pa.array(np.repeat(np.arange(len(length)), spots.value_lengths().to_numpy()))
            yield pa.RecordBatch.from_arrays(
                [
                    flat.field("id").slice(k, len(length)).take(which),
                    spots.flatten(),
                    sets.take(which),
                ],
                ["id", "place", "shingles"],
            )

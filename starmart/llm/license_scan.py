"""Finds licence notices by an exact set-similarity join with known templates.

The text is cut into overlapping blocks of twice a template's length, so any
copy of the template lies whole in some block. A block matches when it holds
enough of the template's distinct words. Words are ordered by how often the
whole corpus uses them: a matching block must hold one of the template's
rarest few (prefix filter), be long enough (length filter) and still have
enough template words left behind the first one met (positional filter);
the few blocks that remain are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import runtime
from starmart.llm import text_arrays as ta

runtime.ship_with_tasks(__name__)

# Names that label a text wherever their words stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# The characteristic sentence of common licences and notices.
TEMPLATES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "apache": "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "mpl": "this source code form is subject to the terms of the mozilla public license",
    "creative-commons": "this work is licensed under a creative commons attribution license",
    "all-rights-reserved": "all rights reserved",
}


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licence names and notices in every document.

    Words are runs of digits, letters (A to Z lower-cased) and characters
    outside ASCII. Returns ``id_col``, ``n_words``, ``n_base`` (places of the
    phrases), ``first_word`` and ``last_word`` (smallest and largest start of
    such a place, in words from 0; null without one), ``base_labels``,
    ``labels`` (those of matching blocks too) and ``score``: 1 with a phrase,
    else the largest share of a template found, 0 below the threshold. A null
    text counts as empty. Extra columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    vocabulary = sorted({w for t in [*phrases, *templates.values()] for w in t.split()})
    found = rows.mapInArrow(lambda b: _frequencies(b, vocabulary), "word int, n long")
    often = np.zeros(len(vocabulary), np.int64)
    for row in found.groupBy("word").agg(F.sum("n").alias("n")).collect():
        often[row["word"]] = row["n"]
    rarest_first = [w for _, w in sorted(zip(often.tolist(), vocabulary))]
    plan = _Plan(rarest_first, phrases, templates, threshold)
    schema = (
        "id long, n_words long, n_base long, first_word long, last_word long,"
        " base_labels string, labels string, score double"
    )
    return rows.mapInArrow(lambda b: _scan(b, plan), schema).withColumnRenamed("id", id_col)


def _vocabulary_hashes(vocabulary: list[str]) -> np.ndarray:
    data, offsets = ta.text_bytes(pa.array(vocabulary))
    return ta.hash_spans(data, offsets[:-1], np.diff(offsets))


def _known(column: pa.Array, hashes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice: its rows, every word's row, and its vocabulary number or -1."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    seen = np.zeros(1 << 16, dtype=bool)
    seen[ordered & np.uint64(0xFFFF)] = True
    for first, last, data, offsets in ta.slices(column):
        row, word = ta.word_hashes(ta.LOWER[data], offsets, ta.ALPHANUMERIC)
        number = np.full(len(word), -1, np.int64)
        maybe = np.flatnonzero(seen[word & np.uint64(0xFFFF)])
        at = np.minimum(np.searchsorted(ordered, word[maybe]), len(ordered) - 1)
        hit = ordered[at] == word[maybe]
        number[maybe[hit]] = order[at[hit]]
        yield first, last, row, number


def _frequencies(batches: Iterator[pa.RecordBatch], vocabulary: list[str]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(vocabulary), np.int64)
    hashes = _vocabulary_hashes(vocabulary)
    for batch in batches:
        for _, _, _, number in _known(batch.column("text"), hashes):
            total += np.bincount(number[number >= 0], minlength=len(total))
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(len(total)), pa.int32()), pa.array(total)], ["word", "n"]
    )


class _Plan:
    """Phrases and templates as word numbers, rarest word first, with each template's prefix."""

    def __init__(
        self,
        vocabulary: list[str],
        phrases: Mapping[str, str],
        templates: Mapping[str, str],
        threshold: float,
    ) -> None:
        number = {w: k for k, w in enumerate(vocabulary)}
        self.hashes = _vocabulary_hashes(vocabulary)
        self.phrases = [([number[w] for w in text.split()], label) for text, label in phrases.items()]
        self.templates = []
        for label, text in templates.items():
            words = [number[w] for w in text.split()]
            rare_first = sorted(set(words))
            needed = ceil(threshold * len(rare_first) - 1e-9)
            prefix = np.zeros(len(vocabulary) + 1, dtype=bool)
            prefix[rare_first[: len(rare_first) - needed + 1]] = True
            inside = np.zeros(len(vocabulary) + 1, dtype=bool)
            inside[rare_first] = True
            self.templates.append((label, len(words), len(rare_first), needed, prefix, inside))


def _scan(batches: Iterator[pa.RecordBatch], plan: _Plan) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = batch.num_rows
        n_words, n_base = np.zeros(size, np.int64), np.zeros(size, np.int64)
        low, high = np.full(size, np.iinfo(np.int64).max), np.full(size, -1)
        base: list[set] = [set() for _ in range(size)]
        more: dict[int, set] = {}
        score = np.zeros(size)
        for first, last, row, number in _known(batch.column("text"), plan.hashes):
            count = np.bincount(row, minlength=last - first)
            begin = np.cumsum(count) - count
            n_words[first:last] = count
            for words, label in plan.phrases:
                at = np.flatnonzero(number == words[0])
                at = at[at + len(words) <= len(number)]
                for k, word in enumerate(words):
                    at = at[(number[at + k] == word) & (row[at + k] == row[at])]
                where, place = row[at], at - begin[row[at]]
                n_base[first:last] += np.bincount(where, minlength=last - first)
                np.minimum.at(low, first + where, place)
                np.maximum.at(high, first + where, place)
                for r in np.unique(where).tolist():
                    base[first + r].add(label)
            for label, length, distinct, needed, prefix, inside in plan.templates:
                at = np.flatnonzero(prefix[number])
                window = (at - begin[row[at]]) // length
                blocks = {(r, w) for r, w in zip(row[at].tolist(), window.tolist())}
                for r, w in sorted(blocks | {(r, w - 1) for r, w in blocks if w}):
                    a = begin[r] + w * length
                    b = min(a + 2 * length, begin[r] + count[r])
                    if b - a < needed:
                        continue
                    held = number[a:b]
                    # Template words can't be rarer than the rarest prefix word met.
                    if np.count_nonzero(held >= held[prefix[held]].min()) < needed:
                        continue
                    share = len(np.unique(held[inside[held]])) / distinct
                    if share * distinct >= needed:
                        more.setdefault(first + r, set()).add(label)
                        score[first + r] = max(score[first + r], share)
        score[n_base > 0] = 1
        none = n_base == 0
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                pa.array(n_words),
                pa.array(n_base),
                pa.array(low, mask=none),
                pa.array(high, mask=none),
                pa.array([",".join(sorted(x)) for x in base]),
                pa.array([",".join(sorted(x | more.get(k, set()))) for k, x in enumerate(base)]),
                pa.array(score),
            ],
            ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
        )

"""Document fingerprints from locally consistent parsing.

A text is parsed bottom-up into phrases. Deterministic coin tossing compares
each symbol with the one before it and keeps only where they first differ,
which after a few rounds leaves tiny labels whose local minima start the
phrases. Every cut depends on a few neighbouring symbols alone, so equal
substrings get the same phrases inside, wherever they stand. Each phrase's
name is the symbol of the next level. A fingerprint keeps, for each of 64
classes of phrase names, the smallest one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import runtime
from starmart.llm import text_arrays as ta

runtime.ship_with_tasks(__name__)

BINS = 64
EMPTY = 0xFFFF
# Phrases of the first level span a few bytes; names count from this level on.
FIRST_LEVEL = 2
_ONE = np.uint64(1)
_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of 64 numbers below 65,536 per text; a null text counts as empty."""
    marks = np.full((len(texts), BINS), np.iinfo(np.uint64).max)
    for first, last, data, offsets in ta.slices(texts):
        starts, row = _byte_phrases(data, offsets)
        name = ta.hash_spans(data, starts, np.diff(np.append(starts, len(data))))
        level = 1
        while len(name):
            alone = np.bincount(row, minlength=last - first)[row] == 1
            counted = alone if level < FIRST_LEVEL else np.ones(len(row), dtype=bool)
            mixed = ta.mix(name[counted] + np.uint64(FIRST_LEVEL))
            flat = marks[first:last].reshape(-1)
            np.minimum.at(flat, row[counted] * BINS + (mixed >> np.uint64(58)).astype(np.int64), mixed << np.uint64(6))
            row, name = row[~alone], name[~alone]
            row, name = _phrases(row, name)
            level += 1
    short = (ta.mix(marks) % np.uint64(EMPTY)).astype(np.int64)
    return np.where(marks == np.iinfo(np.uint64).max, EMPTY, short)


def to_text(prints: np.ndarray) -> list[str]:
    """Four hexadecimal digits per class."""
    return [row.tobytes().hex() for row in prints.astype(">u2")]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of classes in which two fingerprints agree, row by row: 0 to 1.

    It estimates the share of phrases that two texts have in common. Two
    texts without phrases are equal: 1.
    """
    either = (a != EMPTY) | (b != EMPTY)
    agree = ((a == b) & either).sum(axis=1)
    total = either.sum(axis=1)
    return np.where(total == 0, 1.0, agree / np.maximum(total, 1))


def _toss(symbol: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Position and value of the lowest bit in which a symbol differs from the one before."""
    differ = np.ones(len(symbol), np.uint64)
    np.bitwise_xor(symbol[1:], symbol[:-1], out=differ[1:])
    differ[first] = _ONE
    place = np.bitwise_count((differ & (~differ + _ONE)) - _ONE)
    return (place << 1) | ((symbol >> place) & _ONE).astype(np.uint8)


# What the same comparison gives for two symbols of one byte.
_PAIR = np.zeros((256, 256), np.uint8)
for _k in range(7, -1, -1):
    _differ = ((np.arange(256)[:, None] ^ np.arange(256)[None, :]) >> _k) & 1
    _PAIR = np.where(_differ == 1, 2 * _k + ((np.arange(256)[None, :] >> _k) & 1), _PAIR).astype(np.uint8)
_PAIR = _PAIR.ravel()


def _toss_again(label: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Three more rounds, which leave labels below six; ``first`` marks the rows' first symbols."""
    begin = np.flatnonzero(first)
    for _ in range(3):
        pair = label.astype(np.uint16)
        pair[1:] |= pair[:-1] << 8
        pair[begin] = 1 - (label[begin] & 1) << 8 | (label[begin] & 1)
        label = _PAIR[pair]
    return label


def _minima(label: np.ndarray, first: np.ndarray) -> np.ndarray:
    """True where a phrase starts: at a row's first symbol and at local minima inside it."""
    start = first.copy()
    start[1:-1] |= (label[1:-1] < label[:-2]) & (label[1:-1] < label[2:]) & ~first[2:]
    return start


def _phrases(row: np.ndarray, name: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The next level: rows and names of phrases of the given symbols."""
    if not len(name):
        return row, name
    fresh = np.ones(len(name), dtype=bool)
    fresh[1:] = (name[1:] != name[:-1]) | (row[1:] != row[:-1])
    begin = np.flatnonzero(fresh)
    repeats = np.diff(np.append(begin, len(name)))
    row, name = row[begin], name[begin]
    first = np.ones(len(row), dtype=bool)
    first[1:] = row[1:] != row[:-1]
    label = _toss_again(_toss(name, first), first)
    name = np.where(repeats > 1, ta.mix(name + repeats.astype(np.uint64)), name)
    start = np.flatnonzero(_minima(label, first))
    size = np.diff(np.append(start, len(name)))
    place = np.arange(len(name)) - np.repeat(start, size)
    return row[start], ta.mix(np.add.reduceat(name * _POWERS[place], start))


def _byte_phrases(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and row of the first level's phrases; runs of one byte stay together."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    fresh = edge[:-1].copy()
    fresh[1:] |= data[1:] != data[:-1]
    begin = np.flatnonzero(fresh)
    first = edge[begin]
    starts = begin[_minima(_toss_again(data[begin], first), first)]
    return starts, np.searchsorted(offsets, starts, "right") - 1


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, an edited copy of it, and compare both and its neighbour.

    The edited copy replaces the last quarter of the characters (code points,
    rounded down) with the first as many of the next document in order of
    ``id_col``, or all of them if it is shorter; the last document is
    followed by the first. Documents without an id come last, and those with
    equal ids follow each other, both in order of a hash of their text. Returns ``id_col``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next``. Null texts count as empty. Extra
    columns are ignored.
    """
    from starmart.llm.neighbours import map_with_next

    schema = (
        "id long, n_chars long, edited_sha256 string, fingerprint string,"
        " edited_fingerprint string, near_edited double, near_next double"
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_with_next(texts, _edits, schema).withColumnRenamed("id", id_col)


def _edits(ids: pa.Array, texts: pa.Array, following: np.ndarray) -> pa.RecordBatch:
    """Compare the texts at ``following - 1`` with those after them."""
    whole = [x or "" for x in texts.to_pylist()]
    edited = []
    for k in following.tolist():
        text = whole[k - 1]
        cut = len(text) // 4
        edited.append(text[: len(text) - cut] + whole[k][:cut])
    own, new = fingerprints(texts), fingerprints(pa.array(edited, pa.string()))
    mine = own[following - 1]
    return pa.RecordBatch.from_arrays(
        [
            ids.take(pa.array(following - 1)),
            pa.array([len(whole[k - 1]) for k in following.tolist()], pa.int64()),
            pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
            pa.array(to_text(mine), pa.string()),
            pa.array(to_text(new), pa.string()),
            pa.array(likeness(mine, new)),
            pa.array(likeness(mine, own[following])),
        ],
        ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
    )

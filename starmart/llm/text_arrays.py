"""Words, shingles and their hashes for many texts at once, as NumPy arrays.

Tasks receive texts in Arrow batches. These helpers read the UTF-8 buffer of
a batch in place and work on slices of a few megabytes, so a task's memory
stays bounded by the slice (or by its single longest text).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# Byte classes, indexed by byte value.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Words between the white space characters tab to carriage return, and space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
# Words of digits, lower-case letters and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)
STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; nulls are empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def slices(
    column: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of rows of about ``limit`` bytes.

    Yields the first row, the row after the last, their bytes and offsets.
    """
    data, offsets = text_bytes(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start and length of every word; words never cross rows."""
    inside = in_word[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    row = np.searchsorted(offsets, starts, "right") - 1
    return row, starts, ends - starts


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    value = lengths.astype(np.uint64) * STEP
    left, at, which = lengths.astype(np.int64), starts.astype(np.int64), None
    while len(at):
        part = eight[at] & _KEEP[np.minimum(left, 8)]
        if which is None:
            value = mix(value + part)
            which = np.flatnonzero(left > 8)
        else:
            value[which] = mix(value[which] * STEP + part)
            which = which[left > 8]
        more = left > 8
        at, left = at[more] + 8, left[more] - 8
    return value


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every word."""
    row, starts, lengths = words(data, offsets, in_word)
    return row, hash_spans(data, starts, lengths)


def shingles(
    row: np.ndarray, word: np.ndarray, width: int, rows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and first word (counted over all rows) of each run of ``width`` words.

    A row with fewer words has its whole sequence as its only shingle.
    """
    full = max(len(word) - width + 1, 0)
    value = np.zeros(full, np.uint64)
    for k in range(width):
        value = value * STEP + word[k : k + full]
    same = np.flatnonzero(row[:full] == row[width - 1 :]) if full else np.zeros(0, np.int64)
    count = np.bincount(row, minlength=rows)
    begin = np.cumsum(count) - count
    short = np.flatnonzero((count > 0) & (count < width))
    if not len(short):
        return row[same], mix(value[same]), same
    few = np.zeros(len(short), np.uint64)
    for k in range(width - 1):
        there = count[short] > k
        few[there] = few[there] * STEP + word[begin[short[there]] + k]
    few = mix(few ^ mix(count[short].astype(np.uint64)))
    at = np.concatenate([same, begin[short]])
    order = np.argsort(at, kind="stable")
    return (
        np.concatenate([row[same], short])[order],
        np.concatenate([mix(value[same]), few])[order],
        at[order],
    )


def distinct(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct values, ascending, rows in order."""
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def sums(row: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
    """Sum of 64-bit values per row, modulo 2**64; ``row`` ascends."""
    total = np.zeros(rows, np.uint64)
    if len(row):
        first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
        total[row[first]] = np.add.reduceat(value, first)
    return total


def lists(row: np.ndarray, value: np.ndarray, rows: int) -> pa.ListArray:
    """One list of 64-bit values per row; ``row`` ascends."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=rows))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(value.view(np.int64)))

"""Removes byte strings that also occur in an earlier document.

Sorting every suffix of a corpus would take many times its size. Two
suffixes matter here only if they share ``length`` bytes, so the sort works
on a cover sample: positions picked by content, such that every string of
that length holds one, at the same place wherever the string occurs (its
smallest 16-byte window by hash). The suffixes at sample positions are dealt
into buckets by their first bytes, and one bucket at a time is sorted:

1. Strings around the same sample position form a block. Blocks that are
   equal as a whole get equal names, which settles long ties at once.
2. Blocks that start alike but differ further out are fetched from the
   texts, bucket by bucket, and their strings are compared one by one.

Memory is bounded by a bucket, and a bucket by its number of entries: copies
inside a task are settled there, so a passage that very many documents share
adds at most one entry per task.
"""

from __future__ import annotations

from collections.abc import Iterator
import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import runtime
from starmart.llm import text_arrays as ta
from starmart.llm.ranks import with_row_key
from starmart.llm.staging import stage

runtime.ship_with_tasks(__name__)

GRAM = 16
# Bytes of text whose arrays a task holds at once.
CHUNK = 1 << 20
# Blocks that a task gathers before it sends them on.
GATHERED = 1_000_000
# Bytes of text per group of documents and per bucket of blocks.
GROUP_BYTES = 16 << 20

_BLOCKS = "bucket int, key array<long>, name array<long>, doc array<long>, start array<int>, count array<int>"
_RUNS = "part int, bucket int, doc array<long>, start array<int>, count array<int>"


def remove_repeats(
    docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """What is left of every text, as UTF-8 bytes, without strings seen earlier.

    A byte goes if it lies in a string of ``length`` bytes that also starts
    in an earlier document; overlapping strings all count, and all are judged
    on the texts as given. Documents are ordered by id, those without one
    last. Every row is a document of its own: rows with equal ids are ordered
    by a hash of their text, and of equal rows one keeps its text. Returns ``id_col``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes), ``kept_sha256`` and
    ``kept`` (the remaining bytes, which may cut a character). Null texts
    are empty. Extra columns are ignored.
    """
    if length < GRAM + 1:
        raise ValueError(f"length must exceed {GRAM}")
    texts = with_row_key(
        docs.select(F.col(id_col).alias("given"), F.coalesce(F.col(text_col), F.lit("")).alias("text")),
        "given", "text", "id",
    )
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = int(size // GROUP_BYTES) | 1
    blocks = texts.mapInArrow(lambda batches: _blocks(batches, length, parts), _BLOCKS)
    runs = stage(
        blocks.groupBy("bucket").applyInArrow(lambda table: _settle(table, parts), _RUNS), "runs"
    )
    grouped = texts.withColumn("part", F.pmod("id", F.lit(parts)).cast("int")).groupBy("part")
    open_blocks = grouped.cogroup(runs.where("bucket >= 0").groupBy("part")).applyInArrow(
        lambda text, wanted: _fetched(text, wanted, length),
        "bucket int, doc array<long>, start array<int>, count array<int>, bytes binary",
    )
    strings = stage(
        open_blocks.groupBy("bucket").applyInArrow(lambda table: _compared(table, length, parts), _RUNS),
        "strings",
    )
    covered = runs.where("bucket < 0").union(strings).groupBy("part")
    return grouped.cogroup(covered).applyInArrow(
        lambda text, gone: _kept(text, gone, length),
        "given long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary",
    ).withColumnRenamed("given", id_col)


def _chunks(column: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """First row, bytes, offsets and place in the row; long texts come in overlapping chunks."""
    for first, last, data, offsets in ta.slices(column, CHUNK):
        if last > first + 1 or len(data) <= 2 * CHUNK:
            yield first, data, offsets, 0
        else:
            for start in range(0, len(data), CHUNK):
                part = data[start : start + CHUNK + length - 1]
                yield first, part, np.array([0, len(part)]), start


def _sample(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, start and number of strings of every block, and its key.

    The strings of a block start one after the other and share the sample
    position whose 16 bytes are the key.
    """
    width = length - GRAM + 1
    grams = len(data) - GRAM + 1
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none.view(np.uint64)
    eight = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), strides=(1,))
    gram = eight[:grams] * np.uint64(0x9E3779B97F4A7C15) + eight[8:]
    gram *= np.uint64(0xBF58476D1CE4E5B9)
    gram ^= gram >> np.uint64(29)
    gram *= np.uint64(0x94D049BB133111EB)
    # The smallest hash wins, the leftmost among equals.
    rank = (gram & np.uint64(0xFFFFFFFF00000000)) | np.arange(grams, dtype=np.uint64)
    rows = -(-grams // width)
    padded = np.full(rows * width, np.iinfo(np.uint64).max)
    padded[:grams] = rank
    square = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(square, axis=1).ravel()
    behind = np.minimum.accumulate(square[:, ::-1], axis=1)[:, ::-1].ravel()
    strings = len(data) - length + 1
    lowest = np.minimum(behind[:strings], ahead[width - 1 : width - 1 + strings])
    at = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    whole = np.ones(len(data), dtype=bool)
    ends = (offsets[1:, None] - np.arange(1, length)[None, :]).ravel()
    whole[ends[ends >= 0]] = False
    whole = whole[:strings]
    begins = whole.copy()
    begins[1:] &= (at[1:] != at[:-1]) | ~whole[:-1]
    start = np.flatnonzero(begins)
    total = np.append(np.cumsum(whole), 0)
    count = np.diff(np.append(total[start] - 1, total[-2]))
    row = np.searchsorted(offsets, start, "right") - 1
    return row, start, count, gram[at[start]]


def _blocks(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    gathered, size = [], 0
    for batch in batches:
        ids = batch.column("id").to_numpy()
        for first, data, offsets, place in _chunks(batch.column("text"), length):
            row, start, count, key = _sample(data, offsets, length)
            name = ta.hash_spans(data, start, count + length - 1)
            gathered.append((key, name, ids[first + row], start - offsets[row] + place, count))
            size += len(row)
            if size >= GATHERED:
                yield from _sent(gathered, parts)
                gathered, size = [], 0
    if size:
        yield from _sent(gathered, parts)


def _sent(gathered: list[tuple[np.ndarray, ...]], parts: int) -> Iterator[pa.RecordBatch]:
    """One row per bucket; blocks seen in an earlier document of this task are settled."""
    key, name, doc, start, count = map(np.concatenate, zip(*gathered))
    order = np.lexsort((doc, name, key))
    key, name, doc, start, count = (x[order] for x in (key, name, doc, start, count))
    copy = doc > doc[_firsts(key, name)]
    # Settled blocks only pass through; they are dealt by document.
    bucket = np.where(copy, -1 - doc % parts, (key % np.uint64(parts)).astype(np.int64))
    order = np.lexsort((doc, bucket))
    bucket = bucket[order]
    begin = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    ends = pa.array(np.append(begin, len(bucket)), pa.int32())
    columns = [(key.view(np.int64), pa.int64()), (name.view(np.int64), pa.int64()), (doc, pa.int64()),
               (start, pa.int32()), (count, pa.int32())]
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(bucket[begin], pa.int32()),
            *(pa.ListArray.from_arrays(ends, pa.array(x[order], kind)) for x, kind in columns),
        ],
        ["bucket", "key", "name", "doc", "start", "count"],
    )


def _firsts(*keys: np.ndarray) -> np.ndarray:
    """For each entry of sorted keys, the position of the first entry with equal keys."""
    new = np.zeros(len(keys[0]), dtype=bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    begin = np.flatnonzero(new)
    return np.repeat(begin, np.diff(np.append(begin, len(new))))


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return np.concatenate([c.flatten().to_numpy() for c in table.column(name).chunks] or [np.zeros(0, np.int64)])


def _by_part(bucket: int, doc: np.ndarray, start: np.ndarray, count: np.ndarray, parts: int) -> pa.Table:
    """One row per group of documents."""
    part = doc % parts
    order = np.lexsort((start, doc, part))
    part = part[order]
    begin = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.zeros(0, np.int64)
    ends = pa.array(np.append(begin, len(part)), pa.int32())
    return pa.table(
        {
            "part": pa.array(part[begin], pa.int32()),
            "bucket": pa.array(np.full(len(begin), bucket), pa.int32()),
            "doc": pa.ListArray.from_arrays(ends, pa.array(doc[order], pa.int64())),
            "start": pa.ListArray.from_arrays(ends, pa.array(start[order], pa.int32())),
            "count": pa.ListArray.from_arrays(ends, pa.array(count[order], pa.int32())),
        }
    )


def _settle(table: pa.Table, parts: int) -> pa.Table:
    """Sort a bucket: copies of earlier blocks are covered (bucket -1), the rest stay open.

    A block is open when another block with its key, in another document, differs.
    """
    bucket = table.column("bucket")[0].as_py()
    key, name, doc, start, count = (_flat(table, c) for c in ("key", "name", "doc", "start", "count"))
    if bucket < 0:
        return _by_part(-1, doc, start, count, parts)
    order = np.lexsort((doc, name, key))
    key, name, doc, start, count = (x[order] for x in (key, name, doc, start, count))
    copy = doc > doc[_firsts(key, name)]
    same_key = _firsts(key)
    group = np.flatnonzero(same_key == np.arange(len(key)))
    low, high = (f.reduceat(np.where(copy, doc[same_key], doc), group) for f in (np.minimum, np.maximum))
    size = np.diff(np.append(group, len(key)))
    contested = np.repeat(low < high, size) & ~copy
    return pa.concat_tables(
        [
            _by_part(-1, doc[copy], start[copy], count[copy], parts),
            _by_part(bucket, doc[contested], start[contested], count[contested], parts),
        ]
    )


def _texts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row keys in ascending order, and the bytes and offsets of their texts."""
    table = table.sort_by("id").combine_chunks()
    column = table.column("text")
    column = column.chunk(0) if column.num_chunks else pa.array([], pa.string())
    return table.column("id").to_numpy(), *ta.text_bytes(column)


def _fetched(text: pa.Table, wanted: pa.Table, length: int) -> pa.Table:
    """The bytes of open blocks, one row per bucket."""
    ids, data, offsets = _texts(text)
    raw, rows = data.tobytes(), []
    for k in range(wanted.num_rows):
        doc, start, count = (wanted.column(c)[k].values.to_numpy() for c in ("doc", "start", "count"))
        begin = offsets[np.searchsorted(ids, doc)] + start
        end = begin + count + length - 1
        whole = b"".join([raw[a:b] for a, b in zip(begin.tolist(), end.tolist())])
        rows.append((wanted.column("bucket")[k].as_py(), doc, start, count, whole))
    columns = list(zip(*rows)) if rows else [[]] * 5
    kinds = [pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()]
    names = ["bucket", "doc", "start", "count", "bytes"]
    return pa.table({n: pa.array(list(c), kind) for n, c, kind in zip(names, columns, kinds)})


def _compared(table: pa.Table, length: int, parts: int) -> pa.Table:
    """The strings of a bucket's open blocks that an earlier document has as well."""
    doc, start, count = (_flat(table, c).astype(np.int64) for c in ("doc", "start", "count"))
    data = np.frombuffer(b"".join(table.column("bytes").to_pylist()), np.uint8)
    size = count + length - 1
    block = np.repeat(np.arange(len(doc)), count)
    place = np.arange(len(block)) - np.repeat(np.cumsum(count) - count, count)
    value = ta.hash_spans(data, (np.cumsum(size) - size)[block] + place, np.full(len(block), length))
    owner = doc[block]
    order = np.lexsort((owner, value))
    value, owner, block, place = value[order], owner[order], block[order], place[order]
    copy = owner > owner[_firsts(value)]
    return _by_part(-1, owner[copy], (start[block] + place)[copy], np.ones(copy.sum(), np.int64), parts)


def _kept(text: pa.Table, gone: pa.Table, length: int) -> pa.Table:
    """Cut the covered bytes out of a group of documents."""
    ids, data, offsets = _texts(text)
    doc, start, count = (_flat(gone, c).astype(np.int64) for c in ("doc", "start", "count"))
    begin = offsets[np.searchsorted(ids, doc)] + start
    change = np.bincount(begin, minlength=len(data) + 1) - np.bincount(
        begin + count + length - 1, minlength=len(data) + 1
    )
    removed = np.cumsum(change[:-1]) > 0
    opens = removed.copy()
    opens[1:] &= ~removed[:-1]
    opens[offsets[:-1][np.diff(offsets) > 0]] = removed[offsets[:-1][np.diff(offsets) > 0]]
    cut, spans = (np.append(0, np.cumsum(x))[offsets] for x in (removed, opens))
    left = data[~removed].tobytes()
    ends = (offsets - cut).tolist()
    kept = [left[a:b] for a, b in zip(ends, ends[1:])]
    return pa.table(
        {
            "given": text.select(["id", "given"]).sort_by("id").column("given"),
            "n_bytes": pa.array(np.diff(offsets)),
            "n_removed": pa.array(np.diff(cut)),
            "n_spans": pa.array(np.diff(spans)),
            "kept_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string()),
            "kept": pa.array(kept, pa.binary()),
        }
    )

"""Packs documents into as few token sequences as it can, by bin completion.

What matters for packing is how many pieces there are of each length, a
table of at most ``capacity`` rows. The best-fit packing of that table is the
first solution. Unless it already needs no more sequences than all tokens
together would, a branch-and-bound search looks for a better one: it takes the
largest remaining length, tries the fillings for the space beside it, and
gives up a branch once it has wasted more than a better solution may.
The resulting plan is applied to the pieces by their rank among equals, so
the documents themselves are never gathered. Every piece carries its token
ids: the pieces of a sequence, in order of their offsets, are its tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import runtime
from starmart.llm import text_arrays as ta
from starmart.llm.ranks import position_in_group
from starmart.llm.staging import stage

runtime.ship_with_tasks(__name__)

VOCABULARY = "word_bpe_49k.json"
# Part fillings looked at in all before the best packing so far is taken.
SEARCH_STEPS = 100_000
# Part fillings looked at for one bin.
FILLING_STEPS = 2000
# Token ids of distinct words that a task remembers.
REMEMBERED_WORDS = 400_000


def pack(
    docs: DataFrame,
    capacity: int = 2048,
    tokenizer_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token ids, sequence and place of every piece of every document.

    A document is its token ids and a final id 0 (a null or empty text: the 0
    alone). Documents longer than ``capacity`` are cut into pieces of that
    length; all others stay whole. Returns ``id_col``, ``piece`` (from 0),
    ``start`` and ``length`` in the document's ids, ``ids_crc32`` (of the
    ids as little-endian 32-bit numbers), ``token_ids``, ``sequence_id`` and
    ``offset``. Token ids are not read again where they are not selected.
    Repeated document rows are packed each; extra columns are ignored.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = stage(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
            lambda batches: _pieces(batches, path, capacity),
            "id long, piece int, start long, length long, ids_crc32 long, token_ids array<int>",
        ),
        "pieces",
    )
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect():
        counts[row["length"]] = row["n"]
    plan = plan_bins(counts)
    tasks = max(64, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranked = position_in_group(
        pieces, "length", F.pmod(F.xxhash64("id", "piece"), F.lit(tasks)), ["id", "piece"], "rank"
    )
    place = F.arrow_udf(lambda length, rank: _places(length, rank, plan), "sequence_id long, offset long")
    placed = ranked.withColumn("place", place("length", "rank"))
    return placed.select(F.col("id").alias(id_col), *pieces.columns[1:], "place.sequence_id", "place.offset")


# Bins filled alike: (length, pieces of it) in the order of their offsets, and the number of bins.
Filling = tuple[tuple[int, int], ...]
Packing = list[tuple[Filling, int]]


def plan_bins(counts: np.ndarray) -> list[np.ndarray]:
    """Where the pieces of each length go.

    ``counts[n]`` is the number of pieces of length n, and the largest index
    the capacity. Returns, per length, rows of (first rank, pieces per bin,
    first bin, offset in the bin): from that rank on, pieces of the length
    fill consecutive bins.
    """
    plan: list[list[tuple[int, int, int, int]]] = [[] for _ in counts]
    used, bins = np.zeros(len(counts), np.int64), 0
    for filling, times in fewest_bins(counts):
        offset = 0
        for length, per_bin in filling:
            plan[length].append((int(used[length]), per_bin, bins, offset))
            used[length] += times * per_bin
            offset += length * per_bin
        bins += times
    return [np.array(rows, np.int64).reshape(-1, 4) for rows in plan]


def fewest_bins(counts: np.ndarray) -> Packing:
    """A packing with no more bins than best fit needs, and fewer where the search finds one."""
    capacity = len(counts) - 1
    total = int(np.arange(len(counts)) @ counts)
    best = best_fit(counts)
    fewest = sum(times for _, times in best)
    steps = 0

    def branches(left: np.ndarray, bins: int, waste: int) -> Iterator[tuple[np.ndarray, int, int, tuple[Filling, int]]]:
        """What may follow: the pieces left, bins and waste so far, and the bins just filled."""
        nonlocal steps
        largest = int(np.flatnonzero(left)[-1])
        rest = left.copy()
        rest[largest] -= 1
        found, looked = _completions(rest, capacity - largest, (fewest - 1) * capacity - total - waste)
        steps += looked
        for room, chosen in found:
            lengths, each = np.unique([largest, *chosen], return_counts=True)
            filling = tuple(zip(lengths.tolist(), each.tolist()))
            most = int((left[lengths] // each).min())
            if room:
                most = max(1, min(most, ((fewest - 1) * capacity - total - waste) // room))
            for times in sorted({1, most}, reverse=True):
                after = left.copy()
                after[lengths] -= times * each
                yield after, bins + times, waste + times * room, (filling, times)

    path: Packing = []
    open_branches = [branches(counts, 0, 0)] if fewest * capacity - total >= capacity else []
    while open_branches and steps < SEARCH_STEPS:
        left, bins, waste, step = next(open_branches[-1], (None, 0, 0, None))
        if left is None:
            open_branches.pop()
            del path[-1:]
        elif waste <= (fewest - 1) * capacity - total:
            if left.any():
                path.append(step)
                open_branches.append(branches(left, bins, waste))
            else:
                best, fewest = [*path, step], bins
                if fewest * capacity - total < capacity:
                    break
    return best


def best_fit(counts: np.ndarray) -> Packing:
    """Best fit, largest pieces first: each goes where it leaves the least room.

    Bins filled alike are handled together, so the work depends on the number
    of lengths and not on that of pieces.
    """
    capacity = len(counts) - 1
    open_bins: list[list[tuple[Filling, int]]] = [[] for _ in counts]
    for length in np.flatnonzero(counts)[::-1].tolist():
        pieces = int(counts[length])
        for room in range(length, capacity):
            while pieces and open_bins[room]:
                filling, times = open_bins[room].pop()
                pieces = _fill(open_bins, room, filling, times, length, pieces)
        if pieces:
            _fill(open_bins, capacity, (), pieces, length, pieces)
    return [group for groups in open_bins for group in groups if group[0]]


def _fill(
    open_bins: list[list[tuple[Filling, int]]], room: int, filling: Filling, times: int, length: int, pieces: int
) -> int:
    """Put pieces into bins with equal room, each bin full before the next; returns how many are left."""
    each = room // length
    full = min(times, pieces // each)
    rest = min(pieces - full * each, each) if full < times else 0
    if full:
        open_bins[room - each * length].append(((*filling, (length, each)), full))
    if rest:
        open_bins[room - rest * length].append(((*filling, (length, rest)), 1))
    untouched = times - full - (rest > 0)
    if untouched and filling:
        open_bins[room].append((filling, untouched))
    return pieces - full * each - rest


def _completions(left: np.ndarray, space: int, spare: int) -> tuple[list[tuple[int, list[int]]], int]:
    """Fillings of ``space`` that waste at most ``spare``, least waste first, as (waste, lengths), and the steps taken.

    No filling leaves room for another piece: it would be dominated by the
    one with that piece.
    """
    sizes = np.flatnonzero(left[: space + 1])[::-1].tolist()
    free = [int(left[s]) for s in sizes]
    total = [0] * (len(sizes) + 1)
    for k in range(len(sizes) - 1, -1, -1):
        total[k] = total[k + 1] + sizes[k] * free[k]
    found: list[tuple[int, list[int]]] = []
    stack: list[tuple[int, int, int, list[int]]] = [(0, space, space + 1, [])]
    steps = 0
    while stack and steps < FILLING_STEPS:
        # ``unused`` is the smallest length passed over so far while a piece of it was free.
        k, room, unused, chosen = stack.pop()
        steps += 1
        while k < len(sizes) and sizes[k] > room:
            k += 1
        if room - total[k] > spare:
            continue
        if k == len(sizes):
            if room < unused:
                found.append((room, chosen))
            continue
        most = min(free[k], room // sizes[k])
        for n in range(most + 1):
            passed = sizes[k] if n < free[k] else unused
            stack.append((k + 1, room - n * sizes[k], passed, chosen + [sizes[k]] * n))
    return sorted(found, key=lambda f: (f[0], [-n for n in f[1]])), steps


def _places(lengths: pa.Array, ranks: pa.Array, plan: list[np.ndarray]) -> pa.Array:
    """Sequence and offset of pieces, given their lengths and their ranks among equals."""
    length, rank = lengths.to_numpy(), ranks.to_numpy()
    sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
    for n in np.unique(length).tolist():
        own = np.flatnonzero(length == n)
        step = np.searchsorted(plan[n][:, 0], rank[own], "right") - 1
        first, per_bin, bins, begin = plan[n][step].T
        sequence[own] = bins + (rank[own] - first) // per_bin
        offset[own] = begin + (rank[own] - first) % per_bin * n
    return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int) -> Iterator[pa.RecordBatch]:
    words = WordTokens(path)
    for batch in batches:
        ids = batch.column("id")
        for first, last, data, offsets in ta.slices(batch.column("text")):
            tokens, ends = words.encode(data, offsets)
            rows, parts = [], []
            for r in range(last - first):
                whole = np.append(tokens[ends[r] : ends[r + 1]], np.uint32(0)).astype("<u4")
                for piece, start in enumerate(range(0, len(whole), capacity)):
                    part = whole[start : start + capacity]
                    rows.append((first + r, piece, start, len(part), zlib.crc32(part.tobytes())))
                    parts.append(part)
            row, piece, start, length, crc = np.array(rows, np.int64).T
            ends = pa.array(np.append(0, np.cumsum(length)), pa.int32())
            token_ids = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(parts).view(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [ids.take(pa.array(row)), pa.array(piece, pa.int32()), *map(pa.array, (start, length, crc)), token_ids],
                ["id", "piece", "start", "length", "ids_crc32", "token_ids"],
            )


class WordTokens:
    """Token ids of many texts, with every distinct word tokenized once.

    The vocabulary's tokenizer never joins characters across white space, nor
    letters with digits or punctuation, so texts are cut there. Apostrophes
    and characters outside Latin letters can bind differently: words with
    them go to the tokenizer whole.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        # The byte alphabet: printable Latin-1 stands for itself, the rest for 256 upwards.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        self.alphabet = {b: b for b in shown}
        for b in range(256):
            self.alphabet.setdefault(b, 256 + len(self.alphabet) - len(shown))
        self.forget()

    def forget(self) -> None:
        self.places: dict[int, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows, and where each row's ids end."""
        starts, lengths = _units(data, offsets)
        value = ta.hash_spans(ta.LOWER[data], starts, lengths)
        distinct, some, which = np.unique(value, return_index=True, return_inverse=True)
        if len(self.places) > REMEMBERED_WORDS:
            self.forget()
        keys, places = distinct.tolist(), self.places
        new = np.array([k for k, key in enumerate(keys) if key not in places], np.int64)
        ids, sizes, raw = [], [], data.tobytes()
        begins = starts[some[new]]
        for k, a, b in zip(new.tolist(), begins.tolist(), (begins + lengths[some[new]]).tolist()):
            places[keys[k]] = len(places)
            found = self._word(raw[a:b])
            ids += found
            sizes.append(len(found))
        self.ids = np.concatenate([self.ids, np.array(ids, np.uint32)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.array(sizes, np.int64))])
        place = np.array([places[key] for key in keys], np.int64)[which]
        begin = self.ends[place]
        count = self.ends[place + 1] - begin
        total = np.concatenate([[0], np.cumsum(count)])
        at = np.arange(total[-1]) + np.repeat(begin - total[:-1], count)
        return self.ids[at], total[np.searchsorted(starts, offsets, "left")]

    def _word(self, word: bytes) -> list[int]:
        if word.isalpha():
            return [t.id for t in self.model.tokenize(word.lower().decode())]
        text = word.decode()
        if text.isalpha() and max(text) < "\u0100":
            mapped = text.lower().encode().decode("latin-1").translate(self.alphabet)
            return [t.id for t in self.model.tokenize(mapped)]
        return self.tokenizer.encode(text, add_special_tokens=False).ids


# White space, letters (any byte outside ASCII may belong to one), and the rest.
_KIND = np.full(256, 2, np.uint8)
_KIND[~ta.NOT_SPACE] = 0
_KIND[65:91] = _KIND[97:123] = _KIND[128:] = 1
# Bytes of apostrophes and of characters other than ASCII and Latin letters.
_ODD = np.zeros(256, dtype=bool)
_ODD[39] = _ODD[0x97] = _ODD[0xB7] = _ODD[0xC0:0xC3] = _ODD[0xC4:] = True


def _units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the spans that are tokenized on their own."""
    kind = _KIND[data]
    cut = np.ones(len(data) + 1, dtype=bool)
    cut[1:-1] = kind[1:] != kind[:-1]
    odd = np.flatnonzero(_ODD[data])
    if len(odd):
        row, starts, lengths = ta.words(data, offsets, ta.NOT_SPACE)
        whole = np.unique(np.searchsorted(starts, odd, "right") - 1)
        depth = np.zeros(len(data) + 1, np.int32)
        np.add.at(depth, starts[whole] + 1, 1)
        np.add.at(depth, starts[whole] + lengths[whole], -1)
        cut &= np.cumsum(depth) == 0
    cut[offsets] = True
    inside = kind > 0
    starts = np.flatnonzero(inside & cut[:-1])
    return starts, np.flatnonzero(inside & cut[1:]) + 1 - starts

"""Finds personal data and the terms that give it away.

Emails, IP addresses, card numbers and phone numbers are found by their form.
Other words can reveal them as well: a name that stands only in texts with one
address tells a reader whose address it is. How much a word tells is estimated
from the documents of the whole corpus that hold both, in shares of the
information needed to name the value: 0 if the word says nothing about it, 1 if
it settles it. Words above a threshold are personal data too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from math import log
from operator import and_
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
import xxhash

from starmart import runtime
from starmart.llm import text_arrays as ta
from starmart.llm.staging import stage

runtime.ship_with_tasks(__name__)

KINDS = ("email", "ip", "card", "phone", "term")
# Words on each side of a value that are its surroundings.
BESIDE = 4
# Smallest shingles of a text that tell whether another text is a near copy.
MARKS = 12
# A word reveals a value if it leaves at most this share of the information
# needed to name it, and at most this many bits.
MISSING_SHARE = 0.25
MISSING_BITS = 1.0
# Expected number of words that chance alone would put beside a value as often.
CHANCE = 0.05
# Words are looked up by this many low bits of their hash before the exact join.
FILTER_BITS = 20

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGIT = re.compile("[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Words as ASCII letters (A to Z lower-cased) and characters outside ASCII.
_WORD = re.compile(r"[A-Za-z\x80-\U0010ffff]+")
_LETTER = ta.ALPHANUMERIC.copy()
_LETTER[48:58] = False

_LOWER = {c: c + 32 for c in range(65, 91)}

_SPAN = "struct<start: long, kind: int, end: long>"


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Counts and places of personal data in every document.

    Returns ``id_col``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``n_term``, ``base_spans`` (all but terms) and ``all_spans``: arrays of
    (start, kind, end) in code points, end exclusive, kinds numbered as in
    KINDS, sorted. Terms that overlap another value are left out. A null or
    empty text has none. Every row is returned, also when its id is null or
    repeats; extra columns are ignored.
    """
    return _found(docs, id_col, text_col).drop("key").withColumnRenamed("id", id_col)


def _key(id_col: str, text_col: str) -> Column:
    """Tells rows apart by id and text, so that a repeated or null id does no harm."""
    return F.xxhash64(id_col, text_col).alias("key")


def _found(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    texts = docs.select(_key(id_col, text_col), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = stage(
        texts.mapInArrow(
            _values,
            f"key long, id long, spans array<{_SPAN}>,"
            " held array<struct<value: long, marks: array<long>>>, words array<long>",
        ),
        "personal-data",
    )
    terms = _revealing_terms(texts, found)
    named = found.select("key", "id", "spans")
    if terms is None:
        named = named.withColumn("terms", F.lit(None).cast(f"array<{_SPAN}>"))
    else:
        named = named.join(terms, "key", "left")
    apart = F.filter(
        F.coalesce("terms", F.array().cast(f"array<{_SPAN}>")),
        lambda t: ~F.exists("spans", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])),
    )
    result = named.withColumn("all_spans", F.array_sort(F.concat("spans", apart)))
    counts = [
        F.size(F.filter("all_spans", _is_kind(k))).cast("long").alias(f"n_{kind}")
        for k, kind in enumerate(KINDS)
    ]
    return result.select("key", "id", *counts, F.col("spans").alias("base_spans"), "all_spans")


def _is_kind(number: int) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == number


def written(spans: str) -> Column:
    """A span column as text: ``kind:start:end``, joined with commas."""
    names = F.lit(list(KINDS))
    return F.array_join(
        F.transform(
            spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])
        ),
        ",",
    )


def redact(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every value replaced by its kind in brackets, as in ``[EMAIL]``.

    All rows and columns are kept, null texts stay null. Values that overlap
    are replaced as one, named for the first.
    """
    found = _found(docs, id_col, text_col).where(F.size("all_spans") > 0)
    joined = docs.select(_key(id_col, text_col), F.struct("*").alias("row")).join(
        found.select("key", "all_spans").dropDuplicates(["key"]), "key", "left"
    )
    columns = docs.columns

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.column("row").field(text_col)
            for first, last, _, _ in ta.slices(whole):
                part = batch.slice(first, last - first)
                row = part.column("row")
                spans = part.column("all_spans").to_pylist()
                texts = [_without(t, s) if s else t for t, s in zip(row.field(text_col).to_pylist(), spans)]
                new = pa.array(texts, whole.type)
                yield pa.RecordBatch.from_arrays(
                    [new if c == text_col else row.field(c) for c in columns], columns
                )

    return joined.mapInArrow(replaced, docs.schema)


def _without(text: str, spans: list[dict]) -> str:
    """``text`` with every run of overlapping spans replaced by the kind of its first."""
    parts, end = [], 0
    for span in spans:
        if span["start"] >= end:
            parts += [text[end : span["start"]], f"[{KINDS[span['kind']].upper()}]"]
        end = max(end, span["end"])
    return "".join([*parts, text[end:]])


def values(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of every email, IP address, card and phone number."""
    found = []
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, 0, end))
        at = text.find("@", max(end, at + 1))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
            if all(len(p) <= 3 and int(p) <= 255 for p in parts):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _checksum(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                    found.append((m.start(), 3, m.end()))
    return sorted(found)


def _checksum(digits: str) -> bool:
    """Luhn's check of a card number."""
    own = [int(c) for c in reversed(digits)]
    return (sum(own[::2]) + sum(sum(divmod(2 * d, 10)) for d in own[1::2])) % 10 == 0


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of the values of every text; where there are any, what the text holds beside them."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
    held_type = pa.list_(pa.struct([("value", pa.int64()), ("marks", pa.list_(pa.int64()))]))
    for batch in batches:
        spans, held, words = [], [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            own = values(text)
            spans.append([{"start": a, "kind": k, "end": b} for a, k, b in own])
            marks, distinct = _marks(text) if own else ([], [])
            words.append(distinct)
            around = {text[a:b].lower(): _around(text, a, b) for a, _, b in own}
            held.append([{"value": _digest(v), "marks": [near, *marks]} for v, near in around.items()])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("key"),
                batch.column("id"),
                pa.array(spans, span),
                pa.array(held, held_type),
                pa.array(words, pa.list_(pa.int64())),
            ],
            ["key", "id", "spans", "held", "words"],
        )


def _digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text) >> 1


def _around(text: str, start: int, end: int) -> int:
    """A hash of the words on both sides of a value."""
    before = _WORD.findall(text[max(0, start - 20 * BESIDE) : start])[-BESIDE:]
    after = _WORD.findall(text[end : end + 20 * BESIDE])[:BESIDE]
    return _digest(" ".join([*before, "|", *after]).translate(_LOWER))


def _marks(text: str) -> tuple[list[int], np.ndarray]:
    """Min-hashes of a text's three-word shingles, and its distinct words."""
    data = ta.LOWER[np.frombuffer(text.encode(), np.uint8)]
    row, word = ta.word_hashes(data, np.array([0, len(data)]), _LETTER)
    if not len(word):
        return [0] * MARKS, word.view(np.int64)
    _, shingle, _ = ta.shingles(row, word, 3, 1)
    seeds = np.arange(MARKS, dtype=np.uint64) * ta.STEP
    marks = [int(ta.mix(shingle + seed).min() >> np.uint64(1)) for seed in seeds]
    return marks, np.unique(word).view(np.int64)


def _in_unlike_texts() -> Column:
    """False for groups in which all texts have some mark in common, as exact copies have."""
    marks = [F.col("marks")[k] for k in range(MARKS + 1)]
    return reduce(and_, [F.min(mark) != F.max(mark) for mark in marks])


def _revealing_terms(texts: DataFrame, found: DataFrame) -> DataFrame | None:
    """Places of all words that reveal a value, per document; None if there are none.

    With P(v) the share of documents that hold the value v, naming v takes
    ``log(1 / P(v))``. A word w leaves ``log(1 / P(v | w))`` of that, where
    P(v | w) is the lower confidence bound of the share of w's documents that
    hold v. So two documents are enough for a word found nowhere else, while
    a word that also stands without the value needs more. Pairs that chance
    could bring about are left out (among fewer than 80 documents, two are no
    evidence), as are those that only copies of one text hold.

    Only words that stand in texts with values at least half of the time can
    pass. They are picked first, which keeps the table of pairs small.
    """
    holders = found.where(F.size("held") > 0)
    repeated = stage(
        holders.select(F.explode("held").alias("held"))
        .select("held.*")
        .groupBy("value")
        .agg(F.count("*").alias("of_value"), _in_unlike_texts().alias("unlike"))
        .where("unlike")
        .drop("unlike"),
        "repeated-values",
    )
    if repeated.isEmpty():
        return None
    beside = stage(
        holders.select(F.explode("words").alias("hash")).groupBy("hash").agg(F.count("*").alias("n")).where("n > 1"),
        "words-beside-values",
    )
    everywhere = texts.mapInArrow(_counted(_filter(beside)), "hash long, n long")
    everywhere = everywhere.groupBy("hash").agg(F.sum("n").alias("of_word"))
    telling = stage(
        beside.join(everywhere, "hash").where(F.col("n") * 2 >= F.col("of_word")).select("hash", "of_word"),
        "telling-words",
    )
    wanted = (
        holders.select("key", F.explode("words").alias("hash"))
        .join(telling, "hash")
        .join(
            holders.select("key", F.explode("held").alias("held")).select("key", "held.*").join(repeated, "value"),
            "key",
        )
    )
    pairs = wanted.groupBy("value", "hash", "of_value", "of_word").agg(
        F.count("*").alias("n"), F.min("marks").alias("one"), _in_unlike_texts().alias("unlike")
    )
    documents = float(found.count())
    needed = F.log(F.lit(documents) / F.col("of_value"))
    missing = -F.log(_at_least(F.col("n"), F.col("of_word")))
    likely = stage(
        pairs.where("unlike")
        .where((missing <= MISSING_BITS * log(2)) & (missing <= MISSING_SHARE * needed))
        .where(F.col("n") * needed >= log(max(documents, 1) / CHANCE))
        .select("value", "hash", "one"),
        "likely-words",
    )
    # Near copies differ from each other in some marks, but not from any one of them in all.
    other = ~F.exists(F.zip_with("marks", "one", lambda a, b: a == b), lambda same: same)
    revealing = stage(
        wanted.select("value", "hash", "marks").join(likely, ["value", "hash"]).where(other).select("hash").distinct(),
        "revealing-words",
    )
    if revealing.isEmpty():
        return None
    place = F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end")
    hits = texts.mapInArrow(_placed(_filter(revealing)), "key long, hash long, start long, end long")
    return hits.join(revealing, "hash").groupBy("key").agg(F.collect_set(place).alias("terms"))


def _at_least(hits: Column, trials: Column) -> Column:
    """Wilson's lower bound of a share, one standard error below it."""
    share = hits / trials
    spread = F.sqrt(share * (1 - share) / trials + 1 / (4 * trials * trials))
    return (share + 1 / (2 * trials) - spread) / (1 + 1 / trials)


def _filter(words: DataFrame) -> np.ndarray:
    """True at the low bits of every hash in ``words``; at most one entry per place is gathered."""
    low = words.select(F.col("hash").bitwiseAND((1 << FILTER_BITS) - 1).alias("low")).distinct()
    wanted = np.zeros(1 << FILTER_BITS, dtype=bool)
    wanted[low.toArrow().column("low").to_numpy()] = True
    return wanted


def _wanted_words(batch: pa.RecordBatch, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each slice: keys, bytes and offsets, and row, span and hash of words that may be wanted."""
    for first, last, data, offsets in ta.slices(batch.column("text")):
        lower = ta.LOWER[data]
        row, starts, lengths = ta.words(lower, offsets, _LETTER)
        value = ta.hash_spans(lower, starts, lengths)
        at = np.flatnonzero(wanted[value & np.uint64(len(wanted) - 1)])
        keys = batch.column("key").slice(first, last - first)
        yield keys, data, offsets, row[at], starts[at], starts[at] + lengths[at], value[at].view(np.int64)


def _counted(wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents per word, summed over each slice so that a common word costs one row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, row, _, _, value in _wanted_words(batch, wanted):
                words, n = np.unique(ta.distinct(row, value)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["hash", "n"])

    return count


def _placed(wanted: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every place of the words, in code points."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, data, offsets, row, starts, ends, value in _wanted_words(batch, wanted):
                if len(row):
                    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                    begin = points[offsets[row]]
                    yield pa.RecordBatch.from_arrays(
                        [
                            keys.take(pa.array(row)),
                            pa.array(value),
                            pa.array(points[starts] - begin),
                            pa.array(points[ends] - begin),
                        ],
                        ["key", "hash", "start", "end"],
                    )

    return place

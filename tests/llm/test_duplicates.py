"""Duplicate search against brute force."""

from collections import Counter, defaultdict
from fractions import Fraction
import hashlib
import random
import re

import pytest

from starmart.llm.components import components
from starmart.llm.decontamination import find_contained
from starmart.llm.ngram_jaccard import ngram_jaccard_join
from starmart.llm.substring_dedup import find_repeats
from starmart.llm.suffix_dedup import remove_repeats
from tests.llm.corpora import sentence, table, texts


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def shingles(words, width):
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + width]) for k in range(len(words) - width + 1)}


def groups(sets, threshold):
    """Smallest reachable key per key, comparing all pairs that share a shingle."""
    top = {k: k for k in sets}

    def root(k):
        while top[k] != k:
            k = top[k]
        return k

    holders = defaultdict(list)
    for k in sorted(sets):
        for other, n in Counter(o for s in sets[k] for o in holders[s]).items():
            if n >= threshold * (len(sets[k]) + len(sets[other]) - n):
                a, b = sorted((root(k), root(other)))
                top[b] = a
        for s in sets[k]:
            holders[s].append(k)
    return {k: root(k) for k in sets}


@pytest.mark.parametrize("width, threshold", [(4, Fraction(17, 20)), (5, Fraction(4, 5)), (2, Fraction(4, 5))])
def test_similar_groups_match_brute_force(spark, width, threshold):
    rows = texts()
    sets = {3 * k: shingles(re.findall(r"[^\x20\x09-\x0D]+", low(t)), width) for k, t in enumerate(rows)}
    want = {k: (len(sets[k]), top) for k, top in groups(sets, threshold).items()}
    got = ngram_jaccard_join(table(spark, rows), width, threshold).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


def test_block_comparison_finds_links_across_blocks(spark, monkeypatch):
    from starmart.llm import cells

    rows = texts()
    want = {tuple(r) for r in ngram_jaccard_join(table(spark, rows)).collect()}
    monkeypatch.setattr(cells, "BLOCK_SHINGLES", 100)
    assert {tuple(r) for r in ngram_jaccard_join(table(spark, rows)).collect()} == want


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(50)] + [(100, 100 + k) for k in range(30)] + [(7, 7), (None, 1)]
    got = {r.id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(51)} | {100 + k: 100 for k in range(30)}


def test_bytes_left_match_brute_force(spark):
    rows = texts()
    first, want = {}, {}
    for k, text in enumerate(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first.setdefault(data[i : i + 50], k) < k:
                gone[i : i + 50] = b"\x01" * 50
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = len(re.findall(b"\x01+", bytes(gone)))
        want[3 * k] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest(), kept)
    got = remove_repeats(table(spark, rows)).collect()
    assert {r[0]: (*r[1:5], bytes(r[5])) for r in got} == want


def test_rows_with_missing_or_repeated_ids_lose_repeats_each(spark):
    a, b, own = (sentence(random.Random(k), 40) for k in range(3))
    rows = [(1, a), (2, own), (2, a), (3, b), (3, b), (None, f"{b}z"), (None, a), (None, None)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = Counter((r.doc_id, bytes(r.kept).decode()) for r in got)
    assert left == Counter([(1, a), (2, own), (2, ""), (3, b), (3, ""), (None, "z"), (None, ""), (None, "")])


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(8)
    one, two = sentence(rng, 50), sentence(rng, 80)
    short_lines = re.sub(r"((?:\S+ ){3}\S+) ", r"\1\n", one)
    rows = texts() + [
        f"{sentence(rng, 33)} {one} {sentence(rng, 20)}",
        f"{sentence(rng, 2)} {one.upper()} {sentence(rng, 70)}\n{two}",
        f"{sentence(rng, 9)}\n\n{short_lines}\n{sentence(rng, 60)}",
        f"{two} {sentence(rng, 300)} {two}",
        " ".join(one.split()[:39]),
        "na " * 200, "na " * 90, f"{'ba ' * 40}{'co ' * 37}x", f"{'ba ' * 34}{'co ' * 70}y", sentence(rng, 500),
    ]
    split = [low(t).encode().split() for t in rows]
    first = {}
    for k, words in enumerate(split):
        for at in range(len(words) - 49):
            first.setdefault(tuple(words[at : at + 50]), k)
    got = defaultdict(list)
    for r in find_repeats(table(spark, rows)).collect():
        assert r.first_doc_id < r.doc_id and r.n_words >= 40
        text = (rows[r.doc_id // 3] or "").encode()
        before, inside = text[: r.start].split(), text[r.start : r.end].split()
        assert len(inside) == r.n_words
        got[r.doc_id // 3].append((len(before), len(before) + r.n_words))
        # Most of what is reported stands in earlier documents.
        own = shingles(low(text[r.start : r.end].decode()).split(), 5)
        earlier = set().union(*(shingles([w.decode() for w in split[k]], 5) for k in range(r.doc_id // 3)))
        assert len(own & earlier) >= 0.8 * len(own)
    for k, words in enumerate(split):
        for at in range(len(words) - 49):
            if first[tuple(words[at : at + 50])] < k:
                assert any(min(b, at + 50) - max(a, at) >= 40 for a, b in got[k])
    assert not {len(rows) - 6, len(rows) - 1} & set(got)


def test_passages_of_rows_with_missing_or_repeated_ids(spark):
    text = sentence(random.Random(9), 60)
    rows = [(None, text), (5, text), (6, f"a {text}"), (6, f"b {text}"), (7, None)]
    got = find_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 99, r.first_doc_id) for r in got) == [(6, 5), (6, 5), (99, 5)]


def test_contained_items_match_brute_force(spark):
    import random

    rng = random.Random(5)
    items = [sentence(rng, n) for n in (3, 5, 8, 30, 90)] + [None, ""]
    rows = texts() + [
        f"{sentence(rng, 100)} {item.upper()}! {sentence(rng, 9)}" for item in items if item
    ] + [items[0], " ".join(items[4].split()[:80]), " ".join(items[4].split()[:40])]
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    own = {k: shingles(words.findall(low(t)), 5) for k, t in enumerate(items)}
    want = {
        (3 * k, i)
        for k, t in enumerate(rows)
        for i, s in own.items()
        if s and len(s & shingles(words.findall(low(t)), 5)) >= 0.8 * len(s)
    }
    bench = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id long, text string")
    got = [(r.doc_id, r.item_id) for r in find_contained(table(spark, rows), bench).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) >= 6


def test_empty_tables_give_empty_results(spark):
    empty = table(spark, texts()[:1]).where("false")
    items = spark.createDataFrame([(1, "a b c d e")], "item_id long, text string")
    assert ngram_jaccard_join(empty).count() == 0
    assert remove_repeats(empty).count() == 0
    assert find_repeats(empty).count() == 0
    assert find_contained(empty, items).count() == 0
    assert find_contained(table(spark, texts()), items.where("false")).count() == 0

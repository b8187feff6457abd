"""Operators on single documents: licences, shards, packing, personal data, fingerprints, languages."""

from collections import defaultdict
import hashlib
import os
import random
import struct
import zlib

import numpy as np

from starmart.llm import fingerprints, language_id, license_scan, packing, personal_data, sharding
from tests.llm.corpora import sentence, table, texts


def test_license_places_and_templates(spark):
    notice = license_scan.TEMPLATES["bsd"]
    rows = ["The MIT License, and the mit license", "general public\nlicense", "mit licenses", None,
            f"{sentence(random.Random(3), 500)} {notice.upper()}", "this and in the of", "all rights reserved"]
    got = {r.doc_id // 3: tuple(r)[1:] for r in license_scan.scan_licenses(table(spark, rows)).collect()}
    assert got[0] == (7, 2, 1, 5, "mit", "mit", 1.0)
    assert got[1][:6] == (3, 1, 0, 0, "gpl", "gpl")
    assert got[2] == (2, 0, None, None, "", "", 0.0) and got[3] == (0, 0, None, None, "", "", 0.0)
    assert got[4][4:] == ("", "bsd", 1.0) and got[5][5] == "" and got[6][5] == "all-rights-reserved"


def test_growing_moves_rows_only_to_the_new_shard(spark):
    rows = texts() * 5
    even = sharding.SlotMap.even(4)
    got = sharding.shard(table(spark, rows), even).collect()
    places = defaultdict(list)
    for r in got:
        assert r.size == len((rows[r.doc_id // 3] or "").encode()) + 1
        assert r.text_crc32 == zlib.crc32((rows[r.doc_id // 3] or "").encode())
        assert r.grown_shard in (r.shard, 4)
        places[r.shard].append(r.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    again = sharding.shard(table(spark, rows), even.grown()).collect()
    assert {r.doc_id: r.shard for r in again} == {r.doc_id: r.grown_shard for r in got}


def test_rebalancing_evens_out_bytes():
    slots = {s: 100 if s % 4 == 0 else 10 for s in range(64)}
    loads = [0] * 4
    for s, owner in enumerate(sharding.SlotMap.even(4, 64).rebalanced(slots).owners):
        loads[owner] += slots[s]
    assert max(loads) - min(loads) <= 100


def test_packed_pieces_restore_every_document(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    tokenizer.encode_special_tokens = True
    rows = texts() + ["it's I'M don’t’s “Hello” he…", "12,345.67 a1b2 <|endoftext|>", "ΣΑΣ İstanbul ẞ x\x1cy"]
    bins, pieces, tokens, total = defaultdict(list), defaultdict(list), {}, 0
    for r in packing.pack(table(spark, rows), capacity=64).collect():
        bins[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id // 3].append((r.piece, r.start, r.length, r.ids_crc32))
        tokens[r.doc_id // 3, r.piece] = r.token_ids
    for k, text in enumerate(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        total += len(ids)
        cut = [ids[a : a + 64] for a in range(0, len(ids), 64)]
        want = [(p, 64 * p, len(c), zlib.crc32(struct.pack(f"<{len(c)}I", *c))) for p, c in enumerate(cut)]
        assert sorted(pieces[k]) == want
        assert [tokens[k, p] for p in range(len(cut))] == cut
    for own in bins.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, n in own) <= 64
    assert len(bins) <= 1.05 * -(-total // 64)


def test_values_are_found_by_their_form():
    # Made-up values of every kind, and some that only look like one.
    text = "a.b@x-y.co.uk 1.2.3.4.5 999.1.1.1 or 4539 1488 0343 6467, +44 (0)20 7946-0958 x@y @z.com"
    found = [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.values(text)]
    assert found == [("email", "a.b@x-y.co.uk"), ("ip", "1.2.3.4"), ("card", "4539 1488 0343 6467"),
                     ("phone", "+44 (0)20 7946-0958")]


def test_words_that_name_an_address_are_terms(spark):
    # Made-up addresses: one stands beside the same rare nickname in every text.
    rng = random.Random(4)
    rows = [f"{sentence(rng, 20)} Zorblax jo@example.com {sentence(rng, 20)}" for _ in range(5)]
    rows += [f"{sentence(rng, 9)} é zorblax {sentence(rng, 9)}", None, ""]
    rows += [f"{sentence(rng, 20)} u{k}@example.com {sentence(rng, 20)}" for k in range(40)]
    found = {r.doc_id // 3: r for r in personal_data.find_personal_data(table(spark, rows)).collect()}
    assert all(found[k].n_email == 1 and found[k].n_term == 1 for k in range(5)) and found[5].n_term == 1
    clean = {r.doc_id // 3: r.text for r in personal_data.redact(table(spark, rows)).collect()}
    assert "[TERM] [EMAIL]" in clean[0] and "é [TERM] " in clean[5] and clean[6] is None
    assert len(clean) == len(rows) and not any("@" in (t or "") for t in clean.values())


def test_redaction_bears_overlaps_and_any_id(spark):
    # Made-up values: the first number is too long for a phone number but passes as a card number.
    rows = [(1, "call +4539148803436467 or +4539148803436 today"), (1, "mail jo@example.com"), (1, "mail jo@example.com"),
            (None, "at 10.0.0.1 now"), (None, None), (2, "nothing here")]
    docs = spark.createDataFrame([(i, t, "own", 7) for i, t in rows], "doc_id long, text string, key string, all_spans int")
    got = personal_data.redact(docs)
    assert got.columns == docs.columns and {r[2:] for r in got.collect()} == {("own", 7)}
    assert sorted((r.text or "" for r in got.collect())) == sorted(
        ["call +[CARD] or [PHONE] today", "mail [EMAIL]", "mail [EMAIL]", "at [IP] now", "", "nothing here"])
    assert personal_data._without("ab cdefgh ij", [{"start": 3, "kind": 3, "end": 7}, {"start": 4, "kind": 2, "end": 9}]) == "ab [PHONE] ij"


def test_fingerprints_follow_shared_text(spark):
    rows = texts()
    got = sorted(fingerprints.fingerprint_edits(table(spark, rows)).collect())
    assert [r.doc_id for r in got] == [3 * k for k in range(len(rows))]
    prints = defaultdict(set)
    for r in got:
        prints[rows[r.doc_id // 3] or ""].add(r.fingerprint)
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert all(len(p) == 1 for p in prints.values())
    assert got[-1].near_edited > 0.8  # followed by the empty first text: only its tail is cut


def test_documents_with_missing_or_repeated_ids_have_neighbours(spark):
    rows = [(k // 2 if k < 20 else None, sentence(random.Random(k), 20)) for k in range(40)]
    got = fingerprints.fingerprint_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_chars) for r in got) == sorted(
        (k is None, k or 0, len(t)) for k, t in rows)
    # Every text is followed by another: one circle through all documents.
    edits = {hashlib.sha256((t[: len(t) - len(t) // 4] + n[: len(t) // 4]).encode()).hexdigest(): (i, j)
             for i, (_, t) in enumerate(rows) for j, (_, n) in enumerate(rows) if i != j}
    following = dict(edits[r.edited_sha256] for r in got)
    at, seen = 0, set()
    while at not in seen:
        seen.add(at)
        at = following[at]
    assert len(seen) == len(rows)


def test_equal_insides_share_phrases_at_any_offset():
    import pyarrow as pa

    text = sentence(random.Random(6), 400)
    prints = fingerprints.fingerprints(pa.array([text, f"shifted {text}", sentence(random.Random(7), 400)]))
    near = fingerprints.likeness(prints[[0, 0]], prints[[1, 2]])
    assert near[0] > 0.9 and near[1] < 0.2


def test_languages_are_told_apart(spark):
    rng = random.Random(8)
    letters = {"aa": "abcde ", "bb": "fghij ", "cc": "klmno ", "dd": "pqrst ", "ee": "uvwxy ", "ff": "abfgk "}
    rows = [(lang, "".join(rng.choices(own, k=80))) for lang, own in letters.items() for _ in range(30)]
    rows += [(None, "abc"), ("aa", None), ("aa", "123 !"), ("bb", "")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    model = language_id.train(docs)
    got = language_id.predict(docs.withColumnRenamed("text", "t"), model, "t").collect()
    known = [r for r in got if r.lang_pred != "und"]
    assert len(got) == len(rows) and len(known) == len(rows) - 3
    assert sum(r.lang == r.lang_pred for r in known) >= len(known) - 3
    assert language_id.predict(docs, language_id.train(docs.where("false"))).where("lang_pred != 'und'").count() == 0


def test_codewords_differ():
    for count in (1, 2, 4, 5, 30):
        codes = language_id.codewords(count)
        assert len(np.unique(codes, axis=0)) == count


def test_empty_documents(spark):
    empty = table(spark, texts()).where("false")
    for function in (license_scan.scan_licenses, personal_data.find_personal_data, packing.pack,
                     fingerprints.fingerprint_edits, personal_data.redact):
        assert function(empty).count() == 0


def test_a_name_far_from_an_address_is_a_term(spark):
    # Made-up name and addresses. One name shares two unlike texts with one address; the other
    # only copies of one text, and a shared passage.
    rng = random.Random(9)
    rows = [f"Quibblex {sentence(rng, 300)} jo@example.com {sentence(rng, 20)}" for _ in range(2)]
    copied = f"Wumplex {sentence(rng, 60)} al@example.com {sentence(rng, 60)}"
    rows += [copied, copied, f"{copied} once more"]
    passage = f"{sentence(rng, 10)} Fizzlex bo@example.com {sentence(rng, 10)}"
    rows += [f"{sentence(rng, 50)} {passage} {sentence(rng, 50)}" for _ in range(2)]
    rows += [sentence(rng, 50) for _ in range(100)]
    docs = table(spark, rows)
    clean = {r.doc_id // 3: r.text for r in personal_data.redact(docs).collect()}
    assert all(clean[k].startswith("[TERM] ") for k in range(2))
    assert all(clean[k].startswith("Wumplex ") for k in (2, 3, 4))
    assert all("Fizzlex [EMAIL]" in clean[k] for k in (5, 6))
    assert [clean[k] for k in range(7, len(rows))] == rows[7:]


def test_values_equal_plain_patterns(spark):
    # Made-up values in random order, run together with and without separators.
    import re

    rng = random.Random(10)
    parts = ["a.b@c-d.org", "x@y", "@", "10.0.0.1", "300.1.1.1", "1.2.3", "4539 1488 0343 6467", "4539148803436467",
             "4539148803436468", "+44 20 7946 0958", "+1", "(0)", " ", "-", ".", ", ", "é", "word", "\n", "7"]
    forms = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def luhn(digits: str) -> bool:
        doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        want = []
        for kind, form in enumerate(forms):
            for m in re.finditer(form, text):
                digits = re.sub("[^0-9]", "", m[0])
                good = (True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True,
                        12 <= len(digits) <= 19 and luhn(digits), 9 <= len(digits) <= 15)[kind]
                if good:
                    want.append((m.start(), kind, m.end()))
        assert personal_data.values(text) == sorted(want), text


def test_only_texts_are_sent_to_be_given_a_language(spark, capsys):
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, None, None), (4, "12", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs)
    found = language_id.predict(docs, model)
    assert [(r.doc_id, r.lang, r.lang_pred) for r in found.orderBy("doc_id").collect()] == [
        (1, "en", "en"), (2, "de", "de"), (3, None, "und"), (4, None, "und")
    ]
    found.where("lang_pred != 'und' and not ambiguous").select("doc_id").explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" not in plan and plan.count("ArrowEvalPython") == 1

"""Power-of-two pieces restore every document and fill their buckets."""

from collections import defaultdict
import os
import struct
import zlib

from starmart.llm import binary_packing
from starmart.llm.packing import VOCABULARY
from tests.llm.corpora import table, texts


def test_pieces_restore_every_document(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    tokenizer.encode_special_tokens = True
    rows = texts() + ["it's I'M don’t", None, "a b c"]
    found, buckets = defaultdict(list), defaultdict(list)
    pieces = binary_packing.decompose(table(spark, rows), capacity=64).collect()
    for r in pieces:
        found[r.doc_id // 3].append(r)
        buckets[r.length].append(r.bucket_row)
        assert r.offset == 0 and r.length == len(r.token_ids)
    assert len({r.sequence_id for r in pieces}) == len(pieces)
    assert all(sorted(b) == list(range(len(b))) for b in buckets.values())
    for k, text in enumerate(rows):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        own = sorted(found[k], key=lambda r: r.start)
        assert [i for r in own for i in r.token_ids] == ids
        assert [r.length for r in own] == binary_packing.lengths(len(ids), 64)
        for r in own:
            part = ids[r.start : r.start + r.length]
            assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part)) and r.doc_tokens == len(ids)


def test_lengths_are_falling_powers_of_two():
    for total in range(1, 200):
        found = binary_packing.lengths(total, 16)
        assert sum(found) == total and found == sorted(found, reverse=True)
        assert all(n & (n - 1) == 0 and n <= 16 for n in found)
        rest = [n for n in found if n < 16]
        assert len(set(rest)) == len(rest)


def test_batches_hold_one_length_and_the_wanted_tokens(spark):
    pieces = binary_packing.decompose(table(spark, texts()), capacity=64)
    sizes = defaultdict(int)
    for r in binary_packing.batches(pieces, 128).collect():
        sizes[r.length, r.batch] += r.length
    last = {length: max(b for n, b in sizes if n == length) for length, _ in sizes}
    assert all(size == 128 for (length, batch), size in sizes.items() if batch < last[length])
    assert max(sizes.values()) == 128


def test_repeated_missing_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], schema)
    got = binary_packing.decompose(docs).collect()
    assert sorted((r.doc_id or 0, r.start, r.length) for r in got) == [(0, 0, 1), (1, 0, 2), (1, 0, 2), (1, 2, 1), (1, 2, 1)]
    assert binary_packing.decompose(docs.limit(0)).collect() == []

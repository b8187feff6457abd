"""Cuts documents into pieces of power-of-two lengths, one piece to a sequence.

A document of 13 tokens becomes pieces of 8, 4 and 1. Pieces of one length
form a bucket, from which batches are drawn: their sequences are equally long,
so nothing is padded, and no sequence holds tokens of two documents.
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
from starmart.llm.packing import VOCABULARY, WordTokens
from starmart.llm.ranks import position_in_group
from starmart.llm.staging import stage

runtime.ship_with_tasks(__name__)

END_OF_TEXT = 2


def decompose(
    docs: DataFrame,
    capacity: int = 4096,
    tokenizer_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Token ids and bucket of every power-of-two piece of every document.

    A document is its token ids and a final id 2 (a null or empty text: the 2
    alone). It is cut into as many pieces of ``capacity``, a power of two, as
    it fills, and the rest into falling powers of two. Returns ``id_col``,
    ``start`` and ``length`` in the document's ids, ``ids_crc32`` (of the ids
    as little-endian 32-bit numbers), ``doc_tokens``, ``token_ids``,
    ``bucket_row`` (the piece's number among those of its length, from 0),
    ``sequence_id`` and ``offset`` (0: a piece is a sequence). Token ids are
    not read again where they are not selected. Documents with repeated or
    missing ids are cut each; extra columns are ignored. ``tokenizer_dir``
    defaults to the environment variable TOKENIZER_DIR.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = stage(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
            lambda batches: _pieces(batches, path, capacity),
            "id long, start long, length long, ids_crc32 long, doc_tokens long, token_ids array<int>",
        ),
        "binary-pieces",
    )
    tasks = max(64, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = F.pmod(F.xxhash64("id", "start"), F.lit(tasks))
    ranked = position_in_group(pieces, "length", dealt, ["id", "start", "ids_crc32"], "bucket_row")
    buckets = capacity.bit_length()
    return ranked.select(
        F.col("id").alias(id_col),
        *pieces.columns[1:],
        "bucket_row",
        (F.col("bucket_row") * buckets + F.log2("length").cast("long")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )


def batches(pieces: DataFrame, tokens: int) -> DataFrame:
    """Add ``batch``: the number of the batch of ``tokens`` tokens that a sequence belongs to.

    All sequences of a batch have one length. Only the last batch of each
    length may be smaller. ``batch`` counts within a length.
    """
    return pieces.withColumn("batch", F.expr(f"bucket_row div greatest({int(tokens)} div length, 1)"))


def lengths(total: int, capacity: int) -> list[int]:
    """Lengths of the pieces of ``total`` tokens, in order."""
    rest = total % capacity
    powers = [1 << k for k in range(capacity.bit_length() - 1, -1, -1)]
    return [capacity] * (total // capacity) + [p for p in powers if rest & p]


def _pieces(found: Iterator[pa.RecordBatch], path: str, capacity: int) -> Iterator[pa.RecordBatch]:
    words = WordTokens(path)
    for batch in found:
        ids = batch.column("id")
        for first, last, data, offsets in ta.slices(batch.column("text")):
            tokens, ends = words.encode(data, offsets)
            # Every document's final id goes behind its tokens.
            ids32 = np.insert(tokens, ends[1:], END_OF_TEXT).astype("<u4")
            begins = ends + np.arange(len(ends))
            totals = np.diff(begins)
            cut = [lengths(n, capacity) for n in totals.tolist()]
            row = np.repeat(np.arange(last - first), [len(c) for c in cut])
            length = np.array([n for c in cut for n in c], np.int64)
            bounds = np.append(0, np.cumsum(length))
            raw = memoryview(ids32.tobytes())
            crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(first + row)),
                    pa.array(bounds[:-1] - begins[row]),
                    pa.array(length),
                    pa.array(crc, pa.int64()),
                    pa.array(totals[row]),
                    pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids32.view(np.int32))),
                ],
                ["id", "start", "length", "ids_crc32", "doc_tokens", "token_ids"],
            )

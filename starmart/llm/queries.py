"""The text operators applied to the tables of a folder.

Each function takes the session and the folder that holds the Parquet tables
and returns the operator's result over the whole table.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    binary_packing,
    decontamination,
    fingerprints,
    hard_negatives,
    language_id,
    license_scan,
    manifest,
    ngram_jaccard,
    packing,
    personal_data,
    sharding,
    substring_dedup,
    suffix_dedup,
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of the item found."""
    return decontamination.find_contained(
        _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark")
    )


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 % or more of their four-word shingles."""
    return ngram_jaccard.ngram_jaccard_join(
        _table(spark, sf_dir, "documents"), words=4, threshold=Fraction(85, 100)
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    return license_scan.scan_licenses(_table(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in eight shards, and its shard after adding a ninth."""
    placed = sharding.shard(_table(spark, sf_dir, "documents"), sharding.SlotMap.even(8))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard",
        "virtual_slot", "map_version",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out of training."""
    docs = _table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train(docs.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language_id.predict(rows, model)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places and checksums of every document's pieces in sequences of at most 2048 tokens."""
    return packing.pack(_table(spark, sf_dir, "documents"), capacity=2048).drop("token_ids")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document, with a digest of what was found by its form."""
    found = personal_data.find_personal_data(_table(spark, sf_dir, "documents"))
    return found.select(
        "doc_id",
        "n_email",
        "n_ip",
        "n_card",
        "n_phone",
        F.sha2(personal_data.written("base_spans").cast("binary"), 256).alias("base_sha256"),
        personal_data.written("all_spans").alias("spans"),
        "n_term",
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it."""
    return fingerprints.fingerprint_edits(_table(spark, sf_dir, "documents"))


def repeated_paragraphs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every paragraph that repeats an earlier one, exactly or nearly."""
    return substring_dedup.find_repeats(_table(spark, sf_dir, "documents"))


def text_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every text without 50-byte strings that earlier documents hold."""
    return suffix_dedup.remove_repeats(_table(spark, sf_dir, "documents"), length=50).drop("kept")


def hard_negative_triples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; every seventh has its label moved on by one."""
    vectors = _table(spark, sf_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(vectors.withColumn("label", moved), F.col("vec_id") % 50 == 0)


def row_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merkle proofs of all documents, checked on a copy in which a seventh has a wrong length."""
    wrong = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    counted = F.when(wrong, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    return manifest.prove(_table(spark, sf_dir, "documents"), changed={"n_chars": counted})


def power_of_two_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Checksums and buckets of every document's power-of-two pieces of at most 4096 tokens."""
    pieces = binary_packing.decompose(_table(spark, sf_dir, "documents"), capacity=4096)
    return pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "bucket_row"
    )

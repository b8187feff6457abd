"""Prepares a text corpus for training, stage by stage.

``run`` applies STAGES to the documents of a folder of Parquet tables. Every
stage takes the documents its predecessor kept and returns them with the
same columns; the last one returns token sequences. Between stages the
documents are written as Parquet to the shared work folder, so a stage can
be run again from there.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontamination, language_id, ngram_jaccard, packing, personal_data
from starmart.llm.ranks import with_row_key
from starmart.llm.staging import stage


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no language or can't be told apart.

    The classifiers learn from the documents' own labels. Without any label
    no language is known, and every document stays.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs
    scored = language_id.predict(docs.select(F.struct("*").alias("document"), "text"), model)
    clear = (F.col("lang_pred") != language_id.UNKNOWN) & ~F.col("ambiguous")
    return scored.where(clear).select("document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of every group of near duplicates.

    Every row is a document of its own, also when its id is null or repeats;
    a document without an id stays only if its whole group has none.
    """
    keyed = with_row_key(docs.select(F.struct("*").alias("document")), "document.doc_id", "document.text", "key")
    groups = ngram_jaccard.ngram_jaccard_join(
        keyed.select("key", "document.text"), words=5, threshold=Fraction(4, 5), id_col="key"
    )
    repeats = groups.where("component_id < key").select("key")
    return keyed.join(repeats, "key", "left_anti").select("document.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table.

    Documents are told apart by their text, so it doesn't matter whether they have an id.
    """
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    keyed = docs.select(F.struct("*").alias("document"), F.xxhash64("text").alias("key"), "text")
    leaks = decontamination.find_contained(keyed, items, id_col="key").select("key").distinct()
    return keyed.join(leaks, "key", "left_anti").select("document.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in every text by its kind."""
    return personal_data.redact(docs).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars"))
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into token ids and place them in sequences of at most 2048 tokens."""
    return packing.pack(docs, capacity=2048)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

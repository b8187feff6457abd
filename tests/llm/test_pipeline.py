"""All stages over a small folder of tables."""

from collections import Counter
import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import sentence, table, texts


def test_rows_without_an_id_or_with_a_repeated_one_are_dropped_too(spark, tmp_path):
    item, other = sentence(random.Random(9), 30), sentence(random.Random(8), 30)
    rows = [(1, other), (1, other), (None, other), (None, f"before {item}"), (2, "a clean text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    single = corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path))
    assert Counter(map(tuple, single.collect())) == Counter([rows[0], *rows[3:]])
    clean = corpus_pipeline.without_benchmarks(spark, single, str(tmp_path))
    assert {tuple(r) for r in clean.collect()} == {rows[0], rows[4]}


def test_stages_keep_clean_documents(spark, tmp_path):
    item = sentence(random.Random(9), 30)
    rows = [*texts(), f"before {item} after"]
    docs = table(spark, rows).select("doc_id", "text", "lang", "source", "n_chars")
    extra = docs.limit(1).select(F.lit(None).cast("long").alias("doc_id"), F.lit("a text without an id").alias("text"),
                                 "lang", "source", "n_chars")
    clashing = {c: F.lit("own") for c in ("score", "lang_pred", "document", "row", "key", "all_spans", "component_id", "id")}
    docs.union(extra).union(docs.where("doc_id = 0")).withColumns(clashing).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert not result.where("token_ids is null or size(token_ids) != length").count()
    found = [r.doc_id for r in result.select("doc_id").distinct().collect()]
    kept = {i // 3 for i in found if i is not None}
    assert None in found
    assert len(rows) - 1 not in kept and not {0, 1, 2} & kept
    assert {len(rows) - 2, len(rows) - 3} <= kept

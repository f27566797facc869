"""The whole chain from raw documents to token ids."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerline.llm.exact_dedup import normalised


def stored(spark, scratch, docs, labels) -> str:
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels.write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_each_stage_takes_effect(spark, small_root, scratch):
    """Stored documents, with two made-up ones: a copy in other white space and a near copy in capitals."""
    docs, labels = (spark.read.parquet(f"{small_root}/{name}.parquet") for name in ("documents", "labels"))
    first = docs.where(F.length("text") > 500).orderBy("doc_id").limit(1)
    copy = first.withColumns({"doc_id": F.lit(10**6).cast("long"), "text": F.replace("text", F.lit(" "), F.lit("  "))})
    near = first.withColumns({"doc_id": F.lit(10**6 + 1).cast("long"), "text": F.translate("text", ascii_lowercase, ascii_uppercase)})
    root = stored(spark, scratch, docs.unionAll(copy).unionAll(near), labels)
    kept = {}
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, corpus_pipeline.saved(stage(spark, docs, root))
        assert docs.columns == columns
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert kept["toxicity"] >= {10**6, 10**6 + 1} and 10**6 not in kept["exact dedup"] and 10**6 + 1 not in kept["near dedup"]
    assert docs.groupBy(normalised(F.col("text"))).agg(F.count_distinct("doc_id").alias("n")).where("n > 1").count() == 0

    tokens = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in tokens.collect()} == kept["source mix"]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    assert all(list(r.input_ids) == library.encode(text[r.doc_id], add_special_tokens=False).ids for r in tokens.collect())


@pytest.mark.parametrize("rows", ["odd_docs", "no_docs"])
def test_odd_and_missing_documents(spark, scratch, rows, request):
    docs = request.getfixturevalue(rows)
    labels = spark.createDataFrame([(0, 1, 0), (3, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    found = corpus_pipeline.run(spark, stored(spark, scratch, docs, labels))
    assert {r.doc_id for r in found.collect()} <= {r.doc_id for r in docs.collect()}
    assert (found.count() > 0) == (docs.count() > 0)

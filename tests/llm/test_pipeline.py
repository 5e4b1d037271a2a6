"""The corpus pipeline: what each stage keeps, and that it does not run without labels."""

import os
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallybook.llm import bpe, simhash
from tallybook.session import fresh_path


def test_each_stage_hands_on_what_it_should(spark, sf001):
    docs, kept = spark.read.parquet(os.path.join(sf001, "documents.parquet")), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        path = fresh_path(spark, name)
        stage(spark, docs, sf001).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns[:len(columns)] == columns
        kept[name] = docs.collect()
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(os.path.join(sf001, "labels.parquet")).where("quality IS NOT NULL").collect()}
    good = {r["doc_id"] for r in kept["quality_classifier"]}
    assert sum((i in good) == bool(q) for i, q in labels.items()) > 0.95 * len(labels)

    def texts(name):
        return {re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "") for r in kept[name]}

    assert len(kept["exact_dedup"]) == len(texts("exact_dedup")) == len(texts("quality_classifier"))
    groups = simhash.near_duplicate_groups(spark.createDataFrame(kept["exact_dedup"], docs.schema.fieldNames()[:len(columns)]))
    assert {r["doc_id"] for r in kept["simhash_near_dedup"]} == {r["component_id"] for r in groups.select("component_id").distinct().collect()}
    assert {r["doc_id"] for r in kept["source_mixing"]} <= {r["doc_id"] for r in kept["simhash_near_dedup"]}
    machine = bpe.Automaton(bpe.read_tokenizer(spark))
    assert len(kept["bpe_encoding"]) == len(kept["source_mixing"])
    assert all(bytes(r["token_ids"]) == machine.encode(r["text"] or "") for r in kept["bpe_encoding"][:50])


def test_no_labels_no_corpus(spark, sf001):
    folder = fresh_path(spark, "unlabelled")
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    docs.limit(5).write.parquet(f"{folder}/documents.parquet")
    docs.select("doc_id", F.lit(None).cast("int").alias("quality"), F.lit(0).alias("toxic")).limit(5).write.parquet(f"{folder}/labels.parquet")
    with pytest.raises(ValueError, match="no rule of quality"):
        corpus_pipeline.keep_good_documents(spark, docs, folder)

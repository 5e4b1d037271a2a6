"""Prepares a corpus for training in five stages, each written as Parquet before the next one starts."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm import bpe, exact_dedup, jobs, mixing, quality_model, simhash
from tallybook.session import fresh_path

#: Bytes of text in one shard of the mixture.
SHARD_BYTES = 32 << 20


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier scores below 0.7. Without usable labels there is no classifier, and the
    job fails instead of dropping the whole corpus."""
    model = jobs.learned_quality(spark, sf_dir)
    if not model[1]:
        raise ValueError("no rule of quality can be learned: labels.parquet holds too few labels of documents that are not held out")
    return quality_model.score_quality(docs, model, score_col="_quality").where(F.col("_quality") >= 0.7).drop("_quality")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies: 3-word shingles, at most 3 differing bits."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, most_bits=3)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes documents by source weight, some of them twice, in shuffled shards."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards = max(1, math.ceil(1.5 * size / SHARD_BYTES))
    return mixing.write_order(mixing.mix_sources(docs, share=1.5, shards=shards), shards)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds every text's token ids, as little-endian 32-bit numbers."""
    return bpe.encode_texts(docs, bpe.read_tokenizer(spark))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents.parquet`` of the folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_path(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

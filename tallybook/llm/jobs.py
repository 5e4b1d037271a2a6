"""One entry point per training-text operator, each taking ``(spark, data_dir)`` and returning one row per document.

They read ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``) and ``labels.parquet`` from the folder
and give the operators' results as plain columns and digests that can be compared between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybook.llm import (
    alignment, bpe, exact_dedup, filter_audit, language, masked_lm, mixing, packing, quality_model, simhash, substring_dedup,
)
from tallybook.llm import quality_rules as rules
from tallybook.llm.text import stored, whole_text


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def held_out() -> Column:
    """Whether a document is kept out of learning: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts are equal up to white space, and which document of each group stays."""
    return exact_dedup.exact_duplicates(documents(spark, data_dir))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics, the verdict of the quality rules, and a digest of the text without boilerplate for every document."""
    return rules.apply_quality_rules(documents(spark, data_dir)).withColumn("clean_sha256", F.sha2("clean_text", 256)).drop("clean_text")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the weighted mixture takes from every document."""
    mixed = mixing.mix_sources(documents(spark, data_dir), keep=["doc_id"])
    return mixed.select("row.doc_id", "mix.*")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints over 3-word shingles, and the groups linked by at most 3 differing bits."""
    return simhash.near_duplicate_groups(documents(spark, data_dir), shingle_words=3, most_bits=3)


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of every document's token ids and of the text decoded from them."""
    spec = bpe.read_tokenizer(spark, tokenizer)
    encoded = bpe.encode_texts(documents(spark, data_dir).select("doc_id", "text"), spec).drop("text")
    return bpe.decode_texts(encoded, spec).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang")
    model = language.learn_languages(docs.where(~held_out()))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def learned_quality(spark: SparkSession, data_dir: str) -> tuple:
    """The quality model of the labelled documents that are not held out."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality").where(~held_out())
    chosen = F.broadcast(quality_model.sample_labels(labels))  # 20,000 rows at most; texts stay where they are
    return quality_model.learn_quality(documents(spark, data_dir).select("doc_id", "text").join(chosen, "doc_id"))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality."""
    scored = quality_model.score_quality(documents(spark, data_dir).select("doc_id", "text"), learned_quality(spark, data_dir), score_col="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a network trained on the corpus predicts every character of every document from both sides."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return masked_lm.score_texts(docs, masked_lm.learn_network(docs)).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once passages that an earlier document holds are removed."""
    return substring_dedup.remove_repeated_passages(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document."""
    return alignment.alignment_statistics(documents(spark, data_dir), alignment.read_pair())


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies when all are packed into sequences of 1,024 tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(documents(spark, data_dir), bpe.read_tokenizer(spark, path), capacity=1024, end_token=2)
    return packing.pack(pieces.drop("token_ids"), capacity=1024)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, alone and after one another, in all 120 orders: too few words (A),
    too few different words (B), many capitals (C), symbols (D), and copies of earlier documents (E)."""
    text = whole_text("text")
    docs = documents(spark, data_dir).select("doc_id", "source", text.alias("text"), F.btrim(text, F.lit(" \t\n\x0b\x0c\r")).alias("trimmed"))
    words = F.when(F.col("trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("trimmed", r"[\x20\x09-\x0D]+"))
    facts = docs.withColumn("words", words).select(
        "doc_id", "source", F.sha2("text", 256).alias("digest"), (F.size("words") < 200).alias("few_words"),
        (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("few_different"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.length("text")).alias("capitals"),
        F.regexp_like("text", F.lit("[#$%&*|]")).alias("symbols"))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    rows = filter_audit.later_copies(stored(facts, "filter-facts"), "digest").join(labels, "doc_id", "left")
    filters = {"A": "few_words", "B": "few_different", "C": "capitals", "D": "symbols", "E": "is_copy"}
    return filter_audit.audit_filters(rows, {name: F.col(c) for name, c in filters.items()},
                                      {"good": F.col("good") == 1, "toxic": F.col("toxic") == 1}, F.coalesce("source", F.lit("")))

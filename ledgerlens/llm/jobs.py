"""Corpus jobs of ``(spark, tables_dir) -> DataFrame``.

``tables_dir`` holds ``documents`` (``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``), ``labels`` (``doc_id``, ``quality``, ``toxic``) and ``benchmark``
(``item_id``, ``text``) as ``<name>.parquet``.  Every job covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (
    decontamination, language, licences, packing, quality, ranking, repair, scoring, sentences, sharding, simhash, suffixes,
)
from ledgerlens.llm.texts import fold_of
from ledgerlens.sources.tables import read_table


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones; the rest is held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.learn_languages(docs.where(fold_of("doc_id") != 0))
    return language.identify_language(docs, model).withColumn("held_out", fold_of("doc_id") == 0)


def score_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document, learned from four fifths of them; the rest is held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = fold_of("doc_id") == 1
    return scoring.score_texts(docs, scoring.train_model(docs.where(~held_out))).withColumn("held_out", held_out)


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of each item that they hold."""
    return decontamination.contained_items(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def shard_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, for 16 shards of near-equal size."""
    return sharding.shard_documents(read_table(spark, tables_dir, "documents"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels")
    weights = quality.gram_weights(docs, quality.trusted_sample(labels))
    return quality.judge_quality(docs, weights, toxic_words=quality.learn_toxic_words(docs, labels)).select(
        "doc_id", *quality.STATISTICS, "llr", "base_failed", "kept"
    )


def remove_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur twice in the corpus."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return suffixes.remove_repeated_strings(docs).select(
        "doc_id", (F.octet_length("text") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("text", 256).alias("kept_sha256"),
    )


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the sentences of passages that occur before."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return sentences.remove_repeated_sentences(docs).select("doc_id", "n_removed", "n_spans", "text")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens that hold every token of every document once."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"))


def rank_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents closest in wording to each benchmark item."""
    return ranking.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def scan_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document: where the counted phrases stand, and all labels found."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return licences.summarize_notices(licences.find_notices(docs, licences.rarest_first(docs)))


def digest_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation, with a checksum of the repaired turns as lines ``role:text``."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair.repair_conversations(turns).withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")

"""Prepares a raw text corpus for training: five stages from documents to packed sequences.

Each stage is a function of ``(spark, docs, tables_dir)``.  It works on every
document that the stage before it kept; its result is written as Parquet and
read again before the next one starts, so a lost executor or a restart repeats
one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, packing, quality, sentences, simhash
from ledgerlens.llm.texts import stored
from ledgerlens.session import new_work_dir
from ledgerlens.sources.tables import read_table


def _beside_own_columns(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``work`` while all columns but id and text have other names, so that none clashes with what it adds."""
    names = {c: f"_column_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    done = work(docs.withColumnsRenamed(names))
    return done.select(*(names.get(c, c) for c in docs.columns)).toDF(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, toxic ones included."""
    labels = read_table(spark, tables_dir, "labels")
    weights = quality.gram_weights(docs, quality.trusted_sample(labels))
    toxic_words = quality.learn_toxic_words(docs, labels)
    return _beside_own_columns(docs, lambda rows: quality.judge_quality(rows, weights, toxic_words=toxic_words).where("kept"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of every near-duplicate group: the one with the smallest id, or any of several with that id.

    A row without an id counts as the last of its group.  If it stays, it gets
    a negative id that no other row has, so that later stages can tell it apart.
    """
    # Stored, because the numbers have to be the same whenever the rows are read.
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    first = (
        groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
        .groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "_row")).alias("first"))
        .select("first._row")
    )
    lowest = min(0, rows.agg(F.min("doc_id")).first()[0] or 0)
    kept = rows.join(first, "_row", "left_semi")
    return kept.withColumn("doc_id", F.coalesce("doc_id", F.lit(lowest - 1) - F.col("_row"))).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur in an earlier document; drop documents of which nothing is left."""
    left = _beside_own_columns(
        docs, lambda rows: sentences.remove_repeated_sentences(rows).where("n_removed = 0 OR trim(text) <> ''")
    )
    return left.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in docs.columns else left


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = decontamination.contained_items(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated passage removal", drop_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_into_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over ``documents``; intermediate tables go to the session's shared folder."""
    docs = read_table(spark, tables_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Finding benchmark items inside training documents.

An item is contained in a document if the document holds at least
``containment`` of the item's shingles, runs of five words.  Items are
partitioned by their number of shingles, and each partition has its own MinHash
sketch size: as many of an item's smallest shingle hashes as could be missing
from a document that contains the item, plus one.  Such a document therefore
holds at least one shingle of the sketch, however long it is, so the search
misses nothing; candidates are then verified by counting the shingles that
document and item share.

Documents are read once.  A filter of fixed size with the shingles of all items
goes to every task, and only shingles that pass it are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.texts import RunHasher, Words, filled, text_chunks, word_runs
from ledgerlens.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
FILTER_BITS = 25


def _shingles(rows: DataFrame, key: str, length: int, passing: np.ndarray | None = None) -> DataFrame:
    """Distinct shingle hashes of each row, all or those in the filter ``passing``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunHasher()
        for batch, data, offsets in text_chunks(batches):
            hashes, doc = word_runs(Words(data, offsets, hasher), length, hasher)
            if passing is not None:
                slot = hashes >> np.uint64(64 - FILTER_BITS)
                hit = passing[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 != 0
                hashes, doc = hashes[hit], doc[hit]
            keys = batch.column(0).take(pa.array(doc))
            yield pa.RecordBatch.from_arrays([keys, pa.array(hashes.view(np.int64))], names=[key, "shingle"])

    found = rows.select(F.col(key).cast("bigint"), F.col("text").cast("binary")).mapInArrow(
        find, f"{key} bigint, shingle bigint"
    )
    return found.distinct()


def _filter_of(shingles: DataFrame) -> np.ndarray:
    """Bit set of the leading ``FILTER_BITS`` bits of all shingle hashes; its size never changes."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << FILTER_BITS, dtype=bool)
        for batch in filled(batches):
            bits[batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits, bitorder="little").tobytes()])], names=["bits"])

    passing = np.zeros(1 << FILTER_BITS - 3, dtype=np.uint8)
    for row in shingles.select("shingle").coalesce(8).mapInArrow(fill, "bits binary").toLocalIterator():
        passing |= np.frombuffer(row.bits, dtype=np.uint8)
    return passing


def contained_items(
    docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``items`` has ``item_id`` and ``text``.  Returns ``doc_id``, ``item_id``,
    ``item_shingles``, ``shared_shingles`` and their ratio ``containment``.
    Words are compared with ASCII letters in lower case.  A text of fewer words
    than a shingle is one shingle; null and empty texts have none and match
    nothing.  Repeated rows and ids count once; without items or documents the
    result is empty; other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    wanted = _shingles(items, "item_id", shingle_words).checkpoint()
    held = _shingles(docs, "doc_id", shingle_words, _filter_of(wanted)).checkpoint()

    sizes = wanted.groupBy("item_id").agg(F.count(F.lit(1)).alias("item_shingles"))
    # Partitions double in size; the largest item of a partition sets its sketch size.
    upper = F.pow(F.lit(2.0), F.ceil(F.log2("item_shingles")))
    sketch_size = F.floor(upper * (1 - containment) + 1e-9) + 1
    smallest = Window.partitionBy("item_id").orderBy("shingle")
    sketches = (
        wanted.join(sizes, "item_id").withColumn("place", F.row_number().over(smallest))
        .where(F.col("place") <= sketch_size).select("item_id", "item_shingles", "shingle")
    )
    candidates = held.join(sketches, "shingle").select("doc_id", "item_id", "item_shingles").distinct()
    shared = (
        # Each item brings its own shingles: a document with very many items does not meet all of its shingles for each.
        candidates.join(wanted, "item_id").join(held, ["doc_id", "shingle"])
        .groupBy("doc_id", "item_id", "item_shingles").agg(F.count(F.lit(1)).alias("shared_shingles"))
    )
    return shared.withColumn("containment", F.col("shared_shingles") / F.col("item_shingles")).where(
        F.col("containment") >= containment
    )

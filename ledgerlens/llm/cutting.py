"""Removing byte ranges from the texts of documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from ledgerlens.llm.texts import filled


def cut(text: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What is left of ``text`` without ``ranges``, and in how many separate places something was removed."""
    kept, at, places = [], 0, 0
    for start, end in sorted(ranges):
        if start > at or not places:
            kept.append(text[at:start])
            places += 1
        at = max(at, end)
    kept.append(text[at:])
    return b"".join(kept), places


def cut_ranges(docs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Cut ``ranges`` out of the documents and add what was done.

    ``ranges`` has ``doc_id``, ``version`` (hash of the text, as made by
    :func:`ledgerlens.llm.texts.with_version`), ``start`` and ``end`` in bytes;
    ranges may overlap.  Keeps every column of ``docs`` but turns ``text`` into
    binary, null texts into empty ones, and adds ``n_removed`` (bytes) and
    ``n_spans`` (places).
    """
    by_doc = ranges.groupBy("doc_id", "version").agg(
        F.collect_list("start").alias("_starts"), F.collect_list("end").alias("_ends")
    )
    text = F.coalesce("text", F.lit(""))
    joined = (
        docs.withColumn("_version", F.hash(text)).alias("d")
        .join(by_doc.alias("r"), F.expr("d.doc_id <=> r.doc_id AND d._version = r.version"), "left")
        .select(*(F.col(f"d.`{c}`") for c in docs.columns if c != "text"), "_starts", "_ends", text.cast("binary").alias("text"))
    )
    others = [f for f in docs.schema.fields if f.name != "text"]
    schema = StructType([*others]).add("text", BinaryType()).add("n_removed", LongType()).add("n_spans", LongType())
    n = len(others)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filled(batches):
            texts, removed, places = [], [], []
            for starts, ends, text in zip(batch.column(n), batch.column(n + 1), batch.column(n + 2)):
                whole = text.as_py()
                kept, where = cut(whole, list(zip(starts.as_py(), ends.as_py()))) if starts.is_valid else (whole, 0)
                texts.append(kept)
                removed.append(len(whole) - len(kept))
                places.append(where)
            columns = [*batch.columns[:n], pa.array(texts, pa.binary()), pa.array(removed, pa.int64()), pa.array(places, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return joined.mapInArrow(apply, schema)

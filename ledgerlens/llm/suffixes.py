"""Exact removal of long repeated strings with a growing family of suffix indexes.

A suffix array over every byte of a large corpus costs far more than the text
itself, so the arrays here are sparse: they hold the suffixes at *anchors*, the
positions whose next ``probe`` bytes hash lowest within some stretch of text.
Every string of ``min_bytes`` bytes contains an anchor, at the same place in all
its copies.  An array lists the hashes of its anchors' first ``probe`` bytes in
sorted order, with the number of suffixes that start so.

New batches get an array of their own, which is merged with the existing levels
to see which probes occur twice; levels of about equal size then merge into one,
so a corpus of n batches has no more than log n levels.  Around the anchors whose
probe occurs twice, strings of ``min_bytes`` are compared as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.cutting import cut_ranges
from ledgerlens.llm.texts import RunHasher, extreme, filled, mixed, text_chunks, with_version
from ledgerlens.session import new_work_dir

MIN_BYTES = 200
FILTER_BITS = 27
_PIECE_BITS = 13
_NO_ID = np.iinfo(np.int64).min


def _anchors(data: np.ndarray, offsets: np.ndarray, min_bytes: int, probe: int, hasher: RunHasher):
    """Positions of the anchors, their probe hashes and documents, and prefix sums for further hashes."""
    sums = hasher.prefix(data.astype(np.uint64) + np.uint64(1))
    if len(data) < min_bytes:
        none = np.zeros(0, dtype=np.int64)
        return none, none.view(np.uint64), none, sums
    at = np.arange(len(data) - probe + 1)
    hashes = hasher.hashes(sums, at, at + probe)
    width = min_bytes - probe + 1
    edge = np.zeros(width - 1, dtype=np.uint64)
    lowest = np.concatenate([edge, extreme(np.minimum, hashes, width), edge])
    at = np.flatnonzero(extreme(np.maximum, lowest, width) == hashes)
    doc = np.searchsorted(offsets, at, side="right") - 1
    # Strings lie within one document, so a document shorter than one has no anchors.
    inside = (at + probe <= offsets[doc + 1]) & (offsets[doc + 1] - offsets[doc] >= min_bytes)
    at, doc = at[inside], doc[inside]
    return at, hashes[at], doc, sums


def _passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> np.uint64(64 - FILTER_BITS)
    return bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1 != 0


def _filter_of(hashes: DataFrame) -> Broadcast:
    """Bit set of fixed size with the leading bits of every hash in the only column, for all tasks.

    Spark combines the bits; the driver takes the set piece by piece and passes it on.
    """
    slot = F.shiftrightunsigned(hashes.columns[0], 64 - FILTER_BITS)
    pieces = (
        hashes.select(F.shiftright(slot, 6).alias("word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), slot.bitwiseAND(63).cast("int")).alias("bit"))
        .groupBy("word").agg(F.bit_or("bit").alias("bits"))
        .groupBy(F.shiftright("word", _PIECE_BITS).alias("piece")).agg(F.array_agg(F.struct("word", "bits")).alias("words"))
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filled(batches):
            packed = []
            for words in batch.column(1):
                bits = np.zeros(1 << _PIECE_BITS, dtype=np.int64)
                bits[words.values.field(0).to_numpy() & (1 << _PIECE_BITS) - 1] = words.values.field(1).to_numpy()
                packed.append(bits.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["piece", "bits"])

    total = np.zeros((1 << FILTER_BITS - _PIECE_BITS - 6, 8 << _PIECE_BITS), dtype=np.uint8)
    for row in pieces.mapInArrow(pack, "piece bigint, bits binary").toLocalIterator():
        total[row.piece] = np.frombuffer(row.bits, dtype=np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(total.reshape(-1))


class SuffixIndex:
    """Sparse suffix arrays of the batches added so far, as stored levels that at least double in size."""

    def __init__(self, spark: SparkSession, min_bytes: int = MIN_BYTES) -> None:
        self.spark = spark
        self.min_bytes = min_bytes
        self.probe = min_bytes // 2
        self.folder = new_work_dir(spark, "suffixes")
        self.levels: list[tuple[int, DataFrame]] = []
        self._made = 0
        self._arrays: list[str] = []

    def stored(self, rows: DataFrame) -> DataFrame:
        """The rows written to the index's own folder: compact, and safe from lost executors."""
        self._made += 1
        path = f"{self.folder}/{self._made}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _store(self, array: DataFrame) -> tuple[int, DataFrame]:
        array = self.stored(array.sortWithinPartitions("probe"))
        self._arrays.append(f"{self.folder}/{self._made}")
        return array.count(), array

    def drop_arrays(self) -> None:
        """Delete the arrays this index has stored; what ``add`` returned can no longer be read."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        for array in map(path, self._arrays):
            array.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(array, True)
        self._arrays, self.levels = [], []

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch; returns the ``probe`` hashes of the batch that now occur more than once."""
        min_bytes, probe = self.min_bytes, self.probe

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = RunHasher()
            for _, data, offsets in text_chunks(batches):
                found, times = np.unique(_anchors(data, offsets, min_bytes, probe, hasher)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times)], names=["probe", "n"])

        found = with_version(docs).mapInArrow(find, "probe bigint, n bigint")
        size, array = self._store(found.groupBy("probe").agg(F.sum("n").alias("n")))
        merged = []
        total = size
        while self.levels and self.levels[-1][0] < 2 * total:
            merged.append(self.levels.pop())
            total += merged[-1][0]
        matches = [array.where("n > 1").select("probe")]
        matches += [array.join(level, "probe", "left_semi").select("probe") for _, level in self.levels]
        if merged:
            # One pass over the sorted arrays both merges them and finds what the new one shares with them.
            older = [level.select("probe", "n", F.lit(0).alias("new")) for _, level in merged]
            together = reduce(DataFrame.union, older, array.select("probe", "n", F.lit(1).alias("new")))
            size, array = self._store(together.groupBy("probe").agg(F.sum("n").alias("n"), F.max("new").alias("new")))
            matches[0] = array.where("n > 1 AND new = 1").select("probe")
        self.levels.append((size, array))
        return reduce(DataFrame.union, matches)


def _around(docs: DataFrame, min_bytes: int, probe: int, probes: Broadcast, places: Broadcast | None = None) -> DataFrame:
    """Anchors whose probe passes a filter, each with a hash of its surroundings.

    The surroundings are all bytes that share a string of ``min_bytes`` with the
    anchor.  With ``places``, only anchors whose place passes that filter, and
    the surroundings themselves as ``bytes``.
    """
    reach = min_bytes - probe

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunHasher()
        for batch, data, offsets in text_chunks(batches):
            at, hashes, doc, sums = _anchors(data, offsets, min_bytes, probe, hasher)
            good = _passes(probes.value, hashes)
            at, hashes, doc = at[good], hashes[good], doc[good]
            start = np.maximum(at - reach, offsets[doc])
            end = np.minimum(at + min_bytes, offsets[doc + 1])
            around = mixed(hasher.hashes(sums, start, end) + (at - start).astype(np.uint64))
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()[doc]
            place = mixed(mixed(ids.view(np.uint64)) + (at - offsets[doc]).astype(np.uint64))
            columns = [hashes, around, place, ids, batch.column(2).to_numpy()[doc], start - offsets[doc], at - start, end - at]
            if places is not None:
                chosen = _passes(places.value, place)
                columns = [c[chosen] for c in columns]
                whole = data.tobytes()
                parts = [whole[s:e] for s, e in zip(start[chosen].tolist(), end[chosen].tolist())]
            kinds = [np.int64] * 4 + [np.int32] * 4
            arrays = [pa.array(c.view(k) if c.dtype == np.uint64 else c.astype(k)) for c, k in zip(columns, kinds)]
            arrays[3] = pa.array(columns[3], mask=columns[3] == _NO_ID)
            if places is not None:
                arrays.append(pa.array(parts, pa.binary()))
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    schema = "probe bigint, around bigint, place bigint, doc_id bigint, version int, start int, before int, after int"
    schema += ", bytes binary" if places is not None else ""
    names = [c.split()[0] for c in schema.split(", ")]
    return with_version(docs).mapInArrow(find, schema)


def _compare(rows: DataFrame, min_bytes: int) -> DataFrame:
    """Ranges of strings that occur in the surroundings of two anchors with one probe."""

    def ranges_of(run: pa.RecordBatch, hasher: RunHasher) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Row and offset of every string that also occurs in another row."""
        before = run.column("before").to_numpy()
        data = np.frombuffer(b"".join(run.column("bytes").to_pylist()), dtype=np.uint8)
        sizes = before + run.column("after").to_numpy()
        begins = np.cumsum(sizes) - sizes
        sums = hasher.prefix(data.astype(np.uint64) + np.uint64(1))
        probe = run.column("probe").to_numpy().view(np.uint64)
        for back in range(int(before.max()) + 1):  # strings that start ``back`` bytes before the anchor
            row = np.flatnonzero((before >= back) & (sizes - before + back >= min_bytes))
            start = begins[row] + before[row] - back
            hashes = hasher.hashes(sums, start, start + min_bytes) ^ probe[row]
            order = np.argsort(hashes)
            same = hashes[order][1:] == hashes[order][:-1]
            twice = np.zeros(len(row), dtype=bool)
            twice[order[1:]] |= same
            twice[order[:-1]] |= same
            yield row[twice], before[row[twice]] - back

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held = RunHasher(), []
        for batch, last in _with_last(filled(batches)):
            held.append(batch)
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            probe = rows.column("probe").to_numpy()
            cut = len(probe) if last else int(np.searchsorted(probe, probe[-1]))  # the last run may go on
            held = [rows.slice(cut)]
            if not cut:
                continue
            run = rows.slice(0, cut)
            found = list(ranges_of(run, hasher))
            row = np.concatenate([r for r, _ in found])
            start = np.concatenate([s for _, s in found]) + run.column("start").to_numpy()[row]
            # Neighbouring strings overlap: keep each stretch of them as one range.
            order = np.lexsort((start, row))
            row, start = row[order], start[order]
            first = np.ones(len(row), dtype=bool)
            first[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1)
            opens = np.flatnonzero(first)
            closes = np.append(opens[1:], len(row))[: len(opens)] - 1
            keys = run.select(["doc_id", "version"]).take(pa.array(row[opens]))
            yield pa.RecordBatch.from_arrays(
                [*keys.columns, pa.array(start[opens].astype(np.int32)), pa.array((start[closes] + min_bytes).astype(np.int32))],
                names=["doc_id", "version", "start", "end"],
            )

    return rows.repartition("probe").sortWithinPartitions("probe").mapInArrow(
        compare, "doc_id bigint, version int, start int, end int"
    )


def _with_last(items: Iterator) -> Iterator[tuple]:
    """Every item, and whether it is the last one."""
    before = None
    for item in items:
        if before is not None:
            yield before, False
        before = item
    if before is not None:
        yield before, True


def remove_repeated_strings(docs: DataFrame, min_bytes: int = MIN_BYTES, batches: int = 2) -> DataFrame:
    """Cut every byte that lies in a string of ``min_bytes`` bytes which also starts anywhere else.

    All copies go, the first one too; strings may overlap, never cross from one
    document into another, and are judged on the texts as given.  Documents are
    indexed in ``batches`` batches.  Keeps all columns and rows, turns ``text``
    into binary, and adds ``n_removed`` (bytes) and ``n_spans`` (places).  Null
    texts count as empty; rows without an id are documents like all others; repeated rows are copies of each other and lose all
    such strings; an empty table gives an empty result.
    """
    index = SuffixIndex(docs.sparkSession, min_bytes)
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    twice = reduce(DataFrame.union, [index.add(docs.where(batch == n)) for n in range(batches)])
    probes = _filter_of(twice)
    index.drop_arrays()  # the filter is all that is needed of them
    anchors = index.stored(_around(docs, min_bytes, index.probe, probes))

    kinds = index.stored(
        anchors.groupBy("probe", "around").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("place"))
    )
    # Equal surroundings: everything around the anchor occurs twice.
    whole = (
        anchors.join(kinds.where("n > 1").select("probe", "around"), ["probe", "around"])
        .select("doc_id", "version", "start", (F.col("start") + F.col("before") + F.col("after")).alias("end"))
    )
    # A probe with different surroundings: compare string by string, one row for each kind of surroundings.
    mixed_probes = kinds.groupBy("probe").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"))
    unclear = kinds.join(mixed_probes.where("kinds > 1 AND least = 1").select("probe"), "probe").select("place")
    partly = _compare(_around(docs, min_bytes, index.probe, probes, _filter_of(unclear)), min_bytes)
    return cut_ranges(docs, whole.union(partly))

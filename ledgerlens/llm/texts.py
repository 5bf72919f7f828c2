"""Word arithmetic on Arrow batches of texts, shared by the operators that run in numpy.

A batch is handled as one byte array with the offsets of its documents.  Words
are the runs of bytes between ASCII white space, compared with ASCII letters in
lower case.  Runs of words are hashed from prefix sums, so a hash costs the same
for any length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import new_work_dir

CHUNK_BYTES = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15
_MIX = 0xBF58476D1CE4E5B9


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used on its own."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_MIX)
    return values ^ (values >> np.uint64(29))


class RunHasher:
    """64-bit hashes of slices of an integer sequence, equal for equal slices."""

    def __init__(self) -> None:
        self._grow(1 << 16)

    def _grow(self, n: int) -> None:
        inverse = pow(_FACTOR, -1, 1 << 64)
        self.powers = np.multiply.accumulate(np.full(n, _FACTOR, dtype=np.uint64))
        self.inverses = np.multiply.accumulate(np.full(n, inverse, dtype=np.uint64))

    def prefix(self, values: np.ndarray) -> np.ndarray:
        """Sums to be given to :meth:`hashes`, one more than there are values."""
        if len(values) >= len(self.powers):
            self._grow(2 * len(values))
        sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * self.powers[: len(values)], out=sums[1:])
        return sums

    def hashes(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of every slice from ``starts`` to ``ends``."""
        found = (sums[ends] - sums[starts]) * self.inverses[starts]
        return mixed(found + (ends - starts).astype(np.uint64))


class Words:
    """Words of a chunk: ``starts`` and ``ends`` in bytes, ``hashes``, and ``offsets`` of each document's words.

    A word also ends at every position in ``breaks``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, hasher: RunHasher, breaks: np.ndarray | None = None) -> None:
        lower = _LOWER[data]
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = ~_SPACE[lower]
        opens = np.zeros(len(data) + 1, dtype=bool)
        opens[offsets] = True
        if breaks is not None:
            opens[breaks] = True
        self.starts = np.flatnonzero(inside[1:] & (~inside[:-1] | opens))
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | opens))
        self.hashes = hasher.hashes(hasher.prefix(lower.astype(np.uint64) + np.uint64(1)), self.starts, self.ends)
        self.offsets = np.searchsorted(self.starts, offsets)

    def documents(self) -> np.ndarray:
        """Index of the document that each word is in."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def extreme(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) of every window of ``width`` values."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with rows; an empty partition comes as a batch that lacks even the columns."""
    return (batch for batch in batches if batch.num_rows)


def text_chunks(
    batches: Iterator[pa.RecordBatch], text: int = 1, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of whole rows with about ``chunk_bytes`` of text: the rows, their bytes and their offsets.

    Column ``text`` is binary; nulls count as empty.
    """
    for batch in filled(batches):
        texts = pc.fill_null(batch.column(text), b"")
        ends = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + chunk_bytes, side="right")) - 1)
            yield batch.slice(at, to - at), data[ends[at] : ends[to]], ends[at : to + 1] - ends[at]
            at = to


def word_runs(words: Words, length: int, hasher: RunHasher) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of every run of ``length`` words; a shorter document is one run, an empty one none."""
    sums = hasher.prefix(words.hashes)
    first = np.arange(len(words.starts))
    doc = words.documents()
    ends = np.minimum(first + length, words.offsets[1:][doc])
    whole = (ends - first == length) | (first == words.offsets[:-1][doc])
    return hasher.hashes(sums, first[whole], ends[whole]), doc[whole]


def with_version(docs: DataFrame) -> DataFrame:
    """``doc_id``, binary ``text`` and ``version``, which tells apart rows of one id with different texts."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.cast("binary").alias("text"), F.hash(text).alias("version"))


def fold_of(key: str, folds: int = 5) -> Column:
    """Stable fold number of a row, from the checksum of its ``key`` written as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows written to the session's shared folder and read back: more compact than a checkpoint."""
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

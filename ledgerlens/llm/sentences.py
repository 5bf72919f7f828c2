"""Removing passages that repeat across documents, by sliding runs of sentences.

From every sentence on, the shortest run of at least ``min_sentences`` sentences
and ``min_words`` words is hashed.  A run that occurs anywhere before, in a
document with a smaller id or earlier in the same document, marks its sentences
as repeated, and those sentences are removed.  The first occurrence stays.

Prose without sentence ends would be one sentence however long, so a sentence of
``PIECE_WORDS`` words or more is split after words that their hash singles out.
They are the same in every copy, and any ``PIECE_WORDS`` words hold one at least.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.cutting import cut_ranges
from ledgerlens.llm.texts import RunHasher, Words, extreme, mixed, text_chunks, with_version

MIN_SENTENCES = 2
MIN_WORDS = 10
PIECE_WORDS = 16

_SENTENCE_ENDS = ".!?…。！？｡।؟۔"
_CLOSING = "\"')]}*_’”»」』）】〉》"


def _marked(data: np.ndarray, characters: str) -> np.ndarray:
    """Which bytes belong to one of the ``characters``."""
    marks = np.zeros(len(data), dtype=bool)
    for code in map(str.encode, characters):
        found = data[: max(len(data) - len(code) + 1, 0)] == code[0]
        for i, byte in enumerate(code[1:], 1):
            found = found & (data[i : len(found) + i] == byte)
        for i in range(len(code)):
            marks[i : len(found) + i] |= found
    return marks


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Edges of characters from scripts that put no spaces between words (Chinese and Japanese, 3 bytes each)."""
    leads = np.flatnonzero((data >= 0xE3) & (data <= 0xE9))
    return np.concatenate([leads, np.minimum(leads + 3, len(data))])


def _sentence_ends(data: np.ndarray, words: Words) -> np.ndarray:
    """Which words end a sentence or a piece of a long one."""
    places = np.arange(len(data))
    before_closing = np.maximum.accumulate(np.where(_marked(data, _CLOSING), 0, places))
    feeds = np.concatenate([[0], np.cumsum(data == 0x0A)])
    following = np.append(words.starts[1:], len(data))[: len(words.starts)]
    closes = _marked(data, _SENTENCE_ENDS)[before_closing[words.ends - 1]] | (feeds[following] > feeds[words.ends])
    if len(closes) < PIECE_WORDS:
        return closes
    closes[words.offsets[1:][words.offsets[1:] > 0] - 1] = True
    sentence = np.cumsum(closes) - closes
    lowest = extreme(np.minimum, words.hashes, PIECE_WORDS)
    lowest[sentence[: len(lowest)] != sentence[PIECE_WORDS - 1 :]] = 0  # such stretches lie in no single sentence
    edge = np.zeros(PIECE_WORDS - 1, dtype=np.uint64)
    return closes | (extreme(np.maximum, np.concatenate([edge, lowest, edge]), PIECE_WORDS) == words.hashes)


def _repeats(runs: np.ndarray, place: list[np.ndarray]) -> np.ndarray:
    """Which ``runs`` also occur at a lower ``place`` (most significant number first)."""
    _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
    several = np.flatnonzero(times[which] > 1)
    order = several[np.lexsort([*(p[several] for p in reversed(place)), which[several]])]
    opens = np.diff(which[order], prepend=-1) != 0
    first = order[opens][np.cumsum(opens) - 1]
    repeats = np.zeros(len(runs), dtype=bool)
    repeats[order] = np.any([p[order] != p[first] for p in place], axis=0)
    return repeats


def sentence_runs(docs: DataFrame, min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS) -> DataFrame:
    """``run`` (hash), ``doc_id``, ``version``, ``start`` and ``end`` in bytes of every run of sentences, and ``repeats``.

    A sentence ends with a word that ends in a full stop, exclamation or question
    mark of any common script, closing quotes and brackets aside, or at a line
    feed.  Each Chinese or Japanese character counts as a word.  White space after
    a run belongs to it.

    ``repeats`` marks runs already seen to occur before, among the documents read
    together.  Nothing is left to find out about these, so ``run`` is then a number
    of their own, which spreads a passage that very many documents share.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunHasher()
        for batch, data, offsets in text_chunks(batches):
            words = Words(data, offsets, hasher, _unspaced(data))
            n = len(words.starts)
            opens = np.zeros(n + 1, dtype=bool)
            opens[1:] = _sentence_ends(data, words)
            opens[words.offsets] = True
            first_word = np.flatnonzero(opens)  # of each sentence, and the end
            sentences = np.arange(len(first_word) - 1)
            doc = words.documents()[first_word[:-1]]
            long_enough = np.searchsorted(first_word, first_word[:-1] + min_words)
            to = np.maximum(long_enough, sentences + min_sentences)
            last = np.searchsorted(first_word, words.offsets[1:])[doc]
            inside = to <= last
            sentences, to, doc = sentences[inside], to[inside], doc[inside]
            hashes = hasher.hashes(hasher.prefix(words.hashes), first_word[sentences], first_word[to])
            begins = np.append(words.starts, len(data))
            start = begins[first_word[sentences]] - offsets[doc]
            end = np.minimum(begins[first_word[to]], offsets[doc + 1]) - offsets[doc]
            rows = batch.select(["doc_id", "version"]).take(pa.array(doc))
            ids, versions = (c.fill_null(0).to_numpy() for c in rows.columns)
            repeats = _repeats(hashes, [rows.column(0).is_valid().to_numpy(zero_copy_only=False), ids, versions, start])
            own = mixed(hashes + mixed(ids.astype(np.uint64)) + start.astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(repeats, own, hashes).view(np.int64)), *rows.columns,
                 pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(repeats)],
                names=["run", "doc_id", "version", "start", "end", "repeats"],
            )

    return with_version(docs).mapInArrow(find, "run bigint, doc_id bigint, version int, start int, end int, repeats boolean")


def remove_repeated_sentences(
    docs: DataFrame, min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Documents without the sentences of any run that occurs before.

    Keeps all columns and rows, and adds ``n_removed`` (bytes) and ``n_spans``
    (separate places).  ``text`` becomes empty where everything repeats; a null
    text counts as empty.  Rows that agree in ``doc_id`` (null included) and text
    count as one document, so none of them is cut because of the other.  An empty table
    gives an empty result.
    """
    # Equal places, those of repeated rows, share a rank.
    places = Window.partitionBy("run", "repeats").orderBy("doc_id", "version", "start")
    runs = sentence_runs(docs, min_sentences, min_words).withColumn("place", F.rank().over(places))
    ranges = runs.where("repeats OR place > 1").select("doc_id", "version", "start", "end")
    return cut_ranges(docs, ranges).withColumn("text", F.col("text").cast("string"))

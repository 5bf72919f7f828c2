"""Scoring texts with a language model that mixes several context predictors bit by bit.

A token is coded in two steps: an eight-bit class, given by the token's last two
bytes, then the token within its class by its count in the training documents.
Each bit of the class is predicted by four tables of counts, one for each length
of context (the classes of the last zero to three tokens, hashed together with
the bits already known), and by counts of the document itself, which grow while it is
read.  A logistic mixer joins the predictions; its weights are chosen by the position
of the bit and are corrected after every token, from the error made on each bit.

All training documents are counted, and the word counts grow with them.  Frequent
words, of which there can only be so many, are known to every task; the counts of
the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.texts import RunHasher, Words, filled, mixed, stored, text_chunks

BITS = 8
END_CLASS, OTHER_CLASS = 255, 254
FREQUENT_SHARE = 1e-6
HASH_BITS = 18
SIDE_BY_SIDE = 512
RATE = 0.002
# First weights of the four trained tables and of the document's own counts.
_WEIGHTS = np.array([0.0, 0.3, 0.3, 0.4, 0.1], dtype=np.float32)
_OWN_CONTEXTS = 16
_TABLES = (1 << BITS, 1 << 2 * BITS, 1 << HASH_BITS, 1 << HASH_BITS)
_BASES = np.concatenate([[0], np.cumsum(_TABLES)])
_END = np.uint64(1)
_CHUNK = 1 << 19
# Tokens laid out at a time for scoring.
_LAID_OUT = 1 << 13


def _tokens(data: np.ndarray, offsets: np.ndarray, hasher: RunHasher) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and last two bytes of all tokens, an end after each document, and the documents' token offsets."""
    words = Words(data, offsets, hasher)
    at = np.arange(len(words.starts)) + words.documents()
    bounds = words.offsets + np.arange(len(offsets))
    hashes = np.full(bounds[-1], _END, dtype=np.uint64)
    hashes[at] = words.hashes
    lower = np.where((data >= 0x41) & (data <= 0x5A), data + 0x20, data).astype(np.uint16)
    suffix = np.zeros(bounds[-1], dtype=np.uint16)
    before = np.where(words.ends - words.starts > 1, lower[words.ends - 2], 0) if len(words.ends) else 0
    suffix[at] = before << 8 | lower[words.ends - 1]
    return hashes, suffix, bounds


def _past(classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The class before every token, and hashes of the last two and three classes (3 x tokens)."""
    doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = np.arange(len(classes)) - bounds[doc]
    past = []
    for back in (1, 2, 3):
        shifted = np.concatenate([np.full(min(back, len(classes)), END_CLASS, dtype=np.int64), classes[:-back].astype(np.int64)])
        past.append(np.where(place >= back, shifted, END_CLASS))
    return np.stack([
        past[0].astype(np.uint64),
        mixed((past[0] << 8 | past[1]).astype(np.uint64)),
        mixed((past[0] << 16 | past[1] << 8 | past[2] | 1 << 30).astype(np.uint64)),
    ])


def _slots(classes: np.ndarray, past: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of every predictor for every bit (bits x tables x tokens), and the bits themselves."""
    one, two, three = past[0].astype(np.int64), past[1], past[2]
    slots = np.empty((BITS, len(_TABLES), len(classes)), dtype=np.int32)
    ones = np.empty((BITS, len(classes)), dtype=bool)
    node = np.ones(len(classes), dtype=np.int64)
    low = np.uint64((1 << HASH_BITS) - 1)
    for bit in range(BITS):
        slots[bit, 0] = node
        slots[bit, 1] = _BASES[1] + (one << BITS) + node
        step = node.astype(np.uint64) * np.uint64(0x9E3779B1)
        slots[bit, 2] = _BASES[2] + (two + step & low).astype(np.int64)
        slots[bit, 3] = _BASES[3] + (three + step & low).astype(np.int64)
        ones[bit] = classes >> (BITS - 1 - bit) & 1
        node = node << 1 | ones[bit]
    return slots, ones


class ContextModel:
    """What training leaves: word counts, classes of word endings, and the predictions of the context tables."""

    def __init__(self, counts: DataFrame, classes: np.ndarray, stretched: np.ndarray, frequent: dict, sizes: dict) -> None:
        self.counts, self.classes, self.stretched = counts, classes, stretched
        self.frequent, self.sizes = frequent, sizes


def train_model(docs: DataFrame) -> ContextModel:
    """Count all ``docs``: their tokens, and the class bits that follow each context."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunHasher()
        for _, data, offsets in text_chunks(batches):
            hashes, suffix, _ = _tokens(data, offsets, hasher)
            found, first, times = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(suffix[first].astype(np.int32)), pa.array(times)],
                names=["word", "suffix", "times"],
            )

    found = texts.mapInArrow(count_words, "word bigint, suffix int, times bigint")
    counts = stored(
        found.groupBy("word").agg(F.min("suffix").alias("suffix"), F.sum("times").alias("times")), "word-counts"
    )
    # At most 65,536 endings; the most frequent get a class each, in the order of their bytes.
    endings = counts.where(F.col("word") != int(_END)).groupBy("suffix").agg(F.sum("times").alias("n"), F.count(F.lit(1)).alias("words")).toPandas()
    endings = endings.sort_values(["n", "suffix"], ascending=[False, True])
    classes = np.full(1 << 16, OTHER_CLASS, dtype=np.uint8)
    top = np.sort(endings["suffix"].to_numpy()[:OTHER_CLASS])
    classes[top] = np.arange(len(top))
    of = classes[endings["suffix"].to_numpy(dtype=np.int64)]
    in_class = np.bincount(of, endings["n"], minlength=256)
    words_in_class = np.bincount(of, endings["words"], minlength=256)
    ends = texts.count()
    in_class[END_CLASS], words_in_class[END_CLASS] = ends, min(ends, 1)
    total, distinct = float(in_class.sum()), float(words_in_class.sum())
    # No more than 1 / FREQUENT_SHARE words can be this frequent.
    frequent = counts.where(F.col("times") >= FREQUENT_SHARE * total).select("word", "times").toPandas().sort_values("word")

    def count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = RunHasher(), np.zeros(2 * _BASES[-1], dtype=np.int64)
        for _, data, offsets in text_chunks(batches, chunk_bytes=_CHUNK):
            hashes, suffix, bounds = _tokens(data, offsets, hasher)
            found = np.where(hashes == _END, END_CLASS, classes[suffix])
            slots, ones = _slots(found, _past(found, bounds))
            seen += np.bincount((2 * slots + ones[:, None]).ravel(), minlength=len(seen))
        parts = np.array_split(seen, 16)
        yield pa.RecordBatch.from_arrays([pa.array(range(16), pa.int32()), pa.array([p.tobytes() for p in parts])], names=["part", "seen"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in filled(batches):
            for part, seen in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(seen.as_py(), dtype=np.int64)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()])], names=["part", "seen"])

    summed = texts.mapInArrow(count_bits, "part int, seen binary").repartition(16, "part").mapInArrow(add_up, "part int, seen binary")
    parts = sorted((r.part, bytes(r.seen)) for r in summed.collect())
    seen = np.frombuffer(b"".join(p for _, p in parts), dtype=np.int64) if parts else np.zeros(2 * _BASES[-1])
    odds = np.log((seen[1::2] + 0.4) / (seen[::2] + 0.4)).astype(np.float32)
    return ContextModel(
        counts, classes, odds,
        {"word": frequent["word"].to_numpy(np.int64).view(np.uint64), "times": frequent["times"].to_numpy(np.int64)},
        {"total": total, "distinct": distinct, "in_class": in_class, "words_in_class": words_in_class},
    )


def _class_log2(classes: np.ndarray, bounds: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """log2 probability of every document's token classes.

    After each token the mixer corrects its weights by the error of every bit, and
    the document's own counts take the bits in.  Documents are read side by side,
    the longest together; each has weights and counts of its own.  Tokens are laid out
    in the order of reading, some at a time, so that a step takes one slice of them.
    """
    past = _past(classes, bounds)
    sizes = np.diff(bounds)
    longest = np.argsort(-sizes, kind="stable")
    total = np.zeros(len(sizes))
    for start in range(0, len(sizes), SIDE_BY_SIDE):
        docs = longest[start : start + SIDE_BY_SIDE]
        weights = np.tile(_WEIGHTS[:, None], (len(docs), 1, BITS))
        inputs = np.empty_like(weights)
        counts = np.full(2 * len(docs) * (_OWN_CONTEXTS << BITS), 0.4, dtype=np.float32)
        still_reading = np.searchsorted(-sizes[docs], -np.arange(sizes[docs[0]]))
        ends = np.cumsum(still_reading)
        step = 0
        while step < len(ends):
            done = ends[step] - still_reading[step]
            to = max(step + 1, int(np.searchsorted(ends, done + _LAID_OUT, side="right")))
            active = still_reading[step:to]
            reader = np.arange(ends[to - 1] - done) - np.repeat(ends[step:to] - active - done, active)
            token = bounds[docs[reader]] + np.repeat(np.arange(step, to), active)
            slots, bits = _slots(classes[token], past[:, token])
            trained, bits = np.ascontiguousarray(odds[slots].transpose(2, 1, 0)), bits.T
            seen = 2 * ((slots[:, 1].T - _BASES[1]) % (_OWN_CONTEXTS << BITS) + reader[:, None] * (_OWN_CONTEXTS << BITS))
            taken, sign = np.ascontiguousarray(seen + bits), np.ascontiguousarray(2.0 * bits - 1)
            seen, others = np.ascontiguousarray(seen), np.ascontiguousarray(seen + 1)
            wrong = np.empty(sign.shape)
            at = 0
            for n in active.tolist():
                now = slice(at, at + n)
                at += n
                x, w, signs = inputs[:n], weights[:n], sign[now]
                x[:, :-1] = trained[now]
                x[:, -1] = np.log(counts[others[now]] / counts[seen[now]])
                against = np.exp(np.minimum(-signs * np.einsum("dkb,dkb->db", w, x), 60))
                wrong[now] = against
                w += (RATE * signs * against / (1 + against)).astype(np.float32)[:, None] * x
                counts[taken[now]] += 1
            total[docs] -= np.bincount(reader, np.log1p(wrong).sum(axis=1), minlength=len(docs))
            step = to
    return total / np.log(2)


def score_texts(docs: DataFrame, model: ContextModel) -> DataFrame:
    """Score every document's whole text.

    Returns ``doc_id``; ``n_tokens`` (words and the end); ``n_known`` (tokens
    seen in training); ``train_tokens``; ``base_score``, the log10 probability
    under smoothed word counts alone; ``score``, that of the mixed model; and
    ``bits_per_byte``.  A null text counts as empty and has its end token only.
    Repeated rows with one id and text come back once each; an empty table
    gives an empty result; without training documents every token is unknown.
    """
    classes, odds, frequent, sizes = model.classes, model.stretched, model.frequent, model.sizes
    total, distinct = sizes["total"], sizes["distinct"]
    space = sizes["in_class"] + 0.5 * (sizes["words_in_class"] + 1)
    base_space = total + 0.5 * (distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunHasher()
        for batch, data, offsets in text_chunks(batches):
            hashes, suffix, bounds = _tokens(data, offsets, hasher)
            doc = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
            own = np.where(hashes == _END, END_CLASS, classes[suffix])
            at = np.minimum(np.searchsorted(frequent["word"], hashes), max(0, len(frequent["word"]) - 1))
            known = frequent["word"][at] == hashes if len(frequent["word"]) else np.zeros(len(hashes), dtype=bool)
            times = np.where(known, frequent["times"][at] if len(frequent["word"]) else 0, 0)
            per_doc = lambda values: np.bincount(doc, values, minlength=batch.num_rows)
            within = _class_log2(own, bounds, odds) * np.log10(2) - per_doc(np.log10(space[own]))
            rare = ~known
            words = np.split(hashes[rare].view(np.int64), np.cumsum(np.bincount(doc[rare], minlength=batch.num_rows))[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(bounds)), pa.array(per_doc(known).astype(np.int64)),
                 pa.array(per_doc(np.where(known, np.log10(times + 0.5), 0.0))), pa.array(within),
                 pa.array(np.diff(offsets)), pa.array(words, pa.list_(pa.int64()))],
                names=names,
            )

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, counted double, within double, n_bytes bigint, rare array<bigint>"
    names = [c.split()[0] for c in schema.split(", ")]
    scored = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(score, schema)
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = (
        scored.select("row", F.explode("rare").alias("word")).join(model.counts.select("word", "times"), "word", "left")
        .groupBy("row").agg(F.count("times").alias("more_known"), F.sum(F.log10(F.coalesce("times", F.lit(0)) + 0.5)).alias("more"))
    )
    counted = F.col("counted") + F.coalesce("more", F.lit(0.0))
    score_of = counted + F.col("within")
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("bigint").alias("train_tokens"),
        (counted - F.col("n_tokens") * float(np.log10(base_space))).alias("base_score"), score_of.alias("score"),
        (-score_of * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )

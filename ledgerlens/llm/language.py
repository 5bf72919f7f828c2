"""Language identification with bit-sliced Bloom filters of letter n-grams.

All languages share one filter.  Each of its slots holds one bit per language,
so looking up an n-gram returns, as one bit mask, all languages that use it.  A
document gets the language found for most of its n-grams, after subtracting the
hits that a filter as full as this one gives by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.texts import RunHasher, mixed, text_chunks

GRAM_LETTERS = 3
SAMPLE_PER_LANGUAGE = 5_000
MIN_SHARE = 1e-5
SLOT_BITS = 20
LOOKUPS = 3
UNKNOWN = "und"


@dataclass
class LanguageFilter:
    """The filter: ``slots[w]`` holds the bits of languages ``64 * w`` and up."""

    languages: list[str]
    slots: np.ndarray
    chance: np.ndarray  # share of unknown n-grams that each language's filter lets through


class _Letters:
    """Turns UTF-8 bytes into lower-case letters, with one zero for whatever stands between words."""

    def __init__(self) -> None:
        # Scripts with upper and lower case lie below U+3000, but for a few rare ones.
        self.table = np.zeros(0x3000, dtype=np.uint32)
        for c in range(0x3000):
            if chr(c).isalpha():
                self.table[c] = ord(chr(c).lower()[0])

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Letters, and the document of each."""
        leads = np.flatnonzero((data & 0xC0) != 0x80)
        padded = np.concatenate([data, np.zeros(3, dtype=np.uint8)]).astype(np.uint32)
        code = padded[leads]
        for first, size in ((0xC0, 2), (0xE0, 3), (0xF0, 4)):
            at = np.flatnonzero((padded[leads] >= first) & (padded[leads] < first + (0x100 - first) // 2))
            value = padded[leads[at]] & (0x7F >> size)
            for k in range(1, size):
                value = value << 6 | padded[leads[at] + k] & 0x3F
            code[at] = value
        high = np.flatnonzero(code >= len(self.table))
        letters = self.table[np.minimum(code, len(self.table) - 1)]
        if len(high):
            kinds, which = np.unique(code[high], return_inverse=True)
            letters[high] = np.array([c if c < 0x110000 and chr(c).isalpha() else 0 for c in kinds.tolist()], dtype=np.uint32)[which]
        doc = np.searchsorted(offsets, leads, side="right") - 1
        keep = letters != 0
        keep[1:] |= letters[:-1] != 0
        return letters[keep], doc[keep]


def _grams(letters: np.ndarray, doc: np.ndarray, length: int, hasher: RunHasher) -> tuple[np.ndarray, np.ndarray]:
    """Hash and document of every run of ``length`` letters and gaps within one document."""
    n = len(letters) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    code = np.zeros(n, dtype=np.uint64)
    for k in range(length):  # 21 bits hold any code point; the mixing keeps what is shifted out
        code = code * np.uint64(0x100000001B3) + letters[k : k + n]
    whole = doc[:n] == doc[length - 1 :]
    return mixed(code[whole]), doc[:n][whole]


def _slots_of(grams: np.ndarray) -> Iterator[np.ndarray]:
    for k in range(LOOKUPS):
        yield (grams >> np.uint64(k * SLOT_BITS)) & np.uint64((1 << SLOT_BITS) - 1)


def learn_languages(
    docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, gram_letters: int = GRAM_LETTERS
) -> LanguageFilter:
    """Fit the filter on ``text`` and ``lang`` of labelled documents.

    About ``per_language`` different texts of each language, picked by their
    hash, are enough and bound the work; copies of a text count once.  A language's filter takes the n-grams
    that make up at least ``MIN_SHARE`` of its text, which bounds their number,
    and that are at least half as frequent in it as in any other language.
    """
    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    texts = known.select("lang", F.xxhash64("text").alias("text")).distinct()
    sizes = {r.lang: r["count"] for r in texts.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    words = -(-max(1, len(languages)) // 64)
    slots = np.zeros((words, 1 << SLOT_BITS), dtype=np.uint64)
    if not languages:
        return LanguageFilter([], slots, np.zeros(0))
    share = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))))
    picked = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, hasher = _Letters(), RunHasher()
        for batch, data, offsets in text_chunks(batches):
            grams, doc = _grams(*read(data, offsets), gram_letters, hasher)
            names, which = np.unique(np.array(batch.column(0).to_pylist(), dtype=object), return_inverse=True)
            for n, name in enumerate(names):
                found, times = np.unique(grams[which[doc] == n], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(times)],
                    names=["lang", "gram", "times"],
                )

    counts = picked.select("lang", F.col("text").cast("binary")).mapInArrow(count, "lang string, gram bigint, times bigint")
    counts = counts.groupBy("lang", "gram").agg(F.sum("times").alias("times")).persist()
    totals = {r.lang: r.total for r in counts.groupBy("lang").agg(F.sum("times").alias("total")).collect()}
    total = F.create_map(*(F.lit(x) for lang, n in totals.items() for x in (lang, n))) if totals else F.lit(None)
    frequent = counts.withColumn("share", F.col("times") / total[F.col("lang")]).where(F.col("share") >= MIN_SHARE) if totals else None
    rows = (
        frequent.groupBy("gram").agg(F.collect_list(F.struct("lang", "share")).alias("uses"), F.max("share").alias("most"))
        .select("gram", F.explode("uses").alias("use"), "most").where("use.share >= most / 2")
        .select("gram", "use.lang").toPandas() if totals else None
    )
    counts.unpersist()
    chance = np.zeros(len(languages))
    for n, lang in enumerate(languages):
        if rows is not None:
            grams = rows["gram"][rows["lang"] == lang].to_numpy(np.int64).view(np.uint64)
            for slot in _slots_of(grams):
                slots[n // 64][slot] |= np.uint64(1 << n % 64)
        filled = np.count_nonzero(slots[n // 64] >> np.uint64(n % 64) & np.uint64(1)) / (1 << SLOT_BITS)
        chance[n] = filled**LOOKUPS
    return LanguageFilter(languages, slots, chance)


def identify_language(docs: DataFrame, model: LanguageFilter, gram_letters: int = GRAM_LETTERS) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every document, judging its whole text.

    ``score`` is the winner's share of the hits of all languages, from 0 to 1;
    on a tie the first language in alphabetical order wins.  A text without a
    letter, or a null one, gets ``und`` and 0.  Repeated rows get the same
    answer; an empty table gives an empty result.  Returns ``doc_id`` and the
    two columns.
    """
    languages = np.array([*model.languages, UNKNOWN], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, hasher = _Letters(), RunHasher()
        for batch, data, offsets in text_chunks(batches):
            letters, doc = read(data, offsets)
            has_letter = np.bincount(doc[letters != 0], minlength=batch.num_rows) > 0
            grams, doc = _grams(letters, doc, gram_letters, hasher)
            looked_up = np.bincount(doc, minlength=batch.num_rows)
            hits = np.zeros((len(model.languages) + 1, batch.num_rows))
            for word, slots in enumerate(model.slots):
                mask = np.full(len(grams), ~np.uint64(0))
                for slot in _slots_of(grams):
                    mask &= slots[slot]
                for n in range(64 * word, min(64 * word + 64, len(model.languages))):
                    found = np.bincount(doc[(mask >> np.uint64(n % 64) & np.uint64(1)).view(np.int64) != 0], minlength=batch.num_rows)
                    hits[n] = np.maximum(0, found - looked_up * model.chance[n]) / (1 - model.chance[n])
            best = hits[:-1].argmax(axis=0) if model.languages else np.zeros(batch.num_rows, dtype=int)
            total = hits.sum(axis=0)
            score = np.where(has_letter & (total > 0), hits[best, np.arange(batch.num_rows)] / np.maximum(total, 1e-9), 0.0)
            best = np.where(has_letter, best, len(model.languages))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages[best].tolist(), pa.string()), pa.array(score)],
                names=["doc_id", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double"
    )

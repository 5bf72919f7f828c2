"""Document quality rules: surface statistics, a trusted-text likelihood ratio and toxic words.

Every document gets three judgements.  The surface rules look at the text alone
(too few words, or mostly repeated phrases).  The likelihood ratio compares two
multinomials over hashed word n-grams, one counted on trusted documents and one
on the whole corpus; a document whose n-grams are on average less likely in
trusted text than ``threshold`` allows is rejected.  A few insults hardly move
that average, so the words that mark toxic text are learned from labels of their
own, and the strongest ones in a document decide, however long it is.
Everything is a built-in Spark expression, and each text is judged in the
projection that reads it, so no text is ever shuffled.

A null text counts as empty: all its statistics are zero and it is rejected.
Repeated rows are judged alike, ties in the ratio do not arise (each document
is compared with a fixed threshold), an empty table gives an empty result, and
further columns of the input are kept.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import new_work_dir

BUCKETS = 1 << 16
GRAM_WORDS = 1
MAX_TRUSTED = 50_000
THRESHOLD = -0.25
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
TOXIC_WORDS = 4096
DECIDING_WORDS = 3
MIN_TOXIC_DOCUMENTS = 3
MAX_CLEAN_MARKED = 0.002
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WORDS = r"filter(split(coalesce(text, ''), '[\\x20\\x09-\\x0D]+'), w -> w <> '')"
_LINES = r"filter(split(coalesce(text, ''), '\n'), line -> line rlike '[^\\x20\\x09-\\x0D]')"

# A window of three words is a long with its hash above its position, so that one
# sort brings equal windows together and still tells where they stand.  In a text
# with more words than such positions can tell apart it is a struct of the two.
_POSITION_BITS = 16
_POSITION = f"(x & {(1 << _POSITION_BITS) - 1})"
_IS_LONG = f"size(_hashes) > {1 << _POSITION_BITS}"
_STARTS = "slice(_hashes, 1, greatest(size(_hashes) - 2, 0))"
_WINDOW = "xxhash64(x, get(_hashes, i + 1), get(_hashes, i + 2))"
_WINDOWS = f"""
    if({_IS_LONG}, null, sort_array(transform({_STARTS}, (x, i) -> shiftleft({_WINDOW}, {_POSITION_BITS}) | i)))"""
_LONG_WINDOWS = f"""
    if({_IS_LONG}, sort_array(transform({_STARTS}, (x, i) -> struct({_WINDOW} AS hash, i AS at))), null)"""


def _n_repeated(windows: str, window_hash: str, position: str) -> str:
    """SQL for the number of words in windows that occur twice, given the sorted ``windows``."""
    same = " OR ".join(
        f"{window_hash.format('x')} = {window_hash.format(f'get({windows}, k {step} 1)')}" for step in "-+"
    )
    places = f"array({position}, {position} + 1, {position} + 2)"
    return f"size(array_distinct(flatten(transform(filter({windows}, (x, k) -> {same}), x -> {places}))))"


_N_REPEAT_WORDS = f"""
    if({_IS_LONG}, {_n_repeated("_long_windows", "{}.hash", "x.at")},
        {_n_repeated("_windows", f"shiftright({{}}, {_POSITION_BITS})", _POSITION)})"""


def _gram_buckets(buckets: int, words: int) -> str:
    """SQL for the hash bucket of every run of ``words`` consecutive words, given their ``_hashes``."""
    run = ", ".join(["x", *(f"get(_hashes, i + {k})" for k in range(1, words))])
    return f"""
        transform(slice(_hashes, 1, greatest(size(_hashes) - {words - 1}, 0)), (x, i) ->
            cast(pmod(xxhash64({run}), {buckets}) AS int))"""


def trusted_sample(labels: DataFrame, at_most: int = MAX_TRUSTED) -> DataFrame:
    """Ids of documents labelled good and not toxic: all of them, or about ``at_most`` picked by hash."""
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL").select("doc_id").distinct()
    share = min(1.0, at_most / max(1, good.count()))
    return good.where(F.expr(f"pmod(xxhash64(doc_id), 1000000) < {round(share * 1_000_000)}"))


def gram_weights(
    docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS, gram_words: int = GRAM_WORDS, prior: float = 3.0
) -> list[float]:
    """Log-likelihood ratio of each n-gram bucket, trusted text against the whole corpus.

    ``trusted`` holds ids of trusted documents and is broadcast: bound its size
    with :func:`trusted_sample`.  Each bucket's share of trusted n-grams is
    drawn towards the corpus-wide share by ``prior`` pseudo-counts, so a rare
    n-gram says little and a bucket that the corpus never uses says nothing.
    The list has one number per bucket, whatever the size of the corpus.
    """
    marked = docs.select("doc_id", "text").join(
        F.broadcast(trusted.select("doc_id", F.lit(1).alias("_trusted"))), "doc_id", "left"
    )
    counts = (
        marked.select("_trusted", F.expr(_WORDS).alias("_words"))
        .select("_trusted", F.expr("transform(_words, w -> xxhash64(w))").alias("_hashes"))
        .select("_trusted", F.explode(F.expr(_gram_buckets(buckets, gram_words))).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("seen"), F.count("_trusted").alias("good"))
        .collect()
    )
    seen, good = sum(r.seen for r in counts), sum(r.good for r in counts)
    weights = [0.0] * buckets
    if good:
        share = good / seen
        for r in counts:
            weights[r.bucket] = math.log((r.good + prior * share) / (r.seen + prior) / share)
    return weights


def _lookup(spark: SparkSession, values: list, kind: str) -> Column:
    """The values as one array that a query reads from a small file when it runs, so that its plan stays small.

    Make it a column of its own and use that once: Spark then puts it where it is used and copies it to no row.
    """
    path = f"{new_work_dir(spark, 'lookup')}.json"
    file = spark._jvm.org.apache.hadoop.fs.Path(path)
    writer = file.getFileSystem(spark._jsc.hadoopConfiguration()).create(file)
    writer.write(json.dumps({"found": values}).encode())
    writer.close()
    return spark.read.schema(f"found array<{kind}>").json(path).scalar()


# A slot holds the hash of one toxic word, its lowest bits combined with the word's weight:
# combining the slot with the hash of a word leaves the weight if both are the same word.
_SLOT_BITS = 17
_WEIGHT_BITS = 8
_WEIGHT_UNIT = 1 / 16


@dataclass
class ToxicWords:
    """``slots`` of the words that mark toxic text, and the ``threshold`` from which a document's score tells."""

    slots: list[int]
    threshold: int

    def add_score(self, docs: DataFrame, name: str) -> DataFrame:
        """Add the summed weight of the ``DECIDING_WORDS`` strongest different toxic words among ``_hashes``."""
        slot = F.shiftrightunsigned
        weights = F.filter(
            F.transform(F.array_distinct("_hashes"), lambda w: F.get("_slots", slot(w, 64 - _SLOT_BITS).cast("int")).bitwiseXOR(w)),
            lambda x: x.between(1, (1 << _WEIGHT_BITS) - 1),
        )
        strongest = F.slice(F.sort_array(weights, asc=False), 1, DECIDING_WORDS)
        score = F.aggregate(strongest, F.lit(0).cast("bigint"), lambda total, weight: total + weight)
        slots = _lookup(docs.sparkSession, self.slots, "bigint")
        return docs.withColumn("_slots", slots).select(*docs.columns, score.alias(name))


def _toxic_slots(weights: list[tuple[int, float]]) -> list[int]:
    """Slots of the strongest words; of two words that fall into one slot the stronger stays."""
    slots = [0] * (1 << _SLOT_BITS)
    highest = (1 << _WEIGHT_BITS) - 1
    for word, weight in sorted(weights, key=lambda w: w[1])[-TOXIC_WORDS:]:
        slots[word % (1 << 64) >> 64 - _SLOT_BITS] = word ^ min(highest, round(weight / _WEIGHT_UNIT))
    return slots


def learn_toxic_words(
    docs: DataFrame, labels: DataFrame, at_most: int = MAX_TRUSTED, prior: float = 3.0
) -> ToxicWords | None:
    """Learn from labelled documents which words mark toxic text; None if either kind is missing.

    About ``at_most`` toxic and as many clean documents, picked by hash, are
    read.  A word weighs the log odds of meeting it in a toxic document, drawn
    towards zero by ``prior`` pseudo-counts; it needs ``MIN_TOXIC_DOCUMENTS`` of
    them.  For the threshold each half of the documents is scored with the words
    of the other: it is the lowest that marks at most ``MAX_CLEAN_MARKED`` of
    the clean ones.
    """
    known = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id").agg(F.max(F.expr("int(toxic > 0)")).alias("_toxic"))
    )
    sizes = {r._toxic: r["count"] for r in known.groupBy("_toxic").count().collect()}
    if len(sizes) < 2:
        return None
    clean, toxic = (round(min(1.0, at_most / sizes[kind]) * 1_000_000) for kind in (0, 1))
    picked = known.where(F.expr(f"pmod(xxhash64(doc_id), 1000000) < if(_toxic = 1, {toxic}, {clean})"))
    read = (
        docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
        .select("_toxic", F.expr("pmod(xxhash64(text), 2)").alias("half"), F.expr(_WORDS).alias("_words"))
        .select("_toxic", "half", F.expr("array_distinct(transform(_words, w -> xxhash64(w)))").alias("_hashes"))
        .persist()
    )
    n = {(r._toxic, r.half): r["count"] for r in read.groupBy("_toxic", "half").count().collect()}
    kinds = {f"n{kind}{half}": f"count_if(_toxic = {kind} AND half = {half})" for kind in (0, 1) for half in (0, 1)}

    def weight(halves: tuple[int, ...]) -> Column:
        clean, toxic = (sum(n.get((kind, half), 0) for half in halves) for kind in (0, 1))
        if not clean or not toxic:
            return F.lit(0.0)
        with_clean, with_toxic = (" + ".join(f"n{kind}{half}" for half in halves) for kind in (0, 1))
        share = toxic / (clean + toxic)
        odds = f"({with_toxic} + {prior * share}D) / ({with_clean} + {prior * (1 - share)}D) / {toxic / clean}D"
        return F.expr(f"if({with_toxic} >= {MIN_TOXIC_DOCUMENTS}, greatest(ln({odds}), 0D), 0D)")

    words = (
        read.select("_toxic", "half", F.explode("_hashes").alias("word"))
        .groupBy("word").agg(*(F.expr(count).alias(name) for name, count in kinds.items()))
        .select("word", weight((0,)).alias("first"), weight((1,)).alias("second"), weight((0, 1)).alias("both"))
        .withColumn("most", F.greatest("first", "second", "both")).where("most > 0")
        .orderBy(F.desc("most"), "word").limit(4 * TOXIC_WORDS).collect()
    )
    first, second, both = (
        ToxicWords(_toxic_slots([(r.word, r[name]) for r in words if r[name] > 0]), 0) for name in ("first", "second", "both")
    )
    scores = (
        second.add_score(first.add_score(read.where("_toxic = 0"), "_first"), "_second")
        .select(F.when(F.col("half") == 0, F.col("_second")).otherwise(F.col("_first")).alias("score"))
        .groupBy("score").count().orderBy(F.desc("score")).collect()
    )
    read.unpersist()
    allowed = MAX_CLEAN_MARKED * sum(r["count"] for r in scores)
    for r in scores:
        allowed -= r["count"]
        if allowed < 0:
            both.threshold = r.score + 1
            break
    return both


def judge_quality(
    docs: DataFrame,
    weights: list[float],
    gram_words: int = GRAM_WORDS,
    threshold: float = THRESHOLD,
    min_words: int = MIN_WORDS,
    max_repeated_percent: int = MAX_REPEATED_PERCENT,
    toxic_words: ToxicWords | None = None,
) -> DataFrame:
    """Add the surface statistics, the likelihood ratio and the verdict to every document.

    Adds ``n_words``; ``word_chars`` (characters in words); ``n_symbols``
    (characters of ``#*$%&|<>``); ``n_dup_lines`` (lines with a word that equal
    an earlier line); ``n_repeat_words`` (words in a three-word window that the
    text holds twice or more); ``llr`` (mean log-likelihood ratio per n-gram);
    ``toxic_found`` (whether ``toxic_words``, if given, mark the document);
    ``base_failed`` (too short, or too many repeated words) and ``kept``.
    Columns of ``docs`` with one of these names are replaced.
    """
    statistics = {
        "n_words": F.size("_words"),
        "word_chars": F.char_length(F.array_join("_words", "")),
        "n_symbols": F.expr("char_length(regexp_replace(coalesce(text, ''), '[^#*$%&|<>]+', ''))"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.expr(_N_REPEAT_WORDS),
    }
    llr = F.aggregate("_grams", F.lit(0.0), lambda total, gram: total + F.get("_weights", gram))
    measured = F.struct(
        *(value.cast("bigint").alias(name) for name, value in statistics.items()),
        (F.col("_llr") / F.greatest(F.size("_grams"), F.lit(1))).alias("llr"),
        (F.col("_toxic_score") >= toxic_words.threshold if toxic_words else F.lit(False)).alias("toxic_found"),
    )
    added = {*statistics, "llr", "toxic_found", "base_failed", "kept"}
    read = (
        docs.withColumns({"_words": F.expr(_WORDS), "_lines": F.expr(_LINES)})
        .withColumn("_hashes", F.expr("transform(_words, w -> xxhash64(w))"))
        .withColumns({
            "_windows": F.expr(_WINDOWS), "_long_windows": F.expr(_LONG_WINDOWS),
            "_grams": F.expr(_gram_buckets(len(weights), gram_words)),
        })
    )
    scored = read.withColumn("_weights", _lookup(docs.sparkSession, weights, "double")).select(*read.columns, llr.alias("_llr"))
    if toxic_words:
        scored = toxic_words.add_score(scored, "_toxic_score")
    return (
        scored
        # A generated row keeps filters on the results above it.  Pushed down, they would put the whole
        # computation of an array into the functions that look at its single elements.
        .select(*(c for c in docs.columns if c not in added), F.inline(F.array(measured)))
        .withColumn(
            "base_failed",
            F.expr(f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeated_percent} * n_words"),
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("llr") >= threshold) & ~F.col("toxic_found"))
    )

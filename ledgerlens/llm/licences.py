r"""Licence notices in documents, found through a positional index of their rarest words.

Each notice has a mandatory phrase.  The index lists where in its phrase a word
stands.  For every document the two words of a phrase that fewest documents of
the corpus hold are looked up; their places in the document, each less its place
in the phrase, have to agree.  Only there the whole phrase is compared, so text
without the rare words costs one set intersection.  How much of the rest of the
notice stands around the phrase gives the match its share.

Words are runs of ASCII letters and digits and of everything beyond ASCII, with
ASCII letters in lower case.  Everything is a built-in Spark expression and no
text is ever shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Notice:
    """A licence notice: its ``label``, its whole ``text`` and the ``phrase`` in it that has to be there."""

    label: str
    text: str
    phrase: str


NOTICES = (
    Notice("cc-by", "licensed under cc by", "cc by"),
    Notice("gpl", "this work is licensed under the gnu general public license", "general public license"),
    Notice("reserved", "copyright all rights reserved", "all rights reserved"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Notice("apache", "licensed under the apache license version", "apache license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", "permission to use copy modify and or distribute"),
    Notice("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Notice("gpl", "gnu lesser general public license", "lesser general public license"),
    Notice("cc-by", "licensed under a creative commons attribution license", "creative commons attribution"),
    Notice("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("cc0", "released under cc0 public domain dedication", "public domain dedication"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)

# The Kelvin sign is the only other letter that turns into an ASCII letter alone; a letter beyond ASCII takes its place.
_WORDS = r"""
    filter(split(lower(replace(coalesce(text, ''), 'K', 'å')), '[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+'), w -> w <> '')"""


def _array(words: list[str]) -> str:
    return "array(" + ", ".join(f"'{w}'" for w in words) + ")"


def rarest_first(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> list[str]:
    """The words of all mandatory phrases, those first that the fewest documents hold."""
    words = sorted({w for notice in notices for w in notice.phrase.split()})
    held = (
        docs.select(F.explode(F.expr(f"array_intersect({_array(words)}, {_WORDS})")).alias("word"))
        .groupBy("word").count().collect()  # one row for each word of the notices at most
    )
    counts = {r.word: r["count"] for r in held}
    return sorted(words, key=lambda w: (counts.get(w, 0), w))


def find_notices(docs: DataFrame, words_by_rarity: list[str], notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Add ``n_words`` and ``notices`` to every document.

    ``words_by_rarity`` comes from :func:`rarest_first`.  ``notices`` is an array
    of ``label``, ``phrase``, ``start`` (number of the phrase's first word, from
    0) and ``share`` (how much of the notice's text stands in its place around
    the phrase), one entry for each place of each phrase.  Null and empty texts
    have no words and no notices; repeated rows are searched alike; an empty
    table gives an empty result.  Other columns are kept, except that ``n_words``
    and ``notices`` are replaced.
    """
    rarity = {w: i for i, w in enumerate(words_by_rarity)}
    index, lookups = [], set()
    for notice in notices:
        phrase, text = notice.phrase.split(), notice.text.split()
        at = next(i for i in range(len(text)) if text[i : i + len(phrase)] == phrase)
        first, second = (sorted(set(phrase), key=rarity.__getitem__) * 2)[:2]
        lookups |= {first, second}
        index.append(
            f"struct('{notice.label}' AS label, '{notice.phrase}' AS phrase, {_array(phrase)} AS words, {_array(text)} AS text, {at} AS at, "
            f"'{first}' AS first, {phrase.index(first)} AS first_at, '{second}' AS second, {phrase.index(second)} AS second_at)"
        )
    rare = _array(sorted(lookups, key=rarity.__getitem__))
    places = "transform(filter(_hits, h -> h.word = n.{0}), h -> h.at - n.{0}_at)"
    found = f"""
        flatten(transform(
            filter(array({", ".join(index)}), n -> array_contains(_rare, n.first) AND array_contains(_rare, n.second)),
            n -> transform(
                filter(array_intersect({places.format("first")}, {places.format("second")}),
                    s -> s >= 0 AND slice(_words, greatest(s, 0) + 1, size(n.words)) = n.words),
                s -> struct(n.label AS label, n.phrase AS phrase, s AS start,
                    size(filter(n.text, (w, i) -> get(_words, s - n.at + i) <=> w)) / size(n.text) AS share))))"""
    added = ("n_words", "notices")
    return (
        docs.withColumn("_words", F.expr(_WORDS))
        .withColumn("_rare", F.expr(f"array_intersect({rare}, _words)"))
        .withColumn("_hits", F.expr("""
            if(size(_rare) < 2, array(), filter(transform(_words, (w, i) -> struct(w AS word, i AS at)), h -> array_contains(_rare, h.word)))"""))
        # A generated row keeps filters on the results above it, so that no text is searched twice.
        .select(
            *(F.col(f"`{c}`") for c in docs.columns if c not in added),
            F.inline(F.array(F.struct(F.size("_words").cast("bigint").alias("n_words"), F.expr(found).alias("notices")))),
        )
    )


# Phrases whose places are counted, with their labels.
COUNTED_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def summarize_notices(found: DataFrame) -> DataFrame:
    """One row of figures per document from the result of :func:`find_notices`.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell how often,
    where and under which labels one of ``COUNTED_PHRASES`` stands; ``labels``
    lists every notice found and ``score`` is the best share among them.
    """
    counted = "filter(notices, n -> n.phrase IN (" + ", ".join(f"'{p}'" for p in COUNTED_PHRASES) + "))"
    labels = "array_join(array_sort(array_distinct(transform({}, n -> n.label))), ',')"
    return found.withColumn("_base", F.expr(counted)).select(
        "doc_id", "n_words", F.size("_base").cast("bigint").alias("n_base"),
        F.expr("array_min(transform(_base, n -> n.start))").cast("bigint").alias("first_word"),
        F.expr("array_max(transform(_base, n -> n.start))").cast("bigint").alias("last_word"),
        F.expr(labels.format("_base")).alias("base_labels"), F.expr(labels.format("notices")).alias("labels"),
        F.expr("coalesce(array_max(transform(notices, n -> n.share)), 0D)").cast("double").alias("score"),
    )

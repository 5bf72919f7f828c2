"""Licence notices against a plain search for their phrases."""

import re

from ledgerlens.llm import licences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}

TEXTS = [
    None, "", " .,; ", "nothing to see",
    "Licensed under CC BY-NC 4.0. All rights\nreserved; all RIGHTS reserved",
    "general general public license public license general public", "cc, by the way: CC_BY",
    "This work is licensed under the GNU General Public License, version 3.",
    "Released under the MIT License.", "all rights are not reserved, and by cc",
    "Kilo cc by, li̇cense general public lİcense", "word " * 50_000 + "all rights reserved",
    "Permission is hereby granted, free of charge, to any person", "reserved all rights reserved all rights",
]


def words_of(text):
    return WORD.findall((text or "").translate(ASCII_LOWER))


def places(text, phrase):
    words, wanted = words_of(text), phrase.split()
    return [i for i in range(len(words)) if words[i : i + len(wanted)] == wanted]


def searched(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id bigint, text string, n_words string, word string")
    return licences.find_notices(docs, licences.rarest_first(docs))


def test_every_place_of_every_phrase_is_found(spark):
    rows = searched(spark, [*TEXTS, TEXTS[4]]).collect()
    assert len(rows) == len(TEXTS) + 1 and rows[0].word == "y"
    for r in rows:
        expected = {(n.phrase, at) for n in licences.NOTICES for at in places(r.text, n.phrase)}
        assert {(n.phrase, n.start) for n in r.notices} == expected
        assert len(r.notices) == len(expected)
        assert r.n_words == len(words_of(r.text))


def test_summary_of_counted_phrases(spark):
    found = {r.doc_id: r for r in licences.summarize_notices(searched(spark, TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        at = sorted((a, label) for phrase, label in licences.COUNTED_PHRASES.items() for a in places(text, phrase))
        r = found[i]
        assert (r.n_base, r.first_word, r.last_word) == (len(at), at[0][0] if at else None, at[-1][0] if at else None)
        assert r.base_labels == ",".join(sorted({label for _, label in at}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert (r.score > 0) == bool(r.labels)
    assert found[4].labels == "cc-by,cc-by-nc,reserved"
    assert (found[7].score, found[8].labels, found[8].score, found[9].labels) == (1.0, "mit", 1.0, "")


def test_no_documents(spark):
    assert searched(spark, []).collect() == []

"""Ranked search against a plain scan of all documents."""

import math
import random
import re
from collections import Counter

from ledgerlens.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
DOCS = "doc_id bigint, text string, score string, item_id string"


def terms(text):
    return Counter(TERM.findall((text or "").translate(ASCII_LOWER)))


def plain_ranking(docs, items, top):
    counted = [(doc_id, terms(text)) for doc_id, text in docs]
    n_docs, n_all = sum(bool(c) for _, c in counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(term for _, c in counted for term in c)
    found = {}
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            norm = 75 + 25 * sum(c.values()) * n_docs // n_all
            score = sum(
                times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1))) * (10**9 * c[term] // (1000 * c[term] + 12 * norm))
                for term, times in terms(text).items() if c[term]
            )
            scores.append((-score, doc_id is None, doc_id))
        found |= {(item_id, i): (doc_id, -s) for i, (s, _, doc_id) in enumerate(sorted(scores)[:top], 1) if s}
    return found


def made_up_tables():
    """Random words, with ties, repeated rows, nulls, other scripts and one very long text."""
    rng = random.Random(11)
    vocabulary = ["The", "of", "Gray-fox", "x1", "über", "Zwei", "日本", "K", "ÉTÉ", *(f"w{n}" for n in range(300))]
    weights = [1 / (n + 1) for n in range(len(vocabulary))]
    text = lambda size: " ".join(rng.choices(vocabulary, weights, k=size))
    docs = [(i, text(rng.randint(1, 60))) for i in range(900)]
    docs += [(1000 + i, docs[5][1]) for i in range(40)] + [docs[7], docs[7], (2000, None), (2001, ""), (2002, "--- !"), (None, docs[9][1])]
    docs.append((3000, text(400_000)))
    items = [(i, text(rng.randint(1, 25))) for i in range(12)] + [(50, docs[5][1]), (51, None), (52, "?!"), (None, docs[9][1]), (53, "absent")]
    return docs, items


def ranked(spark, docs, items, **options):
    rows = ranking.rank_documents(
        spark.createDataFrame([(*d, "s", "i") for d in docs], DOCS), spark.createDataFrame(items, "item_id bigint, text string"), **options
    ).collect()
    found = {(r.item_id, r.rank): (r.doc_id, r.score) for r in rows}
    assert len(found) == len(rows)
    return found


def test_ranking_matches_a_plain_scan(spark, monkeypatch):
    monkeypatch.setattr(ranking, "LEAF_DOCUMENTS", 8)
    docs, items = made_up_tables()
    expected = plain_ranking(docs, items, 20)
    assert len(expected) > 200
    assert ranked(spark, docs, [*items, items[0]]) == expected


def test_blocks_of_items_and_several_trees_give_the_same_ranking(spark, monkeypatch):
    monkeypatch.setattr(ranking, "TREE_TERMS", 500)
    docs, items = made_up_tables()
    assert ranked(spark, docs, items, top=5, block_bytes=900) == plain_ranking(docs, items, 5)


def test_empty_tables_rank_nothing(spark):
    assert ranked(spark, [], [(1, "a")]) == ranked(spark, [(1, "a")], []) == {}


def test_long_texts_are_cut_into_slices_between_terms(monkeypatch):
    monkeypatch.setattr(ranking, "SLICE_BYTES", 10)
    text = "Some words, one-of-them-very-looooooooooong é".encode()
    assert [w for words in ranking.terms_of(text) for w in words] == [
        b"some", b"words", b"one", b"of", b"them", b"very", b"looooooooooong", "é".encode()]

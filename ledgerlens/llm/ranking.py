"""Lexical search: the highest-scoring documents of a whole corpus for each query item.

Every document is restricted to the terms that some item asks for.  A task puts
its documents, a bounded number at a time, into a prefix tree: their terms are
ordered by how many documents of the corpus hold them, most frequent first, so
documents that start with the same terms share a path.  Each node knows, for
every term below it, the largest number of occurrences in one document, and the
smallest length norm; both bound the score of all documents below.  An item's
search goes depth first into the most promising child and leaves out what cannot
beat the documents found so far.  Bounds use the integer arithmetic of the score
itself, so nothing is missed, ties included.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.texts import filled, stored

TOP = 20
BLOCK_BYTES = 4 << 20
TREE_TERMS = 1 << 20
LEAF_DOCUMENTS = 256
SLICE_BYTES = 1 << 20
_NO_ID = np.iinfo(np.int64).max

# Terms are runs of ASCII letters and digits and of everything beyond ASCII.
_TERM_BYTES = bytes(b if chr(b).isalnum() and b < 0x80 or b >= 0x80 else 0x20 for b in range(256)).lower()


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, some slices of it at a time, so that a long text needs little memory."""
    plain, at = text.translate(_TERM_BYTES), 0
    while at < len(plain):
        end = plain.find(b" ", at + SLICE_BYTES)
        end = len(plain) if end < 0 else end
        yield plain[at:end].split()
        at = end


@dataclass
class Item:
    """One query: its ``terms`` as places in the term order and their ``weights``, repeats counted."""

    item_id: int | None
    terms: np.ndarray
    weights: np.ndarray


class Table:
    """Terms of documents or nodes, row by row, with what each adds to a score before its weight."""

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, norms: np.ndarray) -> None:
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.terms = terms
        self.gains = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(norms, sizes))

    def scores(self, low: int, high: int, weights: np.ndarray) -> np.ndarray:
        """Scores of the rows from ``low`` to ``high``, given the weight of every term; for nodes upper bounds."""
        start, end = self.starts[low], self.starts[high]
        return np.add.reduceat(self.gains[start:end] * weights[self.terms[start:end]], self.starts[low:high] - start)


class DocumentTree:
    """Prefix tree over documents given by their ids, norms, and terms (ascending places, one at least) with counts."""

    def __init__(self, ids: np.ndarray, norms: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        begins = np.cumsum(sizes) - sizes
        paths = terms.astype(">u4").tobytes()
        order = np.array(sorted(range(len(ids)), key=lambda d: paths[4 * begins[d] : 4 * (begins[d] + sizes[d])]))
        self.ids, norms, begins, sizes = ids[order], norms[order], begins[order], sizes[order]
        starts = np.cumsum(sizes) - sizes
        pick = np.repeat(begins - starts, sizes) + np.arange(len(terms))
        terms, counts = terms[pick], counts[pick]
        self.documents = Table(sizes, terms, counts, norms)
        # Nodes are numbered so that all children of one node follow each other.
        self.spans, self.children, depths = [(0, len(ids))], [], [0]
        for low, high in self.spans:
            depth, edges = depths[len(self.children)], []
            while high - low > LEAF_DOCUMENTS and not len(edges) and sizes[low:high].max() > depth:
                step = np.where(sizes[low:high] > depth, terms[np.minimum(starts[low:high] + depth, len(terms) - 1)], -1)
                edges = np.flatnonzero(np.diff(step)) + low + 1
                depth += 1
            bounds = [low, *map(int, edges), high] if len(edges) else []
            self.children.append((len(self.spans), len(self.spans) + max(len(bounds) - 1, 0)))
            self.spans.extend(zip(bounds, bounds[1:]))
            depths.extend([depth] * max(len(bounds) - 1, 0))
        below: list = [None] * len(self.spans)
        for node in reversed(range(len(below))):
            low, high = self.spans[node]
            start, end = self.documents.starts[[low, high]]
            parts = below[slice(*self.children[node])] or [(terms[start:end], counts[start:end])]
            below[node] = _largest(*(np.concatenate(column) for column in zip(*parts)))
        self.nodes = Table(
            np.array([len(t) for t, _ in below]), *(np.concatenate(column) for column in zip(*below)),
            np.array([norms[low:high].min() for low, high in self.spans]),
        )

    def search(self, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``top`` scores and ids among those of ``best`` and of this tree."""
        scores, ids = best
        stack = [(self.nodes.scores(0, 1, weights)[0], 0)]
        while stack:
            bound, node = stack.pop()
            least = scores[-1] if len(scores) == top else 1
            if bound < least:
                continue
            first, last = self.children[node]
            if first < last:
                bounds = self.nodes.scores(first, last, weights)
                order = np.argsort(bounds)
                order = order[bounds[order] >= least]
                stack.extend(zip(bounds[order].tolist(), (first + order).tolist()))
                continue
            low, high = self.spans[node]
            found = self.documents.scores(low, high, weights)
            good = found >= least
            if good.any():
                scores, ids = np.concatenate([scores, found[good]]), np.concatenate([ids, self.ids[low:high][good]])
                order = np.lexsort((ids, -scores))[:top]
                scores, ids = scores[order], ids[order]
        return scores, ids


def _largest(terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every different term with its largest count."""
    order = np.lexsort((-counts, terms))
    terms, counts = terms[order], counts[order]
    first = np.ones(len(terms), dtype=bool)
    first[1:] = terms[1:] != terms[:-1]
    return terms[first], counts[first]


def _restricted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document with its number of terms and, for those in ``vocabulary``, their numbers and counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filled(batches):
            sizes, terms, counts = [], [], []
            for text in batch.column(1):
                n, found = 0, Counter()
                for words in terms_of(text.as_py() or b""):
                    n += len(words)
                    found.update(filter(vocabulary.__contains__, words))
                sizes.append(n)
                terms.append([vocabulary[w] for w in found])
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                names=["doc_id", "n", "terms", "counts"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(
        count, "doc_id bigint, n bigint, terms array<int>, counts array<bigint>"
    )


def _search_block(docs: DataFrame, texts: list[tuple[int | None, bytes]], top: int) -> DataFrame:
    """Best documents of every task for the items given as id and text."""
    asked = [(item_id, Counter(w for words in terms_of(text) for w in words)) for item_id, text in texts]
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for _, words in asked for w in words))}
    vectors = stored(_restricted(docs, vocabulary), "ranking")
    total = vectors.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms")).first()
    n_docs, n_all = total.documents, max(total.terms or 0, 1)
    held = np.zeros(len(vocabulary), dtype=np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        held[row.term] = row["count"]
    place = np.empty(len(vocabulary), dtype=np.int64)
    place[np.argsort(-held, kind="stable")] = np.arange(len(vocabulary))
    items = []
    for item_id, words in asked:
        known = [(place[vocabulary[w]], n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[vocabulary[w]] + 1)))) for w, n in words.items()]
        if known:
            items.append(Item(item_id, *(np.array(column, dtype=np.int64) for column in zip(*known))))

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[DocumentTree]:
        for batch in filled(batches):
            sizes = batch.column(2).value_lengths().to_numpy().astype(np.int64)
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            norms = 75 + 25 * batch.column(1).to_numpy() * n_docs // n_all
            terms, counts = place[batch.column(2).flatten().to_numpy()], batch.column(3).flatten().to_numpy()
            order = np.lexsort((terms, np.repeat(np.arange(len(sizes)), sizes)))
            terms, counts, ends = terms[order], counts[order], np.cumsum(sizes)
            low = 0
            while low < len(sizes):
                start = ends[low] - sizes[low]
                high = max(low + 1, int(np.searchsorted(ends, start + TREE_TERMS, side="right")))
                part = slice(start, ends[high - 1])
                yield DocumentTree(ids[low:high], norms[low:high], sizes[low:high], terms[part], counts[part])
                low = high

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, dtype=np.int64)
        best = [(nothing, nothing)] * len(items)
        for tree in trees(batches):
            for i, item in enumerate(items):
                weights = np.zeros(len(place), dtype=np.int64)
                weights[item.terms] = item.weights
                best[i] = tree.search(weights, best[i], top)
        for item, (scores, ids) in zip(items, best):
            yield pa.RecordBatch.from_arrays(
                [pa.array([item.item_id] * len(ids), pa.int64()), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)],
                names=["item_id", "doc_id", "score"],
            )

    return vectors.where("size(terms) > 0").mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` documents with the highest score above zero for each item.

    ``items`` has ``item_id`` and ``text``.  Returns ``item_id``, ``rank`` from
    1, ``doc_id`` and ``score``; of equal scores the smaller ``doc_id`` comes
    first, a null one last.  A document's score adds up, over the item's terms
    with repeats, a weight for how few documents hold the term times a share that
    grows with its occurrences and shrinks with the document's length.  ASCII
    letters are compared in lower case.

    Items are searched in blocks of about ``block_bytes`` of text, each against
    all documents, so what goes to the tasks never grows with either table.
    Repeated rows of an item count once; rows of one id with different texts are
    ranked as one item with all their terms.  Null and empty texts match nothing;
    repeated documents are ranked as often as they occur; without documents or
    items the result is empty; other columns are not read.
    """
    texts = (
        items.select("item_id", "text").where("text IS NOT NULL").distinct()
        .groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_list("text")), "\n").cast("binary").alias("text"))
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = reduce(DataFrame.union, (
        _search_block(docs, [tuple(r) for r in texts.where(block == n).collect()], top) for n in range(blocks)
    ))
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")

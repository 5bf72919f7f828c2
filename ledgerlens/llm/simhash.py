"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; bit ``i`` is set if more than half of the hashes of
the document's word shingles have it set.  Fingerprints that differ in at most
``max_bits`` places are linked.  The bits are split into ``max_bits + 3``
blocks, so two close fingerprints agree in at least three of them: every
fingerprint is dealt out once for each choice of three blocks, and only
fingerprints that agree in those are compared.

Copies of a fingerprint are merged before the search.  Within a set of
fingerprints that agree, links are followed from one to the next and only those
that join something new are kept, so a large group of near copies costs as many
links as it has members, not the square of that.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.texts import filled
from ledgerlens.session import ensure_checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
_SHARED_BLOCKS = 3


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text: words between ASCII white space, ASCII letters in lower case.

    Shingles are joined by single spaces and count as often as they occur.  A
    text of fewer words is one shingle; a text without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end + i for i, end in enumerate(accumulate(map(len, words)))]
    starts = [0, *(end + 1 for end in ends[:-1])]
    spans = list(zip(starts, ends[shingle_words - 1 :])) or [(0, len(joined))]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(spans), 1 << 14):
        hashes = np.array([xxh64_intdigest(joined[s:e], SEED) for s, e in spans[at : at + (1 << 14)]], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed 64-bit integer) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filled(batches):
            found = [fingerprint(text.as_py() or b"", shingle_words) for text in batch.column(1)]
            values = np.array(found, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(
        compute, "doc_id bigint, fingerprint bigint"
    )


def _spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that join all fingerprints reachable from each other within the array, as index pairs."""
    left = np.arange(len(prints))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
            if near.any():
                found = left[near].tolist()
                yield from ((at, other) for other in found)
                queue += found
                left = left[~near]


def close_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``node`` rows whose fingerprints are close, directly or by steps.

    ``prints`` holds distinct fingerprints, each with the ``node`` that stands for it.
    """
    edges = np.linspace(0, 64, max_bits + _SHARED_BLOCKS + 1).astype(int)
    blocks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, _SHARED_BLOCKS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    dealt = prints.select(
        "node", "fingerprint",
        F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint")) for m in signed))).alias("choice", "part"),
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in filled(batches):
            rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if held is not None:
                rows = [np.concatenate(pair) for pair in zip(held, rows)]
            choice, part = rows[2], rows[3]
            starts = np.flatnonzero((choice[1:] != choice[:-1]) | (part[1:] != part[:-1])) + 1
            last = int(starts[-1]) if len(starts) else 0  # the last run may go on in the next batch
            held = [c[last:] for c in rows]
            yield _links_of_runs([c[:last] for c in rows], np.concatenate([[0], starts])[: len(starts)], last)
        if held is not None:
            yield _links_of_runs(held, np.array([0]), len(held[0]))

    def _links_of_runs(rows: list[np.ndarray], starts: np.ndarray, end: int) -> pa.RecordBatch:
        node, prints = rows[0], rows[1].view(np.uint64)
        lengths = np.diff(np.append(starts, end))
        pairs = starts[lengths == 2]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
        a, b = [node[pairs]], [node[pairs + 1]]
        for start, n in zip(starts[lengths > 2].tolist(), lengths[lengths > 2].tolist()):
            links = list(_spanning_links(prints[start : start + n], max_bits))
            if links:
                found = np.array(links) + start
                a.append(node[found[:, 0]])
                b.append(node[found[:, 1]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return (
        dealt.repartition("choice", "part").sortWithinPartitions("choice", "part")
        .mapInArrow(search, "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``doc_id``; ``fingerprint`` as 16 hexadecimal digits; and
    ``component_id``, the smallest ``doc_id`` that can be reached over links
    between close fingerprints, the document's own included.  Null texts count
    as empty; empty texts share fingerprint zero and are linked like any other.
    Repeated rows come back as often as they occur; an empty table gives an
    empty result; other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    components = connected_components(close_links(nodes, max_bits))
    groups = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )

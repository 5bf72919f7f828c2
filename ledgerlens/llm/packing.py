"""Packing of tokenized documents into training sequences of equal attention cost.

A document costs what a transformer spends on it: a linear part per token and a
quadratic part for attention.  Documents are placed in descending order, each
into the cheapest sequence that still has room for it, so that sequences end up
with similar cost.  Full-length pieces are cut from long documents first, and
a document that fits nowhere whole is cut over the sequences with the most
room, so sequences fill up completely.

Each task packs the documents of its own input partition in blocks of bounded
size: nothing is shuffled, and a lost task repeats to the same sequences.  The
tokens left over at the end of a block form sequences whose lengths are powers
of two, which need no padding.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerlens.llm.texts import filled

# The byte-level BPE word pattern, in a form without backtracking.
WORD_PATTERN = r""" ?\p{L}++|'(?:[sdmt]|ll|ve|re)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
SEQUENCE_TOKENS = 2048
END_ID = 1
BLOCK_TOKENS = 4 << 20
QUADRATIC = 1.0 / 2048

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)


def byte_bpe_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE vocabulary stored as a ``tokenizers`` JSON file.

    Such files spell each byte as one printable character: printable Latin-1
    bytes stand for themselves, the others for the characters from U+0100 on.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + n): b for n, b in enumerate(others)}
    return {
        bytes(byte_of[c] for c in token): i
        for token, i in model["vocab"].items()
        if all(c in byte_of for c in token) and not token.startswith("<|")
    }


def encoder(ranks: dict[bytes, int]):
    """Function from a text to its token ids; control strings in a text are ordinary text."""
    import tiktoken

    return tiktoken.Encoding(
        "byte-bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def pack_lengths(lengths: list[int], capacity: int, quadratic: float = QUADRATIC) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given token counts into sequences of ``capacity`` tokens.

    Returns pieces ``(document, start, length, sequence, offset)``.  Every
    token lies in exactly one piece; all sequences but the last few are full,
    and those last ones have lengths that are powers of two.
    """
    pieces: list[tuple[int, int, int, int, int]] = []
    made = 0
    rest: list[tuple[int, int, int]] = []  # tokens left, document, where they start
    for doc, n in enumerate(lengths):
        whole = n // capacity
        for k in range(whole):
            pieces.append((doc, k * capacity, capacity, made, 0))
            made += 1
        if n % capacity:
            rest.append((n % capacity, doc, whole * capacity))
    total = sum(n for n, _, _ in rest)
    rooms = [capacity] * (total // capacity)
    bit = capacity >> 1
    while bit:
        if total % capacity & bit:
            rooms.append(bit)
        bit >>= 1
    if total and sum(rooms) != total:  # the capacity is not a power of two
        rooms = [capacity] * (total // capacity) + [total % capacity] * bool(total % capacity)
    size = list(rooms)
    # Documents only get shorter, so a sequence that has room for one has room for all later
    # ones until it is used again.  A shorter sequence starts with the cost that it saves.
    fitting: list[tuple[float, int]] = []
    waiting = [(-room, (capacity - room) * (1 + quadratic * capacity), s) for s, room in enumerate(rooms)]
    heapq.heapify(waiting)
    rest.sort(key=lambda x: (-x[0], x[1]))
    for n, doc, start in rest:
        while waiting and -waiting[0][0] >= n:
            heapq.heappush(fitting, heapq.heappop(waiting)[1:])
        while n:  # one turn if a sequence holds it whole; else it is cut over those with the most room
            cost, s = heapq.heappop(fitting) if fitting else heapq.heappop(waiting)[1:]
            take = min(n, rooms[s])
            pieces.append((doc, start, take, made + s, size[s] - rooms[s]))
            rooms[s] -= take
            n -= take
            start += take
            if rooms[s]:
                heapq.heappush(waiting, (-rooms[s], cost + take + quadratic * take * take, s))
    return pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Tokenize every document, close it with ``end_id`` and pack all tokens into sequences.

    ``tokenizer_json`` is a byte-level BPE file, by default ``byte_bpe_50k.json``
    in the folder that the environment variable ``TOKENIZER_DIR`` names; the
    session's own process reads it and ships the vocabulary with the tasks.

    One row per piece: ``doc_id``; ``start`` (tokens of the document before
    the piece); ``length``; ``ids_crc32`` (of the piece's ids as little-endian
    32-bit integers); ``doc_tokens``; ``sequence_id``, unique over the result;
    ``offset`` (tokens of the sequence before the piece).  A null text is empty
    and yields its end token alone; repeated rows are packed each on its own;
    an empty table gives an empty result; other columns are not read.
    """
    path = tokenizer_json or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ranks = byte_bpe_ranks(path)
    packed_ranks = b"\n".join(base64.b64encode(token) + b" %d" % i for token, i in ranks.items())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder({
            base64.b64decode(token): int(i) for token, i in (line.split() for line in packed_ranks.split(b"\n"))
        })
        sequence = TaskContext.get().partitionId() << 40
        ids: list[int] = []
        tokens: list[np.ndarray] = []
        held = 0

        def flush() -> pa.RecordBatch:
            nonlocal sequence, held
            pieces = pack_lengths([len(t) for t in tokens], capacity)
            rows = [
                (ids[d], start, n, zlib.crc32(tokens[d][start : start + n].tobytes()), len(tokens[d]), sequence + s, at)
                for d, start, n, s, at in pieces
            ]
            sequence += 1 + max(s for _, _, _, s, _ in pieces)
            ids.clear()
            tokens.clear()
            held = 0
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=names)

        for batch in filled(batches):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = encode(text.as_py() or "")
                found.append(end_id)
                ids.append(doc_id)
                tokens.append(np.array(found, dtype="<u4"))
                held += len(found)
                if held >= block_tokens:
                    yield flush()
        if tokens:
            yield flush()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES_SCHEMA)

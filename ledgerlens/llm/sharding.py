"""Cutting a corpus into shards of near-equal bytes without splitting groups of equal texts.

Equal texts form one atomic group.  A group larger than an equal share fills a
shard of its own.  The others are ordered by a hash of their text, and each of
the remaining shards is a contiguous run of them.  The shard capacity is the smallest
for which greedy filling needs no more than the wanted number of shards, found
by binary search.  The search runs on a histogram of bounded size; single
groups are read only for the few histogram segments in which a cut can fall.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir

BIN_BITS = 18
HEAVY_PARTS = 8


def smallest_capacity(sizes: np.ndarray, shards: int) -> tuple[int, np.ndarray]:
    """Smallest capacity with which greedy filling puts ``sizes``, in order, into ``shards`` shards.

    Also returns how many groups lie before each cut between two shards.  No
    shard stays empty if there are as many groups as shards.
    """
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0

    def cuts(capacity: int) -> list[int]:
        found, filled = [], 0
        while filled < total and len(found) <= shards:
            found.append(int(np.searchsorted(ends, filled + capacity, side="right")))
            filled = int(ends[found[-1] - 1])
        return found

    largest = int(sizes.max()) if len(sizes) else 0
    low = max(largest, -(-total // shards))
    high = low + largest
    while low < high:
        middle = (low + high) // 2
        if len(cuts(middle)) <= shards:
            high = middle
        else:
            low = middle + 1
    found = np.array(cuts(low)[:-1], dtype=np.int64)
    if len(sizes) >= shards:  # cut early enough to leave a group for every shard to come
        found = np.append(found, np.full(shards - 1 - len(found), len(sizes)))
        found = np.minimum(found, len(sizes) - np.arange(shards - 1, 0, -1))
    return low, found


def _open_segments(sizes: np.ndarray, largest: int, shards: int) -> np.ndarray:
    """Segments in which a cut can fall for any capacity that may turn out to be the smallest."""
    ends = np.cumsum(sizes)
    total = int(ends[-1])
    least = max(largest, -(-total // shards))
    most, _ = smallest_capacity(sizes, shards)
    may_cut = np.zeros(len(sizes), dtype=bool)
    low = high = 0
    for _ in range(shards - 1):
        first = min(int(np.searchsorted(ends, low + least, side="right")), len(sizes) - 1)
        last = min(int(np.searchsorted(ends, high + most, side="right")), len(sizes) - 1)
        may_cut[first : last + 1] = True
        low, high = int(ends[first] - sizes[first]), high + most
    return may_cut


def oversized_keys(groups: DataFrame, shards: int) -> list[int]:
    """Keys of the groups that outweigh an equal share of what the groups larger than them leave."""
    by_key = groups.groupBy("key").agg(F.sum("size").alias("size"))
    found: list[int] = []
    while True:
        rest = by_key.where(~F.col("key").isin(found)) if found else by_key
        total = rest.agg(F.sum("size")).first()[0] or 0
        larger = rest.where(F.col("size") * (shards - len(found)) > total).select("key").collect()
        if not larger:
            return found
        found += sorted(r.key for r in larger)


def cut_keys(groups: DataFrame, shards: int, bin_bits: int = BIN_BITS) -> list[int]:
    """Last ``key`` of every shard but the last, for groups given by ``key`` and ``size`` rows.

    Rows of one key belong together; keys are spread over the whole range of a
    long.  The driver holds the histogram (at most ``2 ** bin_bits`` bins and
    the few heavy groups) and the groups of the segments around the cuts.
    """
    by_key = groups.groupBy("key").agg(F.sum("size").alias("size"))
    total, largest = by_key.agg(F.sum("size"), F.max("size")).first()
    if not total:
        return []
    heavy = by_key.where(F.col("size") * (shards * HEAVY_PARTS) > total).toPandas()
    # Bins of equal width; a heavy group, of which there are few, is a segment of its own.
    heavy_keys = [int(k) for k in heavy["key"]]
    is_heavy = F.col("key").isin(heavy_keys) if heavy_keys else F.lit(False)
    passed = sum((F.when(F.col("key") > k, 1).otherwise(0) for k in sorted(heavy_keys)), F.lit(0))
    segment = F.struct(
        F.shiftright("key", 64 - bin_bits).alias("bin"), passed.alias("passed"), is_heavy.alias("heavy")
    )
    binned = by_key.withColumn("segment", segment)
    histogram = (
        binned.groupBy("segment").agg(F.sum("size").alias("size"), F.max("key").alias("key"))
        .select("segment.bin", "segment.passed", "segment.heavy", "size", "key").toPandas()
    )
    histogram = histogram.sort_values("key", ignore_index=True)
    may_cut = _open_segments(histogram["size"].to_numpy(np.int64), int(largest), shards)
    opened = histogram[may_cut & ~histogram["heavy"].to_numpy(bool)]
    detail = (
        binned.where(F.col("segment.bin").isin([int(b) for b in opened["bin"].unique()]) & ~F.col("segment.heavy"))
        .select("key", "size").toPandas()
    )
    closed = histogram[~histogram["bin"].isin(opened["bin"]) | histogram["heavy"]]
    keys = np.concatenate([closed["key"].to_numpy(np.int64), detail["key"].to_numpy(np.int64)])
    sizes = np.concatenate([closed["size"].to_numpy(np.int64), detail["size"].to_numpy(np.int64)])
    order = np.argsort(keys)
    _, before = smallest_capacity(sizes[order], shards)
    return [int(keys[order][n - 1]) for n in before]


def shard_documents(docs: DataFrame, shards: int = 16, bin_bits: int = BIN_BITS) -> DataFrame:
    """Put every document into one of ``shards`` shards, equal texts together, sizes near equal.

    Returns ``doc_id``; ``size`` (UTF-8 bytes of the text plus one);
    ``text_crc32``; ``law`` (always ``bytes``: what is balanced); ``shard``;
    ``slot``, the document's place in its shard, without gaps; and
    ``grown_shard``, always null because adding a shard moves documents between
    the others.  A null text counts as an empty one; repeated rows get a slot
    each; an empty table gives an empty result; other columns are not read.  A
    single text whose copies outweigh a shard fills one shard alone, and the
    other texts are spread over all the other shards.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    sized = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    ).checkpoint()
    alone = oversized_keys(sized, shards)
    others = sized.where(~F.col("key").isin(alone)) if alone else sized
    cuts = cut_keys(others, shards - len(alone), bin_bits)
    shard = sum((F.when(F.col("key") > k, 1).otherwise(0) for k in cuts), F.lit(0))
    for number, key in enumerate(alone, shards - len(alone)):
        shard = F.when(F.col("key") == key, number).otherwise(shard)
    # Rows are numbered per partition of a global sort; the rows of a shard in earlier partitions are added after.
    order = ["shard", "key", "doc_id"]
    placed = (
        sized.withColumn("shard", shard.cast("int")).repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("at", F.monotonically_increasing_id()).checkpoint()
        .withColumn("part", F.shiftright("at", 33))
    )
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("shard", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
        .select("shard", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    )
    # One row per partition and shard in it, so this side is small at any corpus size.
    return placed.join(F.broadcast(starts), ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("at") + F.col("shift")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )

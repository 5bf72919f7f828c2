"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach, itself included.

    ``links`` holds pairs of integer nodes ``a`` and ``b`` in any order, with
    repeats and loops allowed.  Returns ``node`` and ``component`` for every
    node with a link to another one.  Each round first links every node's
    larger neighbours to its smallest neighbour, then does the same for its
    smaller ones; the links end as stars around the smallest nodes after a
    number of rounds that grows with the logarithm of the longest chain.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = (
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct().checkpoint()
    )
    mark = None
    while True:
        both = stars.select(F.col("high").alias("u"), F.col("low").alias("v")).union(stars.select("low", "high"))
        # The smallest neighbours are stored before the join: a node with very many links then still splits over tasks.
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("root")).checkpoint()
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("high"), F.col("root").alias("low")).distinct()
        larger = larger.checkpoint()
        least = larger.groupBy("high").agg(F.min("low").alias("root"))
        stars = (
            larger.join(least, "high")
            .select(F.explode(F.array(F.struct("high", "root"), F.struct(F.col("low").alias("high"), "root"))).alias("x"))
            .select(F.col("x.high").alias("high"), F.col("x.root").alias("low")).where("high <> low")
            .distinct().checkpoint()
        )
        last, mark = mark, stars.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))")).first()
        if mark == last:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                stars.select("low", "low").distinct()
            )

"""Payment-anomaly model: k-means clusters of transaction amounts.

The model is a handful of centres (``centroid_id, centre``), numbered from 1
in ascending order of centre.  Scoring compiles the centres into one column
expression - the nearest centre by absolute difference, ties to the lower
id - so it runs inside whole-stage code generation with no join and no
Python.  Training uses MLlib's k-means and then refines the centres with
exact Lloyd steps until they are a fixed point: every centre is the mean of
the amounts nearest to it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest model accepted for scoring; the centres are compiled into the plan.
MAX_CENTRES = 1024
MODEL_SCHEMA = T.StructType(
    [
        T.StructField("centroid_id", T.LongType(), False),
        T.StructField("centre", T.DoubleType(), False),
        T.StructField("size", T.LongType(), True),
    ]
)


def model_centres(model: DataFrame) -> list[tuple[int, float]]:
    """Read a stored model's ``(centroid_id, centre)`` pairs, checking its size bound."""
    rows = model.select("centroid_id", "centre").limit(MAX_CENTRES + 1).collect()
    if len(rows) > MAX_CENTRES:
        raise ValueError(f"a clustering model has at most {MAX_CENTRES} centres")
    if not rows:
        raise ValueError("the clustering model has no centres")
    return sorted((int(r["centroid_id"]), float(r["centre"])) for r in rows)


def nearest_centroid(amount: Column, centres: list[tuple[int, float]]) -> Column:
    """Id of the centre nearest to ``amount``; an exact tie goes to the lower id."""
    candidates = [
        F.struct(F.abs(amount - F.lit(centre)).alias("distance"), F.lit(cid).cast("bigint").alias("id"))
        for cid, centre in centres
    ]
    return F.array_min(F.array(*candidates)).getField("id")


def score_amounts(tx: DataFrame, model: DataFrame, status: str = "Failed") -> DataFrame:
    """Nearest cluster of every ledger row with the given payment status (repeats kept)."""
    centres = model_centres(model)
    return tx.where(F.col("payment_status") == F.lit(status)).select(
        "amount", nearest_centroid(F.col("amount"), centres).alias("centroid_id")
    )


def payment_anomalies(
    tx: DataFrame, model: DataFrame, centroid_id: int = 1, match: str = "amount", status: str = "Failed"
) -> DataFrame:
    """Ledger rows flagged by the model's anomaly cluster.

    ``match="amount"`` is the documented query: every ledger row, of any
    status, whose amount equals that of a failed payment scored into the
    cluster, repeated once per such failure.  The failures are first reduced
    to one row per amount with a count, so the join carries at most one
    right-hand row per key and the repetition is an ``explode`` afterwards.
    ``match="id"`` returns each failed payment in the cluster once.
    """
    centres = model_centres(model)
    flagged_id = F.lit(centroid_id).cast("bigint").alias("centroid_id")
    if match == "id":
        nearest = nearest_centroid(F.col("amount"), centres)
        return tx.where((F.col("payment_status") == F.lit(status)) & (nearest == F.lit(centroid_id))).select(
            *tx.columns, flagged_id
        )
    if match != "amount":
        raise ValueError(f"unknown match {match!r}")
    flagged = (
        score_amounts(tx, model, status)
        .where(F.col("centroid_id") == F.lit(centroid_id))
        .groupBy("amount")
        .agg(F.count("*").alias("failures"))
    )
    joined = tx.join(flagged, "amount")
    return joined.select(
        *tx.columns, F.explode(F.sequence(F.lit(1), F.col("failures"))).alias("_copy")
    ).select(*tx.columns, flagged_id)


def _assign(points: DataFrame, centres: list[float]) -> list[tuple[int, float, int]]:
    numbered = list(enumerate(centres, start=1))
    stats = (
        points.select(nearest_centroid(F.col("amount"), numbered).alias("cid"), "amount", "w")
        .groupBy("cid")
        .agg((F.sum(F.col("amount") * F.col("w")) / F.sum("w")).alias("mean"), F.sum("w").alias("size"))
        .collect()
    )
    return sorted((int(r["cid"]), float(r["mean"]), int(r["size"])) for r in stats)


def fit_amount_clusters(
    tx: DataFrame, k: int = 3, seed: int = 42, max_iter: int = 10_000, tol: float = 1e-12
) -> DataFrame:
    """Train k clusters on ``amount`` and return ``centroid_id, centre, size``.

    Amounts are first reduced to distinct values with their counts (a
    map-side combined aggregate), so every later pass touches one row per
    distinct amount instead of one per transaction.  MLlib's weighted
    k-means (k-means|| start) gives the first centres; exact Lloyd steps -
    assign each amount to its nearest centre, move every centre to the
    weighted mean of its amounts - then run until no centre moves, which
    makes the result a fixed point.  Centres are numbered from 1 by
    ascending value; ``size`` counts transactions.  Centres that still move
    after ``max_iter`` steps are an error.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    points = (
        tx.select(F.col("amount").cast("double").alias("amount"))
        .where(F.col("amount").isNotNull() & ~F.isnan("amount"))
        .groupBy("amount")
        .agg(F.count("*").cast("double").alias("w"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        distinct = points.count()
        if distinct < k:
            raise ValueError(f"{k} clusters need at least {k} distinct amounts; the input has {distinct}")
        features = VectorAssembler(inputCols=["amount"], outputCol="features").transform(points)
        fitted = KMeans(k=k, seed=seed, featuresCol="features", weightCol="w", maxIter=50).fit(features)
        centres = sorted(float(c[0]) for c in fitted.clusterCenters())
        stats = _assign(points, centres)
        for _ in range(max_iter):
            owned = {cid: mean for cid, mean, _ in stats}
            # A centre that attracts no amount keeps its place.
            moved = sorted(owned.get(i, c) for i, c in enumerate(centres, start=1))
            shift = max(abs(a - b) / max(1.0, abs(b)) for a, b in zip(moved, centres))
            centres = moved
            stats = _assign(points, centres)
            if shift <= tol:
                break
        else:
            raise RuntimeError(f"the centres still move after {max_iter} steps; allow more")
    finally:
        points.unpersist()
    spark = tx.sparkSession
    sizes = {cid: size for cid, _, size in stats}
    rows = [(i, c, sizes.get(i, 0)) for i, c in enumerate(centres, start=1)]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB), with the stored model as a view.

SCORE_AMOUNTS_SQL = """
SELECT t.amount,
       (SELECT c.centroid_id FROM amount_clusters c
        ORDER BY ABS(t.amount - c.centre), c.centroid_id LIMIT 1) AS centroid_id
FROM txn_ledger t
WHERE t.payment_status = 'Failed'
"""

PAYMENT_ANOMALIES_SQL = """
WITH scored AS (
  SELECT t.amount,
         (SELECT c.centroid_id FROM amount_clusters c
          ORDER BY ABS(t.amount - c.centre), c.centroid_id LIMIT 1) AS centroid_id
  FROM txn_ledger t
  WHERE t.payment_status = 'Failed'
)
SELECT l.*, s.centroid_id
FROM txn_ledger l JOIN scored s ON l.amount = s.amount
WHERE s.centroid_id = 1
"""

PAYMENT_ANOMALIES_BY_ID_SQL = """
SELECT * FROM (
  SELECT t.*,
         (SELECT c.centroid_id FROM amount_clusters c
          ORDER BY ABS(t.amount - c.centre), c.centroid_id LIMIT 1) AS centroid_id
  FROM txn_ledger t
  WHERE t.payment_status = 'Failed'
) WHERE centroid_id = 1
"""

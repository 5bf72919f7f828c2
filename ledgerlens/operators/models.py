"""Predictive models on ledger history: subscriber churn and MRR trend.

Features come from one customer-month aggregate (combined map-side, so a hot
customer is one row per month) and per-customer windows over it; training
and scoring run in MLlib on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import month_index, month_of, utc_date, utc_instant
from ledgerlens.functions.predicates import is_in, is_revenue, is_subscription, label_is
from ledgerlens.session import ensure_checkpoint_dir

NUMERIC_FEATURES = (
    "tenure_months",
    "subscription_revenue",
    "previous_revenue",
    "active_last_month",
    "active_months_last_3",
    "failed_payments",
    "refunds",
    "downgrades",
    "upgrades",
)
CATEGORICAL_FEATURES = ("plan", "segment")


def churn_features(tx: DataFrame) -> DataFrame:
    """One row per subscriber and month with history features and the churn label.

    ``churned`` is true when the customer has a Subscription row in the month
    and none in the next calendar month; null for the ledger's last month.
    """
    m = month_of("timestamp")
    cm = tx.groupBy("customer_id", m.alias("month")).agg(
        F.max(is_subscription()).alias("active"),
        F.coalesce(F.sum(F.when(is_subscription() & is_revenue(), F.col("amount"))), F.lit(0.0)).alias(
            "subscription_revenue"
        ),
        F.count_if(label_is("payment_status", "Failed")).alias("failed_payments"),
        F.count_if(label_is("transaction_type", "Refund")).alias("refunds"),
        F.count_if(label_is("transaction_type", "Downgrade")).alias("downgrades"),
        F.count_if(is_in("transaction_type", ("Upgrade", "Add-on"))).alias("upgrades"),
        F.max("subscription_plan").alias("plan"),
        F.max("customer_type").alias("segment"),
    )
    subs = cm.where(F.col("active"))
    by_customer = Window.partitionBy("customer_id").orderBy("month")
    idx = month_index(F.col("month"))
    prev_idx = F.lag(idx).over(by_customer)
    next_idx = F.lead(idx).over(by_customer)
    last3 = Window.partitionBy("customer_id").orderBy(idx).rangeBetween(-2, 0)
    latest = subs.select(F.max("month")).scalar()
    return subs.select(
        "customer_id",
        "month",
        (idx - F.min(idx).over(Window.partitionBy("customer_id"))).cast("double").alias("tenure_months"),
        "subscription_revenue",
        F.when(prev_idx == idx - 1, F.lag("subscription_revenue").over(by_customer)).otherwise(0.0).alias(
            "previous_revenue"
        ),
        F.when(prev_idx == idx - 1, 1.0).otherwise(0.0).alias("active_last_month"),
        F.count("*").over(last3).cast("double").alias("active_months_last_3"),
        F.col("failed_payments").cast("double"),
        F.col("refunds").cast("double"),
        F.col("downgrades").cast("double"),
        F.col("upgrades").cast("double"),
        F.coalesce("plan", F.lit("unknown")).alias("plan"),
        F.coalesce("segment", F.lit("unknown")).alias("segment"),
        F.when(F.col("month") >= latest, F.lit(None).cast("boolean"))
        .otherwise(next_idx.isNull() | (next_idx != idx + 1))
        .alias("churned"),
    )


def _churn_pipeline() -> Pipeline:
    indexer = StringIndexer(
        inputCols=list(CATEGORICAL_FEATURES),
        outputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
        handleInvalid="keep",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in CATEGORICAL_FEATURES],
        outputCols=[f"{c}_vec" for c in CATEGORICAL_FEATURES],
        dropLast=False,
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=list(NUMERIC_FEATURES) + [f"{c}_vec" for c in CATEGORICAL_FEATURES], outputCol="features"
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01, tol=1e-4)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def train_churn_model(features: DataFrame, before):
    """Fit the churn classifier on labelled subscriber-months before a month.

    Returns a :class:`ChurnModel`, which scores rows with the fitted
    coefficients as one SQL expression.
    """
    train = features.where(F.col("churned").isNotNull() & (F.col("month") < F.lit(before).cast("date")))
    if train.select("churned").distinct().count() < 2:
        raise ValueError("training needs subscriber-months that churned and ones that did not, before the as-of month")
    fitted = _churn_pipeline().fit(train.withColumn("label", F.col("churned").cast("double")))
    return ChurnModel(fitted)


class ChurnModel:
    """A fitted churn pipeline that scores without shipping the MLlib model to tasks.

    The feature stages (indexers, encoder, assembler) run as fitted; the
    logistic step is applied from its coefficients, a vector as long as the
    feature list, so tasks evaluate a plain expression.  (A fitted MLlib
    model keeps its training summary, which references the session and
    cannot be serialized once the session has used observations.)
    """

    def __init__(self, fitted: PipelineModel):
        logistic = fitted.stages[-1]
        self.features = PipelineModel(fitted.stages[:-1])
        self.coefficients = [float(c) for c in logistic.coefficients.toArray()]
        self.intercept = float(logistic.intercept)

    def transform(self, rows: DataFrame) -> DataFrame:
        terms = " + ".join(f"x[{i}] * ({c!r})" for i, c in enumerate(self.coefficients) if c != 0.0)
        margin = f"{self.intercept!r}" + (f" + {terms}" if terms else "")
        prepared = self.features.transform(rows).withColumn("x", vector_to_array("features"))
        return prepared.withColumn("probability_churn", F.expr(f"1.0 / (1.0 + exp(-({margin})))")).drop("x")


def predict_churn(tx: DataFrame, as_of=None, threshold: float = 0.5) -> DataFrame:
    """Probability that each subscriber of ``as_of`` stops paying the next month.

    The model is trained on every earlier subscriber-month whose next month is
    known (so nothing from ``as_of`` onwards leaks into training), then
    scores the subscribers active in ``as_of``; by default the ledger's
    latest subscription month.
    """
    features = churn_features(tx).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if as_of is None:
            as_of = features.agg(F.max("month")).first()[0]
        as_of = dt.date.fromisoformat(str(as_of)[:10]).replace(day=1)
        model = train_churn_model(features, as_of)
        current = features.where(F.col("month") == F.lit(as_of))
        probability = F.col("probability_churn")
        scored = model.transform(current).select(
            "customer_id",
            F.col("month").alias("as_of_month"),
            probability.alias("churn_probability"),
            (probability >= threshold).alias("predicted_churn"),
        )
        # One month's subscribers: small.  Checkpointing to the shared folder
        # lets the cached features go without recomputing them later.
        ensure_checkpoint_dir(tx.sparkSession)
        return scored.checkpoint(eager=True)
    finally:
        features.unpersist()


def forecast_mrr(tx: DataFrame, as_of, horizon: int = 6, half_life: float = 6.0, since="2000-01-01") -> DataFrame:
    """Linear-trend forecast of MRR (Subscription revenue) for ``horizon`` months after ``as_of``.

    The trend is a weighted least-squares line through all months up to and
    including ``as_of``; a month counts half as much as one ``half_life``
    months later, so recent months lead and none is left out.  Rows dated
    after ``as_of`` or before ``since`` are mis-dated and ignored.  Returns
    ``month, forecast_mrr, history_months``.
    """
    as_of = dt.date.fromisoformat(str(as_of)[:10]).replace(day=1)
    end = F.lit(as_of).cast("date")
    month = month_of("timestamp")
    monthly = (
        tx.where(is_subscription() & (month <= end) & (month >= F.lit(since).cast("date")))
        .groupBy(month.alias("month"))
        .agg(F.sum("amount").alias("y"))
        .select((month_index(F.col("month")) - month_index(end)).cast("double").alias("t"), "y")
        .withColumn("w", F.pow(F.lit(2.0), F.col("t") / half_life))
    )
    fit = monthly.agg(
        F.count("*").alias("n"), F.sum("w").alias("w"), F.sum(F.expr("w * t")).alias("t"), F.sum(F.expr("w * y")).alias("y"),
        F.sum(F.expr("w * t * t")).alias("tt"), F.sum(F.expr("w * t * y")).alias("ty"),
    ).first()
    if fit.n < 2:
        raise ValueError(f"a trend needs at least two months of history up to {as_of}; found {fit.n}")
    slope = (fit.w * fit.ty - fit.t * fit.y) / (fit.w * fit.tt - fit.t**2)
    intercept = (fit.y - slope * fit.t) / fit.w
    return tx.sparkSession.range(1, horizon + 1).select(
        F.add_months(end, F.col("id").cast("int")).alias("month"),
        (F.lit(intercept) + F.lit(slope) * F.col("id").cast("double")).alias("forecast_mrr"),
        F.lit(fit.n).cast("bigint").alias("history_months"),
    )


def forecast_customer_value(tx: DataFrame, as_of: str) -> DataFrame:
    """Expected revenue of every customer in the twelve months from ``as_of`` (first day of a month).

    Customers who paid lately tend to go on, the others have mostly left.  So last
    year's revenue is scaled by what customers with an equally old last payment
    brought a year earlier, relative to their year before.  Only rows before
    ``as_of`` shape the forecast; ``actual_revenue`` is what then came in.
    """
    day = dt.date.fromisoformat(as_of)
    two_back, one_back, now, ahead = (utc_instant(day.replace(year=day.year + n)) for n in (-2, -1, 0, 1))
    at, amount = F.col("timestamp"), F.col("amount")

    def revenue_in(start, end):
        return F.coalesce(F.sum(F.when((at >= start) & (at < end), amount)), F.lit(0.0))

    def idle_months(end):
        """Whole months since the last payment before ``end``; a year or more counts as twelve."""
        last = F.max(F.when(at < end, at))
        return F.least(month_index(utc_date(end)) - month_index(utc_date(last)) - 1, F.lit(12))

    def idle(end):
        return F.when(F.count_if(at < end) > 0, idle_months(end))

    revenue = tx.where(is_revenue())
    trend = (
        revenue.where(at < now).groupBy("customer_id")
        .agg(idle(one_back).alias("idle"), revenue_in(two_back, one_back).alias("before"), revenue_in(one_back, now).alias("after"))
        .where("idle IS NOT NULL")
        .groupBy("idle").agg(F.try_divide(F.sum("after"), F.sum("before")).alias("ratio"))
    )
    customers = revenue.groupBy("customer_id").agg(
        idle(now).alias("idle"), revenue_in(one_back, now).alias("past_revenue"), revenue_in(now, ahead).alias("actual_revenue")
    )
    # The trend has at most thirteen rows.
    return customers.where("idle IS NOT NULL").join(F.broadcast(trend), "idle", "left").select(
        "customer_id", "past_revenue",
        (F.col("past_revenue") * F.coalesce("ratio", F.lit(1.0))).alias("expected_revenue"), "actual_revenue",
    )

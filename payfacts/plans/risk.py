"""Chargeback risk model: which captured payments later receive an accepted fraud chargeback.

Training rows are captured payments (one per payment id, first capture). The
label is 1 when an accepted chargeback fact of category ``fraud`` exists for the
payment. Features come from the payment fact and from card and shop history
known *before* the capture day (fact counts over earlier days per card and per
shop), so no feature looks into the future. Payments captured
before a time cut (an approximate quantile of capture times) train a
class-weighted logistic regression (Spark ML, distributed); later payments are
scored. Output: one row per captured payment with its split, label and score.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payfacts.functions.times import event_ts

CATEGORICAL = ("payer_type", "tool_type", "currency")
NUMERIC = (
    "log_amount",
    "mobile_f",
    "recurrent_f",
    "unknown_country",
    "has_email",
    "card_prior_payments",
    "card_prior_failed",
    "shop_prior_payments",
    "shop_prior_failed",
)


def training_frame(payment_facts: DataFrame, chargeback_facts: DataFrame) -> DataFrame:
    """One row per captured payment with features and label."""
    facts = payment_facts.withColumn("event_ts", event_ts(F.col("event_time"))).where(F.col("event_ts").isNotNull())
    facts = facts.withColumn("day", F.to_date("event_ts"))
    failed = (F.col("status") == "failed").cast("int")

    def prior(key: str, prefix: str) -> DataFrame:
        # Per-day totals first (combined map-side, so a hot card or shop is cheap),
        # then a running sum over earlier days: at most one row per day per key.
        daily = facts.where(F.col(key).isNotNull()).groupBy(key, "day").agg(
            F.count(F.lit(1)).alias("n"), F.sum(failed).alias("f")
        )
        before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        return daily.select(
            key,
            "day",
            F.coalesce(F.sum("n").over(before), F.lit(0)).alias(f"{prefix}_prior_payments"),
            F.coalesce(F.sum("f").over(before), F.lit(0)).alias(f"{prefix}_prior_failed"),
        )

    captured = (
        facts.where(F.col("status") == "captured")
        .groupBy("id")
        .agg(F.min_by(F.struct(*[c for c in facts.columns if c != "id"]), F.col("event_ts")).alias("f"))
        .select("id", "f.*")
        .join(prior("card_token", "card"), ["card_token", "day"], "left")
        .join(prior("shop_id", "shop"), ["shop_id", "day"], "left")
    )
    fraud = (
        chargeback_facts.where((F.col("status") == "accepted") & (F.col("category") == "fraud"))
        .groupBy(F.col("payment_id").alias("id"))
        .agg(F.lit(1.0).alias("label"), F.min(event_ts(F.col("event_time"))).alias("fraud_at"))
    )
    return captured.join(fraud, "id", "left").select(
        "id",
        F.col("event_ts").alias("captured_at"),
        F.coalesce("label", F.lit(0.0)).alias("label"),
        "fraud_at",
        *[F.coalesce(F.col(c), F.lit("none")).alias(c) for c in CATEGORICAL],
        F.log1p(F.greatest(F.col("amount"), F.lit(0))).alias("log_amount"),
        F.col("mobile").cast("double").alias("mobile_f"),
        F.col("recurrent").cast("double").alias("recurrent_f"),
        (F.col("country") == "UNKNOWN").cast("double").alias("unknown_country"),
        F.col("email").isNotNull().cast("double").alias("has_email"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in NUMERIC[5:]],
    ).fillna(0.0, subset=list(NUMERIC))


def fit_and_score(frame: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Train on the earlier payments, score all; returns id, captured_at, split, label, score.

    Training knows only the chargebacks that had come when its last payment was
    captured, as it would on that day. ``label`` tells how each payment ended.
    """
    cut = frame.agg(F.percentile_approx(F.unix_micros("captured_at"), train_fraction, 10_000)).first()[0]
    split = F.when(F.unix_micros("captured_at") <= F.lit(cut), F.lit("train")).otherwise(F.lit("score"))
    data = frame.withColumn("split", split)
    known = F.coalesce(F.unix_micros("fraud_at") <= F.lit(cut), F.lit(False))
    train = data.where(F.col("split") == "train").withColumn("label", known.cast("double"))
    positives = train.agg(F.avg("label")).first()[0] or 0.0
    # Balance the classes so the rare fraud label is not ignored.
    weight = F.when(F.col("label") == 1.0, F.lit(0.5 / max(positives, 1e-6))).otherwise(
        F.lit(0.5 / max(1.0 - positives, 1e-6))
    )
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=[*NUMERIC, *[f"{c}_vec" for c in CATEGORICAL]], outputCol="features")
    model_stage = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50)
    model = Pipeline(stages=[*indexers, encoder, assembler, model_stage]).fit(train.withColumn("weight", weight))
    scored = model.transform(data)
    return scored.select(
        "id", "captured_at", "split", "label", vector_to_array("probability")[1].alias("score")
    )

"""What was known about a payment's card, address and shop just before its first status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payfacts.functions.times import event_ts
from payfacts.jobs.common import invoice_pipeline
from payfacts.operators.recent import DAY, distinct_before
from payfacts.session import materialize


def _timed(facts: DataFrame) -> DataFrame:
    at = F.unix_micros(event_ts(F.col("event_time")))
    return facts.withColumn("at", at).where(F.col("at").isNotNull())


def risk_features(payment_facts: DataFrame, chargeback_facts: DataFrame) -> DataFrame:
    """One row per payment, with counts over the time before its first fact.

    No count looks at or past that moment. A count is null where the payment has
    no card, address or shop to count for.
    """
    facts = materialize(_timed(payment_facts).select("id", "at", "event_id", "change_idx", "status", "card_token", "ip", "shop_id"))
    first = F.min(F.struct("at", "event_id", "change_idx", "card_token", "ip", "shop_id")).alias("first")
    payments = materialize(
        facts.groupBy("id").agg(first).select("id", "first.at", "first.card_token", "first.ip", "first.shop_id")
    )
    failures = facts.where("status = 'failed'").select("id", F.col("at").alias("failed_at"))
    failures = failures.join(payments.select("id", "card_token"), "id")
    chargebacks = materialize(
        _timed(chargeback_facts.where("status = 'accepted'")).select("id", "at", "card_token", "shop_id")
    )

    def events(rows: DataFrame, key: str, item: str, at: str = "at") -> DataFrame:
        return rows.select(F.col(key).alias("key"), F.col(item).alias("item"), F.col(at).alias("at"))

    counts = {
        "card_payments_1d": ("card_token", events(payments, "card_token", "id"), DAY),
        "card_failures_1d": ("card_token", events(failures, "card_token", "id", "failed_at"), DAY),
        "card_shops_30d": ("card_token", events(payments, "card_token", "shop_id"), 30 * DAY),
        "ip_cards_1d": ("ip", events(payments, "ip", "card_token"), DAY),
        "card_chargebacks": ("card_token", events(chargebacks, "card_token", "id"), None),
        "shop_chargebacks_30d": ("shop_id", events(chargebacks, "shop_id", "id"), 30 * DAY),
    }
    features = payments
    for name, (key, seen, period) in counts.items():
        count = distinct_before(payments.select(F.col(key).alias("key"), "at"), seen, period)
        features = features.join(count.select(F.col("key").alias(key), "at", F.col("n").alias(name)), [key, "at"], "left")
    return features.select("id", F.timestamp_micros("at").alias("decided_at"), "card_token", "ip", "shop_id", *counts)


def payment_risk_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of each payment's card, IP address and shop, for training and scoring fraud models."""
    p = invoice_pipeline(spark, tables_dir, refund_statuses=(), share_enriched=True)
    return risk_features(p.payment_facts(), p.chargeback_facts())

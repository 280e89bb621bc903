"""Withdrawals with their destination and wallet as they stood at the event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payfacts.functions.resources import destination_columns
from payfacts.functions.times import event_ts
from payfacts.jobs.common import run_folder, withdrawal_pipeline
from payfacts.operators.versions import version_in_force
from payfacts.plans import withdrawal as wd
from payfacts.session import materialize
from payfacts.sources import records as src

DAY_MICROS = 86_400 * 1_000_000


def withdrawal_facts_at_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withdrawal facts that a later replay repeats, whatever has become of wallets and destinations.

    Withdrawals without a usable wallet or destination go to a rejects table in the run's folder.
    """
    versions = src.destination_versions(spark, tables_dir), src.wallet_versions(spark, tables_dir)
    with_state = withdrawal_pipeline(spark, tables_dir).with_state
    enriched = materialize(wd.fact_columns(wd.join_versions(with_state, *versions)))
    rejects = enriched.where(F.col("reject_reason").isNotNull()).select(*wd.REJECT_COLUMNS)
    rejects.write.parquet(f"{run_folder(spark, 'withdrawals-at-event')}/rejects")
    return enriched.where(F.col("reject_reason").isNull()).select(
        *wd.WITHDRAWAL_FACT_COLUMNS, "destination_valid_from", "wallet_valid_from"
    )


def target_changes(destination_versions: DataFrame) -> DataFrame:
    """Versions that pay to another card or wallet than the version before, with both targets."""
    parts = destination_columns(F.col("resource"))
    versions = destination_versions.select(
        "destination_id",
        "valid_from",
        parts["resource_type"].alias("type"),
        F.coalesce(parts["card_token"], parts["crypto_id"], parts["digital_id"]).alias("target"),
    ).distinct()
    before = version_in_force(
        versions, "destination_id", "valid_from", versions, "destination_id", ["type", "target"], strictly_before=True
    )
    same = F.col("version.type").eqNullSafe(F.col("type")) & F.col("version.target").eqNullSafe(F.col("target"))
    return (
        versions.join(before, ["destination_id", "valid_from"])
        .where(F.col("version").isNotNull() & ~same)
        .select(
            "destination_id",
            "valid_from",
            F.col("version.type").alias("old_type"),
            F.col("version.target").alias("old_target"),
            F.col("type").alias("new_type"),
            F.col("target").alias("new_target"),
        )
    )


def payouts_after_change(payouts: DataFrame, destination_versions: DataFrame) -> DataFrame:
    """``payouts`` (with destination_id and paid_at) paid within a day after their destination's target changed."""
    targets = ["old_type", "old_target", "new_type", "new_target"]
    changes = target_changes(destination_versions)
    latest = version_in_force(payouts, "destination_id", "paid_at", changes, "destination_id", targets)
    since = F.unix_micros("paid_at") - F.unix_micros("version.valid_from")
    return (
        payouts.join(latest, ["destination_id", "paid_at"])
        .where(since <= DAY_MICROS)
        .select(*payouts.columns, F.col("version.valid_from").alias("changed_at"), *[f"version.{c}" for c in targets])
    )


def payouts_after_target_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withdrawals paid within a day after a switch of their destination, a sign of account takeover."""
    paid = withdrawal_pipeline(spark, tables_dir, statuses=("succeeded",)).with_state
    paid = paid.withColumn("paid_at", event_ts(F.col("created_at"))).where(F.col("paid_at").isNotNull())
    first = paid.groupBy("source_id").agg(
        F.min_by(F.struct("state_created", "paid_at"), F.struct("event_id", "paid_at")).alias("first")
    )
    payouts = first.select(
        "source_id",
        F.col("first.state_created.destination_id").alias("destination_id"),
        F.col("first.state_created.body.amount").alias("amount"),
        F.col("first.state_created.body.currency.symbolic_code").alias("currency"),
        F.col("first.paid_at").alias("paid_at"),
    )
    return payouts_after_change(materialize(payouts), src.destination_versions(spark, tables_dir))

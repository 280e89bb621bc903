"""Decode-level jobs: envelopes, changes, routing, accepted changes and per-change columns.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame. They
are narrow (scan, decode, explode, project) except ``invoice_merchants``, which
aggregates per invoice with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payfacts.functions.failures import failure_code_path, failure_depth, invoice_error, withdrawal_error
from payfacts.functions.payer import payer_columns
from payfacts.functions.resources import normalized_destinations as normalize_destinations
from payfacts.functions.resources import normalized_wallets as normalize_wallets
from payfacts.functions.times import event_ts
from payfacts.operators.changes import (
    CHARGEBACK,
    PAYMENT,
    PAYMENT_STATUS,
    REFUND,
    REFUND_STATUS,
    accept,
    accepted_withdrawal_changes as accept_withdrawals,
    explode_invoice_changes,
    routed_changes,
    withdrawal_changes as flatten_withdrawals,
)
from payfacts.operators.changes import (
    CHARGEBACK_FACT_STATUSES,
    PAYMENT_FACT_STATUSES,
    REFUND_FACT_STATUSES,
)
from payfacts.sources import records as src

ENVELOPE_COLUMNS = ("topic", "partition", "offset", "key", "source_ns", "source_id", "event_id", "created_at", "data")


def _invoice_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.decode_invoice_log(src.invoice_records(spark, tables_dir))


def _withdrawal_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.decode_withdrawal_log(src.withdrawal_records(spark, tables_dir))


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explode_invoice_changes(_invoice_decoded(spark, tables_dir))


def _wchanges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_withdrawals(_withdrawal_decoded(spark, tables_dir))


def invoice_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice records whose envelope decodes, as typed envelope columns with broker position and key."""
    return src.envelopes(src.decode_envelopes(src.invoice_records(spark, tables_dir))).select(*ENVELOPE_COLUMNS)


def withdrawal_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded withdrawal records: envelope plus the single change, flattened."""
    return _wchanges(spark, tables_dir).select(
        "topic",
        "partition",
        "offset",
        "key",
        "source_id",
        "event_id",
        "created_at",
        "occured_at",
        "change_arm",
        "status",
        "wallet_id",
        "destination_id",
        "amount",
        "currency",
        "provider_id",
        "terminal_id",
    )


def corrupt_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of both logs that cannot be decoded, with the first reason that applies."""
    return src.record_rejects(_invoice_decoded(spark, tables_dir)).unionByName(
        src.record_rejects(_withdrawal_decoded(spark, tables_dir))
    )


def invoice_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per invoice change in list order, with its envelope and identifying arms."""
    return _changes(spark, tables_dir).select(
        "topic",
        "partition",
        "offset",
        "key",
        "source_id",
        "event_id",
        "change_idx",
        "created_at",
        "change_arm",
        "payment_id",
        "payment_arm",
        "sub_id",
        "sub_arm",
        "status",
    )


def change_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice changes routed to the payment, chargeback or refund branch."""
    return routed_changes(_changes(spark, tables_dir)).select(
        "key", "offset", "source_id", "event_id", "change_idx", "kind", "status", "payment_id", "sub_id"
    )


def accepted_payment_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment status changes that produce payment facts."""
    return accept(_changes(spark, tables_dir), PAYMENT, PAYMENT_FACT_STATUSES).select(
        "key", "offset", "source_id", "event_id", "change_idx", "created_at", "payment_id", "status"
    )


def accepted_refund_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund status changes that produce refund facts."""
    return accept(_changes(spark, tables_dir), REFUND, REFUND_FACT_STATUSES).select(
        "key",
        "offset",
        "source_id",
        "event_id",
        "change_idx",
        "created_at",
        "payment_id",
        F.col("sub_id").alias("refund_id"),
        "status",
    )


def accepted_chargeback_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chargeback status changes that produce chargeback facts."""
    return accept(_changes(spark, tables_dir), CHARGEBACK, CHARGEBACK_FACT_STATUSES).select(
        "key",
        "offset",
        "source_id",
        "event_id",
        "change_idx",
        "created_at",
        "payment_id",
        F.col("sub_id").alias("chargeback_id"),
        "status",
    )


def accepted_withdrawal_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withdrawal records whose change sets the final status succeeded or failed."""
    return accept_withdrawals(_wchanges(spark, tables_dir)).select(
        "key", "offset", "source_id", "event_id", "created_at", "status"
    )


def event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed event timestamps of both logs' envelopes; the text is kept as given."""
    cols = ("topic", "partition", "offset", "source_id", "event_id", "created_at")
    logs = [src.invoice_records(spark, tables_dir), src.withdrawal_records(spark, tables_dir)]
    frames = [src.envelopes(src.decode_envelopes(r)).select(*cols) for r in logs]
    return frames[0].unionByName(frames[1]).withColumn("event_ts", event_ts(F.col("created_at")))


def payer_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payer type, tool, client and contact details and flags of each started payment."""
    started = _changes(spark, tables_dir).where(F.col("payment_arm") == "invoice_payment_started")
    cols = payer_columns(F.col("change.invoice_payment_change.payload.invoice_payment_started.payment.payer"))
    return started.select("source_id", "event_id", "change_idx", "payment_id", *[c.alias(n) for n, c in cols.items()])


def payment_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error code and reason of each failed payment status change."""
    failed = accept(_changes(spark, tables_dir), PAYMENT, ["failed"])
    error = invoice_error(F.col(f"{PAYMENT_STATUS}.status"))
    return failed.select(
        "source_id",
        "event_id",
        "change_idx",
        "payment_id",
        error["error_code"].alias("error_code"),
        error["error_reason"].alias("error_reason"),
    )


def refund_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error code and reason of each failed refund status change."""
    failed = accept(_changes(spark, tables_dir), REFUND, ["failed"])
    error = invoice_error(F.col(f"{REFUND_STATUS}.status"))
    return failed.select(
        "source_id",
        "event_id",
        "change_idx",
        F.col("sub_id").alias("refund_id"),
        error["error_code"].alias("error_code"),
        error["error_reason"].alias("error_reason"),
    )


def withdrawal_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error code and reason of each failed withdrawal; withdrawals have no timeout case."""
    failed = accept_withdrawals(_wchanges(spark, tables_dir), ["failed"])
    error = withdrawal_error(F.col("status_struct"))
    return failed.select(
        "source_id", "event_id", error["error_code"].alias("error_code"), error["error_reason"].alias("error_reason")
    )


def failure_code_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every nested failure of both logs flattened to a full-depth code path."""
    failures = F.array(
        F.struct(F.lit("payment").alias("source"), F.col(f"{PAYMENT_STATUS}.status.failed.failure.failure").alias("failure")),
        F.struct(F.lit("refund").alias("source"), F.col(f"{REFUND_STATUS}.status.failed.failure.failure").alias("failure")),
    )
    invoice = _changes(spark, tables_dir).select(
        "source_id", "event_id", "change_idx", F.inline(F.filter(failures, lambda f: f["failure"].isNotNull()))
    )
    withdrawal = (
        _wchanges(spark, tables_dir)
        .where((F.col("change_arm") == "status_changed") & F.col("status_struct.failed.failure").isNotNull())
        .select(
            "source_id",
            "event_id",
            F.lit(0).cast("int").alias("change_idx"),
            F.lit("withdrawal").alias("source"),
            F.col("status_struct.failed.failure").alias("failure"),
        )
    )
    failure = F.col("failure")
    return invoice.unionByName(withdrawal).select(
        "source",
        "source_id",
        "event_id",
        "change_idx",
        failure_code_path(failure).alias("code_path"),
        failure_depth(failure).alias("depth"),
        failure["reason"].alias("reason"),
    )


def normalized_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destinations in the fact's resource shape, with the card defaults applied."""
    return normalize_destinations(src.destinations(spark, tables_dir))


def normalized_wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wallets in the fact's account shape."""
    return normalize_wallets(src.wallets(spark, tables_dir))


def invoice_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each invoice's merchant reference from its latest creation change."""
    created = _changes(spark, tables_dir).where(F.col("change.invoice_created").isNotNull())
    pos = F.struct(F.col("event_id"), F.col("change_idx"))
    latest = created.groupBy("source_id").agg(
        F.max_by(F.struct(F.col("change.invoice_created.invoice").alias("inv"), F.col("event_id")), pos).alias("c")
    )
    return latest.select(
        "source_id",
        F.col("c.inv.id").alias("invoice_id"),
        F.col("c.inv.owner_id").alias("party_id"),
        F.col("c.inv.shop_id").alias("shop_id"),
        F.col("c.event_id").alias("created_event_id"),
    )

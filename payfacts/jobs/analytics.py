"""Fraud analytics over the facts: lifecycles, merchant and route metrics, card features.

All aggregations group on the metric's own key with map-side partial
aggregation, so hot keys (a merchant with a tenth of invoices, a recurring card
or IP) are combined before the shuffle. Distinct counts count
``(source_id, event_id, change_idx)`` so redelivered records count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payfacts.functions.times import event_ts, whole_seconds_between
from payfacts.jobs.common import invoice_pipeline, withdrawal_pipeline
from payfacts.operators.components import connected_components
from payfacts.session import materialize

CHANGE = ("source_id", "event_id", "change_idx")


def _change_key():
    return F.struct(*[F.col(c) for c in CHANGE])


def _with_ts(df: DataFrame) -> DataFrame:
    return df.withColumn("event_ts", event_ts(F.col("event_time")))


def payment_lifecycle_from(p: InvoicePipeline) -> DataFrame:
    """One row per payment: its latest fact's attributes, first times per status, refunds and chargebacks."""
    pay = _with_ts(p.payment_facts())
    pos = F.struct("event_id", "change_idx")
    latest = F.max_by(F.struct("source_id", "party_id", "shop_id", "amount", "currency", "status"), pos)

    def first_at(status: str):
        return F.min(F.when(F.col("status") == status, F.col("event_ts")))

    life = pay.groupBy("id").agg(
        latest.alias("l"),
        first_at("processed").alias("processed_at"),
        first_at("captured").alias("captured_at"),
        first_at("failed").alias("failed_at"),
    )
    refunds = (
        p.refund_facts()
        .where(F.col("status") == "succeeded")
        .groupBy(F.col("payment_id").alias("id"))
        .agg(F.countDistinct("id").alias("refunds_succeeded"))
    )
    chargebacks = (
        p.chargeback_facts()
        .where(F.col("status") == "accepted")
        .groupBy(F.col("payment_id").alias("id"))
        .agg(F.countDistinct("id").alias("chargebacks_accepted"))
    )
    return (
        life.join(refunds, "id", "left")
        .join(chargebacks, "id", "left")
        .select(
            "id",
            "l.source_id",
            "l.party_id",
            "l.shop_id",
            "l.amount",
            "l.currency",
            F.col("l.status").alias("final_status"),
            "processed_at",
            "captured_at",
            "failed_at",
            F.coalesce("refunds_succeeded", F.lit(0)).cast("bigint").alias("refunds_succeeded"),
            F.coalesce("chargebacks_accepted", F.lit(0)).cast("bigint").alias("chargebacks_accepted"),
        )
    )


def payment_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each payment's life from its facts: status times, final status, refunds and chargebacks."""
    return payment_lifecycle_from(invoice_pipeline(spark, tables_dir, share_enriched=True))


def withdrawal_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each withdrawal's final status, first final-status time, amount, destination type and account."""
    facts = _with_ts(withdrawal_pipeline(spark, tables_dir).facts())
    latest = F.max_by(F.struct("status", "amount", "currency", "resource_type", "account_id"), F.col("event_id"))
    return facts.groupBy("id").agg(
        latest.alias("l"), F.min("event_ts").alias("first_final_at"), F.count(F.lit(1)).alias("facts")
    ).select(
        "id",
        F.col("l.status").alias("final_status"),
        "first_final_at",
        "l.amount",
        "l.currency",
        "l.resource_type",
        "l.account_id",
        "facts",
    )


def merchant_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily captured and failed payments, succeeded refunds and accepted chargebacks per shop and currency."""
    p = invoice_pipeline(spark, tables_dir, share_enriched=True)
    cols = ["source_id", "event_id", "change_idx", "status", "party_id", "shop_id", "currency", "amount", "event_time"]
    facts = (
        p.payment_facts().select(F.lit("payment").alias("kind"), *cols)
        .unionByName(p.refund_facts().select(F.lit("refund").alias("kind"), *cols))
        .unionByName(p.chargeback_facts().select(F.lit("chargeback").alias("kind"), *cols))
    )
    # Each change once: repeated records of one (change, status) collapse to one row.
    once = facts.groupBy("source_id", "event_id", "change_idx", "status").agg(
        *[F.min(c).alias(c) for c in ("kind", "party_id", "shop_id", "currency", "amount", "event_time")]
    )
    dated = once.withColumn("day", F.to_date(event_ts(F.col("event_time")))).where(F.col("day").isNotNull())

    def n(kind: str, status: str):
        return F.count_if((F.col("kind") == kind) & (F.col("status") == status))

    captured = (F.col("kind") == "payment") & (F.col("status") == "captured")
    out = dated.groupBy("party_id", "shop_id", "day", "currency").agg(
        n("payment", "captured").alias("captured"),
        F.coalesce(F.sum(F.when(captured, F.col("amount"))), F.lit(0)).cast("bigint").alias("captured_amount"),
        n("payment", "failed").alias("failed"),
        n("refund", "succeeded").alias("refunds_succeeded"),
        n("chargeback", "accepted").alias("chargebacks_accepted"),
    )
    return out.where(
        (F.col("captured") + F.col("failed") + F.col("refunds_succeeded") + F.col("chargebacks_accepted")) > 0
    )


def chargeback_ratio_by_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of captured payments per shop that received an accepted chargeback."""
    p = invoice_pipeline(spark, tables_dir, share_enriched=True)
    shops = p.payment_facts().groupBy("shop_id").agg(
        F.countDistinct(F.when(F.col("status") == "captured", F.col("id"))).alias("captured_payments")
    )
    charged = (
        p.chargeback_facts()
        .where(F.col("status") == "accepted")
        .groupBy("shop_id")
        .agg(F.countDistinct("payment_id").alias("charged_back_payments"))
    )
    out = shops.join(charged, "shop_id", "left").withColumn(
        "charged_back_payments", F.coalesce("charged_back_payments", F.lit(0)).cast("bigint")
    )
    ratio = F.when(F.col("captured_payments") > 0, F.col("charged_back_payments") / F.col("captured_payments"))
    return out.select("shop_id", "captured_payments", "charged_back_payments", ratio.cast("double").alias("ratio"))


def provider_success_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment success rate per provider and terminal from captured and failed facts."""
    facts = invoice_pipeline(spark, tables_dir).payment_facts()
    out = facts.groupBy("provider_id", "terminal_id").agg(
        F.countDistinct(F.when(F.col("status") == "captured", F.col("id"))).alias("captured"),
        F.countDistinct(F.when(F.col("status") == "failed", F.col("id"))).alias("failed"),
    )
    total = F.col("captured") + F.col("failed")
    return out.withColumn("success_rate", F.when(total > 0, F.col("captured") / total).cast("double"))


def error_code_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed payments per provider and error code path."""
    failed = invoice_pipeline(spark, tables_dir).payment_facts().where(F.col("status") == "failed")
    return failed.groupBy("provider_id", "error_code").agg(
        F.countDistinct(*CHANGE).alias("failures"), F.countDistinct("id").alias("payments")
    )


def card_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly payment attempts per card with failures and distinct shops."""
    facts = _with_ts(invoice_pipeline(spark, tables_dir).payment_facts()).where(
        F.col("card_token").isNotNull() & F.col("event_ts").isNotNull()
    )
    return facts.groupBy("card_token", F.date_trunc("hour", "event_ts").alias("hour_start")).agg(
        F.countDistinct(_change_key()).alias("attempts"),
        F.countDistinct(F.when(F.col("status") == "failed", _change_key())).alias("failed"),
        F.countDistinct("shop_id").alias("shops"),
    )


def ip_card_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily distinct cards seen from each client IP address."""
    facts = _with_ts(invoice_pipeline(spark, tables_dir).payment_facts()).where(
        F.col("ip").isNotNull() & F.col("event_ts").isNotNull()
    )
    return facts.groupBy("ip", F.to_date("event_ts").alias("day")).agg(
        F.countDistinct("card_token").alias("cards"), F.countDistinct(_change_key()).alias("attempts")
    )


def time_to_chargeback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from a payment's first capture to each accepted chargeback on it."""
    p = invoice_pipeline(spark, tables_dir, share_enriched=True)
    captured = (
        _with_ts(p.payment_facts())
        .where(F.col("status") == "captured")
        .groupBy(F.col("id").alias("payment_id"))
        .agg(F.min("event_ts").alias("captured_at"))
    )
    cb = _with_ts(p.chargeback_facts()).where(F.col("status") == "accepted")
    out = cb.join(captured, "payment_id", "left")
    seconds = F.when(
        F.col("captured_at").isNotNull() & F.col("event_ts").isNotNull(),
        whole_seconds_between(F.col("captured_at"), F.col("event_ts")),
    )
    return out.select(
        "id",
        "payment_id",
        "event_id",
        "change_idx",
        F.when(F.col("event_ts").isNotNull(), F.col("captured_at")).alias("captured_at"),
        seconds.alias("seconds"),
    )


def linked_card_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payer cards clustered through shared device fingerprints or e-mail addresses."""
    facts = invoice_pipeline(spark, tables_dir).payment_facts().where(F.col("card_token").isNotNull())
    fingerprint = facts.where(F.col("fingerprint").isNotNull()).select(
        F.col("card_token").alias("vertex"), F.concat(F.lit("f:"), F.col("fingerprint")).alias("link")
    )
    email = facts.where(F.col("email").isNotNull()).select(
        F.col("card_token").alias("vertex"), F.concat(F.lit("e:"), F.lower(F.regexp_replace("email", "^\\s+|\\s+$", ""))).alias("link")
    )
    vertices = facts.select(F.col("card_token").alias("vertex")).distinct()
    labels = connected_components(vertices, fingerprint.unionByName(email).distinct())
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("vertex").alias("card_token"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def card_payout_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards used both to pay merchants and as payout destinations of withdrawals."""
    pay = invoice_pipeline(spark, tables_dir).payment_facts().where(F.col("card_token").isNotNull())
    wd = withdrawal_pipeline(spark, tables_dir).facts().where(F.col("card_token").isNotNull())
    pay_side = pay.groupBy("card_token").agg(
        F.countDistinct("id").alias("payments"), F.countDistinct("shop_id").alias("payment_shops")
    )
    succeeded = (
        wd.where(F.col("status") == "succeeded")
        .groupBy("card_token", "id")
        .agg(F.max_by("amount", "event_id").alias("amount"))
        .groupBy("card_token")
        .agg(F.sum("amount").alias("withdrawn_amount"))
    )
    wd_side = wd.groupBy("card_token").agg(F.countDistinct("id").alias("withdrawals"))
    return (
        pay_side.join(wd_side, "card_token")
        .join(succeeded, "card_token", "left")
        .select(
            "card_token",
            "payments",
            "withdrawals",
            "payment_shops",
            F.coalesce("withdrawn_amount", F.lit(0)).cast("bigint").alias("withdrawn_amount"),
        )
    )


def approx_distinct_cards_per_shop(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cards per shop; payments counted exactly."""
    facts = invoice_pipeline(spark, tables_dir).payment_facts()
    return facts.groupBy("shop_id").agg(
        F.approx_count_distinct("card_token", rsd).cast("double").alias("cards_estimate"),
        F.count(F.lit(1)).alias("payments"),
    )


def approx_amount_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of captured amounts per currency."""
    facts = invoice_pipeline(spark, tables_dir).payment_facts().where(F.col("status") == "captured")
    once = facts.groupBy(*CHANGE).agg(F.min("currency").alias("currency"), F.min("amount").alias("amount"))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return once.groupBy("currency").agg(F.count(F.lit(1)).alias("payments"), q.alias("q")).select(
        "currency",
        "payments",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def top_failing_ips(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The client IP addresses with the most failed payment changes (a top-k report)."""
    failed = invoice_pipeline(spark, tables_dir).payment_facts().where(
        (F.col("status") == "failed") & F.col("ip").isNotNull()
    )
    per_ip = failed.groupBy("ip").agg(
        F.countDistinct(_change_key()).alias("failures"), F.countDistinct("card_token").alias("cards")
    )
    # orderBy + limit plans as a per-partition top-k merged once; only `top` rows reach the ranking.
    best = per_ip.orderBy(F.col("failures").desc(), F.col("ip").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("failures").desc(), F.col("ip").asc())).cast("int")
    return best.select(rank.alias("rank"), "ip", "failures", "cards")


def chargeback_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a fraud-chargeback model on earlier captured payments and score every captured payment."""
    from payfacts.plans.risk import fit_and_score, training_frame

    p = invoice_pipeline(spark, tables_dir, share_enriched=True)
    frame = materialize(training_frame(p.payment_facts(), p.chargeback_facts()))
    return fit_and_score(frame)



def refund_ratio_by_shop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of captured payment volume later refunded, per shop, currency and month of capture.

    Each payment counts once, at its first capture; each succeeded refund
    counts once, with its own cash (not the whole payment cost a refund fact
    carries), against the payment it belongs to. Refunds in a currency other
    than the payment's are counted apart instead of summed. Refund ids repeat
    across payments of an invoice, so a refund belongs to the payment it names.
    """
    p = invoice_pipeline(spark, tables_dir, share_enriched=True, match_payment_id=True)
    pos = F.struct("event_id", "change_idx")
    first_capture = F.struct("party_id", "shop_id", "currency", "amount", "event_ts")
    payments = (
        _with_ts(p.payment_facts())
        .where((F.col("status") == "captured") & F.col("event_ts").isNotNull())
        .groupBy(F.col("id").alias("payment_id"))
        .agg(F.min_by(first_capture, F.struct("event_ts", pos)).alias("p"))
        .select("payment_id", "p.*")
        .withColumn("month", F.trunc(F.to_date("event_ts"), "month"))
    )
    succeeded = p.enriched.where(
        (F.col("kind") == "refund") & F.col("reject_reason").isNull() & (F.col("status") == "succeeded")
    )
    refunds = succeeded.groupBy(F.col("fact_payment_id").alias("payment_id"), F.col("id").alias("refund_id")).agg(
        F.max_by(F.col("sub_created.cash"), pos).alias("cash")
    )
    same = F.col("cash.currency.symbolic_code").eqNullSafe(F.col("currency"))
    per_payment = (
        refunds.join(payments.select("payment_id", "currency"), "payment_id")
        .groupBy("payment_id")
        .agg(
            F.sum(F.when(same, F.col("cash.amount"))).alias("refunded_amount"),
            F.count_if(~same).alias("other_currency_refunds"),
        )
    )
    out = (
        payments.join(per_payment, "payment_id", "left")
        .groupBy("party_id", "shop_id", "currency", "month")
        .agg(
            F.count(F.lit(1)).alias("captured_payments"),
            F.sum("amount").cast("bigint").alias("captured_amount"),
            F.count_if(F.col("refunded_amount").isNotNull()).alias("refunded_payments"),
            F.coalesce(F.sum("refunded_amount"), F.lit(0)).cast("bigint").alias("refunded_amount"),
            F.coalesce(F.sum("other_currency_refunds"), F.lit(0)).cast("bigint").alias("other_currency_refunds"),
        )
    )
    ratio = F.when(F.col("captured_amount") > 0, F.col("refunded_amount") / F.col("captured_amount"))
    return out.withColumn("refund_ratio", ratio)


def provider_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from a payment's first start to its first final status, per provider, terminal and status.

    The final status is the first captured or failed payment fact in log
    order, with the route the payment had then. Payments without a start
    time, or whose final status is timed before the start, are left out. The
    median and 90th percentile are approximate (``percentile_approx``), so the
    report stays one pass of partial aggregates whatever the volume.
    """
    p = invoice_pipeline(spark, tables_dir)
    starts = (
        p.changes.where(F.col("payment_arm") == "invoice_payment_started")
        .withColumn("ts", event_ts(F.col("created_at")))
        .where(F.col("ts").isNotNull())
        .groupBy("source_id", "payment_id")
        .agg(F.min("ts").alias("started_at"))
    )
    pos = F.struct("event_id", "change_idx")
    final = p.enriched.where(
        (F.col("kind") == "payment") & F.col("reject_reason").isNull() & F.col("status").isin("captured", "failed")
    ).withColumn("ts", event_ts(F.col("event_time")))
    finals = final.groupBy("source_id", "payment_id").agg(
        F.min_by(F.struct("status", "provider_id", "terminal_id", "ts"), pos).alias("f")
    )
    timed = finals.join(starts, ["source_id", "payment_id"]).select(
        "f.status", "f.provider_id", "f.terminal_id", whole_seconds_between(F.col("started_at"), F.col("f.ts")).alias("s")
    )
    timed = timed.where(F.col("s").isNotNull() & (F.col("s") >= 0))
    return timed.groupBy("provider_id", "terminal_id", "status").agg(
        F.count(F.lit(1)).alias("payments"),
        F.avg("s").alias("avg_seconds"),
        F.percentile_approx("s", 0.5).cast("bigint").alias("median_seconds"),
        F.percentile_approx("s", 0.9).cast("bigint").alias("p90_seconds"),
        F.max("s").alias("max_seconds"),
    )

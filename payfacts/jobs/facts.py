"""Fact-level jobs: the four fact tables, rejects, versioned state and the lookups behind them.

Each public function takes ``(spark, tables_dir)``; the ``*_from`` variants take
ready-made frames so the same logic serves other inputs (other encodings,
micro-batches).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payfacts.functions.unions import union_tag
from payfacts.operators.asof import asof
from payfacts.operators.changes import CHARGEBACK, PAYMENT, REFUND, WITHDRAWAL, routed_changes
from payfacts.operators.state import invoice_state_history as build_invoice_state_history
from payfacts.operators.state import withdrawal_state_history as build_withdrawal_state_history
from payfacts.plans import invoice as inv
from payfacts.plans.invoice import InvoicePipeline
from payfacts.plans.withdrawal import WITHDRAWAL_FACT_COLUMNS, WithdrawalPipeline
from payfacts.sources import records as src
from payfacts.sources.sinks import fact_records, read_records, write_table, write_topic

from payfacts.jobs.common import invoice_pipeline, output_folder, run_folder, withdrawal_pipeline

RETRYABLE = ("invoice_not_found", "payment_not_found", "withdrawal_not_found", "destination_not_found", "wallet_not_found")


def payment_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One payment fact per accepted payment status change, enriched as of that change."""
    return invoice_pipeline(spark, tables_dir, refund_statuses=(), chargeback_statuses=()).payment_facts()


def refund_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One refund fact per accepted refund status change, with its parent payment as it stood."""
    return invoice_pipeline(spark, tables_dir, payment_statuses=(), chargeback_statuses=()).refund_facts()


def chargeback_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One chargeback fact per accepted chargeback status change, with reason code and category."""
    return invoice_pipeline(spark, tables_dir, payment_statuses=(), refund_statuses=()).chargeback_facts()


def withdrawal_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One withdrawal fact per final status change, with the current wallet and destination."""
    return withdrawal_pipeline(spark, tables_dir).facts()


def invoice_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice records and accepted changes that cannot become facts, with the first reason."""
    return invoice_pipeline(spark, tables_dir).rejects()


def withdrawal_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withdrawal records and accepted changes that cannot become facts, with the first reason."""
    return withdrawal_pipeline(spark, tables_dir).rejects()


def refund_facts_by_payment_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund facts under the stricter parent rule: the named payment must hold the refund."""
    facts = invoice_pipeline(spark, tables_dir, match_payment_id=True).refund_facts()
    return facts.select(
        "key", "source_id", "event_id", "change_idx", "id", "payment_id", "status", "amount", "currency"
    )


def invoice_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned invoice state: one row per (source_id, version, payment)."""
    return build_invoice_state_history(invoice_pipeline(spark, tables_dir).changes)


def withdrawal_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned withdrawal state: one row per (source_id, version)."""
    return build_withdrawal_state_history(withdrawal_pipeline(spark, tables_dir).changes)


def invoice_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each routed invoice change with the state version it sees (latest at or before its event)."""
    p = invoice_pipeline(spark, tables_dir)
    routed = routed_changes(p.wanted)
    probes = routed.select("source_id", "event_id").distinct()
    versions = asof(
        probes,
        p.state.all_positions(),
        ["source_id"],
        "event_id",
        "event_id",
        {"version": F.col("event_id")},
        max_seq=p.max_event_id,
    )
    return routed.join(versions, ["source_id", "event_id"], "left").select(
        "source_id", "event_id", "change_idx", "kind", "version"
    )


def withdrawal_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted withdrawal change with the withdrawal state version it sees."""
    return withdrawal_pipeline(spark, tables_dir).with_state.select("source_id", "event_id", "version")


def _kind(p: InvoicePipeline, kind: str) -> DataFrame:
    return p.enriched.where(F.col("kind") == kind)


def payment_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position of the named payment in the as-of invoice state, per accepted payment change."""
    rows = _kind(invoice_pipeline(spark, tables_dir), PAYMENT)
    return rows.select(
        "source_id",
        "event_id",
        "change_idx",
        "payment_id",
        "payment_idx",
        F.col("payment_idx").isNotNull().alias("found"),
    )


def _parent_lookup(kind: str, id_name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        rows = _kind(invoice_pipeline(spark, tables_dir), kind)
        return rows.select(
            "source_id",
            "event_id",
            "change_idx",
            F.col("payment_id").alias("change_payment_id"),
            F.col("sub_id").alias(id_name),
            F.col("parent_id").alias("resolved_payment_id"),
        )

    return job


payment_by_refund = _parent_lookup(REFUND, "refund_id")
payment_by_refund.__doc__ = "Parent payment of each accepted refund change: the first payment holding its id."
payment_by_chargeback = _parent_lookup(CHARGEBACK, "chargeback_id")
payment_by_chargeback.__doc__ = "Parent payment of each accepted chargeback change: the first payment holding its id."


def chargeback_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reason code and category of each resolved chargeback change, from the chargeback as created."""
    rows = _kind(invoice_pipeline(spark, tables_dir), CHARGEBACK).where(F.col("parent_id").isNotNull())
    reason = F.col("sub_created.reason")
    return rows.select(
        "source_id",
        "event_id",
        "change_idx",
        F.col("sub_id").alias("chargeback_id"),
        F.when(reason.isNotNull(), F.coalesce(reason["code"], F.lit(inv.UNKNOWN_CODE))).alias("chargeback_code"),
        union_tag(reason["category"], ("fraud", "other")).alias("category"),
        reason.isNotNull().alias("has_reason"),
    )


def refund_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each succeeded refund's own cash beside the whole payment cost its fact carries."""
    p = invoice_pipeline(spark, tables_dir)
    rows = p.enriched.where(
        (F.col("kind") == REFUND) & F.col("reject_reason").isNull() & (F.col("status") == "succeeded")
    )
    cash = F.col("sub_created.cash")
    return rows.select(
        "id",
        "source_id",
        "event_id",
        "change_idx",
        F.col("amount").alias("payment_cost"),
        "currency",
        cash["amount"].alias("refund_amount"),
        cash["currency"]["symbolic_code"].alias("refund_currency"),
    )


def withdrawal_provider_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withdrawal provider info per accepted change: null without a route."""
    rows = withdrawal_pipeline(spark, tables_dir).enriched
    return rows.select(
        "source_id",
        "event_id",
        F.col("state_route").isNotNull().alias("has_route"),
        "provider_id",
        "terminal_id",
        "country",
    )


def destination_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current destination named by each accepted withdrawal's as-of state."""
    rows = withdrawal_pipeline(spark, tables_dir).enriched
    return rows.select(
        "source_id",
        "event_id",
        F.col("state_created.destination_id").alias("destination_id"),
        F.col("dest_found").alias("destination_found"),
        F.when(F.col("dest_found"), F.col("resource_type")).alias("resource_type"),
    )


def wallet_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current wallet named by each accepted withdrawal's as-of state."""
    rows = withdrawal_pipeline(spark, tables_dir).enriched
    return rows.select(
        "source_id",
        "event_id",
        F.col("state_created.wallet_id").alias("wallet_id"),
        F.col("wallet_found"),
        "account_id",
        "account_identity",
        "account_currency",
    )


def unresolved_from(invoice: InvoicePipeline, withdrawal: WithdrawalPipeline) -> DataFrame:
    """Accepted changes whose invoice, payment, withdrawal, destination or wallet is missing."""
    cols = ["kind", "key", "source_id", "event_id", "change_idx", "reject_reason"]
    a = invoice.change_rejects().select(*cols)
    b = withdrawal.change_rejects().select(
        F.lit(WITHDRAWAL).alias("kind"),
        "key",
        "source_id",
        "event_id",
        F.lit(0).cast("int").alias("change_idx"),
        "reject_reason",
    )
    return a.unionByName(b).where(F.col("reject_reason").isin(list(RETRYABLE)))


def unresolved_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misses that a later state could repair, reported instead of silently dropped."""
    return unresolved_from(invoice_pipeline(spark, tables_dir), withdrawal_pipeline(spark, tables_dir))


def custom_fact_rule_from(p: InvoicePipeline, statuses) -> DataFrame:
    """Payment facts of a user-chosen status set (the payment path, other statuses)."""
    custom = InvoicePipeline(
        p.records,
        value_decoder=p.value_decoder,
        payment_statuses=tuple(statuses),
        refund_statuses=(),
        chargeback_statuses=(),
    )
    return custom.payment_facts().select(
        "key",
        "source_id",
        "event_id",
        "change_idx",
        "id",
        "event_time",
        "status",
        "amount",
        "currency",
        "party_id",
        "shop_id",
        "payer_type",
        "provider_id",
        "terminal_id",
        "country",
        "mobile",
        "recurrent",
    )


DROPPED_PAYMENT_STATUSES = ("pending", "cancelled", "refunded", "charged_back")


def custom_fact_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment status changes the default rule drops, as payment-shaped facts."""
    return custom_fact_rule_from(invoice_pipeline(spark, tables_dir), DROPPED_PAYMENT_STATUSES)


def override_enrichment_from(facts: DataFrame, overrides: dict[str, Column]) -> DataFrame:
    """Replace enrichment columns with user-supplied expressions; rows and other columns stay."""
    return facts.withColumns(overrides)


def override_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment facts with ``country`` replaced by a caller's constant."""
    facts = override_enrichment_from(invoice_pipeline(spark, tables_dir).payment_facts(), {"country": F.lit("XX")})
    return facts.select(
        "key", "source_id", "event_id", "change_idx", "id", "status", "provider_id", "terminal_id", "country",
        "card_issuer_country",
    )


def payment_facts_from_records(records: DataFrame, value_decoder=src.utf8_text) -> DataFrame:
    """Payment facts over a log whose values need another decode stage."""
    return InvoicePipeline(records, value_decoder=value_decoder).payment_facts()


def all_fact_frames(invoice: InvoicePipeline, withdrawal: WithdrawalPipeline, *also: str) -> dict[str, DataFrame]:
    """The four fact outputs by kind, each with the record columns ``also``."""
    kinds = {kind: invoice.facts(kind, *also) for kind in (PAYMENT, REFUND, CHARGEBACK)}
    return kinds | {WITHDRAWAL: withdrawal.facts(*also)}


FACT_COLUMNS = {**inv.FACT_COLUMNS, WITHDRAWAL: WITHDRAWAL_FACT_COLUMNS}


def write_fact_topics(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    """Write each fact kind's records to its own folder under ``folder``; returns them as read back."""
    invoice = invoice_pipeline(spark, tables_dir, share_enriched=True)
    frames = all_fact_frames(invoice, withdrawal_pipeline(spark, tables_dir), "partition", "offset")
    for kind, facts in frames.items():
        write_topic(fact_records(facts, kind), f"{folder}/fact_kind={kind}")
    return spark.read.schema("key string, value binary, fact_kind string").parquet(folder)


def fact_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four fact outputs as keyed (key, JSON value) records, keyed by the input record key."""
    return write_fact_topics(spark, tables_dir, run_folder(spark, "topics")).select("fact_kind", "key", "value")


READ_BACK_COLUMNS = (
    "key", "id", "event_time", "status", "amount", "currency", "party_id", "shop_id", "card_token", "provider_id",
    "terminal_id", "country", "payer_type", "mobile", "recurrent", "error_code", "error_reason",
)


def read_fact_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment fact records written as (key, value) and read back with the declared schema."""
    folder = run_folder(spark, "payment-records")
    fact_records(payment_facts(spark, tables_dir), PAYMENT).select("key", "value").write.parquet(folder)
    return read_records(spark.read.parquet(folder), FACT_COLUMNS[PAYMENT]).select(*READ_BACK_COLUMNS)


def distinct_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts collapsed over redelivered and repeated records: each delivered change once."""
    invoice = invoice_pipeline(spark, tables_dir, share_enriched=True)
    frames = all_fact_frames(invoice, withdrawal_pipeline(spark, tables_dir))
    cols = ["key", "source_id", "event_id", "change_idx", "id", "event_time", "status", "amount", "currency"]
    out = None
    for kind, df in frames.items():
        part = df.select(F.lit(kind).alias("fact_kind"), *cols)
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def backfill_from(invoice: InvoicePipeline, withdrawal: WithdrawalPipeline, out_dir: str) -> list[tuple[str, int]]:
    """Write the four fact tables and two rejects tables under ``out_dir`` (overwriting).

    Each log is decoded once for all its outputs; row counts are observed while
    writing, with no second pass over the outputs.
    """
    outputs = {
        "payment_facts": invoice.payment_facts(),
        "refund_facts": invoice.refund_facts(),
        "chargeback_facts": invoice.chargeback_facts(),
        "invoice_rejects": invoice.rejects(),
        "withdrawal_facts": withdrawal.facts(),
        "withdrawal_rejects": withdrawal.rejects(),
    }
    counts = []
    for name, df in outputs.items():
        counts.append((name, write_table(df, f"{out_dir.rstrip('/')}/{name}")))
    return counts


def backfill_all_facts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Process both logs from the beginning into four fact tables and two rejects tables.

    The tables under ``out_dir`` are replaced. By default that is one folder for
    each input folder, under the session's checkpoint folder.
    """
    invoice = invoice_pipeline(spark, tables_dir, share_enriched=True)
    withdrawal = withdrawal_pipeline(spark, tables_dir)
    counts = backfill_from(invoice, withdrawal, out_dir or output_folder(spark, "backfill", tables_dir))
    return spark.createDataFrame(counts, "output string, rows bigint")


def stage_counts(invoice: InvoicePipeline, withdrawal: WithdrawalPipeline) -> DataFrame:
    """Rows per (log, stage, kind, detail) of both dataflows.

    One aggregation over each enriched frame yields the accepted, facts and
    rejected stages together, so the facts are not scanned a second time.
    """
    null = F.lit(None).cast("string")
    schema_cols = ["log", "stage", "kind", "detail", "rows"]

    def records_stages(log: str, decoded: DataFrame) -> DataFrame:
        counted = decoded.agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("record_reason").isNull() if log == "withdrawal" else F.col("source_id").isNotNull(), 1)).alias("decoded"),
        )
        return counted.select(
            F.lit(log).alias("log"),
            F.explode(
                F.array(
                    F.struct(F.lit("records").alias("stage"), F.col("records").alias("rows")),
                    F.struct(F.lit("decoded").alias("stage"), F.col("decoded").alias("rows")),
                )
            ).alias("s"),
        ).select("log", "s.stage", null.alias("kind"), null.alias("detail"), "s.rows")

    def record_rejects(log: str, decoded: DataFrame) -> DataFrame:
        return (
            decoded.where(F.col("record_reason").isNotNull())
            .groupBy(F.col("record_reason").alias("detail"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(log).alias("log"), F.lit("rejected").alias("stage"), null.alias("kind"), "detail", "rows")
        )

    def change_stages(log: str, enriched: DataFrame, kind_col: Column) -> DataFrame:
        grouped = enriched.groupBy(kind_col.alias("kind"), "status", "reject_reason").agg(F.count(F.lit(1)).alias("n"))
        accepted = grouped.groupBy("kind", F.col("status").alias("detail")).agg(F.sum("n").alias("rows"))
        facts = (
            grouped.where(F.col("reject_reason").isNull())
            .groupBy("kind", F.col("status").alias("detail"))
            .agg(F.sum("n").alias("rows"))
        )
        rejected = (
            grouped.where(F.col("reject_reason").isNotNull())
            .groupBy("kind", F.col("reject_reason").alias("detail"))
            .agg(F.sum("n").alias("rows"))
        )
        return (
            accepted.select(F.lit(log).alias("log"), F.lit("accepted").alias("stage"), "kind", "detail", "rows")
            .unionByName(facts.select(F.lit(log).alias("log"), F.lit("facts").alias("stage"), "kind", "detail", "rows"))
            .unionByName(
                rejected.select(F.lit(log).alias("log"), F.lit("rejected").alias("stage"), "kind", "detail", "rows")
            )
        )

    changes = invoice.changes.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("invoice").alias("log"), F.lit("changes").alias("stage"), null.alias("kind"), null.alias("detail"), "rows"
    )
    parts = [
        records_stages("invoice", invoice.decoded),
        records_stages("withdrawal", withdrawal.decoded),
        changes,
        record_rejects("invoice", invoice.decoded),
        record_rejects("withdrawal", withdrawal.decoded),
        change_stages("invoice", invoice.enriched, F.col("kind")),
        change_stages("withdrawal", withdrawal.enriched, F.lit(WITHDRAWAL)),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*schema_cols).withColumn("rows", F.col("rows").cast("bigint")).where(F.col("rows") > 0)


def stage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at each stage of both dataflows by kind and status or reject reason."""
    invoice = invoice_pipeline(spark, tables_dir, share_enriched=True)
    return stage_counts(invoice, withdrawal_pipeline(spark, tables_dir))


def reconciliation_from(invoice: InvoicePipeline, withdrawal: WithdrawalPipeline) -> DataFrame:
    """Per kind: accepted changes, facts, change rejects and whether they balance.

    A run whose outputs do not balance fails: the check is a filter that raises,
    so the optimizer cannot prune it.
    """
    def counts(accepted: DataFrame, enriched: DataFrame) -> DataFrame:
        acc = accepted.groupBy("kind").agg(F.count(F.lit(1)).alias("accepted"))
        out = enriched.groupBy("kind").agg(
            F.count_if(F.col("reject_reason").isNull()).alias("facts"),
            F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        )
        return acc.join(out, "kind", "full")

    kinds = F.array(*[F.lit(k) for k in (PAYMENT, REFUND, CHARGEBACK, WITHDRAWAL)])
    every_kind = invoice.records.sparkSession.range(1).select(F.explode(kinds).alias("kind"))
    found = counts(invoice.accepted, invoice.enriched).unionByName(
        counts(
            withdrawal.accepted.withColumn("kind", F.lit(WITHDRAWAL)),
            withdrawal.enriched.withColumn("kind", F.lit(WITHDRAWAL)),
        )
    )
    out = every_kind.join(found, "kind", "left").select(
        "kind",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("accepted", "facts", "rejected")],
    )
    balanced = F.col("accepted") == F.col("facts") + F.col("rejected")
    return out.withColumn("balanced", balanced).where(
        F.when(F.col("balanced"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("unbalanced fact outputs for kind "), F.col("kind")))
        )
    )


def fact_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that every accepted change ends as exactly one fact or one reject."""
    invoice = invoice_pipeline(spark, tables_dir, share_enriched=True)
    return reconciliation_from(invoice, withdrawal_pipeline(spark, tables_dir))



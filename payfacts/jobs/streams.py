"""Streaming jobs: the two fact streams, current-status upserts and streaming aggregations.

Each job runs its streams with ``trigger(availableNow=True)`` over the landed
logs, in a fresh run folder under the session's shared checkpoint folder, and
returns what the sinks wrote. In production the same handlers run with a
processing-time trigger over a broker source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payfacts.functions.times import event_ts
from payfacts.jobs.common import run_folder
from payfacts.plans import invoice as inv
from payfacts.plans import withdrawal as wd
from payfacts.sources import records as src
from payfacts.streaming import aggregates as agg
from payfacts.streaming import steps
from payfacts.streaming.connector import (
    InvoiceFactStream,
    WithdrawalFactStream,
    read_output,
    read_record_stream,
    start,
)

INVOICE_STREAM_COLUMNS = (
    "fact_kind",
    "key",
    "source_id",
    "event_id",
    "change_idx",
    "id",
    "payment_id",
    "event_time",
    "status",
    "amount",
    "currency",
    "party_id",
    "shop_id",
    "provider_id",
    "terminal_id",
    "country",
    "payer_type",
    "error_code",
    "chargeback_code",
    "category",
)
WITHDRAWAL_STREAM_COLUMNS = (
    "key",
    "source_id",
    "event_id",
    "id",
    "event_time",
    "status",
    "amount",
    "currency",
    "provider_id",
    "terminal_id",
    "country",
    "error_code",
    "error_reason",
    "account_id",
    "resource_type",
)


def run_invoice_stream(
    spark: SparkSession,
    log_folder: str,
    folder: str,
    table: str | None = None,
    max_files: int | None = None,
    **options,
) -> InvoiceFactStream:
    """Drain the invoice log into fact, rejects and pending sinks under ``folder``, then flush retries."""
    handler = InvoiceFactStream(folder, **options)
    query = start(read_record_stream(spark, log_folder, table, max_files), handler, f"{folder}/_checkpoint", "invoice_facts")
    query.awaitTermination()
    handler.flush_pending(spark)
    return handler


def run_withdrawal_stream(
    spark: SparkSession,
    log_folder: str,
    folder: str,
    destinations,
    wallets,
    table: str | None = None,
    max_files: int | None = None,
    **options,
) -> WithdrawalFactStream:
    """Drain the withdrawal log; the dimension functions are re-read for every batch."""
    handler = WithdrawalFactStream(folder, destinations, wallets, **options)
    query = start(
        read_record_stream(spark, log_folder, table, max_files), handler, f"{folder}/_checkpoint", "withdrawal_facts"
    )
    query.awaitTermination()
    handler.flush_pending(spark)
    return handler


def invoice_stream_facts(spark: SparkSession, folder: str) -> DataFrame:
    """All facts written by the invoice stream's three sinks, in one frame."""
    out = None
    for kind in (inv.PAYMENT, inv.REFUND, inv.CHARGEBACK):
        facts = read_output(spark, folder, f"{kind}_facts")
        if facts is None:
            continue
        part = facts.withColumn("fact_kind", F.lit(kind))
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    if out is None:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in INVOICE_STREAM_COLUMNS))
    for c in INVOICE_STREAM_COLUMNS:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast("string"))
    return out.select(*INVOICE_STREAM_COLUMNS)


def invoice_fact_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice log read as a stream into payment, refund and chargeback sinks with checkpointed progress."""
    folder = run_folder(spark, "invoice-stream")
    run_invoice_stream(spark, tables_dir, folder, table="invoice_records.parquet")
    return invoice_stream_facts(spark, folder)


def _dimensions(spark: SparkSession, tables_dir: str):
    return (lambda: src.destinations(spark, tables_dir)), (lambda: src.wallets(spark, tables_dir))


def withdrawal_fact_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withdrawal log read as a stream, joining the current wallets and destinations in each batch."""
    folder = run_folder(spark, "withdrawal-stream")
    dests, wals = _dimensions(spark, tables_dir)
    run_withdrawal_stream(spark, tables_dir, folder, dests, wals, table="withdrawal_records.parquet")
    facts = read_output(spark, folder, "withdrawal_facts")
    return facts.select(*WITHDRAWAL_STREAM_COLUMNS)


def _count(spark: SparkSession, folder: str, name: str) -> int:
    df = read_output(spark, folder, name)
    return 0 if df is None else df.count()


def drain(spark: SparkSession, running) -> None:
    """Wait for each (query, handler) and flush its waiting rows; then raise what failed.

    A failed stream keeps neither the others from ending nor their rows from being written.
    """
    errors = []
    for query, handler in running:
        try:
            query.awaitTermination()
            handler.flush_pending(spark)
        except Exception as error:
            errors.append(error)
    if errors:
        raise ExceptionGroup("streams that failed", errors)


def connector_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start both streams, each with its own checkpoint, run until drained, report rows per sink.

    The streams are independent queries: a failure in one is reported after the
    other has finished.
    """
    inv_folder = run_folder(spark, "invoice-stream")
    wd_folder = run_folder(spark, "withdrawal-stream")
    dests, wals = _dimensions(spark, tables_dir)
    inv_handler = InvoiceFactStream(inv_folder)
    wd_handler = WithdrawalFactStream(wd_folder, dests, wals)
    queries = [
        start(read_record_stream(spark, tables_dir, "invoice_records.parquet"), inv_handler, f"{inv_folder}/_checkpoint", "invoice_facts"),
        start(read_record_stream(spark, tables_dir, "withdrawal_records.parquet"), wd_handler, f"{wd_folder}/_checkpoint", "withdrawal_facts"),
    ]
    drain(spark, list(zip(queries, (inv_handler, wd_handler), strict=True)))
    rows = [
        ("payment_facts", _count(spark, inv_folder, "payment_facts")),
        ("refund_facts", _count(spark, inv_folder, "refund_facts")),
        ("chargeback_facts", _count(spark, inv_folder, "chargeback_facts")),
        ("invoice_rejects", _count(spark, inv_folder, "invoice_rejects")),
        ("withdrawal_facts", _count(spark, wd_folder, "withdrawal_facts")),
        ("withdrawal_rejects", _count(spark, wd_folder, "withdrawal_rejects")),
    ]
    return spark.createDataFrame(rows, "output string, rows bigint")


def restart_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice stream stopped after the first half of each broker partition and restarted.

    The log is landed in two files (records below each partition's median
    offset, then the rest); the second run resumes from the first run's
    checkpoint and processes only the new file. Returns all facts written by
    both runs.
    """
    from payfacts.streaming.landing import land_in_two_parts

    folder = run_folder(spark, "restart")
    log_folder = f"{folder}/log"
    first, second = land_in_two_parts(src.invoice_records(spark, tables_dir))
    first.write.parquet(f"{log_folder}/part=0")
    handler = InvoiceFactStream(f"{folder}/out")
    start(read_record_stream(spark, log_folder), handler, f"{folder}/out/_checkpoint", "invoice_facts").awaitTermination()
    second.write.parquet(f"{log_folder}/part=1")
    resumed = InvoiceFactStream(f"{folder}/out")
    start(read_record_stream(spark, log_folder), resumed, f"{folder}/out/_checkpoint", "invoice_facts").awaitTermination()
    resumed.flush_pending(spark)
    return invoice_stream_facts(spark, f"{folder}/out").select(
        "fact_kind", "key", "source_id", "event_id", "change_idx", "id", "status", "amount"
    )


RETRY_PARTITIONS_PER_BATCH = 4


def retry_unresolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes held for retry by both streams and how they ended.

    The logs are streamed four broker partitions per batch, so state that lands
    in a later batch resolves a change on retry. One row per change that
    waited at least one batch: its kind, position, attempts and outcome
    (``fact`` when resolved later, else the final reject reason).
    """
    inv_folder = run_folder(spark, "invoice-retry")
    wd_folder = run_folder(spark, "withdrawal-retry")
    from payfacts.streaming.landing import land_by_partition

    land_by_partition(src.invoice_records(spark, tables_dir), f"{inv_folder}/log")
    land_by_partition(src.withdrawal_records(spark, tables_dir), f"{wd_folder}/log")
    dests, wals = _dimensions(spark, tables_dir)
    run_invoice_stream(spark, f"{inv_folder}/log", f"{inv_folder}/out", max_files=RETRY_PARTITIONS_PER_BATCH)
    run_withdrawal_stream(
        spark, f"{wd_folder}/log", f"{wd_folder}/out", dests, wals, max_files=RETRY_PARTITIONS_PER_BATCH
    )
    return _retry_outcomes(spark, f"{inv_folder}/out", "invoice").unionByName(
        _retry_outcomes(spark, f"{wd_folder}/out", "withdrawal")
    )


def _retry_outcomes(spark: SparkSession, folder: str, log: str) -> DataFrame:
    schema = "log string, kind string, source_id string, event_id bigint, change_idx int, attempts int, outcome string"
    pending = read_output(spark, folder, "pending")
    if pending is None:
        return spark.createDataFrame([], schema)
    kind = F.col("kind") if "kind" in pending.columns else F.lit("withdrawal")
    idx = F.col("change_idx") if "change_idx" in pending.columns else F.lit(0)
    waited = pending.select(
        kind.alias("kind"), "source_id", "event_id", idx.cast("int").alias("change_idx"), "offset", "attempts"
    ).groupBy("kind", "source_id", "event_id", "change_idx", "offset").agg(F.max("attempts").alias("attempts"))
    rejects = read_output(spark, folder, f"{log}_rejects")
    rej_idx = F.col("change_idx") if "change_idx" in rejects.columns else F.lit(0)
    finals = rejects.where(F.col("reject_reason").isNotNull()).select(
        "source_id", "event_id", rej_idx.cast("int").alias("change_idx"), "offset", "reject_reason"
    )
    out = waited.join(finals, ["source_id", "event_id", "change_idx", "offset"], "left")
    return out.select(
        F.lit(log).alias("log"),
        "kind",
        "source_id",
        "event_id",
        "change_idx",
        F.col("attempts").cast("int").alias("attempts"),
        F.coalesce(F.col("reject_reason"), F.lit("fact")).alias("outcome"),
    ).distinct()


def _status_merge(facts: str, table: str, key: str, position: list[str], carried: list[str]):
    """A callback that merges each step of a fact output into the stored status table."""

    def merge(spark: SparkSession, step: int) -> None:
        rows = steps.read_step(spark, facts, step)
        if rows is not None:
            agg.upsert(spark, agg.status_partial(rows, key, position, carried), table, step, key)

    return merge


def _status_table(spark: SparkSession, folder: str, carried: list[str]) -> DataFrame:
    """The merged statuses; an empty table if the log gave no fact."""
    table = agg.current_table(spark, folder)
    if table is None:
        types = [f"{c} {'bigint' if c in ('event_id', 'amount') else 'string'}" for c in ("id", *carried)]
        return spark.createDataFrame([], ", ".join([*types, "facts bigint"]))
    return table.select("id", *[f"latest.{c}" for c in carried], "facts")


def payment_status_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current status of every payment, merged as the payment stream writes facts; newer facts win."""
    folder = run_folder(spark, "payment-status")
    carried = ["source_id", "status", "event_id", "event_time", "amount", "currency"]
    merge = _status_merge(f"{folder}/stream/payment_facts", f"{folder}/status", "id", ["event_id", "change_idx"], carried)
    run_invoice_stream(spark, tables_dir, f"{folder}/stream", table="invoice_records.parquet", on_facts=merge)
    return _status_table(spark, f"{folder}/status", carried)


def withdrawal_status_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current status of every withdrawal, merged as the withdrawal stream writes facts."""
    folder = run_folder(spark, "withdrawal-status")
    dests, wals = _dimensions(spark, tables_dir)
    carried = ["status", "event_id", "amount", "currency", "error_code", "account_id"]
    merge = _status_merge(f"{folder}/stream/withdrawal_facts", f"{folder}/status", "id", ["event_id"], carried)
    run_withdrawal_stream(
        spark, tables_dir, f"{folder}/stream", dests, wals, table="withdrawal_records.parquet", on_facts=merge
    )
    return _status_table(spark, f"{folder}/status", carried)


def _aggregate_stream(spark: SparkSession, tables_dir: str, name: str, build, keys: list[str]) -> DataFrame:
    """Run ``build`` over the payment facts as a stream; return its current result.

    The aggregation runs in update mode: each micro-batch writes only the
    windows it changed, to its own ``batch_id=N`` folder (a replay overwrites
    it), so output per batch grows with the batch, not with history. The
    current result is the newest row per ``keys``.
    """
    folder = run_folder(spark, name)
    run_invoice_stream(spark, tables_dir, f"{folder}/stream", table="invoice_records.parquet")
    facts_path = f"{folder}/stream/payment_facts"
    schema = spark.read.parquet(facts_path).schema
    stream = spark.readStream.schema(schema).parquet(facts_path)
    result = build(stream, event_ts(F.col("event_time")))
    out = f"{folder}/result"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    query = (
        result.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    updates = spark.read.parquet(out)
    values = [c for c in result.columns if c not in keys]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]).select(*result.columns)


def hourly_payment_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment facts per event-time hour, status and currency, updated as late records arrive."""
    keys = ["window_start", "status", "currency"]
    return _aggregate_stream(spark, tables_dir, "hourly-status", agg.hourly_status_counts, keys)


def card_burst_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards with five or more payment facts in one ten-minute event-time window."""
    bursts = _aggregate_stream(spark, tables_dir, "card-bursts", agg.card_bursts, ["card_token", "window_start"])
    return bursts.where(F.col("attempts") >= agg.BURST_MIN_ATTEMPTS)


class _RefreshedWithdrawals(WithdrawalFactStream):
    """Sees destinations and wallets as their owner has them when a batch arrives."""

    now = None

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.now = batch.agg(F.max("timestamp")).first()[0]
        super().process(batch, batch_id)

    def in_force(self, versions: DataFrame, key: str) -> DataFrame:
        """The current table: the last version of each row that has taken effect."""
        rest = [c for c in versions.columns if c != key]
        known = versions.where(F.col("valid_from") <= F.lit(self.now))
        return known.groupBy(key).agg(F.max_by(F.struct(*rest), "valid_from").alias("row")).select(key, "row.*")


def dimension_refresh_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Withdrawal facts of a stream whose destinations and wallets are replaced while it runs.

    The log is streamed month by month. Both dimensions are read again for every
    batch, and by then hold the rows that had taken effect, so each replacement is
    seen from the next batch on, without restarting the stream. Returns the facts
    with the batch that produced them.
    """
    folder = run_folder(spark, "dimension-refresh")
    records = src.withdrawal_records(spark, tables_dir)
    month = F.trunc("timestamp", "month").alias("month")
    for row in records.select(month).distinct().orderBy("month").collect():
        records.where(month == F.lit(row["month"])).write.parquet(f"{folder}/log/{row['month']}")
    handler = _RefreshedWithdrawals(
        f"{folder}/out",
        lambda: handler.in_force(src.destination_versions(spark, tables_dir), "destination_id"),
        lambda: handler.in_force(src.wallet_versions(spark, tables_dir), "wallet_id"),
    )
    query = start(read_record_stream(spark, f"{folder}/log/*", max_files=1), handler, f"{folder}/out/_checkpoint", "withdrawal_facts")
    query.awaitTermination()
    handler.flush_pending(spark)
    facts = spark.read.parquet(f"{folder}/out/withdrawal_facts")
    return facts.select(*wd.WITHDRAWAL_FACT_COLUMNS, F.floor(F.col("step") / 2).alias("batch_id"))

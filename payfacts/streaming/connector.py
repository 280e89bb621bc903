"""Continuous invoice and withdrawal fact streams with checkpointed progress and retries.

Each stream reads its log with a declared record schema and processes every
micro-batch in ``foreachBatch``:

1. decode the batch and quarantine undecodable records;
2. append the batch's state-changing changes to a **history** table and the
   numbers of its events to an **events** table (the as-of lookups need all
   earlier state, which analytic windows cannot keep on a stream); a status may
   arrive at any age, so neither expires;
3. resolve the batch's accepted changes, plus the changes still **pending**
   from earlier batches, against the history with the same as-of lookups as the
   batch jobs;
4. write facts, rejects and the new pending set.

Both tables are stored in buckets of ``source_id``. A batch reads the buckets of
its own entities only, and of those only the rows of its entities.

A change stays pending while an earlier event of its entity has not arrived, or
while its invoice, payment, withdrawal, destination or wallet is missing. It is
retried with every later batch until ``max_attempts`` batches have tried it; then
it is resolved with the state there is, to a fact or a reject. Facts once written
never change. Other rows of the batch proceed meanwhile. ``flush_pending`` runs
the last retry as a batch job, for an idle stream runs no batches.

Outputs are written in steps (:mod:`payfacts.streaming.steps`), so replaying a
failed batch replaces what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payfacts import schemas
from payfacts.operators.changes import accepted_invoice_changes, explode_invoice_changes
from payfacts.operators.changes import accepted_withdrawal_changes, withdrawal_changes
from payfacts.operators.completeness import first_missing_events
from payfacts.operators.lookups import with_resolution
from payfacts.operators.state import alters_state, invoice_state_changes, withdrawal_state_changes
from payfacts.plans import invoice as inv
from payfacts.plans import withdrawal as wd
from payfacts.session import store
from payfacts.sources.records import (
    QUARANTINE,
    RECORD_COLUMNS,
    apply_corrupt_policy,
    decode_invoice_log,
    decode_withdrawal_log,
    spread_for_decode,
)
from payfacts.streaming import steps

DEFAULT_MAX_ATTEMPTS = 300
# Buckets of the history: more of them let a batch skip more, at the price of more files a batch.
DEFAULT_HISTORY_BUCKETS = 16
INVOICE_RETRYABLE = (inv.INVOICE_NOT_FOUND, inv.PAYMENT_NOT_FOUND)
WITHDRAWAL_RETRYABLE = (wd.WITHDRAWAL_NOT_FOUND, wd.DESTINATION_NOT_FOUND, wd.WALLET_NOT_FOUND)


def read_record_stream(spark: SparkSession, folder: str, table: str | None = None, max_files: int | None = None):
    """A log landed as Parquet record files, read as a stream with the declared record schema.

    ``table`` names one table in ``folder``, which may be a single file or a
    folder of part files. A glob pattern that matches only its name makes the
    stream accept both.
    """
    reader = spark.readStream.schema(schemas.RECORD)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder}/{table[:-1]}[{table[-1]}]" if table else folder)


def _state_rows(changes: DataFrame) -> DataFrame:
    """Exploded invoice changes that alter state, as stored in the history table."""
    return changes.where(alters_state()).select("source_id", "event_id", "change_idx", "change")


@dataclass
class FactStream:
    """What both fact streams share: a ``foreachBatch`` handler whose outputs live under ``folder``.

    ``on_facts``, if given, is called with the session and the step after each
    step's outputs are written, and again when a batch is replayed. Subclasses
    name in ``also`` the record columns that facts keep beside their own.
    """

    also = ()

    folder: str
    max_attempts: int = field(default=DEFAULT_MAX_ATTEMPTS, kw_only=True)
    history_buckets: int = field(default=DEFAULT_HISTORY_BUCKETS, kw_only=True)
    on_corrupt: str = field(default=QUARANTINE, kw_only=True)
    on_facts: Callable[[SparkSession, int], None] | None = field(default=None, kw_only=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch."""
        spark, step = batch.sparkSession, 2 * batch_id
        decoded = store(apply_corrupt_policy(self.decode(spread_for_decode(batch)), self.on_corrupt))
        changes = self.changes(decoded)
        events = decoded.where(F.col("source_id").isNotNull()).select("source_id", "event_id").distinct()
        for name, rows in (("history", self.state_rows(changes)), ("events", events)):
            steps.write_buckets(rows, f"{self.folder}/{name}", step, "source_id", self.history_buckets)
        accepted = self.accept(changes).withColumn("attempts", F.lit(0))
        pending = self._pending_before(spark, step)
        if pending is not None:
            accepted = accepted.unionByName(pending)
        self._resolve_and_write(spark, accepted, self.record_rejects(decoded), step, final=False)
        decoded.unpersist()

    def flush_pending(self, spark: SparkSession) -> None:
        """Retry the pending changes once more with all history and settle what is left.

        Call it after the stream has been drained. The stream can go on later.
        """
        written = steps.steps_written(spark, f"{self.folder}/pending")
        if not written or written[-1] % 2:
            return
        pending = steps.read_step(spark, f"{self.folder}/pending", written[-1])
        if pending is not None and not pending.isEmpty():
            self._resolve_and_write(spark, pending, None, written[-1] + 1, final=True)

    def _pending_before(self, spark: SparkSession, step: int) -> DataFrame | None:
        folder = f"{self.folder}/pending"
        flushed = steps.exists(spark, f"{folder}/step={step - 1}")
        return None if flushed else steps.read_step(spark, folder, step - 2)

    def history(self, name: str, ids: DataFrame, buckets: list[int], step: int) -> DataFrame:
        """Rows of the history or events table for the entities ``ids``, up to ``step``."""
        stored = steps.read_steps(ids.sparkSession, f"{self.folder}/{name}")
        if stored is None:
            nothing = self.decode(ids.sparkSession.createDataFrame([], schemas.RECORD))
            return self.state_rows(self.changes(nothing)) if name == "history" else nothing.select("source_id", "event_id")
        own = stored.where(F.col("bucket").isin(buckets) & (F.col("step") <= step)).drop("bucket", "step")
        return own.join(ids, "source_id", "left_semi")

    def _resolve_and_write(self, spark, accepted: DataFrame, record_rejects, step: int, final: bool) -> None:
        accepted = store(accepted)
        ids = accepted.select("source_id").distinct()
        buckets = steps.buckets_in(ids, "source_id", self.history_buckets)
        max_seq = int(accepted.agg(F.max("event_id")).first()[0] or 0)
        resolved = self.enrich(accepted, self.history("history", ids, buckets, step), max_seq)
        held = F.lit(False)
        if not final:
            missing = first_missing_events(self.history("events", ids, buckets, step))
            resolved = resolved.join(missing, "source_id", "left")
            unsettled = F.col("reject_reason").isin(list(self.retryable)) | (F.col("event_id") > F.col("first_missing"))
            held = F.coalesce(unsettled, F.lit(False)) & (F.col("attempts") + 1 < self.max_attempts)
        resolved = store(resolved.withColumn("held", held))
        settled = resolved.where(~F.col("held"))
        for name, facts in self.facts(settled.where(F.col("reject_reason").isNull())).items():
            steps.write_step(facts, f"{self.folder}/{name}", step)
        rejects = settled.where(F.col("reject_reason").isNotNull()).select(*self.reject_columns)
        if record_rejects is not None:
            rejects = record_rejects.unionByName(rejects)
        steps.write_step(rejects, f"{self.folder}/{self.rejects_name}", step)
        if self.on_facts:
            self.on_facts(spark, step)
        waiting = resolved.where(F.col("held")).select(
            *[c for c in accepted.columns if c != "attempts"], (F.col("attempts") + 1).alias("attempts")
        )
        steps.write_step(waiting, f"{self.folder}/pending", step)
        resolved.unpersist()
        accepted.unpersist()


@dataclass
class InvoiceFactStream(FactStream):
    """Handler of the invoice stream: payment, refund and chargeback facts, and rejects."""

    retryable = INVOICE_RETRYABLE
    reject_columns = inv.REJECT_COLUMNS
    rejects_name = "invoice_rejects"

    def decode(self, records: DataFrame) -> DataFrame:
        return decode_invoice_log(records).drop("value", "data")

    def changes(self, decoded: DataFrame) -> DataFrame:
        return explode_invoice_changes(decoded)

    def state_rows(self, changes: DataFrame) -> DataFrame:
        return _state_rows(changes)

    def accept(self, changes: DataFrame) -> DataFrame:
        return accepted_invoice_changes(changes)

    def record_rejects(self, decoded: DataFrame) -> DataFrame:
        return inv.record_rejects_of(decoded)

    def enrich(self, accepted: DataFrame, history: DataFrame, max_seq: int) -> DataFrame:
        return inv.fact_columns(with_resolution(accepted, invoice_state_changes(history), max_seq=max_seq))

    def facts(self, settled: DataFrame) -> dict[str, DataFrame]:
        out = {}
        for kind, names in inv.FACT_COLUMNS.items():
            columns = [F.col("fact_payment_id").alias(c) if c == "payment_id" else F.col(c) for c in names]
            out[f"{kind}_facts"] = settled.where(F.col("kind") == kind).select(*columns, *self.also)
        return out


@dataclass
class WithdrawalFactStream(FactStream):
    """Handler of the withdrawal stream.

    ``destinations`` and ``wallets`` are functions returning the current
    dimension tables; they are called for every batch, so replaced rows are
    seen from the next batch on without restarting the stream.
    """

    destinations: Callable[[], DataFrame]
    wallets: Callable[[], DataFrame]

    retryable = WITHDRAWAL_RETRYABLE
    reject_columns = wd.REJECT_COLUMNS
    rejects_name = "withdrawal_rejects"

    def decode(self, records: DataFrame) -> DataFrame:
        return decode_withdrawal_log(records).drop("value")

    def changes(self, decoded: DataFrame) -> DataFrame:
        return withdrawal_changes(decoded)

    def state_rows(self, changes: DataFrame) -> DataFrame:
        return withdrawal_state_changes(changes)

    def accept(self, changes: DataFrame) -> DataFrame:
        return accepted_withdrawal_changes(changes)

    def record_rejects(self, decoded: DataFrame) -> DataFrame:
        return decoded.where(F.col("record_reason").isNotNull()).select(
            *RECORD_COLUMNS, "source_id", "event_id", F.col("record_reason").alias("reject_reason")
        )

    def enrich(self, accepted: DataFrame, history: DataFrame, max_seq: int) -> DataFrame:
        with_state = wd.lookup_withdrawal_state(accepted, history, max_seq=max_seq)
        return wd.fact_columns(wd.join_dimensions(with_state, self.destinations(), self.wallets()))

    def facts(self, settled: DataFrame) -> dict[str, DataFrame]:
        return {"withdrawal_facts": settled.select(*wd.WITHDRAWAL_FACT_COLUMNS, *self.also)}


def start(stream: DataFrame, handler, checkpoint: str, name: str, available_now: bool = True):
    """Start a foreachBatch query for ``handler`` with its own checkpoint folder."""
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handler.process)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_output(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """Every step's rows of one output (facts, rejects, pending) written under ``folder``."""
    rows = steps.read_steps(spark, f"{folder}/{name}")
    return None if rows is None else rows.drop("step")

"""Streaming aggregations over the fact sinks and current-status upsert tables.

Current status (upsert): the facts of one step are reduced per id to a partial
row ``(latest fact by position, number of facts)`` and merged into a stored table
with one row per id. The latest fact wins by position, so older facts never
overwrite newer ones whatever the order, and counts add up. The table is stored
in buckets of the id; a step rewrites only the buckets of its own ids, from what
they held before that step, so replaying it changes nothing.

Hourly status counts and card bursts are Structured Streaming aggregations
without a watermark: a fact that arrives days late still lands in its own
event-time window. They run in update mode, so each batch emits only the
windows it changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payfacts.streaming import steps

STATUS_BUCKETS = 16
BURST_WINDOW = "10 minutes"
BURST_MIN_ATTEMPTS = 5


def status_partial(facts: DataFrame, key: str, position: list[str], carried: list[str]) -> DataFrame:
    """Per ``key``: the latest fact by ``position`` (its ``carried`` columns) and the fact count."""
    pos = F.struct(*[F.col(c) for c in position])
    return facts.groupBy(key).agg(
        F.max_by(F.struct(pos.alias("pos"), *[F.col(c) for c in carried]), pos).alias("latest"),
        F.count(F.lit(1)).alias("facts"),
    )


def merge_partials(partials: DataFrame, key: str) -> DataFrame:
    """Combine partial rows of one key: newest position wins, counts add."""
    return partials.groupBy(key).agg(
        F.max_by(F.col("latest"), F.col("latest.pos")).alias("latest"), F.sum("facts").cast("bigint").alias("facts")
    )


def upsert(spark: SparkSession, partial: DataFrame, table: str, step: int, key: str, buckets: int = STATUS_BUCKETS) -> None:
    """Merge one step's partial rows into the stored ``table``."""
    touched = steps.buckets_in(partial, key, buckets)
    stored = _newest(spark, table, before=step)
    if stored is not None:
        partial = partial.unionByName(stored.where(F.col("bucket").isin(touched)).select(*partial.columns))
    steps.write_buckets(merge_partials(partial, key), table, step, key, buckets)


def current_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The stored table: one row per id."""
    rows = _newest(spark, table)
    return None if rows is None else rows.drop("bucket", "step")


def _newest(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """Each bucket as its last step (below ``before``) left it; other files are not read."""
    rows = steps.read_steps(spark, table)
    if rows is None:
        return None
    if before is not None:
        rows = rows.where(F.col("step") < before)
    last = rows.groupBy("bucket").agg(F.max("step")).collect()  # one row a bucket
    if not last:
        return None
    last_step = F.create_map(*[F.lit(value) for row in last for value in row])
    return rows.where(F.col("step") == last_step[F.col("bucket")])


def hourly_status_counts(payment_facts: DataFrame, ts: Column) -> DataFrame:
    """Payment facts per UTC hour of event time, status and currency (stream or batch)."""
    facts = payment_facts.withColumn("_ts", ts).where(F.col("_ts").isNotNull())
    out = facts.groupBy(F.window("_ts", "1 hour").alias("w"), "status", "currency").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount")
    )
    return out.select(F.col("w.start").alias("window_start"), "status", "currency", "payments", "amount")


def card_bursts(payment_facts: DataFrame, ts: Column) -> DataFrame:
    """Distinct payment changes per card and ten-minute window (stream or batch).

    The distinct changes of a card-window are kept as a set in the aggregation
    state; windows with fewer than five are filtered when results are written.
    """
    facts = payment_facts.withColumn("_ts", ts).where(F.col("_ts").isNotNull() & F.col("card_token").isNotNull())
    change = F.struct("source_id", "event_id", "change_idx")
    out = facts.groupBy("card_token", F.window("_ts", BURST_WINDOW).alias("w")).agg(
        F.collect_set(change).alias("changes"),
        F.collect_set(F.when(F.col("status") == "failed", change)).alias("failed_changes"),
    )
    return out.select(
        "card_token",
        F.col("w.start").alias("window_start"),
        F.size("changes").cast("bigint").alias("attempts"),
        F.size("failed_changes").cast("bigint").alias("failed"),
    )

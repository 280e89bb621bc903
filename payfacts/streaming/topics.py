"""Fact streams from a broker's log topics to its fact topics."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from payfacts.operators.changes import CHARGEBACK, PAYMENT, REFUND, WITHDRAWAL
from payfacts.sources.broker import Broker
from payfacts.sources.sinks import POSITION, fact_records
from payfacts.streaming import steps
from payfacts.streaming.connector import FactStream, InvoiceFactStream, WithdrawalFactStream, start

# Kind of fact and the topic its records go to.
FACT_TOPICS = {kind: kind for kind in (PAYMENT, REFUND, CHARGEBACK, WITHDRAWAL)}


def publish_facts(handler: FactStream, broker: Broker, topics: Mapping[str, str]) -> Callable[[SparkSession, int], None]:
    """A hook for ``on_facts`` that sends each step's facts to their topics.

    Records of one key go out from one task, in the order of their input, as the
    broker keeps them in one partition anyway. A step that is run again sends its
    records again, so readers of the topics may see a fact twice, never less.
    """

    def publish(spark: SparkSession, step: int) -> None:
        for kind, topic in topics.items():
            facts = steps.read_step(spark, f"{handler.folder}/{kind}_facts", step)
            if facts is not None:
                ordered = fact_records(facts, kind).repartition("key").sortWithinPartitions("key", *POSITION)
                broker.write(ordered, topic)

    return publish


def start_fact_streams(
    spark: SparkSession,
    broker: Broker,
    folder: str,
    logs: tuple[str, str],
    destinations: Callable[[], DataFrame],
    wallets: Callable[[], DataFrame],
    topics: Mapping[str, str] | None = None,
    available_now: bool = False,
    most: int | None = None,
) -> list[tuple[StreamingQuery, FactStream]]:
    """Start both fact streams from the broker's logs to its fact topics; returns ``(query, handler)`` pairs.

    ``logs`` names the invoice and the withdrawal topic. ``folder``, a shared one,
    keeps progress, history and waiting changes, so a later start goes on there.
    """
    topics = {**FACT_TOPICS, **(topics or {})}
    invoices = InvoiceFactStream(f"{folder}/invoices")
    withdrawals = WithdrawalFactStream(f"{folder}/withdrawals", destinations, wallets)
    running = []
    for handler, log, kinds in ((invoices, logs[0], (PAYMENT, REFUND, CHARGEBACK)), (withdrawals, logs[1], (WITHDRAWAL,))):
        handler.also = tuple(c for c in POSITION if c != "change_idx")
        handler.on_facts = publish_facts(handler, broker, {kind: topics[kind] for kind in kinds})
        records = broker.read_stream(spark, log, most=most)
        name = f"{log}-facts"
        running.append((start(records, handler, f"{handler.folder}/_checkpoint", name, available_now), handler))
    return running

"""Fact records keep their input order per key and read back unchanged; card timelines are built from them."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from payfacts.jobs import facts
from payfacts.jobs.cards import EVENT, card_timeline
from payfacts.plans.invoice import InvoicePipeline
from payfacts.sources.sinks import fact_records, read_records, write_topic

from tests.logs import created, envelope, payment_started, payment_status, record, records_frame


def test_every_fact_kind_reads_back_unchanged(spark, small_dir):
    topics = facts.fact_topic_records(spark, small_dir)
    outputs = {
        "payment": facts.payment_facts,
        "refund": facts.refund_facts,
        "chargeback": facts.chargeback_facts,
        "withdrawal": facts.withdrawal_facts,
    }
    for kind, output in outputs.items():
        columns = facts.FACT_COLUMNS[kind]
        got = read_records(topics.where(F.col("fact_kind") == kind), columns)
        expected = output(spark, small_dir).select(*got.columns)
        assert expected.count() == got.count() > 0
        assert got.exceptAll(expected).isEmpty()


def test_records_of_a_key_keep_their_input_order(spark, tmp_path):
    rows = [("k", f"s{i}", 0, i, 0) for i in (3, 1, 2, 0)] + [("other", "s9", 0, 2, 0)]
    found = spark.createDataFrame(rows, "key string, status string, partition int, offset long, change_idx int")
    write_topic(fact_records(found.repartition(3), "payment"), f"{tmp_path}/topic")
    files = sorted((tmp_path / "topic").glob("*.parquet"))
    values = [r["value"] for f in files for r in pq.ParquetFile(f).read().to_pylist() if r["key"] == "k"]
    assert values == [f'{{"status":"s{i}"}}'.encode() for i in range(4)]


def test_timeline_counts_on_over_days_and_drops_repeats(spark):
    def event(day, hour, status, card="c"):
        return (card, dt.datetime(2026, 3, day, hour), "payment", "p", status, 5, "RUB")

    rows = [event(1, 10, "processed"), event(1, 12, "captured"), event(1, 12, "captured"), event(3, 12, "failed")]
    rows += [event(1, 1, "failed", card=None), event(2, 1, "failed", card="d")]
    schema = "card_token string, event_ts timestamp, fact_kind string, id string, status string, amount long, currency string"
    out = card_timeline(spark.createDataFrame(rows, schema).select("card_token", *EVENT))
    got = {(r.card_token, r.position): (r.status, r.seconds_since_previous) for r in out.collect()}
    assert got == {
        ("c", 1): ("processed", None),
        ("c", 2): ("captured", 7200),
        ("c", 3): ("failed", 172800),
        ("d", 1): ("failed", None),
    }


def test_the_fail_policy_names_the_unreadable_record(spark):
    rows = [
        record(envelope("inv-1", 1, [created("inv-1"), payment_started("1"), payment_status("1", "captured")]), 0),
        record(b"{made up and cut off", 1, partition=4),
    ]
    log = records_frame(spark, rows)
    assert InvoicePipeline(log).payment_facts().count() == 1
    with pytest.raises(Exception, match="topic invoice-log, partition 4, offset 1, corrupt_envelope"):
        InvoicePipeline(log, on_corrupt="fail").payment_facts().count()


def test_a_second_backfill_replaces_the_first(spark, small_dir, tmp_path):
    runs = [dict(facts.backfill_all_facts(spark, small_dir, str(tmp_path)).collect()) for _ in range(2)]
    assert runs[0] == runs[1]
    assert {name: spark.read.parquet(f"{tmp_path}/{name}").count() for name in runs[0]} == runs[0]

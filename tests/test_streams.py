"""Streams write what the batch jobs compute, and a restart loses or repeats nothing."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from payfacts.jobs import facts, streams
from payfacts.streaming import aggregates, steps
from payfacts.streaming.connector import InvoiceFactStream, read_output, read_record_stream, start

from tests.logs import created, envelope, payment_started, payment_status, record, records_frame, route_changed

KEY = ("source_id", "event_id", "change_idx", "id", "status")


def _rows(df, cols=KEY):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_invoice_stream_matches_batch_payment_facts(spark, small_dir):
    stream = streams.invoice_fact_stream(spark, small_dir).where(F.col("fact_kind") == "payment")
    assert _rows(stream) == _rows(facts.payment_facts(spark, small_dir))


def test_streams_read_tables_of_several_part_files(spark, small_dir, tmp_path):
    for table in ("invoice_records", "withdrawal_records", "destinations", "wallets"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    parts = str(tmp_path)
    assert _rows(streams.invoice_fact_stream(spark, parts)) == _rows(streams.invoice_fact_stream(spark, small_dir))
    cols = ("source_id", "event_id", "status", "amount")
    assert _rows(streams.withdrawal_fact_stream(spark, parts), cols) == _rows(facts.withdrawal_facts(spark, small_dir), cols)


def test_restart_after_stop_equals_uninterrupted_run(spark, small_dir):
    cols = ("fact_kind", "source_id", "event_id", "change_idx", "id", "status", "amount")
    restarted = streams.restart_after_stop(spark, small_dir)
    uninterrupted = streams.invoice_fact_stream(spark, small_dir)
    assert _rows(restarted, cols) == _rows(uninterrupted, cols)


def test_withdrawal_stream_matches_batch_facts(spark, small_dir):
    cols = ("source_id", "event_id", "status", "amount")
    assert _rows(streams.withdrawal_fact_stream(spark, small_dir), cols) == _rows(
        facts.withdrawal_facts(spark, small_dir), cols
    )


def test_hourly_status_stream_matches_batch_aggregate(spark, small_dir):
    from payfacts.functions.times import event_ts
    from payfacts.streaming.aggregates import hourly_status_counts

    got = streams.hourly_payment_status_stream(spark, small_dir)
    expected = hourly_status_counts(facts.payment_facts(spark, small_dir), event_ts(F.col("event_time")))
    assert _rows(got, got.columns) == _rows(expected, got.columns)


def _append_log(spark, folder, rows):
    records_frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, log, handler):
    start(read_record_stream(spark, log), handler, f"{handler.folder}/_checkpoint", "made_up").awaitTermination()


def _invoice_event(number, changes, source="inv-1"):
    return record(envelope(source, number, changes), number, key=source)


def test_a_fact_waits_for_earlier_events_of_its_invoice(spark, tmp_path):
    log, handler = f"{tmp_path}/log", InvoiceFactStream(f"{tmp_path}/out")
    _append_log(spark, log, [
        _invoice_event(1, [created("inv-1")]),
        _invoice_event(2, [payment_started("1")]),
        _invoice_event(4, [payment_status("1", "captured")]),
        _invoice_event(1, [created("inv-2"), payment_started("1"), payment_status("1", "failed")], "inv-2"),
    ])
    _run(spark, log, handler)
    written = read_output(spark, handler.folder, "payment_facts")
    assert [r.id for r in written.collect()] == ["inv-2.1"]
    _append_log(spark, log, [_invoice_event(3, [route_changed("1", provider=7)])])
    _run(spark, log, handler)
    facts = {r.id: r.provider_id for r in read_output(spark, handler.folder, "payment_facts").collect()}
    assert facts == {"inv-1.1": "7", "inv-2.1": "UNKNOWN"}


def test_a_lasting_gap_ends_in_a_fact_and_the_stream_can_go_on(spark, tmp_path):
    log, handler = f"{tmp_path}/log", InvoiceFactStream(f"{tmp_path}/out")
    _append_log(spark, log, [
        _invoice_event(1, [created("inv-1"), payment_started("1")]),
        _invoice_event(3, [payment_status("1", "captured")]),
    ])
    _run(spark, log, handler)
    handler.flush_pending(spark)
    handler.flush_pending(spark)
    _append_log(spark, log, [_invoice_event(2, [route_changed("1")])])
    _run(spark, log, handler)
    InvoiceFactStream(handler.folder).flush_pending(spark)
    facts = read_output(spark, handler.folder, "payment_facts").collect()
    assert [(r.id, r.provider_id) for r in facts] == [("inv-1.1", "UNKNOWN")]


def test_a_batch_reads_only_the_history_of_its_own_entities(spark, tmp_path):
    log, handler = f"{tmp_path}/log", InvoiceFactStream(f"{tmp_path}/out")
    _append_log(spark, log, [_invoice_event(1, [created(f"inv-{i}")], f"inv-{i}") for i in range(40)])
    _run(spark, log, handler)
    ids = spark.createDataFrame([("inv-7",)], "source_id string")
    own = handler.history("history", ids, steps.buckets_in(ids, "source_id", handler.history_buckets), 0)
    assert [r.source_id for r in own.collect()] == ["inv-7"]
    assert len(own.inputFiles()) >= 1
    assert "bucket" in own._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1][:200]


def test_a_replayed_step_leaves_the_status_table_as_it_was(spark, tmp_path):
    def facts(*rows):
        return aggregates.status_partial(
            spark.createDataFrame(rows, "id string, event_id bigint, status string"), "id", ["event_id"], ["status"]
        )

    table = f"{tmp_path}/status"
    aggregates.upsert(spark, facts(("a", 5, "captured"), ("b", 1, "failed")), table, 0, "id")
    for _ in range(2):
        aggregates.upsert(spark, facts(("a", 3, "processed"), ("c", 1, "processed")), table, 2, "id")
    rows = {(r.id, r.latest.status, r.facts) for r in aggregates.current_table(spark, table).collect()}
    assert rows == {("a", "captured", 2), ("b", "failed", 1), ("c", "processed", 1)}


def test_a_failed_stream_does_not_keep_the_other_from_settling_its_rows(spark):
    class Query:
        def __init__(self, error=None):
            self.error = error

        def awaitTermination(self):
            if self.error:
                raise self.error

    class Handler:
        flushed = False

        def flush_pending(self, spark):
            self.flushed = True

    healthy, failed = Handler(), Handler()
    with pytest.raises(ExceptionGroup):
        streams.drain(spark, [(Query(ValueError("made up")), failed), (Query(), healthy)])
    assert healthy.flushed and not failed.flushed

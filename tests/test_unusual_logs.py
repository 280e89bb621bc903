"""Empty logs, undeclared arms, odd times and deep payloads; all records are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from payfacts import schemas
from payfacts.functions.times import event_ts
from payfacts.jobs import decode, deliveries, profile, streams
from payfacts.plans import risk
from payfacts.sources import records as src

from tests.logs import envelope, payment_status, record, records_frame, refund_status


@pytest.fixture
def empty_dir(spark, tmp_path):
    shapes = {"invoice_records": schemas.RECORD, "withdrawal_records": schemas.RECORD}
    shapes |= {"destinations": schemas.DESTINATIONS, "wallets": schemas.WALLETS}
    for name, schema in shapes.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize(
    "job",
    [
        streams.payment_status_upsert,
        streams.withdrawal_status_upsert,
        deliveries.monthly_log_load,
    ],
)
def test_empty_logs_give_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_undeclared_arms_appear_under_their_own_names(spark, tmp_path):
    payload = {"invoice_payment_gift_sent": {"to": "x"}}
    unknown = [
        {"invoice_template_used": {"id": 1}},
        {"invoice_payment_change": {"id": "p", "payload": payload}},
        payment_status("p", "paused"),
        refund_status("p", "r", "delayed"),
        payment_status("p", "captured"),
    ]
    records_frame(spark, [record(envelope("i", 1, unknown), 1)]).write.parquet(f"{tmp_path}/invoice_records.parquet")
    rows = decode.invoice_changes(spark, str(tmp_path)).orderBy("change_idx").collect()
    change = "invoice_payment_change"
    assert [(r.change_arm, r.payment_arm, r.sub_arm, r.status) for r in rows] == [
        ("invoice_template_used", None, None, None),
        (change, "invoice_payment_gift_sent", None, None),
        (change, "invoice_payment_status_changed", None, "paused"),
        (change, "invoice_payment_refund_change", "invoice_payment_refund_status_changed", "delayed"),
        (change, "invoice_payment_status_changed", None, "captured"),
    ]
    routed = {(r.kind, r.status) for r in decode.change_routing(spark, str(tmp_path)).collect()}
    assert routed == {("payment", "paused"), ("refund", "delayed"), ("payment", "captured")}


def test_times_must_end_with_the_text(spark):
    times = spark.createDataFrame([("2026-03-01T12:00:00Z",), ("2026-03-01T12:00:00Z\n",)], "t string")
    assert [r[0] is None for r in times.select(event_ts(F.col("t"))).collect()] == [False, True]


def test_deep_payloads_do_not_stop_the_profile(spark):
    deep = '{"a": ' + "[" * 50_000 + "]" * 50_000 + "}"
    rows = [record(envelope("i", 1, [], data=deep), 1), record(envelope("i", 2, [], data='{"b": [1]}'), 2)]
    assert {r.path for r in profile.field_profile(records_frame(spark, rows)).collect()} == {"b", "b[]"}


def test_a_delivery_reads_its_own_month_only(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    records = src.invoice_records(spark, small_dir)
    april = records.where(deliveries.delivered_in(dt.date(2026, 4, 1)))
    plan = april._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp,2026-04-01" in plan and "LessThan(timestamp,2026-05-01" in plan
    expected = records.where(F.trunc("timestamp", "month") == F.lit("2026-04-01").cast("date"))
    assert april.count() == expected.count() > 0


def test_training_knows_only_chargebacks_that_had_come(spark, monkeypatch):
    day = dt.datetime(2026, 3, 1)
    rows = [(str(i), day + dt.timedelta(days=i), float(i % 2), day + dt.timedelta(days=i + 3) if i % 2 else None) for i in range(20)]
    frame = spark.createDataFrame(rows, "id string, captured_at timestamp, label double, fraud_at timestamp")
    trained = {}

    class Stop(Exception):
        pass

    class Kept:
        def __init__(self, stages):
            pass

        def fit(self, train):
            trained.update({int(r.id): r.label for r in train.collect()})
            raise Stop

    monkeypatch.setattr(risk, "Pipeline", Kept)
    with pytest.raises(Stop):
        risk.fit_and_score(frame, 0.5)
    last = max(trained)
    assert trained == {i: float(i % 2 == 1 and i + 3 <= last) for i in range(last + 1)}

"""Field profile, transaction references, risk features and monthly deliveries of small made-up logs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from payfacts import schemas
from payfacts.functions.unions import union_tag
from payfacts.jobs.deliveries import monthly_log_load
from payfacts.jobs.facts import payment_facts
from payfacts.jobs.features import payment_risk_features
from payfacts.jobs.profile import field_profile
from payfacts.jobs.references import transaction_references
from payfacts.operators.changes import PAYMENT_FACT_STATUSES
from payfacts.plans.custom import CustomFacts, FactRule

from tests.logs import (
    chargeback_created,
    chargeback_status,
    created,
    envelope,
    payment_started,
    payment_status,
    record,
    records_frame,
    route_changed,
)


def _session(payment_id, bound):
    change = {"invoice_payment_session_change": {"payload": {"session_transaction_bound": bound}}}
    return {"invoice_payment_change": {"id": payment_id, "payload": change}}


def _write(spark, folder, invoice_rows):
    records_frame(spark, invoice_rows).write.parquet(f"{folder}/invoice_records.parquet")
    for name, schema in (
        ("withdrawal_records", schemas.RECORD),
        ("destinations", schemas.DESTINATIONS),
        ("wallets", schemas.WALLETS),
    ):
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_field_profile_finds_every_path(spark):
    data = '{"a": [{"b": 1}, {"b": "x"}, null], "c": {}, "c": 2.5}'
    rows = [
        record(envelope("s", 1, None, "2026-03-01T00:00:00Z", data), 0),
        record(envelope("s", 2, None, "2026-03-02T00:00:00Z", '{"a": true}'), 1),
        record(envelope("s", 3, None, "no time", '{"a": true}'), 2),
        record(envelope("s", 4, None, data="[1]"), 3),
        record(envelope("s", 5, None, data="{broken"), 4),
        record(None, 5),
    ]
    first, second = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    assert sorted(map(tuple, field_profile(records_frame(spark, rows)).collect())) == [
        ("a", 3, 3, "array,boolean", first, second),
        ("a[]", 1, 3, "null,object", first, first),
        ("a[].b", 1, 2, "number,string", first, first),
        ("c", 1, 2, "number,object", first, first),
    ]
    assert field_profile(records_frame(spark, [])).count() == 0


def test_transaction_references(spark, tmp_path):
    bound = {"trx": {"id": "007", "extra": {"rrn": "0012"}}}
    rows = [
        record(envelope("s", 1, [created("inv"), payment_started("1", 300), _session("1", bound)]), 0),
        record(envelope("s", 2, [_session("2", bound), _session("1", {})]), 1),
        record(envelope("lost", 1, [_session("1", bound)]), 2),
    ]
    got = transaction_references(spark, _write(spark, tmp_path, rows))
    wanted = ("event_id", "change_idx", "id", "transaction_id", "rrn", "auth_code", "amount")
    assert sorted(map(tuple, got.select(*wanted).collect())) == [
        (1, 2, "inv.1", "007", "0012", None, 300),
        (2, 1, "inv.1", None, None, None, 300),
    ]


def test_a_rule_for_payment_statuses_gives_payment_facts(spark, small_dir):
    rule = FactRule(
        path="invoice_payment_status_changed.status",
        value_type=schemas.PAYMENT_STATUS,
        columns={"own_status": lambda status: union_tag(status, schemas.PAYMENT_STATUS_ARMS)},
        condition=lambda status: union_tag(status, schemas.PAYMENT_STATUS_ARMS).isin(*PAYMENT_FACT_STATUSES),
        needs_payment_tool=True,
    )
    facts = payment_facts(spark, small_dir)
    records = spark.read.schema(schemas.RECORD).parquet(f"{small_dir}/invoice_records.parquet")
    own = [c for c in facts.columns if c not in ("key", "source_id", "event_id", "change_idx", "id", "event_time", "status")]
    got = CustomFacts(records, rule).custom_facts(*own).withColumnRenamed("own_status", "status").select(*facts.columns)
    assert facts.count() == got.count() > 0
    assert facts.exceptAll(got).isEmpty()


def test_risk_features_look_only_back(spark, tmp_path):
    reason = {"category": {"fraud": {}}}

    def payment(number, at, *statuses):
        first = [created(f"i{number}"), payment_started("1"), payment_status("1", statuses[0])]
        yield record(envelope(f"s{number}", 1, first, at), 10 * number)

    rows = [
        *payment(1, "2026-03-01T00:00:00Z", "failed"),
        *payment(2, "2026-03-02T00:00:00Z", "processed"),
        *payment(3, "2026-03-02T00:00:00.000001Z", "processed"),
        record(
            envelope("s1", 2, [chargeback_created("1", "c", reason), chargeback_status("1", "c", "accepted")], "2026-03-02T00:00:00Z"),
            11,
        ),
    ]
    got = payment_risk_features(spark, _write(spark, tmp_path, rows)).orderBy("id").drop("decided_at", "card_token", "ip", "shop_id")
    assert list(map(tuple, got.collect())) == [
        ("i1.1", 0, 0, 0, 0, 0, 0),
        ("i2.1", 1, 1, 1, 1, 0, 0),
        ("i3.1", 1, 0, 1, 1, 1, 1),
    ]


@pytest.fixture(scope="module")
def monthly(spark, tmp_path_factory):
    """Payment p is whole in March; q's route comes in April; r's first event is lost; u comes in the last month."""

    def row(source, event, changes, month, offset):
        made = record(envelope(source, event, changes), offset)
        return (*made[:-1], dt.datetime(2026, month, 5))

    start = [created("i"), payment_started("1")]
    rows = [
        row("p", 1, [*start, payment_status("1", "captured")], 3, 0),
        row("p", 2, [route_changed("1", 9)], 4, 1),
        row("q", 1, start, 3, 2),
        row("q", 3, [payment_status("1", "captured")], 3, 3),
        row("q", 2, [route_changed("1", 7)], 4, 4),
        row("r", 2, [*start, payment_status("1", "failed")], 4, 5),
        row("u", 2, [*start, payment_status("1", "processed")], 6, 6),
    ]
    return monthly_log_load(spark, _write(spark, tmp_path_factory.mktemp("monthly"), rows))


def test_monthly_deliveries_hold_changes_for_one_delivery(monthly):
    months = [F.month("delivered_month"), F.month("loaded_month")]
    got = monthly.select("fact_kind", "source_id", "status", "provider_id", *months).orderBy("source_id")
    assert list(map(tuple, got.collect())) == [
        ("payment", "p", "captured", "UNKNOWN", 3, 3),
        ("payment", "q", "captured", "7", 3, 4),
        ("payment", "r", "failed", "UNKNOWN", 4, 6),
        ("payment", "u", "processed", "UNKNOWN", 6, 6),
    ]

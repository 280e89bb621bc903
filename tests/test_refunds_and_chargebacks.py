"""Refunds, chargebacks and failures of one made-up invoice, with the rows that each job must return."""

from __future__ import annotations

import pytest

from payfacts.jobs import analytics, decode, facts

from tests.logs import (
    chargeback_created,
    chargeback_status,
    created,
    envelope,
    payment_started,
    payment_status,
    record,
    records_frame,
    refund_created,
    refund_status,
)

CODES = [f"c{i}" for i in range(13)]


def _nested(codes):
    return {"code": codes[0], "reason": " Declined ", **({"sub": _nested(codes[1:])} if codes[1:] else {})}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Two payments that each hold a refund with id 1; the second also has a chargeback."""
    events = [
        [created("inv-1"), payment_started("1", 1000), payment_started("2", 500)],
        [refund_created("1", "1", 300), refund_created("2", "1", 200)],
        [refund_status("2", "1", "succeeded")],
        [chargeback_created("2", "cb", {"category": {"fraud": {}}})],
        [chargeback_status("2", "cb", "accepted"), payment_status("2", "captured")],
        [payment_status("1", "failed", {"failure": {"failure": _nested(CODES)}})],
        [payment_status("1", "failed", {"failure": {"operation_timeout": {}}})],
        [payment_status("1", "failed")],
    ]
    values = [envelope("inv-1", number, changes) for number, changes in enumerate(events, 1)]
    rows = [record(value, offset) for offset, value in enumerate([*values, values[4]])]
    folder = tmp_path_factory.mktemp("tables")
    records_frame(spark, rows).write.parquet(f"{folder}/invoice_records.parquet")
    return str(folder)


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_a_refund_belongs_to_the_first_payment_that_holds_its_id(spark, tables):
    columns = ("id", "payment_id", "amount", "status")
    assert _rows(facts.refund_facts(spark, tables), *columns) == [("inv-1.1.1", "inv-1.1", 1000, "succeeded")]
    found = facts.payment_by_refund(spark, tables)
    assert _rows(found, "change_payment_id", "refund_id", "resolved_payment_id") == [("2", "1", "1")]
    assert _rows(facts.refund_amounts(spark, tables), "payment_cost", "refund_amount") == [(1000, 300)]


def test_the_stricter_rule_keeps_a_refund_with_the_payment_it_names(spark, tables):
    found = facts.refund_facts_by_payment_id(spark, tables)
    assert _rows(found, "id", "payment_id", "amount") == [("inv-1.2.1", "inv-1.2", 500)]


def test_chargeback_facts_keep_repeats_and_default_the_code(spark, tables):
    found = facts.chargeback_facts(spark, tables)
    row = ("inv-1.2.cb", "inv-1.2", 500, "accepted", "UNKNOWN", "fraud")
    assert _rows(found, "id", "payment_id", "amount", "status", "chargeback_code", "category") == [row, row]


def test_failure_codes_are_joined_to_any_depth(spark, tables):
    assert _rows(decode.payment_errors(spark, tables), "event_id", "error_code", "error_reason") == [
        (6, ":".join(CODES), " Declined "),
        (7, "operation_timeout", None),
        (8, "unknown error", None),
    ]


def test_daily_summary_counts_a_repeated_change_once(spark, tables):
    columns = ("captured", "captured_amount", "failed", "refunds_succeeded", "chargebacks_accepted")
    assert _rows(analytics.merchant_daily_summary(spark, tables), *columns) == [(1, 500, 3, 1, 1)]

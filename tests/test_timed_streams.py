"""Timed retries against a second-by-second replay; logs in the single tests are made up."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from payfacts.sources import records as src
from payfacts.streaming.connector import read_record_stream
from payfacts.streaming.timed import (
    SHORT_HISTORY, Entity, RetryPolicy, TimedInvoiceStream, TimedWithdrawalStream, Version, read_ticks, write_tick
)

from tests.logs import (
    T0, created, envelope, payment_started, payment_status, record, records_frame
)

SECOND = 1_000_000


def payment_part(change, name):
    """``(payment id, part)`` of a payment change's payload."""
    own = change.get("invoice_payment_change") or {}
    return own.get("id"), (own.get("payload") or {}).get(name)


def plain_attempt(change, log):
    """What one attempt sees: the reason to try again, or else the amount and provider of the payment."""
    seen = [c for _, event_id, _, c in log if event_id <= change.event_id]
    invoices = [c["invoice_created"]["invoice"] for c in seen if (c.get("invoice_created") or {}).get("invoice")]
    if not invoices:
        return "invoice_not_found", None
    payments, routes, holders = {}, {}, set()
    for c in seen:
        payment_id, started = payment_part(c, "invoice_payment_started")
        if started is not None:
            payments[payment_id] = started.get("payment") or payments.get(payment_id)
        if payment_part(c, "invoice_payment_route_changed")[1]:
            routes[payment_id] = payment_part(c, "invoice_payment_route_changed")[1]["route"]["provider"]["id"]
        part = payment_part(c, f"invoice_payment_{change.kind}_change")[1] or {}
        if part.get("id") == change.sub_id and f"invoice_payment_{change.kind}_created" in (part.get("payload") or {}):
            holders.add(payment_id)
    named = change.payment_id if change.kind == "payment" else next((p for p in payments if p in holders), None)
    if not payments.get(named):
        return "payment_not_found", None
    route = routes.get(named)
    return None, (payments[named]["cost"]["amount"], "UNKNOWN" if route is None else str(route))


def plain_outcomes(changes, accepted, attempts):
    logs, outcomes = defaultdict(list), Counter()
    for c in changes:
        logs[c.source_id].append((c.received, c.event_id, c.change_idx, json.loads(c.json)))
    for log in logs.values():
        log.sort(key=lambda row: row[1:3])
    for change in accepted:
        for attempt in range(1, attempts + 1):
            now = change.received + (attempt - 1) * SECOND
            reason, found = plain_attempt(change, [row for row in logs[change.source_id] if row[0] <= now])
            if reason is None:
                break
        outcomes[change.topic, change.partition, change.offset, change.change_idx, attempt, reason, found] += 1
    return outcomes


@pytest.fixture
def replay(spark, tmp_path):
    """Runs a stream with four attempts over all records and ticks given so far."""
    policy = RetryPolicy(attempts=4, wait=dt.timedelta(seconds=2))
    write_tick(spark, f"{tmp_path}/ticks", None)

    def run(rows=(), time=None):
        records_frame(spark, list(rows)).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        if time is not None:
            write_tick(spark, f"{tmp_path}/ticks", T0 + dt.timedelta(seconds=time))
        stream = TimedInvoiceStream(f"{tmp_path}/out", policy)
        stream.start(read_record_stream(spark, f"{tmp_path}/log"), read_ticks(spark, f"{tmp_path}/ticks")).awaitTermination()
        facts = [(r.id, r.attempts) for r in stream.output(spark, "payment_facts").collect()]
        rejects = [(r.offset, r.reject_reason, r.attempts) for r in stream.output(spark, "rejects").collect()]
        return sorted(facts), sorted(rejects)

    return run


def test_waiting_changes_survive_restarts_and_end_without_new_records(replay):
    early = [
        record(envelope("i", 3, [payment_status("p", "captured")]), 10),
        record(envelope("i", 4, [payment_status("never", "captured")]), 11),
        record(b"no json", 12),
    ]
    assert replay(early) == ([], [(12, "corrupt_envelope", None)])
    late = [record(envelope("i", 1, [created("i")]), 12), record(envelope("i", 2, [payment_started("p")]), 13)]
    facts, rejects = replay(late)
    assert facts == []  # its next attempt comes at second 14
    facts, rejects = replay(time=15)
    assert (facts, len(rejects)) == ([("i.p", 3)], 1)
    facts, rejects = replay(time=18)
    assert facts == [("i.p", 3)]
    assert rejects == [(11, "payment_not_found", 4), (12, "corrupt_envelope", None)]
    # What arrives after the last attempt changes nothing.
    assert replay([record(envelope("i", 2, [payment_started("never")]), 19)], time=60) == (facts, rejects)


@pytest.mark.parametrize("table", ["invoice_records", "withdrawal_records"])
def test_a_stream_decodes_its_log_once(spark, small_dir, table):
    stream = TimedInvoiceStream("unused")
    if table == "withdrawal_records":
        stream = TimedWithdrawalStream(
            "unused", destinations=lambda: src.destinations(spark, small_dir), wallets=lambda: src.wallets(spark, small_dir)
        )
    rows, _, _ = stream.keyed_rows(getattr(src, table)(spark, small_dir))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert len([line for line in plan.splitlines() if "from_json" in line]) == 2  # the envelope and its payload


class Store:
    """Stands in for an entity's entries in the state store and counts the calls."""

    def __init__(self):
        self.values, self.calls = {}, 0

    def getValue(self, key):
        self.calls += 1
        return self.values.get(key)

    def containsKey(self, key):
        self.calls += 1
        return key in self.values

    def updateValue(self, key, value):
        self.calls += 1
        self.values[key] = value

    def get(self):
        return self.getValue(None)

    def update(self, value):
        self.updateValue(None, value)


def test_a_short_history_is_one_entry_and_a_long_one_is_read_in_parts():
    own, parts = Store(), Store()

    def add(event_ids):
        entity = Entity(own, parts, {})
        for event_id in event_ids:
            entity.add(Version(event_id, 0, "p", True, f'"{event_id}"'), "payment", f"p{event_id % 3}")
        entity.save()

    def found(event_id):
        entity = Entity(own, parts, {})
        return [v.event_id for v in entity.versions("payment", f"p{event_id % 3}")]

    add(range(6))
    assert (own.calls, parts.calls) == (2, 0)
    assert found(4) == [1, 4]
    add(range(6, SHORT_HISTORY + 6))
    add([SHORT_HISTORY + 6])
    assert sorted(found(0) + found(1) + found(2)) == list(range(SHORT_HISTORY + 7))
    assert len(parts.values) == 3 and len(own.values[None][0]) < 20

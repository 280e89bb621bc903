"""Merchant and provider reports on made-up logs: refund ratios and payment latency per provider."""

from __future__ import annotations

import datetime as dt

from payfacts.jobs.analytics import refund_ratio_by_shop

from tests.logs import (
    created,
    envelope,
    payment_started,
    payment_status,
    record,
    records_frame,
    route_changed,
)


def test_provider_latency_uses_first_final_status_and_its_route(spark, tmp_path):
    from payfacts.jobs.analytics import provider_latency

    def at(seconds):
        return (dt.datetime(2026, 4, 2, 10, 0, 0) + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S.%fZ")

    events = [
        ("inv-1", 1, [created("inv-1"), payment_started("1")], at(0)),
        ("inv-1", 2, [route_changed("1", 7, 70)], at(10)),
        ("inv-1", 3, [payment_status("1", "captured")], at(90)),
        ("inv-1", 4, [payment_status("1", "failed")], at(500)),
        ("inv-2", 1, [created("inv-2"), payment_started("1")], at(0)),
        ("inv-2", 2, [payment_status("1", "failed")], at(30)),
    ]
    rows = [record(envelope(s, e, c, created_at=t), i, key=s) for i, (s, e, c, t) in enumerate(events)]
    records_frame(spark, rows).write.parquet(str(tmp_path / "invoice_records.parquet"))
    got = {(r.provider_id, r.status): (r.payments, r.max_seconds) for r in provider_latency(spark, str(tmp_path)).collect()}
    assert got == {("7", "captured"): (1, 90), ("UNKNOWN", "failed"): (1, 30)}

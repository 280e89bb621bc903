"""Payment facts see the invoice and payment as they stood at the change."""

from __future__ import annotations

from payfacts.plans.invoice import InvoicePipeline

from tests.logs import created, envelope, payment_started, payment_status, record, records_frame, route_changed


def _pipeline(spark, events):
    rows = [record(envelope(src, eid, changes), i, key=src) for i, (src, eid, changes) in enumerate(events)]
    return InvoicePipeline(records_frame(spark, rows))


def test_status_before_route_has_unknown_provider(spark):
    p = _pipeline(
        spark,
        [
            ("inv-1", 1, [created("inv-1"), payment_started("1")]),
            ("inv-1", 2, [payment_status("1", "processed")]),
            ("inv-1", 3, [route_changed("1", 7, 70)]),
            ("inv-1", 4, [payment_status("1", "captured")]),
        ],
    )
    facts = {r.status: r for r in p.payment_facts().collect()}
    assert set(facts) == {"processed", "captured"}
    assert facts["processed"].provider_id == "UNKNOWN"
    assert facts["captured"].provider_id == "7"
    assert facts["captured"].amount == 1000
    assert p.change_rejects().count() == 0


def test_dangling_changes_are_rejected_not_dropped(spark):
    p = _pipeline(
        spark,
        [
            ("inv-1", 1, [created("inv-1"), payment_started("1")]),
            ("inv-1", 2, [payment_status("2", "captured")]),
            ("inv-9", 1, [payment_status("1", "failed", {"failure": {"code": "a", "sub": {"code": "b"}}})]),
            ("inv-1", 3, [payment_status("1", "pending")]),
        ],
    )
    assert p.payment_facts().count() == 0
    reasons = sorted(r.reject_reason for r in p.change_rejects().collect())
    assert reasons == ["invoice_not_found", "payment_not_found"]


def test_repeated_delivery_keeps_both_rows(spark):
    events = [
        ("inv-1", 1, [created("inv-1"), payment_started("1")]),
        ("inv-1", 2, [payment_status("1", "captured")]),
        ("inv-1", 2, [payment_status("1", "captured")]),
    ]
    assert _pipeline(spark, events).payment_facts().count() == 2

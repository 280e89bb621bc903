"""State lookups of accepted invoice changes: short histories in one row, long ones by windows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from payfacts.operators.lookups import RESOLVED, with_resolution
from payfacts.plans.invoice import InvoicePipeline
from tests.logs import (
    chargeback_created, chargeback_status, created, envelope, payment_started, payment_status, record, records_frame,
    refund_created, refund_status,
)


def _log(spark):
    """Made-up log: two payments that hold the same refund id, late state, a copied record and an invoice without state."""
    events = [
        ("a", 1, [created("a")]),
        ("a", 2, [payment_started("2"), payment_started("1")]),
        ("a", 3, [payment_status("1", "captured"), refund_created("1", "r", 5), refund_created("2", "r", 6)]),
        ("a", 4, [refund_status("1", "r", "succeeded")]),
        ("a", 4, [refund_status("1", "r", "succeeded")]),
        ("a", 5, [chargeback_status("1", "c", "accepted")]),
        ("a", 6, [chargeback_created("1", "c", {"code": "x", "category": {"fraud": {}}}), payment_started("1")]),
        ("a", 7, [chargeback_status("1", "c", "accepted"), payment_status("none", "failed")]),
        ("b", 1, [payment_status("1", "captured")]),
        ("b", 2, [created("b"), payment_started("1"), payment_status("1", "captured")]),
    ]
    return records_frame(spark, [record(envelope(i, n, changes), k) for k, (i, n, changes) in enumerate(events)])


@pytest.mark.parametrize("match_payment_id", [False, True])
def test_histories_of_any_length_resolve_alike(spark, match_payment_id):
    p = InvoicePipeline(_log(spark))

    def found(short_history):
        rows = with_resolution(p.accepted, p.state, match_payment_id, short_history=short_history)
        return sorted(map(str, rows.select("offset", "change_idx", *RESOLVED).collect()))

    short, mixed, long = found(64), found(3), found(0)
    assert short == mixed == long
    assert len(short) == 8


def test_refund_belongs_to_the_first_started_payment_that_holds_it(spark):
    p = InvoicePipeline(_log(spark))
    parents = [r.parent_id for r in p.enriched.where(F.col("kind") == "refund").collect()]
    assert parents == ["2", "2"]


def test_short_histories_need_no_windows(spark):
    facts = InvoicePipeline(_log(spark)).payment_facts()
    plan = facts._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and plan.count("Join") == 1

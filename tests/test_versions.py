"""Withdrawals see their destination as it stood, to the instant."""

from __future__ import annotations

import datetime as dt

from payfacts import schemas
from payfacts.jobs.payouts import payouts_after_change
from payfacts.operators.versions import version_in_force


def _at(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


def _crypto(token):
    return {"bank_card": None, "crypto_wallet": {"crypto_wallet": {"id": token, "currency": "BTC"}}, "digital_wallet": None}


def test_version_starts_at_its_instant_and_holds_until_the_next(spark):
    versions = spark.createDataFrame(
        [("d", _at(1), "old"), ("d", _at(5), "new"), ("d", _at(5), "new")], "id string, valid_from timestamp, name string"
    )
    probes = spark.createDataFrame(
        [("d", _at(1)), ("d", _at(4)), ("d", _at(5)), ("d", dt.datetime(2026, 2, 1)), ("e", _at(5)), (None, _at(5))],
        "target string, at timestamp",
    )
    found = version_in_force(probes, "target", "at", versions, "id", ["name"]).collect()
    names = {(r.target, r["at"]): r.version and r.version.name for r in found}
    assert names == {
        ("d", _at(1)): "old",
        ("d", _at(4)): "old",
        ("d", _at(5)): "new",
        ("d", dt.datetime(2026, 2, 1)): None,
        ("e", _at(5)): None,
    }


def test_only_a_switch_within_a_day_before_the_payout_counts(spark):
    versions = spark.createDataFrame(
        [
            ("d", _at(1), None, _crypto("a")),
            ("d", _at(3), "saved again", _crypto("a")),
            ("d", _at(5), None, _crypto("b")),
            ("d", _at(8), None, None),
        ],
        schemas.DESTINATION_VERSIONS,
    )
    payouts = spark.createDataFrame(
        [("first", "d", _at(1)), ("same", "d", _at(3)), ("day", "d", _at(6)), ("late", "d", _at(6, 1)), ("none", "d", _at(8))],
        "source_id string, destination_id string, paid_at timestamp",
    )
    got = {r.source_id: (r.changed_at, r.old_target, r.new_target) for r in payouts_after_change(payouts, versions).collect()}
    assert got == {"day": (_at(5), "a", "b"), "none": (_at(8), "b", None)}

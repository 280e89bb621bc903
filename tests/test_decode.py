"""Record decoding: bad records are quarantined with a reason, good ones decode."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from payfacts.jobs import decode
from payfacts.plans.invoice import InvoicePipeline
from payfacts.sources.records import decode_invoice_log

from tests.logs import created, envelope, record, records_frame


def test_bad_records_get_first_reason(spark):
    # made-up records: one good, then a truncated envelope, invalid UTF-8 bytes,
    # a null value, a missing payload, a payload that is not JSON, an empty list
    good = envelope("inv-1", 1, [created("inv-1")])
    rows = [
        record(good, 0),
        record(good[:25], 1),
        record(b"\xff\xfe\x00binary", 2),
        record(None, 3),
        record(envelope("inv-2", 1, [], data=...), 4),
        record(envelope("inv-3", 1, [], data="{not json"), 5),
        record(envelope("inv-4", 1, []), 6),
        record(b'{"event": {"source_ns": "made-up", "event_id": 1, "data": "{}"}}', 7),
    ]
    decoded = decode_invoice_log(records_frame(spark, rows))
    reasons = {r.offset: r.record_reason for r in decoded.select("offset", "record_reason").collect()}
    assert reasons == {
        0: None,
        1: "corrupt_envelope",
        2: "corrupt_envelope",
        3: "corrupt_envelope",
        4: "missing_payload",
        5: "corrupt_payload",
        6: None,
        7: "corrupt_envelope",
    }


def test_pipeline_keeps_every_record_accounted_for(spark):
    rows = [record(envelope("inv-1", 1, [created("inv-1")]), 0), record(b"{", 1)]
    p = InvoicePipeline(records_frame(spark, rows))
    assert p.record_rejects().count() == 1
    assert p.decoded.where(F.col("record_reason").isNull()).count() == 1


@pytest.mark.parametrize(
    "job",
    [
        decode.failure_code_paths,
        decode.invoice_merchants,
        decode.accepted_refund_changes,
        decode.refund_errors,
        decode.payer_details,
        decode.change_routing,
        decode.invoice_changes,
        decode.accepted_chargeback_changes,
    ],
)
def test_no_filter_parses_records_again(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]

"""Builders for small made-up invoice log records used by the tests."""

from __future__ import annotations

import datetime as dt
import json

from payfacts import schemas

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def envelope(source_id, event_id, changes, created_at="2026-03-01T12:00:00.123456Z", data=None):
    """The JSON bytes of an invoice log envelope holding ``changes``."""
    payload = json.dumps({"invoice_changes": changes}) if data is None else data
    event = {"source_ns": "made-up", "source_id": source_id, "event_id": event_id, "created_at": created_at}
    if payload is not ...:
        event["data"] = payload
    return json.dumps({"event": event}).encode()


def record(value, offset, key="k", partition=0):
    return (key, value, "invoice-log", partition, offset, T0 + dt.timedelta(seconds=offset))


def records_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.RECORD)


def created(invoice_id, owner="party-1", shop="shop-1"):
    return {"invoice_created": {"invoice": {"id": invoice_id, "owner_id": owner, "shop_id": shop}}}


def payment_started(payment_id, amount=1000, currency="RUB"):
    card = {"bank_card": {"token": "tok-1", "payment_system": {"id": "visa"}, "bin": "411111", "last_digits": "1111"}}
    payer = {
        "payment_resource": {
            "resource": {"payment_tool": card, "client_info": {"ip_address": "10.0.0.1", "fingerprint": "fp-1"}},
            "contact_info": {"email": "buyer@example.test"},
        }
    }
    payment = {"id": payment_id, "cost": {"amount": amount, "currency": {"symbolic_code": currency}}, "payer": payer}
    return {"invoice_payment_change": {"id": payment_id, "payload": {"invoice_payment_started": {"payment": payment}}}}


def route_changed(payment_id, provider=7, terminal=70):
    route = {"provider": {"id": provider}, "terminal": {"id": terminal}}
    return {"invoice_payment_change": {"id": payment_id, "payload": {"invoice_payment_route_changed": {"route": route}}}}


def payment_status(payment_id, status, body=None):
    payload = {"invoice_payment_status_changed": {"status": {status: body or {}}}}
    return {"invoice_payment_change": {"id": payment_id, "payload": payload}}


def refund_created(payment_id, refund_id, amount, currency="RUB"):
    refund = {"id": refund_id, "cash": {"amount": amount, "currency": {"symbolic_code": currency}}}
    change = {"id": refund_id, "payload": {"invoice_payment_refund_created": {"refund": refund}}}
    return {"invoice_payment_change": {"id": payment_id, "payload": {"invoice_payment_refund_change": change}}}


def refund_status(payment_id, refund_id, status):
    change = {"id": refund_id, "payload": {"invoice_payment_refund_status_changed": {"status": {status: {}}}}}
    return {"invoice_payment_change": {"id": payment_id, "payload": {"invoice_payment_refund_change": change}}}


def chargeback_created(payment_id, chargeback_id, reason):
    chargeback = {"id": chargeback_id, "reason": reason}
    change = {"id": chargeback_id, "payload": {"invoice_payment_chargeback_created": {"chargeback": chargeback}}}
    return {"invoice_payment_change": {"id": payment_id, "payload": {"invoice_payment_chargeback_change": change}}}


def chargeback_status(payment_id, chargeback_id, status):
    change = {"id": chargeback_id, "payload": {"invoice_payment_chargeback_status_changed": {"status": {status: {}}}}}
    return {"invoice_payment_change": {"id": payment_id, "payload": {"invoice_payment_chargeback_change": change}}}

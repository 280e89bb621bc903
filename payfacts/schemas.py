"""Declared schemas for the raw logs, their payloads and the dimension tables.

Nothing is ever inferred: every decode step names its schema here.

Conventions:

* A tagged union is a struct whose arms are nullable; exactly one arm is set.
* Empty arms such as ``processed: {}`` are declared as ``string``. ``from_json``
  keeps a nested object as its raw JSON text when the field is a string, so a
  set empty arm reads as ``"{}"`` and an absent one as null.
* A failure nests without a depth limit. Only its top level is typed; ``sub``
  stays raw JSON text so the code path can be walked to any depth
  (see :mod:`payfacts.functions.failures`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CORRUPT = "_corrupt_record"


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S = StringType()
UNIT = S  # an empty arm, kept as raw "{}" text

CURRENCY = _s(("symbolic_code", S))
CASH = _s(("amount", LongType()), ("currency", CURRENCY))

# Top level of a failure; deeper levels stay raw JSON in `sub`.
FAILURE = _s(("code", S), ("reason", S), ("sub", S))
# Payment and refund `failed` arm: a failure or an operation timeout.
FAILED = _s(("failure", _s(("failure", FAILURE), ("operation_timeout", UNIT))))

CARD = _s(
    ("token", S),
    ("payment_system", _s(("id", S))),
    ("bin", S),
    ("last_digits", S),
    ("issuer_country", S),
    ("bank_name", S),
    ("category", S),
    ("token_provider", S),
)
TOOL = _s(("bank_card", CARD), ("other", _s(("kind", S))))
CONTACT = _s(("email", S), ("phone_number", S))
CLIENT_INFO = _s(("ip_address", S), ("fingerprint", S))
PAYER = _s(
    (
        "payment_resource",
        _s(
            ("resource", _s(("payment_tool", TOOL), ("client_info", CLIENT_INFO))),
            ("contact_info", CONTACT),
        ),
    ),
    ("customer", _s(("payment_tool", TOOL), ("contact_info", CONTACT))),
    ("recurrent", _s(("payment_tool", TOOL))),
)
ROUTE = _s(("provider", _s(("id", IntegerType()))), ("terminal", _s(("id", IntegerType()))))
INVOICE = _s(("id", S), ("owner_id", S), ("shop_id", S))
PAYMENT = _s(("id", S), ("cost", CASH), ("payer", PAYER))
REFUND = _s(("id", S), ("cash", CASH), ("reason", S))
CHARGEBACK_REASON = _s(("code", S), ("category", _s(("fraud", UNIT), ("other", UNIT))))
CHARGEBACK = _s(("id", S), ("body", CASH), ("reason", CHARGEBACK_REASON))

# Status arms, in the order union tags are tested.
PAYMENT_STATUS_ARMS = ("pending", "processed", "captured", "cancelled", "refunded", "charged_back", "failed")
REFUND_STATUS_ARMS = ("pending", "succeeded", "failed")
CHARGEBACK_STATUS_ARMS = ("pending", "accepted", "rejected", "cancelled")
WITHDRAWAL_STATUS_ARMS = ("pending", "succeeded", "failed")

PAYMENT_STATUS = _s(*[(a, FAILED if a == "failed" else UNIT) for a in PAYMENT_STATUS_ARMS])
REFUND_STATUS = _s(*[(a, FAILED if a == "failed" else UNIT) for a in REFUND_STATUS_ARMS])
CHARGEBACK_STATUS = _s(*[(a, UNIT) for a in CHARGEBACK_STATUS_ARMS])

REFUND_CHANGE = _s(
    ("id", S),
    (
        "payload",
        _s(
            ("invoice_payment_refund_created", _s(("refund", REFUND))),
            ("invoice_payment_refund_status_changed", _s(("status", REFUND_STATUS))),
        ),
    ),
)
CHARGEBACK_CHANGE = _s(
    ("id", S),
    (
        "payload",
        _s(
            ("invoice_payment_chargeback_created", _s(("chargeback", CHARGEBACK))),
            ("invoice_payment_chargeback_status_changed", _s(("status", CHARGEBACK_STATUS))),
        ),
    ),
)

# Payment payload arms, in tag order.
PAYMENT_PAYLOAD_ARMS = (
    "invoice_payment_started",
    "invoice_payment_route_changed",
    "invoice_payment_status_changed",
    "invoice_payment_session_change",
    "invoice_payment_refund_change",
    "invoice_payment_chargeback_change",
)
PAYMENT_PAYLOAD = _s(
    ("invoice_payment_started", _s(("payment", PAYMENT))),
    ("invoice_payment_route_changed", _s(("route", ROUTE))),
    ("invoice_payment_status_changed", _s(("status", PAYMENT_STATUS))),
    ("invoice_payment_session_change", S),
    ("invoice_payment_refund_change", REFUND_CHANGE),
    ("invoice_payment_chargeback_change", CHARGEBACK_CHANGE),
)

INVOICE_CHANGE_ARMS = ("invoice_created", "invoice_status_changed", "invoice_payment_change")
INVOICE_CHANGE = _s(
    ("invoice_created", _s(("invoice", INVOICE))),
    ("invoice_status_changed", S),
    ("invoice_payment_change", _s(("id", S), ("payload", PAYMENT_PAYLOAD))),
)
INVOICE_PAYLOAD = _s(("invoice_changes", ArrayType(INVOICE_CHANGE)), (CORRUPT, S))


def with_field(struct: StructType, path: Sequence[str], dtype: DataType) -> StructType:
    """``struct`` with ``dtype`` at ``path``; what is missing or kept as text on the way becomes a struct."""
    name, *rest = path
    if rest:
        inner = struct[name].dataType if name in struct.names else None
        dtype = with_field(inner if isinstance(inner, StructType) else StructType(), rest, dtype)
    return StructType([*(f for f in struct if f.name != name), StructField(name, dtype, True)])


def invoice_payload_with(path: Sequence[str], dtype: DataType) -> StructType:
    """The invoice payload with ``dtype`` declared at ``path`` inside a payment change's payload."""
    change = with_field(INVOICE_CHANGE, ("invoice_payment_change", "payload", *path), dtype)
    return with_field(INVOICE_PAYLOAD, ("invoice_changes",), ArrayType(change))


WITHDRAWAL_CHANGE_ARMS = ("created", "route", "status_changed", "transfer", "limit_check")
WITHDRAWAL_STATUS = _s(("pending", UNIT), ("succeeded", UNIT), ("failed", _s(("failure", FAILURE))))
WITHDRAWAL_CHANGE = _s(
    ("created", _s(("body", CASH), ("wallet_id", S), ("destination_id", S))),
    ("route", _s(("provider_id", IntegerType()), ("terminal_id", IntegerType()))),
    ("status_changed", _s(("status", WITHDRAWAL_STATUS))),
    ("transfer", S),
    ("limit_check", S),
)
WITHDRAWAL_PAYLOAD = _s(("occured_at", S), ("change", WITHDRAWAL_CHANGE), (CORRUPT, S))

ENVELOPE = _s(
    (
        "event",
        _s(
            ("source_ns", S),
            ("source_id", S),
            ("event_id", LongType()),
            ("created_at", S),
            ("data", S),
        ),
    ),
    (CORRUPT, S),
)

# A log record as landed from the broker.
RECORD = _s(
    ("key", S),
    ("value", BinaryType()),
    ("topic", S),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
)

DESTINATION_CARD = _s(
    ("token", S),
    ("payment_system", _s(("id", S))),
    ("bin", S),
    ("masked_pan", S),
    ("issuer_country", S),
    ("bank_name", S),
    ("category", S),
    ("card_type", S),
    ("cardholder_name", S),
)
DESTINATION_RESOURCE = _s(
    ("bank_card", _s(("bank_card", DESTINATION_CARD))),
    ("crypto_wallet", _s(("crypto_wallet", _s(("id", S), ("currency", S))))),
    (
        "digital_wallet",
        _s(("digital_wallet", _s(("id", S), ("data", _s(("webmoney", _s(("_unit", BooleanType())))))))),
    ),
)
DESTINATIONS = _s(("destination_id", S), ("identity_id", S), ("resource", DESTINATION_RESOURCE))
ACCOUNT = _s(("id", S), ("identity", S), ("currency", CURRENCY))
WALLETS = _s(("wallet_id", S), ("account", ACCOUNT), ("name", S))
DESTINATION_VERSIONS = _s(
    ("destination_id", S), ("valid_from", TimestampType()), ("identity_id", S), ("resource", DESTINATION_RESOURCE)
)
WALLET_VERSIONS = _s(("wallet_id", S), ("valid_from", TimestampType()), ("account", ACCOUNT), ("name", S))

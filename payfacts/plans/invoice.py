"""Invoice log to payment, refund and chargeback facts (and the invoice rejects table).

Plan: decode and explode the log (narrow), keep the accepted status changes,
resolve their distinct identities against the as-of invoice state
(:mod:`payfacts.operators.lookups`), join the resolution back once and project
each fact kind. Every accepted change ends in exactly one fact output or in the
rejects table, with the first reason that applies:

``invoice_not_found`` > ``payment_not_found`` > ``unknown_payment_tool``
(payments only) > ``incomplete_state`` (a chargeback without a reason).

Refund and chargeback facts carry the **whole parent payment's** cost, not the
refund's or chargeback's own amount; summing partial refunds from these facts
overstates them (see the ``refund_amounts`` job for the refund's own cash).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payfacts.functions.failures import invoice_error
from payfacts.functions.payer import CLIENT_COLUMNS, TOOL_COLUMNS, payer_columns, payment_tool, provider_columns
from payfacts.functions.unions import composite_id, union_tag
from payfacts.operators.asof import DEFAULT_BLOCK_SIZE
from payfacts.operators.changes import (
    CHARGEBACK,
    CHARGEBACK_FACT_STATUSES,
    PAYMENT,
    PAYMENT_FACT_STATUSES,
    PAYMENT_STATUS,
    REFUND,
    REFUND_FACT_STATUSES,
    REFUND_STATUS,
    accepted_invoice_changes,
    explode_invoice_changes,
)
from payfacts.operators.lookups import change_identities, resolve_changes, with_resolution
from payfacts.operators.state import InvoiceStateChanges, alters_state, invoice_state_changes
from payfacts.schemas import INVOICE_PAYLOAD
from payfacts.session import store
from payfacts.sources.records import (
    QUARANTINE,
    RECORD_COLUMNS,
    ValueDecoder,
    apply_corrupt_policy,
    decode_invoice_log,
    spread_for_decode,
    utf8_text,
)

INVOICE_NOT_FOUND = "invoice_not_found"
PAYMENT_NOT_FOUND = "payment_not_found"
UNKNOWN_PAYMENT_TOOL = "unknown_payment_tool"
INCOMPLETE_STATE = "incomplete_state"
UNKNOWN_CODE = "UNKNOWN"

LINEAGE = ("key", "source_id", "event_id", "change_idx")
_SHARED = (
    "event_time",
    "status",
    "amount",
    "currency",
    "party_id",
    "shop_id",
    *TOOL_COLUMNS,
    *CLIENT_COLUMNS,
    "payer_type",
)
PAYMENT_FACT_COLUMNS = (
    *LINEAGE,
    "id",
    *_SHARED,
    "mobile",
    "recurrent",
    "provider_id",
    "terminal_id",
    "country",
    "error_code",
    "error_reason",
)
REFUND_FACT_COLUMNS = (
    *LINEAGE,
    "id",
    "payment_id",
    *_SHARED,
    "provider_id",
    "terminal_id",
    "country",
    "error_code",
    "error_reason",
)
CHARGEBACK_FACT_COLUMNS = (
    *LINEAGE,
    "id",
    "payment_id",
    *_SHARED,
    "provider_id",
    "terminal_id",
    "country",
    "chargeback_code",
    "category",
)
FACT_COLUMNS = {PAYMENT: PAYMENT_FACT_COLUMNS, REFUND: REFUND_FACT_COLUMNS, CHARGEBACK: CHARGEBACK_FACT_COLUMNS}
REJECT_COLUMNS = ("topic", "partition", "offset", "key", "source_id", "event_id", "change_idx", "kind", "reject_reason")
# What the fact columns are made from.
STATE_COLUMNS = ("change", "invoice", "payment", "route", "sub_created")


def reject_reason(kind: Column | None = None) -> Column:
    """First reason that keeps a resolved change from becoming a fact, or null."""
    kind = F.col("kind") if kind is None else kind
    return (
        F.when(F.col("invoice").isNull(), F.lit(INVOICE_NOT_FOUND))
        .when(F.col("parent_id").isNull(), F.lit(PAYMENT_NOT_FOUND))
        .when((kind == PAYMENT) & payment_tool(F.col("payment.payer")).isNull(), F.lit(UNKNOWN_PAYMENT_TOOL))
        .when((kind == CHARGEBACK) & F.col("sub_created.reason").isNull(), F.lit(INCOMPLETE_STATE))
    )


def fact_columns(df: DataFrame) -> DataFrame:
    """Add every fact column (for all three kinds) to resolved change rows."""
    invoice_id = F.col("invoice.id")
    payment_fact_id = composite_id(invoice_id, F.col("parent_id"))
    payer = payer_columns(F.col("payment.payer"))
    provider = provider_columns(F.col("route"), F.col("payment.payer"))
    error = F.when(F.col("kind") == PAYMENT, invoice_error(F.col(f"{PAYMENT_STATUS}.status"))).when(
        F.col("kind") == REFUND, invoice_error(F.col(f"{REFUND_STATUS}.status"))
    )
    reason = F.col("sub_created.reason")
    cols = {
        "id": F.when(F.col("kind") == PAYMENT, payment_fact_id).otherwise(
            composite_id(invoice_id, F.col("parent_id"), F.col("sub_id"))
        ),
        "fact_payment_id": payment_fact_id,
        "event_time": F.col("created_at"),
        "amount": F.col("payment.cost.amount"),
        "currency": F.col("payment.cost.currency.symbolic_code"),
        "party_id": F.col("invoice.owner_id"),
        "shop_id": F.col("invoice.shop_id"),
        **payer,
        **provider,
        "error_code": error["error_code"],
        "error_reason": error["error_reason"],
        "chargeback_code": F.when(reason.isNotNull(), F.coalesce(reason["code"], F.lit(UNKNOWN_CODE))),
        "category": union_tag(reason["category"], ("fraud", "other")),
        "reject_reason": reject_reason(),
    }
    return df.withColumns(cols)


def record_rejects_of(decoded: DataFrame) -> DataFrame:
    """Record-level rows of the invoice rejects table (change columns null)."""
    return decoded.where(F.col("record_reason").isNotNull()).select(
        *RECORD_COLUMNS,
        "source_id",
        "event_id",
        F.lit(None).cast("int").alias("change_idx"),
        F.lit(None).cast("string").alias("kind"),
        F.col("record_reason").alias("reject_reason"),
    )


@dataclass
class InvoicePipeline:
    """The invoice dataflow over one batch of records; each frame is lazy.

    ``wanted`` is stored once (when the session names a checkpoint folder), so all
    outputs share one JSON decode and none of them reads the many changes that no
    fact needs; ``share_enriched`` does the same for the resolved changes.
    ``decoded`` and ``changes`` hold the whole log, for jobs that ask for it.
    """

    records: DataFrame
    value_decoder: ValueDecoder = utf8_text
    match_payment_id: bool = False
    block_size: int = DEFAULT_BLOCK_SIZE
    payment_statuses: tuple[str, ...] = PAYMENT_FACT_STATUSES
    refund_statuses: tuple[str, ...] = REFUND_FACT_STATUSES
    chargeback_statuses: tuple[str, ...] = CHARGEBACK_FACT_STATUSES
    materialize: bool = True
    share_enriched: bool = False
    on_corrupt: str = QUARANTINE
    payload_schema: StructType = INVOICE_PAYLOAD

    def _decode(self) -> DataFrame:
        records = spread_for_decode(self.records)
        decoded = decode_invoice_log(records, self.value_decoder, self.payload_schema).drop("value", "data")
        return apply_corrupt_policy(decoded, self.on_corrupt)

    @cached_property
    def decoded(self) -> DataFrame:
        return store(self._decode()) if self.materialize else self._decode()

    def is_wanted(self) -> Column:
        """Whether facts can come from a change, beside those that alter state."""
        return F.col("kind").isNotNull()

    @cached_property
    def wanted(self) -> DataFrame:
        """What facts and rejects are made from: changes that set a status or alter state, and unreadable records."""
        changes = explode_invoice_changes(self._decode(), keep_unreadable=True)
        wanted = changes.where(F.col("record_reason").isNotNull() | alters_state() | self.is_wanted())
        return store(wanted) if self.materialize else wanted

    @cached_property
    def max_event_id(self) -> int:
        """Largest event id of the changes that the lookups read.

        Lets the as-of lookups leave out their cross-block branch when no
        entity's history is longer than one block.
        """
        value = self.wanted.agg(F.max("event_id")).first()[0]
        return int(value) if value is not None else 0

    @cached_property
    def changes(self) -> DataFrame:
        return explode_invoice_changes(self.decoded)

    @cached_property
    def state(self) -> InvoiceStateChanges:
        return invoice_state_changes(self.wanted, store=self.materialize)

    @cached_property
    def accepted(self) -> DataFrame:
        return accepted_invoice_changes(
            self.wanted.drop("record_reason"), self.payment_statuses, self.refund_statuses, self.chargeback_statuses
        )

    @cached_property
    def resolved(self) -> DataFrame:
        """Distinct change identities with their as-of state."""
        return resolve_changes(
            change_identities(self.accepted),
            self.state,
            self.match_payment_id,
            self.block_size,
            self.max_event_id,
        )

    @cached_property
    def enriched(self) -> DataFrame:
        """Accepted change rows (repeats kept) with state, fact columns and reject reason.

        With ``share_enriched`` the frame is stored without the state itself, so
        jobs writing several outputs (three fact kinds and rejects) resolve it once.
        """
        enriched = fact_columns(
            with_resolution(self.accepted, self.state, self.match_payment_id, self.block_size, self.max_event_id)
        )
        return store(enriched.drop(*STATE_COLUMNS)) if self.share_enriched else enriched

    def facts(self, kind: str, *also: str) -> DataFrame:
        """Fact rows of one kind, in the declared column order, then the record columns ``also``."""
        cols = [F.col("fact_payment_id").alias("payment_id") if c == "payment_id" else c for c in FACT_COLUMNS[kind]]
        return self.enriched.where((F.col("kind") == kind) & F.col("reject_reason").isNull()).select(*cols, *also)

    def payment_facts(self) -> DataFrame:
        return self.facts(PAYMENT)

    def refund_facts(self) -> DataFrame:
        return self.facts(REFUND)

    def chargeback_facts(self) -> DataFrame:
        return self.facts(CHARGEBACK)

    def change_rejects(self) -> DataFrame:
        return self.enriched.where(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)

    def record_rejects(self) -> DataFrame:
        return record_rejects_of(self.wanted)

    def rejects(self) -> DataFrame:
        """Record-level and change-level rejects in one table."""
        return self.record_rejects().unionByName(self.change_rejects())

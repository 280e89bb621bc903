"""Versioned entity state rebuilt from the logs.

The facts need each invoice or withdrawal *as it stood* when a status changed.
The log carries the state-changing events, so state at version ``V`` is the
effect of every state change of that entity with ``event_id <= V``:

* invoice: ``invoice_created`` (merchant), ``invoice_payment_started`` (cost,
  payer), ``invoice_payment_route_changed``, refund and chargeback creation;
* withdrawal: ``created`` (body, wallet, destination) and ``route``.

The fact jobs never materialise whole states; they look up just the pieces they
need with :func:`payfacts.operators.asof.asof`. The ``*_state_history`` jobs here
expose the full versioned state as a table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payfacts.operators.asof import DEFAULT_BLOCK_SIZE, asof
from payfacts.operators.changes import PAYLOAD, PC, REFUND_CHANGE, CHARGEBACK_CHANGE
from payfacts.session import store as write_once

POS = ("event_id", "change_idx")


def position() -> F.Column:
    """A change's position in its entity's log: (event_id, change_idx)."""
    return F.struct(F.col("event_id"), F.col("change_idx"))


@dataclass(frozen=True)
class InvoiceStateChanges:
    """The invoice changes that alter state, one frame per kind."""

    created: DataFrame  # source_id, event_id, change_idx, invoice
    starts: DataFrame  # source_id, event_id, change_idx, payment_id, payment
    routes: DataFrame  # source_id, event_id, change_idx, payment_id, route
    refunds: DataFrame  # source_id, event_id, change_idx, payment_id, sub_id, refund
    chargebacks: DataFrame  # source_id, event_id, change_idx, payment_id, sub_id, chargeback
    rows: DataFrame  # all of them, with the kinds side by side

    def all_positions(self) -> DataFrame:
        """(source_id, event_id, change_idx) of every state change."""
        cols = ["source_id", "event_id", "change_idx"]
        return (
            self.created.select(*cols)
            .unionByName(self.starts.select(*cols))
            .unionByName(self.routes.select(*cols))
            .unionByName(self.refunds.select(*cols))
            .unionByName(self.chargebacks.select(*cols))
        )

    def first_starts(self) -> DataFrame:
        """Each started payment's first start and its 0-based position in the invoice."""
        first = self.starts.groupBy("source_id", "payment_id").agg(F.min(position()).alias("first_start"))
        order = Window.partitionBy("source_id").orderBy("first_start", "payment_id")
        return first.withColumn("payment_idx", (F.row_number().over(order) - 1).cast("int"))


def _state_parts() -> dict[str, Column]:
    """What an exploded invoice change holds of each kind of state change."""
    payload = F.col(PAYLOAD)
    return {
        "created": F.col("change.invoice_created"),
        "started": payload["invoice_payment_started"],
        "routed": payload["invoice_payment_route_changed"],
        "refunded": F.col(f"{REFUND_CHANGE}.payload.invoice_payment_refund_created"),
        "charged": F.col(f"{CHARGEBACK_CHANGE}.payload.invoice_payment_chargeback_created"),
    }


def alters_state() -> Column:
    """Whether an exploded invoice change alters the invoice's state."""
    return reduce(Column.__or__, [part.isNotNull() for part in _state_parts().values()])


def invoice_state_changes(changes: DataFrame, store: bool = True) -> InvoiceStateChanges:
    """Split exploded invoice changes into the state-changing kinds.

    The lookups read these frames many times over. With ``store``, what they can
    ask for is stored once, so that none of them explodes the whole log again.
    """
    parts = _state_parts()
    states = changes.where(alters_state()).select(
        "source_id",
        *POS,
        F.col(f"{PC}.id").alias("payment_id"),
        F.col(f"{REFUND_CHANGE}.id").alias("refund_id"),
        F.col(f"{CHARGEBACK_CHANGE}.id").alias("chargeback_id"),
        *[part.alias(name) for name, part in parts.items()],
    )
    return split_state_changes(write_once(states) if store else states)


def split_state_changes(states: DataFrame) -> InvoiceStateChanges:
    """The kinds of state change in ``states``, the rows of :class:`InvoiceStateChanges`."""
    base = ["source_id", "event_id", "change_idx"]

    def having(part: str, *columns: str | Column) -> DataFrame:
        return states.where(F.col(part).isNotNull()).select(*base, *columns)

    return InvoiceStateChanges(
        having("created", "created.invoice"),
        having("started", "payment_id", "started.payment"),
        having("routed", "payment_id", "routed.route"),
        having("refunded", "payment_id", F.col("refund_id").alias("sub_id"), "refunded.refund"),
        having("charged", "payment_id", F.col("chargeback_id").alias("sub_id"), "charged.chargeback"),
        states,
    )


def invoice_versions(state: InvoiceStateChanges) -> DataFrame:
    """Distinct (source_id, version): every event id holding a state change."""
    return state.all_positions().select("source_id", F.col("event_id").alias("version")).distinct()


def _sub_ids_by_payment(created: DataFrame) -> DataFrame:
    """Per payment: its created sub-entity ids with their first creation, in that order."""
    first = created.groupBy("source_id", "payment_id", "sub_id").agg(F.min(position()).alias("pos"))
    return first.groupBy("source_id", "payment_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "sub_id"))).alias("subs")
    )


def _ids_at(subs: F.Column, version: F.Column) -> F.Column:
    return F.coalesce(
        F.transform(F.filter(subs, lambda s: s["pos"]["event_id"] <= version), lambda s: s["sub_id"]),
        F.array().cast("array<string>"),
    )


def invoice_state_history(changes: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Versioned invoice state: one row per (source_id, version, payment).

    A version without payments gives one row with null payment columns.
    Version-payment pairs are formed per version block, so an invoice with a
    very long history is spread over many tasks.
    """
    state = invoice_state_changes(changes)
    versions = invoice_versions(state)
    with_invoice = asof(
        versions,
        state.created,
        ["source_id"],
        "version",
        "event_id",
        {"inv": F.struct(F.col("event_id"), F.col("change_idx"), F.col("invoice"))},
        block_size=block_size,
    ).select("source_id", "version", F.col("inv.invoice").alias("invoice"))

    firsts = state.first_starts()

    def blk(c: F.Column) -> F.Column:
        return F.floor(c / F.lit(block_size)).cast("bigint")

    last_block = versions.groupBy("source_id").agg(F.max(blk(F.col("version"))).alias("last_blk"))
    spread = firsts.join(last_block, "source_id").withColumn(
        "blk", F.explode(F.sequence(F.greatest(blk(F.col("first_start.event_id")), F.lit(0)), F.col("last_blk")))
    )
    pairs = (
        versions.withColumn("blk", F.greatest(blk(F.col("version")), F.lit(0)))
        .join(spread, ["source_id", "blk"])
        .where(F.col("first_start.event_id") <= F.col("version"))
        .select("source_id", "version", "payment_id", "payment_idx")
    )
    looked_up = asof(
        pairs,
        state.starts.unionByName(state.routes, allowMissingColumns=True),
        ["source_id", "payment_id"],
        "version",
        "event_id",
        {
            "start": F.when(
                F.col("payment").isNotNull(), F.struct(F.col("event_id"), F.col("change_idx"), F.col("payment.cost"))
            ),
            "route_at": F.when(
                F.col("route").isNotNull(), F.struct(F.col("event_id"), F.col("change_idx"), F.col("route"))
            ),
        },
        block_size=block_size,
    )
    refunds = _sub_ids_by_payment(state.refunds).withColumnRenamed("subs", "refund_subs")
    chargebacks = _sub_ids_by_payment(state.chargebacks).withColumnRenamed("subs", "chargeback_subs")
    payments = (
        looked_up.join(refunds, ["source_id", "payment_id"], "left")
        .join(chargebacks, ["source_id", "payment_id"], "left")
        .select(
            "source_id",
            "version",
            "payment_idx",
            "payment_id",
            F.col("start.cost.amount").alias("amount"),
            F.col("start.cost.currency.symbolic_code").alias("currency"),
            F.col("route_at.route.provider.id").alias("provider_id"),
            F.col("route_at.route.terminal.id").alias("terminal_id"),
            _ids_at(F.col("refund_subs"), F.col("version")).alias("refund_ids"),
            _ids_at(F.col("chargeback_subs"), F.col("version")).alias("chargeback_ids"),
        )
    )
    empty = versions.join(pairs.select("source_id", "version").distinct(), ["source_id", "version"], "left_anti")
    rows = payments.unionByName(empty, allowMissingColumns=True)
    return rows.join(with_invoice, ["source_id", "version"]).select(
        "source_id",
        "version",
        F.col("invoice.id").alias("invoice_id"),
        F.col("invoice.owner_id").alias("party_id"),
        F.col("invoice.shop_id").alias("shop_id"),
        "payment_idx",
        "payment_id",
        "amount",
        "currency",
        "provider_id",
        "terminal_id",
        F.when(F.col("payment_id").isNotNull(), F.col("refund_ids")).alias("refund_ids"),
        F.when(F.col("payment_id").isNotNull(), F.col("chargeback_ids")).alias("chargeback_ids"),
    )


def withdrawal_state_changes(wchanges: DataFrame) -> DataFrame:
    """Withdrawal changes that alter state: ``created`` and ``route``."""
    return wchanges.where(F.col("change_arm").isin("created", "route"))


def withdrawal_state_values() -> dict[str, F.Column]:
    """As-of value columns for withdrawal state: latest created and latest route."""
    return {
        "created_at_v": F.when(
            F.col("change_arm") == "created",
            F.struct(F.col("event_id"), F.col("offset"), F.col("created")),
        ),
        "route_at_v": F.when(
            F.col("change_arm") == "route",
            F.struct(F.col("event_id"), F.col("offset"), F.col("route")),
        ),
    }


def withdrawal_state_history(wchanges: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Versioned withdrawal state: one row per (source_id, version)."""
    states = withdrawal_state_changes(wchanges)
    versions = states.select("source_id", F.col("event_id").alias("version")).distinct()
    return asof(
        versions, states, ["source_id"], "version", "event_id", withdrawal_state_values(), block_size=block_size
    ).select(
        "source_id",
        "version",
        F.col("created_at_v.created.body.amount").alias("amount"),
        F.col("created_at_v.created.body.currency.symbolic_code").alias("currency"),
        F.col("created_at_v.created.wallet_id").alias("wallet_id"),
        F.col("created_at_v.created.destination_id").alias("destination_id"),
        F.col("route_at_v.route.provider_id").alias("provider_id"),
        F.col("route_at_v.route.terminal_id").alias("terminal_id"),
    )

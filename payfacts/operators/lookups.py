"""Resolving accepted invoice changes against invoice state as of their event.

Nearly every invoice has a short history of state changes, however many events it
has. Such a history is gathered into one row, joined to the invoice's accepted
changes and searched there: one shuffle of each side serves all lookups.

The state of invoices with longer histories is looked up by as-of windows, on the
*distinct* change identities ``(source_id, event_id, kind, payment_id, sub_id)``:
redelivered and repeated records are collapsed map-side before any shuffle, so a
group of copies never lands in one task, and the (narrow) identities travel
through the windows instead of whole change rows. The result joins back to the
changes once.

Every lookup reads state "at or before the change's event id", i.e. at the
latest version ``<= event_id``; all changes of one envelope therefore see the
state at the end of that envelope.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payfacts.operators.asof import DEFAULT_BLOCK_SIZE, asof
from payfacts.operators.changes import CHARGEBACK, PAYMENT, REFUND
from payfacts.operators.state import InvoiceStateChanges, position, split_state_changes
from payfacts.session import store

IDENTITY = ("source_id", "event_id", "kind", "payment_id", "sub_id")
RESOLVED = ("version", "invoice", "parent_id", "payment", "route", "sub_created", "payment_idx")

# State changes of one invoice, copies included, that are searched in one row.
SHORT_HISTORY = 64


def change_identities(accepted: DataFrame) -> DataFrame:
    """Distinct identities of accepted changes: the probe set of every lookup."""
    return accepted.select(*IDENTITY).distinct()


def _parent_candidates(state: InvoiceStateChanges) -> DataFrame:
    """Payments holding each refund or chargeback id, and from when.

    A payment becomes a candidate parent for sub-entity id ``X`` once it has
    been started and ``X`` has been created under it; candidates order by the
    payment's first start (its position in the invoice's payment list).
    """
    firsts = state.first_starts().select("source_id", "payment_id", "first_start")
    created = (
        state.refunds.select("source_id", "payment_id", "sub_id", "event_id", F.lit(REFUND).alias("kind"))
        .unionByName(
            state.chargebacks.select("source_id", "payment_id", "sub_id", "event_id", F.lit(CHARGEBACK).alias("kind"))
        )
        .groupBy("source_id", "kind", "payment_id", "sub_id")
        .agg(F.min("event_id").alias("first_created"))
    )
    return created.join(firsts, ["source_id", "payment_id"]).select(
        "source_id",
        "kind",
        "sub_id",
        "payment_id",
        "first_start",
        F.greatest(F.col("first_created"), F.col("first_start.event_id")).alias("active_from"),
    )


def resolve_changes(
    identities: DataFrame,
    state: InvoiceStateChanges,
    match_payment_id: bool = False,
    block_size: int = DEFAULT_BLOCK_SIZE,
    max_seq: int | None = None,
) -> DataFrame:
    """Attach the as-of state each accepted change needs.

    Output columns, per identity: ``version`` (latest state version at or before
    the event), ``invoice`` (from the latest ``invoice_created``), ``parent_id``
    (the resolved parent payment), ``payment`` (its latest start: cost, payer),
    ``route``, ``sub_created`` (the refund or chargeback as created under the
    parent) and ``payment_idx`` (the parent's position in the invoice).

    Parent rule: a payment change names its payment. A refund or chargeback
    change resolves to the first payment (by first start) holding its id,
    whatever payment the change names, unless ``match_payment_id`` requires the
    named payment to hold it.

    ``max_seq`` bounds the event ids (see :func:`payfacts.operators.asof.asof`).
    """
    base = ["source_id", "event_id", "change_idx"]
    invoice_level = state.created.select(*base, "invoice")
    for other in (state.starts, state.routes, state.refunds, state.chargebacks):
        invoice_level = invoice_level.unionByName(other.select(*base), allowMissingColumns=True)
    with_invoice = asof(
        identities,
        invoice_level,
        ["source_id"],
        "event_id",
        "event_id",
        {
            "version": F.col("event_id"),
            "inv": F.when(F.col("invoice").isNotNull(), F.struct(position().alias("pos"), F.col("invoice"))),
        },
        block_size=block_size,
        max_seq=max_seq,
    )

    candidates = _parent_candidates(state)
    cand_keys = ["source_id", "kind", "sub_id"] + (["payment_id"] if match_payment_id else [])
    with_parent = asof(
        with_invoice,
        candidates,
        cand_keys,
        "event_id",
        "active_from",
        {"cand": F.struct(F.col("first_start"), F.col("payment_id").alias("id"))},
        agg="min",
        block_size=block_size,
        max_seq=max_seq,
    ).withColumn(
        "parent_id",
        F.when(F.col("kind") == PAYMENT, F.col("payment_id")).otherwise(F.col("cand.id")),
    )

    # Parent payment as it stood: latest start and latest route.
    payment_states = state.starts.unionByName(state.routes, allowMissingColumns=True)
    probes = with_parent.withColumnRenamed("payment_id", "change_payment_id").withColumnRenamed(
        "parent_id", "payment_id"
    )
    with_payment = asof(
        probes,
        payment_states,
        ["source_id", "payment_id"],
        "event_id",
        "event_id",
        {
            "start": F.when(F.col("payment").isNotNull(), F.struct(position().alias("pos"), F.col("payment"))),
            "route_at": F.when(F.col("route").isNotNull(), F.struct(position().alias("pos"), F.col("route"))),
        },
        block_size=block_size,
        max_seq=max_seq,
    )

    # The refund or chargeback as created under the parent.
    sub_cols = ["source_id", "event_id", "change_idx", "payment_id", "sub_id"]
    sub_states = state.refunds.select(
        *sub_cols, F.lit(REFUND).alias("kind"), F.col("refund.cash").alias("cash")
    ).unionByName(
        state.chargebacks.select(
            *sub_cols,
            F.lit(CHARGEBACK).alias("kind"),
            F.col("chargeback.body").alias("cash"),
            F.col("chargeback.reason").alias("reason"),
        ),
        allowMissingColumns=True,
    )
    with_sub = asof(
        with_payment,
        sub_states,
        ["source_id", "payment_id", "kind", "sub_id"],
        "event_id",
        "event_id",
        {"sub_created": F.struct(position().alias("pos"), F.col("cash"), F.col("reason"))},
        block_size=block_size,
        max_seq=max_seq,
    )

    firsts = state.first_starts().select("source_id", "payment_id", "payment_idx")
    resolved = with_sub.join(firsts, ["source_id", "payment_id"], "left")
    return resolved.select(
        "source_id",
        "event_id",
        "kind",
        F.col("change_payment_id").alias("payment_id"),
        "sub_id",
        "version",
        F.col("inv.invoice").alias("invoice"),
        F.when(F.col("start").isNotNull(), F.col("payment_id")).alias("parent_id"),
        F.col("start.payment").alias("payment"),
        F.col("route_at.route").alias("route"),
        "sub_created",
        F.when(F.col("start").isNotNull(), F.col("payment_idx")).alias("payment_idx"),
    )


def _history(state: InvoiceStateChanges) -> DataFrame:
    """One row per invoice: its state changes, and its payments by first start (their order in the invoice)."""
    columns = [c for c in state.rows.columns if c != "source_id"]
    gathered = state.rows.groupBy("source_id").agg(F.collect_list(F.struct(*columns)).alias("history"))
    starts = F.filter("history", lambda s: s["started"].isNotNull())

    def first_start(payment_id: Column) -> Column:
        own = F.filter(starts, lambda s: s["payment_id"].eqNullSafe(payment_id))
        return F.struct(F.array_min(F.transform(own, _position_of)).alias("first_start"), payment_id.alias("payment_id"))

    ids = F.array_distinct(F.transform(starts, lambda s: s["payment_id"]))
    return gathered.withColumn("payments", F.array_sort(F.transform(ids, first_start)))


def _position_of(change: Column) -> Column:
    return F.struct(change["event_id"].alias("event_id"), change["change_idx"].alias("change_idx"))


def _latest(changes: Column, *values: tuple[str, Callable[[Column], Column]]) -> Column:
    """Position and ``values`` of the last of ``changes``; of several at one position, the greatest."""
    return F.array_max(
        F.transform(
            changes, lambda s: F.struct(_position_of(s).alias("pos"), *[value(s).alias(name) for name, value in values])
        )
    )


def _with_value(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with ``columns``, each evaluated once per row, also when filters and later columns mention it often."""
    return df.select("*", F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))))


def _resolve_short(accepted: DataFrame, state: InvoiceStateChanges, match_payment_id: bool) -> DataFrame:
    """``accepted`` with what :func:`resolve_changes` finds, for invoices with short histories."""
    rows = accepted.join(_history(state), "source_id", "left")
    kind, named, sub_id = F.col("kind"), F.col("payment_id"), F.col("sub_id")
    rows = _with_value(rows, seen=F.filter("history", lambda s: s["event_id"] <= F.col("event_id")))

    def creates(s: Column) -> Column:
        refund = (kind == REFUND) & s["refunded"].isNotNull() & (s["refund_id"] == sub_id)
        return refund | ((kind == CHARGEBACK) & s["charged"].isNotNull() & (s["chargeback_id"] == sub_id))

    holders = F.transform(F.filter("seen", creates), lambda s: s["payment_id"])

    def holds(payment: Column) -> Column:
        held = (payment["first_start"]["event_id"] <= F.col("event_id")) & F.array_contains(
            F.col("holders"), payment["payment_id"]
        )
        return held & (payment["payment_id"] == named) if match_payment_id else held

    rows = _with_value(rows, holders=F.when(kind != PAYMENT, holders))
    parent = F.when(kind == PAYMENT, named).otherwise(F.get(F.filter("payments", holds), 0)["payment_id"])
    rows = _with_value(rows, parent=parent)
    of_parent = F.filter("seen", lambda s: s["payment_id"] == F.col("parent"))
    rows = _with_value(rows, of_parent=of_parent)

    def last(changes: str, part: str, field: str) -> Column:
        having = F.filter(changes, lambda s: s[part][field].isNotNull())
        return _latest(having, (field, lambda s: s[part][field]))[field]

    created = _latest(
        F.filter("of_parent", creates),
        ("cash", lambda s: F.when(kind == REFUND, s["refunded"]["refund"]["cash"]).otherwise(s["charged"]["chargeback"]["body"])),
        ("reason", lambda s: F.when(kind == CHARGEBACK, s["charged"]["chargeback"]["reason"])),
    )
    found = _with_value(
        rows,
        version=F.array_max(F.transform("seen", lambda s: s["event_id"])),
        invoice=last("seen", "created", "invoice"),
        payment=last("of_parent", "started", "payment"),
        route=last("of_parent", "routed", "route"),
        sub_created=created,
        place=F.array_position(F.transform("payments", lambda p: p["payment_id"]), F.col("parent")).cast("int") - 1,
    )
    started = F.col("payment").isNotNull()
    return found.withColumns(
        {"parent_id": F.when(started, F.col("parent")), "payment_idx": F.when(started, F.col("place"))}
    ).select(*[found[c] for c in accepted.columns], *RESOLVED)


def _resolve_long(accepted: DataFrame, state: InvoiceStateChanges, *options) -> DataFrame:
    a, r = accepted.alias("a"), resolve_changes(change_identities(accepted), state, *options).alias("r")
    cond = [F.col(f"a.{c}").eqNullSafe(F.col(f"r.{c}")) for c in IDENTITY]
    return a.join(r, cond, "left").select("a.*", *[F.col(f"r.{c}").alias(c) for c in RESOLVED])


def with_resolution(
    accepted: DataFrame,
    state: InvoiceStateChanges,
    match_payment_id: bool = False,
    block_size: int = DEFAULT_BLOCK_SIZE,
    max_seq: int | None = None,
    short_history: int = SHORT_HISTORY,
) -> DataFrame:
    """Accepted change rows, repeats kept, with the columns that :func:`resolve_changes` finds for them."""
    sizes = state.rows.groupBy("source_id").agg(F.count(F.lit(1)).alias("changes"))
    if (sizes.agg(F.max("changes")).first()[0] or 0) <= short_history:
        return _resolve_short(accepted, state, match_payment_id)
    long = store(sizes.where(F.col("changes") > short_history).select("source_id"))
    parts = [
        (accepted.join(long, "source_id", how), split_state_changes(state.rows.join(long, "source_id", how)))
        for how in ("left_anti", "left_semi")
    ]
    short = _resolve_short(*parts[0], match_payment_id)
    return short.unionByName(_resolve_long(*parts[1], match_payment_id, block_size, max_seq))

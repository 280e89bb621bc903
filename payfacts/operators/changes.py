"""Invoice and withdrawal change tables: explode, tag, route and accept.

Every step here is narrow (``posexplode``, ``select``, ``where``): it runs in the
same stage as the scan and decode, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payfacts import schemas
from payfacts.functions.unions import union_tag
from payfacts.sources.records import RECORD_COLUMNS

PAYMENT = "payment"
REFUND = "refund"
CHARGEBACK = "chargeback"
WITHDRAWAL = "withdrawal"

# Status sets that produce facts; parameters of the accept_* functions.
PAYMENT_FACT_STATUSES = ("processed", "captured", "failed")
REFUND_FACT_STATUSES = ("succeeded", "failed")
CHARGEBACK_FACT_STATUSES = ("accepted", "rejected", "cancelled")
WITHDRAWAL_FACT_STATUSES = ("succeeded", "failed")

PC = "change.invoice_payment_change"
PAYLOAD = f"{PC}.payload"
REFUND_CHANGE = f"{PAYLOAD}.invoice_payment_refund_change"
CHARGEBACK_CHANGE = f"{PAYLOAD}.invoice_payment_chargeback_change"
PAYMENT_STATUS = f"{PAYLOAD}.invoice_payment_status_changed"
REFUND_STATUS = f"{REFUND_CHANGE}.payload.invoice_payment_refund_status_changed"
CHARGEBACK_STATUS = f"{CHARGEBACK_CHANGE}.payload.invoice_payment_chargeback_status_changed"
REFUND_ARMS = ("invoice_payment_refund_created", "invoice_payment_refund_status_changed")
CHARGEBACK_ARMS = ("invoice_payment_chargeback_created", "invoice_payment_chargeback_status_changed")
UNDECLARED = "array<struct<change_arm: string, payment_arm: string, sub_arm: string, status: string>>"


def path_set(path: str) -> Column:
    """True when the dotted path into the row is present (not null)."""
    return F.col(path).isNotNull()


def _arms_in(change: Column, path: str) -> Column:
    """The first name in the object at ``path`` whose value is set, declared or not."""
    arms = F.try_variant_get(change, path, "map<string, variant>")
    return F.get(F.map_keys(F.map_filter(arms, lambda _, value: ~F.is_variant_null(value))), 0)


def undeclared_arms(data: Column, changes: Column) -> Column:
    """Names of what each change of a payload holds, read from its text; null if all arms are declared.

    Only payloads with an arm or status outside the declared schema are parsed
    again, as open values.
    """

    def unnamed(change: Column) -> Column:
        own = change["invoice_payment_change"]["payload"]
        refund = own["invoice_payment_refund_change"]["payload"]
        chargeback = own["invoice_payment_chargeback_change"]["payload"]
        unions = (
            (change, schemas.INVOICE_CHANGE_ARMS),
            (own, schemas.PAYMENT_PAYLOAD_ARMS),
            (refund, REFUND_ARMS),
            (chargeback, CHARGEBACK_ARMS),
            (own["invoice_payment_status_changed"]["status"], schemas.PAYMENT_STATUS_ARMS),
            (refund["invoice_payment_refund_status_changed"]["status"], schemas.REFUND_STATUS_ARMS),
            (chargeback["invoice_payment_chargeback_status_changed"]["status"], schemas.CHARGEBACK_STATUS_ARMS),
        )
        return reduce(Column.__or__, [union.isNotNull() & union_tag(union, arms).isNull() for union, arms in unions])

    def names(change: Column) -> Column:
        own = "$.invoice_payment_change.payload"
        refund, chargeback = (f"{own}.invoice_payment_{kind}_change.payload" for kind in (REFUND, CHARGEBACK))
        statuses = (
            f"{own}.invoice_payment_status_changed.status",
            f"{refund}.invoice_payment_refund_status_changed.status",
            f"{chargeback}.invoice_payment_chargeback_status_changed.status",
        )
        return F.struct(
            _arms_in(change, "$").alias("change_arm"),
            _arms_in(change, own).alias("payment_arm"),
            F.coalesce(_arms_in(change, refund), _arms_in(change, chargeback)).alias("sub_arm"),
            F.coalesce(*[_arms_in(change, path) for path in statuses]).alias("status"),
        )

    found = F.try_variant_get(F.try_parse_json(data), "$.invoice_changes", "array<variant>")
    return F.when(F.exists(changes, unnamed), F.transform(found, names).cast(UNDECLARED))


def explode_invoice_changes(decoded: DataFrame, keep_unreadable: bool = False) -> DataFrame:
    """One row per invoice change, in list order, with its envelope.

    Payloads without ``invoice_changes`` or with an empty list give no rows.
    With ``keep_unreadable``, a record that could not be decoded gives one row
    without a change, and ``record_reason`` says why.
    Adds the identifying arms: ``change_arm``, ``payment_id``, ``payment_arm``,
    ``sub_id``, ``sub_arm`` and ``status``, plus the routing ``kind``.
    """
    undeclared = F.lit(None).cast(UNDECLARED)  # without the payload's text, only declared arms have names
    if "data" in decoded.columns:
        undeclared = undeclared_arms(F.col("data"), F.col("payload.invoice_changes"))
    changes, reason = F.col("payload.invoice_changes"), []
    if keep_unreadable:
        none = F.array(F.lit(None).cast(decoded.schema["payload"].dataType["invoice_changes"].dataType.elementType))
        changes, reason = F.when(F.col("record_reason").isNotNull(), none).otherwise(changes), ["record_reason"]
    # Added before the explode, which would look for them in the whole list again for each change.
    listed = decoded.where(changes.isNotNull()).withColumn("undeclared", undeclared)
    exploded = listed.select(
        *RECORD_COLUMNS,
        "timestamp",
        "source_id",
        "event_id",
        "created_at",
        *reason,
        "undeclared",
        F.posexplode(changes).alias("change_idx", "change"),
    )
    undeclared = F.get("undeclared", F.col("change_idx"))
    pc = F.col(PC)
    payload = F.col(PAYLOAD)
    refund = F.col(REFUND_CHANGE)
    chargeback = F.col(CHARGEBACK_CHANGE)
    status = F.coalesce(
        union_tag(F.col(f"{PAYMENT_STATUS}.status"), schemas.PAYMENT_STATUS_ARMS),
        union_tag(F.col(f"{REFUND_STATUS}.status"), schemas.REFUND_STATUS_ARMS),
        union_tag(F.col(f"{CHARGEBACK_STATUS}.status"), schemas.CHARGEBACK_STATUS_ARMS),
        undeclared["status"],
    )
    kind = (
        F.when(path_set(PAYMENT_STATUS), F.lit(PAYMENT))
        .when(path_set(CHARGEBACK_STATUS), F.lit(CHARGEBACK))
        .when(path_set(REFUND_STATUS), F.lit(REFUND))
    )
    return exploded.select(
        "*",
        F.coalesce(union_tag(F.col("change"), schemas.INVOICE_CHANGE_ARMS), undeclared["change_arm"]).alias("change_arm"),
        pc["id"].alias("payment_id"),
        F.coalesce(union_tag(payload, schemas.PAYMENT_PAYLOAD_ARMS), undeclared["payment_arm"]).alias("payment_arm"),
        F.coalesce(refund["id"], chargeback["id"]).alias("sub_id"),
        F.coalesce(
            union_tag(refund["payload"], REFUND_ARMS),
            union_tag(chargeback["payload"], CHARGEBACK_ARMS),
            undeclared["sub_arm"],
        ).alias("sub_arm"),
        status.alias("status"),
        kind.alias("kind"),
    ).drop("undeclared")


def routed_changes(changes: DataFrame) -> DataFrame:
    """Changes sent to the payment, chargeback or refund branch; all others dropped.

    A change goes to the first branch whose status path is present, tested in
    the order payment, chargeback, refund.
    """
    return changes.where(F.col("kind").isNotNull())


def accept(changes: DataFrame, kind: str, statuses: Iterable[str]) -> DataFrame:
    """Routed changes of ``kind`` whose status is one of ``statuses``."""
    return changes.where((F.col("kind") == kind) & F.col("status").isin(list(statuses)))


def is_accepted(
    payment_statuses: Iterable[str] = PAYMENT_FACT_STATUSES,
    refund_statuses: Iterable[str] = REFUND_FACT_STATUSES,
    chargeback_statuses: Iterable[str] = CHARGEBACK_FACT_STATUSES,
) -> Column:
    """Whether an exploded invoice change sets a status that makes a fact."""
    return (
        ((F.col("kind") == PAYMENT) & F.col("status").isin(list(payment_statuses)))
        | ((F.col("kind") == REFUND) & F.col("status").isin(list(refund_statuses)))
        | ((F.col("kind") == CHARGEBACK) & F.col("status").isin(list(chargeback_statuses)))
    )


def accepted_invoice_changes(
    changes: DataFrame,
    payment_statuses: Iterable[str] = PAYMENT_FACT_STATUSES,
    refund_statuses: Iterable[str] = REFUND_FACT_STATUSES,
    chargeback_statuses: Iterable[str] = CHARGEBACK_FACT_STATUSES,
) -> DataFrame:
    """All accepted payment, refund and chargeback changes in one frame."""
    return changes.where(is_accepted(payment_statuses, refund_statuses, chargeback_statuses))


def withdrawal_changes(decoded: DataFrame, keep_unreadable: bool = False) -> DataFrame:
    """Decoded withdrawal records flattened to the fields the withdrawal jobs use.

    One row per record whose payload decoded; ``change_arm`` names the set arm,
    ``status`` the set arm of ``status_changed.status``. With ``keep_unreadable``,
    the other records stay too, without a change, and ``record_reason`` says why.
    """
    change = F.col("payload.change")
    created = change["created"]
    route = change["route"]
    arm = F.when(
        change.isNotNull(),
        F.coalesce(
            union_tag(change, schemas.WITHDRAWAL_CHANGE_ARMS),
            # An arm outside the declared schema: name it from the payload text.
            F.nullif(F.regexp_extract(F.col("data"), r'"change"\s*:\s*\{\s*"([^"]+)"', 1), F.lit("")),
        ),
    )
    kept = decoded if keep_unreadable else decoded.where(F.col("record_reason").isNull())
    return kept.select(
        *RECORD_COLUMNS,
        "timestamp",
        "source_id",
        "event_id",
        "created_at",
        *(["record_reason"] if keep_unreadable else []),
        F.col("payload.occured_at").alias("occured_at"),
        arm.alias("change_arm"),
        union_tag(change["status_changed"]["status"], schemas.WITHDRAWAL_STATUS_ARMS).alias("status"),
        created["wallet_id"].alias("wallet_id"),
        created["destination_id"].alias("destination_id"),
        created["body"]["amount"].alias("amount"),
        created["body"]["currency"]["symbolic_code"].alias("currency"),
        route["provider_id"].alias("provider_id"),
        route["terminal_id"].alias("terminal_id"),
        change["status_changed"]["status"].alias("status_struct"),
        created.alias("created"),
        route.alias("route"),
    )


def accepted_withdrawal_changes(
    changes: DataFrame, statuses: Iterable[str] = WITHDRAWAL_FACT_STATUSES
) -> DataFrame:
    """Withdrawal records whose change sets a final status."""
    return changes.where((F.col("change_arm") == "status_changed") & F.col("status").isin(list(statuses)))

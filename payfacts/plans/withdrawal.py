"""Withdrawal log to withdrawal facts (and the withdrawal rejects table).

Plan: decode the log (narrow), keep final status changes, look up the
withdrawal state as of each change (latest ``created`` and ``route`` at or
before its event id), then left-join the **current** destination and wallet.
The dimension joins are plain equi-joins: AQE broadcasts a dimension when its
measured size is under the broadcast threshold and otherwise splits the skewed
partitions (one wallet and one destination receive a tenth of all withdrawals).

Reject reasons, first that applies: ``withdrawal_not_found`` >
``destination_not_found`` > ``wallet_not_found`` > ``unknown_resource`` >
``incomplete_state`` (state body amount or currency, wallet account or its
currency missing).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payfacts.functions.failures import withdrawal_error
from payfacts.functions.resources import (
    ACCOUNT_COLUMNS,
    DESTINATION_COLUMNS,
    account_columns,
    destination_columns,
)
from payfacts.operators.asof import DEFAULT_BLOCK_SIZE, asof
from payfacts.operators.changes import WITHDRAWAL_FACT_STATUSES, accepted_withdrawal_changes, withdrawal_changes
from payfacts.functions.times import event_ts
from payfacts.operators.versions import version_in_force
from payfacts.operators.state import withdrawal_state_changes, withdrawal_state_values
from payfacts.session import store
from payfacts.sources.records import (
    QUARANTINE,
    RECORD_COLUMNS,
    ValueDecoder,
    apply_corrupt_policy,
    decode_withdrawal_log,
    spread_for_decode,
    utf8_text,
)

WITHDRAWAL_NOT_FOUND = "withdrawal_not_found"
DESTINATION_NOT_FOUND = "destination_not_found"
WALLET_NOT_FOUND = "wallet_not_found"
UNKNOWN_RESOURCE = "unknown_resource"
INCOMPLETE_STATE = "incomplete_state"

WITHDRAWAL_FACT_COLUMNS = (
    "key",
    "source_id",
    "event_id",
    "change_idx",
    "id",
    "event_time",
    "status",
    "amount",
    "currency",
    "provider_id",
    "terminal_id",
    "country",
    "error_code",
    "error_reason",
    *ACCOUNT_COLUMNS,
    *[c for c in DESTINATION_COLUMNS],
)
REJECT_COLUMNS = ("topic", "partition", "offset", "key", "source_id", "event_id", "reject_reason")


def lookup_withdrawal_state(
    accepted: DataFrame, wchanges: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE, max_seq: int | None = None
) -> DataFrame:
    """Accepted changes with ``version``, ``created`` (body, wallet, destination) and ``route`` as of their event."""
    probes = accepted.select("source_id", "event_id").distinct()
    states = withdrawal_state_changes(wchanges)
    values = {"version": F.col("event_id"), **withdrawal_state_values()}
    resolved = asof(probes, states, ["source_id"], "event_id", "event_id", values, block_size=block_size, max_seq=max_seq)
    return accepted.join(
        resolved.select(
            "source_id",
            "event_id",
            "version",
            F.col("created_at_v.created").alias("state_created"),
            F.col("route_at_v.route").alias("state_route"),
        ),
        ["source_id", "event_id"],
        "left",
    )


def join_dimensions(with_state: DataFrame, destinations: DataFrame, wallets: DataFrame) -> DataFrame:
    """Left-join the current destination and wallet named by the as-of state."""
    dest = destinations.select(
        F.col("destination_id").alias("_dest_id"), F.col("resource").alias("dest_resource"), F.lit(True).alias("dest_found")
    )
    wal = wallets.select(
        F.col("wallet_id").alias("_wallet_id"), F.col("account").alias("wallet_account"), F.lit(True).alias("wallet_found")
    )
    return (
        with_state.join(dest, F.col("state_created.destination_id") == F.col("_dest_id"), "left")
        .join(wal, F.col("state_created.wallet_id") == F.col("_wallet_id"), "left")
        .drop("_dest_id", "_wallet_id")
        .withColumn("dest_found", F.coalesce(F.col("dest_found"), F.lit(False)))
        .withColumn("wallet_found", F.coalesce(F.col("wallet_found"), F.lit(False)))
    )


def join_versions(with_state: DataFrame, destination_versions: DataFrame, wallet_versions: DataFrame) -> DataFrame:
    """Left-join the destination and wallet as they stood at the event, with the start of the version used."""
    timed = with_state.withColumns(
        {
            "_at": event_ts(F.col("created_at")),
            "_dest_id": F.col("state_created.destination_id"),
            "_wallet_id": F.col("state_created.wallet_id"),
        }
    )
    dest = version_in_force(timed, "_dest_id", "_at", destination_versions, "destination_id", ["resource"])
    wal = version_in_force(timed, "_wallet_id", "_at", wallet_versions, "wallet_id", ["account"])
    return (
        timed.join(dest.withColumnRenamed("version", "_dest"), ["_dest_id", "_at"], "left")
        .join(wal.withColumnRenamed("version", "_wallet"), ["_wallet_id", "_at"], "left")
        .withColumns(
            {
                "dest_resource": F.col("_dest.resource"),
                "dest_found": F.col("_dest").isNotNull(),
                "destination_valid_from": F.col("_dest.valid_from"),
                "wallet_account": F.col("_wallet.account"),
                "wallet_found": F.col("_wallet").isNotNull(),
                "wallet_valid_from": F.col("_wallet.valid_from"),
            }
        )
        .drop("_at", "_dest_id", "_wallet_id", "_dest", "_wallet")
    )


def provider_columns(route: F.Column, resource: F.Column) -> dict[str, F.Column]:
    """Withdrawal provider info: all null without a route; otherwise route ids
    as text (a missing terminal gives '0') and the destination card's country."""
    has_route = route.isNotNull()
    return {
        "provider_id": F.when(has_route, route["provider_id"].cast("string")),
        "terminal_id": F.when(has_route, F.coalesce(route["terminal_id"], F.lit(0)).cast("string")),
        "country": F.when(has_route, resource["bank_card"]["bank_card"]["issuer_country"]),
    }


def reject_reason() -> F.Column:
    created = F.col("state_created")
    dest = destination_columns(F.col("dest_resource"))
    account = F.col("wallet_account")
    return (
        F.when(created.isNull(), F.lit(WITHDRAWAL_NOT_FOUND))
        .when(created["destination_id"].isNull() | ~F.col("dest_found"), F.lit(DESTINATION_NOT_FOUND))
        .when(created["wallet_id"].isNull() | ~F.col("wallet_found"), F.lit(WALLET_NOT_FOUND))
        .when(dest["resource_type"].isNull(), F.lit(UNKNOWN_RESOURCE))
        .when(
            created["body"]["amount"].isNull()
            | created["body"]["currency"]["symbolic_code"].isNull()
            | account.isNull()
            | account["currency"]["symbolic_code"].isNull(),
            F.lit(INCOMPLETE_STATE),
        )
    )


def fact_columns(df: DataFrame) -> DataFrame:
    error = withdrawal_error(F.col("status_struct"))
    cols = {
        "change_idx": F.lit(0).cast("int"),
        "id": F.col("source_id"),
        "event_time": F.col("created_at"),
        "amount": F.col("state_created.body.amount"),
        "currency": F.col("state_created.body.currency.symbolic_code"),
        **provider_columns(F.col("state_route"), F.col("dest_resource")),
        "error_code": error["error_code"],
        "error_reason": error["error_reason"],
        **account_columns(F.col("wallet_account")),
        **destination_columns(F.col("dest_resource")),
        "reject_reason": reject_reason(),
    }
    return df.withColumns(cols)


@dataclass
class WithdrawalPipeline:
    """The withdrawal dataflow over one batch of records and the current dimensions."""

    records: DataFrame
    destinations: DataFrame
    wallets: DataFrame
    value_decoder: ValueDecoder = utf8_text
    block_size: int = DEFAULT_BLOCK_SIZE
    statuses: tuple[str, ...] = WITHDRAWAL_FACT_STATUSES
    materialize: bool = True
    on_corrupt: str = QUARANTINE

    @cached_property
    def decoded(self) -> DataFrame:
        decoded = decode_withdrawal_log(spread_for_decode(self.records), self.value_decoder).drop("value")
        decoded = apply_corrupt_policy(decoded, self.on_corrupt)
        return store(decoded) if self.materialize else decoded

    @cached_property
    def max_event_id(self) -> int:
        value = self.decoded.agg(F.max("event_id")).first()[0]
        return int(value) if value is not None else 0

    @cached_property
    def changes(self) -> DataFrame:
        return withdrawal_changes(self.decoded)

    @cached_property
    def accepted(self) -> DataFrame:
        return accepted_withdrawal_changes(self.changes, self.statuses)

    @cached_property
    def with_state(self) -> DataFrame:
        return lookup_withdrawal_state(self.accepted, self.changes, self.block_size, self.max_event_id)

    @cached_property
    def enriched(self) -> DataFrame:
        return fact_columns(join_dimensions(self.with_state, self.destinations, self.wallets))

    def facts(self, *also: str) -> DataFrame:
        return self.enriched.where(F.col("reject_reason").isNull()).select(*WITHDRAWAL_FACT_COLUMNS, *also)

    def change_rejects(self) -> DataFrame:
        return self.enriched.where(F.col("reject_reason").isNotNull()).select(*REJECT_COLUMNS)

    def record_rejects(self) -> DataFrame:
        return self.decoded.where(F.col("record_reason").isNotNull()).select(
            *RECORD_COLUMNS, "source_id", "event_id", F.col("record_reason").alias("reject_reason")
        )

    def rejects(self) -> DataFrame:
        return self.record_rejects().unionByName(self.change_rejects())

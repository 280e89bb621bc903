"""Fact streams that keep each entity's state by key and retry on time.

A record's changes go to its entity, an invoice or a withdrawal. The state store
holds what later changes can ask for: each version of the invoice, of every
payment, route, refund and chargeback. A short history is one entry, read and
written at once. A longer one has an entry for each of these, and a batch reads and
writes only the entries that its own changes name, however old the stream is.

An accepted change is tried when its record arrived, and again after each
``wait`` while its invoice, payment, withdrawal, destination or wallet is missing,
``attempts`` times in all. Attempts between which nothing arrived for the entity
cannot turn out differently; they are counted, not made. The last one settles the
change, to a fact or a reject, and later records never alter it.

Time comes from **ticks**, not from the records: a record may be of any age and
is never too late. A live stream takes one tick a second from
:func:`second_ticks`, so waiting changes end without new records; a replay writes
its own with :func:`write_tick`. Within a batch, an entity's records are taken in
the order of their timestamps.

Whether a withdrawal's destination and wallet exist is looked up when its
creation arrives, and once more when the change is settled.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from payfacts.operators.changes import (
    CHARGEBACK,
    CHARGEBACK_CHANGE,
    PAYLOAD,
    PAYMENT,
    PC,
    REFUND,
    REFUND_CHANGE,
    WITHDRAWAL_FACT_STATUSES,
    explode_invoice_changes,
    is_accepted,
    withdrawal_changes,
)
from payfacts.plans import invoice as inv
from payfacts.plans import withdrawal as wd
from payfacts.session import materialize
from payfacts.sources.records import RECORD_COLUMNS, decode_invoice_log, decode_withdrawal_log
from payfacts.streaming import steps

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Each batch saves what it changed in the store, not the store's files.
STORE_SETTINGS = {STATE_STORE: ROCKS_DB, "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}

# Versions that an entity keeps in one entry of the store; with more, each piece of state has its own.
SHORT_HISTORY = 64

# What a row does to its entity. The other slots name the state that a row sets.
CHANGE = "change"
UNREADABLE = "unreadable"

INPUT = (
    "entity string, received long, slot string, kind string, event_id long, place long, payment_id string, "
    "sub_id string, complete boolean, body string, clock timestamp"
)
SETTLED = "slot string, attempts int, change string, state string"


@dataclass(frozen=True)
class RetryPolicy:
    """How often a change is tried, and the time between two attempts."""

    attempts: int = 300
    wait: dt.timedelta = dt.timedelta(seconds=1)

    @property
    def step(self) -> int:
        return self.wait // dt.timedelta(microseconds=1)

    @property
    def longest(self) -> dt.timedelta:
        return self.wait * (self.attempts - 1)


def _sortable(value, kind: T.DataType):
    """Orders parsed values as Spark orders theirs: nulls first, structs field by field."""
    if value is None:
        return (0,)
    if isinstance(kind, T.StructType):
        return 1, tuple(_sortable(value.get(f.name), f.dataType) for f in kind.fields)
    return 1, value


@dataclass
class Version:
    """One version of a piece of state: its position in the entity's log, its payment and its JSON text."""

    event_id: int
    place: int
    payment_id: str | None
    complete: bool
    body: str | None


class Entity:
    """What is stored of one entity: its waiting changes, and its versions, read as they are asked for.

    ``own`` is the entity's single entry and ``stored`` its entries by piece of
    state, which only long histories use.
    """

    def __init__(self, own, stored, types: dict[str, T.StructType]):
        self.own, self.stored, self.types = own, stored, types
        found = own.get()
        self.before = found and found[0]
        self.waiting, short = json.loads(self.before) if found else ([], {})
        self.long = short is None
        self.read = {name: [Version(*v) for v in versions] for name, versions in (short or {}).items()}
        self.changed: set[str] = set()

    def versions(self, slot: str, *ids: str | None) -> list[Version]:
        name = json.dumps([slot, *ids])
        if name not in self.read:
            found = self.stored.getValue((name,)) if self.long and self.stored.containsKey((name,)) else None
            self.read[name] = [Version(*v) for v in json.loads(found[0])] if found else []
        return self.read[name]

    def add(self, version: Version, slot: str, *ids: str | None) -> None:
        versions = self.versions(slot, *ids)
        if version not in versions:
            versions.append(version)
            self.changed.add(json.dumps([slot, *ids]))

    def save(self) -> None:
        known = {name: [list(vars(v).values()) for v in versions] for name, versions in self.read.items() if versions}
        if not self.long and sum(map(len, known.values())) > SHORT_HISTORY:
            self.long, self.changed = True, set(known)
        if self.long:
            for name in self.changed:
                self.stored.updateValue((name,), (json.dumps(known[name]),))
        after = json.dumps([self.waiting, None if self.long else known])
        if after != self.before:
            self.own.update((after,))

    def latest(self, versions: list[Version], slot: str, event_id: int) -> Version | None:
        """The last version with a body at or before an event; of several at one position, the greatest."""
        seen = [v for v in versions if v.event_id <= event_id and v.body is not None]
        if not seen:
            return None
        last = max((v.event_id, v.place) for v in seen)
        equal = [v for v in seen if (v.event_id, v.place) == last]
        if len(equal) == 1:
            return equal[0]
        return max(equal, key=lambda v: _sortable(json.loads(v.body), self.types[slot]))


Resolve = Callable[[Entity, dict], tuple[dict[str, str | None], bool]]


def _parent(entity: Entity, change: dict) -> str | None:
    """The payment a change belongs to: for refunds and chargebacks, the first started one that holds the id."""
    if change["kind"] == PAYMENT:
        return change["payment_id"]
    if change["sub_id"] is None:
        return None
    holders = entity.versions(change["kind"], change["sub_id"])
    started = []
    for payment_id in {v.payment_id for v in holders if v.event_id <= change["event_id"]} - {None}:
        starts = [(v.event_id, v.place) for v in entity.versions("payment", payment_id) if v.event_id <= change["event_id"]]
        if starts:
            started.append((min(starts), payment_id))
    return min(started)[1] if started else None


def resolve_invoice_change(entity: Entity, change: dict) -> tuple[dict[str, str | None], bool]:
    """The invoice, parent payment, route and refund or chargeback that a change sees, as JSON texts."""
    event_id, found = change["event_id"], {}
    found["invoice"] = entity.latest(entity.versions("invoice"), "invoice", event_id)
    parent = _parent(entity, change)
    for slot in ("payment", "route"):
        found[slot] = None if parent is None else entity.latest(entity.versions(slot, parent), slot, event_id)
    if change["kind"] != PAYMENT and parent is not None:
        own = [v for v in entity.versions(change["kind"], change["sub_id"]) if v.payment_id == parent]
        found["sub_created"] = entity.latest(own, change["kind"], event_id)
    texts = {name: version and version.body for name, version in found.items()}
    texts["parent_id"] = json.dumps(parent) if found["payment"] else None
    return texts, bool(found["invoice"] and found["payment"])


def resolve_withdrawal_change(entity: Entity, change: dict) -> tuple[dict[str, str | None], bool]:
    """The withdrawal as created and its route, as a change sees them."""
    created, route = (
        entity.latest(entity.versions(slot), slot, change["event_id"]) for slot in ("state_created", "state_route")
    )
    return {
        "state_created": created and created.body,
        "state_route": route and route.body,
    }, bool(created and created.complete)


class TimedLookups(StatefulProcessor):
    """Keeps an entity's versions and its waiting changes, and settles each change once."""

    def __init__(self, resolve: Resolve, types: dict[str, T.StructType], policy: RetryPolicy):
        self.resolve, self.types, self.policy = resolve, types, policy

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.own = handle.getValueState("entity", "waiting_and_versions string")
        self.stored = handle.getMapState("versions", "slot string", "versions string")

    def close(self) -> None:
        pass

    def _keep(self, entity: Entity) -> None:
        entity.save()
        if entity.waiting:
            self.handle.registerTimer(-(-min(change["due"] for change in entity.waiting) // 1000))

    def _attempt(self, entity: Entity, until: int) -> Iterator[Row]:
        """Make the attempts due by ``until``; what has to go on stays waiting."""
        step, left = self.policy.step, []
        for change in entity.waiting:
            last = change["first"] + (self.policy.attempts - 1) * step
            while change["due"] <= until:
                state, complete = self.resolve(entity, change)
                if complete or change["due"] == last:
                    texts = ", ".join(f'"{name}": {text}' for name, text in state.items() if text is not None)
                    attempts = (change["due"] - change["first"]) // step + 1
                    yield Row(slot=CHANGE, attempts=attempts, change=change["body"], state=f"{{{texts}}}")
                    break
                change["due"] = last
            else:
                left.append(change)
        entity.waiting = left

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        own = sorted((r for r in rows if r.slot), key=lambda r: (r.received, r.slot == CHANGE))
        if not own:
            return
        if own[0].slot == UNREADABLE:
            yield from (Row(slot=UNREADABLE, attempts=0, change=r.body, state=None) for r in own)
            return
        entity = Entity(self.own, self.stored, self.types)
        step = self.policy.step
        for row in own:
            yield from self._attempt(entity, row.received - 1)
            if row.slot == CHANGE:
                asked = {name: row[name] for name in ("kind", "event_id", "payment_id", "sub_id", "body")}
                entity.waiting.append({"first": row.received, "due": row.received, **asked})
                continue
            ids = {"invoice": (), "payment": (row.payment_id,), "route": (row.payment_id,)}
            ids |= {REFUND: (row.sub_id,), CHARGEBACK: (row.sub_id,)}
            version = Version(row.event_id, row.place, row.payment_id, row.complete, row.body)
            entity.add(version, row.slot, *ids.get(row.slot, ()))
            for change in entity.waiting:  # the first attempt that sees the new version
                after = max(0, row.received - change["first"])
                change["due"] = min(change["due"], change["first"] - (-after // step) * step)
        yield from self._attempt(entity, own[-1].received)
        self._keep(entity)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        entity = Entity(self.own, self.stored, self.types)
        yield from self._attempt(entity, timerValues.getCurrentWatermarkInMs() * 1000)
        self._keep(entity)


def second_ticks(spark: SparkSession) -> DataFrame:
    """A tick a second, for a live stream."""
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).option("numPartitions", 1).load()
    return ticks.select(F.col("timestamp").alias("clock"))


def write_tick(spark: SparkSession, folder: str, time: dt.datetime | None) -> None:
    """Tell a replay that reads its ticks from ``folder`` that it is ``time``; None only makes the folder."""
    ticks = spark.createDataFrame([(time,)] if time else [], "clock timestamp")
    ticks.coalesce(1).write.mode("append").parquet(folder)


def read_ticks(spark: SparkSession, folder: str) -> DataFrame:
    return spark.readStream.schema("clock timestamp").parquet(folder)


def _row(slot: str | Column, body: Column, **also: Column) -> Column:
    values = {"payment_id": F.lit(None), "sub_id": F.lit(None), "complete": F.lit(True), **also}
    slot = F.lit(slot) if isinstance(slot, str) else slot
    return F.struct(
        slot.alias("slot"),
        values["payment_id"].cast("string").alias("payment_id"),
        values["sub_id"].cast("string").alias("sub_id"),
        values["complete"].alias("complete"),
        body.alias("body"),
    )


def _keyed(changes: DataFrame, rows: list[tuple[Column, Column]], place: str, kind: Column) -> DataFrame:
    """One row for each piece of state and each accepted change, and for each unreadable record."""
    unreadable = F.col("record_reason").isNotNull()
    record = F.struct(*RECORD_COLUMNS, "source_id", "event_id", "record_reason")
    rows = [*rows, (unreadable, _row(UNREADABLE, F.to_json(record)))]
    found = F.filter(F.array(*[F.when(when, row) for when, row in rows]), lambda row: row.isNotNull())
    return changes.select(
        # Records without an entity get a key each, so that no task receives them all.
        F.when(unreadable, F.concat_ws("/", "topic", "partition", "offset")).otherwise(F.col("source_id")).alias("entity"),
        F.unix_micros("timestamp").alias("received"),
        kind.alias("kind"),
        "event_id",
        F.col(place).cast("long").alias("place"),
        F.inline(found),
    )


INVOICE_CHANGE_COLUMNS = (
    *RECORD_COLUMNS, "source_id", "event_id", "change_idx", "created_at", "kind", "status", "payment_id", "sub_id", "change"
)
WITHDRAWAL_CHANGE_COLUMNS = (*RECORD_COLUMNS, "source_id", "event_id", "created_at", "status", "status_struct")


@dataclass
class TimedFactStream:
    """What both streams share; ``folder`` takes the outputs and the checkpoint."""

    folder: str
    policy: RetryPolicy = RetryPolicy()

    def start(self, records: DataFrame, ticks: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Start the stream, or go on from its checkpoint."""
        spark = records.sparkSession
        rows, self.change_type, self.types = self.keyed_rows(records)
        nothing = spark.createDataFrame([], INPUT)
        inputs = rows.unionByName(ticks, allowMissingColumns=True)
        inputs = inputs.select(*[F.col(f.name).cast(f.dataType) for f in nothing.schema])
        settled = (
            inputs.withWatermark("clock", "0 seconds")
            .groupBy("entity")
            .transformWithState(TimedLookups(self.resolve, self.types, self.policy), SETTLED, "Append", "EventTime")
        )
        writer = settled.writeStream.option("checkpointLocation", f"{self.folder}/_checkpoint").foreachBatch(self.write)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
        before = {name: spark.conf.get(name, None) for name in STORE_SETTINGS}
        try:
            for name, value in STORE_SETTINGS.items():
                spark.conf.set(name, value)
            return writer.start()  # the query keeps the settings it starts with
        finally:
            for name, value in before.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Write the facts and rejects of one batch; a batch that is run again replaces what it wrote."""
        settled = materialize(batch)
        changes = settled.where(F.col("slot") == CHANGE).select(
            F.from_json("change", self.change_type).alias("c"),
            F.from_json("state", self.state_type()).alias("s"),
            "attempts",
        )
        results = materialize(self.fact_columns(changes.select("c.*", "s.*", "attempts")))
        unreadable = F.from_json("change", T.StructType([*self.change_type, T.StructField("record_reason", T.StringType())]))
        unreadable = settled.where(F.col("slot") == UNREADABLE).select(unreadable.alias("c"))
        rejects = results.where(F.col("reject_reason").isNotNull()).select(*self.reject_columns, "attempts", "status")
        unreadable = unreadable.select("c.*").withColumnRenamed("record_reason", "reject_reason")
        columns = [c for c in unreadable.columns if c in rejects.columns]
        rejects = rejects.unionByName(unreadable.select(*columns), allowMissingColumns=True)
        steps.write_step(rejects, f"{self.folder}/rejects", batch_id)
        also = ["topic", "partition", "offset", "attempts"]
        for name, facts in self.facts(results.where(F.col("reject_reason").isNull()), also).items():
            steps.write_step(facts, f"{self.folder}/{name}", batch_id)

    def state_type(self) -> T.StructType:
        return T.StructType([T.StructField(name, kind) for name, kind in self.types.items()])

    def output(self, spark: SparkSession, name: str) -> DataFrame | None:
        """All rows written to one output so far; None before the first batch."""
        rows = steps.read_steps(spark, f"{self.folder}/{name}")
        return None if rows is None else rows.drop("step")


@dataclass
class TimedInvoiceStream(TimedFactStream):
    """Payment, refund and chargeback facts, and rejects, of an invoice log."""

    resolve = staticmethod(resolve_invoice_change)
    reject_columns = inv.REJECT_COLUMNS
    outputs = tuple(f"{kind}_facts" for kind in inv.FACT_COLUMNS)

    def keyed_rows(self, records: DataFrame) -> tuple[DataFrame, T.StructType, dict[str, T.DataType]]:
        changes = explode_invoice_changes(decode_invoice_log(records), keep_unreadable=True)
        payload, refund, chargeback = F.col(PAYLOAD), F.col(REFUND_CHANGE), F.col(CHARGEBACK_CHANGE)
        payment_id = F.col(f"{PC}.id")
        created = F.col("change.invoice_created")
        started, routed = payload["invoice_payment_started"], payload["invoice_payment_route_changed"]
        refunded = refund["payload"]["invoice_payment_refund_created"]
        charged = chargeback["payload"]["invoice_payment_chargeback_created"]
        of_refund = F.struct(refunded["refund"]["cash"].alias("cash"))
        of_chargeback = F.struct(
            charged["chargeback"]["body"].alias("cash"), charged["chargeback"]["reason"].alias("reason")
        )
        accepted = F.to_json(F.struct(*INVOICE_CHANGE_COLUMNS))
        rows = [
            (created.isNotNull(), _row("invoice", F.to_json(created["invoice"]))),
            (started.isNotNull(), _row("payment", F.to_json(started["payment"]), payment_id=payment_id)),
            (routed.isNotNull(), _row("route", F.to_json(routed["route"]), payment_id=payment_id)),
            (refunded.isNotNull(), _row(REFUND, F.to_json(of_refund), payment_id=payment_id, sub_id=refund["id"])),
            (charged.isNotNull(), _row(CHARGEBACK, F.to_json(of_chargeback), payment_id=payment_id, sub_id=chargeback["id"])),
            (is_accepted(), _row(CHANGE, accepted, payment_id=F.col("payment_id"), sub_id=F.col("sub_id"))),
        ]
        kinds = changes.select(
            created["invoice"].alias("invoice"),
            started["payment"].alias("payment"),
            routed["route"].alias("route"),
            of_chargeback.alias("sub_created"),
            F.lit("").alias("parent_id"),
        ).schema
        types = {f.name: f.dataType for f in kinds} | {REFUND: kinds["sub_created"].dataType, CHARGEBACK: kinds["sub_created"].dataType}
        keyed = _keyed(changes, rows, "change_idx", F.col("kind"))
        return keyed, changes.select(*INVOICE_CHANGE_COLUMNS).schema, types

    def fact_columns(self, changes: DataFrame) -> DataFrame:
        return inv.fact_columns(changes)

    def facts(self, results: DataFrame, also: list[str]) -> dict[str, DataFrame]:
        return {
            f"{kind}_facts": results.where(F.col("kind") == kind).select(
                *[F.col("fact_payment_id").alias(c) if c == "payment_id" else F.col(c) for c in columns], *also
            )
            for kind, columns in inv.FACT_COLUMNS.items()
        }


@dataclass
class TimedWithdrawalStream(TimedFactStream):
    """Withdrawal facts and rejects of a withdrawal log, with the current destinations and wallets."""

    destinations: Callable[[], DataFrame] = None
    wallets: Callable[[], DataFrame] = None

    resolve = staticmethod(resolve_withdrawal_change)
    reject_columns = wd.REJECT_COLUMNS
    outputs = ("withdrawal_facts",)

    def keyed_rows(self, records: DataFrame) -> tuple[DataFrame, T.StructType, dict[str, T.DataType]]:
        changes = withdrawal_changes(decode_withdrawal_log(records), keep_unreadable=True)
        created, route = F.col("created"), F.col("route")
        known = self.destinations().select(F.col("destination_id").alias("_destination"))
        wallets = self.wallets().select(F.col("wallet_id").alias("_wallet"))
        joined = changes.join(known, created["destination_id"] == F.col("_destination"), "left").join(
            wallets, created["wallet_id"] == F.col("_wallet"), "left"
        )
        complete = F.col("_destination").isNotNull() & F.col("_wallet").isNotNull()
        accepted = (F.col("change_arm") == "status_changed") & F.col("status").isin(list(WITHDRAWAL_FACT_STATUSES))
        rows = [
            (F.col("change_arm") == "created", _row("state_created", F.to_json(created), complete=complete)),
            (F.col("change_arm") == "route", _row("state_route", F.to_json(route))),
            (accepted, _row(CHANGE, F.to_json(F.struct(*WITHDRAWAL_CHANGE_COLUMNS)))),
        ]
        types = changes.select(created.alias("state_created"), route.alias("state_route")).schema
        keyed = _keyed(joined, rows, "offset", F.lit("withdrawal"))
        return keyed, changes.select(*WITHDRAWAL_CHANGE_COLUMNS).schema, {f.name: f.dataType for f in types}

    def fact_columns(self, changes: DataFrame) -> DataFrame:
        return wd.fact_columns(wd.join_dimensions(changes, self.destinations(), self.wallets()))

    def facts(self, results: DataFrame, also: list[str]) -> dict[str, DataFrame]:
        return {"withdrawal_facts": results.select(*wd.WITHDRAWAL_FACT_COLUMNS, *also)}

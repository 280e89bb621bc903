"""Loading both logs one monthly delivery at a time into stored fact tables.

A delivery goes through the same steps as a micro-batch of the fact streams, so
loading it again replaces what it wrote. A change whose earlier events are still
to come is held for one delivery and then settled with the state there is.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payfacts.jobs.common import run_folder
from payfacts.session import apply_recommended_conf
from payfacts.sources import records as src
from payfacts.streaming import steps
from payfacts.streaming.connector import FactStream, InvoiceFactStream, WithdrawalFactStream

FACT_COLUMNS = (
    "key", "source_id", "event_id", "change_idx", "id", "event_time", "status", "amount", "currency", "provider_id",
    "terminal_id",
)


LOADED = (
    "fact_kind string, key string, source_id string, event_id bigint, change_idx int, id string, event_time string, "
    "status string, amount bigint, currency string, provider_id string, terminal_id string, delivered_month date, "
    "loaded_month date"
)


def delivered_month() -> Column:
    return F.trunc("timestamp", "month")


def delivered_in(month: dt.date) -> Column:
    """Whether a record belongs to a month's delivery; bounds on the time itself, so the scan can skip the rest."""
    following = (month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    return (F.col("timestamp") >= F.lit(month).cast("timestamp")) & (F.col("timestamp") < F.lit(following).cast("timestamp"))


class _Delivered(FactStream):
    """Holds changes only for earlier events, and notes the month of each fact's record."""

    retryable = ()
    also = ("timestamp",)


class InvoiceDeliveries(_Delivered, InvoiceFactStream):
    """Invoice deliveries."""


class WithdrawalDeliveries(_Delivered, WithdrawalFactStream):
    """Withdrawal deliveries."""


def load_months(spark: SparkSession, tables_dir: str, folder: str) -> list:
    """Load every delivery into fact and rejects tables under ``folder``; returns the months in order."""
    logs = src.invoice_records(spark, tables_dir), src.withdrawal_records(spark, tables_dir)
    months = [r[0] for r in logs[0].unionByName(logs[1]).select(delivered_month().alias("month")).distinct().orderBy("month").collect()]
    loaders = (
        InvoiceDeliveries(f"{folder}/invoice", max_attempts=2),
        WithdrawalDeliveries(
            f"{folder}/withdrawal",
            lambda: src.destinations(spark, tables_dir),
            lambda: src.wallets(spark, tables_dir),
            max_attempts=2,
        ),
    )
    for records, loader in zip(logs, loaders, strict=True):
        for number, month in enumerate(months):
            loader.process(records.where(delivered_in(month)), number)
        loader.flush_pending(spark)
    return months


def monthly_log_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All facts, with the month their record was delivered in and the month they were loaded in."""
    apply_recommended_conf(spark)
    folder = run_folder(spark, "monthly-load")
    months = load_months(spark, tables_dir, folder)
    if not months:
        return spark.createDataFrame([], LOADED)
    loaded = F.element_at(F.array(*[F.lit(m) for m in months]), (F.floor(F.col("step") / 2) + 1).cast("int"))
    kinds = []
    for kind in ("payment", "refund", "chargeback", "withdrawal"):
        log = "withdrawal" if kind == "withdrawal" else "invoice"
        facts = steps.read_steps(spark, f"{folder}/{log}/{kind}_facts")
        if facts is not None:
            kinds.append(
                facts.select(
                    F.lit(kind).alias("fact_kind"),
                    *FACT_COLUMNS,
                    delivered_month().alias("delivered_month"),
                    loaded.alias("loaded_month"),
                )
            )
    return reduce(DataFrame.unionByName, kinds)

"""Acquirer transaction references, as facts of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from payfacts.jobs.common import run_folder
from payfacts.plans.custom import CustomFacts, FactRule
from payfacts.session import apply_recommended_conf
from payfacts.sources import records as src
from payfacts.sources.sinks import write_table

EXTRA = StructType().add("rrn", "string").add("auth_code", "string")
TRANSACTION = StructType().add("id", "string").add("extra", EXTRA)
TRANSACTION_BOUND = FactRule(
    path="invoice_payment_session_change.payload.session_transaction_bound",
    value_type=StructType().add("trx", TRANSACTION),
    columns={
        "transaction_id": lambda bound: bound["trx"]["id"],
        "rrn": lambda bound: bound["trx"]["extra"]["rrn"],
        "auth_code": lambda bound: bound["trx"]["extra"]["auth_code"],
    },
)


def transaction_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References that acquirers gave to payments, to match their reports.

    References without an invoice or payment are written to a rejects table in
    the run's folder.
    """
    apply_recommended_conf(spark)
    found = CustomFacts(src.invoice_records(spark, tables_dir), TRANSACTION_BOUND, share_enriched=True)
    write_table(found.change_rejects(), f"{run_folder(spark, 'transaction-references')}/rejects")
    return found.custom_facts("amount", "currency", "party_id", "shop_id", "provider_id", "terminal_id")

"""Shared entry helpers for the jobs: build pipelines from a folder of tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from payfacts.plans.invoice import InvoicePipeline
from payfacts.plans.withdrawal import WithdrawalPipeline
from payfacts.session import apply_recommended_conf, checkpoint_dir
from payfacts.sources import records as src


def invoice_pipeline(spark: SparkSession, tables_dir: str, **options) -> InvoicePipeline:
    """The invoice dataflow over ``<tables_dir>/invoice_records.parquet``; sets the session to UTC dates."""
    apply_recommended_conf(spark)
    return InvoicePipeline(src.invoice_records(spark, tables_dir), **options)


def withdrawal_pipeline(spark: SparkSession, tables_dir: str, **options) -> WithdrawalPipeline:
    """The withdrawal dataflow over the withdrawal log and the current dimensions; sets the session to UTC dates."""
    apply_recommended_conf(spark)
    return WithdrawalPipeline(
        src.withdrawal_records(spark, tables_dir),
        src.destinations(spark, tables_dir),
        src.wallets(spark, tables_dir),
        **options,
    )


def output_folder(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder that every run of ``name`` over ``tables_dir`` writes to, so that a rerun replaces its tables."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (a shared folder) or name an output folder")
    tables = uuid.uuid5(uuid.NAMESPACE_URL, tables_dir.rstrip("/")).hex
    return f"{base.rstrip('/')}/payfacts-outputs/{name}-{tables}"


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, under the session's shared checkpoint folder."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (a shared folder) to run jobs that write outputs")
    return f"{base.rstrip('/')}/payfacts-runs/{name}-{uuid.uuid4().hex}"

"""Turns raw documents into tokens for training.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and
works on what the step before kept; all but the last return the columns of the
documents. ``run`` writes each step's result as Parquet and reads it back for
the next, so a lost executor never repeats more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payfacts.jobs.common import run_folder
from payfacts.llm.byte_bpe import encode
from payfacts.llm.exact_dedup import drop_exact_copies
from payfacts.llm.mixing import mix_sources
from payfacts.llm.quality_rules import drop_low_quality
from payfacts.llm.queries import documents, rank_lines
from payfacts.llm.simhash_dedup import drop_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the weakly supervised rules take for good text."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each distinct text."""
    return drop_exact_copies(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with nearly equal fingerprints."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mix_sources(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document and their byte offsets, from which ``byte_bpe.decode`` gives the text again."""
    return encode(docs, rank_lines())


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``; returns the tokens."""
    docs, folder = documents(spark, tables_dir), run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""The operators over a folder of tables: each function takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from payfacts.llm.byte_bpe import round_trip_digests
from payfacts.llm.byte_repeats import byte_repeat_report
from payfacts.llm.exact_dedup import exact_copy_groups
from payfacts.llm.license_scan import license_report
from payfacts.llm.main_text import main_text_report
from payfacts.llm.mixing import mixing_report
from payfacts.llm.phrases import collocations
from payfacts.llm.quality_rules import quality_report
from payfacts.llm.simhash_dedup import near_duplicate_report
from payfacts.llm.toxicity import toxicity_report
from payfacts.llm.whitening import whiten
from payfacts.llm.word_repeats import word_repeat_report

RANK_FILE = "byte_bpe_50k.tiktoken"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def rank_lines(tokenizer_dir: str | None = None) -> bytes:
    """The rank file in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License statements in each document."""
    return license_report(documents(spark, tables_dir))


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical texts and the document of each that stays."""
    return exact_copy_groups(documents(spark, tables_dir))


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing_report(documents(spark, tables_dir))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, base rules and the weakly supervised verdict for each document."""
    return quality_report(documents(spark, tables_dir))


def byte_bpe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for each document."""
    return round_trip_digests(documents(spark, tables_dir), rank_lines())


def simhash_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return near_duplicate_report(documents(spark, tables_dir))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without byte strings that occur elsewhere."""
    return byte_repeat_report(documents(spark, tables_dir))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document, learnt from the labels outside the held-out fold."""
    return toxicity_report(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))


def repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document without runs of words that occur elsewhere."""
    return word_repeat_report(documents(spark, tables_dir))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading whitened components of every embedding."""
    return whiten(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most fixed phrases of each language."""
    return collocations(documents(spark, tables_dir))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return main_text_report(spark.read.parquet(f"{tables_dir}/pages.parquet"))

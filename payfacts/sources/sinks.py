"""Fact sinks: keyed JSON records for message topics, typed tables, and reading records back.

A fact record keeps the **input record key** (not the fact id), so consumers
see facts in the same per-key order as the log they came from. Its value is
the UTF-8 JSON of the fact's non-lineage columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

LINEAGE = ("key", "source_id", "event_id", "change_idx")
# Where a fact's change stood in the input log.
POSITION = ("partition", "offset", "change_idx")
# Fact fields that aren't text.
FIELD_TYPES = {"amount": LongType(), "mobile": BooleanType(), "recurrent": BooleanType()}


def value_schema(fact_columns: Sequence[str]) -> StructType:
    """The declared schema of a record's value, for facts with these columns."""
    fields = [c for c in fact_columns if c not in LINEAGE]
    return StructType([StructField(c, FIELD_TYPES.get(c, StringType()), True) for c in fields])


def fact_records(facts: DataFrame, kind: str) -> DataFrame:
    """``(fact_kind, key, value)`` records of one fact output, with the position columns that ``facts`` has."""
    payload = [c for c in facts.columns if c not in LINEAGE and c not in POSITION]
    value = F.to_json(F.struct(*payload)).cast("binary")
    return facts.select(
        F.lit(kind).alias("fact_kind"), "key", value.alias("value"), *[c for c in POSITION if c in facts.columns]
    )


def write_topic(records: DataFrame, path: str) -> None:
    """Write the records of one fact kind, with their positions, as a folder that replaces a previous run's.

    Records of one key keep the order of their input, within a file and over the
    files in name order. Ranges are cut by key and position, so a busy key
    spreads over several files.
    """
    order = ["key", *POSITION]
    ordered = records.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.select("key", "value").write.mode("overwrite").parquet(path)


def read_records(records: DataFrame, fact_columns: Sequence[str]) -> DataFrame:
    """Records of one fact kind as typed rows: ``key`` and the kind's non-lineage columns."""
    value = F.from_json(F.col("value").cast("string"), value_schema(fact_columns))
    return records.select("key", value.alias("v")).select("key", "v.*")


def write_table(df: DataFrame, path: str) -> int:
    """Write ``df`` as a Parquet table (overwriting) and return its row count.

    The count is observed during the write, so the output is not read again.
    """
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])

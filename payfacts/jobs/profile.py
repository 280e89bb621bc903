"""Which fields the payloads of both logs really have."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payfacts.functions.times import event_ts
from payfacts.session import apply_recommended_conf
from payfacts.sources import records as src

JSON_TYPES = {bool: "boolean", type(None): "null", int: "number", float: "number", str: "string", list: "array"}
PARTIAL = "path string, records long, occurrences long, types array<string>, first_seen long, last_seen long"


class Fields(tuple):
    """The fields of a JSON object as (name, value) pairs; a name may come twice."""


def paths_in(text: str) -> Iterator[tuple[str, str]]:
    """Path and JSON type of every value inside the object that ``text`` holds; nothing if it holds none.

    A text nested thousands of levels deep, which no event is, gives nothing either.
    """
    try:
        found = json.loads(text, object_pairs_hook=Fields)
    except (ValueError, RecursionError):
        return
    if not isinstance(found, Fields):
        return
    waiting = [("", found)]
    while waiting:
        path, value = waiting.pop()
        if path:
            yield path, JSON_TYPES.get(type(value), "object")
        if isinstance(value, Fields):
            waiting += [(f"{path}.{name}" if path else name, inner) for name, inner in value]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", inner) for inner in value]


def _profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each path of a batch, so that few rows are shuffled."""
    names = ["path", "records", "occurrences", "types", "first_seen", "last_seen"]
    for batch in batches:
        found: dict[str, list] = {}
        for text, at in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            seen = set()
            for path, kind in paths_in(text):
                entry = found.setdefault(path, [0, 0, set(), None, None])
                entry[1] += 1
                entry[2].add(kind)
                if path not in seen:
                    seen.add(path)
                    entry[0] += 1
                    if at is not None:
                        entry[3] = at if entry[3] is None else min(at, entry[3])
                        entry[4] = at if entry[4] is None else max(at, entry[4])
        values = [[*column] for column in zip(*found.values(), strict=True)] or [[]] * 5
        values[2] = [sorted(kinds) for kinds in values[2]]
        types = pa.int64(), pa.int64(), pa.list_(pa.string()), pa.int64(), pa.int64()
        columns = [pa.array(column, t) for column, t in zip(values, types, strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), *columns], names=names)


def field_profile(records: DataFrame) -> DataFrame:
    """Paths in the payloads of one log, with their frequency, JSON types and period."""
    payloads = src.decode_envelopes(records).where(F.col("source_id").isNotNull() & F.col("data").isNotNull())
    at = F.unix_micros(event_ts(F.col("created_at"))).alias("at")
    partial = payloads.select("data", at).mapInArrow(_profile_batches, PARTIAL)
    types = F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_set("types")))), ",")
    return partial.groupBy("path").agg(
        F.sum("records").alias("records"),
        F.sum("occurrences").alias("occurrences"),
        types.alias("types"),
        F.timestamp_micros(F.min("first_seen")).alias("first_seen"),
        F.timestamp_micros(F.max("last_seen")).alias("last_seen"),
    )


def log_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field in the payloads of both logs, to notice new or renamed events.

    Fields are found in the data and not taken from the declared schemas.
    """
    apply_recommended_conf(spark)
    invoice = field_profile(src.invoice_records(spark, tables_dir)).select(F.lit("invoice").alias("log"), "*")
    withdrawal = field_profile(src.withdrawal_records(spark, tables_dir)).select(F.lit("withdrawal").alias("log"), "*")
    return invoice.unionByName(withdrawal)

"""Reading the raw logs and dimensions, and decoding log records.

A log record is ``(key, value, topic, partition, offset, timestamp)`` with a
UTF-8 JSON envelope in ``value``::

    {"event": {"source_ns", "source_id", "event_id", "created_at", "data"}}

``data`` is JSON text holding the payload. Decoding is one ``from_json`` per
level with a declared schema; a record that cannot be decoded gets the first
reject reason that applies:

* ``corrupt_envelope``: value null, not UTF-8 JSON text of an object, or its
  event's source_id or event_id missing;
* ``missing_payload``: ``data`` null or absent;
* ``corrupt_payload``: ``data`` is not JSON text of an object.

A payload that parses but lacks the expected fields (``{}``, an empty change
list) is not a reject. All of this is narrow: no shuffle, one pass per record.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payfacts import schemas
from payfacts.schemas import CORRUPT

RECORD_COLUMNS = ("topic", "partition", "offset", "key")

CORRUPT_ENVELOPE = "corrupt_envelope"
MISSING_PAYLOAD = "missing_payload"
CORRUPT_PAYLOAD = "corrupt_payload"

# What to do with a record whose envelope or payload text is missing: set it aside, or stop the job.
QUARANTINE = "quarantine"
FAIL = "fail"
FATAL_REASONS = (CORRUPT_ENVELOPE, MISSING_PAYLOAD)

# A decode stage turns a record's raw ``value`` into the envelope JSON text.
ValueDecoder = Callable[[Column], Column]


def _table(spark: SparkSession, tables_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def invoice_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw invoice log as landed from the broker."""
    return _table(spark, tables_dir, "invoice_records", schemas.RECORD)


def withdrawal_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw withdrawal log as landed from the broker."""
    return _table(spark, tables_dir, "withdrawal_records", schemas.RECORD)


def destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of payout destinations, one row per destination."""
    return _table(spark, tables_dir, "destinations", schemas.DESTINATIONS)


def destination_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each payout destination, from its ``valid_from`` on."""
    return _table(spark, tables_dir, "destination_versions", schemas.DESTINATION_VERSIONS)


def wallet_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each wallet, from its ``valid_from`` on."""
    return _table(spark, tables_dir, "wallet_versions", schemas.WALLET_VERSIONS)


def wallets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of wallets, one row per wallet."""
    return _table(spark, tables_dir, "wallets", schemas.WALLETS)


def spread_for_decode(records: DataFrame) -> DataFrame:
    """``records`` over at least as many partitions as the session has cores.

    JSON decoding is CPU-bound; a log stored in a few large files (or a small
    micro-batch) would otherwise decode on a few tasks. A large log already
    scans into more splits than cores and is returned unchanged, so no shuffle
    is added at scale.
    """
    cores = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() < cores:
        return records.repartition(cores)
    return records


def utf8_text(value: Column) -> Column:
    """The value as text when it is valid UTF-8, else null."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def _with_parsed(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """``df`` with ``parsed`` as a column that later filters read instead of parsing again.

    Spark copies a plain column's expression into every filter on it, once for
    each mention. It does not do so with what a generator gives.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


def decode_envelopes(records: DataFrame, value_decoder: ValueDecoder = utf8_text) -> DataFrame:
    """Decode each record's envelope and classify it.

    Returns every input row with envelope columns (``source_ns``, ``source_id``,
    ``event_id``, ``created_at``, ``data``) and ``record_reason``: null for a
    record whose envelope and payload text are usable, else the envelope-level
    reject reason. Payload JSON is checked later, by the payload decoders.
    ``value_decoder`` is the pluggable decode stage for other encodings.
    """
    text = value_decoder(F.col("value"))
    env = F.from_json(text, schemas.ENVELOPE, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})
    decoded = _with_parsed(records, "_env", env)
    event = F.col("_env.event")
    bad_envelope = (
        F.col("_env").isNull()
        | F.col(f"_env.{CORRUPT}").isNotNull()
        | event.isNull()
        | event["source_id"].isNull()
        | event["event_id"].isNull()
    )
    reason = F.when(bad_envelope, F.lit(CORRUPT_ENVELOPE)).when(event["data"].isNull(), F.lit(MISSING_PAYLOAD))
    readable = ~bad_envelope
    return decoded.select(
        *records.columns,
        F.when(readable, event["source_ns"]).alias("source_ns"),
        F.when(readable, event["source_id"]).alias("source_id"),
        F.when(readable, event["event_id"]).alias("event_id"),
        F.when(readable, event["created_at"]).alias("created_at"),
        F.when(readable, event["data"]).alias("data"),
        reason.alias("record_reason"),
    )


def decode_payloads(envelopes: DataFrame, schema) -> DataFrame:
    """Add ``payload`` (typed) and finish ``record_reason`` with ``corrupt_payload``."""
    readable = F.when(F.col("record_reason").isNull(), F.col("data"))
    options = {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"}
    decoded = _with_parsed(envelopes, "payload", F.from_json(readable, schema, options))
    # A corrupt-record hit may still be a JSON object with mistyped fields; only
    # then is the (rarely evaluated) object check needed.
    not_object = F.col("payload").isNull() | (
        F.col(f"payload.{CORRUPT}").isNotNull() & F.json_object_keys("data").isNull()
    )
    reason = F.coalesce(F.col("record_reason"), F.when(not_object, F.lit(CORRUPT_PAYLOAD)))
    return decoded.withColumn("record_reason", reason).withColumn(
        "payload", F.when(F.col("record_reason").isNull(), F.col("payload"))
    )


def decode_invoice_log(
    records: DataFrame, value_decoder: ValueDecoder = utf8_text, payload_schema=schemas.INVOICE_PAYLOAD
) -> DataFrame:
    """Envelope plus typed invoice payload for every invoice record."""
    return decode_payloads(decode_envelopes(records, value_decoder), payload_schema)


def decode_withdrawal_log(records: DataFrame, value_decoder: ValueDecoder = utf8_text) -> DataFrame:
    """Envelope plus typed withdrawal payload for every withdrawal record."""
    return decode_payloads(decode_envelopes(records, value_decoder), schemas.WITHDRAWAL_PAYLOAD)


def envelopes(decoded: DataFrame) -> DataFrame:
    """Records whose envelope is readable, with typed envelope columns."""
    return decoded.where(F.col("source_id").isNotNull()).select(
        *RECORD_COLUMNS, "source_ns", "source_id", "event_id", "created_at", "data"
    )


def record_rejects(decoded: DataFrame) -> DataFrame:
    """Records that cannot be decoded, with their reason (the quarantine table)."""
    return decoded.where(F.col("record_reason").isNotNull()).select(
        *RECORD_COLUMNS, "source_id", "event_id", F.col("record_reason").alias("reason")
    )


def base64_text(value: Column) -> Column:
    """Decode stage for a log whose values are standard base64 text of the envelope."""
    text = utf8_text(value)
    raw = F.try_to_binary(text, F.lit("base64"))
    return utf8_text(raw)


def apply_corrupt_policy(decoded: DataFrame, policy: str) -> DataFrame:
    """``decoded`` under the policy for unreadable records.

    ``quarantine`` leaves them in, to be written as rejects. ``fail`` stops the
    job at one, with an error that names its topic, partition, offset and reason.
    """
    if policy == QUARANTINE:
        return decoded
    if policy != FAIL:
        raise ValueError(f"unknown policy for corrupt records: {policy}")
    message = F.format_string(
        "unreadable record: topic %s, partition %d, offset %d, %s", "topic", "partition", "offset", "record_reason"
    )
    fatal = F.coalesce(F.col("record_reason").isin(*FATAL_REASONS), F.lit(False))
    return decoded.where(F.when(~fatal, F.lit(True)).otherwise(F.raise_error(message)))

"""Logs and fact topics in a message broker, through Spark's Kafka source and sink.

The client's settings pass through as they are, under the names that the broker's
documentation gives them, so encryption and authentication need nothing here but
their settings; :func:`mutual_tls` spells out the usual ones. Spark keeps the
offsets it has read per partition in each stream's checkpoint, not in a consumer
group. The session needs the package ``spark-sql-kafka`` for its Spark version.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payfacts import schemas

KAFKA = "kafka"

Offsets = str | Mapping[str, Mapping[int, int]]


def mutual_tls(
    truststore: str, truststore_password: str, keystore: str, keystore_password: str, key_password: str, kind: str = "PKCS12"
) -> dict[str, str]:
    """Client settings for an encrypted connection on which both sides show a certificate."""
    return {
        "security.protocol": "SSL",
        "ssl.truststore.location": truststore,
        "ssl.truststore.password": truststore_password,
        "ssl.truststore.type": kind,
        "ssl.keystore.location": keystore,
        "ssl.keystore.password": keystore_password,
        "ssl.keystore.type": kind,
        "ssl.key.password": key_password,
    }


def offsets_text(offsets: Offsets) -> str:
    """``earliest``, ``latest``, or an offset for each partition of each topic, as Spark's source reads them."""
    if isinstance(offsets, str):
        return offsets
    return json.dumps({topic: {str(p): offset for p, offset in own.items()} for topic, own in offsets.items()})


def log_records(messages: DataFrame) -> DataFrame:
    """Messages as the source gives them, in the declared shape of a log record."""
    return messages.select(*[F.col(f.name).cast(f.dataType) for f in schemas.RECORD])


@dataclass(frozen=True)
class Broker:
    """Where topics are read from and written to. The settings may hold passwords and are never printed."""

    servers: str
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        """Connection options of the source and the sink."""
        return {f"kafka.{name}": value for name, value in {"bootstrap.servers": self.servers, **self.settings}.items()}

    def reading(self, topic: str, begin: Offsets = "earliest", most: int | None = None) -> dict[str, str]:
        """Options that read one topic from ``begin`` on, at most ``most`` records a batch.

        Records that the broker has already deleted stop the stream instead of being skipped.
        """
        options = {**self.options(), "subscribe": topic, "startingOffsets": offsets_text(begin), "failOnDataLoss": "true"}
        return options | ({"maxOffsetsPerTrigger": str(most)} if most else {})

    def read_stream(
        self, spark: SparkSession, topic: str, begin: Offsets = "earliest", most: int | None = None
    ) -> DataFrame:
        return log_records(spark.readStream.format(KAFKA).options(**self.reading(topic, begin, most)).load())

    def read(self, spark: SparkSession, topic: str, begin: Offsets = "earliest", end: Offsets = "latest") -> DataFrame:
        """The records of a topic between two positions, as a table."""
        options = {**self.reading(topic, begin), "endingOffsets": offsets_text(end)}
        return log_records(spark.read.format(KAFKA).options(**options).load())

    def write(self, records: DataFrame, topic: str) -> None:
        """Append ``(key, value)`` records to a topic; the key decides on the partition there."""
        records.select("key", "value").write.format(KAFKA).options(**self.options()).option("topic", topic).save()

"""Broker options and record shapes, without a broker. Servers and passwords are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

from payfacts import schemas
from payfacts.sources.broker import Broker, log_records, mutual_tls
from payfacts.streaming import steps
from payfacts.streaming.connector import InvoiceFactStream
from payfacts.streaming.topics import publish_facts

TLS = mutual_tls("/tls/trust.p12", "trust-word", "/tls/own.p12", "own-word", "key-word")


def test_settings_pass_through_to_both_sides():
    broker = Broker("one:9093,two:9093", {**TLS, "client.id": "facts"})
    options = broker.options()
    assert options["kafka.bootstrap.servers"] == "one:9093,two:9093"
    assert options["kafka.security.protocol"] == "SSL"
    assert options["kafka.ssl.keystore.location"] == "/tls/own.p12"
    assert options["kafka.ssl.key.password"] == "key-word"
    assert options["kafka.client.id"] == "facts"
    assert options.items() <= broker.reading("log").items()
    assert "word" not in repr(broker)


def test_offsets_can_be_given_for_each_partition():
    reading = Broker("one:9092").reading("log", {"log": {0: 15, 1: -2}}, most=1000)
    assert json.loads(reading["startingOffsets"]) == {"log": {"0": 15, "1": -2}}
    assert reading["subscribe"] == "log"
    assert reading["maxOffsetsPerTrigger"] == "1000"
    assert Broker("one:9092").reading("log")["startingOffsets"] == "earliest"


def test_messages_become_log_records(spark):
    shape = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    rows = [(b"id-1", b"{}", "log", 3, 7, dt.datetime(2026, 3, 1), 0), (None, None, "log", 3, 8, dt.datetime(2026, 3, 1), 0)]
    records = log_records(spark.createDataFrame(rows, shape))
    assert [(f.name, f.dataType) for f in records.schema] == [(f.name, f.dataType) for f in schemas.RECORD]
    assert [r.key for r in records.collect()] == ["id-1", None]


class Sent(Broker):
    """A broker that keeps what it is sent."""

    topics = {}

    def write(self, records, topic):
        self.topics[topic] = [(r.key, json.loads(r.value)["id"]) for r in records.select("key", "value").collect()]


def test_facts_of_a_step_go_to_their_topics_in_input_order(spark, tmp_path):
    handler, broker = InvoiceFactStream(str(tmp_path)), Sent("nowhere")
    rows = [("k", f"fact-{i}", 0, i, 0) for i in (3, 1, 2)] + [(None, "fact-0", 1, 0, 0)]
    facts = spark.createDataFrame(rows, "key string, id string, partition int, offset bigint, change_idx int")
    steps.write_step(facts, f"{tmp_path}/payment_facts", 4)
    publish_facts(handler, broker, {"payment": "paid", "refund": "returned"})(spark, 4)
    assert list(broker.topics) == ["paid"]
    assert [fact for key, fact in broker.topics["paid"] if key] == ["fact-1", "fact-2", "fact-3"]
    assert (None, "fact-0") in broker.topics["paid"]

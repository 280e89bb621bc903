"""One ordered history per card, read back from the fact records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payfacts.functions.times import event_ts, whole_seconds_between
from payfacts.jobs.common import run_folder
from payfacts.jobs.facts import FACT_COLUMNS, write_fact_topics
from payfacts.session import materialize
from payfacts.sources.sinks import read_records

EVENT = ("event_ts", "fact_kind", "id", "status", "amount", "currency")


def card_timeline(facts: DataFrame) -> DataFrame:
    """Distinct card events of ``facts`` (card_token and ``EVENT``) in order, with their position and distance.

    Events are ordered within each card and day; a day's first position and
    the event before it come from the totals of the card's earlier days, so a
    busy card is spread over its days.
    """
    known = F.col("card_token").isNotNull() & F.col("event_ts").isNotNull()
    events = materialize(facts.where(known).select("card_token", *EVENT).distinct())
    events = events.withColumn("day", F.to_date("event_ts"))
    earlier_days = Window.partitionBy("card_token").orderBy("day")
    days = (
        events.groupBy("card_token", "day")
        .agg(F.count(F.lit(1)).alias("events"), F.max("event_ts").alias("last_ts"))
        .select(
            "card_token",
            "day",
            (F.sum("events").over(earlier_days) - F.col("events")).alias("events_before"),
            F.lag("last_ts").over(earlier_days).alias("ts_before"),
        )
    )
    in_day = Window.partitionBy("card_token", "day").orderBy(*EVENT)
    previous = F.coalesce(F.col("previous_in_day"), F.col("ts_before"))
    return (
        events.withColumn("place", F.row_number().over(in_day))
        .withColumn("previous_in_day", F.lag("event_ts").over(in_day))
        .join(days, ["card_token", "day"])
        .select(
            "card_token",
            (F.col("events_before") + F.col("place")).cast("bigint").alias("position"),
            "fact_kind",
            "id",
            "status",
            "event_ts",
            "amount",
            "currency",
            whole_seconds_between(previous, F.col("event_ts")).alias("seconds_since_previous"),
        )
    )


def card_activity_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Everything that happened to each card, over payments, refunds, chargebacks and payouts."""
    records = write_fact_topics(spark, tables_dir, run_folder(spark, "card-records"))
    kinds = []
    for kind, columns in FACT_COLUMNS.items():
        facts = read_records(records.where(F.col("fact_kind") == kind), columns)
        facts = facts.withColumns({"fact_kind": F.lit(kind), "event_ts": event_ts(F.col("event_time"))})
        kinds.append(facts.select("card_token", *EVENT))
    return card_timeline(reduce(DataFrame.unionByName, kinds))

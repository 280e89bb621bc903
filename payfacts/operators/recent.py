"""Counting what a key did in the time before given moments.

Each item counts from its event until the window has passed or its next event
takes over, so a running sum of comings and goings gives the number of distinct
items at any moment. Sums are kept by hour: a busy key is spread over its hours,
and only one number an hour passes between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds
DAY = 24 * HOUR


def _with_hour(rows: DataFrame) -> DataFrame:
    return rows.withColumn("hour", F.floor(F.col("at") / HOUR))


def distinct_before(moments: DataFrame, events: DataFrame, period: int | None = None) -> DataFrame:
    """``(key, at, n)``: distinct items that ``events`` have for the key from ``at - period`` until before ``at``.

    ``moments`` has ``(key, at)`` and ``events`` has ``(key, item, at)``; times and
    ``period`` are in microseconds. Without a period all earlier events count.
    Events with a null are ignored, and so are moments without a key.
    """
    events = _with_hour(events.select("key", "item", "at").dropna().distinct())
    item_hours = events.groupBy("key", "item", "hour").agg(F.min("at").alias("first_at"))
    later = F.lead("first_at").over(Window.partitionBy("key", "item").orderBy("hour"))
    item_hours = item_hours.withColumn("later_at", later).drop("first_at")
    next_at = F.lead("at").over(Window.partitionBy("key", "item", "hour").orderBy("at"))
    stays = events.withColumn("next_at", next_at).join(item_hours, ["key", "item", "hour"])
    end = F.coalesce("next_at", "later_at")
    if period is not None:
        end = F.least(end, F.col("at") + period)

    def step(at, change: int):
        return F.struct(at.alias("at"), F.lit(change).cast("long").alias("change"), F.lit(False).alias("asked"))

    steps = stays.select("key", F.explode(F.array(step(F.col("at"), 1), step(end, -1))).alias("s")).select("key", "s.*")
    asked = moments.select("key", "at", F.lit(0).cast("long").alias("change"), F.lit(True).alias("asked"))
    steps = _with_hour(
        steps.unionByName(asked).dropna().groupBy("key", "at").agg(F.sum("change").alias("change"), F.max("asked").alias("asked"))
    )
    hours = steps.groupBy("key", "hour").agg(F.sum("change").alias("change"))
    before = F.sum("change").over(Window.partitionBy("key").orderBy("hour")) - F.col("change")
    hours = hours.withColumn("before", before).drop("change")
    in_hour = F.sum("change").over(Window.partitionBy("key", "hour").orderBy("at")) - F.col("change")
    return (
        steps.withColumn("in_hour", in_hour)
        .where("asked")
        .join(hours, ["key", "hour"])
        .select("key", "at", (F.col("before") + F.col("in_hour")).alias("n"))
    )

"""Hourly activity per product, kept up to date while messages arrive.

Every micro-batch adds two small tables under its batch id: the users it saw
for the first time with an hour and product, and the current figures of the
hours and products it touched. Figures are those of the batches before plus
the batch's own, so a batch that is tried again writes the same rows, and a
message counts in the hour of its time however late it comes. The newest row
of each hour and product is the current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeflow.streaming.topics import read_batches, run, subscribe, utf8_text, write_batch

USERS_SCHEMA = "hour timestamp, product string, user string, batch_id bigint"
ACTIVITY_SCHEMA = "hour timestamp, product string, events bigint, users bigint, batch_id bigint"
KEY = ["hour", "product"]


def product_events(messages: DataFrame) -> DataFrame:
    """``hour``, ``product`` and ``user`` of every message whose key and value are valid UTF-8; hours are those of UTC."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)
    events = messages.select(hour.alias("hour"), utf8_text("msg_value").alias("product"), utf8_text("msg_key").alias("user"))
    return events.where("product is not null and user is not null")


def _newest(activity: DataFrame) -> DataFrame:
    newest = activity.groupBy(KEY).agg(F.max_by(F.struct("events", "users"), "batch_id").alias("newest"))
    return newest.select(*KEY, "newest.events", "newest.users")


def _count_batch(events: DataFrame, batch_id: int, folder: str) -> None:
    spark = events.sparkSession
    counts = events.groupBy(*KEY, "user").count().persist()
    try:
        first, last = counts.agg(F.min("hour"), F.max("hour")).first()
        if first is None:
            return
        # only what earlier batches say about the batch's hours is read
        before = (F.col("batch_id") < batch_id) & F.col("hour").between(F.lit(first), F.lit(last))
        known = read_batches(spark, f"{folder}/users", USERS_SCHEMA).where(before).select(*KEY, "user")
        write_batch(counts.select(*KEY, "user").join(known, [*KEY, "user"], "left_anti"), f"{folder}/users", batch_id)
        new_users = spark.read.schema("hour timestamp, product string, user string").parquet(f"{folder}/users/batch_id={batch_id}")
        added = counts.select(*KEY, F.col("count").alias("events"), F.lit(0).cast("long").alias("users")).unionByName(
            new_users.select(*KEY, F.lit(0).cast("long").alias("events"), F.lit(1).cast("long").alias("users"))
        )
        touched = counts.select(KEY).distinct()
        earlier = _newest(read_batches(spark, f"{folder}/activity", ACTIVITY_SCHEMA).where(before)).join(touched, KEY, "left_semi")
        current = added.unionByName(earlier).groupBy(KEY).agg(F.sum("events").alias("events"), F.sum("users").alias("users"))
        write_batch(current, f"{folder}/activity", batch_id)
    finally:
        counts.unpersist()


def run_activity(messages: DataFrame, topic: str, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts counting a topic's messages into ``folder``; each message counts once, also after a restart."""
    once = subscribe(messages, topic)
    return run(once, lambda batch, batch_id: _count_batch(product_events(batch), batch_id, folder), checkpoint, available_now)


def current_activity(spark: SparkSession, folder: str) -> DataFrame:
    """One row per hour and product: ``hour``, ``product``, ``events`` and distinct ``users``."""
    return _newest(read_batches(spark, f"{folder}/activity", ACTIVITY_SCHEMA))

"""Drawing keyed events uniformly from a user list and a product list.

Draws are hashes of (seed, event number, list name), so the same seed gives
the same rows however the work is partitioned. The lists stay distributed:
each is numbered 0..k-1 in sorted order and events meet their user and
product through equi-joins on the drawn index, so no list is ever collected
to the driver or embedded in the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.operators.positions import number_in_order
from storeflow.streaming.topics import utf8_text


def numbered_list(values: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Distinct non-null values of ``column`` numbered 0..k-1 in code-point order, and k."""
    distinct = values.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
    numbered = number_in_order(distinct, None, ["value"], "_pos").select(
        (F.col("_pos") - 1).alias("idx"), "value"
    )
    numbered = numbered.checkpoint(eager=True)
    return numbered, numbered.count()


def draw_index(seed: int, stream: str, k: int) -> F.Column:
    """A uniform draw from 0..k-1 for each ``id``, fixed by seed, id and stream name."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(stream), F.col("id")), F.lit(k))


def generate_events(spark: SparkSession, n: int, seed: int, users: DataFrame, products: DataFrame) -> DataFrame:
    """``n`` events numbered 0..n-1 whose user and product are drawn independently and uniformly.

    ``users`` and ``products`` are one-column tables of list elements
    (column ``value``); repeats and nulls are ignored.
    """
    user_list, k_users = numbered_list(users, "value")
    product_list, k_products = numbered_list(products, "value")
    if k_users == 0 or k_products == 0:
        raise ValueError("the user and product lists must not be empty")
    events = spark.range(n).select(
        F.col("id").alias("event_no"),
        draw_index(seed, "user", k_users).alias("u_idx"),
        draw_index(seed, "product", k_products).alias("p_idx"),
    )
    with_user = events.join(user_list.select(F.col("idx").alias("u_idx"), F.col("value").alias("user")), "u_idx")
    with_both = with_user.join(
        product_list.select(F.col("idx").alias("p_idx"), F.col("value").alias("product")), "p_idx"
    )
    return with_both.select("event_no", "user", "product")


def topic_lists(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Default lists from a topic: its distinct valid non-empty UTF-8 keys and values, as text."""
    keys = messages.select(utf8_text("msg_key").alias("value")).where(F.col("value") != "")
    values = messages.select(utf8_text("msg_value").alias("value")).where(F.col("value") != "")
    return keys, values


def publish_events(events: DataFrame, topic: str, target_dir: str, kafka_servers: str | None = None) -> DataFrame:
    """Publishes events (user as key, product as value, UTF-8) and returns one receipt per event.

    The write returns only when every message is delivered or the write has
    failed; receipts carry that outcome.
    """
    out = events.select(
        F.lit(topic).alias("topic"),
        F.encode("user", "UTF-8").alias("msg_key"),
        F.encode("product", "UTF-8").alias("msg_value"),
        "event_no",
    )
    delivered = True
    try:
        if kafka_servers:
            (out.select("topic", F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
             .write.format("kafka").option("kafka.bootstrap.servers", kafka_servers).save())
        else:
            out.write.mode("overwrite").parquet(target_dir)
    except Exception:  # a failed delivery is reported in the receipts
        delivered = False
    return events.select("event_no", "user", "product", F.lit(delivered).alias("delivered"))


def consume_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Per topic partition: the offset of its latest commit, the newest offset and the messages after the commit.

    A consumer may have been set back, so the latest commit counts, not the largest offset. Without a commit all
    messages are still to be read.
    """
    key = ["topic", "part_id"]
    latest = commits.groupBy(key).agg(F.max(F.struct("committed_at", "msg_offset"))["msg_offset"].alias("last_consumed_offset"))
    behind = F.col("last_consumed_offset").isNull() | (F.col("msg_offset") > F.col("last_consumed_offset"))
    return messages.select(*key, "msg_offset").distinct().join(latest, key, "left").groupBy(*key, "last_consumed_offset").agg(
        F.max("msg_offset").alias("newest_offset"), F.count_if(behind).alias("messages_behind"))

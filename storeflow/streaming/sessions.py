"""Sessions of each user, kept right while messages arrive.

Every micro-batch adds one table under its batch id: the sessions it changed,
and a removal for each session that a late message joined to another. The
newest row of a user and start is the current one. Only sessions near the
batch's own messages are read, from the batches before, so a batch that is
tried again writes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storeflow.operators.gaps import time_slot, with_run_start
from storeflow.streaming.topics import read_batches, run, subscribe, utf8_text, write_batch

SESSION_GAP = 3600  # seconds between two messages of one session, at most
SESSIONS_SCHEMA = (
    "user string, session_start timestamp, session_end timestamp, events bigint, products array<string>, removed boolean, batch_id bigint"
)
KEY = ["user", "session_start"]


def _newest(sessions: DataFrame) -> DataFrame:
    row = F.struct("session_end", "events", "products", "removed")
    newest = sessions.groupBy(KEY).agg(F.max_by(row, "batch_id").alias("newest"))
    return newest.where("not newest.removed").select(*KEY, "newest.session_end", "newest.events", "newest.products")


def _batch_parts(messages: DataFrame) -> DataFrame:
    """The batch's readable messages with a time, gathered by user and hour inside each task."""
    events = messages.select(utf8_text("msg_key").alias("user"), "ts", utf8_text("msg_value").alias("product"))
    return events.where("user is not null and product is not null and ts is not null").groupBy("user", time_slot("ts", SESSION_GAP).alias("slot")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("events"), F.collect_set("product").alias("products")
    ).drop("slot")


def _add_batch(messages: DataFrame, batch_id: int, folder: str) -> None:
    spark = messages.sparkSession
    parts = _batch_parts(messages).persist()
    try:
        first, last = parts.agg(F.min("first") - F.make_dt_interval(secs=F.lit(SESSION_GAP)), F.max("last") + F.make_dt_interval(secs=F.lit(SESSION_GAP))).first()
        if first is None:
            return
        # a session only grows, so its newest row is among those read whenever an older one is
        near = (F.col("batch_id") < batch_id) & (F.col("session_end") >= F.lit(first)) & (F.col("session_start") <= F.lit(last))
        before = _newest(read_batches(spark, folder, SESSIONS_SCHEMA).where(near)).join(parts.select("user").distinct(), "user", "left_semi")
        known = before.select("user", F.col("session_start").alias("first"), F.col("session_end").alias("last"), "events", "products", F.lit(True).alias("known"))
        spans = with_run_start(parts.withColumn("known", F.lit(False)).unionByName(known), "user", "first", "last", SESSION_GAP)
        joined = spans.groupBy("user", F.col("run_start").alias("session_start")).agg(
            F.max("last").alias("session_end"), F.sum("events").alias("events"), F.array_distinct(F.flatten(F.collect_list("products"))).alias("products"),
            F.bool_and("known").alias("unchanged"), F.collect_list(F.when(F.col("known"), F.struct("first", "last"))).alias("made_of"),
        ).where("not unchanged")
        current = F.struct("session_start", "session_end", "events", "products", F.lit(False).alias("removed"))
        gone = F.transform(F.filter("made_of", lambda s: s["first"] != F.col("session_start")), lambda s: F.struct(
            s["first"].alias("session_start"), s["last"].alias("session_end"), F.lit(0).cast("bigint").alias("events"),
            F.expr("cast(array() as array<string>)").alias("products"), F.lit(True).alias("removed"),
        ))
        write_batch(joined.select("user", F.inline(F.concat(F.array(current), gone))), folder, batch_id)
    finally:
        parts.unpersist()


def run_sessions(messages: DataFrame, topic: str, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Starts keeping the sessions of a topic's users in ``folder``; each message counts once, also after a restart."""
    once = subscribe(messages, topic)
    return run(once, lambda batch, batch_id: _add_batch(batch, batch_id, folder), checkpoint, available_now)


def current_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per session: ``user``, ``session_start``, ``session_end``, ``events`` and the number of distinct ``products``."""
    return _newest(read_batches(spark, folder, SESSIONS_SCHEMA)).withColumn("products", F.size("products").cast("bigint"))

"""Declared schemas of the workload's tables and a reader that applies them.

Reading with a declared schema skips inference and lets the parquet scan
prune columns and push filters; a file whose columns do not match fails
loudly instead of silently drifting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

DEVICE_ORDERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("loyalty_member", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("total_price", MONEY),
        T.StructField("unit_price", MONEY),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("shipping_type", T.StringType()),
        T.StructField("addons", T.StringType()),
        T.StructField("addons_cnt", T.IntegerType()),
        T.StructField("addon_total", MONEY),
    ]
)

# The synthesizer's sample as a header CSV reader returns it: the order
# columns without addon_total, every one of them text.
SYNTHETIC_DEVICES = T.StructType(
    [T.StructField(f.name, T.StringType()) for f in DEVICE_ORDERS.fields if f.name != "addon_total"]
)

FILE_BODIES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

FILM_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

TOPIC_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("part_id", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
    ]
)

BANK_ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("holder_name", T.StringType()),
        T.StructField("opening_balance", MONEY),
        T.StructField("opened_at", T.TimestampType()),
    ]
)

ACCOUNT_OPS = T.StructType(
    [
        T.StructField("op_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("amount", MONEY),
    ]
)

PLATE_READS = T.StructType(
    [
        T.StructField("read_id", T.LongType()),
        T.StructField("camera_id", T.IntegerType()),
        T.StructField("read_at", T.TimestampType()),
        T.StructField("plate_text", T.StringType()),
    ]
)

CONSUMER_COMMITS = T.StructType(
    [
        T.StructField("commit_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("part_id", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "device_orders": DEVICE_ORDERS,
    "synthetic_devices": SYNTHETIC_DEVICES,
    "film_files": FILM_FILES,
    "topic_messages": TOPIC_MESSAGES,
    "bank_accounts": BANK_ACCOUNTS,
    "consumer_commits": CONSUMER_COMMITS,
    "account_ops": ACCOUNT_OPS,
    "plate_reads": PLATE_READS,
    "text_files": FILE_BODIES,
    "record_files": FILE_BODIES,
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one parquet file or folder per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def table_pattern(root: str, name: str) -> str:
    """A path pattern that fits table ``name`` alone: file streams take a table stored as one file only by a pattern."""
    return f"{root.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))

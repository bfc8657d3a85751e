"""Plain-text sources and sinks.

Uploaded text files are read whole (``wholetext``): one row per file, split
into lines inside that row, so line numbers need no shuffle. Files that are
too large for that are read in parts by many tasks. Ordered line output is
written one file per key with lines in position order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeflow.operators.positions import number_in_order
from storeflow.operators.text import explode_lines
from storeflow.plans.workspace import fresh_dir
from storeflow.sources.paths import relative_file_path


def read_text_bodies(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` as one row: ``path`` relative to ``root`` and ``body``."""
    df = spark.read.option("recursiveFileLookup", True).text(root, wholetext=True)
    return df.select(relative_file_path(root).alias("path"), F.col("value").alias("body"))


def text_scan(spark: SparkSession, root: str) -> DataFrame:
    """One row per line of every file under ``root``: path, line number from 1, line.

    Lines end only at a line feed; a final line feed starts no empty line;
    an empty file has no rows.
    """
    return explode_lines(read_text_bodies(spark, root), "body", ["path"])


def text_scan_large(spark: SparkSession, root: str) -> DataFrame:
    """The rows of :func:`text_scan` for files of any size: no task reads a file whole.

    Each file is cut into byte ranges (``spark.sql.files.maxPartitionBytes``);
    a line belongs to the range in which it begins. The lines are stored once
    with their place in the range, because a second reading may cut the files
    elsewhere when the cluster has changed. The lines of each range, summed up
    along the file, then turn these places into line numbers; no line is
    shuffled for it. Readers swallow a byte-order mark at the start of a file:
    the file's size tells, and line 1 gets it back.
    """
    source = spark.read.option("recursiveFileLookup", True).text(root, lineSep="\n")
    place = source.select(
        relative_file_path(root).alias("path"),
        F.col("_metadata.file_block_start").alias("range_start"),
        F.col("_metadata.file_size").alias("file_size"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    stored = f"{fresh_dir(spark, 'text_lines')}/lines"
    place.write.parquet(stored)
    lines = spark.read.schema(place.schema).parquet(stored)
    file = Window.partitionBy("path")
    earlier = file.orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    # every line but the last must end in a line feed, which takes one byte more
    ranges = (
        lines.groupBy("path", "range_start")
        .agg(F.min("row").alias("first_row"), F.count("row").alias("n"),
             F.sum(F.octet_length("line") + 1).alias("bytes"), F.first("file_size").alias("file_size"))
        .select("path", "range_start", "first_row",
                F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("lines_before"),
                (F.col("file_size") - F.sum("bytes").over(file) >= 2).alias("has_mark"))
    )
    number = F.col("lines_before") + F.col("row") - F.col("first_row") + 1
    line = F.when((number == 1) & F.col("has_mark"), F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line"))
    return lines.join(ranges, ["path", "range_start"]).select("path", number.alias("line_no"), line.alias("line"))


def write_ordered_lines(lines: DataFrame, key: str, position: str, line: str, out_dir: str) -> None:
    """Writes one text file per ``key`` value under ``out_dir``, lines in ``position`` order.

    Rows are hash-partitioned on the key, so each key's lines land in one
    task and one file, and sorted within the task; every line ends with a
    line feed. Earlier output in ``out_dir`` is replaced. The number of tasks
    is given, because many small files are little data that would else end up
    in one task, and opening files is what takes the time.
    """
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        lines.select(key, position, line)
        .repartition(tasks, key)
        .sortWithinPartitions(key, position)
        .select(key, F.col(line).alias("value"))
        .write.mode("overwrite")
        .partitionBy(key)
        .text(out_dir)
    )


def read_ordered_lines(spark: SparkSession, out_dir: str, key: str) -> DataFrame:
    """Reads files written by :func:`write_ordered_lines`: key, 1-based position, line."""
    df = spark.read.schema(f"value string, {key} string").text(out_dir, lineSep="\n")
    keyed = df.select(
        key,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    numbered = number_in_order(keyed, key, ["_file", "_block", "_row"], "position")
    return numbered.select(key, F.col("position").cast("int").alias("position"), "line")

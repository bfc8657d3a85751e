"""Intermediate tables on the cluster's shared storage.

A table written here survives the loss of any executor and is read back
without repeating the work that made it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from storeflow.plans.workspace import fresh_dir


class Scratch:
    """A new folder under ``spark.checkpoint.dir`` for the intermediate tables of one run."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.root = fresh_dir(spark, name)
        self._tables: list[tuple[DataFrame, str]] = []

    def save(self, df: DataFrame) -> DataFrame:
        """Write a table and return it as read back."""
        path = f"{self.root}/{len(self._tables)}"
        df.write.option("compression", "zstd").parquet(path)
        back = self.spark.read.schema(df.schema).parquet(path)
        self._tables.append((back, path))
        return back

    def drop(self, table: DataFrame) -> None:
        """Delete a table that ``save`` returned, once nothing will read it again."""
        made = next(path for back, path in self._tables if back is table)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(made)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def small_batches(spark: SparkSession, size: int = 8 << 20) -> Iterator[None]:
    """While it lasts, queries that run hand rows to Python in batches of ``size`` bytes at most."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)

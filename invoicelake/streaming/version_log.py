"""Versions of a keyed record, stored as they come and read through the keys of a micro-batch.

A micro-batch appends its versions to a short log of ``2 * merge_every`` places, which later micro-batches use again.
Every ``merge_every`` micro-batches the newer half of the log is merged into a table in buckets by key.  A read takes the
unmerged part of the log and, from the table, only the versions of the keys asked for.  So what a
micro-batch reads and writes doesn't grow with the number of micro-batches before it, only with
the versions of its own keys.

The ids of micro-batches must follow each other without gaps, as those of a stream do.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.streaming.keyed_table import KeyedTable
from invoicelake.tables import read_if_written


class VersionLog:
    """The versions below ``path``, with the columns of ``schema``: one for each ``key`` and ``version``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, version: str, buckets: int = 64,
                 merge_every: int = 16):
        self.spark, self.schema, self.key, self.identity, self.merge_every = spark, schema, key, [key, version], merge_every
        self._recent = os.path.join(path, "recent")
        self._merged = KeyedTable(spark, os.path.join(path, "merged"), schema, key, buckets)

    def _once(self, versions: DataFrame) -> DataFrame:
        return versions.dropDuplicates(self.identity)

    def _unmerged(self, batch_id: int) -> DataFrame:
        """What came since the last merge, up to ``batch_id``."""
        names = self.spark.createDataFrame([], self.schema).columns
        log = read_if_written(lambda: self.spark.read.schema(f"{self.schema}, batch_id BIGINT, place INT").parquet(self._recent))
        if log is None:
            return self.spark.createDataFrame([], self.schema)
        return log.where(F.col("batch_id").between(batch_id - batch_id % self.merge_every, batch_id)).select(*names)

    def append(self, versions: DataFrame, batch_id: int) -> None:
        """Store the versions of a micro-batch; a repeated one replaces its own."""
        names = self.spark.createDataFrame([], self.schema).columns
        place = batch_id % (2 * self.merge_every)
        (versions.select(*names, F.lit(batch_id).cast("bigint").alias("batch_id"), F.lit(place).alias("place"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("place").parquet(self._recent))
        if batch_id % self.merge_every == self.merge_every - 1:
            self._merged.merge(self._unmerged(batch_id), self._once, batch_id)

    def read(self, batch_id: int, keys: Callable[[], DataFrame]) -> DataFrame:
        """All versions stored up to ``batch_id`` of the ``keys`` (a table of one column), and perhaps some of other keys.

        ``keys`` is only called once versions have been merged."""
        unmerged = self._unmerged(batch_id)
        if self._merged.is_empty():
            return self._once(unmerged)
        wanted = keys().toDF(self.key).where(F.col(self.key).isNotNull()).distinct()
        return self._once(unmerged.unionByName(self._merged.near(wanted).join(wanted, self.key, "left_semi")))

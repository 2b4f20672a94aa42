"""Tables of keyed rows, kept current by small changes.

Rows lie in buckets by a hash of their key, and a change rewrites only the
buckets that hold its keys.  Each bucket has two places, 0 and 1: one holds
its current rows, the next version is written to the other.  So a stop midway
leaves the current rows whole, and a table never takes more than twice its size,
without any file being deleted by hand.

Which place of each bucket is current is a list of one small row a bucket.  It is
written last, in turn to one of two places itself, so a change counts as a
whole or not at all.  A repeated batch starts from the list before it and
gives the same table.

A reader that is still at work when the second change after its start arrives may find its
files replaced; it then has to read again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.tables import read_if_written

PLACES_SCHEMA = "bucket INT, place INT, batch_id BIGINT, turn INT"


class KeyedTable:
    """The table at ``path``, with the columns of ``schema``, looked up by ``key``.

    ``buckets`` should keep a bucket at about 100 MB; it can't change once the table
    exists.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, buckets: int = 64):
        self.spark, self.schema, self.key, self.buckets = spark, schema, key, buckets
        self._rows, self._places = os.path.join(path, "rows"), os.path.join(path, "places")

    def _bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _current(self, before: int | None = None) -> tuple[dict[int, int], int]:
        """The current place of each bucket that has rows, as of the last batch (before ``before``), and the place of
        that list itself."""
        stored = read_if_written(lambda: self.spark.read.schema(PLACES_SCHEMA).parquet(self._places))
        found = [] if stored is None else stored.collect()  # at most two rows a bucket
        batches = [row["batch_id"] for row in found if before is None or row["batch_id"] < before]
        newest = [row for row in found if batches and row["batch_id"] == max(batches)]
        return {row["bucket"]: row["place"] for row in newest}, newest[0]["turn"] if newest else 1

    def _read(self, places: dict[int, int]) -> DataFrame:
        own = [F.lit(False)] + [(F.col("_place") == place) & F.col("_bucket").isin([b for b, p in places.items() if p == place])
                                for place in (0, 1) if place in places.values()]
        wanted = own[0]
        for part in own[1:]:
            wanted = wanted | part
        rows = read_if_written(lambda: self.spark.read.schema(f"{self.schema}, _place INT, _bucket INT").parquet(self._rows))
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        return rows.where(wanted).drop("_place", "_bucket")

    def read(self, before: int | None = None) -> DataFrame:
        """All current rows (as they were before the batch ``before``); none if nothing was merged yet."""
        return self._read(self._current(before)[0])

    def is_empty(self) -> bool:
        """Whether no row was ever merged."""
        return not self._current()[0]

    def near(self, keys: DataFrame) -> DataFrame:
        """The rows of the buckets that the ``keys``, a table of one column, belong to."""
        places, _ = self._current()
        wanted = keys.toDF("key").select(self._bucket(F.col("key")).alias("bucket")).distinct().collect()  # at most one a bucket
        return self._read({row["bucket"]: places[row["bucket"]] for row in wanted if row["bucket"] in places})

    def merge(self, changes: DataFrame, combine: Callable[[DataFrame], DataFrame], batch_id: int) -> None:
        """Take ``changes`` into the table.  ``combine`` says which rows of a key stay (often one made of them all), whatever their
        order, and is applied to the changes and then to them and the stored rows.  ``batch_id`` grows from change to
        change; a repeated one replaces the change it repeats."""
        names = self.spark.createDataFrame([], self.schema).columns
        places, turn = self._current(before=batch_id)
        fresh = combine(changes.select(*names)).select(*names).persist()
        touched = [row["bucket"] for row in fresh.select(self._bucket(F.col(self.key)).alias("bucket")).distinct().collect()]
        if touched:
            following = {bucket: 1 - places.get(bucket, 1) for bucket in touched}
            stored = self._read({b: places[b] for b in touched if b in places})
            place = F.lit([following.get(b, 0) for b in range(self.buckets)])
            (combine(fresh.unionByName(stored.select(*names))).select(*names, self._bucket(F.col(self.key)).alias("_bucket"))
             .withColumn("_place", F.get(place, F.col("_bucket"))).repartition("_bucket")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_place", "_bucket").parquet(self._rows))
            rows = [(bucket, own, batch_id, 1 - turn) for bucket, own in (places | following).items()]
            (self.spark.createDataFrame(rows, PLACES_SCHEMA).coalesce(1).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("turn").parquet(self._places))
        fresh.unpersist()

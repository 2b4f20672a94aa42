"""Incremental polling of the product catalogue by auto-increment id.

A poll returns every row whose ``id`` exceeds the last mark; the next mark
is the largest id returned (unchanged when nothing came back).  The filter
is pushed into the scan (Parquet row-group statistics, or the ``WHERE`` of
a JDBC query), so a poll reads only new rows.  Rows changed in place after
being polled are not seen again, as with any id-based poller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.tables import read_if_written

MARK_SCHEMA = "poll BIGINT, last_id BIGINT"


def poll_products(products: DataFrame, last_id: int | None) -> DataFrame:
    """Rows with ``id > last_id`` (all rows when ``last_id`` is None)."""
    if last_id is None:
        return products
    return products.where(F.col("id") > F.lit(last_id))


def read_products_jdbc(spark: SparkSession, url: str, table: str, last_id: int | None,
                       properties: dict | None = None, num_partitions: int = 8,
                       upper_id: int | None = None) -> DataFrame:
    """A poll against a relational table: the id filter runs in the database
    and, with ``upper_id``, the read is split into ``num_partitions`` id
    ranges."""
    lower = -1 if last_id is None else last_id
    query = f"(SELECT * FROM {table} WHERE id > {int(lower)}) polled"
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if upper_id is not None and upper_id > lower + 1:
        reader = (reader.option("partitionColumn", "id").option("lowerBound", str(lower + 1))
                  .option("upperBound", str(upper_id)).option("numPartitions", str(num_partitions)))
    return reader.load()


def next_mark(polled: DataFrame, last_id: int | None) -> int | None:
    """The largest id of a poll's rows, or ``last_id`` when it was empty.
    A single aggregate over the poll; no row reaches the driver."""
    top = polled.agg(F.max("id")).first()[0]
    return last_id if top is None else int(top)


def load_mark(spark: SparkSession, path: str) -> tuple[int, int | None]:
    """``(polls so far, last id)`` from the mark table, ``(0, None)`` when
    there is none yet."""
    marks = read_if_written(lambda: spark.read.schema(MARK_SCHEMA).json(path))
    row = None if marks is None else marks.orderBy(F.desc("poll")).first()
    if row is None:
        return 0, None
    return int(row["poll"]), None if row["last_id"] is None else int(row["last_id"])


def save_mark(spark: SparkSession, path: str, poll: int, last_id: int | None) -> None:
    """Add the mark of a poll.  Earlier marks stay, so a stop at any moment
    leaves the newest complete one to resume from."""
    (spark.createDataFrame([(poll, last_id)], MARK_SCHEMA).coalesce(1)
     .write.mode("append").json(path))

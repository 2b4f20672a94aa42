"""Batch-partitioned tables written from ``foreachBatch``, and tables replaced as a whole."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invoicelake.tables import read_if_written


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch's rows as partition ``batch_id``; a replay of
    the same batch replaces them."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", *(partition_by or [])).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """All batches written so far.  Before the first row an empty table with the columns
    of ``schema``, or None without it."""
    if schema is None:
        return read_if_written(lambda: spark.read.parquet(path))
    schema += ", batch_id BIGINT"
    stored = read_if_written(lambda: spark.read.schema(schema).parquet(path))
    return spark.createDataFrame([], schema) if stored is None else stored


def read_mark(spark: SparkSession, path: str, schema: str, batch_id: int) -> Row | None:
    """The values that the last micro-batch before ``batch_id`` left at ``path``; None before the first."""
    kept = read_if_written(lambda: spark.read.schema(f"{schema}, batch_id BIGINT, turn INT").parquet(path))
    found = [] if kept is None else kept.where(F.col("batch_id") < batch_id).collect()  # at most two rows
    return max(found, key=lambda row: row["batch_id"], default=None)


def write_mark(spark: SparkSession, path: str, schema: str, batch_id: int, *values) -> None:
    """Leave ``values`` for the next micro-batch.  Two places are used in turn, so a repeated micro-batch still finds
    what the one before it left."""
    (spark.createDataFrame([(*values, batch_id, batch_id % 2)], f"{schema}, batch_id BIGINT, turn INT").coalesce(1)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("turn").parquet(path))


def next_id(spark: SparkSession, path: str, batch_id: int, base: int) -> int:
    """One more than the largest ``id`` that the micro-batch stored at ``path``, or ``base`` if it stored no row.
    Only the rows of that micro-batch are read."""
    own = read_if_written(lambda: spark.read.schema("id BIGINT").parquet(f"{path}/batch_id={batch_id}"))
    top = None if own is None else own.agg(F.max("id")).first()[0]
    return base if top is None else top + 1


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """From a changelog of updated rows, the last version of each key."""
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    return (changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_r"))
            .select(*keys, "_r.*"))


def _last_snapshot(spark: SparkSession, path: str) -> tuple[int, str] | None:
    """The number and schema of the last whole snapshot."""
    listed = read_if_written(lambda: spark.read.schema("version BIGINT, columns STRING").json(f"{path}-snapshots"))
    return None if listed is None else listed.agg(F.max(F.struct("version", "columns"))).first()[0]


def newest_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of the newest snapshot, which may be none; None before the first."""
    last = _last_snapshot(spark, path)
    if last is None:
        return None
    version, columns = last
    schema = T.StructType.fromJson(json.loads(columns))
    stored = read_if_written(lambda: spark.read.schema(T.StructType([*schema, T.StructField("batch_id", T.LongType())])).parquet(path))
    return spark.createDataFrame([], schema) if stored is None else stored.where(F.col("batch_id") == version).drop("batch_id")


def write_snapshot(df: DataFrame, path: str) -> int:
    """Write ``df`` as the next snapshot of the table at ``path``, also if it has no rows.
    Its number is listed beside the table once all rows are written, so readers of
    :func:`newest_snapshot` switch in one step, and a stop midway changes nothing for them.
    Returns the snapshot's number."""
    spark = df.sparkSession
    last = _last_snapshot(spark, path)
    version = 0 if last is None else last[0] + 1
    write_batch(df, path, version)
    spark.createDataFrame([(version, df.schema.json())], "version BIGINT, columns STRING").coalesce(1).write.mode("append").json(
        f"{path}-snapshots")
    return version

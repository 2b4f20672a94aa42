"""Record logs: ordered records read from the earliest one or from a saved
position.

A record gets its position once, when a scan first sees it, and an index of the
records' keys keeps it: the first scan numbers them from 1 in log order, a later one goes
on from the last position.  So a record that turns up late, with a time between
others, comes with the next scan, and no record comes twice.

Ranks are computed without a single-partition window: the keys are range-sorted and
materialised, each partition counts its rows, and a partition's offset is
the sum of the counts before it (one row per partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invoicelake.operators.lookup import materialize
from invoicelake.tables import read_if_written

POSITION_SCHEMA = "position BIGINT"


def with_positions(records: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``position`` = 1-based rank of each record by ``order``
    (assumed unique)."""
    ordered = materialize(records.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_row", F.col("_mid") - F.shiftleft(F.col("_part"), 33))
    counts = ordered.groupBy("_part").agg(F.count("*").alias("_n"))
    # One row per partition: a single ordered pass is cheap.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn("position", F.col("_off") + F.col("_row") + 1)
            .drop("_mid", "_part", "_row", "_off"))


def index_new_records(records: DataFrame, order: list[str], path: str) -> DataFrame:
    """Give the next positions to the records that the index at ``path`` doesn't hold, and return the whole
    index: the columns ``order``, which name a record and are never null, and ``position``."""
    spark = records.sparkSession
    schema = ", ".join([f"{name} {records.schema[name].dataType.simpleString()}" for name in order] + [POSITION_SCHEMA])
    read = lambda: spark.read.schema(schema).parquet(path)
    known, new, last = read_if_written(read), records.select(*order).distinct(), 0
    if known is not None:
        new = new.join(known, order, "left_anti")
        last = known.agg(F.max("position")).first()[0] or 0
    with_positions(new, order).select(*order, (F.col("position") + last).alias("position")).write.mode("append").parquet(path)
    return read()


def scan_from(log: DataFrame, start: str | int = "earliest") -> DataFrame:
    """Records after a saved position (all of them for ``'earliest'``)."""
    if start == "earliest":
        return log
    return log.where(F.col("position") > F.lit(int(start)))


def save_position(spark: SparkSession, path: str, scanned: DataFrame, previous: str | int) -> int:
    """Persist the last position returned (the previous one when the scan
    was empty) and return it."""
    top = scanned.agg(F.max("position")).first()[0]
    last = (0 if previous == "earliest" else int(previous)) if top is None else int(top)
    spark.createDataFrame([(last,)], POSITION_SCHEMA).coalesce(1).write.mode("append").json(path)
    return last


def load_position(spark: SparkSession, path: str) -> str | int:
    saved = read_if_written(lambda: spark.read.schema(POSITION_SCHEMA).json(path))
    last = None if saved is None else saved.agg(F.max("position")).first()[0]
    return "earliest" if last is None else int(last)


# Reference SQL (DuckDB, tables as views under their names): the invoice
# files as a record log read from the earliest record.
RECORD_LOG_FROM_EARLIEST_SQL = r"""
SELECT row_number() OVER (ORDER BY modified_at, file_name) AS position, file_name AS key, content AS value
FROM (SELECT DISTINCT file_name, modified_at, content FROM invoice_files
      WHERE regexp_full_match(file_name, '(?s).*\.json'))
"""

"""Continuous loading of envelope records into the results table, and
reports kept current as results rows stream in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.operators.reports import money_sum
from invoicelake.operators.results import RESULT_COLUMNS, flat_values, with_envelope, with_ids
from invoicelake.streaming.tables import newest_snapshot, next_id, read_mark, write_batch, write_mark, write_snapshot
from invoicelake.tables import read_if_written

LOG_SCHEMA = "key STRING, modified_at TIMESTAMP, value STRING"


def run_result_ingest(spark: SparkSession, log_dir: str, out_root: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = None) -> str:
    """Load every record of the envelope log at ``log_dir`` into
    ``<out_root>/results``; records that are not JSON objects go to
    ``<out_root>/skipped`` and the stream carries on."""
    results, skipped, marks = (os.path.join(out_root, name) for name in ("results", "skipped", "marks"))

    def load(batch: DataFrame, batch_id: int) -> None:
        # Only short rows are kept for the two writes, and the text of records that are skipped.
        readable = F.col("envelope").isNotNull()
        read = with_envelope(batch).select("key", "modified_at", F.when(~readable, F.col("value")).alias("value"),
                                           readable.alias("readable"), *flat_values()).persist()
        write_batch(read.where(~F.col("readable")).select("key", "modified_at", "value"), skipped, batch_id)
        rows = read.where("readable").withColumnRenamed("key", "file_name")
        last = read_mark(spark, marks, "next_id BIGINT", batch_id)
        base = 0 if last is None else last["next_id"]
        write_batch(with_ids(rows.select(*RESULT_COLUMNS[1:], "file_name", "modified_at"), base), results, batch_id)
        write_mark(spark, marks, "next_id BIGINT", batch_id, next_id(spark, results, batch_id, base))
        read.unpersist()

    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (reader.option("recursiveFileLookup", "true").parquet(log_dir).writeStream
             .foreachBatch(load).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return results


RESULTS_STREAM_SCHEMA = ("id BIGINT, invoiceId STRING, salesman STRING, city STRING, country STRING, "
                         "status STRING, totalAmount DOUBLE, processedAt BIGINT, "
                         "file_name STRING, modified_at TIMESTAMP")


def run_report_stream(spark: SparkSession, results_dir: str, keys: list[str], out_dir: str,
                      checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep ``sum(totalAmount)`` per ``keys`` current as results rows
    arrive.  Each invoice file counts once, also if its batch is written again
    after a stop.  The state is checkpointed; each trigger adds a snapshot of
    the whole report.  Returns the newest, largest total first."""
    if read_if_written(lambda: spark.read.schema(RESULTS_STREAM_SCHEMA).parquet(results_dir)) is None:
        write_batch(spark.createDataFrame([], RESULTS_STREAM_SCHEMA), results_dir, 0)  # no result has been stored yet
    reader = spark.readStream.schema(RESULTS_STREAM_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    agg = (reader.option("recursiveFileLookup", "true").option("ignoreMissingFiles", "true").parquet(results_dir)
           .dropDuplicates(["file_name", "modified_at"]).groupBy(*keys).agg(money_sum("totalAmount").alias("totalAmount")))

    def replace(batch: DataFrame, _batch_id: int) -> None:
        write_snapshot(batch, out_dir)

    query = (agg.writeStream.outputMode("complete").foreachBatch(replace)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    order = [F.desc("totalAmount")] + [F.asc_nulls_last(k) for k in keys]
    report = newest_snapshot(spark, out_dir)
    if report is None:
        report = spark.createDataFrame([], agg.schema)
    return report.select(*keys, "totalAmount").orderBy(*order)

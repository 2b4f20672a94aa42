"""Ingest rates and log filtering computed continuously.

Poll events may arrive behind later ones and repeated rows may arrive in
different micro-batches, so the streams keep de-duplication state without a
watermark (nothing is dropped as late) and emit updated windows at each
trigger into a changelog; the current panel is the last version of each
window.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.operators.monitoring import SLIDE, TASK, WINDOW, WINDOW_SECONDS, label_entries
from invoicelake.streaming.tables import latest_per_key, read_batches, write_batch
from invoicelake.tables import INGEST_EVENTS, LOG_LINES, read_table_stream


def run_rate_stream(spark: SparkSession, tables_dir: str, measure: str, out_root: str,
                    checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-second rate of ``measure`` (``records`` or ``errors``) per window
    and task, maintained continuously.  Returns the current panel."""
    events = read_table_stream(spark, tables_dir, INGEST_EVENTS, max_files_per_trigger)
    agg = (events.dropDuplicates(TASK + ["ts"])
           .groupBy(F.window("ts", WINDOW, SLIDE).alias("w"), *TASK)
           .agg((F.coalesce(F.sum(measure), F.lit(0)) / WINDOW_SECONDS).alias("rate"))
           .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *TASK,
                   "rate"))
    changes = os.path.join(out_root, "changes")

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changes, batch_id)

    query = (agg.writeStream.outputMode("update").foreachBatch(emit)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    stored = read_batches(spark, changes)
    if stored is None:
        return spark.createDataFrame([], "window_start TIMESTAMP, window_end TIMESTAMP, connector STRING, "
                                         "task INT, rate DOUBLE")
    return latest_per_key(stored, ["window_start", "connector", "task"]).select(
        "window_start", "window_end", "connector", "task", "rate")


def run_log_filter_stream(spark: SparkSession, tables_dir: str, out_dir: str, checkpoint_dir: str,
                          label: str = "job", value: str = "docker",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Append matching log lines to ``out_dir``, each distinct line once
    even when repeated across micro-batches."""
    lines = read_table_stream(spark, tables_dir, LOG_LINES, max_files_per_trigger)
    hit = F.coalesce(F.try_element_at("labels", F.lit(label)) == F.lit(value), F.lit(False))
    kept = (lines.where(hit).withColumn("_lk", label_entries(F.col("labels")))
            .dropDuplicates(["ts", "_lk", "line"]).select("ts", "labels", "line"))
    query = (kept.writeStream.format("parquet").option("path", out_dir)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema("ts TIMESTAMP, labels MAP<STRING, STRING>, line STRING").parquet(out_dir)

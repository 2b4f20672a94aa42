"""Loading the envelope log into the results table, with the lineage of the load, and rebuilding the table from the log."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.operators.lineage import run_events
from invoicelake.operators.results import RESULT_COLUMNS, RESULTS_SCHEMA, append_results, replace_results, result_flatten, results_scan
from invoicelake.plans.frames import DEFAULT_CLOCK_MS

LOADER_JOB = "result-loader"
LOG_SCHEMA = "key STRING, modified_at TIMESTAMP, value STRING, run_id STRING"
ENVELOPE_SCHEMA = ("original_invoice_id STRING, processed_at BIGINT, status STRING, total_amount DOUBLE, original_status STRING, "
                   "error_message STRING, raw_data VARIANT")


def load_results(spark: SparkSession, log: DataFrame, root: str, run_id: str, clock_ms: int = DEFAULT_CLOCK_MS) -> DataFrame:
    """Append the records of ``log`` to ``<root>/results`` and one lineage event for each stored row, between a START
    and a COMPLETE, to ``<root>/lineage``.  Returns the stored rows.

    The events are made from the rows as stored, so a record that was skipped has none.  A run that is
    repeated replaces its rows and events.  If the events can't be written, the rows stay.
    """
    rows = result_flatten(log.withColumnRenamed("key", "record_key"), keep=("record_key",))
    stored = append_results(rows, os.path.join(root, "results"), run_id, keep=("record_key",))
    try:
        schema = lambda columns: spark.createDataFrame([], columns).schema
        events = run_events(stored, "record_key", run_id, "sales", LOADER_JOB, [("invoices.enriched", schema(ENVELOPE_SCHEMA))],
                            [("sales.results", schema(RESULTS_SCHEMA))], clock_ms)
        (events.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id")
         .parquet(os.path.join(root, "lineage")))
    except Exception:
        logging.getLogger(__name__).exception("The lineage of run %s could not be written", run_id)
    return stored.drop("record_key")


def rebuild_results(spark: SparkSession, log_path: str, results_path: str) -> DataFrame:
    """Replace the results table, of which some or all rows are lost, by what the whole envelope log at ``log_path``
    says, and return its rows.

    A record that the log holds more than once, also from several runs, gives one row, that of the last run.  Records are
    flattened first, so only the narrow rows are shuffled.
    """
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path).withColumnRenamed("key", "file_name")
    identity = ["file_name", "modified_at"]
    rows = result_flatten(log, keep=(*identity, "run_id"))
    once = rows.groupBy(*identity).agg(F.max(F.struct("run_id", *RESULT_COLUMNS[1:])).alias("r")).select("r.*")
    replace_results(once, results_path)
    return results_scan(spark, results_path)


def load_events(events: DataFrame) -> DataFrame:
    """Lineage events with their one input and output dataset by name, and the names of their fields."""
    names = lambda side: F.transform(F.col(side)[0]["fields"], lambda field: field["name"])
    return events.select("event_type", "run_id", "job_name", "record_key", F.col("inputs")[0]["name"].alias("input_dataset"),
                         F.col("outputs")[0]["name"].alias("output_dataset"), names("inputs").alias("input_fields"),
                         names("outputs").alias("output_fields"))

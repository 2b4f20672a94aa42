"""Reading the raw input tables by name from a folder of Parquet files."""

from __future__ import annotations

from collections.abc import Callable

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from invoicelake.session import configure

INVOICE_FILES = "invoice_files"
PRODUCTS = "products"
SELLER_MESSAGES = "seller_messages"
INGEST_EVENTS = "ingest_events"
LOG_LINES = "log_lines"
LINEAGE_EVENTS = "lineage_events"
EXCHANGE_RATES = "exchange_rates"
PRODUCT_CHANGES = "product_changes"

# Schemas of the raw inputs, used by the streaming readers.
SCHEMAS = {
    INVOICE_FILES: "file_name STRING, modified_at TIMESTAMP, size_bytes BIGINT, content STRING",
    PRODUCTS: ("id BIGINT, sku STRING, name STRING, category STRING, price_usd DECIMAL(12,2), "
               "stock INT, created_at TIMESTAMP_NTZ"),
    SELLER_MESSAGES: "message_id STRING, received_at TIMESTAMP, content_type STRING, body BINARY",
    INGEST_EVENTS: ("ts TIMESTAMP, connector STRING, task INT, records BIGINT, errors BIGINT, "
                    "poll_ms DOUBLE, state STRING"),
    LOG_LINES: "ts TIMESTAMP, labels MAP<STRING, STRING>, line STRING",
    LINEAGE_EVENTS: (
        "event_type STRING, event_time TIMESTAMP, run_id STRING, job_namespace STRING, "
        "job_name STRING, "
        "inputs ARRAY<STRUCT<namespace: STRING, name: STRING, "
        "fields: ARRAY<STRUCT<name: STRING, type: STRING>>>>, "
        "outputs ARRAY<STRUCT<namespace: STRING, name: STRING, "
        "fields: ARRAY<STRUCT<name: STRING, type: STRING>>>>"),
    EXCHANGE_RATES: ("rate_id BIGINT, currency STRING, rate_date DATE, published_at TIMESTAMP, "
                     "usd_per_unit DECIMAL(18,8)"),
    PRODUCT_CHANGES: ("change_id BIGINT, committed_at TIMESTAMP, product_id BIGINT, "
                      "after STRUCT<sku: STRING, name: STRING, category: STRING, price_usd: DECIMAL(12,2), stock: INT>"),
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one input table stored as ``<tables_dir>/<name>.parquet``."""
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the Parquet files of one input table.

    ``tables_dir`` may hold the table as ``<name>.parquet`` (a file or a folder
    of part files); new part files dropped into that folder are picked up by
    later triggers.
    """
    configure(spark)
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(tables_dir)


def read_if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` opens, or None if nothing has been written there yet.
    Any other failure of the storage is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise

"""The invoice drop folder.

A listing row is one file: ``file_name``, ``modified_at`` (arrival time) and
the whole ``content``.  Only names ending exactly in ``.json`` are invoices;
in-flight and backup names are skipped.  A file is identified by
``(file_name, modified_at)``: identical repeated listing rows are one file,
and a name that comes back with a new time is a new file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from invoicelake.functions.text import is_invoice_file
from invoicelake.tables import INVOICE_FILES, read_table, read_table_stream

FILE_KEY = ["file_name", "modified_at"]


def listed_invoices(listing: DataFrame) -> DataFrame:
    """``file_name, modified_at, content`` of the listing rows that are invoice files; repeated rows stay."""
    keep = is_invoice_file(listing["file_name"]) & listing["modified_at"].isNotNull()
    return listing.where(keep).select("file_name", "modified_at", "content")


def invoice_files(listing: DataFrame) -> DataFrame:
    """One row per invoice file: ``file_name, modified_at, content``.

    Works on batch and streaming listings alike; on a stream the
    de-duplication state lives in the query's checkpoint, so a file seen
    before a restart is not emitted again.
    """
    return listed_invoices(listing).dropDuplicates(FILE_KEY)


def read_invoice_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_files(read_table(spark, tables_dir, INVOICE_FILES))


def stream_invoice_files(spark: SparkSession, tables_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    return invoice_files(read_table_stream(spark, tables_dir, INVOICE_FILES,
                                           max_files_per_trigger))


def run_invoice_file_source(spark: SparkSession, tables_dir: str, out_dir: str,
                            checkpoint_dir: str) -> DataFrame:
    """Drain the drop folder once as a checkpointed stream into ``out_dir``.

    Running it again with the same checkpoint emits only files not seen
    before.  Returns the emitted files as a batch DataFrame.
    """
    query = (stream_invoice_files(spark, tables_dir).writeStream
             .format("parquet").option("path", out_dir)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema("file_name STRING, modified_at TIMESTAMP, content STRING").parquet(out_dir)


# Reference SQL (DuckDB, tables as views under their names).

INVOICE_FILE_SOURCE_SQL = r"""
SELECT DISTINCT file_name, modified_at, content FROM invoice_files
WHERE regexp_full_match(file_name, '(?s).*\.json')
"""

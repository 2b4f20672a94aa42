"""The invoice register: one row for each invoice, as it was last sent.

Invoices are sent again, under a new file name or time, when they are paid or corrected.
The results table keeps every file, so its totals count such an invoice more than
once; the register counts it once.

A row is combined from files by a largest, a least and a count, so it is the
same for any order and any split of the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.functions import json as J
from invoicelake.functions.text import has_visible_char
from invoicelake.operators.invoices import parse_invoices
from invoicelake.operators.enrich import invoices_with_id
from invoicelake.session import configure
from invoicelake.sources.invoice_files import invoice_files
from invoicelake.streaming.keyed_table import KeyedTable
from invoicelake.tables import INVOICE_FILES, read_table_stream

AS_SENT = ["file_name", "modified_at", "status", "due_date", "currency", "seller_ssn", "total_amount"]
REGISTER_SCHEMA = ("invoice_id STRING, file_name STRING, modified_at TIMESTAMP, status STRING, due_date STRING, currency STRING, "
                   "seller_ssn STRING, total_amount DOUBLE, sent BIGINT, first_arrival TIMESTAMP")


def sent_invoices(parsed: DataFrame) -> DataFrame:
    """A register row for each parsed file that names its invoice.  The ids ``null``, empty and
    white space name none."""
    doc = lambda path: J.field(F.col("doc"), path)
    named = has_visible_char(F.col("invoice_id")) & (F.col("invoice_id") != "null")
    return invoices_with_id(parsed).where(named).select(
        "invoice_id", "file_name", "modified_at", J.json_text(doc("$.status")).alias("status"),
        J.json_text_or_null(doc("$.dueDate")).alias("due_date"), J.json_text_or_null(doc("$.currency")).alias("currency"),
        J.json_text(doc("$.seller.ssn")).alias("seller_ssn"), J.json_double(doc("$.total")).alias("total_amount"),
        F.lit(1).cast("bigint").alias("sent"), F.col("modified_at").alias("first_arrival"))


def last_sent(rows: DataFrame) -> DataFrame:
    """One row for each invoice: all values of the file that came last, and over all files their number and first arrival."""
    return rows.groupBy("invoice_id").agg(
        F.max_by(F.struct(*AS_SENT), F.struct("modified_at", "file_name")).alias("r"), F.sum("sent").alias("sent"),
        F.min("first_arrival").alias("first_arrival")).select("invoice_id", "r.*", "sent", "first_arrival")


def sync_invoice_register(spark: SparkSession, tables_dir: str, root: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Take all invoice files that weren't read before into the register below ``root``; returns the register."""
    configure(spark)
    register = KeyedTable(spark, os.path.join(root, "register"), REGISTER_SCHEMA, "invoice_id")

    def take(batch: DataFrame, batch_id: int) -> None:
        register.merge(sent_invoices(parse_invoices(batch)), last_sent, batch_id)

    files = invoice_files(read_table_stream(spark, tables_dir, INVOICE_FILES, max_files_per_trigger))
    (files.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint_dir)
     .trigger(availableNow=True).start().awaitTermination())
    return register.read()

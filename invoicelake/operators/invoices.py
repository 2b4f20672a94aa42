"""Quarantine and parsing of invoice files.

``quarantine`` decides per file whether the text is exactly one JSON value;
broken files go to the ``error`` side of the ledger and never reach the
envelope stage.  ``parse_invoices`` parses the readable files once into a
VARIANT document, unwrapping one level of double encoding, and pulls out the
typed columns every later step needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicelake.functions import json as J
from invoicelake.functions.once import with_columns_once

PROCESSED = "processed"
ERROR = "error"


def quarantine(files: DataFrame) -> DataFrame:
    """Adds ``disposition``: ``processed`` for a single JSON value (any type),
    ``error`` for empty, truncated or trailing-garbage text."""
    ok, _ = J.strict_json(F.col("content"))
    return files.withColumn("disposition", disposition(ok))


def disposition(readable):
    return F.when(readable, F.lit(PROCESSED)).otherwise(F.lit(ERROR))


def write_ledger(ledger: DataFrame, path: str) -> None:
    """Write the quarantine ledger, one folder per disposition."""
    (ledger.select("file_name", "modified_at", "disposition")
     .write.mode("overwrite").partitionBy("disposition").parquet(path))


def parse_invoices(files: DataFrame) -> DataFrame:
    """Parse every file; keeps the input columns and adds

    * ``readable``: the file is one JSON value (quarantine's ``processed``)
    * ``doc``: the document after unwrapping a JSON string once (VARIANT)
    * ``root_type``: object, array, string, number, boolean, null, or
      ``invalid`` when an unwrapped string does not parse
    * ``has_invoice_id`` and ``invoice_id`` (text rules of the service)
    """
    content = F.col("content")
    staged = J.with_strict_json(files, content, "_ok", "_first")
    staged = staged.withColumn("_lead", F.when(F.col("_ok"), J.leading_char(content)))
    staged = staged.withColumn("_wrapped", F.coalesce(F.col("_lead") == '"', F.lit(False)))
    staged = staged.withColumn(
        "_inner_text", F.when(F.col("_wrapped"), F.try_variant_get(F.col("_first"), "$", "string")))
    staged = J.with_strict_json(staged, F.col("_inner_text"), "_inner_ok", "_inner_value")
    staged = staged.withColumn(
        "_inner_lead", F.when(F.col("_inner_ok"), J.leading_char(F.col("_inner_text"))))
    doc = F.when(F.col("_wrapped"), F.col("_inner_value")).otherwise(F.col("_first"))
    root_type = (F.when(~F.col("_ok"), F.lit(None).cast("string"))
                 .when(F.col("_wrapped") & ~F.col("_inner_ok"), F.lit("invalid"))
                 .when(F.col("_wrapped"), J.kind_from_char(F.col("_inner_lead")))
                 .otherwise(J.kind_from_char(F.col("_lead"))))
    staged = staged.withColumn("doc", doc).withColumn("root_type", root_type)
    staged = staged.withColumn("_id", J.field(F.col("doc"), "$.invoiceId"))
    has_id = F.coalesce((F.col("root_type") == "object") & F.col("_id").isNotNull(), F.lit(False))
    helpers = ["_ok", "_first", "_lead", "_wrapped", "_inner_text", "_inner_ok", "_inner_value",
               "_inner_lead", "_id", "doc", "root_type"]
    return with_columns_once(staged, {
        "readable": F.col("_ok"),
        "doc": F.col("doc"),
        "root_type": F.col("root_type"),
        "has_invoice_id": has_id,
        "invoice_id": F.when(has_id, J.json_text(F.col("_id"))),
    }, drop=helpers)


def invoice_parse_view(parsed: DataFrame) -> DataFrame:
    """The readable files with their root type and invoice id."""
    return (parsed.where("readable")
            .select("file_name", "modified_at", "root_type", "has_invoice_id", "invoice_id"))

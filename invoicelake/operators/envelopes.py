"""PROCESSED and ERROR envelopes, the envelope log record and the flat
results row, all in one projection over the readable files.

An invoice with ``invoiceId`` becomes PROCESSED: its id, the run's clock,
its ``total`` read as a double (never recomputed from the items), its own
``status`` text and the enriched document.  Any other readable file becomes
ERROR with a reason and the original text.  Broken files never get here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicelake.functions import json as J
from invoicelake.operators.enrich import (FILE_KEY, Lookups, invoices_with_id,
                                          item_enrichment, item_rows, item_summary,
                                          seller_enrichment, with_enriched_document)

PROCESSED = "PROCESSED"
ERROR = "ERROR"
MALFORMED_JSON = "MALFORMED_JSON"
NOT_AN_OBJECT = "NOT_AN_OBJECT"
MISSING_INVOICE_ID = "MISSING_INVOICE_ID"

ENVELOPE_COLUMNS = ["original_invoice_id", "processed_at", "status", "total_amount",
                    "original_status", "error_message", "raw_data"]
RESULT_COLUMNS = ["invoiceId", "salesman", "city", "country", "status", "totalAmount",
                  "processedAt"]


def envelopes(parsed: DataFrame, lookups: Lookups | None, clock_ms: int, with_items: bool = True,
              with_document: bool = True, with_seller: bool = True) -> DataFrame:
    """One envelope per readable file (``parsed`` from ``parse_invoices``).

    Columns: file key, the envelope fields (the document as
    ``raw_variant``; see :func:`with_raw_text` for its text), the lookup
    outcome (``seller_ssn``,
    ``seller_lookup_status``, ``seller_version``, ``items_found``,
    ``items_not_found``), the flat results values and ``currency``.
    ``with_items=False`` skips the item lookup for reports that only need
    the seller; ``with_document=False`` skips rebuilding the document;
    ``with_seller=False`` (which implies neither) skips every lookup, for
    reports on the envelope fields alone (seller columns are then null).
    """
    # With items, the parsed files are read by two branches that meet again
    # by file key.  Both keep the partitioning of the de-duplication shuffle
    # (Spark reuses that one shuffle), so the documents are never shuffled
    # again; callers that cache ``parsed`` also avoid parsing twice.
    readable = parsed.where("readable")
    if not with_seller:
        with_items = with_document = False
        nothing = F.lit(None).cast("string")
        out = readable.select("*", F.lit(False).alias("seller_checked"), nothing.alias("seller_ssn"),
                              *[F.lit(None).cast("variant").alias(c) for c in ("_own_name", "_own_city",
                                                                              "_own_country")],
                              *[nothing.alias(c) for c in ("_s_name", "_s_city", "_s_country",
                                                           "seller_lookup_status", "seller_version")])
    else:
        out = seller_enrichment(readable, lookups)
    if with_items:
        summary = item_summary(item_enrichment(item_rows(invoices_with_id(readable)), lookups),
                               with_document)
        out = out.join(summary, FILE_KEY, "left")
    else:
        out = (out.withColumn("items_found", F.lit(None).cast("int"))
               .withColumn("items_not_found", F.lit(None).cast("int")))
    if not (with_items and with_document):
        out = out.withColumn("_item_updates", F.lit(None).cast(
            "array<struct<pos:int,product_lookup_status:string,_set_name:string,_set_category:string>>"))

    doc = F.col("doc")
    ok = F.col("has_invoice_id")
    error_message = (F.when(F.col("root_type") == "invalid", F.lit(MALFORMED_JSON))
                     .when(F.col("root_type") == "object", F.lit(MISSING_INVOICE_ID))
                     .otherwise(F.lit(NOT_AN_OBJECT)))
    out = (out
           .withColumn("original_invoice_id", F.when(ok, F.col("invoice_id")))
           .withColumn("processed_at", F.lit(clock_ms).cast("bigint"))
           .withColumn("status", F.when(ok, F.lit(PROCESSED)).otherwise(F.lit(ERROR)))
           .withColumn("total_amount", F.when(ok, J.json_double(J.field(doc, "$.total"))))
           .withColumn("original_status", F.when(ok, J.json_text(J.field(doc, "$.status"))))
           .withColumn("error_message", F.when(~ok, error_message))
           .withColumn("currency", F.when(ok, J.json_text_or_null(J.field(doc, "$.currency"))))
           .withColumn("subtotal", F.when(ok, J.json_number(J.field(doc, "$.subtotal"))))
           .withColumn("seller_lookup_status", F.when(ok, F.col("seller_lookup_status")))
           .withColumn("seller_version", F.when(ok, F.col("seller_version")))
           .withColumn("items_found", F.when(ok, F.coalesce("items_found", F.lit(0))))
           .withColumn("items_not_found", F.when(ok, F.coalesce("items_not_found", F.lit(0)))))
    if with_document:
        out = with_enriched_document(out, "_enriched")
        out = out.withColumn("raw_variant", F.when(ok, F.col("_enriched")).otherwise(
            F.col("content").cast("variant")))
    # The flat results row, as the results loader reads the envelope: the
    # seller text from the enriched document, JSON null read as null.
    out = (out
           .withColumn("invoiceId", F.col("original_invoice_id"))
           .withColumn("salesman", F.when(ok, F.coalesce("_s_name", J.json_text_or_null(F.col("_own_name")))))
           .withColumn("city", F.when(ok, F.coalesce("_s_city", J.json_text_or_null(F.col("_own_city")))))
           .withColumn("country", F.when(ok, F.coalesce("_s_country",
                                                        J.json_text_or_null(F.col("_own_country")))))
           .withColumn("totalAmount", F.coalesce("total_amount", F.lit(0.0)))
           .withColumn("processedAt", F.col("processed_at")))
    keep = [*FILE_KEY, "content", "root_type", "seller_ssn", "seller_lookup_status", "seller_version",
            "items_found", "items_not_found", "currency", "subtotal", "original_invoice_id", "processed_at",
            "status", "total_amount", "original_status", "error_message",
            "invoiceId", "salesman", "city", "country", "totalAmount", "processedAt"]
    if with_document:
        keep += ["raw_variant"]
    return out.select(*keep)


def with_raw_text(env: DataFrame) -> DataFrame:
    """Adds ``raw_data`` as text: the enriched document as JSON for
    PROCESSED, the original file text for ERROR."""
    return env.withColumn("raw_data", F.when(F.col("status") == PROCESSED, F.to_json("raw_variant"))
                          .otherwise(F.col("content")))


def log_records(env: DataFrame, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Envelope log records: ``key`` (file name), ``modified_at`` and
    ``value``, the JSON object of the non-null envelope fields with
    ``raw_data`` as the enriched object (PROCESSED) or the original text
    (ERROR).  The columns ``keep`` of the envelope stay beside it, for steps that need
    only short values."""
    value = F.to_json(F.struct(
        "original_invoice_id", "processed_at", "status", "total_amount", "original_status",
        "error_message", F.col("raw_variant").alias("raw_data")))
    return env.select(F.col("file_name").alias("key"), "modified_at", value.alias("value"), *keep)


def without_used_text(parsed: DataFrame) -> DataFrame:
    """Parsed files of which only those without an invoice id keep their text.  Envelopes of the others hold
    the document, so a job that stores parsed files needn't store both."""
    return parsed.withColumn("content", F.when(~F.col("has_invoice_id"), F.col("content")))

"""Enrichment by processing order: an invoice sees what is stored when it is handled.

Here a product or seller version counts from the micro-batch that stored it, not
from its own arrival time.  An invoice handled later finds it, even if the version
carries a later time than the invoice; one handled earlier doesn't, and is never
revised.  Versions of a micro-batch are stored before its invoices are handled.

The lookup state is one row a SKU and one an SSN, each with the micro-batch that
stored it (``stored_in``).  A micro-batch reads and rewrites only the buckets of
the keys that it holds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.functions import json as J
from invoicelake.operators.enrich import Lookups, invoices_with_id, item_rows, product_lookup_table, seller_lookup_table
from invoicelake.operators.envelopes import envelopes
from invoicelake.operators.invoices import parse_invoices
from invoicelake.operators.products import product_key_filter
from invoicelake.operators.sellers import decode_messages, extract_sellers, seller_key_filter
from invoicelake.plans.frames import DEFAULT_CLOCK_MS
from invoicelake.session import configure
from invoicelake.streaming.invoice_stream import (ENVELOPE_STREAM_COLUMNS, ENVELOPE_STREAM_SCHEMA, FEED_INVOICE, FEED_PRODUCT,
                                                  FEED_SELLER, tagged_feeds)
from invoicelake.streaming.keyed_table import KeyedTable
from invoicelake.streaming.tables import read_batches, write_batch
from invoicelake.tables import INVOICE_FILES, PRODUCTS, SELLER_MESSAGES, read_table_stream


def last_stored_product(rows: DataFrame) -> DataFrame:
    """The whole row stored last for each SKU; within a micro-batch the one with the largest id."""
    return rows.groupBy("sku").agg(F.max_by(F.struct("id", "name", "category", "stored_in"), F.struct("stored_in", "id")).alias("r")).select(
        "sku", "r.*")


def last_stored_seller(rows: DataFrame) -> DataFrame:
    """The whole version stored last for each SSN; within a micro-batch the one received last."""
    return rows.groupBy("ssn").agg(F.max_by(
        F.struct("message_id", "received_at", "sellerName", "city", "country", "stored_in"),
        F.struct("stored_in", "received_at", "message_id")).alias("r")).select("ssn", "r.*")


class ProcessingOrderJob:
    """The lookup state and envelopes below ``root``, and the step from one micro-batch to the next."""

    def __init__(self, spark: SparkSession, root: str, clock_ms: int = DEFAULT_CLOCK_MS):
        self.spark, self.clock_ms, self.envelopes = spark, clock_ms, os.path.join(root, "envelopes")
        self.products = KeyedTable(spark, os.path.join(root, "products"),
                                   "sku STRING, id BIGINT, name STRING, category STRING, stored_in BIGINT", "sku")
        self.sellers = KeyedTable(spark, os.path.join(root, "sellers"),
                                  "ssn STRING, message_id STRING, received_at TIMESTAMP, sellerName STRING, city STRING, "
                                  "country STRING, stored_in BIGINT", "ssn")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        configure(self.spark)
        batch = batch.persist()
        stored_in = F.lit(batch_id).cast("bigint")
        products = product_key_filter(batch.where(F.col("feed") == FEED_PRODUCT).select("product.*"))
        self.products.merge(products.withColumn("stored_in", stored_in), last_stored_product, batch_id)
        messages = batch.where(F.col("feed") == FEED_SELLER).select("message.*")
        sellers = seller_key_filter(extract_sellers(decode_messages(messages)))
        self.sellers.merge(sellers.withColumn("stored_in", stored_in), last_stored_seller, batch_id)

        parsed = parse_invoices(batch.where(F.col("feed") == FEED_INVOICE).select(
            F.col("rec").alias("file_name"), "modified_at", "content")).persist()
        invoices = invoices_with_id(parsed)
        ssns = invoices.select(J.json_text(J.field(F.col("doc"), "$.seller.ssn")))
        current = lambda rows: rows.withColumn("is_current", F.lit(True))
        look = Lookups(
            lambda: product_lookup_table(current(self.products.near(item_rows(invoices).select("item_id"))), as_of=False),
            lambda: seller_lookup_table(current(self.sellers.near(ssns)), as_of=False))
        write_batch(envelopes(parsed, look, self.clock_ms, with_document=False).select(*ENVELOPE_STREAM_COLUMNS), self.envelopes, batch_id)
        parsed.unpersist()
        batch.unpersist()


def run_in_processing_order(spark: SparkSession, tables_dir: str, root: str, checkpoint_dir: str, clock_ms: int = DEFAULT_CLOCK_MS,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Handle all records of the three feeds that are there and weren't handled before; returns all envelopes so far.

    ``max_files_per_trigger`` says how many files of each feed make a micro-batch.
    """
    job = ProcessingOrderJob(spark, root, clock_ms)
    feeds = (read_table_stream(spark, tables_dir, name, max_files_per_trigger) for name in (INVOICE_FILES, PRODUCTS, SELLER_MESSAGES))
    (tagged_feeds(*feeds).writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint_dir)
     .trigger(availableNow=True).start().awaitTermination())
    return read_batches(spark, job.envelopes, ENVELOPE_STREAM_SCHEMA).select(*ENVELOPE_STREAM_COLUMNS)

"""Continuous enrichment from the three feeds to the results table.

The invoice files, product rows and seller messages are read as three
checkpointed streams and unioned into one, de-duplicated per record
identity (the state lives in the checkpoint, without a watermark, so no
late record is dropped).  Each micro-batch, in ``foreachBatch``:

1. appends its product and seller versions to the version logs
   (the lookup state, stored as tables and kept across restarts);
2. quarantines its invoice files into the ledger;
3. enriches its readable invoices against every version of their products and
   sellers stored so far, as of each invoice's arrival;
4. appends envelopes, envelope log records, results rows and lineage;
5. records its own progress as an ingest event, so that the health board can show
   the enrichment beside the connectors.

Feeds are delivered in arrival order, so every version an invoice may see
is stored by the time the invoice is processed, and the outcome does not
depend on how arrivals are split into micro-batches.  (Product rows come in the
order of their ids: a row arrives no earlier than those of the micro-batches before.)  All writes replace the
batch's own partition, so a replayed batch adds nothing twice.
"""

from __future__ import annotations

import os
import time
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from invoicelake.functions import json as J
from invoicelake.operators.enrich import FILE_KEY, invoices_with_id, item_rows, lookups_from_versions
from invoicelake.operators.envelopes import PROCESSED, envelopes, log_records, without_used_text
from invoicelake.operators.invoices import disposition, parse_invoices
from invoicelake.operators.lineage import run_events
from invoicelake.operators.products import PRODUCT_COLUMNS, product_intervals, product_key_filter_keep_arrival, with_arrival
from invoicelake.operators.results import RESULT_COLUMNS, RESULTS_SCHEMA, with_ids
from invoicelake.operators.sellers import decode_messages, extract_sellers, seller_key_filter, seller_version_history
from invoicelake.plans.frames import DEFAULT_CLOCK_MS
from invoicelake.session import configure
from invoicelake.functions.text import is_invoice_file
from invoicelake.streaming.tables import next_id, read_batches, read_mark, write_batch, write_mark
from invoicelake.streaming.version_log import VersionLog
from invoicelake.tables import (INGEST_EVENTS, INVOICE_FILES, PRODUCTS, SCHEMAS, SELLER_MESSAGES,
                                read_if_written, read_table_stream)

FEED_INVOICE, FEED_PRODUCT, FEED_SELLER = "invoice", "product", "seller"
STREAM_CONNECTOR = "invoice-enricher"
# What a micro-batch leaves for the next: the first free id of the results and the arrival of the last product row in
# microseconds.
MARK_SCHEMA = "next_id BIGINT, products_until BIGINT"
SELLER_VERSION_SCHEMA = "message_id STRING, received_at TIMESTAMP, ssn STRING, sellerName STRING, city STRING, country STRING"

ENVELOPE_STREAM_COLUMNS = ["file_name", "modified_at", "original_invoice_id", "status", "total_amount",
                           "original_status", "error_message", "seller_lookup_status",
                           "seller_version", "items_found"]
ENVELOPE_STREAM_SCHEMA = ("file_name STRING, modified_at TIMESTAMP, original_invoice_id STRING, status STRING, total_amount DOUBLE, "
                          "original_status STRING, error_message STRING, seller_lookup_status STRING, seller_version STRING, "
                          "items_found INT")
# What the envelope log holds beside its JSON text.
LOGGED_COLUMNS = [*ENVELOPE_STREAM_COLUMNS[2:], *(c for c in RESULT_COLUMNS[1:] if c != "status")]
LOGGED_SCHEMA = (f"key STRING, {ENVELOPE_STREAM_SCHEMA.removeprefix('file_name STRING, ')}, invoiceId STRING, salesman STRING, "
                 "city STRING, country STRING, totalAmount DOUBLE, processedAt BIGINT")


def tagged_feeds(listing: DataFrame, prod: DataFrame, sell: DataFrame) -> DataFrame:
    """The three feeds as one stream of tagged records, each record once:
    invoice files by ``(file_name, modified_at)``, product rows by ``id``
    and messages by ``message_id``."""
    spark = listing.sparkSession
    inv = listing.where(is_invoice_file(F.col("file_name")))
    no_product = F.lit(None).cast(_struct(spark, SCHEMAS[PRODUCTS])).alias("product")
    no_message = F.lit(None).cast(_struct(spark, SCHEMAS[SELLER_MESSAGES])).alias("message")
    no_file = [F.lit(None).cast("string").alias("content")]
    return (inv.select(F.lit(FEED_INVOICE).alias("feed"), F.col("file_name").alias("rec"), "modified_at",
                       "content", no_product, no_message)
            .unionByName(prod.select(F.lit(FEED_PRODUCT).alias("feed"), F.col("id").cast("string").alias("rec"),
                                     F.lit(None).cast("timestamp").alias("modified_at"), *no_file,
                                     F.struct(*prod.columns).alias("product"), no_message))
            .unionByName(sell.select(F.lit(FEED_SELLER).alias("feed"), F.col("message_id").alias("rec"),
                                     F.lit(None).cast("timestamp").alias("modified_at"), *no_file,
                                     no_product, F.struct(*sell.columns).alias("message")))
            .dropDuplicates(["feed", "rec", "modified_at"]))


def _struct(spark: SparkSession, ddl: str):
    """The struct type of a table schema."""
    return spark.createDataFrame([], ddl).schema


class InvoiceStreamJob:
    """Paths and the per-batch step of the continuous enrichment."""

    def __init__(self, spark: SparkSession, out_root: str, clock_ms: int = DEFAULT_CLOCK_MS,
                 run_id: str = "stream"):
        self.spark, self.root, self.clock_ms, self.run_id = spark, out_root, clock_ms, run_id
        self.products = VersionLog(spark, self.path("product_versions"), f"{SCHEMAS[PRODUCTS]}, arrived_at TIMESTAMP", "sku", "id")
        self.sellers = VersionLog(spark, self.path("seller_versions"), SELLER_VERSION_SCHEMA, "ssn", "message_id")

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark, started = self.spark, time.monotonic()
        configure(spark)
        batch = batch.persist()
        last = read_mark(spark, self.path("marks"), MARK_SCHEMA, batch_id)
        base, products_until = (0, None) if last is None else (last["next_id"], last["products_until"])
        products = with_arrival(batch.where(F.col("feed") == FEED_PRODUCT).select("product.*")).withColumn(
            "arrived_at", F.greatest("arrived_at", F.timestamp_micros(F.lit(products_until).cast("bigint")))).persist()
        self.products.append(product_key_filter_keep_arrival(products), batch_id)
        msgs = batch.where(F.col("feed") == FEED_SELLER).select("message.*")
        versions = seller_key_filter(extract_sellers(decode_messages(msgs)))
        self.sellers.append(versions, batch_id)

        files = batch.where(F.col("feed") == FEED_INVOICE).select(
            F.col("rec").alias("file_name"), "modified_at", "content")
        parsed = without_used_text(parse_invoices(files)).persist()
        write_batch(parsed.select(*FILE_KEY, disposition(F.col("readable")).alias("disposition")),
                    self.path("ledger"), batch_id, ["disposition"])

        invoices = invoices_with_id(parsed)
        p_rows = self.products.read(batch_id, lambda: item_rows(invoices).select("item_id"))
        s_rows = self.sellers.read(batch_id, lambda: invoices.select(J.json_text(J.field(F.col("doc"), "$.seller.ssn"))))
        look = lookups_from_versions(product_intervals(p_rows), seller_version_history(s_rows), as_of=True)
        env = envelopes(parsed, look, self.clock_ms)
        # The results rows are the envelope log flattened.  Their values are stored beside each record, so documents
        # are enriched once, neither kept for more writes nor parsed back.
        write_batch(log_records(env, LOGGED_COLUMNS), self.path("envelope_log"), batch_id)
        logged = self._own_rows("envelope_log", LOGGED_SCHEMA, batch_id).withColumnRenamed("key", "file_name")
        write_batch(logged.select(*ENVELOPE_STREAM_COLUMNS), self.path("envelopes"), batch_id)
        write_batch(with_ids(logged.select(*RESULT_COLUMNS[1:], *FILE_KEY), base), self.path("results"), batch_id)
        try:
            from invoicelake.plans.batch import ENRICHER_JOB, JOB_NAMESPACE
            events = run_events(logged, "file_name", f"{self.run_id}-{batch_id}", JOB_NAMESPACE,
                                ENRICHER_JOB, [("invoices", files.schema), ("products", p_rows.select(*PRODUCT_COLUMNS).schema),
                                               ("sellers", s_rows.schema)],
                                [("envelopes", log_records(env).schema)], self.clock_ms)
            write_batch(events, self.path("lineage"), batch_id)
        except Exception:  # lineage must never stop the data job
            pass
        self._record_progress(logged, batch_id, started)
        until = products.agg(F.unix_micros(F.max("arrived_at"))).first()[0] or products_until
        write_mark(spark, self.path("marks"), MARK_SCHEMA, batch_id, next_id(spark, self.path("results"), batch_id, base), until)
        products.unpersist()
        parsed.unpersist()
        batch.unpersist()

    def _own_rows(self, name: str, schema: str, batch_id: int) -> DataFrame:
        """What the micro-batch itself stored in the table ``name``."""
        stored = read_if_written(lambda: self.spark.read.schema(schema).parquet(f"{self.path(name)}/batch_id={batch_id}"))
        return self.spark.createDataFrame([], schema) if stored is None else stored

    def _record_progress(self, logged: DataFrame, batch_id: int, started: float) -> None:
        """Append the batch to ``ingest_events``, unless it had no invoice files.  Every readable file gave an envelope;
        unreadable files and those without an invoice id are errors."""
        files = self._own_rows("ledger", "file_name STRING", batch_id).count()
        records, invoices = logged.agg(F.count("*"), F.count_if(F.col("status") == PROCESSED)).first()
        if files:
            event = (datetime.now(timezone.utc), STREAM_CONNECTOR, 0, records, files - invoices, (time.monotonic() - started) * 1000, "RUNNING")
            write_batch(self.spark.createDataFrame([event], SCHEMAS[INGEST_EVENTS]), self.path("ingest_events"), batch_id)


def start_invoice_stream(job: InvoiceStreamJob, listing: DataFrame, products: DataFrame, messages: DataFrame,
                         checkpoint_dir: str, every: str | None = None) -> StreamingQuery:
    """Start ``job`` on any three streams with the columns of the invoice listing,
    the product rows and the seller messages.  With ``every`` (such as ``"10 seconds"``) it
    looks for new records at that interval until it is stopped; without, it
    ends when it has processed everything available."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (tagged_feeds(listing, products, messages).writeStream.foreachBatch(job.process)
            .option("checkpointLocation", checkpoint_dir).trigger(**trigger).start())


def run_invoice_stream(spark: SparkSession, tables_dir: str, out_root: str, checkpoint_dir: str,
                       clock_ms: int = DEFAULT_CLOCK_MS, max_files_per_trigger: int | None = None) -> InvoiceStreamJob:
    """Process everything available (``availableNow``) and stop; running it
    again with the same checkpoint resumes after the last committed batch."""
    job = InvoiceStreamJob(spark, out_root, clock_ms)
    listing, products, messages = (read_table_stream(spark, tables_dir, name, max_files_per_trigger)
                                   for name in (INVOICE_FILES, PRODUCTS, SELLER_MESSAGES))
    start_invoice_stream(job, listing, products, messages, checkpoint_dir).awaitTermination()
    return job


def stream_envelopes(spark: SparkSession, job: InvoiceStreamJob) -> DataFrame:
    return read_batches(spark, job.path("envelopes"), ENVELOPE_STREAM_SCHEMA).select(*ENVELOPE_STREAM_COLUMNS)


def stream_results(spark: SparkSession, job: InvoiceStreamJob) -> DataFrame:
    return read_batches(spark, job.path("results"), RESULTS_SCHEMA).select(*RESULT_COLUMNS)


def stream_progress(spark: SparkSession, job: InvoiceStreamJob) -> DataFrame:
    """The ingest events of the batches so far, each with the ``day`` of the first invoice file in it."""
    days = read_batches(spark, job.path("ledger"), "file_name STRING, modified_at TIMESTAMP, disposition STRING").groupBy(
        "batch_id").agg(F.to_date(F.min("modified_at")).alias("day"))
    events = read_batches(spark, job.path("ingest_events"), SCHEMAS[INGEST_EVENTS])
    return events.join(days, "batch_id").drop("batch_id").select("day", *[c for c in events.columns if c != "batch_id"])

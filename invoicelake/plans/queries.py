"""Named queries: each is a function of a Spark session and the folder
holding the input tables, returning a DataFrame.

Jobs that must persist state (ledgers, version logs, checkpoints) write
below a new run folder in the session's shared checkpoint folder.
"""

from __future__ import annotations

import os
import secrets
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.operators import lineage as L
from invoicelake.operators import monitoring as M
from invoicelake.operators import reports as R
from invoicelake.operators.enrich import (FILE_KEY, invoices_with_id, item_enrichment, item_rows,
                                          item_summary, seller_columns, seller_enrichment)
from invoicelake.operators.envelopes import ERROR, PROCESSED, envelopes, log_records, with_raw_text
from invoicelake.operators.invoices import invoice_parse_view, quarantine, write_ledger
from invoicelake.operators import product_sales as S
from invoicelake.operators.numbering import missing_invoice_numbers as gaps_in_numbering
from invoicelake.operators.products import (product_key_filter, product_version_history,
                                            products_latest_by_sku)
from invoicelake.operators.pseudonyms import pseudonymised
from invoicelake.operators.receivables import receivables_aging as open_receivables
from invoicelake.operators.receivables import seller_sales_reconciliation as reconcile_sales
from invoicelake.operators.results import RESULT_COLUMNS, RESULTS_SCHEMA, append_results, result_flatten, results_scan
from invoicelake.operators.sellers import (decode_messages, extract_sellers, seller_key_filter,
                                           seller_message_rejects, seller_version_history,
                                           seller_versions, seller_xml_extract, sellers_latest_by_ssn,
                                           stored_seller_versions)
from invoicelake.plans.batch import invoice_batch_run
from invoicelake.plans.dimensions import product_catalog_sync, seller_registry_sync
from invoicelake.plans.frames import (DEFAULT_CLOCK_MS, DEFAULT_RUN_ID, Flow, envelope_frame, lookups,
                                      parsed_invoices)
from invoicelake.plans.results_load import load_events, load_results, rebuild_results
from invoicelake.session import configure, run_folder
from invoicelake.sources.invoice_files import invoice_files, read_invoice_files, run_invoice_file_source
from invoicelake.sources.products import load_mark, next_mark, poll_products, save_mark
from invoicelake.sources.record_log import index_new_records, load_position, save_position, scan_from
from invoicelake.streaming.invoice_stream import run_invoice_stream, stream_envelopes, stream_results
from invoicelake.streaming.monitoring_stream import run_log_filter_stream, run_rate_stream
from invoicelake.streaming.processing_order import run_in_processing_order
from invoicelake.streaming.product_changes import sync_product_changes
from invoicelake.streaming.register import sync_invoice_register
from invoicelake.streaming.tables import newest_snapshot, read_batches, write_snapshot
from invoicelake.streaming.results_stream import run_report_stream, run_result_ingest
from invoicelake.streaming.sources import run_seller_message_source
from invoicelake.tables import (EXCHANGE_RATES, INGEST_EVENTS, INVOICE_FILES, LINEAGE_EVENTS, LOG_LINES, PRODUCT_CHANGES, PRODUCTS,
                                SCHEMAS, SELLER_MESSAGES, read_table)


def _folder(spark: SparkSession, job: str) -> str:
    return run_folder(spark, job)


# ---------------------------------------------------------------- sources

def invoice_file_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each invoice file's whole text exactly once, read as a checkpointed
    stream of the drop folder."""
    root = _folder(spark, "invoice-file-source")
    return run_invoice_file_source(spark, tables_dir, os.path.join(root, "files"),
                                   os.path.join(root, "checkpoint"))


def invoice_file_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: ``processed`` when the text is one JSON value, else
    ``error``; the ledger is written partitioned by disposition."""
    configure(spark)
    path = os.path.join(_folder(spark, "invoice-quarantine"), "ledger")
    write_ledger(quarantine(read_invoice_files(spark, tables_dir)), path)
    return spark.read.schema("file_name STRING, modified_at TIMESTAMP, disposition STRING").parquet(path)


def invoice_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable files with root type and invoice id."""
    return invoice_parse_view(parsed_invoices(spark, tables_dir))


def product_incremental_source(spark: SparkSession, tables_dir: str, last_id: int | None = None,
                               state: str | None = None) -> DataFrame:
    """Rows past the mark kept in the folder ``state`` (a new one if not
    given), or past ``last_id`` if there is none yet; the next mark is added."""
    configure(spark)
    mark = os.path.join(state or _folder(spark, "product-poll"), "mark")
    polls, seen = load_mark(spark, mark)
    seen = last_id if seen is None else seen
    polled = poll_products(read_table(spark, tables_dir, PRODUCTS), seen)
    save_mark(spark, mark, polls + 1, next_mark(polled, seen))
    return polled.select("id", "sku", "name", "category", "price_usd", "stock", "created_at")


def seller_message_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed seller bodies decoded as UTF-8, once per message, read as a
    checkpointed stream."""
    root = _folder(spark, "seller-message-source")
    return run_seller_message_source(spark, tables_dir, os.path.join(root, "messages"),
                                     os.path.join(root, "checkpoint"))


def record_log_scan(spark: SparkSession, tables_dir: str, start: str | int = "earliest",
                    state: str | None = None) -> DataFrame:
    """Invoice files as an ordered record log, read from the position kept in the folder
    ``state``, or from ``start`` if there is none yet; the last position returned is saved.
    Scans with the same ``state`` return each file once, also one that turns up late."""
    configure(spark)
    state = state or _folder(spark, "record-log")
    position = os.path.join(state, "position")
    saved = load_position(spark, position)
    start = start if saved == "earliest" else saved
    listing = read_table(spark, tables_dir, INVOICE_FILES)
    index = index_new_records(invoice_files(listing), ["modified_at", "file_name"], os.path.join(state, "index"))
    wanted = scan_from(index, start)
    save_position(spark, position, wanted, start)
    # Only the texts of the wanted files are read on.
    return invoice_files(listing.join(wanted, FILE_KEY, "left_semi")).join(wanted, FILE_KEY).select(
        "position", F.col("file_name").alias("key"), F.col("content").alias("value"))


# ------------------------------------------------------ parse and dimensions

def product_key_filter_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product rows with a non-blank SKU."""
    return product_key_filter(read_table(spark, tables_dir, PRODUCTS))


def seller_xml_extract_query(spark: SparkSession, tables_dir: str, accept_json: bool = False) -> DataFrame:
    """The eight seller fields of each message, ``ok`` false on rejects."""
    msgs = decode_messages(read_table(spark, tables_dir, SELLER_MESSAGES))
    return seller_xml_extract(msgs, accept_json).dropDuplicates(["message_id"])


def seller_key_filter_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seller versions: messages that yield an SSN."""
    return seller_versions(read_table(spark, tables_dir, SELLER_MESSAGES))


def products_latest_by_sku_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last row per SKU, kept current by the catalogue poller."""
    return product_catalog_sync(spark, tables_dir, _folder(spark, "product-catalog"))


def sellers_latest_by_ssn_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last version per SSN, kept current from the message stream."""
    root = _folder(spark, "seller-registry")
    return seller_registry_sync(spark, tables_dir, root, os.path.join(root, "checkpoint"))


def product_catalog_sync_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_catalog_sync(spark, tables_dir, _folder(spark, "product-catalog"))


def seller_registry_sync_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _folder(spark, "seller-registry")
    return seller_registry_sync(spark, tables_dir, root, os.path.join(root, "checkpoint"))


def product_version_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product row with its validity interval by arrival."""
    return product_version_history(read_table(spark, tables_dir, PRODUCTS)).select(
        "sku", "id", "name", "category", "price_usd", "valid_from", "valid_to", "is_current")


def seller_version_history_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each seller version with its validity interval."""
    return seller_version_history(stored_seller_versions(read_table(spark, tables_dir, SELLER_MESSAGES))).select(
        "ssn", "message_id", "sellerName", "city", "country", "valid_from", "valid_to", "is_current")


def seller_message_rejects_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot become seller versions, with the reason; the
    reject table is written."""
    configure(spark)
    path = os.path.join(_folder(spark, "seller-rejects"), "rejects")
    seller_message_rejects(read_table(spark, tables_dir, SELLER_MESSAGES)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# -------------------------------------------------------------- lookups

def item_product_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items looked up against the latest product table."""
    inv = invoices_with_id(parsed_invoices(spark, tables_dir))
    items = item_enrichment(item_rows(inv), lookups(spark, tables_dir, as_of=False))
    return items.select(*FILE_KEY, F.col("pos").cast("int"), "item_id", "product_lookup_status",
                        "product_name", "product_category")


def seller_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices looked up against the latest seller table."""
    inv = invoices_with_id(parsed_invoices(spark, tables_dir))
    return seller_columns(seller_enrichment(inv, lookups(spark, tables_dir, as_of=False))).drop(
        "seller_version")


def _asof(flow: Flow, as_of: bool = True) -> DataFrame:
    inv = flow.invoices()
    look = flow.lookups(as_of)
    seller = seller_columns(seller_enrichment(inv, look))
    counts = item_summary(flow.items(as_of), with_updates=False)
    return (seller.join(counts, FILE_KEY, "left")
            .select(*FILE_KEY, "seller_version",
                    F.coalesce("items_found", F.lit(0)).alias("items_found"),
                    F.coalesce("items_not_found", F.lit(0)).alias("items_not_found"),
                    "seller_ssn", "seller_lookup_status", "seller_name", "seller_city", "seller_country"))


def asof_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices enriched with the versions arrived by their arrival."""
    return _asof(Flow(spark, tables_dir))


def _item_details(flow: Flow) -> DataFrame:
    from invoicelake.functions import json as J
    el = F.col("element")
    return flow.items(as_of=True).select(
        *FILE_KEY, "invoice_id", F.col("pos").cast("int"), "item_id",
        J.json_integral(J.field(el, "$.quantity")).alias("quantity"),
        J.json_number(J.field(el, "$.unitPrice")).alias("unit_price"),
        "product_lookup_status", "product_name", "product_category")


def invoice_item_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invoice item with quantity, price and as-of product lookup."""
    return _item_details(Flow(spark, tables_dir))


# ------------------------------------------------------------ envelopes

def result_envelope(spark: SparkSession, tables_dir: str, clock_ms: int = DEFAULT_CLOCK_MS) -> DataFrame:
    """PROCESSED envelopes of invoices with an id."""
    env = with_raw_text(envelope_frame(spark, tables_dir, clock_ms))
    return env.where(F.col("status") == PROCESSED).select(
        *FILE_KEY, "original_invoice_id", "processed_at", "status", "total_amount", "original_status",
        "error_message", "raw_data")


def error_envelope(spark: SparkSession, tables_dir: str, clock_ms: int = DEFAULT_CLOCK_MS) -> DataFrame:
    """ERROR envelopes of readable files that are not usable invoices."""
    env = envelopes(parsed_invoices(spark, tables_dir), None, clock_ms, with_seller=False)
    return env.where(F.col("status") == ERROR).select(
        *FILE_KEY, "status", "error_message", "processed_at", F.col("content").alias("raw_data"),
        "original_invoice_id", "total_amount", "original_status")


def result_log_sink(spark: SparkSession, tables_dir: str, clock_ms: int = DEFAULT_CLOCK_MS,
                    run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Envelope log records, written to the log under this run (a replay
    replaces the run's records)."""
    path = os.path.join(_folder(spark, "envelope-log"), "log")
    records = log_records(envelope_frame(spark, tables_dir, clock_ms))
    (records.withColumn("run_id", F.lit(run_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(path))
    stored = spark.read.schema("key STRING, modified_at TIMESTAMP, value STRING, run_id STRING").parquet(path)
    return stored.where(F.col("run_id") == run_id).drop("run_id")


def result_flatten_query(spark: SparkSession, tables_dir: str, clock_ms: int = DEFAULT_CLOCK_MS) -> DataFrame:
    """Envelope log records flattened to results rows."""
    return result_flatten(log_records(envelope_frame(spark, tables_dir, clock_ms)))


def result_table_append(spark: SparkSession, tables_dir: str, clock_ms: int = DEFAULT_CLOCK_MS,
                        run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Flattened rows appended to a results table with new ids."""
    path = os.path.join(_folder(spark, "results-append"), "results")
    rows = result_flatten(log_records(envelope_frame(spark, tables_dir, clock_ms)))
    return append_results(rows, path, run_id)


def result_load_lineage(spark: SparkSession, tables_dir: str, run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Lineage events of one run of the results loader: one for each stored row, a START and a COMPLETE."""
    root = _folder(spark, "results-load")
    load_results(spark, result_log_sink(spark, tables_dir), root, run_id)
    return load_events(spark.read.parquet(os.path.join(root, "lineage")))


def result_log_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results table rebuilt from the envelope log that a batch run left."""
    run, _ = invoice_batch_run(spark, tables_dir)
    return rebuild_results(spark, run.path("envelope_log"), run.path("results"))


def results_scan_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row stored by a full batch run."""
    run, _ = invoice_batch_run(spark, tables_dir)
    return results_scan(spark, run.path("results"))


# --------------------------------------------------------------- jobs

def invoice_batch_processing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole flow in one batch; the results rows it appended."""
    return invoice_batch_run(spark, tables_dir)[1]


def invoice_enrichment_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes of the continuous enrichment over the three feeds."""
    root = _folder(spark, "invoice-stream")
    job = run_invoice_stream(spark, tables_dir, root, os.path.join(root, "checkpoint"))
    return stream_envelopes(spark, job)


def enrichment_by_processing_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices enriched with the versions that were stored when each was
    handled, whatever the times of both."""
    root = _folder(spark, "processing-order")
    return run_in_processing_order(spark, tables_dir, root, os.path.join(root, "checkpoint"))


def invoice_register_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each invoice as last sent, kept current as files arrive."""
    root = _folder(spark, "invoice-register")
    return sync_invoice_register(spark, tables_dir, root, os.path.join(root, "checkpoint"))


def invoice_stream_processing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results table of the continuous flow."""
    root = _folder(spark, "invoice-stream")
    job = run_invoice_stream(spark, tables_dir, root, os.path.join(root, "checkpoint"))
    return stream_results(spark, job)


def result_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results table loaded continuously from the envelope log."""
    root = _folder(spark, "result-ingest")
    log_dir = os.path.join(root, "envelope_log")
    log_records(envelope_frame(spark, tables_dir)).write.mode("overwrite").parquet(log_dir)
    results = run_result_ingest(spark, log_dir, root, os.path.join(root, "checkpoint"))
    return read_batches(spark, results, RESULTS_SCHEMA).select(*RESULT_COLUMNS)


# -------------------------------------------------------------- reports

def _results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results rows of a batch run, without writing: the seller-only plan
    (item enrichment and document rebuild are not needed for totals)."""
    return envelope_frame(spark, tables_dir, with_items=False, with_document=False)


def top_sales_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_sales_per_city(_results(spark, tables_dir))


def top_salesman_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_salesman_country(_results(spark, tables_dir))


def top_sales_per_city_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _folder(spark, "city-report-stream")
    job = run_invoice_stream(spark, tables_dir, os.path.join(root, "flow"), os.path.join(root, "flow-ck"))
    return run_report_stream(spark, job.path("results"), ["city"], os.path.join(root, "report"),
                             os.path.join(root, "report-ck"))


def top_salesman_country_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _folder(spark, "salesman-report-stream")
    job = run_invoice_stream(spark, tables_dir, os.path.join(root, "flow"), os.path.join(root, "flow-ck"))
    return run_report_stream(spark, job.path("results"), ["salesman", "country"],
                             os.path.join(root, "report"), os.path.join(root, "report-ck"))


def sales_by_city_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sales_by_city_daily(_results(spark, tables_dir))


def sales_by_city_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sales_by_city_currency(_results(spark, tables_dir))


def sales_by_city_converted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.sales_by_city_converted(_results(spark, tables_dir), read_table(spark, tables_dir, EXCHANGE_RATES))


def _envelope_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes without lookups: ids, totals and status only."""
    return envelopes(parsed_invoices(spark, tables_dir), None, DEFAULT_CLOCK_MS, with_seller=False)


def duplicate_invoice_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.duplicate_invoice_ids(_envelope_fields(spark, tables_dir))


def distinct_invoices_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distinct_invoices_approx(_envelope_fields(spark, tables_dir))


def distinct_skus_per_city_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    flow = Flow(spark, tables_dir)
    return R.distinct_skus_per_city_approx(_item_details(flow),
                                           flow.envelopes(with_items=False, with_document=False))


def enrichment_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.enrichment_coverage_daily(asof_enrichment(spark, tables_dir))


def error_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.error_breakdown(parsed_invoices(spark, tables_dir))


def invoice_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.invoice_arrival_lag(parsed_invoices(spark, tables_dir))


def invoice_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.invoice_field_inventory(parsed_invoices(spark, tables_dir))


def invoice_backfill_latest(spark: SparkSession, tables_dir: str, clock_ms: int = DEFAULT_CLOCK_MS,
                            table_path: str | None = None) -> DataFrame:
    """Results re-enriched against the latest tables, written as the next
    snapshot of the corrected results table (``table_path``, a new folder
    by default); readers of the newest snapshot switch in one step."""
    env = envelope_frame(spark, tables_dir, clock_ms, as_of=False, with_items=False, with_document=False)
    rows = env.select(*FILE_KEY, "invoiceId", "salesman", "city", "country", "status", "totalAmount",
                      "processedAt")
    path = table_path or os.path.join(_folder(spark, "invoice-backfill"), "results_latest")
    write_snapshot(rows, path)
    return newest_snapshot(spark, path)


def product_miss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = products_latest_by_sku(product_key_filter(read_table(spark, tables_dir, PRODUCTS)))
    return R.product_miss_report(_item_details(Flow(spark, tables_dir)), latest)


def seller_miss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    env = envelope_frame(spark, tables_dir, with_items=False, with_document=False)
    latest = sellers_latest_by_ssn(seller_versions(read_table(spark, tables_dir, SELLER_MESSAGES)))
    return R.seller_miss_report(env.where(F.col("status") == PROCESSED), latest)


def seller_asof_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    flow = Flow(spark, tables_dir)
    asof = seller_columns(seller_enrichment(flow.invoices(), flow.lookups(as_of=True)))
    latest = seller_columns(seller_enrichment(flow.invoices(), flow.lookups(as_of=False)))
    return R.seller_asof_drift(asof, latest)


def receivables_aging(spark: SparkSession, tables_dir: str, as_of: date | None = None) -> DataFrame:
    """What each seller is still owed, by currency and days overdue."""
    return open_receivables(invoice_register_sync(spark, tables_dir), as_of)


def seller_sales_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales reported by sellers beside those invoiced, by seller and currency."""
    return reconcile_sales(seller_versions(read_table(spark, tables_dir, SELLER_MESSAGES)), invoice_register_sync(spark, tables_dir))


def product_change_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The products of the catalogue database as its change log left them, deleted ones excepted."""
    root = _folder(spark, "product-changes")
    return sync_product_changes(spark, tables_dir, root, os.path.join(root, "checkpoint"))


def missing_invoice_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps in the invoice numbering, so that lost invoices can be asked for again."""
    return gaps_in_numbering(invoice_register_sync(spark, tables_dir))


def invoices_pseudonymised(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Invoices for analysis, with tokens in place of personal numbers and addresses, written as a table.

    Give the same ``secret`` to runs whose tokens should agree; without one, a run takes a new random secret."""
    path = os.path.join(_folder(spark, "invoices-pseudonymised"), "invoices")
    pseudonymised(invoices_with_id(parsed_invoices(spark, tables_dir)), secret or secrets.token_hex(32)).write.parquet(path)
    return spark.read.schema("file_name STRING, modified_at TIMESTAMP, invoice_id STRING, seller_token STRING, buyer_token STRING, "
                             "document STRING").parquet(path)


def _sold_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.sold_items(invoices_with_id(parsed_invoices(spark, tables_dir)))


def sales_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold and revenue of each product and currency."""
    latest = products_latest_by_sku(product_key_filter(read_table(spark, tables_dir, PRODUCTS)))
    return S.sales_by_product(_sold_items(spark, tables_dir), latest)


def stock_cover(spark: SparkSession, tables_dir: str, days: int = 28) -> DataFrame:
    """How many days the stock of each product lasts at its sales of the last ``days``."""
    versions = product_version_history(read_table(spark, tables_dir, PRODUCTS))
    return S.stock_cover(_sold_items(spark, tables_dir), invoice_register_sync(spark, tables_dir), versions, days)


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that stand on the same invoice, each invoice as last sent."""
    return S.products_bought_together(S.of_register(_sold_items(spark, tables_dir), invoice_register_sync(spark, tables_dir)))


def seller_price_realisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each seller charged against the list prices at the time."""
    versions = product_version_history(read_table(spark, tables_dir, PRODUCTS))
    return S.seller_price_realisation(_sold_items(spark, tables_dir), invoice_register_sync(spark, tables_dir), versions,
                                      read_table(spark, tables_dir, EXCHANGE_RATES))


def sales_after_withdrawal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items sold although their product had been withdrawn from the catalogue."""
    items = S.of_register(_sold_items(spark, tables_dir), invoice_register_sync(spark, tables_dir))
    return S.sales_after_withdrawal(items, read_table(spark, tables_dir, PRODUCT_CHANGES))


def invoice_subtotal_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices whose stated subtotal disagrees with their items."""
    flow = Flow(spark, tables_dir)
    return R.invoice_subtotal_mismatch(_item_details(flow),
                                       flow.envelopes(with_items=False, with_document=False))


def seller_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City or country changes between consecutive seller versions."""
    from invoicelake.operators.sellers import seller_moves as moves
    return moves(stored_seller_versions(read_table(spark, tables_dir, SELLER_MESSAGES)))


# -------------------------------------------------------------- lineage

def lineage_run_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lineage events emitted by one batch run of the enrichment job."""
    run, _ = invoice_batch_run(spark, tables_dir)
    return L.run_event_view(spark.read.parquet(run.path("lineage")))


def _lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LINEAGE_EVENTS)


def lineage_dataset_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.dataset_edges(_lineage(spark, tables_dir))


def lineage_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.run_summary(_lineage(spark, tables_dir))


def lineage_stale_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.stale_runs(_lineage(spark, tables_dir))


def lineage_schema_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.schema_changes(_lineage(spark, tables_dir))


def lineage_upstream_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.upstream_closure(_lineage(spark, tables_dir))


def lineage_job_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = _lineage(spark, tables_dir)
    return L.job_impact(events, L.upstream_closure(events))


# ----------------------------------------------------------- monitoring

def _polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, INGEST_EVENTS)


def source_write_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.source_write_rate(_polls(spark, tables_dir))


def task_error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.task_error_rate(_polls(spark, tables_dir))


def poll_batch_avg_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.poll_batch_avg_time(_polls(spark, tables_dir))


def task_running_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.task_running_ratio(_polls(spark, tables_dir))


def poll_time_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.poll_time_percentiles(_polls(spark, tables_dir))


def task_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.task_outages(_polls(spark, tables_dir))


def ingest_health_panels(spark: SparkSession, tables_dir: str, streams: tuple[str, ...] = ()) -> DataFrame:
    """The health board, written as the panel table of this refresh.  ``streams`` are the folders of
    invoice streams, whose ingest events are shown beside those of the connectors."""
    polls = _polls(spark, tables_dir)
    for root in streams:
        polls = polls.unionByName(read_batches(spark, os.path.join(root, "ingest_events"), SCHEMAS[INGEST_EVENTS]).drop("batch_id"))
    path = os.path.join(_folder(spark, "ingest-panels"), "panels")
    M.ingest_health_panels(polls).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def source_write_rate_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _folder(spark, "write-rate-stream")
    return run_rate_stream(spark, tables_dir, "records", root, os.path.join(root, "checkpoint"))


def task_error_rate_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = _folder(spark, "error-rate-stream")
    return run_rate_stream(spark, tables_dir, "errors", root, os.path.join(root, "checkpoint"))


def log_label_filter(spark: SparkSession, tables_dir: str, label: str = "job", value: str = "docker") -> DataFrame:
    return M.log_label_filter(read_table(spark, tables_dir, LOG_LINES), label, value)


def log_label_filter_stream(spark: SparkSession, tables_dir: str, label: str = "job",
                            value: str = "docker") -> DataFrame:
    root = _folder(spark, "log-filter-stream")
    return run_log_filter_stream(spark, tables_dir, os.path.join(root, "lines"),
                                 os.path.join(root, "checkpoint"), label, value)


def log_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.log_level_counts(read_table(spark, tables_dir, LOG_LINES))


def error_log_signatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.error_log_signatures(read_table(spark, tables_dir, LOG_LINES))

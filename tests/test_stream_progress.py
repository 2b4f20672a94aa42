"""The invoice stream's own ingest events.  All invoices are made up for the test."""

import os
from datetime import date, datetime, timezone

from invoicelake.plans import queries as Q
from invoicelake.streaming.invoice_stream import run_invoice_stream, stream_progress
from invoicelake.tables import INGEST_EVENTS, INVOICE_FILES, PRODUCTS, SELLER_MESSAGES
from tests.test_keyed_tables import add, invoice


def test_each_batch_of_invoices_is_an_ingest_event(spark, tmp_path):
    tables, root = str(tmp_path / "tables"), str(tmp_path / "flow")
    deliveries = [[], [invoice("a.json", 1, {"invoiceId": "A"}), invoice("a.json", 1, {"invoiceId": "A"}), invoice("b.json", 2, "{")],
                  [invoice("a.txt", 1, "{}")], [invoice("c.json", 2000, "[]"), invoice("d.json", 2000, {"invoiceId": None})]]
    for name in (PRODUCTS, SELLER_MESSAGES, INGEST_EVENTS):
        add(spark, tables, name, [])
    before = datetime.now(timezone.utc).timestamp()
    for files in deliveries:
        add(spark, tables, INVOICE_FILES, files)
        job = run_invoice_stream(spark, tables, root, os.path.join(root, "checkpoint"))
    found = stream_progress(spark, job).orderBy("day").collect()
    assert [(r["day"], r["connector"], r["task"], r["records"], r["errors"], r["state"]) for r in found] == [
        (date(2026, 3, 1), "invoice-enricher", 0, 1, 1, "RUNNING"), (date(2026, 3, 2), "invoice-enricher", 0, 2, 1, "RUNNING")]
    assert all(r["poll_ms"] > 0 and r["ts"].timestamp() > before for r in found)
    assert sum(r["records"] for r in found) == spark.read.parquet(job.path("results")).count()
    assert sum(r["errors"] for r in found) == 1 + spark.read.parquet(job.path("envelopes")).where("status = 'ERROR'").count()
    assert Q.ingest_health_panels(spark, tables).count() == 0
    board = Q.ingest_health_panels(spark, tables, streams=(root,))
    assert {r["connector"] for r in board.collect()} == {"invoice-enricher"}

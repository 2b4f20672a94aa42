"""Landing folders read as listing rows, batch and streaming."""

import os
import tempfile

from invoicelake.operators.invoices import parse_invoices
from invoicelake.operators.sellers import seller_versions
from invoicelake.sources.folders import (read_drop_folder, read_landed_messages, stream_drop_folder,
                                         stream_landed_messages)
from invoicelake.sources.invoice_files import invoice_files
from invoicelake.streaming.invoice_stream import InvoiceStreamJob, start_invoice_stream, stream_results
from invoicelake.tables import PRODUCTS, SCHEMAS
from tests.helpers import rows


def _drop(folder, name, text, mtime):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


def test_drop_folder_reads_whole_files(spark):
    folder = tempfile.mkdtemp(prefix="run-drop-")
    # Made-up invoices for the test.
    _drop(folder, "a.json", '{\n  "invoiceId": "A-1",\n  "total": 5\n}\n', 1_767_225_600)
    _drop(folder, "b.json", '{"invoiceId": "B-1"', 1_767_225_660)
    _drop(folder, "c.json.tmp", '{"invoiceId": "C-1"}', 1_767_225_720)
    listing = read_drop_folder(spark, folder)
    got = {r["file_name"]: r for r in rows(listing)}
    assert got["a.json"]["content"].startswith("{\n") and got["a.json"]["content"].endswith("}\n")
    assert got["a.json"]["modified_at"] == 1_767_225_600 * 1_000_000
    parsed = {r["file_name"]: r for r in rows(parse_invoices(invoice_files(listing)).select(
        "file_name", "readable", "invoice_id"))}
    assert set(parsed) == {"a.json", "b.json"}
    assert parsed["a.json"]["invoice_id"] == "A-1" and not parsed["b.json"]["readable"]


def test_drop_folder_stream_reads_each_file_once(spark):
    folder = tempfile.mkdtemp(prefix="run-drop-")
    out = tempfile.mkdtemp(prefix="run-drop-out-")
    _drop(folder, "a.json", '{"invoiceId": "A"}', 1_767_225_600)

    def drain():
        q = (invoice_files(stream_drop_folder(spark, folder)).writeStream.format("parquet")
             .option("path", os.path.join(out, "files")).option("checkpointLocation", os.path.join(out, "ck"))
             .trigger(availableNow=True).start())
        q.awaitTermination()
        return spark.read.parquet(os.path.join(out, "files")).count()

    assert drain() == 1
    _drop(folder, "b.json", '{"invoiceId": "B"}', 1_767_225_700)
    assert drain() == 2
    assert drain() == 2


def test_landed_messages(spark):
    folder = tempfile.mkdtemp(prefix="run-landed-")
    # Made-up seller requests for the test; the second holds Latin-1 bytes.
    with open(os.path.join(folder, "m1.xml"), "wb") as f:
        f.write(b"<r><ssn>1</ssn><city>Oslo</city></r>")
    with open(os.path.join(folder, "m2.xml"), "wb") as f:
        f.write(b"<r><ssn>2</ssn><city>K\xf8ge</city></r>")
    got = {r["ssn"]: r for r in rows(seller_versions(read_landed_messages(spark, folder)))}
    assert got["1"]["city"] == "Oslo" and got["2"]["city"] == "K�ge"


def test_flow_runs_on_folders_until_stopped(spark):
    invoices, messages, products, out, state = (tempfile.mkdtemp(prefix="run-flow-") for _ in range(5))
    # Made-up invoice and seller for the test.
    _drop(messages, "1.xml", "<SubmitSellerRequest><ssn>111-22-3333</ssn><sellerName>Ida</sellerName><city>Bergen</city>"
          "<country>Norway</country></SubmitSellerRequest>", 1_767_225_600)
    _drop(invoices, "a.json", '{"invoiceId": "A-1", "total": 5, "seller": {"ssn": "111-22-3333"}, "items": []}', 1_767_225_660)
    job = InvoiceStreamJob(spark, out)
    query = start_invoice_stream(job, stream_drop_folder(spark, invoices), spark.readStream.schema(SCHEMAS[PRODUCTS]).parquet(products),
                                 stream_landed_messages(spark, messages), state, every="1 second")
    try:
        query.processAllAvailable()
        _drop(invoices, "b.json", '{"invoiceId": "B-1", "total": 7, "seller": {"ssn": "111-22-3333"}}', 1_767_225_720)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    got = {r["invoiceId"]: (r["city"], r["totalAmount"]) for r in rows(stream_results(spark, job))}
    assert got == {"A-1": ("Bergen", 5.0), "B-1": ("Bergen", 7.0)}

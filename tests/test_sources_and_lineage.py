"""Laws of the sources (chained polls and scans return each record once,
a restarted drop-folder stream emits nothing twice) and of run lineage."""

import os
import tempfile

from pyspark.sql import functions as F

from invoicelake.plans import queries as Q
from invoicelake.plans.batch import invoice_batch_run
from invoicelake.plans.dimensions import product_catalog_sync, product_poll_once
from invoicelake.operators import lineage as L
from invoicelake.sources.invoice_files import run_invoice_file_source
from invoicelake.sources.products import load_mark, next_mark, poll_products
from invoicelake.sources.record_log import scan_from, with_positions
from invoicelake.sources.invoice_files import read_invoice_files
from invoicelake.tables import read_table
from tests.helpers import rows


def test_chained_polls_return_each_row_once(spark, tables):
    products = read_table(spark, tables, "products")
    total = products.count()
    ids = products.select("id").orderBy("id").collect()
    cut = ids[len(ids) // 2]["id"]
    first = poll_products(products.where(F.col("id") <= cut), None)
    mark = next_mark(first, None)
    second = poll_products(products, mark)
    assert first.count() + second.count() == total
    assert first.join(second, "id").count() == 0
    assert poll_products(products, next_mark(second, mark)).count() == 0


def test_catalog_sync_resumes_from_mark(spark, tables):
    root = tempfile.mkdtemp(prefix="run-catalog-")
    products = read_table(spark, tables, "products")
    ids = sorted(r["id"] for r in products.select("id").collect())
    half = products.where(F.col("id") <= ids[len(ids) // 2])
    assert product_poll_once(spark, half, root) > 0
    polls, mark = load_mark(spark, os.path.join(root, "mark"))
    assert (polls, mark) == (1, ids[len(ids) // 2])
    latest = product_catalog_sync(spark, tables, root)
    log = spark.read.parquet(os.path.join(root, "version_log"))
    assert log.count() == Q.product_key_filter_query(spark, tables).count()
    assert log.select("id").distinct().count() == log.count()
    want = rows(Q.products_latest_by_sku_query(spark, tables))
    got = rows(latest)
    assert sorted(map(lambda r: (r["sku"], r["id"]), got)) == sorted(map(lambda r: (r["sku"], r["id"]), want))


def test_record_log_positions(spark, tables):
    files = read_invoice_files(spark, tables)
    log = with_positions(files.select("modified_at", "file_name", "content"), ["modified_at", "file_name"])
    got = rows(log.select("position", "modified_at", "file_name"))
    ordered = sorted(got, key=lambda r: (r["modified_at"], r["file_name"]))
    assert [r["position"] for r in ordered] == list(range(1, len(got) + 1))
    first = scan_from(log, "earliest").where(F.col("position") <= 10)
    rest = scan_from(log, 10)
    assert first.count() + rest.count() == len(got)


def test_file_source_restart_emits_nothing_new(spark, tables):
    root = tempfile.mkdtemp(prefix="run-files-")
    out, ck = os.path.join(root, "files"), os.path.join(root, "ck")
    once = run_invoice_file_source(spark, tables, out, ck).count()
    again = run_invoice_file_source(spark, tables, out, ck).count()
    assert once == again == read_invoice_files(spark, tables).count()


def test_run_lineage(spark, small_tables):
    run, appended = invoice_batch_run(spark, small_tables)
    events = spark.read.parquet(run.path("lineage"))
    view = rows(L.run_event_view(events))
    n = appended.count()
    assert len(view) == n + 2
    kinds = [r["event_type"] for r in view]
    assert kinds.count("START") == 1 and kinds.count("COMPLETE") == 1
    for r in view:
        assert (r["n_inputs"], r["n_outputs"]) == (3, 1)
        assert r["has_fields"] == (r["event_type"] != "RUNNING")
        assert (r["record_key"] is None) == (r["event_type"] != "RUNNING")
    times = {r["event_type"]: r["event_time"] for r in rows(events.select("event_type", "event_time"))}
    assert times["START"] <= times["RUNNING"] <= times["COMPLETE"]
    # Re-running the same run adds no duplicate rows.
    run2, _ = invoice_batch_run(spark, small_tables, out_root=run.root)
    assert spark.read.parquet(run.path("results")).count() == n
    assert spark.read.parquet(run.path("lineage")).count() == n + 2

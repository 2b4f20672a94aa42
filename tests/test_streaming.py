"""Streaming jobs fed in several micro-batches equal their batch form, and
survive a restart and a replayed micro-batch."""

import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from invoicelake.plans import queries as Q
from invoicelake.plans.frames import DEFAULT_CLOCK_MS
from invoicelake.operators import monitoring as M
from invoicelake.streaming.invoice_stream import run_invoice_stream, stream_envelopes, stream_results
from invoicelake.streaming.monitoring_stream import run_log_filter_stream, run_rate_stream
from invoicelake.streaming.results_stream import run_report_stream
from invoicelake.tables import read_table
from tests.helpers import multiset, rows

RESULT_COLS = ["invoiceId", "salesman", "city", "country", "status", "totalAmount", "processedAt"]


def _write_chunks(table: pa.Table, folder: str, masks: list) -> None:
    os.makedirs(folder)
    for i, mask in enumerate(masks):
        pq.write_table(table.filter(mask), os.path.join(folder, f"part-{i:03d}.parquet"))
        # Files are picked up in modification order.
        os.utime(os.path.join(folder, f"part-{i:03d}.parquet"), (1_000_000 + i, 1_000_000 + i))


def _split_by_time(table, column, bounds):
    t = table.column(column)
    masks, lo = [], None
    for hi in bounds + [None]:
        m = pa.array([True] * len(table))
        if lo is not None:
            m = pc.and_(m, pc.greater_equal(t, lo))
        if hi is not None:
            m = pc.and_(m, pc.less(t, hi))
        masks.append(m)
        lo = hi
    return masks


@pytest.fixture(scope="module")
def chunked(small_tables):
    """The small tables split into three arrival-ordered chunks per feed,
    with one invoice listing row delivered again in the last chunk."""
    root = tempfile.mkdtemp(prefix="run-chunks-")
    inv = pq.read_table(os.path.join(small_tables, "invoice_files.parquet"))
    times = sorted(inv.column("modified_at").to_pylist())
    bounds = [times[len(times) // 3], times[2 * len(times) // 3]]
    masks = _split_by_time(inv, "modified_at", bounds)
    first = inv.filter(masks[0]).slice(0, 1)
    parts = [inv.filter(m) for m in masks]
    parts[2] = pa.concat_tables([parts[2], first])
    os.makedirs(os.path.join(root, "invoice_files.parquet"))
    for i, p in enumerate(parts):
        path = os.path.join(root, "invoice_files.parquet", f"part-{i:03d}.parquet")
        pq.write_table(p, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    sel = pq.read_table(os.path.join(small_tables, "seller_messages.parquet"))
    _write_chunks(sel, os.path.join(root, "seller_messages.parquet"), _split_by_time(sel, "received_at", bounds))
    prod = pq.read_table(os.path.join(small_tables, "products.parquet")).sort_by("id")
    created = prod.column("created_at").to_pylist()
    arrival, run = [], None
    for c in created:
        run = c if run is None else max(run, c)
        arrival.append(run)
    naive = [b.replace(tzinfo=None) for b in bounds]
    groups = [[a < naive[0] for a in arrival], [naive[0] <= a < naive[1] for a in arrival],
              [a >= naive[1] for a in arrival]]
    _write_chunks(prod, os.path.join(root, "products.parquet"), [pa.array(g) for g in groups])
    ev = pq.read_table(os.path.join(small_tables, "ingest_events.parquet"))
    n = len(ev)
    ev_parts = [ev.slice(0, n // 2), ev.slice(n // 2), ev.slice(0, 5)]  # last chunk repeats rows
    os.makedirs(os.path.join(root, "ingest_events.parquet"))
    for i, p in enumerate(ev_parts):
        path = os.path.join(root, "ingest_events.parquet", f"part-{i:03d}.parquet")
        pq.write_table(p, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    logs = pq.read_table(os.path.join(small_tables, "log_lines.parquet"))
    m = len(logs)
    os.makedirs(os.path.join(root, "log_lines.parquet"))
    for i, p in enumerate([logs.slice(0, m // 2), logs.slice(m // 2), logs.slice(0, 7)]):
        path = os.path.join(root, "log_lines.parquet", f"part-{i:03d}.parquet")
        pq.write_table(p, path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return root


def test_invoice_stream_equals_batch(spark, small_tables, chunked):
    out = tempfile.mkdtemp(prefix="run-stream-")
    job = run_invoice_stream(spark, chunked, os.path.join(out, "flow"), os.path.join(out, "ck"),
                             DEFAULT_CLOCK_MS, max_files_per_trigger=1)
    batches = spark.read.parquet(job.path("results")).select("batch_id").distinct().count()
    assert batches >= 3
    got = rows(stream_results(spark, job))
    want = rows(Q.invoice_batch_processing(spark, small_tables))
    assert multiset(got, RESULT_COLS) == multiset(want, RESULT_COLS)
    ids = [r["id"] for r in got]
    assert len(set(ids)) == len(ids) and None not in ids
    env = rows(stream_envelopes(spark, job))
    asof = {(r["file_name"], r["modified_at"]): r for r in rows(Q.asof_enrichment(spark, small_tables))}
    for e in env:
        if e["status"] == "PROCESSED":
            a = asof[(e["file_name"], e["modified_at"])]
            assert (e["seller_lookup_status"], e["seller_version"], e["items_found"]) == (
                a["seller_lookup_status"], a["seller_version"], a["items_found"])


def test_invoice_stream_restart_and_replay(spark, small_tables, chunked):
    out = tempfile.mkdtemp(prefix="run-restart-")
    flow, ck = os.path.join(out, "flow"), os.path.join(out, "ck")
    run_invoice_stream(spark, chunked, flow, ck, DEFAULT_CLOCK_MS, max_files_per_trigger=1)
    # A restart with nothing new adds nothing.
    job = run_invoice_stream(spark, chunked, flow, ck, DEFAULT_CLOCK_MS, max_files_per_trigger=1)
    want = rows(Q.invoice_batch_processing(spark, small_tables))
    assert multiset(rows(stream_results(spark, job)), RESULT_COLS) == multiset(want, RESULT_COLS)
    # Forget the last commit: the last micro-batch is replayed on restart.
    commits = os.path.join(ck, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))
    job = run_invoice_stream(spark, chunked, flow, ck, DEFAULT_CLOCK_MS, max_files_per_trigger=1)
    assert multiset(rows(stream_results(spark, job)), RESULT_COLS) == multiset(want, RESULT_COLS)


def test_report_stream_equals_batch(spark, small_tables, chunked):
    out = tempfile.mkdtemp(prefix="run-report-")
    job = run_invoice_stream(spark, chunked, os.path.join(out, "flow"), os.path.join(out, "ck"),
                             DEFAULT_CLOCK_MS, max_files_per_trigger=1)
    got = rows(run_report_stream(spark, job.path("results"), ["city"], os.path.join(out, "report"),
                                 os.path.join(out, "report-ck"), max_files_per_trigger=1))
    want = rows(Q.top_sales_per_city(spark, small_tables))
    assert [(r["city"], round(r["totalAmount"], 4)) for r in got] == [
        (r["city"], round(r["totalAmount"], 4)) for r in want]
    got = rows(run_report_stream(spark, job.path("results"), ["salesman", "country"],
                                 os.path.join(out, "report2"), os.path.join(out, "report2-ck"),
                                 max_files_per_trigger=1))
    want = rows(Q.top_salesman_country(spark, small_tables))
    assert [(r["salesman"], r["country"], round(r["totalAmount"], 4)) for r in got] == [
        (r["salesman"], r["country"], round(r["totalAmount"], 4)) for r in want]


def test_rate_stream_counts_repeats_once(spark, small_tables, chunked):
    out = tempfile.mkdtemp(prefix="run-rate-")
    got = rows(run_rate_stream(spark, chunked, "records", out, os.path.join(out, "ck"),
                               max_files_per_trigger=1))
    want = rows(M.source_write_rate(read_table(spark, small_tables, "ingest_events")))
    cols = ["window_start", "window_end", "connector", "task", "rate"]
    assert multiset(got, cols) == multiset(want, cols)


def test_log_filter_stream_keeps_each_line_once(spark, small_tables, chunked):
    out = tempfile.mkdtemp(prefix="run-logs-")
    got = rows(run_log_filter_stream(spark, chunked, os.path.join(out, "lines"), os.path.join(out, "ck"),
                                     max_files_per_trigger=1))
    want = rows(M.log_label_filter(read_table(spark, small_tables, "log_lines")))
    cols = ["ts", "labels", "line"]
    assert multiset(got, cols) == multiset(want, cols)


def test_seller_registry_over_batches(spark, small_tables, chunked):
    from invoicelake.plans.dimensions import seller_registry_sync

    out = tempfile.mkdtemp(prefix="run-registry-")
    got = rows(seller_registry_sync(spark, chunked, out, os.path.join(out, "ck"), max_files_per_trigger=1))
    want = rows(Q.sellers_latest_by_ssn_query(spark, small_tables))
    key = lambda r: (r["ssn"], r["message_id"], r["received_at"], r["sellerName"], r["city"], r["country"])
    assert sorted(map(key, got), key=repr) == sorted(map(key, want), key=repr)
    log = spark.read.parquet(os.path.join(out, "version_log"))
    assert log.select("batch_id").distinct().count() >= 3
    assert log.count() == Q.seller_key_filter_query(spark, small_tables).count()

"""The invoice flow on the small and the odd tables, checked row by row
against the single-process model."""

import json

from pyspark.sql import functions as F

from invoicelake.operators.envelopes import envelopes
from invoicelake.plans import queries as Q
from invoicelake.plans.frames import DEFAULT_CLOCK_MS, lookups, parsed_invoices
from tests import brute
from tests.helpers import assert_same, multiset, rows

FK = ["file_name", "modified_at"]


def test_quarantine(spark, tables):
    got = rows(Q.invoice_file_quarantine(spark, tables))
    want = [dict(file_name=p["file_name"], modified_at=p["modified_at"],
                 disposition="processed" if p["readable"] else "error") for p in brute.parsed(tables)]
    assert_same(got, want, FK, ["disposition"])


def test_invoice_parse(spark, tables):
    got = rows(Q.invoice_parse(spark, tables))
    want = [p for p in brute.parsed(tables) if p["readable"]]
    assert_same(got, want, FK, ["root_type", "has_invoice_id", "invoice_id"])


def test_seller_extract(spark, tables):
    got = rows(Q.seller_xml_extract_query(spark, tables))
    want = [dict(m, ok=m["status"] == "OK") for m in brute.seller_messages(tables)]
    assert_same(got, want, ["message_id"], ["ok", *brute.SELLER_FIELDS])


def test_seller_rejects(spark, tables):
    got = rows(Q.seller_message_rejects_query(spark, tables))
    want = []
    for m in brute.seller_messages(tables):
        reason = m["status"] if m["status"] != "OK" else ("NO_SSN" if m["ssn"] is None else None)
        if reason:
            want.append(dict(m, reason=reason))
    assert_same(got, want, ["message_id"], ["received_at", "reason", "bad_utf8"])


def test_seller_versions_and_latest(spark, tables):
    versions = brute.seller_versions(tables)
    got = rows(Q.seller_key_filter_query(spark, tables))
    assert_same(got, versions, ["message_id"], ["ssn", "received_at", "sellerName", "city", "country"])
    latest = {}
    for v in versions:
        cur = latest.get(v["ssn"])
        if cur is None or (v["received_at"], v["message_id"]) > (cur["received_at"], cur["message_id"]):
            latest[v["ssn"]] = v
    got = rows(Q.sellers_latest_by_ssn_query(spark, tables))
    assert_same(got, list(latest.values()), ["ssn"], ["message_id", "received_at", "sellerName", "city", "country"])
    hist = rows(Q.seller_version_history_query(spark, tables))
    for h in hist:
        nxt = [v for v in versions if v["ssn"] == h["ssn"]
               and (v["received_at"], v["message_id"]) > (h["valid_from"], h["message_id"])]
        first = min(nxt, key=lambda v: (v["received_at"], v["message_id"])) if nxt else None
        assert h["valid_to"] == (first["received_at"] if first else None)
        assert h["is_current"] == (first is None)


def test_products(spark, tables):
    hist = brute.product_history(tables)
    got = rows(Q.product_version_history_query(spark, tables))
    assert_same(got, [dict(h, valid_from=h["arrived"]) for h in hist], ["id"],
                ["sku", "valid_from", "valid_to", "is_current"])
    latest = {}
    for h in hist:
        if h["sku"] not in latest or h["id"] > latest[h["sku"]]["id"]:
            latest[h["sku"]] = h
    for q in (Q.products_latest_by_sku_query, Q.product_catalog_sync_query):
        assert_same(rows(q(spark, tables)), list(latest.values()), ["sku"], ["id", "name", "category"])


def _model_env(tables, as_of=True):
    return brute.envelopes(tables, DEFAULT_CLOCK_MS, as_of)


def test_asof_enrichment(spark, tables):
    got = rows(Q.asof_enrichment(spark, tables))
    want = [e for e in _model_env(tables) if e["status"] == "PROCESSED"]
    assert_same(got, want, FK, ["seller_version", "items_found", "items_not_found", "seller_ssn",
                                "seller_lookup_status", "seller_name", "seller_city", "seller_country"])


def test_latest_lookups(spark, tables):
    env = [e for e in _model_env(tables, as_of=False) if e["status"] == "PROCESSED"]
    got = rows(Q.seller_lookup(spark, tables))
    assert_same(got, env, FK, ["seller_ssn", "seller_lookup_status", "seller_name", "seller_city",
                               "seller_country"])
    items = [dict(i, file_name=e["file_name"], modified_at=e["modified_at"]) for e in env for i in e["items"]]
    got = rows(Q.item_product_lookup(spark, tables))
    assert_same(got, items, FK + ["pos"], ["item_id", "product_lookup_status", "product_name",
                                           "product_category"])


def test_envelopes_and_documents(spark, tables):
    want = _model_env(tables)
    got = rows(Q.result_envelope(spark, tables))
    processed = [e for e in want if e["status"] == "PROCESSED"]
    assert_same(got, processed, FK, ["original_invoice_id", "processed_at", "status", "total_amount",
                                     "original_status", "error_message"])
    docs = {(r["file_name"], r["modified_at"]): json.loads(r["raw_data"]) for r in got}
    for e in processed:
        assert docs[(e["file_name"], e["modified_at"])] == e["raw"], e["file_name"]
    got = rows(Q.error_envelope(spark, tables))
    errors = [e for e in want if e["status"] == "ERROR"]
    assert_same(got, errors, FK, ["status", "error_message", "raw_data" if False else "processed_at"])
    assert {(r["file_name"], r["modified_at"]): r["raw_data"] for r in got} == {
        (e["file_name"], e["modified_at"]): e["raw"] for e in errors}


def test_log_records_round_trip(spark, tables):
    got = rows(Q.result_log_sink(spark, tables))
    want = {(e["file_name"], e["modified_at"]): e for e in _model_env(tables)}
    assert len(got) == len(want)
    for r in got:
        e = want[(r["key"], r["modified_at"])]
        value = json.loads(r["value"])
        assert value["status"] == e["status"]
        assert value["raw_data"] == e["raw"]
        for k in ("original_invoice_id", "total_amount", "original_status", "error_message"):
            assert value.get(k) == e[k]


def test_results_rows(spark, tables):
    want = _model_env(tables)
    cols = ["invoiceId", "salesman", "city", "country", "status", "totalAmount", "processedAt"]
    got = rows(Q.invoice_batch_processing(spark, tables))
    assert multiset(got, cols) == multiset(want, cols)
    ids = [r["id"] for r in got]
    assert None not in ids and len(set(ids)) == len(ids)
    flat = rows(Q.result_flatten_query(spark, tables))
    assert multiset(flat, cols) == multiset(want, cols)


def test_reports(spark, tables):
    want = _model_env(tables)
    by_city = brute.group_sum(want, ["city"])
    got = rows(Q.top_sales_per_city(spark, tables))
    assert {(r["city"],): round(r["totalAmount"], 4) for r in got} == {
        k: round(v, 4) for k, v in by_city.items()}
    totals = [r["totalAmount"] for r in got]
    assert totals == sorted(totals, reverse=True)
    by_sc = brute.group_sum(want, ["salesman", "country"])
    got = rows(Q.top_salesman_country(spark, tables))
    assert {(r["salesman"], r["country"]): round(r["totalAmount"], 4) for r in got} == {
        k: round(v, 4) for k, v in by_sc.items()}


def test_independent_of_partitioning(spark, small_tables):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = rows(Q.top_sales_per_city(spark, small_tables))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = rows(Q.top_sales_per_city(spark, small_tables))
    assert a == b


def test_backfill_latest(spark, tables, tmp_path):
    want = _model_env(tables, as_of=False)
    cols = ["invoiceId", "salesman", "city", "country", "status", "totalAmount", "processedAt"]
    path = str(tmp_path / "results_latest")
    Q.invoice_backfill_latest(spark, tables, table_path=path)
    got = rows(Q.invoice_backfill_latest(spark, tables, table_path=path))
    assert_same(got, want, FK, cols)

"""Tables kept current by key, and the jobs on them.  All invoices, products and sellers are made up for the tests."""

import json
import os
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from invoicelake.operators.results import result_flatten
from invoicelake.plans import queries as Q
from invoicelake.streaming.keyed_table import KeyedTable
from invoicelake.streaming.processing_order import run_in_processing_order
from invoicelake.streaming.register import sync_invoice_register
from invoicelake.streaming.tables import newest_snapshot, write_snapshot
from invoicelake.tables import EXCHANGE_RATES, INVOICE_FILES, PRODUCTS, SCHEMAS, SELLER_MESSAGES

T0 = datetime(2026, 3, 1)


def add(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(os.path.join(str(folder), f"{name}.parquet"))


def invoice(name, minutes, document):
    text = document if isinstance(document, str) else json.dumps(document)
    return name, T0 + timedelta(minutes=minutes), len(text), text


def product(number, sku, name, minutes):
    return number, sku, name, "kitchen", None, 1, T0 + timedelta(minutes=minutes)


def seller(message, ssn, name, minutes):
    body = f"<m><ssn>{ssn}</ssn><sellerName>{name}</sellerName><city>Faro</city></m>"
    return message, T0 + timedelta(minutes=minutes), "text/xml", bytearray(body.encode())


def newest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"), F.sum("n").alias("n"))


def parts(path):
    return {os.path.join(folder, file) for folder, _, files in os.walk(os.path.join(path, "rows")) for file in files if file.endswith(".parquet")}


def test_merging_equals_a_dictionary(spark, tmp_path):
    rng, path, model, before = random.Random(3), str(tmp_path / "table"), {}, {}
    table = KeyedTable(spark, path, "k STRING, v INT, n BIGINT", "k", buckets=8)
    assert table.read().count() == 0
    for batch in range(4):
        changes = [(rng.choice(["", "é", *map(str, range(30))]), rng.randint(0, 99), 1) for _ in range(40 if batch == 0 else 2)]
        old, before = parts(path), dict(model)
        for k, v, _ in changes:
            own = model.get(k, (v, 0))
            model[k] = (max(own[0], v), own[1] + 1)
        rows = spark.createDataFrame(changes, "k STRING, v INT, n BIGINT")
        for _ in range(2):  # a repeated batch changes nothing
            table.merge(rows, newest, batch)
            assert {r["k"]: (r["v"], r["n"]) for r in table.read().collect()} == model
        assert {r["k"]: (r["v"], r["n"]) for r in table.read(before=batch).collect()} == before
        if batch:
            assert len(parts(path) - old) <= 2  # only the buckets of two keys were written
    near = {r["k"] for r in table.near(spark.createDataFrame([("é",), ("absent",)], "key STRING")).collect()}
    assert near <= set(model) and ("é" in near) == ("é" in model)


def test_a_stop_before_the_list_of_places_keeps_the_old_rows(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), "k STRING, v INT, n BIGINT", "k", buckets=2)
    table.merge(spark.createDataFrame([("a", 1, 1)], "k STRING, v INT, n BIGINT"), newest, 0)
    change = spark.createDataFrame([("a", 5, 1), ("b", 1, 1)], "k STRING, v INT, n BIGINT")
    places = table._places
    monkeypatch.setattr(table, "_places", "no-such-scheme://nowhere")
    monkeypatch.setattr(table, "_current", lambda before=None: ({row["bucket"]: row["place"] for row in spark.read.parquet(places).collect()}, 0))
    with pytest.raises(Exception):
        table.merge(change, newest, 1)
    monkeypatch.undo()
    assert [tuple(r) for r in table.read().collect()] == [("a", 1, 1)]
    table.merge(change, newest, 1)
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 5, 2), ("b", 1, 1)]


def test_invoices_see_what_was_stored_when_they_were_handled(spark, tmp_path):
    tables, root = tmp_path / "tables", str(tmp_path / "flow")
    basket = {"invoiceId": "I", "seller": {"ssn": "900-10-0001"}, "items": [{"itemId": "PAN"}, {"itemId": "LID"}]}

    def handled():
        found = run_in_processing_order(spark, str(tables), root, os.path.join(root, "checkpoint"))
        return {r["file_name"]: (r["seller_lookup_status"], r["seller_version"], r["items_found"]) for r in found.collect()}

    add(spark, tables, INVOICE_FILES, [invoice("first.json", 50, basket)])
    add(spark, tables, PRODUCTS, [product(1, "PAN", "old pan", 900)])
    add(spark, tables, SELLER_MESSAGES, [])
    first = {"first.json": ("NOT_FOUND", None, 1)}
    assert handled() == first
    # The seller's message carries a later time than the invoice handled after it.
    add(spark, tables, SELLER_MESSAGES, [seller("m1", "900-10-0001", "Ana", 800), seller("m2", "900-10-0001", "Ana B", 700)])
    add(spark, tables, PRODUCTS, [product(2, "LID", "lid", 10), product(3, " ", "nameless", 10)])
    assert handled() == first
    add(spark, tables, INVOICE_FILES, [invoice("second.json", 60, basket), invoice("bad.json", 61, "{"), invoice("array.json", 62, "[]")])
    expected = first | {"second.json": ("FOUND", "m1", 2), "array.json": (None, None, None)}
    assert handled() == expected
    # A message stored later replaces the seller, though it was received earlier.
    add(spark, tables, SELLER_MESSAGES, [seller("m3", "900-10-0001", "Ana C", 1)])
    add(spark, tables, INVOICE_FILES, [invoice("third.json", 5, basket)])
    assert handled() == handled() == expected | {"third.json": ("FOUND", "m3", 2)}
    as_of_arrival = {r["file_name"]: (r["seller_version"], r["items_found"]) for r in Q.asof_enrichment(spark, str(tables)).collect()}
    assert as_of_arrival == {"first.json": ("m3", 0), "second.json": ("m3", 0), "third.json": ("m3", 0)}


def test_register_holds_each_invoice_as_last_sent(spark, tmp_path):
    files = [invoice("a.json", 5, {"invoiceId": "R1", "total": 10, "status": "OPEN", "currency": "EUR", "dueDate": "2026-04-01"}),
             invoice("b.json", 9, {"invoiceId": "R1", "total": 8, "seller": {"ssn": "900-10-0002"}, "currency": None}),
             invoice("c.json", 9, {"invoiceId": "R1", "status": "PAID", "seller": {"ssn": None}}),
             invoice("a.json", 7, {"invoiceId": "R1", "total": 9}), invoice("n.json", 1, {"invoiceId": None}),
             invoice("w.json", 1, {"invoiceId": " \t"}), invoice("e.json", 1, {"invoiceId": ""}), invoice("x.json", 1, {"total": 3}),
             invoice("d.json", 2, {"invoiceId": 17, "total": "4.5", "currency": {"code": "EUR"}})]
    at = lambda minutes: T0 + timedelta(minutes=minutes)
    expected = [("17", "d.json", at(2), None, None, "", None, 4.5, 1, at(2)),
                ("R1", "c.json", at(9), "PAID", None, None, "null", None, 4, at(5))]
    for order in (1, -1):
        tables, root = str(tmp_path / f"tables{order}"), str(tmp_path / f"register{order}")
        for chunk in (files[::order][:3], files[::order][2:7], files[::order][6:]):  # files at the borders are listed twice
            add(spark, tables, INVOICE_FILES, chunk)
            if chunk[0] is files[::order][2]:
                continue
            found = sync_invoice_register(spark, tables, root, os.path.join(root, "checkpoint"), max_files_per_trigger=1)
        assert sorted(tuple(r) for r in found.collect()) == expected


def test_a_late_file_comes_with_the_next_scan(spark, tmp_path):
    tables, state = str(tmp_path / "tables"), str(tmp_path / "state")
    scan = lambda: sorted((r["position"], r["key"], r["value"]) for r in Q.record_log_scan(spark, tables, state=state).collect())
    add(spark, tables, INVOICE_FILES, [invoice("c.json", 9, "3"), invoice("a.json", 1, "1"), invoice("a.json", 1, "1"), invoice("a.txt", 1, "0")])
    assert scan() == [(1, "a.json", "1"), (2, "c.json", "3")]
    add(spark, tables, INVOICE_FILES, [invoice("late.json", 5, "2"), invoice("d.json", 10, "4"), invoice("c.json", 9, "3")])
    assert scan() == [(3, "late.json", "2"), (4, "d.json", "4")]
    assert scan() == []


def test_a_record_with_more_than_one_value_is_no_result(spark):
    good = '{"status":"PROCESSED","total_amount":2}'
    records = spark.createDataFrame([(good,), (f"{good} junk",), (f"{good}{good}",), ("[1]",), (None,)], "value STRING")
    assert [(r["status"], r["totalAmount"]) for r in result_flatten(records).collect()] == [("PROCESSED", 2.0)]


def test_a_snapshot_can_be_replaced_by_an_empty_one(spark, tmp_path):
    path, rows = str(tmp_path / "report"), spark.createDataFrame([("x", 1)], "city STRING, n INT")
    assert newest_snapshot(spark, path) is None
    for own, count in ((rows.limit(0), 0), (rows, 1), (rows.limit(0), 0)):
        write_snapshot(own, path)
        assert newest_snapshot(spark, path).count() == count and newest_snapshot(spark, path).columns == rows.columns


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    for name in (INVOICE_FILES, PRODUCTS, SELLER_MESSAGES, EXCHANGE_RATES):
        add(spark, folder, name, [])
    return str(folder)


@pytest.mark.parametrize("query", [
    Q.invoice_file_source, Q.invoice_file_quarantine, Q.record_log_scan, Q.product_catalog_sync_query, Q.seller_registry_sync_query,
    Q.result_envelope, Q.result_log_sink, Q.result_table_append, Q.results_scan_query, Q.invoice_enrichment_stream,
    Q.enrichment_by_processing_order, Q.invoice_register_sync, Q.invoice_stream_processing, Q.result_ingest_stream,
    Q.top_sales_per_city, Q.top_sales_per_city_stream, Q.top_salesman_country_stream, Q.invoice_backfill_latest])
def test_tables_without_rows(spark, no_rows, query):
    assert query(spark, no_rows).count() == 0

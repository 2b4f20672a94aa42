"""The stored versions that the invoice stream looks up.  All keys, products and invoices are made up for the tests."""

import os
import random

from invoicelake.streaming.invoice_stream import run_invoice_stream, stream_envelopes, stream_results
from invoicelake.streaming.version_log import VersionLog
from invoicelake.tables import INVOICE_FILES, PRODUCTS, SELLER_MESSAGES
from tests.test_keyed_tables import add, invoice, product, seller


def files(path):
    return sum(name.endswith(".parquet") for _, _, names in os.walk(path) for name in names)


def test_versions_of_asked_keys_are_whole_after_many_batches(spark, tmp_path):
    rng, path, stored, sizes = random.Random(5), str(tmp_path / "log"), [], []
    schema = "k STRING, v INT, payload STRING"
    log = VersionLog(spark, path, schema, "k", "v", buckets=4, merge_every=2)
    assert log.read(0, lambda: spark.createDataFrame([], "k STRING")).count() == 0
    for batch in range(9):
        new = [] if batch in (1, 4) else [(rng.choice("abcdefé"), 10 * batch + i, "x") for i in range(3)]
        stored += new
        for _ in range(2 if batch % 3 == 0 else 1):  # a repeated batch adds nothing
            log.append(spark.createDataFrame(new, schema).coalesce(1), batch)
        asked = ["a", "é", None, "nowhere"]
        found = [tuple(r) for r in log.read(batch, lambda: spark.createDataFrame([(k,) for k in asked], "k STRING")).collect()]
        assert sorted(r for r in found if r[0] in asked) == sorted(r for r in stored if r[0] in asked)
        assert len(found) == len(set(found)) and set(found) <= set(stored)
        sizes.append(files(path))
    assert max(sizes) <= 4 + 2 * 4 + 2  # places of the log, of the buckets and of their list


def test_versions_and_ids_carry_over_micro_batches(spark, tmp_path):
    tables, root = str(tmp_path / "tables"), str(tmp_path / "flow")
    ask = lambda number: {"invoiceId": number, "seller": {"ssn": "1"}, "items": [{"itemId": "A"}, {"itemId": "B"}], "total": 1}
    # The second product row was created before the first, and so arrives with it.
    deliveries = [([product(1, "A", "cup", 10)], [seller("m1", "1", "Ana", 1)], [invoice("1.json", 5, ask("1"))]),
                  ([product(2, "B", "pot", 3)], [], [invoice("2.json", 9, ask("2")), invoice("3.json", 10, ask("3"))]),
                  ([], [seller("m2", "1", "Eva", 20)], [invoice("4.json", 19, ask("4")), invoice("5.json", 20, ask("5"))]), ([], [], [])]
    for products, sellers, invoices in deliveries:
        for name, rows in ((PRODUCTS, products), (SELLER_MESSAGES, sellers), (INVOICE_FILES, invoices)):
            add(spark, tables, name, rows)
        job = run_invoice_stream(spark, tables, root, os.path.join(root, "checkpoint"))
    found = {r["original_invoice_id"]: (r["seller_version"], r["items_found"]) for r in stream_envelopes(spark, job).collect()}
    assert found == {"1": ("m1", 0), "2": ("m1", 0), "3": ("m1", 2), "4": ("m1", 2), "5": ("m2", 2)}
    ids = [r["id"] for r in stream_results(spark, job).collect()]
    assert len(set(ids)) == len(ids) == 5

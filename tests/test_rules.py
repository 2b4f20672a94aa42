"""Hand-built invoices, products and seller messages covering each rule of
the flow.  All names, numbers and messages below are made up for the tests."""

import json
import os
import tempfile
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from invoicelake.functions.xml import extract_seller
from invoicelake.plans import queries as Q
from invoicelake.tables import read_table
from invoicelake.operators.sellers import decode_messages, seller_xml_extract
from tests.helpers import rows

T0 = datetime(2026, 1, 10, tzinfo=timezone.utc)


def soap(ssn, name, city, country, prefix="tns"):
    parts = [f"<{prefix}:ssn>{ssn}</{prefix}:ssn>" if ssn is not None else "",
             f"<{prefix}:sellerName>{name}</{prefix}:sellerName>",
             f"<{prefix}:city>{city}</{prefix}:city>" if city is not None else "",
             f"<{prefix}:country>{country}</{prefix}:country>"]
    return (f'<soapenv:Envelope xmlns:soapenv="urn:e"><soapenv:Body>'
            f'<{prefix}:SubmitSellerRequest xmlns:{prefix}="urn:s">{"".join(parts)}'
            f'</{prefix}:SubmitSellerRequest></soapenv:Body></soapenv:Envelope>').encode()


INVOICES = [
    # (file, minutes after T0, content)
    ("no-parties.json", 1, {"invoiceId": "B-17", "total": 18.25, "status": "draft"}),
    ("mixed-basket.json", 2, {"invoiceId": "B-18", "total": 64,
                              "items": [{"itemId": "TEA-01", "quantity": 3}, {"itemId": "TEA-99", "quantity": 1}]}),
    ("seller-and-cup.json", 3, {"invoiceId": "B-19", "total": 71.4, "seller": {"ssn": "411-20-3003", "vat": "none"},
                                "items": [{"itemId": "CUP-07"}]}),
    ("rejected-seller.json", 4, {"invoiceId": "B-20", "seller": {"ssn": "411-20-3001"}}),
    ("not-json.json", 8, "this is not json"),
    ("twice.json", 9, json.dumps(json.dumps({"invoiceId": "TWICE", "total": 1}))),
    ("thrice.json", 10, json.dumps(json.dumps(json.dumps({"invoiceId": "THRICE"})))),
    ("bad-inner.json", 11, json.dumps("{broken")),
    ("empty-object.json", 12, {}),
    ("array.json", 13, [{"invoiceId": "IN-ARRAY"}]),
    ("empty.json", 14, ""),
    ("null.json", 15, "null"),
    ("trailing.json", 16, '{"invoiceId": "T"} junk'),
    ("items-odd.json", 17, {"invoiceId": "ODD", "items": [5, {"noItem": 1}, {"itemId": " TEA-01"},
                                                          {"itemId": "TEA-01", "product_name": "own"}]}),
    ("items-object.json", 18, {"invoiceId": "OBJ", "items": {"itemId": "TEA-01"}}),
    ("seller-string.json", 19, {"invoiceId": "SS", "seller": "someone"}),
    ("seller-city.json", 20, {"invoiceId": "SC", "seller": {"ssn": "555-00-0000", "seller_city": "Keep"},
                              "extra": {"x": [1, 2]}}),
    ("null-id.json", 21, {"invoiceId": None, "total": "12.5"}),
    ("junk-total.json", 22, {"invoiceId": "JT", "total": "x"}),
    ("null-total.json", 23, {"invoiceId": "NT", "total": None}),
    ("dup-a.json", 24, {"invoiceId": "DUP", "total": 10}),
    ("dup-b.json", 25, {"invoiceId": "DUP", "total": 10}),
    ("v-early.json", 30, {"invoiceId": "V0", "total": 1, "seller": {"ssn": "777-00-0001"}}),
    ("v-mid.json", 40, {"invoiceId": "V1", "total": 1, "seller": {"ssn": "777-00-0001"}}),
    ("v-late.json", 50, {"invoiceId": "V2", "total": 1, "seller": {"ssn": "777-00-0001"}}),
    ("same-name-a.json", 26, {"invoiceId": "N1", "total": 5, "seller": {"ssn": "888-00-0001"}}),
    ("same-name-b.json", 27, {"invoiceId": "N2", "total": 7, "seller": {"ssn": "888-00-0002"}}),
    ("skip-me.JSON", 28, {"invoiceId": "UPPER"}),
    ("skip-me.json.tmp", 29, {"invoiceId": "TMP"}),
]

PRODUCTS = [
    (1, "TEA-01", "Green tea", "drinks"),
    (2, "CUP-07", "Cup with lid", "kitchen"),
    (3, "   ", "Blank", "none"),
    (4, "\t", "Tab", "none"),
    (5, " TEA-02", "Padded", "padded"),
]

SELLERS = [
    ("m1", -60, json.dumps({"ssn": "411-20-3001", "sellerName": "Ines Prado", "city": "Porto"}).encode()),
    ("m2", -60, soap("411-20-3003", "Mika Aalto", "Turku", "FI")),
    ("m4", 35, soap("777-00-0001", "Vee", "First", "XX")),
    ("m5", 45, soap("777-00-0001", "Vee", None, "XX")),
    ("m6", -60, soap("", "Nobody", "Nowhere", "NN")),
    ("m7", -60, b'<!DOCTYPE x><a><ssn>1</ssn></a>'),
    ("m8", -60, soap("888-00-0001", "Same", "Town", "ZZ", prefix="a")),
    ("m9", -60, soap("888-00-0002", "Same", "Other", "ZZ", prefix="b")),
    ("m10", -60, None),
]


@pytest.fixture(scope="module")
def rule_tables():
    root = tempfile.mkdtemp(prefix="run-rules-")
    inv = []
    for name, minutes, content in INVOICES:
        text = content if isinstance(content, str) else json.dumps(content)
        inv.append({"file_name": name, "modified_at": T0 + timedelta(minutes=minutes),
                    "size_bytes": len(text.encode()), "content": text})
    inv.append(dict(inv[0]))  # the same listing row twice
    pq.write_table(pa.Table.from_pylist(inv, pa.schema([
        ("file_name", pa.string()), ("modified_at", pa.timestamp("us", tz="UTC")),
        ("size_bytes", pa.int64()), ("content", pa.string())])), os.path.join(root, "invoice_files.parquet"))
    prods = [{"id": i, "sku": s, "name": n, "category": c, "price_usd": None, "stock": 1,
              "created_at": (T0 - timedelta(days=1)).replace(tzinfo=None)} for i, s, n, c in PRODUCTS]
    pq.write_table(pa.Table.from_pylist(prods, pa.schema([
        ("id", pa.int64()), ("sku", pa.string()), ("name", pa.string()), ("category", pa.string()),
        ("price_usd", pa.decimal128(12, 2)), ("stock", pa.int32()), ("created_at", pa.timestamp("us"))])),
        os.path.join(root, "products.parquet"))
    msgs = [{"message_id": m, "received_at": T0 + timedelta(minutes=mins), "content_type": "text/xml",
             "body": body} for m, mins, body in SELLERS]
    pq.write_table(pa.Table.from_pylist(msgs, pa.schema([
        ("message_id", pa.string()), ("received_at", pa.timestamp("us", tz="UTC")),
        ("content_type", pa.string()), ("body", pa.binary())])), os.path.join(root, "seller_messages.parquet"))
    return root


def by_file(items):
    return {r["file_name"]: r for r in items}


def test_quarantine_and_parse(spark, rule_tables):
    q = by_file(rows(Q.invoice_file_quarantine(spark, rule_tables)))
    assert "skip-me.JSON" not in q and "skip-me.json.tmp" not in q
    assert len([r for r in rows(Q.invoice_file_quarantine(spark, rule_tables))
                if r["file_name"] == "no-parties.json"]) == 1
    for name in ("not-json.json", "empty.json", "trailing.json"):
        assert q[name]["disposition"] == "error"
    for name in ("twice.json", "thrice.json", "bad-inner.json", "empty-object.json", "array.json", "null.json"):
        assert q[name]["disposition"] == "processed"
    p = by_file(rows(Q.invoice_parse(spark, rule_tables)))
    assert p["twice.json"]["root_type"] == "object" and p["twice.json"]["invoice_id"] == "TWICE"
    assert p["thrice.json"]["root_type"] == "string"
    assert p["bad-inner.json"]["root_type"] == "invalid"
    assert p["null-id.json"]["has_invoice_id"] and p["null-id.json"]["invoice_id"] == "null"


def test_error_envelopes(spark, rule_tables):
    e = by_file(rows(Q.error_envelope(spark, rule_tables)))
    assert e["bad-inner.json"]["error_message"] == "MALFORMED_JSON"
    assert e["thrice.json"]["error_message"] == "NOT_AN_OBJECT"
    assert e["array.json"]["error_message"] == "NOT_AN_OBJECT"
    assert e["null.json"]["error_message"] == "NOT_AN_OBJECT"
    assert e["empty-object.json"]["error_message"] == "MISSING_INVOICE_ID"
    assert e["array.json"]["raw_data"] == json.dumps([{"invoiceId": "IN-ARRAY"}])
    assert "not-json.json" not in e


def test_processed_envelopes(spark, rule_tables):
    env = by_file(rows(Q.result_envelope(spark, rule_tables)))
    plain = env["no-parties.json"]
    assert (plain["status"], plain["total_amount"], plain["original_status"]) == ("PROCESSED", 18.25, "draft")
    assert json.loads(plain["raw_data"]) == {"invoiceId": "B-17", "total": 18.25, "status": "draft"}
    assert env["null-id.json"]["total_amount"] == 12.5
    assert env["junk-total.json"]["total_amount"] == 0.0
    assert env["null-total.json"]["total_amount"] == 0.0
    assert env["mixed-basket.json"]["original_status"] is None
    assert json.loads(env["mixed-basket.json"]["raw_data"])["items"] == [
        {"itemId": "TEA-01", "quantity": 3, "product_lookup_status": "FOUND", "product_name": "Green tea",
         "product_category": "drinks"},
        {"itemId": "TEA-99", "quantity": 1, "product_lookup_status": "NOT_FOUND"}]
    doc = json.loads(env["seller-and-cup.json"]["raw_data"])
    assert doc["seller"] == {"ssn": "411-20-3003", "vat": "none", "seller_lookup_status": "FOUND",
                             "seller_name": "Mika Aalto", "seller_city": "Turku", "seller_country": "FI"}
    assert doc["items"][0]["product_name"] == "Cup with lid"
    # JSON seller messages are rejected by default.
    assert json.loads(env["rejected-seller.json"]["raw_data"])["seller"] == {
        "ssn": "411-20-3001", "seller_lookup_status": "NOT_FOUND"}
    doc = json.loads(env["items-odd.json"]["raw_data"])
    assert doc["items"][0] == 5 and doc["items"][1] == {"noItem": 1}
    assert doc["items"][2]["product_lookup_status"] == "NOT_FOUND"
    assert doc["items"][3] == {"itemId": "TEA-01", "product_name": "Green tea", "product_category": "drinks",
                               "product_lookup_status": "FOUND"}
    assert json.loads(env["items-object.json"]["raw_data"])["items"] == {"itemId": "TEA-01"}
    assert json.loads(env["seller-string.json"]["raw_data"])["seller"] == "someone"
    doc = json.loads(env["seller-city.json"]["raw_data"])
    assert doc["seller"]["seller_city"] == "Keep" and doc["extra"] == {"x": [1, 2]}
    assert doc["seller"]["seller_lookup_status"] == "NOT_FOUND"


def test_arrival_order(spark, rule_tables):
    a = by_file(rows(Q.asof_enrichment(spark, rule_tables)))
    assert a["v-early.json"]["seller_lookup_status"] == "NOT_FOUND"
    assert (a["v-mid.json"]["seller_version"], a["v-mid.json"]["seller_city"]) == ("m4", "First")
    assert (a["v-late.json"]["seller_version"], a["v-late.json"]["seller_city"]) == ("m5", None)
    latest = by_file(rows(Q.seller_lookup(spark, rule_tables)))
    assert latest["v-early.json"]["seller_lookup_status"] == "FOUND"
    assert latest["v-early.json"]["seller_city"] is None
    drift = by_file(rows(Q.seller_asof_drift(spark, rule_tables)))
    assert "v-early.json" in drift and "v-late.json" not in drift


def test_results_and_reports(spark, rule_tables):
    res = rows(Q.invoice_batch_processing(spark, rule_tables))
    assert len(res) == len([r for r in rows(Q.invoice_file_quarantine(spark, rule_tables))
                            if r["disposition"] == "processed"])
    dup = [r for r in res if r["invoiceId"] == "DUP"]
    assert len(dup) == 2
    errors = [r for r in res if r["status"] == "ERROR"]
    assert errors and all(r["totalAmount"] == 0.0 and r["invoiceId"] is None and r["city"] is None
                          for r in errors)
    keep = [r for r in res if r["invoiceId"] == "SC"][0]
    assert keep["city"] == "Keep"
    by_sc = {(r["salesman"], r["country"]): r["totalAmount"] for r in rows(Q.top_salesman_country(spark, rule_tables))}
    assert by_sc[("Same", "ZZ")] == 12.0
    cities = rows(Q.top_sales_per_city(spark, rule_tables))
    assert sum(r["totalAmount"] for r in cities) == pytest.approx(sum(r["totalAmount"] for r in res))
    assert None in {r["city"] for r in cities}


def test_products_rules(spark, rule_tables):
    kept = {r["sku"] for r in rows(Q.product_key_filter_query(spark, rule_tables))}
    assert kept == {"TEA-01", "CUP-07", " TEA-02"}


def test_seller_rules(spark, rule_tables):
    rej = {r["message_id"]: r["reason"] for r in rows(Q.seller_message_rejects_query(spark, rule_tables))}
    assert rej == {"m1": "MALFORMED_XML", "m6": "NO_SSN", "m7": "DOCTYPE",
                   "m10": "NULL_BODY"}
    with_json = {r["message_id"]: r for r in rows(seller_xml_extract(
        decode_messages(read_table(spark, rule_tables, "seller_messages")), accept_json=True))}
    assert with_json["m1"]["ok"] and with_json["m1"]["sellerName"] == "Ines Prado"


@pytest.mark.parametrize("text,expected", [
    ('<a xmlns:p="u"><p:ssn>\t 1 \n</p:ssn><p:ssn>2</p:ssn></a>', {"ssn": "1"}),
    ('<a><ssn><![CDATA[x&y]]></ssn><city>A &amp; B</city></a>', {"ssn": "x&y", "city": "A & B"}),
    ('<a xmlns="urn:d"><b><ssn>7</ssn></b></a>', {"ssn": "7"}),
    ('<a><ssn></ssn><ssn>2</ssn></a>', {"ssn": None}),
    ('<a><ssn>1</ssn></a><b/>', "MALFORMED_XML"),
    ('<a><ssn>1</ssn>', "MALFORMED_XML"),
    ('<p:a><ssn>1</ssn></p:a>', "MALFORMED_XML"),
    ('<a><ssn>1</ssn></a> trailing', "MALFORMED_XML"),
    ('<!DOCTYPE a [<!ENTITY e "x">]><a><ssn>&e;</ssn></a>', "DOCTYPE"),
])
def test_xml_extraction(text, expected):
    got = extract_seller(text)
    if isinstance(expected, str):
        assert got["status"] == expected
    else:
        assert got["status"] == "OK"
        for k, v in expected.items():
            assert got.get(k) == v

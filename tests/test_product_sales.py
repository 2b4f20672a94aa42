"""Reports on sold products against plain Python over the same rows, and on rows made up for the tests."""

import hmac
import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from invoicelake.operators.numbering import missing_invoice_numbers
from invoicelake.operators.product_sales import sales_after_withdrawal, times_off_sale
from invoicelake.plans import queries as Q
from invoicelake.tables import EXCHANGE_RATES, INVOICE_FILES, PRODUCT_CHANGES, SCHEMAS, read_table
from tests.helpers import rows
from tests.test_keyed_tables import add, invoice

DAY = 86_400_000_000
T0 = datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def sold(spark, tables):
    """All items with an id, the register by file, and the product versions."""
    register = {(r["file_name"], r["modified_at"]): r for r in rows(Q.invoice_register_sync(spark, tables))}
    items = [r for r in rows(Q.invoice_item_details(spark, tables)) if r["item_id"] is not None]
    return items, register, rows(Q.product_version_history_query(spark, tables))


def file_of(item):
    return item["file_name"], item["modified_at"]


def test_revenue_of_each_product(spark, tables, sold):
    currency = {file_of(r): r["currency"] for r in rows(Q._envelope_fields(spark, tables).select("file_name", "modified_at", "currency"))}
    expected = defaultdict(lambda: [set(), 0, 0.0])
    for item in sold[0]:
        own = expected[item["item_id"], currency[file_of(item)]]
        own[0].add(file_of(item))
        own[1] += item["quantity"] or 0
        own[2] += (item["quantity"] or 0) * (item["unit_price"] or 0)
    names = {r["sku"]: (r["name"], r["category"]) for r in sold[2] if r["is_current"]}
    found = rows(Q.sales_by_product(spark, tables))
    assert len(found) == len(expected)
    for r in found:
        files, units, revenue = expected[r["item_id"], r["currency"]]
        assert (r["invoices"], r["units"]) == (len(files), units) and r["revenue"] == pytest.approx(revenue)
        assert (r["product_name"], r["category"]) == names.get(r["item_id"], (None, None))


def test_stock_left_and_the_days_it_lasts(spark, tables, sold):
    items, register, versions = sold
    newest = max(modified_at for _, modified_at in register)
    since, recent = Counter(), Counter()
    counted = {r["sku"]: r["valid_from"] for r in versions if r["is_current"]}
    for item in items:
        if file_of(item) in register and item["item_id"] in counted:
            since[item["item_id"]] += (item["quantity"] or 0) * (item["modified_at"] > counted[item["item_id"]])
            recent[item["item_id"]] += (item["quantity"] or 0) * (item["modified_at"] > newest - 28 * DAY)
    found = rows(Q.stock_cover(spark, tables))
    assert {r["sku"] for r in found} == set(counted) and len(found) == len(counted)
    for r in found:
        daily, left = recent[r["sku"]] / 28, r["stock"] - since[r["sku"]]
        assert (r["sold_since"], r["stock_left"]) == (since[r["sku"]], left) and r["daily_units"] == pytest.approx(daily)
        assert r["days_left"] == (0 if left <= 0 else None if daily <= 0 else pytest.approx(left / daily))


def test_pairs_of_all_baskets(spark, tables, sold):
    baskets = defaultdict(set)
    for item in sold[0]:
        if file_of(item) in sold[1]:
            baskets[file_of(item)].add(item["item_id"])
    single = Counter(i for basket in baskets.values() for i in basket)
    pairs = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    found = {(r["item_a"], r["item_b"]): r for r in rows(Q.products_bought_together(spark, tables))}
    assert {pair: r["together"] for pair, r in found.items()} == pairs
    for (a, b), r in found.items():
        assert (r["baskets_a"], r["baskets_b"]) == (single[a], single[b])
        assert r["lift"] == pytest.approx(pairs[a, b] * len(baskets) / (single[a] * single[b]))


def test_prices_charged_against_list_prices(spark, tables, sold):
    items, register, versions = sold
    history, rates = defaultdict(list), defaultdict(dict)
    for r in versions:
        history[r["sku"]].append(r)
    for r in sorted(rows(read_table(spark, tables, EXCHANGE_RATES)), key=lambda r: (r["published_at"], r["rate_id"])):
        if (r["usd_per_unit"] or 0) > 0:
            rates[r["currency"]][r["rate_date"]] = float(r["usd_per_unit"])

    def rate(currency, at):
        day = (datetime(1970, 1, 1) + timedelta(microseconds=at)).date()
        known = [d for d in rates.get(currency, ()) if d <= day]
        return 1.0 if currency == "USD" else rates[currency][max(known)] if known else None

    expected = defaultdict(lambda: [0, 0, 0.0, 0.0])
    for item in items:
        if item["product_lookup_status"] != "FOUND" or file_of(item) not in register:
            continue
        at, sent = item["modified_at"], register[file_of(item)]
        [version] = [v for v in history[item["item_id"]] if v["valid_from"] <= at and (v["valid_to"] is None or at < v["valid_to"])]
        own, dollars = expected[sent["seller_ssn"]], rate(sent["currency"], at)
        own[0] += 1
        if None not in (item["quantity"], item["unit_price"], dollars):
            own[1] += 1
            own[2] += item["quantity"] * float(version["price_usd"])
            own[3] += item["quantity"] * item["unit_price"] * dollars
    found = {r["seller_ssn"]: r for r in rows(Q.seller_price_realisation(spark, tables))}
    assert set(found) == set(expected)
    for ssn, (n, comparable, listed, charged) in expected.items():
        r = found[ssn]
        assert (r["items"], r["comparable"]) == (n, comparable)
        assert (r["list_usd"], r["charged_usd"]) == (pytest.approx(listed), pytest.approx(charged))
        assert r["realisation"] == (pytest.approx(charged / listed) if listed else None)


def test_items_sold_after_withdrawal(spark, tables, sold):
    changes = defaultdict(dict)
    for r in rows(read_table(spark, tables, PRODUCT_CHANGES)):
        changes[r["product_id"]][r["change_id"]] = r["committed_at"], r["after"] and r["after"]["sku"]
    products_of = defaultdict(set)
    for product, own in changes.items():
        for _, sku in own.values():
            products_of[sku].add(product)

    def on_sale(sku, at):
        states = ([(c, s) for c, (t, s) in changes[p].items() if t <= at] for p in products_of[sku])
        return any(state and max(state)[1] == sku for state in states)

    expected = {}
    for item in sold[0]:
        sku, at = item["item_id"], item["modified_at"]
        if file_of(item) in sold[1] and sku in products_of and not on_sale(sku, at):
            times = sorted({t for p in products_of[sku] for t, _ in changes[p].values() if t <= at}, reverse=True)
            last = next((i for i, t in enumerate(times) if on_sale(sku, t)), None)
            if last is not None:
                expected[*file_of(item), item["pos"]] = sku, times[last - 1]
    found = {(*file_of(r), r["pos"]): (r["item_id"], r["withdrawn_at"]) for r in rows(Q.sales_after_withdrawal(spark, tables))}
    assert found == expected


def test_a_sku_is_on_sale_while_any_product_holds_it(spark):
    at = lambda minutes: T0 + timedelta(minutes=minutes)
    pan, lid = ("PAN", "pan", None, None, 1), ("LID", "lid", None, None, 1)
    changes = [(1, at(0), 1, pan), (2, at(1), 2, pan), (3, at(2), 1, None), (4, at(3), 2, lid), (4, at(3), 2, lid), (5, at(5), 3, pan),
               (6, at(5), 3, None), (7, at(6), 3, pan), (8, at(7), 3, None)]
    off = times_off_sale(spark.createDataFrame(changes, SCHEMAS[PRODUCT_CHANGES]))
    assert sorted(tuple(r) for r in off.collect()) == [("PAN", at(3), at(6)), ("PAN", at(7), None)]
    items = spark.createDataFrame([("f", at(minutes), 0, sku, 1) for minutes in range(9) for sku in ("PAN", "pan", "LID")],
                                  "file_name STRING, modified_at TIMESTAMP, pos INT, item_id STRING, quantity BIGINT")
    late = sales_after_withdrawal(items, spark.createDataFrame(changes, SCHEMAS[PRODUCT_CHANGES])).collect()
    assert sorted((r["modified_at"], r["withdrawn_at"]) for r in late) == [(at(m), at(3)) for m in (3, 4, 5)] + [(at(m), at(7)) for m in (7, 8)]


def test_gaps_in_the_numbering(spark):
    ids = ["2026-1", "2026-0001", "2026-04", "2026-5", "2026-999999999999999999", "2025-7", "2024-0", "2024-2", "2026-", "2026-1234567890123456789",
           "202-3", " 2026-3", "2026-3\n", "2026-٣", None, "x"]
    found = missing_invoice_numbers(spark.createDataFrame([(i,) for i in ids], "invoice_id STRING"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("2024", 1, 1, 1), ("2026", 2, 3, 2), ("2026", 6, 999999999999999998, 999999999999999993)]
    many = spark.range(100_000).where("id % 7 != 3").select(F.format_string("2026-%06d", "id").alias("invoice_id"))
    assert missing_invoice_numbers(many).agg(F.count("*"), F.sum("missing"), F.sum("first_missing")).first()[:] == (14286, 14286, sum(range(3, 100_000, 7)))


def test_personal_values_become_tokens(spark, tmp_path):
    token = lambda text: hmac.new(b"made up", text.encode(), "sha256").hexdigest()
    documents = {
        "a.json": {"invoiceId": "A", "seller": {"ssn": "900-00-0007", "email": None, "x": 1}, "buyer": "900-00-0007", "notes": "é", "n": [1.5, None]},
        "b.json": {"invoiceId": 2, "seller": {"email": "made-up@example.org"}, "buyer": {"ssn": 17, "email": ""}},
        "c.json": {"invoiceId": "C", "seller": None, "buyer": {}}, "d.json": {"invoiceId": "D", "buyer": [1]}}
    add(spark, tmp_path, INVOICE_FILES, [invoice(name, 1, document) for name, document in documents.items()] + [invoice("e.json", 1, {"seller": 1})])
    found = {r["file_name"]: r for r in Q.invoices_pseudonymised(spark, str(tmp_path), secret="made up").collect()}
    seven = token("900-00-0007")
    documents["a.json"] |= {"seller": {"ssn": seven, "email": None, "x": 1}, "buyer": seven}
    documents["b.json"] |= {"seller": {"email": token("made-up@example.org")}, "buyer": {"ssn": token("17"), "email": token("")}}
    documents["d.json"] |= {"buyer": token("[1]")}
    assert {name: json.loads(r["document"]) for name, r in found.items()} == documents
    assert {name: (r["seller_token"], r["buyer_token"]) for name, r in found.items()} == {
        "a.json": (seven, seven), "b.json": (None, token("17")), "c.json": (None, None), "d.json": (None, token("[1]"))}
    other = {r["file_name"]: r["buyer_token"] for r in Q.invoices_pseudonymised(spark, str(tmp_path)).collect()}
    assert other["a.json"] not in (None, seven)

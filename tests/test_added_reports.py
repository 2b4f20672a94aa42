"""Reports added beyond the core flow, checked against the model."""

from collections import defaultdict

from pyspark.sql import functions as F

from invoicelake.operators.reports import sales_by_city_converted
from invoicelake.plans import queries as Q
from invoicelake.plans.frames import DEFAULT_CLOCK_MS
from tests import brute
from tests.helpers import rows


def _num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def test_subtotal_mismatch(spark, tables):
    want = {}
    for e in brute.envelopes(tables, DEFAULT_CLOCK_MS):
        if e["status"] != "PROCESSED":
            continue
        sub = brute.get(e["raw"], "subtotal")
        if not _num(sub):
            continue
        total = 0.0
        for it in e["items"]:
            q, p = brute.get(it["element"], "quantity"), brute.get(it["element"], "unitPrice")
            if _num(q) and float(q) == int(q) and _num(p):
                total += int(q) * float(p)
        if abs(sub - total) > 0.005:
            want[(e["file_name"], e["modified_at"])] = round(total, 4)
    got = {(r["file_name"], r["modified_at"]): round(r["items_total"], 4)
           for r in rows(Q.invoice_subtotal_mismatch(spark, tables))}
    assert got == want


def test_seller_moves(spark, tables):
    by_ssn = defaultdict(list)
    for v in brute.seller_versions(tables):
        by_ssn[v["ssn"]].append(v)
    want = set()
    for vs in by_ssn.values():
        vs.sort(key=lambda v: (v["received_at"], v["message_id"]))
        for a, b in zip(vs, vs[1:]):
            if (a["city"], a["country"]) != (b["city"], b["country"]):
                want.add((a["ssn"], a["message_id"], b["message_id"], a["city"], b["city"]))
    got = {(r["ssn"], r["from_message_id"], r["to_message_id"], r["from_city"], r["to_city"])
           for r in rows(Q.seller_moves(spark, tables))}
    assert got == want


def test_sales_converted_to_dollars(spark):
    # Sales and rates made up for the test; one rate is corrected later, others are unusable.
    env = spark.createDataFrame([
        ("PROCESSED", "Turku", "EUR", "2026-01-05 10:00:00", 10.0),
        ("PROCESSED", "Turku", "EUR", "2026-01-07 23:59:59", 100.0),
        ("PROCESSED", "Turku", "USD", "2026-01-01 00:00:00", 1.0),
        ("PROCESSED", "Turku", "eur", "2026-01-07 00:00:00", 7.0),
        ("PROCESSED", None, "EUR", "2026-01-04 00:00:00", 5.0),
        ("PROCESSED", None, None, "2026-01-07 00:00:00", 5.0),
        ("ERROR", "Turku", "EUR", "2026-01-07 00:00:00", 5.0)],
        "status string, city string, currency string, modified_at string, totalAmount double").withColumn(
        "modified_at", F.to_timestamp("modified_at"))
    rates = spark.createDataFrame([
        (1, "EUR", "2026-01-05", "2026-01-05 08:00:00", "1.5"), (2, "EUR", "2026-01-05", "2026-01-09 08:00:00", "2"),
        (3, "EUR", "2026-01-06", "2026-01-06 08:00:00", None), (4, "EUR", "2026-01-07", "2026-01-07 08:00:00", "0"),
        (5, "EUR", "2026-01-08", "2026-01-08 08:00:00", "9"), (6, "USD", "2025-12-01", "2025-12-01 08:00:00", "3")],
        "rate_id long, currency string, rate_date string, published_at string, usd_per_unit string").select(
        "rate_id", "currency", F.to_date("rate_date").alias("rate_date"),
        F.to_timestamp("published_at").alias("published_at"), F.col("usd_per_unit").cast("decimal(18,8)"))
    got = {r["city"]: (r["invoices"], r["unconverted"], r["total_usd"])
           for r in sales_by_city_converted(env, rates).collect()}
    assert got == {"Turku": (4, 1, 221.0), None: (2, 2, 0.0)}


def test_converted_sales_count_every_invoice(spark, tables):
    per_city = defaultdict(int)
    for r in rows(Q.sales_by_city_currency(spark, tables)):
        per_city[r["city"]] += r["invoices"]
    assert {r["city"]: r["invoices"] for r in rows(Q.sales_by_city_converted(spark, tables))} == per_city

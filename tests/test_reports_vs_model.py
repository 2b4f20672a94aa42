"""Sales and data-quality reports checked against the model."""

import json
import math
import re
from collections import defaultdict
from datetime import date, datetime, timezone

from invoicelake.plans import queries as Q
from invoicelake.plans.frames import DEFAULT_CLOCK_MS
from tests import brute
from tests.helpers import rows


def _day(us):
    return datetime.fromtimestamp(us / 1e6, tz=timezone.utc).date()


def _env(tables):
    return brute.envelopes(tables, DEFAULT_CLOCK_MS)


def _r(x):
    return None if x is None else round(x, 4)


def test_duplicate_ids_and_distinct_estimates(spark, tables):
    env = [e for e in _env(tables) if e["status"] == "PROCESSED"]
    groups = defaultdict(list)
    for e in env:
        groups[e["original_invoice_id"]].append(e)
    want = {}
    for k, es in groups.items():
        if len(es) >= 2:
            totals = {e["total_amount"] for e in es}
            want[k] = (len(es), min(e["modified_at"] for e in es), max(e["modified_at"] for e in es), len(totals))
    got = {r["invoice_id"]: (r["copies"], r["first_arrival"], r["last_arrival"], r["distinct_totals"])
           for r in rows(Q.duplicate_invoice_ids(spark, tables))}
    assert got == want
    per_day = defaultdict(set)
    for e in env:
        per_day[_day(e["modified_at"])].add(e["original_invoice_id"])
    got = {r["day"]: r["approx_ids"] for r in rows(Q.distinct_invoices_approx(spark, tables))}
    assert set(got) == set(per_day)
    for d, ids in per_day.items():
        assert abs(got[d] - len(ids)) <= 0.05 * len(ids)


def test_daily_and_currency_sales(spark, tables):
    env = _env(tables)
    acc = defaultdict(lambda: [0, 0.0])
    for e in env:
        a = acc[(_day(e["modified_at"]), e["city"])]
        a[0] += 1
        a[1] += e["totalAmount"]
    got = {(r["day"], r["city"]): (r["invoices"], _r(r["totalAmount"]))
           for r in rows(Q.sales_by_city_daily(spark, tables))}
    assert got == {k: (v[0], _r(v[1])) for k, v in acc.items()}
    acc = defaultdict(lambda: [0, 0.0])
    for e in env:
        if e["status"] == "PROCESSED":
            a = acc[(e["city"], e["currency"])]
            a[0] += 1
            a[1] += e["totalAmount"]
    got = {(r["city"], r["currency"]): (r["invoices"], _r(r["totalAmount"]))
           for r in rows(Q.sales_by_city_currency(spark, tables))}
    assert got == {k: (v[0], _r(v[1])) for k, v in acc.items()}


def test_coverage_errors_and_lag(spark, tables):
    env = _env(tables)
    acc = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for e in env:
        if e["status"] != "PROCESSED":
            continue
        a = acc[_day(e["modified_at"])]
        a[0] += 1
        s = e["seller_lookup_status"]
        a[1 if s == "FOUND" else 2 if s == "NOT_FOUND" else 3] += 1
        a[4] += e["items_found"]
        a[5] += e["items_not_found"]
    got = {r["day"]: [r["invoices"], r["seller_found"], r["seller_not_found"], r["seller_unchecked"],
                      r["items_found"], r["items_not_found"]]
           for r in rows(Q.enrichment_coverage_daily(spark, tables))}
    assert got == dict(acc)
    kinds = defaultdict(int)
    for p in brute.parsed(tables):
        if not p["readable"]:
            kinds[(_day(p["modified_at"]), "QUARANTINED")] += 1
        elif not p["has_invoice_id"]:
            kind = ("MALFORMED_JSON" if p["root_type"] == "invalid" else
                    "MISSING_INVOICE_ID" if p["root_type"] == "object" else "NOT_AN_OBJECT")
            kinds[(_day(p["modified_at"]), kind)] += 1
    got = {(r["day"], r["kind"]): r["files"] for r in rows(Q.error_breakdown(spark, tables))}
    assert got == dict(kinds)
    lag = defaultdict(int)
    for p in brute.parsed(tables):
        if not (p["readable"] and p["has_invoice_id"]):
            continue
        day = _day(p["modified_at"])
        issue = brute.get(p["doc"], "issueDate")
        bucket = "unknown"
        if isinstance(issue, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2}", issue):
            try:
                d = (day - date.fromisoformat(issue)).days
                bucket = ("negative" if d < 0 else "0-7" if d <= 7 else "8-30" if d <= 30
                          else "31-90" if d <= 90 else ">90")
            except ValueError:
                pass
        lag[(day, bucket)] += 1
    got = {(r["day"], r["bucket"]): r["invoices"] for r in rows(Q.invoice_arrival_lag(spark, tables))}
    assert got == dict(lag)


def test_field_inventory(spark, tables):
    acc = defaultdict(lambda: [0, 0, set()])
    for p in brute.parsed(tables):
        if p["readable"] and p["root_type"] == "object":
            for k, v in p["doc"].items():
                a = acc[k]
                a[0] += 1
                a[1] += v is None
                a[2].add(brute.kind(v))
    got = {r["field"]: (r["documents"], r["nulls"], r["types"]) for r in rows(Q.invoice_field_inventory(spark, tables))}
    assert got == {k: (v[0], v[1], sorted(v[2])) for k, v in acc.items()}


def test_miss_reports(spark, tables):
    env = [e for e in _env(tables) if e["status"] == "PROCESSED"]
    skus = {h["sku"] for h in brute.product_history(tables)}
    acc = defaultdict(lambda: [0, set(), []])
    for e in env:
        for it in e["items"]:
            if it["product_lookup_status"] == "NOT_FOUND":
                a = acc[it["item_id"]]
                a[0] += 1
                a[1].add((e["file_name"], e["modified_at"]))
                a[2].append(e["modified_at"])
    got = {r["item_id"]: (r["misses"], r["invoices"], r["first_seen"], r["last_seen"], r["known_later"])
           for r in rows(Q.product_miss_report(spark, tables))}
    assert got == {k: (v[0], len(v[1]), min(v[2]), max(v[2]), k in skus) for k, v in acc.items()}
    ssns = {v["ssn"] for v in brute.seller_versions(tables)}
    acc = defaultdict(lambda: [0, 0.0, []])
    for e in env:
        if e["seller_lookup_status"] == "NOT_FOUND":
            a = acc[e["seller_ssn"]]
            a[0] += 1
            a[1] += e["total_amount"] or 0.0
            a[2].append(e["modified_at"])
    got = {r["seller_ssn"]: (r["invoices"], _r(r["total_amount"]), r["first_seen"], r["last_seen"], r["known_later"])
           for r in rows(Q.seller_miss_report(spark, tables))}
    assert got == {k: (v[0], _r(v[1]), min(v[2]), max(v[2]), k in ssns) for k, v in acc.items()}


def test_distinct_skus_per_city(spark, tables):
    acc = defaultdict(set)
    for e in _env(tables):
        for it in e["items"]:
            if it["product_lookup_status"] == "FOUND":
                acc[e["city"]].add(it["item_id"])
    got = {r["city"]: r["approx_skus"] for r in rows(Q.distinct_skus_per_city_approx(spark, tables))}
    assert set(got) == set(acc)
    for c, s in acc.items():
        assert abs(got[c] - len(s)) <= 0.05 * len(s)


def test_poll_percentiles(spark, tables):
    seen = {}
    for r in brute.load(tables, "ingest_events"):
        seen[(r["connector"], r["task"], brute.micros(r["ts"]))] = r
    groups = defaultdict(list)
    for (c, _t, ts), r in seen.items():
        if r["poll_ms"] is not None:
            groups[(c, _day(ts))].append(r["poll_ms"])
    got = {(r["connector"], r["day"]): r for r in rows(Q.poll_time_percentiles(spark, tables))}
    assert set(got) == set(groups)
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[k]["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[k][col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9, (k, col)

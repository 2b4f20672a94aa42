"""A slow, single-process model of the invoice flow used to check the Spark
jobs on small tables.  It shares no code with the library: JSON goes through
Python's ``json`` module and XML through ``xml.dom.minidom``."""

from __future__ import annotations

import json
import math
import os
import re
from collections import defaultdict
from datetime import datetime, timezone
from xml.dom import minidom

import pyarrow.parquet as pq

SELLER_FIELDS = ["ssn", "saleId", "sellerName", "city", "country", "totalAmount", "currency", "saleDate"]


def micros(ts) -> int | None:
    """Timestamp to epoch microseconds (naive values are UTC wall clock)."""
    if ts is None:
        return None
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    delta = ts - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


# ------------------------------------------------------------------ JSON

def _no_constants(name):
    raise ValueError(name)


def strict_loads(text):
    """(ok, value) for text that is exactly one JSON value."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return False, None


def kind(v) -> str:
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


MISSING = object()


def text(v):
    """Text rules of the enrichment service."""
    if v is MISSING:
        return None
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return ""
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if math.isfinite(v) and v == int(v) and abs(v) < 1e15:
        return f"{v:.1f}" if "e" not in repr(v) else repr(v)
    return repr(v)


def text_or_null(v):
    return None if v is None else text(v)


_NUM = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def as_double(v):
    """total as a double: absent None; numbers as is; numeric text parsed;
    true 1, false 0; anything else 0."""
    if v is MISSING:
        return None
    if isinstance(v, bool):
        return 1.0 if v else 0.0
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and _NUM.match(v.strip(" \t\r\n")):
        return float(v.strip(" \t\r\n"))
    return 0.0


def get(obj, key):
    return obj.get(key, MISSING) if isinstance(obj, dict) else MISSING


# ------------------------------------------------------------- invoices

_NAME = re.compile(r".*\.json", re.S)


def invoice_files(tables_dir):
    seen = {}
    for r in load(tables_dir, "invoice_files"):
        if r["file_name"] is not None and _NAME.fullmatch(r["file_name"]):
            seen.setdefault((r["file_name"], micros(r["modified_at"])), r["content"])
    return [{"file_name": k[0], "modified_at": k[1], "content": c} for k, c in seen.items()]


def parse(f):
    ok, v = strict_loads(f["content"])
    out = dict(f, readable=ok, doc=None, root_type=None, has_invoice_id=False, invoice_id=None)
    if not ok:
        return out
    if isinstance(v, str):
        ok2, v2 = strict_loads(v)
        if not ok2:
            out.update(root_type="invalid")
            return out
        v = v2
    out.update(doc=v, root_type=kind(v))
    if isinstance(v, dict) and "invoiceId" in v:
        out.update(has_invoice_id=True, invoice_id=text(v["invoiceId"]))
    return out


def parsed(tables_dir):
    return [parse(f) for f in invoice_files(tables_dir)]


# --------------------------------------------------------------- products

def _visible(s):
    return s is not None and any(c not in " \t\r\n" for c in s)


def product_history(tables_dir):
    rows = sorted(load(tables_dir, "products"), key=lambda r: r["id"])
    run = None
    out = []
    for r in rows:
        c = micros(r["created_at"])
        run = c if run is None else max(run, c)
        if _visible(r["sku"]):
            out.append(dict(r, arrived=run))
    by_sku = defaultdict(list)
    for r in out:
        by_sku[r["sku"]].append(r)
    for vs in by_sku.values():
        for a, b in zip(vs, vs[1:] + [None]):
            a["valid_to"] = None if b is None else b["arrived"]
            a["is_current"] = b is None
    return out


def product_at(history, sku, t):
    """Largest-id version of sku arrived by t (None = latest)."""
    best = None
    for r in history:
        if r["sku"] == sku and (t is None or r["arrived"] <= t):
            if best is None or r["id"] > best["id"]:
                best = r
    return best


# ---------------------------------------------------------------- sellers

def _local(node):
    return node.localName or node.nodeName.split(":")[-1]


def _text_of(node):
    parts = []
    for ch in node.childNodes:
        if ch.nodeType in (ch.TEXT_NODE, ch.CDATA_SECTION_NODE):
            parts.append(ch.data)
        elif ch.nodeType == ch.ELEMENT_NODE:
            parts.append(_text_of(ch))
    return "".join(parts)


def extract(text_):
    """(status, fields) for one decoded message."""
    if text_ is None:
        return "NULL_BODY", {}
    try:
        dom = minidom.parseString(text_.encode("utf-8", "surrogatepass"))
    except Exception:
        return "MALFORMED_XML", {}
    if dom.doctype is not None:
        return "DOCTYPE", {}
    fields = {}
    for el in dom.getElementsByTagName("*"):
        name = _local(el)
        if name in SELLER_FIELDS and name not in fields:
            fields[name] = _text_of(el).strip(" \t\r\n") or None
    return "OK", fields


def seller_messages(tables_dir):
    out = {}
    for r in load(tables_dir, "seller_messages"):
        if r["message_id"] in out:
            continue
        body = r["body"]
        txt = None if body is None else bytes(body).decode("utf-8", "replace")
        status, fields = extract(txt)
        bad = False
        if body is not None:
            try:
                bytes(body).decode("utf-8")
            except UnicodeDecodeError:
                bad = True
        out[r["message_id"]] = dict(message_id=r["message_id"], received_at=micros(r["received_at"]),
                                    text=txt, status=status, bad_utf8=bad,
                                    **{k: fields.get(k) for k in SELLER_FIELDS})
    return list(out.values())


def seller_versions(tables_dir):
    return [m for m in seller_messages(tables_dir) if m["status"] == "OK" and m["ssn"] is not None]


def seller_at(versions, ssn, t):
    best = None
    for v in versions:
        if v["ssn"] == ssn and (t is None or v["received_at"] <= t):
            k = (v["received_at"], v["message_id"])
            if best is None or k > (best["received_at"], best["message_id"]):
                best = v
    return best


# ------------------------------------------------------------ enrichment

def enrich(p, products, sellers, as_of=True):
    """Lookups for one parsed file with an invoice id."""
    doc = p["doc"]
    t = p["modified_at"] if as_of else None
    seller = get(doc, "seller")
    out = {"seller_ssn": None, "seller_lookup_status": None, "seller_version": None}
    ssn_v = get(seller, "ssn")
    match = None
    if ssn_v is not MISSING:
        out["seller_ssn"] = text(ssn_v)
        match = seller_at(sellers, out["seller_ssn"], t)
        out["seller_lookup_status"] = "FOUND" if match else "NOT_FOUND"
        out["seller_version"] = match["message_id"] if match else None
    for col, key, own in (("seller_name", "sellerName", "seller_name"), ("seller_city", "city", "seller_city"),
                          ("seller_country", "country", "seller_country")):
        found = match.get(key) if match else None
        out[col] = found if found is not None else text(get(seller, own))
        out["_flat_" + col] = found if found is not None else text_or_null(get(seller, own))
        out["_set_" + col] = found
    items = []
    arr = get(doc, "items")
    if isinstance(arr, list):
        for pos, el in enumerate(arr):
            item_v = get(el, "itemId")
            if item_v is MISSING:
                items.append(dict(pos=pos, element=el, item_id=None, product_lookup_status=None,
                                  product_name=None, product_category=None, _set=None))
                continue
            iid = text(item_v)
            prod = product_at(products, iid, t)
            if prod:
                items.append(dict(pos=pos, element=el, item_id=iid, product_lookup_status="FOUND",
                                  product_name=prod["name"], product_category=prod["category"],
                                  _set=prod))
            else:
                items.append(dict(pos=pos, element=el, item_id=iid, product_lookup_status="NOT_FOUND",
                                  product_name=text(get(el, "product_name")),
                                  product_category=text(get(el, "product_category")), _set=None))
    out["items"] = items
    out["items_found"] = sum(1 for i in items if i["product_lookup_status"] == "FOUND")
    out["items_not_found"] = sum(1 for i in items if i["product_lookup_status"] == "NOT_FOUND")
    return out


def enriched_doc(p, e):
    doc = json.loads(json.dumps(p["doc"]))
    if e["seller_lookup_status"] is not None:
        s = doc["seller"]
        s["seller_lookup_status"] = e["seller_lookup_status"]
        for col in ("seller_name", "seller_city", "seller_country"):
            if e["_set_" + col] is not None:
                s[col] = e["_set_" + col]
    if isinstance(doc.get("items"), list):
        for it, el in zip(e["items"], doc["items"]):
            if it["product_lookup_status"] is None:
                continue
            el["product_lookup_status"] = it["product_lookup_status"]
            if it["_set"] is not None:
                el["product_name"] = it["_set"]["name"]
                el["product_category"] = it["_set"]["category"]
    return doc


def envelopes(tables_dir, clock, as_of=True):
    products = product_history(tables_dir)
    sellers = seller_versions(tables_dir)
    out = []
    for p in parsed(tables_dir):
        if not p["readable"]:
            continue
        if p["has_invoice_id"]:
            e = enrich(p, products, sellers, as_of)
            doc = p["doc"]
            env = dict(file_name=p["file_name"], modified_at=p["modified_at"],
                       original_invoice_id=p["invoice_id"], processed_at=clock, status="PROCESSED",
                       total_amount=as_double(get(doc, "total")),
                       original_status=text(get(doc, "status")), error_message=None,
                       raw=enriched_doc(p, e), currency=text_or_null(get(doc, "currency")), **e)
            env.update(invoiceId=p["invoice_id"], salesman=e["_flat_seller_name"],
                       city=e["_flat_seller_city"], country=e["_flat_seller_country"])
        else:
            msg = ("MALFORMED_JSON" if p["root_type"] == "invalid"
                   else "MISSING_INVOICE_ID" if p["root_type"] == "object" else "NOT_AN_OBJECT")
            env = dict(file_name=p["file_name"], modified_at=p["modified_at"], original_invoice_id=None,
                       processed_at=clock, status="ERROR", total_amount=None, original_status=None,
                       error_message=msg, raw=p["content"], currency=None, seller_lookup_status=None,
                       seller_version=None, items_found=None, items=[], invoiceId=None, salesman=None,
                       city=None, country=None)
        env["totalAmount"] = env["total_amount"] if env["total_amount"] is not None else 0.0
        env["processedAt"] = clock
        out.append(env)
    return out


def group_sum(rows, keys):
    acc = defaultdict(float)
    for r in rows:
        acc[tuple(r[k] for k in keys)] += r["totalAmount"]
    return acc

"""Seller fields from SOAP/XML request bodies.

The eight fields are matched by local element name in any namespace and at
any depth, so the SOAP envelope is optional.  The first element of each name
in document order wins, even when it is empty; its text is all descendant
character data (CDATA included, entities decoded) with leading and trailing
space, tab, CR and LF removed, and empty text reads as null.

A message is rejected, never raised on, when it is not one well-formed,
namespace-valid document (truncated, trailing text, two roots, undeclared
prefix) or when it declares a DOCTYPE.  The parser is expat with namespace
processing; it runs once per message inside an Arrow-batched pandas UDF, so
Spark partitions the work and only one small helper is in Python.
"""

from __future__ import annotations

import json
from pyexpat import ExpatError, ParserCreate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fields of a seller request, in the order of the service definition.
SELLER_FIELDS = ("ssn", "saleId", "sellerName", "city", "country", "totalAmount",
                 "currency", "saleDate")

OK = "OK"
NULL_BODY = "NULL_BODY"
MALFORMED_XML = "MALFORMED_XML"
DOCTYPE = "DOCTYPE"

EXTRACT_SCHEMA = T.StructType(
    [T.StructField("status", T.StringType(), False)]
    + [T.StructField(name, T.StringType(), True) for name in SELLER_FIELDS])

_STRIP = " \t\r\n"


def _clean(text: str) -> str | None:
    text = text.strip(_STRIP)
    return text or None


def extract_xml(text: str) -> tuple[str, dict]:
    """Parse one message; returns ``(status, fields)``."""
    wanted = set(SELLER_FIELDS)
    found: dict[str, list[str]] = {}
    open_fields: list[tuple[str, int]] = []
    state = {"depth": 0, "doctype": False}

    def start(name, _attrs):
        state["depth"] += 1
        local = name.rpartition(" ")[2]
        if local in wanted and local not in found:
            found[local] = []
            open_fields.append((local, state["depth"]))

    def end(_name):
        while open_fields and open_fields[-1][1] == state["depth"]:
            open_fields.pop()
        state["depth"] -= 1

    def chars(data):
        for local, _ in open_fields:
            found[local].append(data)

    def doctype(*_args):
        state["doctype"] = True

    parser = ParserCreate(encoding="utf-8", namespace_separator=" ")
    parser.buffer_text = True
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    parser.StartDoctypeDeclHandler = doctype
    try:
        parser.Parse(text.encode("utf-8", "surrogatepass"), True)
    except (ExpatError, ValueError, UnicodeError):
        return MALFORMED_XML, {}
    if state["doctype"]:
        return DOCTYPE, {}
    return OK, {name: _clean("".join(parts)) for name, parts in found.items()}


def extract_json(text: str) -> dict | None:
    """Fields of a JSON object message, or None when the text is not one."""
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    out = {}
    for name in SELLER_FIELDS:
        value = doc.get(name)
        if value is None:
            out[name] = None
        elif isinstance(value, str):
            out[name] = value
        else:
            out[name] = json.dumps(value)
    return out


def extract_seller(text: str | None, accept_json: bool = False) -> dict:
    """One message to a row of ``EXTRACT_SCHEMA`` as a dict."""
    if text is None:
        return {"status": NULL_BODY}
    status, fields = extract_xml(text)
    if status != OK and accept_json:
        parsed = extract_json(text)
        if parsed is not None:
            return {"status": OK, **parsed}
    return {"status": status, **fields}


def _extract_batch(texts: pd.Series, accept_json: bool) -> pd.DataFrame:
    rows = [extract_seller(t if isinstance(t, str) else None, accept_json) for t in texts]
    return pd.DataFrame({name: pd.Series([r.get(name) for r in rows], dtype=object)
                         for name in EXTRACT_SCHEMA.fieldNames()})


@F.pandas_udf(EXTRACT_SCHEMA)
def _extract_xml_only(texts: pd.Series) -> pd.DataFrame:
    return _extract_batch(texts, False)


@F.pandas_udf(EXTRACT_SCHEMA)
def _extract_xml_or_json(texts: pd.Series) -> pd.DataFrame:
    return _extract_batch(texts, True)


def seller_fields(text: Column, accept_json: bool = False) -> Column:
    """Struct of ``status`` (OK, NULL_BODY, MALFORMED_XML, DOCTYPE) and the
    eight seller fields extracted from ``text``."""
    return (_extract_xml_or_json if accept_json else _extract_xml_only)(text)

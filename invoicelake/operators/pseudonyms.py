"""Invoices without the social security numbers and e-mail addresses of sellers and buyers.

Each such value is replaced by a token, the HMAC-SHA256 of its text under a secret.  The same text gives the same token
wherever it stands, so invoices can still be grouped by seller or buyer, but without the secret a token can neither be
traced back nor be made for a guessed number.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoicelake.functions import json as J
from invoicelake.operators.enrich import FILE_KEY

PEOPLE = ("seller", "buyer")
PERSONAL = ("ssn", "email")
BLOCK = 64  # bytes of a block of SHA-256


def _text(value: Column) -> Column:
    """The text of a JSON value; null for JSON null and for an absent one."""
    nested = J.variant_kind(value).isin("object", "array")
    return F.when(nested, F.to_json(value)).when(~F.is_variant_null(value), F.try_variant_get(value, "$", "string"))


def _token(value: Column) -> Column:
    """HMAC-SHA256 of a value's text, as hexadecimal text."""
    inner = F.sha2(F.concat(F.col("_inner_key"), F.encode(_text(value), "UTF-8")), 256)
    return F.sha2(F.concat(F.col("_outer_key"), F.unhex(inner)), 256)


def pseudonymised(invoices: DataFrame, secret: str) -> DataFrame:
    """Parsed ``invoices`` as JSON text, with tokens for ``ssn`` and ``email`` of seller and buyer, and for a seller or
    buyer as a whole that is not an object.

    Absent and null values stay as they are, and so does everything else.  ``seller_token`` and ``buyer_token`` stand
    for the number, or the whole seller or buyer.  The secret comes as a row of a small table, so that no plan or event log shows it.
    """
    key = secret.encode()
    if not key:
        raise ValueError("The secret must not be empty")
    padded = (sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    keys = invoices.sparkSession.createDataFrame(
        [(bytearray(b ^ 0x36 for b in padded), bytearray(b ^ 0x5C for b in padded))], "_inner_key BINARY, _outer_key BINARY")
    staged = invoices.select(*FILE_KEY, "invoice_id", "doc").crossJoin(F.broadcast(keys))  # a single row
    for person in PEOPLE:
        whole = J.field(F.col("doc"), f"$.{person}")
        staged = (staged.withColumn(f"_{person}", whole).withColumn(f"_{person}_is_object", J.is_object(F.col(f"_{person}")))
                  .withColumn(f"_{person}_whole", F.when(~F.col(f"_{person}_is_object"), _token(F.col(f"_{person}")))))
        for name in PERSONAL:
            staged = staged.withColumn(f"_{person}_{name}", F.when(F.col(f"_{person}_is_object"), _token(J.field(F.col(f"_{person}"), f"$.{name}"))))
        parts = J.string_entries(*((name, F.col(f"_{person}_{name}")) for name in PERSONAL))
        staged = staged.withColumn(f"_{person}_parts", F.when(F.col(f"_{person}_is_object"), parts)).withColumn(
            f"_{person}_new", F.when(F.size(f"_{person}_parts") > 0, J.set_fields(F.col(f"_{person}"), F.col(f"_{person}_parts")))
            .otherwise(F.col(f"_{person}_whole").cast("variant")))
    changed = F.map_filter(F.create_map(*(part for person in PEOPLE for part in (F.lit(person), F.col(f"_{person}_new")))),
                           lambda _, value: value.isNotNull())
    staged = staged.withColumn("_changed", changed)
    document = F.when(F.size("_changed") > 0, J.set_fields(F.col("doc"), F.col("_changed"))).otherwise(F.col("doc"))
    return staged.select(*FILE_KEY, "invoice_id", *(F.coalesce(f"_{person}_ssn", f"_{person}_whole").alias(f"{person}_token") for person in PEOPLE),
                         F.to_json(document).alias("document"))

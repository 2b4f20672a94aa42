"""Seller messages: decoding, XML extraction, versions and the latest table.

A seller version is one landed message that yields an SSN.  Versions of an
SSN are ordered by ``(received_at, message_id)`` and a later one replaces
the whole record: a field it lacks is null even if an older version had it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicelake.functions import xml as X
from invoicelake.functions.once import with_columns_once
from invoicelake.functions.text import has_bad_utf8, utf8_text
from invoicelake.operators.sequence import next_in_sequence

SELLER_VERSION_COLUMNS = ["message_id", "received_at", "ssn", "sellerName", "city", "country",
                          "totalAmount", "currency", "saleDate"]


def decode_messages(messages: DataFrame) -> DataFrame:
    """``message_id, received_at, text, bad_utf8`` per landed row; the body
    is decoded as UTF-8 with ill-formed bytes replaced, never rejected."""
    return messages.select("message_id", "received_at", utf8_text(F.col("body")).alias("text"),
                           has_bad_utf8(F.col("body")).alias("bad_utf8"))


def seller_message_source(messages: DataFrame) -> DataFrame:
    """One row per message id (redelivered rows are copies)."""
    return decode_messages(messages).select("message_id", "received_at", "text").dropDuplicates(
        ["message_id"])


def extract_sellers(decoded: DataFrame, accept_json: bool = False) -> DataFrame:
    """Adds ``status`` (OK, NULL_BODY, MALFORMED_XML, DOCTYPE), ``ok`` and the
    eight seller fields."""
    fields = X.seller_fields(F.col("text"), accept_json)
    staged = with_columns_once(decoded, {"_x": fields})
    return (staged.select("*", *[F.col("_x")[c].alias(c) for c in ["status", *X.SELLER_FIELDS]])
            .withColumn("ok", F.col("status") == X.OK)
            .drop("_x"))


def seller_xml_extract(decoded: DataFrame, accept_json: bool = False) -> DataFrame:
    """One row per message: ``message_id, ok`` and the eight fields, all
    null when the message is rejected."""
    return extract_sellers(decoded, accept_json).select("message_id", "ok", *X.SELLER_FIELDS)


def seller_key_filter(extracted: DataFrame) -> DataFrame:
    """Messages that yield an SSN, as seller versions."""
    return extracted.where(F.col("ok") & F.col("ssn").isNotNull()).select(*SELLER_VERSION_COLUMNS)


def seller_versions(messages: DataFrame) -> DataFrame:
    """Landed rows to seller versions: decode, extract, keep those with an
    SSN, one row per message id.  De-duplication runs after extraction so
    only the narrow extracted rows are shuffled."""
    return seller_key_filter(extract_sellers(decode_messages(messages))).dropDuplicates(
        ["message_id"])


def stored_seller_versions(messages: DataFrame) -> DataFrame:
    """Seller versions stored once, so jobs reading them in several
    branches run the XML extraction a single time."""
    from invoicelake.operators.lookup import materialize
    return materialize(seller_versions(messages))


def seller_message_rejects(messages: DataFrame) -> DataFrame:
    """Every message that does not become a version, with the first reason
    that applies: NULL_BODY, MALFORMED_XML, DOCTYPE or NO_SSN."""
    extracted = extract_sellers(decode_messages(messages))
    reason = (F.when(F.col("status") != X.OK, F.col("status"))
              .when(F.col("ssn").isNull(), F.lit("NO_SSN")))
    return (extracted.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("message_id", "received_at", "reason", "bad_utf8")
            .dropDuplicates(["message_id"]))


def seller_version_history(versions: DataFrame) -> DataFrame:
    """Each version with ``valid_from`` (its arrival), ``valid_to`` (arrival
    of the next version of the SSN, null for the last) and ``is_current``."""
    hist = next_in_sequence(versions, ["ssn"], ["received_at", "message_id"], "received_at",
                            "valid_to", F.to_date("received_at"))
    return hist.select("ssn", "message_id", "sellerName", "city", "country",
                       F.col("received_at").alias("valid_from"), "valid_to",
                       F.col("valid_to").isNull().alias("is_current"), "received_at")


def sellers_latest_by_ssn(versions: DataFrame) -> DataFrame:
    """The version with the largest ``(received_at, message_id)`` per SSN."""
    latest = versions.groupBy("ssn").agg(F.max_by(
        F.struct("message_id", "received_at", "sellerName", "city", "country"),
        F.struct("received_at", "message_id")).alias("r"))
    return latest.select("ssn", "r.*")


def seller_moves(versions: DataFrame) -> DataFrame:
    """Each change of city or country between consecutive versions of a
    seller: the earlier and later values and when the later version arrived.
    Versions are compared whole, so a version that omits the city counts as
    a move to no city."""
    payload = F.struct("received_at", "message_id", "city", "country")
    staged = versions.withColumn("_v", payload)
    nxt = next_in_sequence(staged, ["ssn"], ["received_at", "message_id"], "_v", "_next",
                           F.to_date("received_at"))
    moved = ~(F.col("city").eqNullSafe(F.col("_next.city")) & F.col("country").eqNullSafe(F.col("_next.country")))
    return (nxt.where(F.col("_next").isNotNull() & moved)
            .select("ssn", F.col("message_id").alias("from_message_id"), F.col("city").alias("from_city"),
                    F.col("country").alias("from_country"), F.col("_next.message_id").alias("to_message_id"),
                    F.col("_next.city").alias("to_city"), F.col("_next.country").alias("to_country"),
                    F.col("_next.received_at").alias("moved_at")))

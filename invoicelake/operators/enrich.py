"""Enrichment of invoices with product and seller data.

Each invoice is looked up by its seller SSN and each item by its
``itemId`` as a SKU.  Lookups run on narrow probe rows (file key, lookup
key, arrival time), never on the whole documents, and their results are
joined back to the invoices by file key.  The invoices are already
partitioned by file key after de-duplication, so with broadcast version
tables no document is shuffled again.

Two time semantics share the code:

* **as of arrival**: an invoice sees only versions that had arrived by its
  ``modified_at`` (same instant counts) and is never revised;
* **latest**: every version has arrived, the lookup uses the current row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicelake.functions import json as J
from invoicelake.operators.lookup import (DEFAULT_BROADCAST_BYTES, DEFAULT_HOT_PROBES, DEFAULT_SALT_BUCKETS,
                                          interval_lookup, materialize, table_bytes)
from invoicelake.operators.products import product_version_history
from invoicelake.operators.sellers import seller_version_history, stored_seller_versions

FILE_KEY = ["file_name", "modified_at"]
FOUND = "FOUND"
NOT_FOUND = "NOT_FOUND"


def _dawn():
    """A time before any arrival: every current row is valid from it."""
    return F.lit("0001-01-01 00:00:00").cast("timestamp")


class Lookups:
    """Version tables in lookup form with their measured sizes in bytes.

    Each table is built, stored and measured on first use, so a job that
    only looks up sellers never builds the product table.
    """

    def __init__(self, products: Callable[[], DataFrame], sellers: Callable[[], DataFrame],
                 broadcast_bytes: int = DEFAULT_BROADCAST_BYTES, salt_buckets: int = DEFAULT_SALT_BUCKETS,
                 hot_probes: int = DEFAULT_HOT_PROBES):
        self._build = {"products": products, "sellers": sellers}
        self._tables: dict[str, tuple[DataFrame, int]] = {}
        self.broadcast_bytes, self.salt_buckets, self.hot_probes = broadcast_bytes, salt_buckets, hot_probes

    def _table(self, name: str) -> tuple[DataFrame, int]:
        if name not in self._tables:
            stored = materialize(self._build[name]())
            self._tables[name] = (stored, table_bytes(stored))
        return self._tables[name]

    @property
    def products(self) -> DataFrame:
        return self._table("products")[0]

    @property
    def product_bytes(self) -> int:
        return self._table("products")[1]

    @property
    def sellers(self) -> DataFrame:
        return self._table("sellers")[0]

    @property
    def seller_bytes(self) -> int:
        return self._table("sellers")[1]


def product_lookup_table(history: DataFrame, as_of: bool) -> DataFrame:
    """Versions in lookup form: ``sku, valid_from, valid_to`` and payload."""
    if not as_of:
        history = (history.where("is_current")
                   .withColumn("valid_from", _dawn()).withColumn("valid_to", F.lit(None).cast("timestamp")))
    return history.select("sku", "valid_from", "valid_to", F.col("id").alias("_p_id"),
                          F.col("name").alias("_p_name"), F.col("category").alias("_p_category"))


def seller_lookup_table(history: DataFrame, as_of: bool) -> DataFrame:
    if not as_of:
        history = (history.where("is_current")
                   .withColumn("valid_from", _dawn()).withColumn("valid_to", F.lit(None).cast("timestamp")))
    return history.select("ssn", "valid_from", "valid_to",
                          F.col("message_id").alias("_s_message_id"),
                          F.col("sellerName").alias("_s_name"), F.col("city").alias("_s_city"),
                          F.col("country").alias("_s_country"))


def build_lookups(products: DataFrame, seller_messages: DataFrame, as_of: bool = True,
                  broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                  salt_buckets: int = DEFAULT_SALT_BUCKETS, hot_probes: int = DEFAULT_HOT_PROBES) -> Lookups:
    """Version tables from the raw product rows and landed seller messages."""
    return Lookups(
        lambda: product_lookup_table(product_version_history(products), as_of),
        lambda: seller_lookup_table(seller_version_history(stored_seller_versions(seller_messages)), as_of),
        broadcast_bytes, salt_buckets, hot_probes)


def lookups_from_versions(product_history: DataFrame, seller_history: DataFrame, as_of: bool = True,
                          broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                          salt_buckets: int = DEFAULT_SALT_BUCKETS, hot_probes: int = DEFAULT_HOT_PROBES) -> Lookups:
    """Lookups from version histories."""
    return Lookups(lambda: product_lookup_table(product_history, as_of),
                   lambda: seller_lookup_table(seller_history, as_of), broadcast_bytes, salt_buckets, hot_probes)


def invoices_with_id(parsed: DataFrame) -> DataFrame:
    """Readable files whose root is an object with ``invoiceId``."""
    return parsed.where(F.col("readable") & F.col("has_invoice_id"))


def seller_enrichment(invoices: DataFrame, lookups: Lookups) -> DataFrame:
    """Adds to each invoice ``seller_checked``, ``seller_ssn``,
    ``seller_lookup_status``, ``seller_version``, the looked-up name, city
    and country (``_s_name``, ``_s_city``, ``_s_country``, null on a miss)
    and the invoice's own values (``_own_name``...) as VARIANT.

    A broadcastable seller table is joined straight onto the invoice rows
    (no shuffle).  Otherwise only narrow probes go through the salted
    lookup and come back by file key, so documents are never shuffled.
    """
    doc = F.col("doc")
    ssn = J.field(doc, "$.seller.ssn")
    rows = (invoices
            .withColumn("_ssn", ssn)
            .withColumn("seller_checked", F.col("_ssn").isNotNull())
            .withColumn("seller_ssn", F.when(F.col("seller_checked"), J.json_text(F.col("_ssn"))))
            .withColumn("_own_name", J.field(doc, "$.seller.seller_name"))
            .withColumn("_own_city", J.field(doc, "$.seller.seller_city"))
            .withColumn("_own_country", J.field(doc, "$.seller.seller_country"))
            .drop("_ssn"))
    if lookups.seller_bytes <= lookups.broadcast_bytes:
        looked = interval_lookup(rows, lookups.sellers, F.col("seller_ssn"), "ssn", F.col("modified_at"),
                                 FILE_KEY, lookups.broadcast_bytes, lookups.salt_buckets,
                                 lookups.seller_bytes, lookups.hot_probes)
    else:
        probes = rows.select(*FILE_KEY, "seller_ssn").where(F.col("seller_ssn").isNotNull())
        found = interval_lookup(probes, lookups.sellers, F.col("seller_ssn"), "ssn", F.col("modified_at"),
                                FILE_KEY, lookups.broadcast_bytes, lookups.salt_buckets,
                                lookups.seller_bytes, lookups.hot_probes).drop("seller_ssn")
        looked = rows.join(found, FILE_KEY, "left").withColumn(
            "_lk_found", F.coalesce("_lk_found", F.lit(False)))
    status = F.when(F.col("seller_checked"),
                    F.when(F.col("_lk_found"), F.lit(FOUND)).otherwise(F.lit(NOT_FOUND)))
    return (looked.withColumn("seller_lookup_status", status)
            .withColumn("seller_version", F.col("_s_message_id"))
            .drop("_lk_found", "_s_message_id"))


def seller_columns(enriched: DataFrame) -> DataFrame:
    """The seller lookup as plain text columns (the service's text rules:
    the looked-up value when not null, else the invoice's own text)."""
    return enriched.select(
        *FILE_KEY, "seller_ssn", "seller_lookup_status",
        F.coalesce("_s_name", J.json_text(F.col("_own_name"))).alias("seller_name"),
        F.coalesce("_s_city", J.json_text(F.col("_own_city"))).alias("seller_city"),
        F.coalesce("_s_country", J.json_text(F.col("_own_country"))).alias("seller_country"),
        "seller_version")


def item_rows(invoices: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of an ``items`` array: file key, ``pos``,
    ``element`` (VARIANT), ``has_item`` and ``item_id``, and the columns ``keep`` of the
    invoice.  Invoices whose ``items`` is absent, empty or not an array give no rows."""
    items = J.as_array(J.field(F.col("doc"), "$.items"))
    exploded = invoices.select(*FILE_KEY, "invoice_id", *keep, F.posexplode(items).alias("pos", "element"))
    item = J.field(F.col("element"), "$.itemId")
    return (exploded.withColumn("has_item", item.isNotNull())
            .withColumn("item_id", F.when(item.isNotNull(), J.json_text(item))))


def item_enrichment(items: DataFrame, lookups: Lookups) -> DataFrame:
    """Items with ``product_lookup_status``, ``product_name`` and
    ``product_category``.  Elements that are not objects with ``itemId``
    stay untouched (all three null); a miss keeps the element's own name and
    category text."""
    looked = interval_lookup(items, lookups.products, F.col("item_id"), "sku", F.col("modified_at"),
                             FILE_KEY + ["pos"], lookups.broadcast_bytes, lookups.salt_buckets,
                             lookups.product_bytes, lookups.hot_probes)
    el = F.col("element")
    status = F.when(F.col("has_item"),
                    F.when(F.col("_lk_found"), F.lit(FOUND)).otherwise(F.lit(NOT_FOUND)))
    found = F.col("_lk_found") & F.col("has_item")
    own_name = J.json_text(J.field(el, "$.product_name"))
    own_category = J.json_text(J.field(el, "$.product_category"))
    return (looked.withColumn("product_lookup_status", status)
            .withColumn("_set_name", F.when(found, F.col("_p_name")))
            .withColumn("_set_category", F.when(found, F.col("_p_category")))
            .withColumn("product_name", F.when(F.col("has_item"),
                                               F.coalesce("_set_name", own_name)))
            .withColumn("product_category", F.when(F.col("has_item"),
                                                   F.coalesce("_set_category", own_category)))
            .drop("_lk_found", "_p_id", "_p_name", "_p_category"))


def item_summary(enriched_items: DataFrame, with_updates: bool = True) -> DataFrame:
    """Per invoice: ``items_found``, ``items_not_found`` and, for rebuilding
    the document, the per-position updates sorted by position."""
    aggs = [F.count_if(F.col("product_lookup_status") == FOUND).cast("int").alias("items_found"),
            F.count_if(F.col("product_lookup_status") == NOT_FOUND).cast("int").alias("items_not_found")]
    if with_updates:
        aggs.append(F.array_sort(F.collect_list(F.struct(
            "pos", "product_lookup_status", "_set_name", "_set_category"))).alias("_item_updates"))
    return enriched_items.groupBy(*FILE_KEY).agg(*aggs)


def with_enriched_document(df: DataFrame, out_col: str) -> DataFrame:
    """Adds ``out_col``: the document with the lookups written in place.

    The seller object gets its status and the found name, city and country;
    each item object with ``itemId`` gets its status and, when found, the
    product's name and category.  No field is removed and unknown fields
    stay.  Needs ``doc``, ``seller_checked``, ``seller_lookup_status``,
    ``_s_name``, ``_s_city``, ``_s_country`` and ``_item_updates``.  The
    updates are staged as columns so no lambda rebuilds them per key.
    """
    doc = F.col("doc")
    seller_updates = J.string_entries(
        ("seller_lookup_status", F.col("seller_lookup_status")), ("seller_name", F.col("_s_name")),
        ("seller_city", F.col("_s_city")), ("seller_country", F.col("_s_country")))
    item_maps = F.transform(F.col("_item_updates"), lambda u: J.string_entries(
        ("product_lookup_status", u["product_lookup_status"]), ("product_name", u["_set_name"]),
        ("product_category", u["_set_category"])))
    staged = (df
              .withColumn("_seller_upd", F.when(F.coalesce("seller_checked", F.lit(False)), seller_updates))
              .withColumn("_item_maps", item_maps)
              .withColumn("_items", J.as_array(J.field(doc, "$.items"))))

    def rebuild(element, i):
        upd = F.element_at(F.col("_item_maps"), i + 1)
        return F.when(F.coalesce(F.size(upd), F.lit(0)) <= 0, element).otherwise(
            J.set_fields(element, upd))

    staged = (staged
              .withColumn("_new_seller", F.when(F.col("_seller_upd").isNotNull(), J.set_fields(
                  J.field(doc, "$.seller"), F.col("_seller_upd"))))
              .withColumn("_new_items", F.when(F.col("_items").isNotNull(),
                                               F.to_variant_object(F.transform("_items", rebuild)))))
    staged = staged.withColumn("_doc_upd", F.map_filter(
        F.create_map(F.lit("seller"), F.col("_new_seller"), F.lit("items"), F.col("_new_items")),
        lambda _k, v: v.isNotNull()))
    enriched = F.when(F.size("_doc_upd") == 0, doc).otherwise(
        J.set_fields(doc, F.col("_doc_upd")))
    return staged.withColumn(out_col, enriched).drop(
        "_seller_upd", "_item_maps", "_items", "_new_seller", "_new_items", "_doc_upd")

"""Keeping the product and seller lookup tables current.

Both jobs append new versions to a version log and merge them into the latest
table, of which only the buckets of the new keys are rewritten.  So the work per
poll or micro-batch grows with what arrived, not with history, and a reader
never sees a half-written table (see :mod:`invoicelake.streaming.keyed_table`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from invoicelake.operators.products import product_key_filter, products_latest_by_sku
from invoicelake.operators.sellers import decode_messages, extract_sellers, seller_key_filter, sellers_latest_by_ssn
from invoicelake.session import configure
from invoicelake.sources.products import load_mark, next_mark, poll_products, save_mark
from invoicelake.streaming.keyed_table import KeyedTable
from invoicelake.streaming.tables import write_batch
from invoicelake.tables import PRODUCTS, SELLER_MESSAGES, read_table, read_table_stream

PRODUCT_LATEST_SCHEMA = ("sku STRING, id BIGINT, name STRING, category STRING, price_usd DECIMAL(12,2), stock INT, "
                         "created_at TIMESTAMP_NTZ")
SELLER_LATEST_SCHEMA = "ssn STRING, message_id STRING, received_at TIMESTAMP, sellerName STRING, city STRING, country STRING"


def latest_products(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, os.path.join(root, "latest"), PRODUCT_LATEST_SCHEMA, "sku")


def latest_sellers(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, os.path.join(root, "latest"), SELLER_LATEST_SCHEMA, "ssn")


def product_poll_once(spark: SparkSession, products: DataFrame, root: str) -> int:
    """One poll: read rows past the mark, append the kept ones to the
    version log, merge them into the latest table and persist the new mark.
    Returns the number of rows polled."""
    polls, last_id = load_mark(spark, os.path.join(root, "mark"))
    polled = poll_products(products, last_id).persist()
    n = polled.count()
    if n:
        poll = polls + 1
        write_batch(product_key_filter(polled), os.path.join(root, "version_log"), poll)
        latest_products(spark, root).merge(product_key_filter(polled), products_latest_by_sku, poll)
        save_mark(spark, os.path.join(root, "mark"), poll, next_mark(polled, last_id))
    polled.unpersist()
    return n


def product_catalog_sync(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Poll the catalogue until a poll returns nothing; returns the latest
    table.  A restart resumes from the persisted mark."""
    configure(spark)
    products = read_table(spark, tables_dir, PRODUCTS)
    while product_poll_once(spark, products, root):
        pass
    return latest_products(spark, root).read()


def seller_registry_sync(spark: SparkSession, tables_dir: str, root: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed seller messages into the version log and the latest
    table; returns the latest table.  Redelivered messages are dropped by
    the stream's de-duplication state; bad messages are dropped without
    stopping the stream."""
    configure(spark)
    raw = read_table_stream(spark, tables_dir, SELLER_MESSAGES, max_files_per_trigger)
    log_path, latest = os.path.join(root, "version_log"), latest_sellers(spark, root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        versions = seller_key_filter(extract_sellers(decode_messages(batch))).persist()
        write_batch(versions, log_path, batch_id)
        latest.merge(versions, sellers_latest_by_ssn, batch_id)
        versions.unpersist()

    query = (raw.dropDuplicates(["message_id"]).writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    return latest.read()

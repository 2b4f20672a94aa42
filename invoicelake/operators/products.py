"""The product catalogue as versions and as a latest-per-SKU lookup table.

Rows are versions keyed by ``sku`` (untrimmed, case-sensitive; blank SKUs
are dropped).  A later row (larger ``id``) replaces the whole earlier one.
A row *arrives* at the largest ``created_at`` of all rows with an id not
above its own, so a backfilled row with an old ``created_at`` arrives with
its neighbours, and arrival never decreases along ``id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from invoicelake.functions.text import has_visible_char
from invoicelake.operators.sequence import next_in_sequence, running_max

PRODUCT_COLUMNS = ["id", "sku", "name", "category", "price_usd", "stock", "created_at"]


def product_key_filter(products: DataFrame) -> DataFrame:
    """Rows whose SKU has a character other than white space, unchanged."""
    return products.where(has_visible_char(F.col("sku"))).select(*PRODUCT_COLUMNS)


def with_arrival(products: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Adds ``arrived_at`` (TIMESTAMP, UTC): the running max of
    ``created_at`` in id order over all rows, blank SKUs included."""
    staged = products.withColumn("_created_utc", F.col("created_at").cast("timestamp"))
    return running_max(staged, "id", "_created_utc", "arrived_at", bucket_size).drop("_created_utc")


def product_version_history(products: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """One row per kept product row with ``valid_from`` (arrival),
    ``valid_to`` (arrival of the next row of the SKU, null for the last) and
    ``is_current``.  Intervals of one SKU never overlap; some are empty."""
    return product_intervals(product_key_filter_keep_arrival(with_arrival(products, bucket_size)), bucket_size)


def product_intervals(kept: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """The version history of rows that have a SKU and their ``arrived_at``."""
    hist = next_in_sequence(kept, ["sku"], ["id"], "arrived_at", "valid_to",
                            F.floor(F.col("id") / F.lit(bucket_size)))
    return hist.select("sku", "id", "name", "category", "price_usd",
                       F.col("arrived_at").alias("valid_from"), "valid_to",
                       F.col("valid_to").isNull().alias("is_current"),
                       "stock", "created_at")


def product_key_filter_keep_arrival(arrived: DataFrame) -> DataFrame:
    return arrived.where(has_visible_char(F.col("sku")))


def products_latest_by_sku(versions: DataFrame) -> DataFrame:
    """The whole row with the largest id per SKU (partial aggregation, so a
    hot SKU is combined map-side)."""
    latest = versions.groupBy("sku").agg(
        F.max_by(F.struct(*[F.col(c) for c in PRODUCT_COLUMNS if c != "sku"]), F.col("id")).alias("r"))
    return latest.select("sku", "r.*")


# Reference SQL (DuckDB, tables as views under their names).

PRODUCT_KEY_FILTER_SQL = r"""
SELECT id, sku, name, category, price_usd, stock, created_at FROM products
WHERE regexp_matches(sku, '[^ \t\r\n]')
"""

PRODUCTS_LATEST_BY_SKU_SQL = r"""
SELECT sku, id, name, category, price_usd, stock, created_at FROM products
WHERE regexp_matches(sku, '[^ \t\r\n]')
QUALIFY row_number() OVER (PARTITION BY sku ORDER BY id DESC) = 1
"""

PRODUCT_VERSION_HISTORY_SQL = r"""
WITH arrived AS (
  SELECT *, max(created_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS valid_from
  FROM products),
kept AS (SELECT * FROM arrived WHERE regexp_matches(sku, '[^ \t\r\n]'))
SELECT sku, id, name, category, price_usd, valid_from,
       lead(valid_from) OVER (PARTITION BY sku ORDER BY id) AS valid_to,
       lead(id) OVER (PARTITION BY sku ORDER BY id) IS NULL AS is_current
FROM kept
"""

PRODUCT_INCREMENTAL_FIRST_POLL_SQL = """
SELECT id, sku, name, category, price_usd, stock, created_at FROM products
"""

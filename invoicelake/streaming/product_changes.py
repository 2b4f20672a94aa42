"""The product table kept in step with the change log of the catalogue database.

Polling for new ids never sees an edit or a deletion; the change log has both.  For
each product the last change is kept, deletions too, so that an older change which
arrives late neither revives a deleted product nor undoes an edit.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.session import configure
from invoicelake.streaming.keyed_table import KeyedTable
from invoicelake.tables import PRODUCT_CHANGES, SCHEMAS, read_table_stream


def last_change(changes: DataFrame) -> DataFrame:
    """The change with the largest id of each product, whatever the order and repetition of the rows."""
    return changes.groupBy("product_id").agg(
        F.max_by(F.struct("change_id", "committed_at", "after"), F.col("change_id")).alias("r")).select("product_id", "r.*")


def sync_product_changes(spark: SparkSession, tables_dir: str, root: str, checkpoint_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Take all changes that weren't read before into the product table below ``root``; returns the products
    that are not deleted, each as its last change left it."""
    configure(spark)
    products = KeyedTable(spark, os.path.join(root, "products"), SCHEMAS[PRODUCT_CHANGES], "product_id")

    def take(batch: DataFrame, batch_id: int) -> None:
        products.merge(batch, last_change, batch_id)

    (read_table_stream(spark, tables_dir, PRODUCT_CHANGES, max_files_per_trigger).writeStream.foreachBatch(take)
     .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination())
    return products.read().where(F.col("after").isNotNull()).select("product_id", "change_id", "committed_at", "after.*")

"""Checkpointed streaming reads of the drop folder and landed seller
messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.functions.text import utf8_text
from invoicelake.tables import SELLER_MESSAGES, read_table_stream


def stream_seller_messages(spark: SparkSession, tables_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Decoded messages, one per message id across all triggers (the
    de-duplication state lives in the checkpoint)."""
    raw = read_table_stream(spark, tables_dir, SELLER_MESSAGES, max_files_per_trigger)
    return (raw.select("message_id", "received_at", utf8_text(F.col("body")).alias("text"))
            .dropDuplicates(["message_id"]))


def run_seller_message_source(spark: SparkSession, tables_dir: str, out_dir: str,
                              checkpoint_dir: str) -> DataFrame:
    query = (stream_seller_messages(spark, tables_dir).writeStream.format("parquet")
             .option("path", out_dir).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema("message_id STRING, received_at TIMESTAMP, text STRING").parquet(out_dir)

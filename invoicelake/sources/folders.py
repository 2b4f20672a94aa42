"""Reading the real landing folders.

The invoice drop folder holds one JSON document per file, often spread
over several lines, so each file is read whole (``wholetext``); its name
and modification time come from the file metadata.  The seller gateway
lands each request body as one file, read as bytes (``binaryFile``).  Both
produce the same columns as the listing tables the jobs take, and both
have a streaming form that remembers the files it has read in its
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.session import configure


def _listing(raw: DataFrame) -> DataFrame:
    name = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    return raw.select(name.alias("file_name"),
                      F.col("_metadata.file_modification_time").alias("modified_at"),
                      F.col("_metadata.file_size").alias("size_bytes"),
                      F.col("value").alias("content"))


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of the drop folder as a listing row: ``file_name``,
    ``modified_at``, ``size_bytes`` and the whole ``content``.  Names are
    not filtered here; ``invoice_files`` keeps the invoices."""
    configure(spark)
    return _listing(spark.read.text(folder, wholetext=True))


def stream_drop_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The drop folder as a stream of listing rows; each new file once."""
    configure(spark)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _listing(reader.text(folder, wholetext=True))


def _messages(raw: DataFrame) -> DataFrame:
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    return raw.select(name.alias("message_id"), F.col("modificationTime").alias("received_at"),
                      F.lit(None).cast("string").alias("content_type"), F.col("content").alias("body"))


def read_landed_messages(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Landed request bodies as ``message_id`` (file name), ``received_at``
    (file time) and raw ``body`` bytes."""
    configure(spark)
    return _messages(spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder))


def stream_landed_messages(spark: SparkSession, folder: str, pattern: str = "*",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    configure(spark)
    reader = (spark.readStream.format("binaryFile").option("pathGlobFilter", pattern)
              .schema("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _messages(reader.load(folder))


def read_record_log_kafka(spark: SparkSession, servers: str, topic: str,
                          starting_offsets: str = "earliest") -> DataFrame:
    """A record log kept in a Kafka topic, as string ``key`` and ``value``
    with its partition and offset (needs the Kafka connector on the
    classpath)."""
    raw = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                      "partition", "offset", "timestamp")

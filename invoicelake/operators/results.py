"""The results table: flattening envelope records, generating ids,
appending without duplicates on retry, and replacing the whole table.

A rebuilt table is written to a folder of its own, which is then listed beside the table.
Reads and appends go to the folder listed last, so they switch in one step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.functions import json as J
from invoicelake.functions.once import with_columns_once
from invoicelake.tables import read_if_written

RESULTS_SCHEMA = ("id BIGINT, invoiceId STRING, salesman STRING, city STRING, country STRING, "
                  "status STRING, totalAmount DOUBLE, processedAt BIGINT")
RESULT_COLUMNS = ["id", "invoiceId", "salesman", "city", "country", "status", "totalAmount",
                  "processedAt"]
REBUILT_SCHEMA = "version BIGINT, folder STRING"
MOST_PARTITIONS_BITS = 22  # of one append: four million


def with_envelope(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``envelope``: the value of a record as VARIANT if it is a JSON object, else null.  Each value is parsed once."""
    value = F.col(value_col)
    staged = J.with_strict_json(records, value, "_ok", "_parsed")
    is_object = F.col("_ok") & (J.leading_char(value) == "{")
    return with_columns_once(staged, {"envelope": F.when(is_object, F.col("_parsed"))}, drop=["_ok", "_parsed"])


def flat_values() -> list[Column]:
    """The seven result values of an ``envelope``."""
    envelope, seller = F.col("envelope"), "$.raw_data.seller"
    return [
        J.json_text_or_null(J.field(envelope, "$.original_invoice_id")).alias("invoiceId"),
        J.json_text_or_null(J.field(envelope, f"{seller}.seller_name")).alias("salesman"),
        J.json_text_or_null(J.field(envelope, f"{seller}.seller_city")).alias("city"),
        J.json_text_or_null(J.field(envelope, f"{seller}.seller_country")).alias("country"),
        J.json_text_or_null(J.field(envelope, "$.status")).alias("status"),
        J.finite_or_zero(F.try_variant_get(envelope, "$.total_amount", "double")).alias("totalAmount"),
        J.json_long_or_zero(J.field(envelope, "$.processed_at")).alias("processedAt")]


def result_flatten(records: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Envelope records to flat results rows, with the columns ``keep`` as they are.  A record whose value is not a
    JSON object is skipped; JSON null text reads as null, a missing amount
    or time as 0."""
    return with_envelope(records.select(value_col, *keep), value_col).where(F.col("envelope").isNotNull()).select(
        *keep, *flat_values())


def next_id_base(spark: SparkSession, results_path: str, exclude_run: str | None = None) -> int:
    """One more than the largest stored id (0 for a new table), ignoring
    the rows of ``exclude_run`` so a retried run reuses its own ids."""
    stored = read_if_written(lambda: read_results(spark, results_path))
    if stored is None:
        return 0
    if exclude_run is not None:
        stored = stored.where(F.col("run_id") != exclude_run)
    top = stored.agg(F.max("id")).first()[0]
    return 0 if top is None else int(top) + 1


def with_ids(rows: DataFrame, base: int) -> DataFrame:
    """Adds a unique BIGINT ``id`` of at least ``base`` without a shuffle.  Deterministic for a stable input.

    Spark numbers the rows of partition p from p * 2^33.  Here the row number comes first and the partition
    second, so ids grow with the rows of the largest partition, and millions of appends fit in a BIGINT.
    """
    own = F.monotonically_increasing_id()
    row, partition = own.bitwiseAND(F.lit((1 << 33) - 1)), F.shiftright(own, 33)
    return rows.select((F.lit(base).cast("bigint") + F.shiftleft(row, MOST_PARTITIONS_BITS) + partition).alias("id"),
                       *[c for c in rows.columns if c != "id"])


def current_results(spark: SparkSession, results_path: str) -> str:
    """The folder that holds the rows of the results table at ``results_path`` now."""
    listed = read_if_written(lambda: spark.read.schema(REBUILT_SCHEMA).json(f"{results_path}-rebuilt"))
    last = None if listed is None else listed.agg(F.max(F.struct("version", "folder")).alias("last")).first()["last"]
    return results_path if last is None else f"{results_path}-{last['folder']}"


def replace_results(rows: DataFrame, results_path: str) -> None:
    """Put ``rows`` (the seven result values and their ``run_id``) in the place of the whole results table, with new ids.

    Readers see the table before or the one after.  A stop midway changes nothing for them, and the next call
    starts over in a new folder.
    """
    spark = rows.sparkSession
    listed = read_if_written(lambda: spark.read.schema(REBUILT_SCHEMA).json(f"{results_path}-rebuilt"))
    version = 1 if listed is None else (listed.agg(F.max("version")).first()[0] or 0) + 1
    folder = uuid.uuid4().hex[:12]
    with_ids(rows.select(*RESULT_COLUMNS[1:], "run_id"), 0).write.partitionBy("run_id").parquet(f"{results_path}-{folder}")
    spark.createDataFrame([(version, folder)], REBUILT_SCHEMA).coalesce(1).write.mode("append").json(f"{results_path}-rebuilt")


def append_results(rows: DataFrame, results_path: str, run_id: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Append ``rows`` (the seven result values, and the text columns ``keep``) to the results table under
    ``run_id``.  The table is partitioned by run, and a run overwrites only
    its own partition, so a retried append stores no extra rows.  Returns
    the appended rows as stored."""
    spark = rows.sparkSession
    base = next_id_base(spark, results_path, exclude_run=run_id)
    staged = with_ids(rows.select(*RESULT_COLUMNS[1:], *keep), base).withColumn("run_id", F.lit(run_id))
    (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(current_results(spark, results_path)))
    return read_results(spark, results_path, keep).where(F.col("run_id") == run_id).select(*RESULT_COLUMNS, *keep)


def read_results(spark: SparkSession, results_path: str, keep: tuple[str, ...] = ()) -> DataFrame:
    columns = [RESULTS_SCHEMA, *(f"{name} STRING" for name in keep), "run_id STRING"]
    return spark.read.schema(", ".join(columns)).parquet(current_results(spark, results_path))


def results_scan(spark: SparkSession, results_path: str) -> DataFrame:
    """Every stored row: no filter, order or paging."""
    return read_results(spark, results_path).select(*RESULT_COLUMNS)

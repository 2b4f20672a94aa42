"""The whole invoice flow as one batch run.

Stages, each written below the run's output folder:

1. ``ledger``: quarantine ledger of invoice files, by disposition;
2. ``product_versions`` / ``products_latest`` and ``seller_versions`` /
   ``sellers_latest``: version logs with validity intervals and the
   current lookup tables;
3. ``envelope_log``: one JSON record per readable file, errors included, with its results values beside it;
4. ``results``: flat rows with generated ids, appended per run;
5. ``lineage``: START, RUNNING per file and COMPLETE events.

Every write replaces only this run's own output (``run_id`` partitions),
so re-running a stopped run adds no duplicate rows.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invoicelake.operators.enrich import FILE_KEY, lookups_from_versions
from invoicelake.operators.envelopes import RESULT_COLUMNS as RESULT_FIELDS
from invoicelake.operators.envelopes import envelopes, log_records, without_used_text
from invoicelake.operators.invoices import disposition, parse_invoices
from invoicelake.operators.lineage import run_events
from invoicelake.operators.products import product_version_history
from invoicelake.operators.results import append_results
from invoicelake.operators.sellers import seller_version_history, stored_seller_versions
from invoicelake.plans.frames import DEFAULT_CLOCK_MS, DEFAULT_RUN_ID
from invoicelake.session import configure, run_folder
from invoicelake.sources.invoice_files import read_invoice_files
from invoicelake.tables import PRODUCTS, SELLER_MESSAGES, SCHEMAS, read_table

ENRICHER_JOB = "invoice-enricher"
LOG_SCHEMA = ("key STRING, invoiceId STRING, salesman STRING, city STRING, country STRING, status STRING, totalAmount DOUBLE, "
              "processedAt BIGINT, run_id STRING")  # without the JSON text
JOB_NAMESPACE = "sales"


@dataclass
class BatchRun:
    """Where one run wrote its tables."""

    root: str
    run_id: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)


def _write_run_partition(df: DataFrame, path: str, run_id: str, partition_by: list[str] | None = None):
    (df.withColumn("run_id", F.lit(run_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id", *(partition_by or [])).parquet(path))


def write_dimensions(spark: SparkSession, tables_dir: str, run: BatchRun) -> tuple[DataFrame, DataFrame]:
    """Version logs with validity intervals and the latest tables; returns
    the stored histories read back from storage."""
    products = read_table(spark, tables_dir, PRODUCTS)
    p_hist = product_version_history(products)
    p_hist.write.mode("overwrite").parquet(run.path("product_versions"))
    p_hist = spark.read.parquet(run.path("product_versions"))
    (p_hist.where("is_current").select("sku", "id", "name", "category", "price_usd", "stock", "created_at")
     .write.mode("overwrite").parquet(run.path("products_latest")))
    s_hist = seller_version_history(stored_seller_versions(read_table(spark, tables_dir, SELLER_MESSAGES)))
    s_hist.write.mode("overwrite").parquet(run.path("seller_versions"))
    s_hist = spark.read.parquet(run.path("seller_versions"))
    (s_hist.where("is_current").select("ssn", "message_id", "received_at", "sellerName", "city", "country")
     .write.mode("overwrite").parquet(run.path("sellers_latest")))
    return p_hist, s_hist


def invoice_batch_run(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                      clock_ms: int = DEFAULT_CLOCK_MS, run_id: str = DEFAULT_RUN_ID,
                      emit_lineage: bool = True) -> tuple[BatchRun, DataFrame]:
    """Run the flow; returns the run and the results rows it appended."""
    configure(spark)
    run = BatchRun(out_root or run_folder(spark, "invoice-batch"), run_id)
    parsed = parse_invoices(read_invoice_files(spark, tables_dir))

    # The parsed files are used by the ledger and by every enrichment
    # branch: keep them for the run instead of parsing each time.
    parsed = without_used_text(parsed).persist()
    _write_run_partition(
        parsed.select(*FILE_KEY, disposition(F.col("readable")).alias("disposition")),
        run.path("ledger"), run_id, ["disposition"])

    p_hist, s_hist = write_dimensions(spark, tables_dir, run)
    env = envelopes(parsed, lookups_from_versions(p_hist, s_hist, as_of=True), clock_ms)
    # The results rows are the envelope log flattened.  Their values are stored beside each record, so documents are
    # enriched once, neither kept for a second write nor parsed back.
    _write_run_partition(log_records(env, RESULT_FIELDS), run.path("envelope_log"), run_id)
    parsed.unpersist()
    logged = spark.read.schema(LOG_SCHEMA).parquet(run.path("envelope_log")).where(F.col("run_id") == run_id)
    appended = append_results(logged.select(*RESULT_FIELDS), run.path("results"), run_id)
    if emit_lineage:
        try:
            emit_enricher_lineage(spark, run, logged, clock_ms)
        except Exception:  # lineage must never stop the data job
            pass
    return run, appended


def emit_enricher_lineage(spark: SparkSession, run: BatchRun, logged: DataFrame, clock_ms: int) -> None:
    """Lineage events of the enrichment job for this run, which logged one record for each readable file."""
    inputs = [("invoices", _schema(spark, SCHEMAS["invoice_files"])),
              ("products", _schema(spark, SCHEMAS["products"])),
              ("sellers", spark.read.parquet(run.path("seller_versions")).schema)]
    outputs = [("envelopes", _schema(spark, "key STRING, modified_at TIMESTAMP, value STRING"))]
    events = run_events(logged, "key", run.run_id, JOB_NAMESPACE, ENRICHER_JOB,
                        inputs, outputs, clock_ms)
    _write_run_partition(events, run.path("lineage"), run.run_id)


def _schema(spark: SparkSession, ddl: str) -> T.StructType:
    return spark.createDataFrame([], ddl).schema


def invoice_batch_processing(spark: SparkSession, tables_dir: str, clock_ms: int = DEFAULT_CLOCK_MS,
                             run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """The results rows appended by one full batch run."""
    return invoice_batch_run(spark, tables_dir, clock_ms=clock_ms, run_id=run_id)[1]

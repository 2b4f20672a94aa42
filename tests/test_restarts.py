"""Marks that survive a restart, totals of any size, and reports that count
a batch once although it was written twice."""

import os

from pyspark.sql import functions as F

from invoicelake.operators.reports import top_sales_per_city
from invoicelake.plans.queries import product_incremental_source
from invoicelake.streaming.results_stream import run_report_stream
from invoicelake.streaming.tables import write_batch

RESULTS = ("id BIGINT, invoiceId STRING, salesman STRING, city STRING, country STRING, status STRING, "
           "totalAmount DOUBLE, processedAt BIGINT, file_name STRING, modified_at TIMESTAMP")


def test_second_poll_of_a_state_folder_returns_nothing(spark, small_tables, tmp_path):
    first = product_incremental_source(spark, small_tables, state=str(tmp_path))
    assert first.count() > 0
    assert product_incremental_source(spark, small_tables, state=str(tmp_path)).count() == 0


def test_totals_of_any_size_are_summed(spark):
    rows = spark.createDataFrame([("a", 1e30), ("a", 2.5), ("b", 0.1), ("b", 0.2), ("c", None)], "city STRING, totalAmount DOUBLE")
    assert {r[0]: r[1] for r in top_sales_per_city(rows).collect()} == {"a": 1e30 + 2.5, "b": 0.3, "c": None}


def test_report_counts_a_rewritten_batch_once(spark, tmp_path):
    results, report, state = (str(tmp_path / name) for name in ("results", "report", "state"))
    batch = spark.createDataFrame(
        [(i, f"i{i}", "s", "x", "y", "PROCESSED", 10.0, 0, f"f{i}.json", None) for i in range(3)], RESULTS).withColumn(
        "modified_at", F.lit("2026-01-01").cast("timestamp"))
    write_batch(batch, results, 0)
    assert [r["totalAmount"] for r in run_report_stream(spark, results, ["city"], report, state).collect()] == [30.0]
    write_batch(batch, results, 0)
    write_batch(batch.limit(1).withColumn("file_name", F.lit("new.json")), results, 1)
    assert [r["totalAmount"] for r in run_report_stream(spark, results, ["city"], report, state).collect()] == [40.0]
    assert os.path.isdir(report)

"""Loading the envelope log continuously: bad records are skipped, the
table equals flattening the whole log, and a restart stores nothing twice."""

import os
import tempfile

from pyspark.sql import functions as F

from invoicelake.operators.envelopes import log_records
from invoicelake.operators.results import result_flatten
from invoicelake.plans.frames import envelope_frame
from invoicelake.streaming.results_stream import run_result_ingest
from tests.helpers import multiset, rows

COLS = ["invoiceId", "salesman", "city", "country", "status", "totalAmount", "processedAt"]


def test_ingest_skips_bad_records_and_survives_restart(spark, small_tables):
    root = tempfile.mkdtemp(prefix="run-ingest-")
    log_dir = os.path.join(root, "log")
    records = log_records(envelope_frame(spark, small_tables))
    # Made-up broken records for the test: not JSON, a JSON array, empty.
    bad = spark.createDataFrame([("bad-1", None, "{not json"), ("bad-2", None, "[1, 2]"), ("bad-3", None, "")],
                                "key STRING, modified_at TIMESTAMP, value STRING")
    records.unionByName(bad).repartition(3).write.parquet(log_dir)
    out, ck = os.path.join(root, "out"), os.path.join(root, "ck")
    results = run_result_ingest(spark, log_dir, out, ck, max_files_per_trigger=1)
    stored = spark.read.parquet(results)
    assert stored.select("batch_id").distinct().count() >= 3
    want = rows(result_flatten(spark.read.parquet(log_dir)))
    got = rows(stored)
    assert multiset(got, COLS) == multiset(want, COLS)
    ids = [r["id"] for r in got]
    assert None not in ids and len(set(ids)) == len(ids)
    skipped = {r["key"] for r in rows(spark.read.parquet(os.path.join(out, "skipped")))}
    assert skipped == {"bad-1", "bad-2", "bad-3"}
    run_result_ingest(spark, log_dir, out, ck, max_files_per_trigger=1)
    assert spark.read.parquet(results).count() == len(got)
    assert stored.where(F.col("status").isNull()).count() == 0

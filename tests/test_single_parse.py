"""JSON texts are parsed once, and steps after the envelope log read short columns instead of its texts."""

import tempfile

from pyspark.sql import functions as F

from invoicelake.functions.json import strict_json
from invoicelake.operators.results import result_flatten
from invoicelake.plans.batch import invoice_batch_run
from tests.helpers import multiset, rows

VALUES = ["invoiceId", "salesman", "city", "country", "status", "totalAmount", "processedAt"]


def test_text_with_the_end_marker_is_still_judged_strictly(spark):
    end = '"end-of-the-one-value"'
    # Made-up texts that try to pass for one value.
    texts = {end: True, f"[{end}]": True, f"1,{end}": False, f"1,{end}]": False, f"1,{end}],[2": False, f"1],{end}": False, "1],[2": False}
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    assert {r["t"]: r["ok"] for r in df.select("t", strict_json(F.col("t"))[0].alias("ok")).collect()} == texts


def test_flattening_parses_each_record_once(spark, capsys):
    result_flatten(spark.range(1).select(F.concat(F.lit('{"status": "'), "id", F.lit('"}')).alias("value"))).explain()
    assert capsys.readouterr().out.count("parseJson(concat([") == 1


def test_log_keeps_the_result_values_beside_each_record(spark, small_tables):
    run, appended = invoice_batch_run(spark, small_tables, tempfile.mkdtemp(prefix="run-batch-"))
    log = spark.read.parquet(run.path("envelope_log"))
    flat = rows(result_flatten(log.select("value")))
    assert multiset(rows(log.select(*VALUES)), VALUES) == multiset(flat, VALUES) == multiset(rows(appended), VALUES)

"""Both join strategies of the lookups give the same envelopes: broadcast
version tables, and the salted sort-merge join used for large ones."""

import json

from pyspark.sql import functions as F

from invoicelake.operators.enrich import build_lookups
from invoicelake.operators.envelopes import envelopes, with_raw_text
from invoicelake.operators.lookup import hot_keys, interval_lookup, salted_versions, table_bytes
from invoicelake.plans.frames import DEFAULT_CLOCK_MS, parsed_invoices
from invoicelake.tables import read_table
from tests.helpers import rows

COLS = ["file_name", "modified_at", "status", "seller_lookup_status", "seller_version", "items_found",
        "items_not_found", "salesman", "city", "country", "totalAmount", "raw_data"]


def _envelopes(spark, tables, as_of, **kw):
    look = build_lookups(read_table(spark, tables, "products"), read_table(spark, tables, "seller_messages"),
                         as_of, **kw)
    env = with_raw_text(envelopes(parsed_invoices(spark, tables), look, DEFAULT_CLOCK_MS))
    out = {}
    for r in rows(env.select(*COLS)):
        r["raw_data"] = json.loads(r["raw_data"]) if r["status"] == "PROCESSED" else r["raw_data"]
        out[(r["file_name"], r["modified_at"])] = r
    return out


def test_salted_join_equals_broadcast(spark, tables):
    for as_of in (True, False):
        wide = _envelopes(spark, tables, as_of)
        salted = _envelopes(spark, tables, as_of, broadcast_bytes=0, salt_buckets=4, hot_probes=20)
        assert wide == salted


def test_salted_plan_has_no_broadcast(spark, small_tables):
    look = build_lookups(read_table(spark, small_tables, "products"),
                         read_table(spark, small_tables, "seller_messages"), True,
                         broadcast_bytes=0, salt_buckets=4, hot_probes=20)
    env = envelopes(parsed_invoices(spark, small_tables), look, DEFAULT_CLOCK_MS)
    plan = env._jdf.queryExecution().executedPlan().toString()
    assert "_lk_salt" in plan and "SortMergeJoin" in plan


def test_only_versions_of_hot_keys_are_copied(spark):
    probes = spark.createDataFrame([(i, "hot" if i < 60 else f"k{i}" if i % 2 else None) for i in range(100)], "id INT, k STRING")
    versions = spark.createDataFrame([(k, v, v * 10, None if v else 10) for k in ["hot", "k61", "k63", "unused"] for v in (0, 1)],
                                     "key STRING, version INT, valid_from INT, valid_to INT")
    hot = hot_keys(probes, "k", 50)
    assert [r[0] for r in hot.collect()] == ["hot"]
    copies = {r["key"]: r["count"] for r in salted_versions(versions, "key", hot, 8).groupBy("key").count().collect()}
    assert copies == {"hot": 16, "k61": 2, "k63": 2, "unused": 2}
    plain, salted = (rows(interval_lookup(probes, versions, F.col("k"), "key", F.lit(12), ["id"], limit, 8, hot_probes=50).orderBy("id"))
                     for limit in (1 << 20, 0))
    assert len(salted) == 100 and plain == salted


def test_table_bytes_grows_with_rows(spark):
    small = spark.range(10).select(F.lit("x" * 100).alias("s"))
    large = spark.range(1000).select(F.lit("x" * 100).alias("s"))
    assert table_bytes(large) >= 100 * table_bytes(small) * 0.99
    assert table_bytes(small) >= 10 * 100

"""Jobs whose result SQL can state exactly, compared with that SQL run by
DuckDB over the same tables."""

import os
from datetime import datetime

import duckdb
import pytest

from invoicelake.operators import lineage as LS
from invoicelake.operators import monitoring as MS
from invoicelake.operators import products as PS
from invoicelake.plans import queries as Q
from invoicelake.sources import invoice_files as IS
from invoicelake.sources import record_log as RS
from tests.brute import micros
from tests.helpers import norm, rows

TABLES = ["invoice_files", "products", "seller_messages", "ingest_events", "log_lines", "lineage_events"]

CASES = [
    ("invoice_file_source", Q.invoice_file_source, IS.INVOICE_FILE_SOURCE_SQL),
    ("record_log_scan", Q.record_log_scan, RS.RECORD_LOG_FROM_EARLIEST_SQL),
    ("product_incremental_source", Q.product_incremental_source, PS.PRODUCT_INCREMENTAL_FIRST_POLL_SQL),
    ("product_key_filter", Q.product_key_filter_query, PS.PRODUCT_KEY_FILTER_SQL),
    ("products_latest_by_sku", Q.products_latest_by_sku_query, PS.PRODUCTS_LATEST_BY_SKU_SQL),
    ("product_version_history", Q.product_version_history_query, PS.PRODUCT_VERSION_HISTORY_SQL),
    ("source_write_rate", Q.source_write_rate, MS.SOURCE_WRITE_RATE_SQL),
    ("source_write_rate_stream", Q.source_write_rate_stream, MS.SOURCE_WRITE_RATE_SQL),
    ("task_error_rate", Q.task_error_rate, MS.TASK_ERROR_RATE_SQL),
    ("task_error_rate_stream", Q.task_error_rate_stream, MS.TASK_ERROR_RATE_SQL),
    ("poll_batch_avg_time", Q.poll_batch_avg_time, MS.POLL_BATCH_AVG_TIME_SQL),
    ("task_running_ratio", Q.task_running_ratio, MS.TASK_RUNNING_RATIO_SQL),
    ("ingest_health_panels", Q.ingest_health_panels, MS.INGEST_HEALTH_PANELS_SQL),
    ("log_label_filter", Q.log_label_filter, MS.LOG_LABEL_FILTER_SQL),
    ("log_label_filter_stream", Q.log_label_filter_stream, MS.LOG_LABEL_FILTER_SQL),
    ("log_level_counts", Q.log_level_counts, MS.LOG_LEVEL_COUNTS_SQL),
    ("lineage_run_summary", Q.lineage_run_summary, LS.LINEAGE_RUN_SUMMARY_SQL),
    ("task_outages", Q.task_outages, MS.TASK_OUTAGES_SQL),
    ("error_log_signatures", Q.error_log_signatures, MS.ERROR_LOG_SIGNATURES_SQL),
    ("lineage_stale_runs", Q.lineage_stale_runs, LS.LINEAGE_STALE_RUNS_SQL),
    ("lineage_dataset_edges", Q.lineage_dataset_edges, LS.LINEAGE_DATASET_EDGES_SQL),
    ("lineage_schema_changes", Q.lineage_schema_changes, LS.LINEAGE_SCHEMA_CHANGES_SQL),
    ("lineage_upstream_closure", Q.lineage_upstream_closure, LS.LINEAGE_UPSTREAM_CLOSURE_SQL),
    ("lineage_job_impact", Q.lineage_job_impact, LS.LINEAGE_JOB_IMPACT_SQL),
]


def duck_rows(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    out = []
    for r in cur.fetchall():
        out.append({n: (micros(v) if isinstance(v, datetime) else v) for n, v in zip(names, r)})
    return out


def canon(v):
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "asDict"):
        return canon(v.asDict())
    if hasattr(v, "is_finite") or type(v).__name__ == "Decimal":
        return float(v)
    return norm(v)


def as_multiset(items, cols):
    return sorted((tuple(canon(r[c]) for c in cols) for r in items), key=repr)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, tables, name, query, sql):
    got = rows(query(spark, tables))
    want = duck_rows(tables, sql)
    cols = list(want[0].keys()) if want else [f for f in got[0]] if got else []
    assert as_multiset(got, cols) == as_multiset(want, cols)

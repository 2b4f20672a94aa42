"""Reports on the invoice register and the lineage of the results loader, on rows made up for the tests."""

from datetime import date, datetime

from invoicelake.operators.receivables import receivables_aging, seller_sales_reconciliation
from invoicelake.plans import queries as Q
from invoicelake.plans.results_load import load_events, load_results
from invoicelake.streaming.register import REGISTER_SCHEMA

DAY = datetime(2026, 5, 31, 23)


def register(spark, rows):
    """Rows of seller, currency, status, due date and amount."""
    return spark.createDataFrame([(str(i), "f.json", DAY, status, due, currency, ssn, amount, 1, DAY)
                                  for i, (ssn, currency, status, due, amount) in enumerate(rows)], REGISTER_SCHEMA)


def test_open_invoices_by_days_overdue(spark):
    rows = [("a", "EUR", "open", "2026-05-31", 1.0), ("a", "EUR", None, "2026-07-01", 2.0), ("a", "EUR", "paid", "2026-05-01", 4.0),
            ("a", "EUR", "PAID ", "2026-05-30", 8.0), ("a", "EUR", "", "2026-05-01", None), ("a", "EUR", "x", "2026-04-30", 16.0),
            ("a", "EUR", "x", "2026-03-31", 32.0), ("a", "EUR", "x", "2026-03-02", 64.0), ("a", "EUR", "x", "2026-03-01", 0.1),
            ("a", "EUR", "x", "2026-02-30", 0.2), ("a", "EUR", "x", "2026-2-3", 0.1), ("a", "EUR", "x", None, 5.0), (None, None, "x", "2026-05-31", 7.0)]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in receivables_aging(register(spark, rows)).collect()}
    assert found == {("a", "EUR", "not due"): (2, 3.0), ("a", "EUR", "1-30"): (2, 8.0), ("a", "EUR", "31-60"): (1, 16.0),
                     ("a", "EUR", "61-90"): (2, 96.0), ("a", "EUR", ">90"): (1, 0.1), ("a", "EUR", "unknown"): (3, 5.3),
                     (None, None, "not due"): (1, 7.0)}
    earlier = receivables_aging(register(spark, rows), date(2026, 1, 1)).collect()
    assert {r["bucket"] for r in earlier} == {"not due", "unknown"} and sum(r["invoices"] for r in earlier) == 12


def test_reported_sales_beside_invoiced_ones(spark):
    versions = spark.createDataFrame([("a", "EUR", "10.5"), ("a", "EUR", "+1"), ("a", "EUR", "1e3"), ("a", "EUR", ".5"), ("a", None, "-2"),
                                      ("b", "USD", None)], "ssn STRING, currency STRING, totalAmount STRING")
    invoices = register(spark, [("a", "EUR", "x", None, 7.0), ("a", None, "x", None, None), ("c", "EUR", "x", None, 3.0), (None, "EUR", "x", None, 9.0)])
    found = {tuple(r)[:2]: tuple(r)[2:] for r in seller_sales_reconciliation(versions, invoices).collect()}
    assert found == {("a", "EUR"): (4, 11.5, 1, 7.0), ("a", None): (1, -2.0, 1, 0.0), ("b", "USD"): (1, 0.0, 0, 0.0), ("c", "EUR"): (0, 0.0, 1, 3.0)}


def test_each_stored_row_has_a_lineage_event(spark, tmp_path):
    log = spark.createDataFrame([("a.json", DAY, '{"status":"PROCESSED"}'), ("a.json", DAY, '{"status":"ERROR"}'), ("b.json", DAY, "{} x")],
                                "key STRING, modified_at TIMESTAMP, value STRING")
    for run in ("first", "first", "second"):  # a repeated run replaces its rows
        assert load_results(spark, log, str(tmp_path / "load"), run).columns == ["id", "invoiceId", "salesman", "city", "country", "status", "totalAmount", "processedAt"]
    stored = spark.read.parquet(str(tmp_path / "load" / "results"))
    assert stored.count() == stored.select("id").distinct().count() == 4
    events = load_events(spark.read.parquet(str(tmp_path / "load" / "lineage"))).where("run_id = 'second'").collect()
    assert sorted((e["event_type"], e["record_key"], e["output_fields"] is None) for e in events if e["record_key"]) == [("RUNNING", "a.json", True)] * 2
    ends = {e["event_type"]: e for e in events if e["record_key"] is None}
    assert set(ends) == {"START", "COMPLETE"} and len(events) == 4
    assert ends["START"]["input_fields"][0] == "original_invoice_id" and ends["COMPLETE"]["output_fields"] == stored.drop("record_key", "run_id").columns


def test_rows_stay_if_lineage_fails(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("invoicelake.plans.results_load.run_events", None)
    log = spark.createDataFrame([("a.json", DAY, '{"status":"PROCESSED"}')], "key STRING, modified_at TIMESTAMP, value STRING")
    assert load_results(spark, log, str(tmp_path), "run").count() == 1


def test_reports_on_the_tables(spark, small_tables):
    invoices = Q.invoice_register_sync(spark, small_tables)
    reconciled = Q.seller_sales_reconciliation(spark, small_tables).agg({"invoices": "sum", "reported_sales": "sum"}).first()
    assert reconciled["sum(invoices)"] == invoices.where("seller_ssn is not null").count()
    assert reconciled["sum(reported_sales)"] == Q.seller_key_filter_query(spark, small_tables).count()
    assert Q.receivables_aging(spark, small_tables).agg({"invoices": "sum"}).first()[0] == invoices.where("coalesce(upper(status), '') != 'PAID'").count()
    assert Q.result_load_lineage(spark, small_tables).count() == Q.result_log_sink(spark, small_tables).count() + 2

"""The results table rebuilt from its log, and the product table kept from a change log.  All rows are made up for the tests."""

import os
import random
from datetime import datetime, timedelta

import pytest

from invoicelake.operators import results as R
from invoicelake.plans.batch import invoice_batch_run
from invoicelake.plans.results_load import rebuild_results
from invoicelake.streaming.product_changes import sync_product_changes
from invoicelake.tables import PRODUCT_CHANGES
from tests.test_keyed_tables import add

T0 = datetime(2026, 3, 1)


def values(table):
    return sorted((tuple(r)[1:] for r in table.collect()), key=repr)


def test_lost_results_come_back_from_the_log(spark, tables, tmp_path, monkeypatch):
    run, stored = invoice_batch_run(spark, tables, str(tmp_path))
    log, results, lost = run.path("envelope_log"), run.path("results"), values(stored)
    invoice_batch_run(spark, tables, str(tmp_path), run_id="run-0002")  # the same records stand in the log again
    # A stop before the new table is listed leaves the old one.
    both = R.results_scan(spark, results).count()
    with monkeypatch.context() as stopped:
        stopped.setattr(R, "REBUILT_SCHEMA", "version DATE, folder STRING")
        with pytest.raises(Exception):
            rebuild_results(spark, log, results)
    assert both == 2 * len(lost) == R.results_scan(spark, results).count()
    for _ in range(2):
        rebuilt = rebuild_results(spark, log, results)
        assert values(rebuilt) == lost
        assert rebuilt.select("id").distinct().count() == len(lost) and rebuilt.where("id is null").count() == 0
    # Later runs add to the rebuilt table; one whose results were never stored starts from nothing.
    R.append_results(stored.limit(3), results, "run-0003")
    table = R.results_scan(spark, results)
    assert table.count() == table.select("id").distinct().count() == len(lost) + 3
    assert values(rebuild_results(spark, log, str(tmp_path / "gone"))) == lost


def test_ids_stay_small(spark):
    rows = spark.range(0, 1000, 1, 7).selectExpr("id AS n")
    ids = [r["id"] for r in R.with_ids(rows, 5).collect()]
    assert len(set(ids)) == 1000 and min(ids) == 5 and max(ids) < 5 + 1000 * 2 ** 22 / 6


def test_products_follow_their_last_change(spark, tmp_path):
    rng, changes = random.Random(5), []
    for n in range(60):
        after = None if rng.random() < 0.3 else (rng.choice("ABC"), f"name {n}", rng.choice([None, "kitchen"]), None, n)
        changes.append((n, T0 + timedelta(minutes=n // 3), rng.randrange(12), after))
    last = {product: (product, n, at, *after) if after else None for n, at, product, after in changes}
    expected = sorted(row for row in last.values() if row)
    for order in range(2):
        tables, root = str(tmp_path / f"tables{order}"), str(tmp_path / f"state{order}")
        rng.shuffle(changes)
        for part in (changes[:25], changes[20:40], changes[40:], changes[:5]):  # some changes come twice, the last ones late
            add(spark, tables, PRODUCT_CHANGES, part)
            found = sync_product_changes(spark, tables, root, os.path.join(root, "checkpoint"), max_files_per_trigger=1)
        assert sorted(tuple(r) for r in found.collect()) == expected
        assert found.columns == ["product_id", "change_id", "committed_at", "sku", "name", "category", "price_usd", "stock"]

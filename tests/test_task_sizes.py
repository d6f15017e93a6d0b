"""A task's share of the work doesn't grow with the tables. All rows are made up."""

import pytest
from feeds_builder import write_feeds

from ledgerkpi.operators.versions import latest_per_key
from ledgerkpi.plans import deliveries, runners
from ledgerkpi.plans.views import LedgerView
from ledgerkpi.sources import keyed_tables
from ledgerkpi.sources.feeds import Feeds


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def feeds(spark, tmp_path):
    orders = [(f"O{i}", "C1", "2026-01-01", "books", "1", "10.00", "0.00", "completed") for i in range(80)]
    payments = [(f"P{i}", f"O{i}", "2026-01-01", "card", "success", "10.00") for i in range(40)]
    write_feeds(spark, f"{tmp_path}/feeds", [("C1", "north", "retail", "2025-01-01")], orders, payments)
    return Feeds.read(spark, f"{tmp_path}/feeds")


def test_large_ledgers_get_more_buckets(spark, tmp_path, feeds, monkeypatch):
    first = Feeds(*(df.where("line_no <= 40") for df in feeds.frames()))
    monkeypatch.setattr(keyed_tables, "ROWS_PER_TASK", 1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    ledger = deliveries.start_ledger(first, f"{tmp_path}/ledger")
    assert keyed_tables.buckets_of(ledger.orders, "order_id") == 40
    stored = deliveries.current_ledger(spark, f"{tmp_path}/ledger", f"{tmp_path}/runs")
    assert keyed_tables.buckets_of(stored.orders, "order_id") == 40
    later = deliveries.merge_into(stored, Feeds(*(df.drop("ingested_at") for df in feeds.frames())), f"{tmp_path}/later")
    assert keyed_tables.buckets_of(later.orders, "order_id") == 120
    assert later.orders.count() == later.orders.select("order_id").distinct().count() == 80
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_a_new_ledger_is_shuffled_once_and_packed_well(tmp_path, feeds, monkeypatch):
    seen = []

    def write(df, path, key, buckets, spread):
        seen.append((plan(df).count("Exchange hashpartitioning"), spread, df.sparkSession.conf.get("spark.sql.parquet.compression.codec")))
        return keyed_tables.write_keyed(df, path, key, buckets, spread)

    monkeypatch.setattr(deliveries, "write_keyed", write)
    deliveries.start_ledger(feeds, f"{tmp_path}/ledger")
    assert seen == [(1, False, "zstd")] * 4


def test_stored_ledgers_are_exported_without_choosing_versions_again(tmp_path, feeds):
    ledger = deliveries.start_ledger(feeds, f"{tmp_path}/ledger")
    view, chosen = LedgerView(ledger, stored=True), LedgerView(ledger)
    assert "Window" not in plan(view.orders) + plan(view.payments) and "Window" in plan(chosen.orders)
    assert view.orders.exceptAll(chosen.orders).isEmpty() and view.payments.count() == chosen.payments.count() == 40


def test_staged_orders_are_shuffled_once_for_all_tables(spark, tmp_path, feeds, monkeypatch):
    plans = {}

    def write(tables, root):
        plans.update({name: plan(df) for name, df in tables.items()})
        return write_tables(tables, root)

    write_tables = runners.write_tables
    monkeypatch.setattr(runners, "write_tables", write)
    for _ in range(2):  # the second run replaces the tables of the first
        runners.staging_refresh(spark, feeds, f"{tmp_path}/out")
    assert "hashpartitioning(order_id" not in plans["product_revenue"] + plans["missing_dates"]
    sizes = {r.table_name: r.rows for r in runners.table_sizes(spark, f"{tmp_path}/out").collect()}
    assert (sizes["stage_orders"], sizes["stage_payments"], sizes["product_revenue"], sizes["quality_issues"]) == (80, 40, 1, 40)
    assert latest_per_key(spark.read.parquet(f"{tmp_path}/out/stage_orders"), "order_id").count() == 80

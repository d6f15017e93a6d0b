"""Physical plans stay JVM-side, prune columns, and reduce hot keys map-side."""

import re

from conftest import data_dir
from ledgerkpi.operators.versions import merge
from ledgerkpi.plans import queries as q
from ledgerkpi.sources.keyed_tables import read_keyed, write_keyed


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_version_is_limited_before_the_shuffle(spark):
    root = f"{data_dir()}/sf0.001"
    df = q.order_values(spark, root)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text


def test_scans_read_only_needed_columns(spark):
    root = f"{data_dir()}/sf0.001"
    text = q.payment_rollup(spark, root)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in text.splitlines() if "payment_feed" in line][0]
    assert "payment_date" not in scan and "payment_method" not in scan


def test_batch_filter_reaches_the_scan(spark):
    root = f"{data_dir()}/sf0.001"
    text = q.validate_batch(spark, root, 20250110)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(batch_id), LessThanOrEqual(batch_id,20250110)" in text


def test_merging_a_delivery_shuffles_only_the_delivery(spark, tmp_path):
    columns = "k string, v int, batch_id long, line_no long"
    rows = spark.createDataFrame([(f"k{i}", 1, 1, i) for i in range(50)], columns)
    write_keyed(rows, f"{tmp_path}/t", "k")
    stored = read_keyed(spark, f"{tmp_path}/t", rows.schema, "k")
    batch = spark.createDataFrame([("k3", 2, 2, 1), ("k3", 3, 2, 2), ("new", 4, 2, 3), ("k4", 5, 0, 9)], columns)
    merged = merge(stored, batch, "k")
    text = plan(merged)
    stored_key = re.search(r"FileScan parquet \S+\[(k#\d+)", text)[1]
    shuffled = [line for line in text.splitlines() if "Exchange" in line]
    assert shuffled and not any(f"({stored_key}," in line for line in shuffled) and "Bucketed: true" in text
    got = {r.k: r.v for r in write_keyed(merged, f"{tmp_path}/u", "k", spread=False).collect()}
    assert got == {**{f"k{i}": 1 for i in range(50)}, "k3": 3, "new": 4}


def test_dated_issues_join_payments_to_orders_once(spark):
    text = plan(q.quality_issues_dated(spark, f"{data_dir()}/sf0.001"))
    assert len(re.findall(r"(?:SortMerge|BroadcastHash|ShuffledHash)Join", text)) == 1

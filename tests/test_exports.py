"""Exports: one sorted CSV with a header; the JSON report keeps nulls and ISO dates."""

import csv
import glob
import json

from conftest import data_dir
from ledgerkpi.plans import runners


def _single_csv(path):
    files = glob.glob(f"{path}/part-*.csv")
    assert len(files) == 1
    with open(files[0], newline="") as handle:
        return list(csv.reader(handle))


def test_kpi_export_is_one_sorted_csv(spark, scratch):
    root = f"{data_dir()}/odd"
    n = runners.export_kpis(spark, root, f"{scratch}/kpis").first().rows
    rows = _single_csv(f"{scratch}/kpis")
    assert rows[0] == ["order_date", "order_count", "net_revenue", "payment_success_rate"]
    body = rows[1:]
    assert len(body) == n
    dates = [r[0] for r in body]
    dated = [d for d in dates if d]
    assert dated == sorted(dated) and all(d for d in dates[:len(dated)])
    assert all("." in r[2] and len(r[2].split(".")[1]) == 2 for r in body)


def test_issue_export_sorted_by_date_then_key(spark, scratch):
    root = f"{data_dir()}/odd"
    n = runners.export_issues(spark, root, f"{scratch}/issues").first().rows
    rows = _single_csv(f"{scratch}/issues")
    assert rows[0] == ["issue_type", "issue_date", "entity_type", "issue_key"]
    body = rows[1:]
    assert len(body) == n
    keys = [(r[1] == "", r[1], r[3], r[0]) for r in body]
    assert keys == sorted(keys)

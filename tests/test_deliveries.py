"""Loading deliveries onto a stored ledger and appending reviews. All rows are made up."""

import datetime as dt

import pytest

from ledgerkpi.plans.deliveries import append_review_batch, current_ledger, load_delivery
from ledgerkpi.plans.run_log import read_runs
from ledgerkpi.sources.feeds import scan_csv
from ledgerkpi.sources.sinks import write_table

HEADERS = {"customers": "region,customer_id,segment,signup_date",
           "orders": "order_id,customer_id,order_date,product_category,quantity,order_amount,discount_amount,status",
           "payments": "payment_id,order_id,payment_date,payment_method,payment_status,payment_amount",
           "daily_kpi_targets": "metric_date,target_revenue,target_payment_success_rate,target_order_count"}


def deliver(folder, **rows):
    folder.mkdir()
    for name, header in HEADERS.items():
        (folder / f"{name}.csv").write_text("\n".join([header, *rows.get(name, [])]) + "\n")
    return str(folder)


@pytest.fixture
def load(spark, tmp_path):
    def run(folder, batch_id):
        report = load_delivery(spark, folder, batch_id, f"{tmp_path}/ledger", f"{tmp_path}/exports", f"{tmp_path}/runs")
        return {r.table_name: tuple(r)[1:] for r in report.collect()}
    return run


def test_deliveries_build_up_the_ledger(spark, tmp_path, load):
    first = deliver(tmp_path / "1", customers=["Europe,C1,SMB,2025-01-01"],
                    orders=["O1,C1,2026-01-01,Software,1,100.00,0.00,completed", "O2,C1,2026-01-01,Software,1,9.00,0.00,pending",
                            "O1,C1,2026-01-01,Software,1,80.00,0.00,completed"],
                    payments=["P1,O1,2026-01-02,card,success,80.00"])
    assert load(first, 20260101) == {"customers": ("success", 0, 1, 0, 1), "orders": ("success", 0, 2, 0, 2),
                                     "payments": ("success", 0, 1, 0, 1), "targets": ("success", 0, 0, 0, 0)}
    second = deliver(tmp_path / "2", orders=["O2,C1,2026-01-01,Software,1,9.00,0.00,cancelled",
                                             "O3,C1,2026-01-02,Software,1,5.00,0.00,completed"])
    assert load(second, 20260102)["orders"] == ("success", 2, 1, 1, 3)
    assert load(second, 20260102)["orders"] == ("success", 3, 0, 2, 3)
    # An older delivery that comes again late replaces no later version.
    assert load(first, 20260101)["orders"] == ("success", 3, 0, 2, 3)
    stored = current_ledger(spark, f"{tmp_path}/ledger", f"{tmp_path}/runs")
    assert {(r.order_id, r.order_amount, r.status) for r in stored.orders.collect()} == {
        ("O1", "80.00", "completed"), ("O2", "9.00", "cancelled"), ("O3", "5.00", "completed")}
    runs = read_runs(spark, f"{tmp_path}/runs").orderBy("run_id").collect()
    assert [(r.run_id, r.status, r.orders_loaded, r.payments_loaded, r.issues_exported) for r in runs] == [
        (1, "success", 2, 1, 1), (2, "success", 3, 1, 2), (3, "success", 3, 1, 2), (4, "success", 3, 1, 2)]


def test_failed_loads_leave_the_ledger_and_are_logged(spark, tmp_path, load):
    good = deliver(tmp_path / "1", customers=["Europe,C1,SMB,2025-01-01"])
    load(good, 20260101)
    bad = deliver(tmp_path / "2", customers=["Europe,C2,SMB,2025-01-01"],
                  orders=["O1,C9,2026-01-01,Software,0,1.00,0.00,completed"])
    assert load(bad, 20260102)["customers"] == ("failed", 1, 0, 0, 1)
    assert load(str(tmp_path / "absent"), 20260103)["customers"] == ("failed", 1, 0, 0, 1)
    (tmp_path / "exports" / "run-4").write_text("a file where the exports should go")
    assert load(good, 20260104)["customers"] == ("failed", 1, 0, 0, 1)
    stored = current_ledger(spark, f"{tmp_path}/ledger", f"{tmp_path}/runs")
    assert [(r.customer_id, r.batch_id) for r in stored.customers.collect()] == [("C1", 20260101)]
    runs = read_runs(spark, f"{tmp_path}/runs").orderBy("run_id").collect()
    assert [(r.run_id, r.status) for r in runs] == [(1, "success"), (2, "failed"), (3, "failed"), (4, "failed")]
    assert runs[1].error_message == "batch refused: orders.check=1, orders.foreign_key=1"
    assert "absent" in runs[2].error_message and runs[3].error_message


def test_csv_values_come_back_as_delivered(spark, tmp_path):
    values = [" 007 ", "a,b", 'say "x"', "one\ntwo", "one\r\ntwo", "", None, "\ttab", '"', "é"]
    df = spark.createDataFrame(list(enumerate(values)), "n int, v string")
    df.repartition(3).write.csv(f"{tmp_path}/t.csv", header=True, escape='"', ignoreLeadingWhiteSpace=False,
                                ignoreTrailingWhiteSpace=False)
    got = {int(r.n): r.v for r in scan_csv(spark, f"{tmp_path}/t.csv", ["v", "n"]).collect()}
    assert got == dict(enumerate(values))


def test_review_batch_appends_only_valid_rows(spark, tmp_path):
    columns = "issue_key string, severity string, reviewer string, decision string, reviewer_notes string, reviewed_at timestamp"
    day, now = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 3, 12)
    stored = [(7, "O1", "unheard of", "ann", "approved", None, day)]
    log = write_table(spark.createDataFrame(stored, f"review_id bigint, {columns}"), f"{tmp_path}/log")
    batch = spark.createDataFrame(
        [(3, "O1", "high", "ann", "escalated", " as given ", None), (5, "O2", "urgent", None, "approved", None, day),
         (9, "O1", "low", "bob", "approved", None, day)], f"request_id bigint, {columns}")
    got = {tuple(r)[:3] + (tuple(r.failed_columns),) for r in
           append_review_batch(spark, batch, log, f"{tmp_path}/work", now).collect()}
    assert got == {(3, True, 8, ()), (5, False, None, ("reviewer", "severity")), (9, True, 14, ())}
    assert {tuple(r) for r in spark.read.parquet(log).collect()} == {
        *stored, (8, "O1", "high", "ann", "escalated", " as given ", now), (14, "O1", "low", "bob", "approved", None, day)}

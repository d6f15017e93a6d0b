"""Hand-worked cases that separate the staging and ledger paths."""

from decimal import Decimal as D
import datetime as dt

import pytest

from feeds_builder import write_feeds
from ledgerkpi.plans import queries as q

CUSTOMERS = [("C1", " Europe ", "SMB", "2025-12-01"), ("C2", "APAC", "Enterprise", "2025-12-02")]
ORDERS = [
    ("E1", "C1", "2026-02-01", "Software", "1", "100.00", "10.00", "completed"),
    ("E2", "C2", "2026-02-01", "Hardware", "1", "50.00", "0.00", "cancelled"),
    ("E3", "C1", "2026-02-02", "Services", "1", "40.00", "0.00", "cancelled"),
    ("E4", "C2", "2026-02-04", "Software", "2", "200.00", "0.00", "pending"),
    ("E5", "C1", "2026-02-05", "Hardware", "1", "30.00", "0.00", "completed"),
]
PAYMENTS = [
    ("X1", "E1", "2026-02-01", "card", "failed", "90.00"),
    ("X2", "E1", "2026-02-01", "card", "success", "89.99999999999999"),
    ("X3", "E2", "2026-02-01", "wallet", "success", "50.00"),
    ("X4", "E3", "2026-02-02", "card", "success", "40.00"),
    ("X5", "E5", "2026-02-06", "card", "success", "29.00"),
]
TARGETS = [("2026-02-01", "100.00", "0.8", "1"), ("2026-02-02", "10.00", "0.8", "1"),
           ("2026-02-05", "30.00", "1.0", "1")]

# Dirty additions later in the same delivery: a repeated order, an unknown
# customer with a negative amount and an unknown status, a blank status, and
# a refunded payment.
DIRTY_ORDERS = [("E4", "C2", "2026-02-04", "Software", "2", "200.00", "0.00", "pending"),
                ("E6", "C9", "2026-02-05", "Software", "1", "-5.00", "0.00", " Shipped"),
                ("E7", "C1", "2026-02-05", "Software", "1", "10.00", "0.00", "")]
DIRTY_PAYMENTS = [("X6", "E7", "2026-02-05", "card", "refunded", "10.00")]

d = dt.date


@pytest.fixture(scope="module")
def clean(spark, tmp_path_factory):
    return write_feeds(spark, str(tmp_path_factory.mktemp("clean")), CUSTOMERS, ORDERS, PAYMENTS,
                       TARGETS)


@pytest.fixture(scope="module")
def dirty(spark, tmp_path_factory):
    return write_feeds(spark, str(tmp_path_factory.mktemp("dirty")), CUSTOMERS,
                       ORDERS + DIRTY_ORDERS, PAYMENTS + DIRTY_PAYMENTS, TARGETS)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_staging_kpis(spark, clean):
    got = rows(q.daily_kpis(spark, clean), "order_date", "order_count", "net_revenue",
               "payment_success_rate")
    assert got == [(d(2026, 2, 1), 1, D("90.00"), D("100.00")), (d(2026, 2, 4), 1, D("200.00"), D("0.00")),
                   (d(2026, 2, 5), 1, D("30.00"), D("100.00"))]


def test_ledger_kpis_fan_out(spark, clean):
    got = rows(q.ledger_daily_kpis(spark, clean), "order_date", "order_count", "net_revenue",
               "payment_success_rate")
    assert got == [(d(2026, 2, 1), 2, D("180.00"), D("66.67")), (d(2026, 2, 2), 0, D("0.00"), D("100.00")),
                   (d(2026, 2, 4), 1, D("200.00"), D("0.00")), (d(2026, 2, 5), 1, D("30.00"), D("100.00"))]


def test_target_comparison(spark, clean):
    got = rows(q.kpi_target_comparison(spark, clean), "order_date", "revenue_variance", "revenue_status")
    assert got == [(d(2026, 2, 1), D("-10.00"), "below_target"), (d(2026, 2, 4), None, "on_target"),
                   (d(2026, 2, 5), D("0.00"), "on_target")]


def test_anomalies(spark, clean):
    got = rows(q.revenue_anomalies(spark, clean), "order_date", "previous_7_day_avg", "anomaly_type")
    assert got == [(d(2026, 2, 1), None, "insufficient_history"), (d(2026, 2, 4), 90.0, "revenue_spike"),
                   (d(2026, 2, 5), 145.0, "revenue_drop")]


def test_report_counts_issues_without_findings(spark, clean):
    report = q.investigation_report(spark, clean).collect()[0]
    assert report.quality_issue_count == 2
    assert report.read_only is True
    assert [f.date for f in report.findings] == [d(2026, 2, 1), d(2026, 2, 2), d(2026, 2, 4)]


def test_missing_dates_and_issues(spark, clean):
    assert rows(q.missing_dates(spark, clean), "order_date") == [(d(2026, 2, 3),)]
    assert rows(q.quality_issues(spark, clean), "issue_type", "issue_key") == [
        ("order_without_payment", "E4")]
    assert rows(q.quality_issues_dated(spark, clean), "issue_key", "issue_date", "entity_type") == [
        ("E4", d(2026, 2, 4), "order"), ("X5", d(2026, 2, 6), "payment")]


def test_dirty_quality_issues(spark, dirty):
    got = rows(q.quality_issues(spark, dirty), "issue_type", "issue_key")
    assert got == sorted([("duplicate_order", "E4"), ("order_without_customer", "E6"),
                          ("order_without_payment", "E4"), ("order_without_payment", "E6"),
                          ("invalid_order_status", "E6"), ("invalid_payment_status", "X6"),
                          ("negative_order_value", "E6")])


def test_dirty_kpis_and_regions(spark, dirty):
    got = rows(q.daily_kpis(spark, dirty), "order_date", "order_count", "net_revenue",
               "payment_success_rate")
    assert (d(2026, 2, 5), 2, D("25.00"), D("50.00")) in got
    assert (d(2026, 2, 4), 1, D("200.00"), D("0.00")) in got
    regions = rows(q.regional_revenue(spark, dirty), "order_date", "region", "orders", "revenue")
    assert (d(2026, 2, 5), "europe", 1, D("30.00")) in regions


def test_dirty_delivery_is_refused(spark, dirty):
    run = q.ledger_load(spark, dirty, batch_id=20260201).collect()[0]
    assert run.status == "failed" and run.orders_loaded == 0 and run.error_message
    clean_run = q.ledger_load(spark, dirty, batch_id=20260131).collect()[0]
    assert clean_run.status == "success"


def test_run_times_hold_in_any_session_time_zone(spark, clean):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        run = q.ledger_load(spark, clean, batch_id=20260201).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert run.finished_at >= run.started_at


def test_clean_delivery_loads(spark, clean):
    run = q.ledger_load(spark, clean, batch_id=20260201).collect()[0]
    assert (run.status, run.orders_loaded, run.payments_loaded, run.issues_exported) == \
        ("success", 5, 5, 2)
    assert run.finished_at >= run.started_at


def test_rate_rounds_half_up_exactly(spark):
    from ledgerkpi.functions.numeric import percent_half_up
    df = spark.createDataFrame([(23, 160), (1, 3), (2, 3), (0, 5), (5, 5), (1, 8), (0, 0)], "h long, n long")
    got = [r[0] for r in df.select(percent_half_up("h", "n")).collect()]
    assert got == [D("14.38"), D("33.33"), D("66.67"), D("0.00"), D("100.00"), D("12.50"), None]


def test_anomaly_thresholds_are_strict(spark, tmp_path):
    # Made-up days: a baseline of 100.00, then exactly 0.80x and 1.50x of it.
    orders = [("A1", "C1", "2026-03-01", "Software", "1", "100.00", "0.00", "completed"),
              ("A2", "C1", "2026-03-02", "Software", "1", "80.00", "0.00", "completed"),
              ("A3", "C1", "2026-03-03", "Software", "1", "135.00", "0.00", "completed")]
    root = write_feeds(spark, str(tmp_path), CUSTOMERS, orders, [], [])
    got = rows(q.revenue_anomalies(spark, root), "order_date", "anomaly_type")
    # day 3 baseline = (100 + 80) / 2 = 90, and 135 = 1.5 x 90 exactly.
    assert got == [(d(2026, 3, 1), "insufficient_history"), (d(2026, 3, 2), "normal"),
                   (d(2026, 3, 3), "normal")]


def test_parsing_rules(spark, tmp_path):
    orders = [("P1", "C1", "2025-02-31", "Software", "2.0", "1,234.50", "0.0", "Completed"),
              ("P2", "C1", "02/03/2025", "Software", "n/a", "49.9", None, " pending "),
              ("P3", "C1", "2025-03-01", "Software", "-3", "9999999999.995", "1e5", "   ")]
    root = write_feeds(spark, str(tmp_path), CUSTOMERS, orders, [], [])
    got = {r.order_id: r for r in q.stage_orders(spark, root).collect()}
    assert got["P1"].order_date is None and got["P1"].quantity is None and got["P1"].order_amount is None
    assert got["P1"].status == "completed" and got["P2"].status == "pending" and got["P3"].status is None
    assert got["P2"].order_amount == D("49.90") and got["P2"].discount_amount is None
    assert got["P3"].quantity == -3 and got["P3"].order_amount is None and got["P3"].discount_amount is None
    ledger = {r.order_id: r for r in q.conform_orders(spark, root).collect()}
    assert ledger["P1"].status == "Completed" and ledger["P2"].status == " pending " \
        and ledger["P3"].status is None

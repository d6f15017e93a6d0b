"""The query catalogue: one function per query, taking ``(spark, root)``.

``root`` is a folder holding the feeds and log tables as
``<root>/<table>.parquet``. Each function reads the tables it needs and
returns a lazy DataFrame; jobs with side effects write under a fresh folder
of the session's checkpoint root and return what they report.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkpi.operators import approx, breakdowns, kpis, quality, table_rules
from ledgerkpi.operators import receivables, staging
from ledgerkpi.operators import customer_history as histories_of_customers
from ledgerkpi.operators import issue_history as histories
from ledgerkpi.operators import ledger as ledger_ops
from ledgerkpi.operators import versions
from ledgerkpi.plans import runners, salvage
from ledgerkpi.plans.views import LedgerView, StagingView
from ledgerkpi.sources.feeds import (
    CUSTOMERS,
    LOAD_RUNS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    TARGETS,
    Feeds,
    read_feed,
    read_table,
)
from ledgerkpi.sources.keyed_tables import write_keyed
from ledgerkpi.sources.workspace import scratch_dir

DELIVERY = ("batch_id", "line_no")


def _staging(spark: SparkSession, root: str) -> StagingView:
    return StagingView(Feeds.read(spark, root))


def _ledger(spark: SparkSession, root: str) -> LedgerView:
    return LedgerView(Feeds.read(spark, root))


def _latest_batch(feeds: Feeds):
    """The greatest batch id present in any feed, as a scalar subquery column."""
    return ledger_ops.batch_ids(feeds).agg(F.max("batch_id")).first()[0]


# --- pipelines ---------------------------------------------------------------

def staging_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Full staging rebuild; returns the KPI totals row."""
    return runners.staging_refresh(spark, Feeds.read(spark, root), scratch_dir(spark, "staging_refresh"))


def ledger_load(spark: SparkSession, root: str, batch_id: int = 20250115) -> DataFrame:
    """Load the delivery up to ``batch_id`` into an empty ledger; returns the run row."""
    work = scratch_dir(spark, "ledger_load")
    return runners.ledger_load(spark, root, f"{work}/ledger", f"{work}/exports",
                               f"{work}/pipeline_runs", batch_id)


def ledger_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replay every batch in order into an empty ledger; one row per batch."""
    return runners.run_ledger_replay(spark, root, scratch_dir(spark, "ledger_replay"))


def salvage_load(spark: SparkSession, root: str) -> DataFrame:
    """Load all good rows of the history into an empty ledger; the rows set aside, with reasons."""
    work = scratch_dir(spark, "salvage_load")
    return salvage.salvage_load(spark, Feeds.read(spark, root), f"{work}/ledger", f"{work}/exports", f"{work}/runs")


def investigation_report(spark: SparkSession, root: str) -> DataFrame:
    """The read-only findings report, also written as JSON."""
    return runners.run_investigation(spark, root, scratch_dir(spark, "investigation"))


def kpi_export(spark: SparkSession, root: str) -> DataFrame:
    return runners.export_kpis(spark, root, scratch_dir(spark, "kpi_export") + "/daily_kpis")


def issue_export(spark: SparkSession, root: str) -> DataFrame:
    return runners.export_issues(spark, root, scratch_dir(spark, "issue_export") + "/issues")


def quarantine_orders(spark: SparkSession, root: str) -> DataFrame:
    return runners.quarantine(spark, root, scratch_dir(spark, "quarantine"))


# --- staging -------------------------------------------------------------------

def stage_customers(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_customers(read_feed(spark, root, CUSTOMERS))


def stage_orders(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_orders(read_feed(spark, root, ORDERS))


def stage_payments(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_payments(read_feed(spark, root, PAYMENTS))


def stage_targets(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_targets(read_feed(spark, root, TARGETS))


def conform_orders(spark: SparkSession, root: str) -> DataFrame:
    return staging.conform_orders(read_feed(spark, root, ORDERS))


# --- quality rules ---------------------------------------------------------------

def duplicate_order(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_order(read_feed(spark, root, ORDERS))


def order_without_customer(spark: SparkSession, root: str) -> DataFrame:
    v = _staging(spark, root)
    return quality.order_without_customer(v.orders, v.feeds.customers)


def order_without_payment(spark: SparkSession, root: str) -> DataFrame:
    v = _staging(spark, root)
    return quality.order_without_payment(v.orders, v.payments)


def invalid_order_status(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_order_status(_staging(spark, root).orders)


def invalid_payment_status(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_payment_status(_staging(spark, root).payments)


def negative_order_value(spark: SparkSession, root: str) -> DataFrame:
    return quality.negative_order_value(_staging(spark, root).orders)


def quality_issues(spark: SparkSession, root: str) -> DataFrame:
    v = _staging(spark, root)
    return quality.quality_issues(v.order_rows, v.payments, v.feeds.customers)


def missing_dates(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_dates(_staging(spark, root).orders)


def payment_amount_mismatch(spark: SparkSession, root: str) -> DataFrame:
    v = _ledger(spark, root)
    return quality.payment_amount_mismatch(v.payments, v.orders).drop("payment_date")


def reconciliation_issues(spark: SparkSession, root: str) -> DataFrame:
    v = _ledger(spark, root)
    return quality.reconciliation_issues(v.orders, v.payments)


def quality_issues_dated(spark: SparkSession, root: str) -> DataFrame:
    v = _ledger(spark, root)
    return quality.quality_issues_dated(v.orders, v.payments)


# --- table rules ----------------------------------------------------------------

def null_violations(spark: SparkSession, root: str) -> DataFrame:
    return table_rules.null_violations(Feeds.read(spark, root))


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    return table_rules.key_violations(Feeds.read(spark, root))


def reference_violations(spark: SparkSession, root: str) -> DataFrame:
    return table_rules.reference_violations(Feeds.read(spark, root))


def check_violations(spark: SparkSession, root: str) -> DataFrame:
    return table_rules.check_violations(Feeds.read(spark, root))


def type_violations(spark: SparkSession, root: str) -> DataFrame:
    return table_rules.type_violations(Feeds.read(spark, root))


def validate_batch(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """Violation counts of one batch; by default the latest batch delivered."""
    feeds = Feeds.read(spark, root)
    return table_rules.validate_batch(feeds, _latest_batch(feeds) if batch_id is None else batch_id)


def feed_validation_report(spark: SparkSession, root: str) -> DataFrame:
    return table_rules.feed_validation_report(Feeds.read(spark, root))


def review_validation(spark: SparkSession, root: str) -> DataFrame:
    return table_rules.review_validation(read_table(spark, root, REVIEWS))


# --- incremental load --------------------------------------------------------------

def _upsert(spark: SparkSession, root: str, spec, batch_id: int | None) -> DataFrame:
    """The table of current rows, written to a new folder; by default over all batches."""
    rows = read_feed(spark, root, spec).drop("ingested_at")
    if batch_id is not None:
        rows = rows.where(F.col("batch_id") <= batch_id)
    return write_keyed(versions.latest_per_key(rows, spec.key), scratch_dir(spark, spec.table), spec.key)


def upsert_customers(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    return _upsert(spark, root, CUSTOMERS, batch_id)


def upsert_orders(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    return _upsert(spark, root, ORDERS, batch_id)


def upsert_payments(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    return _upsert(spark, root, PAYMENTS, batch_id)


def upsert_targets(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    return _upsert(spark, root, TARGETS, batch_id)


def insert_if_absent_orders(spark: SparkSession, root: str) -> DataFrame:
    rows = read_feed(spark, root, ORDERS).drop("ingested_at")
    return versions.insert_if_absent(spark.createDataFrame([], rows.schema), rows, "order_id")


# --- KPIs --------------------------------------------------------------------------

def order_values(spark: SparkSession, root: str) -> DataFrame:
    return kpis.order_values(_staging(spark, root).orders)


def payment_rollup(spark: SparkSession, root: str) -> DataFrame:
    return kpis.payment_rollup(_staging(spark, root).payments)


def daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    v = _staging(spark, root)
    return kpis.daily_kpis(v.orders, v.payments)


def ledger_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    v = _ledger(spark, root)
    return kpis.ledger_daily_kpis(v.orders, v.payments)


def kpi_target_comparison(spark: SparkSession, root: str) -> DataFrame:
    v = _staging(spark, root)
    return kpis.kpi_target_comparison(kpis.daily_kpis(v.orders, v.payments), v.targets)


def trailing_baseline(spark: SparkSession, root: str) -> DataFrame:
    v = _staging(spark, root)
    return kpis.trailing_baseline(kpis.daily_kpis(v.orders, v.payments))


def revenue_anomalies(spark: SparkSession, root: str) -> DataFrame:
    v = _staging(spark, root)
    return kpis.anomalies(kpis.daily_kpis(v.orders, v.payments))


def kpi_totals(spark: SparkSession, root: str) -> DataFrame:
    v = _staging(spark, root)
    return kpis.kpi_totals(kpis.daily_kpis(v.orders, v.payments))


def derive_targets(spark: SparkSession, root: str, factor: str = "1.00",
                   rate: str = "0.80") -> DataFrame:
    return kpis.derive_targets(_staging(spark, root).orders, factor, rate)


# --- breakdowns ----------------------------------------------------------------------

def regional_revenue(spark: SparkSession, root: str) -> DataFrame:
    v = _staging(spark, root)
    return breakdowns.regional_revenue(v.orders, v.customers)


def segment_revenue(spark: SparkSession, root: str) -> DataFrame:
    v = _staging(spark, root)
    return breakdowns.segment_revenue(v.orders, v.customers)


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.payment_method_mix(_staging(spark, root).payments)


def product_revenue(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.product_revenue(_staging(spark, root).orders)


def payment_summary(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.payment_summary(_staging(spark, root).payments)


def regional_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    v = _staging(spark, root)
    return breakdowns.regional_daily_kpis(v.orders, v.payments, v.customers)


def customer_revenue(spark: SparkSession, root: str) -> DataFrame:
    return breakdowns.customer_revenue(_staging(spark, root).orders)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    v = _staging(spark, root)
    return histories_of_customers.customer_history(v.customer_rows, kpis.order_values(v.orders))


def receivables_aging(spark: SparkSession, root: str, as_of: date = date(2026, 12, 31)) -> DataFrame:
    """What each customer owes; ``as_of`` only sets the age."""
    v = _staging(spark, root)
    return receivables.receivables_aging(receivables.order_balances(v.orders, v.payments), as_of)


def split_payment_orders(spark: SparkSession, root: str) -> DataFrame:
    v = _staging(spark, root)
    return breakdowns.split_payment_orders(v.payments, v.orders)


def revenue_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    v = _staging(spark, root)
    return breakdowns.revenue_change_drivers(
        kpis.anomalies(kpis.daily_kpis(v.orders, v.payments)),
        breakdowns.regional_revenue(v.orders, v.customers), breakdowns.product_revenue(v.orders))


# --- investigation ---------------------------------------------------------------------


def target_breaches(spark: SparkSession, root: str) -> DataFrame:
    v = _ledger(spark, root)
    return kpis.target_breaches(kpis.ledger_daily_kpis(v.orders, v.payments), v.targets)


def issue_history(spark: SparkSession, root: str) -> DataFrame:
    return histories.issue_history(staging.conform_orders(read_feed(spark, root, ORDERS)),
                                   staging.conform_payments(read_feed(spark, root, PAYMENTS)))


# --- reporting --------------------------------------------------------------------------


# --- approximate measures ------------------------------------------------------------------

def approx_daily_customers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_daily_customers(_staging(spark, root).orders)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_order_value_quantiles(_staging(spark, root).orders)


def approx_top_customers(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_customers(_staging(spark, root).orders)


def kpi_restatements(spark: SparkSession, root: str) -> DataFrame:
    from ledgerkpi.operators.restatements import kpi_restatements as restate

    v = _staging(spark, root)
    return restate(v.order_rows, v.payment_rows)

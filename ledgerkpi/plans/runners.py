"""End-to-end jobs: staging rebuild, ledger load, replay, resume, exports, report.

Runners read feeds by column name, compose the operators and write their
tables. Run ids and timestamps are arguments or taken once per run, so the
tables they write are repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkpi.operators import breakdowns, kpis, quality, reporting, staging
from ledgerkpi.operators.table_rules import validate_delivery
from ledgerkpi.operators.investigation import investigation_report, ledger_days
from ledgerkpi.operators.ledger import accepted_rows, batch_ids, ledger_replay, replay
from ledgerkpi.operators.versions import latest_per_key, merge
from ledgerkpi.plans.run_log import end_run, now_utc, read_runs, start_run
from ledgerkpi.plans.views import LedgerView, StagingView
from ledgerkpi.session import settings, task_settings
from ledgerkpi.sources.feeds import FEEDS, LOAD_RUNS, Feeds, FeedSpec, read_table
from ledgerkpi.sources.keyed_tables import buckets_for, buckets_of, write_keyed
from ledgerkpi.sources.sinks import append_rows, export_csv, export_json, write_table, write_tables

STAGING_TABLES = ("stage_customers", "stage_orders", "stage_payments", "stage_targets", "quality_issues",
                  "missing_dates", "daily_kpis", "regional_revenue", "product_revenue", "payment_summary",
                  "kpi_target_comparison", "revenue_anomalies")
#: Loads and rebuilds write whole tables each time, so their files are packed well.
LEDGER_FILES = {"spark.sql.parquet.compression.codec": "zstd"}


def staging_refresh(spark: SparkSession, feeds: Feeds, out_root: str) -> DataFrame:
    """Rebuild every staging-path table from the four feeds, then report KPI totals.

    The feeds may come from stored tables or from a CSV delivery. Staged tables
    are written first and read back, so the metrics read one
    materialised copy instead of re-deriving it. They are stored in buckets by
    key, so the metrics find current records without shuffling them again.
    Quality issues are written, never blocking. Returns the one-row totals of
    the daily KPIs.
    """
    sizes = {spec: df.count() for spec, df in feeds.by_spec()}
    with settings(spark, LEDGER_FILES | task_settings(spark, max(sizes.values()))):
        return _staging_refresh(feeds, sizes, out_root.rstrip("/"))


def _staging_refresh(feeds: Feeds, sizes: dict[FeedSpec, int], out: str) -> DataFrame:
    spark = feeds.orders.sparkSession
    stages = (staging.stage_customers, staging.stage_orders, staging.stage_payments, staging.stage_targets)
    rows = {}
    for (spec, df), stage in zip(feeds.by_spec(), stages):
        name = f"stage_{spec.table}"
        if sizes[spec]:
            rows[name] = write_keyed(stage(df), f"{out}/{name}", spec.key, buckets_for(sizes[spec]), mode="overwrite")
        else:  # a table in buckets would have no file, and so no columns for its readers
            rows[name] = spark.read.parquet(write_table(stage(df), f"{out}/{name}"))
    orders = latest_per_key(rows["stage_orders"], "order_id")
    payments = latest_per_key(rows["stage_payments"], "payment_id")
    customers = latest_per_key(rows["stage_customers"], "customer_id")
    targets = kpis.current_targets(rows["stage_targets"])

    write_tables({
        "quality_issues": quality.quality_issues(rows["stage_orders"], payments, rows["stage_customers"]),
        "missing_dates": quality.missing_dates(orders),
        "daily_kpis": kpis.daily_kpis(orders, payments),
        "regional_revenue": breakdowns.regional_revenue(orders, customers),
        "product_revenue": breakdowns.product_revenue(orders),
        "payment_summary": breakdowns.payment_summary(payments),
    }, out)
    daily = spark.read.parquet(f"{out}/daily_kpis")
    write_tables({"kpi_target_comparison": kpis.kpi_target_comparison(daily, targets),
                  "revenue_anomalies": kpis.anomalies(daily)}, out)
    return kpis.kpi_totals(daily)


def table_sizes(spark: SparkSession, root: str, names: Sequence[str] = STAGING_TABLES) -> DataFrame:
    """Rows of each table stored under ``root``."""
    sizes = [spark.read.parquet(f"{root.rstrip('/')}/{name}").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows") for name in names]
    return reduce(DataFrame.unionByName, sizes)


def refusal(violations: list[Row]) -> str:
    """Why a delivery was refused: its violations per table and rule."""
    return "batch refused: " + ", ".join(f"{r.table_name}.{r.rule}={r.violations}" for r in
                                         sorted(violations, key=lambda r: (r.table_name, r.rule)))


def write_ledger(feeds: Feeds, ledger_root: str) -> dict[str, str]:
    """Upsert the four feeds into ledger tables written to ``ledger_root`` (a new folder)."""
    return write_tables({spec.table: latest_per_key(df, spec.key) for spec, df in feeds.by_spec()},
                        ledger_root)


def write_merged(stored: DataFrame, batch: DataFrame, key: str, path: str) -> DataFrame:
    """Write a keyed table with ``batch`` merged into it to the new folder ``path``.

    The rows stay in their buckets until these hold more than twice the rows meant for one; then there will be more.
    """
    spark, rows = stored.sparkSession, stored.count() + batch.count()
    old, buckets = buckets_of(stored, key), buckets_for(rows)
    if old and buckets <= 2 * old:
        buckets = old
    with settings(spark, LEDGER_FILES | task_settings(spark, rows) | {"spark.sql.shuffle.partitions": str(buckets)}):
        return write_keyed(merge(stored, batch, key), path, key, buckets, spread=old is not None and old != buckets)


def read_ledger(spark: SparkSession, ledger_root: str) -> Feeds:
    """Ledger tables read back as feeds (one current row per key)."""
    return Feeds(*(spark.read.parquet(f"{ledger_root}/{spec.table}") for spec in FEEDS))


def ledger_load(spark: SparkSession, raw_root: str, ledger_root: str, export_root: str,
                runs_path: str, batch_id: int = 20250115) -> DataFrame:
    """Validate a delivery, refuse it whole on any violation, else load and export.

    The delivery is every feed row in batches up to ``batch_id``. The run is
    logged from its start; all rules are checked before anything else is
    written. On success the ledger tables are written, then the issue and KPI
    exports. A failure of any cause is logged with its message. Returns the
    run's row of the log.
    """
    started = now_utc()
    run_id = start_run(spark, runs_path, started)
    try:
        delivery = Feeds.read(spark, raw_root).up_to(batch_id)
        counts = validate_delivery(delivery).collect()  # one row per (table, rule): bounded
        if counts:
            end_run(spark, runs_path, run_id, started, "failed", error=refusal(counts))
        else:
            write_ledger(delivery, ledger_root)
            stored = read_ledger(spark, ledger_root)
            ledger = LedgerView(stored)
            issues = export_csv(quality.quality_issues_dated(ledger.orders, ledger.payments), f"{export_root}/quality_issues",
                                [F.col("issue_date").asc_nulls_last(), "issue_key", "issue_type"])
            export_csv(kpis.ledger_daily_kpis(ledger.orders, ledger.payments), f"{export_root}/daily_kpis",
                       [F.col("order_date").asc_nulls_last()])
            end_run(spark, runs_path, run_id, started, "success", stored.orders.count(), stored.payments.count(), issues)
    except Exception as error:  # whatever stopped the load belongs in its log
        end_run(spark, runs_path, run_id, started, "failed", error=str(error))
    return read_runs(spark, runs_path).where(F.col("run_id") == run_id)


def run_ledger_replay(spark: SparkSession, raw_root: str, ledger_root: str) -> DataFrame:
    """Replay every batch into an empty ledger; write the final ledger and the decisions."""
    feeds = Feeds.read(spark, raw_root)
    with settings(spark, task_settings(spark, feeds.most_rows())):
        decisions = ledger_replay(feeds)
        write_table(decisions, f"{ledger_root}/_batches")
        table = spark.read.parquet(f"{ledger_root}/_batches")
        accepted = table.where("accepted").select("batch_id")
        write_ledger(accepted_rows(feeds, accepted), ledger_root)
    return table


def pending_batches(feeds: Feeds, runs: DataFrame) -> DataFrame:
    """Batches in the feeds without a successful run, with their row counts per feed."""
    done = runs.where(F.col("status") == "success").select("batch_id").distinct()
    pending = batch_ids(feeds).join(done, "batch_id", "left_anti")
    out = pending
    for name, df in zip(("customer_rows", "order_rows", "payment_rows", "target_rows"),
                        feeds.frames()):
        c = df.groupBy("batch_id").agg(F.count(F.lit(1)).alias(name))
        out = out.join(c, "batch_id", "left")
    return out.select("batch_id", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in
                                    ("customer_rows", "order_rows", "payment_rows", "target_rows")])


def load_resume(spark: SparkSession, feeds: Feeds, runs_path: str, stored: Feeds, ledger_root: str,
                log_path: str | None = None) -> DataFrame:
    """Load every batch the load log has not recorded as successful onto the stored ledger, in batch order.

    ``stored`` holds what the done batches left, one row per key; of the feeds,
    only pending batches are loaded. They are accepted or refused as if loaded
    one by one, and the merged tables are written to the new folder
    ``ledger_root``. One run row is appended per pending batch attempted, to the
    log itself unless ``log_path`` names another. Returns the pending batches
    with their row counts.
    """
    started = now_utc()
    runs = spark.read.parquet(runs_path)
    pending = spark.read.parquet(write_table(pending_batches(feeds, runs), f"{ledger_root}/_pending"))
    waiting = accepted_rows(feeds, pending)
    with settings(spark, task_settings(spark, feeds.most_rows())):
        result = replay(waiting, stored)
    for (spec, old), new in zip(stored.by_spec(), accepted_rows(waiting, result.accepted).frames()):
        write_merged(old, new, spec.key, f"{ledger_root}/{spec.table}")
    top = runs.agg(F.max("run_id").alias("_top"))
    w = Window.orderBy("batch_id")
    attempted = (result.batches.crossJoin(top)
                 .withColumn("run_id", F.coalesce("_top", F.lit(0)) + F.row_number().over(w))
                 .join(pending, "batch_id", "left"))

    def loaded(rows: str):
        return F.when(F.col("accepted"), F.col(rows)).otherwise(0).cast("int")

    log = attempted.select(
        "run_id", "batch_id", F.lit(started).cast("timestamp").alias("started_at"),
        F.current_timestamp().alias("finished_at"),
        F.when(F.col("accepted"), "success").otherwise("failed").alias("status"),
        loaded("order_rows").alias("orders_loaded"), loaded("payment_rows").alias("payments_loaded"),
        F.lit(0).alias("issues_exported"),
        F.when(~F.col("accepted"), F.format_string("batch refused: %d violations", "violations"))
        .alias("error_message"))
    append_rows(log, log_path or runs_path)
    return pending


def run_investigation(spark: SparkSession, raw_root: str, out_path: str,
                      generated_at: datetime | None = None) -> DataFrame:
    """Findings report over the ledger view, written as one JSON document.

    Reads only; the ledger inputs are never written.
    """
    ledger = LedgerView(Feeds.read(spark, raw_root))
    days = ledger_days(ledger.orders, ledger.payments)
    report = investigation_report(kpis.target_breaches(days, ledger.targets, "quality_issue_keys"), generated_at or now_utc())
    write_table(report, f"{out_path}/_report")
    stored = spark.read.parquet(f"{out_path}/_report")
    export_json(stored, f"{out_path}/investigation_results")
    return stored


def export_kpis(spark: SparkSession, raw_root: str, path: str) -> DataFrame:
    """Ledger daily KPIs as one sorted CSV; returns the rows written."""
    ledger = LedgerView(Feeds.read(spark, raw_root))
    n = export_csv(kpis.ledger_daily_kpis(ledger.orders, ledger.payments), path,
                   [F.col("order_date").asc_nulls_last()])
    return spark.createDataFrame([(n,)], "rows bigint")


def export_issues(spark: SparkSession, raw_root: str, path: str) -> DataFrame:
    """Ledger dated quality issues as one sorted CSV; returns the rows written."""
    ledger = LedgerView(Feeds.read(spark, raw_root))
    issues = quality.quality_issues_dated(ledger.orders, ledger.payments)
    n = export_csv(issues, path, [F.col("issue_date").asc_nulls_last(), "issue_key", "issue_type"])
    return spark.createDataFrame([(n,)], "rows bigint")


def quarantine(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Split current staged orders into a clean table and a quarantine table."""
    view = StagingView(Feeds.read(spark, raw_root))
    flagged = reporting.quarantine_orders(view.orders, view.payments, view.customer_rows)
    write_table(flagged, f"{out_root}/_all")
    stored = spark.read.parquet(f"{out_root}/_all")
    write_table(stored.where(~F.col("quarantined")).drop("quarantined", "reasons"),
                f"{out_root}/clean_orders")
    write_table(stored.where(F.col("quarantined")), f"{out_root}/quarantined_orders")
    return stored


def load_log(spark: SparkSession, raw_root: str) -> DataFrame:
    return read_table(spark, raw_root, LOAD_RUNS)

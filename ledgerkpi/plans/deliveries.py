"""Daily work on stored tables: loading a delivery into the ledger, appending reviews.

Every successful load writes the whole ledger to a folder of its own, named by
its run id; its last row in the load log makes that folder the current ledger.
A load that fails or dies at any point therefore leaves the stored tables as
they were, and readers see all four tables change at once. The tables are
bucketed by key, so a load shuffles its delivery and not what is stored. Older
folders stay until their owner removes them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerkpi.operators import kpis, quality
from ledgerkpi.operators.table_rules import review_validation, validate_onto
from ledgerkpi.operators.versions import latest_per_key
from ledgerkpi.plans.run_log import end_run, now_utc, read_runs, start_run
from ledgerkpi.plans.runners import LEDGER_FILES, read_ledger, refusal, write_merged
from ledgerkpi.plans.views import LedgerView
from ledgerkpi.session import settings, task_settings
from ledgerkpi.sources.feeds import FEEDS, Feeds, feed_schema, read_csv_delivery
from ledgerkpi.sources.keyed_tables import buckets_for, read_keyed, write_keyed
from ledgerkpi.sources.sinks import append_rows, export_csv, write_table, write_tables


class DeliveryRefused(ValueError):
    """A delivery that breaks the ledger's rules."""


def _version(ledger_root: str, run_id: int) -> str:
    return f"{ledger_root.rstrip('/')}/run-{run_id}"


def current_ledger(spark: SparkSession, ledger_root: str, runs_path: str) -> Feeds:
    """The tables that the last successful load left, else those the ledger started with, else empty ones."""
    last = read_runs(spark, runs_path).where("status = 'success'").agg(F.max("run_id")).first()[0] or 0
    schemas = [StructType(feed_schema(spec).fields[:-1]) for spec in FEEDS]  # without the arrival time
    try:
        return Feeds(*(read_keyed(spark, f"{_version(ledger_root, last)}/{spec.table}", schema, spec.key)
                       for spec, schema in zip(FEEDS, schemas)))
    except AnalysisException as error:
        if last or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return Feeds(*(spark.createDataFrame([], schema) for schema in schemas))


def start_ledger(feeds: Feeds, ledger_root: str) -> Feeds:
    """Take over existing rows, unchecked, as the ledger before the first load."""
    tables = []
    for spec, df in feeds.by_spec():
        spark, rows = df.sparkSession, df.count()
        buckets = buckets_for(rows)
        # Shuffled to as many partitions as buckets, the current rows lie in their buckets when they are found.
        with settings(spark, LEDGER_FILES | task_settings(spark, rows) | {"spark.sql.shuffle.partitions": str(buckets)}):
            tables.append(write_keyed(latest_per_key(df.drop("ingested_at"), spec.key),
                                      f"{_version(ledger_root, 0)}/{spec.table}", spec.key, buckets, spread=False))
    return Feeds(*tables)


def merge_into(stored: Feeds, delivery: Feeds, target: str) -> Feeds:
    """Write the ledger with the delivery merged into it to the new folder ``target``."""
    return Feeds(*(write_merged(old, new, spec.key, f"{target}/{spec.table}")
                   for (spec, old), new in zip(stored.by_spec(), delivery.frames())))


def export_ledger(ledger: Feeds, path: str) -> int:
    """Write the ledger's dated issues and daily KPIs as CSV; returns the number of issues."""
    view = LedgerView(ledger, stored=True)
    issues = export_csv(quality.quality_issues_dated(view.orders, view.payments), f"{path}/quality_issues",
                        [F.col("issue_date").asc_nulls_last(), "issue_key", "issue_type"])
    export_csv(kpis.ledger_daily_kpis(view.orders, view.payments), f"{path}/daily_kpis",
               [F.col("order_date").asc_nulls_last()])
    return issues


def _load_report(before: Feeds, delivery: Feeds | None) -> DataFrame:
    """Per table: rows before and after, and delivered keys that were new or known. No delivery: unchanged."""
    report = None
    for i, (spec, stored) in enumerate(before.by_spec()):
        rows = stored.agg(F.count(F.lit(1)).alias("rows_before"))
        if delivery is None:
            counts = rows.withColumns({"inserted": F.lit(0).cast("long"), "replaced": F.lit(0).cast("long")})
        else:
            keys = delivery.frames()[i].select(spec.key).distinct().join(
                stored.select(spec.key, F.lit(True).alias("held")), spec.key, "left")
            counts = rows.crossJoin(keys.agg(F.count_if(F.col("held").isNull()).alias("inserted"), F.count("held").alias("replaced")))
        row = counts.select(
            F.lit(spec.table).alias("table_name"),
            F.lit("failed" if delivery is None else "success").alias("status"), "rows_before", "inserted", "replaced",
            (F.col("rows_before") + F.col("inserted")).alias("rows_after"))
        report = row if report is None else report.unionByName(row)
    return report


def load_delivery(spark: SparkSession, folder: str, batch_id: int, ledger_root: str, export_root: str,
                  runs_path: str) -> DataFrame:
    """Validate the CSV delivery in ``folder``, merge it into the stored ledger, export, and log the run.

    The run is logged as ``running`` before anything is read. Any rule violation
    refuses the whole delivery, and a failure of any cause leaves the stored
    ledger as it was; both are logged as ``failed`` with their message. If the
    stored ledger itself can't be read, the error is raised after it is logged.
    Loading a batch again, or an older one late, inserts no key twice and never
    replaces a later version. Returns one row per ledger table: its row counts
    and the delivered keys that were inserted or replaced.
    """
    started = now_utc()
    run_id = start_run(spark, runs_path, started)
    target, before = _version(ledger_root, run_id), None
    try:
        before = current_ledger(spark, ledger_root, runs_path)
        # Parsed once, as CSV files with line breaks in values can't be split.
        read = read_csv_delivery(spark, folder, batch_id)
        write_tables({spec.table: df.drop("ingested_at") for spec, df in read.by_spec()}, f"{target}/delivery")
        delivery = read_ledger(spark, f"{target}/delivery")
        violations = validate_onto(delivery, before).collect()  # one row per (table, rule): bounded
        if violations:
            raise DeliveryRefused(refusal(violations))
        after = merge_into(before, delivery, target)
        issues = export_ledger(after, f"{export_root.rstrip('/')}/run-{run_id}")
        end_run(spark, runs_path, run_id, started, "success", after.orders.count(), after.payments.count(), issues)
    except Exception as error:  # whatever stopped the load belongs in its log
        end_run(spark, runs_path, run_id, started, "failed", error=str(error))
        if before is None:
            raise
        return _load_report(before, None)
    return _load_report(before, delivery)


def append_review_batch(spark: SparkSession, batch: DataFrame, log_path: str, work: str,
                        now: datetime | None = None) -> DataFrame:
    """Append the valid reviews of ``batch`` to the stored log; refuse the others.

    ``batch`` holds the log's columns with ``request_id`` in place of
    ``review_id``. A missing ``reviewed_at`` becomes the time of the run. New
    ids lie above every stored one and rise with ``request_id``; they may have
    gaps, so numbering needs no sort. Decisions are stored under ``work``
    before anything is appended. Returns, per request, whether it was accepted,
    its new id, and the columns that failed.
    """
    log = spark.read.parquet(log_path)
    top = log.agg(F.max("review_id")).first()[0] or 0
    first = batch.agg(F.min("request_id")).first()[0] or 0
    dated = batch.withColumn("reviewed_at", F.coalesce("reviewed_at", F.lit(now or now_utc()).cast("timestamp")))
    failed = (review_validation(dated.withColumnRenamed("request_id", "review_id"))
              .groupBy(F.col("review_id").alias("request_id"))
              .agg(F.array_sort(F.collect_set("column_name")).alias("failed_columns")))
    accepted = F.col("failed_columns").isNull()
    decided = dated.join(failed, "request_id", "left").withColumn(
        "review_id", F.when(accepted, F.col("request_id") - F.lit(first) + F.lit(top + 1)))
    write_table(decided, f"{work}/decided")
    stored = spark.read.parquet(f"{work}/decided")
    append_rows(stored.where("review_id IS NOT NULL").select(*log.columns), log_path)
    return stored.select("request_id", F.col("review_id").isNotNull().alias("accepted"), "review_id",
                         F.coalesce("failed_columns", F.array().cast("array<string>")).alias("failed_columns"))

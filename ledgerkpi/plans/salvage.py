"""Loading a history row by row: bad rows are set aside with their reasons, all others are loaded.

A whole delivery is normally refused for a single bad row. This load is for taking over an old history in which
that would hold back most of the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkpi.operators.table_rules import value_failures
from ledgerkpi.operators.versions import latest_per_key
from ledgerkpi.plans.deliveries import export_ledger
from ledgerkpi.plans.run_log import end_run, now_utc, start_run
from ledgerkpi.sources.feeds import FEEDS, FeedSpec, Feeds
from ledgerkpi.sources.keyed_tables import write_keyed
from ledgerkpi.sources.sinks import write_table

#: The column of a table that names a row of another one.
PARENTS = {"orders": ("customer_id", "customers"), "payments": ("order_id", "orders")}


def _reasons(spec: FeedSpec, *more: Column) -> Column:
    """The distinct ``rule:column`` texts of what a row breaks, ascending; empty for a good row."""
    own = F.transform(value_failures(spec), lambda f: F.concat_ws(":", f["rule"], f["column_name"]))
    return F.array_sort(F.array_distinct(F.concat(own, F.array_compact(F.array(*more)).cast("array<string>"))))


def _judged(spec: FeedSpec, rows: DataFrame, ledger: dict[str, DataFrame]) -> DataFrame:
    """The rows with their ``reasons``; a parent must be in the ledger, whatever batch brought it."""
    if spec.table not in PARENTS:
        return rows.withColumn("reasons", _reasons(spec))
    column, parent = PARENTS[spec.table]
    # One row per parent, so that a parent with very many rows can be split over tasks at run time.
    loaded = ledger[parent].select(column, F.lit(True).alias("_loaded"))
    missing = F.when(F.col(column).isNotNull() & F.col("_loaded").isNull(), F.lit(f"foreign_key:{column}"))
    return rows.join(loaded, column, "left").withColumn("reasons", _reasons(spec, missing)).select(*rows.columns, "reasons")


def salvage_load(spark: SparkSession, feeds: Feeds, ledger_root: str, export_root: str, runs_path: str) -> DataFrame:
    """Load every good row of the feeds into an empty ledger; returns the rows set aside and why.

    A row is set aside if a value rule reports it or if its customer or order was never loaded; parents may arrive
    later than their children. Per key the last loaded row stands, even if a later one was set aside. Customers are
    loaded first, then orders, then payments, so every order of the ledger has its customer and every payment its
    order. Written under ``ledger_root``: the four tables, bucketed by key, and in ``set_aside`` the other rows as
    delivered, repeated lines once. Issues and KPIs of the ledger are exported, and the run is logged from its start.
    """
    started = now_utc()
    run_id = start_run(spark, runs_path, started)
    root = ledger_root.rstrip("/")
    ledger: dict[str, DataFrame] = {}
    try:
        for spec, rows in feeds.by_spec():
            judged = spark.read.parquet(write_table(_judged(spec, rows, ledger), f"{root}/judged/{spec.table}"))
            good = F.size("reasons") == 0
            ledger[spec.table] = write_keyed(latest_per_key(judged.where(good).drop("reasons", "ingested_at"), spec.key),
                                             f"{root}/{spec.table}", spec.key)
            write_table(judged.where(~good).dropDuplicates(["batch_id", "line_no"]), f"{root}/set_aside/{spec.table}")
        issues = export_ledger(Feeds(*ledger.values()), export_root)
        end_run(spark, runs_path, run_id, started, "success", ledger["orders"].count(), ledger["payments"].count(), issues)
    except Exception as error:
        end_run(spark, runs_path, run_id, started, "failed", error=str(error))
        raise
    return reduce(DataFrame.unionByName, (
        spark.read.parquet(f"{root}/set_aside/{spec.table}").select(
            F.lit(spec.table).alias("table_name"), F.col(spec.key).alias("row_key"), "batch_id", "line_no", "reasons")
        for spec in FEEDS))

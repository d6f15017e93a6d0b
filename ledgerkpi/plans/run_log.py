"""The log of load runs: every run is there from its start.

Runs only append rows: one with status ``running`` when they start, one with their outcome when they end. ``read_runs`` shows
each run once, as it last was. A run that died leaves its ``running`` row; the next one to start closes it as
``failed``. One load runs at a time.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkpi.sources.sinks import append_rows

RUN_SCHEMA = ("run_id bigint, started_at timestamp, finished_at timestamp, status string, "
              "orders_loaded bigint, payments_loaded bigint, issues_exported bigint, "
              "error_message string")
CUT_OFF = "the run was cut off before its end"


def now_utc() -> datetime:
    """The current instant, time-zone aware, so it is stored right in any session time zone."""
    return datetime.now(timezone.utc)


def read_runs(spark: SparkSession, runs_path: str) -> DataFrame:
    """One row per run, as it last was; no rows while there is no log."""
    try:
        rows = spark.read.parquet(runs_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RUN_SCHEMA)
    last = Window.partitionBy("run_id").orderBy(F.col("finished_at").desc_nulls_last())
    return rows.withColumn("_r", F.row_number().over(last)).where("_r = 1").drop("_r")


def _append(spark: SparkSession, runs_path: str, *rows: tuple) -> None:
    append_rows(spark.createDataFrame(rows, RUN_SCHEMA).coalesce(1), runs_path)


def start_run(spark: SparkSession, runs_path: str, started: datetime) -> int:
    """Log a new run as ``running`` and return its id. Runs that were cut off are closed first."""
    runs = read_runs(spark, runs_path)
    open_runs = runs.where("status = 'running'").collect()
    run_id = (runs.agg(F.max("run_id")).first()[0] or 0) + 1
    closed = [(r.run_id, r.started_at, started, "failed", 0, 0, 0, CUT_OFF) for r in open_runs]
    _append(spark, runs_path, *closed, (run_id, started, None, "running", 0, 0, 0, None))
    return run_id


def end_run(spark: SparkSession, runs_path: str, run_id: int, started: datetime, status: str, orders: int = 0,
            payments: int = 0, issues: int = 0, error: str | None = None) -> None:
    """Log how a run ended, with the ledger's totals after it."""
    _append(spark, runs_path, (run_id, started, now_utc(), status, orders, payments, issues, error))

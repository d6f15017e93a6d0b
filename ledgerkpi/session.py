"""Spark session settings the jobs are written for."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job assumes: UTC timestamps, ANSI casts, adaptive execution
# with skew-join splitting, and partial aggregation left on.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

#: Large jobs are dealt to tasks of about this many rows, so a task's memory doesn't grow with the tables.
ROWS_PER_TASK = 250_000


def task_settings(spark: SparkSession, rows: int, rows_per_task: int = ROWS_PER_TASK) -> dict[str, str]:
    """Settings with which scans and shuffles of up to ``rows`` rows have about ``rows_per_task`` in each task.

    Spark packs small files into one task and joins small shuffle partitions by their compressed size; narrow rows
    compress to few bytes, so by default one task may have to sort many millions of them.
    """
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / rows_per_task))
    return {"spark.sql.shuffle.partitions": str(partitions),
            "spark.sql.files.minPartitionNum": str(max(partitions, spark.sparkContext.defaultParallelism)),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Set these for the jobs that run inside, then restore what was set before."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def build_session(master: str | None = None, app_name: str = "ledgerkpi",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or fetch a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_recommended(spark: SparkSession) -> SparkSession:
    """Set the runtime-modifiable recommended settings on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark

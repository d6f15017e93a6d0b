"""Reading the corpus tables and keeping intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkpi.sources.keyed_tables import write_keyed
from ledgerkpi.sources.workspace import scratch_dir


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The table ``<root>/<table>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared checkpoint root and read back.

    Later steps then neither compute it again nor depend on the executors that computed it.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """Like ``stored``, in buckets of ``key``: joins on it shuffle only what the table is joined with.

    ``df`` should come from an aggregate by ``key``, whose partitions are the buckets.
    """
    buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return write_keyed(df, scratch_dir(df.sparkSession, name), key, buckets, spread=False)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name

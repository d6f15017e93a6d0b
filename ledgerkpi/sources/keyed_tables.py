"""Tables stored in buckets by their key, so that changes to them are joined without shuffling what is stored.

A row's bucket follows from the hash of its key. Rows to merge are shuffled to the same buckets, and each task
reads, merges and writes one of them. The files are plain Parquet; the key column's metadata say how many buckets
there are. Large tables get more of them, so that a task's share doesn't grow with the table.
"""

from __future__ import annotations

import math
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerkpi.session import ROWS_PER_TASK

BUCKETS = 32


def buckets_for(rows: int) -> int:
    """How many buckets a new table of about ``rows`` rows gets."""
    return max(BUCKETS, math.ceil(rows / ROWS_PER_TASK))


def buckets_of(stored: DataFrame, key: str) -> int | None:
    """The number of buckets of a keyed table; null if it isn't one."""
    return stored.schema[key].metadata.get("buckets")


def _name() -> str:
    return f"keyed_{uuid.uuid4().hex}"


def write_keyed(df: DataFrame, path: str, key: str, buckets: int = BUCKETS, spread: bool = True,
                mode: str = "error") -> DataFrame:
    """Write ``df`` to the new folder ``path`` and return the stored table. With mode ``overwrite`` the folder may exist.

    Pass ``spread=False`` for the merged rows of a keyed table: they lie in its buckets already.
    """
    name = _name()
    rows = df.repartition(buckets, key) if spread else df
    rows.withMetadata(key, {"buckets": buckets}).write.mode(mode).bucketBy(buckets, key).option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def read_keyed(spark: SparkSession, path: str, schema: StructType, key: str) -> DataFrame:
    """A table that ``write_keyed`` left in ``path``. A missing folder is an error, one without files an empty table."""
    try:
        buckets = buckets_of(spark.read.parquet(path), key) or BUCKETS
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        buckets = BUCKETS
    name = _name()
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS "
              f"LOCATION '{location}'")
    return spark.table(name).withMetadata(key, {"buckets": buckets})

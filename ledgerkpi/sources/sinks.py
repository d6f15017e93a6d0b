"""Writing derived tables, exports and log rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] | None = None) -> str:
    """Write one table as Parquet, replacing its previous contents by default."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_tables(tables: Mapping[str, DataFrame], root: str, parallel: bool = True) -> dict[str, str]:
    """Replace each table ``<root>/<name>`` with its new contents.

    The tables must not read each other. With ``parallel`` their writes run as
    concurrent Spark jobs submitted from driver threads, so small jobs share
    the executors instead of leaving them idle between jobs; any failure is
    raised once all writes have ended.
    """
    root = root.rstrip("/")
    if not parallel or len(tables) < 2:
        return {name: write_table(df, f"{root}/{name}") for name, df in tables.items()}
    with ThreadPoolExecutor(max_workers=min(len(tables), 8)) as pool:
        futures = {name: pool.submit(write_table, df, f"{root}/{name}") for name, df in tables.items()}
    return {name: f.result() for name, f in futures.items()}


def _csv_ready(df: DataFrame) -> DataFrame:
    """Render dates in ISO form and decimals with their full scale as text."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, T.DecimalType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_csv(df: DataFrame, path: str, order_by: Sequence[Column | str],
               single_file: bool = True) -> int:
    """Write a sorted CSV with a header and return the number of data rows written.

    With ``single_file`` one task sorts and writes all rows; else the sort is
    distributed and each file continues the one before. Values are written as
    they are, outer white space included. Rows are counted while they are written.
    """
    ready = _csv_ready(df)
    ordered = ready.repartition(1).sortWithinPartitions(*order_by) if single_file else ready.orderBy(*order_by)
    written = Observation()
    (ordered.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
     .csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False))
    return written.get["rows"]


def export_json(df: DataFrame, path: str) -> str:
    """Write rows as JSON lines with ISO dates, numbers for money, explicit nulls."""
    (df.coalesce(1).write.mode("overwrite")
       .option("ignoreNullFields", "false")
       .option("dateFormat", "yyyy-MM-dd")
       .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
       .json(path))
    return path


def append_rows(df: DataFrame, path: str) -> str:
    """Append rows to a log table."""
    df.write.mode("append").parquet(path)
    return path

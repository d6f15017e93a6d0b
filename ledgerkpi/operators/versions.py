"""Record versions: the latest or earliest delivered row per key, and upserts.

A key can arrive in many batches (later versions) and more than once in one
batch (a correction later in the file). Applying rows in ascending
``(batch_id, line_no)`` order to a keyed table means the row with the greatest
pair wins. ``row_number() == 1`` over the key lets Spark insert a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most one
row per key: a key holding a large share of the rows is reduced map-side and
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ORDER = ("batch_id", "line_no")


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _pick(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*_keys(key)).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_per_key(df: DataFrame, key: str | Sequence[str],
                   order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """The row with the greatest ``order_by`` values for each key.

    Rows tied on ``order_by`` must be copies (identical), so any one may win.
    """
    return _pick(df, key, [F.col(c).desc() for c in order_by])


def first_per_key(df: DataFrame, key: str | Sequence[str],
                  order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """The row with the least ``order_by`` values for each key."""
    return _pick(df, key, [F.col(c).asc() for c in order_by])


def upsert(current: DataFrame, batch: DataFrame, key: str | Sequence[str],
           order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Merge a batch into a keyed table: new keys inserted, existing keys replaced.

    For every key the batch touches, the stored row and the batch rows compete
    and the greatest ``order_by`` wins, so within a batch the last row wins,
    a later batch replaces every column of an earlier version, and applying a
    batch again (or an older batch late) changes nothing. Untouched rows are
    carried over and nothing is deleted. The result is a new DataFrame: the
    caller writes it to a new location instead of editing the stored table in
    place.
    """
    keys = _keys(key)
    touched = batch.select(*keys).distinct()
    contenders = current.join(touched, keys, "left_semi").unionByName(batch.select(*current.columns))
    kept = current.join(touched, keys, "left_anti")
    return kept.unionByName(latest_per_key(contenders, key, order_by))


def merge(stored: DataFrame, batch: DataFrame, key: str, order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """The result of :func:`upsert` by a single join on ``key``.

    A stored table bucketed by its key is read in place; only the batch is
    shuffled. ``stored`` must have one row per key.
    """
    values = [c for c in stored.columns if c != key]
    old = stored.select(key, F.struct(*values).alias("_old"))
    new = latest_per_key(batch, key, order_by).select(key, F.struct(*values).alias("_new"))

    def position(row: str) -> Column:
        return F.struct(*(F.col(f"{row}.{c}") for c in order_by))

    stays = F.col("_new").isNull() | (F.col("_old").isNotNull() & (position("_old") > position("_new")))
    merged = old.join(new, key, "full").select(key, F.when(stays, F.col("_old")).otherwise(F.col("_new")).alias("_row"))
    return merged.select(*(F.col(c) if c == key else F.col(f"_row.{c}").alias(c) for c in stored.columns))


def insert_if_absent(current: DataFrame, batch: DataFrame, key: str | Sequence[str],
                     order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Add only new keys; existing rows win. Within the batch the first row wins."""
    firsts = first_per_key(batch, key, order_by)
    new = firsts.join(current.select(*_keys(key)), _keys(key), "left_anti")
    return current.unionByName(new)

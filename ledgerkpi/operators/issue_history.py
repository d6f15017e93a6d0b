"""The life of every dated quality issue across load batches.

Instead of recomputing the issues after every batch, each record's versions
become intervals of batches in which they were current. An issue is open in
the intervals where its order had no payment, or where a payment's current
version disagreed with its order's current version. Windows run per order,
payment or issue, over at most one row per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkpi.functions.numeric import net_value
from ledgerkpi.operators.versions import latest_per_key

NEVER = (1 << 63) - 1  # later than any batch


def _versions(rows: DataFrame, key: str) -> DataFrame:
    """Each key's last row per batch, current from ``since`` until just before ``until`` (null: still)."""
    last = latest_per_key(rows, [key, "batch_id"], ["line_no"])
    return last.withColumnRenamed("batch_id", "since").withColumn(
        "until", F.lead("since").over(Window.partitionBy(key).orderBy("since")))


def _unpaid(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Intervals in which an order existed and no current payment named it."""
    named = payments.where(F.col("order_id").isNotNull())
    changes = (named.select("order_id", "since", F.lit(1).alias("paid"), F.lit(0).alias("arrived"))
               .unionByName(named.where(F.col("until").isNotNull())
                            .select("order_id", F.col("until").alias("since"), F.lit(-1).alias("paid"),
                                    F.lit(0).alias("arrived")))
               .unionByName(orders.select("order_id", "since", F.lit(0).alias("paid"), F.lit(1).alias("arrived"))))
    per_batch = changes.groupBy("order_id", "since").agg(F.sum("paid").alias("paid"),
                                                         F.max("arrived").alias("arrived"))
    w = Window.partitionBy("order_id").orderBy("since")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    states = per_batch.select("order_id", "since", F.lead("since").over(w).alias("until"),
                              F.sum("paid").over(so_far).alias("paid"), F.max("arrived").over(so_far).alias("arrived"))
    return states.where("arrived = 1 AND paid = 0").select(
        F.lit("order_without_payment").alias("issue_type"), F.col("order_id").alias("issue_key"), "since", "until")


def _mismatched(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Intervals in which a payment's amount differed from its order's net value."""
    nets = orders.select("order_id", net_value("order_amount", "discount_amount").alias("net"),
                         F.col("since").alias("order_since"), F.col("until").alias("order_until"))
    since, until = F.greatest("since", "order_since"), F.least("until", "order_until")
    return (payments.join(nets, "order_id")
            .where((F.col("payment_amount") != F.col("net")) & (since < F.coalesce(until, F.lit(NEVER))))
            .select(F.lit("payment_amount_mismatch").alias("issue_type"), F.col("payment_id").alias("issue_key"),
                    since.alias("since"), until.alias("until")))


def issue_history(order_rows: DataFrame, payment_rows: DataFrame) -> DataFrame:
    """Per issue: its first batch, how often it opened, whether it is open, and the batch that resolved it.

    ``order_rows`` and ``payment_rows`` are all ledger-typed rows of the two
    feeds. An issue that appears and vanishes within one batch has no row.
    """
    orders, payments = _versions(order_rows, "order_id"), _versions(payment_rows, "payment_id")
    spans = _unpaid(orders, payments).unionByName(_mismatched(orders, payments))
    w = Window.partitionBy("issue_type", "issue_key").orderBy("since")
    continued = F.coalesce(F.lag("until").over(w) == F.col("since"), F.lit(False))
    return spans.withColumn("opens", ~continued).groupBy("issue_type", "issue_key").agg(
        F.min("since").alias("first_batch_id"), F.count_if("opens").alias("times_opened"),
        F.bool_or(F.col("until").isNull()).alias("is_open"), F.max("until").alias("last")).select(
        "issue_type", "issue_key", "first_batch_id", "times_opened", "is_open",
        F.when(~F.col("is_open"), F.col("last")).alias("resolved_batch_id"))

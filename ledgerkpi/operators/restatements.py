"""Restatements of daily KPIs across load batches, computed from change points.

Let ``K(b)`` be the staging daily KPIs over the rows of batches up to ``b``.
Recomputing ``K`` for every batch would scan the feeds once per batch.
Instead each order's contribution to its day is followed as a step function
over batches:

1. Order versions: the last row of each order within each batch (its state
   from that batch on).
2. Payment versions likewise; a version is valid from its batch until the
   payment's next version. A successful version adds ``+1`` to its order's
   success count when it starts and ``-1`` when it ends.
3. Per order, the change points (order versions and success-count changes)
   are ordered by batch; the current version is the last non-null one and
   the success count a running sum. The contribution at each change point
   (count, revenue, non-null revenue count, paid) minus the previous one is a
   delta on the old and the new order day.
4. Per day, deltas are summed per batch and accumulated over batches, which
   gives ``K(b)`` exactly at every batch where the day changed.

Windows run per order (a handful of change points each) and per day (at most
one row per batch), so no window gathers a data-sized group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkpi.functions.numeric import money38, net_value, percent_half_up
from ledgerkpi.operators.versions import latest_per_key


def _contribution(ver, succ):
    counted = ver["counted"]
    return F.struct(
        ver["order_date"].alias("day"),
        F.when(counted, 1).otherwise(0).alias("c"),
        F.when(counted & ver["net"].isNotNull(), ver["net"])
         .otherwise(F.lit(0).cast("decimal(13,2)")).alias("n"),
        F.when(counted & ver["net"].isNotNull(), 1).otherwise(0).alias("nn"),
        F.when(counted & (succ > 0), 1).otherwise(0).alias("p"))


def kpi_restatements(order_rows: DataFrame, payment_rows: DataFrame) -> DataFrame:
    """Per batch and order day, the daily KPI rows that changed since the previous batch.

    ``order_rows`` and ``payment_rows`` are all staged rows of the two feeds.
    ``change`` is ``new``, ``removed`` or ``changed``; KPI columns are null for
    ``removed``.
    """
    orders = latest_per_key(order_rows, ["order_id", "batch_id"], ["line_no"]).select(
        "order_id", F.col("batch_id").alias("b"),
        F.struct(F.col("order_date"),
                 (F.col("status").isNotNull() & (F.col("status") != "cancelled")).alias("counted"),
                 net_value("order_amount", "discount_amount").alias("net")).alias("ver"))

    pays = latest_per_key(payment_rows, ["payment_id", "batch_id"], ["line_no"]).select(
        "payment_id", "order_id", "batch_id",
        (F.col("payment_status") == "success").alias("ok"))
    pw = Window.partitionBy("payment_id").orderBy("batch_id")
    pays = pays.withColumn("_until", F.lead("batch_id").over(pw)).where(
        F.coalesce(F.col("ok"), F.lit(False)) & F.col("order_id").isNotNull())
    starts = pays.select("order_id", F.col("batch_id").alias("b"), F.lit(1).alias("d"))
    ends = pays.where(F.col("_until").isNotNull()).select(
        "order_id", F.col("_until").alias("b"), F.lit(-1).alias("d"))
    succ_events = starts.unionByName(ends).groupBy("order_id", "b").agg(F.sum("d").alias("d_succ"))

    timeline = orders.join(succ_events, ["order_id", "b"], "full")
    ow = Window.partitionBy("order_id").orderBy("b")
    upto = ow.rowsBetween(Window.unboundedPreceding, 0)
    timeline = (timeline
                .withColumn("_succ", F.sum(F.coalesce("d_succ", F.lit(0))).over(upto))
                .withColumn("_ver", F.last("ver", ignorenulls=True).over(upto)))
    timeline = timeline.withColumn(
        "_now", F.when(F.col("_ver").isNotNull(), _contribution(F.col("_ver"), F.col("_succ"))))
    timeline = timeline.withColumn("_before", F.lag("_now").over(ow))

    def delta(col, sign):
        return F.when(F.col(col).isNotNull() & (F.col(col)["c"] == 1), F.struct(
            F.col(col)["day"].alias("day"), (F.col(col)["c"] * sign).alias("c"),
            (F.col(col)["n"] * sign).alias("n"), (F.col(col)["nn"] * sign).alias("nn"),
            (F.col(col)["p"] * sign).alias("p")))

    deltas = timeline.select("b", F.explode(F.array_compact(F.array(
        delta("_before", -1), delta("_now", 1)))).alias("_d"))
    per_day = deltas.groupBy(F.col("_d.day").alias("order_date"), "b").agg(
        F.sum("_d.c").alias("dc"), F.sum("_d.n").alias("dn"), F.sum("_d.nn").alias("dnn"),
        F.sum("_d.p").alias("dp"))

    dw = Window.partitionBy("order_date").orderBy("b")
    run = dw.rowsBetween(Window.unboundedPreceding, 0)
    state = per_day.select(
        "order_date", "b",
        F.sum("dc").over(run).alias("cnt"), F.sum("dn").over(run).alias("rev"),
        F.sum("dnn").over(run).alias("rev_n"), F.sum("dp").over(run).alias("paid"))
    state = state.select(
        "order_date", "b", (F.col("cnt") > 0).alias("exists"),
        F.col("cnt").cast("bigint").alias("order_count"),
        F.when(F.col("rev_n") > 0, money38("rev")).alias("net_revenue"),
        percent_half_up("paid", "cnt").alias("payment_success_rate"))
    for c in ("exists", "order_count", "net_revenue", "payment_success_rate"):
        state = state.withColumn(f"_prev_{c}", F.lag(c).over(dw))
    was = F.coalesce(F.col("_prev_exists"), F.lit(False))
    now = F.col("exists")
    same = (F.col("order_count").eqNullSafe(F.col("_prev_order_count"))
            & F.col("net_revenue").eqNullSafe(F.col("_prev_net_revenue"))
            & F.col("payment_success_rate").eqNullSafe(F.col("_prev_payment_success_rate")))
    changed = (was != now) | (now & ~same)
    change = F.when(~was, "new").when(~now, "removed").otherwise("changed")
    return state.where(changed).select(
        F.col("b").alias("batch_id"), "order_date", change.alias("change"),
        F.when(now, F.col("order_count")).alias("order_count"),
        F.when(now, F.col("net_revenue")).alias("net_revenue"),
        F.when(now, F.col("payment_success_rate")).alias("payment_success_rate"))

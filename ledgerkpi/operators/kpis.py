"""Daily KPIs, target comparison, trailing baseline and revenue anomalies.

Two KPI definitions exist side by side:

* staging KPIs (:func:`daily_kpis`) count each non-cancelled order once and
  treat it as paid when any of its payments succeeded;
* ledger KPIs (:func:`ledger_daily_kpis`) pair every order with every payment
  carrying its id, so an order with two payments counts twice, and the
  success rate includes cancelled orders. The fan-out is intended.

Rates are exact half-up percentages of integer counts. Aggregated money is
``decimal(38,2)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkpi.functions.numeric import money38, net_value, percent_half_up
from ledgerkpi.operators.versions import latest_per_key

KPI_COLUMNS = ("order_date", "order_count", "net_revenue", "payment_success_rate")


def order_values(orders: DataFrame, *extra: str) -> DataFrame:
    """Net value of every current order whose status is set and not cancelled.

    Pending and invalid statuses count; quantity is not used; a discount above
    the amount gives a negative net, kept. ``extra`` order columns are carried.
    """
    kept = orders.where(F.col("status").isNotNull() & (F.col("status") != "cancelled"))
    return kept.select("order_date", "order_id", "customer_id",
                       net_value("order_amount", "discount_amount").alias("net_revenue"), *extra)


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order id of the payments: whether any payment succeeded.

    ``bool_or`` skips nulls, so the flag is null only when every status is null.
    """
    return payments.groupBy("order_id").agg(
        F.bool_or(F.col("payment_status") == "success").alias("paid_success"))


def _kpi_aggregates(df: DataFrame, keys: list[str], paid_col: str = "paid_success") -> DataFrame:
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("order_count"),
        money38(F.sum("net_revenue")).alias("net_revenue"),
        F.count_if(F.coalesce(F.col(paid_col), F.lit(False))).alias("_paid"))
    return agg.select(*keys, "order_count", "net_revenue",
                      percent_half_up("_paid", "order_count").alias("payment_success_rate"))


def daily_kpis(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Staging KPIs per order day: order count, net revenue, percent of orders paid.

    Orders without payments count as unpaid. A day of only cancelled orders
    has no row. Both join sides are keyed by ``order_id``, so the join reuses
    the partitioning left by choosing current versions and payment rollup.
    """
    values = order_values(orders).join(payment_rollup(payments), "order_id", "left")
    return _kpi_aggregates(values, ["order_date"])


def ledger_daily_kpis(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Ledger KPIs per order day over orders paired with every one of their payments.

    Payments are first counted per order id (pairs and successful pairs), so
    the fan-out is applied as a multiplicity instead of materialising one row
    per pair: an order with ``k`` payments contributes ``k`` pairs (one when it
    has none). ``order_count`` and ``net_revenue`` cover pairs whose status is
    set and not exactly ``cancelled``; the success rate is over all pairs.
    """
    per_order = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_pairs"),
        F.count_if(F.col("payment_status") == "success").alias("_succ"))
    joined = orders.join(per_order, "order_id", "left").select(
        "order_date",
        F.coalesce("_pairs", F.lit(0)).alias("_pairs"),
        F.coalesce("_succ", F.lit(0)).alias("_succ"),
        (F.col("status").isNotNull() & (F.col("status") != "cancelled")).alias("_kept"),
        net_value("order_amount", "discount_amount").alias("_net"))
    pairs = F.greatest(F.col("_pairs"), F.lit(1))
    agg = joined.groupBy("order_date").agg(
        F.sum(F.when(F.col("_kept"), pairs).otherwise(0)).alias("order_count"),
        F.sum(F.when(F.col("_kept"), F.col("_net") * pairs)).alias("_rev"),
        F.sum("_succ").alias("_succ"),
        F.sum(pairs).alias("_all"))
    return agg.select(
        "order_date", F.col("order_count").cast("bigint").alias("order_count"),
        money38(F.coalesce(F.col("_rev"), F.lit(0))).alias("net_revenue"),
        percent_half_up("_succ", "_all").alias("payment_success_rate"))


def current_targets(staged_targets: DataFrame) -> DataFrame:
    """Per target day, the staged row with the greatest (batch_id, line_no).

    One row per calendar day, so the result is bounded by the calendar.
    """
    dated = staged_targets.where(F.col("metric_date").isNotNull())
    return latest_per_key(dated, "metric_date").select(
        "metric_date", "target_revenue", "target_payment_success_rate", "target_order_count")


def kpi_target_comparison(kpis: DataFrame, targets: DataFrame) -> DataFrame:
    """KPIs beside the day's target, with revenue variance and status.

    ``targets`` has one row per day (see :func:`current_targets`); it is
    bounded by the calendar and broadcast. No target means ``on_target`` with
    a null variance.
    """
    t = targets.withColumnRenamed("metric_date", "order_date")
    joined = kpis.join(t, "order_date", "left")
    below = F.coalesce(F.col("net_revenue") < F.col("target_revenue"), F.lit(False))
    return joined.select(
        *KPI_COLUMNS, "target_revenue", "target_payment_success_rate", "target_order_count",
        money38(F.col("net_revenue") - F.col("target_revenue")).alias("revenue_variance"),
        F.when(below, "below_target").otherwise("on_target").alias("revenue_status"))


def baseline_parts(kpis: DataFrame, rows: int) -> DataFrame:
    """Windowed sum and count of non-null revenue over the ``rows`` preceding KPI rows.

    KPIs have one row per day, so the unpartitioned window runs over a
    calendar-bounded input.
    """
    w = Window.orderBy(F.col("order_date").asc_nulls_last()).rowsBetween(-rows, -1)
    return kpis.withColumn("_base_sum", F.sum("net_revenue").over(w)) \
               .withColumn("_base_n", F.count("net_revenue").over(w))


def _baseline_avg():
    return F.when(F.col("_base_n") > 0,
                  F.col("_base_sum").cast("double") / F.col("_base_n")).alias("previous_7_day_avg")


def trailing_baseline(kpis: DataFrame, rows: int = 7) -> DataFrame:
    """Adds ``previous_7_day_avg``: mean revenue of up to ``rows`` earlier KPI rows.

    Rows, not calendar days: the window spans gaps and one earlier row is
    enough. Null when there is no earlier non-null revenue.
    """
    parts = baseline_parts(kpis, rows)
    return parts.select(*KPI_COLUMNS, _baseline_avg())


def anomalies(kpis: DataFrame, drop: str = "0.80", spike: str = "1.50", rows: int = 7) -> DataFrame:
    """Classify each KPI day against its trailing baseline; the first match wins.

    No baseline is ``insufficient_history``; revenue strictly under
    ``drop`` times the baseline is ``revenue_drop``; strictly over ``spike``
    times is ``revenue_spike``; otherwise ``normal`` (also for null revenue).
    Comparisons cross-multiply the exact decimal sum and count, so a day at
    exactly the threshold is ``normal``.
    """
    parts = baseline_parts(kpis, rows)
    lhs = F.col("net_revenue") * F.col("_base_n")
    drop_c, spike_c = F.lit(drop).cast("decimal(10,4)"), F.lit(spike).cast("decimal(10,4)")
    kind = (F.when(F.col("_base_n") == 0, "insufficient_history")
            .when(lhs < F.col("_base_sum") * drop_c, "revenue_drop")
            .when(lhs > F.col("_base_sum") * spike_c, "revenue_spike")
            .otherwise("normal"))
    return parts.select("order_date", "net_revenue", _baseline_avg(), kind.alias("anomaly_type"))


def kpi_totals(kpis: DataFrame) -> DataFrame:
    """Number of KPI days and total revenue, one row."""
    return kpis.agg(F.count(F.lit(1)).alias("days"),
                    money38(F.sum("net_revenue")).alias("revenue"))


def derive_targets(orders: DataFrame, factor: str = "1.00", rate: str = "0.80") -> DataFrame:
    """Targets derived from actual orders, one row per calendar day.

    The span is the least to greatest order day of current orders of any
    status. Revenue is the day's non-null net revenue times ``factor``, rounded
    half-up to cents; zero on a day without such orders. Count is the day's
    non-cancelled orders.
    """
    dated = orders.where(F.col("order_date").isNotNull())
    bounds = dated.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    spine = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("metric_date"))
    per_day = order_values(orders).groupBy(F.col("order_date").alias("metric_date")).agg(
        F.sum("net_revenue").alias("_rev"), F.count(F.lit(1)).alias("_n"))
    joined = spine.join(per_day, "metric_date", "left")
    factor_c = F.lit(factor).cast("decimal(12,4)")
    return joined.select(
        "metric_date",
        money38(F.round(F.coalesce(F.col("_rev"), F.lit(0)) * factor_c, 2)).alias("target_revenue"),
        F.lit(rate).cast("decimal(5,4)").alias("target_payment_success_rate"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("target_order_count"))


def target_breaches(kpis: DataFrame, targets: DataFrame, *extra: str) -> DataFrame:
    """KPI days with two flags: revenue below target, payment success below target.

    The rate is a percent and its target a fraction, so the target is scaled
    by 100. Both flags are false without a target or with a null value.
    ``extra`` columns of the KPIs are carried.
    """
    t = targets.select(F.col("metric_date").alias("order_date"), "target_revenue",
                                   "target_payment_success_rate")
    joined = kpis.join(t, "order_date", "left")
    rev = F.coalesce(F.col("net_revenue") < F.col("target_revenue"), F.lit(False))
    rate = F.coalesce(F.col("payment_success_rate")
                      < F.col("target_payment_success_rate") * F.lit(100), F.lit(False))
    return joined.select(*KPI_COLUMNS, "target_revenue", "target_payment_success_rate",
                         rev.alias("revenue_below_target"),
                         rate.alias("payment_success_below_target"), *extra)



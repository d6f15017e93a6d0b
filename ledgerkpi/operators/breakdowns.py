"""Revenue and payment breakdowns by day, region, product and customer.

Joins to customers are against one current row per customer id. Orders are
pre-aggregated per ``(order_date, customer_id)`` before that join: counts and
sums are additive, so a customer holding a large share of all orders arrives
at the join as one row per day instead of all of its orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkpi.functions.numeric import money38, net_value, percent_half_up
from ledgerkpi.operators.kpis import order_values, payment_rollup


def _not_cancelled(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("status").isNotNull() & (F.col("status") != "cancelled"))


def revenue_by_customer_attribute(orders: DataFrame, customers: DataFrame,
                                  attribute: str) -> DataFrame:
    """Orders and net revenue per order day and a customer attribute, cancelled excluded.

    Orders whose customer id matches no current customer are dropped. Current
    orders carry unique ids, so counting rows counts distinct orders.
    """
    per_customer = _not_cancelled(orders).groupBy("order_date", "customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(net_value("order_amount", "discount_amount")).alias("_rev"))
    joined = per_customer.join(customers.select("customer_id", attribute), "customer_id", "inner")
    return joined.groupBy("order_date", attribute).agg(
        F.sum("_n").cast("bigint").alias("orders"), money38(F.sum("_rev")).alias("revenue"))


def regional_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and net revenue per order day and customer region, cancelled excluded."""
    return revenue_by_customer_attribute(orders, customers, "region")


def segment_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and net revenue per order day and customer segment, cancelled excluded."""
    return revenue_by_customer_attribute(orders, customers, "segment")


def product_revenue(orders: DataFrame) -> DataFrame:
    """Orders and net revenue per order day and product category, cancelled excluded."""
    return _not_cancelled(orders).groupBy("order_date", "product_category").agg(
        F.count(F.lit(1)).alias("orders"),
        money38(F.sum(net_value("order_amount", "discount_amount"))).alias("revenue"))


def payment_summary(payments: DataFrame) -> DataFrame:
    """Payment count and amount per payment day and status, unfiltered."""
    return payments.groupBy("payment_date", "payment_status").agg(
        F.count(F.lit(1)).alias("payments"), money38(F.sum("payment_amount")).alias("amount"))


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Per payment day and method: payments, successful ones, success rate and amount.

    Shows which payment methods drive failed payments; all current payments,
    any status, matched to an order or not.
    """
    agg = payments.groupBy("payment_date", "payment_method").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("payment_status") == "success").alias("successful"),
        money38(F.sum("payment_amount")).alias("amount"))
    return agg.select("payment_date", "payment_method", "payments", "successful",
                      percent_half_up("successful", "payments").alias("success_rate"), "amount")


def regional_daily_kpis(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Staging KPIs per order day and customer region.

    Each order is matched to its payment rollup (keyed by order id, no skew),
    then pre-aggregated per day and customer before the customer join.
    """
    values = order_values(orders).join(payment_rollup(payments), "order_id", "left")
    per_customer = values.groupBy("order_date", "customer_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("net_revenue").alias("_rev"),
        F.count_if(F.coalesce(F.col("paid_success"), F.lit(False))).alias("_paid"))
    joined = per_customer.join(customers.select("customer_id", "region"), "customer_id", "inner")
    agg = joined.groupBy("order_date", "region").agg(
        F.sum("_n").cast("bigint").alias("order_count"), money38(F.sum("_rev")).alias("net_revenue"),
        F.sum("_paid").alias("_paid"))
    return agg.select("order_date", "region", "order_count", "net_revenue",
                      percent_half_up("_paid", "order_count").alias("payment_success_rate"))


def customer_revenue(orders: DataFrame) -> DataFrame:
    """Orders, net revenue and first and last order day per customer.

    A partial aggregate: a customer holding a large share of all rows is
    combined map-side and stays exact.
    """
    return order_values(orders).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), money38(F.sum("net_revenue")).alias("revenue"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))


def split_payment_orders(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Order ids carrying two or more current payments, with the order's net value.

    Payments are grouped by exact order id whether an order exists or not;
    the order side is one row per id.
    """
    multi = payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("payment_status") == "success").alias("successful"),
        money38(F.sum("payment_amount")).alias("paid_amount")).where(F.col("payments") >= 2)
    nets = orders.select("order_id", net_value("order_amount", "discount_amount").alias("net_value"))
    return multi.join(nets, "order_id", "left").select(
        "order_id", "payments", "successful", "paid_amount", "net_value")


def revenue_change_drivers(anomalies: DataFrame, regions: DataFrame, products: DataFrame,
                           rows: int = 7) -> DataFrame:
    """What moved revenue on each day of a drop or spike, strongest first.

    ``anomalies`` has one row per KPI day; ``regions`` and ``products`` are the
    revenue breakdowns. Each region and category is compared with its mean over
    the up to ``rows`` KPI rows before the day, the same rows that the day was
    judged against. The window over days is bounded by the calendar.
    """
    w = Window.orderBy("order_date")
    days = anomalies.where(F.col("order_date").isNotNull()).select(
        "order_date", "anomaly_type", F.count("net_revenue").over(w.rowsBetween(-rows, -1)).alias("n"),
        F.collect_list("order_date").over(w.rowsBetween(-rows, 0)).alias("days"))
    days = days.where(F.col("anomaly_type").isin("revenue_drop", "revenue_spike")).select(
        "order_date", "anomaly_type", "n", F.explode("days").alias("day"))
    members = (regions.select(F.lit("region").alias("dimension"), F.col("region").alias("member"),
                              F.col("order_date").alias("day"), "revenue")
               .unionByName(products.select(F.lit("product_category").alias("dimension"),
                                            F.col("product_category").alias("member"),
                                            F.col("order_date").alias("day"), "revenue")))
    today = F.col("day") == F.col("order_date")
    zero = F.lit(0).cast("decimal(38,2)")
    moved = days.join(members, "day").groupBy("order_date", "anomaly_type", "dimension", "member").agg(
        money38(F.coalesce(F.sum(F.when(today, F.col("revenue"))), zero)).alias("revenue"),
        money38(F.round(F.coalesce(F.sum(F.when(~today, F.col("revenue"))), zero) / F.first("n"), 2)).alias("baseline"))
    moved = moved.withColumn("revenue_change", money38(F.col("revenue") - F.col("baseline")))
    strength = F.when(F.col("anomaly_type") == "revenue_drop", F.col("revenue_change")).otherwise(-F.col("revenue_change"))
    return moved.withColumn("driver_rank", F.rank().over(
        Window.partitionBy("order_date", "dimension").orderBy(strength)).cast("bigint"))

"""Approximate dashboard measures with stated error bounds.

All three are single partial aggregations (HyperLogLog++ sketches, quantile
summaries, per-key counts), so no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkpi.operators.kpis import order_values


def approx_daily_customers(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct ordering customers per order day, and the exact order count.

    A DataSketches HLL sketch per day (``2**lg_config_k`` buckets; at 14 the
    relative standard error is about 0.8%, so 5% is over six standard
    errors). Sketches merge map-side, so a day is never gathered whole; a
    small day stays in the sketch's exact list mode.
    """
    values = order_values(orders)
    return values.groupBy("order_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("customers"),
        F.count(F.lit(1)).alias("orders"))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of net value per category.

    ``percentile_approx`` returns actual values of the group with rank error
    at most ``1/accuracy`` of the group size.
    """
    staged = order_values(orders, "product_category").where(F.col("net_revenue").isNotNull())
    q = F.percentile_approx("net_revenue", [0.5, 0.9, 0.99], accuracy)
    agg = staged.groupBy("product_category").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return agg.select("product_category", "orders",
                      F.col("_q")[0].cast("decimal(13,2)").alias("p50"),
                      F.col("_q")[1].cast("decimal(13,2)").alias("p90"),
                      F.col("_q")[2].cast("decimal(13,2)").alias("p99"))


def approx_top_customers(orders: DataFrame, support: float = 0.01) -> DataFrame:
    """Customers holding at least ``support`` of non-cancelled orders.

    Per-customer counts are a partial aggregate (exact, combined map-side, so
    a hot customer never gathers in one task); the threshold is applied to the
    exact total. The counts returned are exact, which meets any error bound.
    """
    values = order_values(orders).where(F.col("customer_id").isNotNull())
    total = values.agg(F.count(F.lit(1)).alias("_n"))
    counts = values.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    joined = counts.crossJoin(total)
    return joined.where(F.col("orders") >= F.col("_n") * F.lit(support)).select(
        "customer_id", "orders", (F.col("orders") / F.col("_n")).alias("share"))

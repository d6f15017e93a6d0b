"""Customers' past regions and segments, with the revenue earned in each.

Orders are added up per customer and day before they meet the periods, so a customer with a third of all orders
brings one row for each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkpi.functions.numeric import money38
from ledgerkpi.operators.versions import latest_per_key

PLACE = ("region", "segment")


def customer_periods(customer_rows: DataFrame) -> DataFrame:
    """Per customer, each stretch of batches with the same region and segment (nulls are equal).

    ``to_batch_id`` is where the next period begins, null for the last.
    """
    versions = latest_per_key(customer_rows, ["customer_id", "batch_id"], ["line_no"])
    order = Window.partitionBy("customer_id").orderBy("batch_id")
    before = F.lag(F.struct(*PLACE)).over(order)
    begins = versions.select("customer_id", F.col("batch_id").alias("from_batch_id"), *PLACE,
                             before.eqNullSafe(F.struct(*PLACE)).alias("_same")).where("not _same")
    next_one = F.lead("from_batch_id").over(Window.partitionBy("customer_id").orderBy("from_batch_id"))
    return begins.select("customer_id", "from_batch_id", next_one.alias("to_batch_id"), *PLACE)


def customer_history(customer_rows: DataFrame, values: DataFrame) -> DataFrame:
    """Each period with the orders of its days; days before the first period belong to it.

    ``values`` are ``order_values``. Orders without a date or of an unknown customer are in no period.
    """
    day = F.date_format("order_date", "yyyyMMdd").cast("long")
    days = (values.where("order_date is not null").groupBy("customer_id", day.alias("at"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("net_revenue").alias("revenue")))
    periods = customer_periods(customer_rows).withColumn("at", F.col("from_batch_id"))
    both = periods.unionByName(days, allowMissingColumns=True)
    so_far = Window.partitionBy("customer_id").orderBy("at", F.col("from_batch_id").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    period = F.coalesce(F.last("from_batch_id", ignorenulls=True).over(so_far),
                        F.min("from_batch_id").over(Window.partitionBy("customer_id")))
    return (both.withColumn("_period", period).where("_period is not null").groupBy("customer_id", F.col("_period").alias("from_batch_id"))
            .agg(*(F.max(c).alias(c) for c in ("to_batch_id", *PLACE)), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
                 money38(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue")))

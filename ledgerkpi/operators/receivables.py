"""What customers owe or have paid too much: successful payments set against order values."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkpi.functions.numeric import money38, net_value


def order_balances(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order's value less its successful payments; a cancelled order is worth nothing.

    Orders without a status or a value are left out. Payments are added up per order first, so
    paying in parts or after a failed try makes no difference.
    """
    paid = (payments.where("payment_status = 'success'").groupBy("order_id")
            .agg(F.sum("payment_amount").alias("_paid")))
    worth = F.when(F.col("status") == "cancelled", F.lit(0)).otherwise(net_value("order_amount", "discount_amount"))
    return (orders.where("status is not null").join(paid, "order_id", "left")
            .select("order_id", "customer_id", "order_date", money38(worth - F.coalesce("_paid", F.lit(0))).alias("balance"))
            .where("balance is not null"))


def receivables_aging(balances: DataFrame, as_of: date) -> DataFrame:
    """Per customer with a balance: open orders, what is due by age in days, and the credit to pay back."""
    age = F.greatest(F.date_diff(F.lit(as_of), "order_date"), F.lit(0))
    due, balance = F.col("balance") > 0, F.col("balance")

    def total(kept: Column, value: Column = balance) -> Column:
        return money38(F.coalesce(F.sum(F.when(kept, value)), F.lit(0)))

    dated = due & F.col("order_date").isNotNull()
    return balances.where("balance <> 0").groupBy("customer_id").agg(
        F.count_if(due).alias("open_orders"),
        total(dated & (age <= 30)).alias("due_0_30"), total(dated & age.between(31, 60)).alias("due_31_60"),
        total(dated & age.between(61, 90)).alias("due_61_90"), total(dated & (age > 90)).alias("due_over_90"),
        total(due & F.col("order_date").isNull()).alias("due_undated"), total(~due, -balance).alias("credit"))

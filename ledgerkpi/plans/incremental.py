"""Daily tables kept up to date delivery by delivery, without going back to the whole history.

Stored are the current rows of the four feeds, bucketed by key, and the totals of each day and label, which can be
added to. A delivery changes few orders. Their share of the totals is worked out twice, before and after the
delivery is merged, and the difference is added. The six tables follow from the totals, which grow with the calendar
and not with the orders.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkpi.functions.numeric import money38, percent_half_up
from ledgerkpi.operators import kpis
from ledgerkpi.plans.deliveries import merge_into, start_ledger
from ledgerkpi.plans.views import StagingView
from ledgerkpi.sources.feeds import Feeds
from ledgerkpi.sources.sinks import write_table, write_tables

#: The tables and their keys.
KEYS = {"daily_kpis": ("order_date",), "kpi_target_comparison": ("order_date",), "revenue_anomalies": ("order_date",),
        "regional_revenue": ("order_date", "region"), "product_revenue": ("order_date", "product_category"),
        "payment_summary": ("payment_date", "payment_status")}
BASELINE_ROWS = 7
#: A multiple of every number of days that a baseline can average, so that averages times it are exact.
COMMON_MULTIPLE = 420


@dataclass
class Refreshed:
    """What is stored: current rows, totals, and the six tables by name."""

    ledger: Feeds
    totals: DataFrame
    tables: dict[str, DataFrame]


def _entry(of: str, day: str, label: Column, amount: str, paid: Column) -> Column:
    return F.struct(F.lit(of).alias("of"), F.col(day).alias("day"), label.cast("string").alias("label"),
                    F.col(amount).alias("amount"), paid.alias("paid"))


def _totals(orders: DataFrame, payments_of_orders: DataFrame, customers: DataFrame, payments: DataFrame) -> DataFrame:
    """Rows, amounts and paid orders by kind of total (``of``), day and label.

    An order counts for its day, its category and, if its customer is known, its region; a payment for its status.
    """
    regions = customers.select("customer_id", "region", F.lit(True).alias("_known"))
    values = (kpis.order_values(orders, "product_category").join(regions, "customer_id", "left")
              .join(kpis.payment_rollup(payments_of_orders), "order_id", "left"))
    none, paid = F.lit(None), F.coalesce("paid_success", F.lit(False))
    of_order = F.array_compact(F.array(
        _entry("day", "order_date", none, "net_revenue", paid),
        _entry("category", "order_date", F.col("product_category"), "net_revenue", paid),
        F.when(F.col("_known"), _entry("region", "order_date", F.col("region"), "net_revenue", paid))))
    of_payment = F.array(_entry("payment", "payment_date", F.col("payment_status"), "payment_amount", F.lit(False)))
    entries = values.select(F.inline(of_order)).unionByName(payments.select(F.inline(of_payment)))
    return entries.groupBy("of", "day", "label").agg(
        F.count(F.lit(1)).alias("rows"), F.count("amount").alias("amounts"),
        money38(F.coalesce(F.sum("amount"), F.lit(0))).alias("amount"), F.count_if("paid").alias("paid"))


def _added(*signed: tuple[int, DataFrame]) -> DataFrame:
    """The sum of totals, each taken with its sign; what no row is left of is dropped."""
    parts = [df.select("of", "day", "label", *((F.col(c) * sign).alias(c) for c in ("rows", "amounts", "amount", "paid")))
             for sign, df in signed]
    return reduce(DataFrame.unionByName, parts).groupBy("of", "day", "label").agg(
        *(F.sum(c).cast("long").alias(c) for c in ("rows", "amounts")), money38(F.sum("amount")).alias("amount"),
        F.sum("paid").cast("long").alias("paid")).where("rows <> 0")


def _tables(spark: SparkSession, totals: DataFrame, targets: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write the six tables that follow from the totals and the daily targets."""
    def of(kind: str, day: str, label: str, rows: str, amount: str) -> DataFrame:
        return totals.where(F.col("of") == kind).select(
            F.col("day").alias(day), F.col("label").alias(label), F.col("rows").alias(rows),
            F.when(F.col("amounts") > 0, F.col("amount")).alias(amount), "paid")

    daily = of("day", "order_date", "_", "order_count", "net_revenue").select(
        "order_date", "order_count", "net_revenue", percent_half_up("paid", "order_count").alias("payment_success_rate"))
    write_tables({
        "daily_kpis": daily, "kpi_target_comparison": kpis.kpi_target_comparison(daily, targets),
        "revenue_anomalies": kpis.anomalies(daily, rows=BASELINE_ROWS),
        "regional_revenue": of("region", "order_date", "region", "orders", "revenue").drop("paid"),
        "product_revenue": of("category", "order_date", "product_category", "orders", "revenue").drop("paid"),
        "payment_summary": of("payment", "payment_date", "payment_status", "payments", "amount").drop("paid")}, root)
    return {name: spark.read.parquet(f"{root}/{name}") for name in KEYS}


def start(spark: SparkSession, history: Feeds, root: str) -> Refreshed:
    """Build everything once from the feeds so far, in the new folder ``root``."""
    ledger = start_ledger(history, f"{root}/ledger")
    view = StagingView(ledger)
    totals = _totals(view.orders, view.payments, view.customers, view.payments)
    totals = spark.read.parquet(write_table(totals, f"{root}/totals"))
    return Refreshed(ledger, totals, _tables(spark, totals, view.targets, root))


def _touched_orders(old: StagingView, batch: StagingView) -> DataFrame:
    """Ids of the orders whose share of the totals a delivery may change.

    These are delivered orders, the orders of delivered payments, now and before, and all orders of customers who are new
    or moved to another region.
    """
    before = old.customers.select("customer_id", F.struct("region", "batch_id", "line_no").alias("_old"))
    moved = (batch.customers.join(before, "customer_id", "left")
             .where(F.col("_old").isNull() | ~F.col("region").eqNullSafe(F.col("_old.region"))).select("customer_id"))
    return reduce(DataFrame.unionByName, (
        batch.orders.select("order_id"), batch.payments.select("order_id"),
        old.payments.join(batch.payments.select("payment_id"), "payment_id", "left_semi").select("order_id"),
        old.orders.join(moved, "customer_id", "left_semi").select("order_id"))).where("order_id IS NOT NULL").distinct()


def refresh(spark: SparkSession, state: Refreshed, delivery: Feeds, root: str) -> Refreshed:
    """The stored state after a delivery, written to the new folder ``root``; the old one stays as it is.

    Stored orders and payments are read but not shuffled or added up again. Refreshing for a delivery again, or for an
    older one late, changes nothing that later rows have replaced.
    """
    ledger = merge_into(state.ledger, delivery, f"{root}/ledger")
    old, new, batch = StagingView(state.ledger), StagingView(ledger), StagingView(delivery)
    # Stored, their size is known, so that few ids are sent to the stored rows instead of shuffling these.
    orders = spark.read.parquet(write_table(_touched_orders(old, batch), f"{root}/touched_orders"))
    payments = batch.payments.select("payment_id")

    def share(view: StagingView) -> DataFrame:
        return _totals(view.orders.join(orders, "order_id", "left_semi"), view.payments.join(orders, "order_id", "left_semi"),
                       view.customers, view.payments.join(payments, "payment_id", "left_semi"))

    totals = _added((1, state.totals), (-1, share(old)), (1, share(new)))
    totals = spark.read.parquet(write_table(totals, f"{root}/totals"))
    return Refreshed(ledger, totals, _tables(spark, totals, new.targets, root))


def _comparable(name: str, state: Refreshed) -> DataFrame:
    """A table as its key columns and one struct of its other values, averages in exact form."""
    table, keys = state.tables[name], KEYS[name]
    values = [F.col(c) for c in table.columns if c not in keys]
    if name == "revenue_anomalies":
        exact = kpis.baseline_parts(state.tables["daily_kpis"], BASELINE_ROWS).select(
            F.col("order_date").alias("_day"),
            F.when(F.col("_base_n") > 0, F.col("_base_sum") * F.expr(f"{COMMON_MULTIPLE} div _base_n")).alias("_average"))
        table = table.join(exact, F.col("order_date").eqNullSafe(F.col("_day")))
        values = [F.col(c) for c in ("net_revenue", "_average", "anomaly_type")]
    return table.select(*keys, F.struct(*values).alias("row"))


def changes(before: Refreshed, after: Refreshed) -> DataFrame:
    """Per table: its rows before and after, and how many were inserted, updated and deleted between the two."""
    def of(name: str) -> DataFrame:
        old = _comparable(name, before).select(*(F.col(c).alias(f"_{c}") for c in KEYS[name]), F.col("row").alias("_old"))
        new = _comparable(name, after)
        same_key = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEYS[name]))
        had, has = F.col("_old").isNotNull(), F.col("row").isNotNull()
        return old.join(new, same_key, "full").agg(
            F.count_if(had).alias("rows_before"), F.count_if(~had).alias("inserted"),
            F.count_if(had & has & (F.col("_old") != F.col("row"))).alias("updated"),
            F.count_if(~has).alias("deleted"), F.count_if(has).alias("rows_after")).select(F.lit(name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(of, KEYS))

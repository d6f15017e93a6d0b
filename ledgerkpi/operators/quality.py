"""Data-quality rules over current records.

Each rule returns ``(issue_type, issue_key)`` rows; issues are reported, they
never filter a metric. Ids are compared exactly as delivered. Anti joins are
written as ``left_anti`` so Spark plans them as anti joins (a null key never
matches, so it is reported).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkpi.functions.numeric import net_value

ORDER_STATUSES = ("completed", "pending", "cancelled")
PAYMENT_STATUSES = ("success", "failed", "pending")
CUSTOMER_PARTS = 16


def _issue(df: DataFrame, issue_type: str, key: str) -> DataFrame:
    return df.select(F.lit(issue_type).alias("issue_type"), F.col(key).alias("issue_key"))


def duplicate_order(order_rows: DataFrame) -> DataFrame:
    """Order ids on two or more rows of one batch: (issue_type, issue_key, batch_id).

    Counted with a partial aggregate, so a hot id is combined map-side.
    """
    dups = (order_rows.groupBy("batch_id", "order_id").count().where(F.col("count") > 1))
    return dups.select(F.lit("duplicate_order").alias("issue_type"),
                       F.col("order_id").alias("issue_key"), F.col("batch_id"))


def unknown_keys(rows: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Distinct non-null ``key`` values of ``rows`` that no parent row carries.

    Both sides are reduced to distinct ids first (partial aggregates), so a
    key holding many rows is one row here.
    """
    return (rows.where(F.col(key).isNotNull()).select(key).distinct()
            .join(parents.select(key).distinct(), key, "left_anti"))


def mark_unknown(orders: DataFrame, unknown: DataFrame) -> DataFrame:
    """Adds ``_unknown`` to each order: true if its customer id is among the ``unknown`` ones, else null.

    Each id is joined in ``CUSTOMER_PARTS`` parts. An order's part follows from
    its own id, so the orders of one customer are dealt to several tasks.
    """
    parts = unknown.withColumn("_unknown", F.lit(True)).withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(CUSTOMER_PARTS - 1))))
    dealt = orders.withColumn("_part", F.pmod(F.hash("order_id"), F.lit(CUSTOMER_PARTS)))
    return dealt.join(parts, ["customer_id", "_part"], "left").drop("_part")


def order_without_customer(orders: DataFrame, customer_rows: DataFrame) -> DataFrame:
    """Orders whose customer id equals no delivered customer id; a null id is reported.

    Only the unknown ids, usually few, are joined back to the orders, so the
    join can be broadcast at run time.
    """
    marked = mark_unknown(orders, unknown_keys(orders, customer_rows, "customer_id"))
    return _issue(marked.where(F.col("customer_id").isNull() | F.col("_unknown")), "order_without_customer", "order_id")


def order_without_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders, cancelled ones included, with no payment of any status."""
    paid = payments.select("order_id").distinct()
    return _issue(orders.join(paid, "order_id", "left_anti"), "order_without_payment",
                  "order_id")


def invalid_order_status(orders: DataFrame, allowed=ORDER_STATUSES) -> DataFrame:
    """Orders whose non-null status lies outside the allowed set."""
    bad = orders.where(F.col("status").isNotNull() & ~F.col("status").isin(*allowed))
    return _issue(bad, "invalid_order_status", "order_id")


def invalid_payment_status(payments: DataFrame, allowed=PAYMENT_STATUSES) -> DataFrame:
    """Payments whose non-null status lies outside the allowed set."""
    bad = payments.where(F.col("payment_status").isNotNull()
                         & ~F.col("payment_status").isin(*allowed))
    return _issue(bad, "invalid_payment_status", "payment_id")


def negative_order_value(orders: DataFrame) -> DataFrame:
    """Orders with a negative amount or a negative discount (a null hides neither)."""
    neg = (F.coalesce(F.col("order_amount") < 0, F.lit(False))
           | F.coalesce(F.col("discount_amount") < 0, F.lit(False)))
    return _issue(orders.where(neg), "negative_order_value", "order_id")


def _value_reasons() -> list[Column]:
    """The reasons that an order's own values give, in alphabetical order; null where a rule is kept."""
    status_bad = F.col("status").isNotNull() & ~F.col("status").isin(*ORDER_STATUSES)
    negative = (F.coalesce(F.col("order_amount") < 0, F.lit(False))
                | F.coalesce(F.col("discount_amount") < 0, F.lit(False)))
    return [F.when(status_bad, F.lit("invalid_order_status")), F.when(negative, F.lit("negative_order_value"))]


def with_reasons(orders: DataFrame, payments: DataFrame, customer_rows: DataFrame) -> DataFrame:
    """Adds ``reasons`` to each current order: the order rules it breaks, in alphabetical order.

    The customer side is reduced to the unknown customer ids (usually few, so
    the join can be broadcast at run time); the payment side to distinct order
    ids. Both join as flags, so each order stays one row.
    """
    unknown = unknown_keys(orders, customer_rows, "customer_id")
    paid = payments.select("order_id").distinct().withColumn("_has_payment", F.lit(True))
    flagged = mark_unknown(orders, unknown).join(paid, "order_id", "left")
    no_customer = F.col("customer_id").isNull() | F.col("_unknown").isNotNull()
    reasons = F.array_compact(F.array(
        *_value_reasons(), F.when(no_customer, F.lit("order_without_customer")),
        F.when(F.col("_has_payment").isNull(), F.lit("order_without_payment"))))
    return flagged.withColumn("reasons", reasons).drop("_unknown", "_has_payment")


def quality_issues(order_rows: DataFrame, payments: DataFrame, customer_rows: DataFrame) -> DataFrame:
    """The six staging rules stacked, duplicates kept; every table is read once.

    ``order_rows`` are all staged order rows, ``payments`` the current staged
    payments. Order rows are reduced per batch and then per order, which gives
    the batches that repeat an order together with its current version. Each
    payment says that its order is paid and, if its own status is invalid, that
    too; one full join brings these to the orders.
    """
    current = F.struct("line_no", "customer_id", F.array_compact(F.array(*_value_reasons())).alias("reasons"))
    per_batch = order_rows.groupBy("order_id", "batch_id").agg(F.count(F.lit(1)).alias("_rows"), F.max(current).alias("_last"))
    orders = per_batch.groupBy("order_id").agg(
        F.count_if(F.col("_rows") > 1).cast("int").alias("_repeats"), F.max(F.struct("batch_id", "_last"))["_last"].alias("_last")
    ).select("order_id", "_repeats", F.col("_last.customer_id").alias("customer_id"), F.col("_last.reasons").alias("_reasons"))
    known = customer_rows.select("customer_id").distinct().withColumn("_known", F.lit(True))
    orders = orders.join(known, "customer_id", "left").withColumn("_order", F.lit(True))

    invalid = F.col("payment_status").isNotNull() & ~F.col("payment_status").isin(*PAYMENT_STATUSES)
    marks = payments.select("order_id", F.explode(F.array_distinct(F.array(
        F.lit(None).cast("string"), F.when(invalid, F.col("payment_id"))))).alias("_payment"))
    marks = marks.distinct().withColumn("_mark", F.lit(True))

    def issue(issue_type: str, key: str) -> Column:
        return F.struct(F.lit(issue_type).alias("issue_type"), F.col(key).alias("issue_key"))

    of_order = F.concat(
        F.array_repeat(F.lit("duplicate_order"), F.col("_repeats")), F.col("_reasons"), F.array_compact(F.array(
            F.when(F.col("_known").isNull(), F.lit("order_without_customer")),
            F.when(F.col("_mark").isNull(), F.lit("order_without_payment")))))
    found = F.when(F.col("_payment").isNotNull(), F.array(issue("invalid_payment_status", "_payment"))).when(
        F.col("_order"), F.transform(of_order, lambda kind: F.struct(kind.alias("issue_type"), F.col("order_id").alias("issue_key"))))
    return orders.join(marks, "order_id", "full").select(F.inline(found))


def missing_dates(orders: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Calendar days between the first and last dated order that have no order.

    The bounds are a global partial aggregate; the day spine has one row per
    calendar day, so it is bounded by the calendar, not by the data.
    """
    dated = orders.where(F.col(date_col).isNotNull()).select(date_col)
    bounds = dated.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    spine = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias(date_col))
    return spine.join(dated.distinct(), date_col, "left_anti")


def payment_amount_mismatch(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments whose amount differs from their order's net value, each judged alone.

    No tolerance and no status filter: both halves of a split payment are
    reported. A null on either side is not.
    """
    nets = orders.select("order_id", net_value("order_amount", "discount_amount").alias("_net"))
    joined = payments.join(nets, "order_id", "inner")
    return joined.where(F.col("payment_amount") != F.col("_net")).select(
        F.lit("payment_amount_mismatch").alias("issue_type"),
        F.col("payment_id").alias("issue_key"), F.col("payment_date"))


def reconciliation_issues(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """The ledger's issue view: unpaid orders plus payment amount mismatches."""
    return (order_without_payment(orders, payments)
            .unionByName(payment_amount_mismatch(payments, orders).drop("payment_date")))


def quality_issues_dated(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Ledger issues with a date and an entity type.

    Unpaid orders are dated by their order day, mismatched payments by the
    payment's own day. An unparseable date gives a null ``issue_date``. One
    join finds both, so each table is shuffled once.
    """
    nets = orders.select("order_id", "order_date", net_value("order_amount", "discount_amount").alias("_net"))
    paid = payments.select("order_id", "payment_id", "payment_date", "payment_amount", F.lit(True).alias("_paid"))

    def issue(issue_type: str, date: str, entity_type: str, key: str) -> Column:
        return F.struct(F.lit(issue_type).alias("issue_type"), F.col(date).alias("issue_date"),
                        F.lit(entity_type).alias("entity_type"), F.col(key).alias("issue_key"))

    found = F.when(F.col("_paid").isNull(), issue("order_without_payment", "order_date", "order", "order_id")).when(
        F.col("payment_amount") != F.col("_net"), issue("payment_amount_mismatch", "payment_date", "payment", "payment_id"))
    return nets.join(paid, "order_id", "left").select(found.alias("_issue")).where("_issue IS NOT NULL").select("_issue.*")

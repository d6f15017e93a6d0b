"""The ledger's table rules, run as validation jobs over delivered rows.

Every rule returns rows of ``(table_name, rule, column_name, row_key,
batch_id, line_no)`` where ``row_key`` is the row's first column as delivered.
Row rules (not_null, check, type, width) look at one row at a time and are
computed in a single pass per feed: each row builds the array of its failures
and ``explode`` emits one row per failure. Reference and key rules aggregate
the parent or key side first, so every join is against one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkpi.functions.parsing import (
    blank_to_null,
    is_blank,
    parse_date,
    parse_int,
    parse_money,
    parse_rate,
)
from ledgerkpi.operators.quality import ORDER_STATUSES, PAYMENT_STATUSES
from ledgerkpi.sources.feeds import ORDERS, PAYMENTS, FeedSpec, Feeds

VIOLATION_COLUMNS = ("table_name", "rule", "column_name", "row_key", "batch_id", "line_no")

# Declared value type of each typed column, as its parser.
TYPED_COLUMNS = {
    "customers": {"signup_date": parse_date},
    "orders": {"order_date": parse_date, "quantity": parse_int,
               "order_amount": parse_money, "discount_amount": parse_money},
    "payments": {"payment_date": parse_date, "payment_amount": parse_money},
    "targets": {"metric_date": parse_date, "target_revenue": parse_money,
                "target_payment_success_rate": parse_rate, "target_order_count": parse_int},
}

# Column widths in characters of the delivered text.
WIDTHS = {
    "customers": {"customer_id": 20, "region": 50, "segment": 30},
    "orders": {"order_id": 20, "customer_id": 20, "product_category": 30, "status": 20},
    "payments": {"payment_id": 20, "order_id": 20, "payment_method": 30, "payment_status": 20},
    "targets": {},
}


def _value_checks(table: str) -> dict[str, Column]:
    """Value checks by column; a null result (null or unparseable value) passes."""
    if table == "orders":
        return {"quantity": parse_int("quantity") > 0,
                "order_amount": parse_money("order_amount") >= 0,
                "discount_amount": parse_money("discount_amount") >= 0,
                "status": blank_to_null("status").isin(*ORDER_STATUSES)}
    if table == "payments":
        return {"payment_status": blank_to_null("payment_status").isin(*PAYMENT_STATUSES),
                "payment_amount": parse_money("payment_amount") >= 0}
    if table == "targets":
        return {"target_revenue": parse_money("target_revenue") >= 0,
                "target_payment_success_rate":
                    parse_rate("target_payment_success_rate").between(0, 1),
                "target_order_count": parse_int("target_order_count") >= 0}
    return {}


def _explode_failures(df: DataFrame, spec: FeedSpec, failures: list[Column]) -> DataFrame:
    """One output row per (row, failure); each failure is a struct(rule, column_name)."""
    schema = "table_name string, rule string, column_name string, row_key string, " \
             "batch_id bigint, line_no bigint"
    if not failures:
        return df.sparkSession.createDataFrame([], schema)
    found = F.array_compact(F.array(*failures))
    # Arrays with a lambda are evaluated without generated code, so only rows with a failure get there.
    exploded = df.where(F.coalesce(*failures).isNotNull()).select(
        F.col(spec.key).alias("row_key"), "batch_id", "line_no", F.explode(found).alias("_f"))
    return exploded.select(F.lit(spec.table).alias("table_name"), F.col("_f.rule").alias("rule"),
                           F.col("_f.column_name").alias("column_name"), "row_key",
                           "batch_id", "line_no")


def _failure(cond: Column, rule: str, column: str) -> Column:
    return F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))


def _null_failures(spec: FeedSpec) -> list[Column]:
    return [_failure(F.col(c).isNull() | is_blank(c), "not_null", c) for c in spec.columns]


def _check_failures(spec: FeedSpec) -> list[Column]:
    return [_failure(~cond, "check", c) for c, cond in _value_checks(spec.table).items()]


def _type_failures(spec: FeedSpec) -> list[Column]:
    fails = []
    for c in spec.columns:
        present = F.col(c).isNotNull() & ~is_blank(c)
        parser = TYPED_COLUMNS[spec.table].get(c)
        if parser is not None:
            fails.append(_failure(present & parser(c).isNull(), "type", c))
        width = WIDTHS[spec.table].get(c)
        if width is not None:
            fails.append(_failure(present & (F.length(c) > width), "width", c))
    return fails


def _value_failures(spec: FeedSpec) -> list[Column]:
    return _null_failures(spec) + _check_failures(spec) + _type_failures(spec)


def value_failures(spec: FeedSpec) -> Column:
    """Everything a row's own values break, as an array of struct(rule, column_name)."""
    return F.array_compact(F.array(*_value_failures(spec)))


def breaks_value_rule(spec: FeedSpec) -> Column:
    """Whether a row has any of the ``value_failures``; much cheaper than these."""
    return F.coalesce(*_value_failures(spec)).isNotNull()


def feed_null_violations(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows with a null or blank value in a required column (all delivered columns)."""
    return _explode_failures(df, spec, _null_failures(spec))


def feed_check_violations(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rows breaking a value check under ledger typing (exact label sets)."""
    return _explode_failures(df, spec, _check_failures(spec))


def feed_type_violations(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Non-blank values that do not parse to their type or exceed their width."""
    return _explode_failures(df, spec, _type_failures(spec))


def feed_value_violations(feeds: Feeds) -> DataFrame:
    """Every null, check, type and width violation, each feed read once."""
    return _union([_explode_failures(df, spec, _value_failures(spec))
                   for spec, df in feeds.by_spec()])


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def null_violations(feeds: Feeds) -> DataFrame:
    return _union([feed_null_violations(df, spec) for spec, df in feeds.by_spec()])


def check_violations(feeds: Feeds) -> DataFrame:
    return _union([feed_check_violations(df, spec) for spec, df in feeds.by_spec()])


def type_violations(feeds: Feeds) -> DataFrame:
    return _union([feed_type_violations(df, spec) for spec, df in feeds.by_spec()])


def _fk(child: DataFrame, child_spec: FeedSpec, parent: DataFrame, column: str,
        parent_key: str, within_batch: bool) -> DataFrame:
    """Child rows whose non-null reference names no parent.

    With ``within_batch`` the parent must have arrived in a batch at most the
    child row's batch; otherwise any parent row counts. References are judged
    once per distinct ``(id, batch)`` pair against one first-batch row per
    parent id; child rows are then matched back on the pair, so an id holding
    many rows is spread over its batches instead of one join key.
    """
    first = parent.groupBy(F.col(parent_key).alias(column)).agg(
        F.min("batch_id").alias("_first_batch"))
    refs = child.where(F.col(column).isNotNull())
    pairs = refs.select(column, "batch_id").distinct()
    judged = pairs.join(first, column, "left")
    missing = F.col("_first_batch").isNull()
    if within_batch:
        missing = missing | (F.col("_first_batch") > F.col("batch_id"))
    bad = judged.where(missing).select(column, "batch_id")
    return refs.join(bad, [column, "batch_id"], "left_semi").select(
        F.lit(child_spec.table).alias("table_name"), F.lit("foreign_key").alias("rule"),
        F.lit(column).alias("column_name"), F.col(child_spec.key).alias("row_key"),
        "batch_id", "line_no")


def reference_violations(feeds: Feeds, within_batch: bool = True) -> DataFrame:
    """Orders naming an unknown customer and payments naming an unknown order."""
    return (_fk(feeds.orders, ORDERS, feeds.customers, "customer_id", "customer_id", within_batch)
            .unionByName(_fk(feeds.payments, PAYMENTS, feeds.orders, "order_id", "order_id",
                             within_batch)))


def key_violations(feeds: Feeds) -> DataFrame:
    """Keys carrying two or more distinct rows in a feed taken as a plain table.

    Rows equal in ``(batch_id, line_no)`` are copies, so a key has two distinct
    rows exactly when its batch ids or its line numbers are not all equal;
    min/max per key is a fixed-width partial aggregate, safe for hot keys.
    """
    frames = []
    for spec, df in feeds.by_spec():
        agg = df.groupBy(spec.key).agg(
            F.min("batch_id").alias("b0"), F.max("batch_id").alias("b1"),
            F.min("line_no").alias("l0"), F.max("line_no").alias("l1"))
        bad = agg.where((F.col("b0") != F.col("b1")) | (F.col("l0") != F.col("l1")))
        frames.append(bad.select(
            F.lit(spec.table).alias("table_name"), F.lit("unique_key").alias("rule"),
            F.lit(spec.key).alias("column_name"), F.col(spec.key).alias("row_key"),
            F.lit(None).cast("bigint").alias("batch_id"),
            F.lit(None).cast("bigint").alias("line_no")))
    return _union(frames)


def row_violations(feeds: Feeds, within_batch: bool = True) -> DataFrame:
    """All row-level violations: not_null, foreign_key, check, type and width."""
    return feed_value_violations(feeds).unionByName(reference_violations(feeds, within_batch))


def validate_batch(feeds: Feeds, batch_id) -> DataFrame:
    """Violation counts of one batch; an empty result means it may be loaded.

    Row rules run on the batch's rows; references resolve against rows of
    batches up to and including it. Several rows with one key inside the
    batch are not a violation (the last one wins on upsert).
    """
    rows = row_violations(feeds.up_to(batch_id)).where(F.col("batch_id") == batch_id)
    return rows.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))


def validate_delivery(feeds: Feeds) -> DataFrame:
    """Violation counts of a whole delivery, references resolving anywhere in it."""
    rows = row_violations(feeds, within_batch=False)
    return rows.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))


def validate_onto(delivery: Feeds, stored: Feeds) -> DataFrame:
    """Violation counts of a delivery about to be merged into a stored ledger.

    References resolve in the stored tables and in the delivery itself; stored
    rows aren't judged again.
    """
    customers = stored.customers.select("customer_id", "batch_id").unionByName(
        delivery.customers.select("customer_id", "batch_id"))
    orders = stored.orders.select("order_id", "batch_id").unionByName(delivery.orders.select("order_id", "batch_id"))
    rows = _union([feed_value_violations(delivery),
                   _fk(delivery.orders, ORDERS, customers, "customer_id", "customer_id", False),
                   _fk(delivery.payments, PAYMENTS, orders, "order_id", "order_id", False)])
    return rows.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))


def feed_validation_report(feeds: Feeds) -> DataFrame:
    """Violation counts of every batch at once: (batch_id, table_name, rule, violations)."""
    rows = row_violations(feeds)
    return rows.groupBy("batch_id", "table_name", "rule").agg(
        F.count(F.lit(1)).alias("violations"))


REVIEW_REQUIRED = ("issue_key", "severity", "reviewer", "decision", "reviewed_at")
REVIEW_WIDTHS = {"issue_key": 20, "severity": 20, "reviewer": 100, "decision": 30}
SEVERITIES = ("low", "medium", "high")


def review_validation(reviews: DataFrame) -> DataFrame:
    """Review rows breaking the review table's rules: (review_id, rule, column_name)."""
    fails = []
    for c in REVIEW_REQUIRED:
        missing = F.col(c).isNull()
        if c != "reviewed_at":
            missing = missing | is_blank(c)
        fails.append(_failure(missing, "not_null", c))
    fails.append(_failure(~F.col("severity").isin(*SEVERITIES), "check", "severity"))
    for c, width in REVIEW_WIDTHS.items():
        fails.append(_failure(F.length(c) > width, "width", c))
    exploded = reviews.select("review_id", F.explode(F.array_compact(F.array(*fails))).alias("_f"))
    return exploded.select("review_id", F.col("_f.rule").alias("rule"),
                           F.col("_f.column_name").alias("column_name"))

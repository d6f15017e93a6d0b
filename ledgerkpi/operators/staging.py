"""Typing of delivered feed rows, in two flavours.

* Staging typing (``stage_*``) casts ids, dates, numbers and money and
  normalises labels: trimmed and lower-cased, so case and surrounding spaces
  never matter.
* Ledger typing (``conform_*``) casts the same columns but keeps labels exactly
  as delivered; only blank text becomes null. The ledger's value checks then
  refuse ``Completed`` or `` pending``.

Ids are never trimmed or lower-cased in either flavour. Both keep one row per
delivered row, repeated lines included, and carry ``batch_id`` and
``line_no`` unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerkpi.functions.parsing import (
    blank_to_null,
    normalise_label,
    parse_date,
    parse_int,
    parse_money,
    parse_rate,
)

_DELIVERY = ("batch_id", "line_no")


def _label(name: str, normalise: bool):
    return (normalise_label(name) if normalise else blank_to_null(name)).alias(name)


def _customers(raw: DataFrame, normalise: bool) -> DataFrame:
    return raw.select(
        "customer_id",
        _label("region", normalise),
        _label("segment", normalise),
        parse_date("signup_date").alias("signup_date"),
        *_DELIVERY,
    )


def _orders(raw: DataFrame, normalise: bool) -> DataFrame:
    return raw.select(
        "order_id",
        "customer_id",
        parse_date("order_date").alias("order_date"),
        _label("product_category", normalise),
        parse_int("quantity").alias("quantity"),
        parse_money("order_amount").alias("order_amount"),
        parse_money("discount_amount").alias("discount_amount"),
        _label("status", normalise),
        *_DELIVERY,
    )


def _payments(raw: DataFrame, normalise: bool) -> DataFrame:
    return raw.select(
        "payment_id",
        "order_id",
        parse_date("payment_date").alias("payment_date"),
        _label("payment_method", normalise),
        _label("payment_status", normalise),
        parse_money("payment_amount").alias("payment_amount"),
        *_DELIVERY,
    )


def _targets(raw: DataFrame) -> DataFrame:
    return raw.select(
        parse_date("metric_date").alias("metric_date"),
        parse_money("target_revenue").alias("target_revenue"),
        parse_rate("target_payment_success_rate").alias("target_payment_success_rate"),
        parse_int("target_order_count").alias("target_order_count"),
        *_DELIVERY,
    )


def stage_customers(raw: DataFrame) -> DataFrame:
    """Customer rows with a typed signup date and normalised region and segment."""
    return _customers(raw, True)


def stage_orders(raw: DataFrame) -> DataFrame:
    """Order rows with typed date, quantity and money; normalised category and status."""
    return _orders(raw, True)


def stage_payments(raw: DataFrame) -> DataFrame:
    """Payment rows with typed date and amount (float noise rounded to cents);
    normalised method and status."""
    return _payments(raw, True)


def stage_targets(raw: DataFrame) -> DataFrame:
    """Target rows with typed date, revenue, rate and order count."""
    return _targets(raw)


def conform_customers(raw: DataFrame) -> DataFrame:
    """Ledger typing of customer rows: labels as delivered."""
    return _customers(raw, False)


def conform_orders(raw: DataFrame) -> DataFrame:
    """Ledger typing of order rows: labels as delivered, a null discount stays null."""
    return _orders(raw, False)


def conform_payments(raw: DataFrame) -> DataFrame:
    """Ledger typing of payment rows: labels as delivered."""
    return _payments(raw, False)


def conform_targets(raw: DataFrame) -> DataFrame:
    """Ledger typing of target rows (they carry no labels)."""
    return _targets(raw)


def conform(raw: DataFrame, table: str) -> DataFrame:
    """Ledger typing by ledger table name: customers, orders, payments or targets."""
    return {"customers": conform_customers, "orders": conform_orders,
            "payments": conform_payments, "targets": conform_targets}[table](raw)

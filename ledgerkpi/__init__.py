"""Finance-controls analytics on Spark.

Raw customer, order, payment and daily-target feeds arrive as text in daily
load batches. This package stages and types them, keeps the current version of
every record, validates deliveries against the ledger's table rules, reconciles
payments with orders, computes daily revenue and payment-success KPIs, compares
them with targets, flags revenue anomalies, breaks revenue down by region and
product, and produces severity-graded findings with an audit trail.

Every operator is a function from DataFrames to a DataFrame, built from
built-in Column expressions so that Catalyst plans it and whole-stage codegen
runs it. Only ``ledgerkpi.sources`` and ``ledgerkpi.plans`` touch storage.
"""

__version__ = "0.1.0"

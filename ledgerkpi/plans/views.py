"""Current-state views of the feeds, shared by the queries.

* :class:`StagingView`: staging typing (normalised labels), current record per
  key (greatest ``(batch_id, line_no)``).
* :class:`LedgerView`: ledger typing (labels as delivered), current record per
  key.

Views are lazy DataFrames; Catalyst inlines them into each query and prunes
the columns a query does not read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from ledgerkpi.operators import staging
from ledgerkpi.operators.kpis import current_targets
from ledgerkpi.operators.versions import latest_per_key
from ledgerkpi.sources.feeds import Feeds


@dataclass
class StagingView:
    feeds: Feeds

    @cached_property
    def order_rows(self) -> DataFrame:
        return staging.stage_orders(self.feeds.orders)

    @cached_property
    def payment_rows(self) -> DataFrame:
        return staging.stage_payments(self.feeds.payments)

    @cached_property
    def customer_rows(self) -> DataFrame:
        return staging.stage_customers(self.feeds.customers)

    @cached_property
    def target_rows(self) -> DataFrame:
        return staging.stage_targets(self.feeds.targets)

    @cached_property
    def orders(self) -> DataFrame:
        return latest_per_key(self.order_rows, "order_id")

    @cached_property
    def payments(self) -> DataFrame:
        return latest_per_key(self.payment_rows, "payment_id")

    @cached_property
    def customers(self) -> DataFrame:
        return latest_per_key(self.customer_rows, "customer_id")

    @cached_property
    def targets(self) -> DataFrame:
        """One current target per parsed target day."""
        return current_targets(self.target_rows)


@dataclass
class LedgerView:
    feeds: Feeds
    #: The feeds are ledger tables, which hold only the current record of each key.
    stored: bool = False

    @cached_property
    def orders(self) -> DataFrame:
        rows = staging.conform_orders(self.feeds.orders)
        return rows if self.stored else latest_per_key(rows, "order_id")

    @cached_property
    def payments(self) -> DataFrame:
        rows = staging.conform_payments(self.feeds.payments)
        return rows if self.stored else latest_per_key(rows, "payment_id")

    @cached_property
    def customers(self) -> DataFrame:
        return latest_per_key(staging.conform_customers(self.feeds.customers), "customer_id")

    @cached_property
    def targets(self) -> DataFrame:
        """Current row per delivered target day, then one per parsed day."""
        keyed = latest_per_key(self.feeds.targets, "metric_date")
        return current_targets(staging.conform_targets(keyed))

"""Exact decimal arithmetic for KPIs.

Rates are rounded half-up from exact integer counts, never from a double, so
a ratio such as 23/160 always gives 14.38 whatever the row count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY38 = "decimal(38,2)"
PERCENT = "decimal(5,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money38(c: Column | str) -> Column:
    """Widen a money expression to decimal(38,2), the type of aggregates."""
    return _col(c).cast(MONEY38)


def net_value(amount: Column | str, discount: Column | str) -> Column:
    """Amount less discount, decimal(13,2); null when either part is null."""
    return _col(amount) - _col(discount)


def percent_half_up(hits: Column | str, total: Column | str) -> Column:
    """``100 * hits / total`` rounded half-up to 2 places, as decimal(5,2).

    Computed in integers: the rate in hundredths of a percent is
    ``floor((20000 * hits + total) / (2 * total))``. The floor is taken by
    subtracting the remainder first, so the decimal division is exact.
    Null when ``total`` is 0 or null.
    """
    hits, total = _col(hits).cast("long"), _col(total).cast("long")
    numerator = hits * F.lit(20000) + total
    denominator = total * F.lit(2)
    exact = numerator - F.pmod(numerator, denominator)
    hundredths = exact.cast("decimal(38,0)") / denominator.cast("decimal(38,0)")
    return F.when(total > 0, (hundredths / F.lit(100)).cast(PERCENT))

"""Column expressions shared by the operators: parsing and exact arithmetic."""

from ledgerkpi.functions.numeric import money38, net_value, percent_half_up
from ledgerkpi.functions.parsing import (
    blank_to_null,
    is_blank,
    normalise_label,
    parse_date,
    parse_int,
    parse_money,
    parse_rate,
)

__all__ = [
    "blank_to_null", "is_blank", "normalise_label", "parse_date", "parse_int",
    "parse_money", "parse_rate", "money38", "net_value", "percent_half_up",
]

"""Column expressions shared by the operators: text tests, parsing and money."""

from ledgerline.functions.money import net_amount, ratio, round_money
from ledgerline.functions.parse import (
    blank,
    invalid_date,
    parse_date,
    to_decimal,
    to_whole,
)
from ledgerline.functions.text import fold, label_key

__all__ = [
    "blank",
    "fold",
    "invalid_date",
    "label_key",
    "net_amount",
    "parse_date",
    "ratio",
    "round_money",
    "to_decimal",
    "to_whole",
]

"""Column expressions shared by the operators."""

from salesweek.functions.keys import coded_key, normalize_text, spec_key, year_label
from salesweek.functions.measures import (
    amount,
    amount_is_bad,
    amount_strict,
    trim_ws,
    units,
    units_is_bad,
    units_strict,
)

__all__ = [
    "amount",
    "amount_is_bad",
    "amount_strict",
    "coded_key",
    "normalize_text",
    "spec_key",
    "trim_ws",
    "units",
    "units_is_bad",
    "units_strict",
    "year_label",
]

"""Column expressions shared by the operators (all JVM-side built-ins)."""

from spendwise.functions.columns import (
    arrival_order,
    comma_items,
    hhmm_minutes,
    ieee_ratio,
    is_integer_text,
    money,
    ratio,
    ratio_or_zero,
    yyyymmdd_date,
)

__all__ = [
    "arrival_order",
    "comma_items",
    "hhmm_minutes",
    "ieee_ratio",
    "is_integer_text",
    "money",
    "ratio",
    "ratio_or_zero",
    "yyyymmdd_date",
]

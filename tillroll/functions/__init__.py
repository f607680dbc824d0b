"""Column expressions built only from Spark's built-in functions."""

from tillroll.functions.money import half_away_ratio, money_sum, round_cents_half_even, to_money
from tillroll.functions.parse import parse_day_first, parse_decimal, parse_int
from tillroll.functions.text import (
    MISSING_TOKENS,
    is_missing,
    normalize_name,
    null_if_missing,
    standardize_label,
    strip_space,
    title_case,
)

__all__ = [
    "MISSING_TOKENS",
    "half_away_ratio",
    "is_missing",
    "money_sum",
    "normalize_name",
    "null_if_missing",
    "parse_day_first",
    "parse_decimal",
    "parse_int",
    "round_cents_half_even",
    "standardize_label",
    "strip_space",
    "title_case",
    "to_money",
]

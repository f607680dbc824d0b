"""Money rules: binary half-to-even cents for order lines, exact half-away ratios for reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import MONEY_SQL

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_cents_half_even(x: Column | str) -> Column:
    """Round a double to cents the way binary floating point does.

    The product ``x * 100`` is formed in double precision, rounded to the
    nearest integer with ties to even, then divided by 100, so ``1.015`` gives
    1.01 and ``0.125`` gives 0.12.
    """
    return F.rint(_col(x) * 100) / 100


def to_money(x: Column | str) -> Column:
    """A double already at cents as ``decimal(18,2)``; null when out of range."""
    return _col(x).try_cast(MONEY_SQL)


def money_sum(x: Column | str) -> Column:
    """Exact sum of a money column, skipping nulls."""
    return F.sum(to_money(x))


def half_away_ratio(numer: Column, denom: Column, mult: int = 1) -> Column:
    """``mult * numer / denom`` rounded half away from zero to two decimals.

    Computed exactly on integers so no intermediate rounding can move a tie:
    ``numer`` and ``denom`` must be integral (counts, or money already scaled
    to cents). With ``R = round(100 * mult * n / d)``,
    ``|R| = (200*mult*|n| + |d|) div (2*|d|)`` and the sign is that of ``n/d``.
    Null when ``denom`` is 0 or null. Returns ``decimal(18,2)``.
    """
    n = numer.cast(_WIDE)
    d = denom.cast(_WIDE)
    top = F.abs(n) * F.lit(200 * mult).cast(_WIDE) + F.abs(d)
    bottom = F.abs(d) * F.lit(2).cast(_WIDE)
    magnitude = ((top - top % bottom) / bottom).cast(_WIDE)
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    return F.when(d != 0, (signed / F.lit(100)).cast(MONEY_SQL))


def cents(x: Column) -> Column:
    """A two-decimal money value as an integral count of cents."""
    return (x * 100).cast(_WIDE)


def millionths(x: Column) -> Column:
    """A sum with up to six decimals as an integral count of millionths."""
    return (x * 1_000_000).cast(_WIDE)


def round_half_away(x: Column, scale: int = 2) -> Column:
    """Round a decimal half away from zero and return ``decimal(18,2)``."""
    return F.round(x, scale).cast(MONEY_SQL)

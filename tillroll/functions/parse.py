"""Strict parsers for delivered text: day-first dates, decimal literals and integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days and months of one or two digits. Numbers that no calendar has are ruled out here, as a date
# that fails to parse costs many times as much as one that is not tried.
_DAY, _MONTH = "(0?[1-9]|[12][0-9]|3[01])", "(0?[1-9]|1[0-2])"
# The whole text must be day/month/year, or month/day/year, with a 4-digit year.
_SHAPES = {"d/M/yyyy": rf"^{_DAY}/{_MONTH}/[0-9]{{4}}\z", "M/d/yyyy": rf"^{_MONTH}/{_DAY}/[0-9]{{4}}\z"}
# A plain decimal literal: optional sign, digits, optional fraction, optional exponent.
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# An integer literal: optional sign and digits.
_INTEGER = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c: Column | str, fmt: str = "d/M/yyyy") -> Column:
    """Date read day first; null for anything that is not a real calendar date.

    ``8/11/2024`` and ``08/11/2024`` are 8 November 2024; ISO text, two-digit
    years, surrounding spaces, ``31/4/2024`` and the year 0 give null.
    """
    c = _col(c)
    shaped = c.rlike(_SHAPES[fmt]) & ~c.endswith("/0000")
    return F.when(shaped, F.try_to_date(c, fmt))


def parse_decimal(c: Column | str) -> Column:
    """The double nearest a plain decimal literal, else null (no separators or symbols)."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))


def parse_int(c: Column | str) -> Column:
    """An int for an optionally signed digit string within int range, else null."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER), c.try_cast("int"))


def parse_month_first(c: Column | str) -> Column:
    """As :func:`parse_day_first`, with the month in front of the day."""
    return parse_day_first(c, "M/d/yyyy")


def parse_year_first(c: Column | str) -> Column:
    """Date of four, two and two digits, as ``2024-11-08``."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])\z") & ~c.startswith("0000"), F.try_to_date(c, "yyyy-MM-dd"))


def parse_short_year(c: Column | str) -> Column:
    """Date read day first with a year of two digits, in this century."""
    c = _col(c)
    long = F.regexp_replace(c, r"([0-9]{2})\z", "20$1")
    return F.when(c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z"), parse_day_first(long))

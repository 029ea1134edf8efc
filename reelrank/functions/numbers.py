"""Number grammars of the dumps and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Signed decimal as the literal reading accepts it: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.
LOOSE_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Signed integer as the literal reading accepts it.
LOOSE_INTEGER = r"^[+-]?[0-9]+$"
# Signed decimal as the clean reading accepts it: no exponent, no spaces.
STRICT_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$"
# Vote counts in the clean reading: digits only.
DIGITS = r"^[0-9]+$"
INT_MAX = 2147483647


def matches(value: Column, pattern: str) -> Column:
    return F.coalesce(value.rlike(pattern), F.lit(False))


def parse_loose_double(value: Column) -> Column:
    """Trimmed text as a double when it is a signed decimal, else NULL."""
    t = F.trim(value)
    return F.when(matches(t, LOOSE_DECIMAL), t.try_cast("double"))


def parse_loose_int(value: Column) -> Column:
    """Trimmed text as a 32-bit integer when it is a signed integer in range, else NULL."""
    t = F.trim(value)
    return F.when(matches(t, LOOSE_INTEGER), t.try_cast("int"))


def is_strict_decimal(value: Column) -> Column:
    return matches(value, STRICT_DECIMAL)


def is_vote_count(value: Column) -> Column:
    """Digits only and at most 2,147,483,647."""
    return matches(value, DIGITS) & F.coalesce(value.try_cast("int").isNotNull(), F.lit(False))


def round_half_even(value: Column, scale: int = 2) -> Column:
    return F.bround(value, scale)


def four_digit_year(value: Column) -> Column:
    """The year as an int when the text is exactly four digits, else NULL."""
    return F.when(matches(value, r"^[0-9]{4}$"), value.try_cast("int"))

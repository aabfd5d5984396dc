"""Column expressions for strict parsing of text fields.

Every check is a built-in expression, so parsing stays inside whole-stage
code generation.  Regular expressions end in ``\\z`` (end of input) rather
than ``$``, because Java's ``$`` also matches before a final line terminator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unsigned decimal integer: ASCII digits only.
UNSIGNED_DIGITS = r"^[0-9]+\z"
# Signed decimal integer: optional '-' then ASCII digits.
SIGNED_DIGITS = r"^-?[0-9]+\z"
# Finite decimal number: sign, digits, optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def strip_one_cr(c: Column) -> Column:
    """Remove one trailing carriage return, if present."""
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def split_keep_empty(c: Column, sep: str) -> Column:
    """Split at a literal one-character separator, keeping every empty field."""
    return F.split(c, _regex_literal(sep), -1)


def split_drop_trailing_empty(c: Column, sep: str) -> Column:
    """Split at a literal one-character separator, dropping empty fields at the end.

    Empty fields elsewhere stay fields (the usual Java ``String.split`` rule).
    """
    lit_sep = _regex_literal(sep)
    trimmed = F.regexp_replace(c, f"(?:{lit_sep})+\\z", "")
    return F.split(trimmed, lit_sep, -1)


def is_unsigned_long(c: Column) -> Column:
    """ASCII digits only, with a value that fits a signed 64-bit integer."""
    return c.rlike(UNSIGNED_DIGITS) & c.try_cast("bigint").isNotNull()


def is_signed_int(c: Column) -> Column:
    """Optional '-' and ASCII digits, with a value that fits 32 bits."""
    return c.rlike(SIGNED_DIGITS) & c.try_cast("int").isNotNull()


def is_signed_long(c: Column) -> Column:
    """Optional '-' and ASCII digits, with a value that fits 64 bits."""
    return c.rlike(SIGNED_DIGITS) & c.try_cast("bigint").isNotNull()


def is_finite_decimal(c: Column) -> Column:
    """A decimal number in plain or exponent notation whose double is finite."""
    d = c.try_cast("double")
    return c.rlike(DECIMAL_NUMBER) & d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def all_match(arr: Column, pred) -> Column:
    """True when ``pred`` holds for every element of the array."""
    return F.forall(arr, pred)


def _regex_literal(sep: str) -> str:
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    return "\\" + sep if sep in r".^$|?*+()[]{}\\" else sep

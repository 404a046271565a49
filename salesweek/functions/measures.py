"""Typing of the text measures.

Amounts and units arrive as text.  A readable number is, after removing
surrounding white space: an optional sign, digits, an optional fraction
and an optional exponent (``-12.50``, ``+3``, ``1e1``).  Anything else --
empty text, ``N/A``, ``NaN``, ``12,50``, ``1.2.3``, ``two`` -- is
unreadable.

* Amounts are rounded half up to cents: ``decimal(18,2)``.
* Units are truncated toward zero to ``int``: ``5.7`` gives 5, ``1e1`` 10.

The lenient forms return null for unreadable text; the strict forms raise
an error at run time.  All are JVM expressions (regex match and casts), so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number: optional sign, digits, optional fraction, optional exponent,
# with optional white space around it.
NUMBER_PATTERN = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"

# Leading or trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

AMOUNT_TYPE = "decimal(18,2)"
# Units are parsed at a wide scale before truncation so that rounding of the
# parse never carries into the integer part (4.9999... stays 4).
_UNITS_PARSE_TYPE = "decimal(38,27)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def is_number(c) -> Column:
    """True when the text, white space aside, reads as a number; null for null input."""
    return _col(c).rlike(NUMBER_PATTERN)


# Spark's cast from text to a number ignores surrounding white space, so the
# text is cast as delivered once the pattern has accepted it.

def amount(c) -> Column:
    """Lenient amount: decimal(18,2) rounded half up, null when unreadable."""
    col = _col(c)
    return F.when(col.rlike(NUMBER_PATTERN), col.try_cast(AMOUNT_TYPE))


def _units_decimal(c) -> Column:
    col = _col(c)
    return F.when(col.rlike(NUMBER_PATTERN), col.try_cast(_UNITS_PARSE_TYPE))


def units(c) -> Column:
    """Lenient units: int truncated toward zero, null when unreadable or too large.

    Plain whole numbers (nearly every row) take a direct int cast; only
    fractions and exponents go through the wide decimal parse.
    """
    col = _col(c)
    return F.when(col.rlike(NUMBER_PATTERN),
                  F.coalesce(col.try_cast("int"), col.try_cast(_UNITS_PARSE_TYPE).try_cast("int")))


def amount_is_bad(c) -> Column:
    """True for non-null text that is no number, or one too large for an amount (empty text is bad)."""
    col = _col(c)
    return col.isNotNull() & amount(col).isNull()


def units_is_bad(c) -> Column:
    """True for non-null text that is not a whole number in int range."""
    col = _col(c)
    d = col.try_cast(_UNITS_PARSE_TYPE)
    whole = col.rlike(NUMBER_PATTERN) & (
        col.try_cast("int").isNotNull()
        | (d.isNotNull() & (d == F.floor(d)) & d.try_cast("int").isNotNull()))
    return col.isNotNull() & ~F.coalesce(whole, F.lit(False))


def amount_strict(c, name: str = "netSales") -> Column:
    """Strict amount: raises on the first non-null text that is not a number."""
    col = _col(c)
    return F.when(
        amount_is_bad(col),
        F.raise_error(F.concat(F.lit(f"unreadable {name}: '"), col, F.lit("'"))),
    ).otherwise(amount(col))


def units_strict(c, name: str = "salesUnits") -> Column:
    """Strict units: raises on the first non-null text that is not a whole number."""
    col = _col(c)
    return F.when(
        units_is_bad(col),
        F.raise_error(F.concat(F.lit(f"unreadable {name}: '"), col, F.lit("'"))),
    ).otherwise(units(col))

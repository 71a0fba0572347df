"""Parsing of numeric values stored as strings."""

from __future__ import annotations

from smeltery.functions.sql_text import literal

_MANTISSA_PATTERN = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_ORDINARY_NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?+\d{1,2})?+\s*+\z"
_SCIENTIFIC_NUMBER_PATTERN = _MANTISSA_PATTERN + r"[eE][+-]?+\d++\s*+\z"


def decimal_sql(expr: str, decimal_type: str) -> str:
    """Build SQL that casts a string or number to ``decimal_type``, rounding half up.

    A numeric string consists of digits with an optional sign, decimal point, exponent and surrounding
    whitespace. Any other string, or a value that overflows the type, yields null. Extreme exponents are cast
    to double first, because ``try_cast('1e-999999999' AS decimal)`` fails the task instead of returning 0.
    """
    text = f"cast({expr} AS string)"
    return f"""coalesce(
        if({text} RLIKE {literal(_ORDINARY_NUMBER_PATTERN)}, try_cast({text} AS {decimal_type}), NULL),
        if({text} RLIKE {literal(_SCIENTIFIC_NUMBER_PATTERN)}, try_cast(double({text}) AS {decimal_type}), NULL))"""

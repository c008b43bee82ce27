"""Strict parsers for raw feed strings. Invalid values become null instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, make_valid_utf8, replace, translate, when

# Spark's built-in cast would also accept "NaN", "inf", "1d" and hexadecimal floats.
_MANTISSA = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_NUMBER_PATTERN = _MANTISSA + r"(?:[eE][+-]?+[0-9]++)?+ *+\z"
# Exact arithmetic on an exponent in the millions would stall the task, and no such number fits in 64 bits.
_BOUNDED_EXPONENT_PATTERN = _MANTISSA + r"(?:[eE][+-]?+0*[0-9]{1,4})? *+\z"
_DIGITS_PATTERN = r"\A[0-9]++\z"

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_ESCAPE = "\x01"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < math.inf, value)


def number(text: Column) -> Column:
    """Parse a finite number such as ``00023``, ``+12`` or ``1.5e1`` as a double, allowing surrounding spaces."""
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_coordinate(value: Column) -> Column:
    """Parse a number with a comma or point as the decimal separator. Also accepts numeric columns."""
    return number(translate(value.cast("string"), ",", "."))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an integral value that fits in ``data_type``; for example, ``103.0`` becomes 103.

    Anything other than plain digits is cast via decimal, because a double would corrupt ids above 2**53.
    """
    decimal_value = text.try_cast("decimal(38,19)")
    # The decimal cast alone would round a tiny value such as 1e-30 to 0.
    is_integral = (decimal_value % 1 == 0) & (
        decimal_value.cast("double") == text.try_cast("double")
    )
    return when(text.rlike(_DIGITS_PATTERN), text.try_cast(data_type)).when(
        text.rlike(_BOUNDED_EXPONENT_PATTERN),
        when(is_integral, decimal_value.try_cast(data_type)),
    )


def drop_invalid_utf8(payload: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid byte sequences."""

    def replace_literal(text: Column, old: str, new: str) -> Column:
        return replace(text, lit(old), lit(new))

    # Spark replaces invalid bytes with U+FFFD, so escape any U+FFFD in the input and restore it afterwards.
    text = replace_literal(
        replace_literal(payload.cast("string"), _ESCAPE, _ESCAPE + "0"),
        _REPLACEMENT_CHAR,
        _ESCAPE + "1",
    )
    text = replace_literal(make_valid_utf8(text), _REPLACEMENT_CHAR, "")
    return replace_literal(
        replace_literal(text, _ESCAPE + "1", _REPLACEMENT_CHAR), _ESCAPE + "0", _ESCAPE
    )

"""Parse numbers, dates, keys and keywords from raw text. Malformed input yields null and never fails a job."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    ltrim,
    regexp_extract,
    replace,
    rpad,
    trim,
    when,
)

QUANTITY_DIGITS = 15

_PLAIN_INTEGER = rf"\A[+-]?[0-9]{{1,{QUANTITY_DIGITS}}}\z"
_DECIMAL_NUMBER = r"\A[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?\z"
_YEAR_MONTH_DAY = r"\A[0-9]{4}(?:/[0-9]{1,2}/|-[0-9]{1,2}-)[0-9]{1,2}\z"


def parse_quantity(text: Column) -> Column:
    """Parse an ASCII decimal of magnitude below 10^15, such as ``+40``, ``.5`` or ``2.5E2``, truncating toward zero.

    Surrounding spaces are ignored. Anything else, such as ``(100)``, ``1,000``, ``1d`` or ``NaN``, yields null.
    """
    trimmed = trim(text)
    return when(trimmed.rlike(_PLAIN_INTEGER), trimmed.cast("long")).when(
        trimmed.rlike(_DECIMAL_NUMBER), _parse_integer_part(trimmed)
    )


def _parse_integer_part(text: Column) -> Column:
    """Extract the integer part with string operations; a cast to double would round 0.99999999999999999 to 1."""
    integer_part, fraction, exponent = (
        regexp_extract(text, _DECIMAL_NUMBER, group) for group in (1, 2, 3)
    )
    digits = ltrim(concat(integer_part, fraction), lit("0"))
    decimal_shift = when(exponent == "", 0.0).otherwise(exponent.cast("double"))
    num_integer_digits = length(digits) - length(fraction) + decimal_shift
    magnitude = when((digits == "") | (num_integer_digits <= 0), 0).when(
        num_integer_digits <= QUANTITY_DIGITS,
        rpad(digits, num_integer_digits.cast("int"), "0").cast("long"),
    )
    return when(text.startswith("-"), -1).otherwise(1) * magnitude


def parse_date(text: Column) -> Column:
    """Parse a valid year/month/day or year-month-day date. Leading zeros and surrounding spaces are optional."""
    trimmed = trim(text)
    return when(
        trimmed.rlike(_YEAR_MONTH_DAY),
        replace(trimmed, lit("/"), lit("-")).try_cast("date"),
    )


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return text.isNull() | (trim(text) == "")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null, leaving other values unchanged."""
    return when(text != "", text)


def series_key(*columns: str, separator: str = "_") -> Column:
    """Concatenate columns into a composite key, which is null if any of them is null."""
    return reduce(
        lambda acc, column: concat(acc, lit(separator), column), map(col, columns)
    )


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any keyword as an exact substring. Null text yields false."""
    has_match = reduce(
        or_, (text.contains(keyword) for keyword in keywords), lit(False)
    )
    return coalesce(has_match, lit(False))

"""Report text: money, times and reason templates.

Money prints with two decimals, rounded half-to-even from the exact binary
value of the double (``format_number`` with a ``0.00`` pattern does exactly
this; ``format_string('%.2f')`` rounds half-up and disagrees on half cents).
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money_text(col: Column | str) -> Column:
    """Two decimals, no thousands separator, leading '-' for negatives."""
    return F.call_function("format_number", _c(col), F.lit("0.00"))


def none_text(col: Column) -> Column:
    """Null prints as 'None', the way the reports have always shown it."""
    return F.coalesce(col.cast("string"), F.lit("None"))


def timestamp_text(col: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, plus '.' and six digits only for a non-zero fraction.

    Built from the zone-less cast to text, which trims trailing zeros of the
    fraction; the fraction is padded back to six digits.
    """
    s = _c(col).cast("string")
    return F.when(
        F.length(s) > 19,
        F.concat(F.substring(s, 1, 19), F.lit("."), F.rpad(F.substring(s, 21, 6), 6, "0")),
    ).otherwise(s)


def whole_second_text(col: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with any fraction cut off."""
    return F.substring(_c(col).cast("string"), 1, 19)


def plain_decimal_text(col: Column | str) -> Column:
    """A double as plain decimal text (no exponent) that reads back as the same double.

    Spark's own text already does, but writes very large and very small values with an
    exponent; their point is moved to its place.  Infinite values keep their name.
    """
    own = _c(col).cast("string")
    sign = F.when(own.startswith("-"), "-").otherwise("")
    mantissa, exponent = F.split_part(own, F.lit("E"), F.lit(1)), F.split_part(own, F.lit("E"), F.lit(2)).try_cast("int")
    digits = F.regexp_replace(F.regexp_replace(mantissa, "[-.]", ""), "(?<=.)0+$", "")
    filled = F.rpad(digits, F.greatest(F.length(digits), exponent + 1), "0")
    rest = F.substring(filled, exponent + 2, F.length(filled))
    large = F.concat(sign, F.substring(filled, F.lit(1), exponent + 1), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.when(~own.contains("E"), own).when(exponent < 0, small).otherwise(large)


def number_as_written(value) -> str:
    """A parameter as it prints in reason templates: ``1000.0`` stays, ``100`` stays."""
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, (int, float)):
        return repr(value)
    return str(value)


def parse_params(text: str) -> dict:
    value = json.loads(text)
    if not isinstance(value, dict):
        raise ValueError("params must be a JSON object")
    return value

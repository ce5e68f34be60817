"""Strict number parsing and the ten-year age band.

Text is validated with a pattern before it is cast, so malformed values
become null (or are reported) instead of failing the job under ANSI casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer: optional sign and ASCII digits.  Surrounding spaces are allowed
# where the caller asks for it.
INTEGER = r"[+-]?[0-9]+"
# A decimal number: optional sign, digits, optional fraction.
DECIMAL = r"[+-]?[0-9]+(?:\.[0-9]+)?"
# A double as reports print it: a decimal, from 10,000,000 on with an exponent (2.0E7).
PRINTED_DOUBLE = DECIMAL + r"(?:[eE][+-]?[0-9]+)?"

# The age bands: 15-24, 25-34, ..., 95-104; every other age is Unknown.
BAND_START = 15
BAND_WIDTH = 10
BAND_COUNT = 9
UNKNOWN_BAND = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _matches(text: Column, pattern: str, spaces: bool) -> Column:
    pad = " *" if spaces else ""
    return text.rlike(f"\\A{pad}{pattern}{pad}\\z")


def is_integer(text: Column | str, spaces: bool = False) -> Column:
    return _matches(_col(text), INTEGER, spaces)


def is_decimal(text: Column | str, spaces: bool = False) -> Column:
    return _matches(_col(text), DECIMAL, spaces)


def parse_integer(text: Column | str, to: str = "bigint", spaces: bool = False) -> Column:
    """The integer in ``text``, or null when it is not one (or does not fit ``to``)."""
    c = _col(text)
    return F.when(is_integer(c, spaces), F.trim(c).try_cast(to))


def parse_decimal(text: Column | str, spaces: bool = False) -> Column:
    """The decimal number in ``text`` as a double, or null when it is not one."""
    c = _col(text)
    return F.when(is_decimal(c, spaces), F.trim(c).try_cast("double"))


def parse_number(text: Column | str, to: str, on_error: str = "fail") -> Column:
    """Casts text to a number type; ``on_error="null"`` turns bad text into null.

    With ``on_error="fail"`` bad text fails the job (ANSI cast), surrounding
    spaces are allowed and an empty text is null.
    """
    c = F.nullif(F.trim(_col(text)), F.lit(""))
    if on_error == "fail":
        return c.cast(to)
    if on_error == "null":
        return c.try_cast(to)
    raise ValueError(f"on_error must be 'fail' or 'null', not {on_error!r}")


def age_band(age: Column | str, start: int = BAND_START, width: int = BAND_WIDTH, bands: int = BAND_COUNT) -> Column:
    """The inclusive band label ``L-H`` of an integer age, or ``Unknown``.

    L = start + width * floor((age - start) / width); ages below ``start`` or at
    or above ``start + width * bands`` are ``Unknown``.  A null age stays null.
    """
    a = _col(age)
    low = F.lit(start) + F.floor((a.cast("bigint") - start) / F.lit(width)).cast("bigint") * width
    label = F.concat(low.cast("string"), F.lit("-"), (low + (width - 1)).cast("string"))
    inside = (a >= start) & (a <= start + width * bands - 1)
    return F.when(a.isNull(), F.lit(None).cast("string")).when(inside, label).otherwise(F.lit(UNKNOWN_BAND))

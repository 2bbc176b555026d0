"""Parsing of coordinate text produced by the geocoder."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that may surround a coordinate.
EDGE_SPACE = " \t\n\r\f\x0b"
# The only characters of a plain decimal number with an exponent.
NUMBER_CHARS = "0123456789+-.eE"


def parse_coordinate(text: Column | str) -> Column:
    """Return the text as a finite double, or null when it is not a number.

    A valid coordinate, after trimming white space, is a plain decimal
    number: an optional sign, digits with at most one decimal point and an
    optional exponent. Null, empty text, ``NaN``, ``Infinity``, words,
    decimal commas, hexadecimal and type suffixes give null, and so does a
    value too large to be finite. The expression never raises.

    The check is cheap on purpose: Catalyst copies it into every filter it
    pushes down to the scan. Once the text holds only digits, signs, points
    and exponent letters, the double parser accepts exactly the decimal
    grammar, so no regular expression is needed.
    """
    col = F.col(text) if isinstance(text, str) else text
    stripped = F.btrim(col, F.lit(EDGE_SPACE))
    value = stripped.try_cast("double")
    plain = F.translate(stripped, NUMBER_CHARS, "") == F.lit("")
    finite = F.abs(value) < F.lit(float("inf"))
    return F.when(plain & finite, value)

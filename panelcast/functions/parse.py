"""Parsing of reading text into numbers, as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal in plain or scientific notation: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# White space removed around ids and reading text: space, tab, line feed,
# carriage return, vertical tab and form feed.
WHITE_SPACE = " \t\n\r\x0b\x0c"


def strip_ws(col: Column | str) -> Column:
    """Remove surrounding white space (a character-set trim, no regular expression)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITE_SPACE))


def finite(value: Column) -> Column:
    """``value`` when it is a finite number, else null."""
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_decimal(col: Column | str) -> Column:
    """The double value of text holding a finite decimal number, else null.

    The token ``Null``, ``NaN``, empty text, junk and values that overflow to an
    infinity all give null.
    """
    text = strip_ws(col)
    return finite(F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")))


def bad_reason(raw: Column | str, ts: Column | str) -> Column:
    """Why a raw reading row cannot be used, or null when it is good."""
    raw_c = F.col(raw) if isinstance(raw, str) else raw
    ts_c = F.col(ts) if isinstance(ts, str) else ts
    text = strip_ws(raw_c)
    return (
        F.when(ts_c.isNull(), F.lit("null_ts"))
        .when(raw_c.isNull(), F.lit("null_reading"))
        .when(text == "", F.lit("empty_reading"))
        .when(F.lower(text) == "null", F.lit("null_token"))
        .when(F.lower(text) == "nan", F.lit("nan_token"))
        .when(parse_decimal(raw_c).isNull(), F.lit("not_a_number"))
    )

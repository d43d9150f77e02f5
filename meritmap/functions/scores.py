"""Parsing of locale-formatted numbers and school unit codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number once every ',' has become '.': optional sign, digits
# with an optional fraction (or a leading '.'), optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# White space as Python's str.strip() sees it: the Unicode White_Space
# property plus the four ASCII information separators.
WHITE = r"[\s\x1c-\x1f]"
SURROUNDING_WHITE = rf"(?U)^{WHITE}+|{WHITE}+\z"

CODE_WIDTH = 8


def strip_white(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (like ``str.strip()``)."""
    return F.regexp_replace(c, SURROUNDING_WHITE, "")


def parse_decimal_comma(raw: Column) -> Column:
    """Score text with a decimal comma (or point) as a double; junk gives null.

    Every ',' becomes '.', then only a plain finite decimal number is accepted:
    'NaN', 'inf', type suffixes ('1d'), inner spaces and two separators are junk.
    """
    dotted = F.replace(raw, F.lit(","), F.lit("."))
    value = F.when(dotted.rlike(DECIMAL_NUMBER), dotted.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def pad_code(c: Column) -> Column:
    """Left-pad digits to the 8-character code width, never truncating."""
    return F.when(F.length(c) < CODE_WIDTH, F.lpad(c, CODE_WIDTH, "0")).otherwise(c)


def repair_float_code(c: Column) -> Column:
    """A code written as a number ('1234567.0') back to its 8-digit text."""
    return F.when(c.rlike(r"^[0-9]+\.0\z"),
                  pad_code(F.regexp_replace(c, r"\.0\z", ""))).otherwise(c)


def ingest_school_id(raw: Column) -> Column:
    """The school id used by ingestion: stripped, float form repaired, '' as null."""
    stripped = strip_white(raw)
    return F.when(stripped != "", repair_float_code(stripped))


def canonical_code(raw: Column) -> Column:
    """Strict canonical 8-digit form: stripped, '.0' dropped, padded; non-digits null."""
    stripped = strip_white(raw)
    digits = F.regexp_replace(stripped, r"\.0\z", "")
    return F.when(digits.rlike(r"^[0-9]+\z"), pad_code(digits))

"""Strict text-to-number parsing.

Spark's cast trims spaces and accepts signs, so a regular expression first
checks that the text is nothing but ASCII digits; ``try_cast`` then yields
null when the value does not fit the target type instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"\A[0-9]+\z"
SIGNED_DIGITS = r"\A-?[0-9]+\z"


def digits_to_long(text: Column) -> Column:
    """BIGINT value of a string of ASCII digits; null for anything else."""
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def digits_to_int(text: Column) -> Column:
    """INT value of a string of ASCII digits; null for anything else."""
    return F.when(text.rlike(DIGITS), text.try_cast("int"))


def signed_digits_to_long(text: Column) -> Column:
    """BIGINT value of ASCII digits with an optional leading '-'."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("bigint"))


def item_number(item_id: Column) -> Column:
    """Item ids are compared as numbers: '0114729' and '114729' are one item."""
    return digits_to_long(item_id)


def zero_padded(number: Column, width: int = 7) -> Column:
    """Decimal text left-padded with zeros to at least ``width`` digits.

    ``lpad`` alone would cut longer values, so it only applies to short ones.
    """
    text = number.cast("string")
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))

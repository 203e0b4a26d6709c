"""Strict numeric parsing and floating-point checks."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    column = col(value) if isinstance(value, str) else value
    return when(is_finite(column), column)


def zero_if_within(value: Column, tolerance: float) -> Column:
    """Set values within ``tolerance`` of zero to zero to suppress floating-point noise."""
    return when(F.abs(value) <= tolerance, 0.0).otherwise(value)


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as bigint. ``12.5``, ``1e4`` and overflow give null."""
    return when(text.rlike(_INTEGER), text.try_cast("long"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number as a double, or return null if invalid.

    A plain cast would also accept ``NaN``, ``inf``, ``4d`` and hexadecimal floats.
    """
    return finite_or_null(when(text.rlike(_DECIMAL), text.try_cast("double")))

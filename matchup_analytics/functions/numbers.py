"""Numeric helpers that return null for missing or undefined values instead of NaN or an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, log, nanvl, try_divide, when


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregations ignore it."""
    return nanvl(value, lit(None))


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN or infinity, and null for null input."""
    return F.abs(value) < float("inf")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null where the result is undefined."""
    return nan_to_null(try_divide(numerator, denominator))


def share(part: Column, rest: Column) -> Column:
    """Return ``part`` as a fraction of ``part + rest``."""
    return safe_divide(part, part + rest)


def log_loss(probability: Column, happened: Column) -> Column:
    """Compute the binary log loss per row. ``happened`` is the observed label, 0 or 1."""
    return -log(when(happened == 1, probability).otherwise(1 - probability))


def squared_error(forecast: Column, actual: Column) -> Column:
    """Compute the squared error per row. For probability forecasts, its mean is the Brier score."""
    error = forecast - actual
    return error * error

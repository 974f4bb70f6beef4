"""Helpers for American moneyline odds: -150 means staking 150 to win 100, and +130 means staking 100 to win 130."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def is_valid_line(moneyline_column: str) -> Column:
    """Check whether a moneyline's absolute value is at least 100. Return null for null input."""
    return ~col(moneyline_column).between(-99, 99)


def implied_probability(moneyline_column: str) -> Column:
    """Return a moneyline's break-even win probability, or null if the line is missing or invalid."""
    price = col(moneyline_column).cast("double")
    return when(price <= -100, price / (price - 100)).when(
        price >= 100, 100 / (price + 100)
    )


def overround() -> Column:
    """Sum the home and away implied probabilities. The excess over 1 is the bookmaker's margin."""
    return implied_probability("home_ml") + implied_probability("away_ml")


def fair_home_probability() -> Column:
    """Return the home team's implied probability, normalised to remove the bookmaker's margin."""
    home_prob = implied_probability("home_ml")
    return home_prob / (home_prob + implied_probability("away_ml"))


def gain(moneyline_column: str) -> Column:
    """Return the net profit on a winning one-unit stake, or null if the line is missing or invalid."""
    price = col(moneyline_column).cast("double")
    return when(price <= -100, -100 / price).when(price >= 100, price / 100)


def is_probability(column_name: str) -> Column:
    """Check whether a value is in [0, 1]. Return false for NaN and null for null input."""
    return col(column_name).between(0, 1)

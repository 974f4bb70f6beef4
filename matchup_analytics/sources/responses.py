"""Shared filters and failure classification for raw HTTP responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

HTTP_OK = 200

FAILURE_REASONS = ("no_response", "http_error", "unreadable")


def filter_by_seasons(responses: DataFrame, seasons: Sequence[str]) -> DataFrame:
    """Keep responses whose requested season is in ``seasons``."""
    return responses.where(col("src_season").isin(list(seasons)))


def filter_successful(responses: DataFrame) -> DataFrame:
    """Keep HTTP 200 responses, using a predicate that can be pushed down to the scan."""
    return responses.where(col("http_status") == HTTP_OK)


def successful_response_body() -> Column:
    """Return the body of an HTTP 200 response, else null. Other bodies are not trusted even if they look valid."""
    return when(col("http_status") == HTTP_OK, col("body"))


def failure(is_parseable: Column) -> Column:
    """Return the failure reason for a response, or null if it is usable."""
    status = col("http_status")
    return (
        when(status.isNull(), "no_response")
        .when(status != HTTP_OK, "http_error")
        .when(is_parseable, None)
        .otherwise("unreadable")
    )

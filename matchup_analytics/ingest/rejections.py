"""Log a batch's rejected rows so that they are not dropped silently."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

log = logging.getLogger(__name__)


def report_rejected(
    df: DataFrame, is_rejected: Column, id_column: str, description: str
) -> int:
    """Log and return the number of distinct IDs matching the ``is_rejected`` condition."""
    count, first_id = (
        df.where(is_rejected).agg(count_distinct(id_column), F.min(id_column)).first()
    )
    if count:
        log.warning(
            "Skipped %d %s; the first has %s %s",
            count,
            description,
            id_column,
            first_id,
        )
    return count

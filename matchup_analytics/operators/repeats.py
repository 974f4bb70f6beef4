"""Deduplication of wide rows, such as whole documents, without a full shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, xxhash64

from matchup_analytics.runtime import get_broadcast_limit, snapshot

_ROW_ORIGIN_COLUMN = "row_origin"


def with_row_origin(df: DataFrame) -> DataFrame:
    """Add a hash of the file path and row index to a Parquet scan, to distinguish otherwise identical rows."""
    return df.withColumn(
        _ROW_ORIGIN_COLUMN, xxhash64("_metadata.file_path", "_metadata.row_index")
    )


def deduplicate_by_key(
    df: DataFrame, key_col: str, keys: DataFrame | None = None
) -> DataFrame:
    """Keep one row per key, assuming that keys are non-null and rows with the same key are identical.

    Duplicates are detected from the key column alone, which can be read from ``keys`` if that is cheaper. If the
    duplicate keys are few enough to broadcast, input tagged by ``with_row_origin`` is filtered without a shuffle,
    and untagged input shuffles only its duplicates. Each task deduplicates locally first, so a hot key does not
    overload a single task.
    """
    keys = df if keys is None else keys
    origin_aggs = (
        [F.min(_ROW_ORIGIN_COLUMN).alias("first_origin")]
        if _ROW_ORIGIN_COLUMN in keys.columns
        else []
    )
    duplicate_keys = snapshot(
        keys.groupBy(key_col)
        .agg(count("*").alias("repeats"), *origin_aggs)
        .where("repeats > 1")
    )
    num_duplicate_keys = duplicate_keys.count()
    if num_duplicate_keys == 0:
        return df
    if num_duplicate_keys > get_broadcast_limit(df.sparkSession):
        return df.dropDuplicates([key_col])
    if origin_aggs:
        is_duplicate = (df[key_col] == duplicate_keys[key_col]) & (
            df[_ROW_ORIGIN_COLUMN] != duplicate_keys["first_origin"]
        )
        return df.join(broadcast(duplicate_keys), is_duplicate, "left_anti")
    unique_rows, duplicate_rows = (
        df.join(broadcast(duplicate_keys), key_col, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(duplicate_rows.dropDuplicates([key_col])).select(
        *df.columns
    )

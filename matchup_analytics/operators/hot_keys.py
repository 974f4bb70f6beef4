"""Skew handling: detect keys that are too large for one task and process them with a separate plan.

A window partitioned by key costs one shuffle and is the best plan for nearly all keys, but it sends all of a
key's rows to a single task. Plans that distribute a key across tasks cost two or three times as much, so hot
keys are detected by sampling the key columns and only their rows use the more expensive plan. Both plans are
exact: the choice affects run time, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    rand,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from matchup_analytics.runtime import (
    get_broadcast_limit,
    checkpoint,
    create_local_dataframe,
    spread,
    estimate_partition_count,
)

# Approximate row count at which a key is considered hot.
HOT_ROWS_SETTING = "spark.matchup.hotKeyRows"
DEFAULT_HOT_ROWS = 50_000

# The hot key list is capped because it is broadcast. Any key beyond the cap has under 1/100,000 of the rows.
_MAX_HOT_KEYS = 100_000

# Expected number of sampled rows for a key at the hot key threshold.
_TARGET_SAMPLES_PER_HOT_KEY = 100

# Row count multiplier for partition sizing, since each chained window sorts its own copy of the rows.
_WINDOW_COPIES = 4

Transform = Callable[[DataFrame], DataFrame]
HotKeys = Sequence[Row]


class KeyProfile(NamedTuple):
    """The total row count and hot keys of a DataFrame."""

    size: int
    hot_keys: HotKeys


def find_hot_keys(
    df: DataFrame, key_columns: Sequence[str], sample_counts: DataFrame | None = None
) -> HotKeys:
    """Detect hot keys by sampling the key columns. Operators call this unless given precomputed ``hot_keys``.

    ``df`` is not scanned if ``sample_counts`` already provides the ``count`` of sampled rows for each key.
    """
    sample_fraction, min_sample_count = _get_sampling_settings(df.sparkSession)
    if sample_counts is None:
        sample_counts = (
            df.select(*key_columns)
            .sample(sample_fraction, seed=0)
            .groupBy(*key_columns)
            .count()
        )
    return (
        sample_counts.where(col("count") >= min_sample_count)
        .orderBy(desc("count"))
        .select(*key_columns)
        .take(_MAX_HOT_KEYS)
    )


def profile_keys(df: DataFrame, key_columns: Sequence[str]) -> KeyProfile:
    """Count all rows and detect hot keys in a single pass."""
    sample_fraction, _ = _get_sampling_settings(df.sparkSession)
    # Unsampled rows are grouped under a null key so that they still count towards the total.
    sampled_key = when(rand(seed=0) < sample_fraction, struct(*key_columns)).alias(
        "sighted"
    )
    counts = checkpoint(df.select(sampled_key).groupBy("sighted").count())
    (row_count,) = counts.agg(zeroifnull(F.sum("count"))).first()
    return KeyProfile(
        row_count,
        find_hot_keys(
            df,
            key_columns,
            counts.where("sighted IS NOT NULL").select("sighted.*", "count"),
        ),
    )


def apply_with_skew_split(
    df: DataFrame,
    key_columns: Sequence[str],
    regular_transform: Transform,
    hot_transform: Transform,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Apply ``hot_transform`` to rows with hot keys and ``regular_transform`` to the rest, then union the results."""
    resolved_hot_keys = find_hot_keys(df, key_columns) if hot_keys is None else hot_keys
    if not resolved_hot_keys:
        return regular_transform(df)
    hot_keys_df = _broadcast_hot_keys(df, key_columns, resolved_hot_keys)
    return regular_transform(
        df.join(hot_keys_df, list(key_columns), "left_anti").select(*df.columns)
    ).unionByName(hot_transform(df.join(hot_keys_df, list(key_columns), "left_semi")))


def prepare_for_skew_join(aggregated_df: DataFrame, join_key: str) -> DataFrame:
    """Prepare an aggregate by ``join_key`` to be joined back to its source rows without sending a hot key to one task.

    Adaptive query execution (AQE) splits a skewed partition only if both sides are shuffled for the join. Wrapping
    the key in a no-op expression stops Spark from reusing the aggregate's partitioning, which forces that shuffle.
    """
    return aggregated_df.withColumn(join_key, greatest(join_key, join_key))


def with_day(df: DataFrame) -> DataFrame:
    """Add a ``day`` column holding ``date`` as days since the Unix epoch."""
    return df.withColumn("day", unix_date("date"))


def apply_date_windows(
    df: DataFrame,
    group_columns: Sequence[str],
    annotate: Transform,
    condense: Transform,
    hot_keys: HotKeys | None = None,
    log_rows: int | None = None,
    hot_days: HotKeys | None = None,
) -> DataFrame:
    """Add window columns that depend only on a row's group and ``date``, handling skewed groups separately.

    ``annotate`` adds the columns and may order by ``day``, the numeric date. For hot groups, ``condense`` first reduces
    each day to a bounded number of rows that produce the same result. The window size is then bounded by the number of
    dates, and the results are joined back to the original rows. ``df`` is counted unless ``log_rows`` is given, and
    hot groups are sampled for hot (group, ``day``) keys unless ``hot_days`` is given.
    """
    daily_key = [*group_columns, "day"]
    row_count = df.count() if log_rows is None else log_rows

    def apply_windows(subset_df: DataFrame) -> DataFrame:
        # All windows reuse one shuffle by group, including those partitioned by additional columns.
        return annotate(spread(subset_df, group_columns, _WINDOW_COPIES * row_count))

    def repartition_and_condense(subset_df: DataFrame) -> DataFrame:
        return condense(spread(subset_df, daily_key, row_count))

    def apply_hot_key_windows(hot_df: DataFrame) -> DataFrame:
        # A hot day is itself too large for one task, so reduce it before any shuffle.
        hot_day_keys = (
            find_hot_keys(hot_df, daily_key) if hot_days is None else hot_days
        )
        daily_df = apply_with_skew_split(
            hot_df, daily_key, repartition_and_condense, condense, hot_day_keys
        )
        windowed_df = apply_windows(daily_df).drop(
            *(name for name in daily_df.columns if name not in daily_key)
        )
        return _join_back(
            hot_df,
            checkpoint(windowed_df.dropDuplicates(daily_key)),
            daily_key,
            row_count,
            hot_day_keys,
        )

    return apply_with_skew_split(
        with_day(df), group_columns, apply_windows, apply_hot_key_windows, hot_keys
    ).drop("day")


def _join_back(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: list[str],
    max_rows: int,
    hot_keys: HotKeys,
) -> DataFrame:
    """Join ``df`` (at most ``max_rows`` rows) to a lookup with one row per key, keeping partition sizes bounded.

    The whole lookup is broadcast if it fits in one task. Otherwise, only its rows for hot keys are broadcast.
    """
    spark = df.sparkSession
    lookup_count = lookup_df.count()
    if (
        lookup_count <= get_broadcast_limit(spark)
        and estimate_partition_count(spark, lookup_count) <= 1
    ):
        return df.join(broadcast(lookup_df), join_keys)

    def sort_merge_join(regular_df: DataFrame) -> DataFrame:
        total_rows = max_rows + lookup_count
        return spread(regular_df, join_keys, total_rows).join(
            spread(lookup_df, join_keys, total_rows).hint("merge"), join_keys
        )

    def broadcast_join(hot_df: DataFrame) -> DataFrame:
        return hot_df.join(
            broadcast(
                lookup_df.join(
                    _broadcast_hot_keys(df, join_keys, hot_keys), join_keys, "left_semi"
                )
            ),
            join_keys,
        )

    return apply_with_skew_split(
        df, join_keys, sort_merge_join, broadcast_join, hot_keys
    )


def _get_sampling_settings(spark: SparkSession) -> tuple[float, float]:
    """Return the sampling fraction and the minimum number of sampled rows that marks a key as hot."""
    hot_row_threshold = int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    sample_fraction = min(1.0, _TARGET_SAMPLES_PER_HOT_KEY / hot_row_threshold)
    return sample_fraction, hot_row_threshold * sample_fraction


def _broadcast_hot_keys(
    df: DataFrame, key_columns: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    return broadcast(
        create_local_dataframe(
            df.sparkSession, hot_keys, df.select(*key_columns).schema
        )
    )

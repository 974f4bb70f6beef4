"""Skew-aware ordered operations for keys that may have too many rows for a single task.

Regular keys use a plain window. Hot keys are range-partitioned into evenly sized slices, regardless of how
their rows are distributed over time. The window then runs within each slice, and one summary row per slice
propagates state across slice boundaries.

``order_cols`` must uniquely identify each distinct row within a key. Exact duplicate rows are counted once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from matchup_analytics.operators.hot_keys import HotKeys, apply_with_skew_split
from matchup_analytics.runtime import checkpoint, get_shuffle_partitions


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Partial aggregation reduces hot keys and duplicates before the shuffle."""
    value_cols = [
        name for name in df.columns if name not in key_cols and name not in order_cols
    ]
    latest = df.groupBy(*key_cols).agg(
        F.max(struct(*order_cols, *value_cols)).alias("newest")
    )
    return latest.select(
        *(name if name in key_cols else f"newest.{name}" for name in df.columns)
    )


def with_previous(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    lag_cols: Sequence[str],
    last_per: str | None = None,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``lag_cols`` (null for the first row), and ``is_last``.

    ``is_last`` flags the last row per key, or per key and period if ``last_per`` names a period column.
    That column must be non-null and follow the ordering of ``order_cols``.
    """
    lag_struct = struct(*lag_cols)
    slice_key_cols = [*key_cols, "slice"]
    period = col(last_per) if last_per else lit(True)

    def apply_window(subset: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = _ordered_window(partition_cols, order_cols)
        is_last = ~period.eqNullSafe(lead(period).over(window))
        return subset.withColumns(
            {"previous": lag(lag_struct).over(window), "is_last": is_last}
        )

    def merge_slices(sliced: DataFrame, partial_results: DataFrame) -> DataFrame:
        slice_window = _ordered_window(key_cols, ["slice"])
        slice_boundaries = sliced.groupBy(*slice_key_cols).agg(
            lag(max_by(lag_struct, struct(*order_cols)))
            .over(slice_window)
            .alias("handed_over"),
            lead(F.min(period)).over(slice_window).alias("next_period"),
        )
        is_last = col("is_last") & ~period.eqNullSafe(col("next_period"))
        return partial_results.join(slice_boundaries, slice_key_cols).select(
            *df.columns,
            coalesce("previous", "handed_over").alias("previous"),
            is_last.alias("is_last"),
        )

    return _apply_per_key(
        df, key_cols, order_cols, apply_window, merge_slices, hot_keys
    )


def running_totals(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Replace ``sum_cols``, which must be non-null, with their cumulative sums per key, including the current row."""
    slice_key_cols = [*key_cols, "slice"]

    def apply_window(subset: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        cumulative_window = _ordered_window(partition_cols, order_cols).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return subset.withColumns(
            {name: F.sum(name).over(cumulative_window) for name in sum_cols}
        )

    def merge_slices(sliced: DataFrame, partial_results: DataFrame) -> DataFrame:
        preceding_window = _ordered_window(key_cols, ["slice"]).rowsBetween(
            Window.unboundedPreceding, -1
        )
        offset_aggs = [
            F.sum(F.sum(name)).over(preceding_window).alias(f"{name}_before")
            for name in sum_cols
        ]
        return (
            partial_results.join(
                sliced.groupBy(*slice_key_cols).agg(*offset_aggs), slice_key_cols
            )
            .withColumns(
                {
                    name: expr(f"{name} + coalesce({name}_before, 0)")
                    for name in sum_cols
                }
            )
            .select(*df.columns)
        )

    return _apply_per_key(df, key_cols, order_cols, apply_window, merge_slices)


def collapse_runs(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Collapse consecutive rows with equal ``value_cols`` into one row per run, using null-safe equality.

    Returns the key and value columns, a 1-based ``run_no``, ``length``, the run's ``first_at`` and ``last_at``,
    and the next run's start, ``next_at``. The last three come from the first column in ``order_cols``.
    """
    time_col = order_cols[0]
    value_struct = struct(*value_cols)
    slice_key_cols = [*key_cols, "slice"]

    def apply_window(subset: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = _ordered_window(partition_cols, order_cols)
        boundary_exprs = {
            "mark": struct(
                row_number().over(window).alias("place"), col(time_col).alias("at")
            ),
            "starts": ~value_struct.eqNullSafe(lag(value_struct).over(window)),
            "ends": ~value_struct.eqNullSafe(lead(value_struct).over(window)),
            "next_at": lead(time_col).over(window),
        }
        # After filtering to boundary rows, a run's start is either its end row or the row just before it.
        run_exprs = {
            "start": when(col("starts"), col("mark")).otherwise(
                lag("mark").over(window)
            ),
            "run_no": count_if("starts").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
        return (
            subset.withColumns(boundary_exprs)
            .where("starts OR ends")
            .withColumns(run_exprs)
            .where("ends")
            .selectExpr(
                *partition_cols,
                *value_cols,
                "int(run_no) AS run_no",
                "mark.place - start.place + 1L AS length",
                "start.at AS first_at",
                "mark.at AS last_at",
                "next_at",
            )
        )

    def merge_slices(_: DataFrame, partial_results: DataFrame) -> DataFrame:
        partial_runs = checkpoint(partial_results)
        slice_window = _ordered_window(key_cols, ["slice"])
        # A run spans a slice boundary when a slice's first value equals the previous slice's last value.
        continues_run = col("opening").eqNullSafe(lag("closing").over(slice_window))
        slice_offsets = (
            partial_runs.groupBy(*slice_key_cols)
            .agg(
                min_by(value_struct, "run_no").alias("opening"),
                max_by(value_struct, "run_no").alias("closing"),
                count("*").alias("pieces"),
                F.min("first_at").alias("opens_at"),
            )
            .withColumn("new_runs", col("pieces") - continues_run.cast("int"))
            .select(
                *slice_key_cols,
                (F.sum("new_runs").over(slice_window) - col("pieces")).alias(
                    "runs_before"
                ),
                lead("opens_at").over(slice_window).alias("next_slice_at"),
            )
        )
        return (
            partial_runs.join(slice_offsets, slice_key_cols)
            .groupBy(
                *key_cols, *value_cols, expr("int(runs_before + run_no) AS run_no")
            )
            .agg(
                F.sum("length").alias("length"),
                min_by("first_at", "slice").alias("first_at"),
                max_by("last_at", "slice").alias("last_at"),
                max_by(coalesce("next_at", "next_slice_at"), "slice").alias("next_at"),
            )
        )

    return _apply_per_key(
        df.select(*key_cols, *order_cols, *value_cols),
        key_cols,
        order_cols,
        apply_window,
        merge_slices,
    )


def _apply_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    within: Callable[[DataFrame, Sequence[str]], DataFrame],
    merge_slices: Callable[[DataFrame, DataFrame], DataFrame],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Deduplicate rows and apply ``within`` per key, or per slice for hot keys.

    For hot keys, ``merge_slices`` takes the sliced input and the per-slice results and returns the combined result.
    """

    def process_regular_keys(subset: DataFrame) -> DataFrame:
        # Duplicates are adjacent after sorting, so dropping them needs no extra shuffle or hash table.
        sort_key = struct(*order_cols)
        is_duplicate = sort_key.eqNullSafe(
            lag(sort_key).over(_ordered_window(key_cols, order_cols))
        )
        return within(
            subset.withColumn("repeats", is_duplicate)
            .where("NOT repeats")
            .drop("repeats"),
            key_cols,
        )

    def process_hot_keys(subset: DataFrame) -> DataFrame:
        num_partitions = get_shuffle_partitions(df.sparkSession)
        # Range boundaries are resampled on every evaluation, so checkpoint to keep slice assignments stable.
        partitioned = subset.distinct().repartitionByRange(
            num_partitions, *key_cols, *order_cols
        )
        sliced = checkpoint(partitioned.withColumn("slice", spark_partition_id()))
        return merge_slices(
            sliced,
            within(
                sliced.repartitionById(num_partitions, "slice"), [*key_cols, "slice"]
            ),
        )

    return apply_with_skew_split(
        df, key_cols, process_regular_keys, process_hot_keys, hot_keys
    )


def _ordered_window(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(*order_cols)

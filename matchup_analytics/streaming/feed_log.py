"""Feed deduplication using a permanent log instead of streaming state.

With unbounded lateness, deduplicating in the state store would keep every ID in the feed on the executors.
A Parquet log does the same job on cheap storage. Duplicates are exact copies, so a batch only needs to read
the log partitions for its own months and, within those, the files that overlap its event-time range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from matchup_analytics.operators.hot_keys import KeyProfile, apply_with_skew_split
from matchup_analytics.runtime import spread
from matchup_analytics.store.spec import ByPeriod
from matchup_analytics.store.table import Table


class FeedLog:
    """A deduplicated log of a stream, keyed by ``key`` and partitioned by the month of ``event_time_col``."""

    def __init__(
        self,
        stream_df: DataFrame,
        root: str,
        name: str,
        key: tuple[str, ...],
        event_time_col: str,
    ):
        self.table = Table.for_rows(
            stream_df, root, name, key, ByPeriod(event_time_col, "month")
        )
        self._time = event_time_col

    def record(
        self, batch_df: DataFrame, key_profile: KeyProfile | None = None
    ) -> DataFrame:
        """Append previously unseen rows and return all logged rows in the batch's event-time range.

        A ``key_profile`` of the batch, on any of its columns, avoids extra passes to count rows and detect hot keys.
        """
        spec = self.table.spec
        if self.table.is_empty():
            self.table.append(self._distinct(batch_df, key_profile))
            return self.table.read()
        bound_exprs = (
            F.min(self._time).cast("string"),
            F.max(self._time).cast("string"),
        )
        months, *bounds = batch_df.agg(collect_set(spec.period()), *bound_exprs).first()
        in_time_range = col(self._time).between(
            *(lit(bound).cast(spec.columns[self._time]) for bound in bounds)
        )
        if months:
            existing_df = self.table.read(months).where(in_time_range)
            self.table.append(
                self._distinct(batch_df, key_profile).join(
                    existing_df, list(spec.key), "left_anti"
                )
            )
        return self.table.read(months).where(in_time_range)

    def complete_groups(
        self,
        batch_df: DataFrame,
        group_cols: Sequence[str],
        key_profile: KeyProfile | None = None,
    ) -> DataFrame:
        """Record a batch and return all logged rows for the groups it affects.

        ``group_cols`` must include the event-time column. Recomputing a group from all of its rows is idempotent
        and independent of arrival order.
        """
        if self.table.is_empty():
            return self.record(batch_df, key_profile)
        return self.record(batch_df, key_profile).join(
            batch_df.select(*group_cols).distinct(), list(group_cols), "left_semi"
        )

    def _distinct(
        self, batch_df: DataFrame, key_profile: KeyProfile | None
    ) -> DataFrame:
        """Deduplicate a batch. Nearly all rows are unique, so only hot keys benefit from map-side deduplication."""
        key_cols = self.table.spec.key
        row_count = key_profile.size if key_profile else batch_df.count()
        # Duplicates match on every column, so a hot key would also appear as skew in the profiled columns.
        hot_keys = [] if key_profile and not key_profile.hot_keys else None
        return apply_with_skew_split(
            batch_df,
            key_cols,
            lambda df: spread(df, key_cols, row_count).distinct(),
            lambda df: df.distinct(),
            hot_keys,
        )

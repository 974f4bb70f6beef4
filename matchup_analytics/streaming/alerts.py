"""Alerts on sudden moves in a bookmaker's price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from matchup_analytics.functions.prices import fair_home_probability
from matchup_analytics.operators.hot_keys import profile_keys, find_hot_keys
from matchup_analytics.operators.quotes import QUOTE_ORDER, SERIES, filter_valid_quotes
from matchup_analytics.operators.sequences import with_previous
from matchup_analytics.runtime import checkpoint
from matchup_analytics.settings import STREAM_PERIOD
from matchup_analytics.store.spec import ByPeriod, TableSpec
from matchup_analytics.store.table import Table
from matchup_analytics.streaming.archive import is_late_arrival
from matchup_analytics.streaming.feed_log import FeedLog
from matchup_analytics.streaming.runner import process_available_batches

MIN_MOVE = 0.03

_LAYOUT = ByPeriod("fetched_at", STREAM_PERIOD)
_SERIES_PERIOD_KEY = [*SERIES, "period"]
_PASSTHROUGH_COLUMNS = ["quote_id", "fair_prob", "period", "fresh"]

ALERTS = TableSpec(
    name="line_move_alerts",
    columns={
        "quote_id": "bigint",
        "game_id": "string",
        "bookmaker": "string",
        "fetched_at": "timestamp_ntz",
        "previous_quote_id": "bigint",
        "previous_prob": "double",
        "fair_prob": "double",
    },
    key=("quote_id",),
    layout=_LAYOUT,
)


def maintain_line_move_alerts(
    quotes_df: DataFrame, root: str, min_move: float = MIN_MOVE
) -> DataFrame:
    """Maintain a table of on-time quotes whose fair probability moved at least ``min_move`` from the previous quote.

    An out-of-order quote can raise or retract the alert on the next quote, no matter how much later that one
    was fetched. Each batch therefore recomputes the (series, period) groups it affects. For the other periods of
    those series it needs only the first and last quotes, which are stored in a small boundary table.
    """
    on_time_df = filter_valid_quotes(quotes_df).where(~is_late_arrival())
    stream_df = on_time_df.select(
        *SERIES,
        *QUOTE_ORDER,
        fair_home_probability().alias("fair_prob"),
        _LAYOUT.start().alias("period"),
    )
    feed_log = FeedLog(stream_df, root, "line_move_log", ("quote_id",), "period")
    boundary_table = Table.for_rows(
        stream_df, root, "line_move_bookends", ("quote_id",), _LAYOUT
    )
    alerts_table = Table(quotes_df.sparkSession, root, ALERTS)
    meets_threshold = (
        F.round(F.abs(col("fair_prob") - col("previous_prob")), 9) >= min_move
    )

    def process_batch(batch_df: DataFrame) -> None:
        is_first_batch = feed_log.table.is_empty()
        key_profile = profile_keys(batch_df, SERIES)
        batch_keys_df = batch_df.select(*_SERIES_PERIOD_KEY).distinct()
        affected_df = feed_log.complete_groups(
            batch_df, _SERIES_PERIOD_KEY, key_profile
        )
        hot_series = (
            key_profile.hot_keys
            if is_first_batch
            else find_hot_keys(affected_df, SERIES)
        )
        boundary_df = (
            boundary_table.read()
            .join(batch_keys_df, list(SERIES), "left_semi")
            .join(batch_keys_df, _SERIES_PERIOD_KEY, "left_anti")
        )
        timeline_df = affected_df.withColumn("fresh", lit(True)).unionByName(
            boundary_df.withColumn("fresh", lit(False))
        )
        moves_df = (
            with_previous(
                timeline_df,
                SERIES,
                QUOTE_ORDER,
                _PASSTHROUGH_COLUMNS,
                last_per="period",
                hot_keys=hot_series,
            )
            .where("fresh OR previous.fresh")
            .selectExpr(
                *timeline_df.columns,
                "previous.quote_id AS previous_quote_id",
                "previous.fair_prob AS previous_prob",
                "is_last OR period IS DISTINCT FROM previous.period AS is_bookend",
            )
        )
        # Both tables reuse this sort. The first batch has nothing to retract, so it checkpoints only rows to insert.
        moves_df = checkpoint(
            moves_df.where(meets_threshold | col("is_bookend"))
            if is_first_batch
            else moves_df
        )
        alerts_table.replace(
            moves_df.select(*QUOTE_ORDER), moves_df.where(meets_threshold)
        )
        boundary_table.replace(
            moves_df.where("fresh").select(*QUOTE_ORDER), _get_boundary_quotes(moves_df)
        )

    process_available_batches(stream_df, alerts_table, process_batch)
    return alerts_table.read()


def _get_boundary_quotes(moves_df: DataFrame) -> DataFrame:
    return moves_df.where("fresh AND is_bookend").select(
        *_SERIES_PERIOD_KEY, *QUOTE_ORDER, "fair_prob"
    )

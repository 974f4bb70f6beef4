"""Sessionization of quote polling per bookmaker; gaps between sessions are outages."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, make_dt_interval

from matchup_analytics.functions.times import floor_time
from matchup_analytics.runtime import checkpoint
from matchup_analytics.store.spec import ByPeriod
from matchup_analytics.store.table import Table
from matchup_analytics.streaming.feed_log import FeedLog
from matchup_analytics.streaming.runner import process_available_batches

GAP_MINUTES = 30

_SLOT_KEY = ("bookmaker", "slot_start")


def maintain_sessions(
    quotes: DataFrame, root: str, gap_minutes: int = GAP_MINUTES
) -> DataFrame:
    """Maintain a table of sessions: consecutive quotes from a bookmaker with no gap above ``gap_minutes``.

    A session window would shuffle all of a bookmaker's quotes to one task. Instead, quotes are pre-aggregated
    into tumbling windows (slots) of the gap's length, which cannot span two sessions, and only the slots are sorted.
    Each micro-batch recomputes only the sessions within one gap of its time range, and rewrites the daily
    partitions in which those sessions end.
    """
    polls = quotes.where("bookmaker IS NOT NULL").select(
        "quote_id",
        "bookmaker",
        "fetched_at",
        floor_time("fetched_at", gap_minutes).alias("slot_start"),
    )
    feed_log = FeedLog(polls, root, "feed_session_log", ("quote_id",), "slot_start")
    slots = Table.for_rows(
        _aggregate_slots(feed_log.table.read()),
        root,
        "feed_slots",
        _SLOT_KEY,
        ByPeriod("slot_start", "day"),
    )
    key = ("bookmaker", "first_fetched_at")
    layout = ByPeriod("last_fetched_at", "day")
    sessions = Table.for_rows(
        _sessionize(slots.read(), gap_minutes), root, "feed_sessions", key, layout
    )

    def process_batch(batch_df: DataFrame) -> None:
        updated_slots = checkpoint(
            _aggregate_slots(feed_log.complete_groups(batch_df, _SLOT_KEY))
        )
        slots.replace(updated_slots.select(*_SLOT_KEY), updated_slots)
        if sessions.is_empty():
            sessions.append(_sessionize(updated_slots, gap_minutes))
            return
        old_sessions = checkpoint(
            _find_extendable_sessions(sessions, _spans(updated_slots), gap_minutes)
        )
        new_sessions = checkpoint(
            _sessionize(
                _filter_slots_in_spans(slots, _spans(updated_slots, old_sessions)),
                gap_minutes,
            )
        )
        sessions.replace(
            old_sessions.subtract(new_sessions), new_sessions.subtract(old_sessions)
        )

    process_available_batches(polls, sessions, process_batch)
    return sessions.read()


def _spans(*interval_dfs: DataFrame) -> DataFrame:
    """Return the overall time range (``since``, ``until``) of the given slots or sessions per bookmaker."""
    bounds_dfs = (
        df.select("bookmaker", "first_fetched_at", "last_fetched_at")
        for df in interval_dfs
    )
    return (
        reduce(DataFrame.union, bounds_dfs)
        .groupBy("bookmaker")
        .agg(
            F.min("first_fetched_at").alias("since"),
            F.max("last_fetched_at").alias("until"),
        )
    )


def _find_extendable_sessions(
    sessions: Table, spans: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return the sessions that a quote within ``spans`` could extend, pruning earlier partitions."""
    gap = make_dt_interval(mins=lit(gap_minutes))
    padded_spans = spans.withColumns(
        {"since": col("since") - gap, "until": col("until") + gap}
    )
    first_day, _ = _get_date_range(padded_spans)
    candidates_df = sessions.read(
        [day for day in sessions.periods() if day >= first_day]
    )
    overlapping_df = candidates_df.join(padded_spans, "bookmaker").where(
        "last_fetched_at >= since AND first_fetched_at <= until"
    )
    return overlapping_df.select(*candidates_df.columns)


def _filter_slots_in_spans(slots: Table, spans: DataFrame) -> DataFrame:
    first_day, last_day = _get_date_range(spans)
    candidates_df = slots.read(
        [day for day in slots.periods() if first_day <= day <= last_day]
    )
    return candidates_df.join(spans, "bookmaker").where(
        "first_fetched_at BETWEEN since AND until"
    )


def _get_date_range(spans: DataFrame) -> tuple[str, str]:
    """Return the first and last date across all spans, or an empty range if there are none."""
    first_day, last_day = spans.selectExpr(
        "string(CAST(min(since) AS date))", "string(CAST(max(until) AS date))"
    ).first()
    return first_day or str(date.max), last_day or str(date.min)


def _aggregate_slots(polls: DataFrame) -> DataFrame:
    return polls.groupBy(*_SLOT_KEY).agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        count("*").alias("quotes"),
    )


def _sessionize(slots: DataFrame, gap_minutes: int) -> DataFrame:
    bookmaker_window = Window.partitionBy("bookmaker").orderBy("slot_start")
    gap = col("first_fetched_at") - lag("last_fetched_at").over(bookmaker_window)
    return (
        slots.withColumn("after_outage", gap > make_dt_interval(mins=lit(gap_minutes)))
        .withColumn("outages", count_if("after_outage").over(bookmaker_window))
        .groupBy("bookmaker", "outages")
        .agg(
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("last_fetched_at").alias("last_fetched_at"),
            F.sum("quotes").alias("quotes"),
        )
        .drop("outages")
    )

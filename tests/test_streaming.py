"""Verify that streaming results are unaffected by batch boundaries, arrival order, duplicates and restarts."""

import re

import pytest
from pyspark.errors import StreamingQueryException

from matchup_analytics.plans import streams, streams_sql
from matchup_analytics.sources.inputs import stream_input
from matchup_analytics.store.table import Table
from matchup_analytics.streaming.sessions import maintain_sessions
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    directory,
    entry,
    fetch,
    game,
    minutes_after_noon,
    quote,
    write_parquet_file,
    write_input_tables,
)
from tests.compare import assert_matches_sql, assert_rows, count_rows_written

# Job name -> (table committed last in each micro-batch, streaming inputs).
STREAMS = {
    "stream_ingest_games": ("games", ["schedule_fetches"]),
    "stream_team_form": ("games", ["game_submissions"]),
    "stream_quote_archive": ("quote_quarantine", ["odds_quotes"]),
    "stream_consensus_odds": ("consensus", ["odds_quotes"]),
    "stream_line_move_alerts": ("line_move_bookends", ["odds_quotes"]),
    "stream_feed_sessions": ("feed_sessions", ["odds_quotes"]),
    "stream_market_candles": ("market_candles", ["market_quotes"]),
    "stream_book_market_gap": ("book_market_gap", ["odds_quotes", "market_quotes"]),
}

WEEK_MINUTES = 7 * 24 * 60


@pytest.mark.parametrize("name", STREAMS)
def test_recovers_from_mid_batch_failure_with_split_input(
    spark, tmp_path, monkeypatch, name
):
    (last_table, feeds), tables, job = (
        STREAMS[name],
        generate_edge_case_tables(),
        getattr(streams, name),
    )
    data_dir = write_input_tables(
        tmp_path / "data", **tables | {feed: tables[feed][::2] for feed in feeds}
    )
    output_dir = str(tmp_path / "output")
    job(spark, data_dir, output_dir)

    for feed in feeds:
        write_parquet_file(
            f"{data_dir}/{feed}.parquet/second.parquet",
            feed,
            tables[feed][1::2] + tables[feed][:10],
        )
    original_publish = Table._publish

    def fail_on_last_table(table, version):
        if table.spec.name == last_table:
            raise ConnectionError("the cluster is gone")
        original_publish(table, version)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="the cluster is gone"
    ):
        patch.setattr(Table, "_publish", fail_on_last_table)
        job(spark, data_dir, output_dir)

    recovered_df = job(spark, data_dir, output_dir)
    assert_matches_sql(recovered_df, data_dir, getattr(streams_sql, name.upper()))
    assert sorted(job(spark, data_dir, output_dir).inputFiles()) == sorted(
        recovered_df.inputFiles()
    )


GAMES = [
    game(str(i), i % 50, f"T{i % 200}", f"T{(i + 7) % 200}", 1, 2) for i in range(400)
]
QUOTES = [quote(i, 72 * i, 100, 100, game_id=str(i)) for i in range(400)]
CORRECTION = {
    **GAMES[0],
    "home_score": 9,
    "submission_id": 1,
    "submitted_at": minutes_after_noon(0),
}

# Job name -> (input feed, historical rows, new row, tables the new row should change).
INCREMENTAL_CASES = {
    "stream_feed_sessions": (
        "odds_quotes",
        QUOTES,
        quote(-1, WEEK_MINUTES + 1, 100, 100),
        {"feed_sessions", "feed_slots"},
    ),
    "stream_consensus_odds": (
        "odds_quotes",
        QUOTES,
        quote(-1, 1, 150, -150, "0"),
        {"current_quotes", "consensus"},
    ),
    "stream_team_form": (
        "game_submissions",
        [],
        CORRECTION,
        {"games", "team_results", "team_form"},
    ),
    "stream_ingest_games": (
        "schedule_fetches",
        [fetch(1, *map(entry, range(400)))],
        fetch(2, entry(0, 9)),
        {"games", "game_origins"},
    ),
}


@pytest.mark.parametrize("name", INCREMENTAL_CASES)
def test_incremental_update_limits_write_amplification(spark, tmp_path, name):
    (feed, history, new_row, changed_tables), job, output_dir = (
        INCREMENTAL_CASES[name],
        getattr(streams, name),
        str(tmp_path / "output"),
    )
    data_dir = write_input_tables(
        tmp_path / "data",
        games=GAMES,
        team_directory=directory("AAA"),
        **{feed: history},
    )
    job(spark, data_dir, output_dir)
    initial_counts = count_rows_written(output_dir)
    write_parquet_file(f"{data_dir}/{feed}.parquet/second.parquet", feed, [new_row])
    assert_matches_sql(
        job(spark, data_dir, output_dir), data_dir, getattr(streams_sql, name.upper())
    )
    rewritten_counts = count_rows_written(output_dir) - initial_counts
    assert changed_tables <= rewritten_counts.keys()
    assert all(
        row_count < Table.load(spark, output_dir, table).count() / 3
        for table, row_count in rewritten_counts.items()
    )


def test_logs_invalid_fetches_without_stopping_stream(spark, tmp_path, caplog):
    fetches = [
        fetch(1, entry(1, 1), entry(1, "n/a"), fetched_at=minutes_after_noon(5)),
        fetch(2, entry(1, 2), entry(2, 2)),
        fetch(3, entry(1, 3), entry(3, "n/a"), fetched_at=minutes_after_noon(9)),
        fetch(4, entry(4), http_status=500),
    ]
    data_dir = write_input_tables(
        tmp_path, schedule_fetches=fetches, team_directory=directory("AAA")
    )
    assert_rows(
        streams.stream_ingest_games(spark, data_dir).select("game_id", "home_score"),
        [("1", 1), ("2", 2)],
    )
    assert (
        "1 fetches for bad_score" in caplog.text
        and "1 fetches for http_error" in caplog.text
    )


def test_out_of_order_quotes_retract_and_emit_alerts_across_weeks(spark, tmp_path):
    initial_quotes = [
        quote(1, 0, 100, 100),
        quote(2, 9 * WEEK_MINUTES, -120, 120),
        quote(3, 9 * WEEK_MINUTES + 1, -300, 300),
    ]
    initial_quotes += [
        quote(4, 0, 100, 100, game_id="h"),
        quote(5, 9 * WEEK_MINUTES, 100, 100, game_id="h"),
    ]
    data_dir = write_input_tables(tmp_path / "data", odds_quotes=initial_quotes)
    output_dir = str(tmp_path / "output")

    def run_alert_stream():
        return streams.stream_line_move_alerts(spark, data_dir, output_dir).select(
            "quote_id", "previous_quote_id"
        )

    assert_rows(run_alert_stream(), [(2, 1), (3, 2)])
    late_quotes = [
        quote(6, 4 * WEEK_MINUTES, -110, 110),
        quote(7, 4 * WEEK_MINUTES, -200, 200, game_id="h"),
    ]
    write_parquet_file(
        f"{data_dir}/odds_quotes.parquet/second.parquet", "odds_quotes", late_quotes
    )
    assert_rows(run_alert_stream(), [(3, 2), (7, 4), (5, 7)])


def test_alerts_use_three_scans_in_first_batch_and_one_sort_in_later_batches(
    spark, tmp_path, plans_run
):
    data_dir = write_input_tables(tmp_path / "data")
    output_dir = str(tmp_path / "output")

    def ingest_and_capture_plans(file_stem, *quotes):
        write_parquet_file(
            f"{data_dir}/odds_quotes.parquet/{file_stem}.parquet", "odds_quotes", quotes
        )
        return plans_run(
            lambda: streams.stream_line_move_alerts(spark, data_dir, output_dir)
        )

    initial_plans = "".join(
        ingest_and_capture_plans("early", quote(1, 0, 100, 100), quote(2, 1, 150, -150))
    )
    feed_scans, log_scans = re.findall(
        r"ExistingRDD\[.*,period#\d+\]", initial_plans
    ), re.findall("FileScan", initial_plans)
    assert (len(feed_scans), len(log_scans)) == (2, 1)
    assert (
        sum(
            "Window" in plan
            for plan in ingest_and_capture_plans("late", quote(3, 2, 100, 100))
        )
        == 1
    )


@pytest.mark.parametrize("hot_from", [10, 50_000])
def test_tracks_first_and_last_quote_per_week_ignoring_invalid_and_duplicate_rows(
    spark, tmp_path, hot_keys, hot_from
):
    valid_quotes = [quote(i, i, 100, 100) for i in range(20)] + [
        quote(20, WEEK_MINUTES, -200, 200)
    ]
    valid_quotes += [quote(i, 2 * WEEK_MINUTES, 100, 100) for i in range(21, 30)] + [
        quote(30, 0, 100, 100, game_id="")
    ]
    # Synthetic invalid quotes, each with a null in one required column.
    required_columns = ("game_id", "bookmaker", "home_ml", "fetched_at", "received_at")
    invalid_quotes = [
        {**quote(40 + i, 30, -900, 900), column: None}
        for i, column in enumerate(required_columns)
    ]
    data_dir = write_input_tables(tmp_path / "data")
    output_dir = str(tmp_path / "output")

    def ingest_and_verify(file_stem, quotes, expected_alerts, expected_boundary_ids):
        write_parquet_file(
            f"{data_dir}/odds_quotes.parquet/{file_stem}.parquet", "odds_quotes", quotes
        )
        with hot_keys(hot_from):
            alerts_df = streams.stream_line_move_alerts(spark, data_dir, output_dir)
        assert_rows(alerts_df.select("quote_id", "previous_quote_id"), expected_alerts)
        assert_rows(
            Table.load(spark, output_dir, "line_move_bookends").select("quote_id"),
            zip(expected_boundary_ids),
        )

    ingest_and_verify("unusable", invalid_quotes, [], [])
    ingest_and_verify(
        "weeks",
        valid_quotes * 2 + valid_quotes[:1] * 20 + invalid_quotes,
        [(20, 19), (21, 20)],
        [0, 19, 20, 21, 29, 30],
    )
    late_quotes = [
        quote(31, WEEK_MINUTES + 1, 100, 100),
        quote(32, 25, -200, 200),
        valid_quotes[0],
    ]
    ingest_and_verify(
        "late", late_quotes, [(32, 19), (31, 20)], [0, 32, 20, 31, 21, 29, 30]
    )


def test_late_quote_merges_sessions_across_micro_batches(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path / "data",
        odds_quotes=[quote(minute, minute, None, None) for minute in (0, 60, 91)],
    )
    write_parquet_file(
        f"{data_dir}/odds_quotes.parquet/second.parquet",
        "odds_quotes",
        [quote(30, 30, None, None)],
    )
    sessions = maintain_sessions(
        stream_input(spark, data_dir, "odds_quotes", bytes_per_batch=1), str(tmp_path)
    )
    assert_rows(
        sessions,
        [
            ("book", minutes_after_noon(0), minutes_after_noon(60), 3),
            ("book", minutes_after_noon(91), minutes_after_noon(91), 1),
        ],
    )
    assert (tmp_path / "feed_sessions" / "_stream" / "commits" / "1").exists()

"""Test parsing and loading of raw source documents against hand-computed results."""

import json

import pytest

from matchup_analytics.ingest.diagnostics import source_failures
from matchup_analytics.ingest.loads import (
    LoadStep,
    load_all,
    load_games,
    load_team_stats,
    resume_games,
)
from matchup_analytics.plans.steps import upsert_team_stats
from matchup_analytics.runtime import snapshot
from matchup_analytics.sources import schedules, summaries
from matchup_analytics.store.database import Store
from matchup_analytics.store.table import Table
from tests.builders import (
    HEADER,
    SEASON,
    directory,
    entry,
    fetch,
    frame,
    game,
    summary,
    write_input_tables,
)
from tests.compare import assert_rows

EARLY = "20222023"
MIDDLE = "20232024"
LATE = SEASON


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


@pytest.fixture
def teams(spark):
    return frame(spark, "team_directory", directory("BBB", "AAA", "BBB"))


def test_only_well_formed_json_objects_are_readable(spark):
    # Synthetic response bodies, most of them deliberately malformed.
    valid_bodies = ["{}", ' {"games": null}\n', '{"games": "none"}', '{"a": 1, "a": 2}']
    invalid_bodies = [
        None,
        "",
        "null",
        "[{}]",
        '{"games": [',
        "{} {}",
        "{}}",
        "{'games': []}",
        '{"games": [tru]}',
    ]
    invalid_bodies += [
        '{},"x":1',
        "{},{}",
        "{}]} <html>",
        '{}],"values":[{},{}',
        r'{"games": [{"id": "\q"}]}',
        '"{}"',
    ]
    rows = [
        fetch(fetch_id, body=body)
        for fetch_id, body in enumerate(valid_bodies + invalid_bodies)
    ]
    parsed_df = schedules.parse_documents(
        frame(spark, "schedule_fetches", rows)
    ).orderBy("fetch_id")
    assert [row.failure for row in parsed_df.collect()] == [None] * len(
        valid_bodies
    ) + ["unreadable"] * len(invalid_bodies)


def test_reader_diagnostics_and_loader_agree_on_json_edge_cases(spark, store, teams):
    # Synthetic bodies. The first two have trailing content after the JSON object; the rest are unusual but valid.
    games = [json.dumps(entry(game_id)) for game_id in range(5)]
    bodies = [
        f'{{"games":[{games[0]}]}},"x":1',
        f'{{"games":[{games[1]}]}},"complete":true}} <html>',
        f'{{"a":1,"a":2,"games":[{games[2]},5]}}',
        f'{{"notice":"{"x" * 21_000_000}","games":[{games[3]},5]}}',
        f'{{"seal":[],"deep":{"[" * 2000}{"]" * 2000},"games":[{games[4]}]}}',
    ]
    fetches = frame(
        spark,
        "schedule_fetches",
        [fetch(fetch_id, body=body) for fetch_id, body in enumerate(bodies)],
    )
    fetches = snapshot(fetches)
    expected_ids = [("2",), ("3",), ("4",)]
    assert_rows(
        schedules.read_entries(fetches).select("game_id"),
        [*expected_ids, (None,), (None,)],
    )
    failures = source_failures(
        fetches, frame(spark, "summary_files", []), teams, [SEASON]
    )
    assert_rows(
        failures.where("failures > 0"),
        [("schedule", SEASON, "AAA", "unreadable", 2, True)],
    )
    load_games(store["games"], fetches, teams)
    assert_rows(store["games"].read().select("game_id"), expected_ids)


def test_type_mismatch_does_not_affect_other_fields_or_entries(spark):
    document = fetch(
        1, entry(1, "n/a"), 5, entry("2", None), entry(3, 2.5, gameType="2")
    )
    entries = schedules.read_entries(
        frame(spark, "schedule_fetches", [document, document])
    )
    assert_rows(
        entries.select(
            "entry_no", "game_id", "game_type", "home_score", "away_score", "fault"
        ),
        [
            (1, "1", 2, None, 2, "bad_score"),
            (2, None, None, None, None, None),
            (3, "2", 2, None, 2, None),
            (4, "3", None, None, 2, None),
        ],
    )


def test_csv_columns_are_resolved_from_each_file_header(spark):
    reordered_csv = f'note,goalsFor,{HEADER}\r\n\r\n"a, ""b""",7.9,"X,""Y",all,1,2\r\n'
    files = [summary(1, "AAA,all,1,2,3,4,NA,,NaN,-"), summary(2, body=reordered_csv)]
    lines = summaries.read_lines(frame(spark, "summary_files", files))
    assert_rows(
        lines.select(
            "line_no",
            "team",
            "goals_for",
            "goals_against",
            "shots_for",
            "hdca",
            "fault",
        ),
        [
            (1, "AAA", 1.0, 2.0, 3.0, None, "not_a_number"),
            (1, 'X,"Y', 7.9, 2.0, None, None, "missing_count"),
        ],
    )


def test_numeric_overflow_is_flagged_and_logged(spark, tmp_path, caplog):
    files = [
        summary(1, "AAA,all,1,2,3,4,1e999,6,7,8", "BBB,all,3000000000,2,3,4,5,6,7,8")
    ]
    lines = summaries.read_lines(frame(spark, "summary_files", files))
    assert_rows(
        lines.select("cf_pct", "fault"),
        [(None, "not_a_number"), (5.0, "missing_count")],
    )
    assert (
        upsert_team_stats(
            spark, write_input_tables(tmp_path, summary_files=files)
        ).collect()
        == []
    )
    assert "Skipped 2 faulty summary lines" in caplog.text


def test_large_documents_are_not_truncated(spark):
    team_name = 'x,""' * 100_000
    lines = summaries.read_lines(
        frame(
            spark, "summary_files", [summary(1, f'"{team_name}",all,1,2,3,4,5,6,7,8')]
        )
    )
    assert_rows(lines.selectExpr("length(team)", "hdca"), [(300_000, 8.0)])
    body = json.dumps(
        {
            "notice": "x" * 2_000_000,
            "games": [entry(game_id) for game_id in range(5000)],
        }
    )
    assert (
        schedules.read_entries(
            frame(spark, "schedule_fetches", [fetch(1, body=body)])
        ).count()
        == 5000
    )


def test_deduplication_keeps_first_final_entry_from_first_listed_team(
    spark, store, teams
):
    fetches = [
        fetch(1, entry(1, 9), entry(2, 4), entry(3, "n/a")),
        fetch(
            2,
            entry(1, 2),
            entry(1, 8),
            entry(2, gameState="LIVE"),
            entry(3, None),
            src_team="BBB",
        ),
        fetch(3, entry(4), src_team="unlisted"),
        fetch(4, entry(5, gameType=3), entry(6, gameOutcome={"lastPeriodType": "SO"})),
    ]
    load_games(store["games"], frame(spark, "schedule_fetches", fetches), teams)
    assert_rows(
        store["games"].read().select("game_id", "home_score", "home_win", "went_to_ot"),
        [
            ("1", 2, False, False),
            ("2", 4, True, False),
            ("3", None, None, False),
            ("6", 3, True, True),
        ],
    )


def test_load_team_stats_keeps_last_totals_row_and_truncates_counts(spark, store):
    lines = [
        "AAA,all,1,1,1,1,1,1,1,1",
        "AAA,all,245.9,-2.9,3,4,52.5,,7,8",
        "AAA,5on5,x",
        ",all,x",
    ]
    report = load_team_stats(
        store["team_game_stats"],
        frame(spark, "summary_files", [summary(1, *lines)]),
        [SEASON],
    )
    assert report.steps == [(1, "team_game_stats", SEASON, "committed", 4, 2, 1)]
    expected = (
        f"{SEASON}_AAA",
        "AAA",
        SEASON,
        None,
        245,
        -2,
        3,
        4,
        52.5,
        None,
        7.0,
        8.0,
    )
    assert_rows(store["team_game_stats"].read(), [expected])


def test_invalid_record_aborts_its_run_and_is_reported(spark, store, teams, caplog):
    files = [
        summary(1, "AAA,all,1,1,1,1,1,1,1,1"),
        summary(2, "AAA,all,,1,1,1,1,1,1,1", run_no=2),
    ]
    fetches = [
        fetch(1, entry(1), src_season=EARLY),
        fetch(2, entry(2), entry(3, gameDate="2024-02-30"), src_season=MIDDLE),
        fetch(3, entry(4)),
        fetch(4, entry(5), run_no=2, src_season=EARLY),
        fetch(5, entry(6), run_no=3),
        fetch(6, entry(7), run_no=3, http_status=503),
    ]
    sources = (
        frame(spark, "summary_files", files),
        frame(spark, "schedule_fetches", fetches),
        teams,
    )
    report = load_all(*sources, store.root, [EARLY, MIDDLE, LATE, LATE])

    assert len(report.steps) == 18
    assert [step[:4] for step in report.steps if step.outcome != "committed"] == [
        (1, "games", MIDDLE, "failed"),
        (1, "games", LATE, "not_reached"),
        (2, "team_game_stats", LATE, "failed"),
        *((2, "games", season, "not_reached") for season in (EARLY, MIDDLE, LATE)),
    ]
    assert_rows(store["games"].read().select("game_id"), [("1",), ("6",)])
    assert_rows(
        report.skipped_responses(), [("games", 3, LATE, 6, "AAA", "http_error")]
    )
    assert_rows(
        report.invalid_records().drop("content"),
        [
            ("games", 1, MIDDLE, 2, 2, "bad_date"),
            ("team_game_stats", 2, LATE, 2, 1, "missing_count"),
        ],
    )
    assert_rows(
        report.sources().where("status NOT IN ('loaded', 'never_fetched')"),
        [
            ("schedule", EARLY, "AAA", "stale", 2, 1),
            ("schedule", MIDDLE, "AAA", "not_committed", 1, None),
            ("summary", LATE, "L1", "stale", 2, 1),
        ],
    )
    assert "2024-02-30" in caplog.text and "http_error" in caplog.text

    versions = [table.version for table in store.tables.values()]
    assert load_all(*sources, store.root, [EARLY, MIDDLE, LATE]).steps == report.steps
    assert [table.version for table in store.tables.values()] == versions


CORRECTING_RUNS = [
    fetch(1, entry(1, 1), entry(2, 1), src_season=EARLY),
    fetch(2, entry(2, 2, season=MIDDLE), entry(3, 2), src_season=MIDDLE),
    fetch(3, entry(9, gameDate="TBD")),
    fetch(4, entry(1, 4), run_no=2, src_season=EARLY),
]


def test_join_with_existing_games_reuses_deduplication_shuffle(
    spark, store, teams, configured, plans_run
):
    games = store["games"]
    fetches = frame(spark, "schedule_fetches", CORRECTING_RUNS)
    games.append(
        frame(spark, "games", [game("1", 0, "AAA", "BBB"), game("7", 0, "AAA", "BBB")])
    )
    with configured({"spark.sql.autoBroadcastJoinThreshold": -1}):
        plans = plans_run(lambda: load_games(games, fetches, teams))
    (dedup_plan,) = [plan for plan in plans if "max(struct(run_no" in plan]
    assert "LeftOuter" in dedup_plan and dedup_plan.count("Exchange") == 2
    assert_rows(
        games.read().select("game_id", "home_score"),
        [("1", 4), ("2", 2), ("3", 2), ("7", None)],
    )


def test_load_is_idempotent_with_existing_duplicates_nulls_and_duplicate_files(
    spark, store
):
    stats = store["team_game_stats"]
    existing_rows = [
        {"game_id": f"{SEASON}_{team}", "team": team, "season": SEASON}
        for team in ("AAA", "BBB")
    ]
    stats.append(frame(spark, "team_game_stats", existing_rows * 2))
    files = [
        summary(1, "AAA,all,1,1,1,1,,,,", "CCC,all,2,2,2,2,,,,", ",all,3,3,3,3,,,,"),
        summary(2, body=None),
    ]
    for _ in range(2):
        load_team_stats(stats, frame(spark, "summary_files", files * 2))
        assert_rows(
            stats.read().select("team", "goals_for"),
            [("AAA", 1), ("BBB", None)] * 2 + [("CCC", 2)],
        )
        assert stats.version == 2


@pytest.mark.parametrize("commits_before_the_crash", [0, 1, 2])
def test_resuming_after_crash_produces_same_table(
    spark, store, teams, monkeypatch, commits_before_the_crash
):
    fetches = frame(spark, "schedule_fetches", CORRECTING_RUNS)
    original_upsert = Table.upsert

    def failing_upsert(table, *args, **kwargs):
        if table.version == commits_before_the_crash:
            raise ConnectionError
        original_upsert(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "upsert", failing_upsert)
        resume_games(store["games"], fetches, teams)

    reopened_table = Store(spark, store.root)["games"]
    resume_games(reopened_table, fetches, teams)
    assert_rows(
        reopened_table.read().select("game_id", "home_score"),
        [("1", 4), ("2", 2), ("3", 2)],
    )
    assert reopened_table.version == 3


def test_stop_after_does_not_commit_later_steps(spark, store, teams):
    resume_games(
        store["games"],
        frame(spark, "schedule_fetches", CORRECTING_RUNS),
        teams,
        stop_after=LoadStep(1, EARLY),
    )
    assert_rows(
        store["games"].read().select("game_id", "home_score"), [("1", 1), ("2", 1)]
    )
    assert store["games"].progress == [1, EARLY]

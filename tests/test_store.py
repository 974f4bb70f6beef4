"""Tests for keyed table operations and the atomicity of failed writes."""

import re
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from matchup_analytics.plans.maintenance import (
    games_as_of,
    schema_check,
    upsert_games,
    upsert_latest_market_odds,
    upsert_latest_odds,
)
from matchup_analytics.plans.maintenance_sql import GAMES_AS_OF_TEMPLATE
from matchup_analytics.schemas import GAMES, STORED_TABLES
from matchup_analytics.store.database import Store
from matchup_analytics.store.files import HadoopDirectory
from matchup_analytics.store.inserts import insert
from matchup_analytics.store.spec import SchemaError
from matchup_analytics.store.table import (
    BUCKETS_SETTING,
    ConstraintError,
    Table,
    save_table,
)
from tests.builders import NOON, SEASON, frame, game, write_parquet_file
from tests.compare import assert_matches_sql, assert_rows, count_rows_written

OLD_GAME = game("old", -300, "AAA", "BBB", 1, 0, season="20232024")
NEW_GAME = game("new", 0, "BBB", "AAA", 2, 3)


@pytest.fixture
def games(spark, tmp_path):
    table = Table(spark, str(tmp_path), GAMES)
    table.append(frame(spark, "games", [OLD_GAME, NEW_GAME]))
    return table


def assert_rows_match_dicts(df, *expected):
    assert_rows(df, [row.values() for row in expected])


def test_reopening_table_preserves_rows_and_definition(spark, tmp_path, games):
    reopened = Store(spark, str(tmp_path))["games"]
    assert_rows_match_dicts(reopened.read(), OLD_GAME, NEW_GAME)
    assert reopened.version == games.version == 1
    assert reopened.definition["defaults"] == {"went_to_ot": False}


def test_upsert_rewrites_only_affected_partitions(spark, games):
    before_df = games.read()
    unaffected_files = games.read(["20232024"]).inputFiles()
    corrected = {**NEW_GAME, "home_score": None}
    games.upsert(frame(spark, "games", [corrected]))
    assert_rows_match_dicts(games.read(), OLD_GAME, corrected)
    assert games.read(["20232024"]).inputFiles() == unaffected_files
    assert_rows_match_dicts(before_df, OLD_GAME, NEW_GAME)


def test_upsert_skips_unchanged_rows_and_limits_write_amplification(spark, tmp_path):
    season_games = [game(str(i), 0, "AAA", "BBB") for i in range(1000)]
    table = Table(spark, str(tmp_path), GAMES)
    table.append(frame(spark, "games", season_games))
    assert (
        len(
            table.read_near(
                frame(spark, "games", season_games[:1]).select("game_id")
            ).inputFiles()
        )
        == 1
    )
    actions = table.upsert(
        frame(spark, "games", [{**season_games[0], "home_score": 1}, *season_games[1:]])
    )
    assert_rows(actions, [("0", "updated")])
    assert (
        count_rows_written(tmp_path)["games"] - len(season_games)
        < len(season_games) / 6
    )


def test_season_filter_prunes_partitions(spark, tmp_path, games, capsys):
    nonstandard_game = game("odd", 0, "AAA", "BBB", season="other")
    games.append(frame(spark, "games", [nonstandard_game]))
    for row in (NEW_GAME, nonstandard_game):
        filtered_df = Table.load(spark, str(tmp_path), "games").where(
            col("season") == row["season"]
        )
        assert_rows_match_dicts(filtered_df, row)
        filtered_df.explain("formatted")
        assert re.search(
            rf"PartitionFilters: .*= {row['season']}\)", capsys.readouterr().out
        )


def test_upsert_removes_row_from_old_partition_when_season_changes(spark, games):
    moved = {**OLD_GAME, "season": ""}
    games.upsert(frame(spark, "games", [moved]))
    assert_rows_match_dicts(games.read(), moved, NEW_GAME)


def test_upsert_rewrites_partitions_with_one_shuffle_and_no_join(
    spark, games, plans_run
):
    corrected = {**NEW_GAME, "home_score": 9}
    *_, write_plan = plans_run(lambda: games.upsert(frame(spark, "games", [corrected])))
    assert write_plan.count("Exchange") == 1 and "Join" not in write_plan
    assert_rows_match_dicts(games.read(), OLD_GAME, corrected)


@pytest.mark.parametrize(
    "spec", [GAMES, replace(GAMES, layout=None), replace(GAMES, spread_by=None)]
)
def test_upsert_preserves_existing_duplicates_and_moves_rows_between_nonstandard_seasons(
    spark, tmp_path, spec
):
    duplicate, nonstandard, blank = (
        game(name, 0, "", "BBB", season=name) for name in ("twice", "odd", "")
    )
    table = Table(spark, str(tmp_path), spec)
    table.append(
        frame(
            spark,
            "games",
            [OLD_GAME, OLD_GAME, NEW_GAME, duplicate, duplicate, nonstandard, blank],
        )
    )
    season_updates = [
        (OLD_GAME, SEASON),
        (NEW_GAME, OLD_GAME["season"]),
        (nonstandard, "other"),
        (blank, SEASON),
    ]
    moved = [{**row, "season": season} for row, season in season_updates]
    table.upsert(frame(spark, "games", moved))
    assert_rows_match_dicts(table.read(), *moved, moved[0], duplicate, duplicate)


def test_large_partition_is_rewritten_by_multiple_tasks(spark, tmp_path, configured):
    season_games = [game(str(i), 0, "AAA", "BBB") for i in range(1000)]
    updates = [{**row, "home_score": 1} for row in season_games[:100]]
    with configured({BUCKETS_SETTING: 1, "spark.sql.files.maxPartitionBytes": "2k"}):
        table = Table(spark, str(tmp_path), GAMES)
        table.append(frame(spark, "games", season_games))
        table.upsert(frame(spark, "games", updates))
    assert len(table.read().inputFiles()) > 1
    assert_rows_match_dicts(table.read(), *updates, *season_games[100:])


def test_delete_can_empty_partition_and_table(spark, games):
    games.delete(frame(spark, "games", [OLD_GAME]).select("game_id"))
    assert_rows_match_dicts(games.read(), NEW_GAME)
    games.delete(frame(spark, "games", [OLD_GAME, NEW_GAME]).select("game_id"))
    assert games.is_empty()
    assert games.read().dtypes == list(GAMES.columns.items())


def test_deleting_unknown_keys_commits_nothing(spark, games):
    games.delete(frame(spark, "games", [{"game_id": " old"}, {}]).select("game_id"))
    assert games.version == 1


def test_failed_write_leaves_table_unchanged(spark, games):
    df = frame(spark, "games", [OLD_GAME, NEW_GAME]).repartition(2)
    failing_df = df.withColumn(
        "home_team", when(col("game_id") == "new", raise_error("lost")).otherwise("X")
    )
    with pytest.raises(Exception, match="lost"):
        games.overwrite(failing_df)
    assert_rows_match_dicts(games.read(), OLD_GAME, NEW_GAME)


def test_failed_commit_leaves_table_unchanged(spark, games, monkeypatch):
    def raise_storage_error(*_):
        raise OSError("storage is down")

    monkeypatch.setattr(HadoopDirectory, "write_new", raise_storage_error)
    with pytest.raises(OSError):
        games.upsert(frame(spark, "games", [{**NEW_GAME, "home_score": 9}]))
    assert_rows_match_dicts(games.read(), OLD_GAME, NEW_GAME)
    assert len(games.unused_folders()) == 1


def test_committed_version_cannot_be_overwritten(spark, tmp_path):
    directory = HadoopDirectory(spark, str(tmp_path))
    directory.write_new("version", b"first")
    with pytest.raises(FileExistsError):
        directory.write_new("version", b"second")
    assert directory.read("version") == b"first"


@pytest.mark.parametrize(
    "rows",
    [
        [NEW_GAME, {**NEW_GAME, "home_score": 9}],
        [{**NEW_GAME, "date": None}],
        [{**NEW_GAME, "game_id": None}],
    ],
)
def test_upsert_rejects_duplicate_keys_and_nulls_in_required_columns(
    spark, games, rows
):
    with pytest.raises(ConstraintError):
        games.upsert(frame(spark, "games", rows))
    assert games.version == 1


@pytest.mark.parametrize("missing", ["game_id", "date"])
def test_ordered_upsert_selects_and_validates_latest_row_per_key(spark, games, missing):
    incomplete = {**NEW_GAME, "home_score": 8, missing: None}
    latest = {**NEW_GAME, "home_score": 7}
    with pytest.raises(ConstraintError):
        games.upsert(
            frame(spark, "games", [NEW_GAME, incomplete]), order=["home_score"]
        )
    games.upsert(frame(spark, "games", []), order=["home_score"])
    assert games.version == 1
    actions = games.upsert(
        frame(spark, "games", [OLD_GAME, latest, latest, {**NEW_GAME, "date": None}]),
        order=["home_score"],
    )
    assert_rows(actions, [("new", "updated")])
    assert_rows_match_dicts(games.read(), OLD_GAME, latest)


def test_append_rejects_nulls_in_required_columns(spark, games):
    with pytest.raises(Exception, match="requires game_id"):
        games.append(frame(spark, "games", [game("third", 1, None, "AAA")]))
    assert games.version == 1


def test_writes_reject_missing_columns_and_type_mismatches(spark, games):
    df = frame(spark, "games", [NEW_GAME])
    with pytest.raises(SchemaError, match="season must be string, found None"):
        games.upsert(df.drop("season"))
    with pytest.raises(SchemaError, match="home_score must be int, found string"):
        insert(games, df.withColumn("home_score", lit("2")))


@pytest.mark.parametrize("name", STORED_TABLES)
def test_insert_enforces_constraints_on_every_table(spark, tmp_path, name):
    table = Store(spark, str(tmp_path))[name]
    row = {
        **NEW_GAME,
        "team": "AAA",
        "bookmaker": "book",
        "source": "market",
        "fetched_at": NOON,
    }
    incomplete = {**row, table.spec.not_null[0]: None}
    outcomes = insert(table, frame(spark, name, [incomplete, row, row]))
    assert_rows(outcomes.select("outcome"), [("missing_required",), ("inserted",)])
    assert_rows(
        insert(table, frame(spark, name, [row])).select("outcome"), [("duplicate_key",)]
    )
    assert table.read().count() == 1


def test_compaction_preserves_rows_and_leaves_old_directories_unreferenced(
    spark, tmp_path, configured
):
    with configured({BUCKETS_SETTING: 1}):
        games = Table(spark, str(tmp_path), GAMES)
        third_game = game("third", 1, "AAA", "BBB")
    games.append(frame(spark, "games", [OLD_GAME, NEW_GAME]))
    games.append(frame(spark, "games", [third_game]))
    assert games.unused_folders() == []
    games.compact()
    assert_rows_match_dicts(games.read(), OLD_GAME, NEW_GAME, third_game)
    assert [Path(directory).parent.name for directory in games.unused_folders()] == [
        f"part={SEASON}"
    ] * 2

    games.compact(buckets=64)
    games.upsert(frame(spark, "games", [{**third_game, "home_score": 1}]))
    assert_rows_match_dicts(
        games.read(), OLD_GAME, NEW_GAME, {**third_game, "home_score": 1}
    )
    assert len(games.read().inputFiles()) == 3


def test_save_table_overwrites_previous_result(spark, tmp_path):
    save_table(frame(spark, "games", [OLD_GAME]), str(tmp_path), "result", ("game_id",))
    save_table(frame(spark, "games", [NEW_GAME]), str(tmp_path), "result", ("game_id",))
    assert_rows_match_dicts(Table.load(spark, str(tmp_path), "result"), NEW_GAME)


def test_sql_parameters_prevent_injection(spark, tmp_path, games):
    store = Store(spark, str(tmp_path))
    statement = "SELECT * FROM games WHERE home_team = :team"
    assert_rows_match_dicts(store.sql(statement, {"team": "AAA"}), OLD_GAME)
    assert_rows_match_dicts(store.sql(statement, {"team": "x' OR 1 = 1 --"}))


def test_sql_leaves_session_temp_views_unchanged(spark, tmp_path, games):
    spark.range(7).createOrReplaceTempView("games")
    result_df = Store(spark, str(tmp_path)).sql("SELECT * FROM games")
    assert spark.table("games").count() == 7 and not spark.catalog.tableExists("odds")
    spark.catalog.dropTempView("games")
    assert_rows_match_dicts(result_df, OLD_GAME, NEW_GAME)


@pytest.mark.parametrize(
    "job, table",
    [(upsert_latest_odds, "odds"), (upsert_latest_market_odds, "market_odds")],
)
def test_repeated_odds_upsert_commits_no_new_version(
    spark, awkward_dir, tmp_path, job, table
):
    for _ in range(2):
        job(spark, awkward_dir, str(tmp_path))
        assert Store(spark, str(tmp_path))[table].version == 2


def test_upsert_games_is_idempotent(spark, awkward_dir, tmp_path):
    first_run, second_run = (
        upsert_games(spark, awkward_dir, str(tmp_path)) for _ in range(2)
    )
    assert {row.action for row in first_run.collect()} == {
        "inserted",
        "updated",
        "unchanged",
    }
    assert_rows(second_run, [(*row[:-1], "unchanged") for row in first_run.collect()])
    assert Store(spark, str(tmp_path))["games"].version == 2


def test_games_as_of_includes_submissions_at_cutoff(spark, awkward_dir):
    cutoff = "2024-11-03 01:00:00"
    assert_matches_sql(
        games_as_of(spark, awkward_dir, cutoff),
        awkward_dir,
        GAMES_AS_OF_TEMPLATE.format(cutoff),
    )


def test_schema_check_reports_missing_extra_and_mistyped_columns(spark, tmp_path):
    write_parquet_file(tmp_path / "odds_quotes.parquet", "odds_quotes", [])
    mismatched_df = (
        frame(spark, "games", [NEW_GAME])
        .withColumn("home_score", lit(2**40))
        .withColumnRenamed("date", "Date")
    )
    mismatched_df.write.parquet(str(tmp_path / "games.parquet"))
    report = {
        tuple(row[:2]): tuple(row[2:])
        for row in schema_check(spark, str(tmp_path)).collect()
    }
    assert report["games", "home_score"] == ("games", "int", "bigint", "wrong_type")
    assert report["games", "date"] == ("games", "date", None, "missing")
    assert report["games", "Date"] == ("games", None, "date", "extra")
    assert report["odds_quotes", "fetched_at"] == (
        "odds",
        "timestamp_ntz",
        "timestamp_ntz",
        "ok",
    )
    assert {
        status for (table, _), (*_, status) in report.items() if table == "odds"
    } == {"missing"}

"""End-to-end CLI tests, from landing files to features."""

import json

import pytest

from matchup_analytics.cli import main
from matchup_analytics.plans.catalog import JOBS
from matchup_analytics.store.table import Table
from tests.builders import HEADER, SEASON, entry
from tests.compare import assert_rows

RUN_PARTITION = f"run_no=1/src_season={SEASON}"


def write_landing_files(folder, files):
    for path, text in {
        "teams.json": json.dumps([{"abbr": "BBB"}, {"abbr": "AAA"}], indent=2),
        **files,
    }.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(text, encoding="utf-8")
    return str(folder)


def test_load_sql_and_run_commands_end_to_end(spark, tmp_path, capsys):
    landing_dir = write_landing_files(
        tmp_path / "landing",
        {
            f"schedules/{RUN_PARTITION}/src_team=AAA/schedule.json": json.dumps(
                {"games": [entry(1, 9), entry(2, 0)]}, indent=2
            ),
            f"schedules/{RUN_PARTITION}/src_team=BBB/schedule.json": json.dumps(
                {"games": [entry(1, 5)]}
            ),
            f"schedules/{RUN_PARTITION}/src_team=BBB/cut_off.json": '{"games": [',
            f"summaries/{RUN_PARTITION}/league=L1/teams.csv": f"\N{BYTE ORDER MARK}{HEADER}\nAAA,all,6,4,1,1,0.6,0.5,3,1\n",
        },
    )
    store_dir = str(tmp_path / "store")
    features_dir = str(tmp_path / "features")
    assert (
        main(
            [
                "load",
                "--landing",
                landing_dir,
                "--store",
                store_dir,
                "--seasons",
                SEASON,
            ]
        )
        == 0
    )
    assert "committed" in capsys.readouterr().out

    statement = "SELECT sum(home_score) * 111 FROM games WHERE home_team = :t"
    assert main(["sql", statement, "--data", store_dir, "--set", "t=AAA"]) == 0
    assert "555" in capsys.readouterr().out

    assert (
        main(["run", "season_features", "--data", store_dir, "--to", features_dir]) == 0
    )
    features_df = spark.read.parquet(features_dir).select(
        "game_id", "home_win", "home_gf_per_game", "away_cf_pct"
    )
    assert_rows(features_df, [("1", 1, 3.0, None), ("2", 0, 3.0, None)])


def test_load_reports_empty_and_missing_files_and_prefers_latest_file(
    spark, tmp_path, capsys
):
    files = {
        f"summaries/{RUN_PARTITION}/league=L 1/copy {n}.csv": f"{HEADER}\nAAA,all,{n},1,1,1,1,1,1,1"
        for n in range(1, 12)
    }
    files[f"schedules/{RUN_PARTITION}/src_team=AAA/empty.json"] = ""
    landing_dir = write_landing_files(tmp_path / "landing", files)
    store_dir = str(tmp_path / "store")
    assert (
        main(
            [
                "load",
                "--landing",
                landing_dir,
                "--store",
                store_dir,
                "--seasons",
                SEASON,
            ]
        )
        == 0
    )
    status_lines = capsys.readouterr().out.splitlines()[-2:]
    assert status_lines == [
        f"failed: schedule of AAA for {SEASON}",
        f"never_fetched: schedule of BBB for {SEASON}",
    ]
    assert_rows(
        Table.load(spark, store_dir, "team_game_stats").select("goals_for"), [(11,)]
    )


def test_invalid_record_returns_nonzero_exit_code(spark, tmp_path):
    files = {
        f"schedules/{RUN_PARTITION}/src_team=AAA/schedule.json": json.dumps(
            {"games": [entry(1, gameDate="TBD")]}
        )
    }
    assert (
        main(
            [
                "load",
                "--landing",
                write_landing_files(tmp_path / "landing", files),
                "--store",
                str(tmp_path / "store"),
            ]
        )
        == 1
    )


def test_job_option_types_are_inferred_from_defaults(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "form")
    main(
        [
            "run",
            "rolling_form",
            "--data",
            awkward_dir,
            "--to",
            output_dir,
            "--set",
            "window=3",
            "--set",
            "team=OVK1",
        ]
    )
    actual_df = (
        spark.read.parquet(output_dir).groupBy("team").max("rolling_games_available")
    )
    assert_rows(actual_df, [("OVK1", 3)])


def test_unknown_option_error_lists_valid_options(capsys):
    with pytest.raises(SystemExit):
        main(["run", "rolling_form", "--data", "anywhere", "--set", "size=3"])
    assert "it has: window, team" in capsys.readouterr().err


def test_list_command_prints_all_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )

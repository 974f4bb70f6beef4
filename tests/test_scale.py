"""Scalability tests for physical query plans and data skew handling."""

import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from matchup_analytics import runtime
from matchup_analytics.models.win_models import result_features
from matchup_analytics.operators.hot_keys import (
    profile_keys,
    apply_date_windows,
    apply_with_skew_split,
    prepare_for_skew_join,
)
from matchup_analytics.operators.repeats import deduplicate_by_key, with_row_origin
from matchup_analytics.operators.sequences import collapse_runs, with_previous
from matchup_analytics.plans.catalog import JOBS
from matchup_analytics.sources import schedules
from matchup_analytics.sources.inputs import read_input
from tests.compare import STATEMENTS, assert_matches_sql, assert_rows

# Maximum number of shuffles allowed per job when automatic broadcast joins are disabled.
SHUFFLES = {
    "game_lookup": 0,
    "team_game_log": 0,
    "consensus_odds": 1,
    "best_prices": 1,
    "games_played": 1,
    "rolling_form": 1,
    "season_to_date_form": 1,
    "decayed_form": 1,
    "rest_and_congestion": 1,
    "head_to_head_history": 1,
    "team_streaks": 1,
    "line_movement": 1,
    "rolling_matchup_features": 2,
    "per_game_rates": 2,
    "closing_consensus": 3,
}

# Per-job row count thresholds that make some, but not all, keys hot in the edge-case dataset.
HOT_KEY_THRESHOLDS = {
    "rolling_form": 45,
    "rolling_form_variants": 23,
    "upcoming_game_form": 53,
    "season_to_date_form": 6,
    "decayed_form": 45,
    "rest_and_congestion": 53,
    "head_to_head_history": 6,
    "team_streaks": 45,
    "game_version_history": 12,
    "line_movement": 24,
    "line_price_periods": 30,
    "market_asof_consensus": 24,
}


@pytest.fixture
def plan_of(spark, sample_dir, configured, capsys):
    def explain(name, **options):
        with configured({"spark.sql.autoBroadcastJoinThreshold": -1}):
            JOBS[name](spark, sample_dir, **options).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", SHUFFLES)
def test_plans_are_jvm_only_and_within_shuffle_limit(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= SHUFFLES[name]
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|Broadcast|SinglePartition", plan
    )


def test_short_and_long_form_windows_share_hot_key_detection(
    spark, awkward_dir, hot_keys, monkeypatch
):
    games = read_input(spark, awkward_dir, "games")
    expected = result_features(games).collect()
    monkeypatch.setattr(
        "matchup_analytics.operators.hot_keys.find_hot_keys",
        lambda *_: pytest.fail("A second probe"),
    )
    with hot_keys(HOT_KEY_THRESHOLDS["upcoming_game_form"]):
        assert_rows(result_features(games), expected)


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "EqualTo(game_id,7)" in plan_of("game_lookup", game_id="7")
    assert "Or(EqualTo(home_team,X),EqualTo(away_team,X))" in plan_of(
        "rolling_form", team="X"
    )
    assert (
        "struct<season:string,home_team:string,away_team:string,home_win:boolean>"
        in plan_of("games_played")
    )


@pytest.mark.parametrize("name", ["scan_schedule_json", "scan_season_csv"])
def test_scans_push_down_status_filter_and_do_not_shuffle_response_bodies(
    plan_of, name
):
    plan = plan_of(name)
    (scan,) = [node for node in plan.split("\n\n") if "body:string" in node]
    assert "EqualTo(http_status,200)" in scan
    assert not re.search(
        r"\) Exchange|Python|Pandas|Arrow|Cartesian|SinglePartition", plan
    )


@pytest.mark.parametrize("limit", [0, 100])
def test_deduplicates_with_and_without_broadcast(spark, configured, limit):
    source_df = runtime.snapshot(
        spark.range(30).selectExpr("'same' AS body", "least(id, 9) AS key")
    )
    with configured({runtime.BROADCAST_ROWS_SETTING: limit}):
        for df in (source_df, with_row_origin(source_df)):
            assert_rows(
                deduplicate_by_key(df, "key").select("body", "key"),
                [("same", key) for key in range(10)],
            )


def test_each_regular_schedule_is_parsed_once(spark, sample_dir, capsys):
    entries = schedules.flatten(
        schedules.parse_documents(read_input(spark, sample_dir, "schedule_fetches"))
    )
    entries.where("eligible AND fault IS NULL").explain("formatted")
    assert (
        capsys.readouterr().out.count(
            "from_json(StructField(values,ArrayType(StructType("
        )
        == 1
    )


@pytest.mark.parametrize("name", HOT_KEY_THRESHOLDS)
def test_hot_key_handling_matches_reference_sql(spark, awkward_dir, hot_keys, name):
    with hot_keys(HOT_KEY_THRESHOLDS[name]):
        assert_matches_sql(
            JOBS[name](spark, awkward_dir), awkward_dir, STATEMENTS[name]
        )


def test_default_threshold_detects_hot_key_with_a_third_of_the_rows(spark):
    df = spark.range(600_000).selectExpr("if(id % 3 = 0, -1, id % 1000) AS key")
    transforms = [
        lambda split_df, label=label: split_df.withColumn("plan", lit(label))
        for label in ("ordinary", "hot")
    ]
    counts = apply_with_skew_split(df, ["key"], *transforms).groupBy("plan").count()
    assert_rows(counts, [("hot", 200_000), ("ordinary", 400_000)])


def test_profile_keys_returns_exact_row_count(spark):
    df = spark.range(600_001).selectExpr(
        "if(id % 3 = 0, -1, nullif(id % 1000, 1)) AS key"
    )
    assert profile_keys(df, ["key"]) == (600_001, [(-1,)])
    assert profile_keys(df.limit(0), ["key"]) == (0, [])


def test_hot_key_with_identical_timestamps_is_split_across_partitions(spark, hot_keys):
    df = spark.range(8000).selectExpr(
        "'hot' AS key", "0 AS at", "id", "id DIV 3000 AS value"
    )
    with hot_keys(100):
        lagged_df = with_previous(df.union(df), ["key"], ["at", "id"], ["id"])
        result_pdf = (
            lagged_df.withColumn("task", spark_partition_id())
            .toPandas()
            .sort_values("id")
        )
        runs = (
            collapse_runs(df, ["key"], ["at", "id"], ["value"])
            .select("run_no", "value", "length")
            .collect()
        )
    assert result_pdf.task.value_counts().max() < 2000
    assert [previous and previous["id"] for previous in result_pdf.previous] == [
        None,
        *range(7999),
    ]
    assert result_pdf.id[result_pdf.is_last].tolist() == [7999]
    assert sorted(runs) == [(1, 0, 3000), (2, 1, 3000), (3, 2, 2000)]


def test_date_windows_preaggregate_hot_keys_by_day(spark, hot_keys):
    game_log = spark.range(3000).selectExpr(
        "'hot' AS team", "date_from_unix_date(int(id % 3)) AS date"
    )
    with hot_keys(100):
        windowed_df = apply_date_windows(
            game_log,
            ["team"],
            annotate=lambda df: df.selectExpr(
                "*", "count(*) OVER (PARTITION BY team) AS window_rows"
            ),
            condense=lambda df: df.distinct(),
        )
    assert_rows(windowed_df.groupBy("window_rows").count(), [(3, 3000)])


def test_skew_join_with_own_aggregate_splits_hot_key(spark, configured):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS key", "xxhash64(id) AS payload"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    }
    with configured(skew_join_conf):
        joined_df = df.join(
            prepare_for_skew_join(df.groupBy("key").count(), "key"), "key"
        )
        result_pdf = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert (
        len(result_pdf) == 60_000
        and result_pdf.task[result_pdf.key == -1].value_counts().max() < 10_000
    )


def test_snapshot_keeps_size_estimates_bounded_across_iterations(spark, capsys):
    df = spark.range(100)
    for _ in range(4):
        df = runtime.snapshot(df.join(df, "id"))
    df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)\)", capsys.readouterr().out)


def test_temporary_data_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert runtime.resolve_output_dir(spark).startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_temp_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime._create_temp_dir(master)

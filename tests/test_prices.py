"""Tests for odds calculations, accuracy of approximate feed metrics, and logged warnings."""

import math

import pytest

from matchup_analytics.operators import quotes
from matchup_analytics.plans import maintenance, markets
from matchup_analytics.plans.shared_sql import VALID_QUOTES
from tests.builders import frame, minutes_after_noon, quote
from tests.compare import assert_rows, query


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_converts_moneylines_to_probabilities(spark):
    quotes_df = frame(
        spark,
        "odds_quotes",
        [quote(1, 0, -150, 150), quote(2, 0, 100, -100), quote(3, 0, 99, -300)],
    )
    assert_rows(
        quotes.quote_probabilities(quotes_df).drop("game_id", "bookmaker"),
        [(1, 0.6, 0.4, 1.0, 0.6), (2, 0.5, 0.5, 1.0, 0.5), (3, None, 0.75, None, None)],
    )


def test_consensus_uses_latest_quote_per_bookmaker_as_of_each_tick(spark):
    quote_rows = [
        quote(1, 0, -300, 300),
        quote(3, 5, -150, 150),
        quote(2, 5, 400, -400),
    ]
    quote_rows += [quote(4, 2, 100, 100, bookmaker="another")]
    base_tick = {"game_id": "g", "source": "market", "home_prob": 0.5}
    ticks = [
        {**base_tick, "tick_id": minute, "fetched_at": minutes_after_noon(minute)}
        for minute in (-1, 0, 4, 5)
    ]
    result_df = quotes.consensus_at_ticks(
        frame(spark, "market_quotes", ticks), frame(spark, "odds_quotes", quote_rows)
    )
    expected = [(-1, 0, None), (0, 1, 0.75), (4, 2, 0.625), (5, 2, 0.55)]
    assert_rows(
        result_df.select("tick_id", "num_bookmakers", "consensus_prob"), expected
    )


def test_warns_on_empty_odds_table(spark, empty_dir, caplog):
    markets.consensus_odds(spark, empty_dir)
    assert "odds table is empty" in caplog.text


def test_logs_rejected_tick_count(spark, awkward_dir, caplog):
    maintenance.upsert_latest_market_odds(spark, awkward_dir)
    rejected = query(
        awkward_dir,
        """SELECT DISTINCT tick_id FROM market_quotes WHERE game_id IS NULL OR source IS NULL
           OR home_prob NOT BETWEEN 0 AND 1 OR away_prob NOT BETWEEN 0 AND 1""",
    )
    assert f"Skipped {len(rejected)} ticks" in caplog.text


def test_approx_feed_coverage_is_within_tolerance(spark, data_dir):
    exact = query(
        data_dir,
        """SELECT bookmaker, period, count(*) AS n, count(DISTINCT game_id) AS games, count(DISTINCT quote_id) AS quotes
           FROM (SELECT *, unnest([strftime(fetched_at, '%Y-%m'), 'all']) AS period FROM odds_quotes)
           WHERE bookmaker IS NOT NULL GROUP BY ALL""",
    )
    merged = exact.merge(
        markets.approx_feed_coverage(spark, data_dir).toPandas(), how="outer"
    )
    assert (merged.feed_rows == merged.n).all()
    for column in ("games", "quotes"):
        assert merged[f"distinct_{column}"].tolist() == pytest.approx(
            merged[column].tolist(), rel=0.04, abs=1
        )


def test_approx_quantiles_are_within_half_a_percentile(spark, data_dir):
    exact = query(
        data_dir,
        f"SELECT *, epoch(received_at - fetched_at) AS delay_seconds FROM ({VALID_QUOTES})",
    )
    estimates = markets.approx_bookmaker_quantiles(spark, data_dir).collect()
    assert len(estimates) == 8 * exact.bookmaker.nunique()
    for bookmaker, metric, percentile, n, estimate in estimates:
        values = sorted(exact[exact.bookmaker == bookmaker][metric])
        min_rank = max(1, math.floor((percentile - 0.5) * n / 100))
        max_rank = min(n, math.ceil((percentile + 0.5) * n / 100) + 1)
        assert (
            n == len(values)
            and values[min_rank - 1] - 1e-9 <= estimate <= values[max_rank - 1] + 1e-9
        )


def test_finds_all_hot_games_with_exact_counts(spark, data_dir):
    exact = query(
        data_dir,
        """SELECT date_trunc('week', fetched_at)::DATE::VARCHAR AS week, game_id, count(*) AS n,
                  (sum(n) OVER (PARTITION BY week))::BIGINT AS total
           FROM odds_quotes WHERE game_id IS NOT NULL GROUP BY week, game_id QUALIFY n >= 0.0045 * total""",
    )
    result_df = markets.approx_hot_games(spark, data_dir)
    assert_rows(
        result_df.withColumn("week_start", result_df.week_start.cast("string")),
        exact.to_numpy().tolist(),
    )

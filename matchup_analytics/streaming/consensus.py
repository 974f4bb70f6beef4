"""Live consensus odds per game, computed from each bookmaker's latest quote."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from matchup_analytics.operators.odds import consensus
from matchup_analytics.operators.quotes import (
    LINES,
    QUOTE_ORDER,
    SERIES,
    filter_keyed_quotes,
    with_implied_probabilities,
)
from matchup_analytics.operators.sequences import get_latest_per_key
from matchup_analytics.runtime import checkpoint
from matchup_analytics.store.spec import ByPeriod
from matchup_analytics.store.table import Table
from matchup_analytics.streaming.runner import process_available_batches


def maintain_consensus(quotes_df: DataFrame, root: str) -> DataFrame:
    """Incrementally update the consensus table.

    The only state is a table of the latest quote per game and bookmaker. Duplicate and older quotes never overwrite
    a stored quote, so the feed needs no deduplication. Each batch reads only the buckets of the games it contains.
    """
    stream_df = filter_keyed_quotes(quotes_df).select(*SERIES, *QUOTE_ORDER, *LINES)
    state_table = Table.for_rows(
        stream_df,
        root,
        "current_quotes",
        SERIES,
        ByPeriod("fetched_at", "quarter"),
        "game_id",
    )
    layout = ByPeriod("last_fetched_at", "quarter")
    consensus_table = Table.for_rows(
        _per_game(state_table.read()),
        root,
        "consensus",
        ("game_id",),
        layout,
        "game_id",
    )

    def process_batch(batch_df: DataFrame) -> None:
        latest_df = get_latest_per_key(batch_df, SERIES, QUOTE_ORDER)
        if state_table.is_empty():
            state_table.append(latest_df)
            consensus_table.append(_per_game(state_table.read()))
            return
        state_table.upsert(
            latest_df,
            unless=expr(
                "(stored.fetched_at, stored.quote_id) > (fetched_at, quote_id)"
            ),
        )
        # Recompute every game in the batch, changed or not, so a retry after a failure still updates the consensus.
        game_ids_df = checkpoint(batch_df.select("game_id").distinct())
        consensus_table.upsert(
            _per_game(
                state_table.read_near(game_ids_df).join(
                    game_ids_df, "game_id", "left_semi"
                )
            )
        )

    process_available_batches(stream_df, consensus_table, process_batch)
    return consensus_table.read()


def _per_game(quotes_df: DataFrame) -> DataFrame:
    return consensus(
        with_implied_probabilities(quotes_df),
        F.max("fetched_at").alias("last_fetched_at"),
    )

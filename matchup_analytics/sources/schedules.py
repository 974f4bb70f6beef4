"""Parse schedule documents: one JSON object per team and season, containing an array of games."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    expr,
    from_json,
    get,
    isnull,
    lit,
    ltrim,
    posexplode_outer,
    size,
    transform,
    when,
    xxhash64,
)

from matchup_analytics.functions.text import to_date
from matchup_analytics.operators.repeats import deduplicate_by_key
from matchup_analytics.sources.responses import (
    successful_response_body,
    failure,
    filter_successful,
)

# The schedule feed's codes for a regular-season game, a final result and a game decided after regulation.
REGULAR_SEASON = 2
FINAL_STATES = ("OFF", "FINAL")
EXTRA_PERIODS = ("OT", "SO")

# Numeric fields are parsed as variants to distinguish a type mismatch from a missing value.
_TEAM_SCHEMA = "struct<abbrev: string, score: variant>"
_ENTRY_SCHEMA = f"""struct<
    id: string, season: string, gameType: variant, gameState: string, gameDate: string,
    homeTeam: {_TEAM_SCHEMA}, awayTeam: {_TEAM_SCHEMA}, gameOutcome: struct<lastPeriodType: string>>"""

_NO_LIMIT = str(2**31 - 1)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), _NO_LIMIT),
}

ENTRY_COLUMNS = (
    "fetch_id",
    "entry_no",
    "run_no",
    "src_season",
    "src_team",
    "game_id",
    "season",
    "game_type",
    "game_state",
    "game_date",
    "home_team",
    "home_score",
    "away_team",
    "away_score",
    "last_period_type",
)


def parse_documents(fetches: DataFrame) -> DataFrame:
    """Parse each response body into a ``games`` array, or record the reason it is unusable in ``failure``."""
    # Spark ignores content after the first JSON value, so wrap the body in an array between two sentinels. They hold
    # the body's hash, which it cannot contain: closing the array early or adding elements drops or shifts a sentinel.
    body_hash = xxhash64("body").cast("string")
    sentinel = concat(lit('{"seal":"'), body_hash, lit('"}'))
    envelope = concat(
        lit('{"values":['),
        sentinel,
        lit(","),
        successful_response_body(),
        lit(","),
        sentinel,
        lit("]}"),
    )

    def parse_envelope(element_type: str) -> Column:
        return from_json(
            envelope,
            f"values array<{element_type}>, mismatch string",
            _STRICT_JSON_OPTIONS,
        )

    def has_valid_sentinels(values: Column, expected: Column) -> Column:
        return (
            (size(values) == 3)
            & (get(values, 0) == expected)
            & (get(values, 2) == expected)
        )

    # A single schema mismatch makes the typed parse lose the whole array. Those rare documents are reparsed as
    # strings, which fails only on invalid syntax, and then parsed entry by entry.
    matches_schema = col("typed.mismatch").isNull()
    fallback_is_valid = exists(
        array(parse_envelope("string")),
        lambda parsed: parsed.mismatch.isNull()
        & has_valid_sentinels(parsed["values"], sentinel),
    )
    is_well_formed = when(
        matches_schema, has_valid_sentinels(col("typed.values.seal"), body_hash)
    ).otherwise(fallback_is_valid)
    entries = from_json("body", "games array<string>", _STRICT_JSON_OPTIONS)["games"]
    games = when(matches_schema, get("typed.values", 1)["games"]).otherwise(
        transform(
            entries, lambda entry: from_json(entry, _ENTRY_SCHEMA, _STRICT_JSON_OPTIONS)
        )
    )
    return (
        fetches.withColumn(
            "typed",
            parse_envelope(f"struct<seal: string, games: array<{_ENTRY_SCHEMA}>>"),
        )
        .withColumn(
            "failure",
            failure(ltrim("body", lit(" \t\r\n")).startswith("{") & is_well_formed),
        )
        .withColumn("games", when(isnull("failure"), games))
        .drop("typed", "body", "http_status")
    )


def flatten(documents: DataFrame) -> DataFrame:
    """Explode ``games`` into typed rows. A document without entries yields one row with a null ``entry_no``.

    ``eligible`` flags completed regular-season games, and ``fault`` holds the validation error for such a game, if any.
    """
    entries = documents.select(
        "*", posexplode_outer("games").alias("position", "entry")
    ).selectExpr(
        *(name for name in documents.columns if name != "games"),
        "position + 1 AS entry_no",
        "entry",
        "entry.id AS game_id",
        "entry.season AS season",
        "try_cast(to_json(entry.gameType) AS int) AS game_type",
        "entry.gameState AS game_state",
        "entry.gameDate AS game_date",
        "entry.homeTeam.abbrev AS home_team",
        "try_cast(to_json(entry.homeTeam.score) AS int) AS home_score",
        "entry.awayTeam.abbrev AS away_team",
        "try_cast(to_json(entry.awayTeam.score) AS int) AS away_score",
        "entry.gameOutcome.lastPeriodType AS last_period_type",
    )
    is_eligible = (col("game_type") == REGULAR_SEASON) & col("game_state").isin(
        *FINAL_STATES
    )
    derived_cols = {
        "eligible": is_eligible.eqNullSafe(True),
        "date": to_date(col("game_date")),
        "home_win": expr("home_score > away_score"),
        "went_to_ot": col("last_period_type").isin(*EXTRA_PERIODS).eqNullSafe(True),
    }
    return entries.withColumns(derived_cols).withColumn("fault", _validation_error())


def read_entries(fetches: DataFrame) -> DataFrame:
    """Return the entries of all parseable fetches, deduplicating by ``fetch_id`` before parsing."""
    return flatten(
        parse_documents(deduplicate_by_key(filter_successful(fetches), "fetch_id"))
    ).where("entry_no IS NOT NULL")


def _validation_error() -> Column:
    return expr("""CASE
            WHEN NOT eligible THEN NULL
            WHEN game_id IS NULL THEN 'missing_id'
            WHEN season IS NULL THEN 'missing_season'
            WHEN date IS NULL THEN 'bad_date'
            WHEN home_team IS NULL OR away_team IS NULL THEN 'missing_team'
            WHEN home_score IS NULL AND string(entry.homeTeam.score) IS NOT NULL
              OR away_score IS NULL AND string(entry.awayTeam.score) IS NOT NULL THEN 'bad_score'
        END""")

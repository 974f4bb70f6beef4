"""A small synthetic test dataset in which nearly every row is an edge case."""

import csv
import datetime as dt
import io
import json
import random

from matchup_analytics.settings import SEASONS
from matchup_analytics.sources.summaries import FIELDS
from tests.builders import day, entry, fetch, summary

NAN = float("nan")

# Codes that differ only in case, whitespace or Unicode normalization, and two that sort differently in UTF-16.
TEAMS = ["OVK1", "ovk1", "OVK1 ", "\xc4B", "A\N{COMBINING DIAERESIS}B", "", 'O\'N,"x"']
TEAMS += [
    "\N{MATHEMATICAL DOUBLE-STRUCK CAPITAL A}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "ULN1",
]
ALL_SEASONS = [*SEASONS, *SEASONS, "20202021", "2024", "", "a/b=c"]
GAME_IDS = ["2025020000019999", "", " 7", "07", *map(str, range(260))]
REMOVED_IDS = [*GAME_IDS[:30], None, "x"]
BOOKMAKERS = ["book", "BOOK", "book ", "žirvan"]
MONEYLINES = [
    -150,
    -150,
    -150,
    130,
    130,
    100,
    -100,
    -110,
    245,
    99,
    -99,
    0,
    None,
    -(2**31),
    2**31 - 1,
]
PRICES = [0.5, 0.55, 0.4, 0.625, 0.3, 0.71, 0.0, 1.0, 58.0, -0.1, None, NAN]

# DST transitions in New York: clocks skip from 02:00 to 03:00 at the start, and repeat 01:00 to 02:00 at the end.
DST_START = dt.datetime(2025, 3, 9)
DST_END = dt.datetime(2024, 11, 3)

# Deliberately malformed and borderline response bodies.
EDGE_CASE_DOCUMENTS = [
    *(
        None,
        "",
        "null",
        "[]",
        "{}",
        "<html>down</html>",
        '{"games": [{"id": 1',
        '{"games": []} trailing',
    ),
    *(
        "{'games': []}",
        '{"games": null}',
        '{"games": 5}',
        '{"games": {"id": 1}}',
        ' \n{"games": [null, 4, "x", {}]}\n',
    ),
]
EDGE_CASE_SUMMARIES = [
    None,
    "",
    "<html>\ndown\n</html>",
    "team,situation\nOVK1,all",
    "\n" + ",".join(FIELDS),
]


def generate_edge_case_tables(seed=1):
    """Generate all input tables as lists of dicts."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp():
        minutes = choice(
            [
                0,
                30,
                60,
                60,
                90,
                120,
                150,
                180,
                1440,
                -1440,
                40000,
                rng.randrange(400),
                rng.randrange(400),
            ]
        )
        return choice([DST_START, DST_END]) + dt.timedelta(
            minutes=minutes, microseconds=choice([0, 0, 0, 1, -1])
        )

    def random_feed_times():
        fetched_at = random_timestamp()
        delay = dt.timedelta(
            seconds=choice([0, 1.5, 2, 60, 3600, 3600.000001, 90000, -5])
        )
        return {"fetched_at": fetched_at, "received_at": fetched_at + delay}

    def with_duplicates(rows):
        return rng.sample(
            rows + rng.choices(rows, k=len(rows) // 5), len(rows) + len(rows) // 5
        )

    def generate_odds(provider_column, names, count, make_values):
        keys = sorted(
            {(choice([*GAME_IDS[:90], "unknown"]), choice(names)) for _ in range(count)}
        )
        return [
            {
                "game_id": key,
                provider_column: name,
                "fetched_at": random_timestamp(),
                **make_values(),
            }
            for key, name in keys
        ]

    def generate_feed(id_column, provider_column, count, make_values):
        polled_games = [*GAME_IDS[:5], "unknown", None]
        names = [*BOOKMAKERS, None]
        keys = (
            {"game_id": choice(polled_games), provider_column: choice(names)}
            for _ in range(count)
        )
        return with_duplicates(
            [
                {id_column: i - 5, **key, **random_feed_times(), **make_values()}
                for i, key in enumerate(keys)
            ]
        )

    def random_moneylines():
        return choice(
            [
                {"home_ml": -150, "away_ml": 130},
                {"home_ml": choice(MONEYLINES), "away_ml": choice(MONEYLINES)},
            ]
        )

    def random_prices():
        return {"home_prob": choice(PRICES), "away_prob": choice(PRICES)}

    def random_moneylines_with_probs():
        return {
            **random_moneylines(),
            "home_implied_prob": choice(PRICES),
            "away_implied_prob": choice(PRICES),
        }

    games = [_random_game(rng, game_id) for game_id in GAME_IDS]
    games.append(
        {**_random_game(rng, "alone"), "home_team": "hermit", "away_team": "hermit"}
    )
    versions = games[:6] + [
        _random_game(rng, choice([*GAME_IDS[:8], "new", "newer"])) for _ in range(14)
    ]
    submissions = [
        {
            **choice(versions),
            choice([*games[0], *["nothing"] * 25]): None,
            "submission_id": i,
            "submitted_at": random_timestamp(),
        }
        for i in range(120)
    ]
    return {
        "games": games,
        "team_game_stats": _random_team_stats(rng),
        "odds": generate_odds(
            "bookmaker", BOOKMAKERS, 300, random_moneylines_with_probs
        ),
        "market_odds": generate_odds("source", BOOKMAKERS, 150, random_prices),
        "odds_quotes": generate_feed("quote_id", "bookmaker", 900, random_moneylines),
        "market_quotes": generate_feed("tick_id", "source", 300, random_prices),
        "game_submissions": with_duplicates(submissions),
        "game_removals": with_duplicates(
            [
                {
                    "request_id": i,
                    "game_id": choice(REMOVED_IDS),
                    "requested_at": random_timestamp(),
                }
                for i in range(25)
            ]
        ),
        "team_directory": [
            {
                "list_pos": 50 - i,
                "abbr": team,
                "league": choice(["L1", "L1", "L2", "all", None]),
            }
            for i, team in enumerate([*TEAMS[:7], *TEAMS[:3], None, "idle"])
        ],
        "schedule_fetches": with_duplicates(
            [{**row, "fetched_at": random_timestamp()} for row in _random_fetches(rng)]
        ),
        "summary_files": with_duplicates(_random_summaries(rng)),
    }


def _random_game(rng, game_id):
    choice = rng.choice
    return {
        "game_id": game_id,
        "season": choice(ALL_SEASONS),
        "date": day(
            choice(
                [-9000, -400, 33, 159, 159, 160, *range(0, 20, 2), rng.randrange(200)]
            )
        ),
        "home_team": choice(TEAMS),
        "away_team": choice(TEAMS),
        "home_score": choice([0, 1, 2, 3, 4, 7, None]),
        "away_score": choice([0, 1, 2, 3, 4, 7, None]),
        "home_win": choice([True, True, True, False, False, None]),
        "went_to_ot": choice([True, False, None]),
    }


def _random_team_stats(rng):
    season_by_key = {
        (f"{season}_{team}", team): season
        for season in ALL_SEASONS
        for team in TEAMS
        if rng.random() < 0.7
    }
    season_by_key |= {
        (str(number), rng.choice(TEAMS)): rng.choice(SEASONS) for number in range(12)
    }

    def random_metric(scale):
        return rng.choice([*[round(rng.random() * scale, 3)] * 9, 0.0, None, NAN])

    def random_count():
        return rng.choice([*range(12), None])

    return [
        {
            "game_id": game_id,
            "team": team,
            "season": season,
            "is_home": rng.choice([True, None]),
        }
        | {
            name: random_count()
            for name in ("goals_for", "goals_against", "shots_for", "shots_against")
        }
        | {
            "cf_pct": random_metric(1),
            "xgf_pct": random_metric(1),
            "hdcf": random_metric(90),
            "hdca": random_metric(90),
        }
        for (game_id, team), season in season_by_key.items()
    ]


def _random_request(rng):
    return {
        "run_no": rng.choice([1, 1, 2, 3, 4, 7]),
        "src_season": rng.choice([*SEASONS, "20202021"]),
        "http_status": rng.choice([*[200] * 10, 500, None]),
    }


def _random_fetches(rng):
    choice = rng.choice
    valid_overrides = [
        *(
            {},
            {},
            {"gameType": 1},
            {"gameType": "2"},
            {"gameType": None},
            {"gameState": "FUT", "gameDate": "TBD"},
        ),
        *(
            {"gameState": "FINAL"},
            {"gameState": "off"},
            {"gameDate": "2024-2-29"},
            {"season": "20232024"},
        ),
        *(
            {"gameOutcome": None},
            {"gameOutcome": {"lastPeriodType": "SO"}},
            {"gameOutcome": "OT"},
            {"extra": [{}]},
        ),
        *({"homeTeam": {"abbrev": team, "score": 1}} for team in TEAMS),
    ]
    invalid_overrides = [
        *(
            {"id": None},
            {"season": None},
            {"gameDate": "2023-02-29"},
            {"gameDate": "2024-10-01 "},
            {"awayTeam": None},
        ),
        *(
            {"awayTeam": "BBB"},
            *(
                {"awayTeam": {"abbrev": "B", "score": score}}
                for score in ("n/a", "3", 2.5, 2**40)
            ),
        ),
    ]

    def build_json_body(num_invalid):
        int_or_str_ids = (choice([int, str])(rng.randrange(250, 275)) for _ in range(9))
        games = [
            entry(game_id, choice([1, 3, None]), **choice(valid_overrides))
            for game_id in int_or_str_ids
        ]
        games += [
            entry(rng.randrange(250, 275), **choice(invalid_overrides))
            for _ in range(num_invalid)
        ]
        return json.dumps({"club": "x", "games": games}, indent=choice([None, 1]))

    requests = [_random_request(rng) for _ in range(130)]
    rows = [
        {
            **request,
            "body": build_json_body(request["run_no"] in (2, 4) and choice([0, 0, 2])),
        }
        for request in requests
    ]
    rows += [{"body": body} for body in EDGE_CASE_DOCUMENTS] + [
        {"run_no": 9, "src_season": "1999"}
    ]
    return [
        fetch(fetch_id, src_team=choice(TEAMS), **row)
        for fetch_id, row in enumerate(rows)
    ]


def _random_summaries(rng):
    choice = rng.choice

    def build_csv_body(inject_errors):
        header = rng.sample([*FIELDS, "team", "note", "goalsFor "], len(FIELDS) + 3)
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=choice(["\n", "\r\n"]),
            quoting=choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(header)
        for _ in range(12):
            situation = choice(
                ["all", "all", "all", "All", "all ", "5on5", "5on4", "4on5", ""]
            )
            allow_invalid = (
                situation != "all" or inject_errors and choice([True, False])
            )
            values_by_column = {
                "team": [*TEAMS, "NA"],
                "situation": [situation],
                "note": ['a, "b"', "", "\\"],
            }
            numbers = [
                "3",
                "245.9",
                "-1.5",
                "1e2",
                ".5",
                *(["", "NA", "NaN", "-", "12d", "Infinity"] if allow_invalid else []),
            ]
            row = [choice(values_by_column.get(name, numbers)) for name in header]
            writer.writerow(
                choice(
                    [
                        row,
                        row,
                        row,
                        [*row, "surplus"],
                        [],
                        row[:6] if inject_errors else row,
                    ]
                )
            )
        return buffer.getvalue()

    requests = [_random_request(rng) for _ in range(60)]
    rows = [
        {
            **request,
            "body": build_csv_body(request["run_no"] in (3, 4) and choice([0, 0, 1])),
        }
        for request in requests
    ]
    rows += [{"body": body} for body in EDGE_CASE_SUMMARIES]
    return [
        summary(file_id, league=choice(["L1", "L3"]), **row)
        for file_id, row in enumerate(rows)
    ]

"""Test the glob automaton against regexes, and URL rules against hand-written cases. All URLs are synthetic."""

import random
import re

import pyarrow as pa
import pytest

from matchup_analytics.llm.jobs import SITE_RULES, url_verdicts
from matchup_analytics.llm.jobs_sql import URL_VERDICTS_SQL
from matchup_analytics.llm.urls import GlobAutomaton, apply_url_rules, build_site_rules
from matchup_analytics.runtime import create_local_dataframe
from tests.compare import assert_rows
from tests.llm.corpus import get_query_plan, query_duckdb, with_clashing_columns

CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    (
        "http://EXAMPLE.com/en/a?b=/c#d",
        "example.com",
        "/en/a",
        "example.com/en/",
        "block",
    ),
    ("http://m.example.com/EN/", "m.example.com", "/EN/", "com/", "allow"),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://example.org/a.net/es/", "example.org", "/a.net/es/", None, "allow"),
    ("://net/fr/\n://x", "net", "/fr/\n://x", "net/fr/", "block"),
    ("http://É.net/es", "É.net", "/es", None, "allow"),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
    (
        "http://a.net/es/" + "x" * 1_000_000,
        "a.net",
        "/es/" + "x" * 1_000_000,
        "net/es/",
        "block",
    ),
]


def pages(spark, urls):
    return create_local_dataframe(
        spark, list(enumerate(urls)), "page_id long, url string"
    )


def glob_to_regex(glob):
    wildcards = {"*": "[^/]*", "?": "[^/]"}
    tokens = re.findall(r"\*+|\\?.", glob)
    return "".join(
        ".*" if token[:2] == "**" else wildcards.get(token) or re.escape(token[-1])
        for token in tokens
    )


@pytest.mark.parametrize("seed", range(20))
def test_automaton_first_match_agrees_with_individual_regexes(seed):
    rng = random.Random(seed)
    tokens = [*"aab/é*?", "**", r"\*"]
    globs = [
        "".join(rng.choices(tokens, k=rng.randint(seed % 5, 8)))
        for _ in range(3 * seed)
    ] + ["a" * 150 + "*"]
    texts = [
        "".join(rng.choices("aaab/é*z", k=rng.randrange(9))) for _ in range(300)
    ] + ["a" * 149, "a" * 151]
    patterns = [re.compile(glob_to_regex(glob)) for glob in globs]
    expected = [
        next((i for i, p in enumerate(patterns) if p.fullmatch(text)), len(globs))
        for text in texts
    ]
    assert GlobAutomaton(globs).first_match(pa.array(texts)).tolist() == expected


def test_applies_longest_matching_rule_in_one_pass(spark, capsys):
    verdicts_df = apply_url_rules(
        with_clashing_columns(pages(spark, [url for url, *_ in CASES * 2])), SITE_RULES
    )
    assert_rows(verdicts_df.select("url", "host", "path", "rule", "verdict"), CASES * 2)
    plan = get_query_plan(verdicts_df, capsys)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_ties_resolve_to_block_and_site_rule_wildcards_are_literal(spark):
    rules = build_site_rules(("allow", "a.b/*"), ("block", "b/*cd"))
    verdicts_df = apply_url_rules(
        pages(spark, ["x://a.b/*cd", "x://a.b/*", "x://a.b/z"]),
        rules,
        otherwise="block",
    )
    assert_rows(
        verdicts_df.select("rule", "verdict"),
        [("b/*cd", "block"), ("a.b/*", "allow"), (None, "block")],
    )


def test_empty_rules_and_empty_input(spark):
    assert_rows(
        apply_url_rules(pages(spark, ["x://a/"]), []).select("rule", "verdict"),
        [(None, "allow")],
    )
    assert apply_url_rules(pages(spark, []), SITE_RULES).collect() == []


def test_rejects_malformed_rules():
    for rule in [("block", "example.com"), ("deny", "example.com/")]:
        with pytest.raises(ValueError):
            build_site_rules(rule)


def test_job_matches_reference_sql(spark, sample_dir, tmp_path):
    edge_cases_df = pages(
        spark,
        [
            *(url for url, *_ in CASES),
            "x://free-bets.example",
            "x://alphabets.example/spam.html",
        ],
    )
    pages_df = (
        spark.read.parquet(f"{sample_dir}/pages.parquet")
        .select(*edge_cases_df.columns)
        .union(edge_cases_df)
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    assert_rows(
        url_verdicts(spark, str(tmp_path)),
        query_duckdb(URL_VERDICTS_SQL, pages=pages_df),
    )

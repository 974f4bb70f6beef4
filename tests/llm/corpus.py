"""Builders for small test corpora. All text is synthetic."""

import random
import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from matchup_analytics.runtime import create_local_dataframe

DOCUMENT_COLUMNS = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
}

SYLLABLES = {
    "aa": "ba do ki lu me na po ri su ta ve zo".split(),
    "bb": "sch ung eit ach ber ig öl ür pf ges".split(),
    "cc": "ка ло ми ны ре ст ув шо".split(),
}

# Column names that the operators use internally.
CLASHING_COLUMNS = """key row size fingerprint node leader kept class_id host path rule verdict score counts document shard
    position offset start block part parts turns conversation copies group frame target pass""".split()


def prose(seed, words=120, lang="aa"):
    """Generate sentences of random synthetic words."""
    rng = random.Random(f"{seed}{lang}")
    sentences = []
    while words:
        length = min(words, rng.randint(5, 14))
        sentence = " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
        words -= length
    return "".join(sentences).strip()


def replace_random_words(text, seed, num_replacements):
    """Return the text with ``num_replacements`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text, lang, source) tuples; omitted trailing fields are null."""
    padded_rows = [(*row, *[None] * (len(DOCUMENT_COLUMNS) - len(row))) for row in rows]
    return with_clashing_columns(
        create_local_dataframe(
            spark, padded_rows, ", ".join(map(" ".join, DOCUMENT_COLUMNS.items()))
        )
    )


def with_clashing_columns(df):
    return df.withColumns({name: lit("mine") for name in CLASHING_COLUMNS})


def query_duckdb(statement, **tables):
    """Run a DuckDB statement over DataFrames or Parquet files and return the result rows."""
    with duckdb.connect() as connection:
        for name, source in tables.items():
            connection.from_arrow(
                pq.read_table(source) if isinstance(source, str) else source.toArrow()
            ).create(name)
        return connection.execute(statement).fetchall()


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out

"""Convert raw documents into shuffled training tokens: filter, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result is written
to Parquet and read back, so executor loss never causes a stage to be recomputed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from matchup_analytics.llm import bpe
from matchup_analytics.llm.digests import token_digests
from matchup_analytics.llm.jobs import MIX_RECIPE, SOURCE_WEIGHTS
from matchup_analytics.llm.language import filter_known_languages, fit_language_filters
from matchup_analytics.llm.mixing import CorpusMix, cyclic_weights
from matchup_analytics.llm.near_duplicates import drop_near_duplicates
from matchup_analytics.llm.pieces import Vocabulary
from matchup_analytics.llm.quality import fit_quality_model, apply_quality_filter
from matchup_analytics.llm.tables import read_table
from matchup_analytics.runtime import snapshot, temporary_snapshots
from matchup_analytics.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with quality rules calibrated on the labels table. Null and empty texts are dropped."""
    return apply_quality_filter(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language learned from the ``lang`` column.

    A null ``lang`` excludes a row from training but does not drop it. Without training data, all rows are kept.
    """
    filters = fit_language_filters(docs)
    return filter_known_languages(docs, filters) if filters.languages else docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row in each group of exact or near duplicates. Texts with no words are never grouped."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights, then shuffle them into shards.

    Null is treated as a separate source, duplicate rows count once, and texts with no words are dropped.
    """
    return CorpusMix(docs, cyclic_weights(*SOURCE_WEIGHTS), MIX_RECIPE).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ``ids``, with digests of the IDs and the decoded text. Null texts have no IDs."""
    encoded_df = docs.select(
        "doc_id", "source", bpe.round_trip(Vocabulary.read()).alias("coded")
    )
    return encoded_df.select("doc_id", *token_digests("coded"), "source", "coded.ids")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only the final stage's input is retained in shared storage."""
    docs, (*early_stages, penultimate_stage, final_stage) = read_table(
        spark, sf_dir, "documents"
    ), (stage for _, stage in STAGES)
    with temporary_snapshots(spark) as temp_snapshot:
        for stage in early_stages:
            docs = temp_snapshot(stage(spark, docs, sf_dir))
        docs = snapshot(penultimate_stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--to", required=True, help="a new folder for the tokens, as Parquet"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.to)

"""Predefined corpus jobs. Each takes a SparkSession and a data directory, and returns one row per input record.

The directory contains ``<name>.parquet`` for ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html), ``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id, embedding,
label). When an operator's output is large, its job returns digests that can be used to audit that output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, when

from matchup_analytics.llm import bpe, urls
from matchup_analytics.llm.chat import ChatCodec, format_conversations
from matchup_analytics.llm.digests import compute_conversation_digests, token_digests
from matchup_analytics.llm.language import identify_language, fit_language_filters
from matchup_analytics.llm.main_text import extract_main_text
from matchup_analytics.llm.mixing import CorpusMix, MixConfig, cyclic_weights
from matchup_analytics.llm.near_duplicates import cluster_near_duplicates
from matchup_analytics.llm.pieces import Vocabulary, load_library_encoder
from matchup_analytics.llm.quality import assess_quality
from matchup_analytics.llm.similar_vectors import cluster_similar_vectors
from matchup_analytics.llm.tables import read_table
from matchup_analytics.llm.token_files import write_token_files
from matchup_analytics.runtime import resolve_output_dir

END_OF_DOCUMENT = 2

SITE_RULES = urls.build_site_rules(
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
# Hostname keywords that indicate advertising, adult, gambling or spam sites.
UNWANTED_HOST_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam")

SOURCE_WEIGHTS = (5, 2, 1)
MIX_RECIPE = MixConfig(budget=1.5, most_passes=2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents and holding out the rest for evaluation."""
    is_held_out = expr("coalesce(crc32(string(doc_id)) % 4 = 2, false)")
    docs_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    prediction = identify_language(fit_language_filters(docs_df.where("NOT held_out")))
    return docs_df.select("doc_id", "held_out", prediction.alias("found")).select(
        "doc_id", "held_out", "found.*"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """BPE-encode and decode each document, and return digests of the token ids and decoded text."""
    result = bpe.round_trip(Vocabulary.read(tokenizer)).alias("coded")
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", result)
        .select("doc_id", *token_digests("coded"))
    )


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write documents to compressed token files, then read back each document's offset, length and checksum."""
    docs_df = read_table(spark, data_dir, "documents")
    export_dir = resolve_output_dir(spark, output_dir)
    token_files = write_token_files(
        docs_df, export_dir, load_library_encoder(tokenizer), END_OF_DOCUMENT
    )
    return token_files.read().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rule-based and isolation forest filters."""
    quality_df = assess_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return quality_df.select(*leading_cols, *quality_df.drop(*leading_cols).columns)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest site rule matching its URL, falling back to blocked host keywords."""
    rules = [*SITE_RULES, *urls.build_host_word_rules(urls.BLOCK, *UNWANTED_HOST_WORDS)]
    is_keyword_match = col("rule").isin(*UNWANTED_HOST_WORDS)
    return urls.apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    ).select(
        "page_id",
        "host",
        "path",
        when(~is_keyword_match, col("rule")).alias("rule"),
        "verdict",
        when(is_keyword_match, col("rule")).alias("unwanted_word"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each page's HTML."""
    extracted_df = read_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text().alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, marking the lowest id in each cluster as kept."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def chat_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode each conversation as token ids with a loss mask, and return digests of the decoded result."""
    codec = ChatCodec(bpe.build_tree_encoder(Vocabulary.read(tokenizer)))
    return compute_conversation_digests(
        format_conversations(read_table(spark, data_dir, "conversations"), codec), codec
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by weight and return the number of words used from each document."""
    return CorpusMix(
        read_table(spark, data_dir, "documents"),
        cyclic_weights(*SOURCE_WEIGHTS),
        MIX_RECIPE,
    ).usage()


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings within each label, marking the lowest id per connected component as kept."""
    return cluster_similar_vectors(read_table(spark, data_dir, "embeddings"))

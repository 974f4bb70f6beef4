"""Test weighted MinHash clustering against a brute-force pairwise comparison."""

import math
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import md5, unhex

from matchup_analytics.llm import shingle_weights
from matchup_analytics.llm.near_duplicates import (
    WeightedMinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
    weighted_samples,
)
from matchup_analytics.runtime import BROADCAST_ROWS_SETTING, snapshot
from tests.compare import assert_rows
from tests.llm.corpus import documents, replace_random_words, prose, split_words


def brute_force_clusters(texts):
    """Map each document ID to the lowest ID in its connected component, linking pairs with weighted Jaccard >= 0.8."""
    counts = {}
    for text in set(texts.values()):
        words = [
            word.strip(string.punctuation) or word for word in split_words(text.lower())
        ]
        counts[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))
        )
    doc_freqs = Counter(
        shingle for term_freqs in counts.values() for shingle in term_freqs
    )
    prior = 1 + 0.005 * len(counts)
    idf = {
        shingle: 1 + math.log((len(counts) + prior) / (doc_freq + prior))
        for shingle, doc_freq in doc_freqs.items()
    }
    total_weights = {
        text: sum(tf * idf[shingle] for shingle, tf in term_freqs.items())
        for text, term_freqs in counts.items()
    }
    clusters = {doc_id: doc_id for doc_id in texts}
    for (id_a, a), (id_b, b) in combinations(texts.items(), 2):
        overlap = sum(
            min(counts[a][s], counts[b][s]) * idf[s]
            for s in counts[a].keys() & counts[b].keys()
        )
        if (
            overlap / (total_weights[a] + total_weights[b] - overlap) >= 0.8
            and clusters[id_a] != clusters[id_b]
        ):
            low, high = sorted((clusters[id_a], clusters[id_b]))
            clusters = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return clusters


def test_sample_collision_rate_matches_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    features = rng.integers(2**63, size=400).astype(np.uint64)
    weights_a = rng.uniform(1, 12, 400)
    weights_b = weights_a * rng.uniform(0.4, 1.6, 400)
    collision_rate = np.mean(
        weighted_samples(features, weights_a, 3000)
        == weighted_samples(features[50:], weights_b[50:], 3000)
    )
    weights_b[:50] = 0
    assert collision_rate == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum(),
        abs=0.03,
    )


def test_clusters_match_brute_force_with_small_blocks_and_broadcast_disabled(
    spark, configured, monkeypatch
):
    words = split_words(prose("drift", 500))
    shared_passage = prose("licence", 70)
    variants = [
        replace_random_words(prose("original", 200), seed, seed % 6)
        for seed in range(60)
    ]
    sliding_windows = [
        " ".join(words[start : start + 100])
        for start in [*range(0, 200, 8), *range(215, 400, 9)]
    ]
    partial_overlaps = [f"{prose(seed, 12)} {shared_passage}" for seed in range(40)]
    repetitive_texts = [
        " ".join([prose("chorus", 30)] * repeats) for repeats in (1, 2, 9, 10)
    ]
    texts = dict(
        enumerate(
            [
                *variants,
                *sliding_windows,
                *partial_overlaps,
                *repetitive_texts,
                *map(prose, range(100, 130)),
            ]
        )
    )
    expected = brute_force_clusters(texts)
    assert (
        1 < len({expected[doc_id] for doc_id in range(60)}) < 40
        and list(expected.values()).count(60) > 10
    )

    monkeypatch.setattr(shingle_weights, "BLOCK_BYTES", 8000)
    monkeypatch.setattr(shingle_weights, "BUCKET_BYTES", 20_000)
    with configured({BROADCAST_ROWS_SETTING: 0}):
        clusters_df = cluster_near_duplicates(
            documents(spark, texts.items()).repartition(3), WeightedMinHash(tile_side=4)
        )
    assert_rows(
        clusters_df,
        [
            (doc_id, cluster_id, doc_id == cluster_id)
            for doc_id, cluster_id in expected.items()
        ],
    )


@pytest.mark.parametrize(
    "passage",
    ["", prose("licence", 20)],
    ids=["nothing common", "a passage in every text"],
)
def test_relays_preserve_vectors_and_limit_bucket_fan_in(spark, monkeypatch, passage):
    rows = [(seed, f"{prose(seed, 30)} {passage}") for seed in range(150)] + [
        (150, prose(0, 30) * 3)
    ]
    texts_df = snapshot(
        documents(spark, rows).select("text", unhex(md5("text")).alias("fingerprint"))
    )
    original_answer = shingle_weights._answer

    def collect_vectors():
        vectors_df = shingle_weights.build_shingle_vectors(
            texts_df, 27_000, 5, lambda doc_freq: 1 / doc_freq, 0, snapshot
        )
        return sorted(vectors_df.drop("node").collect())

    def answer_with_fan_in_check(messages):
        if len(messages) > 3:
            raise AssertionError(f"A bucket got {len(messages)} messages.")
        return original_answer(messages)

    monkeypatch.setattr(shingle_weights, "BLOCK_BYTES", 500)
    monkeypatch.setattr(shingle_weights, "BUCKET_BYTES", 1050)
    baseline = collect_vectors()
    monkeypatch.setattr(shingle_weights, "MOST_FAN_OUT", 3)
    monkeypatch.setattr(shingle_weights, "_answer", answer_with_fan_in_check)
    assert (
        collect_vectors() == baseline
        and len(baseline) == len(rows)
        and any(row.shared for row in baseline)
    )


EDGE_CASE_ROWS = [
    ((1, None), 1),
    ((2, None), 2),
    ((3, ""), 3),
    ((4, " \n"), 4),
    ((5, "Two words"), 5),
    ((6, "two  WORDS!"), 5),
    ((7, "!!!"), 7),
    ((8, "???"), 8),
    *[((9, prose(9)), 9)] * 2,
    ((None, prose(9)), 9),
    ((None, prose(10)), None),
    ((11, prose(11, 100_000)), 11),
    ((12, replace_random_words(prose(11, 100_000), 0, 500)), 11),
    ((13, prose(11, 50_000) + prose(13, 50_000)), 13),
]


def test_edge_case_rows(spark):
    clusters_df = cluster_near_duplicates(
        documents(spark, [row for row, _ in EDGE_CASE_ROWS])
    )
    assert_rows(
        clusters_df,
        [
            (doc_id, cluster_id, doc_id == cluster_id)
            for (doc_id, _), cluster_id in EDGE_CASE_ROWS
        ],
    )


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    docs_df = documents(spark, [row for row, _ in EDGE_CASE_ROWS[:-3]])
    expected = {
        row
        for row, (_, cluster_id) in zip(docs_df.collect(), EDGE_CASE_ROWS)
        if row.doc_id == cluster_id
    }
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df, expected)

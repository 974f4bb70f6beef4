"""Test source mixing: hand-computed targets, exact quotas, and the splitting tree's sampling distribution."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from matchup_analytics.llm import mixing
from matchup_analytics.llm.mixing import (
    CorpusMix,
    MixConfig,
    fixed_weights,
    cyclic_weights,
)
from tests.compare import assert_rows
from tests.llm.corpus import documents, get_query_plan

RECIPE = MixConfig(budget=1.5, most_passes=2, block_words=16, least_shards=11)

# In code point order, the source weights are 5, 2, 1 and 5. Of the 15,000-word budget, B is capped at 2,000 and null
# at 6,000. Redistributing the excess pushes a to its cap of 4,000, and b gets the remaining 3,000.
SIZES = {"B": 1000, "a": 2000, "b": 4000, None: 3000}
TARGETS = {"B": 2000, "a": 4000, "b": 3000, None: 6000}
TEXTS = [
    ("w " * n_words, source)
    for source, size in SIZES.items()
    for n_words in [3, 17, 80] * (size // 100)
]
ROWS = [(doc_id, text, None, source) for doc_id, (text, source) in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def mix(spark):
    return CorpusMix(documents(spark, ROWS), cyclic_weights(5, 2, 1), RECIPE)


@pytest.fixture(scope="module")
def usage(mix):
    return mix.usage().collect()


def test_sources_meet_targets_exactly(usage):
    assert len(usage) == len(ROWS) and all(
        0 <= row.taken <= 2 * row.size for row in usage
    )
    for source, target in TARGETS.items():
        source_rows = [row for row in usage if row.source == source]
        assert {(row.source_size, row.target) for row in source_rows} == {
            (SIZES[source], target)
        }
        assert sum(row.taken for row in source_rows) == target
        assert sum(row.taken % row.size > 0 for row in source_rows) <= 1


def test_shards_are_balanced_shuffled_and_disjoint(mix):
    blocks = mix.blocks().toPandas().sort_values(["shard", "position"])
    shard_sizes = blocks.groupby("shard").size()
    assert (
        shard_sizes.index.tolist() == list(range(11))
        and shard_sizes.max() - shard_sizes.min() <= 1
    )
    assert blocks.position.tolist() == [
        position for size in shard_sizes for position in range(size)
    ]
    assert all(
        sorted(block_ids) == list(range(len(block_ids)))
        for _, block_ids in blocks.groupby(["source_no", "pass"]).block
    )
    assert (blocks.groupby("shard").source_no.nunique() == 4).all() and (
        blocks.source_no.diff() != 0
    ).mean() > 0.6


def test_spans_are_contiguous_and_documents_follow_span_order(mix, usage, capsys):
    spans = mix.spans().toPandas().sort_values(["shard", "position", "offset"])
    assert (
        spans.groupby(["shard", "position"]).words.cumsum() - spans.words
        == spans.offset
    ).all()
    mixed_df = mix.documents()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|rangepartitioning",
        get_query_plan(mixed_df, capsys),
    )
    ids = [row.doc_id for row in mixed_df.collect()]
    assert Counter(ids) == Counter(
        {row.doc_id: math.floor(row.taken / row.size + 0.5) for row in usage}
    )
    untruncated_ids = {row.doc_id for row in usage if row.taken % row.size == 0}
    assert [i for i in ids if i in untruncated_ids] == [
        i for i in spans.doc_id[spans.first_word == 0] if i in untruncated_ids
    ]


def test_mix_is_independent_of_partitioning(spark, usage):
    repartitioned_mix = CorpusMix(
        documents(spark, ROWS[::-1]).repartition(5), cyclic_weights(5, 2, 1), RECIPE
    )
    assert_rows(repartitioned_mix.usage(), usage)


@pytest.mark.parametrize(
    "pool, marked, wanted",
    [(20, 7, 12), (9, 9, 4), (9, 0, 4), (1000, 990, 500), (0, 0, 0)],
)
def test_draws_follow_hypergeometric_distribution(spark, pool, marked, wanted):
    draw_sql = mixing._hypergeometric_sql(f"{pool}L", f"{marked}L", f"{wanted}L", "id")
    frequencies = (
        np.bincount(
            spark.range(20_000).selectExpr(draw_sql).toArrow()[0], minlength=wanted + 1
        )
        / 20_000
    )
    combination_counts = [
        math.comb(marked, k) * math.comb(pool - marked, wanted - k)
        for k in range(wanted + 1)
    ]
    assert frequencies == pytest.approx(
        [count / sum(combination_counts) for count in combination_counts], abs=0.012
    )


def test_edge_case_rows_with_infeasible_budget(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a\tb"),
        *[(3, "a b c")] * 2,
        (3, "a"),
        (4, "w " * 300_000, None, "x"),
    ]
    docs_df = documents(spark, [*rows, (5, "unwanted", None, "y"), (6, " ", None, "z")])
    capped_mix = CorpusMix(
        docs_df,
        fixed_weights({None: 1, "x": 3, "z": 1}),
        MixConfig(budget=9, most_passes=2),
    )
    sizes = [(1, 0), (2, 0), (None, 2), (3, 3), (3, 1), (4, 300_000), (6, 0)]
    assert_rows(
        capped_mix.usage().select("doc_id", "size", "taken"),
        [(5, 1, 0), *((i, size, 2 * size) for i, size in sizes)],
    )
    assert_rows(
        capped_mix.documents(),
        [row for row in set(docs_df.collect()) if row.doc_id in (None, 3, 4)] * 2,
    )


def test_empty_input(spark):
    assert CorpusMix(documents(spark, []), cyclic_weights(1)).usage().collect() == []

"""Mix corpus sources according to target weights, entirely in Spark SQL.

Each source's documents are concatenated in pseudo-random order and split into blocks with a fixed word count. The
source's target is met by full passes over that stream plus a partial pass, which determines its block quota. A binary
tree splits the quotas across the output shards: each node assigns a multivariate hypergeometric sample of its blocks
to its left child, so each shard is mixed as if all blocks had been shuffled, while all totals stay exact. Each shard
receives a range of draw indices per source, a keyed permutation maps those to blocks that no other shard gets in that
pass, and the shard shuffles its own blocks. No global sort is needed, and text is only moved to produce the output.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    isnull,
    lit,
    pmod,
    regexp_count,
    row_number,
    sqrt,
    struct,
    when,
    xxhash64,
)

from matchup_analytics.llm.text_statistics import WORD_PATTERN
from matchup_analytics.runtime import (
    broadcast_if_small,
    get_shuffle_partitions,
    snapshot,
)

# Each tree node holds an array of quotas, so large numbers of sources are split across trees to bound its size.
_SOURCES_PER_TREE = 1024
_LEVELS_PER_STAGE = 3
_PERMUTATION_ROUNDS = 12


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the corpus word count, with at most ``most_passes`` passes per source."""

    budget: float = 1.0
    most_passes: float = 1.0
    block_words: int = 1024
    blocks_per_shard: int = 16_384
    least_shards: int = 64
    seed: int = 0


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Return a column that maps each source to its weight, defaulting to 0 for unlisted sources."""
    cases = (
        when(col("source").eqNullSafe(source), weight)
        for source, weight in weights.items()
    )
    return coalesce(*cases, lit(0.0))


def cyclic_weights(*weights: float) -> Column:
    """Assign the weights round-robin to the sources in code point order, with the null source last."""
    return get(array(*map(lit, weights)), col("source_no") % len(weights))


class CorpusMix:
    """A mix of documents with ``doc_id``, ``source`` and ``text``, deterministic for a given input and config.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_no`` (the source's rank by name). The
    budget is allocated by weight, and any excess over a source's cap is redistributed until no source exceeds its
    cap. A null source is treated as a separate source. Null or empty texts have size 0 and are never sampled. Rows
    are deduplicated on all three columns; other rows are distinct documents, even with a null or duplicate id.
    """

    def __init__(
        self, documents: DataFrame, weight: Column, config: MixConfig = MixConfig()
    ):
        self._documents, self._recipe = documents, config
        word_count = (
            regexp_count(coalesce("text", lit("")), lit(WORD_PATTERN))
            .cast("long")
            .alias("size")
        )
        self._sizes = snapshot(
            documents.select(_document_key(), "source", word_count).distinct()
        )
        self.sources = snapshot(
            _with_quotas(_with_targets(self._sizes, weight, config), config)
        )
        num_sources, num_blocks = self.sources.selectExpr(
            "count(*)", "zeroifnull(sum(quota))"
        ).first()
        self.shards = max(
            config.least_shards, math.ceil(num_blocks / config.blocks_per_shard)
        )
        self._source_lookup = broadcast_if_small(self.sources, num_sources)

    def blocks(self) -> DataFrame:
        """Return each block's ``shard``, ``position`` in it, ``source_no``, ``pass``, ``block`` index and ``words``."""
        block_words = self._recipe.block_words
        seed = self._recipe.seed
        return (
            _compute_shard_quotas(self.sources, self.shards, seed)
            .join(self._source_lookup.drop("quota"), "source_no")
            .withColumn(
                "draw", explode(expr("sequence(first_draw, first_draw + quota - 1)"))
            )
            .withColumn("pass", expr("draw DIV source_blocks"))
            .withColumn(
                "pass_words",
                expr("least(source_size, source_taken - pass * source_size)"),
            )
            .withColumn("pass_blocks", expr(f"(pass_words - 1) DIV {block_words} + 1"))
            .withColumn("pass_key", xxhash64(lit(seed), "source_no", "pass"))
            .withColumn(
                "block",
                _permute_index("draw % source_blocks", "pass_blocks", "pass_key"),
            )
            .selectExpr(
                "shard",
                f"row_number() OVER (PARTITION BY shard ORDER BY xxhash64({seed}, source_no, draw)) - 1 AS position",
                "source_no",
                "pass",
                "block",
                f"least({block_words}, pass_words - block * {block_words}) AS words",
            )
        )

    def spans(self) -> DataFrame:
        """Return the document spans that make up each block.

        A span starts at ``offset`` in the block and at ``first_word`` in the document, and has length ``words``.
        """
        return self._spans().selectExpr(
            "shard",
            "position",
            "offset",
            "document.doc_id",
            "pass",
            "first_word",
            "words",
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size``, ``source_size``, source ``target`` and words ``taken`` across all passes.

        A source's sampled words match its target to the nearest word, so at most one of its documents is truncated.
        """
        sampled_words = (
            self._spans().groupBy("document").agg(F.sum("words").alias("taken"))
        )
        return (
            self._sized_with_sources()
            .join(sampled_words, "document", "left")
            .selectExpr(
                "document.doc_id",
                "size",
                "source_size",
                "target",
                "zeroifnull(taken) AS taken",
                "source",
            )
        )

    def documents(self) -> DataFrame:
        """Return each document's original row once for every pass that samples at least half of its words.

        Each row is placed by the block containing its first word. The result has one partition per shard, sorted in
        the shard's shuffled block order.
        """
        placements = self._spans().where(
            "first_word = 0 AND 2 * (source_taken - pass * source_size - start) >= size"
        )
        keyed_df = self._documents.select(_document_key(), struct("*").alias("row"))
        return (
            keyed_df.dropDuplicates(["document"])
            .join(placements, "document")
            .repartitionById(self.shards, "shard")
            .sortWithinPartitions("shard", "position", "offset")
            .select("row.*")
        )

    def _sized_with_sources(self) -> DataFrame:
        sources = self._source_lookup.withColumnRenamed("source", "name")
        return self._sizes.join(sources, expr("source <=> name"))

    def _spans(self) -> DataFrame:
        block_words = self._recipe.block_words
        block_range_sql = (
            f"sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})"
        )
        return (
            _with_stream_offsets(
                self._sized_with_sources().where("size > 0"), self._recipe.seed
            )
            .withColumn("block", explode(expr(block_range_sql)))
            .join(self.blocks(), ["source_no", "block"])
            .withColumn("lead", expr(f"start - block * {block_words}"))
            .withColumns(
                {
                    "offset": expr("greatest(lead, 0)"),
                    "first_word": expr("greatest(-lead, 0)"),
                }
            )
            .withColumn("words", expr("least(size - first_word, words - offset)"))
            .where("words > 0")
        )


def _document_key() -> Column:
    content_hash = xxhash64(isnull("source"), "source", isnull("text"), "text").alias(
        "content"
    )
    return struct("doc_id", content_hash).alias("document")


def _with_targets(sizes: DataFrame, weight: Column, config: MixConfig) -> DataFrame:
    """Return one row per source with its ``target`` word count, allocated by weighted water-filling up to its cap.

    Sources reach their caps in order of cap / weight. Each source gives a candidate level by assuming all earlier
    sources are capped. A wrong assumption underestimates the level, so the maximum candidate is the true level.
    """
    cap_order_sql = "ORDER BY try_divide(most, weight) NULLS LAST, source_no ROWS"
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), count("*").alias("source_documents"))
        .withColumn(
            "source_no", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        )
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("most", col("source_size") * float(config.most_passes))
        .selectExpr(
            "*",
            f"sum(source_size) OVER () * {float(config.budget)}D AS budget",
            f"sum(most) OVER ({cap_order_sql} UNBOUNDED PRECEDING) - most AS stopped_words",
            f"sum(weight) OVER () - sum(weight) OVER ({cap_order_sql} UNBOUNDED PRECEDING) + weight AS rising_weight",
        )
        .withColumn(
            "level",
            expr(
                "max(if(weight > 0, (budget - stopped_words) / rising_weight, 0)) OVER ()"
            ),
        )
        .selectExpr(
            "source",
            "source_no",
            "source_size",
            "source_documents",
            "least(most, level * weight) AS target",
        )
    )


def _with_quotas(sources: DataFrame, config: MixConfig) -> DataFrame:
    def block_count_sql(num_words: str) -> str:
        return f"({num_words} + {config.block_words - 1}) DIV {config.block_words}"

    cap_sql = f"floor(source_size * {float(config.most_passes)}D)"
    quota_sql = f"source_taken DIV source_size * source_blocks + {block_count_sql('source_taken % source_size')}"
    return sources.selectExpr(
        "*",
        f"least(floor(target + 0.5D), {cap_sql}) AS source_taken",
        f"{block_count_sql('source_size')} AS source_blocks",
    ).selectExpr("*", f"if(source_size = 0, 0, {quota_sql}) AS quota")


def _with_stream_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Add each document's ``start`` offset in its source's word stream.

    A source with n documents is hashed into sqrt(n) buckets, so neither running total covers more than about
    sqrt(n) rows.
    """
    bucketed_df = documents.withColumn(
        "rank", xxhash64(lit(seed), "document")
    ).withColumn("lot", pmod("rank", ceil(sqrt("source_documents"))))
    bucket_offsets = (
        bucketed_df.groupBy("source_no", "lot")
        .agg(F.sum("size").alias("size"))
        .selectExpr(
            "source_no",
            "lot",
            "sum(size) OVER (PARTITION BY source_no ORDER BY lot) - size AS lot_start",
        )
    )
    offset_sql = "sum(size) OVER (PARTITION BY source_no, lot ORDER BY rank, document ROWS UNBOUNDED PRECEDING) - size"
    return bucketed_df.join(bucket_offsets, ["source_no", "lot"]).selectExpr(
        "*", f"lot_start + {offset_sql} AS start"
    )


def _compute_shard_quotas(sources: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Return the range of draws for each ``shard`` and ``source_no``: ``quota`` draws starting at ``first_draw``."""
    nodes = (
        sources.where("quota > 0")
        .groupBy(expr(f"source_no DIV {_SOURCES_PER_TREE}"))
        .agg(
            expr(
                "array_sort(collect_list(struct(source_no, 0L AS first_draw, quota))) AS quotas"
            )
        )
        .selectExpr("0 AS shard", f"{num_shards} AS shards", "quotas")
    )
    # For each source in turn, sample how many of the blocks still needed come from it rather than from later sources.
    sample_sql = _hypergeometric_sql(
        "urn.pool", "q.quota", "urn.wanted", f"{seed}, shard, shards, q.source_no"
    )
    left_quotas_sql = f"""aggregate(
        quotas,
        struct(pool, pool * (shards DIV 2) DIV shards AS wanted, CAST(array() AS array<bigint>) AS drawn),
        (urn, q) -> transform(array({sample_sql}), n -> named_struct(
            'pool', urn.pool - q.quota, 'wanted', urn.wanted - n, 'drawn', concat(urn.drawn, array(n))))[0],
        urn -> urn.drawn)"""
    child_nodes_sql = """stack(2,
        shard, int(shards DIV 2), zip_with(quotas, to_left,
            (q, n) -> named_struct('source_no', q.source_no, 'first_draw', q.first_draw, 'quota', n)),
        shard + int(shards DIV 2), shards - int(shards DIV 2), zip_with(quotas, to_left,
            (q, n) -> named_struct('source_no', q.source_no, 'first_draw', q.first_draw + n, 'quota', q.quota - n))
    ) AS (shard, shards, quotas)"""
    depth = (num_shards - 1).bit_length()
    for level in range(1, depth + 1):
        nodes = (
            nodes.selectExpr(
                "*", "aggregate(quotas, 0L, (total, q) -> total + q.quota) AS pool"
            )
            .selectExpr("*", f"{left_quotas_sql} AS to_left")
            .selectExpr(child_nodes_sql)
            .where("shards > 0")
        )
        if level % _LEVELS_PER_STAGE == 0 or level == depth:
            nodes = nodes.repartition(
                get_shuffle_partitions(nodes.sparkSession), "shard"
            )
    return nodes.selectExpr("shard", "inline(quotas)").where("quota > 0")


def _hypergeometric_sql(population: str, successes: str, draws: str, key: str) -> str:
    """Build SQL that samples the number of successes in draws without replacement, deterministically from ``key``.

    Uses weighted reservoir sampling over the counts within eight standard deviations of the mean. Each count's
    weight is derived from the previous one using the ratio of their probabilities.
    """
    mean = f"double({draws}) * {successes} / greatest({population}, 1)"
    margin = f"(8 * sqrt({mean}) + 8)"
    lower_bound = (
        f"greatest(0L, {draws} + {successes} - {population}, floor({mean} - {margin}))"
    )
    upper_bound = f"least({draws}, {successes}, ceil({mean} + {margin}))"
    uniform = f"shiftrightunsigned(xxhash64({key}, k), 11) / {2**53}D"
    pmf_ratio = f"double({successes} - k) * ({draws} - k) / (k + 1) / ({population} - {successes} - {draws} + k + 1)"
    return f"""aggregate(
        sequence({lower_bound}, {upper_bound}),
        named_struct('choice', 0L, 'passed', 0D, 'weight', 1D),
        (walk, k) -> named_struct(
            'choice', if({uniform} * (walk.passed + walk.weight) < walk.weight, k, walk.choice),
            'passed', walk.passed + walk.weight,
            'weight', walk.weight * {pmf_ratio}),
        walk -> walk.choice)"""


def _permute_index(index: str, size: str, key: str) -> Column:
    """Apply a keyed permutation of ``[0, size)`` using the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012)."""
    partner = f"pmod(pmod(xxhash64({key}, turn), {size}) - x, {size})"
    swap = f"if(xxhash64({key}, turn, greatest(x, {partner})) < 0, {partner}, x)"
    return expr(
        f"aggregate(sequence(1, {_PERMUTATION_ROUNDS}), {index}, (x, turn) -> {swap})"
    )

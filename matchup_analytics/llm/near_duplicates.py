"""Near-duplicate documents by weighted MinHash over TF-IDF shingles.

Weighting by TF-IDF keeps passages that many documents share from making them look alike. The steps:

1. Exact copies are collapsed, so each distinct text is weighed once, and counts once in document frequencies.
2. Texts that share too little of their weight with the rest of the corpus to reach the threshold are set aside.
3. Improved consistent weighted sampling (Ioffe, 2010) gives the others signatures that agree in each place with
   the probability of their weighted Jaccard similarity. Texts that agree in a whole band share a bucket.
4. Each bucket's members are verified against its most ordinary text, which links most groups of near copies with
   one comparison per member. Members that are still apart afterwards are compared in tiles, so no link is lost.
5. The classes are the connected components of the verified links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    left,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from matchup_analytics.llm.arrays import RaggedArray, splitmix64
from matchup_analytics.llm.shingle_weights import build_shingle_vectors
from matchup_analytics.llm.text_statistics import WORD_PATTERN
from matchup_analytics.llm.tiles import TILE_SIDE, Comparison, Pairs, compare_in_tiles
from matchup_analytics.operators.graph import (
    with_component_minimum,
    connected_components,
)
from matchup_analytics.operators.hot_keys import prepare_for_skew_join
from matchup_analytics.operators.repeats import deduplicate_by_key
from matchup_analytics.runtime import (
    Snapshot,
    broadcast_if_small,
    freeing_shuffles,
    snapshot,
    temporary_snapshots,
)

# Sums of weights that are equal on paper may differ in their last digits.
_ROUNDING_TOLERANCE = 1e-12
_FEATURES_PER_BATCH = 128
_EDGE_SCHEMA = "node long, other long"


@dataclass(frozen=True)
class WeightedMinHash:
    """With these defaults, a pair right at the threshold shares no band once in 14,000 times.

    Document frequencies are smoothed by one text and the share ``smoothing`` of all texts. Without that share, a
    large group of near copies would make its own shingles common, and look the less alike the larger it grew.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 24
    samples_per_band: int = 5
    smoothing: float = 0.005
    tile_side: int = TILE_SIDE

    def idf(self, df: np.ndarray | int, texts: int) -> np.ndarray:
        """The inverse document frequency of a shingle that ``df`` of so many distinct texts hold."""
        prior = 1 + self.smoothing * texts
        return 1 + np.log((texts + prior) / (df + prior))

    def reached(self, overlap, total, other_total):
        """Whether vectors with this much weight in common are similar enough, for columns and arrays alike."""
        return overlap >= (self.threshold - _ROUNDING_TOLERANCE) * (
            total + other_total - overlap
        )


def cluster_near_duplicates(
    documents: DataFrame, method: WeightedMinHash = WeightedMinHash()
) -> DataFrame:
    """Per row its ``doc_id``, its ``class_id`` and whether it is the one to be ``kept``.

    A class holds the documents that chains of exact and near copies connect, and is named after its lowest id.
    Texts of any length count in whole; one below the shingle length is a single shingle. A text that is null or
    has no word stands alone. Repeated rows get the same result, and a row without an id is kept only if no row of
    its class has one.
    """
    return _assign_duplicate_classes(documents, method).drop("fingerprint")


def drop_near_duplicates(
    documents: DataFrame, method: WeightedMinHash = WeightedMinHash()
) -> DataFrame:
    """Of each class the row, unchanged, with the lowest id; if that row is repeated, one of its repeats."""
    verdicts = _assign_duplicate_classes(documents, method).select(
        struct("doc_id", "fingerprint").alias("key"), "kept"
    )
    dropped = snapshot(verdicts.where("NOT kept").select("key"))
    rows = documents.select(
        struct("doc_id", _fingerprint()).alias("key"), struct("*").alias("row")
    )
    remaining = rows.join(
        broadcast_if_small(dropped, dropped.count()), "key", "left_anti"
    )
    return deduplicate_by_key(remaining, "key", keys=verdicts.where("kept")).select(
        "row.*"
    )


def weighted_samples(
    features: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """``count`` consistent samples of a weighted set, each as a hash of the chosen feature and its weight's step."""
    salts = splitmix64(np.arange(1, 3 * count + 1, dtype=np.uint64)).reshape(
        3, count, 1
    )
    draws = np.arange(count)
    least = np.full(count, np.inf, np.float32)
    samples = np.zeros(count, np.uint64)
    for start in range(0, len(features), _FEATURES_PER_BATCH):
        part = slice(start, start + _FEATURES_PER_BATCH)
        bits = splitmix64(salts + features[part])[..., None].view(np.uint32)
        uniform = ((bits >> 8) | 1).astype(np.float32) * 2**-24
        # In Ioffe's names: r and c follow Gamma(2, 1), beta is uniform, and the feature with the least a wins.
        r, c = -np.log(uniform[:2, ..., 0] * uniform[:2, ..., 1])
        beta = uniform[2, ..., 0]
        t = np.floor(np.log(weights[part]).astype(np.float32) / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        winner = log_a.argmin(axis=1)
        better = log_a[draws, winner] < least
        least[better] = log_a[draws, winner][better]
        samples[better] = (
            features[part][winner] + t[draws, winner].astype(np.int64).view(np.uint64)
        )[better]
    return splitmix64(samples + salts[0, :, 0])


def _fingerprint() -> Column:
    return unhex(left(sha2("text", 256), lit(32))).alias("fingerprint")


def _assign_duplicate_classes(
    documents: DataFrame, method: WeightedMinHash
) -> DataFrame:
    has_word = col("text").rlike(WORD_PATTERN)
    size_if_worded = when(has_word, octet_length("text")).alias("size")
    members = snapshot(documents.select("doc_id", _fingerprint(), size_if_worded))
    worded = members.dropna(subset="size")
    with temporary_snapshots(documents.sparkSession) as keep:
        texts = keep(
            worded.groupBy("fingerprint", "size").agg(F.min("doc_id").alias("first_id"))
        )
        count, size = texts.selectExpr("count(*)", "zeroifnull(sum(size))").first()
        distinct = deduplicate_by_key(
            documents.where(has_word).select("text", _fingerprint()),
            "fingerprint",
            keys=worded,
        )
        idf = partial(method.idf, texts=count)
        least_shared = method.threshold - 2 * _ROUNDING_TOLERANCE
        with freeing_shuffles(documents.sparkSession):
            vectors = keep(
                build_shingle_vectors(
                    distinct, size, method.shingle_words, idf, least_shared, keep
                )
            )
        nodes = vectors.select("node", "fingerprint").join(texts, "fingerprint")
        linked = with_component_minimum(
            _find_components(vectors, method, keep), nodes, "first_id"
        )
        classes = snapshot(
            texts.join(
                linked.select("fingerprint", "minimum"), "fingerprint", "left"
            ).selectExpr("fingerprint", "coalesce(minimum, first_id) AS class_id")
        )
    return (
        members.join(classes, "fingerprint", "left")
        .selectExpr("doc_id", "fingerprint", "coalesce(class_id, doc_id) AS class_id")
        .withColumn("kept", expr("doc_id <=> class_id"))
    )


def _find_components(
    vectors: DataFrame, method: WeightedMinHash, keep: Snapshot
) -> DataFrame:
    schema = "node long, shared double, total double, rarity double, keys array<long>"
    signed = keep(
        vectors.mapInArrow(partial(_compute_band_keys, method=method), schema)
    )
    payloads = vectors.select("node", "shingles", "weights")

    pairs = _pair_with_pivots(signed, method).join(payloads, "node")
    pairs = pairs.join(
        payloads.toDF("other", "other_shingles", "other_weights"), "other"
    )
    groups = connected_components(
        pairs.mapInArrow(partial(_verify_pairs, method=method), _EDGE_SCHEMA)
    )

    grouped = signed.join(groups, "node", "left").withColumn(
        "group", coalesce("leader", "node")
    )
    comparison = Comparison(
        partial(_screen_pairs, method),
        partial(_verify_tiles, method),
        _EDGE_SCHEMA,
        method.tile_side,
    )
    further = compare_in_tiles(
        keep(grouped.drop("leader", "rarity")), payloads, comparison, keep
    )
    return connected_components(
        groups.selectExpr("node", "leader AS other").union(further)
    )


def _pair_with_pivots(signed: DataFrame, method: WeightedMinHash) -> DataFrame:
    """Pair each member of a bucket with the one whose shingles are commonest, the likeliest original."""
    members = signed.select("*", explode("keys").alias("bucket")).drop("keys")
    pivot = F.min(struct("rarity", "node", "shared", "total"))
    pivots = members.groupBy("bucket").agg(
        pivot.alias("pivot"), F.count("*").alias("size")
    )
    could_reach = method.reached(
        F.least("shared", "pivot.shared"), col("total"), col("pivot.total")
    )
    return (
        members.join(
            prepare_for_skew_join(pivots.where("size > 1"), "bucket"), "bucket"
        )
        .where((col("node") != col("pivot.node")) & could_reach)
        .selectExpr(
            "node", "total", "pivot.node AS other", "pivot.total AS other_total"
        )
        .distinct()
    )


def _compute_band_keys(
    batches: Iterator[pa.RecordBatch], method: WeightedMinHash
) -> Iterator[pa.RecordBatch]:
    """One key per band. The private weight takes part as one feature that no other text has."""
    for batch in batches:
        shingles, weights = _unpack_vectors(batch)
        shared = np.asarray(batch["shared"])
        private = np.asarray(batch["private"])
        own_features = RaggedArray.of_binary(batch["fingerprint"], np.uint64).values[
            ::2
        ]
        keys = np.empty((len(batch), method.bands), np.uint64)
        for row in range(len(batch)):
            vector = shingles[row], weights[row]
            if private[row]:
                vector = np.append(shingles[row], own_features[row]), np.append(
                    weights[row], private[row]
                )
            samples = weighted_samples(*vector, method.bands * method.samples_per_band)
            keys[row] = samples.reshape(method.bands, -1).sum(axis=1)
        yield pa.record_batch(
            {
                "node": batch["node"],
                "shared": shared,
                "total": shared + private,
                "rarity": (shared + private) / np.asarray(batch["length"]),
                "keys": RaggedArray.of_rows(keys.view(np.int64)).to_lists(),
            }
        )


def _screen_pairs(
    method: WeightedMinHash, tiles: pa.Table, one: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Two texts cannot have more in common than either shares with anyone."""
    shared = tiles["shared"].to_numpy()
    total = tiles["total"].to_numpy()
    return method.reached(
        np.minimum(shared[one], shared[other]), total[one], total[other]
    )


def _verify_pairs(
    batches: Iterator[pa.RecordBatch], method: WeightedMinHash
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        overlaps = np.fromiter(
            map(
                _weighted_overlap,
                *_unpack_vectors(batch),
                *_unpack_vectors(batch, "other_"),
            ),
            float,
        )
        similar = method.reached(
            overlaps, np.asarray(batch["total"]), np.asarray(batch["other_total"])
        )
        yield batch.select(["node", "other"]).filter(similar)


def _verify_tiles(method: WeightedMinHash, tiles: pa.Table, pairs: Pairs) -> pa.Table:
    """Links between groups. Once two groups are linked, no more of their members need comparing."""
    (shingles, weights), total, group = (
        _unpack_vectors(tiles),
        tiles["total"].to_pylist(),
        tiles["group"].to_pylist(),
    )
    merged_into: dict[int, int] = {}

    def current(row: int) -> int:
        while group[row] in merged_into:
            group[row] = merged_into[group[row]]
        return group[row]

    for a, b in (
        pair for one, other in pairs for pair in zip(one.tolist(), other.tolist())
    ):
        if current(a) != current(b):
            if method.reached(
                _weighted_overlap(shingles[a], weights[a], shingles[b], weights[b]),
                total[a],
                total[b],
            ):
                merged_into[max(group[a], group[b])] = min(group[a], group[b])
    node, other = np.array(list(merged_into.items()), np.int64).reshape(-1, 2).T
    return pa.table({"node": node, "other": other})


def _unpack_vectors(
    rows: pa.RecordBatch | pa.Table, prefix: str = ""
) -> tuple[RaggedArray, RaggedArray]:
    return RaggedArray.of_binary(
        rows[f"{prefix}shingles"], np.uint64
    ), RaggedArray.of_binary(rows[f"{prefix}weights"], float)


def _weighted_overlap(
    shingles: np.ndarray,
    weights: np.ndarray,
    other_shingles: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    places = other_shingles[:-1].searchsorted(shingles)
    return np.minimum(weights, other_weights[places]) @ (
        other_shingles[places] == shingles
    )

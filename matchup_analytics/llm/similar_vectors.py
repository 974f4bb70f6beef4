"""Near-duplicate detection for embeddings: generate candidates from binary codes, then verify by exact cosine.

Identical vectors are deduplicated first. Each distinct vector is encoded and indexed in every Hamming table. Key width
grows with the logarithm of the largest label's size, so buckets stay small. Only vectors with a candidate within the
Hamming radius are fetched to compute the exact cosine similarity.

A group of near-duplicates large enough to appear in the sample would still skew its buckets. Members within half the
threshold angle of the group's centroid form a *clique*: they are pairwise similar by the triangle inequality, so
their links are counted without pairwise comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from matchup_analytics.llm.arrays import RaggedArray, concat_ranges, slice_by_size
from matchup_analytics.llm.binary_codes import (
    BinaryCoder,
    hamming_distances,
    fit_binary_coder,
)
from matchup_analytics.llm.tiles import (
    TILE_SIDE,
    Comparison,
    Pairs,
    compare_in_tiles,
    get_key_matrix,
)
from matchup_analytics.operators.graph import (
    with_component_minimum,
    connected_components,
    merge_roots,
)
from matchup_analytics.runtime import (
    Snapshot,
    broadcast_if_small,
    snapshot,
    temporary_snapshots,
)

_VECTORS_PER_BUCKET = 8
_CLIQUE_PROBES = 512


@dataclass(frozen=True)
class VectorIndex:
    """Index settings: the cosine threshold for linking vectors and the target recall for pairs at that threshold.

    Binary codes are fitted on at most ``sample_vectors`` vectors. A group becomes a clique if it has at least
    ``clique_sightings`` members in the sample and is estimated to be too large for one tile.
    """

    threshold: float = 0.98
    recall: float = 0.999
    sample_vectors: int = 4096
    clique_sightings: int = 32
    tile_side: int = TILE_SIDE


def cluster_similar_vectors(
    embeddings: DataFrame, index: VectorIndex = VectorIndex()
) -> DataFrame:
    """Cluster near-duplicates, returning each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept`` flag.

    Two rows are linked if they have the same ``label`` and ``embedding`` dimension, and their double-precision cosine
    similarity meets the threshold. A component is identified by its minimum id, and that row is kept. Rows with a
    null label, or a vector that is null, empty, zero or has a null or non-finite element, have no links. Duplicate
    rows count as ordinary copies. A row with a null id is kept only if every id in its component is null.
    """
    fingerprinted_df = embeddings.select(
        "vec_id", "label", "embedding", _fingerprint().alias("fingerprint")
    )
    with temporary_snapshots(embeddings.sparkSession) as materialize:
        vectors_df = materialize(
            fingerprinted_df.where(_is_valid_vector())
            .groupBy("label", "embedding")
            .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
            .withColumns(
                {"node": monotonically_increasing_id(), "fingerprint": _fingerprint()}
            )
        )
        links_df = materialize(_find_links(vectors_df, index, materialize))
        components = connected_components(links_df.where("node <> other"))
        degrees = links_df.groupBy("node").agg(F.sum("links").alias("links"))
        nodes = vectors_df.join(degrees, "node", "left").withColumn(
            "n_links", expr("copies - 1 + zeroifnull(links)")
        )
        linked_df = with_component_minimum(
            components, nodes.where("n_links > 0"), "first_id"
        )
        results_df = snapshot(linked_df.select("fingerprint", "n_links", "minimum"))
    return (
        fingerprinted_df.join(results_df, "fingerprint", "left")
        .selectExpr(
            "vec_id",
            "zeroifnull(n_links) AS n_links",
            "nvl(minimum, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _is_valid_vector() -> Column:
    # NaN sorts above infinity, and array_contains returns null if the array contains a null and no match.
    max_abs = greatest(
        array_max("embedding").cast("double"), -array_min("embedding").cast("double")
    )
    has_no_nulls = ~array_contains(col("embedding").cast("array<double>"), math.inf)
    return (
        col("label").isNotNull() & (max_abs > 0) & (max_abs < math.inf) & has_no_nulls
    )


def _fingerprint() -> Column:
    hashes = (
        xxhash64(lit(salt), "label", "embedding").alias(salt)
        for salt in ("high", "low")
    )
    return when(_is_valid_vector(), struct(*hashes))


def _find_links(
    vectors_df: DataFrame, index: VectorIndex, materialize: Snapshot
) -> DataFrame:
    """Return partial ``links`` counts per ``node``, each with an ``other`` node from the same component."""
    scoped_df = vectors_df.withColumn("scope", xxhash64("label", size("embedding")))
    n_vectors = max(vectors_df.count(), 1)
    sample, max_scope_fraction = _sample_unit_vectors(
        scoped_df, n_vectors, index.sample_vectors
    )
    key_bits = min(
        31,
        max(
            8,
            math.ceil(math.log2(max_scope_fraction * n_vectors / _VECTORS_PER_BUCKET)),
        ),
    )
    coder = fit_binary_coder(sample, key_bits, index.threshold, index.recall)

    min_samples = max(
        1, index.clique_sightings, index.tile_side * len(sample) / n_vectors
    )
    encode = partial(
        _encode_vectors,
        coder=coder,
        centres=_find_clique_centres(sample, index.threshold, min_samples),
        index=index,
    )
    schema = "node long, copies long, scope long, centre long, keys array<int>"
    encoded_df = materialize(
        scoped_df.select("node", "copies", "scope", "embedding").mapInArrow(
            encode, schema
        )
    )
    assigned_df = encoded_df.dropna(subset="centre")
    cliques = materialize(
        assigned_df.groupBy("scope", "centre").agg(
            F.min("node").alias("group"), F.sum("copies").alias("rows")
        )
    )
    clique_members = assigned_df.join(
        broadcast_if_small(cliques, cliques.count()), ["scope", "centre"]
    )
    columns = "node", "scope", "keys"
    nodes = clique_members.select(*columns, "group").union(
        encoded_df.where("centre IS NULL").select(*columns, "node")
    )

    def is_within_radius(
        tiles: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        keys = get_key_matrix(tiles)
        return hamming_distances(keys[left], keys[right]) <= coder.radius

    comparison = Comparison(
        is_within_radius,
        partial(_rerank, index),
        "node long, other long, links long",
        index.tile_side,
    )
    links_df = compare_in_tiles(
        nodes,
        vectors_df.select("node", "copies", "embedding"),
        comparison,
        materialize,
        ["scope"],
    )
    return links_df.union(clique_members.selectExpr("node", "group", "rows - copies"))


def _sample_unit_vectors(
    vectors_df: DataFrame, n_vectors: int, sample_size: int
) -> tuple[np.ndarray, float]:
    """Sample by hash; return unit vectors of the most common dimension and the fraction in the largest ``scope``."""
    oversampled_df = vectors_df.where(
        pmod("fingerprint.low", lit(n_vectors)) < 2 * sample_size
    )
    sample = (
        oversampled_df.orderBy("fingerprint")
        .limit(sample_size)
        .select("scope", "embedding")
        .toArrow()
    )
    if len(sample) == 0:
        return np.ones((1, 1)), 1.0
    dims = pc.list_value_length(sample["embedding"])
    dim = pc.mode(dims)[0]["mode"].as_py()
    unit_vectors = _normalize_vectors(sample["embedding"].filter(pc.equal(dims, dim)))
    return _as_matrix(unit_vectors, dim), pc.mode(sample["scope"])[0][
        "count"
    ].as_py() / len(sample)


def _clique_cosine(index: VectorIndex) -> float:
    """Return the cosine of half the threshold angle, plus a margin for rounding error."""
    return math.sqrt((1 + index.threshold) / 2) + 1e-9


def _find_clique_centres(
    sample: np.ndarray, threshold: float, min_samples: float
) -> np.ndarray:
    is_similar = sample[:_CLIQUE_PROBES] @ sample.T >= threshold
    centres = []
    while is_similar.sum(axis=1).max(initial=0) >= min_samples:
        members = is_similar[is_similar.sum(axis=1).argmax()].copy()
        centroid = sample[members].mean(axis=0)
        centres.append(centroid / np.linalg.norm(centroid))
        is_similar[:, members] = False
    return np.reshape(centres, (-1, sample.shape[1]))


def _encode_vectors(
    batches: Iterator[pa.RecordBatch],
    coder: BinaryCoder,
    centres: np.ndarray,
    index: VectorIndex,
) -> Iterator[pa.RecordBatch]:
    for batch in (
        source[rows]
        for source in batches
        for rows in slice_by_size(pc.list_value_length(source["embedding"]))
    ):
        vectors = _normalize_vectors(batch["embedding"])
        matrix = _as_matrix(vectors, centres.shape[1])
        in_clique = (matrix @ centres.T >= _clique_cosine(index)) & (
            vectors.lengths == centres.shape[1]
        )[:, None]
        centre = np.column_stack([in_clique, np.ones(len(batch), bool)]).argmax(axis=1)
        encoded = batch.drop_columns("embedding").append_column(
            "centre", pa.array(centre, mask=centre == len(centres))
        )
        yield encoded.append_column(
            "keys", RaggedArray.of_rows(coder.keys(matrix)).to_lists()
        )


def _rerank(index: VectorIndex, tiles: pa.Table, pairs: Pairs) -> pa.Table:
    """Verify pairs by exact cosine and count links per node, emitting only enough edges to preserve connectivity."""
    vectors = _normalize_vectors(tiles["embedding"])
    node = tiles["node"].to_numpy()
    copies = tiles["copies"].to_numpy()
    link_counts = np.zeros(len(tiles), np.int64)
    roots = np.arange(len(tiles))
    for left, right in pairs:
        is_similar = _cosine_similarities(vectors, left, right) >= index.threshold
        left, right = left[is_similar], right[is_similar]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = merge_roots(roots, left, right)
    return pa.table({"node": node, "other": node[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _cosine_similarities(
    unit_vectors: RaggedArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    cosines = np.empty(len(left))
    dims = unit_vectors.lengths[left]
    for dim in np.unique(dims):
        windows, same_dim = sliding_window_view(
            unit_vectors.values, dim
        ), np.flatnonzero(dims == dim)
        for pairs in (same_dim[chunk] for chunk in slice_by_size(dims[same_dim])):
            cosines[pairs] = np.vecdot(
                windows[unit_vectors.offsets[left[pairs]]],
                windows[unit_vectors.offsets[right[pairs]]],
            )
    return cosines


def _normalize_vectors(embeddings: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """L2-normalize valid vectors, scaling by the maximum absolute value first so that squaring cannot overflow."""
    vectors = RaggedArray.of_lists(embeddings)
    values = vectors.values.astype(float)
    starts = vectors.offsets[:-1]
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), vectors.lengths)
    return RaggedArray(
        values
        / np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), vectors.lengths),
        vectors.offsets,
    )


def _as_matrix(vectors: RaggedArray, dim: int) -> np.ndarray:
    """Stack vectors into ``dim`` columns, zero-padding short ones and wrapping long ones so all can be encoded."""
    if (vectors.lengths == dim).all():
        return vectors.values.reshape(-1, dim)
    flat_indices = vectors.owners() * dim + concat_ranges(0, vectors.lengths) % dim
    return np.bincount(flat_indices, vectors.values, len(vectors) * dim).reshape(
        -1, dim
    )

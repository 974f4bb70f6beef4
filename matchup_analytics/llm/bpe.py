"""Byte-pair encoding (BPE) and decoding. Encoding uses a segment tree over the merge ranks of adjacent pairs.

Leaf ``i`` of a piece's tree stores ``rank * width + i`` for the pair starting at byte ``i``, and each internal node
stores the minimum of its children, so the root identifies the leftmost pair with the lowest rank. Each merge updates
three leaves in logarithmic time, and merging stops when the root holds no mergeable pair. Encoding a piece of n bytes
takes O(n log n), even for long, repetitive input.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_compact, arrow_udf

from matchup_analytics.llm.arrays import (
    RaggedArray,
    map_texts,
    concat_ranges,
    slice_by_size,
    to_struct_array,
)
from matchup_analytics.llm.pieces import TextEncoder, Vocabulary

_TOMBSTONE = -1
_SLICE_BYTES = 1 << 20

# With at least this many pieces of the same width, vectorised merging is faster than a per-piece loop.
_MIN_PIECES_TO_VECTORIZE = 32


def encode(vocabulary: Vocabulary, text: Column | str = "text") -> Column:
    """Encode each full text as token ids, matching the tokenizers library with no special tokens added.

    Null or empty text yields an empty array. Added tokens that appear literally in the text map to their ids.
    """
    encoder = build_tree_encoder(vocabulary)
    return map_texts(
        lambda texts: encoder(texts).to_lists(), "array<int>", text, _SLICE_BYTES
    )


def decode(vocabulary: Vocabulary, ids: Column | str = "ids") -> Column:
    """Decode each array of token ids to text, including added tokens.

    A null array yields an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in slice_by_size(pc.list_value_length(id_lists).fill_null(0)):
                yield vocabulary.decode(RaggedArray.of_lists(id_lists[row_slice]))

    return arrow_udf(decode_batches, "string")(array_compact(ids))


def round_trip(vocabulary: Vocabulary, text: Column | str = "text") -> Column:
    """Encode and decode each text in a single Python UDF, returning a struct of ``ids`` and ``decoded``."""
    encoder = build_tree_encoder(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder(texts)
        return to_struct_array(ids=ids.to_lists(), decoded=vocabulary.decode(ids))

    return map_texts(
        encode_and_decode, "ids array<int>, decoded string", text, _SLICE_BYTES
    )


def build_tree_encoder(vocabulary: Vocabulary) -> TextEncoder:
    """Build an encoder that applies BPE merges to each distinct piece using a segment tree."""
    return TextEncoder(vocabulary, _BpeMerger(vocabulary))


class _BpeMerger:
    """Converts pieces to token ids. Each merge overwrites the left symbol and tombstones the right one."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._never = len(vocabulary.merges)

    def __call__(self, pieces: pa.Array) -> RaggedArray:
        piece_bytes = RaggedArray.of_binary(pieces)
        symbols = self._vocabulary.byte_ids[piece_bytes.values]
        lengths = piece_bytes.lengths
        depths = np.ceil(np.log2(lengths)).astype(int)
        for depth in np.unique(depths[depths > 0]).tolist():
            rows = np.flatnonzero(depths == depth)
            positions = concat_ranges(piece_bytes.offsets[rows], lengths[rows])
            valid_mask = np.arange((1 << depth) + 1) < lengths[rows, None]
            padded = np.full(valid_mask.shape, _TOMBSTONE, np.int64)
            padded[valid_mask] = symbols[positions]
            if len(rows) >= _MIN_PIECES_TO_VECTORIZE:
                self._merge_in_lockstep(padded, depth)
            else:
                padded = np.array([self._merge_alone(row) for row in padded.tolist()])
            symbols[positions] = padded[valid_mask]
        return RaggedArray(symbols, piece_bytes.offsets).where(symbols != _TOMBSTONE)

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        left, right, _ = self._vocabulary.merges.astype(np.int64).T
        return dict(zip((left << 32 | right).tolist(), range(self._never)))

    @cached_property
    def _rank_index(self) -> tuple[pd.Index, np.ndarray]:
        """Pair index and ranks for vectorised lookups. Unknown pairs map to the last entry, the no-merge sentinel."""
        return pd.Index(list(self._rank_of_pair), np.int64), np.array(
            [*self._rank_of_pair.values(), self._never]
        )

    def _merge_alone(self, symbols: list[int]) -> list[int]:
        """Apply merges to a single piece whose padded length is a power of two plus one."""
        width = len(symbols) - 1
        ranks = self._rank_of_pair
        merges = self._vocabulary.merges
        next_pos = list(range(1, width + 2))
        prev_pos = list(range(-1, width))

        def compute_leaf(pos: int) -> int:
            return (
                ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]], self._never)
                * width
                + pos
            )

        tree = [0] * width + [compute_leaf(pos) for pos in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < self._never * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            symbols[left], symbols[right] = merges.item(rank, 2), _TOMBSTONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (right, left, max(prev_pos[left], 0)):
                node, min_value = width + pos, compute_leaf(pos)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node >> 1, min(min_value, tree[node ^ 1])
        return symbols

    def _merge_in_lockstep(self, padded: np.ndarray, depth: int) -> None:
        """Apply merges in place to one piece per row. Each vectorised step merges one pair per unfinished piece."""
        width, n_pieces, (pairs, ranks) = 1 << depth, len(padded), self._rank_index
        symbols = padded.ravel()
        merged_ids = self._vocabulary.merges[:, 2]
        next_pos = np.arange(1, padded.size + 1)
        prev_pos = np.arange(-1, padded.size - 1)

        def lookup_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return ranks[pairs.get_indexer((left << 32 | right).ravel())].reshape(
                left.shape
            )

        trees = np.empty((n_pieces, 2 * width), np.int64)
        trees[:, width:] = lookup_ranks(
            padded[:, :-1], padded[:, 1:]
        ) * width + np.arange(width)
        for level_start in (1 << level for level in reversed(range(depth))):
            children = trees[:, 2 * level_start : 4 * level_start]
            trees[:, level_start : 2 * level_start] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        nodes, active = trees.ravel(), np.arange(n_pieces)
        while len(active := active[trees[active, 1] < self._never * width]):
            row_start = active * (width + 1)
            tree_start = active * 2 * width
            root = trees[active, 1]
            left = row_start + (root & (width - 1))
            right = next_pos[left]
            symbols[left], symbols[right] = merged_ids[root >> depth], _TOMBSTONE
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (right, left, np.maximum(prev_pos[left], row_start)):
                offset = pos - row_start
                node = width + offset
                min_value = (
                    lookup_ranks(symbols[pos], symbols[next_pos[pos]]) * width + offset
                )
                for _ in range(depth):
                    nodes[tree_start + node] = min_value
                    node, min_value = node >> 1, np.minimum(
                        min_value, nodes[tree_start + (node ^ 1)]
                    )
                nodes[tree_start + 1] = min_value

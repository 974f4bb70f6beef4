"""TF-IDF vectors of word shingles, with document frequencies computed over the whole corpus.

Texts are shingled map-side, one block at a time. Each block hash-partitions its distinct shingles into *buckets* and
requests their document frequencies, in one packed row per bucket. Even a shingle that occurs in every text therefore
reaches its bucket only once per block. Buckets respond only for shared shingles, and the responses are regrouped by
block. Shingles unique to one text can never match, so their weights are summed into the text's *private* weight.
This preserves weighted Jaccard similarities exactly while making the vectors much smaller.

A very large corpus has more buckets than shingles per block, and more blocks than one bucket can handle. Requests are
then routed through *relays*: each pre-aggregates the requests of a subset of blocks for one hash range and forwards
them as if it were a block. This keeps rows packed and group sizes bounded, even for the most frequent shingle.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame

from matchup_analytics.llm.arrays import (
    RaggedArray,
    to_python_list,
    to_code_points,
    dictionary_encode_words,
    concat_ranges,
    sanitize_text,
    splitmix64,
    slice_by_size,
)
from matchup_analytics.runtime import Snapshot, get_shuffle_partitions

VECTOR_SCHEMA = "node long, fingerprint binary, length long, shared double, private double, shingles binary, weights binary"

# Target bytes of input text per block and per bucket.
BLOCK_BYTES = 2 << 20
BUCKET_BYTES = 4 << 20
# Maximum number of buckets or relays that one block or relay sends requests to.
MOST_FAN_OUT = 1 << 14

# A posting holds a shingle hash, the text's index in its block, the term frequency and the document frequency.
_POSTING = {"shingle": np.uint64, "text": np.uint16, "tf": np.uint32, "df": np.int64}
_MESSAGE_SCHEMA = "bucket int, block long, roster binary, " + ", ".join(
    f"{name} binary" for name in _POSTING
)
_ROSTER = np.dtype([("fingerprint", "V16"), ("length", np.int64)])
_TEXTS_PER_BLOCK = 1 << 16
_LEAST_BYTES_PER_TASK = 1 << 18
# A prime, so that block ids are distributed evenly over any number of buckets.
_BLOCKS_PER_TASK = 4_194_301

Postings = dict[str, np.ndarray]
Idf = Callable[[np.ndarray | int], np.ndarray]


def build_shingle_vectors(
    texts: DataFrame,
    size: int,
    words: int,
    idf: Idf,
    min_shared_ratio: float,
    materialize: Snapshot,
) -> DataFrame:
    """Build TF-IDF vectors for texts that share at least ``min_shared_ratio`` of their weight with other texts.

    ``texts`` must be distinct and total ``size`` bytes, each with at least one word and a 16-byte ``fingerprint``.
    A shingle's weight is its term frequency times the ``idf`` of its document frequency. Each vector has a unique
    ``node`` id, its ``length`` in shingles, its ``shared`` and ``private`` weight, and the hashes (ascending) and
    weights of its shared ``shingles``.
    """
    num_partitions = min(
        get_shuffle_partitions(texts.sparkSession), size // _LEAST_BYTES_PER_TASK + 1
    )
    buckets = num_partitions * (size // (num_partitions * BUCKET_BYTES) + 1)
    num_hops = next(n for n in count(1) if MOST_FAN_OUT**n >= buckets)
    fan_out = math.ceil(buckets ** (1 / num_hops))

    def resolve_requests(requests: DataFrame, hop: int) -> DataFrame:
        if hop == num_hops:
            return (
                requests.repartitionById(num_partitions, "bucket")
                .groupBy("bucket")
                .applyInArrow(_answer, _MESSAGE_SCHEMA)
            )
        materialized = materialize(requests)
        relayed = materialized.where("bucket >= 0").selectExpr(
            "*", f"block % {fan_out ** (num_hops - hop)} AS relay"
        )
        relays = relayed.groupBy("bucket", "relay")
        forwarded = relays.applyInArrow(
            lambda messages: _forward_requests(messages, fan_out ** (hop + 1)),
            _MESSAGE_SCHEMA,
        )
        totals = resolve_requests(forwarded, hop + 1).selectExpr(
            f"int(bucket DIV {fan_out}) AS bucket", "block", *_POSTING
        )
        relayed_responses = relays.cogroup(
            totals.groupBy("bucket", "block")
        ).applyInArrow(_relay_responses, _MESSAGE_SCHEMA)
        return relayed_responses.union(materialized.where("bucket < 0"))

    # Sort deterministically so that a retried task produces the same blocks.
    sorted_texts = texts.select(
        "fingerprint", sanitize_text("text").alias("text")
    ).sortWithinPartitions("fingerprint")
    responses = resolve_requests(
        sorted_texts.mapInArrow(
            partial(_emit_frequency_requests, words=words, buckets=fan_out),
            _MESSAGE_SCHEMA,
        ),
        hop=1,
    )
    return responses.groupBy("block").applyInArrow(
        lambda block: _assemble_vectors(block, idf, min_shared_ratio), VECTOR_SCHEMA
    )


def hash_shingles(texts: pa.Array, words: int) -> RaggedArray:
    """Hash every shingle of ``words`` consecutive words in each text; a shorter text is one shingle.

    Words are lowercased and stripped of surrounding punctuation and symbols, unless that would leave them empty.
    """
    word_ids, vocabulary = dictionary_encode_words(texts)
    lowercased = pc.utf8_lower(vocabulary)
    trim_chars = "".join(
        char
        for char in map(chr, pc.unique(to_code_points(lowercased).values).to_pylist())
        if _is_punctuation_or_symbol(char)
    )
    trimmed = pc.utf8_trim(lowercased, trim_chars)
    normalized = to_python_list(
        pc.if_else(pc.equal(trimmed, ""), lowercased, trimmed).cast(pa.binary())
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, normalized), np.uint64, len(normalized)
    )

    padded_starts = word_ids.offsets[:-1] + words * np.arange(len(texts))
    padded = np.zeros(len(word_ids.values) + words * (len(texts) + 1), np.uint64)
    padded[concat_ranges(padded_starts, word_ids.lengths)] = word_hashes[
        word_ids.values
    ]
    hashes = np.zeros(len(padded) - words, np.uint64)
    for shift in range(words):
        hashes = ((hashes << 23) | (hashes >> 41)) + padded[shift : shift - words]
    lengths = np.maximum(word_ids.lengths - words + 1, 1)
    return RaggedArray.of_lengths(
        splitmix64(hashes[concat_ranges(padded_starts, lengths)]), lengths
    )


def _is_punctuation_or_symbol(char: str) -> bool:
    return unicodedata.category(char)[0] in "PS"


def _emit_frequency_requests(
    batches: Iterator[pa.RecordBatch], words: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Request document frequencies by sending the first posting of each distinct shingle in a block to its bucket.

    The remaining postings and the block's text metadata (``roster``) bypass aggregation under a negative bucket id.
    """
    block_id = TaskContext.get().partitionId() * _BLOCKS_PER_TASK
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch["text"]), BLOCK_BYTES // _TEXTS_PER_BLOCK
        )
        for rows in slice_by_size(sizes, BLOCK_BYTES):
            block_id += 1
            shingles = hash_shingles(batch["text"][rows], words)
            first_postings, remaining_postings = _split_first_postings(shingles)
            yield _build_requests(first_postings, block_id, buckets)
            text_metadata = np.empty(len(shingles), _ROSTER)
            text_metadata["fingerprint"] = RaggedArray.of_binary(
                batch["fingerprint"][rows], "V16"
            ).values
            text_metadata["length"] = shingles.lengths
            yield _pack_messages(
                [-1 - block_id % buckets],
                [block_id],
                remaining_postings,
                [len(remaining_postings["tf"])],
                text_metadata.tobytes(),
            )


def _split_first_postings(shingles: RaggedArray) -> tuple[Postings, Postings]:
    """Return each shingle's first posting and the remaining postings, sorted by shingle, with block-local ``df``."""
    unique_shingles, shingle_idx = np.unique(shingles.values, return_inverse=True)
    keys, tf = np.unique(
        shingle_idx * _TEXTS_PER_BLOCK + shingles.owners(), return_counts=True
    )
    shingle_idx = keys // _TEXTS_PER_BLOCK
    text_idx = keys.astype(np.uint16)
    postings = {
        "shingle": unique_shingles[shingle_idx],
        "text": text_idx,
        "tf": tf,
        "df": np.bincount(shingle_idx)[shingle_idx],
    }
    is_first = np.diff(shingle_idx, prepend=-1) > 0
    return _select_postings(postings, is_first), _select_postings(postings, ~is_first)


def _build_requests(
    postings: Postings, requester_id: int, buckets: int
) -> pa.RecordBatch:
    """Pack postings into one request per bucket. The postings must be sorted by shingle hash."""
    bucket = (postings["shingle"] >> 32) * np.uint64(buckets) >> 32
    bucket_ids, counts = np.unique(bucket.astype(np.int64), return_counts=True)
    return _pack_messages(
        bucket_ids, np.full(len(bucket_ids), requester_id), postings, counts
    )


def _forward_requests(messages: pa.Table, buckets: int) -> pa.Table:
    """Deduplicate a relay's requests by shingle for the next hop, summing their partial document frequencies."""
    postings = _unpack_postings(messages)
    _, first_idx, shingle_idx = np.unique(
        postings["shingle"], return_index=True, return_inverse=True
    )
    aggregated = {
        **_select_postings(postings, first_idx),
        "df": np.bincount(shingle_idx, postings["df"]),
    }
    return pa.Table.from_batches(
        [_build_requests(aggregated, messages["relay"][0].as_py(), buckets)]
    )


def _answer(messages: pa.Table) -> pa.Table:
    """Sum a bucket's partial document frequencies and return the shared shingles with their totals."""
    if messages["bucket"][0].as_py() < 0:
        return messages
    postings = _unpack_postings(messages)
    _, shingle_idx = np.unique(postings["shingle"], return_inverse=True)
    return _build_responses(
        messages,
        {
            **postings,
            "df": np.bincount(shingle_idx, postings["df"]).astype(np.int64)[
                shingle_idx
            ],
        },
    )


def _relay_responses(messages: pa.Table, totals: pa.Table) -> pa.Table:
    """Propagate ``totals`` back to a relay's blocks. A shingle missing from them has a document frequency of 1."""
    postings = _unpack_postings(messages)
    if len(totals):
        resolved = _unpack_postings(totals)
        indices = pc.index_in(postings["shingle"], pa.array(resolved["shingle"]))
        postings["df"] = np.asarray(pc.take(resolved["df"], indices).fill_null(1))
    return _build_responses(messages, postings)


def _build_responses(messages: pa.Table, postings: Postings) -> pa.Table:
    """Repack the messages with only the postings of shared shingles, dropping any that end up empty."""
    is_shared = postings["df"] > 1
    counts = RaggedArray.of_binary(messages["text"], np.uint16).sums(is_shared)
    responses = _pack_messages(
        messages["bucket"].to_numpy(),
        messages["block"].to_numpy(),
        _select_postings(postings, is_shared),
        counts,
    )
    return pa.Table.from_batches([responses.filter(counts > 0)])


def _assemble_vectors(
    messages: pa.Table, idf: Idf, min_shared_ratio: float
) -> pa.Table:
    text_metadata = np.frombuffer(messages["roster"].drop_null()[0].as_py(), _ROSTER)
    postings = _unpack_postings(messages)
    # Postings that bypassed aggregation carry the block-local document frequency, which never exceeds the global one.
    unique_shingles, shingle_idx = np.unique(postings["shingle"], return_inverse=True)
    doc_freq = np.zeros(len(unique_shingles), np.int64)
    np.maximum.at(doc_freq, shingle_idx, postings["df"])
    postings = _select_postings(
        {**postings, "df": doc_freq[shingle_idx]},
        np.argsort(postings["text"].astype(np.int64) << 40 | shingle_idx),
    )

    weights = postings["tf"] * idf(postings["df"])
    sum_by_text = partial(np.bincount, postings["text"], minlength=len(text_metadata))
    posting_counts = sum_by_text()
    shared = sum_by_text(weights)
    private = (text_metadata["length"] - sum_by_text(postings["tf"])) * idf(1)
    vectors = {
        "node": messages["block"][0].as_py() * _TEXTS_PER_BLOCK
        + np.arange(len(text_metadata)),
        "fingerprint": text_metadata["fingerprint"].tolist(),
        "length": text_metadata["length"],
        "shared": shared.astype(float),
        "private": private,
        "shingles": RaggedArray.of_lengths(
            postings["shingle"], posting_counts
        ).to_binary(),
        "weights": RaggedArray.of_lengths(weights, posting_counts).to_binary(),
    }
    return pa.table(vectors).filter(shared >= min_shared_ratio * (shared + private))


def _pack_messages(
    bucket: Sequence[int],
    block: Sequence[int],
    postings: Postings,
    counts: Sequence[int],
    roster: bytes | None = None,
) -> pa.RecordBatch:
    typed = {
        name: postings[name].astype(dtype, copy=False)
        for name, dtype in _POSTING.items()
    }
    packed = {
        name: RaggedArray.of_lengths(values, counts).to_binary()
        for name, values in typed.items()
    }
    metadata_column = pa.repeat(pa.scalar(roster, pa.binary()), len(counts))
    return pa.record_batch(
        {
            "bucket": np.array(bucket, np.int32),
            "block": block,
            "roster": metadata_column,
            **packed,
        }
    )


def _unpack_postings(messages: pa.Table) -> Postings:
    return {
        name: RaggedArray.of_binary(messages[name], dtype).values
        for name, dtype in _POSTING.items()
    }


def _select_postings(postings: Postings, selector: np.ndarray) -> Postings:
    return {name: values[selector] for name, values in postings.items()}

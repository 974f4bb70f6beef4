"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and are
stored together, one bit per language in each cell, so AND-ing an n-gram's cells yields a bitmask of all
languages that contain it. A text's hits are counted per language and corrected for the expected false
positives. The predicted language is the one that covers the largest fraction of the text's n-grams.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from matchup_analytics.llm.arrays import (
    RaggedArray,
    to_code_points,
    map_texts,
    sanitize_text,
    slice_by_size,
    to_struct_array,
    map_code_points,
)
from matchup_analytics.runtime import create_local_dataframe, temporary_snapshots

UNDETERMINED = "und"

# The filters are sent to every task and take 32 MB at this limit.
MOST_LANGUAGES = 256

_CELL_BITS = 20
# Arbitrary odd numbers: the base of the rolling n-gram hash, and one multiplier for each Bloom filter probe.
_BASE = np.uint32(0x9E3779B1)
_PROBES = np.array([0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F], np.uint32)

_COUNTS_IN_MEMORY = 1_000_000
_GAP = ord(" ")
_IS_LETTER = 1 << 31


@dataclass(frozen=True)
class LanguageFilters:
    """Bit ``i % 8`` of the cells in ``planes[i // 8]`` is the Bloom filter of language ``i``."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    planes: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        letters, has_letter = _normalize_letters(texts)
        coverage = (
            self._coverage(letters) if self.languages else np.zeros((len(texts), 1))
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(
            lang_pred=labels.take(
                np.where(has_letter, coverage.argmax(axis=1), len(self.languages))
            ),
            score=np.where(has_letter, coverage.max(axis=1).clip(0, 1), 0.0),
        )

    def _coverage(self, letters: RaggedArray) -> np.ndarray:
        """Return an unbiased estimate of the fraction of each text's n-grams that each language contains."""
        mask_bits = np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        ).astype(float)
        hits = np.zeros((len(letters), len(self.planes), 8))
        totals = np.zeros((len(letters), 1))
        for ngrams in _hash_ngrams(letters, self.orders):
            cells = _bloom_indices(ngrams.values)
            bin_offsets = ngrams.owners() << 8
            totals[:, 0] += ngrams.lengths
            for plane_idx, plane in enumerate(self.planes):
                masks = np.bitwise_and.reduce(plane.take(cells))
                mask_counts = np.bincount(
                    bin_offsets + masks, minlength=256 * len(letters)
                )
                hits[:, plane_idx] += mask_counts.reshape(-1, 256) @ mask_bits
        hit_rates = hits.reshape(len(letters), -1)[
            :, : len(self.languages)
        ] / np.maximum(totals, 1)
        return (hit_rates - self.false_positive_rates) / (1 - self.false_positive_rates)


def fit_language_filters(
    training_df: DataFrame,
    orders: Sequence[int] = (2, 3, 4),
    min_freq: float = 1e-5,
    min_ratio: float = 0.25,
) -> LanguageFilters:
    """Fit the Bloom filters on the full ``text`` of every row whose ``lang`` is not null.

    An n-gram is added to a language's filter if its relative frequency there is at least ``min_freq`` and at least
    ``min_ratio`` times its relative frequency in any other language. The first threshold bounds the filter's load
    regardless of corpus size; the second keeps quotations and mislabelled rows from contaminating the filters.
    Rows are not deduplicated, and texts without letters are ignored.

    Raises ``ValueError`` if there are more than ``MOST_LANGUAGES`` languages.
    """
    spark = training_df.sparkSession
    orders = tuple(sorted(orders))
    labelled_df = training_df.where(col("lang").isNotNull()).select(
        "lang", sanitize_text("text").alias("text")
    )
    with temporary_snapshots(spark) as materialize:
        partial_counts = labelled_df.mapInArrow(
            partial(_count_ngrams, orders=orders), "lang string, gram long, n long"
        )
        counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        totals = sorted(counts.groupBy("lang").agg(F.sum("n")).take(MOST_LANGUAGES + 1))
        if len(totals) > MOST_LANGUAGES:
            raise ValueError(f"The examples name more than {MOST_LANGUAGES} languages.")
        indexed_totals = [(*total, bit) for bit, total in enumerate(totals)]
        joined_df = counts.join(
            broadcast(
                create_local_dataframe(
                    spark, indexed_totals, "lang string, total long, bit short"
                )
            ),
            "lang",
        )
        selected_df = (
            joined_df.selectExpr("bit", "gram", "n / total AS share")
            .where(col("share") >= min_freq)
            .selectExpr("*", "max(share) OVER (PARTITION BY gram) AS top_share")
            .where(col("share") >= min_ratio * col("top_share"))
        )
        # The collected result is bounded: each language has at most 1 / min_freq selected n-grams.
        bits, ngrams = (
            column.to_numpy()
            for column in selected_df.select("bit", "gram").toArrow().columns
        )
    planes = np.zeros(((len(totals) + 7) // 8, 1 << _CELL_BITS), np.uint8)
    fill_ratios = np.zeros(len(totals))
    for bit in range(len(totals)):
        cells = np.unique(_bloom_indices(ngrams[bits == bit].astype(np.uint32)))
        planes[bit // 8, cells] |= 1 << bit % 8
        fill_ratios[bit] = len(cells) / planes.shape[1]
    return LanguageFilters(
        tuple(lang for lang, _ in totals), orders, planes, fill_ratios ** len(_PROBES)
    )


def identify_language(filters: LanguageFilters, text: Column | str = "text") -> Column:
    """Return a struct of ``lang_pred`` and ``score``, the fraction of the full text's n-grams that language covers.

    Returns ``und`` with score 0 if the text is null or has no letters, or if the filters contain no languages.
    Ties go to the first language in code point order.
    """
    return map_texts(filters.predict, "lang_pred string, score double", text)


def filter_known_languages(
    documents: DataFrame, filters: LanguageFilters, min_score: float = 0.25
) -> DataFrame:
    """Return the unmodified rows whose ``text`` matches a known language with a score of at least ``min_score``."""
    prediction = identify_language(filters)
    return documents.where(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _normalize_letters(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's lowercased words, padded and separated by single spaces, and whether it has any letters."""
    code_points = to_code_points(
        pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
    )
    normalized = map_code_points(
        code_points.values,
        lambda chars: np.array([_normalize_char(char) for char in chars], np.uint32),
    )
    keep_mask = normalized != _GAP
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[code_points.offsets[:-1]] = True
    return (
        RaggedArray(normalized, code_points.offsets).where(keep_mask),
        code_points.sums(normalized >= _IS_LETTER) > 0,
    )


def _normalize_char(char: str) -> int:
    if char.isalpha():
        return ord(char.lower()[0]) | _IS_LETTER
    return ord(char) if unicodedata.category(char).startswith("M") else _GAP


def _hash_ngrams(letters: RaggedArray, orders: Sequence[int]) -> Iterator[RaggedArray]:
    """Yield the n-gram hashes of each text, one array per n-gram order."""
    hashes = np.ones(len(letters.values), np.uint32)
    in_bounds = np.ones(len(letters.values), bool)
    for shift in range(max(orders)):
        shifted = letters.values[shift:]
        hashes[: len(shifted)] += shifted
        hashes *= _BASE
        hashes ^= hashes >> 15
        if shift:
            in_bounds[(letters.offsets[1:] - shift)[letters.lengths >= shift]] = False
        if shift + 1 in orders:
            yield RaggedArray.of_lengths(
                hashes[in_bounds], np.maximum(letters.lengths - shift, 0)
            )


def _bloom_indices(ngram_hashes: np.ndarray) -> np.ndarray:
    return (_PROBES[:, None] * ngram_hashes) >> (32 - _CELL_BITS)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's n-gram counts per language, flushing the buffer when it grows too large."""
    buffer: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}

    def buffer_size() -> int:
        return sum(
            len(ngrams) for partials in buffer.values() for ngrams, _ in partials
        )

    def flush() -> Iterator[pa.RecordBatch]:
        while buffer:
            lang, partials = buffer.popitem()
            ngrams, counts = _sum_ngram_counts(partials)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "gram": ngrams.astype(np.int64),
                    "n": counts,
                }
            )

    for lang, texts in _iter_texts_by_language(batches):
        letters, has_letter = _normalize_letters(texts)
        letters = (
            letters
            if has_letter.all()
            else letters.where(np.repeat(has_letter, letters.lengths))
        )
        hashes = np.concatenate(
            [ngrams.values for ngrams in _hash_ngrams(letters, orders)]
        )
        buffer.setdefault(lang, []).append(
            tuple(map(np.asarray, pc.value_counts(hashes).flatten()))
        )
        if buffer_size() > _COUNTS_IN_MEMORY:
            buffer.update(
                {
                    language: [_sum_ngram_counts(partials)]
                    for language, partials in buffer.items()
                }
            )
            if buffer_size() > _COUNTS_IN_MEMORY // 2:
                yield from flush()
    yield from flush()


def _iter_texts_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            row_indices = np.flatnonzero(pc.equal(batch["lang"], lang))
            for chunk in slice_by_size(
                pc.binary_length(batch["text"]).take(row_indices)
            ):
                yield lang.as_py(), batch["text"].take(row_indices[chunk])


def _sum_ngram_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, counts = map(np.concatenate, zip(*partials))
    sums = (
        pa.table({"gram": ngrams, "n": counts})
        .group_by("gram", use_threads=False)
        .aggregate([("n", "sum")])
    )
    return np.asarray(sums["gram"]), np.asarray(sums["n_sum"])

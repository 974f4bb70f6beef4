"""Document-level text statistics used by the quality rules."""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from matchup_analytics.llm.arrays import (
    RaggedArray,
    to_code_points,
    map_texts,
    dictionary_encode_lists,
    dictionary_encode_words,
    to_struct_array,
    map_code_points,
)

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_digits",
    "n_letterless_words",
)

# Symbol characters and word delimiters.
SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_KINDS = _SMALL_LETTER, _CAPITAL, _DIGIT, _SYMBOL, _BLANK, _OTHER = range(6)


def text_statistics(text: Column | str = "text") -> Column:
    """Return a struct of ``COUNT_FIELDS``, all 0 for null or empty text. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words. Lines are split on line feeds: ``n_lines`` counts non-blank lines,
    and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts words covered by a word
    trigram that occurs more than once in the text, including its first occurrence.
    """
    return map_texts(
        count_in_texts, ", ".join(f"{name} long" for name in COUNT_FIELDS), text
    )


def count_in_texts(texts: pa.Array) -> pa.Array:
    """Compute ``text_statistics`` for an Arrow array within a task."""
    words, vocabulary = dictionary_encode_words(texts)
    class_counts = _count_char_classes(texts)
    word_class_counts = _count_char_classes(vocabulary)
    is_letterless = word_class_counts[_SMALL_LETTER] + word_class_counts[_CAPITAL] == 0
    n_lines, n_distinct_lines = _count_lines(texts)
    return to_struct_array(
        n_words=words.lengths,
        word_chars=class_counts.sum(axis=0) - class_counts[_BLANK],
        n_symbols=class_counts[_SYMBOL],
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=words.sums(_flag_repeated_windows(words, len(vocabulary))),
        n_lines=n_lines,
        n_letters=class_counts[_SMALL_LETTER] + class_counts[_CAPITAL],
        n_capitals=class_counts[_CAPITAL],
        n_digits=class_counts[_DIGIT],
        n_letterless_words=words.sums(is_letterless[words.values]),
    )


def _count_char_classes(texts: pa.Array) -> np.ndarray:
    """Return a count matrix with one row per character class and one column per text."""
    code_points = to_code_points(texts)
    classes = map_code_points(
        code_points.values,
        lambda chars: np.array([_classify_char(char) for char in chars], np.uint8),
    )
    counts = np.bincount(
        code_points.owners() * len(_KINDS) + classes, minlength=len(texts) * len(_KINDS)
    )
    return counts.reshape(len(texts), len(_KINDS)).T


def _classify_char(char: str) -> int:
    if unicodedata.category(char)[0] in "LM":
        return _CAPITAL if char.isupper() else _SMALL_LETTER
    return (
        _DIGIT
        if char.isdigit()
        else _SYMBOL if char in SYMBOLS else _BLANK if char in WHITE_SPACE else _OTHER
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines, distinct_lines = dictionary_encode_lists(pc.split_pattern(texts, "\n"))
    has_word = (
        np.asarray(pc.binary_length(pc.ascii_trim_whitespace(distinct_lines))) > 0
    )
    lines = lines.where(has_word[lines.values])
    unique_keys = np.unique(lines.owners() * len(distinct_lines) + lines.values)
    return lines.lengths, np.bincount(
        unique_keys // len(distinct_lines), minlength=len(texts)
    )


def _flag_repeated_windows(words: RaggedArray, vocab_size: int) -> np.ndarray:
    """Flag words in repeated trigrams. Trigrams are factorized rather than hashed, so the result is exact."""
    text_ids, word_ids = words.owners(), words.values
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    bigram_ids, _ = pd.factorize(
        (text_ids[starts] * vocab_size + word_ids[starts]) * vocab_size
        + word_ids[starts + 1]
    )
    trigram_ids, _ = pd.factorize(bigram_ids * vocab_size + word_ids[starts + 2])
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    return is_repeated

"""Arrow and NumPy helpers for vectorised text processing with bounded memory per task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Bytes of text per kernel call. A kernel's intermediate arrays are tens of times larger.
SLICE_BYTES = 1 << 19


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_rows(cls, matrix: np.ndarray) -> RaggedArray:
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @classmethod
    def of_binary(
        cls, array: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str = np.uint8
    ) -> RaggedArray:
        """Reinterpret the bytes of a string or binary array as rows of ``dtype`` values."""
        array = _combine_chunks(array.cast(pa.large_binary()))
        offsets = np.frombuffer(array.buffers()[1], np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(array.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, array: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Convert an Arrow array of numeric lists, treating null lists as empty."""
        lengths = pc.list_value_length(array).fill_null(0)
        return cls.of_lengths(np.asarray(pc.list_flatten(array)), np.asarray(lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self[row] for row in range(len(self)))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Sum ``amounts``, which holds one integer or boolean per value, within each row."""
        totals = np.zeros(len(self), np.int64)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            amounts, self.offsets[:-1][non_empty], dtype=np.int64
        )
        return totals

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving all rows."""
        return RaggedArray.of_lengths(self.values[mask], self.sums(mask))

    def spliced(self, row_indices: RaggedArray) -> RaggedArray:
        """For each list of row indices, concatenate the selected rows into one output row."""
        gathered = RaggedArray.of_binary(
            self.to_binary().take(row_indices.values), self.values.dtype
        )
        return RaggedArray(gathered.values, gathered.offsets[row_indices.offsets])

    def to_binary(self) -> pa.Array:
        offsets = pa.array(self.offsets * self.values.itemsize).cast(pa.int32())
        buffers = [
            None,
            offsets.buffers()[1],
            pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets).cast(pa.int32()), pa.array(self.values)
        )


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to size-limited slices of whole texts, producing one result per text."""

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_size(pc.binary_length(texts), slice_bytes):
                yield kernel(texts[row_slice])

    return arrow_udf(apply_kernel, return_type)(sanitize_text(text))


def slice_by_size(sizes: Iterable[int], limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    offsets = np.concatenate([[0], np.cumsum(np.asarray(sizes), dtype=np.int64)])
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_python_list(strings: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def to_code_points(texts: pa.Array) -> RaggedArray:
    """Return the Unicode code points of each text."""
    joined = RaggedArray.of_binary(texts).values.tobytes().decode()
    return RaggedArray.of_lengths(
        np.frombuffer(joined.encode("utf-32-le"), "<i4"),
        np.asarray(pc.utf8_length(texts)),
    )


def map_code_points(
    code_points: np.ndarray, mapper: Callable[[list[str]], np.ndarray]
) -> np.ndarray:
    """Map code points to numbers with a lookup table, calling ``mapper`` once on the distinct characters."""
    distinct = np.concatenate(
        [np.arange(128), np.unique(code_points[code_points >= 128])]
    )
    mapped = mapper([chr(code_point) for code_point in distinct.tolist()])
    lookup = np.zeros(distinct[-1] + 1, mapped.dtype)
    lookup[distinct] = mapped
    return lookup.take(code_points)


def dictionary_encode_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split texts on ASCII whitespace and return each text's word indices along with the dictionary."""
    indices, dictionary = dictionary_encode_lists(pc.ascii_split_whitespace(texts))
    return (
        indices.where(
            np.asarray(pc.binary_length(dictionary)).take(indices.values) > 0
        ),
        dictionary,
    )


def dictionary_encode_lists(lists: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Dictionary-encode lists of strings, returning the indices per list and the dictionary."""
    encoded = lists.flatten().dictionary_encode()
    indices = np.asarray(encoded.indices).astype(np.int64)
    return (
        RaggedArray.of_lengths(indices, np.asarray(pc.list_value_length(lists))),
        encoded.dictionary,
    )


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser, using its standard constants."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _combine_chunks(array: pa.Array | pa.ChunkedArray) -> pa.Array:
    return array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array

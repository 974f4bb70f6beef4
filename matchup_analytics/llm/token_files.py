"""Binary storage for token ids with random access to individual documents.

Each document's ids are serialised as little-endian integers and compressed into a separate zstandard frame.
Short documents compress poorly on their own, so all frames share one dictionary. A folder contains:

- ``dictionary.zdict``: trained on the serialised ids of a bounded sample of documents;
- ``shards/*.zst``: concatenated frames in ascending ``doc_id`` order within and across files, so that
  ``zstd -dc -D dictionary.zdict shards/*.zst`` yields the ids of the whole corpus;
- ``index/``: Parquet with each document's shard, byte offset and length, and token offset and count;
- ``manifest.json``: written last, with the id width, the dictionary's SHA-256 and the token count per shard.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, pmod, xxhash64

from matchup_analytics.llm.arrays import RaggedArray, sanitize_text, slice_by_size
from matchup_analytics.llm.pieces import TextEncoder
from matchup_analytics.runtime import get_shuffle_partitions
from matchup_analytics.store.files import HadoopDirectory

INDEX_SCHEMA = "doc_id long, shard int, offset long, length long, start_in_shard long, n_tokens long"

_DOCUMENTS_PER_SHARD = 250_000
_IDS_SAMPLED_PER_SHARD = 200
_NULL_ID = np.iinfo(np.int64).min
_TOKENS_PER_READ = 2_000_000
# Each distinct piece is looked up once per slice of text, so larger slices are faster.
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class CompressionConfig:
    """Zstandard settings: level, dictionary size, and limits on the number and size of training documents."""

    level: int = 3
    dictionary_bytes: int = 112_640
    sample_documents: int = 2_000
    sample_document_bytes: int = 8_192


@dataclass(frozen=True)
class Manifest:
    """Metadata needed alongside the index to read the token files."""

    id_type: str
    end_id: int | None
    dictionary_sha256: str
    shard_tokens: list[int]


def write_token_files(
    documents: DataFrame,
    folder: str,
    encoder: TextEncoder,
    end_id: int | None = None,
    compression: CompressionConfig = CompressionConfig(),
    documents_per_shard: int = _DOCUMENTS_PER_SHARD,
) -> TokenFiles:
    """Encode each ``text`` in full, append ``end_id``, and write token files to a new folder.

    Documents are encoded and compressed map-side, so only their frames are shuffled. Null text is treated as empty.
    Every row is written: null ids sort first, and rows with duplicate ids are ordered by frame checksum and may span
    multiple shards. If the sample is too small to train on, the dictionary is empty.
    """
    spark = documents.sparkSession
    output_dir = HadoopDirectory(documents.sparkSession, folder)
    id_type = (
        "<u2"
        if max(len(encoder.vocabulary.tokens) - 1, end_id or 0) < 1 << 16
        else "<u4"
    )
    serialise = partial(_serialise, encoder=encoder, end_id=end_id, id_type=id_type)
    documents = documents.select(col("doc_id").cast("long"), "text")
    n_docs = documents.count()

    dictionary = _train_dictionary(
        serialise(_sample_texts(documents, n_docs, compression)), compression
    )
    output_dir.write_new("dictionary.zdict", dictionary)

    parallelism = min(get_shuffle_partitions(spark), n_docs // _IDS_SAMPLED_PER_SHARD)
    bounds = _compute_shard_bounds(
        documents,
        n_docs,
        shards=max(1, parallelism, math.ceil(n_docs / documents_per_shard)),
    )

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            compression.level, _load_dictionary(dictionary), write_checksum=True
        )
        for batch in batches:
            for rows in slice_by_size(pc.binary_length(batch["text"]), _SLICE_BYTES):
                doc_ids, texts = batch[rows].columns
                frames = [
                    compressor.compress(ids.tobytes()) for ids in serialise(texts)
                ]
                shards = _assign_shards(doc_ids, frames, bounds)
                yield pa.record_batch(
                    {"doc_id": doc_ids, "shard": shards, "frame": frames}
                )

    frames_df = documents.withColumn("text", sanitize_text("text")).mapInArrow(
        compress, "doc_id long, shard int, frame binary"
    )
    partitioned_df = frames_df.repartitionById(len(bounds) + 1, "shard")
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", crc32("frame"), "frame")
    write_shard = partial(
        _write_shard, folder=output_dir.uri(), id_bytes=np.dtype(id_type).itemsize
    )
    sorted_df.mapInArrow(write_shard, INDEX_SCHEMA).write.parquet(
        f"{output_dir.path}/index"
    )

    token_counts = dict(
        _read_index(spark, output_dir.path).groupBy("shard").sum("n_tokens").collect()
    )
    shard_tokens = [token_counts.get(shard, 0) for shard in range(len(bounds) + 1)]
    manifest = Manifest(
        id_type, end_id, hashlib.sha256(dictionary).hexdigest(), shard_tokens
    )
    output_dir.write_new("manifest.json", json.dumps(asdict(manifest)).encode())
    return TokenFiles(spark, folder)


class TokenFiles:
    """Reader for a completed folder of token files. Validates the dictionary against the manifest when opened."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = HadoopDirectory(spark, folder)
        self.manifest = Manifest(**json.loads(self._folder.read("manifest.json")))
        self._dictionary = self._folder.read("dictionary.zdict")
        if (
            hashlib.sha256(self._dictionary).hexdigest()
            != self.manifest.dictionary_sha256
        ):
            raise ValueError(
                f"{folder} holds another dictionary than the one its documents were compressed with."
            )

    def index(self) -> DataFrame:
        """Return the index of document locations."""
        return _read_index(self._spark, self._folder.path)

    def read(self, doc_ids: Iterable[int] | None = None) -> DataFrame:
        """Read all documents, or just those in ``doc_ids``, fetching only the required byte ranges.

        ``start`` is the document's token offset in the corpus, ``n_tokens`` is its token count, and ``ids`` holds its
        token ids as little-endian unsigned 32-bit integers.
        """
        index_df = (
            self.index()
            if doc_ids is None
            else self.index().where(col("doc_id").isin(list(doc_ids)))
        )
        fetch = partial(
            _read_frames,
            folder=self._folder.uri(),
            manifest=self.manifest,
            dictionary=self._dictionary,
        )
        return index_df.mapInArrow(
            fetch, "doc_id long, start long, n_tokens long, ids binary"
        )


def _read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def _serialise(
    texts: pa.Array, encoder: TextEncoder, end_id: int | None, id_type: str
) -> list[np.ndarray]:
    suffix = np.array([] if end_id is None else [end_id], id_type)
    encoded = (
        encoder(texts[rows])
        for rows in slice_by_size(pc.binary_length(texts), _SLICE_BYTES)
    )
    return [
        np.concatenate([ids.astype(id_type), suffix])
        for batch in encoded
        for ids in batch
    ]


def _sample_texts(
    documents: DataFrame, n_docs: int, compression: CompressionConfig
) -> pa.Array:
    """Sample short texts, since they benefit most from a compression dictionary."""
    is_sampled = _is_sampled(2 * compression.sample_documents, n_docs)
    short_docs_df = documents.where(
        is_sampled & (octet_length("text") <= compression.sample_document_bytes)
    )
    sample_df = short_docs_df.orderBy(xxhash64("doc_id", "text")).limit(
        compression.sample_documents
    )
    return sample_df.select(sanitize_text("text")).toArrow()[0].combine_chunks()


def _train_dictionary(
    samples: list[np.ndarray], compression: CompressionConfig
) -> bytes:
    dict_size = min(
        compression.dictionary_bytes, sum(ids.nbytes for ids in samples) // 10
    )
    try:
        serialised = [ids.tobytes() for ids in samples]
        return zstandard.train_dictionary(
            dict_size, serialised, k=200, d=6, level=compression.level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _compute_shard_bounds(documents: DataFrame, n_docs: int, shards: int) -> np.ndarray:
    """Return the inclusive upper id bound of every shard but the last. A heavily duplicated id may bound several.

    Spark's built-in range partitioning would encode every document twice.
    """
    sample_df = documents.select("doc_id").sample(
        min(1.0, _IDS_SAMPLED_PER_SHARD * shards / max(n_docs, 1)), seed=0
    )
    ids = np.sort(sample_df.toArrow()[0].fill_null(_NULL_ID).to_numpy())
    return ids[np.arange(1, shards) * len(ids) // shards] if len(ids) else ids


def _assign_shards(
    doc_ids: pa.Array, frames: list[bytes], bounds: np.ndarray
) -> np.ndarray:
    """Assign shards by id range, splitting ids that span several shards into equal checksum ranges."""
    first, last = (
        np.searchsorted(bounds, doc_ids.fill_null(_NULL_ID), side)
        for side in ("left", "right")
    )
    checksums = np.fromiter(map(zlib.crc32, frames), np.int64, len(frames))
    return (first + (checksums * (last - first + 1) >> 32)).astype(np.int32)


def _is_sampled(sample_size: int, n_docs: int) -> Column:
    """Return a predicate matching about ``sample_size`` of ``n_docs`` documents, hash-based for determinism."""
    return pmod(xxhash64("doc_id"), lit(max(n_docs, 1))) < sample_size


def _resolve_shard_path(folder: str, shard: int) -> tuple[fs.FileSystem, str]:
    filesystem, path = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))
    return filesystem, f"{path}/shards/{shard:07d}.zst"


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, id_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Stream a task's frames to a temporary file, then rename it to the shard path so retries are idempotent."""
    if (first_batch := next(batches, None)) is None:
        return
    filesystem, path = _resolve_shard_path(folder, first_batch["shard"][0].as_py())
    filesystem.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    token_offset = 0
    with filesystem.open_output_stream(temp_path, compression=None) as file:
        for batch in chain([first_batch], batches):
            frames = RaggedArray.of_binary(batch["frame"])
            n_tokens = (
                np.array(
                    [zstandard.frame_content_size(frame) for frame in frames], np.int64
                )
                // id_bytes
            )
            index_columns = {
                "offset": file.tell() + frames.offsets[:-1],
                "length": frames.lengths,
                "start_in_shard": token_offset + np.cumsum(n_tokens) - n_tokens,
                "n_tokens": n_tokens,
            }
            file.write(frames.values)
            token_offset += n_tokens.sum()
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "shard": batch["shard"], **index_columns}
            )
    filesystem.move(temp_path, path)


def _read_frames(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    manifest: Manifest,
    dictionary: bytes,
) -> Iterator[pa.RecordBatch]:
    decompressor = zstandard.ZstdDecompressor(_load_dictionary(dictionary))
    shard_starts = np.cumsum([0, *manifest.shard_tokens])
    for entries in (run for batch in batches for run in _split_contiguous_runs(batch)):
        shard = entries["shard"][0].as_py()
        lengths = np.asarray(entries["length"])
        filesystem, path = _resolve_shard_path(folder, shard)
        with filesystem.open_input_file(path) as file:
            content = file.read_at(int(lengths.sum()), entries["offset"][0].as_py())
        frames = RaggedArray.of_lengths(np.frombuffer(content, np.uint8), lengths)
        token_ids = [
            np.frombuffer(decompressor.decompress(frame), manifest.id_type)
            for frame in frames
        ]
        yield pa.record_batch(
            {
                "doc_id": entries["doc_id"],
                "start": shard_starts[shard] + np.asarray(entries["start_in_shard"]),
                "n_tokens": [len(doc_tokens) for doc_tokens in token_ids],
                "ids": [doc_tokens.astype("<u4").tobytes() for doc_tokens in token_ids],
            }
        )


def _split_contiguous_runs(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split index entries into bounded runs of contiguous frames, so each run can be fetched in one read."""
    shard, offset, length = (
        np.asarray(entries[name]) for name in ("shard", "offset", "length")
    )
    gaps = (
        np.flatnonzero(
            (shard[1:] != shard[:-1]) | (offset[1:] != offset[:-1] + length[:-1])
        )
        + 1
    )
    for start, stop in pairwise([0, *gaps.tolist(), len(entries)]):
        run = entries[start:stop]
        yield from (
            run[rows] for rows in slice_by_size(run["n_tokens"], _TOKENS_PER_READ)
        )

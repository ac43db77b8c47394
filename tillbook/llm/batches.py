"""Utilities for running NumPy code over Arrow batches of text inside Spark tasks."""

from __future__ import annotations

import weakref
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tillbook.session import get_shuffle_partitions

SLICE_BYTES = 1 << 20

_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to all executors, including any added later."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    package_dir = Path(__file__).resolve().parents[1]
    # A package loaded from an archive has already been distributed via --py-files.
    if package_dir.is_dir():
        archive_path = Path(
            SparkFiles.getRootDirectory(), f"{package_dir.name}-tasks.zip"
        )
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        context.addPyFile(str(archive_path))
    _contexts_with_package.add(context)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of ``df``, each containing about ``slice_bytes`` of ``text``."""
    distribute_package(df.sparkSession)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(func, slice_batches(batches, "text", slice_bytes))

    return df.mapInArrow(map_partition, schema)


def sum_over_partitions(
    df: DataFrame,
    aggregate_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Aggregate each partition of ``df`` into an array of ``shape`` and sum them element-wise.

    The arrays are summed block by block on the executors, so only the total is collected.
    """
    distribute_package(df.sparkSession)
    schema = "block int, values binary"
    num_blocks = get_shuffle_partitions(df.sparkSession)

    def serialise_block(block: int, values: np.ndarray) -> pa.RecordBatch:
        packed = values.astype(np.float64).tobytes()
        return pa.record_batch(
            {"block": pa.array([block], pa.int32()), "values": [packed]}
        )

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return starmap(
            serialise_block,
            enumerate(
                np.array_split(aggregate_partition(batches).reshape(-1), num_blocks)
            ),
        )

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        for batch in batches:
            for block, values in zip(batch["block"].to_pylist(), batch["values"]):
                sums[block] += np.frombuffer(values.as_py())
        return starmap(serialise_block, sums.items())

    total = np.zeros(shape)
    block_views = np.array_split(total.reshape(-1), num_blocks)
    partials = df.mapInArrow(compute_partials, schema).repartitionById(
        num_blocks, "block"
    )
    for block, values in partials.mapInArrow(merge_partials, schema).collect():
        block_views[block][:] = np.frombuffer(values)
    return total


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries to bound memory use by byte size rather than row count."""
    for batch in batches:
        for start, end in iter_run_bounds(
            PackedTexts.of(batch[column]).offsets[:-1] // slice_bytes
        ):
            yield batch.slice(start, end - start)
    # The Python worker is reused across tasks and would otherwise retain memory other jobs need.
    pa.default_memory_pool().release_unused()


def iter_run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the ``(start, end)`` indices of each run of equal values."""
    if len(values):
        boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
        yield from pairwise([0, *boundaries.tolist(), len(values)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class PackedTexts:
    """Byte strings in a contiguous buffer: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> PackedTexts:
        """Create a view of a string or binary column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def words(self, normalisation_table: bytes) -> tuple[PackedTexts, np.ndarray]:
        """Tokenise the texts, returning all words and each text's offset into them.

        Bytes are translated with ``normalisation_table`` and then split on spaces.
        """
        data = np.frombuffer(
            self.data.tobytes().translate(normalisation_table), np.uint8
        )
        in_word = np.append(data != ord(" "), False)
        prev_in_word = np.roll(in_word, 1)
        continues_word = in_word & prev_in_word
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word ^ continues_word)
        ends = np.flatnonzero(prev_in_word ^ continues_word)
        words = PackedTexts(data[in_word[:-1]], lengths_to_offsets(ends - starts))
        return words, np.searchsorted(starts, self.offsets)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the strings, returning the distinct values and each string's index."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each string, processing it in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)

        def hash_blocks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
            unused_bits = (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
            position_salt = remaining_bytes.view(np.uint64) * np.uint64(
                0x9E3779B97F4A7C15
            )
            return splitmix64((uint64_view[starts] << unused_bits) + position_salt)

        lengths = self.lengths
        hashes = hash_blocks(self.offsets[:-1], lengths)
        multi_block_rows = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[multi_block_rows] - 1) // 8
        rows = np.repeat(multi_block_rows, extra_blocks)
        block_offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
        np.add.at(
            hashes,
            rows,
            hash_blocks(
                self.offsets[rows] + block_offsets, lengths[rows] - block_offsets
            ),
        )
        return hashes


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values[offsets[i]:offsets[i + 1]]`` for each ``i``, returning 0 for empty segments."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    return sums


def build_normalisation_table(separators: bytes = b"") -> bytes:
    """Build a translation table that lowercases A-Z and maps whitespace and separators to spaces."""
    delimiters = b"\t\n\v\f\r" + separators
    return (
        bytes(range(256))
        .lower()
        .translate(bytes.maketrans(delimiters, b" " * len(delimiters)))
    )

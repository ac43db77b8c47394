"""Load tokenizer files and split texts into chunks that can be tokenized independently.

Most chunks are repeated words, so each worker caches their results.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tillbook.llm.batches import PackedTexts

MEMO_BYTES = 24 << 20


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer's JSON definition so executors do not need a copy of the file."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def split_into_chunks(texts: PackedTexts) -> tuple[PackedTexts, np.ndarray]:
    """Split texts into chunks, and return the chunks with each text's offset into them.

    Texts are split before whitespace that follows a visible ASCII character, before a space that
    precedes one, and between an ASCII letter and a comma or full stop. No token spans these
    boundaries, whether the tokenizer drops whitespace or attaches a space to the next word.
    """
    data = texts.data
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_space | (data == ord("\n")))[1:] & is_visible[:-1]
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_boundary[1:-1] |= ((data == ord(",")) | (data == ord(".")))[1:] & is_letter[:-1]
    is_boundary[texts.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return PackedTexts(data, offsets), np.searchsorted(offsets, texts.offsets)


class ChunkCache:
    """Look up results for an array of distinct chunks, calling ``compute`` only on cache misses.

    Chunks and results are stored as Arrow columns, using a fifth of the memory of a dictionary.
    Above ``MEMO_BYTES`` the newer half is evicted, since frequent words tend to be cached first.
    """

    def __init__(
        self, compute: Callable[[list[str]], Iterable], result_type: pa.DataType
    ) -> None:
        self._compute = compute
        self._result_type = result_type
        self._known = pa.schema(
            {"chunk": pa.binary(), "result": result_type}
        ).empty_table()

    def __call__(self, chunks: pa.Array) -> pa.Array:
        if (size := self._known.nbytes) > MEMO_BYTES:
            self._known = self._known.slice(
                0, len(self._known) * MEMO_BYTES // (2 * size)
            )
        chunk_indices = (
            pc.index_in(self._known["chunk"], chunks).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(chunk_indices >= 0)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._known) + np.arange(len(misses))
            uncached = chunks.take(misses)
            results = self._compute(
                [c.decode(errors="replace") for c in uncached.to_numpy(False)]
            )
            computed = pa.table(
                {"chunk": uncached, "result": pa.array(results, self._result_type)}
            )
            self._known = pa.concat_tables([self._known, computed])
        return self._known["result"].take(cache_indices).combine_chunks()

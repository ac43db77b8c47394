"""Count tokens under a byte-level BPE vocabulary without materialising them.

Every merge combines two symbols into one, so a piece's token count is its byte count minus the
number of merges. Symbols are stored in a linked list and candidate merges in a heap, so a piece of
n bytes takes O(n log n) time in the worst case.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from tillbook.llm.batches import PackedTexts, map_slices, segment_sums
from tillbook.llm.corpus import select_texts
from tillbook.llm.vocabulary import ChunkCache, broadcast_tokenizer, split_into_chunks


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, in one pass without a shuffle.

    No special tokens are added, and one that appears in the text counts as a single token. Null or
    empty text has zero tokens. Duplicate rows and rows with a null id are counted like any other.
    Merges of equal rank are applied left to right.

    Raises:
        ValueError: If ``tokenizer_file`` is not a plain byte-level BPE in the JSON format.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    _require_byte_level(json.loads(definition.value))

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = PackedTexts.of(batch["text"])
        chunks, offsets = split_into_chunks(texts)
        distinct_chunks, inverse_indices = chunks.distinct()
        counts = _build_token_counter(definition.value)(distinct_chunks).to_numpy()
        n_tokens = segment_sums(counts[inverse_indices], offsets)
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "n_bytes": texts.lengths, "n_tokens": n_tokens}
        )

    return map_slices(
        select_texts(docs), count_batch, "doc_id long, n_bytes long, n_tokens long"
    )


def count_merges(piece: str, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges applied to ``piece``, where each character is an initial symbol."""
    length = len(piece)
    # The empty string is a sentinel for both ends of the list and a tombstone for merged symbols.
    symbols = [*piece, ""]
    next_idx = list(range(1, length + 2))
    prev_idx = list(range(-1, length))
    get_rank = ranks.get
    heap = [
        (ranks[pair], left)
        for left, pair in enumerate(pairwise(piece))
        if pair in ranks
    ]
    heapify(heap)

    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        successor = next_idx[left] = next_idx[right]
        prev_idx[successor] = left
        n_merges += 1
        if (rank := get_rank((symbols[prev_idx[left]], merged))) is not None:
            heappush(heap, (rank, prev_idx[left]))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


@lru_cache(maxsize=1)
def _build_token_counter(definition: str) -> ChunkCache:
    spec = json.loads(definition)
    pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
    ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
    specials = sorted(
        (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
    )
    special_pattern = re.compile("|".join(map(re.escape, specials)) or "(?!)")
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def count_chunk_tokens(chunk: str) -> int:
        parts = special_pattern.split(chunk)
        n_tokens = len(parts) - 1
        for part in parts:
            for piece, _ in pre_tokenize(part):
                n_tokens += len(piece) - count_merges(piece, ranks)
        return n_tokens

    return ChunkCache(lambda chunks: map(count_chunk_tokens, chunks), pa.int32())


def _require_byte_level(spec: dict) -> None:
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    is_supported = (
        model["type"] == "BPE"
        and not model.get("ignore_merges")
        and not spec.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
    )
    if not is_supported:
        raise ValueError(
            "token counts need a byte-level BPE without a normaliser or prefix space"
        )

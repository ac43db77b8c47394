"""Pack documents, in order, into fixed-length training sequences.

Document tokens are concatenated into one stream. Cuts between documents are free, cuts between
sentences incur a penalty, and cuts inside a long sentence incur a higher one. Dynamic programming
finds the cuts that minimise padding plus penalties. Shards of consecutive documents are packed
independently, at a cost of at most one partially filled sequence per shard.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from operator import itemgetter
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tillbook.llm.batches import (
    PackedTexts,
    lengths_to_offsets,
    concat_ranges,
    distribute_package,
)
from tillbook.llm.corpus import deduplicate_by_id, select_texts, assign_shards
from tillbook.llm.vocabulary import ChunkCache, broadcast_tokenizer, split_into_chunks

PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "token_ids binary"
)

_TOKEN_ID_DTYPE = np.dtype("<u4")
_CHUNKS_PER_CALL = 256
_SENTENCE_ENDS = np.frombuffer(b".!?", np.uint8)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Penalties express the cost of a cut in padding tokens.

    A sentence longer than ``mid_sentence_penalty`` or ``sequence_length`` may be cut every
    ``mid_sentence_step`` tokens. Cutting a shorter one would cost more than the padding it saves.
    """

    sequence_length: int = 4096
    end_id: int = 2
    sentence_penalty: int = 32
    mid_sentence_penalty: int = 256
    mid_sentence_step: int = 16
    shard_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not 0 < self.mid_sentence_step <= self.sequence_length:
            raise ValueError("mid_sentence_step must be between 1 and sequence_length")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize documents and pack them into sequences in ``doc_id`` order.

    Each token belongs to exactly one piece. Every document ends with ``end_id``, so a null or empty
    text produces one token. Long documents span multiple sequences. Rows with a null id are dropped,
    and for duplicate ids the row with the greatest text is used. Cost ties go to the later cut.

    Args:
        docs: The documents to pack.
        tokenizer_file: Path to a JSON tokenizer that splits on word boundaries and punctuation.
        config: The sequence length and cut penalties.

    Returns:
        One row per document piece: ``doc_id``, ``start`` (token offset within the document),
        ``length``, ``doc_tokens``, ``sequence_id`` (increasing in stream order, with gaps between
        shards), ``offset`` within the sequence, and ``token_ids`` as little-endian 32-bit integers.
    """
    distribute_package(docs.sparkSession)
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(
            shard.sort_by("doc_id"), _build_encoder(definition.value), config
        )

    sharded = assign_shards(select_texts(deduplicate_by_id(docs)), config.shard_bytes)
    return sharded.groupBy("shard").applyInArrow(pack, PIECE_SCHEMA)


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], sequence_length: int
) -> list[int]:
    """Return the cuts, from the first position to the last, that minimise padding plus penalties.

    The token count is fixed, so minimising padding is equivalent to charging ``sequence_length``
    per sequence. A cut's cost is that constant plus its own penalty plus the lowest cost of an
    earlier cut within one sequence length. A monotonic queue gives this sliding-window minimum in
    amortised constant time.
    """
    costs, predecessors = [0], [0]
    window = deque([0])
    for cut in range(1, len(positions)):
        window_start = positions[cut] - sequence_length
        while positions[window[0]] < window_start:
            window.popleft()
        best_predecessor = window[0]
        cost = costs[best_predecessor] + sequence_length + penalties[cut]
        costs.append(cost)
        predecessors.append(best_predecessor)
        while costs[window[-1]] >= cost:
            window.pop()
        window.append(cut)

    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[cut] for cut in reversed(path)]


def _pack_shard(shard: pa.Table, encode: ChunkCache, config: PackingConfig) -> pa.Table:
    token_ids, doc_offsets, sentence_offsets = _build_token_stream(
        PackedTexts.of(shard["text"]), encode, config.end_id
    )
    positions, penalties = _find_candidate_cuts(doc_offsets, sentence_offsets, config)
    cuts = np.array(
        find_optimal_cuts(
            positions.tolist(), penalties.tolist(), config.sequence_length
        )
    )

    piece_offsets = np.union1d(cuts, doc_offsets)
    starts = piece_offsets[:-1]
    doc_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    sequence_indices = np.searchsorted(cuts, starts, "right") - 1
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(doc_indices),
            "start": starts - doc_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "sequence_id": (shard["shard"][0].as_py() << 32) + sequence_indices,
            "offset": starts - cuts[sequence_indices],
            "token_ids": PackedTexts(
                token_ids.view(np.uint8), piece_offsets * _TOKEN_ID_DTYPE.itemsize
            ).to_arrow(),
        }
    )


def _build_token_stream(
    texts: PackedTexts, encode: ChunkCache, end_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated token ids, document offsets and sentence boundary offsets."""
    chunks, first_chunks = split_into_chunks(texts)
    distinct_chunks, inverse_indices = chunks.distinct()
    encoded = PackedTexts.of(encode(distinct_chunks).take(inverse_indices))
    token_offsets = encoded.offsets // _TOKEN_ID_DTYPE.itemsize
    token_ids = np.insert(
        encoded.data.view(_TOKEN_ID_DTYPE), token_offsets[first_chunks[1:]], end_id
    )
    doc_offsets = lengths_to_offsets(np.diff(token_offsets[first_chunks]) + 1)

    chunk_boundaries = chunks.offsets[1:-1]
    is_sentence_start = np.zeros(len(chunks) + 1, bool)
    is_sentence_start[1:-1] = np.isin(texts.data[chunk_boundaries - 1], _SENTENCE_ENDS)
    is_sentence_start[1:-1] |= texts.data[chunk_boundaries] == ord("\n")
    is_sentence_start[first_chunks] = False
    sentence_start_chunks = np.flatnonzero(is_sentence_start)
    preceding_eos_counts = (
        np.searchsorted(first_chunks, sentence_start_chunks, "right") - 1
    )
    return (
        token_ids,
        doc_offsets,
        token_offsets[sentence_start_chunks] + preceding_eos_counts,
    )


def _find_candidate_cuts(
    doc_offsets: np.ndarray, sentence_offsets: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate cut positions in ascending order and the penalty for each."""
    boundaries = np.sort(np.concatenate([doc_offsets, sentence_offsets]))
    sentence_lengths = np.diff(boundaries)
    is_long = sentence_lengths > min(
        config.mid_sentence_penalty, config.sequence_length
    )
    cut_counts = (sentence_lengths[is_long] - 1) // config.mid_sentence_step
    mid_sentence_offsets = np.repeat(boundaries[:-1][is_long], cut_counts)
    mid_sentence_offsets += config.mid_sentence_step * concat_ranges(
        np.ones_like(cut_counts), cut_counts
    )

    cuts_by_type = (doc_offsets, sentence_offsets, mid_sentence_offsets)
    penalties = (0, config.sentence_penalty, config.mid_sentence_penalty)
    positions, first_indices = np.unique(
        np.concatenate(cuts_by_type), return_index=True
    )
    return (
        positions,
        np.repeat(penalties, [len(cuts) for cuts in cuts_by_type])[first_indices],
    )


@lru_cache(maxsize=1)
def _build_encoder(definition: str) -> ChunkCache:
    """Build a cached encoder that maps text chunks to serialised token ids."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_concatenated(chunks: list[str]) -> pa.Array:
        encoding = tokenizer.encode("".join(chunks), add_special_tokens=False)
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        chunk_starts = lengths_to_offsets(list(map(len, chunks)))[:-1]
        return _serialise_token_ids(
            encoding.ids, np.searchsorted(token_starts, chunk_starts)
        )

    def encode_pretokenized(chunks: list[str]) -> pa.Array:
        encoding = tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        return _serialise_token_ids(
            encoding.ids, np.searchsorted(encoding.word_ids, range(len(chunks)))
        )

    def encode(chunks: list[str]) -> pa.Array:
        can_concatenate = np.fromiter(map(_is_safe_to_concatenate, chunks), bool)
        chunks = np.array(chunks, object)
        batch_indices = []
        token_ids = []
        for mask, encode_batch in (
            (can_concatenate, encode_concatenated),
            (~can_concatenate, encode_pretokenized),
        ):
            indices = np.flatnonzero(mask)
            for start in range(0, len(indices), _CHUNKS_PER_CALL):
                batch_indices.append(indices[start : start + _CHUNKS_PER_CALL])
                token_ids.append(encode_batch(chunks[batch_indices[-1]].tolist()))
        return pa.concat_arrays(token_ids).take(
            np.argsort(np.concatenate(batch_indices), kind="stable")
        )

    return ChunkCache(encode, pa.binary())


def _serialise_token_ids(token_ids: list[int], start_indices: np.ndarray) -> pa.Array:
    """Serialise each chunk's token ids to bytes, given the index of each chunk's first token."""
    offsets = np.append(start_indices, len(token_ids)) * _TOKEN_ID_DTYPE.itemsize
    return PackedTexts(
        np.array(token_ids, _TOKEN_ID_DTYPE).view(np.uint8), offsets
    ).to_arrow()


def _is_safe_to_concatenate(chunk: str) -> bool:
    """Return whether a chunk can be tokenized in one string with others, which is a third cheaper."""
    return chunk[0] == " " and bool(chunk[1:2].strip()) and is_normalized("NFKC", chunk)

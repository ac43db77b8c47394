"""Detect documents that contain verbatim or paraphrased benchmark items.

Candidates are retrieved by comparing every document passage with the items by cosine similarity in
a latent semantic space. Each candidate is then verified: the document must contain most of the
item's words in order, half of them along with the item's answer, or a long excerpt. Items are
searched in blocks, each with its own latent space, so neither memory use nor recall depends on
benchmark size. No text is shuffled.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    PackedTexts,
    map_slices,
    slice_batches,
    build_normalisation_table,
)
from tillbook.llm.corpus import (
    deduplicate_by_id,
    materialise,
    select_texts,
    exclude_documents,
)
from tillbook.llm.latent_space import (
    SLICE_BYTES,
    WORD_HASH,
    LatentSpace,
    Passages,
    fit_latent_space,
)
from tillbook.sources.tables import create_literal_table

LEAK_SCHEMA = (
    "doc_id long, item_id long, cosine double, overlap double, answer_found boolean"
)

_LEAK_TYPES = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.bool_())
_NORMALISATION_TABLE = build_normalisation_table(string.punctuation.encode())
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class RetrievalConfig:
    """Settings for candidate retrieval and leak verification.

    Attributes:
        passage_words: Length of each document passage. Passages overlap by 50%.
        section_words: Longer items are split into equal sections that are matched independently.
            An extra section spans each boundary, so sections overlap by 50%.
        min_item_words: Shorter items are skipped because they could match by chance.
        block_sections: Number of sections searched at a time.
        rank: Dimensionality of the latent space.
        passes: Number of subspace iterations in the randomised SVD.
        min_cosine: Minimum cosine similarity between a passage and a section's projection into the
            latent space, relative to the section's own similarity to that projection.
        min_overlap: Minimum fraction of a section's words that must appear in order, within a
            window of ``max_stretch`` times the section length.
        min_overlap_with_answer: Replaces ``min_overlap`` when the item's answer appears nearby.
        closing_words: Number of trailing words used as the answer for items that have none.
        excerpt_words: Matching this many of an item's words in order, within a window
            ``max_stretch`` times as long, counts as a leak regardless of the overlap fraction.
    """

    passage_words: int = 32
    section_words: int = 64
    min_item_words: int = 8
    block_sections: int = 256
    rank: int = 128
    passes: int = 1
    min_cosine: float = 0.3
    min_overlap: float = 0.65
    min_overlap_with_answer: float = 0.5
    max_stretch: float = 1.5
    closing_words: int = 4
    excerpt_words: int = 32


class _Section(NamedTuple):
    item_id: int | None
    words: bytes
    answer: bytes
    with_margins: bytes


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_column: str | None = None,
    config: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Return one row per document and leaked item, with the columns of ``LEAK_SCHEMA``.

    Matching ignores case and ASCII punctuation. Null and empty texts on either side never match,
    and thresholds are inclusive. Documents with a null id are dropped, and for duplicate ids only
    the greatest text is searched. Items with the same id, or a null id, are reported as one.
    ``overlap`` is the longest common subsequence (LCS) as a fraction of the best-matching section.

    Args:
        docs: Documents to search.
        benchmark: Benchmark items, with an integer ``item_id`` and a ``text`` column.
        answer_column: Name of the benchmark's answer column, if any.
        config: Retrieval sizes and match thresholds.
    """

    def hash_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "words": _hash_words(batch["text"])}
        )

    texts = select_texts(deduplicate_by_id(docs)).withColumn(
        "text", F.make_valid_utf8("text")
    )
    corpus = materialise(map_slices(texts, hash_words, "doc_id long, words binary"))
    sections = _iter_benchmark_sections(benchmark, answer_column, config)
    block_leaks = [create_literal_table(docs.sparkSession, [], LEAK_SCHEMA)]
    while block := list(islice(sections, config.block_sections)):
        block_leaks.append(materialise(_search_corpus(corpus, block, config)))
    max_metrics = [
        F.max(metric).alias(metric) for metric in ("cosine", "overlap", "answer_found")
    ]
    return (
        reduce(DataFrame.union, block_leaks)
        .groupBy("doc_id", "item_id")
        .agg(*max_metrics)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    answer_column: str | None = None,
    config: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Deduplicate documents by id and drop those flagged by ``find_leaks``, keeping all columns."""
    return exclude_documents(
        deduplicate_by_id(docs), find_leaks(docs, benchmark, answer_column, config)
    )


def windowed_lcs_length(
    query: Sequence[int], text: Sequence[int], window_size: int
) -> int:
    """Return the maximum LCS length between ``query`` and any ``window_size``-word span of ``text``."""
    match_masks = defaultdict(int)
    for position, word in enumerate(query):
        match_masks[word] |= 1 << position
    max_length = 0
    upper_bound = _bit_parallel_lcs(match_masks, len(query), text)
    for start, word in enumerate(text):
        if max_length < upper_bound and word in match_masks:
            max_length = max(
                max_length,
                _bit_parallel_lcs(
                    match_masks, len(query), text[start : start + window_size]
                ),
            )
    return max_length


def _bit_parallel_lcs(
    match_masks: Mapping[int, int], query_length: int, text: Sequence[int]
) -> int:
    """Compute the LCS length, storing each DP row as a bit vector (Crochemore et al., 2001)."""
    row = full_mask = (1 << query_length) - 1
    for match_mask in filter(None, map(match_masks.get, text)):
        matched = row & match_mask
        row = (row + matched | row - matched) & full_mask
    return query_length - row.bit_count()


def _hash_words(texts: pa.Array) -> pa.Array:
    words, offsets = PackedTexts.of(pc.utf8_lower(texts)).words(_NORMALISATION_TABLE)
    packed = words.hashes().astype(WORD_HASH).view(np.uint8)
    return PackedTexts(packed, offsets * WORD_HASH.itemsize).to_arrow()


def _iter_benchmark_sections(
    benchmark: DataFrame, answer_column: str | None, config: RetrievalConfig
) -> Iterator[_Section]:
    text_columns = (
        F.col(name).cast("string") if name else F.lit("")
        for name in ("text", answer_column)
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), *map(F.make_valid_utf8, text_columns)
    )
    items = items.toDF("item_id", "text", "answer").fillna("").distinct()
    for item_id, *texts in materialise(items.orderBy(*items.columns)).toLocalIterator():
        words, answer = _hash_words(pa.array(texts)).to_pylist()
        words = np.frombuffer(words, WORD_HASH)
        if len(words) >= config.min_item_words:
            answer = answer or words[-config.closing_words :].tobytes()
            margin = config.excerpt_words
            for start, end in _section_bounds(len(words), config.section_words):
                with_margins = words[max(start - margin, 0) : end + margin]
                yield _Section(
                    item_id, words[start:end].tobytes(), answer, with_margins.tobytes()
                )


def _section_bounds(length: int, max_words: int) -> list[tuple[int, int]]:
    """Return bounds for equal sections of up to ``max_words``, plus the spans between their midpoints."""
    parts = np.array_split(np.arange(length), -(-length // max_words))
    bounds = [(int(part[0]), int(part[-1]) + 1) for part in parts]
    return sorted([*bounds, *pairwise((start + end) // 2 for start, end in bounds)])


def _search_corpus(
    corpus: DataFrame, sections: list[_Section], config: RetrievalConfig
) -> DataFrame:
    hashed_sections = pa.array([section.words for section in sections])
    space = fit_latent_space(corpus, hashed_sections, config.rank, config.passes)
    queries = Passages.of(hashed_sections, space.terms, config.section_words)
    projections = (
        space.embed(queries.columns)
        / space.lengths(queries.words, queries.columns)[:, None]
    )
    query_vectors = np.ascontiguousarray(
        projections.T / np.maximum(np.square(projections).sum(axis=1), 1e-12)
    )

    def iter_leaks(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row, start, section_index, cosine in _find_candidates(
            batch["words"], space, query_vectors, config
        ):
            words = np.frombuffer(batch["words"][row].as_buffer(), WORD_HASH)
            if metrics := _verify_candidate(
                sections[section_index], words, start, config
            ):
                yield batch["doc_id"][row].as_py(), sections[
                    section_index
                ].item_id, cosine, *metrics

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_names = [field.split()[0] for field in LEAK_SCHEMA.split(",")]
        for batch in slice_batches(batches, "words", SLICE_BYTES):
            if leaks := list(iter_leaks(batch)):
                yield pa.record_batch(
                    list(map(pa.array, zip(*leaks), _LEAK_TYPES)), column_names
                )

    return corpus.mapInArrow(search_partition, LEAK_SCHEMA)


def _find_candidates(
    hashed_docs: pa.Array,
    space: LatentSpace,
    query_vectors: np.ndarray,
    config: RetrievalConfig,
) -> Iterator[tuple[int, int, int, float]]:
    """Yield (document row, word offset, section index, cosine) for each similar passage-section pair."""
    stride = config.passage_words // 2
    # A passage is two adjacent rows. The padding row stops it from spanning two documents.
    half_passages = Passages.of(hashed_docs, space.terms, stride, spare_rows=1)
    for batch_start in range(0, len(half_passages.words) - 1, _ROWS_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _ROWS_PER_BATCH + 1)
        words, columns = (
            half_passages.words[batch_slice],
            half_passages.columns[batch_slice],
        )
        norms = space.lengths(
            *(np.hstack([rows[:-1], rows[1:]]) for rows in (words, columns))
        )
        vectors = space.embed(columns)
        cosines = (
            (vectors[:-1] + vectors[1:]) / np.maximum(norms, 1)[:, None] @ query_vectors
        )
        for hit in np.flatnonzero(cosines >= config.min_cosine).tolist():
            passage_index, section_index = divmod(hit, query_vectors.shape[1])
            row = (
                int(
                    np.searchsorted(
                        half_passages.first_rows,
                        batch_start + passage_index + 1,
                        "right",
                    )
                )
                - 1
            )
            start = stride * int(
                batch_start + passage_index - half_passages.first_rows[row]
            )
            yield row, start, section_index, float(
                cosines[passage_index, section_index]
            )


def _verify_candidate(
    section: _Section, words: np.ndarray, start: int, config: RetrievalConfig
) -> tuple[float, bool] | None:
    """Return ``(overlap, answer_found)`` for a leak around the passage at ``start``, or ``None``."""
    query = np.frombuffer(section.words, WORD_HASH).tolist()
    window_size = int(config.max_stretch * len(query))
    margin = window_size + len(section.answer) // WORD_HASH.itemsize
    context = words[max(start - margin, 0) : start + config.passage_words + margin]
    answer_found = section.answer in context.tobytes()
    min_overlap = config.min_overlap_with_answer if answer_found else config.min_overlap
    text = context.tolist()
    vocabulary = set(text)
    with_margins = np.frombuffer(section.with_margins, WORD_HASH).tolist()
    has_excerpt = _contains_excerpt(
        list(filter(vocabulary.__contains__, with_margins)), text, config
    )
    if (
        not has_excerpt
        and sum(map(vocabulary.__contains__, query)) / len(query) < min_overlap
    ):
        return None
    overlap = windowed_lcs_length(query, text, window_size) / len(query)
    return (overlap, answer_found) if has_excerpt or overlap >= min_overlap else None


def _contains_excerpt(
    query: Sequence[int], text: Sequence[int], config: RetrievalConfig
) -> bool:
    min_words = config.excerpt_words
    # Check the whole text as a single window first, which cheaply rules out most candidates.
    window_sizes = len(text), int(config.max_stretch * min_words)
    return len(query) >= min_words and all(
        windowed_lcs_length(query, text, window_size) >= min_words
        for window_size in window_sizes
    )

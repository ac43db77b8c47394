"""Latent semantic analysis (LSA) for searching a corpus with a batch of query passages.

The vocabulary consists of the query words; out-of-vocabulary (OOV) words contribute only to a
passage's norm. The latent space is spanned by the top right singular vectors of the TF-IDF matrix
of all passages, in which the queries and the corpus have equal total weight. The vectors are
computed by a randomised range finder with the Nystrom extension (Halko, Martinsson and Tropp,
2011), which needs only matrix products, computed slice by slice within each partition.

Input texts use the ``words`` format: 32-bit word hashes packed into one binary value per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillbook.llm.batches import (
    PackedTexts,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    sum_over_partitions,
)

WORD_HASH = np.dtype(np.uint32)
SLICE_BYTES = 1 << 18

# Word co-occurrence is more informative over page-length passages than over sentences.
_FITTED_PASSAGE_WORDS = 512
_DENSE_ROWS = 128
_OVERSAMPLING = 8


@dataclass(frozen=True)
class LatentSpace:
    """An LSA model. ``weights`` and ``axes`` have one row per term, plus OOV and padding rows."""

    terms: np.ndarray
    weights: np.ndarray
    axes: np.ndarray

    def embed(self, term_indices: np.ndarray) -> np.ndarray:
        """Return the unnormalised latent vector for each row of term indices."""
        vectors = np.zeros((len(term_indices), self.axes.shape[1]), np.float32)
        for indices in term_indices.T:
            vectors += self.axes.take(indices, axis=0)
        return vectors

    def lengths(self, word_hashes: np.ndarray, term_indices: np.ndarray) -> np.ndarray:
        """Return the L2 norm of the full TF-IDF vector for each row of word hashes."""
        return _compute_tfidf_norms(word_hashes, term_indices, self.weights)


@dataclass(frozen=True)
class Passages:
    """Texts split into padded, fixed-width rows of word hashes and term indices."""

    words: np.ndarray
    columns: np.ndarray
    first_rows: np.ndarray

    @classmethod
    def of(
        cls, hashed_texts: pa.Array, terms: np.ndarray, width: int, spare_rows: int = 0
    ) -> Passages:
        """Build passages, with text ``i`` at ``first_rows[i]`` followed by ``spare_rows`` of padding."""
        packed = PackedTexts.of(hashed_texts)
        hashes = packed.data.view(WORD_HASH)
        word_counts = packed.lengths // WORD_HASH.itemsize
        row_offsets = lengths_to_offsets(-(-word_counts // width) + spare_rows)
        flat_indices = concat_ranges(row_offsets[:-1] * width, word_counts)
        word_hashes = np.zeros((row_offsets[-1], width), WORD_HASH)
        term_indices = np.full(word_hashes.shape, len(terms) + 1, np.int32)
        word_hashes.reshape(-1)[flat_indices] = hashes
        term_indices.reshape(-1)[flat_indices] = pc.index_in(
            hashes, pa.array(terms)
        ).fill_null(len(terms))
        return cls(word_hashes, term_indices, row_offsets)


def fit_latent_space(
    corpus: DataFrame, queries: pa.Array, rank: int, passes: int
) -> LatentSpace:
    """Fit the latent space, scanning all of ``corpus`` once for IDF and ``passes`` more times."""
    terms = np.unique(PackedTexts.of(queries).data.view(WORD_HASH))
    passage_count, weights = _compute_idf_weights(corpus, terms)
    query_matrix = np.concatenate(
        list(_iter_normalised_rows(queries, terms, weights))
    ).astype(np.float64)

    # Initialise with random linear combinations of the queries to save one pass over the corpus.
    coefficients = np.random.default_rng(0).normal(
        size=(len(query_matrix), rank + _OVERSAMPLING)
    )
    sketch = query_matrix.T @ coefficients
    for _ in range(passes):
        probes = np.linalg.qr(sketch).Q
        corpus_weight = len(query_matrix) / max(passage_count, 1)
        sketch = query_matrix.T @ (
            query_matrix @ probes
        ) + corpus_weight * _gram_product(corpus, terms, weights, probes)

    eigenvalues, eigenvectors = np.linalg.eigh(probes.T @ sketch)
    is_significant = eigenvalues > 1e-6 * eigenvalues[-1]
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    basis = np.linalg.svd(factor, full_matrices=False).U[:, :rank]
    axes = np.pad(basis, ((0, 2), (0, 0))) * weights[:, None]
    return LatentSpace(terms, weights, axes.astype(np.float32))


def _compute_idf_weights(
    corpus: DataFrame, terms: np.ndarray
) -> tuple[int, np.ndarray]:
    """Return the passage count and IDF weights. OOV words get the mean term weight."""

    def count_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(len(terms) + 1)
        for batch in slice_batches(batches, "words", SLICE_BYTES):
            term_indices = np.sort(
                Passages.of(batch["words"], terms, _FITTED_PASSAGE_WORDS).columns
            )
            distinct_indices = term_indices[
                np.diff(term_indices, prepend=np.int32(-1)) > 0
            ]
            counts[:-1] += np.bincount(distinct_indices, minlength=len(terms))[
                : len(terms)
            ]
            counts[-1] += len(term_indices)
        return counts

    counts = sum_over_partitions(
        corpus.select("words"), count_frequencies, (len(terms) + 1,)
    )
    idf = 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))
    return int(counts[-1]), np.array([*idf, idf.mean(), 0], np.float32)


def _gram_product(
    corpus: DataFrame, terms: np.ndarray, weights: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ probes``, where ``A`` is the TF-IDF matrix of the corpus."""
    probes = probes.astype(np.float32)

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        product = np.zeros(probes.shape)
        for batch in slice_batches(batches, "words", 4 * SLICE_BYTES):
            for rows in _iter_normalised_rows(batch["words"], terms, weights):
                product += rows.T @ (rows @ probes)
        return product

    return sum_over_partitions(corpus.select("words"), multiply_partition, probes.shape)


def _iter_normalised_rows(
    hashed_texts: pa.Array, terms: np.ndarray, weights: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield dense blocks of L2-normalised passage TF-IDF vectors, restricted to vocabulary terms."""
    passages = Passages.of(hashed_texts, terms, _FITTED_PASSAGE_WORDS)
    for start in range(0, len(passages.words), _DENSE_ROWS):
        block = slice(start, start + _DENSE_ROWS)
        term_indices = passages.columns[block]
        values = (
            weights[term_indices]
            / _compute_tfidf_norms(passages.words[block], term_indices, weights)[
                :, None
            ]
        )
        rows = np.zeros((len(term_indices), len(weights)), np.float32)
        flat_indices = (
            term_indices + len(weights) * np.arange(len(term_indices))[:, None]
        )
        np.add.at(rows.reshape(-1), flat_indices.reshape(-1), values.reshape(-1))
        yield rows[:, : len(terms)]


def _compute_tfidf_norms(
    word_hashes: np.ndarray, term_indices: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    sorted_keys = np.sort(word_hashes.astype(np.int64) << 31 | term_indices)
    positions = np.arange(sorted_keys.shape[1], dtype=np.int16)
    run_start = np.maximum.accumulate(
        positions * (np.diff(sorted_keys, prepend=-1) != 0), axis=1
    )
    # The n-th occurrence of a word increases its squared term frequency by 2n - 1.
    increments = (2 * (positions - run_start) + 1).astype(np.float32)
    return np.sqrt(
        np.einsum(
            "ij,ij->i", increments, np.square(weights).take(sorted_keys & (1 << 31) - 1)
        )
    )

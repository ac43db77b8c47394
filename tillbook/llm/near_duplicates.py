"""Near-duplicate detection using fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

As with MinHash, two sketches agree in a coordinate with probability equal to the Jaccard similarity
of their sets, and the number of matching coordinates obeys Chernoff bounds. Unlike MinHash, computing
all t coordinates for a set of n shingles takes O(n + t log t) hashes rather than O(n * t).
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    PackedTexts,
    map_slices,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    build_normalisation_table,
)
from tillbook.llm.corpus import (
    join_duplicate_stats,
    evaluate_once,
    deduplicate_by_id,
    materialise,
    select_texts,
    exclude_documents,
    split_words,
)
from tillbook.llm.linking import find_similarity_components, assign_components

_EMPTY_BIN = np.iinfo(np.uint64).max
_ROUND_SHIFT = np.uint64(48)


@dataclass(frozen=True)
class DocumentSimilarity:
    """Similarity threshold and LSH banding parameters for matching documents.

    With the defaults, about one in 200,000 pairs exactly at the threshold shares no band.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    band_rows: int = 4

    def shingles(self, text: Column) -> Column:
        """Return the 64-bit hashes of a text's word shingles. The text must not be blank."""

        def hash_shingles(words: Column) -> Column:
            last_start = F.greatest(F.size(words) - self.shingle_words, F.lit(0))
            return F.transform(
                F.sequence(F.lit(0), last_start),
                lambda start: F.xxhash64(
                    *(F.get(words, start + i) for i in range(self.shingle_words))
                ),
            )

        return evaluate_once(split_words(text), hash_shingles)


def near_duplicate_groups(
    docs: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Group directly or transitively similar documents.

    Documents are compared on their distinct word shingles after ASCII lowercasing. A text shorter
    than a shingle is treated as one shingle. Null, empty and blank texts have no shingles and never
    match. The similarity threshold is inclusive. Rows with a null id are dropped, and for duplicate
    ids the row with the greatest text is used.

    Returns:
        One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
        group) and ``kept`` (true if ``doc_id`` equals ``component_id``).
    """
    texts = select_texts(deduplicate_by_id(docs)).withColumnRenamed("doc_id", "id")
    schema = (
        "id long, n_shingles long, set_high long, set_low long, buckets array<long>"
    )
    sketches = materialise(
        map_slices(texts, lambda batch: _sketch_batch(batch, similarity), schema)
    )

    non_blank_docs = sketches.filter("n_shingles > 0")
    first_id = F.min("id").alias("first")
    exact_groups = join_duplicate_stats(
        non_blank_docs, ["set_high", "set_low"], first_id, how="left"
    )
    exact_groups = exact_groups.withColumn("first", F.coalesce("first", "id"))
    buckets = exact_groups.filter("id = first").select(
        "id", F.explode("buckets").alias("bucket")
    )
    components = find_similarity_components(
        texts, buckets, similarity.shingles, similarity.percent
    )

    grouped = assign_components(exact_groups.drop("buckets"), components)
    blank_docs = sketches.filter("n_shingles = 0").withColumn("component", F.col("id"))
    return grouped.unionByName(blank_docs, allowMissingColumns=True).selectExpr(
        "id AS doc_id",
        "n_shingles",
        "component AS component_id",
        "id = component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: DocumentSimilarity = DocumentSimilarity()
) -> DataFrame:
    """Keep the lowest-id document in each group from ``near_duplicate_groups``, with all columns."""
    return exclude_documents(
        deduplicate_by_id(docs),
        near_duplicate_groups(docs, similarity).filter("NOT kept"),
    )


def similarity_sketches(
    elements: np.ndarray, set_sizes: np.ndarray, num_bins: int
) -> np.ndarray:
    """Compute a sketch of ``num_bins`` coordinates per set from the concatenated element hashes.

    Each round hashes every element to a bin and a value. A bin keeps the minimum value from the
    earliest round that fills it, so a sketch is complete once all its bins are filled. After
    ``num_bins`` rounds, each further round assigns all elements to one bin, until no bin is empty.
    """
    sketches = np.full((len(set_sizes), num_bins), _EMPTY_BIN)
    set_indices = np.repeat(np.arange(len(set_sizes)), set_sizes)
    is_active = set_sizes > 0
    seeds = splitmix64(np.arange(1, 2 * num_bins + 1, dtype=np.uint64))
    for round_index, seed in enumerate(seeds):
        if not len(elements):
            break
        hashes = splitmix64(elements ^ seed)
        bin_indices = (
            (hashes % np.uint64(num_bins)).view(np.int64)
            if round_index < num_bins
            else round_index - num_bins
        )
        values = np.uint64(round_index) << _ROUND_SHIFT | hashes >> (
            np.uint64(64) - _ROUND_SHIFT
        )
        np.minimum.at(
            sketches.reshape(-1), set_indices * num_bins + bin_indices, values
        )
        is_active[is_active] = sketches[is_active].max(axis=1) == _EMPTY_BIN
        elements = elements[is_active[set_indices]]
        set_indices = set_indices[is_active[set_indices]]
    return sketches


def _sketch_batch(
    batch: pa.RecordBatch, similarity: DocumentSimilarity
) -> pa.RecordBatch:
    shingle_sets = _build_shingle_sets(
        PackedTexts.of(batch["text"]), similarity.shingle_words
    )
    set_sizes = np.array([len(elements) for elements in shingle_sets])
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64
    )

    num_bins = similarity.bands * similarity.band_rows
    sketches = similarity_sketches(np.concatenate(shingle_sets), set_sizes, num_bins)
    positional_hashes = splitmix64(
        splitmix64(sketches) + np.arange(num_bins, dtype=np.uint64)
    )
    buckets = (
        positional_hashes.reshape(-1, similarity.band_rows).sum(axis=1).view(np.int64)
    )
    band_offsets = similarity.bands * np.arange(len(shingle_sets) + 1, dtype=np.int32)
    return pa.record_batch(
        {
            "id": batch["id"],
            "n_shingles": set_sizes,
            "set_high": digests[0::2],
            "set_low": digests[1::2],
            "buckets": pa.ListArray.from_arrays(band_offsets, buckets),
        }
    )


def _build_shingle_sets(texts: PackedTexts, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words, offsets = texts.words(build_normalisation_table())
    word_hashes = words.hashes()
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    starts = concat_ranges(offsets[:-1], shingle_counts)
    ends = np.repeat(offsets[1:], shingle_counts)
    shingles = np.zeros(len(starts), np.uint64)
    for shift in range(shingle_size):
        word_indices = starts + shift
        shingles = splitmix64(
            shingles
            + word_hashes.take(word_indices, mode="clip") * (word_indices < ends)
        )

    sorted_shingles = (
        np.sort(shingles[start:end])
        for start, end in pairwise(lengths_to_offsets(shingle_counts))
    )
    return [np.concatenate([s[:1], s[1:][s[1:] != s[:-1]]]) for s in sorted_shingles]

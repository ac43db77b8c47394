"""Exact and fuzzy line deduplication across a corpus, using only DataFrame functions.

Identical lines are deduplicated by digest first, so a footer on a third of all pages needs only one
signature. The remaining lines are bucketed by MinHash LSH over character shingles, verified on their
full shingle sets and clustered with union-find. The earliest line of each component is kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import (
    broadcast_if_small,
    corpus_offsets,
    join_duplicate_stats,
    narrow_aggregation,
    evaluate_once,
    deduplicate_by_id,
    materialise,
    select_texts,
)
from tillbook.llm.linking import find_similarity_components, assign_components
from tillbook.session import get_shuffle_partitions

# Indexing a string scans from its start; a fixed-width encoding allows direct byte slicing.
_ENCODING, _CHARACTER_BYTES = "UTF-32", 4
_INLINE_WHITE_SPACE = " \t\v\f\r"

# Keep tasks small so that all their bands fit in Spark's first-level hash map.
_TASKS_PER_PARTITION = 2
# Consecutive band numbers would occupy adjacent slots in that map and cause collisions.
_BAND_SPACING = 104_729


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH parameters for matching lines.

    With the defaults, over 99.4% of pairs exactly at the threshold share a band, as do over 99.99%
    of pairs with 90% similarity.
    """

    shingle_characters: int = 8
    percent: int = 80
    bands: int = 10
    band_rows: int = 4

    def shingles(self, line: Column) -> Column:
        """Return the 64-bit hashes of a line's character shingles."""

        def hash_shingles(encoded: Column) -> Column:
            return F.transform(
                self.starts(encoded), lambda start: self.shingle_at(encoded, start)
            )

        return evaluate_once(F.encode(line, _ENCODING), hash_shingles)

    def starts(self, encoded: Column) -> Column:
        last_start = F.length(encoded) - _CHARACTER_BYTES * self.shingle_characters + 1
        return F.sequence(
            F.lit(1), F.greatest(last_start, F.lit(1)), F.lit(_CHARACTER_BYTES)
        )

    def shingle_at(self, encoded: Column, start: Column) -> Column:
        return F.xxhash64(
            F.substring(encoded, start, _CHARACTER_BYTES * self.shingle_characters)
        )


def group_similar_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Group directly or transitively similar lines, within and across documents.

    Text is split on line feeds, and lines are trimmed before comparison. Blank lines are ignored.
    A line shorter than a shingle is treated as one shingle, so it only matches identical lines.
    The similarity threshold is inclusive. Rows with a null id are dropped, and for duplicate ids
    the row with the greatest text is used.

    Returns:
        One row per non-blank line: ``doc_id``, ``line_no`` (zero-based), ``component_id`` and
        ``kept``, which is true for each component's first line by ``doc_id``, then ``line_no``.
    """
    _, occurrences, _, components = _link_lines(deduplicate_by_id(docs), similarity)
    return assign_components(occurrences, components).selectExpr(
        "doc_id", "line_no", "component AS component_id", "id = component AS kept"
    )


def remove_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove the lines that ``group_similar_lines`` marks as duplicates from each text.

    Blank lines and line order are preserved. Texts with no lines removed are unchanged, as are nulls.

    Returns:
        One row per document: ``doc_id``, the deduplicated ``text``, the ``n_removed`` line count,
        and the full input row as the struct ``original``.
    """
    docs = deduplicate_by_id(docs)
    all_lines, _, exact_duplicates, components = _link_lines(docs, similarity)
    near_duplicates = broadcast_if_small(
        components.filter("id > component").select("id")
    )
    duplicates = exact_duplicates.union(
        all_lines.select(exact_duplicates.columns).join(
            near_duplicates, "id", "left_semi"
        )
    )
    removals = materialise(
        duplicates.groupBy("doc_id").agg(F.collect_list("line_no").alias("cut"))
    )
    originals = docs.select("doc_id", "text", F.struct("*").alias("original"))
    joined = originals.join(
        broadcast_if_small(removals, F.size("cut") + 1), "doc_id", "left"
    )

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "cut"
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    deduplicated_text = evaluate_once(F.split("text", "\n"), rebuild_text)
    return joined.select(
        "doc_id",
        F.when(F.isnull("cut"), F.col("text"))
        .otherwise(deduplicated_text)
        .alias("text"),
        F.coalesce(F.array_size("cut"), F.lit(0)).cast("long").alias("n_removed"),
        "original",
    )


def drop_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove duplicate lines from ``docs`` and drop documents that become blank as a result."""
    deduplicated = remove_duplicate_lines(docs, similarity)
    should_keep = (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    updated_row = F.col("original").withField("text", F.col("text"))
    return (
        deduplicated.filter(should_keep)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def minhash_buckets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return ``id`` and LSH ``bucket`` for each band of the MinHash signature of each ``text``.

    As in one-permutation hashing, each shingle is assigned to one band by its hash, so it needs only
    ``band_rows`` permutations rather than one per signature entry. Each band is the MinHash of its
    subset of shingles. Corresponding subsets are on average as similar as the full sets, and the
    best pair is always at least as similar. No shuffle is needed if ``lines`` is partitioned by id.
    """
    encoded = lines.select("id", F.encode("text", _ENCODING).alias("wide"))
    starts = encoded.withColumn("start", F.explode(similarity.starts(F.col("wide"))))
    hashed = starts.select(
        "id", similarity.shingle_at(F.col("wide"), F.col("start")).alias("hash")
    )

    # Each bit rotation changes the hash's leading bits, giving a new permutation of the shingles.
    rotations = [
        64 // similarity.band_rows * row for row in range(similarity.band_rows)
    ]
    min_hashes = [
        F.expr(f"min(hash << {rotation} | hash >>> {64 - rotation})")
        for rotation in rotations
    ]
    band = F.shiftrightunsigned("hash", 1) % similarity.bands
    bands = hashed.groupBy("id", band * _BAND_SPACING)
    return bands.agg(F.xxhash64(*min_hashes).alias("bucket")).select("id", "bucket")


def _link_lines(docs: DataFrame, similarity: LineSimilarity) -> tuple[DataFrame, ...]:
    """Return all lines, their ``first`` occurrences, exact duplicates and distinct-line components."""
    digest_columns = {
        f"digest_{seed}": F.xxhash64(F.lit(seed), "text") for seed in (0, 1)
    }
    lines = materialise(
        _explode_lines_with_ids(select_texts(docs)).withColumns(digest_columns)
    )
    occurrences = join_duplicate_stats(
        lines.drop("text"), list(digest_columns), F.min("id").alias("first"), how="left"
    )
    exact_duplicates = materialise(
        occurrences.filter("id > first").select("id", "doc_id", "line_no")
    )

    texts = lines.select("id", "text")
    distinct_lines = texts.join(
        broadcast_if_small(exact_duplicates.select("id")), "id", "left_anti"
    )
    num_partitions = _TASKS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    with narrow_aggregation(docs.sparkSession):
        buckets = materialise(
            minhash_buckets(
                distinct_lines.repartition(num_partitions, "id"), similarity
            )
        )
    components = find_similarity_components(
        texts, buckets, similarity.shingles, similarity.percent
    )
    return (
        lines,
        occurrences.withColumn("first", F.coalesce("first", "id")),
        exact_duplicates,
        components,
    )


def _explode_lines_with_ids(texts: DataFrame) -> DataFrame:
    """Explode texts into trimmed, non-blank lines with an ``id`` that increases in corpus order."""
    with_offsets = texts.join(corpus_offsets(texts), "doc_id")
    lines = with_offsets.select("doc_id", "offset", F.posexplode(F.split("text", "\n")))
    # Trimming scans the whole line, so skip it unless there is leading or trailing whitespace.
    trim_checks = [
        check("col", F.lit(char))
        for char in _INLINE_WHITE_SPACE
        for check in (F.startswith, F.endswith)
    ]
    trimmed = F.when(
        reduce(or_, trim_checks), F.btrim("col", F.lit(_INLINE_WHITE_SPACE))
    ).otherwise(F.col("col"))
    return lines.select(
        (F.col("offset") + F.col("pos")).alias("id"),
        "doc_id",
        F.col("pos").alias("line_no"),
        trimmed.alias("text"),
    ).filter("text <> ''")

"""Build connected components of similar texts from LSH buckets, without Python UDFs.

Any two texts that share a bucket and meet the similarity threshold end up in the same component,
without enumerating all pairs in large buckets:

1. Buckets of size two are verified directly. In larger ones, each member is verified against the
   pivot, the member with the greatest total size across its buckets. The pivot is the original in a
   group of edited copies, so this connects most of the group.
2. Only buckets that still span multiple components are processed further. Small ones are
   self-joined to generate candidate pairs across components.
3. Large ones, such as texts sharing a common passage, are pruned with the prefix and positional
   filters of Xiao, Wang, Lin and Yu (2008).
4. Candidate pairs that pass the bitmap filter (Sandes, Teodoro and Melo, 2020) are verified.

None of these filters produces false negatives.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.corpus import (
    broadcast_if_small,
    join_group_stats,
    join_duplicate_stats,
    narrow_aggregation,
    materialise,
)
from tillbook.llm.union_find import union_find
from tillbook.operators.joins import count_and_salt_join, salted_join
from tillbook.session import temporary_conf_defaults

SMALL_BUCKET = 256

# Store each bitmap across columns, which a join reads much faster than array elements.
_BITMAP_COLUMNS = [f"word_{index}" for index in range(32)]
# Avoid whole-stage codegen for operators that carry a bitmap: HotSpot compiles the fused loop slowly.
_BITMAP_CODEGEN_CONF = {"spark.sql.codegen.maxFields": str(len(_BITMAP_COLUMNS))}

Shingler = Callable[[Column], Column]


def find_similarity_components(
    texts: DataFrame, buckets: DataFrame, shingles: Shingler, percent: int
) -> DataFrame:
    """Return each matched ``id`` with the smallest id in its connected component as ``component``.

    Args:
        texts: Rows of ``id`` and ``text``.
        buckets: Rows of ``id`` and ``bucket`` for one representative of each group of exact
            duplicates. It is read twice, so it should be materialised.
        shingles: Function that builds a text's shingle array, which may contain duplicates.
        percent: Minimum Jaccard similarity, as a percentage, for two shingle sets to match.
    """
    with narrow_aggregation(buckets.sparkSession):
        shared_buckets = join_duplicate_stats(buckets, ["bucket"])
    members = materialise(shared_buckets)
    candidate_texts = _get_member_texts(members, texts)

    # Most buckets contain a single pair and need no pivot.
    direct_pairs = (
        members.filter("size = 2").groupBy("bucket").agg(F.min("id"), F.max("id"))
    )
    members = _with_pivots(members.filter("size > 2"))
    pairs = members.select("id", "pivot").union(direct_pairs.drop("bucket"))
    components = union_find(_verify(pairs, candidate_texts, shingles, percent))

    unresolved = _find_multi_component_buckets(
        members.select("id", "bucket"), components
    )
    unresolved_texts = _get_member_texts(unresolved, candidate_texts)
    with temporary_conf_defaults(buckets.sparkSession, _BITMAP_CODEGEN_CONF):
        unresolved = materialise(
            unresolved.join(_build_bitmaps(unresolved_texts, shingles), "id")
        )
        pairs = _pairs_across_components(
            unresolved.filter(F.col("size") <= SMALL_BUCKET), percent
        )
        large_buckets = unresolved.filter(F.col("size") > SMALL_BUCKET)
        if not large_buckets.isEmpty():
            pairs = pairs.union(
                _find_prefix_candidates(
                    large_buckets, unresolved_texts, shingles, percent
                )
            )
        edges = _verify(pairs, unresolved_texts, shingles, percent)
    return components if edges.isEmpty() else union_find(components.union(edges))


def assign_components(occurrences: DataFrame, components: DataFrame) -> DataFrame:
    """Assign each row the ``component`` of its ``first`` occurrence, defaulting to that id.

    The ``size`` column holds the number of rows in each group of exact duplicates.
    """
    groups = occurrences.filter("id = first AND size > 1").select("id", "size")
    groups = groups.join(components, "id", "full").withColumnRenamed("id", "first")
    joined = salted_join(
        occurrences.drop("size"),
        materialise(groups),
        ["first"],
        weight="size",
        spread_by=["id"],
        how="left",
    )
    return joined.withColumn("component", F.coalesce("component", "first"))


def _get_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    return materialise(
        texts.join(
            broadcast_if_small(materialise(members.select("id").distinct())), "id"
        )
    )


def _with_pivots(members: DataFrame) -> DataFrame:
    """Add each bucket's ``pivot`` id to its members and drop the pivot's own row."""
    total_bucket_size = F.sum("size").over(Window.partitionBy("id")).alias("mates")
    scored = materialise(members.select("id", "bucket", total_bucket_size))
    pivot = F.min_by("id", F.struct(-F.col("mates"), "id")).alias("pivot")
    return join_duplicate_stats(scored, ["bucket"], pivot).filter("id <> pivot")


def _verify(
    pairs: DataFrame, texts: DataFrame, shingles: Shingler, percent: int
) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard similarity threshold."""
    ordered_pairs = pairs.toDF("a", "b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    pairs = pair_ids = materialise(ordered_pairs.distinct())
    for side, other_side in ("ab", "ba"):
        side_texts = texts.selectExpr(f"id AS {side}", f"text AS text_{side}")
        pairs = count_and_salt_join(
            pairs, side_texts, [side], spread_by=[other_side], counted=pair_ids
        )

    shingle_cols = ("of_a", "of_b")
    shingled = pairs.select(
        "a", "b", *(shingles(F.col(f"text_{side}")) for side in "ab")
    )
    union_size = F.size(F.array_union(*shingle_cols)).cast("long")

    def meets_threshold(left_size: Column, right_size: Column) -> Column:
        # Reference each size only once, because Spark would rebuild its set for every reference.
        return (
            100 * (left_size.cast("long") + right_size) >= (100 + percent) * union_size
        )

    # Counting duplicate shingles overestimates similarity, but still rejects most pairs.
    is_similar = meets_threshold(*map(F.size, shingle_cols)) & meets_threshold(
        *map(F.size, map(F.array_distinct, shingle_cols))
    )
    # Materialise before filtering, or Spark would recompute the shingles for every reference.
    evaluated = materialise(
        shingled.toDF("a", "b", *shingle_cols).select(
            "a", "b", is_similar.alias("similar")
        )
    )
    return evaluated.filter("similar").drop("similar")


def _meets_similarity_threshold(
    overlap: Column, left_size: Column, right_size: Column, percent: int
) -> Column:
    """Check whether sets with the given sizes and overlap meet the Jaccard similarity threshold."""
    return (100 + percent) * overlap.cast("long") >= percent * (
        left_size.cast("long") + right_size
    )


def _find_multi_component_buckets(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of buckets spanning multiple components, with ``component`` and ``size``."""
    labelled = members.join(components, "id", "left")
    labelled = materialise(
        labelled.withColumn("component", F.coalesce("component", "id"))
    )
    is_multi_component = F.min("component") < F.max("component")
    bucket_sizes = labelled.groupBy("bucket").agg(
        F.when(is_multi_component, F.count("*")).alias("size")
    )
    return join_group_stats(labelled, bucket_sizes.dropna(), ["bucket"])


def _explode_shingles(texts: DataFrame, shingles: Shingler) -> DataFrame:
    shingle_sets = texts.select(
        "id", F.array_distinct(shingles(F.col("text"))).alias("set")
    )
    # Sets are never empty, and a plain explode would compute each one twice to check for that.
    return shingle_sets.withColumn("n", F.size("set")).select(
        "id", "n", F.explode_outer("set").alias("shingle")
    )


def _build_bitmaps(texts: DataFrame, shingles: Shingler) -> DataFrame:
    """Return each shingle set's size ``n`` and an XOR bitmap in which each shingle flips one bit."""
    exploded = _explode_shingles(texts.repartition("id"), shingles)
    bits = exploded.withColumn(
        "bit", F.pmod(F.hash("shingle"), F.lit(64 * len(_BITMAP_COLUMNS)))
    )
    with_word_index = bits.withColumn("place", F.expr("bit >> 6"))
    pivoted = with_word_index.groupBy("id", "n").pivot(
        "place", list(range(len(_BITMAP_COLUMNS)))
    )
    return (
        pivoted.agg(F.expr("bit_xor(1L << bit % 64)"))
        .toDF("id", "n", *_BITMAP_COLUMNS)
        .fillna(0, _BITMAP_COLUMNS)
    )


def _join_bitmap_tables(
    left: DataFrame, right: DataFrame, *join_keys: str
) -> DataFrame:
    """Join two DataFrames with bitmap columns, aliased as ``a`` and ``b``."""
    # Bitmap words are never null. Marking them non-nullable keeps the join code small enough to JIT well.
    a, b = (side.fillna(0, _BITMAP_COLUMNS) for side in (left, right))
    return a.alias("a").join(b.alias("b"), list(join_keys))


def _passes_bitmap_filter(percent: int) -> Column:
    """Check whether sets ``a`` and ``b`` could meet the similarity threshold.

    The Hamming distance between their bitmaps is a lower bound on their symmetric difference size.
    """
    # Doubles sum these small integers exactly and avoid an overflow check on every addition.
    bit_counts = [f"double(bit_count(a.{word} ^ b.{word}))" for word in _BITMAP_COLUMNS]
    scaled_limit = (100 - percent) * (F.col("a.n").cast("double") + F.col("b.n"))
    # The size difference is also a lower bound, and often short-circuits the bitmap comparison.
    size_diff = F.abs(F.col("a.n").cast("double") - F.col("b.n"))
    hamming_distance = F.expr(" + ".join(bit_counts))
    return ((100 + percent) * size_diff <= scaled_limit) & (
        (100 + percent) * hamming_distance <= scaled_limit
    )


def _pairs_across_components(members: DataFrame, percent: int) -> DataFrame:
    pairs = _join_bitmap_tables(members, members, "bucket").filter(
        "a.component < b.component"
    )
    return pairs.filter(_passes_bitmap_filter(percent)).select("a.id", "b.id")


def _find_prefix_candidates(
    members: DataFrame, texts: DataFrame, shingles: Shingler, percent: int
) -> DataFrame:
    """Return same-bucket, cross-component pairs that pass the prefix, positional and bitmap filters."""
    prefixes = _select_prefix_shingles(members, texts, shingles, percent)
    component_counts = prefixes.groupBy("shingle", "component").count()
    shingle_stats = component_counts.groupBy("shingle").agg(
        F.when(F.count("*") > 1, F.sum("count")).alias("size"),
        F.max_by("component", "count").alias("largest"),
    )
    shared_prefixes = join_group_stats(prefixes, shingle_stats.dropna(), ["shingle"])

    # Rows in a shingle's largest component join with all other rows, but never with each other.
    in_largest = F.col("component") == F.col("largest")
    # The smaller set of a similar pair has enough remaining shingles to match a set of its own size.
    smaller = shared_prefixes.filter(
        _meets_similarity_threshold(F.col("rest"), F.col("n"), F.col("n"), percent)
    )
    smaller = smaller.withColumn("room", in_largest.cast("int"))
    join_key_values = F.sequence(F.lit(0), (~in_largest).cast("int"))
    larger = shared_prefixes.withColumn("room", F.explode(join_key_values))
    pairs = _join_bitmap_tables(smaller, larger, "shingle", "room")
    return pairs.filter(
        F.expr("coalesce(a.rarer <> b.rarer, true) AND a.component <> b.component")
        & F.expr("a.n < b.n OR (a.n = b.n AND a.id < b.id)")
        & _meets_similarity_threshold(
            F.least("a.rest", "b.rest"), F.col("a.n"), F.col("b.n"), percent
        )
        & F.arrays_overlap("a.buckets", "b.buckets")
        & _passes_bitmap_filter(percent)
    ).select("a.id", "b.id")


def _select_prefix_shingles(
    members: DataFrame, texts: DataFrame, shingles: Shingler, percent: int
) -> DataFrame:
    """Return each member's prefix: shingles that could be the rarest it shares with a similar text.

    With shared shingles ordered from rarest to most frequent, ``rest`` counts the member's shingles
    from this one onwards, and ``rarer`` is the preceding shingle.
    """
    members = members.groupBy("id", "component", "n", *_BITMAP_COLUMNS)
    members = materialise(members.agg(F.collect_list("bucket").alias("buckets")))
    exploded = materialise(
        _explode_shingles(texts.join(members, "id", "left_semi"), shingles).drop("n")
    )

    frequency_window = Window.partitionBy("id").orderBy(F.desc("size"), "shingle")
    ranked = join_duplicate_stats(exploded, ["shingle"]).withColumns(
        {
            "rest": F.row_number().over(frequency_window),
            "rarer": F.lead("shingle").over(frequency_window),
        }
    )
    in_prefix = _meets_similarity_threshold(
        F.col("rest"), F.col("n"), F.col("rest"), percent
    )
    return materialise(ranked.drop("size").join(members, "id").filter(in_prefix))

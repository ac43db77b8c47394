from __future__ import annotations

from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_documents_from_records,
    make_documents,
    generate_text,
    replace_random_words,
    split_words,
)
from tests.support import rows, table
from tillbook.llm import linking
from tillbook.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    similarity_sketches,
)
from tillbook.llm.union_find import union_find


def shingles(text: str | None) -> set[tuple]:
    words = split_words(text, lower=True)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_single_bucket_components(spark, texts: list[str]):
    """Put all texts in one bucket and return their connected components by word-set similarity."""
    items = table(spark, "id long, text string", enumerate(texts))
    buckets = items.select("id", F.lit(0).alias("bucket"))
    return linking.find_similarity_components(
        items, buckets, lambda text: F.split(text, " "), 75
    )


@pytest.mark.parametrize("size", [4, 40, 4_000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    trials, bins = 200, 128
    elements = np.random.default_rng(size).integers(
        2**63, size=(trials, size), dtype=np.uint64
    )
    subset = elements[:, : size * 3 // 4]
    full_sketches = similarity_sketches(elements.ravel(), np.full(trials, size), bins)
    subset_sketches = similarity_sketches(
        subset.ravel(), np.full(trials, subset.shape[1]), bins
    )

    agreement = (full_sketches == subset_sketches).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.75, abs=0.01)
    assert agreement.std() <= 1.15 * np.sqrt(0.75 * 0.25 / bins)
    singleton_sketches = similarity_sketches(elements[:, 0], np.ones(trials, int), bins)
    assert (
        max(singleton_sketches.max(), subset_sketches.max()) < np.iinfo(np.uint64).max
    )


def test_union_find_labels_chains_and_stars_with_min_id(spark):
    chain = Random(0).sample(range(100, 160), 60)
    edges = [
        *pairwise(chain),
        *((999, leaf) for leaf in range(-5, 50)),
        (7, 999),
        (500, 500),
    ]
    expected = dict.fromkeys(chain, 100) | dict.fromkeys([*range(-5, 50), 999], -5)
    components = union_find(table(spark, "a long, b long", edges))
    assert sorted(rows(components)) == sorted(expected.items())


def test_groups_match_brute_force(spark, large_corpus):
    original = generate_text(1, 80)
    passage = generate_text(2, 60)
    threshold_words = generate_text(3, 24).split()
    edit_chain = [generate_text(4, 100)]
    for step in range(6):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(replace_random_words(original, n, 1 + n % 4) for n in range(60)),
        *[original] * 30,
        *(f"{passage} {generate_text(100 + n, 3 + n % 25)}" for n in range(80)),
        *edit_chain,
        *(" ".join(threshold_words[:count]) for count in (24, 19)),
        *["Two Words", "two\twords", "É", "é"],
        *[
            generate_text(5, 30_000),
            replace_random_words(generate_text(5, 30_000), 0, 300),
        ],
    ]
    Random(0).shuffle(texts)
    shingle_sets = {doc_id: shingles(text) for doc_id, text in enumerate(texts)}
    components = brute_force_components(shingle_sets, 75)
    expected = [
        (n, len(shingle_sets[n]), root, n == root) for n, root in components.items()
    ]
    assert sorted(rows(near_duplicate_groups(make_documents(spark, texts)))) == expected


@pytest.mark.parametrize("small_bucket", [16, 256])
def test_components_match_brute_force_for_small_and_large_buckets(
    spark, monkeypatch, small_bucket
):
    monkeypatch.setattr(linking, "SMALL_BUCKET", small_bucket)
    rng = Random(0)
    word_sets = {
        n: set(rng.sample("abcdefghijklmnopq", rng.randint(2, 11))) for n in range(200)
    }
    components = dict(
        rows(
            find_single_bucket_components(
                spark, [" ".join(words) for words in word_sets.values()]
            )
        )
    )
    assert {n: components.get(n, n) for n in word_sets} == brute_force_components(
        word_sets, 75
    )
    assert 10 < len(components) < len(word_sets)


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    pair_counts, original_verify = [], linking._verify

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(linking, "_verify", verify_spy)
    texts = [f"a b c d e f g h x{n} y{n}" for n in range(500)]
    assert find_single_bucket_components(spark, texts).count() == 0
    assert sum(pair_counts) < len(texts)


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    docs = make_documents_from_records(
        spark, [(1, "a"), (1, "b"), (1, "b"), (None, "c"), (2, "B"), (3, "a")]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(rows(deduped_df, "doc_id", "text")) == [(1, "b"), (3, "a")]
    assert near_duplicate_groups(make_documents(spark, [])).count() == 0

from __future__ import annotations

import math
from collections import Counter
from dataclasses import replace
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_from_records,
    make_documents,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, rows, table
from tillbook.llm.context_mixing import train_context_mixer
from tillbook.llm.scoring import score_documents


@pytest.mark.parametrize("common_tokens", [1 << 21, 50])
def test_unigram_scores_match_brute_force(spark, monkeypatch, common_tokens):
    monkeypatch.setattr("tillbook.llm.scoring.MAX_COMMON_TOKENS", common_tokens)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(generate_text(n, 5 * n).title() for n in range(40)),
        generate_text(0, 50_000),
    ]
    tokens = [[*split_words(text, lower=True), None] for text in texts]
    counts = Counter(
        token for n, doc_tokens in enumerate(tokens) if n % 3 for token in doc_tokens
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    expected = [
        (
            n,
            n % 3 == 0,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            total,
            math.fsum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in doc_tokens
            ),
        )
        for n, doc_tokens in enumerate(tokens)
    ]
    scored_df = score_documents(make_documents(spark, texts), F.col("doc_id") % 3 == 0)
    assert_same_rows(rows(scored_df.drop("score", "bits_per_byte")), expected)


def test_held_out_bits_per_byte_is_below_byte_entropy_and_shuffled_text(spark):
    held_out = generate_text(1_000, 2_000)
    noise = "".join(Random(0).sample(held_out, len(held_out)))
    texts = [
        held_out,
        held_out.upper().replace("É", "é").replace("Ñ", "ñ").replace("Ö", "ö"),
        noise,
    ]
    docs_df = make_documents(
        spark, [*texts, *(generate_text(n, 500) for n in range(100))]
    )
    scored_df = (
        score_documents(docs_df, F.col("doc_id") < 3)
        .filter("held_out")
        .orderBy("doc_id")
    )
    original, uppercase, shuffled = scored_df.collect()

    byte_probs = np.array(list(Counter(held_out.encode()).values())) / len(
        held_out.encode()
    )
    assert original.bits_per_byte < 0.55 * -(byte_probs * np.log2(byte_probs)).sum()
    assert shuffled.bits_per_byte > 2 * original.bits_per_byte
    assert uppercase.score == pytest.approx(original.score)
    bits = original.bits_per_byte * (len(held_out.encode()) + 1)
    assert original.score == pytest.approx(-bits * math.log10(2))


def test_mixer_is_normalized_and_learns_the_predictive_context(spark):
    rng = Random(0)
    # The last byte repeats the first, so only the longest context is predictive.
    contexts = [bytes(rng.choices(b"abcdefgh", k=4)) for _ in range(20_000)]
    ngrams = Counter(
        int.from_bytes(context + context[:1], "little") for context in contexts
    )
    model = train_context_mixer(
        table(spark, "gram long, count long", ngrams.items()), 1 << 20
    )

    for context in (contexts[0], b"\x00\xff??"):
        candidates = np.array(
            [int.from_bytes(context + bytes([b]), "little") for b in range(256)]
        )
        assert np.exp2(-model.bits(candidates)).sum() == pytest.approx(1, abs=1e-4)
    assert model.bits(np.array(list(ngrams))).mean() < 1


def test_scores_are_independent_of_per_worker_ngram_limit(spark, large_corpus):
    docs_df = make_documents(
        spark, [*EDGE_CASE_TEXTS, *(generate_text(n % 20, 200) for n in range(30))]
    )
    high_limit_scores, low_limit_scores = (
        rows(
            score_documents(docs_df, F.col("doc_id") % 3 == 0, limit).orderBy("doc_id"),
            "score",
        )
        for limit in (1 << 22, 256)
    )
    assert low_limit_scores == high_limit_scores


def test_bit_costs_match_smoothed_counts_for_seen_and_unseen_contexts(spark):
    rng = Random(0)
    ngrams = Counter(bytes(rng.choices(b"\x00ab\x80\xff", k=5)) for _ in range(2_000))
    eval_ngrams = [
        *list(ngrams)[:50],
        *(rng.randbytes(n % 6) + b"ababa"[n % 6 :] for n in range(50)),
    ]

    def get_bit_contexts(ngram: bytes) -> list[tuple]:
        bits = f"{ngram[4]:08b}"
        return [
            ([(ngram[n:4], bits[:i]) for n in range(5)], int(bits[i])) for i in range(8)
        ]

    counts = Counter(
        (context, bit)
        for ngram in ngrams.elements()
        for contexts, bit in get_bit_contexts(ngram)
        for context in contexts
    )

    def compute_bit_cost(contexts: list[tuple], bit: int) -> float:
        odds_against = math.prod(
            (counts[c, 1 - bit] + 0.25) / (counts[c, bit] + 0.25) for c in contexts
        )
        return math.log2(1 + odds_against)

    count_rows = [
        (int.from_bytes(ngram, "little"), count) for ngram, count in ngrams.items()
    ]
    model = train_context_mixer(table(spark, "gram long, count long", count_rows), 64)
    weights = np.ones_like(model.weights) * [1, 1, 1, 1, 1, 0]
    unweighted_model = replace(
        model, weights=weights, corrections=0 * model.corrections
    )
    costs = unweighted_model.bits(
        np.array([int.from_bytes(ngram, "little") for ngram in eval_ngrams])
    )
    expected = [
        sum(compute_bit_cost(*step) for step in get_bit_contexts(ngram))
        for ngram in eval_ngrams
    ]
    assert costs == pytest.approx(expected, abs=1e-4)


def test_handles_edge_case_rows_no_training_data_and_empty_input(spark):
    docs_df = make_documents_from_records(
        spark, [(1, "a b"), (1, "a b"), (None, "c"), (2, None)]
    )
    scored_df = score_documents(docs_df, F.lit(True)).withColumn(
        "bits", F.round("bits_per_byte", 4)
    )
    assert_same_rows(
        rows(scored_df, "doc_id", "n_tokens", "n_known", "base_score", "bits"),
        [(1, 3, 0, 0.0, 8.0), (2, 1, 0, 0.0, 8.0)],
    )
    assert score_documents(make_documents(spark, []), F.lit(None)).count() == 0

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_from_records,
    make_documents,
    generate_text,
    replace_random_words,
)
from tests.support import rows, table
from tillbook.llm.decontamination import (
    RetrievalConfig,
    windowed_lcs_length,
    drop_contaminated,
    find_leaks,
)
from tillbook.llm.latent_space import fit_latent_space

BENCHMARK_SCHEMA = "item_id long, text string, solution string"


def lcs_length(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row = row[:]
        for j, right_word in enumerate(right, start=1):
            row[j] = (
                prev_row[j - 1] + 1
                if left_word == right_word
                else max(prev_row[j], row[j - 1])
            )
    return row[-1]


def test_windowed_lcs_matches_quadratic_reference():
    rng = Random(0)
    for _ in range(200):
        query, text = (
            rng.choices(range(6), k=rng.randint(1, size)) for size in (12, 40)
        )
        expected = max(
            lcs_length(query, text[start : start + 15]) for start in range(len(text))
        )
        assert windowed_lcs_length(query, text, 15) == expected


def test_latent_space_matches_exact_svd(spark):
    rng = np.random.default_rng(0)
    texts = [
        (1 + 10 * (n % 3) + rng.integers(12, size=60)).astype(np.uint32)
        for n in range(90)
    ]
    corpus = table(
        spark, "words binary", [(text.tobytes(),) for text in texts[6:]]
    ).repartition(4)
    space = fit_latent_space(
        corpus, pa.array([text.tobytes() for text in texts[:6]]), 3, passes=3
    )

    counts = np.array([[Counter(text)[term] for term in space.terms] for text in texts])
    idf = 1 + np.log(85 / (1 + (counts[6:] > 0).sum(axis=0)))
    matrix = counts * idf / np.linalg.norm(counts * idf, axis=1, keepdims=True)
    matrix[6:] *= np.sqrt(6 / 84)
    exact = np.linalg.svd(matrix).Vh[:3]
    basis = space.axes[:-2] / idf[:, None]
    np.testing.assert_allclose(basis @ basis.T, exact.T @ exact, atol=1e-3)


def test_detects_injected_items_without_flagging_clean_documents(spark):
    rng = Random(0)
    items = [
        generate_text(1_000 + n, rng.randint(10, 60) if n else 300) for n in range(300)
    ]

    def add_filler(seed: int, text: str) -> str:
        return f"{generate_text(5_000 + seed, seed % 70)} {text} {generate_text(9_000 + seed, seed % 50)}"

    exact = [
        add_filler(n, item.upper().replace(",", " ;\n")) for n, item in enumerate(items)
    ]
    edited = [
        add_filler(n, replace_random_words(item, n, item.count(" ") // 4))
        for n, item in enumerate(items)
    ]
    reversed_items = [" ".join(reversed(item.split())) for item in items]
    clean = [
        *EDGE_CASE_TEXTS,
        *reversed_items,
        "the of and " * 500,
        *(generate_text(n, 300) for n in range(300)),
    ]
    long_text = f"{generate_text(1, 100_000)} {items[5]}"
    benchmark = table(spark, BENCHMARK_SCHEMA, enumerate(items))
    docs = make_documents(spark, [*exact, *edited, long_text, *clean])
    leaks = set(rows(find_leaks(docs, benchmark), "doc_id", "item_id"))

    paraphrases = {(300 + n, n) for n in range(300)}
    assert leaks - paraphrases == {(n, n) for n in range(300)} | {(600, 5)}
    assert len(leaks & paraphrases) >= 0.98 * len(paraphrases)


def test_detects_long_excerpts_at_any_item_offset(spark):
    items = [
        generate_text(100 + n, length).split()
        for n, length in enumerate([59, 128, 96, 300])
    ]
    long_excerpts = [(0, 0, 38), (1, 23, 82)]
    long_excerpts += [
        (n, start, 32)
        for n, item in enumerate(items)
        for start in range(0, len(item) - 31, 3)
    ]
    short_excerpts = [(n, 10, 12) for n in range(len(items))]
    texts = [
        " ".join(
            [
                generate_text(1_000 + n, n % 70),
                *items[item_id][start : start + length],
                generate_text(2_000 + n, 60),
            ]
        )
        for n, (item_id, start, length) in enumerate([*long_excerpts, *short_excerpts])
    ]
    docs = make_documents(
        spark, [*texts, *(generate_text(3_000 + n, 300) for n in range(100))]
    )
    leaks = find_leaks(
        docs, table(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    )
    assert sorted(rows(leaks, "doc_id", "item_id")) == [
        (n, excerpt[0]) for n, excerpt in enumerate(long_excerpts)
    ]


def test_flags_loose_paraphrase_only_when_answer_is_present(spark):
    question = " ".join(f"word{n}" for n in range(20))
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, question, "Forty two")])
    paraphrase = replace_random_words(question, 0, 9)
    texts = [
        f"{paraphrase}? Forty-two.",
        f"{paraphrase}? Forty-three.",
        f"{generate_text(1, 20)} forty two",
    ]
    leaks = find_leaks(
        make_documents(spark, texts), benchmark, "solution", RetrievalConfig(rank=4)
    )
    assert rows(leaks, "doc_id", "overlap", "answer_found") == [(0, 0.55, True)]


def test_handles_edge_case_rows_and_empty_input(spark):
    item = generate_text(1, 30)
    benchmark = table(
        spark,
        BENCHMARK_SCHEMA,
        [(None, item), (None, item), (2, None), (3, "too short")],
    )
    docs = make_documents_from_records(
        spark, [(1, item), (1, item), (None, "x"), (2, None), (3, "too short")]
    )
    clean_df = drop_contaminated(docs, benchmark, "solution")
    assert clean_df.columns == docs.columns
    assert sorted(rows(clean_df, "doc_id")) == [(2,), (3,)]
    assert find_leaks(docs, benchmark.limit(0)).count() == 0
    assert find_leaks(make_documents(spark, []), benchmark).count() == 0

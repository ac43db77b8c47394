"""Tests for PII detection. All addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import re
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_from_records,
    make_documents,
    generate_text,
)
from tests.support import rows, table
from tillbook.llm import queries
from tillbook.llm.batches import PackedTexts
from tillbook.llm.identifiers import KINDS, find_pattern_spans
from tillbook.llm.personal_data import (
    SPANS_TYPE,
    find_personal_data,
    train_tagger,
    generate_weak_labels,
)
from tillbook.llm.tagger import MARGIN, PADDING, WINDOW, Tagger, init_tagger, viterbi

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text: str) -> list[tuple[int, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    return sorted(
        (match.start(), KINDS.index(kind), match.end())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    )


@pytest.fixture(scope="module")
def tagger(spark) -> Tagger:
    return train_tagger(
        generate_weak_labels(
            make_documents(spark, [generate_text(n, 60) for n in range(500)])
        )
    )


def test_pattern_spans_match_reference_regexes():
    rng = Random(0)
    parts = [
        *"@@..  -+()_a",
        "b.c",
        "1.",
        "25.",
        "256",
        "007",
        "+4",
        "4242",
        "4242 4242",
        "0000",
    ]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=25))
        assert sorted(find_pattern_spans(text.encode())) == find_reference_spans(text)
        seen_kinds |= {kind for _, kind, _ in find_reference_spans(text)}
    assert len(seen_kinds) == len(KINDS)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = Tagger(*(a + rng.normal(0, 0.1, a.shape) for a in init_tagger(3, rng)))
    symbols = rng.integers(5, size=(4, 7))
    tags = rng.integers(3, size=(4, 7))
    loss, gradient = model.gradient(symbols, tags)
    for name, param_grad in gradient._asdict().items():
        delta = rng.normal(0, 1e-7, param_grad.shape)
        perturbed_loss, _ = model._replace(
            **{name: getattr(model, name) + delta}
        ).gradient(symbols, tags)
        assert perturbed_loss - loss == pytest.approx(
            (param_grad * delta).sum(), rel=1e-3
        )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    offsets = [0, 2, 8, 9, 12]
    expected = []
    for emissions in np.split(scores, offsets[1:-1]):
        paths = list(product(range(3), repeat=len(emissions)))
        path_scores = [
            emissions[range(len(emissions)), p].sum()
            + transitions[(0, *p), (*p, 0)].sum()
            for p in paths
        ]
        expected += paths[np.argmax(path_scores)]
    assert viterbi(scores, np.array(offsets), transitions).tolist() == expected


@pytest.mark.parametrize("eagerness", [-3, 0, 1, 2, 3, 4, 6])
def test_skipping_high_confidence_characters_preserves_viterbi_path(tagger, eagerness):
    tagger = tagger._replace(
        bias=tagger.bias - eagerness * np.eye(5, dtype=np.float32)[0]
    )
    text = b"mail bo.7@post.example, 10.0.3.77 or (555) 010-2345 at 12:30 dot the 4242-4242 end"
    window = np.full((1, WINDOW), PADDING, np.uint8)
    window[0, MARGIN:][: len(text)] = list(text)
    scores = tagger._scores(tagger._steps(window), window.shape)[MARGIN:][
        : len(text), :, 0
    ]
    expected = viterbi(scores, np.array([0, len(text)]), tagger.transitions)
    assert tagger.tag(PackedTexts.of(pa.array([text]))).tolist() == expected.tolist()


def test_tagger_detects_unseen_values_at_any_window_offset(spark, tagger):
    values = [
        ("email", "kamino42 at bade dot org"),
        ("email", "lemi [at] razapu [dot] net"),
        ("phone", "(555) 013-4477"),
        ("phone", "555-019-2830"),
        ("ip", "203[.]0[.]113[.]58"),
        ("card", "4242.4242.4242.4242"),
    ]
    texts, expected = [], set()
    for n in range(600):
        (kind, value), prefix = (
            values[n % len(values)],
            generate_text(1_000 + n, 150)[:n],
        )
        texts.append(f"{prefix} {value} {generate_text(2_000 + n, 20)}")
        expected.add((n, kind, n + 1, n + 1 + len(value)))
    tagged_df = find_personal_data(make_documents(spark, texts), tagger)
    spans = set(
        rows(tagged_df.selectExpr("doc_id", "inline(spans)").drop("by_pattern"))
    )
    assert len(spans & expected) >= 0.9 * max(len(expected), len(spans))


def test_clean_and_edge_case_rows_have_no_spans(spark, tagger):
    hard_negatives = [
        "on 2024-05-21 at 11:55:25",
        "version 2.0.13",
        "4242424242424241",
        "7" * 50_000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *hard_negatives,
        "a" * 200_000 + "@",
        generate_text(1, 100_000),
    ]
    records = [*enumerate(texts), (None, "no id"), (0, None)]
    tagged_df = find_personal_data(make_documents_from_records(spark, records), tagger)
    assert rows(tagged_df, "spans") == [([],)] * len(records)
    assert find_personal_data(make_documents(spark, []), tagger).count() == 0


def test_weak_labeling_accepts_empty_corpus_but_training_requires_labels(spark):
    assert generate_weak_labels(make_documents(spark, []), examples=20).count() == 20
    with pytest.raises(ValueError, match="no labelled text"):
        train_tagger(table(spark, f"text string, spans {SPANS_TYPE}", [(None, None)]))


def test_query_reports_pattern_spans_as_code_point_offsets(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    texts = dict(rows(queries.read_corpus_table(spark, sf_dir), "doc_id", "text"))
    result = rows(queries.personal_data(spark, sf_dir))
    n_docs_with_extra_spans = 0
    for doc_id, *counts, digest, spans in result:
        reference_spans = find_reference_spans(texts[doc_id])
        formatted_spans = [
            f"{KINDS[kind]}:{start}:{end}" for start, kind, end in reference_spans
        ]
        assert counts == [
            sum(kind == kind_index for _, kind, _ in reference_spans)
            for kind_index in range(4)
        ]
        assert digest == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(spans.split(","))
        n_docs_with_extra_spans += spans != ",".join(formatted_spans)
    assert len(result) == len(texts) and n_docs_with_extra_spans <= 0.01 * len(texts)

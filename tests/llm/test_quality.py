from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_from_records,
    make_documents,
    generate_text,
    split_words,
)
from tests.support import rows, table
from tillbook.llm import queries
from tillbook.llm.quality import (
    QualityRules,
    estimate_beta_prior,
    drop_low_quality,
    evaluate_documents,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = (text or "").split("\n")
    ngrams = [words[start : start + 8] for start in range(len(words) - 7)]
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for offset in range(8)
    }
    return (
        len(words),
        len("".join(words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(
            bool(split_words(line)) and line in lines[:n]
            for n, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def make_documents_with_urls(spark, pages: list[tuple[str | None, bool]]):
    records = [
        (n, generate_text(n, 40 if is_valid else 3), url)
        for n, (url, is_valid) in enumerate(pages)
    ]
    return table(spark, "doc_id long, text string, url string", records)


def test_metrics_match_brute_force(spark):
    phrase = generate_text(1, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 8,
        "la " * 9,
        f"{phrase} {generate_text(2, 42)} {phrase}",
        f"{phrase} {generate_text(2, 41)} {phrase}",
        "a\n\n \n\na\na\r\n \n# b | c\n# b | c",
        generate_text(3, 3_000),
    ]
    evaluated_df = evaluate_documents(make_documents(spark, texts)).orderBy("doc_id")
    assert rows(evaluated_df, *BASE_METRIC_COLUMNS) == [
        compute_reference_metrics(text) for text in texts
    ]


def test_reports_failed_rules_by_name(spark):
    clean_text = generate_text(1, 60)
    texts = [
        clean_text,
        clean_text.replace(" ", " | "),
        clean_text.upper(),
        "\n".join([f"Home\nMenu\nHelp\n{generate_text(n, 9)}" for n in range(6)]),
        " ".join(word * 9 for word in clean_text.split()),
        "again " * 200_000,
    ]
    evaluated_df = evaluate_documents(make_documents(spark, texts)).orderBy("doc_id")
    assert [failed_rules for (failed_rules,) in rows(evaluated_df, "failed_rules")] == [
        [],
        ["symbols"],
        ["capitals"],
        ["repeated_lines"],
        ["long_words"],
        ["repetitive"],
    ]


def test_high_failure_rate_blocks_large_hosts_but_not_small_or_unknown_hosts(
    spark, large_corpus
):
    pages = [(f"https://site{n % 20}.example/{n}", n % 11 > 0) for n in range(400)]
    pages += [
        (f"HTTP://user@www.Junk.example:80/{n}?q", n % 10 == 0) for n in range(200)
    ]
    pages += [("small", False), ("small", False), ("small", True)]
    pages += [(None, n == 0) for n in range(50)]
    evaluated_df = evaluate_documents(
        make_documents_with_urls(spark, pages), host="url"
    )

    assert rows(evaluated_df.filter("host_blocked").select("host").distinct()) == [
        ("junk.example",)
    ]
    retained_counts = dict(rows(evaluated_df.filter("kept").groupBy("host").count()))
    assert (
        retained_counts.get("junk.example"),
        retained_counts["small"],
        retained_counts[""],
    ) == (None, 1, 1)
    assert evaluated_df.count() == len(pages)


def test_beta_prior_estimate_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 60, 5_000)
    failures = rng.binomial(doc_counts, rng.beta(4, 16, len(doc_counts)))
    hosts = table(
        spark, "host_docs long, host_failures long", zip(doc_counts, failures)
    )
    assert estimate_beta_prior(hosts, QualityRules()) == pytest.approx(
        (0.2, 20), rel=0.15
    )


def test_edge_case_rows_are_evaluated_individually_and_deduplicated_by_id(spark):
    clean_text = generate_text(1, 50)
    docs = make_documents_from_records(
        spark,
        [
            (1, clean_text),
            (1, clean_text),
            (None, clean_text),
            (2, None),
            (3, clean_text),
        ],
    )
    assert evaluate_documents(docs).filter("kept").count() == 4
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(rows(filtered_df, "doc_id")) == [(1,), (3,)]
    assert drop_low_quality(make_documents(spark, [])).count() == 0


def test_filter_results_match_quality_labels(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    labels = queries.read_corpus_table(spark, sf_dir, "labels")
    evaluated_df = (
        queries.quality_verdicts(spark, sf_dir)
        .filter("n_words >= 20")
        .join(labels, "doc_id")
    )
    assert (
        evaluated_df.filter("kept <> (quality = 1)").count()
        <= 0.02 * evaluated_df.count()
    )

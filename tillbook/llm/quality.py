"""Rule-based quality filtering for documents and their source hosts.

When most of a host's documents fail the rules, the few that pass are rarely better, so the host is
blocked. Small samples, such as two failures out of two, are weak evidence. Each host's failure rate
is therefore shrunk towards the mean across hosts, using a beta prior estimated from the same hosts.
"""

from __future__ import annotations

import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import map_slices
from tillbook.llm.corpus import (
    deduplicate_by_id,
    materialise,
    select_texts,
    exclude_documents,
)
from tillbook.operators.joins import join_lookup

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_CAPITALS = string.ascii_uppercase.encode()
_URL_HOST = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents, and the maximum failure rate allowed for a host.

    The prior weight is clamped between ``min_prior_docs`` and ``max_prior_docs`` documents, so that
    a single document never blocks a host and a large host's own data always dominates the prior.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.25
    max_dup_line_share: float = 0.5
    max_capital_share: float = 0.5
    max_mean_word_length: float = 20.0
    max_host_failure_rate: float = 0.5
    min_prior_docs: float = 4.0
    max_prior_docs: float = 1_000.0

    def base_failures(self) -> dict[str, Column]:
        is_repetitive = 100 * F.col("n_repeat_words") > self.max_repeat_percent * F.col(
            "n_words"
        )
        return {
            "too_short": F.col("n_words") < self.min_words,
            "repetitive": is_repetitive,
        }

    def failures(self) -> dict[str, Column]:
        return self.base_failures() | {
            "symbols": F.col("n_symbols")
            > self.max_symbols_per_word * F.col("n_words"),
            "repeated_lines": F.col("n_dup_lines")
            > self.max_dup_line_share * F.col("n_lines"),
            "capitals": F.col("n_capitals")
            > self.max_capital_share * F.col("word_chars"),
            "long_words": F.col("word_chars")
            > self.max_mean_word_length * F.col("n_words"),
        }


def evaluate_documents(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics, evaluate each host and flag the documents to keep.

    Every input row produces one output row and counts towards its host, including duplicates and
    rows with a null id. A null or empty text has no words and fails as too short. Documents without
    a host are reported under ``""``, which is never blocked. A value equal to a threshold passes.

    Args:
        docs: Input documents.
        host: Name of the source column, holding a URL (reduced to its domain) or any other label.
        rules: Quality thresholds.

    Returns:
        ``doc_id``, the ``QUALITY_METRICS``, ``failed_rules``, ``base_failed`` (too short or
        repetitive), ``host``, ``host_docs``, ``host_failures``, ``host_rate`` (after shrinkage),
        ``host_blocked`` and ``kept`` (the document passes every rule and its host is not blocked).
    """
    metrics = compute_quality_metrics(
        select_texts(docs, _extract_domain(F.col(host)).alias("host"))
    )
    failed_rules = F.array(
        *[F.when(condition, name) for name, condition in rules.failures().items()]
    )
    rule_results = materialise(metrics).withColumns(
        {
            "failed_rules": F.array_compact(failed_rules),
            "base_failed": F.array_contains(
                F.array(*rules.base_failures().values()), True
            ),
        }
    )
    evaluated = join_lookup(
        rule_results,
        evaluate_hosts(rule_results, rules),
        ["host"],
        spread_by=["doc_id"],
    )
    return evaluated.withColumn(
        "kept", (F.size("failed_rules") == 0) & ~F.col("host_blocked")
    )


def drop_low_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass ``evaluate_documents``, one row per id, with all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, evaluate_documents(docs, host, rules).filter("NOT kept")
    )


def evaluate_hosts(rule_results: DataFrame, rules: QualityRules) -> DataFrame:
    """Return one row per ``host`` with its posterior mean failure rate and blocked flag."""
    host_stats = materialise(
        rule_results.groupBy("host").agg(
            F.count("*").alias("host_docs"),
            F.count_if(F.size("failed_rules") > 0).alias("host_failures"),
        )
    )
    has_host = F.col("host") != ""
    prior_mean, prior_weight = estimate_beta_prior(host_stats.filter(has_host), rules)
    rate = (F.col("host_failures") + prior_mean * prior_weight) / (
        F.col("host_docs") + prior_weight
    )
    is_blocked = has_host & (rate > rules.max_host_failure_rate)
    return host_stats.withColumns({"host_rate": rate, "host_blocked": is_blocked})


def estimate_beta_prior(
    host_stats: DataFrame, rules: QualityRules
) -> tuple[float, float]:
    """Estimate the mean and weight (in documents) of the beta prior on host failure rates.

    Uses the method of moments with hosts weighted equally, so the largest does not dominate. The
    rate observed over ``n`` documents has variance ``m(1 - m)(1/n + (1 - 1/n)/(w + 1))``.
    """
    rate = F.col("host_failures") / F.col("host_docs")
    mean, variance, sampling_noise = host_stats.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("host_docs"))
    ).first()
    if not variance or sampling_noise == 1:
        return mean or 0.0, rules.max_prior_docs
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    weight = 1 / correlation - 1 if correlation > 0 else rules.max_prior_docs
    return mean, min(max(weight, rules.min_prior_docs), rules.max_prior_docs)


def compute_quality_metrics(texts: DataFrame) -> DataFrame:
    """Replace the ``text`` column with the ``QUALITY_METRICS`` columns."""
    passthrough_fields = [
        f"{name} {dtype}" for name, dtype in texts.dtypes if name != "text"
    ]

    def measure_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        metrics = np.array(
            [
                _compute_text_metrics(text)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
        )
        batch = batch.drop_columns("text")
        return pa.record_batch(
            [*batch.columns, *metrics.T], [*batch.schema.names, *QUALITY_METRICS]
        )

    return map_slices(
        texts,
        measure_batch,
        ", ".join([*passthrough_fields, *(f"{m} long" for m in QUALITY_METRICS)]),
    )


def _compute_text_metrics(text: bytes) -> tuple[int, ...]:
    def count_bytes(byte_set: bytes) -> int:
        return len(text) - len(text.translate(None, byte_set))

    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        sum(map(len, words)) - count_bytes(_UTF8_CONTINUATIONS),
        count_bytes(SYMBOLS),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        count_bytes(_CAPITALS),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by n-grams of ``REPEAT_WINDOW`` words that occur more than once."""
    ngrams = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())


def _extract_domain(source: Column) -> Column:
    source = F.lower(F.trim(source.cast("string")))
    domain = F.nullif(F.regexp_extract(source, _URL_HOST, 1), F.lit(""))
    return F.coalesce(domain, source, F.lit(""))

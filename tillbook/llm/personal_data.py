"""PII detection for e-mail addresses, IP addresses, card numbers and phone numbers.

Patterns match the standard formats. A character-level tagger also scans the full text and adds
what the patterns miss: obfuscated addresses, local phone numbers and concatenated values.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    PackedTexts,
    map_slices,
    lengths_to_offsets,
    iter_run_bounds,
    segment_sums,
)
from tillbook.llm.corpus import select_texts
from tillbook.llm.identifiers import (
    KINDS,
    Span,
    is_valid,
    generate_synthetic_value,
    find_pattern_spans,
)
from tillbook.llm.tagger import PADDING, VOCAB_SIZE, Tagger, fit_tagger

SPANS_TYPE = "array<struct<kind string, start long, end long, by_pattern boolean>>"
MAX_EXAMPLES = 8192
EXAMPLE_CHARACTERS = 80
TRAINING_STEPS = 500

_SPAN_FIELDS = dict(
    kind=pa.string(), start=pa.int64(), end=pa.int64(), by_pattern=pa.bool_()
)
_SPANS_ARROW_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))
_SLICE_BYTES = 400_000


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` for every row, in one pass without a shuffle.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a
    ``by_pattern`` flag. Spans are sorted by start, with ties broken by the order of ``KINDS``. A
    tagger span is kept only if it passes validation for its kind and overlaps no pattern match.
    Null or empty texts have no spans. Duplicate rows and rows with a null id are scanned as usual.
    """

    def scan_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = pa.array(
            _detect_spans(_encode_code_points(batch["text"]), tagger), _SPANS_ARROW_TYPE
        )
        return pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    return map_slices(
        select_texts(docs), scan_batch, f"doc_id long, spans {SPANS_TYPE}", _SLICE_BYTES
    )


def train_tagger(
    labelled: DataFrame, max_examples: int = MAX_EXAMPLES, steps: int = TRAINING_STEPS
) -> Tagger:
    """Train a tagger on rows of ``text`` and labelled ``spans`` (kind, start and end).

    Texts are split into chunks of ``EXAMPLE_CHARACTERS``. The model is trained on at most
    ``max_examples`` chunks, sampled by hash.

    Raises:
        ValueError: If there is no training text.
    """
    chunk_starts = F.sequence(F.lit(0), F.length("text") - 1, F.lit(EXAMPLE_CHARACTERS))
    chunks = labelled.filter("text <> ''").select(
        "text", "spans", F.explode(chunk_starts).alias("at")
    )
    chunk_end = F.col("at") + EXAMPLE_CHARACTERS
    chunks = chunks.select(
        F.substring("text", F.col("at") + 1, EXAMPLE_CHARACTERS).alias("text"),
        F.filter(
            "spans", lambda s: (s["end"] > F.col("at")) & (s["start"] < chunk_end)
        ).alias("spans"),
        "at",
    )
    examples = _sample_by_hash(chunks, F.xxhash64("text", "at"), max_examples)
    if not examples:
        raise ValueError("there is no labelled text to learn from")

    texts = _encode_code_points(pa.array([example.text for example in examples]))
    char_ids = np.full((len(examples), EXAMPLE_CHARACTERS), PADDING, np.uint8)
    char_ids[np.arange(EXAMPLE_CHARACTERS) < texts.lengths[:, None]] = texts.data
    tags = np.zeros_like(char_ids)
    for row_tags, (_, spans, offset) in zip(tags, examples):
        for span in spans or []:
            row_tags[max(span.start - offset, 0) : span.end - offset] = 1 + KINDS.index(
                span.kind
            )
    return fit_tagger(char_ids, tags, 1 + len(KINDS), steps)


def generate_weak_labels(docs: DataFrame, examples: int = MAX_EXAMPLES) -> DataFrame:
    """Generate ``examples`` weakly labelled rows for ``train_tagger`` from an unlabelled corpus.

    Each row is an excerpt of a hash-sampled document, labelled by pattern matching. Most also get
    a synthetic value, so that the tagger learns formats the patterns do not cover.
    """
    id_hash = F.xxhash64("doc_id")
    start = (
        F.pmod(id_hash, F.greatest(F.length("text") - EXAMPLE_CHARACTERS, F.lit(1))) + 1
    )
    excerpt = F.make_valid_utf8(
        F.substring("text", start.cast("int"), EXAMPLE_CHARACTERS)
    )
    sample = _sample_by_hash(
        select_texts(docs).select("doc_id", excerpt.alias("text")), id_hash, examples
    )
    excerpts = [row.text for row in sample] or [""]

    rng = Random(0)
    rows = [
        _insert_synthetic_value(excerpts[i % len(excerpts)], rng)
        for i in range(examples)
    ]
    texts, spans = zip(*rows)
    labelled = pa.table({"text": texts, "spans": pa.array(spans, _SPANS_ARROW_TYPE)})
    return docs.sparkSession.createDataFrame(labelled)


def _sample_by_hash(df: DataFrame, hash_col: Column, limit: int) -> list[Row]:
    """Sample up to ``limit`` rows by hash, pre-filtering so each task does not send that many."""
    candidates = df.filter(F.pmod(hash_col, F.lit(df.count() + 1)) < 2 * limit)
    return candidates.orderBy(hash_col, "text").take(limit)


def _insert_synthetic_value(excerpt: str, rng: Random) -> tuple[str, list[tuple]]:
    matches = list(find_pattern_spans(excerpt.encode("ascii", "replace")))
    if matches or rng.random() < 0.15:
        return excerpt, [_span_to_record(span, True) for span in matches]
    kind, value = generate_synthetic_value(
        rng, re.findall("[a-z]{2,12}", excerpt) or ["name"]
    )
    max_start = EXAMPLE_CHARACTERS - len(value)
    start = rng.choice(
        [0, *(space.end() for space in re.finditer(r"\s", excerpt[:max_start]))]
    )
    text = (
        excerpt[:start]
        + value
        + rng.choice([" ", " ", " ", ", ", ". ", "\n"])
        + excerpt[start:]
    )
    return text[:EXAMPLE_CHARACTERS], (
        [(kind, start, start + len(value), False)] if kind else []
    )


def _encode_code_points(column: pa.Array) -> PackedTexts:
    """Encode each code point as one byte, keeping ASCII and mapping the rest to a single id."""
    texts = PackedTexts.of(column)
    is_lead_byte = texts.data & 0xC0 != 0x80
    lengths = segment_sums(is_lead_byte, texts.offsets)
    return PackedTexts(
        np.minimum(texts.data[is_lead_byte], VOCAB_SIZE - 1),
        lengths_to_offsets(lengths),
    )


def _detect_spans(texts: PackedTexts, tagger: Tagger) -> list[list[tuple]]:
    data = texts.data.tobytes()
    offsets = texts.offsets.tolist()
    spans_by_row = []
    pattern_mask = np.zeros(len(data), bool)
    for text_start, end in pairwise(offsets):
        spans_by_row.append(
            [(span, True) for span in find_pattern_spans(data[text_start:end])]
        )
        for span, _ in spans_by_row[-1]:
            pattern_mask[text_start + span.start : text_start + span.end] = True

    for start, kind, end in _predict_spans(texts, tagger):
        if not pattern_mask[start:end].any() and is_valid(KINDS[kind], data[start:end]):
            row = bisect_right(offsets, start) - 1
            spans_by_row[row].append(
                (Span(start - offsets[row], kind, end - offsets[row]), False)
            )
    return [
        [_span_to_record(*entry) for entry in sorted(spans)] for spans in spans_by_row
    ]


def _predict_spans(texts: PackedTexts, tagger: Tagger) -> Iterator[Span]:
    tags = tagger.tag(texts)
    positions = np.flatnonzero(tags)
    is_span_start = (np.diff(positions, prepend=-2) > 1) | (
        tags[positions] != tags[positions - 1]
    )
    for run_start, run_end in iter_run_bounds(
        np.cumsum(is_span_start | np.isin(positions, texts.offsets))
    ):
        start = int(positions[run_start])
        yield Span(start, int(tags[start]) - 1, start + run_end - run_start)


def _span_to_record(span: Span, by_pattern: bool) -> tuple:
    return KINDS[span.kind], span.start, span.end, by_pattern

"""Document scoring with a language model trained on the corpus.

Garbled text scores high in bits per byte and boilerplate scores low. Each text is split into words,
with A-Z lowercased, followed by an end-of-text token. A unigram model over the same tokens provides
a baseline.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    PackedTexts,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
    distribute_package,
    slice_batches,
    build_normalisation_table,
    segment_sums,
)
from tillbook.llm.context_mixing import CONTEXT_BYTES, ContextMixer, train_context_mixer
from tillbook.llm.corpus import deduplicate_by_id, materialise, select_texts
from tillbook.operators.joins import count_and_salt_join, salted_join

SMOOTHING = 0.1
MAX_COMMON_GRAMS = 1 << 22
MAX_COMMON_TOKENS = 1 << 21

_MAX_COMMON_BYTES = 32
_COUNT_BUFFER_BYTES = 32 << 20
_SCORED_SLICE_BYTES = 2 << 20
_SCORED_SCHEMA = (
    "doc_id long, held_out boolean, n_bytes long, bits double, n_tokens long, n_common long, "
    "common_gain double, rare array<binary>, rare_grams array<long>"
)


def score_documents(
    docs: DataFrame, held_out: Column, max_common_grams: int = MAX_COMMON_GRAMS
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    A null, empty or blank text contains only the end-of-text token. A null ``held_out`` is treated
    as false. Without training data, every byte costs eight bits. Rows with a null id are dropped,
    and for duplicate ids the lexicographically greatest text is used. Identical texts get identical
    scores.

    Args:
        docs: Input documents.
        held_out: Boolean column marking the documents to exclude from training.
        max_common_grams: Maximum number of n-gram costs to broadcast, at 16 bytes each. The rest
            are looked up with a join, so this setting does not affect the scores.

    Returns:
        ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``,
        the log10 probabilities ``base_score`` (unigrams) and ``score`` (context mixing), and the
        latter as ``bits_per_byte`` of the normalised text (words, single spaces and end marker).
    """
    texts = select_texts(
        deduplicate_by_id(docs), F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    train_texts = texts.filter("NOT held_out").select("text")
    model = train_context_mixer(
        _count_units(train_texts, _extract_grams, "gram", "long"), max_common_grams
    )
    vocabulary = _count_units(train_texts, _tokenize, "token", "binary")
    total_tokens, vocab_size = vocabulary.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()

    # Broadcast the frequent tokens: there can only be a few, and they would be hot keys in a join.
    is_frequent = F.col("count") > total_tokens / MAX_COMMON_TOKENS
    is_common = is_frequent & (F.length("token") <= _MAX_COMMON_BYTES)
    gains = vocabulary.withColumn("gain", F.log10(1 + F.col("count") / SMOOTHING))
    common_tokens = (
        gains.filter(is_common).select("token", "gain").toArrow().combine_chunks()
    )
    common_tokens = docs.sparkSession.sparkContext.broadcast(common_tokens)
    common_grams = model.common

    def score_slice(batch: pa.RecordBatch) -> pa.RecordBatch:
        return _score_batch(batch, *common_grams.value, common_tokens.value)

    scored = materialise(
        map_slices(texts, score_slice, _SCORED_SCHEMA, _SCORED_SLICE_BYTES)
    )
    rare_tokens = scored.select("doc_id", F.explode("rare").alias("token"))
    rare_token_stats = (
        count_and_salt_join(
            rare_tokens, gains.filter(~is_common), ["token"], spread_by=["doc_id"]
        )
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_rare"), F.sum("gain").alias("rare_gain"))
    )
    oov_log_prob = math.log10(SMOOTHING / (total_tokens + SMOOTHING * (vocab_size + 1)))
    base_score = (
        F.col("n_tokens") * oov_log_prob + F.col("common_gain") + F.col("rare_gain")
    )
    return (
        scored.join(rare_token_stats, "doc_id", "left")
        .join(_score_rare_grams(scored, model), "doc_id", "left")
        .fillna(0, ["n_rare", "rare_gain", "rare_bits"])
        .withColumn("bits", F.col("bits") + F.col("rare_bits"))
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_common") + F.col("n_rare")).alias("n_known"),
            F.lit(total_tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            (-math.log10(2) * F.col("bits")).alias("score"),
            (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
        )
    )


def _score_rare_grams(scored: DataFrame, model: ContextMixer) -> DataFrame:
    """Sum the bit costs of each document's ``rare_grams``, including those unseen in training."""
    grams = scored.select("doc_id", F.explode("rare_grams").alias("gram"))
    gram_counts = materialise(grams.groupBy("gram").count())
    costs = materialise(model.costs(gram_counts).join(gram_counts, "gram"))
    grams_with_costs = salted_join(
        grams, costs, ["gram"], weight="count", spread_by=["doc_id"]
    )
    return grams_with_costs.groupBy("doc_id").agg(F.sum("bits").alias("rare_bits"))


def _count_units(
    texts: DataFrame,
    extract_units: Callable[[pa.Array], tuple[pa.Array, np.ndarray]],
    col_name: str,
    dtype: str,
) -> DataFrame:
    """Count each distinct token or n-gram, pre-aggregating per task within a bounded buffer."""
    distribute_package(texts.sparkSession)

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by(col_name, use_threads=False)
        return (
            groups.aggregate([("count", "sum")])
            .select([col_name, "count_sum"])
            .to_batches()
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_batches(batches, "text"):
            units, _ = extract_units(batch["text"])
            buffer.append(pa.table(units.value_counts().flatten(), [col_name, "count"]))
            if sum(table.nbytes for table in buffer) > _COUNT_BUFFER_BYTES:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    partial_counts = texts.mapInArrow(
        count_partition, f"{col_name} {dtype}, count_sum long"
    )
    return materialise(
        partial_counts.groupBy(col_name).agg(F.sum("count_sum").alias("count"))
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat token array and per-text offsets. An empty token marks the end of each text."""
    words, offsets = PackedTexts.of(texts).words(build_normalisation_table())
    offsets_with_eos = np.insert(words.offsets, offsets[1:], words.offsets[offsets[1:]])
    return PackedTexts(words.data, offsets_with_eos).to_arrow(), offsets + np.arange(
        len(offsets)
    )


def _extract_grams(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all byte n-grams and per-text offsets. Newlines mark the start and end of a text."""
    start_padding = b"\n" * CONTEXT_BYTES
    raw_texts = texts.cast(pa.binary()).to_pylist()
    normalised = [b" ".join(text.lower().split()) + b"\n" for text in raw_texts]
    lengths = np.array([len(text) for text in normalised])
    stream = start_padding + start_padding.join(normalised) + bytes(8 + CONTEXT_BYTES)

    ends = lengths_to_offsets(lengths + CONTEXT_BYTES)[1:]
    is_valid = np.ones(ends[-1], bool)
    is_valid[concat_ranges(ends - CONTEXT_BYTES, np.full(len(ends), CONTEXT_BYTES))] = (
        False
    )
    grams = np.ndarray(len(is_valid), "<i8", stream, strides=1)[is_valid]
    grams &= (1 << 8 * (CONTEXT_BYTES + 1)) - 1
    return pa.array(grams), lengths_to_offsets(lengths)


def _score_batch(
    batch: pa.RecordBatch,
    common_grams: np.ndarray,
    common_costs: np.ndarray,
    common_tokens: pa.Table,
) -> pa.RecordBatch:
    grams, gram_offsets = _extract_grams(batch["text"])
    encoded = grams.dictionary_encode()
    distinct_grams = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy()
    lookup_indices = np.searchsorted(common_grams, distinct_grams)
    is_common = lookup_indices < len(common_grams)
    is_common[is_common] = (
        common_grams[lookup_indices[is_common]] == distinct_grams[is_common]
    )
    costs = np.zeros(len(distinct_grams))
    costs[is_common] = common_costs[lookup_indices[is_common]]
    rare_gram_indices = np.flatnonzero((~is_common).take(indices))
    rare_gram_offsets = np.searchsorted(rare_gram_indices, gram_offsets)

    tokens, token_offsets = _tokenize(batch["text"])
    gains = common_tokens["gain"].take(pc.index_in(tokens, common_tokens["token"]))
    is_rare_token = gains.is_null().to_numpy()
    n_rare = segment_sums(is_rare_token, token_offsets)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "n_bytes": np.diff(gram_offsets),
            "bits": segment_sums(costs.take(indices), gram_offsets),
            "n_tokens": np.diff(token_offsets),
            "n_common": np.diff(token_offsets) - n_rare,
            "common_gain": segment_sums(gains.fill_null(0.0).to_numpy(), token_offsets),
            "rare": pa.ListArray.from_arrays(
                lengths_to_offsets(n_rare), tokens.filter(is_rare_token)
            ),
            "rare_grams": pa.ListArray.from_arrays(
                rare_gram_offsets, grams.take(rare_gram_indices)
            ),
        }
    )

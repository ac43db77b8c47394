"""A byte-level language model based on logistic context mixing.

Each byte is predicted bit by bit. Five predictors count how often a 0 or a 1 followed their
context (the previous 0 to 4 bytes plus the current byte's preceding bits). A mixer computes a
weighted sum of their log odds, with weights gated on the bit position and the observation counts
of the highest-order contexts. An adaptive probability map (APM) then corrects the mixer's bias.

A prediction depends only on a 5-gram: a byte and the four before it. The corpus is therefore
aggregated into distinct grams, each used once in training and weighted by its count. Predictor
counts are kept in a table that grows with the grams and is joined to them, so contexts never collide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    PackedTexts,
    lengths_to_offsets,
    iter_run_bounds,
    distribute_package,
    sum_over_partitions,
)
from tillbook.llm.corpus import materialise

CONTEXT_BYTES = 4

_NUM_INPUTS = CONTEXT_BYTES + 2
_CONFIDENCE_LEVELS = 8
_NUM_GATES = 8 * _CONFIDENCE_LEVELS**2
_ODDS_LEVELS = 24
_NUM_MAP_CELLS = 256 * _ODDS_LEVELS
_PSEUDO_COUNT = np.float32(0.25)
_INITIAL_WEIGHTS = np.array([*[1 / (CONTEXT_BYTES + 1)] * (CONTEXT_BYTES + 1), 0])
_INITIAL_CURVATURE = 8.0
_MAX_STEP = 0.2
_GRAMS_PER_LEARNER = 500_000
_FIRST_STEP_GRAMS, _GRAMS_PER_STEP = 64, 2048
_BIT_PLACES = np.arange(8)
_BIT_COUNT_COLUMNS = [f"order_{order}" for order in range(CONTEXT_BYTES + 1)]
# Orders below this have at most 65,536 distinct suffixes, regardless of corpus size.
_BROADCAST_ORDERS = 2
# Costs are quantised to multiples of this many bits, so totals do not depend on summation order.
_COST_UNIT = 2.0**-24


@dataclass(frozen=True)
class ContextMixer:
    """A trained model: the gram counts, mixer weights and APM corrections.

    ``common`` holds the frequent grams in ascending order, and their precomputed costs.
    """

    grams: DataFrame
    weights: np.ndarray
    corrections: np.ndarray
    common: Broadcast[tuple[np.ndarray, np.ndarray]]

    def costs(self, query_grams: DataFrame) -> DataFrame:
        """Compute the last byte's cost in ``bits`` for a materialised table of distinct ``gram`` values."""
        query_grams = query_grams.select("gram")
        gram_counts = self.grams.unionByName(query_grams.withColumn("count", F.lit(0)))
        return _compute_gram_costs(
            _join_bit_counts(query_grams, gram_counts), self.weights, self.corrections
        )

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Compute ``costs`` for an array of grams, each packed as a little-endian integer."""
        query_grams = self.grams.sparkSession.createDataFrame(
            pa.table({"gram": np.unique(grams)})
        )
        sorted_grams, costs = _collect_costs(self.costs(query_grams))
        return costs[np.searchsorted(sorted_grams, grams)]


def train_context_mixer(grams: DataFrame, max_common: int) -> ContextMixer:
    """Train on a materialised table of each distinct ``gram`` in the corpus and its ``count``.

    Predictor counts are computed first. The grams are then partitioned and sorted in a
    deterministic pseudo-random order. Each partition trains online, updating its weights and APM
    after every mini-batch, and the weights are merged in proportion to their accumulated curvature.
    Finally, the costs of at most ``max_common`` frequent grams are broadcast. This limit does not
    affect any cost.
    """
    num_grams, total_count = grams.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()
    num_partitions = num_grams // _GRAMS_PER_LEARNER + 1
    features = materialise(_join_bit_counts(grams, grams))

    # Train on grams with the same context together, or one frequent gram would cause overconfidence.
    context = F.col("gram").bitwiseAND((1 << 8 * CONTEXT_BYTES) - 1)
    partitioned = features.repartition(num_partitions, context).sortWithinPartitions(
        F.xxhash64(context), "gram"
    )
    offsets = np.cumsum(
        [
            _NUM_GATES * _NUM_INPUTS**2,
            _NUM_GATES * _NUM_INPUTS,
            _NUM_MAP_CELLS,
            _NUM_MAP_CELLS,
        ]
    )
    stats = sum_over_partitions(partitioned, _train_partition, (offsets[-1],))
    curvature, weighted_deltas, apm_errors, apm_curvature = np.split(
        stats, offsets[:-1]
    )
    weights = _INITIAL_WEIGHTS + _solve_newton_step(
        curvature.reshape(_NUM_GATES, _NUM_INPUTS, _NUM_INPUTS), weighted_deltas
    )
    corrections = apm_errors / (apm_curvature + _INITIAL_CURVATURE)
    params = weights.astype(np.float32), corrections.astype(np.float32)

    common_costs = _collect_costs(
        _compute_gram_costs(
            features.filter(F.col("count") > total_count / max_common), *params
        )
    )
    return ContextMixer(
        grams, *params, grams.sparkSession.sparkContext.broadcast(common_costs)
    )


def _suffix_key(order: int) -> Column:
    """Encode a gram's suffix as an integer: a leading 1, ``order`` context bytes and the last byte."""
    context = F.shiftright("gram", 8 * (CONTEXT_BYTES - order)).bitwiseAND(
        (1 << 8 * order) - 1
    )
    return (context + (1 << 8 * order)) * 256 + F.shiftright("gram", 8 * CONTEXT_BYTES)


def _join_bit_counts(grams: DataFrame, gram_counts: DataFrame) -> DataFrame:
    """Add ``_BIT_COUNT_COLUMNS`` computed from ``gram_counts``, which must cover all of ``grams``."""
    distribute_package(grams.sparkSession)
    suffix_keys = [_suffix_key(order) for order in range(CONTEXT_BYTES + 1)]
    contexts = (
        gram_counts.select(F.explode(F.array(*suffix_keys)).alias("ending"), "count")
        .groupBy("ending")
        .agg(F.sum("count").alias("count"))
        .groupBy(F.shiftright("ending", 8))
        .agg(F.collect_list(F.struct("ending", "count")).alias("followers"))
    )
    bit_counts = materialise(
        contexts.select("followers").mapInArrow(
            _count_context_bits, "ending long, seen binary"
        )
    )

    # Join the highest orders first, while the shuffled rows are still narrow. The shuffle joins
    # have no hot keys: at most 65,536 grams share a three-byte suffix.
    for order in reversed(range(CONTEXT_BYTES + 1)):
        order_counts = bit_counts.filter(F.shiftright("ending", 8 * (order + 1)) == 1)
        order_counts = order_counts.toDF("ending", _BIT_COUNT_COLUMNS[order])
        order_counts = order_counts.hint(
            "broadcast" if order < _BROADCAST_ORDERS else "merge"
        )
        grams = (
            grams.withColumn("ending", suffix_keys[order])
            .join(order_counts, "ending")
            .drop("ending")
        )
    return grams


def _count_context_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each bit of each suffix's last byte, count the 0s and 1s that followed its context."""
    bit_masks = 128 >> _BIT_PLACES
    for batch in batches:
        continuations = batch["followers"]
        for start, end in iter_run_bounds(
            continuations.offsets.to_numpy()[:-1] // _GRAMS_PER_STEP
        ):
            chunk = continuations[start:end].flatten().sort(by="ending")
            suffix_keys, counts = (column.to_numpy() for column in chunk.flatten())
            # Bytes sharing a bit prefix form a contiguous range; the next bit is 0 in its lower half.
            bounds = (suffix_keys[:, None] & -2 * bit_masks)[..., None] + bit_masks[
                :, None
            ] * np.arange(3)
            bit_counts = np.diff(
                lengths_to_offsets(counts)[np.searchsorted(suffix_keys, bounds)]
            ).astype(np.float32)
            packed = PackedTexts(
                bit_counts.view(np.uint8).ravel(),
                np.arange(len(bit_counts) + 1) * bit_counts[0].nbytes,
            )
            yield pa.record_batch({"ending": suffix_keys, "seen": packed.to_arrow()})


def _compute_gram_costs(
    features: DataFrame, weights: np.ndarray, corrections: np.ndarray
) -> DataFrame:
    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mini_batch in _steps(batches):
            prefixes, bits = _bit_path(mini_batch["gram"].to_numpy())
            inputs, gates = _predict_log_odds(mini_batch)
            log_odds = np.einsum("in,ni->n", inputs, weights.take(gates, axis=0))
            log_odds += corrections.take(_map_cells(prefixes, log_odds))
            neg_margins = log_odds * (1 - 2 * bits).astype(np.float32)
            losses = np.maximum(neg_margins, 0) + np.log1p(np.exp(-np.abs(neg_margins)))
            costs = losses.reshape(-1, 8).sum(axis=1, dtype=np.float64) / np.log(2)
            costs = np.round(costs / _COST_UNIT) * _COST_UNIT
            yield pa.record_batch({"gram": mini_batch["gram"], "bits": costs})

    return features.mapInArrow(score_partition, "gram long, bits double")


def _collect_costs(costs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    sorted_costs = costs.toArrow().sort_by("gram")
    return sorted_costs["gram"].to_numpy(), sorted_costs["bits"].to_numpy()


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield mini-batches of grams, starting small because the model changes most early on."""
    num_seen = 0
    for batch in batches:
        while len(batch):
            size = min(_FIRST_STEP_GRAMS + num_seen // 8, _GRAMS_PER_STEP)
            mini_batch = batch[:size]
            batch = batch[size:]
            num_seen = num_seen + size
            yield mini_batch


def _train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Fit each gate's weights with online Newton steps and accumulate errors per APM cell."""
    weight_deltas = np.zeros((_NUM_GATES, _NUM_INPUTS))
    curvature = np.zeros((_NUM_GATES, _NUM_INPUTS, _NUM_INPUTS))
    apm_errors = np.zeros(_NUM_MAP_CELLS)
    apm_curvature = np.zeros(_NUM_MAP_CELLS)
    for mini_batch in _steps(batches):
        sample_weights = np.repeat(mini_batch["count"].to_numpy(), 8).astype(np.float64)
        prefixes, bits = _bit_path(mini_batch["gram"].to_numpy())
        inputs, gates = _predict_log_odds(mini_batch, left_out=bits)
        log_odds = np.einsum(
            "in,ni->n", inputs, (_INITIAL_WEIGHTS + weight_deltas)[gates]
        )
        probs = 0.5 + 0.5 * np.tanh(log_odds / 2)
        error = sample_weights * (bits - probs)
        # Confident mispredictions have near-zero curvature, so apply a floor to avoid overshooting.
        sample_curvature = sample_weights * np.maximum(
            probs * (1 - probs), np.square(bits - probs)
        )

        for row, column in zip(*np.triu_indices(_NUM_INPUTS)):
            products = sample_curvature * inputs[row] * inputs[column]
            curvature[:, row, column] += np.bincount(gates, products, _NUM_GATES)
            curvature[:, column, row] = curvature[:, row, column]
        gradient = np.stack(
            [np.bincount(gates, error * values, _NUM_GATES) for values in inputs], 1
        )
        step = _solve_newton_step(curvature, gradient)
        weight_deltas += step / np.maximum(
            np.abs(step).max(axis=1, keepdims=True) / _MAX_STEP, 1
        )
        cells = _map_cells(prefixes, log_odds)
        apm_errors += np.bincount(cells, error, _NUM_MAP_CELLS)
        apm_curvature += np.bincount(cells, sample_curvature, _NUM_MAP_CELLS)

    weighted_deltas = (
        np.einsum("gij,gj->gi", curvature, weight_deltas)
        + _INITIAL_CURVATURE * weight_deltas
    )
    return np.concatenate(
        [curvature.reshape(-1), weighted_deltas.reshape(-1), apm_errors, apm_curvature]
    )


def _solve_newton_step(curvature: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    damped = curvature + _INITIAL_CURVATURE * np.eye(_NUM_INPUTS)
    return np.linalg.solve(damped, gradient.reshape(_NUM_GATES, _NUM_INPUTS, 1))[..., 0]


def _bit_path(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix (with a leading 1) and value of each bit in each gram's last byte."""
    paths = (grams >> 8 * CONTEXT_BYTES | 256)[:, None] >> 7 - _BIT_PLACES
    return (paths >> 1).reshape(-1), (paths & 1).reshape(-1)


def _predict_log_odds(
    grams: pa.RecordBatch, left_out: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bit's mixer inputs (the predictors' log odds of a 1, then a bias) and gate index.

    Training passes the target bits as ``left_out``, so leave-one-out counts simulate unseen text.
    """
    inputs = np.ones((_NUM_INPUTS, 8 * len(grams)), np.float32)
    context_counts = []
    for order, name in enumerate(_BIT_COUNT_COLUMNS):
        zeros, ones = PackedTexts.of(grams[name]).data.view(np.float32).reshape(-1, 2).T
        if left_out is not None:
            zeros = zeros - (1 - left_out)
            ones = ones - left_out
        inputs[order] = np.log((ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT))
        context_counts.append(zeros + ones)

    gates = np.tile(_BIT_PLACES, len(grams))
    for counts in context_counts[-2:]:
        level = np.minimum(np.log(1 + 2 * counts), _CONFIDENCE_LEVELS - 1)
        gates = gates * _CONFIDENCE_LEVELS + level.astype(np.int64)
    return inputs, gates


def _map_cells(prefixes: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    level = np.clip(log_odds + _ODDS_LEVELS / 2, 0, _ODDS_LEVELS - 1)
    return prefixes * _ODDS_LEVELS + level.astype(np.int64)

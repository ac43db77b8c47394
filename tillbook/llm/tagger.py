"""A character-level bidirectional LSTM with CRF transitions (Huang, Xu and Yu, 2015), in NumPy.

Texts are encoded as one symbol per character, and tag 0 marks characters outside any span. Arrays
are batch-last and stack both directions, so each time step is a few large vectorised operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillbook.llm.batches import PackedTexts, lengths_to_offsets, concat_ranges

VOCAB_SIZE = 129
PADDING = ord("\n")
WINDOW, MARGIN = 256, 24

_EMBEDDING, _HIDDEN = 8, 12
_INFERENCE_BATCH_SIZE = 512
_BLOCK_SIZE = 8
_TRAIN_BATCH_SIZE = 48
_LEARNING_RATE = 0.03


class _LSTMStep(NamedTuple):
    """Inputs, gates (input, forget, output, candidate) and states of one bidirectional step."""

    inputs: np.ndarray
    gates: np.ndarray
    old_cell: np.ndarray
    squashed: np.ndarray
    hidden: np.ndarray


class Tagger(NamedTuple):
    """BiLSTM-CRF parameters. ``transitions[a, b]`` scores tag ``b`` following tag ``a``."""

    embedding: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def tag(self, texts: PackedTexts) -> np.ndarray:
        """Predict a tag for every symbol in texts of any length.

        The LSTM runs on overlapping windows, and each character takes its emission scores from the
        window in which it has a margin on both sides. Viterbi decoding then runs over the combined
        scores, so a span can cross any number of windows.
        """
        stride = WINDOW - 2 * MARGIN
        # Pad each text by at least one margin so its windows never include a neighbouring text.
        window_offsets = lengths_to_offsets(-(-(texts.lengths + MARGIN) // stride))
        positions = concat_ranges(window_offsets[:-1] * stride, texts.lengths)
        padded = np.full(window_offsets[-1] * stride + 2 * MARGIN, PADDING, np.uint8)
        padded[MARGIN + positions] = texts.data
        windows = sliding_window_view(padded, WINDOW)[::stride].copy()
        windows[window_offsets[1:] - 1, -MARGIN:] = PADDING

        batches = np.array_split(windows, -(-len(windows) // _INFERENCE_BATCH_SIZE))
        scores = [
            self._scores(self._steps(batch), batch.shape)[MARGIN:-MARGIN]
            for batch in batches
        ]
        candidates = np.flatnonzero(
            _may_be_in_span(scores, self.transitions)[positions // _BLOCK_SIZE]
        )

        window_idx, char_idx = np.divmod(positions[candidates], stride)
        batch_offsets = lengths_to_offsets([len(batch) for batch in batches])
        candidate_scores = []
        for start, end, batch_scores in zip(batch_offsets, batch_offsets[1:], scores):
            in_batch = (start <= window_idx) & (window_idx < end)
            candidate_scores.append(
                batch_scores[char_idx[in_batch], :, window_idx[in_batch] - start]
            )
        starts = np.flatnonzero(np.diff(positions[candidates], prepend=-2) > 1)
        offsets = np.append(starts, len(candidates))
        tags = np.zeros(len(positions), np.uint8)
        tags[candidates] = viterbi(
            np.concatenate(candidate_scores), offsets, self.transitions
        )
        return tags

    def gradient(self, symbols: np.ndarray, tags: np.ndarray) -> tuple[float, Tagger]:
        """Compute the loss and its gradient for a batch of tagged sequences.

        The loss sums the negative log likelihood with and without transitions. The second term
        makes the emission scores decisive on their own, so plain text can skip decoding.
        """
        steps = list(self._steps(symbols))
        scores = self._scores(steps, symbols.shape)
        loss, d_scores, d_transitions = _crf_loss_and_gradients(
            scores, tags.T, self.transitions
        )
        local_loss, d_local, _ = _crf_loss_and_gradients(
            scores, tags.T, np.zeros_like(self.transitions)
        )
        loss = loss + local_loss
        d_scores = d_scores + d_local
        d_stacked = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_lstm_outputs = self.output.mT @ d_stacked

        d_recurrent = np.zeros_like(self.recurrent)
        d_embedded = []
        d_hidden = d_cell = 0
        for step, d_lstm_output in zip(reversed(steps), d_lstm_outputs[::-1]):
            input_gate, forget_gate, output_gate, candidate = _split_gates(step.gates)
            d_hidden = d_hidden + d_lstm_output
            d_cell = d_cell + d_hidden * output_gate * (1 - step.squashed**2)
            d_gates = [
                d_cell * candidate,
                d_cell * step.old_cell,
                d_hidden * step.squashed,
            ]
            d_gates = np.concatenate(
                [*d_gates, d_cell * input_gate * (1 - candidate**2)], axis=1
            )
            sigmoids = step.gates[:, : 3 * _HIDDEN]
            d_gates[:, : 3 * _HIDDEN] *= 2 * sigmoids * (1 - sigmoids)
            d_recurrent += d_gates @ step.inputs.mT
            d_inputs = self.recurrent.mT @ d_gates
            d_embedded.append(d_inputs[:, :_EMBEDDING])
            d_hidden = d_inputs[:, _EMBEDDING:-1]
            d_cell = d_cell * forget_gate

        symbol_ids = _stack_bidirectional(symbols).reshape(-1)
        d_features = np.moveaxis(np.stack(d_embedded[::-1]), 2, 0).reshape(
            _EMBEDDING, -1
        )
        d_embedding = np.stack(
            [np.bincount(symbol_ids, grad, VOCAB_SIZE) for grad in d_features]
        )
        d_output = (d_stacked @ np.stack([step.hidden for step in steps]).mT).sum(
            axis=0
        )
        return loss, Tagger(
            d_embedding, d_recurrent, d_output, d_scores.sum(axis=(0, 2)), d_transitions
        )

    def _steps(self, symbols: np.ndarray) -> Iterator[_LSTMStep]:
        hidden = cell = np.zeros((2, _HIDDEN, len(symbols)), self.recurrent.dtype)
        for ids in _stack_bidirectional(symbols):
            inputs = np.empty((2, _EMBEDDING + _HIDDEN + 1, len(symbols)), hidden.dtype)
            inputs[:, :_EMBEDDING] = self.embedding.take(
                ids, axis=1, mode="clip"
            ).swapaxes(0, 1)
            inputs[:, _EMBEDDING:-1], inputs[:, -1] = hidden, 1
            gates = self.recurrent @ inputs
            # A sigmoid is a scaled and shifted tanh, so one call activates all gates.
            np.tanh(gates, out=gates)
            gates[:, : 3 * _HIDDEN] *= 0.5
            gates[:, : 3 * _HIDDEN] += 0.5
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            old_cell, cell = cell, forget_gate * cell
            cell += input_gate * candidate
            cell_tanh = np.tanh(cell)
            hidden = output_gate * cell_tanh
            yield _LSTMStep(inputs, gates, old_cell, cell_tanh, hidden)

    def _scores(self, steps: Iterator[_LSTMStep], shape: tuple[int, int]) -> np.ndarray:
        """Compute emission scores, indexed by time step, tag and sequence."""
        scores = np.empty((shape[1], len(self.bias), shape[0]), self.bias.dtype)
        scores[:] = self.bias[:, None]
        for t, step in enumerate(steps):
            forward, backward = self.output @ step.hidden
            scores[t] += forward
            scores[-1 - t] += backward
        return scores


def init_tagger(num_tags: int, rng: np.random.Generator) -> Tagger:
    """Initialise a tagger with random weights and a positive forget gate bias."""
    fan_in = _EMBEDDING + _HIDDEN + 1
    recurrent = rng.normal(0, 0.5 / np.sqrt(fan_in), (2, 4 * _HIDDEN, fan_in))
    recurrent[:, _HIDDEN : 2 * _HIDDEN, -1] = 0.75
    params = (
        rng.normal(0, 0.3, (_EMBEDDING, VOCAB_SIZE)),
        recurrent,
        rng.normal(0, 0.3, (2, num_tags, _HIDDEN)),
        np.zeros(num_tags),
        np.zeros((num_tags, num_tags)),
    )
    return Tagger(*(param.astype(np.float32) for param in params))


def fit_tagger(
    symbols: np.ndarray, tags: np.ndarray, num_tags: int, num_steps: int
) -> Tagger:
    """Fit a tagger to tagged sequences by maximum likelihood, using Adam and a fixed seed."""
    rng = np.random.default_rng(0)
    tagger = init_tagger(num_tags, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in tagger] for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch_indices = rng.integers(len(symbols), size=_TRAIN_BATCH_SIZE)
        _, grads = tagger.gradient(symbols[batch_indices], tags[batch_indices])
        decay = min(1, 2.05 - 2 * step / num_steps)
        step_size = _LEARNING_RATE * decay * (1 - 0.95**step) ** 0.5 / (1 - 0.9**step)
        for param, grad, m, v in zip(tagger, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.05 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-6)
    return tagger


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode each segment ``scores[offsets[i]:offsets[i + 1]]``, assuming tag 0 on either side."""
    order = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[order]
    lengths = np.diff(offsets)[order]
    active_counts = np.searchsorted(
        -lengths, -np.arange(lengths.max(initial=0))
    ).tolist()

    path_scores = np.full((len(starts), len(transitions)), -np.inf)
    path_scores[:, 0] = 0
    backpointers = np.empty(scores.shape, np.uint8)
    for t, count in enumerate(active_counts):
        candidate_scores = path_scores[:count, None, :] + transitions.T
        backpointers[starts[:count] + t] = candidate_scores.argmax(axis=2)
        path_scores[:count] = candidate_scores.max(axis=2) + scores[starts[:count] + t]

    tags = np.empty(len(scores), np.uint8)
    current = (path_scores + transitions[:, 0]).argmax(axis=1)
    for t, count in reversed(list(enumerate(active_counts))):
        tags[starts[:count] + t] = current[:count]
        current[:count] = backpointers[starts[:count] + t, current[:count]]
    return tags


def _may_be_in_span(scores: list[np.ndarray], transitions: np.ndarray) -> np.ndarray:
    """Return a mask over character blocks, False where the best path is guaranteed to be all tag 0.

    A span on the best path must gain at least its entry and exit transition costs. It can therefore
    only overlap a block in some segment whose upper bound on the total gain covers those costs.
    """
    max_in_span = transitions[1:, 1:].max(axis=0)
    min_cost = (
        transitions[0, 0]
        - (transitions[0, 1:] - max_in_span).max()
        - transitions[1:, 0].max()
    )
    net_gains, max_gains = [], []
    for batch in scores:
        gains = (
            (batch[:, 1:] + max_in_span[:, None]).max(axis=1)
            - batch[:, 0]
            - transitions[0, 0]
        )
        gains = gains.reshape(-1, _BLOCK_SIZE, batch.shape[2])
        net_gains.append(gains.sum(axis=1).T.ravel())
        max_gains.append(gains.clip(0).sum(axis=1).T.ravel())

    net_gain = np.concatenate(net_gains)
    max_gain = np.concatenate(max_gains)
    upper_bound = max_gain.astype(np.float64)
    for order in (slice(None), slice(None, None, -1)):
        cum_gain = np.cumsum(net_gain[order], dtype=np.float64)
        upper_bound[order][1:] += (
            cum_gain - np.minimum.accumulate(cum_gain - max_gain[order])
        )[:-1]
    return upper_bound >= min_cost


def _stack_bidirectional(symbols: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.stack([symbols.T, symbols.T[::-1]], axis=1))


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(2, 4, _HIDDEN, -1).swapaxes(0, 1)


def _crf_loss_and_gradients(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its score and transition gradients by scaled forward-backward."""
    shifted = (scores - scores.max(axis=1, keepdims=True)).astype(np.float64)
    exp_scores = np.exp(shifted)
    exp_transitions = np.exp(transitions.astype(np.float64))
    forward = np.empty_like(exp_scores)
    scales = np.empty_like(exp_scores[:, :1])
    for t in range(len(exp_scores)):
        unscaled = exp_scores[t] * (exp_transitions.T @ forward[t - 1] if t else 1)
        scales[t] = unscaled.sum(axis=0)
        forward[t] = unscaled / scales[t]
    backward = np.ones_like(exp_scores)
    exp_scores = exp_scores / scales
    for t in range(len(exp_scores) - 1, 0, -1):
        backward[t - 1] = exp_transitions @ (exp_scores[t] * backward[t])

    one_hot = np.eye(len(exp_transitions))[tags].swapaxes(1, 2)
    observed = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected = exp_transitions * (forward[:-1] @ (exp_scores * backward)[1:].mT).sum(
        axis=0
    )
    loss = (
        np.log(scales).sum()
        - (one_hot * shifted).sum()
        - (observed * transitions).sum()
    )
    return (
        loss,
        (forward * backward - one_hot).astype(scores.dtype),
        expected - observed,
    )

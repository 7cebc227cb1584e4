"""A small GRU language model (Cho et al., 2014) with a class-factored softmax (Goodman, 2001).

A text is a sequence of symbols terminated by ``END_SYMBOL``. Sequences are packed into parallel lanes (the batch
dimension), and a lane's hidden state is reset after each ``END_SYMBOL``. Arrays have shape (step, feature, lane).

The highest symbol ids may each represent a bucket of words. Their tokens pack two extra features above the symbol bits:
a word-ending class and a hash of the whole word. Each feature adds an input embedding and a softmax level.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched, pairwise
from operator import iadd
from typing import NamedTuple

import numpy as np

from stakeline.llm.texts import lengths_to_offsets, lengths_to_parent_indices

END_SYMBOL = 0
WINDOW = 16
MAX_LANES = 512

SYMBOL_BITS, ENDING_BITS, HASH_BITS = 16, 5, 11
# Number of hash classes in the softmax. A hash's low bits determine its class.
HASH_CLASSES = 16

_MOMENTUM, _MEMORY = 0.9, 0.99
# Softmax is fastest on blocks large enough to amortize call overhead but small enough to fit in the CPU cache.
_WINDOWS_PER_OUTPUT = 8
_SOFTMAX_CELLS = 1 << 15
_SAFE_EXPONENT = 60


class _ParameterViews(NamedTuple):
    """Views into the flat parameter vector. The last column of ``feed`` and of each output layer is the bias."""

    embedding: np.ndarray
    feed: np.ndarray
    recur: np.ndarray
    classes: np.ndarray
    members: np.ndarray
    ending_embedding: np.ndarray
    hash_embedding: np.ndarray
    endings: np.ndarray
    hash_classes: np.ndarray


class _ForwardCache(NamedTuple):
    """Activations from a window's forward pass, cached for the backward pass."""

    fed: np.ndarray
    before: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    states: np.ndarray


@dataclass(frozen=True)
class GRUNetwork:
    """A GRU that models ``P(symbol) = P(class) * P(symbol | class)``, where classes are contiguous symbol ranges.

    For bucket symbols, this is multiplied by the probabilities of the ending and of the hash class. Their logits are
    added to ``priors``, which holds ``log P(ending | bucket)`` and ``log P(hash class | bucket, ending)``.
    """

    class_bounds: np.ndarray
    hidden: int
    parameters: np.ndarray
    priors: tuple[np.ndarray, np.ndarray]

    @staticmethod
    def start(
        counts: np.ndarray, hidden: int, seed: int, masses: np.ndarray | None = None
    ) -> GRUNetwork:
        """Initialize a network to predict the unigram distribution. Frequent symbols are put in smaller classes.

        If buckets are used, ``masses`` holds a positive weight for each (bucket, ending, hash class).
        """
        masses = (
            np.ones((0, 1 << ENDING_BITS, HASH_CLASSES)) if masses is None else masses
        )
        priors = tuple(
            np.log(mass / mass.sum(-1, keepdims=True), dtype=np.float32)
            for mass in (masses.sum(2), masses)
        )
        smoothed = counts + 0.5
        cumulative = np.concatenate([[0], np.cumsum(np.sqrt(smoothed))])
        bounds = np.unique(
            np.searchsorted(
                cumulative,
                np.linspace(0, cumulative[-1], int(np.sqrt(len(counts))) + 1),
            )
        )
        num_params = sum(
            rows * columns
            for rows, columns in _get_parameter_shapes(bounds, hidden, len(masses) > 0)
        )
        flat_params = (
            np.random.default_rng(seed).normal(0, 0.1, num_params).astype(np.float32)
        )
        network = GRUNetwork(bounds, hidden, flat_params, priors)
        params = network._parts(network.parameters)
        class_counts = np.add.reduceat(smoothed, bounds[:-1])
        for param in params[_ParameterViews._fields.index("classes") :]:
            param[:] = 0
        params.classes[:, -1] = np.log(class_counts / class_counts.sum())
        params.members[:, -1] = np.log(
            smoothed / np.repeat(class_counts, np.diff(bounds))
        )
        # Spread the update gate biases so that units start with timescales from one symbol to a few dozen.
        params.feed[hidden : 2 * hidden, -1] = np.linspace(-1, 3, hidden)
        return network

    def trained(self, symbols: np.ndarray, updates: int, rate: float) -> GRUNetwork:
        """Return a copy trained for one epoch of truncated backpropagation, in at most ``updates`` Adam steps."""
        num_lanes = -(-len(symbols) // (WINDOW * updates))
        targets = np.resize(symbols, (num_lanes, -(-len(symbols) // num_lanes)))
        inputs, targets = np.roll(targets, 1).T, targets.T
        network = replace(self, parameters=self.parameters.copy())
        state = np.zeros((self.hidden, num_lanes), self.parameters.dtype)
        first_moment = np.zeros_like(self.parameters)
        second_moment = np.zeros_like(self.parameters)
        for update, step in enumerate(range(0, len(inputs), WINDOW), 1):
            gradient, state = network.gradient(
                inputs[step : step + WINDOW], targets[step : step + WINDOW], state
            )
            # Both moments are stored as unnormalized decaying sums; their scales are folded into the constants below.
            first_moment *= _MOMENTUM
            first_moment += gradient
            second_moment *= _MEMORY
            second_moment += np.square(gradient, out=gradient)
            rms_scale = (1 - _MEMORY) ** -0.5
            step_size = (
                rate
                * rms_scale
                * (1 - _MOMENTUM)
                * (1 - _MEMORY**update) ** 0.5
                / (1 - _MOMENTUM**update)
            )
            # Gradients are summed over symbols, so an epsilon of 1 (scaled) damps updates for symbols seen only once.
            delta = np.sqrt(second_moment, out=gradient)
            delta += rms_scale
            np.divide(first_moment, delta, out=delta)
            delta *= step_size
            np.subtract(network.parameters, delta, out=network.parameters)
        return network

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each sequence's log-likelihood (natural log), carrying the hidden state across windows."""
        inputs, targets, seq_ids = _pack_sequences(symbols, lengths)
        params = self._parts(self.parameters)
        totals = np.zeros(len(lengths))
        state = np.zeros((self.hidden, inputs.shape[1]), self.parameters.dtype)
        window_size = WINDOW * MAX_LANES // inputs.shape[1]
        for window_starts in batched(
            range(0, len(inputs), window_size), _WINDOWS_PER_OUTPUT
        ):
            chunk = slice(window_starts[0], window_starts[-1] + window_size)
            states = []
            for step in window_starts:
                window_states = _forward(
                    params, inputs[step : step + window_size], state
                ).states
                state = window_states[-1]
                states.append(_flatten_with_bias(window_states))
            non_padding = np.flatnonzero(seq_ids[chunk] >= 0)
            order = non_padding[
                np.argsort(
                    targets[chunk].ravel()[non_padding].astype(np.uint16), kind="stable"
                )
            ]
            log_probs, _ = self._output(
                params,
                np.concatenate(states).take(order, axis=0),
                targets[chunk].ravel()[order],
            )
            totals += np.bincount(
                seq_ids[chunk].ravel()[order], log_probs, len(lengths)
            )
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a window's negative log-likelihood gradient, with ``state`` held constant, and its final state."""
        params = self._parts(self.parameters)
        gradient = np.zeros_like(self.parameters)
        cache = _forward(params, inputs, state)
        grads = self._parts(gradient)
        order = np.argsort(targets.ravel().astype(np.uint16), kind="stable")
        _, d_states = self._output(
            params,
            _flatten_with_bias(cache.states).take(order, axis=0),
            targets.ravel()[order],
            grads,
        )
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        d_states = d_states.take(inverse_order, axis=0)[:, :-1].reshape(
            *targets.shape, self.hidden
        )
        _backward(params, inputs, cache, d_states.transpose(0, 2, 1), grads)
        return gradient, cache.states[-1]

    def _output(
        self,
        params: _ParameterViews,
        states: np.ndarray,
        tokens: np.ndarray,
        grads: _ParameterViews | None = None,
    ) -> tuple[np.ndarray, np.ndarray | int]:
        """Return log-probabilities of tokens sorted by symbol, plus state gradients if given ``grads`` to fill."""
        targets, endings, hashes = unpack_tokens(tokens)
        classes = lengths_to_parent_indices(
            np.diff(np.searchsorted(targets, self.class_bounds))
        )
        log_probs, d_states = _softmax(
            params.classes, states, classes, grads and grads.classes
        )
        level_log_probs, level_d_states = _softmax(
            params.members, states, targets, grads and grads.members, self.class_bounds
        )
        log_probs += level_log_probs
        d_states += level_d_states

        first_bucket = self.class_bounds[-1] - len(self.priors[0])
        rows = slice(np.searchsorted(targets, first_bucket), None)
        if len(buckets := targets[rows] - first_bucket):
            hash_priors = self.priors[1].reshape(-1, HASH_CLASSES)
            prior_rows = buckets << ENDING_BITS | endings[rows]
            levels = {
                "endings": (endings[rows], self.priors[0].take(buckets, axis=0)),
                "hash_classes": (
                    hashes[rows] & HASH_CLASSES - 1,
                    hash_priors.take(prior_rows, axis=0),
                ),
            }
            for name, (labels, prior) in levels.items():
                d_weights = grads and getattr(grads, name)
                level_log_probs, level_d_states = _softmax(
                    getattr(params, name), states[rows], labels, d_weights, prior=prior
                )
                log_probs[rows] += level_log_probs
                if grads:
                    d_states[rows] += level_d_states
        return log_probs, d_states

    def _parts(self, flat: np.ndarray) -> _ParameterViews:
        shapes = _get_parameter_shapes(
            self.class_bounds, self.hidden, len(self.priors[0]) > 0
        )
        chunks = np.split(
            flat, np.cumsum([rows * columns for rows, columns in shapes[:-1]])
        )
        return _ParameterViews(
            *(chunk.reshape(shape) for chunk, shape in zip(chunks, shapes, strict=True))
        )


def pack_tokens(
    symbols: np.ndarray, endings: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    return (
        symbols | endings << SYMBOL_BITS | hashes << SYMBOL_BITS + ENDING_BITS
    ).astype(np.uint32)


def unpack_tokens(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack tokens into symbols, endings and hashes. Endings and hashes are 0 for non-bucket symbols."""
    packed = tokens.astype(np.int64)
    features = packed >> SYMBOL_BITS
    return (
        packed & (1 << SYMBOL_BITS) - 1,
        features & (1 << ENDING_BITS) - 1,
        features >> ENDING_BITS,
    )


def _get_embedding_lookups(
    params: _ParameterViews, tokens: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each non-empty embedding table paired with the tokens' row indices in it."""
    tables = (params.embedding, params.ending_embedding, params.hash_embedding)
    return [
        (table, indices)
        for table, indices in zip(tables, unpack_tokens(tokens), strict=True)
        if len(table)
    ]


def _get_parameter_shapes(
    class_bounds: np.ndarray, hidden: int, has_buckets: bool
) -> list[tuple[int, int]]:
    n_symbols = class_bounds[-1]
    n_classes = len(class_bounds) - 1
    fan_in = hidden + 1
    base_shapes = [
        (n_symbols, hidden),
        (3 * hidden, fan_in),
        (3 * hidden, hidden),
        (n_classes, fan_in),
        (n_symbols, fan_in),
    ]
    bucket_shapes = [
        (1 << ENDING_BITS, hidden),
        (1 << HASH_BITS, hidden),
        (1 << ENDING_BITS, fan_in),
        (HASH_CLASSES, fan_in),
    ]
    return base_shapes + [
        (rows * has_buckets, columns) for rows, columns in bucket_shapes
    ]


def _pack_sequences(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack sequences, longest first, into the shortest lane. Return inputs, targets and sequence ids (-1 = padding)."""
    lane_heap = [
        (0, lane) for lane in range(min(MAX_LANES, len(symbols) // lengths.max()))
    ]
    start_steps = np.empty_like(lengths)
    lane_ids = np.empty_like(lengths)
    for seq_id in np.argsort(-lengths):
        start_steps[seq_id], lane_ids[seq_id] = lane_length, lane = lane_heap[0]
        heapq.heapreplace(lane_heap, (lane_length + int(lengths[seq_id]), lane))
    packed = np.full((max(lane_heap)[0] + 1, len(lane_heap)), END_SYMBOL, symbols.dtype)
    seq_ids = np.full(packed[1:].shape, -1, np.int32)
    for seq_id, (start, stop) in enumerate(pairwise(lengths_to_offsets(lengths))):
        index = (
            slice(start_steps[seq_id], start_steps[seq_id] + lengths[seq_id]),
            lane_ids[seq_id],
        )
        packed[1:][index], seq_ids[index] = symbols[start:stop], seq_id
    return packed[:-1], packed[1:], seq_ids


def _flatten_with_bias(states: np.ndarray) -> np.ndarray:
    """Flatten states to one row per step and lane, appending a 1 for the bias."""
    num_steps, hidden, num_lanes = states.shape
    rows = np.ones((num_steps, num_lanes, hidden + 1), states.dtype)
    rows[..., :-1] = states.transpose(0, 2, 1)
    return rows.reshape(-1, hidden + 1)


def _forward(
    params: _ParameterViews, inputs: np.ndarray, state: np.ndarray
) -> _ForwardCache:
    hidden, num_lanes = state.shape
    embedded = np.ones((*inputs.shape, hidden + 1), state.dtype)
    embedded[..., :-1] = reduce(
        iadd,
        (
            table.take(indices, axis=0)
            for table, indices in _get_embedding_lookups(params, inputs)
        ),
    )
    gates = (params.feed @ embedded.transpose(0, 2, 1)).reshape(
        len(inputs), 3, hidden, num_lanes
    )
    prev_states, candidate_proj, states = np.empty(
        (3, len(inputs), hidden, num_lanes), state.dtype
    )
    state_mask = (inputs != END_SYMBOL).astype(state.dtype)
    for step, (reset_gate, update_gate, candidate) in enumerate(gates):
        state = np.multiply(state, state_mask[step], out=prev_states[step])
        hidden_proj = (params.recur @ state).reshape(3, hidden, num_lanes)
        sigmoid_gates = gates[step, :2]
        sigmoid_gates += hidden_proj[:2]
        # (1 + tanh(x)) / 2 equals sigmoid(2x) and is faster to compute.
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates += 1
        sigmoid_gates *= 0.5
        candidate_proj[step] = hidden_proj[2]
        candidate += reset_gate * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        state = np.add(candidate, update_gate * (state - candidate), out=states[step])
    return _ForwardCache(embedded, prev_states, candidate_proj, gates, states)


def _backward(
    params: _ParameterViews,
    inputs: np.ndarray,
    cache: _ForwardCache,
    d_states: np.ndarray,
    grads: _ParameterViews,
) -> None:
    """Backpropagate the per-step state gradients, writing the embedding and gate gradients to ``grads``."""
    num_steps, hidden, num_lanes = d_states.shape
    state_mask = (inputs != END_SYMBOL).astype(d_states.dtype)
    d_carry = np.zeros((hidden, num_lanes), d_states.dtype)
    d_gates = np.empty((3, hidden, num_lanes), d_states.dtype)
    d_inputs = np.empty((hidden, num_steps, num_lanes))
    d_gates_flat = d_gates.reshape(3 * hidden, num_lanes)
    for step in reversed(range(num_steps)):
        reset_gate, update_gate, candidate = cache.gates[step]
        d_state = d_states[step] + d_carry
        d_candidate = d_state * (1 - update_gate)
        np.multiply(d_candidate, 1 - candidate * candidate, out=d_gates[2])
        np.multiply(
            d_candidate * update_gate,
            2 * (cache.before[step] - candidate),
            out=d_gates[1],
        )
        d_candidate_proj = d_gates[2] * reset_gate
        np.multiply(
            d_candidate_proj * cache.recalled[step],
            2 * (1 - reset_gate),
            out=d_gates[0],
        )
        grads.feed[:] += d_gates_flat @ cache.fed[step]
        d_inputs[:, step] = params.feed[:, :-1].T @ d_gates_flat
        d_gates[2] = d_candidate_proj
        grads.recur[:] += d_gates_flat @ cache.before[step].T
        d_carry = (d_state - d_candidate + params.recur.T @ d_gates_flat) * state_mask[
            step
        ]
    for table, indices in _get_embedding_lookups(grads, inputs.ravel()):
        table.T[:] = np.array(
            [np.bincount(indices, d_unit.ravel(), len(table)) for d_unit in d_inputs],
            table.dtype,
        )


def _softmax(
    weights: np.ndarray,
    states: np.ndarray,
    labels: np.ndarray,
    d_weights: np.ndarray | None,
    bounds: np.ndarray | None = None,
    prior: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray | int]:
    """Return the log-probability of each row's label, plus state gradients if given ``d_weights`` to accumulate into.

    With ``bounds``, labels must be sorted, and each is normalized only over its own range of the weights.
    """
    segments = [(0, len(labels), 0, len(weights))]
    if bounds is not None:
        ranges = zip(
            pairwise(np.searchsorted(labels, bounds).tolist()),
            pairwise(bounds.tolist()),
            strict=True,
        )
        segments = [(*row_range, *col_range) for row_range, col_range in ranges]
    blocks = [
        (row_start, min(row_start + block_rows, stop), col_start, col_end)
        for start, stop, col_start, col_end in segments
        for block_rows in [1 + _SOFTMAX_CELLS // (col_end - col_start)]
        for row_start in range(start, stop, block_rows)
    ]
    row_starts, row_ends, col_starts, col_ends = np.array(blocks).T
    widths, offsets = (
        np.repeat(values, row_ends - row_starts)
        for values in (
            col_ends - col_starts,
            row_starts * (col_ends - col_starts) + col_starts,
        )
    )
    label_indices = np.arange(len(labels)) * widths + labels - offsets

    weights_t = weights.T.copy()
    ones = np.ones(len(weights), states.dtype)
    # States lie in [-1, 1], so each logit is bounded by the L1 norm of its weights.
    may_overflow = np.abs(weights_t).sum(axis=0).max() > _SAFE_EXPONENT
    (label_logits, exp_sums), d_states = np.empty(
        (2, len(labels)), states.dtype
    ), np.empty_like(states)
    for row_start, row_end, col_start, col_end in blocks:
        block_states = states[row_start:row_end]
        block_label_indices = label_indices[row_start:row_end]
        scores = block_states @ weights_t[:, col_start:col_end]
        if prior is not None:
            scores += prior[row_start:row_end]
        if may_overflow:
            scores -= scores.max(axis=1, keepdims=True)
        label_logits[row_start:row_end] = scores.take(block_label_indices)
        exp_sum = np.matmul(
            np.exp(scores, out=scores),
            ones[col_start:col_end],
            out=exp_sums[row_start:row_end],
        )
        if d_weights is not None:
            scores.ravel()[block_label_indices] -= exp_sum
            d_weights[col_start:col_end] += scores.T @ (block_states / exp_sum[:, None])
            np.matmul(
                scores, weights[col_start:col_end], out=d_states[row_start:row_end]
            )
    return label_logits - np.log(exp_sums), (
        0 if d_weights is None else np.divide(d_states, exp_sums[:, None], out=d_states)
    )

"""A small GRU language model (Cho et al., 2014) with a class-factored softmax.

Token IDs are ordered by descending frequency and binned into classes of equal total square-root
frequency. A token's probability is P(class) * P(token | class), which needs about a hundred logits
instead of one per vocabulary entry. Hidden states have one column per sequence in the batch.
Units and gates use the softsign activation, x / (1 + |x|), which costs a third as much as tanh.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, pairwise
from math import log, prod
from typing import NamedTuple

import numpy as np

from waybill.llm.exponentials import LIMIT, close_exp, select_exp_function, rough_exp
from waybill.llm.texts import lengths_to_offsets, run_indices, run_sums

_SCORED_TOKENS_PER_WINDOW = 16_000

# Tokens per batch of the softmax over classes, sized to fit in the CPU cache.
_SOFTMAX_BATCH_SIZE = 1040

# Pad rows to avoid the cache conflicts caused by a power-of-two stride.
_SPARE_COLUMNS = 16


class Layers(NamedTuple):
    """Per-layer views of a flat vector of weights or gradients."""

    embedding: np.ndarray
    input: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray


class _Step(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    lead: np.ndarray
    after: np.ndarray
    gate_scales: np.ndarray
    proposal_scales: np.ndarray


class _Softmax(NamedTuple):
    """A softmax over ``rows`` of the output layer for ``columns`` of the hidden states. ``chosen``
    indexes each column's target in the flattened ``logits``; ``odds / totals`` are probabilities.
    """

    rows: slice
    columns: slice
    chosen: np.ndarray
    logits: np.ndarray
    odds: np.ndarray
    totals: np.ndarray


def _append_bias_column(matrix: np.ndarray) -> np.ndarray:
    """Append a column of ones for the bias term."""
    return np.hstack([matrix, np.ones_like(matrix[:, :1])])


def _apply_softsign(values: np.ndarray, amplitude: float) -> np.ndarray:
    """Apply softsign scaled by ``amplitude`` in place, and return the elementwise scale factors.

    The derivative is the squared scale factor divided by ``amplitude``.
    """
    scales = np.abs(values)
    scales += 1
    values *= np.divide(amplitude, scales, out=scales)
    return scales


class GruModel:
    """A next-token prediction model; ``end`` is the token that terminates every document.

    ``counts`` holds the positive token frequencies in descending order. The untrained model
    predicts exactly this unigram distribution.
    """

    def __init__(
        self, counts: np.ndarray, end: int, hidden: int, classes: int, seed: int
    ) -> None:
        self.end = end
        self.hidden = hidden
        self.n_symbols = len(counts)
        sqrt_counts = np.sqrt(counts)
        bins = (
            (np.cumsum(sqrt_counts) - sqrt_counts) * classes / sqrt_counts.sum()
        ).astype(np.int64)
        _, class_starts, class_ids = np.unique(
            bins, return_index=True, return_inverse=True
        )
        self._class_bounds = np.append(class_starts, len(counts)).tolist()
        self._class_of = class_ids.astype(np.uint16)
        # The output matrix has one row per token, then one per class. The last column of both the
        # input and output matrices is the bias.
        self._shapes = Layers(
            embedding=(len(counts), hidden),
            input=(3 * hidden, hidden + 1),
            recurrent=(3 * hidden, hidden),
            output=(len(counts) + len(class_starts), hidden + 1),
        )
        self.weights = np.zeros(sum(map(prod, self._shapes)), np.float32)
        layers = self.layers(self.weights)
        rng = np.random.default_rng(seed)
        for matrix in (layers.embedding, layers.input[:, :-1], layers.recurrent):
            matrix[:] = rng.normal(0, 0.5 / hidden**0.5, matrix.shape)
        # Initialize the update gate biases for memory timescales of one to about six words.
        layers.input[hidden : 2 * hidden, -1] = np.linspace(-2, 2, hidden)
        frequencies = (
            np.append(counts, np.add.reduceat(counts, class_starts)) / counts.sum()
        )
        layers.output[:, -1] = np.log(frequencies)

    def layers(self, flat: np.ndarray) -> Layers:
        """Split a flat vector into views shaped like the model's matrices."""
        bounds = pairwise(accumulate(map(prod, self._shapes), initial=0))
        parts = (flat[start:end] for start, end in bounds)
        return Layers(*map(np.reshape, parts, self._shapes))

    def _step(self, layers: Layers, input_proj: np.ndarray, state: np.ndarray) -> _Step:
        """Run one batched time step, overwriting ``input_proj``. Gate order is reset, update."""
        n = self.hidden
        hidden_proj = layers.recurrent @ state
        gates = input_proj[: 2 * n]
        candidate = input_proj[2 * n :]
        gates += hidden_proj[: 2 * n]
        gate_scales = _apply_softsign(gates, 0.5)
        gates += 0.5
        candidate += gates[:n] * hidden_proj[2 * n :]
        candidate_scales = _apply_softsign(candidate, 1)
        delta = state - candidate
        next_state = gates[n:] * delta
        next_state += candidate
        return _Step(
            state,
            gates,
            hidden_proj[2 * n :],
            delta,
            next_state,
            gate_scales,
            candidate_scales,
        )

    def _softmaxes(
        self, layers: Layers, states: np.ndarray, targets: np.ndarray, exp: Callable
    ) -> Iterator[_Softmax]:
        """Yield the softmaxes over classes, then within each class, for targets sorted by class.

        State magnitudes never exceed 1, so a row's L1 norm bounds its logits. When that bound is
        within the range of ``exp``, the usual max subtraction is skipped.
        """
        classes = self._class_of.take(targets).astype(np.intp)
        bounds = self._class_bounds
        edges, columns = np.searchsorted(classes, np.arange(len(bounds))), np.arange(
            len(targets)
        )
        widths = np.diff(edges)
        in_class_indices = (
            targets * widths[classes]
            + columns
            - (bounds[:-1] * widths + edges[:-1])[classes]
        )
        edges, factors = edges.tolist(), []
        for start in range(0, len(targets), _SOFTMAX_BATCH_SIZE):
            batch_classes = classes[start : start + _SOFTMAX_BATCH_SIZE]
            target_indices = (
                batch_classes * len(batch_classes) + columns[: len(batch_classes)]
            )
            factors.append(
                (
                    slice(self.n_symbols, None),
                    slice(start, start + len(batch_classes)),
                    target_indices,
                )
            )
        factors += [
            (slice(row_start, row_end), slice(start, end), in_class_indices[start:end])
            for row_start, row_end, start, end in zip(
                bounds, bounds[1:], edges, edges[1:]
            )
            if row_end - row_start > 1 and end > start
        ]
        ones = np.ones(max(layers.output.shape), states.dtype)
        logit_bound = (np.abs(layers.output) @ ones[: len(states)]).max()
        is_in_range = states.dtype == np.float32 and logit_bound <= LIMIT
        for rows, columns, target_indices in factors:
            logits = layers.output[rows] @ states[:, columns]
            if not is_in_range:
                logits -= logits.max(axis=0)
            exp_logits = exp(logits) if is_in_range else np.exp(logits)
            yield _Softmax(
                rows,
                columns,
                target_indices,
                logits,
                exp_logits,
                ones[: len(exp_logits)] @ exp_logits,
            )

    def _by_class(
        self, states: list[np.ndarray], targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return non-padding target indices sorted by class, and their states plus a bias row."""
        valid_indices = np.flatnonzero(targets >= 0)
        order = valid_indices[
            np.argsort(self._class_of[targets[valid_indices]], kind="stable")
        ]
        padded_order = np.append(order, np.zeros(_SPARE_COLUMNS, order.dtype))
        sorted_states = np.ones(
            (self.hidden + 1, len(padded_order)), self.weights.dtype
        )
        np.concatenate(states, axis=1).take(
            padded_order, axis=1, out=sorted_states[:-1], mode="clip"
        )
        return order, sorted_states[:, : len(order)]

    def gradient(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
        exp: Callable = close_exp,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through one window of shape (time, batch); negative targets are padding.

        Returns the gradient of the summed negative log-likelihood and the final hidden state.
        """
        n = self.hidden
        layers = self.layers(self.weights)
        flat_grad = np.zeros_like(self.weights)
        grads = self.layers(flat_grad)
        embedded = _append_bias_column(layers.embedding).take(inputs, axis=0)
        carry_mask = (inputs != self.end).astype(flat_grad.dtype)
        steps = []
        for tokens, same_document in zip(embedded, carry_mask):
            steps.append(
                self._step(layers, layers.input @ tokens.T, state * same_document)
            )
            state = steps[-1].after

        order, states = self._by_class([step.after for step in steps], targets.ravel())
        sorted_state_grads = np.zeros((n, len(order) + _SPARE_COLUMNS), flat_grad.dtype)
        softmaxes = self._softmaxes(layers, states, targets.take(order), exp)
        for rows, columns, target_indices, _, logit_grad, totals in softmaxes:
            logit_grad *= 1 / totals
            logit_grad.ravel()[target_indices] -= 1
            grads.output[rows] += logit_grad @ states[:, columns].T
            sorted_state_grads[:, columns] += layers.output[rows, :n].T @ logit_grad
        # Padding positions read a zero gradient from a spare column.
        inverse_order = np.full(targets.shape, len(order))
        inverse_order.ravel()[order] = np.arange(len(order))

        state_grad = np.zeros_like(state)
        proj_grad = np.empty((3 * n, state.shape[1]), flat_grad.dtype)
        embedded_grads = np.empty((n, *inputs.shape), flat_grad.dtype)
        for t, step in reversed(list(enumerate(steps))):
            state_grad += sorted_state_grads.take(inverse_order[t], axis=1)
            np.multiply(state_grad, step.lead, out=proj_grad[n : 2 * n])
            carry_grad = state_grad * step.gates[n:]
            state_grad -= carry_grad
            np.multiply(
                state_grad, np.square(step.proposal_scales), out=proj_grad[2 * n :]
            )
            np.multiply(proj_grad[2 * n :], step.recalled, out=proj_grad[:n])
            proj_grad[: 2 * n] *= 2 * np.square(step.gate_scales)
            grads.input[:] += proj_grad @ embedded[t]
            np.matmul(layers.input[:, :n].T, proj_grad, out=embedded_grads[:, t])
            proj_grad[2 * n :] *= step.gates[:n]
            grads.recurrent[:] += proj_grad @ step.before.T
            state_grad = layers.recurrent.T @ proj_grad
            state_grad += carry_grad
            state_grad *= carry_mask[t]

        tokens = inputs.ravel().astype(np.intp)
        for dim_grad, values in zip(grads.embedding.T, embedded_grads):
            np.add.at(dim_grad, tokens, values.ravel())
        return flat_grad, state

    def log10_likelihoods(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each document in ``tokens``, delimited by ``offsets``.

        Documents are batched longest first, and each is dropped from the batch when it ends.
        The hidden state carries across windows, so the window size does not affect the result.
        """
        layers = self.layers(self.weights)
        lengths = np.diff(offsets)
        doc_starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        window_ids = lengths_to_offsets(active_counts)[:-1] // _SCORED_TOKENS_PER_WINDOW
        state = np.zeros((self.hidden, len(lengths)), self.weights.dtype)
        scores = np.zeros(len(tokens), self.weights.dtype)
        embedding = _append_bias_column(layers.embedding)
        exp = select_exp_function()
        for timesteps in np.split(
            np.arange(len(window_ids)), np.flatnonzero(np.diff(window_ids)) + 1
        ):
            batch_sizes = active_counts[timesteps]
            positions = doc_starts[run_indices(0, batch_sizes)] + np.repeat(
                timesteps, batch_sizes
            )
            # A document's first token is always preceded by an end token, even at index -1.
            embedded = embedding.take(tokens[positions - 1], axis=0)
            states = []
            for start, batch_size in zip(
                lengths_to_offsets(batch_sizes).tolist(), batch_sizes.tolist()
            ):
                input_proj = layers.input @ embedded[start : start + batch_size].T
                state = self._step(layers, input_proj, state[:, :batch_size]).after
                states.append(state)
            order, states = self._by_class(states, tokens[positions])
            positions, log_probs = positions[order], np.zeros(
                len(positions), scores.dtype
            )
            for softmax in self._softmaxes(layers, states, tokens[positions], exp):
                target_logits = softmax.logits.take(softmax.chosen)
                log_probs[softmax.columns] += target_logits - np.log(softmax.totals)
            scores[positions] = log_probs
        return run_sums(scores, offsets) / log(10)


class Trainer:
    """Trains a model in place with Adam, truncating backpropagation to ``window`` time steps.

    ``lanes`` is the batch size. Gradients use a coarse approximation of the exponential, whose
    error is far below the gradient noise of a window.
    """

    def __init__(
        self, model: GruModel, learning_rate: float, lanes: int, window: int
    ) -> None:
        self._model = model
        self._rate = learning_rate
        self._lanes = lanes
        self._window = window
        self._mean, self._square = np.zeros((2, len(model.weights)), np.float32)
        self._updates = 0

    def learn(self, tokens: np.ndarray) -> None:
        """Train for one pass over concatenated whole documents, split into parallel sequences."""
        model = self._model
        padding = (0, -len(tokens) % self._lanes)
        inputs = np.pad(np.roll(tokens, 1), padding).reshape(self._lanes, -1).T.copy()
        targets = (
            np.pad(tokens, padding, constant_values=-1)
            .reshape(self._lanes, -1)
            .T.copy()
        )
        state = np.zeros((model.hidden, self._lanes), np.float32)
        for start in range(0, len(inputs), self._window):
            window = slice(start, start + self._window)
            gradient, state = model.gradient(
                inputs[window], targets[window], state, rough_exp
            )
            self._update(gradient)

    def _update(self, gradient: np.ndarray) -> None:
        self._updates += 1
        # The offset keeps the moments of unused weights from decaying into slow subnormal floats.
        gradient += 1e-12
        # Both moments are stored as decayed sums: 10x the mean and 100x the mean square.
        self._mean *= 0.9
        self._mean += gradient
        self._square *= 0.99
        self._square += np.square(gradient, out=gradient)
        # Gradients are summed over tokens, so this large epsilon only damps updates for rare ones.
        denominator = np.sqrt(self._square, out=gradient)
        denominator += 5
        update = np.divide(self._mean, denominator, out=denominator)
        update *= (
            self._rate * (1 - 0.99**self._updates) ** 0.5 / (1 - 0.9**self._updates)
        )
        self._model.weights -= update

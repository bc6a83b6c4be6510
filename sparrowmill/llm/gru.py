"""A gated recurrent unit (GRU) network over word symbols, with a class-factored softmax.

The next symbol's probability is P(class) * P(symbol | class). Frequent symbols are assigned to small classes, so the
cost per step is about the square root of the vocabulary size. Arrays have shape (time, feature, batch), where the
batch axis indexes sequences processed in parallel.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from sparrowmill.llm.ragged import RaggedArray, run_bounds

END = 0
SCORED_AT_ONCE = 8192
# Adam's moment decay rates and the epsilon that prevents division by zero.
MEAN_DECAY = 0.9
SQUARE_DECAY = 0.99
EPSILON = 1e-5


class ParameterViews(NamedTuple):
    """Views into one flat vector. The last column of ``inward``, ``classes`` and ``symbols`` is the bias."""

    embedding: np.ndarray
    inward: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    symbols: np.ndarray


class StepCache(NamedTuple):
    """Activations from one time step, cached for backpropagation."""

    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray


@dataclass(frozen=True)
class GRUNetwork:
    """A GRU language model whose hidden state is reset by ``END``.

    Class ``c`` contains the symbols in ``range(class_bounds[c], class_bounds[c + 1])``.
    """

    units: int
    class_bounds: np.ndarray
    weights: np.ndarray

    @classmethod
    def from_shares(
        cls, unigram_probs: np.ndarray, units: int, classes: int, seed: int
    ) -> GRUNetwork:
        """Create an untrained network with output biases initialised to the unigram distribution."""
        mass = np.sqrt(unigram_probs)
        bounds = run_bounds(
            ((np.cumsum(mass) - mass) * classes / mass.sum()).astype(int)
        )
        num_params = sum(map(math.prod, _parameter_shapes(units, bounds)))
        network = cls(units, bounds, np.zeros(num_params, np.float32))
        layers = network.layers(network.weights)
        rng = np.random.default_rng(seed)
        layers.embedding[:] = rng.normal(0, 0.1, layers.embedding.shape)
        layers.inward[:, :-1], layers.recurrent[:] = rng.normal(
            0, units**-0.5, (2, 3 * units, units)
        )
        layers.inward[:units, -1] = np.linspace(
            0, 3, units
        )  # Bias some update gates to retain state for longer.
        layers.classes[:, -1] = np.log(np.add.reduceat(unigram_probs, bounds[:-1]))
        layers.symbols[:, -1] = np.log(unigram_probs)
        return network

    def layers(self, flat: np.ndarray) -> ParameterViews:
        shapes = _parameter_shapes(self.units, self.class_bounds)
        parts = np.split(flat, np.cumsum([math.prod(shape) for shape in shapes[:-1]]))
        return ParameterViews(
            *[part.reshape(shape) for part, shape in zip(parts, shapes)]
        )

    def log_likelihoods(self, texts: RaggedArray) -> np.ndarray:
        """Return the natural log-likelihood of each text. Every text must end with ``END``.

        Each text is one sequence in the batch and carries its hidden state across windows. Windows get longer as
        shorter texts finish.
        """
        layers = self.layers(self.weights)
        longest_first = np.argsort(-texts.sizes, kind="stable")
        starts = texts.bounds[longest_first]
        lengths = texts.sizes[longest_first]
        state = np.zeros((self.units, len(texts)), self.weights.dtype)
        totals = np.zeros(len(texts))
        offset = 0
        while batch_size := np.count_nonzero(lengths > offset):
            steps = np.arange(
                offset, min(offset + math.ceil(SCORED_AT_ONCE / batch_size), lengths[0])
            )[:, None]
            indices = np.minimum(starts[:batch_size] + steps, len(texts.values) - 1)
            states, _ = self._unroll(
                layers, texts.values[indices - 1], state[:, :batch_size]
            )
            log_probs, _ = self._predict(layers, states, texts.values[indices])
            totals[longest_first[:batch_size]] += np.sum(
                log_probs, axis=0, where=steps < lengths[:batch_size], dtype=np.float64
            )
            state, offset = states[-1], offset + len(steps)
        return totals

    def trained(
        self, symbols: np.ndarray, window: int, max_updates: int, learning_rate: float
    ) -> GRUNetwork:
        """Return a copy trained for one epoch of truncated backpropagation through time on concatenated texts.

        The symbols are split into enough parallel sequences to finish in at most ``max_updates`` windows. The hidden
        state carries over between windows, but gradients do not.
        """
        batch_size = math.ceil(len(symbols) / (window * max_updates))
        num_steps = math.ceil(len(symbols) / batch_size)
        indices = np.arange(batch_size * num_steps).reshape(
            batch_size, num_steps
        ).T % len(symbols)
        network = replace(self, weights=self.weights.copy())
        first_moment = np.zeros_like(self.weights)
        second_moment = np.zeros_like(self.weights)
        state = np.zeros((self.units, batch_size), self.weights.dtype)
        for update, start in enumerate(range(0, num_steps, window), 1):
            window_indices = np.ascontiguousarray(indices[start : start + window])
            gradient, state = network.gradient(
                symbols[window_indices - 1], symbols[window_indices], state
            )
            first_moment += (1 - MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - SQUARE_DECAY) * (gradient * gradient - second_moment)
            step_size = (
                learning_rate
                * math.sqrt(1 - SQUARE_DECAY**update)
                / (1 - MEAN_DECAY**update)
            )
            network.weights[:] -= (
                step_size * first_moment / (np.sqrt(second_moment) + EPSILON)
            )
        return network

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of one window's mean negative log-likelihood, and the final hidden state."""
        flat_grad = np.zeros_like(self.weights)
        units = self.units
        layers = self.layers(self.weights)
        grads = self.layers(flat_grad)
        states, caches = self._unroll(layers, inputs, state)
        _, d_states = self._predict(layers, states, targets, grads)
        d_input_projs = np.empty(
            (len(caches), 3 * units, state.shape[1]), flat_grad.dtype
        )
        d_state = np.zeros_like(state)
        for t, (prev_state, gates, candidate_proj, candidate) in reversed(
            list(enumerate(caches))
        ):
            update_gate = gates[:units]
            reset_gate = gates[units:]
            d_input_proj = d_input_projs[t]
            d_state = d_state + d_states[t]
            d_input_proj[2 * units :] = (
                d_state * (1 - update_gate) * (1 - candidate * candidate)
            )
            d_input_proj[:units] = d_state * (prev_state - candidate)
            d_input_proj[units : 2 * units] = d_input_proj[2 * units :] * candidate_proj
            d_input_proj[: 2 * units] *= gates * (1 - gates)
            d_hidden_proj = d_input_proj.copy()
            d_hidden_proj[2 * units :] *= reset_gate
            grads.recurrent[:] += d_hidden_proj @ prev_state.T
            d_state = (d_state * update_gate + layers.recurrent.T @ d_hidden_proj) * (
                inputs[t] != END
            ).astype(flat_grad.dtype)
        grads.inward[:] = (
            d_input_projs @ _append_bias_feature(layers.embedding).take(inputs, axis=0)
        ).sum(axis=0)
        d_embedded = layers.inward[:, :-1].T @ d_input_projs
        symbols = inputs.ravel().astype(np.intp)
        for unit in range(units):
            grads.embedding[:, unit] = np.bincount(
                symbols, d_embedded[:, unit].ravel(), len(layers.embedding)
            )
        return flat_grad / inputs.size, states[-1]

    def _unroll(
        self, layers: ParameterViews, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, list[StepCache]]:
        units, caches = self.units, []
        input_projs = layers.inward @ _append_bias_feature(layers.embedding).take(
            inputs, axis=0
        ).transpose(0, 2, 1)
        state_mask = (inputs != END).astype(state.dtype)
        states = np.empty((len(inputs), *state.shape), state.dtype)
        for t, input_proj in enumerate(input_projs):
            prev_state = state * state_mask[t]
            hidden_proj = layers.recurrent @ prev_state
            gates = 0.5 + 0.5 * np.tanh(
                0.5 * (input_proj[: 2 * units] + hidden_proj[: 2 * units])
            )
            candidate = np.tanh(
                input_proj[2 * units :] + gates[units:] * hidden_proj[2 * units :]
            )
            states[t] = state = candidate + gates[:units] * (prev_state - candidate)
            caches.append(
                StepCache(prev_state, gates, hidden_proj[2 * units :], candidate)
            )
        return states, caches

    def _predict(
        self,
        layers: ParameterViews,
        states: np.ndarray,
        targets: np.ndarray,
        grads: ParameterViews | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the targets' log-probabilities.

        If ``grads`` is given, write the output layers' gradients to it and also return the loss gradient with
        respect to the states.
        """
        class_sizes = np.diff(self.class_bounds)
        classes = np.repeat(
            np.arange(len(class_sizes), dtype=np.uint16), class_sizes
        ).take(targets.ravel())
        class_order = np.argsort(classes, kind="stable")
        classes = classes[class_order]
        symbols = targets.ravel()[class_order]
        features = (
            _append_bias_feature(states.transpose(0, 2, 1))
            .reshape(targets.size, -1)
            .take(class_order, axis=0)
        )
        log_probs, d_features = _softmax(
            layers.classes, features, classes, grads and grads.classes
        )
        for start, stop in pairwise(run_bounds(classes).tolist()):
            rows = slice(start, stop)
            members = slice(*self.class_bounds[classes[start] :][:2])
            symbol_log_probs, d_symbol_features = _softmax(
                layers.symbols[members],
                features[rows],
                symbols[rows] - members.start,
                grads and grads.symbols[members],
            )
            log_probs[rows] += symbol_log_probs
            if grads:
                d_features[rows] += d_symbol_features
        inverse_order = np.empty(targets.shape, np.intp)
        inverse_order.ravel()[class_order] = np.arange(targets.size)
        return log_probs[inverse_order], grads and d_features.take(
            inverse_order, axis=0
        ).transpose(0, 2, 1)


def _parameter_shapes(units: int, class_bounds: np.ndarray) -> list[tuple[int, int]]:
    symbols = int(class_bounds[-1])
    classes = len(class_bounds) - 1
    return [
        (symbols, units),
        (3 * units, units + 1),
        (3 * units, units),
        (classes, units + 1),
        (symbols, units + 1),
    ]


def _append_bias_feature(values: np.ndarray) -> np.ndarray:
    """Append a constant feature of 1 for the bias term."""
    extended = np.ones((*values.shape[:-1], values.shape[-1] + 1), values.dtype)
    extended[..., :-1] = values
    return extended


def _softmax(
    weights: np.ndarray,
    features: np.ndarray,
    targets: np.ndarray,
    d_weights: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each target's log-probability.

    If ``d_weights`` is given, write the weight gradient to it and also return the loss gradient with respect to the
    features.
    """
    scores = weights @ features.T
    scores -= scores.max(axis=0)
    target_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    log_probs = scores.ravel()[target_indices]
    exp_sums = np.exp(scores, out=scores).sum(axis=0)
    log_probs -= np.log(exp_sums)
    if d_weights is None:
        return log_probs, None
    scores *= 1 / exp_sums
    scores.ravel()[target_indices] -= 1
    d_weights[:] = scores @ features
    return log_probs, scores.T @ weights[:, :-1]

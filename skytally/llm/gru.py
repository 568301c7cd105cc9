"""GRU language model (Cho et al., 2014) over a fixed vocabulary of tokens (also called units).

The output softmax is factored by class (Goodman, 2001): one softmax predicts the class, and a
second predicts the token within it. Token `t` belongs to class `t // fan_out`. The `END` token
terminates a document and resets the hidden state when read as input.

Activations have shape (time, feature, batch), where each batch element is one token sequence.
"""

from dataclasses import dataclass
from math import prod
from typing import NamedTuple

import numpy as np

END = 0

_SCORING_BATCH_SIZE = 512
_SCORING_WINDOW = 32
_ADAM_BETAS = (0.9, 0.99)


class Weights(NamedTuple):
    """Named views into a flat parameter or gradient vector.

    `input` and `recurrent` stack the update, reset and candidate weights, in that order.
    """

    embedding: np.ndarray
    input: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    units: np.ndarray
    unit_bias: np.ndarray


class _ForwardCache(NamedTuple):
    """Activations from one window's forward pass, cached for backpropagation."""

    embedded: np.ndarray
    carried: np.ndarray
    before: np.ndarray
    recalled: np.ndarray
    gates: np.ndarray
    states: np.ndarray


@dataclass(frozen=True)
class Network:
    fan_out: int
    hidden: int
    parameters: np.ndarray

    @classmethod
    def untrained(cls, token_freqs: np.ndarray, hidden: int) -> "Network":
        """Initialise a network to the unigram distribution `token_freqs`, shaped (class, token)."""
        fan_out = len(token_freqs)
        n_params = sum(map(prod, _weight_shapes(fan_out, hidden)))
        network = cls(fan_out, hidden, np.zeros(n_params, np.float32))
        weights = network.views(network.parameters)
        rng = np.random.default_rng(0)
        weights.embedding[:] = rng.normal(0, 0.5, weights.embedding.shape)
        for matrix in (weights.input, weights.recurrent):
            matrix[:] = rng.normal(0, hidden**-0.5, matrix.shape)
        # Bias the update gate towards the previous state to capture long-range dependencies.
        weights.gate_bias[:hidden, 0] = np.linspace(0, 1.5, hidden)
        freqs = np.maximum(token_freqs, 1e-6)
        weights.class_bias[:, 0] = np.log(freqs.sum(axis=1) / freqs.sum())
        weights.unit_bias[:, :, 0] = np.log(freqs / freqs.sum(axis=1, keepdims=True))
        return network

    def views(self, vector: np.ndarray) -> Weights:
        shapes = _weight_shapes(self.fan_out, self.hidden)
        parts = np.split(vector, np.cumsum([prod(shape) for shape in shapes])[:-1])
        return Weights(*(part.reshape(shape) for part, shape in zip(parts, shapes)))

    def blank_state(self, batch_size: int) -> np.ndarray:
        return np.zeros((self.hidden, batch_size), self.parameters.dtype)

    def log_likelihoods(
        self, tokens: np.ndarray, offsets: np.ndarray, window: int = _SCORING_WINDOW
    ) -> np.ndarray:
        """Return the natural log-likelihood of each document `tokens[offsets[i]:offsets[i + 1]]`.

        Documents of similar length are batched together. Each document's hidden state is carried
        across windows, so the result does not depend on `window`.
        """
        weights = self.views(self.parameters)
        lengths = np.diff(offsets)
        totals = np.zeros(len(lengths))
        longest_first = np.argsort(-lengths, kind="stable")
        inputs = np.roll(tokens, 1)
        for batch_start in range(0, len(lengths), _SCORING_BATCH_SIZE):
            batch = longest_first[batch_start : batch_start + _SCORING_BATCH_SIZE]
            state = self.blank_state(len(batch))
            for start in range(0, lengths[batch[0]], window):
                batch = batch[lengths[batch] > start]
                steps = np.arange(start, start + window)[:, None]
                positions = np.minimum(offsets[batch] + steps, len(tokens) - 1)
                states = self._forward(
                    weights, inputs[positions], state[:, : len(batch)]
                ).states
                log_probs = self._predict(weights, states, tokens[positions])[0]
                totals[batch] += log_probs.sum(
                    axis=0, dtype=np.float64, where=steps < lengths[batch]
                )
                state = states[-1]
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return a window's mean loss, its gradient (truncated at `state`) and the final state."""
        gradient = np.zeros_like(self.parameters)
        weights = self.views(self.parameters)
        grads = self.views(gradient)
        cache = self._forward(weights, inputs, state)
        log_probs, d_states = self._predict(weights, cache.states, targets, grads)
        self._backward(weights, cache, inputs, d_states, grads)
        return -log_probs.mean(), gradient / targets.size, cache.states[-1]

    def _forward(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> _ForwardCache:
        hidden = self.hidden
        embedded = weights.embedding.take(inputs, axis=0)
        gates = weights.input @ embedded.transpose(0, 2, 1)
        gates += weights.gate_bias
        state_mask = (inputs != END).astype(gates.dtype)
        recurrent_projs = np.empty_like(gates)
        prev_states, states = np.empty((2, len(inputs), *state.shape), gates.dtype)
        for step, step_gates in enumerate(gates):
            prev_state = np.multiply(state, state_mask[step], out=prev_states[step])
            recurrent_proj = np.matmul(
                weights.recurrent, prev_state, out=recurrent_projs[step]
            )
            sigmoid_gates = step_gates[: 2 * hidden]
            candidate = step_gates[2 * hidden :]
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which is faster.
            sigmoid_gates += recurrent_proj[: 2 * hidden]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += sigmoid_gates[hidden:] * recurrent_proj[2 * hidden :]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate,
                sigmoid_gates[:hidden] * (prev_state - candidate),
                out=states[step],
            )
        return _ForwardCache(
            embedded, state_mask, prev_states, recurrent_projs, gates, states
        )

    def _predict(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Weights | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log probability and, optionally, the loss gradient w.r.t. `states`.

        Gradients are computed only if `grads` is given; its output layers are filled in place.
        """
        classes, within_class_ids = np.divmod(targets.ravel(), self.fan_out)
        order = classes.argsort(kind="stable")
        classes = classes[order]
        within_class_ids = within_class_ids[order]
        class_offsets = classes.searchsorted(np.arange(self.fan_out + 1)).tolist()
        class_spans = list(enumerate(map(slice, class_offsets, class_offsets[1:])))
        flat_states = (
            states.transpose(0, 2, 1).reshape(-1, self.hidden).take(order, axis=0)
        )

        class_logits = weights.classes @ flat_states.T + weights.class_bias
        token_logits = np.empty_like(class_logits)
        for class_id, span in class_spans:
            logits = weights.units[class_id] @ flat_states[span].T
            np.add(logits, weights.unit_bias[class_id], out=token_logits[:, span])
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        log_probs = _log_softmax_with_grad(
            class_logits, classes
        ) + _log_softmax_with_grad(token_logits, within_class_ids)
        log_probs = log_probs[inverse_order].reshape(targets.shape)
        if grads is None:
            return log_probs, None

        # Both logit arrays have now been overwritten with their gradients.
        grads.classes[:] = class_logits @ flat_states
        grads.class_bias[:, 0] = class_logits.sum(axis=1)
        d_flat_states = class_logits.T @ weights.classes
        for class_id, span in class_spans:
            grads.units[class_id] = token_logits[:, span] @ flat_states[span]
            grads.unit_bias[class_id, :, 0] = token_logits[:, span].sum(axis=1)
            d_flat_states[span] += token_logits[:, span].T @ weights.units[class_id]
        return log_probs, d_flat_states.take(inverse_order, axis=0).reshape(
            *targets.shape, -1
        ).transpose(0, 2, 1)

    def _backward(
        self,
        weights: Weights,
        cache: _ForwardCache,
        inputs: np.ndarray,
        d_states: np.ndarray,
        grads: Weights,
    ) -> None:
        hidden = self.hidden
        d_gates = np.empty_like(cache.gates)
        d_recurrent_projs = np.empty_like(cache.gates)
        d_state = self.blank_state(inputs.shape[1])
        for step in reversed(range(len(inputs))):
            update, reset, candidate = cache.gates[step].reshape(3, hidden, -1)
            d_update, d_reset, d_candidate = d_gates[step].reshape(3, hidden, -1)
            d_candidate_proj = d_recurrent_projs[step, 2 * hidden :]
            d_state += d_states[step]
            d_carry = d_state * update
            d_candidate_out = d_state - d_carry
            np.multiply(d_candidate_out, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_candidate, reset, out=d_candidate_proj)
            np.multiply(
                d_candidate_out * update, cache.before[step] - candidate, out=d_update
            )
            np.multiply(
                d_candidate_proj * (1 - reset),
                cache.recalled[step, 2 * hidden :],
                out=d_reset,
            )
            d_gates[step, : 2 * hidden] *= 2
            d_recurrent_projs[step, : 2 * hidden] = d_gates[step, : 2 * hidden]
            d_state = (
                d_carry + weights.recurrent.T @ d_recurrent_projs[step]
            ) * cache.carried[step]
        grads.recurrent[:] = (d_recurrent_projs @ cache.before.transpose(0, 2, 1)).sum(
            axis=0
        )
        grads.input[:] = (d_gates @ cache.embedded).sum(axis=0)
        grads.gate_bias[:, 0] = d_gates.sum(axis=0).sum(axis=1)
        d_embedded = (weights.input.T @ d_gates).transpose(1, 0, 2).reshape(hidden, -1)
        input_ids = inputs.ravel().astype(np.intp)
        for feature, d_feature in enumerate(d_embedded):
            grads.embedding[:, feature] = np.bincount(
                input_ids, d_feature, self.fan_out**2
            )


class Trainer:
    """Train a copy of the `start` network with Adam and truncated backpropagation through time.

    The learning rate decays linearly over `expected_tokens`, down to 10% of its initial value.
    """

    def __init__(
        self,
        start: Network,
        window: int,
        batch_size: int,
        learning_rate: float,
        expected_tokens: int,
    ):
        self.network = Network(start.fan_out, start.hidden, start.parameters.copy())
        self.units_seen = 0
        self._window, self._lanes = window, batch_size
        self._rate = learning_rate
        self._expected_units = expected_tokens
        self._steps = 0
        self._mean, self._square = np.zeros((2, len(start.parameters)), np.float32)

    def learn(self, tokens: np.ndarray) -> None:
        """Train for one pass over whole documents, split into a batch of equal-length sequences.

        The last sequence is padded by wrapping around to the start of `tokens`.
        """
        shape = (self._lanes, -(-len(tokens) // self._lanes))
        targets = np.resize(tokens, shape).T.copy()
        inputs = np.resize(np.roll(tokens, 1), shape).T.copy()
        state = self.network.blank_state(self._lanes)
        for start in range(0, len(targets), self._window):
            window = slice(start, start + self._window)
            _, gradient, state = self.network.gradient(
                inputs[window], targets[window], state
            )
            self._step(gradient)
            self.units_seen += targets[window].size

    def _step(self, gradient: np.ndarray) -> None:
        beta1, beta2 = _ADAM_BETAS
        self._steps += 1
        self._mean += (1 - beta1) * (gradient - self._mean)
        self._square += (1 - beta2) * (gradient * gradient - self._square)
        step_size = self._rate * max(1 - self.units_seen / self._expected_units, 0.1)
        step_size *= (1 - beta2**self._steps) ** 0.5 / (1 - beta1**self._steps)
        self.network.parameters[:] -= (
            step_size * self._mean / (np.sqrt(self._square) + 1e-6)
        )


def _weight_shapes(fan_out: int, hidden: int) -> Weights:
    return Weights(
        embedding=(fan_out**2, hidden),
        input=(3 * hidden, hidden),
        recurrent=(3 * hidden, hidden),
        gate_bias=(3 * hidden, 1),
        classes=(fan_out, hidden),
        class_bias=(fan_out, 1),
        units=(fan_out, fan_out, hidden),
        unit_bias=(fan_out, fan_out, 1),
    )


def _log_softmax_with_grad(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each column's target log probability, overwriting `logits` with the loss gradient."""
    target_indices = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.ravel()[target_indices]
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    logits /= sum_exp
    logits.ravel()[target_indices] -= 1
    return target_logits - np.log(sum_exp)

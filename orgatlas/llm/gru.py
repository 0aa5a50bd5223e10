"""A GRU language model over a fixed-size symbol vocabulary, implemented in NumPy.

The cell follows Cho et al. (2014). The output layer is a class-factored softmax (Goodman, 2001):
symbol s is member `s % class_size` of class `s // class_size`, and its probability is the product
of a softmax over the classes and a softmax over that class's members.

Activations are laid out as (feature, batch), so that each gate is one contiguous block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import prod
from types import SimpleNamespace

import numpy as np

from orgatlas.llm.arrays import lengths_to_offsets

# Terminates every sequence. Also used as the input, with a zero state, to predict the first token.
EOS_TOKEN_ID = 0

_SCORING_BATCH_SIZE = 1024
_SCORING_WINDOW_TOKENS = 4096


@dataclass(frozen=True)
class Gru:
    """Model dimensions and forward/backward passes. Weights are passed in as one flat vector."""

    embedding: int = 12
    hidden: int = 16
    n_classes: int = 32
    class_size: int = 32

    @property
    def n_symbols(self) -> int:
        """The size of the input and output vocabulary."""
        return self.n_classes * self.class_size

    def initial_weights(self, frequencies: np.ndarray, seed: int) -> np.ndarray:
        """Initialize the cell randomly and the output layer to the unigram distribution."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(sum(map(prod, self._shapes().values())), np.float32)
        w = self._parts(weights)
        for matrix in (w.embedding, w.input, w.recurrent):
            matrix[:] = rng.normal(0, matrix.shape[1] ** -0.5, matrix.shape)
        # Spread the update gate biases so initial time scales range from two to dozens of tokens.
        w.bias[: self.hidden, 0] = np.linspace(0, -3, self.hidden)
        by_class = frequencies.reshape(self.n_classes, self.class_size)
        w.classes[:, -1], w.members[:, :, -1] = np.log(by_class.sum(axis=1)), np.log(
            by_class
        )
        return weights

    def log_likelihoods(
        self, weights: np.ndarray, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each sequence, which must end with `EOS_TOKEN_ID`.

        Sequences are batched by length, and hidden states are carried across windows.
        """
        w = self._parts(weights)
        lengths = np.diff(offsets)
        totals = np.zeros(len(lengths))
        longest_first = np.argsort(-lengths)
        for batch_start in range(0, len(lengths), _SCORING_BATCH_SIZE):
            batch = longest_first[batch_start : batch_start + _SCORING_BATCH_SIZE]
            start = 0
            state = np.zeros((self.hidden, len(batch)), weights.dtype)
            while len(batch := batch[lengths[batch] > start]):
                stop = min(
                    start + _SCORING_WINDOW_TOKENS // len(batch), lengths[batch[0]]
                )
                steps = np.arange(start, stop)[:, None]
                positions = offsets[batch] + np.minimum(steps, lengths[batch] - 1)
                run = self._run(w, symbols[positions - 1], state[:, : len(batch)])
                scores = self._predict(w, run.states, symbols[positions]).scores
                totals[batch] += (scores * (steps < lengths[batch])).sum(
                    axis=0, dtype=np.float64
                )
                state, start = run.states[-1], stop
        return totals

    def gradient(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through one (time, batch) window of symbols, starting from `state`.

        Returns the gradient of the summed negative log likelihood, and the final hidden state.
        """
        gradient = np.zeros_like(weights)
        w, g = self._parts(weights), self._parts(gradient)
        run = self._run(w, inputs, state)
        d_states = self._output_gradient(w, g, self._predict(w, run.states, targets))
        d_states = (
            d_states.reshape(*inputs.shape, -1).swapaxes(1, 2)[:, : self.hidden].copy()
        )
        self._cell_gradient(w, g, run, inputs, d_states)
        return gradient, run.states[-1]

    def _shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            "embedding": (self.n_symbols, self.embedding),
            "input": (3 * self.hidden, self.embedding),
            "recurrent": (3 * self.hidden, self.hidden),
            "bias": (3 * self.hidden, 1),
            # The last column of an output matrix is its bias.
            "classes": (self.n_classes, self.hidden + 1),
            "members": (self.n_classes, self.class_size, self.hidden + 1),
        }

    def _parts(self, flat: np.ndarray) -> SimpleNamespace:
        """Split a flat vector of weights or gradients into named views."""
        shapes = self._shapes()
        views = np.split(
            flat, lengths_to_offsets([prod(shape) for shape in shapes.values()])[1:-1]
        )
        return SimpleNamespace(
            **{k: view.reshape(shapes[k]) for k, view in zip(shapes, views)}
        )

    def _run(
        self, w: SimpleNamespace, inputs: np.ndarray, state: np.ndarray
    ) -> SimpleNamespace:
        """Run the forward pass, returning hidden states and the activations for backpropagation."""
        h = self.hidden
        embedded = w.embedding.take(inputs, axis=0)
        gates = w.input @ embedded.swapaxes(1, 2)
        gates += w.bias
        hidden_projs = np.empty_like(gates)
        prev_states, states = np.empty((2, len(inputs), *state.shape), gates.dtype)
        carry_mask = (inputs != EOS_TOKEN_ID).astype(gates.dtype)
        for t, gate in enumerate(gates):
            state = np.multiply(state, carry_mask[t], out=prev_states[t])
            hidden_proj = np.matmul(w.recurrent, state, out=hidden_projs[t])
            update_reset = gate[: 2 * h]
            candidate = gate[2 * h :]
            update_reset += hidden_proj[: 2 * h]
            _sigmoid_in_place(update_reset)
            candidate += update_reset[h:] * hidden_proj[2 * h :]
            np.tanh(candidate, out=candidate)
            state = np.add(state, update_reset[:h] * (candidate - state), out=states[t])
        update, reset, candidate = np.split(gates, 3, axis=1)
        return SimpleNamespace(
            embedded=embedded,
            goes_on=carry_mask,
            before=prev_states,
            recalled=hidden_projs[:, 2 * h :],
            update=update,
            reset=reset,
            proposal=candidate,
            states=states,
        )

    def _predict(
        self, w: SimpleNamespace, states: np.ndarray, targets: np.ndarray
    ) -> SimpleNamespace:
        """Compute target log probabilities, sorting tokens by class for one matmul per class."""
        class_ids, member_ids = np.divmod(targets.ravel(), self.class_size)
        order = np.argsort(class_ids, kind="stable")
        features = np.ones((*targets.shape, self.hidden + 1), states.dtype)
        features[..., :-1] = states.swapaxes(1, 2)
        features = features.reshape(targets.size, -1).take(order, axis=0)
        counts = np.bincount(class_ids, minlength=self.n_classes)
        blocks = [
            slice(*bounds) for bounds in pairwise(lengths_to_offsets(counts).tolist())
        ]
        members = np.empty((self.class_size, targets.size), states.dtype)
        for matrix, block in zip(w.members, blocks):
            np.matmul(matrix, features[block].T, out=members[:, block])
        classes = w.classes @ features.T
        target_indices = [
            ids[order].astype(np.int64) * targets.size + np.arange(targets.size)
            for ids in (class_ids, member_ids)
        ]
        scores = np.empty(targets.size, states.dtype)
        scores[order] = sum(map(_softmax_in_place, (classes, members), target_indices))
        return SimpleNamespace(
            scores=scores.reshape(targets.shape),
            order=order,
            features=features,
            blocks=blocks,
            classes=classes,
            members=members,
            chosen=target_indices,
        )

    def _output_gradient(
        self, w: SimpleNamespace, g: SimpleNamespace, output: SimpleNamespace
    ) -> np.ndarray:
        """Write the output layer gradients to `g` and return each token's hidden state gradient."""
        for d_logits, target_indices in zip(
            (output.classes, output.members), output.chosen
        ):
            d_logits.ravel()[target_indices] -= 1
        g.classes[:] = output.classes @ output.features
        d_features = output.classes.T @ w.classes
        for class_id, block in enumerate(output.blocks):
            d_logits = output.members[:, block]
            g.members[class_id] = d_logits @ output.features[block]
            d_features[block] += d_logits.T @ w.members[class_id]
        inverse_order = np.empty_like(output.order)
        inverse_order[output.order] = np.arange(len(inverse_order))
        return d_features.take(inverse_order, axis=0)

    def _cell_gradient(
        self,
        w: SimpleNamespace,
        g: SimpleNamespace,
        run: SimpleNamespace,
        inputs: np.ndarray,
        d_states: np.ndarray,
    ) -> None:
        """Backpropagate through time, writing the cell and embedding gradients to `g`."""
        h = self.hidden
        d_gates, d_hidden_projs = np.empty(
            (2, len(inputs), 3 * h, inputs.shape[1]), d_states.dtype
        )
        d_next = 0
        for t in reversed(range(len(inputs))):
            update = run.update[t]
            reset = run.reset[t]
            candidate = run.proposal[t]
            d_state = d_states[t] + d_next
            d_candidate = d_state * update
            d_preact = np.multiply(
                d_candidate, 1 - candidate * candidate, out=d_gates[t, 2 * h :]
            )
            d_proj = np.multiply(d_preact, reset, out=d_hidden_projs[t, 2 * h :])
            np.multiply(
                d_candidate * (1 - update),
                candidate - run.before[t],
                out=d_gates[t, :h],
            )
            np.multiply(
                d_proj * (1 - reset), run.recalled[t], out=d_gates[t, h : 2 * h]
            )
            d_hidden_projs[t, : 2 * h] = d_gates[t, : 2 * h]
            d_next = (
                d_state - d_candidate + w.recurrent.T @ d_hidden_projs[t]
            ) * run.goes_on[t]
        g.recurrent[:] = (d_hidden_projs @ run.before.swapaxes(1, 2)).sum(axis=0)
        g.input[:] = (d_gates @ run.embedded).sum(axis=0)
        g.bias[:, 0] = d_gates.sum(axis=0).sum(axis=1)
        symbols = inputs.ravel().astype(np.intp)
        for dim, d_embedded in enumerate((w.input.T @ d_gates).swapaxes(0, 1)):
            g.embedding[:, dim] = np.bincount(
                symbols, d_embedded.ravel(), self.n_symbols
            )


@dataclass(frozen=True)
class TrainingConfig:
    """Settings and training loop for truncated backpropagation through time with Adam.

    Sequences are concatenated and split into at most `lanes` parallel streams (the batch size).
    Gradients are truncated to `window` tokens, while the hidden state carries across windows.
    Small inputs use a smaller batch size so that they still get about `min_updates` updates.
    """

    window: int = 16
    lanes: int = 512
    min_updates: int = 64
    learning_rate: float = 0.04

    def fit(
        self, model: Gru, weights: np.ndarray, symbols: np.ndarray, pace: float
    ) -> None:
        """Update `weights` in place in one pass over `symbols`. `pace` scales the learning rate."""
        batch_size = int(
            np.clip(len(symbols) // (self.window * self.min_updates), 4, self.lanes)
        )
        lr = self.learning_rate * pace * (batch_size / self.lanes) ** 0.25
        state = np.zeros((model.hidden, batch_size), weights.dtype)
        first_moment, second_moment = np.zeros((2, len(weights)), weights.dtype)
        for step, (inputs, targets) in enumerate(self._windows(symbols, batch_size), 1):
            gradient, state = model.gradient(weights, inputs, targets, state)
            gradient /= max(inputs.size, float(np.linalg.norm(gradient)))
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            step_size = lr * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)

    def _windows(
        self, symbols: np.ndarray, batch_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (inputs, targets) windows, padding the last stream by wrapping to the start."""
        length = -(-len(symbols) // batch_size)
        inputs, targets = (
            np.resize(s, (batch_size, length)).T for s in (np.roll(symbols, 1), symbols)
        )
        for start in range(0, length, self.window):
            steps = slice(start, start + self.window)
            yield inputs[steps].copy(), targets[steps].copy()


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values += 1
    values *= 0.5


def _softmax_in_place(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Apply a column-wise softmax in place; return log probabilities at flat indices `chosen`."""
    logits -= logits.max(axis=0)
    target_logits = logits.take(chosen)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    logits *= 1 / sum_exp
    return target_logits - np.log(sum_exp)

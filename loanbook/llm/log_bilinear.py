"""A log-bilinear language model (Mnih and Hinton, 2007), trained by noise-contrastive estimation (Mnih and Teh, 2012).

The predicted vector is the sum of the context embeddings, each multiplied by a position-specific matrix. An output's
logit is the sum of its log frequency, a bias, and the dot product of its embedding with that vector.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from loanbook.llm.ragged import lengths_to_offsets

# A minibatch contains this many runs of consecutive symbols. Noise samples are shared within a run.
_RUNS, _RUN_LENGTH = 32, 64
# Positions scored per batch, sized so that their logits fit in the CPU cache.
_SCORING_BATCH_SIZE = 512


@dataclass(frozen=True)
class Architecture:
    """Network dimensions and training hyperparameters."""

    context: int = 6
    dimensions: int = 16
    noise_samples: int = 16
    learning_rate: float = 0.1


class LogBilinear:
    """A network with ``n_inputs`` input symbols and one output per entry of ``frequencies``, its noise distribution.

    All trainable state is stored in ``state`` so that independently trained copies can be averaged: one row of weights
    and one of accumulated squared gradients (AdaGrad). Sequences are passed as two equal-length arrays holding the
    input symbol and target at each position. The first ``context`` positions are padding, marked by a target of -1.
    """

    def __init__(
        self,
        architecture: Architecture,
        n_inputs: int,
        frequencies: np.ndarray,
        seed: int = 0,
    ) -> None:
        self.shape = architecture
        self._frequencies = frequencies
        dim = architecture.dimensions
        self._shapes = [
            (n_inputs, dim),
            (architecture.context, dim, dim),
            (len(frequencies), dim + 1),
        ]
        self._bounds = lengths_to_offsets([np.prod(shape) for shape in self._shapes])
        self.state = np.zeros((2, self._bounds[-1]), np.float32)
        self.state[1] = 1.0
        # Output embeddings are initialised to zero, so the untrained network predicts the prior frequencies.
        embeddings, position_weights, _ = self._parts(self.state[0])
        embeddings[:] = np.random.default_rng(seed).normal(0, 0.1, embeddings.shape)
        position_weights[:] = (
            np.eye(dim)
            / np.arange(architecture.context, 0, -1)[:, np.newaxis, np.newaxis]
        )

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return each target's natural log-probability given its context (full softmax), or 0 for padding."""
        context = self.shape.context
        weights = self._parts(self.state[0])[2].T.copy()
        weights[-1] += np.log(self._frequencies)
        log_probs = np.zeros(len(inputs))
        for start in range(context, len(inputs), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            logits = self._predict(inputs[start - context : batch.stop])[1] @ weights
            logits -= logits.max(axis=1, keepdims=True)
            log_probs[batch] = logits[np.arange(len(logits)), targets[batch]]
            log_probs[batch] -= np.log(
                np.exp(logits, out=logits) @ np.ones(logits.shape[1], np.float32)
            )
        return np.where(targets < 0, 0.0, log_probs)

    def learn(
        self, inputs: np.ndarray, targets: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Train for one epoch, visiting runs of consecutive positions in random order."""
        run_offsets = np.arange(-self.shape.context, _RUN_LENGTH)
        run_starts = rng.permutation(
            np.arange(self.shape.context, len(inputs), _RUN_LENGTH)
        )
        inputs = np.pad(inputs, (0, _RUN_LENGTH))
        targets = np.pad(targets, (0, _RUN_LENGTH), constant_values=-1)
        weights, squared_grad_sum = self.state
        for start in range(0, len(run_starts), _RUNS):
            positions = run_starts[start : start + _RUNS, np.newaxis] + run_offsets
            noise = rng.choice(
                len(self._frequencies),
                (len(positions), self.shape.noise_samples),
                p=self._frequencies,
            )
            gradient = self.gradient(
                inputs[positions],
                np.where(run_offsets < 0, -1, targets[positions]),
                noise,
            )
            squared_grad_sum += gradient * gradient
            weights += self.shape.learning_rate * gradient / np.sqrt(squared_grad_sum)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the noise-contrastive log-likelihood. Each input row is one padded sequence."""
        _, position_weights, output_vectors = self._parts(self.state[0])
        embedded, predicted = self._predict(
            np.concatenate([inputs[0, : self.shape.context], inputs.ravel()])
        )
        predicted = predicted.reshape(*inputs.shape, -1)
        target_vectors = output_vectors.take(targets, axis=0)
        noise_vectors = output_vectors.take(noise, axis=0)

        # The frequencies cancel with the noise distribution, so the log odds of data vs. noise are score - log(k).
        log_k = np.float32(np.log(noise.shape[1]))
        mask = (targets >= 0)[..., np.newaxis]
        target_error = (
            mask
            * _sigmoid(log_k - np.einsum("rpd,rpd->rp", predicted, target_vectors))[
                ..., np.newaxis
            ]
        )
        noise_error = mask * _sigmoid(predicted @ noise_vectors.mT - log_k)

        gradient = np.zeros_like(self.state[0])
        grad_embedding, grad_position, grad_output = self._parts(gradient)
        _scatter_add(grad_output, targets.clip(0), target_error * predicted)
        _scatter_add(grad_output, noise, -(noise_error.mT @ predicted))
        grad_predicted = (
            target_error * target_vectors - noise_error @ noise_vectors
        ).reshape(inputs.size, -1)[:, :-1]
        grad_embedded = np.zeros_like(embedded)
        for pos, matrix in enumerate(position_weights):
            grad_position[pos] = embedded[pos : pos + inputs.size].T @ grad_predicted
            grad_embedded[pos : pos + inputs.size] += grad_predicted @ matrix.T
        _scatter_add(grad_embedding, inputs, grad_embedded[self.shape.context :])
        return gradient

    def _predict(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded inputs and a predicted vector per full-context position, with a trailing 1 for bias."""
        embeddings, position_weights, _ = self._parts(self.state[0])
        embedded = embeddings.take(inputs, axis=0)
        count = len(inputs) - self.shape.context
        predicted = np.ones((count, self.shape.dimensions + 1), np.float32)
        predicted[:, :-1] = sum(
            embedded[pos : pos + count] @ matrix
            for pos, matrix in enumerate(position_weights)
        )
        return embedded, predicted

    def _parts(self, flat: np.ndarray) -> list[np.ndarray]:
        """Split ``flat`` into views of the input embeddings, position matrices and output embeddings (bias last)."""
        return [
            flat[start:end].reshape(shape)
            for start, end, shape in zip(self._bounds, self._bounds[1:], self._shapes)
        ]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``table[rows] += values`` in place, accumulating over duplicate row indices."""
    flat_indices = rows.reshape(-1, 1) * table.shape[1] + np.arange(table.shape[1])
    # Unpickled arrays carry a copy of their dtype, which triggers a much slower NumPy path. The views avoid that.
    np.add.at(
        table.reshape(-1).view(np.float32),
        flat_indices.ravel(),
        values.ravel().view(np.float32),
    )

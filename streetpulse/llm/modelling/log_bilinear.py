"""A log-bilinear next-symbol model trained with noise-contrastive estimation (NCE).

Based on Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language
models" (2012). The predicted vector is the sum of the context symbols' embeddings, each multiplied
by a position-specific matrix. A symbol's score is the dot product of its output embedding with
that vector, plus a bias.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np

_CONTEXTS_PER_BATCH = 512


@dataclass(frozen=True)
class NceConfig:
    """NCE hyperparameters. Each token is contrasted with ``noise_samples`` unigram samples."""

    dimensions: int = 24
    noise_samples: int = 10
    steps: int = 600
    learning_rate: float = 0.03
    l2: float = 4.0


@dataclass(frozen=True)
class LogBilinear:
    """Log-bilinear model parameters. A batch is a matrix with one row of symbols per context."""

    inputs: np.ndarray
    positions: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls, ngram_counts: np.ndarray, training: NceConfig = NceConfig()
    ) -> "LogBilinear":
        """Train with Adam on ``ngram_counts``, an array with one axis per n-gram position.

        Tokens with the same context and symbol add the same term to the objective. Weighting each
        term by its count therefore trains on every token, at a cost independent of corpus size.
        """
        vocab_size = ngram_counts.shape[-1]
        dim = training.dimensions
        rng = np.random.default_rng(0)
        contexts = np.argwhere(ngram_counts.any(axis=-1))
        data_counts = ngram_counts[tuple(contexts.T)]
        unigram_probs = (data_counts.sum(axis=0) + 1) / (data_counts.sum() + vocab_size)
        n_noise_samples = training.noise_samples * data_counts.sum(axis=1).astype(
            np.int64
        )
        noise_counts = rng.multinomial(n_noise_samples, unigram_probs)
        model = cls(
            rng.normal(0, 0.1, (vocab_size, dim)),
            np.tile(np.eye(dim), (ngram_counts.ndim - 1, 1, 1)),
            rng.normal(0, 0.1, (vocab_size, dim)),
            np.log(unigram_probs),
        )
        if not len(contexts):
            return model

        steps_per_epoch = ceil(len(contexts) / _CONTEXTS_PER_BATCH)
        epochs = (
            rng.permutation(len(contexts))
            for _ in range(ceil(training.steps / steps_per_epoch))
        )
        batches = [
            batch
            for order in epochs
            for batch in np.array_split(order, steps_per_epoch)
        ]
        log_expected_noise = np.log(training.noise_samples * unigram_probs)
        weight_decay = training.l2 / steps_per_epoch
        optimizer = _Adam([model.inputs, model.positions, model.outputs, model.biases])
        for step, batch in enumerate(batches):
            grads = model.slopes(
                contexts[batch],
                data_counts[batch],
                noise_counts[batch],
                log_expected_noise,
                weight_decay,
            )
            optimizer.climb(grads, training.learning_rate * (1 - step / len(batches)))
        return model

    def log_probabilities(self, contexts: np.ndarray) -> np.ndarray:
        """Return the normalized natural-log probability of each symbol given each context."""
        scores = self._predictions(contexts) @ self.outputs.T + self.biases
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def slopes(
        self,
        contexts: np.ndarray,
        data_counts: np.ndarray,
        noise_counts: np.ndarray,
        log_expected_noise: np.ndarray,
        weight_decay: float,
    ) -> list[np.ndarray]:
        """Return the gradients of the regularized log-likelihood of classifying data vs. noise."""
        predictions = self._predictions(contexts)
        logits = predictions @ self.outputs.T + self.biases - log_expected_noise
        grad_scores = data_counts - (data_counts + noise_counts) * (
            0.5 + 0.5 * np.tanh(logits / 2)
        )
        grad_predictions = grad_scores @ self.outputs
        grad_inputs = -weight_decay * self.inputs
        grad_positions = -weight_decay * self.positions
        for position, symbols in enumerate(contexts.T):
            np.add.at(
                grad_inputs, symbols, grad_predictions @ self.positions[position].T
            )
            grad_positions[position] += self.inputs[symbols].T @ grad_predictions
        grad_outputs = grad_scores.T @ predictions - weight_decay * self.outputs
        return [grad_inputs, grad_positions, grad_outputs, grad_scores.sum(axis=0)]

    def _predictions(self, contexts: np.ndarray) -> np.ndarray:
        return sum(
            self.inputs[symbols] @ matrix
            for symbols, matrix in zip(contexts.T, self.positions)
        )


class _Adam:
    """Adam optimizer for in-place gradient ascent, with the standard decay rates."""

    def __init__(self, parameters: list[np.ndarray]) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def climb(self, grads: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), grad in zip(self._state, grads):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param += learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)

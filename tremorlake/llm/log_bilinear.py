"""Hierarchical log-bilinear language model (Mnih and Hinton, 2008), trained with noise-contrastive estimation (NCE).

Context words are embedded, multiplied by position-specific projection matrices, and summed. The resulting vector
predicts the token's class, then its subclass, and so on down to the word. At each level, a candidate's logit is the
dot product of that vector with its output embedding, plus the log of its relative frequency in the training data.
Training only discriminates data from noise sampled by those frequencies (Mnih and Teh, 2012). Scoring computes an
exact softmax at every level.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from typing import Self

import numpy as np

from tremorlake.llm.words import lengths_to_offsets, segment_indices

# Tokens of the same class are trained in groups that share noise samples, so most of the work is matrix multiplication.
_TOKENS_PER_GROUP = 16
_GROUPS_PER_STEP = 128
_SCORING_BATCH_SIZE = 2_048
_MAX_SAFE_EXPONENT = 70
# Initial value of each row's AdaGrad accumulator, which keeps the first updates for rare words small.
_INITIAL_ACCUMULATOR = 1.0


@dataclass(frozen=True)
class TreeLevel:
    """One level of the word hierarchy, with the token ``counts`` of its nodes (words or classes).

    The children of parent ``p`` are the nodes from ``bounds[p]`` up to, but excluding, ``bounds[p + 1]``.
    """

    counts: np.ndarray
    bounds: np.ndarray

    @cached_property
    def parents(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.totals), dtype=np.min_scalar_type(len(self.totals))),
            np.diff(self.bounds),
        )

    @cached_property
    def totals(self) -> np.ndarray:
        return np.add.reduceat(self.counts, self.bounds[:-1])

    def draw(
        self, parents: np.ndarray, n_noise: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample a row of ``n_noise`` children for each parent, weighted by count."""
        starts = (np.cumsum(self.totals) - self.totals)[parents]
        uniform = rng.random((n_noise, len(parents)))
        return np.searchsorted(
            np.cumsum(self.counts)[:-1],
            (starts + uniform * self.totals[parents]).T,
            "right",
        )

    def log_softmax(
        self, output_embeddings: np.ndarray, predicted: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target node, normalised over its siblings."""
        parents = self.parents[targets]
        counts = self.counts.astype(np.float32)
        order = np.argsort(parents, kind="stable")
        log_normalisers = np.empty(len(targets), np.float32)
        target_ranges = pairwise(
            lengths_to_offsets(
                np.bincount(parents, minlength=len(self.totals))
            ).tolist()
        )
        for siblings, (start, end) in zip(
            map(slice, self.bounds, self.bounds[1:]), target_ranges, strict=True
        ):
            for batch_start in range(start, end, _SCORING_BATCH_SIZE):
                batch = order[batch_start : min(batch_start + _SCORING_BATCH_SIZE, end)]
                log_normalisers[batch] = _log_sum_exp(
                    predicted.take(batch, axis=0) @ output_embeddings[siblings].T,
                    counts[siblings],
                )
        return (
            np.einsum("td,td->t", predicted, output_embeddings.take(targets, axis=0))
            + np.log(self.counts)[targets]
            - log_normalisers
        )


def build_frequency_tree(
    counts: np.ndarray, branching: int, depth: int
) -> list[TreeLevel]:
    """Build the levels of the word hierarchy, leaves first.

    Classes are balanced by their sums of square-root counts, which minimises the average scoring cost per token.
    """
    levels = []
    for height in reversed(range(depth)):
        sqrt_counts = np.sqrt(counts)
        parents = (
            (np.cumsum(sqrt_counts) - sqrt_counts)
            * branching**height
            // sqrt_counts.sum()
        )
        levels.append(
            TreeLevel(
                counts,
                np.append(np.flatnonzero(np.diff(parents, prepend=-1)), len(counts)),
            )
        )
        counts = levels[-1].totals
    return levels


class LogBilinear:
    """Log-bilinear model with all parameters stacked in a single matrix.

    ``rows`` holds the input embeddings, each level's output embeddings, and the projection matrices, in that order.
    ``squares`` is the AdaGrad accumulator: each row's running sum of squared gradients, which sets its step size.
    """

    def __init__(
        self,
        levels: Sequence[TreeLevel],
        rows: np.ndarray,
        squared_grad_sums: np.ndarray,
    ) -> None:
        self.levels = levels
        self.rows = rows.astype(np.float32)
        self.squares = squared_grad_sums.astype(np.float32)
        *self._outputs, self._projections = np.cumsum(
            [len(level.counts) for level in [levels[0], *levels]]
        )

    @classmethod
    def untrained(
        cls,
        levels: Sequence[TreeLevel],
        context_size: int,
        embedding_dim: int,
        seed: int,
    ) -> Self:
        """Create a randomly initialised model whose predictions approximate the unigram distribution."""
        shape = (
            sum(len(level.counts) for level in [levels[0], *levels]),
            embedding_dim,
        )
        rows = np.vstack(
            [
                np.random.default_rng(seed).normal(0, 0.05, shape),
                *[np.eye(embedding_dim)] * context_size,
            ]
        )
        return cls(levels, rows, np.full(len(rows), _INITIAL_ACCUMULATOR))

    @property
    def context(self) -> int:
        return (len(self.rows) - self._projections) // self.rows.shape[1]

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each target.

        Each row of ``contexts`` holds the words preceding its target, nearest first.
        """
        _, predicted = self._predict(contexts)
        level_inputs = zip(
            self.levels, self._outputs, self._paths(targets), strict=False
        )
        return sum(
            level.log_softmax(self.rows[offset:], predicted, nodes)
            for level, offset, nodes in level_inputs
        )

    def learn(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        n_noise: int,
        learning_rate: float,
        rng: np.random.Generator,
    ) -> None:
        """Run one pass of mini-batch AdaGrad over the tokens in random order."""
        groups = _group_tokens_by_class(self.levels[0].parents[targets], rng)
        _, *ancestors = self._paths(targets[groups[:, 0]])
        noise = np.stack(
            [
                level.draw(parents, n_noise, rng)
                for level, parents in zip(self.levels, ancestors, strict=True)
            ]
        )
        flat_indices = np.arange(self.rows.size).reshape(self.rows.shape)
        for batch in (
            slice(start, start + _GROUPS_PER_STEP)
            for start in range(0, len(groups), _GROUPS_PER_STEP)
        ):
            token_indices = groups[batch]
            row_indices, grads = self.slopes(
                contexts.take(token_indices, axis=0),
                targets[token_indices],
                token_indices >= 0,
                noise[:, batch],
            )
            np.add.at(self.squares, row_indices, np.einsum("ij,ij->i", grads, grads))
            grads *= (learning_rate / np.sqrt(self.squares[row_indices]))[:, None]
            np.add.at(
                self.rows.ravel(),
                flat_indices.take(row_indices, axis=0).ravel(),
                grads.ravel(),
            )

    def slopes(
        self,
        contexts: np.ndarray,
        targets: np.ndarray,
        valid_mask: np.ndarray,
        noise: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of the NCE log-likelihood as parameter row indices and their gradients.

        Each row of ``targets`` is a group of sibling words, and ``noise`` has one row per group at every level.
        ``valid_mask`` is false for padding, which is excluded from the gradient.
        """
        embedding_dim = self.rows.shape[1]
        log_odds = -math.log(noise.shape[2])
        embedded, predicted = self._predict(contexts.reshape(targets.size, -1))
        predicted = predicted.reshape(*targets.shape, embedding_dim)
        _, *class_rows = map(np.add, self._outputs, self._paths(targets[:, :1]))
        target_rows = self._outputs[0] + targets
        shared_rows = np.hstack([*class_rows, *map(np.add, self._outputs, noise)])
        target_embeddings = self.rows.take(target_rows, axis=0)
        shared_embeddings = self.rows.take(shared_rows, axis=0)

        target_errors = (
            _sigmoid(-np.einsum("gtd,gtd->gt", predicted, target_embeddings) - log_odds)
            * valid_mask
        )[..., None]
        shared_errors = -_sigmoid(
            predicted @ shared_embeddings.transpose(0, 2, 1) + log_odds
        )
        shared_errors[..., : len(class_rows)] += 1
        shared_errors[~valid_mask] = 0
        prediction_grads = (
            target_errors * target_embeddings + shared_errors @ shared_embeddings
        ).reshape(-1, embedding_dim)
        sparse_grads = [
            (contexts, prediction_grads @ self.rows[self._projections :].T),
            (target_rows, target_errors * predicted),
            (shared_rows, shared_errors.transpose(0, 2, 1) @ predicted),
            (
                np.arange(self._projections, len(self.rows)),
                embedded.T @ prediction_grads,
            ),
        ]
        row_indices, grads = zip(
            *(
                (indices.ravel(), grad.reshape(-1, embedding_dim))
                for indices, grad in sparse_grads
            ),
            strict=True,
        )
        return np.concatenate(row_indices), np.concatenate(grads)

    def _paths(self, words: np.ndarray) -> list[np.ndarray]:
        """Return the words followed by their ancestors at each level, up to the root."""
        return list(
            accumulate(
                self.levels, lambda nodes, level: level.parents[nodes], initial=words
            )
        )

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        embedded = self.rows.take(contexts, axis=0).reshape(len(contexts), -1)
        return embedded, embedded @ self.rows[self._projections :]


def _group_tokens_by_class(classes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Arrange token indices into shuffled, fixed-size rows of one class each, padded with -1."""
    shuffled = rng.permutation(len(classes))
    class_sizes = np.bincount(classes)
    offsets = lengths_to_offsets(
        -(-class_sizes // _TOKENS_PER_GROUP) * _TOKENS_PER_GROUP
    )
    groups = np.full(offsets[-1], -1)
    groups[segment_indices(offsets[:-1], class_sizes)] = shuffled[
        np.argsort(classes[shuffled], kind="stable")
    ]
    return rng.permutation(groups.reshape(-1, _TOKENS_PER_GROUP))


def _log_sum_exp(scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the count-weighted log-sum-exp of each row.

    The numerically stable form doubles the cost, so it is used only for rows at risk of overflow or underflow.
    """
    with np.errstate(over="ignore", divide="ignore"):
        log_sums = np.log(np.exp(scores) @ counts)
    if len(unstable_rows := np.flatnonzero(np.abs(log_sums) > _MAX_SAFE_EXPONENT)):
        log_sums[unstable_rows] = np.logaddexp.reduce(
            scores[unstable_rows] + np.log(counts), axis=1
        )
    return log_sums


def _sigmoid(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-x))

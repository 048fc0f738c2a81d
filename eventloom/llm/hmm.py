"""A hidden Markov model over integer symbols, trained with Baum-Welch across partitions.

Uses the scaled forward-backward recursions from Rabiner (1989). Each task processes all its
sequences together, one time step at a time, so each step is one small matrix multiplication.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.ragged import RaggedArray
from eventloom.llm.tasks import Batches, map_partitions, iter_slices

SYMBOL_TYPE = np.dtype("<u2")
# Training stores a state distribution per position, so long sequences are split into segments.
TRAINING_SEGMENT_LENGTH = 2048
TRAINING_SLICE_BYTES = 1024 * 1024
# Initial self-transition probability, and initial spread of emissions across states.
INITIAL_SELF_TRANSITION_PROB = 0.9
INITIAL_EMISSION_SPREAD = 1.0


class PackedSequences:
    """Variable-length sequences packed in time-major order, longest sequence first."""

    def __init__(self, sequences: RaggedArray):
        lengths = sequences.lengths
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self._starts = np.concatenate([[0], np.cumsum(batch_sizes)])
        self.count = len(lengths)
        self.places = self._starts[sequences.places()] + np.repeat(
            length_ranks, lengths
        )
        self.symbols = np.empty(len(sequences.values), np.intp)
        self.symbols[self.places] = sequences.values

    def steps(self) -> Iterator[slice]:
        """Iterate over the slices of `symbols`, one per time step."""
        return starmap(slice, pairwise(self._starts))


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A discrete HMM defined by its initial state, transition and emission probabilities."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def _forward(
        self, packed: PackedSequences
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each step's slice, filtered state distribution and conditional symbol probability."""
        prior = np.tile(self.start, (packed.count, 1))
        ones = np.ones(len(self.start))
        for step in packed.steps():
            alpha = self.emissions.take(packed.symbols[step], axis=0)
            alpha *= prior[: len(alpha)]
            scale = alpha @ ones
            alpha /= scale[:, None]
            prior = alpha @ self.transitions
            yield step, alpha, scale

    def log10_likelihoods(self, sequences: RaggedArray) -> np.ndarray:
        """Return each sequence's exact log10 likelihood over all state paths, at any length."""
        packed = PackedSequences(sequences)
        scales = np.empty(len(packed.symbols))
        for step, _, scale in self._forward(packed):
            scales[step] = scale
        return sequences.holding(np.log10(scales)[packed.places]).sums()

    def expected_counts(self, sequences: RaggedArray) -> np.ndarray:
        """Return expected counts for `start`, `transitions` and `emissions`, stacked in order."""
        packed = PackedSequences(sequences)
        num_states = len(self.start)
        forward_steps = list(self._forward(packed))
        posterior = np.empty((num_states, len(packed.symbols)))
        transition_weights = np.zeros((num_states, num_states))
        beta = np.ones((packed.count, num_states))
        weighted_beta = np.empty((0, num_states))
        while forward_steps:
            step, alpha, scale = forward_steps.pop()
            transition_weights += alpha[: len(weighted_beta)].T @ weighted_beta
            beta[: len(weighted_beta)] = weighted_beta @ self.transitions.T
            posterior[:, step] = (alpha * beta[: len(alpha)]).T
            weighted_beta = self.emissions.take(packed.symbols[step], axis=0)
            weighted_beta *= beta[: len(alpha)]
            weighted_beta /= scale[:, None]
        emission_counts = [
            np.bincount(packed.symbols, weights, len(self.emissions))
            for weights in posterior
        ]
        start_counts = posterior[:, next(packed.steps())].sum(axis=1)
        return np.vstack(
            [
                start_counts,
                transition_weights * self.transitions,
                np.transpose(emission_counts),
            ]
        )


def _normalize(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)


def _aggregate_expected_counts(
    sequences: DataFrame, model: HiddenMarkovModel
) -> np.ndarray:
    """Run the E-step in one pass over all sequences. Each task shuffles one fixed-size table."""
    num_symbols, num_states = model.emissions.shape

    def compute_partition_counts(batches: Batches) -> Batches:
        total = np.zeros((1 + num_states + num_symbols, num_states))
        for batch in batches:
            for row_slice in iter_slices(batch["symbols"], TRAINING_SLICE_BYTES):
                full_sequences = RaggedArray.of_binaries(
                    batch["symbols"][row_slice], SYMBOL_TYPE
                )
                total += model.expected_counts(
                    full_sequences.cut(TRAINING_SEGMENT_LENGTH)
                )
        if total.any():
            yield pa.record_batch(
                {"cell": np.arange(total.size), "uses": total.ravel()}
            )

    partial_counts = map_partitions(
        sequences.select("symbols"), compute_partition_counts, "cell long, uses double"
    )
    summed = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros((1 + num_states + num_symbols, num_states))
    counts.flat[summed["cell"].to_numpy()] = summed["uses"].to_numpy()
    return counts


def fit_hmm(
    sequences: DataFrame,
    symbol_weights: np.ndarray,
    num_states: int,
    iterations: int,
    seed: int = 0,
) -> HiddenMarkovModel:
    """Fit an HMM to the `symbols` column, which holds non-empty, packed `SYMBOL_TYPE` arrays.

    `symbol_weights` are positive overall symbol frequencies. Each state's emissions start as a
    random perturbation of them and are smoothed towards them with about one pseudocount per
    symbol, so no probability is ever 0.
    """
    symbol_prior = _normalize(symbol_weights.astype(float), 0)[:, None]
    noise = np.random.default_rng(seed).lognormal(
        0, INITIAL_EMISSION_SPREAD, (len(symbol_prior), num_states)
    )
    transitions = (
        INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
        + (1 - INITIAL_SELF_TRANSITION_PROB) / num_states
    )
    model = HiddenMarkovModel(
        np.full(num_states, 1 / num_states),
        transitions,
        _normalize(symbol_prior * noise, 0),
    )
    for _ in range(iterations):
        start_counts, transition_counts, emission_counts = np.split(
            _aggregate_expected_counts(sequences, model), [1, 1 + num_states]
        )
        model = HiddenMarkovModel(
            _normalize(start_counts[0] + 1 / num_states, 0),
            _normalize(transition_counts + 1 / num_states, 1),
            _normalize(
                emission_counts + symbol_prior * len(symbol_prior) / num_states, 0
            ),
        )
    return model

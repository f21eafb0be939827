"""Forward and forward-backward algorithms for a hidden Markov model, with Rabiner's scaling.

Each block of symbol sequences is stored in time-major order, longest sequence first, so that each time step
is a single matrix product over all active sequences.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from starmart.llm.text import sizes_to_bounds, concat_ranges


class HiddenMarkov(NamedTuple):
    """Probabilities or expected counts: ``start[state]``, ``transition[state, next]``, ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


def log10_likelihoods(
    model: HiddenMarkov, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute each sequence's exact log10 probability, summing over all state paths with the forward algorithm."""
    time_major, steps, positions = _to_time_major(symbols, lengths)
    scales = np.empty(len(symbols))
    ones = np.ones(len(model.start))
    predicted = np.tile(model.start, (len(lengths), 1))
    for start, stop in steps:
        forward = model.emission.take(time_major[start:stop], axis=0)
        forward *= predicted[: stop - start]
        forward /= np.dot(forward, ones, out=scales[start:stop])[:, None]
        predicted = forward @ model.transition
    return np.add.reduceat(np.log10(scales)[positions], sizes_to_bounds(lengths)[:-1])


def expected_counts(
    model: HiddenMarkov, symbols: np.ndarray, lengths: np.ndarray
) -> HiddenMarkov:
    """Compute the expected start, transition and emission counts with the forward-backward algorithm."""
    start_probs, transition, emission = (probs.astype(np.float32) for probs in model)
    time_major, steps, _ = _to_time_major(symbols, lengths)
    likelihoods = emission.take(time_major, axis=0)
    ones = np.ones_like(start_probs)
    occupancy = np.empty_like(likelihoods)
    predicted = np.tile(start_probs, (len(lengths), 1))
    for start, stop in steps:
        step_likelihoods = likelihoods[start:stop]
        predicted = predicted[: stop - start]
        step_likelihoods /= ((step_likelihoods * predicted) @ ones)[:, None]
        predicted = (
            np.multiply(step_likelihoods, predicted, out=occupancy[start:stop])
            @ transition
        )

    # The backward pass multiplies both arrays by the backward variable, making ``occupancy`` the state posterior.
    transition_weights = np.zeros(transition.shape)
    transition_t = np.ascontiguousarray(transition.T)
    for (prev_start, _), (start, stop) in reversed(list(pairwise(steps))):
        prev_active = slice(prev_start, prev_start + stop - start)
        transition_weights += occupancy[prev_active].T @ likelihoods[start:stop]
        backward = likelihoods[start:stop] @ transition_t
        occupancy[prev_active] *= backward
        likelihoods[prev_active] *= backward
    emission_counts = np.stack(
        [
            np.bincount(time_major, posterior, len(emission))
            for posterior in occupancy.T
        ],
        axis=1,
    )
    return HiddenMarkov(
        occupancy[: len(lengths)].sum(axis=0, dtype=float),
        transition_weights * transition,
        emission_counts,
    )


def _to_time_major(
    symbols: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, list[tuple[int, int]], np.ndarray]:
    """Return the symbols in time-major order, the bounds of each time step, and each symbol's new position."""
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    bounds = sizes_to_bounds(len(lengths) - np.cumsum(np.bincount(lengths))[:-1])
    positions = bounds[concat_ranges(np.zeros_like(lengths), lengths)] + np.repeat(
        ranks, lengths
    )
    time_major = np.empty(len(symbols), np.intp)
    time_major[positions] = symbols
    return time_major, list(pairwise(bounds.tolist())), positions

"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

from itertools import pairwise

import numpy as np

from tillstream.llm.tokens import parent_indices_from_offsets


def forward_backward(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label posteriors and expected transition counts.

    ``emissions[token, label]`` and ``transitions[label, next_label]`` are log potentials. Sequence
    ``i`` spans tokens ``offsets[i]:offsets[i + 1]``.
    """
    packed_indices, step_slices = _pack_sequences(offsets)
    potentials = np.empty(emissions.shape)
    potentials[packed_indices] = np.exp(
        emissions - emissions.max(axis=1, keepdims=True)
    )
    transition_potentials = np.exp(transitions - transitions.max())
    ones = np.ones((len(transition_potentials), 1))
    step_pairs = [
        (slice(prev.start, prev.start + curr.stop - curr.start), curr)
        for prev, curr in pairwise(step_slices)
    ]

    normalizers = potentials @ ones
    forward = potentials / normalizers
    for prev, curr in step_pairs:
        unnormalized = forward[prev] @ transition_potentials * potentials[curr]
        normalizers[curr] = unnormalized @ ones
        forward[curr] = unnormalized / normalizers[curr]

    potentials /= normalizers
    backward = np.ones(emissions.shape)
    pair_weights = np.zeros(transition_potentials.shape)
    for prev, curr in reversed(step_pairs):
        weighted_backward = potentials[curr] * backward[curr]
        backward[prev] = weighted_backward @ transition_potentials.T
        pair_weights += forward[prev].T @ weighted_backward
    forward *= backward
    return forward.take(packed_indices, axis=0), pair_weights * transition_potentials


def _pack_sequences(offsets: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Pack tokens in time-major order, longest sequence first, so each time step is one slice."""
    lengths = np.diff(offsets)
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    seq_ids = parent_indices_from_offsets(offsets)
    steps = np.arange(offsets[-1]) - offsets[seq_ids]
    step_offsets = np.append(0, np.cumsum(np.bincount(steps)))
    return step_offsets[steps] + ranks[seq_ids], [
        slice(*bounds) for bounds in pairwise(step_offsets.tolist())
    ]

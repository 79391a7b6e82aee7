"""Exact nearest-codeword search using partial distances in the Walsh-Hadamard domain.

See Lu, Pan and Sun, "Efficient codeword search algorithm based on Hadamard transform" (2000). The
transform uses only addition and subtraction, and scales every squared distance by the vector
length. All arithmetic is therefore exact, and works on both int64 and Python integers.
"""

from __future__ import annotations

import numpy as np

from fitsync.llm.arrays import is_run_start

# Number of leading coefficients used to pick an initial candidate. Its distance is the upper bound
# for pruning the other candidates.
_LEADING_COUNT = 2


def next_power_of_two(length: int) -> int:
    return 1 << max(length - 1, 0).bit_length()


def walsh_transform(rows: np.ndarray) -> np.ndarray:
    """Zero-pad each row to a power of two and return its transform in sequency order."""
    length = next_power_of_two(rows.shape[1])
    values = np.zeros((len(rows), length), rows.dtype)
    values[:, : rows.shape[1]] = rows
    sequency_order = np.zeros(1, np.int64)
    while (half := len(sequency_order)) < length:
        first, second = values.reshape(-1, 2, half).swapaxes(0, 1)
        values = np.stack([first + second, first - second], axis=1).reshape(-1, length)
        sequency_order = np.concatenate(
            [2 * sequency_order, 2 * sequency_order[::-1] + 1]
        )
    return values[:, sequency_order]


def nearest_entries(
    parts: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each subvector's nearest codebook entry and the squared distance to it.

    Ties go to the lowest index.
    """
    part_coeffs = walsh_transform(parts).T.copy()
    entry_coeffs = walsh_transform(entries).T.copy()
    leading_dist = (
        (part_coeffs[:_LEADING_COUNT, :, None] - entry_coeffs[:_LEADING_COUNT, None, :])
        ** 2
    ).sum(axis=0)
    upper_bound = (
        (part_coeffs - entry_coeffs[:, leading_dist.argmin(axis=1)]) ** 2
    ).sum(axis=0)

    part_idx, entry_idx = np.nonzero(leading_dist <= upper_bound[:, None])
    dist = leading_dist[part_idx, entry_idx]
    for part_coeff, entry_coeff in zip(
        part_coeffs[_LEADING_COUNT:], entry_coeffs[_LEADING_COUNT:]
    ):
        dist += (part_coeff[part_idx] - entry_coeff[entry_idx]) ** 2
        candidates = np.flatnonzero(dist <= upper_bound[part_idx])
        part_idx = part_idx[candidates]
        entry_idx = entry_idx[candidates]
        dist = dist[candidates]

    min_dist = np.minimum.reduceat(dist, np.flatnonzero(is_run_start(part_idx)))
    best_idx = np.flatnonzero(dist == min_dist[part_idx])
    return entry_idx[best_idx[is_run_start(part_idx[best_idx])]], min_dist // len(
        part_coeffs
    )

"""Count pairs of frequency-ranked ids using a tiled co-occurrence matrix.

The matrix is split into square tiles. The most frequent ids come first, so a few dense tiles near
the top-left corner hold a large share of all occurrences. Pairs in those tiles are indexed directly
by cell and counted with ``bincount``, without hashing or sorting. All other tiles are sparse; their
pairs are sorted and counted in coordinate (COO) format.
"""

from __future__ import annotations

import numpy as np

from fitsync.llm.arrays import count_by_key

TILE_SIDE = 128

# A tile is dense if it has at least one occurrence per this many cells, which bounds the number of
# counters allocated per occurrence.
CELLS_PER_OCCURRENCE = 16

# Only tiles within this many rows and columns of the top-left corner can be dense.
_DENSE_CORNER_SIDE = 256

_CELLS_PER_TILE = TILE_SIDE**2


def count_pairs(
    ids: np.ndarray, left_indices: np.ndarray, right_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left id, right id and count of each distinct pair, given indices into ``ids``."""
    bands, offsets = np.divmod(ids, TILE_SIDE)
    bands = np.minimum(bands, _DENSE_CORNER_SIDE)
    tile_ids = bands[left_indices] * (_DENSE_CORNER_SIDE + 1) + bands[right_indices]
    tile_counts = np.bincount(
        tile_ids, minlength=(_DENSE_CORNER_SIDE + 1) ** 2
    ).reshape(_DENSE_CORNER_SIDE + 1, -1)
    tile_rows, tile_cols = np.nonzero(
        tile_counts[:-1, :-1] * CELLS_PER_OCCURRENCE >= _CELLS_PER_TILE
    )
    slot_by_tile = np.full(tile_counts.shape, -1)
    slot_by_tile[tile_rows, tile_cols] = np.arange(len(tile_rows))
    slots = slot_by_tile.ravel()[tile_ids]
    is_dense = slots >= 0

    cells = (
        slots[is_dense] * _CELLS_PER_TILE
        + offsets[left_indices[is_dense]] * TILE_SIDE
        + offsets[right_indices[is_dense]]
    )
    dense_counts = np.bincount(
        cells, minlength=len(tile_rows) * _CELLS_PER_TILE
    ).reshape(-1, TILE_SIDE, TILE_SIDE)
    cell_slots, cell_rows, cell_cols = nonzero_cells = np.nonzero(dense_counts)

    sparse_keys, sparse_counts = count_by_key(
        left_indices[~is_dense].astype(np.int64) * len(ids) + right_indices[~is_dense]
    )
    sparse_left, sparse_right = np.divmod(sparse_keys, len(ids))
    return (
        np.concatenate(
            [tile_rows[cell_slots] * TILE_SIDE + cell_rows, ids[sparse_left]]
        ),
        np.concatenate(
            [tile_cols[cell_slots] * TILE_SIDE + cell_cols, ids[sparse_right]]
        ),
        np.concatenate([dense_counts[nonzero_cells], sparse_counts]),
    )

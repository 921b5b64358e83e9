"""Compare the full shingle sets in a tile: two blocks of an LSH bucket, or one block with itself.

A tile has one row per set, with its `doc_id`, `copies`, `clique`, packed `shingles`, `block` and
`earlier_buckets`. The `low` and `high` columns identify the two blocks.
"""

import numpy as np
import pyarrow as pa

from matchform.llm.ragged import Ragged

# Maximum cells per chunk of the binary incidence matrix used to compute set intersections.
_MATRIX_CELLS = 2**22


def list_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the `left_id`, `right_id` and `jaccard` of each link (near-duplicate pair)."""
    left, right, jaccard = _verify(tile, threshold)
    ids = tile["doc_id"].to_numpy()
    left_ids, right_ids = np.sort([ids[left], ids[right]], axis=0)
    return pa.table({"left_id": left_ids, "right_id": right_ids, "jaccard": jaccard})


def summarize_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked `node`, its connected component's minimum id (`towards`) and `n_links`."""
    left, right, _ = _verify(tile, threshold)
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    ids = tile["doc_id"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, src, tile["copies"].to_numpy()[dst])
    min_ids = ids.copy()
    while np.any(min_ids[left] != min_ids[right]):
        np.minimum.at(min_ids, src, min_ids[dst])
    is_linked = n_links > 0
    return pa.table(
        {
            "node": ids[is_linked],
            "towards": min_ids[is_linked],
            "n_links": n_links[is_linked],
        }
    )


def _verify(
    tile: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the two row indices and exact Jaccard similarity of each link in this tile.

    Excludes links within a clique and links already found by an earlier band.
    """
    sets = Ragged.of_rows(
        [np.frombuffer(s, np.uint64) for s in tile["shingles"].to_pylist()]
    )
    blocks = tile["block"].to_numpy()
    low = tile["low"][0]
    high = tile["high"][0]
    rows, columns = (np.flatnonzero(blocks == block.as_py()) for block in (low, high))
    intersections = _intersection_sizes(sets, rows, columns)
    cliques = tile["clique"].to_numpy()
    jaccard = intersections / (
        sets.sizes[rows, None] + sets.sizes[columns] - intersections
    )
    is_link = (jaccard >= threshold) & (cliques[rows, None] != cliques[columns])
    row_idx, col_idx = np.nonzero(np.triu(is_link, 1) if low == high else is_link)
    earlier_buckets = tile["earlier_buckets"].combine_chunks().flatten().to_numpy()
    for band in earlier_buckets.reshape(len(sets), -1).T:
        is_new = band[rows[row_idx]] != band[columns[col_idx]]
        row_idx = row_idx[is_new]
        col_idx = col_idx[is_new]
    return rows[row_idx], columns[col_idx], jaccard[row_idx, col_idx]


def _intersection_sizes(
    sets: Ragged, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each set in `rows` with every other set in `columns`."""
    order = np.argsort(sets.values)
    is_duplicate = np.diff(sets.values[order]) == 0
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    # Only values that occur in multiple sets get an id and a matrix column.
    value_ids = (np.cumsum(equals_next & ~equals_prev) - 1)[equals_prev | equals_next]
    set_ids = sets.owners[order[equals_prev | equals_next]]
    intersections = np.zeros((len(rows), len(columns)))
    chunk_size = _MATRIX_CELLS // len(sets)
    n_values = value_ids.max(initial=-1) + 1
    for offset in range(0, n_values, chunk_size):
        start, end = np.searchsorted(value_ids, [offset, offset + chunk_size])
        matrix = np.zeros((len(sets), min(chunk_size, n_values - offset)), np.float32)
        matrix[set_ids[start:end], value_ids[start:end] - offset] = 1
        intersections += matrix[rows] @ matrix[columns].T
    return intersections

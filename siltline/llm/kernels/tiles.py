"""All-pairs comparison within each tile of a bucket. Each tile emits at most one row per set, not one per pair."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from siltline.llm.kernels.arrays import (
    Batches,
    flatten_bytes,
    sizes_to_offsets,
    iter_runs,
    rebatch_by_key,
)
from siltline.llm.kernels.shingles import NUM_MIN_HASHES, chunked_shingle_sets

MATRIX_CELLS = 1 << 22
# Value of ``side`` in a diagonal tile, which compares a block with itself.
BOTH_SIDES = 0


def intersection_sizes(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the pairwise intersection sizes of concatenated sets. Only off-diagonal entries are meaningful."""
    order = np.argsort(values)
    values = values[order]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_duplicate = np.zeros(len(values) + 1, bool)
    is_duplicate[1:-1] = values[1:] == values[:-1]
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared])
    intersections = np.zeros((len(sizes), len(sizes)), np.int32)
    for chunk in iter_runs(columns // (MATRIX_CELLS // len(sizes) + 1)):
        chunk_columns = columns[chunk] - columns[chunk.start]
        incidence = np.zeros((len(sizes), chunk_columns[-1] + 1), np.float32)
        incidence[set_indices[chunk], chunk_columns] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections


def _owned_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each tile with its candidate pairs, skipping pairs already compared in a shared ``earlier`` bucket."""
    sides = batch["side"].to_numpy()
    earlier_buckets = batch["earlier"].flatten().to_numpy()
    counts = batch["earlier"].value_lengths().to_numpy()
    offsets = sizes_to_offsets(counts)
    for tile in iter_runs(batch["tile"].to_numpy()):
        side = sides[tile]
        is_new_pair = (
            intersection_sizes(
                earlier_buckets[offsets[tile.start] : offsets[tile.stop]], counts[tile]
            )
            == 0
        )
        left, right = np.nonzero(
            is_new_pair & ((side[:, None] != side) | (side == BOTH_SIDES))
        )
        if (in_upper_triangle := left < right).any():
            yield tile, left[in_upper_triangle], right[in_upper_triangle]


def screen_tiles(batches: Batches, least_agreement: int) -> Batches:
    """Keep rows that match a candidate on at least ``least_agreement`` MinHash values, and drop ``sketch``."""
    chunk_size = MATRIX_CELLS // NUM_MIN_HASHES
    for batch in rebatch_by_key(batches, "tile"):
        sketches = flatten_bytes(batch["sketch"])[0].reshape(-1, NUM_MIN_HASHES)
        has_match = np.zeros(len(batch), bool)
        for tile, left, right in _owned_pairs(batch):
            for start in range(0, len(left), chunk_size):
                left_rows = left[start : start + chunk_size] + tile.start
                right_rows = right[start : start + chunk_size] + tile.start
                is_match = (sketches[left_rows] == sketches[right_rows]).sum(
                    axis=1
                ) >= least_agreement
                has_match[left_rows[is_match]] = has_match[right_rows[is_match]] = True
        yield batch.drop_columns("sketch").filter(has_match)


def _connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node of a small graph with the smallest node index in its connected component."""
    root = np.arange(num_nodes)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def link_tiles(batches: Batches, width: int, threshold: float) -> Batches:
    """Verify candidate pairs by the Jaccard similarity of their full texts.

    Yields one row per linked set and tile. ``links`` counts the documents it matches in that tile,
    and ``leader`` is the representative of its connected component.
    """
    for batch in rebatch_by_key(batches, "tile"):
        copy_counts = batch["copies"].to_numpy()
        link_counts = np.zeros(len(batch), np.int64)
        leaders = np.arange(len(batch))
        for tile, left, right in _owned_pairs(batch):
            shingle_sets = chunked_shingle_sets(batch[tile], width)
            sizes = np.array(list(map(len, shingle_sets)))
            intersections = intersection_sizes(np.concatenate(shingle_sets), sizes)[
                left, right
            ]
            is_link = (
                intersections / (sizes[left] + sizes[right] - intersections)
                >= threshold
            )
            left, right = left[is_link], right[is_link]
            np.add.at(link_counts[tile], left, copy_counts[tile][right])
            np.add.at(link_counts[tile], right, copy_counts[tile][left])
            leaders[tile] = tile.start + _connected_components(
                len(shingle_sets), left, right
            )
        result = pa.record_batch(
            {
                "set_id": batch["set_id"],
                "leader": batch["set_id"].take(leaders),
                "links": link_counts,
            }
        )
        yield result.filter(link_counts > 0)

"""The dot-product heuristic for vector bin packing (Panigrahy, Talwar, Uyeda and Wieder, 2011)."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

DIMENSIONS = ("n_bytes", "n_tokens", "n_rows")


def place_by_dot_product(demands: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Greedily assign each demand vector to the bin whose remaining capacity has the highest dot product with it."""
    capacity = capacity.copy()
    assignments = np.empty(len(demands), np.int32)
    for i, demand in enumerate(demands):
        assignments[i] = best_bin = (capacity @ demand).argmax()
        capacity[best_bin] -= demand
    return assignments


def make_lane_packer(
    capacity: np.ndarray, scale: np.ndarray
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that packs one lane's groups, largest first, into shards with the given ``capacity``.

    ``scale`` normalizes the dimensions so that they are comparable.
    """

    def pack(groups: pa.Table) -> pa.Table:
        groups = groups.sort_by(
            [(name, "descending") for name in (*DIMENSIONS, "digest", "part")]
        )
        demands = np.column_stack([groups[name].to_numpy() for name in DIMENSIONS])
        return groups.append_column(
            "shard", pa.array(place_by_dot_product(demands * scale, capacity * scale))
        )

    return pack

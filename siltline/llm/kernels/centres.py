"""Compute the centre of each cluster of similar shingle sets and find the sets close to it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from siltline.llm.kernels.arrays import Batches, iter_runs, rebatch_by_key
from siltline.llm.kernels.shingles import chunked_shingle_sets

# Prevents floating-point rounding from accepting a set that is exactly at the bound.
MARGIN = 1e-6


def find_centres(batches: Batches, width: int) -> Batches:
    """Compute each cluster's ``centre``: the shingles present in a majority of its sampled texts.

    Expects a few texts per cluster, sorted by the cluster ID column ``crowd``.
    """
    for batch in rebatch_by_key(batches, "crowd"):
        for cluster_slice in iter_runs(batch["crowd"].to_numpy()):
            sets = chunked_shingle_sets(batch[cluster_slice], width)
            shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
            centre = shingles[2 * counts > len(sets)].tobytes()
            yield pa.record_batch(
                {"crowd": batch["crowd"][cluster_slice][:1], "centre": [centre]}
            )


def is_close(shingles: np.ndarray, centre: np.ndarray, threshold: float) -> bool:
    """Return whether a set is guaranteed to meet the Jaccard threshold with every other set close to this centre.

    The intersection of two sets contains at least the centre minus the shingles missing from either.
    Their union contains at most the centre plus the extra shingles of either. Each set may use up
    to half of the slack allowed by the threshold.
    """
    num_shared = len(np.intersect1d(shingles, centre, assume_unique=True))
    num_missing = len(centre) - num_shared
    num_extra = len(shingles) - num_shared
    return (
        num_missing + threshold * num_extra < (1 - threshold) * len(centre) / 2 - MARGIN
    )


def keep_close(batches: Batches, width: int, threshold: float) -> Batches:
    """Keep the rows whose ``text`` is close to their ``centre``, and drop those two columns."""
    for batch in filter(len, batches):
        centres = (
            np.frombuffer(centre.as_py(), np.uint64) for centre in batch["centre"]
        )
        mask = [
            is_close(shingles, centre, threshold)
            for shingles, centre in zip(chunked_shingle_sets(batch, width), centres)
        ]
        yield batch.drop_columns(["text", "centre"]).filter(mask)

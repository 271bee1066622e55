"""Find maximal repeats with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004).

Each task receives all distinct pieces for its anchors. Suffixes that share a window have the anchor
at the same offset, and can only start a maximal repeat where the bytes before the anchor diverge.
The suffix array therefore only indexes suffixes that start at these branch points.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from siltline.llm.kernels.arrays import (
    Batches,
    flatten_bytes,
    sizes_to_offsets,
    chunk_slices,
    ranges,
    rebatch_by_key,
)

CHUNK_SUFFIXES = 20_000
# Sentinel in the longest common prefix (LCP) array, marking a boundary that no interval may span.
APART = -1


class PaddedStrings(NamedTuple):
    """Byte strings stored as matrix rows, each right-padded with at least one zero."""

    matrix: np.ndarray
    lengths: np.ndarray

    @classmethod
    def cut(
        cls, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> PaddedStrings:
        width = lengths.max() + 1
        rows = sliding_window_view(np.pad(data, (0, width)), width)[starts]
        return cls(rows * (np.arange(width) < lengths[:, None]), lengths)

    def sort(
        self, indices: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort the selected strings within their ascending groups and return the sorted indices and LCP array."""
        strings = self.matrix[indices].view(f"S{self.matrix.shape[1]}").ravel()
        indices = indices[np.lexsort((self.lengths[indices], strings, groups))]
        rows = self.matrix[indices]
        lengths = self.lengths[indices]
        is_mismatch = rows[1:] != rows[:-1]
        is_mismatch[
            np.arange(len(is_mismatch)), np.minimum(lengths[1:], lengths[:-1])
        ] = True
        return indices, np.where(
            groups[1:] == groups[:-1], is_mismatch.argmax(axis=1), APART
        )


def prefix_intervals(lcp: np.ndarray) -> np.ndarray:
    """Return the start, end and depth of each node in the LCP interval tree, using a stack-based scan."""
    intervals, stack = [], [(APART, 0)]
    for index, prefix_length in enumerate([*lcp.tolist(), APART]):
        start = index
        while prefix_length < stack[-1][0]:
            depth, start = stack.pop()
            intervals += start, index + 1, depth
        if prefix_length > stack[-1][0]:
            stack.append((prefix_length, start))
    return np.array(intervals, np.int64).reshape(-1, 3).T


class Occurrences(NamedTuple):
    """Repeat occurrences as parallel arrays: piece index, bytes before the anchor, length and earliest piece index."""

    piece: np.ndarray
    lead: np.ndarray
    length: np.ndarray
    earliest: np.ndarray


def maximal_repeats(pieces: pa.RecordBatch, window: int) -> Iterator[Occurrences]:
    """Yield occurrences of left- and right-maximal repeats of at least ``window`` bytes shared by multiple pieces."""
    data, offsets = flatten_bytes(pieces["content"])
    leads = pieces["lead"].to_numpy()
    anchor_offsets = offsets[:-1] + leads
    left = PaddedStrings.cut(data[::-1], len(data) - anchor_offsets, leads)
    right = PaddedStrings.cut(data, anchor_offsets, offsets[1:] - anchor_offsets)
    doc_ids = pieces["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    corpus_order = np.lexsort(
        (pieces["start"].to_numpy() + leads, pieces["text_hash"].to_numpy(), doc_ids)
    )
    ranks = np.argsort(corpus_order)

    left_order, lcp = left.sort(np.arange(len(pieces)), pieces["anchor"].to_numpy())
    branches = prefix_intervals(lcp)
    for chunk in chunk_slices(branches[1] - branches[0], CHUNK_SUFFIXES):
        start, end, depth = branches[:, chunk]
        branch_ids = np.repeat(np.arange(len(start)), end - start)
        lead = np.repeat(depth, end - start)
        suffixes, lcp = right.sort(left_order[ranges(start, end - start)], branch_ids)
        meets_min_length = (lcp != APART) & (lcp + lead[1:] >= window)
        intervals = prefix_intervals(np.where(meets_min_length, lcp + lead[1:], APART))

        # A suffix at the start of its piece cannot be extended left, so give it a unique sentinel.
        prev_byte = np.where(
            lead < leads[suffixes],
            left.matrix[suffixes, lead],
            -1 - np.arange(len(suffixes)),
        )
        change_counts = sizes_to_offsets(prev_byte[1:] != prev_byte[:-1])
        start, end, length = intervals[
            :, change_counts[intervals[1] - 1] > change_counts[intervals[0]]
        ]

        sizes = end - start
        members = ranges(start, sizes)
        earliest = corpus_order[
            np.minimum.reduceat(ranks[suffixes[members]], sizes_to_offsets(sizes)[:-1])
        ]
        yield Occurrences(
            suffixes[members],
            lead[members],
            np.repeat(length, sizes),
            np.repeat(earliest, sizes),
        )


def _build_match_batch(
    pieces: pa.RecordBatch, indices: np.ndarray, offset: np.ndarray, length: np.ndarray
) -> pa.RecordBatch:
    matches = pieces.drop_columns(["content", "lead"]).take(indices)
    matches = matches.append_column("offset", pa.array(offset, pa.int32()))
    return matches.append_column("length", pa.array(length, pa.int32()))


def list_repeats(batches: Batches, window: int) -> Batches:
    """Yield one row per repeat and piece, with its ``offset`` in the piece, ``length`` and first occurrence."""
    for pieces in rebatch_by_key(batches, "anchor"):
        leads = pieces["lead"].to_numpy()
        starts = pieces["start"].to_numpy()
        for piece, lead, length, earliest in maximal_repeats(pieces, window):
            origin = pieces.select(["doc_id", "text_hash"]).take(earliest)
            origin = origin.append_column(
                "start", pa.array(starts[earliest] + leads[earliest] - lead, pa.int32())
            )
            yield _build_match_batch(
                pieces, piece, leads[piece] - lead, length
            ).append_column("origin", origin.to_struct_array())


def cover_repeats(batches: Batches, window: int) -> Batches:
    """Yield one span per piece covering repeats that also occur earlier. It is contiguous as all contain the anchor."""
    for pieces in rebatch_by_key(batches, "anchor"):
        bytes_before, bytes_after = np.zeros((2, len(pieces)), np.int64)
        for piece, lead, length, earliest in maximal_repeats(pieces, window):
            is_duplicate = piece != earliest
            np.maximum.at(bytes_before, piece[is_duplicate], lead[is_duplicate])
            np.maximum.at(
                bytes_after, piece[is_duplicate], (length - lead)[is_duplicate]
            )
        covered = np.flatnonzero(bytes_after)
        yield _build_match_batch(
            pieces,
            covered,
            (pieces["lead"].to_numpy() - bytes_before)[covered],
            (bytes_before + bytes_after)[covered],
        )

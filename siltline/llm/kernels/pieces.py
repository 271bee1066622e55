"""Split texts into overlapping pieces using minimizers (Roberts et al., 2004; Schleimer et al., 2003).

A window's minimizer, or *anchor*, is its fixed-length substring with the smallest hash. Identical
windows have the same anchor at the same offset. A *piece* is a run of consecutive windows that
share an anchor.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from siltline.llm.kernels.arrays import (
    Batches,
    flatten_bytes,
    splitmix64,
    rebatch_by_text_size,
)

BLOCK_WINDOWS = 1 << 15
CHUNK_BYTES = 8 << 20


def _anchor_offsets(data: np.ndarray, window: int, anchor_bytes: int) -> np.ndarray:
    """Return the start offset of each window's leftmost minimizer. ``anchor_bytes`` must be a power of two."""
    hashes, span = data * np.uint32(0x9E3779B1), 1
    while span < anchor_bytes:
        hashes = (hashes[:-span] ^ hashes[:-span] >> 15) * np.uint32(
            0x85EBCA6B
        ) + hashes[span:]
        span *= 2
    rolling_min = hashes.astype(np.uint64) << 32 | np.arange(
        len(hashes), dtype=np.uint64
    )
    span = 1
    num_candidates = window - anchor_bytes + 1
    while span < num_candidates:
        step = min(span, num_candidates - span)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        span = span + step
    return rolling_min.astype(np.uint32)


def _pieces(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each piece's source text index and the piece columns. ``data`` must contain at least ``window`` bytes."""
    anchor_bytes = 1 << max(1, window // 3).bit_length() - 1
    multipliers = splitmix64(np.arange(anchor_bytes))
    num_windows = len(data) - window + 1
    is_piece_start = np.zeros(len(data) + 1, bool)
    is_piece_start[offsets] = is_piece_start[np.maximum(offsets - window + 1, 0)] = True
    blocks = []
    for block_start in range(0, num_windows, BLOCK_WINDOWS):
        # Include the previous window to check whether the block's first window continues a piece.
        scan_start = max(block_start - 1, 0)
        block_end = min(block_start + BLOCK_WINDOWS, num_windows)
        anchor_positions = _anchor_offsets(
            data[scan_start : block_end + window - 1], window, anchor_bytes
        )
        is_piece_start[scan_start + 1 : block_end] |= (
            anchor_positions[1:] != anchor_positions[:-1]
        )
        starts = block_start + np.flatnonzero(is_piece_start[block_start:block_end])
        anchor_positions = scan_start + anchor_positions[starts - scan_start].astype(
            np.int64
        )
        blocks.append(
            (
                starts,
                anchor_positions - starts,
                sliding_window_view(data, anchor_bytes)[anchor_positions] @ multipliers,
            )
        )
    starts, prefix_lengths, anchor_hashes = map(np.concatenate, zip(*blocks))
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    columns = {
        "anchor": anchor_hashes.view(np.int64),
        "start": (starts - offsets[text_indices]).astype(np.int32),
        "length": (np.diff(starts, append=num_windows) + window - 1).astype(np.int32),
        "lead": prefix_lengths.astype(np.int32),
    }
    within_text = starts + window <= offsets[text_indices + 1]
    return text_indices[within_text], {
        name: values[within_text] for name, values in columns.items()
    }


def locate_pieces(batches: Batches, window: int) -> Batches:
    """Emit one row per piece: its document key, ``anchor`` hash, ``start``, ``length`` and ``lead`` (anchor offset).

    ``tally`` holds the anchor's count within the current chunk on its first piece, and 0 on the
    rest. This map-side aggregation means that counting a hot anchor takes only one row per chunk.
    """
    for batch in rebatch_by_text_size(batches, CHUNK_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        if len(data) < window:
            continue
        text_indices, columns = _pieces(data, offsets, window)
        _, first_indices, counts = np.unique(
            columns["anchor"], return_index=True, return_counts=True
        )
        anchor_counts = np.zeros(len(text_indices), np.int32)
        anchor_counts[first_indices] = counts
        doc_keys = {
            name: batch[name].take(text_indices) for name in ("doc_id", "text_hash")
        }
        yield pa.record_batch({**doc_keys, **columns, "tally": anchor_counts})

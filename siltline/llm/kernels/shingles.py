"""Convert texts to sets of hashed word shingles and compute their MinHash signatures."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siltline.llm.kernels.arrays import (
    Batches,
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    ranges,
    splitmix64,
    rebatch_by_text_size,
)

NUM_MIN_HASHES = 128
CHUNK_BYTES = 1 << 17
SHINGLE_FACTOR = np.uint64(0x100000001B3)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each lowercased word and the offsets at which each text's words start."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    follows_boundary = np.concatenate([[True], ~is_word_byte])
    follows_boundary[offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_bytes = data[is_word_byte]
    starts = np.flatnonzero(is_word_start[is_word_byte])
    position_in_word = ranges(
        np.zeros_like(starts), np.diff(starts, append=len(word_bytes))
    )
    hashes = np.add.reduceat(splitmix64(position_in_word << 8 | word_bytes), starts)
    return splitmix64(hashes), np.searchsorted(np.flatnonzero(is_word_start), offsets)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A text with at least one but fewer than ``width`` words produces a single shingle.
    """
    word_hashes, offsets = _word_hashes(texts)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    starts = ranges(offsets[:-1], shingle_counts)
    ends = np.repeat(offsets[1:], shingle_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(width):
        hashes = hashes * SHINGLE_FACTOR + word_hashes.take(starts + i, mode="clip") * (
            starts + i < ends
        )
    sets = []
    for shingles in np.split(
        splitmix64(hashes), sizes_to_offsets(shingle_counts)[1:-1]
    ):
        shingles.sort()
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets


def chunked_shingle_sets(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    """Return the shingle set of each row's ``text``, processing the batch in bounded-size chunks."""
    return [
        shingles
        for chunk in rebatch_by_text_size([batch], CHUNK_BYTES)
        for shingles in shingle_sets(chunk["text"], width)
    ]


def min_hashes(sets: list[np.ndarray], seed: int) -> np.ndarray:
    """Compute a MinHash signature of ``NUM_MIN_HASHES`` values for each set.

    Two signatures match at each position with probability equal to the sets' Jaccard similarity.
    """
    sizes = np.array(list(map(len, sets)))
    values = np.concatenate(sets).astype(np.uint32)
    starts = sizes_to_offsets(sizes[sizes > 0])[:-1]
    multipliers = (
        splitmix64(np.arange(NUM_MIN_HASHES) + seed * NUM_MIN_HASHES).astype(np.uint32)
        | 1
    )
    signatures = np.zeros((len(sets), NUM_MIN_HASHES), np.uint32)
    signatures[sizes > 0] = np.array(
        [np.minimum.reduceat(values * multiplier, starts) for multiplier in multipliers]
    ).T
    return signatures


def describe_sets(batches: Batches, width: int, seed: int) -> Batches:
    """Replace ``text`` with its shingle set's ``set_id``, ``size``, ``tokens`` and ``sketch``.

    ``tokens`` is the MinHash signature, and ``sketch`` holds the low byte of each of its values.
    """
    for batch in batches:
        output_batches = []
        for chunk in rebatch_by_text_size([batch], CHUNK_BYTES):
            sets = shingle_sets(chunk["text"], width)
            signatures = min_hashes(sets, seed).ravel()
            offsets = NUM_MIN_HASHES * np.arange(len(sets) + 1)
            columns = {
                "doc_id": chunk["doc_id"],
                "text_hash": chunk["text_hash"],
                "set_id": pa.array(
                    [blake2b(shingles, digest_size=16).digest() for shingles in sets]
                ),
                "size": pa.array(list(map(len, sets))),
                "tokens": pa.ListArray.from_arrays(offsets, signatures.view(np.int32)),
                "sketch": binary_array(signatures.astype(np.uint8), offsets),
            }
            output_batches.append(pa.record_batch(columns))
        if output_batches:
            yield pa.concat_batches(output_batches)

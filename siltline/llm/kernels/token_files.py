"""Read and write token files, which consist of a header followed by one Zstandard frame per document."""

from __future__ import annotations

import struct
from hashlib import sha256
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext

from siltline.llm.kernels.arrays import (
    Batches,
    binary_array,
    sizes_to_offsets,
    chunk_slices,
    iter_runs,
    rebatch_by_text_size,
)
from siltline.llm.kernels.tokenizing import Encoder
from siltline.tasks import resolve_filesystem

# Magic bytes, bytes per token ID, and the SHA-256 of the dictionary needed to decompress the frames.
HEADER_FORMAT = "<7sB32s"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)
MAGIC = b"TOKENS1"

CHUNK_BYTES = 4 << 20
CHUNK_TOKENS = 1 << 20

FRAME_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "n_tokens": pa.int64(),
        "start": pa.int64(),
    }
)


def open_file_system(folder: str) -> fs.FileSystem:
    """Return a file system rooted at ``folder``, given as a Hadoop-style path."""
    filesystem, path = resolve_filesystem(folder)
    return fs.SubTreeFileSystem(path, filesystem)


def write_frames(
    batches: Batches,
    folder: str,
    tokenizer: str,
    end_id: int,
    dictionary: bytes,
    level: int,
) -> Batches:
    """Write a partition's documents to one file and yield their index rows, with ``start`` relative to that file.

    Each task attempt uses a unique file name, so retries and speculative execution cannot cause write conflicts.
    """
    batches = rebatch_by_text_size(batches, CHUNK_BYTES)
    if (first_batch := next(batches, None)) is None:
        return
    encoder = Encoder(tokenizer, end_id)
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    file_name = f"tokens-{TaskContext.get().partitionId():08d}-{uuid4().hex}.bin"
    byte_offset = HEADER_BYTES
    token_offset = 0
    with open_file_system(folder).open_output_stream(file_name) as file:
        file.write(
            struct.pack(
                HEADER_FORMAT,
                MAGIC,
                encoder.id_type.itemsize,
                sha256(dictionary).digest(),
            )
        )
        for batch in chain([first_batch], batches):
            id_arrays = encoder.encode(batch["text"])
            frames = list(map(compressor.compress, id_arrays))
            file.write(b"".join(frames))
            byte_offsets = byte_offset + sizes_to_offsets(list(map(len, frames)))
            token_offsets = (
                token_offset
                + sizes_to_offsets(list(map(len, id_arrays)))
                // encoder.id_type.itemsize
            )
            byte_offset, token_offset = byte_offsets[-1], token_offsets[-1]
            columns = [
                [file_name] * len(batch),
                byte_offsets[:-1],
                np.diff(byte_offsets),
                np.diff(token_offsets),
                token_offsets[:-1],
            ]
            yield pa.record_batch([batch["doc_id"], *columns], FRAME_SCHEMA)


def _read_ids(
    file: pa.NativeFile,
    frames: pa.RecordBatch,
    decompressor: zstandard.ZstdDecompressor,
) -> bytes:
    """Read and decompress token IDs, coalescing adjacent frames into a single read."""
    offsets = frames["offset"].to_numpy()
    lengths = frames["length"].to_numpy()
    id_arrays = []
    for run in iter_runs(offsets - sizes_to_offsets(lengths)[:-1]):
        reader = pa.BufferReader(file.read_at(lengths[run].sum(), offsets[run.start]))
        id_arrays += [
            decompressor.decompress(reader.read(length))
            for length in lengths[run].tolist()
        ]
    return b"".join(id_arrays)


def read_frames(
    batches: Batches, folder: str, dictionary: bytes, as_bytes: bool
) -> Batches:
    """Read only the documents referenced by the given index rows."""
    filesystem = open_file_system(folder)
    expected_digest = sha256(dictionary).digest()
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for index_rows in (
        batch[run]
        for batch in batches
        for run in iter_runs(batch["file"].to_numpy(zero_copy_only=False))
    ):
        file_name = index_rows["file"][0].as_py()
        with filesystem.open_input_file(file_name) as file:
            magic, bytes_per_id, header_digest = struct.unpack(
                HEADER_FORMAT, file.read(HEADER_BYTES)
            )
            if (magic, header_digest) != (MAGIC, expected_digest):
                raise ValueError(
                    f"{file_name} is no token file that was written with this dictionary"
                )
            for frames in (
                index_rows[chunk]
                for chunk in chunk_slices(
                    index_rows["n_tokens"].to_numpy(), CHUNK_TOKENS
                )
            ):
                ids = np.frombuffer(
                    _read_ids(file, frames, decompressor), f"<u{bytes_per_id}"
                ).astype("<i4")
                token_offsets = sizes_to_offsets(frames["n_tokens"].to_numpy())
                if token_offsets[-1] != len(ids):
                    raise ValueError(
                        f"{file_name} does not hold the tokens that the index promises"
                    )
                id_arrays = (
                    binary_array(ids, 4 * token_offsets)
                    if as_bytes
                    else pa.ListArray.from_arrays(token_offsets, ids)
                )
                yield frames.select(["doc_id", "start", "n_tokens"]).append_column(
                    "ids", id_arrays
                )

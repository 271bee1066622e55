"""Executor-side file operations that Spark's built-in readers and writers do not support.

This module is pickled by value, so executors need PyArrow but not this package. It does not parse records.
"""

from __future__ import annotations

import codecs
import os
import re
import shutil
import sys
import zlib
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, pairwise
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle

Batches = Iterator[pa.RecordBatch]

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_ENTRY_SCHEMA = pa.schema(
    {"file_name": pa.string(), "size_bytes": pa.int64(), "modified_ns": pa.int64()}
)
OPENED_FILE_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "source": pa.string(),
        "source_bytes": pa.int64(),
        "compression": pa.string(),
        "layout": pa.string(),
        "error": pa.string(),
    }
)

# File signatures used to detect the compression codec.
MAGIC_BYTES = {
    "gzip": rb"\x1f\x8b",
    "bz2": rb"BZh\d(1AY|\x17rE)",
    "zstd": rb"\x28\xb5\x2f\xfd",
    "lz4": rb"\x04\x22\x4d\x18",
}
# Hadoop's codecs have no magic bytes. Spark decompresses them based on the file extension.
HADOOP_CODEC_EXTENSIONS = (".deflate", ".snappy", ".lz4")
# File names that Spark's readers skip, cannot resolve, or treat as compressed regardless of content.
UNSAFE_FILE_NAME_PATTERN = r"(^|/)[_.][^/]*$|:|\.(gz|gzip|bz2|zst|zstd|_COPYING_)$"
HEAD_BYTES = 4096
COPY_BUFFER_BYTES = 1 << 20

_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow filesystem and the path within it."""
    uri_match = re.fullmatch(r"(\w+://[^/]+)(/.*)?", path, re.DOTALL)
    if not uri_match:
        return fs.LocalFileSystem(), path.removeprefix("file:")
    if uri_match[1] not in _filesystem_cache:
        _filesystem_cache[uri_match[1]] = fs.FileSystem.from_uri(
            uri_match[1].replace("s3a://", "s3://")
        )
    filesystem, base_path = _filesystem_cache[uri_match[1]]
    return filesystem, base_path.rstrip("/") + (uri_match[2] or "")


def list_folders(batches: Batches, root: str, most_folders: int) -> Batches:
    """List files recursively, visiting up to ``most_folders`` subfolders. The rest are returned with a null size."""
    filesystem, base_path = resolve_filesystem(root)
    queue = [folder for batch in batches for folder in batch["file_name"].to_pylist()]
    limit, entries = len(queue) + most_folders, []
    for visited_count, folder in enumerate(queue):
        if visited_count >= limit:
            entries.append({"file_name": folder})
            continue
        for info in filesystem.get_file_info(
            fs.FileSelector(f"{base_path}/{folder}", allow_not_found=True)
        ):
            if info.type == fs.FileType.Directory:
                queue.append(f"{folder}{info.base_name}/")
            elif info.is_file:
                entries.append(
                    dict(
                        zip(
                            FILE_ENTRY_SCHEMA.names,
                            (folder + info.base_name, info.size, info.mtime_ns),
                        )
                    )
                )
        if len(entries) > 10_000:
            yield pa.RecordBatch.from_pylist(entries, FILE_ENTRY_SCHEMA)
            entries = []
    yield pa.RecordBatch.from_pylist(entries, FILE_ENTRY_SCHEMA)


def _read_head(path: str) -> bytes:
    filesystem, fs_path = resolve_filesystem(path)
    with filesystem.open_input_stream(fs_path, compression=None) as stream:
        return stream.read(HEAD_BYTES)


def _copy_file(path: str, compression: str | None, folder: str) -> str:
    # Spark merges schemas in path order: the hash keeps that stable across runs, and the UUID is unique per attempt.
    copy_path = f"{folder}/{sha256(path.encode()).hexdigest()[:16]}-{uuid4().hex}"
    (src_fs, src_path), (dst_fs, dst_path) = resolve_filesystem(
        path
    ), resolve_filesystem(copy_path)
    with src_fs.open_input_stream(
        src_path, compression
    ) as reader, dst_fs.open_output_stream(dst_path) as writer:
        shutil.copyfileobj(reader, writer, COPY_BUFFER_BYTES)
    return copy_path


def _open_file(root: str, file_name: str, copies: str, is_text: bool) -> dict:
    source, fingerprint = f"{root}/{file_name}", None
    head = _read_head(source)
    compression = next(
        (codec for codec, magic in MAGIC_BYTES.items() if re.match(magic, head)), None
    )
    if compression or re.search(UNSAFE_FILE_NAME_PATTERN, file_name):
        source = _copy_file(source, compression, copies)
        head = _read_head(source)
    filesystem, fs_path = resolve_filesystem(source)
    if not is_text:
        fingerprint = sha256(
            pq.read_schema(fs_path, filesystem=filesystem).remove_metadata().serialize()
        ).hexdigest()
    elif not source.endswith(HADOOP_CODEC_EXTENSIONS):
        first_line, newline, _ = head.partition(b"\n")
        if "\0" in codecs.getincrementaldecoder("utf-8")().decode(first_line):
            raise ValueError("the first line is not text")
        if newline and re.search(rb"\w", first_line):
            fingerprint = sha256(first_line).hexdigest()
    size = filesystem.get_file_info(fs_path).size
    return {
        "source": source,
        "source_bytes": size,
        "compression": compression,
        "layout": fingerprint,
    }


def open_files(batches: Batches, root: str, copies: str, is_text: bool) -> Batches:
    """Yield, for each file, a ``source`` path that Spark can read and split, or an ``error`` if it is unreadable.

    Compressed files are decompressed into ``copies``, which also verifies their integrity. Files with names
    that Spark mishandles are copied there too; all others are read in place. ``layout`` is a fingerprint of
    the Parquet schema or first line. It is null for text files whose first line may be blank or is very long.
    """
    for batch in batches:
        results = []
        for file_name in batch["file_name"].to_pylist():
            try:
                results.append(
                    {
                        "file_name": file_name,
                        **_open_file(root, file_name, copies, is_text),
                    }
                )
            except (OSError, ValueError) as exc:
                results.append(
                    {"file_name": file_name, "error": f"{type(exc).__name__}: {exc}"}
                )
        yield pa.RecordBatch.from_pylist(results, OPENED_FILE_SCHEMA)


def hash_stretches(batches: Batches, length: int) -> Batches:
    """Append a ``digest`` column: the SHA-256 of up to ``length`` bytes of each ``source``, starting at ``offset``."""
    for batch in batches:
        digests = []
        for byte_range in batch.to_pylist():
            filesystem, fs_path = resolve_filesystem(byte_range["source"])
            with filesystem.open_input_file(fs_path) as file:
                size = min(length, file.size() - byte_range["offset"])
                digests.append(
                    sha256(file.read_at(size, byte_range["offset"])).hexdigest()
                )
        yield batch.append_column("digest", pa.array(digests, pa.string()))


def _gzip_chunks(chunks: Iterable[bytes]) -> Iterator[bytes]:
    compressor = zlib.compressobj(wbits=31)
    yield from map(compressor.compress, chunks)
    yield compressor.flush()


def _truncate_to_half(chunks: Iterable[bytes]) -> Iterator[bytes]:
    buffer, bytes_emitted = bytearray(), 0
    for chunk in chunks:
        buffer += chunk
        bytes_to_emit = (len(buffer) - bytes_emitted) // 2
        yield bytes(buffer[:bytes_to_emit])
        del buffer[:bytes_to_emit]
        bytes_emitted += bytes_to_emit


def _open_at_offset(root: str, file_name: str, offset: int, size: int):
    """Open an output stream at ``offset``. On a mounted filesystem, first truncate or extend the file to ``size``."""
    if {"", ".", ".."} & set(file_name.split("/")):
        raise ValueError(f"{file_name!r} is not a path inside the bucket")
    filesystem, fs_path = resolve_filesystem(f"{root}/{file_name}")
    if not root.startswith("file:"):
        return filesystem.open_output_stream(fs_path, compression=None)
    os.makedirs(os.path.dirname(fs_path), exist_ok=True)
    stream = os.fdopen(os.open(fs_path, os.O_WRONLY | os.O_CREAT, 0o666), "wb")
    stream.truncate(size)
    stream.seek(offset)
    return stream


def _iter_contiguous_chunks(batches: Batches) -> Iterator[tuple[dict, bytes]]:
    for batch in batches:
        paths = batch["file_path"]
        offsets = batch["offset"]
        metadata = batch.drop_columns("content")
        is_boundary = pc.or_(
            pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(offsets[1:], offsets[:-1])
        )
        starts = [
            0,
            *(index + 1 for index in pc.indices_nonzero(is_boundary).to_pylist()),
        ]
        for part, (start, end) in zip(
            metadata.take(starts).to_pylist(), pairwise([*starts, len(batch)])
        ):
            yield part, b"".join(
                batch["content"][start:end].to_numpy(zero_copy_only=False)
            )


def write_file_pieces(batches: Batches, root: str) -> Batches:
    """Stream sorted rows of ``file_path``, ``offset``, ``size``, ``stored_as`` and ``content`` into files."""
    for part, group in groupby(
        _iter_contiguous_chunks(batches), key=lambda item: item[0]
    ):
        chunks = (content for _, content in group)
        if part["stored_as"] in ("gzip", "gzip_cut"):
            chunks = _gzip_chunks(chunks)
        if part["stored_as"] == "gzip_cut":
            chunks = _truncate_to_half(chunks)
        with _open_at_offset(
            root, part["file_path"], part["offset"], part["size"]
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)
    yield from ()

"""Copy files byte for byte inside Spark tasks, one block at a time.

This module is pickled by value with each task and imports nothing else from the library, so the
library does not need to be installed on the executors.
"""

import hashlib
import posixpath
import re
import sys
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from operator import eq
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COPIED = "copied"
UNCHANGED = "unchanged"
REJECTED = "refused"
MISNAMED = "misnamed"

_BLOCK_BYTES = 8 * 1024 * 1024


class ArrowDirectory:
    """A directory on any file system that Arrow supports. Paths are relative to it."""

    def __init__(self, uri: str) -> None:
        arrow_uri = re.sub(r"\As3a:", "s3:", quote(uri, safe="%/:@"))
        self.system, self.root = FileSystem.from_uri(arrow_uri)

    def size(self, path: str) -> int | None:
        """Return the file size in bytes, or None if the file does not exist."""
        return self.system.get_file_info(f"{self.root}/{path}").size

    def blocks(self, path: str, block_size: int = _BLOCK_BYTES) -> Iterator[bytes]:
        with self.system.open_input_stream(
            f"{self.root}/{path}", compression=None
        ) as stream:
            while block := stream.read(block_size):
                yield block

    def create(self, path: str, blocks: Iterable[bytes | pa.Buffer]) -> None:
        with self.creating(path) as stream:
            for block in blocks:
                stream.write(block)

    @contextmanager
    def creating(self, path: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temp file and then rename it, so readers never see a partial file."""
        target_path = f"{self.root}/{path}"
        parent_dir = posixpath.dirname(target_path)
        temp_path = f"{parent_dir}/.{uuid4().hex}"
        self.system.create_dir(parent_dir)
        with self.system.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        self.system.move(temp_path, target_path)


def copy_files(
    source_uri: str, target_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Copy ``path`` to ``target`` for each row without an ``outcome``, and record the outcome.

    Existing targets are never overwritten, so tasks are safe to retry.
    """
    source = ArrowDirectory(source_uri)
    target = ArrowDirectory(target_uri)
    for batch in batches:
        files = batch.select(["outcome", "path", "target"]).to_pylist()
        outcomes = [
            f["outcome"] or _copy_file(source, f["path"], target, f["target"])
            for f in files
        ]
        outcome_index = batch.schema.get_field_index("outcome")
        yield batch.set_column(
            outcome_index, "outcome", pa.array(outcomes, batch["path"].type)
        )


def digest_files(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add the ``byte_count`` and ``content_md5`` of each row's ``target`` file."""
    directory = ArrowDirectory(uri)

    def digest(path: str) -> str:
        hasher = hashlib.md5(usedforsecurity=False)
        for block in directory.blocks(path):
            hasher.update(block)
        return hasher.hexdigest()

    for batch in batches:
        paths = batch["target"].to_pylist()
        sized = batch.append_column(
            "byte_count", pa.array(map(directory.size, paths), pa.int64())
        )
        yield sized.append_column(
            "content_md5", pa.array(map(digest, paths), batch["target"].type)
        )


def measure_byte_order_marks(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a ``bytes`` column with the length of each ``target`` file's UTF-8 BOM, or 0 if none."""
    directory = ArrowDirectory(uri)
    bom_size = len(BOM_UTF8)
    for batch in batches:
        prefixes = [
            next(directory.blocks(p, bom_size), b"")
            for p in batch["target"].to_pylist()
        ]
        bom_sizes = [bom_size if prefix == BOM_UTF8 else 0 for prefix in prefixes]
        yield batch.append_column("bytes", pa.array(bom_sizes, pa.int64()))


def _copy_file(
    source: ArrowDirectory, source_path: str, target: ArrowDirectory, target_path: str
) -> str:
    target_size = target.size(target_path)
    if target_size is None:
        target.create(target_path, source.blocks(source_path))
        return COPIED
    blocks_equal = map(eq, source.blocks(source_path), target.blocks(target_path))
    return (
        UNCHANGED
        if source.size(source_path) == target_size and all(blocks_equal)
        else REJECTED
    )

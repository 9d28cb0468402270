"""List and read plain files in landing folders, and convert their line endings.

Spark's built-in file sources skip empty files and names that start with an underscore, and its
writers generate their own file names. This module instead distributes paths across tasks, which
open them through Arrow's file systems (a shared mount, HDFS, S3 or GCS).
"""

from __future__ import annotations

import os
import posixpath
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, suppress
from functools import partial, reduce
from itertools import batched
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from dockclock.sources import filesystem
from dockclock.sources.schemas import FLAG, LONG, TEXT, schema_of
from dockclock.sources.scratch import stage_with_metrics
from dockclock.sources.store import Store

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Folder = tuple[fs.FileSystem, str]

CRLF, LF = b"\r\n", b"\n"
CHUNK_BYTES = 8 * 2**20
PATHS_PER_TASK = 5_000

ENTRY_SCHEMA = schema_of(file_path=TEXT, is_folder=FLAG, error_text=TEXT)
CONTENT_SCHEMA = schema_of(file_path=TEXT, content=BinaryType())
OUTCOME_SCHEMA = schema_of(
    file_path=TEXT, n_bytes=LONG, n_changed=LONG, error_text=TEXT
)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List all files under ``root`` breadth-first, with ``file_path`` relative to ``root``.

    Folders that cannot be listed are included with an ``error_text``.
    """
    folders = spark.sql("SELECT '' AS file_path")
    file_dfs = []
    while True:
        listing = _for_each_path(folders, root, _list_folder, ENTRY_SCHEMA)
        entries, metrics = stage_with_metrics(listing, deeper=F.count_if("is_folder"))
        file_dfs.append(entries.filter("NOT is_folder").drop("is_folder"))
        if metrics["deeper"] == 0:
            return reduce(DataFrame.union, file_dfs)
        folders = _repartition_paths(entries.filter("is_folder"))


def read_files(paths: DataFrame, root: str) -> DataFrame:
    """Read the full binary ``content`` of each ``file_path`` under ``root``."""
    return _for_each_path(
        _repartition_paths(paths), root, _read_file, CONTENT_SCHEMA, rows_per_batch=16
    )


def convert_newlines(
    source: str, target: str, store: Store, ending: bytes = CRLF, suffix: str = ".csv"
) -> DataFrame:
    """Copy files matching ``suffix`` to ``target``, converting their line endings.

    Relative paths and all other bytes are preserved. Files are streamed, so they can be any size.
    The results are written to ``newline_conversions`` and returned: each file's new size and number
    of changed line endings, or an ``error_text`` if it could not be read. A write error fails the
    task so that Spark retries it, and fails the job once retries are exhausted.
    """
    folders = [open_folder(store.spark, location) for location in (source, target)]
    outer, inner = sorted(posixpath.join(path, "") for _, path in folders)
    if inner.startswith(outer):
        raise ValueError(
            "the target must be another folder, neither inside nor around the source"
        )
    entries = list_files(store.spark, source)
    matching_files = entries.filter(
        F.isnull("error_text") & F.col("file_path").endswith(suffix)
    )
    convert = partial(_convert_file, target=folders[1], ending=ending)
    results = _for_each_path(
        _repartition_paths(matching_files), source, convert, OUTCOME_SCHEMA
    )
    listing_errors = entries.filter(F.isnotnull("error_text"))
    results = results.unionByName(listing_errors, allowMissingColumns=True)
    return store.write("newline_conversions", results)


def copy_with_line_endings(
    source: BinaryIO, target: BinaryIO, ending: bytes, chunk_bytes: int = CHUNK_BYTES
) -> tuple[int, int]:
    """Copy a stream, replacing each LF or CRLF with ``ending``; return bytes read and written."""
    n_read = n_written = 0
    pending_cr = b""
    while chunk := source.read(chunk_bytes):
        n_read += len(chunk)
        chunk = pending_cr + chunk
        pending_cr = b"\r" if chunk.endswith(b"\r") else b""
        lines = chunk.removesuffix(pending_cr).replace(CRLF, LF)
        n_written += target.write(lines.replace(LF, ending))
    return n_read, n_written + target.write(pending_cr)


def open_folder(spark: SparkSession, location: str) -> Folder:
    """Resolve a location the way Spark does, and return its Arrow file system and path."""
    location = filesystem.qualified(spark, location)
    if location.startswith("file:"):
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    arrow_fs, path = fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
    return arrow_fs, path.rstrip("/")


def _repartition_paths(paths: DataFrame) -> DataFrame:
    """Repartition paths explicitly, since their small size hides the I/O cost from Spark."""
    parallelism = paths.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, paths.count() // PATHS_PER_TASK)
    return paths.select("file_path").repartition(n_partitions, "file_path")


def _for_each_path(
    paths: DataFrame,
    root: str,
    func: Callable[[Folder, str], Iterable[tuple]],
    schema: StructType,
    rows_per_batch: int = 4096,
) -> DataFrame:
    folder = open_folder(paths.sparkSession, root)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        names = (name for batch in batches for name in batch["file_path"].to_pylist())
        for rows in batched(
            (row for name in names for row in func(folder, name)), rows_per_batch
        ):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=arrow_schema
            )

    return paths.mapInArrow(process_partition, schema)


def _list_folder(folder: Folder, relative: str) -> Iterator[tuple]:
    arrow_fs, root = folder
    try:
        for name, is_folder in _iter_entries(arrow_fs, posixpath.join(root, relative)):
            yield posixpath.join(relative, name), is_folder, None
    except OSError as error:
        yield relative, False, str(error)


def _iter_entries(arrow_fs: fs.FileSystem, path: str) -> Iterator[tuple[str, bool]]:
    """Yield ``(name, is_folder)`` pairs. Local listings are lazy; Arrow's are always eager."""
    if isinstance(arrow_fs, fs.LocalFileSystem):
        with os.scandir(path) as listing:
            yield from ((entry.name, entry.is_dir()) for entry in listing)
    else:
        listing = arrow_fs.get_file_info(fs.FileSelector(path))
        yield from (
            (entry.base_name, entry.type == fs.FileType.Directory) for entry in listing
        )


def _read_file(folder: Folder, relative: str) -> Iterator[tuple]:
    arrow_fs, root = folder
    with arrow_fs.open_input_stream(f"{root}/{relative}", compression=None) as stream:
        yield relative, stream.read()


class _SourceReadError(Exception):
    """Raised when a source file cannot be opened or fully read."""


class _SourceReader:
    """File reader that raises ``_SourceReadError`` to distinguish read errors from write errors."""

    def __init__(self, arrow_fs: fs.FileSystem, path: str):
        self._stream = self._guarded(arrow_fs.open_input_stream, path, None)
        self.read, self.close = (
            partial(self._guarded, self._stream.read),
            self._stream.close,
        )

    @staticmethod
    def _guarded(func: Callable, *args):
        try:
            return func(*args)
        except OSError as error:
            raise _SourceReadError(error) from error


def _convert_file(
    source: Folder, relative: str, target: Folder, ending: bytes
) -> Iterator[tuple]:
    """Convert into a temporary file, then rename it, so a failed task leaves no partial target."""
    (source_fs, source_root), (target_fs, target_root) = source, target
    target_path = f"{target_root}/{relative}"
    temp_path = f"{posixpath.dirname(target_path)}/.{uuid4().hex}.part"
    try:
        with closing(_SourceReader(source_fs, f"{source_root}/{relative}")) as reader:
            target_fs.create_dir(posixpath.dirname(target_path))
            with target_fs.open_output_stream(temp_path, compression=None) as writer:
                n_read, n_written = copy_with_line_endings(reader, writer, ending)
        target_fs.move(temp_path, target_path)
    except (_SourceReadError, OSError) as error:
        with suppress(OSError):
            target_fs.delete_file(temp_path)
        if isinstance(error, OSError):
            raise
        yield relative, None, None, str(error)
    else:
        yield relative, n_written, abs(n_written - n_read), None

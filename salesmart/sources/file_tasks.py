"""Per-file operations that Spark data sources lack: inspecting, copying and naming single files.

These functions run on executors. They are pickled by value and import nothing from this package,
so executors need only PyArrow.
"""

from __future__ import annotations

import io
import re
import shutil
import sys
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_METADATA_SCHEMA = "header string, stored_columns array<struct<name: string, kind: string>>, stored_rows long"
_STORED_COLUMNS_TYPE = pa.list_(
    pa.struct([("name", pa.string()), ("kind", pa.string())])
)
RECORD_SCHEMA = "text binary, scan_name string, seq long"

BYTE_ORDER_MARK = b"\xef\xbb\xbf"
COPY_BLOCK_BYTES = 1 << 20
# Headers are truncated to this many bytes; column names past the limit are ignored.
MAX_HEADER_BYTES = 1 << 20
# A quote that is still open after this many bytes of a record is treated as unterminated.
MAX_RECORD_BYTES = 16 << 20

_BAD_DATA_ERRORS = (OSError, ValueError, NotImplementedError)

# Match the contents of a quoted field and, given a separator, a line that ends inside one.
_QUOTED_TEXT_PATTERN = rb'(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = rb'(?:(?:"%(quoted)s"|(?!"))[^%(sep)s]*+%(sep)s)*+"%(quoted)s'


@dataclass(frozen=True)
class TaskFolder:
    """A folder reference that tasks can open. The URI never contains object store credentials."""

    uri: str
    s3_options: Mapping[str, str | None] | None = field(default=None, repr=False)

    def open(self) -> tuple[pafs.FileSystem, str]:
        """Return the file system and the folder's path within it."""
        if self.s3_options is None:
            return pafs.FileSystem.from_uri(self.uri)
        path = self.uri.partition("://")[2].rstrip("/")
        custom_endpoint = self.s3_options.get("endpoint_override")
        region = (
            None if custom_endpoint else pafs.resolve_s3_region(path.partition("/")[0])
        )
        return pafs.S3FileSystem(region=region, **self.s3_options), path


class StorageError(RuntimeError):
    """Raised when a storage read fails. Does not imply that the file is corrupt."""


class _GuardedFile(io.RawIOBase):
    """File wrapper that distinguishes storage failures from PyArrow's ``OSError`` for bad data."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file = file
        self.seek = file.seek
        self.tell = file.tell

    def readable(self) -> bool:
        return True

    def read(self, size: int | None = None) -> bytes:
        try:
            return self.file.read(size)
        except OSError as error:
            raise StorageError(str(error)) from error


def list_files(source: TaskFolder) -> list[tuple[str, int]]:
    """List file names and sizes in a folder, non-recursively, including empty and hidden files."""
    system, folder = source.open()
    entries = system.get_file_info(pafs.FileSelector(folder))
    return [(entry.base_name, entry.size) for entry in entries if entry.is_file]


def peek_into_files(
    source: TaskFolder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append the ``FILE_METADATA_SCHEMA`` columns to rows with a ``source_file`` and ``format``."""
    system, folder = source.open()
    for batch in batches:
        headers, stored_columns, row_counts = [], [], []
        for name, file_format in zip(
            batch["source_file"].to_pylist(), batch["format"].to_pylist()
        ):
            with system.open_input_file(f"{folder}/{name}") as file:
                headers.append(_read_first_line(file) if file_format == "csv" else None)
                footer = (
                    _read_parquet_footer(file)
                    if file_format == "parquet"
                    else (None, None)
                )
            stored_columns.append(footer[0])
            row_counts.append(footer[1])
        batch = batch.append_column("header", pa.array(headers, pa.string()))
        batch = batch.append_column(
            "stored_columns", pa.array(stored_columns, _STORED_COLUMNS_TYPE)
        )
        yield batch.append_column("stored_rows", pa.array(row_counts, pa.int64()))


def confirm_damage(
    source: TaskFolder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify that each ``source_file`` that a scan failed to read in full is corrupt.

    Yields the input batches unchanged. Raises :class:`StorageError` if a file is intact.
    """
    system, folder = source.open()
    for batch in batches:
        for name in batch["source_file"].to_pylist():
            with system.open_input_file(f"{folder}/{name}") as file:
                try:
                    reader = pq.ParquetFile(
                        _GuardedFile(file), page_checksum_verification=True
                    )
                    rows_read = sum(map(len, reader.iter_batches(use_threads=False)))
                except _BAD_DATA_ERRORS:
                    continue
            if rows_read == reader.metadata.num_rows:
                raise StorageError(
                    f"{name} is sound but was not read to its end; try again"
                )
        yield batch


def read_records(
    source: TaskFolder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read the non-empty records of multiline CSV files as ``RECORD_SCHEMA`` batches.

    Quoted fields may span lines, so record boundaries depend on all preceding content. The files
    are therefore not splittable, and each is streamed by a single task.
    """
    system, folder = source.open()
    for file_info in chain.from_iterable(batch.to_pylist() for batch in batches):
        with system.open_input_file(f"{folder}/{file_info['source_file']}") as file:
            records, offset = _iter_records(file, file_info["separator"].encode()), 0
            while block := _read_next_block(records):
                scan_names, seq_numbers = [file_info["scan_name"]] * len(block), range(
                    offset, offset + len(block)
                )
                yield pa.record_batch(
                    {"text": block, "scan_name": scan_names, "seq": seq_numbers}
                )
                offset += len(block)


def _iter_records(file: pa.NativeFile, separator: bytes) -> Iterator[bytes]:
    ends_in_quotes = re.compile(
        _UNCLOSED_QUOTE_PATTERN % {b"quoted": _QUOTED_TEXT_PATTERN, b"sep": separator}
    ).fullmatch
    record = bytearray()
    for index, line in enumerate(io.BufferedReader(file)):
        line = line.removeprefix(BYTE_ORDER_MARK) if index == 0 else line
        has_open_quote = ends_in_quotes(b'"' + line if record else line)
        record += line
        if not has_open_quote or len(record) > MAX_RECORD_BYTES:
            if text := record.removesuffix(b"\n").removesuffix(b"\r"):
                yield bytes(text)
            record.clear()
    if record:
        yield bytes(record)


def _read_next_block(records: Iterator[bytes]) -> list[bytes]:
    block, block_bytes = [], 0
    while block_bytes < COPY_BLOCK_BYTES and (record := next(records, None)):
        block.append(record)
        block_bytes += len(record)
    return block


def _read_first_line(file: pa.NativeFile) -> str | None:
    lines = iter(partial(io.BufferedReader(file).readline, MAX_HEADER_BYTES), b"")
    for index, line in enumerate(lines):
        if index == 0:
            line = line.removeprefix(BYTE_ORDER_MARK)
        if line := line.removesuffix(b"\n").removesuffix(b"\r"):
            return line.decode(errors="replace")
    return None


def _read_parquet_footer(
    file: pa.NativeFile,
) -> tuple[list[tuple[str, str]] | None, int | None]:
    """Return the stored columns and row count, or ``(None, None)`` if the footer is corrupt."""
    try:
        footer = pq.read_metadata(_GuardedFile(file))
        return _get_stored_columns(footer.schema), footer.num_rows
    except _BAD_DATA_ERRORS:
        return None, None


def _get_stored_columns(parquet_schema: pq.ParquetSchema) -> list[tuple[str, str]]:
    """Return each column's name and Arrow type, or ``int96`` for legacy timestamps."""
    int96_columns = {
        column.path for column in parquet_schema if column.physical_type == "INT96"
    }
    columns = []
    for column in parquet_schema.to_arrow_schema():
        data_type = (
            column.type.value_type
            if pa.types.is_dictionary(column.type)
            else column.type
        )
        columns.append(
            (column.name, "int96" if column.name in int96_columns else str(data_type))
        )
    return columns


def copy_files(
    source: TaskFolder, destination: TaskFolder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Copy each ``source_file`` to the destination folder under its ``scan_name``."""
    system, folder = source.open()
    target = destination.open()
    for batch in batches:
        for source_name, scan_name in zip(
            batch["source_file"].to_pylist(), batch["scan_name"].to_pylist()
        ):
            with _open_atomic_output(*target, scan_name) as out:
                _copy_file(system, f"{folder}/{source_name}", out)
        yield batch


def write_pieces(
    destination: TaskFolder, as_text: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Stream batches of sorted ``(piece, columns...)`` rows to one part file per ``piece``.

    Text output takes a single column of lines and skips nulls. Yields each ``piece`` with its
    generated file name in ``stored_as``.
    """
    system, folder = destination.open()
    for piece, runs in groupby(_runs(batches), key=itemgetter(0)):
        part_name = uuid.uuid4().hex
        with system.open_output_stream(f"{folder}/{part_name}") as out:
            (_write_text if as_text else _write_parquet)(out, map(itemgetter(1), runs))
        yield pa.record_batch({"piece": [piece], "stored_as": [part_name]})


def join_pieces(
    source: TaskFolder, destination: TaskFolder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate the part files in each row's ``pieces``, in order, into its ``file_name``."""
    system, folder = source.open()
    target = destination.open()
    for batch in batches:
        for file_info in batch.to_pylist():
            part_paths = [f"{folder}/{name}" for name in file_info["pieces"]]
            with _open_atomic_output(*target, file_info["file_name"]) as out:
                if file_info["as_text"] or len(part_paths) == 1:
                    for path in part_paths:
                        _copy_file(system, path, out)
                else:
                    readers = (
                        pq.ParquetFile(path, filesystem=system) for path in part_paths
                    )
                    _write_parquet(
                        out,
                        chain.from_iterable(
                            reader.iter_batches() for reader in readers
                        ),
                    )
        yield batch


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["piece"])
        run_ends = runs.run_ends.to_pylist()
        for piece, start, end in zip(runs.values.to_pylist(), [0, *run_ends], run_ends):
            yield piece, batch.drop_columns("piece").slice(start, end - start)


def _write_text(out: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> None:
    for batch in batches:
        if lines := batch[0].drop_null().cast(pa.binary()):
            line_list = pa.ListArray.from_arrays([0, len(lines)], lines)
            out.write(pc.binary_join(line_list, b"\n")[0].as_py() + b"\n")


def _write_parquet(out: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> None:
    first_batch = next(batches)
    with pq.ParquetWriter(out, first_batch.schema) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)


def _copy_file(system: pafs.FileSystem, path: str, out: pa.NativeFile) -> None:
    with system.open_input_file(path) as file:
        shutil.copyfileobj(file, out, COPY_BLOCK_BYTES)


@contextmanager
def _open_atomic_output(
    system: pafs.FileSystem, folder: str, name: str
) -> Iterator[pa.NativeFile]:
    """Open a temp file and rename it on success, so task retries cannot expose partial output."""
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    with system.open_output_stream(temp_path, compression=None) as out:
        yield out
    system.move(temp_path, f"{folder}/{name}")

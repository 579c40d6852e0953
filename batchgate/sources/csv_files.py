"""Distributed reading and writing of CSV files with per-file headers.

Spark's CSV source maps columns by position across all files, and silently repairs invalid UTF-8 and
malformed quoting. Ingest must map columns by name and reject such files, so tasks read byte ranges
(splits) directly. Chunks without quotes, which covers nearly all results, use Arrow's reader; the rest
use the standard library's reader in strict mode. Only the requested columns are returned to Spark.
"""

import csv
import io
import re
import sys
from collections import deque
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import chain, islice
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv as arrow_csv
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from batchgate.sources.files import (
    READ_BYTES,
    ROWS_PER_BATCH,
    Directory,
    ReadPlan,
    iter_rows,
    write_files,
)
from batchgate.sources.scratch import materialize

# Error codes for invalid CSV files, in order of precedence. Only the first that applies is reported.
BAD_ENCODING = "bad_encoding"
EMPTY_FILE = "empty_file"
MALFORMED = "malformed"
REPEATED_COLUMN = "repeated_column"

_FILE_KEY = ["folder", "file_path"]
_LOOKAHEAD_LINES = 1000

# Initializing Arrow's reader costs more than parsing a small file, so small files are combined into one chunk.
_FILES_PER_RUN = 32
_SMALL_FILE_BYTES = READ_BYTES // _FILES_PER_RUN

# Only LF and CRLF terminate a record. A bare CR is escaped with a character that UTF-8 cannot encode.
_LONE_CR = re.compile(r"\r(?!\n)")
_ESCAPE = "\ud800"

_METADATA_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "file_path": pa.string(),
        "is_record": pa.bool_(),
        "header": pa.list_(pa.string()),
        "fault": pa.string(),
    }
)


@dataclass(frozen=True)
class CsvScan:
    """A snapshot of a set of CSV files at read time. Later changes to the files are not reflected."""

    files: DataFrame
    """``(folder, file_path, header, fault)`` for every file; ``fault`` is null for valid files."""

    records: DataFrame
    """``folder``, ``file_path`` and the requested columns for every record in the valid files."""


def scan_csv(
    files: DataFrame,
    root: Directory,
    columns: Sequence[str] | None,
    read_plan: ReadPlan | None = None,
) -> CsvScan:
    """Read the ``(folder, file_path, size)`` files under ``root``. An invalid file never fails the scan.

    ``columns`` are matched by exact header name and are null for files that lack them. If ``None``,
    all fields of each record are returned in the ``cells`` array; if empty, files are only validated.

    Large files are split across tasks at inferred record boundaries. If every split parses, no boundary
    fell inside a quoted field, because the preceding split would have ended with an unclosed quote.
    Otherwise the file is reread as a single split to distinguish a bad boundary from an invalid file.
    """
    read_plan = read_plan or ReadPlan.of(files)
    scan = _scan_csv_files(files, root, columns, read_plan)
    if read_plan.largest_file <= read_plan.piece_bytes:
        return scan
    failed_files = scan.files.where(F.col("fault").isin(EMPTY_FILE, MALFORMED))
    retry_files = files.where(F.col("size") > read_plan.piece_bytes).join(
        failed_files, _FILE_KEY, "left_semi"
    )
    if retry_files.isEmpty():
        return scan
    rescan = _scan_csv_files(
        retry_files,
        root,
        columns,
        replace(read_plan, piece_bytes=read_plan.largest_file),
    )
    return CsvScan(
        scan.files.join(rescan.files, _FILE_KEY, "left_anti").unionByName(rescan.files),
        scan.records.unionByName(rescan.records),
    )


def _scan_csv_files(
    files: DataFrame,
    root: Directory,
    columns: Sequence[str] | None,
    read_plan: ReadPlan,
) -> CsvScan:
    offsets = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(read_plan.piece_bytes)
    )
    splits = files.select(*_FILE_KEY, "size", F.explode(offsets).alias("start"))
    reader = _CsvSplitReader(root, read_plan.piece_bytes, columns)
    rows = splits.repartition(read_plan.n_tasks, *_FILE_KEY, "start").mapInArrow(
        reader.read,
        from_arrow_schema(pa.unify_schemas([_METADATA_SCHEMA, reader.cells])),
    )
    rows = materialize(rows, "csv-records")
    # Error codes sort alphabetically in order of precedence, so min() picks the right one across splits.
    file_statuses = (
        rows.where(~F.col("is_record"))
        .groupBy(_FILE_KEY)
        .agg(F.max("header").alias("header"), F.min("fault").alias("fault"))
    )
    file_statuses = materialize(file_statuses, "csv-files")
    records = rows.where("is_record").join(
        file_statuses.where(F.isnotnull("fault")), _FILE_KEY, "left_anti"
    )
    return CsvScan(file_statuses, records.select(*_FILE_KEY, *reader.cells.names))


@dataclass(frozen=True)
class _SimpleCsvFile:
    """A small, unquoted file in which each line of ``body`` is one record and every comma is a delimiter."""

    piece: dict
    header: list[str]
    body: str


def _read_if_simple(stream: io.BufferedReader, piece: dict) -> _SimpleCsvFile | None:
    try:
        text = "".join(_read_text_blocks(stream, 0, piece["size"])).replace(
            "\r\n", "\n"
        )
    except UnicodeDecodeError:
        return None
    header_line, _, body = text.partition("\n")
    if (
        not header_line
        or not body
        or any(token in text for token in ('"', "\r", "\0", "\n\n"))
    ):
        return None
    return _SimpleCsvFile(piece, header_line.split(","), body.removesuffix("\n") + "\n")


class _CsvSplitReader:
    """Parses file splits into one row per record, plus one metadata-only status row per split."""

    def __init__(
        self, root: Directory, piece_bytes: int, columns: Sequence[str] | None
    ):
        self._root = root
        self._piece_bytes = piece_bytes
        self._columns = columns
        types = (
            {"cells": pa.list_(pa.string())}
            if columns is None
            else dict.fromkeys(columns, pa.string())
        )
        self.cells = pa.schema(types)

    def read(self, splits: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read a task's splits into record batches with the columns of ``_METADATA_SCHEMA`` and ``cells``."""
        csv.field_size_limit(sys.maxsize)
        blocks, n_rows = [], 0
        for metadata, length, cells in self._all_blocks(iter_rows(splits)):
            blocks.append((metadata, length, cells))
            if (n_rows := n_rows + length) >= ROWS_PER_BATCH:
                yield self._batch(blocks)
                blocks, n_rows = [], 0
        if blocks:
            yield self._batch(blocks)

    def _all_blocks(self, splits: Iterator[dict]) -> Iterator[tuple[dict, int, dict]]:
        """Yield each split's blocks in order. Consecutive simple files with the same header are parsed together."""
        buffered: list[_SimpleCsvFile] = []
        for split in splits:
            path = f"{split['folder']}/{split['file_path']}"
            with io.BufferedReader(self._root.open(path), _SMALL_FILE_BYTES) as stream:
                is_small = split["size"] <= min(_SMALL_FILE_BYTES, self._piece_bytes)
                simple = _read_if_simple(stream, split) if is_small else None
                if buffered and (
                    not simple
                    or simple.header != buffered[0].header
                    or len(buffered) == _FILES_PER_RUN
                ):
                    yield from self._together(buffered)
                    buffered = []
                if simple:
                    buffered.append(simple)
                else:
                    for metadata, length, cells in self._blocks(
                        stream, split["size"], split["start"]
                    ):
                        yield split | metadata, length, cells
        if buffered:
            yield from self._together(buffered)

    def _together(
        self, files: list[_SimpleCsvFile]
    ) -> Iterator[tuple[dict, int, dict]]:
        """Parse simple files that share a header in one pass. On a field count mismatch, retry each separately."""
        header = files[0].header
        try:
            n_rows, cells = self._plain("".join(file.body for file in files), header)
        except csv.Error:
            if len(files) == 1:
                yield files[0].piece | {
                    "is_record": False,
                    "header": header,
                    "fault": MALFORMED,
                }, 1, {}
            else:
                for file in files:
                    yield from self._together([file])
            return
        columns, start = self._by_name(cells, header, n_rows), 0
        for file in files:
            length = file.body.count("\n")
            if len(self.cells):
                file_columns = {
                    name: column.slice(start, length)
                    for name, column in columns.items()
                }
                yield file.piece | {"is_record": True}, length, file_columns
            yield file.piece | {
                "is_record": False,
                "header": header,
                "fault": _check_header(header),
            }, 1, {}
            start += length

    def _batch(self, blocks: list[tuple[dict, int, dict]]) -> pa.RecordBatch:
        metadata, lengths, _ = zip(*blocks, strict=True)
        batch = pa.RecordBatch.from_pylist(metadata, _METADATA_SCHEMA).take(
            np.repeat(np.arange(len(blocks)), lengths)
        )
        for field in self.cells:
            arrays = [
                cells[field.name] if field.name in cells else pa.nulls(n, field.type)
                for _, n, cells in blocks
            ]
            batch = batch.append_column(field, pa.concat_arrays(arrays))
        return batch

    def _blocks(
        self, stream: io.BufferedReader, size: int, start: int
    ) -> Iterator[tuple[dict, int, dict]]:
        """Yield a ``(metadata, row count, columns)`` block for each chunk of a split, then one for its status."""
        header, is_whole_file = None, size <= self._piece_bytes
        try:
            file_chunks = _read_text_blocks(stream, 0, size)
            try:
                header, chunks = _split_header(file_chunks)
                if header and not is_whole_file:
                    bounds = start, start + self._piece_bytes
                    aligned_bounds = [
                        _cut(stream, size, offset, self._piece_bytes, len(header))
                        for offset in bounds
                    ]
                    chunks = _read_text_blocks(stream, *aligned_bounds)
                    if start == 0:
                        header, chunks = _split_header(chunks)
                for chunk in chunks:
                    is_plain = '"' not in chunk and (
                        "\r" not in chunk or chunk.count("\r") == chunk.count("\r\n")
                    )
                    length, cells = (
                        self._plain(chunk, header)
                        if is_plain
                        else self._quoted(chunk, chunks, header)
                    )
                    if len(self.cells):
                        yield {"is_record": True}, length, self._by_name(
                            cells, header, length
                        )
                fault = _check_header(header)
            except csv.Error:
                fault = MALFORMED
                # Keep decoding, since invalid UTF-8 later in the file takes precedence.
                while is_whole_file and next(file_chunks, None):
                    pass
        except UnicodeDecodeError:
            fault = BAD_ENCODING
        yield {"is_record": False, "header": header, "fault": fault}, 1, {}

    def _places(self, header: list[str]) -> list[int]:
        return [
            index
            for index, name in enumerate(header)
            if self._columns is None or name in self._columns
        ]

    def _plain(self, run: str, header: list[str]) -> tuple[int, list[pa.Array]]:
        names = [str(index) for index in range(len(header))]
        selected_names = [names[index] for index in self._places(header)]
        # Prepend an empty line so that a leading U+FEFF is not treated as a byte order mark.
        content = f"\n{run}".encode()
        try:
            table = arrow_csv.read_csv(
                pa.BufferReader(content),
                arrow_csv.ReadOptions(
                    column_names=names, block_size=len(content) + 1, use_threads=False
                ),
                arrow_csv.ParseOptions(quote_char=False),
                arrow_csv.ConvertOptions(
                    column_types=dict.fromkeys(names, pa.string()),
                    include_columns=selected_names or names[:1],
                    null_values=[],
                    check_utf8=False,
                ),
            )
        except pa.ArrowInvalid as error:
            raise csv.Error("record and header differ in length") from error
        return len(table), [table[name].combine_chunks() for name in selected_names]

    def _quoted(
        self, run: str, remaining_chunks: Iterator[str], header: list[str]
    ) -> tuple[int, list[pa.Array]]:
        records = list(_parse_records(deque(_split_lines(run)), remaining_chunks))
        if any(len(record) != len(header) for record in records):
            raise csv.Error("record and header differ in length")
        columns = (
            [record[index] for record in records] for index in self._places(header)
        )
        return len(records), [pa.array(column, pa.string()) for column in columns]

    def _by_name(
        self, cells: list[pa.Array], header: list[str], length: int
    ) -> dict[str, pa.Array]:
        if self._columns is not None:
            return {
                header[index]: column
                for index, column in zip(self._places(header), cells, strict=True)
            }
        row_major_indices = (
            np.arange(len(cells) * length).reshape(len(cells), length).T.ravel()
        )
        offsets = np.arange(length + 1, dtype=np.int32) * len(cells)
        return {
            "cells": pa.ListArray.from_arrays(
                offsets, pa.concat_arrays(cells).take(row_major_indices)
            )
        }


def _check_header(header: list[str] | None) -> str | None:
    if header is None:
        return EMPTY_FILE
    return REPEATED_COLUMN if len(set(header)) < len(header) else None


def _cut(
    stream: io.BufferedReader, size: int, offset: int, search_bytes: int, n_fields: int
) -> int:
    """Return the byte offset of the first line at or after ``offset`` that appears to start a record."""
    if not 0 < offset < size:
        return min(offset, size)
    position = offset - 1
    while position < offset + search_bytes:
        stream.seek(position)
        position += len(stream.readline())
        lines = (
            line.decode(errors="replace") for line in islice(stream, _LOOKAHEAD_LINES)
        )
        with suppress(csv.Error):
            record, _ = _split_header(lines)
            if record is None or len(record) == n_fields:
                break
    return position


def _read_text_blocks(
    stream: io.BufferedReader, start: int, stop: int
) -> Iterator[str]:
    """Yield the complete lines between two split boundaries, decoded in chunks of about ``READ_BYTES``."""
    stream.seek(start)
    while start < stop and (
        chunk := stream.read(min(READ_BYTES, stop - start) - 1) + stream.readline()
    ):
        yield chunk.decode("utf-8" if start else "utf-8-sig")
        start += len(chunk)


def _split_header(chunks: Iterator[str]) -> tuple[list[str] | None, Iterator[str]]:
    """Return the first record in ``chunks`` and an iterator over the remaining text."""
    buffer = io.StringIO()

    def iter_lines() -> Iterator[str]:
        nonlocal buffer
        for chunk in chunks:
            buffer = io.StringIO(chunk, newline="\n")
            yield from iter(buffer.readline, "")

    header = next(
        filter(
            None, _strict_reader(chain.from_iterable(map(_split_lines, iter_lines())))
        ),
        None,
    )
    return header, chain(filter(None, [buffer.read()]), chunks)


def _parse_records(
    pending_lines: deque[str], remaining_chunks: Iterator[str]
) -> Iterator[list[str]]:
    """Parse ``pending_lines`` into records, reading another chunk whenever one ends inside a quoted field."""

    def iter_lines() -> Iterator[str]:
        while pending_lines:
            yield pending_lines.popleft()
            if not pending_lines:
                pending_lines.extend(
                    chain.from_iterable(map(_split_lines, islice(remaining_chunks, 1)))
                )

    for record in _strict_reader(iter_lines()):
        if record:
            yield record
        if not pending_lines:
            return


def _split_lines(run: str) -> Iterator[str]:
    return io.StringIO(
        _LONE_CR.sub(f"{_ESCAPE}\r", run).removesuffix("\n") + "\n", newline="\n"
    )


def _strict_reader(lines: Iterator[str]) -> Iterator[list[str]]:
    return csv.reader(lines, strict=True, escapechar=_ESCAPE)


def write_csv(
    files: DataFrame,
    records: DataFrame,
    key: Sequence[str],
    path: Column,
    columns: Sequence[str],
    root: Directory,
) -> int:
    """Write string columns as CSV files under ``root`` and return the number of files written.

    The ``key`` columns identify a file, and ``path`` derives its name from them. Every file in ``files``
    gets a header, and each row of ``records`` goes to the file with its key. Lines are formatted and
    concatenated before the shuffle, so even for a huge file the writer task only appends finished blocks.
    """
    headers = files.select(
        *key, F.lit(0).alias("position"), F.lit(",".join(columns)).alias("text")
    )
    lines = records.select(
        *key, F.concat_ws(",", *map(_quote_field, columns)).alias("text")
    )
    bodies = lines.mapInArrow(partial(_join_lines, list(key)), lines.schema)
    blocks = headers.unionByName(bodies.withColumn("position", F.lit(1))).select(
        path.alias("path"), "position", "text"
    )
    sorted_df = blocks.repartition("path").sortWithinPartitions("path", "position")
    return write_files(
        sorted_df.select(
            "path", F.concat("text", F.lit("\n")).cast("binary").alias("content")
        ),
        root,
    )


def _quote_field(column: str) -> Column:
    cell = F.coalesce(column, F.lit(""))
    quoted = F.concat(F.lit('"'), F.regexp_replace(cell, '"', '""'), F.lit('"'))
    # This runs for every cell, so use a byte search to avoid the decoding that a regex would require.
    return F.when(reduce(or_, map(cell.contains, '",\r\n')), quoted).otherwise(cell)


def _join_lines(
    key: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        by_file = (
            pa.table(batch)
            .group_by(key, use_threads=False)
            .aggregate([("text", "list")])
        )
        yield from by_file.select(key).append_column(
            "text", pc.binary_join(by_file["text_list"], "\n")
        ).to_batches()

"""Read CSV files with different schemas, using each file's own header.

Spark's CSV reader applies one header to all files by position, can't distinguish missing fields
from empty ones, and doesn't number records. Instead, Spark distributes the files, and each task
streams its files through Python's ``csv`` module into Arrow batches. Files of all sizes use the
same code path, with no whole-file buffering and no shuffle of records. Header discovery reads only
the first record.

Dialect: UTF-8, comma-delimited, LF or CRLF line endings, and double quotes around fields containing
commas, line breaks or escaped (doubled) quotes. A leading byte order mark and empty lines are
ignored. A lone quote in an unquoted field is literal, and an unterminated quote is closed at the
end of its line.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.executors import Batches, map_batches
from reelmill.functions.names import name_key, quoted, standardize_name
from reelmill.session import repartition_for_fanout
from reelmill.settings import Settings
from reelmill.sources.input_files import RECORD_NUMBER, SOURCE_FILE, open_input

# A quote that is still open after this many characters is treated as unterminated.
MAX_FIELD_CHARS = 2**26
BATCH_CHARS = 2**20

_LINEAGE_SCHEMA = f"{SOURCE_FILE} string, {RECORD_NUMBER} bigint"
# Sentinels that can't occur in UTF-8 input. The first masks a lone CR, which the csv module treats
# as a record terminator. The second is appended to each chunk of lines and parses as a separate
# field unless a quote is still open.
_HIDDEN_CR, _CHUNK_END = "\ud800", "\ud801"
_LONE_CR = re.compile("\r(?!\n)")

Opener = Callable[[str], BinaryIO]


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files that can be read as headers, raw records or a single table.

    Attributes:
        files: One row per file, with ``_sourceFile`` and ``handle`` columns.
        opener: Opens a handle as a binary stream.
    """

    files: DataFrame
    opener: Opener

    @classmethod
    def in_folder(cls, root: str, paths_df: DataFrame) -> CsvFiles:
        """Create a reader for the ``_sourceFile`` paths in ``paths_df``, relative to ``root``."""
        files_df = paths_df.selectExpr(SOURCE_FILE, f"{SOURCE_FILE} AS handle")
        return cls(repartition_for_fanout(files_df), partial(open_input, root))

    @classmethod
    def from_archive(cls, archive_df: DataFrame) -> CsvFiles:
        """Create a reader for files stored as rows with ``file_path`` and ``csv_text`` columns."""
        files_df = archive_df.withColumnsRenamed(
            {"file_path": SOURCE_FILE, "csv_text": "handle"}
        )
        return cls(files_df, _open_text)

    def headers(self) -> DataFrame:
        """Return one row per file with its ``header`` (null if absent) and ``records`` count."""
        schema = f"{self.files.drop('handle').schema.toDDL()}, header array<string>, records bigint"
        return map_batches(self.files, partial(_summarize_files, self.opener), schema)

    def records(self) -> DataFrame:
        """Return one row per data record, numbered from 1 within its file.

        Each row includes the record's ``fields`` and the file's ``header``.
        """
        schema = f"header array<string>, fields array<string>, {_LINEAGE_SCHEMA}"
        return map_batches(self.files, partial(_read_as_lists, self.opener), schema)

    def table(
        self, known_names: Iterable[str] = (), max_columns: int = Settings.max_columns
    ) -> DataFrame:
        """Union all files by column name, returning untrimmed strings plus lineage columns.

        Headers that differ only in case and punctuation map to one column, named as in
        ``known_names`` or otherwise in lowerCamelCase; within a file, the leftmost one is used.
        A header without letters or digits gets a positional name, such as ``_column3``. Empty and
        missing fields become null, and extra fields are dropped.
        """
        headers_df = map_batches(
            self.files, partial(_spellings, self.opener), "key string, name string"
        )
        raw_names = dict(
            headers_df.groupBy("key")
            .agg(F.min("name"))
            .limit(max_columns + 1)
            .collect()
        )
        if len(raw_names) > max_columns:
            raise ValueError(
                f"Over {max_columns} different headers: do all files start with one?"
            )
        col_names = {
            name_key(name): name for name in known_names if name_key(name) in raw_names
        }
        for key in sorted(raw_names.keys() - col_names.keys()):
            col_names[key] = (
                key
                if key.startswith("_")
                else standardize_name(raw_names[key]).lstrip("_")
            )
        schema = (
            "".join(f"{quoted(name)} string, " for name in col_names.values())
            + _LINEAGE_SCHEMA
        )
        return map_batches(
            self.files, partial(_read_as_columns, self.opener, list(col_names)), schema
        )


def read_chunks(stream: BinaryIO) -> Iterator[tuple[list[list[str]], int]]:
    """Yield ``(records, num_chars)`` chunks from a CSV stream. The first record is the header."""
    csv.field_size_limit(2**31 - 1)
    pending_lines, size_hint = [], 1
    with io.TextIOWrapper(stream, "utf-8-sig", "replace", newline="\n") as text:
        while (new_lines := text.readlines(size_hint)) or pending_lines:
            lines = pending_lines + new_lines
            records, num_pending = _parse_lines(lines)
            pending_lines = lines[len(lines) - num_pending :]
            pending_chars = sum(map(len, pending_lines))
            if pending_lines:
                records.pop()
                if not new_lines or pending_chars > MAX_FIELD_CHARS:
                    records += _parse_lines(
                        [pending_lines.pop(0).rstrip("\r\n") + '"']
                    )[0]
            size_hint = max(BATCH_CHARS if records else size_hint, pending_chars)
            if records:
                yield records, sum(map(len, lines)) - pending_chars


def _parse_lines(lines: list[str]) -> tuple[list[list[str]], int]:
    """Return the parsed records and the last record's line count if unterminated, otherwise 0."""
    has_lone_cr = _LONE_CR.search("".join(lines))
    if has_lone_cr:
        lines = [_LONE_CR.sub(_HIDDEN_CR, line) for line in lines]
    records = list(filter(None, csv.reader([*lines, f",{_CHUNK_END}"])))
    if has_lone_cr:
        records = [
            [field.replace(_HIDDEN_CR, "\r") for field in fields] for fields in records
        ]
    if records[-1] == ["", _CHUNK_END]:
        return records[:-1], 0
    return records, "".join(records[-1]).count("\n") + (not lines[-1].endswith("\n"))


class _FileChunk(NamedTuple):
    """Consecutive records from one file, starting at record number ``first``."""

    path: str
    header: tuple[str, ...]
    first: int
    records: list[list[str]]


def _open_text(text: str) -> BinaryIO:
    return io.BytesIO(text.encode())


def _open_files(
    opener: Opener, batch: pa.RecordBatch
) -> Iterator[tuple[str, tuple, Iterator]]:
    """Yield each file's path, its header and a lazy iterator over its data chunks."""
    for path, handle in zip(batch[SOURCE_FILE].to_pylist(), batch["handle"]):
        chunks = read_chunks(opener(handle.as_py()))
        (header, *records), num_chars = next(chunks, ([()], 0))
        yield path, tuple(header), chain(
            [(records, num_chars)] if records else [], chunks
        )
        chunks.close()


def _batch_file_chunks(opener: Opener, batches: Batches) -> Iterator[list[_FileChunk]]:
    """Yield size-bounded batches of chunks, combining small files and splitting large ones."""
    buffer, buffered_chars = [], 0
    for path, header, chunks in (
        file for batch in batches for file in _open_files(opener, batch)
    ):
        record_number = 1
        for records, num_chars in chunks:
            buffer.append(_FileChunk(path, header, record_number, records))
            record_number += len(records)
            buffered_chars += num_chars
            if buffered_chars > BATCH_CHARS:
                yield buffer
                buffer, buffered_chars = [], 0
    if buffer:
        yield buffer


def _column_keys(header: Sequence[str]) -> list[str]:
    return [
        name_key(name) or f"_column{pos}" for pos, name in enumerate(header, start=1)
    ]


def _spellings(opener: Opener, batches: Batches) -> Batches:
    for batch in batches:
        for header in {header for _, header, _ in _open_files(opener, batch) if header}:
            yield pa.record_batch({"key": _column_keys(header), "name": header})


def _summarize_files(opener: Opener, batches: Batches) -> Batches:
    for batch in batches:
        summaries = [
            (header, sum(len(records) for records, _ in chunks))
            for _, header, chunks in _open_files(opener, batch)
        ]
        headers = pa.array(
            [header or None for header, _ in summaries], pa.list_(pa.string())
        )
        counts = pa.array([count for _, count in summaries], pa.int64())
        file_metadata = batch.drop_columns("handle")
        yield file_metadata.append_column("header", headers).append_column(
            "records", counts
        )


def _read_as_lists(opener: Opener, batches: Batches) -> Batches:
    for chunks in _batch_file_chunks(opener, batches):
        fields, chunk_indices, lineage = _chunks_to_arrays(chunks)
        headers = pa.array([chunk.header for chunk in chunks]).take(chunk_indices)
        yield pa.record_batch({"header": headers, "fields": fields, **lineage})


def _read_as_columns(opener: Opener, keys: list[str], batches: Batches) -> Batches:
    def get_positions(header: tuple[str, ...]) -> list[int]:
        first_positions = {
            key: pos for pos, key in reversed(list(enumerate(_column_keys(header))))
        }
        return [first_positions.get(key, -1) for key in keys]

    for chunks in _batch_file_chunks(opener, batches):
        fields, chunk_indices, lineage = _chunks_to_arrays(chunks)
        layouts = {
            header: get_positions(header)
            for header in {chunk.header for chunk in chunks}
        }
        values = pc.if_else(pc.equal(fields.values, ""), None, fields.values)
        offsets = fields.offsets.to_numpy()[:-1]
        lengths = fields.value_lengths().to_numpy()
        columns = {}
        for key, pos_by_chunk in zip(
            keys, np.array([layouts[chunk.header] for chunk in chunks]).T
        ):
            positions = pos_by_chunk[chunk_indices]
            is_missing = (positions < 0) | (positions >= lengths)
            columns[key] = values.take(pa.array(offsets + positions, mask=is_missing))
        yield pa.record_batch(columns | lineage)


def _chunks_to_arrays(
    chunks: list[_FileChunk],
) -> tuple[pa.ListArray, np.ndarray, dict[str, pa.Array]]:
    """Return arrays of each record's fields, chunk index and lineage columns."""
    fields = pa.array(
        [record for chunk in chunks for record in chunk.records], pa.list_(pa.string())
    )
    chunk_indices = np.repeat(
        np.arange(len(chunks)), [len(chunk.records) for chunk in chunks]
    )
    record_numbers = np.concatenate(
        [chunk.first + np.arange(len(chunk.records)) for chunk in chunks]
    )
    paths = pa.array([chunk.path for chunk in chunks]).take(chunk_indices)
    return (
        fields,
        chunk_indices,
        {SOURCE_FILE: paths, RECORD_NUMBER: pa.array(record_numbers)},
    )

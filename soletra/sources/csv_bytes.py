"""Parse CSV files stored as DataFrame rows with `file_name` and binary `content` columns.

Spark's CSV source cannot read binary columns and SQL cannot decompress gzip, so each task decodes its files
with the standard library in a single streaming pass. For large files in storage, prefer
`soletra.sources.csv_files`.
"""

import codecs
import csv
import gzip
import io
import itertools
import logging
import sys
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

import soletra
from soletra import storage
from soletra.functions.headers import normalize_header
from soletra.functions.parsing import null_if_marker
from soletra.schema import LONG, TEXT, table_schema

log = logging.getLogger(__name__)

# Pickle the parser by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(soletra)

LATIN_1 = "latin-1"
_TEXTS = ArrayType(TEXT)
_PARSED_SCHEMA = table_schema(
    problem=TEXT, encoding=TEXT, column_names=_TEXTS, record_no=LONG, cells=_TEXTS
)
_BATCH_RECORDS = 10_000
# Lone surrogates cannot occur in decoded text, so they are safe sentinels for EOF and a bare CR.
_END, _BARE_RETURN = "\ud800", "\ud801"


class ParsedFiles(NamedTuple):
    """Parsed CSV headers and records. Both DataFrames retain all input columns except `content`.

    `headers` has one row per file, with either an error in `problem` or its `encoding`, header `cells` and
    normalized `column_names`. `records` has the `record_no` and `cells` of readable files; short records are padded.
    """

    headers: DataFrame
    records: DataFrame


class _Chunk(NamedTuple):
    file: dict
    first_record_no: int
    records: Sequence[list[str] | None]


class _LineReader:
    """Iterate over a file's lines as Latin-1. Once exhausted, `is_utf8` indicates whether the file is valid UTF-8."""

    def __init__(self, file_name: str, content: bytes):
        self._bytes = (
            gzip.open(io.BytesIO(content))
            if file_name.endswith(".gz")
            else io.BytesIO(content)
        )
        self.is_utf8 = True

    def __iter__(self) -> Iterator[str]:
        first_line = self._bytes.readline().removeprefix(codecs.BOM_UTF8)
        for line in itertools.chain([first_line], self._bytes):
            self.is_utf8 = self.is_utf8 and (
                line.isascii() or line.decode(errors="ignore").encode() == line
            )
            text = line.decode(LATIN_1)
            yield text.replace(
                "\r", _BARE_RETURN, text.count("\r") - text.endswith("\r\n")
            )
        yield from ("\n", _END)


def _iter_records(lines: _LineReader) -> Iterator[list[str]]:
    """Yield non-empty records. An unclosed quote is detected when its field includes the EOF sentinel."""
    csv.field_size_limit(sys.maxsize)
    for record in filter(None, csv.reader(lines)):
        if record == [_END]:
            return
        if record[-1].endswith(_END):
            raise csv.Error("a quote is never closed")
        yield (
            [cell.replace(_BARE_RETURN, "\r") for cell in record]
            if _BARE_RETURN in "".join(record)
            else record
        )


def _iter_chunks(file: dict, with_records: bool) -> Iterator[_Chunk]:
    """Yield chunks of raw Latin-1 records, followed by record 0 with the header or the parse error."""
    lines = _LineReader(file["file_name"], file.pop("content"))
    records = _iter_records(lines)
    try:
        header = next(records, None)
        if header is None:
            raise csv.Error("there is no header")
        for batch_index, batch in enumerate(itertools.batched(records, _BATCH_RECORDS)):
            if max(map(len, batch)) > len(header):
                raise csv.Error("a record is longer than the header")
            if with_records:
                padded = [
                    record + [""] * (len(header) - len(record)) for record in batch
                ]
                yield _Chunk(file, 1 + batch_index * _BATCH_RECORDS, padded)
    except (csv.Error, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield _Chunk({**file, "problem": str(error)}, 0, [None])
        return
    encoding = "utf-8" if lines.is_utf8 else LATIN_1
    header = [name.encode(LATIN_1).decode(encoding) for name in header]
    yield _Chunk(
        {
            **file,
            "encoding": encoding,
            "column_names": list(map(normalize_header, header)),
        },
        0,
        [header],
    )


def _to_arrow(chunks: Sequence[_Chunk], schema: pa.Schema) -> pa.RecordBatch:
    chunk_sizes = [len(chunk.records) for chunk in chunks]
    file_metadata = pa.RecordBatch.from_pylist([chunk.file for chunk in chunks], schema)
    repeated_metadata = file_metadata.take(
        np.repeat(np.arange(len(chunks)), chunk_sizes)
    )
    columns = dict(zip(schema.names, repeated_metadata.columns, strict=True))
    columns["record_no"] = np.concatenate(
        [chunk.first_record_no + np.arange(len(chunk.records)) for chunk in chunks]
    )
    columns["cells"] = [record for chunk in chunks for record in chunk.records]
    return pa.RecordBatch.from_pydict(columns, schema)


def _parse_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema, with_records: bool
) -> Iterator[pa.RecordBatch]:
    """Parse files into Arrow batches of bounded size, splitting large files and combining small ones."""
    buffer, buffered_count = [], 0
    for file in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
        for chunk in _iter_chunks(file, with_records):
            buffer.append(chunk)
            buffered_count += len(chunk.records)
            if buffered_count >= _BATCH_RECORDS:
                yield _to_arrow(buffer, schema)
                buffer, buffered_count = [], 0
    if buffer:
        yield _to_arrow(buffer, schema)


def _repartition_and_parse(files: DataFrame, with_records: bool) -> DataFrame:
    """Parse CSV files, rebalancing them across partitions first because parsing costs more than the shuffle."""
    schema = StructType([*files.drop("content").schema, *_PARSED_SCHEMA])
    parse = partial(
        _parse_batches, schema=to_arrow_schema(schema), with_records=with_records
    )
    return (
        files.where("contains(file_name, '.csv')")
        .hint("rebalance")
        .mapInArrow(parse, schema)
    )


def parse_files(files: DataFrame, *partition_by: str) -> ParsedFiles:
    """Parse every file whose name contains `.csv` and stage the result as Parquet, partitioned by `partition_by`.

    A file's encoding and validity are only known at EOF, so records are joined to their header row to be
    filtered and decoded.
    """
    staged = storage.stage_to_parquet(
        _repartition_and_parse(files, with_records=True), "parsed-files", *partition_by
    )
    headers = staged.where("record_no = 0").drop("record_no")
    readable_files = headers.where("problem IS NULL").select("file_id", "encoding")
    utf8_expr = "IF(length(cell) = octet_length(cell), cell, string(encode(cell, 'ISO-8859-1')))"
    cells_expr = f"IF(encoding = '{LATIN_1}', cells, transform(cells, cell -> {utf8_expr})) AS cells"
    records = (
        staged.where("record_no > 0").drop("encoding").join(readable_files, "file_id")
    )
    return ParsedFiles(
        headers,
        records.selectExpr(*files.drop("content").columns, "record_no", cells_expr),
    )


def text_cells(parsed: ParsedFiles) -> DataFrame:
    """Explode records into one row per cell. Null markers and missing trailing fields become null."""
    cells = parsed.records.selectExpr(
        "file_id", "record_no", "posexplode_outer(cells) AS (position, cell)"
    )
    return cells.selectExpr(
        "file_id",
        "record_no",
        "position + 1 AS column_no",
        f"{null_if_marker('cell')} AS cell",
    )


def header_names(files: DataFrame) -> DataFrame:
    """Return one row per header field of each readable file, with its normalized name and a name collision flag."""
    return (
        _repartition_and_parse(
            files.select("file_id", "file_name", "content"), with_records=False
        )
        .selectExpr("*", "posexplode(column_names) AS (position, column_name)")
        .selectExpr(
            "file_id",
            "position + 1 AS column_no",
            "cells[position] AS raw_name",
            "column_name",
            "size(array_remove(column_names, column_name)) < size(column_names) - 1 AS collides",
        )
    )


def irregular_files(parsed: ParsedFiles) -> DataFrame:
    """Return the files that are unreadable or required the Latin-1 fallback."""
    return parsed.headers.where(
        f"problem IS NOT NULL OR encoding = '{LATIN_1}'"
    ).selectExpr(
        "file_id",
        "file_name",
        "coalesce('unreadable: ' || problem, 'read as Latin-1') AS finding",
    )


def warn_of_irregular_files(parsed: ParsedFiles) -> None:
    """Log how many files are unreadable or not UTF-8, with an example of each kind."""
    by_kind = irregular_files(parsed).groupBy(
        F.expr("substring_index(finding, ':', 1) AS kind")
    )
    for row in by_kind.agg(
        F.expr("count(*) AS files"), F.expr("min(struct(*)) AS example")
    ).collect():
        log.warning(
            "%d files are %s, such as %s", row.files, row.kind, row.example.asDict()
        )

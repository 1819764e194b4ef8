"""Test reading CSV deliveries from a binary column and from storage. The malformed files are synthetic."""

import gzip
import random
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from soletra.functions.headers import normalize_header
from soletra.functions.parsing import MISSING_MARKERS
from soletra.schema import DOWNLOAD_FILE_SCHEMA
from soletra.session import overridden, run_concurrently, small_frame
from soletra.sources import csv_bytes, dataset, deliveries, queries
from soletra.sources.csv_files import UnreadableFileError, read_source_csv
from tests.helpers import MANY_SLICES_SETTINGS, collect_by_key, collect_sorted_values

READABLE_FILES = {
    "plain.csv": b'a,b\n1, x \n\n1, x \nNA,"n/a"\nshort\n',
    "marked.csv": '\ufeff"Região",b\r\né,"x,""y"""\r\n'.encode(),
    "latin.csv": 'Região,b\nback\\,5" tall\nçã,""'.encode("latin-1"),
    "breaks.csv.gz": gzip.compress(b'a,b\n"two\n\nlines",2\n3,4\n'),
    "header_only.csv": b"a,b\n",
    "inch_then_break.csv": b'a,b\n5" pipe,1\n"x\ny",2\n',
    "blanks.csv": b"a,b\n1,2\n  \n3,4\n",
    "bare_return.csv": b"a,b\n1,x\ry\n",
    "lone_quotes.csv": b'\r\n"a\nb",c\r\n"\r\n""\n","\n"\n"x"y"z,\n""\n',
}
UNREADABLE_FILES = {
    "empty.csv": b"",
    "blank.csv": b"\n\r\n",
    "cut.csv.gz": gzip.compress(b"a,b\n" + b"1,2\n" * 99)[:-9],
    "not_packed.csv.gz": b"a,b\n1,2\n",
    "open_quote.csv": b'a,b\n1,"never closed\n2,3\n',
    "inch_then_open_quote.csv": b'a,b\n5" pipe,1\n2,"open\n3,4\n5,6\n',
    "only_a_quote.csv": b'a\n"',
    "long.csv": b"a,b\n1,2\n1,2,\n",
}


def reference_parse_records(text):
    """Parse CSV records in a single pass, returning None on an unterminated quote."""
    records = []
    record = []
    cell = ""
    in_quotes = False
    pos = 0
    cell_start = 0
    text += "\n"
    while pos < len(text):
        if in_quotes and text.startswith('""', pos):
            cell, pos = cell + '"', pos + 1
        elif text[pos] == '"' and (in_quotes or pos == cell_start):
            in_quotes = not in_quotes
        elif in_quotes or not text.startswith((",", "\n", "\r\n"), pos):
            cell += text[pos]
        else:
            is_blank_line = not record and pos == cell_start
            pos += text[pos] == "\r"
            record = [*record, cell]
            cell = ""
            cell_start = pos + 1
            if text[pos] == "\n":
                records = records + ([] if is_blank_line else [record])
                record = []
        pos += 1
    return None if in_quotes else records


def reference_read_csv(name, content):
    """Return a file's header and padded records, or None if it is unreadable."""
    try:
        raw = gzip.decompress(content) if name.endswith(".gz") else content
    except (EOFError, OSError, zlib.error):
        return None
    is_utf8 = raw.decode(errors="ignore").encode() == raw
    records = reference_parse_records(
        raw.decode().removeprefix("\ufeff") if is_utf8 else raw.decode("latin-1")
    )
    if ".csv" not in name or not records or max(map(len, records)) > len(records[0]):
        return None
    padded = [
        (record + [""] * len(records[0]))[: len(records[0])] for record in records[1:]
    ]
    return records[0], [
        [None if cell in MISSING_MARKERS else cell for cell in record]
        for record in padded
    ]


def reference_cells(files):
    tables = {
        file["file_id"]: reference_read_csv(file["file_name"], file["content"])
        for file in files
    }
    return {
        (file_id, record_no, column_no): cell
        for file_id, table in tables.items()
        if table
        for record_no, record in enumerate(table[1], 1)
        for column_no, cell in enumerate(record, 1)
    }


def collect_cells(df):
    return {
        key: row["cell"]
        for key, row in collect_by_key(df, "file_id", "record_no", "column_no").items()
    }


def downloads(contents, folder="first", first_id=0):
    indexed_files = enumerate(contents.items(), first_id)
    return [
        {"file_id": file_id, "folder": folder, "file_name": name, "content": data}
        for file_id, (name, data) in indexed_files
    ]


@pytest.fixture(scope="module")
def stored_files(data_dir):
    return pq.read_table(dataset.path(data_dir, "download_files")).to_pylist()


def test_parses_edge_case_files_from_binary_column(spark):
    large_csv = b"a\n" + b"".join(b"%d\n" % number for number in range(25_000))
    large_files = {"wide.csv": b"a\n" + b"x" * 200_000, "many.csv": large_csv}
    files = downloads(
        READABLE_FILES | UNREADABLE_FILES | large_files | {"notes.txt": b"a\n1\n"}
    )
    parsed_df = csv_bytes.parse_files(small_frame(spark, files, DOWNLOAD_FILE_SCHEMA))
    assert collect_cells(csv_bytes.text_cells(parsed_df)) == reference_cells(files)
    irregular_df = csv_bytes.irregular_files(parsed_df)
    assert set(collect_by_key(irregular_df, "file_name")) == {
        "latin.csv",
        *UNREADABLE_FILES,
    }


def test_cells_match_reference_for_all_downloads(spark, data_dir, stored_files):
    assert collect_cells(queries.csv_text_cells(spark, data_dir)) == reference_cells(
        stored_files
    )


def test_headers_match_reference_for_all_downloads(spark, data_dir, stored_files):
    expected = []
    for file in stored_files:
        header, _ = reference_read_csv(file["file_name"], file["content"]) or ([], [])
        column_names = [normalize_header(raw_name) for raw_name in header]
        for column_no, (raw_name, name) in enumerate(
            zip(header, column_names, strict=True), 1
        ):
            expected.append(
                (
                    file["file_id"],
                    column_no,
                    raw_name,
                    name,
                    column_names.count(name) > 1,
                )
            )
    assert collect_sorted_values(
        queries.csv_header_normalization(spark, data_dir), "*"
    ) == sorted(expected)


def test_resolve_files_prefers_short_stem_and_logs_ambiguous_matches(spark, caplog):
    file_names = [
        "br_bd_diretorios_brasil_uf.csv",
        "sigla_uf.csv.gz",
        "sigla_uf.csv",
        "Sigla_uf.csv",
        "sigla_uf2.csv",
    ]
    resolved_df = deliveries.resolve_files(
        small_frame(
            spark, downloads(dict.fromkeys(file_names, b"")), DOWNLOAD_FILE_SCHEMA
        )
    )
    deliveries.warn_of_ambiguous_files(resolved_df)
    assert collect_sorted_values(
        resolved_df.filter("candidates > 0"), "table_name", "candidates", "file_name"
    ) == [("states", 2, "sigla_uf.csv")]
    assert "several files match" in caplog.text


def assert_csv_read_matches_reference(spark, path, content):
    path.write_bytes(content)
    header, records = reference_read_csv(path.name, content) or ([], [])
    column_names = [normalize_header(raw_name) for raw_name in header]
    if column_names and len(set(column_names)) == len(column_names):
        actual = collect_sorted_values(
            read_source_csv(spark, str(path)), "line_no", *column_names
        )
        assert actual == [
            (line_no, *record) for line_no, record in enumerate(records, 1)
        ]
    else:
        with pytest.raises(UnreadableFileError):
            read_source_csv(spark, str(path))


@pytest.mark.parametrize("name", READABLE_FILES)
def test_read_source_csv_matches_reference(spark, folder, name):
    assert reference_read_csv(name, READABLE_FILES[name])
    assert_csv_read_matches_reference(spark, Path(folder, name), READABLE_FILES[name])


def test_read_source_csv_matches_reference_for_each_download_format(
    spark, folder, stored_files
):
    def get_format_key(file):
        table = reference_read_csv(file["file_name"], file["content"])
        return (
            file["file_name"][-3:],
            b"\r\n" in file["content"],
            table and ("\\n" in str(table), not table[1]),
        )

    def check_file(file):
        assert_csv_read_matches_reference(
            spark,
            Path(folder, f"{file['file_id']}-{file['file_name']}"),
            file["content"],
        )

    run_concurrently(
        spark,
        check_file,
        {
            get_format_key(file): file
            for file in stored_files
            if ".csv" in file["file_name"]
        }.values(),
    )


def test_multiline_quoted_fields_can_span_partitions(spark, folder):
    rng = random.Random(0)
    cells = ['"a\n\nb"', '"\n"', '5" x', '"""\n,"""', '",\n""\n"x"', "plain", "", '""']
    text = "a,b\n" + "".join(
        ",".join(rng.choices(cells, k=2)) + "\n" for _ in range(500)
    )
    with overridden(
        spark, {"spark.sql.files.maxPartitionBytes": "700", **MANY_SLICES_SETTINGS}
    ):
        assert_csv_read_matches_reference(
            spark, Path(folder, "broken_lines.csv"), text.encode()
        )
    assert len(reference_read_csv("broken_lines.csv", text.encode())[1]) == 500


@pytest.mark.parametrize("name", UNREADABLE_FILES)
def test_read_source_csv_rejects_malformed_files(spark, folder, name):
    Path(folder, name).write_bytes(UNREADABLE_FILES[name])
    with pytest.raises(UnreadableFileError):
        read_source_csv(spark, f"{folder}/{name}")


def test_row_order_is_preserved_across_partitions(spark, folder):
    Path(folder, "large.csv").write_text(
        "n\n" + "".join(f"{number}\n" for number in range(1, 3001))
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        actual = collect_sorted_values(
            read_source_csv(spark, f"{folder}/large.csv"), "line_no", "n"
        )
    assert actual == [(number, str(number)) for number in range(1, 3001)]

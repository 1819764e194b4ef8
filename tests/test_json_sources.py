"""Tests for JSON Lines ingestion from the landing zone. The malformed lines are synthetic."""

from datetime import date
from pathlib import Path

from soletra.schema import EVENT_SCHEMA, LANDING_FILE_SCHEMA
from soletra.session import small_frame
from soletra.sources import landing, queries
from tests.helpers import collect_rows, collect_sorted_values


def parse_json_lines(spark, lines):
    file = {
        "file_id": 1,
        "file_path": "x/dt=2026-03-02/retry/a.JSON",
        "content": "\r\n".join(lines),
    }
    rows = collect_rows(
        landing.parse_lines(
            landing.archive_lines(small_frame(spark, [file], LANDING_FILE_SCHEMA))
        )
    )
    return {lines[row["line_no"] - 1]: row for row in rows}


def test_only_single_json_object_lines_are_valid(spark):
    valid = ["{}", ' {"year": 1} ', '{"year": 1, "year": 2}']
    invalid = [
        '{"year": 1} x',
        '{"year": 1}{}',
        '{"year": 1},2',
        '{"year": 1}]',
        '{"year": 1',
        '[{"year": 1}]',
        "null",
    ]
    invalid += [
        "7",
        "{'year': 1}",
        '{"year": NaN}',
        '{"year": 1,}',
        '{"a": "\t"}',
        '{"a": [{"b": "\\x"}]}',
        '{"a": 01}',
    ]
    rows = parse_json_lines(spark, [" \t", "", *valid, *invalid])
    corrupt_by_line = {line: row["corrupt"] for line, row in rows.items()}
    assert corrupt_by_line == dict.fromkeys(valid, False) | dict.fromkeys(invalid, True)
    assert [rows[line]["year"] for line in valid] == [None, 1, 2]
    assert {rows[line]["year"] for line in invalid} == {None}
    assert (rows["{}"]["line_no"], rows["{}"]["dt"]) == (3, date(2026, 3, 2))


def test_fields_are_cast_independently(spark):
    cases = {
        "municipality_id": {
            '" 007"': " 007",
            "7": "7",
            "1" * 25: "1" * 25,
            "7.0": None,
            "true": None,
            "[7]": None,
        },
        "state_code": {
            "-" + "9" * 45: "-" + "9" * 45,
            "1e45": None,
            "7e0": None,
            '{"a": 1, "a": 2}': None,
        },
        "source": {
            '"revis\\u00e3o"': "revisão",
            '"true"': "true",
            '{"a": 1}': None,
            "null": None,
        },
        "year": {
            "2026": 2026,
            "2026.0": 2026,
            '" 2026 "': 2026,
            "2026.5": None,
            '"x"': None,
            "true": None,
        },
        "literacy_percentage": {
            **{"61.5": 61.5, "6e1": 60.0, '"61.5"': 61.5},
            **dict.fromkeys(['"61,5"', '"NaN"', "1e999"]),
        },
    }
    lines = {
        (field, raw): f'{{"{field}": {raw}, "event_id": "e"}}'
        for field, inputs in cases.items()
        for raw in inputs
    }
    rows = parse_json_lines(spark, list(lines.values()))
    for (field, raw), line in lines.items():
        assert (rows[line][field], rows[line]["event_id"]) == (
            cases[field][raw],
            "e",
        ), line


def test_reads_directory_recursively_and_quarantines_corrupt_lines(spark, folder):
    files = {
        "dt=2026-03-02/a.json": '{"event_id": "a"}\r\n\r\n{"event_id": "cut',
        "dt=2026-03-03/retry/b.NDJSON": '{"event_id": "b"}\n',
        "c.jsonl": '{"event_id": "c"}',
        "d.json.tmp": '{"event_id": "d"}',
    }
    for relative_path, content in files.items():
        Path(folder, "in", relative_path).parent.mkdir(parents=True, exist_ok=True)
        Path(folder, "in", relative_path).write_bytes(content.encode())
    events_df = landing.landed_events(spark, f"{folder}/in", f"{folder}/bad")
    assert collect_sorted_values(events_df, "event_id", "dt") == [
        ("a", date(2026, 3, 2)),
        ("b", date(2026, 3, 3)),
        ("c", None),
    ]
    ((path, line),) = collect_sorted_values(
        spark.read.parquet(f"{folder}/bad"), "file_path", "line"
    )
    assert path.endswith("a.json") and line == '{"event_id": "cut'


def test_missing_and_empty_directories_return_no_events(spark, folder):
    Path(folder, "empty").mkdir()
    for name in ("absent", "empty"):
        events_df = landing.landed_events(spark, f"{folder}/{name}", f"{folder}/bad")
        assert events_df.isEmpty() and set(EVENT_SCHEMA.names) <= set(events_df.columns)
    assert queries.landed_jsonl_scan(spark, folder).collect() == []

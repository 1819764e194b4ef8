"""Tests for strict parsing of raw values, where unparseable input becomes null."""

from datetime import UTC, datetime

import pytest

from soletra.functions import parsing
from soletra.functions.headers import normalize_header
from soletra.schema import TEXT, table_schema
from soletra.session import overridden, small_frame
from tests.helpers import collect_rows


def parse_values(spark, parser, raw_values):
    df = small_frame(
        spark, [{"raw": raw} for raw in raw_values], table_schema(raw=TEXT)
    )
    return {
        row["raw"]: row["value"]
        for row in collect_rows(df.selectExpr("raw", f"{parser('raw')} AS value"))
    }


@pytest.mark.parametrize(
    ("reader", "expected"),
    [
        (
            parsing.padded_id,
            {
                " 7\t": "0000007",
                "\xa01100015 ": "1100015",
                "11000159": "11000159",
                None: None,
            },
        ),
        (parsing.upper_code, {" ro\xa0": "RO", "": "", None: None}),
        (
            parsing.number,
            {" 61.5\xa0": 61.5, "+.5": 0.5, "5.": 5.0, "-1e2": -100.0, "1E+1": 10.0},
        ),
        (parsing.number, dict.fromkeys(["", "NA", "nan", "inf", "-", None])),
        (
            parsing.number,
            dict.fromkeys(["61,5", "1.5d", "72.4%", "1e999", "0x10", "٣"]),
        ),
        (parsing.whole_number, {"2023": 2023, " 2023.0 ": 2023, "2.023e3": 2023}),
        (
            parsing.whole_number,
            dict.fromkeys(["2023.5", "x", "23/24", "3000000000", "1e999", None]),
        ),
        (
            parsing.flag,
            {
                "true": True,
                "True": True,
                "false": False,
                "False": False,
                "TRUE": None,
                "unknown": None,
            },
        ),
        (
            parsing.null_if_marker,
            {"NA": None, "#N/A N/A": None, "": None, " NA": " NA", "na": "na"},
        ),
    ],
)
def test_parsers_return_expected_values(spark, reader, expected):
    assert parse_values(spark, reader, expected) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def test_timestamp_parsing_is_independent_of_session_time_zone(spark, zone):
    valid = [
        "2026-03-02T01:00:00.5Z",
        "2026-03-02 01:00:00.500000",
        "2026-03-01T22:00:00.5000009-03:00",
    ]
    invalid = [
        "ontem",
        "",
        "17/03/2026 10:05",
        "2026-02-30T10:00:00Z",
        "2026-03-02",
        "2026-03-02T25:00:00",
        None,
    ]
    with overridden(spark, {"spark.sql.session.timeZone": zone}):
        timestamps = parse_values(spark, parsing.instant, valid + invalid)
        dates = parse_values(
            spark, lambda column: parsing.utc_date(parsing.instant(column)), valid
        )
    expected = datetime(2026, 3, 2, 1, 0, 0, 500000, UTC)
    assert timestamps == dict.fromkeys(valid, expected) | dict.fromkeys(invalid)
    assert set(dates.values()) == {expected.date()}


def test_sql_literals_escape_quotes_and_backslashes(spark):
    values = ["d'Oeste", "back\\slash", "é"]
    assert (
        spark.sql(f"SELECT array({parsing.to_sql_literals(values)})").first()[0]
        == values
    )


@pytest.mark.parametrize(
    ("raw", "name"),
    [
        ("Taxa Alfabetização (%)", "taxa_alfabetizacao"),
        ("Nº do lote", "no_do_lote"),
        ("__A  b__", "a_b"),
        ("%", "column"),
    ],
)
def test_normalize_header_returns_ascii_snake_case_and_is_idempotent(raw, name):
    assert normalize_header(raw) == name == normalize_header(name)

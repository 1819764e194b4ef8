"""Helpers for building small test DataFrames and comparing results regardless of row order."""

import io
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from soletra.schema import PANEL_SCHEMA
from soletra.session import SLICE_ROWS_SETTING, build_session, small_frame
from soletra.sources import dataset, deliveries

NAN = float("nan")
# Means rounded to two decimals may round up or down at a tie, depending on summation order.
ROUNDED_COLUMNS = {"avg_literacy_rate", "gap", "rate"}
# Spark settings that split even a few rows into many slices, to simulate a large table.
MANY_SLICES_SETTINGS = {
    SLICE_ROWS_SETTING: "7",
    "spark.sql.shuffle.partitions": "19",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def local_session():
    return build_session(
        "local[*]",
        {"spark.sql.shuffle.partitions": "8", "spark.ui.showConsoleProgress": "false"},
    )


def collect_rows(df):
    return df.toArrow().to_pylist()


def explain_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_by_key(df, *key_columns):
    rows = collect_rows(df)
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_columns} is not a key"
    return rows_by_key


def collect_sorted_values(df, *columns):
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=_sort_key)


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(values):
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in values
    ]


def assert_same_rows(actual, expected, rounded_columns=()):
    assert len(actual) == len(expected)
    if not actual:
        return
    assert set(actual[0]) == set(expected[0])
    columns = sorted(
        actual[0], key=lambda name: any(isinstance(row[name], float) for row in actual)
    )

    def normalize_and_sort(rows):
        return sorted(
            ([_to_naive_utc(row[name]) for name in columns] for row in rows),
            key=_sort_key,
        )

    for actual_row, expected_row in zip(
        normalize_and_sort(actual), normalize_and_sort(expected), strict=True
    ):
        for name, a, b in zip(columns, actual_row, expected_row, strict=True):
            if isinstance(a, float) and b is not None:
                matches = math.isclose(
                    a,
                    b,
                    rel_tol=1e-8,
                    abs_tol=0.0100001 if name in rounded_columns else 1e-8,
                )
            else:
                matches = a == b
            assert matches, f"{name} differs in {actual_row} and {expected_row}"


def run_duckdb_query(data_dir, query):
    with duckdb.connect() as connection:
        for name in dataset.SCHEMAS:
            if Path(dataset.path(data_dir, name)).exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{dataset.path(data_dir, name)}'"
                )
        result = connection.sql(query)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def write_parquet(path, rows, schema):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def make_panel_rows(*rows):
    defaults = {"municipality_id": "1100015", "year": 2024, "state_code": "RO"}
    return [{"row_no": row_no, **defaults, **row} for row_no, row in enumerate(rows, 1)]


def make_panel(spark, *rows):
    return small_frame(spark, make_panel_rows(*rows), PANEL_SCHEMA)


def make_event(
    event_id,
    municipality_id="1100015",
    year=2026,
    rate=70.0,
    at="2026-03-02T10:00:00Z",
    source="app",
):
    return {
        "event_id": event_id,
        "municipality_id": municipality_id,
        "state_code": "XX",
        "year": year,
        "literacy_percentage": rate,
        "source": source,
        "event_timestamp": at,
    }


def make_municipality(*values):
    return dict(zip(deliveries.MUNICIPALITIES.columns, values, strict=True))


def result(municipality_id, year, rate, network="3"):
    return {
        "id_municipio": municipality_id,
        "ano": year,
        "rede": network,
        "taxa_alfabetizacao": rate,
    }


# Synthetic delivery: two municipalities, two years of official results, and national, state and municipal targets.
SAMPLE_DELIVERY = {
    deliveries.STATES: [
        {"sigla": "RO", "nome": "Rondônia"},
        {"sigla": " ba", "nome": "Bahia"},
    ],
    deliveries.MUNICIPALITIES: [
        make_municipality("1100015", "ro", "Vila Alta", "Rondônia", "Norte"),
        make_municipality("290010", "BA", "São Brás", "Bahia", "Nordeste"),
    ],
    deliveries.NATIONAL_TARGETS: [{"ano": "2024", "meta_alfabetizacao_2024": "60"}],
    deliveries.STATE_TARGETS: [
        {"sigla_uf": "RO", "ano": "2024", "meta_alfabetizacao_2024": "63"},
        {"sigla_uf": "RO", "ano": "2026", "meta_alfabetizacao_2026": "68"},
    ],
    deliveries.MUNICIPALITY_TARGETS: [
        {"id_municipio": "1100015", "ano": "2024.0", "meta_alfabetizacao_2024": "64"}
    ],
    deliveries.MUNICIPALITY_RESULTS: [
        result("1100015", "2023", "62"),
        result("1100015", "2024", "61", network="2"),
        result("1100015", "2024", "66"),
        result("0290010", "2023", "48"),
        result("290010", "2024", "52"),
        result("290010", "2025", "130"),
    ],
    deliveries.STATE_RESULTS: [
        {"sigla_uf": "RO", "ano": "2024", "rede": "3", "taxa_alfabetizacao": "64"}
    ],
}


def make_bronze_tables(spark, delivery=SAMPLE_DELIVERY):
    return {
        source: small_frame(
            spark,
            [{"line_no": line_no, **row} for line_no, row in enumerate(rows, 1)],
            source.schema,
        )
        for source, rows in delivery.items()
    }


def list_data_files(directory):
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("part-*")
    }

"""Tests for the Silver layer's merge, row filtering and quality gate."""

from pathlib import Path

import pytest

from soletra.errors import MissingInputError
from soletra.plans import silver
from soletra.plans.cleaning import clean_tables
from soletra.schema import EVENT_SCHEMA, SILVER_SCHEMA
from soletra.session import small_frame
from soletra.sources import deliveries
from soletra.sources.panel import SILVER_TABLE
from tests.helpers import (
    SAMPLE_DELIVERY,
    NAN,
    make_bronze_tables,
    collect_by_key,
    make_event,
    collect_sorted_values,
)


def build_silver_tables(spark, output_dir, overrides=None, events=None):
    delivery = {
        source: rows
        for source, rows in (SAMPLE_DELIVERY | (overrides or {})).items()
        if rows is not None
    }
    events_df = None if events is None else small_frame(spark, events, EVENT_SCHEMA)
    return silver.build_silver(
        clean_tables(make_bronze_tables(spark, delivery)),
        events_df,
        output_dir,
        f"{output_dir}/reports",
    )


def test_merge_prefers_batch_and_deduplicates_before_dropping_invalid_rows(
    spark, folder
):
    events = [
        make_event("loses to an official result", year=2024),
        make_event("loses to an invalid official result", "290010", 2025),
        make_event("b", rate=72.0, at="2026-03-02T07:00:00-03:00"),
        make_event("a", rate=71.0),
        make_event("a", rate=71.0),
        make_event("0 untimed", rate=73.0, at="ontem"),
        make_event("older and valid", "290010", at="2026-03-01T10:00:00Z"),
        make_event("newest without a rate", "290010", rate=NAN),
        make_event("longer id", "11000159"),
        make_event("no year", year=None),
    ]
    for _ in range(2):
        result = build_silver_tables(spark, folder, events=events)
    silver_df = silver.read_silver(spark, folder)
    assert collect_sorted_values(
        silver_df, "municipality_id", "year", "state_code", "literacy_rate", "source"
    ) == [
        ("0290010", 2023, "BA", 48.0, "batch"),
        ("0290010", 2024, "BA", 52.0, "batch"),
        ("1100015", 2023, "RO", 62.0, "batch"),
        ("1100015", 2024, "RO", 66.0, "batch"),
        ("1100015", 2026, "RO", 71.0, "app"),
    ]
    row = collect_by_key(silver_df, "municipality_id", "year")["1100015", 2024]
    assert [
        row[f"{level}_target_literacy_2024"]
        for level in ("municipality", "state", "national")
    ] == [64, 63, 60]
    assert row["state_indicator_literacy_rate"] == 64
    assert [result.row_counts[reason] for reason in (*silver.DROP_RULES, "kept")] == [
        1,
        1,
        1,
        1,
        0,
        5,
    ]
    assert result.row_counts["duplicates_in_combined"] == 6


def test_missing_optional_inputs_preserve_schema(spark, folder):
    result = build_silver_tables(spark, folder, {deliveries.STATE_RESULTS: None})
    silver_df = spark.read.parquet(result.path)
    assert dict(silver_df.dtypes) == {
        field.name: field.dataType.simpleString() for field in SILVER_SCHEMA
    }
    assert (
        collect_sorted_values(silver_df, "state_indicator_literacy_rate")
        == [(None,)] * 4
    )


def test_missing_required_table_raises(spark, folder):
    with pytest.raises(MissingInputError, match="state_targets"):
        build_silver_tables(spark, folder, {deliveries.STATE_TARGETS: None})


def test_raises_without_writing_when_all_rows_are_dropped(spark, folder):
    with pytest.raises(MissingInputError, match="no row is left"):
        build_silver_tables(spark, folder, {deliveries.STATES: []})
    assert not Path(folder, SILVER_TABLE).exists()

"""Test the Gold tables, the translated export and source resolution for their readers."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from soletra.errors import (
    JOB_FAILURES,
    JobError,
    MissingColumnsError,
    MissingInputError,
)
from soletra.plans import dashboard, export, gold, serving
from soletra.schema import DOUBLE, INT, PANEL_SCHEMA, TEXT, table_schema
from soletra.sources.panel import find_panel, read_panel
from soletra.sources.parquet import read_with_schema
from soletra.sources.sinks import write_partitioned
from soletra.sources.translation import PORTUGUESE_NAMES, translate
from tests.helpers import (
    NAN,
    list_data_files,
    make_panel,
    make_panel_rows,
    collect_sorted_values,
    write_parquet,
)

TARGETS = {
    "municipality_target_literacy_2024": 64.0,
    "state_name": "Rondônia",
    "region": "Norte",
}
ROWS = [
    {"municipality_id": "0000003", "literacy_rate": 64.0, **TARGETS},
    {
        "municipality_id": "0000001",
        "literacy_rate": 64.0,
        "state_target_literacy_2024": 70.0,
        **TARGETS,
    },
    {
        "municipality_id": "0000002",
        "literacy_rate": NAN,
        "state_target_literacy_2024": 60.0,
        **TARGETS,
    },
    {"municipality_id": "0000001", "literacy_rate": 50.0, "year": 2023, **TARGETS},
]


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("gold")
    write_parquet(f"{folder}/silver.parquet", make_panel_rows(*ROWS), PANEL_SCHEMA)
    for _ in range(2):
        gold.build_gold(spark, f"{folder}/silver.parquet", str(folder))
    return str(folder)


def test_reached_target_is_null_only_when_target_is_missing(spark, built):
    comparison_df = gold.TARGET_VS_RESULT.read(spark, built)
    assert collect_sorted_values(
        comparison_df, "year", "gap_municipality", "reached_target_municipality"
    ) == [
        (2023, None, None),
        (2024, None, False),
        (2024, 0.0, True),
        (2024, 0.0, True),
    ]


def test_time_evolution_uses_first_loaded_target(spark, built):
    series_df = gold.TIME_EVOLUTION.read(spark, built).filter(
        "year = 2024 AND aggregation_level = 'state'"
    )
    measures = "municipalities_assessed", "avg_literacy_rate", "literacy_target", "gap"
    assert collect_sorted_values(series_df, *measures) == [(3, 64, 70, -6)]
    assert len(list_data_files(f"{built}/time_evolution")) == 1


def test_output_files_are_sorted_and_preserve_column_types(built):
    (sorted_file,) = Path(built, "municipality_indicator/year=2024/state_code=RO").glob(
        "part-*"
    )
    assert pq.ParquetFile(sorted_file).read()["municipality_id"].to_pylist() == [
        "0000001",
        "0000002",
        "0000003",
    ]
    (null_targets_file,) = Path(built, "target_vs_result/year=2023/state_code=RO").glob(
        "part-*"
    )
    assert (
        str(pq.read_schema(null_targets_file).field("reached_target_municipality").type)
        == "bool"
    )


def test_missing_or_empty_silver_fails_without_writing(spark, folder):
    write_parquet(f"{folder}/empty.parquet", [], PANEL_SCHEMA)
    for name in ("absent", "empty.parquet"):
        with pytest.raises(MissingInputError):
            gold.build_gold(spark, f"{folder}/{name}", f"{folder}/gold")
    assert not Path(folder, "gold").exists()


def test_register_gold_is_idempotent_and_rejects_location_change(spark, built, folder):
    for _ in range(2):
        serving.register_gold(spark, built, "served")
    assert collect_sorted_values(serving.state_means(spark, "served", 2024), "*") == [
        ("RO", 2024, 64.0, 1)
    ]
    assert spark.sql("SHOW PARTITIONS served.target_vs_result").count() == 2
    assert {table.tableType for table in spark.catalog.listTables("served")} == {
        "EXTERNAL"
    }
    points_df, source_by_table = dashboard.refresh_dashboard(
        spark, serving.GoldSources("served", [built])
    )
    assert set(source_by_table.values()) == {"catalog"}
    charts = {chart for (chart,) in collect_sorted_values(points_df, "chart")}
    assert charts == {"national", "states", "gap", "ranking", "top", "bottom"}
    with pytest.raises(JobError, match="does not point to"):
        serving.register_gold(spark, folder, "served")


def test_sources_are_tried_in_order(spark, built, folder):
    Path(folder, "time_evolution").mkdir()
    loaded = serving.GoldSources("unknown", [folder, built]).load(
        spark, gold.TIME_EVOLUTION
    )
    assert loaded.source == "folder_2"
    assert (
        "not registered" in loaded.passed_over["catalog"]
        and "no rows" in loaded.passed_over["folder"]
    )
    with pytest.raises(MissingInputError, match="no source has rows"):
        serving.GoldSources("unknown", [folder], f"{folder}/text").load(
            spark, gold.TIME_EVOLUTION
        )


def test_csv_export_is_cast_to_table_schema_on_load(spark, folder):
    Path(folder, "time_evolution").mkdir()
    lines = [
        ",".join(gold.TIME_EVOLUTION.schema.names),
        'state,2024.0,01," a,""b""\r\nc","",3,6.1e1,,n/d,-2',
    ]
    Path(folder, "time_evolution/rows.csv").write_bytes("\n".join(lines).encode())
    loaded = serving.GoldSources(text_export=folder).load(spark, gold.TIME_EVOLUTION)
    assert collect_sorted_values(loaded.rows, "*") == [
        ("state", 2024, "01", ' a,"b"\r\nc', "", 3, 61.0, None, None, -2.0)
    ]


def test_top_and_bottom_breaks_ties_by_load_order_in_silver_and_lowest_id_in_gold(
    spark, built
):
    panel_df = read_panel(spark, f"{built}/silver.parquet")
    gold_df = gold.MUNICIPALITY_INDICATOR.read(spark, built)
    for df, expected_id in ((panel_df, "0000003"), (gold_df, "0000001")):
        actual = collect_sorted_values(
            dashboard.top_and_bottom(df, count=1), "side", "municipality_id", "label"
        )
        assert actual == [("bottom", expected_id, None), ("top", expected_id, None)]


def test_write_rejects_empty_partition_value_and_preserves_existing_data(spark, folder):
    write_partitioned(make_panel(spark, {}), folder)
    with pytest.raises(JOB_FAILURES, match="empty state_code"):
        write_partitioned(make_panel(spark, {}, {"state_code": ""}), folder)
    assert collect_sorted_values(
        read_with_schema(spark, folder, PANEL_SCHEMA), "state_code"
    ) == [("RO",)]


def test_reads_partitions_with_different_schemas(spark, folder):
    assert read_with_schema(spark, folder, PANEL_SCHEMA).collect() == []
    schema_by_year = {
        2023: table_schema(municipality_id=TEXT),
        2024: table_schema(municipality_id=TEXT, literacy_rate=DOUBLE),
    }
    row = {"municipality_id": "007", "literacy_rate": 1.5}
    for year, schema in schema_by_year.items():
        write_parquet(f"{folder}/year={year}/state_code=01/a.parquet", [row], schema)
    for df in (
        read_with_schema(spark, folder, PANEL_SCHEMA),
        read_panel(spark, folder),
    ):
        assert collect_sorted_values(df, "year", "state_code", "literacy_rate") == [
            (2023, "01", None),
            (2024, "01", 1.5),
        ]


def test_export_uses_first_non_empty_source_and_round_trips(spark, built, folder):
    for _ in range(2):
        assert (
            export.export_translated(
                spark, [f"{folder}/absent", f"{built}/silver.parquet"], folder
            )
            == 2
        )
    assert collect_sorted_values(find_panel(spark, folder).rows, "literacy_rate") == [
        (None,),
        (50.0,),
        (64.0,),
        (64.0,),
    ]
    with pytest.raises(JobError, match="its own source"):
        export.export_translated(spark, [folder], folder)


def test_export_requires_literacy_rate_column(spark, folder):
    write_parquet(f"{folder}/years.parquet", [{"year": 2024}], table_schema(year=INT))
    with pytest.raises(MissingColumnsError, match="literacy_rate"):
        export.export_translated(spark, [f"{folder}/years.parquet"], folder)


def test_translate_skips_rename_on_column_name_collision(spark):
    translated_df = translate(
        make_panel(spark).selectExpr("year", "region", "0 AS ano"), PORTUGUESE_NAMES
    )
    assert (
        translated_df.columns
        == translate(translated_df, PORTUGUESE_NAMES).columns
        == ["year", "regiao", "ano"]
    )

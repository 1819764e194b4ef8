"""Tests that repair rewrites only partitions with duplicates and recovers from interruption."""

import pytest

from soletra.plans import gold, repair
from soletra.plans.silver import read_silver
from soletra.schema import PANEL_SCHEMA, PARTITION_COLUMNS
from soletra.sources.panel import SILVER_TABLE
from soletra.sources.parquet import read_with_schema
from soletra.sources.sinks import write_partitioned, write_table
from tests.helpers import list_data_files, make_panel, collect_sorted_values


@pytest.fixture
def doubled(spark, folder):
    rows = [
        {"literacy_rate": 50.0},
        {},
        {"municipality_id": "2", "literacy_rate": 70.0},
        {"state_code": "BA"},
    ]
    write_partitioned(make_panel(spark, *rows), f"{folder}/panel")
    return f"{folder}/panel"


def test_only_partitions_with_duplicates_are_rewritten(spark, doubled):
    clean_partition_files = list_data_files(f"{doubled}/year=2024/state_code=BA")
    assert collect_sorted_values(repair.repair_partitions(spark, doubled), "*") == [
        (2024, "BA", 1, 1, False, None, None),
        (2024, "RO", 3, 2, True, 60.0, 70.0),
    ]
    assert (
        list_data_files(f"{doubled}/year=2024/state_code=BA") == clean_partition_files
    )
    repaired_files = list_data_files(doubled)
    assert collect_sorted_values(
        repair.repair_partitions(spark, doubled), "rewritten"
    ) == [(False,), (False,)]
    assert list_data_files(doubled) == repaired_files and len(repaired_files) == 2


def test_repair_recovers_from_interrupted_overwrite_without_data_loss(
    spark, doubled, monkeypatch
):
    def truncate_partition_and_fail(df, path, **_):
        write_table(
            make_panel(spark).drop(*PARTITION_COLUMNS),
            f"{path}/year=2024/state_code=RO",
        )
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(repair, "write_partitioned", truncate_partition_and_fail)
        repair.repair_partitions(spark, doubled)
    assert read_with_schema(spark, doubled, PANEL_SCHEMA).count() == 1

    repair.repair_partitions(spark, doubled)
    assert collect_sorted_values(
        read_with_schema(spark, doubled, PANEL_SCHEMA), "row_no"
    ) == [(2,), (3,), (4,)]
    recovered_files = list_data_files(doubled)
    repair.repair_partitions(spark, doubled)
    assert list_data_files(doubled) == recovered_files


def test_layers_without_row_no_drop_only_exact_duplicates(spark, folder):
    df = make_panel(
        spark,
        *[{"literacy_rate": 50.0}] * 3,
        {"literacy_rate": 70.0},
        {},
        {},
        {"state_code": "BA"},
    )
    write_partitioned(df.drop("row_no"), f"{folder}/{SILVER_TABLE}")
    gold.build_gold(spark, folder, folder)
    clean_partition_files = list_data_files(
        f"{folder}/target_vs_result/year=2024/state_code=BA"
    )
    report = collect_sorted_values(
        repair.repair_layers(spark, folder, folder).drop("table_name"), "*"
    )
    assert (
        report
        == [(2024, "BA", 1, 1, False, None, None)] * 3
        + [(2024, "RO", 6, 3, True, 55, 60)] * 3
    )
    assert collect_sorted_values(read_silver(spark, folder), "literacy_rate") == [
        (None,),
        (None,),
        (50.0,),
        (70.0,),
    ]
    assert collect_sorted_values(
        gold.TIME_EVOLUTION.read(spark, folder), "avg_literacy_rate"
    ) == [(None,), (60.0,), (60.0,)]
    assert (
        list_data_files(f"{folder}/target_vs_result/year=2024/state_code=BA")
        == clean_partition_files
    )

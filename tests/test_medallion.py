"""End-to-end tests for the batch pipeline, run on CSV sources through the CLI."""

import csv
import json
from pathlib import Path

import pytest

from soletra import cli
from soletra.plans import gold
from soletra.plans.medallion import Lake, StageError, run_medallion
from soletra.sources import deliveries
from tests.helpers import SAMPLE_DELIVERY, make_event, collect_sorted_values


def write_delivery(lake, delivery):
    Path(lake.sources).mkdir(parents=True)
    for source, rows in delivery.items():
        with open(
            f"{lake.sources}/{source.short_stem}.csv",
            "w",
            encoding="latin-1",
            newline="",
        ) as file:
            writer = csv.DictWriter(file, source.columns)
            writer.writerow(
                {column: column.replace("_", " ").title() for column in source.columns}
            )
            writer.writerows(rows)


def read_national_series(spark, lake):
    national_df = gold.TIME_EVOLUTION.read(spark, lake.gold).filter(
        "aggregation_level = 'national'"
    )
    return collect_sorted_values(
        national_df, "year", "municipalities_assessed", "avg_literacy_rate", "gap"
    )


def test_stages_run_separately_or_together_and_rerun_ingests_new_events(spark, folder):
    lake = Lake.under(folder)
    write_delivery(lake, SAMPLE_DELIVERY)
    outcomes = run_medallion(spark, lake, ["ingest"])
    assert [outcome.status for outcome in outcomes.values()] == [
        "ok",
        "not run",
        "not run",
    ]
    assert cli.main(["run", "--root", folder, "--stages", "gold", "silver"]) == 0
    batch_series = [(2023, 2, 55.0, None), (2024, 2, 59.0, -1.0)]
    assert read_national_series(spark, lake) == batch_series

    Path(lake.landing, "dt=2026-03-02").mkdir(parents=True)
    Path(lake.landing, "dt=2026-03-02/a.json").write_text(
        f"{json.dumps(make_event('a'))}\n" * 2
    )
    assert cli.main(["run", "--root", folder]) == 0
    assert read_national_series(spark, lake) == [*batch_series, (2026, 1, 70.0, None)]
    indicator_df = gold.MUNICIPALITY_INDICATOR.read(spark, lake.gold).filter(
        "year = 2024"
    )
    assert collect_sorted_values(indicator_df, "municipality_name") == [
        ("São Brás",),
        ("Vila Alta",),
    ]

    table_args = [
        "--table",
        f"{lake.silver}/literacy_indicator",
        "--directory",
        f"{lake.bronze}/municipalities",
    ]
    assert cli.main(["validate", *table_args, "--reports", lake.reports]) == 0
    assert (
        cli.main(
            [
                "validate",
                "--table",
                f"{lake.gold}/time_evolution",
                "--reports",
                lake.reports,
            ]
        )
        == 1
    )
    assert len(list(Path(lake.reports).glob("literacy*.json"))) == 4


def test_stage_failure_skips_downstream_stages(spark, folder):
    lake = Lake.under(folder)
    write_delivery(lake, {deliveries.STATES: SAMPLE_DELIVERY[deliveries.STATES]})
    with pytest.raises(StageError, match="missing") as exc_info:
        run_medallion(spark, lake)
    assert [outcome.status for outcome in exc_info.value.outcomes.values()] == [
        "failed",
        "not run",
        "not run",
    ]
    assert exc_info.value.outcomes["ingest"].seconds > 0
    assert Path(lake.bronze, "states").exists() and not Path(lake.silver).exists()
    assert cli.main(["run", "--root", folder, "--stages", "silver"]) == 1

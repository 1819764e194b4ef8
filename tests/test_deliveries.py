"""Test publishing each delivery from raw files to its own Silver rows. The invalid deliveries are synthetic."""

import csv
import gzip
import io
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from soletra import cli
from soletra.plans import delivery_silver, queries, silver
from soletra.plans.medallion import Lake
from soletra.schema import DOWNLOAD_FILE_SCHEMA
from soletra.session import small_frame
from soletra.sources.deliveries import (
    MUNICIPALITIES,
    MUNICIPALITY_RESULTS,
    STATE_RESULTS,
    STATES,
)
from tests.helpers import (
    SAMPLE_DELIVERY,
    make_municipality,
    result,
    collect_sorted_values,
    write_parquet,
)
from tests.test_csv_sources import downloads

FOREIGN_STATE_CODES = [f"X{letter}" for letter in "ABCDEFGHIJKL"]
FOREIGN_DELIVERY = SAMPLE_DELIVERY | {
    STATES: [{"sigla": code} for code in FOREIGN_STATE_CODES],
    MUNICIPALITIES: [
        make_municipality(code, code, "Vila", None, None)
        for code in FOREIGN_STATE_CODES
    ],
    MUNICIPALITY_RESULTS: [
        result(code, year, "50")
        for code in reversed(FOREIGN_STATE_CODES)
        for year in ("2023", "2024")
    ],
}


def serialize_delivery(delivery, without=()):
    contents = {}
    for source, rows in delivery.items():
        columns = [
            column
            for column in reversed(source.columns)
            if (source, column) not in without
        ]
        writer = csv.DictWriter(
            buffer := io.StringIO(), [*columns, "note"], extrasaction="ignore"
        )
        writer.writeheader()
        writer.writerows(rows)
        contents[f"{source.export_stem}.csv.gz"] = gzip.compress(
            buffer.getvalue().encode("latin-1")
        )
    return contents


@pytest.fixture(scope="module")
def files():
    delivery_with_duplicates = SAMPLE_DELIVERY | {
        MUNICIPALITY_RESULTS: [
            result("1100015", "2024", "10"),
            result("1100015", "2024", "11"),
        ]
    }
    contents_by_folder = {
        "whole": serialize_delivery(SAMPLE_DELIVERY),
        "no network": serialize_delivery(
            delivery_with_duplicates,
            without=[(STATE_RESULTS, "rede"), (STATES, "nome")],
        ),
        "no year": serialize_delivery(
            SAMPLE_DELIVERY, without=[(MUNICIPALITY_RESULTS, "ano")]
        ),
        "no places": serialize_delivery(SAMPLE_DELIVERY | {MUNICIPALITIES: []}),
        "damaged": serialize_delivery(SAMPLE_DELIVERY)
        | {f"{STATE_RESULTS.short_stem}.csv": b'a\n"open'},
        "abroad": serialize_delivery(FOREIGN_DELIVERY),
    }
    return [
        row
        for i, (name, contents) in enumerate(contents_by_folder.items())
        for row in downloads(contents, name, 10 * i)
    ]


def test_deliveries_are_validated_and_published_independently(spark, folder, files):
    lake = Lake.under(folder)
    statuses_df = delivery_silver.publish_deliveries(
        small_frame(spark, files, DOWNLOAD_FILE_SCHEMA), lake
    )
    assert dict(statuses_df.collect()) == {
        "whole": "published",
        "no network": "published",
        "no year": "missing_column",
        "no places": "empty",
        "damaged": "ingest_failed",
        "abroad": "gate_failed",
    }
    published_df = delivery_silver.read_published(spark, lake.silver)
    overlapping_df = published_df.filter("year = 2024 AND state_code = 'RO'")
    assert collect_sorted_values(
        overlapping_df, "delivery", "literacy_rate", "state_indicator_literacy_rate"
    ) == [
        ("no network", 10, 64),
        ("whole", 66, 64),
    ]
    assert published_df.count() == 5
    row_counts = collect_sorted_values(
        spark.read.parquet(f"{lake.reports}/delivery_row_counts"), "*"
    )
    assert {
        ("no network", "duplicates_in_results", 1),
        ("whole", "rate_out_of_range", 1),
    } <= set(row_counts)

    lines = [
        line
        for part_file in Path(lake.reports).glob("deliveries-*/*.json")
        for line in part_file.read_text().splitlines()
    ]
    reports = {report["delivery"]: report for report in map(json.loads, lines)}
    assert (
        set(reports) == {"whole", "no network", "abroad"}
        and len(reports["whole"]["verdicts"]) == 5
    )
    (failed_check,) = (
        check for check in reports["abroad"]["verdicts"] if not check["passed"]
    )
    assert (
        failed_check["failed_rows"],
        len(failed_check["evidence"]),
        failed_check["invalid_values"],
    ) == (24, 10, FOREIGN_STATE_CODES[:10])


def test_cli_exits_nonzero_on_unpublished_delivery_and_is_idempotent(
    spark, folder, files
):
    write_parquet(f"{folder}/files.parquet", files, DOWNLOAD_FILE_SCHEMA)
    command = [
        "publish-deliveries",
        "--downloads",
        f"{folder}/files.parquet",
        "--root",
        folder,
    ]
    assert cli.main(command) == 1
    assert cli.main([*command, "--delivery", "whole"]) == 0
    assert (
        delivery_silver.read_published(spark, f"{folder}/silver")
        .filter("delivery = 'whole'")
        .count()
        == 4
    )

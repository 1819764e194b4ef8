"""Clean raw Bronze strings into typed tables with English column names and normalized keys.

Lookup tables are deduplicated by keeping the entire first row per key; `copies` holds the key's original row count.
Tables with a `delivery` column retain it, and are cleaned, merged and joined within each delivery.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soletra.errors import MissingInputError
from soletra.functions.parsing import (
    instant,
    null_if_nan,
    number,
    padded_id,
    trim_whitespace,
    upper_code,
    whole_number,
)
from soletra.operators.dedup import first_per_key
from soletra.plans.bronze import BronzeTables
from soletra.schema import KEY, TARGET_BAND, TARGET_YEARS, target_column
from soletra.session import empty_frame
from soletra.sources import deliveries
from soletra.sources.translation import RESULT_MEASURES

# Code of the municipal school network, whose results represent each municipality and state.
MUNICIPAL_NETWORK = "3"
OFFICIAL_SOURCE = "batch"

_KEY_COLUMNS = {
    "municipality_id": f"{padded_id('id_municipio')} AS municipality_id",
    "state_code": f"{upper_code('sigla_uf')} AS state_code",
    "year": f"{whole_number('ano')} AS year",
}
_TARGET_KEYS = {
    "municipality": KEY,
    "state": ("state_code", "year"),
    "national": ("year",),
}
_IN_MUNICIPAL_NETWORK = f"{trim_whitespace('rede')} = '{MUNICIPAL_NETWORK}'"


def delivery_scoped_key(df: DataFrame, *key_columns: str) -> list[str]:
    """Return the key columns, with `delivery` prepended if the DataFrame has that column."""
    return ["delivery", *key_columns] if "delivery" in df.columns else [*key_columns]


def _deduplicate_by_key(
    raw_df: DataFrame, key_columns: Sequence[str], *value_exprs: str
) -> DataFrame:
    df = raw_df.selectExpr(
        *delivery_scoped_key(raw_df, "line_no"),
        *(_KEY_COLUMNS[name] for name in key_columns),
        *value_exprs,
    )
    return first_per_key(
        df,
        delivery_scoped_key(raw_df, *key_columns),
        ["line_no"],
        F.expr("count(*) AS copies"),
    ).drop("line_no")


def clean_states(raw_df: DataFrame) -> DataFrame:
    """Clean the state directory and deduplicate it by state code."""
    renamed_df = raw_df.withColumnRenamed("sigla", "sigla_uf")
    return _deduplicate_by_key(
        renamed_df, ["state_code"], "nome AS state_name", "regiao AS region"
    )


def clean_municipalities(raw_df: DataFrame) -> DataFrame:
    """Deduplicate the municipality directory by normalized id, leaving place names unchanged."""
    location_exprs = (
        "nome AS municipality_name",
        _KEY_COLUMNS["state_code"],
        "nome_uf AS state_name",
        "nome_regiao AS region",
    )
    return _deduplicate_by_key(raw_df, ["municipality_id"], *location_exprs)


def directory_ids(directory_df: DataFrame) -> DataFrame:
    """Return the normalized ids from a raw or cleaned municipality directory."""
    id_column = (
        "id_municipio" if "id_municipio" in directory_df.columns else "municipality_id"
    )
    return directory_df.selectExpr(f"{padded_id(id_column)} AS municipality_id")


def clean_targets(raw_df: DataFrame, level: str) -> DataFrame:
    """Clean 'municipality', 'state' or 'national' targets and deduplicate them by location and publication year."""
    band_exprs = (
        [f"nivel_alfabetizacao AS {TARGET_BAND}"] if level == "municipality" else []
    )
    return _deduplicate_by_key(
        raw_df,
        _TARGET_KEYS[level],
        f"{number('taxa_alfabetizacao')} AS {level}_target_base_rate",
        f"{number('percentual_participacao')} AS {level}_target_participation_rate",
        *band_exprs,
        *(
            f"{number(f'meta_alfabetizacao_{year}')} AS {target_column(level, year)}"
            for year in TARGET_YEARS
        ),
    )


def clean_results(raw_df: DataFrame) -> DataFrame:
    """Clean the municipal network's official results, leaving duplicate keys and invalid values to the merge step."""
    return raw_df.filter(_IN_MUNICIPAL_NETWORK).selectExpr(
        *delivery_scoped_key(raw_df, "line_no"),
        *(_KEY_COLUMNS[name] for name in KEY),
        *(
            f"{number(source_column)} AS {name}"
            for name, source_column in RESULT_MEASURES.items()
        ),
        f"'{OFFICIAL_SOURCE}' AS source",
    )


def clean_state_results(raw_df: DataFrame) -> DataFrame:
    """Return the municipal network's official literacy rate per state and year."""
    rate_expr = f"{number('taxa_alfabetizacao')} AS state_indicator_literacy_rate"
    return _deduplicate_by_key(
        raw_df.filter(_IN_MUNICIPAL_NETWORK), ["state_code", "year"], rate_expr
    )


def clean_events(events_df: DataFrame) -> DataFrame:
    """Align events with the official results' columns without dropping rows. Supports batch and streaming input."""
    return events_df.selectExpr(
        "event_id",
        f"{padded_id('municipality_id')} AS municipality_id",
        "year",
        f"{null_if_nan('literacy_percentage')} AS literacy_rate",
        "double(NULL) AS avg_portuguese_score",
        "source",
        f"{instant('event_timestamp')} AS event_time",
        *(["sequence_number"] if "sequence_number" in events_df.columns else []),
    )


class CleanTables(NamedTuple):
    """Cleaned batch inputs for the Silver layer."""

    states: DataFrame
    municipalities: DataFrame
    national_targets: DataFrame
    state_targets: DataFrame
    municipality_targets: DataFrame
    results: DataFrame
    state_results: DataFrame


def clean_tables(bronze: BronzeTables) -> CleanTables:
    """Clean all batch tables. Only the state results table is optional; it is treated as empty if missing."""
    missing_tables = [
        source.name
        for source in deliveries.SOURCE_TABLES
        if source.required and source not in bronze
    ]
    if missing_tables:
        raise MissingInputError(f"absent Bronze tables: {', '.join(missing_tables)}")
    state_results_df = bronze.get(deliveries.STATE_RESULTS)
    if state_results_df is None:
        state_results_df = empty_frame(
            bronze[deliveries.STATES].sparkSession, deliveries.STATE_RESULTS.schema
        )
    return CleanTables(
        states=clean_states(bronze[deliveries.STATES]),
        municipalities=clean_municipalities(bronze[deliveries.MUNICIPALITIES]),
        national_targets=clean_targets(bronze[deliveries.NATIONAL_TARGETS], "national"),
        state_targets=clean_targets(bronze[deliveries.STATE_TARGETS], "state"),
        municipality_targets=clean_targets(
            bronze[deliveries.MUNICIPALITY_TARGETS], "municipality"
        ),
        results=clean_results(bronze[deliveries.MUNICIPALITY_RESULTS]),
        state_results=clean_state_results(state_results_df),
    )

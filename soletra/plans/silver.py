"""Silver layer: one validated measurement per municipality and year, enriched with location and targets."""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soletra import storage
from soletra.errors import MissingInputError
from soletra.functions.indicator import is_percentage
from soletra.operators.dedup import duplicate_counts, first_per_key
from soletra.operators.reshape import union_all
from soletra.plans.bronze import read_bronze
from soletra.plans.cleaning import (
    CleanTables,
    clean_events,
    clean_tables,
    delivery_scoped_key,
)
from soletra.quality.checks import standard_checks
from soletra.quality.gate import enforce
from soletra.quality.report import Validation
from soletra.schema import EVENT_SCHEMA, KEY, SILVER_SCHEMA
from soletra.session import empty_frame, run_concurrently
from soletra.sources.landing import landed_events
from soletra.sources.panel import SILVER_TABLE
from soletra.sources.parquet import read_with_schema
from soletra.sources.sinks import write_partitioned

log = logging.getLogger(__name__)

KEPT = "kept"
# Drop reasons and their predicates, evaluated in order; the first match determines a row's reason.
DROP_RULES = {
    "unknown_municipality": "municipality_name IS NULL",
    "null_year": "year IS NULL",
    "null_rate": "literacy_rate IS NULL",
    "rate_out_of_range": f"NOT {is_percentage('literacy_rate')}",
    "invalid_state": "state_is_listed IS NULL",
}
NEWEST_EVENT_FIRST = (
    "event_time IS NULL",
    "-unix_micros(event_time)",
    "event_id IS NULL",
    "event_id",
)


@dataclass(frozen=True)
class SilverRun:
    """Result of a Silver build: output path, row counts by outcome and validation results."""

    path: str
    row_counts: dict[str, int]
    validation: Validation


def merge_measurements(results: DataFrame, events: DataFrame) -> DataFrame:
    """Deduplicate to one measurement per key: the first official result, even if invalid, else the latest event."""
    candidates = union_all(
        [
            results.selectExpr("*", "false AS is_event"),
            events.selectExpr("*", "true AS is_event"),
        ]
    )
    order_by = ["is_event", "line_no", *NEWEST_EVENT_FIRST]
    if "sequence_number" in events.columns:
        order_by.append("sequence_number")
    count_exprs = F.expr("count_if(NOT is_event) AS batch_rows"), F.expr(
        "count_if(is_event) AS event_rows"
    )
    deduplicated = first_per_key(
        candidates, delivery_scoped_key(results, *KEY), order_by, *count_exprs
    )
    return deduplicated.drop("is_event", "line_no", "event_time", "sequence_number")


def outcome_expr(rules: Iterable[str] = DROP_RULES) -> str:
    """Build a SQL expression that returns the name of the first matching drop rule, or 'kept' if none match."""
    return f"CASE {' '.join(f'WHEN {DROP_RULES[rule]} THEN {rule!r}' for rule in rules)} ELSE '{KEPT}' END"


def _left_join_lookup(rows: DataFrame, lookup: DataFrame, *key: str) -> DataFrame:
    return rows.join(lookup.drop("copies"), delivery_scoped_key(lookup, *key), "left")


def with_location(
    measurements: DataFrame, municipalities: DataFrame, states: DataFrame
) -> DataFrame:
    """Add location columns and `outcome`. The state always comes from the directory, never from the producer."""
    valid_states = states.selectExpr(
        *delivery_scoped_key(states, "state_code"), "true AS state_is_listed"
    )
    joined = _left_join_lookup(
        _left_join_lookup(measurements, municipalities, "municipality_id"),
        valid_states,
        "state_code",
    )
    return joined.selectExpr("*", f"{outcome_expr()} AS outcome")


def enrich_measurements(measurements: DataFrame, tables: CleanTables) -> DataFrame:
    """Add location, targets, the official state rate and `outcome` to deduplicated measurements.

    Municipality targets are joined first because they are already co-partitioned with the measurements. The state
    and year lookups have no join hints, as Spark broadcasts them based on their runtime size.
    """
    with_targets = _left_join_lookup(measurements, tables.municipality_targets, *KEY)
    return (
        with_location(with_targets, tables.municipalities, tables.states)
        .transform(_left_join_lookup, tables.state_targets, "state_code", "year")
        .transform(_left_join_lookup, tables.state_results, "state_code", "year")
        .transform(_left_join_lookup, tables.national_targets, "year")
    )


def merge_and_enrich(tables: CleanTables, events: DataFrame | None) -> DataFrame:
    """Return all merged measurements with the Silver columns, `outcome` and source row counts per key."""
    cleaned_events = clean_events(
        empty_frame(tables.results.sparkSession, EVENT_SCHEMA)
        if events is None
        else events
    )
    enriched = enrich_measurements(
        merge_measurements(tables.results, cleaned_events), tables
    )
    return enriched.selectExpr(
        *delivery_scoped_key(enriched, *SILVER_SCHEMA.names),
        "outcome",
        "batch_rows",
        "event_rows",
    )


def select_valid_rows(enriched: DataFrame) -> DataFrame:
    """Return rows that match no drop rule, selecting the Silver columns and the delivery column if present."""
    return enriched.filter(f"outcome = '{KEPT}'").selectExpr(
        *delivery_scoped_key(enriched, *SILVER_SCHEMA.names)
    )


def drop_audit(enriched: DataFrame) -> DataFrame:
    """Count rows per `outcome` in rule order, including outcomes with no rows."""
    outcomes = [*DROP_RULES, KEPT]
    stack_args = ", ".join(
        f"'{name}', {step}, count_if(outcome = '{name}')"
        for step, name in enumerate(outcomes, 1)
    )
    return enriched.selectExpr(
        f"stack({len(outcomes)}, {stack_args}) AS (outcome, step_no, row_count)"
    )


def dedup_statistics(
    municipalities: DataFrame, targets: DataFrame, merged: DataFrame
) -> DataFrame:
    """Summarize the rows removed by each deduplication step, using the count columns of the cleaned tables."""
    stack_expr = "stack(3, 'results', batch_rows, 'events', event_rows, 'combined', batch_rows + event_rows)"
    key_counts = [
        municipalities.selectExpr("'directory' AS dataset", "copies"),
        targets.selectExpr("'targets' AS dataset", "copies"),
        merged.selectExpr(f"{stack_expr} AS (dataset, copies)"),
    ]
    return duplicate_counts(
        union_all(key_counts), ["directory", "targets", "results", "events", "combined"]
    )


def _row_counts(enriched: DataFrame, tables: CleanTables) -> dict[str, int]:
    dedup_stats = dedup_statistics(
        tables.municipalities, tables.municipality_targets, enriched
    )
    removed_counts = dedup_stats.selectExpr(
        "'duplicates_in_' || dataset AS outcome", "rows_removed AS row_count"
    )
    counts = dict(
        removed_counts.unionByName(drop_audit(enriched).drop("step_no")).collect()
    )
    log.info("rows on the way to Silver: %s", counts)
    return counts


def with_staged_lookups(tables: CleanTables) -> CleanTables:
    """Stage the two large lookups to Parquet so that joins, counts and checks do not recompute them."""
    large_lookups = tables.municipalities, tables.municipality_targets
    municipalities, targets = run_concurrently(
        large_lookups[0].sparkSession,
        lambda rows: storage.stage_to_parquet(rows, "lookup"),
        large_lookups,
    )
    return tables._replace(municipalities=municipalities, municipality_targets=targets)


@contextmanager
def gated_rows(
    tables: CleanTables, events: DataFrame | None, report_folder: str
) -> Iterator[tuple[DataFrame, dict[str, int], Validation]]:
    """Yield the Silver rows, row counts by outcome and validation results if the quality gate passes.

    The joined data is materialized once to temporary Parquet, so the gate validates exactly the rows that the
    caller publishes. The DataFrame is only valid inside the `with` block.
    """
    tables = with_staged_lookups(tables)
    with storage.staging(merge_and_enrich(tables, events), "silver") as enriched:
        silver = select_valid_rows(enriched)
        actions = (
            lambda: _row_counts(enriched, tables),
            lambda: enforce(
                silver,
                SILVER_TABLE,
                standard_checks(tables.municipalities),
                report_folder,
            ),
        )
        yield silver, *run_concurrently(enriched.sparkSession, call, actions)


def build_silver(
    tables: CleanTables,
    events: DataFrame | None,
    silver_folder: str,
    report_folder: str,
    allow_empty: bool = False,
) -> SilverRun:
    """Merge, enrich, validate and write the Silver table.

    The table is not written if a check fails, or if it is empty and `allow_empty` is false.
    """
    path = f"{silver_folder}/{SILVER_TABLE}"
    with gated_rows(tables, events, report_folder) as (silver, row_counts, validation):
        if not (validation.total_rows or allow_empty):
            raise MissingInputError(f"no row is left for Silver: {row_counts}")
        write_partitioned(silver, path)
    return SilverRun(path, row_counts, validation)


def build_from_layers(
    spark: SparkSession,
    bronze_folder: str,
    landing_folder: str,
    silver_folder: str,
    report_folder: str,
    delivery: str | None = None,
) -> SilverRun:
    """Build Silver from stored Bronze tables and landed events, quarantining corrupt lines under `report_folder`."""
    tables = clean_tables(read_bronze(spark, bronze_folder, delivery))
    events = landed_events(spark, landing_folder, f"{report_folder}/corrupt_lines")
    return build_silver(tables, events, silver_folder, report_folder)


def read_silver(spark: SparkSession, silver_folder: str) -> DataFrame:
    """Read the Silver table written by `build_silver`."""
    return read_with_schema(spark, f"{silver_folder}/{SILVER_TABLE}", SILVER_SCHEMA)

"""Streaming aggregates of the event feed: progress per state, and rejection counts per day and source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from soletra import storage
from soletra.functions.indicator import target_for_row_year
from soletra.functions.parsing import utc_date
from soletra.operators.joins import make_key_filter
from soletra.plans import silver
from soletra.plans.cleaning import clean_events
from soletra.schema import DATE, DOUBLE, INT, LONG, TEXT, table_schema
from soletra.session import run_concurrently
from soletra.streaming.events import newest_per_key
from soletra.streaming.runner import for_each_batch
from soletra.streaming.tables import KeyedTable

_STATE_YEAR = ["state_code", "year"]
_REPORTED_RATES_SCHEMA = table_schema(
    state_code=TEXT, year=INT, municipality_id=TEXT, literacy_rate=DOUBLE
)
_PROGRESS_SCHEMA = table_schema(
    state_code=TEXT,
    year=INT,
    municipalities=LONG,
    avg_literacy_rate=DOUBLE,
    literacy_target=DOUBLE,
    gap=DOUBLE,
)
_VALUE_RULES = ("null_year", "null_rate", "rate_out_of_range")
_COUNT_CONDITIONS = {
    "event_rows": "true",
    "unknown_municipality": "known IS NULL",
    **{rule: f"known AND outcome = '{rule}'" for rule in _VALUE_RULES},
    "accepted": f"known AND outcome = '{silver.KEPT}'",
}
_FEED_QUALITY_SCHEMA = table_schema(
    event_date=DATE, source=TEXT, **dict.fromkeys(_COUNT_CONDITIONS, LONG)
)


def state_progress_table(spark: SparkSession, job_folder: str) -> KeyedTable:
    """Return the table backing `read_state_progress`. A (state, year) with no rates left remains with a count of 0."""
    return KeyedTable(
        spark, f"{job_folder}/state_progress", _PROGRESS_SCHEMA, _STATE_YEAR
    )


def read_state_progress(spark: SparkSession, job_folder: str) -> DataFrame:
    """Read the output of `track_state_progress`, excluding groups with no valid rates."""
    return state_progress_table(spark, job_folder).read().filter("municipalities > 0")


def track_state_progress(
    events_df: DataFrame,
    municipalities_df: DataFrame,
    states_df: DataFrame,
    targets_df: DataFrame,
    job_folder: str,
) -> DataStreamWriter:
    """Update each state's average reported rate and gap to target per micro-batch. Expects cleaned lookup tables.

    Only the (state, year) groups affected by a batch are recomputed. Averages use one rate per municipality
    rather than the raw events, so a newer event replaces the previous one in the average.
    """
    spark = events_df.sparkSession
    lookups = (
        municipalities_df.select("municipality_id", "municipality_name", "state_code"),
        states_df.select("state_code"),
        targets_df.selectExpr(
            "state_code", "year", f"{target_for_row_year('state')} AS literacy_target"
        ),
    )
    municipality_lookup, state_lookup, target_lookup = run_concurrently(
        spark, lambda df: storage.stage_to_parquet(df, "lookup"), lookups
    )
    rates_table = KeyedTable(
        spark,
        f"{job_folder}/reported_rates",
        _REPORTED_RATES_SCHEMA,
        [*_STATE_YEAR, "municipality_id"],
    )

    def upsert_progress(batch_df: DataFrame, batch_id: int) -> None:
        with storage.staging(batch_df, "winners") as updates_df:
            enriched_df = silver.with_location(
                updates_df,
                make_key_filter(updates_df, ["municipality_id"])(municipality_lookup),
                state_lookup,
            )
            valid_rate = F.expr(f"IF(outcome = '{silver.KEPT}', literacy_rate, NULL)")
            rates_table.upsert(
                enriched_df.filter("state_is_listed").withColumn(
                    "literacy_rate", valid_rate
                ),
                batch_id,
            )
        progress_df = (
            rates_table.read(
                narrow=make_key_filter(rates_table.changed_in(batch_id), _STATE_YEAR)
            )
            .groupBy(*_STATE_YEAR)
            .agg(
                F.expr("count(literacy_rate) AS municipalities"),
                F.expr("avg(literacy_rate) AS avg_literacy_rate"),
            )
            .join(target_lookup, _STATE_YEAR, "left")
            .selectExpr("*", "avg_literacy_rate - literacy_target AS gap")
        )
        state_progress_table(spark, job_folder).upsert(progress_df, batch_id)

    return for_each_batch(newest_per_key(events_df), job_folder, upsert_progress)


def feed_quality_table(spark: SparkSession, job_folder: str) -> KeyedTable:
    """Return the table maintained by `monitor_quality`."""
    return KeyedTable(
        spark,
        f"{job_folder}/feed_quality",
        _FEED_QUALITY_SCHEMA,
        ["event_date", "source"],
    )


def monitor_quality(
    events_df: DataFrame, municipalities_df: DataFrame, job_folder: str
) -> DataStreamWriter:
    """Count events per UTC day and source, attributing each rejection to the first failed Silver validation rule.

    Each batch is pre-aggregated by municipality before joining the cleaned municipality directory, so that
    a hot key does not skew the join.
    """
    known_ids_df = municipalities_df.filter("municipality_name IS NOT NULL").selectExpr(
        "municipality_id", "true AS known"
    )
    municipality_lookup = storage.stage_to_parquet(known_ids_df, "lookup")
    table = feed_quality_table(events_df.sparkSession, job_folder)
    outcomes_df = clean_events(events_df).selectExpr(
        f"{utc_date('event_time')} AS event_date",
        "source",
        "municipality_id",
        f"{silver.outcome_expr(_VALUE_RULES)} AS outcome",
    )

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = (
            batch_df.groupBy(*outcomes_df.columns)
            .count()
            .join(municipality_lookup, "municipality_id", "left")
        )
        metrics_df = counts_df.selectExpr(
            *table.key,
            *(
                f"IF({condition}, count, 0) AS {name}"
                for name, condition in _COUNT_CONDITIONS.items()
            ),
        )
        sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in _COUNT_CONDITIONS]
        table.upsert(
            table.read(before_batch=batch_id)
            .unionByName(metrics_df)
            .groupBy(*table.key)
            .agg(*sum_exprs),
            batch_id,
        )

    return for_each_batch(outcomes_df, job_folder, upsert_counts)

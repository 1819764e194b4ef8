"""Single-pass approximate aggregations over the event feed that shuffle only fixed-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soletra.functions.indicator import is_percentage
from soletra.functions.parsing import padded_id

PERCENTILES = (5, 25, 50, 75, 95)
# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# Distinct counts are exact up to 2 ** 14 values and have a standard error of 0.8% above that.
SKETCH_BITS = 14


def compute_rate_quantiles(events: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the reported literacy rates per year, excluding rates outside 0..100."""
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    return (
        events.filter(f"year IS NOT NULL AND {is_percentage('literacy_percentage')}")
        .groupBy("year")
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr(
                f"percentile_approx(literacy_percentage, array({probabilities}), {QUANTILE_ACCURACY}) AS estimates"
            ),
        )
        .selectExpr(
            "*",
            f"explode(map_from_arrays(array{PERCENTILES}, estimates)) AS (percent_point, estimate)",
        )
        .select("year", "percent_point", "value_count", "estimate")
    )


def estimate_distinct_counts(events: DataFrame) -> DataFrame:
    """Estimate distinct municipality and event counts per year, and overall by merging the yearly sketches.

    A theta sketch depends only on the set of values, so estimates are unaffected by redelivery or row order.
    """
    value_exprs = {
        "approx_municipalities": padded_id("municipality_id"),
        "approx_events": "event_id",
    }
    sketches = [
        F.expr(f"theta_sketch_agg({expr}, {SKETCH_BITS}) AS {name}")
        for name, expr in value_exprs.items()
    ]
    estimates = [
        F.expr(
            f"theta_sketch_estimate(theta_union_agg({name}, {SKETCH_BITS})) AS {name}"
        )
        for name in value_exprs
    ]
    yearly = events.groupBy("year").agg(F.expr("count(*) AS event_rows"), *sketches)
    by_scope = yearly.selectExpr(
        "stack(2, 'year', year, 'all', NULL) AS (scope, year)",
        "event_rows",
        *value_exprs,
    )
    default_total = events.sparkSession.sql("SELECT 'all' AS scope, 0L AS event_rows")
    return (
        by_scope.unionByName(default_total, allowMissingColumns=True)
        .groupBy("scope", "year")
        .agg(F.expr("sum(event_rows) AS event_rows"), *estimates)
    )

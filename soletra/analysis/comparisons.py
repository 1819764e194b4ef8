"""Validate the indicator by reconciling it with official state rates and comparing school networks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soletra.functions.indicator import is_percentage, target_for_row_year
from soletra.functions.parsing import number, padded_id, trim_whitespace, whole_number
from soletra.operators.dedup import first_per_key
from soletra.plans.cleaning import clean_targets, directory_ids
from soletra.schema import KEY

LARGE_DIFFERENCE_THRESHOLD = 5.0


def reconcile_states(
    silver: DataFrame,
    state_results: DataFrame,
    threshold: float = LARGE_DIFFERENCE_THRESHOLD,
) -> DataFrame:
    """Compare the unweighted mean municipal rate with the cleaned official rate for each state and year in either input.

    `status` indicates which side is missing, or whether the rates differ by more than `threshold` percentage points.
    """
    agg_exprs = F.expr("count(*) AS municipalities"), F.expr(
        "avg(literacy_rate) AS avg_literacy_rate"
    )
    join_keys = ["state_code", "year"]
    official_rates = state_results.dropna(subset=join_keys).selectExpr(
        *join_keys, "state_indicator_literacy_rate AS official_rate"
    )
    status_expr = f"""CASE
        WHEN municipalities IS NULL THEN 'no_municipalities' WHEN official_rate IS NULL THEN 'no_official_rate'
        WHEN abs(avg_literacy_rate - official_rate) > {threshold}D THEN 'large_difference' ELSE 'agrees'
    END AS status"""
    joined = (
        silver.groupBy(*join_keys)
        .agg(*agg_exprs)
        .join(official_rates, join_keys, "full")
    )
    return joined.selectExpr(
        *join_keys,
        "coalesce(municipalities, 0) AS municipalities",
        *(
            "avg_literacy_rate",
            "official_rate",
            "avg_literacy_rate - official_rate AS difference",
            status_expr,
        ),
    )


def compare_networks(
    results: DataFrame, directory: DataFrame, national_targets: DataFrame
) -> DataFrame:
    """Summarize the Bronze tables by school network and year: directory coverage, municipalities `retained` from
    the previous year, and the gap between the mean literacy rate and the national target.

    Results are deduplicated to the first row per network, municipality and year. The mean excludes rates outside 0..100.
    """
    valid_ids = directory_ids(directory).dropna().distinct()
    parsed = results.selectExpr(
        "line_no",
        f"{trim_whitespace('rede')} AS network",
        f"{padded_id('id_municipio')} AS municipality_id",
        f"{whole_number('ano')} AS year",
        f"{number('taxa_alfabetizacao')} AS rate",
    )
    deduplicated = first_per_key(
        parsed.dropna(subset=KEY), ["network", *KEY], ["line_no"]
    ).join(valid_ids, "municipality_id")
    previous_year_expr = (
        "lag(year) OVER (PARTITION BY municipality_id, network ORDER BY year)"
    )
    targets = clean_targets(national_targets, "national")
    return (
        deduplicated.selectExpr("*", f"{previous_year_expr} = year - 1L AS stays")
        .groupBy("network", "year")
        .agg(
            F.expr("count(*) AS municipalities"),
            F.expr("count_if(stays) AS retained"),
            F.expr(
                f"avg(IF({is_percentage('rate')}, rate, NULL)) AS avg_literacy_rate"
            ),
        )
        .join(
            targets.selectExpr(
                "year", f"{target_for_row_year('national')} AS national_target"
            ),
            "year",
            "left",
        )
        .withColumn(
            "coverage",
            F.col("municipalities") / valid_ids.selectExpr("count(*)").scalar(),
        )
        .selectExpr(
            *(
                "network",
                "year",
                "municipalities",
                "coverage",
                "retained",
                "avg_literacy_rate",
                "national_target",
            ),
            "avg_literacy_rate - national_target AS gap",
        )
    )

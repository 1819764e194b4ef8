"""Named analysis queries over a dataset's panel and event feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from soletra import storage
from soletra.analysis import (
    comparisons,
    correlations,
    distributions,
    feed,
    profile,
    report,
    targets,
)
from soletra.plans import cleaning, silver
from soletra.sources import dataset


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the full EDA report, with one row per section, subject and metric."""
    return report.write_report(
        dataset.panel(spark, data_dir), storage.scratch_folder(spark, "eda")
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for `year` and every measure."""
    return distributions.describe_numeric(dataset.panel(spark, data_dir))


def rate_stats_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the literacy rate distribution by region, state and target band."""
    return distributions.rate_stats_by_group(dataset.panel(spark, data_dir))


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the main measures."""
    return distributions.numeric_histograms(dataset.panel(spark, data_dir))


def box_plot_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outliers for the main measures."""
    return distributions.box_plot_statistics(dataset.panel(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column, overall and per year."""
    return profile.null_profile(dataset.panel(spark, data_dir))


def missing_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fully and partially missing proficiency levels and targets per year."""
    return profile.summarize_missing_by_family(dataset.panel(spark, data_dir))


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values per column and flag constant columns."""
    return profile.column_cardinality(dataset.panel(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and municipalities per region, state and target band."""
    return profile.category_counts(dataset.panel(spark, data_dir))


def level_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the count and mean literacy rate of rows with and without proficiency levels."""
    return profile.level_coverage(dataset.panel(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the main measures."""
    return correlations.correlation_matrix(dataset.panel(spark, data_dir))


def level_rate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each proficiency level and the literacy rate."""
    return correlations.level_rate_correlation(dataset.panel(spark, data_dir))


def rate_leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank measures by absolute correlation with the literacy rate."""
    return correlations.rate_leakage_screen(dataset.panel(spark, data_dir))


def target_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean target for each administrative level and year from 2024 to 2030."""
    return targets.target_trajectory(dataset.panel(spark, data_dir))


def target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of rows that meet the 2024 municipal target."""
    return targets.target_attainment(dataset.panel(spark, data_dir))


def support_priority_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank municipalities by their shortfall against the next year's target."""
    return targets.rank_by_support_priority(dataset.panel(spark, data_dir))


def worsening_gap_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find municipalities that fall further behind their target every year."""
    return targets.find_worsening_gaps(dataset.panel(spark, data_dir))


def state_target_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the years each state needs to reach its 2030 target at its average annual growth."""
    return targets.project_years_to_target(dataset.panel(spark, data_dir))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the reported literacy rates per year."""
    return feed.compute_rate_quantiles(
        dataset.table(spark, data_dir, "measurement_events")
    )


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct municipalities and events in the feed."""
    return feed.estimate_distinct_counts(
        dataset.table(spark, data_dir, "measurement_events")
    )


def state_rate_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile official state rates with the mean municipal rate in Silver, per state and year."""
    read_table = partial(dataset.table, spark, data_dir)
    events = cleaning.clean_events(
        dataset.read_optional_table(spark, data_dir, "measurement_events")
    )
    merged = silver.merge_measurements(
        cleaning.clean_results(read_table("municipality_results")), events
    )
    municipalities = cleaning.clean_municipalities(read_table("municipality_directory"))
    enriched = silver.with_location(
        merged, municipalities, cleaning.clean_states(read_table("state_directory"))
    )
    state_results = cleaning.clean_state_results(
        dataset.read_optional_table(spark, data_dir, "state_results")
    )
    return comparisons.reconcile_states(
        enriched.filter(f"outcome = '{silver.KEPT}'"), state_results
    )


def school_network_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare school networks by coverage, municipality retention and gap to the national target."""
    table_names = "municipality_results", "municipality_directory", "national_targets"
    return comparisons.compare_networks(
        *(dataset.table(spark, data_dir, name) for name in table_names)
    )

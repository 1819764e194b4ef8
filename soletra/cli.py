"""Command-line interface with one subcommand per job. Exits with status 1 when a job raises `JobError`."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from soletra.analysis.report import write_report
from soletra.errors import JobError
from soletra.modeling import evaluation, folds, lag, selection, split, target_chance
from soletra.modeling.workflow import run_raw_to_model
from soletra.plans import (
    bronze,
    dashboard,
    delivery_silver,
    export,
    gold,
    medallion,
    refresh,
    repair,
    serving,
    silver,
)
from soletra.plans.cleaning import CleanTables, clean_tables, directory_ids
from soletra.quality.checks import standard_checks
from soletra.quality.gate import enforce
from soletra.schema import DOWNLOAD_FILE_SCHEMA, EVENT_SCHEMA, STREAM_RECORD_SCHEMA
from soletra.session import build_session
from soletra.sources.landing import landed_events
from soletra.sources.panel import SILVER_TABLE, find_panel, read_panel
from soletra.sources.parquet import read_with_schema, read_with_merged_schema
from soletra.sources.sinks import write_summary, write_table
from soletra.sources.stamps import fingerprint
from soletra.streaming import events, monitors, records, runner
from soletra.streaming.hybrid import records_to_gold
from soletra.streaming.silver_upsert import upsert_silver

log = logging.getLogger(__name__)

Job = Callable[[SparkSession, Namespace], DataFrame | DataStreamWriter | None]

_PATH_ARG_HELP = {
    "sources": "folder with one delivery of CSV files",
    "downloads": "Parquet table of downloaded files, with their bytes",
    "bronze": "folder of the Bronze tables",
    "landing": "folder of the landed JSON Lines",
    "silver": "the Silver table, or the folder that holds it",
    "gold": "folder of the Gold tables",
    "reports": "folder that collects reports",
    "root": "folder that holds all layers",
    "table": "a Parquet file or partitioned folder",
    "output": "folder to write the result into",
    "splits": "folder of the stored train and test rows",
    "model": "folder of the saved model",
    "records": "folder in which Parquet files of stream records arrive",
    "events": "folder in which events arrive",
    "state": "folder for this job's checkpoint and tables; keep it to resume",
}


def _build_backtest(args: Namespace) -> split.Backtest:
    overrides = {
        field.name: getattr(args, field.name)
        for field in fields(split.Backtest)
        if field.name in args
    }
    return split.Backtest(**overrides)


def _build_lake(args: Namespace) -> medallion.Lake:
    overrides = {
        field.name: getattr(args, field.name)
        for field in fields(medallion.Lake)
        if getattr(args, field.name)
    }
    return replace(medallion.Lake.under(args.root), **overrides)


def _load_panel(spark: SparkSession, args: Namespace) -> DataFrame:
    return find_panel(spark, args.silver).rows


def _load_clean_tables(spark: SparkSession, args: Namespace) -> CleanTables:
    return clean_tables(bronze.read_bronze(spark, args.bronze))


def _read_event_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.format == "landed":
        return runner.landing_stream(spark, args.events, args.files_per_batch)
    return runner.folder_stream(spark, args.events, EVENT_SCHEMA, args.files_per_batch)


def _read_record_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return runner.folder_stream(
        spark, args.records, STREAM_RECORD_SCHEMA, args.files_per_batch
    )


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load one delivery of CSV files into Bronze."""
    report = bronze.ingest_folder(spark, args.sources, args.bronze)
    bronze.require_complete(report)
    return report


def _ingest_downloads(spark: SparkSession, args: Namespace) -> None:
    """Load every delivery in a table of downloaded files into Bronze."""
    report = bronze.ingest_downloads(
        read_with_schema(spark, args.downloads, DOWNLOAD_FILE_SCHEMA), args.bronze
    )
    write_table(report, f"{args.bronze}/ingest_report")
    bronze.require_complete(report)


def _silver(spark: SparkSession, args: Namespace) -> None:
    """Build Silver by cleaning, merging and validating Bronze and the landed events."""
    silver.build_from_layers(
        spark, args.bronze, args.landing, args.silver, args.reports, args.delivery
    )


def _gold(spark: SparkSession, args: Namespace) -> None:
    """Publish the three Gold tables from Silver."""
    gold.build_gold(spark, args.silver, args.gold)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run the ingest, Silver and Gold stages in order, stopping at the first failure."""
    medallion.run_medallion(spark, _build_lake(args), args.stages)


def _publish_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Load each delivery in a table of downloaded files into Bronze, validate it and publish its Silver rows."""
    files = read_with_schema(spark, args.downloads, DOWNLOAD_FILE_SCHEMA)
    delivery_silver.require_published(
        delivery_silver.publish_deliveries(files, _build_lake(args), args.delivery)
    )


def _refresh_year(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild one year of Silver and Gold from Bronze and the landed events, and count changes by type."""
    lake = _build_lake(args)
    events_df = landed_events(spark, lake.landing, f"{lake.reports}/corrupt_lines")
    changes = refresh.refresh_year(
        clean_tables(bronze.read_bronze(spark, lake.bronze)), events_df, args.year, lake
    )
    return changes.groupBy("change_type").count()


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Run the five data quality checks on a stored table and save the report."""
    municipality_ids = (
        directory_ids(read_with_merged_schema(spark, args.directory))
        if args.directory
        else None
    )
    enforce(
        read_panel(spark, args.table),
        args.name,
        standard_checks(municipality_ids),
        args.reports,
    )


def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove duplicate rows left in a partitioned table by repeated loads."""
    return repair.repair_partitions(spark, args.table).filter("rewritten")


def _repair_layers(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove duplicate rows left in Silver and Gold by an append-mode run."""
    return repair.repair_layers(spark, args.silver, args.gold).filter("rewritten")


def _register(spark: SparkSession, args: Namespace) -> DataFrame:
    """Register Gold in the catalog and rank the states by their mean rate."""
    serving.register_gold(spark, args.gold, args.database)
    return serving.state_means(spark, args.database, args.year)


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write the data points for every dashboard chart."""
    points, _ = dashboard.refresh_dashboard(
        spark, serving.GoldSources(args.database, [args.gold], args.text_export)
    )
    write_summary(points, f"{args.output}/chart_points", ["chart", "rank_no"])


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export Silver with Portuguese column names."""
    export.export_translated(spark, [args.silver, *args.fallback], args.output)


def _explore(spark: SparkSession, args: Namespace) -> None:
    """Write the exploratory report."""
    write_report(_load_panel(spark, args), args.output)


def _split(spark: SparkSession, args: Namespace) -> None:
    """Label Silver and save the train/test split."""
    split.prepare_split(spark, args.silver, args.splits, _build_backtest(args))


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare and tune the classifiers on the training year, and save the best model."""
    split.prepare_split(
        spark, args.silver, args.splits, _build_backtest(args), required_sides=["train"]
    )
    train_df = split.train_rows(split.read_split(spark, args.splits))
    comparison = selection.train_and_select(
        train_df, args.model, folds=args.folds, metric=args.metric
    )
    return comparison.select(
        "candidate", "params", f"cv_{args.metric}", "fit_seconds", "selected"
    )


def _target_chance(spark: SparkSession, args: Namespace) -> None:
    """Select a model and write each municipality's probability of reaching next year's target."""
    probabilities = target_chance.predict_target_probabilities(
        _load_panel(spark, args), args.model, args.folds, args.metric
    )
    write_table(probabilities, f"{args.output}/target_chances")


def _evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate the saved model on the test year."""
    test_df = split.holdout_rows(split.read_split(spark, args.splits))
    return evaluation.evaluate_holdout(test_df, args.model, args.reports)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score every row of Silver with the saved model."""
    evaluation.score_panel(_load_panel(spark, args), args.model, args.output)


def _lag_study(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict each rate from an earlier year's rate and compare against naive baselines."""
    return lag.regression_study(_load_panel(spark, args), _build_backtest(args))


def _raw_to_model(spark: SparkSession, args: Namespace) -> None:
    """Run the pipeline from Bronze to test-year predictions, reusing saved intermediate results."""
    version = fingerprint(spark, args.bronze, args.landing)
    events_df = landed_events(
        spark, args.landing, f"{args.output}/reports/corrupt_lines"
    )
    run_raw_to_model(
        spark,
        _load_clean_tables(spark, args),
        events_df,
        version,
        args.output,
        _build_backtest(args),
    )


def _stream_land(spark: SparkSession, args: Namespace) -> DataStreamWriter:
    """Decode stream records, land the valid ones and quarantine the rest."""
    return records.land_records(
        _read_record_stream(spark, args), args.landing, args.state
    )


def _stream_to_gold(spark: SparkSession, args: Namespace) -> None:
    """Land the available stream records, then rebuild Silver and the target comparison."""
    lake = _build_lake(args)
    record_stream = runner.folder_stream(spark, args.records, STREAM_RECORD_SCHEMA)
    records_to_gold(
        record_stream,
        clean_tables(bronze.read_bronze(spark, lake.bronze)),
        lake,
        args.state,
    )


def _stream_deliveries(spark: SparkSession, args: Namespace) -> DataStreamWriter:
    """Count received, written and discarded records per delivery."""
    return records.count_deliveries(_read_record_stream(spark, args), args.state)


def _stream_dedup(spark: SparkSession, args: Namespace) -> DataStreamWriter:
    """Deduplicate and store incoming events."""
    return events.deduplicate_events(_read_event_stream(spark, args), args.state)


def _stream_latest(spark: SparkSession, args: Namespace) -> DataStreamWriter:
    """Track the latest measurement per municipality and year."""
    return events.track_latest(_read_event_stream(spark, args), args.state)


def _stream_silver(spark: SparkSession, args: Namespace) -> DataStreamWriter:
    """Upsert events into Silver as they arrive."""
    return upsert_silver(
        _read_event_stream(spark, args),
        _load_clean_tables(spark, args),
        args.silver,
        args.state,
    )


def _stream_progress(spark: SparkSession, args: Namespace) -> DataStreamWriter:
    """Track each state's mean reported rate against its target."""
    tables = _load_clean_tables(spark, args)
    lookups = tables.municipalities, tables.states, tables.state_targets
    return monitors.track_state_progress(
        _read_event_stream(spark, args), *lookups, args.state
    )


def _stream_quality(spark: SparkSession, args: Namespace) -> DataStreamWriter:
    """Count the events that Silver would reject, per day and sender."""
    return monitors.monitor_quality(
        _read_event_stream(spark, args),
        _load_clean_tables(spark, args).municipalities,
        args.state,
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets `job` to the function to run."""
    parser = argparse.ArgumentParser(
        prog="soletra", description="Child-literacy indicators on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not name one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str,
        job: Job,
        *path_args: str,
        parents: Sequence[argparse.ArgumentParser] = (),
    ):
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__, parents=parents
        )
        subparser.set_defaults(job=job)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        return subparser

    backtest_parser = argparse.ArgumentParser(add_help=False)
    backtest_parser.add_argument(
        "--train-year", type=int, default=split.DEFAULT_BACKTEST.train_year
    )
    backtest_parser.add_argument(
        "--test-year", type=int, default=split.DEFAULT_BACKTEST.test_year
    )
    backtest_parser.add_argument(
        "--target",
        default=split.DEFAULT_BACKTEST.target,
        help="the column that a rate must reach",
    )
    label_parser = argparse.ArgumentParser(add_help=False, parents=[backtest_parser])
    label_parser.add_argument(
        "--labelling",
        choices=split.LABELLINGS,
        default=split.DEFAULT_BACKTEST.labelling,
    )
    label_parser.add_argument(
        "--threshold",
        type=float,
        help="the rate for threshold labelling; by default the median",
    )
    cv_parser = argparse.ArgumentParser(add_help=False)
    cv_parser.add_argument(
        "--folds",
        type=int,
        default=folds.NUM_FOLDS,
        help="folds of the cross-validation",
    )
    cv_parser.add_argument(
        "--metric",
        choices=selection.METRICS,
        default="f1",
        help="the score that picks the winner",
    )
    lake_parser = argparse.ArgumentParser(add_help=False)
    lake_parser.add_argument("--root", required=True, help=_PATH_ARG_HELP["root"])
    for layer in fields(medallion.Lake):
        lake_parser.add_argument(
            f"--{layer.name}",
            help=f"{_PATH_ARG_HELP[layer.name]}, if not below the root",
        )
    stream_parser = argparse.ArgumentParser(add_help=False)
    stream_parser.add_argument(
        "--every",
        help="run for good at an interval such as '1 minute', instead of catching up",
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, default=runner.MAX_FILES_PER_BATCH
    )
    event_parser = argparse.ArgumentParser(add_help=False, parents=[stream_parser])
    event_parser.add_argument(
        "--format",
        choices=("landed", "parquet"),
        default="landed",
        help="how the events are stored",
    )

    add_command("ingest", _ingest, "sources", "bronze")
    add_command("ingest-downloads", _ingest_downloads, "downloads", "bronze")
    subparser = add_command("silver", _silver, "bronze", "landing", "silver", "reports")
    subparser.add_argument("--delivery", help="use only this delivery's Bronze rows")
    add_command("gold", _gold, "silver", "gold")
    subparser = add_command("run", _run, parents=[lake_parser])
    subparser.add_argument(
        "--stages", nargs="+", choices=medallion.STAGES, default=medallion.STAGES
    )
    subparser = add_command(
        "publish-deliveries", _publish_deliveries, "downloads", parents=[lake_parser]
    )
    subparser.add_argument("--delivery", help="take only this delivery")
    add_command("refresh-year", _refresh_year, parents=[lake_parser]).add_argument(
        "--year", type=int, required=True
    )
    subparser = add_command("validate", _validate, "table", "reports")
    subparser.add_argument(
        "--directory", help="the municipality directory; without it ids are not checked"
    )
    subparser.add_argument(
        "--name", default=SILVER_TABLE, help="the table's name in the report"
    )
    add_command("repair", _repair, "table")
    add_command("repair-layers", _repair_layers, "silver", "gold")
    subparser = add_command("register", _register, "gold")
    subparser.add_argument("--database", default="literacy_gold")
    subparser.add_argument("--year", type=int, default=serving.PUBLISHED_YEAR)
    subparser = add_command("dashboard", _dashboard, "gold", "output")
    subparser.add_argument(
        "--database", help="catalog database to try before the folder"
    )
    subparser.add_argument("--text-export", help="folder of CSV exports to try last")
    subparser = add_command("export", _export, "silver", "output")
    subparser.add_argument(
        "--fallback", nargs="*", default=(), help="further places to look for Silver"
    )
    add_command("explore", _explore, "silver", "output")

    add_command("split", _split, "silver", "splits", parents=[label_parser])
    add_command(
        "train", _train, "silver", "splits", "model", parents=[label_parser, cv_parser]
    )
    add_command(
        "target-chance",
        _target_chance,
        "silver",
        "model",
        "output",
        parents=[cv_parser],
    )
    add_command("evaluate", _evaluate, "splits", "model", "reports")
    add_command("score", _score, "silver", "model", "output")
    add_command("lag-study", _lag_study, "silver", parents=[backtest_parser])
    add_command(
        "raw-to-model",
        _raw_to_model,
        "bronze",
        "landing",
        "output",
        parents=[label_parser],
    )

    add_command(
        "stream-land",
        _stream_land,
        "records",
        "landing",
        "state",
        parents=[stream_parser],
    )
    add_command(
        "stream-to-gold", _stream_to_gold, "records", "state", parents=[lake_parser]
    )
    add_command(
        "stream-deliveries",
        _stream_deliveries,
        "records",
        "state",
        parents=[stream_parser],
    )
    add_command(
        "stream-dedup", _stream_dedup, "events", "state", parents=[event_parser]
    )
    add_command(
        "stream-latest", _stream_latest, "events", "state", parents=[event_parser]
    )
    add_command(
        "stream-silver",
        _stream_silver,
        "events",
        "bronze",
        "silver",
        "state",
        parents=[event_parser],
    )
    add_command(
        "stream-progress",
        _stream_progress,
        "events",
        "bronze",
        "state",
        parents=[event_parser],
    )
    add_command(
        "stream-quality",
        _stream_quality,
        "events",
        "bronze",
        "state",
        parents=[event_parser],
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("soletra").setLevel(logging.INFO)
    try:
        result = args.job(build_session(args.master), args)
    except JobError as error:
        log.error("%s", error)
        return 1
    if isinstance(result, DataFrame):
        result.show(50, truncate=False)
    elif result is not None and args.every:
        runner.follow(result, args.every)
    elif result is not None:
        runner.catch_up(result)
    return 0

"""Batch pipeline from source files to Gold. Each stage reads only the previous stage's persisted output."""

import logging
import time
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import SparkSession

from soletra.errors import JOB_FAILURES, InvalidRequestError, JobError, summarize_error
from soletra.plans import bronze, gold, silver

log = logging.getLogger(__name__)

STAGES = ("ingest", "silver", "gold")


@dataclass(frozen=True)
class Lake:
    """Folder paths for the data lake's layers."""

    sources: str
    landing: str
    bronze: str
    silver: str
    gold: str
    reports: str

    @classmethod
    def under(cls, root: str) -> "Lake":
        """Return the default folder layout under `root`."""
        return cls(
            sources=f"{root}/sources",
            landing=f"{root}/bronze/streaming",
            bronze=f"{root}/bronze",
            silver=f"{root}/silver",
            gold=f"{root}/gold",
            reports=f"{root}/reports",
        )


@dataclass(frozen=True)
class StageOutcome:
    """A stage's `status` ('ok', 'failed' or 'not run') and duration."""

    status: str = "not run"
    seconds: float | None = None


class StageError(JobError):
    """Raised when a stage fails and downstream stages are skipped; `outcomes` covers all stages."""

    def __init__(self, message: str, outcomes: dict[str, StageOutcome]):
        super().__init__(message)
        self.outcomes = outcomes


def run_medallion(
    spark: SparkSession, lake: Lake, stages: Collection[str] = STAGES
) -> dict[str, StageOutcome]:
    """Run the selected stages in pipeline order, stopping at the first failure."""
    unknown_stages = set(stages) - set(STAGES)
    if unknown_stages:
        raise InvalidRequestError(
            f"unknown stages: {', '.join(sorted(unknown_stages))}"
        )
    jobs = {
        "ingest": lambda: bronze.require_complete(
            bronze.ingest_folder(spark, lake.sources, lake.bronze)
        ),
        "silver": lambda: silver.build_from_layers(
            spark, lake.bronze, lake.landing, lake.silver, lake.reports
        ),
        "gold": lambda: gold.build_gold(spark, lake.silver, lake.gold),
    }
    outcomes = dict.fromkeys(STAGES, StageOutcome())
    try:
        for stage in sorted(set(stages), key=STAGES.index):
            start_time = time.monotonic()
            try:
                jobs[stage]()
            except JOB_FAILURES as error:
                outcomes[stage] = StageOutcome("failed", time.monotonic() - start_time)
                raise StageError(
                    f"stage {stage} failed: {summarize_error(error)}", outcomes
                ) from error
            outcomes[stage] = StageOutcome("ok", time.monotonic() - start_time)
    finally:
        for stage, outcome in outcomes.items():
            log.info("%s: %s (%.1f s)", stage, outcome.status, outcome.seconds or 0)
    return outcomes

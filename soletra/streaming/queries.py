"""Named queries that replay a dataset's feed through a streaming job and return the job's stored output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from soletra import storage
from soletra.plans import cleaning, silver
from soletra.plans.medallion import Lake
from soletra.sources import dataset, landing
from soletra.streaming import monitors, records
from soletra.streaming.hybrid import records_to_gold

_EVENTS = "measurement_events"
_RECORDS = "stream_records"


def _load_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_municipalities(
        dataset.table(spark, data_dir, "municipality_directory")
    )

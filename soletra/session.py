"""SparkSession setup and helpers for configuration, concurrent actions and DataFrame creation."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_ROWS_SETTING = "spark.soletra.sliceRows"
# Maximum number of tasks per operator. Beyond this limit, the slice size increases instead.
MAX_TASKS = 20_000
# Late events are always accepted, so no watermark bounds the state. RocksDB lets it grow beyond the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Performance tuning that does not affect results. Applied only by `build_session`; `spark-submit` takes precedence.
RUNTIME_DEFAULTS = {
    # Whole-stage codegen over all Silver columns can be five times slower because of JIT compilation time.
    "spark.sql.codegen.maxFields": "32",
    # Parsing files and opening a writer per partition cost far more per byte than Spark's default assumes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming micro-batches and cross-validation folds reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's settings. `master` defaults to the `spark-submit` value."""
    builder = SparkSession.builder.appName("soletra").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    defaults = {
        **RUNTIME_DEFAULTS,
        **ROCKSDB_STATE_SETTINGS,
        "spark.sql.session.timeZone": "UTC",
    }
    for name, value in filter_unset_settings(spark, defaults).items():
        spark.conf.set(name, value)
    return spark


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `settings` that are not explicitly configured on the session."""
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


@contextmanager
def overridden(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def slice_rows(spark: SparkSession) -> int:
    """Return the row count above which an operator splits a group across multiple tasks."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, "250000"))


def run_concurrently[Item, Result](
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def small_frame(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, filling missing fields with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

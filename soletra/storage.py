"""Utilities for paths, small text files and scratch space on any Hadoop-compatible file system."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from soletra.errors import JobError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def replace_file_suffixes(
    spark: SparkSession, folder: str, pattern: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename files under `folder` that match the glob `pattern` plus `old_suffix` to end in `new_suffix`."""
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    fs, glob_path = _get_fs_and_path(spark, f"{escaped_folder}/{pattern}{old_suffix}")
    for status in fs.globStatus(glob_path) or ():
        path = status.getPath().toString()
        if not fs.rename(
            status.getPath(),
            _get_fs_and_path(spark, path.removesuffix(old_suffix) + new_suffix)[1],
        ):
            raise JobError(f"{path} could not be renamed")


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files at or under the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file such as a report or a marker."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise JobError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="soletra-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder in shared storage that is deleted when the application exits."""
    folder = f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def recovery_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique folder path under `parent`. It is deleted on success and kept for the next run on failure."""
    folder = f"{parent}/{uuid.uuid4().hex}"
    yield folder
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def finished_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the folders under `parent` that contain a `_SUCCESS` marker from a completed Spark write."""
    folders = [f"{parent}/{name}" for name in list_names(spark, parent)]
    return [folder for folder in folders if exists(spark, f"{folder}/_SUCCESS")]


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, preserving partitioning and sort order."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _parquet_round_trip(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def stage_to_parquet(rows: DataFrame, prefix: str, *partition_by: str) -> DataFrame:
    """Materialize `rows` as temporary Parquet so that downstream scans read only the data they need."""
    return _parquet_round_trip(
        rows, scratch_folder(rows.sparkSession, prefix), *partition_by
    )


@contextmanager
def staging(rows: DataFrame, prefix: str) -> Iterator[DataFrame]:
    """Materialize `rows` like `stage_to_parquet`, but delete the files as soon as the block exits."""
    spark = rows.sparkSession
    folder = scratch_folder(spark, prefix)
    try:
        yield _parquet_round_trip(rows, folder)
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

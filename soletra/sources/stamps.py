"""Stamp files that let a long-running job skip steps whose output is complete and up to date."""

import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import SparkSession

from soletra import storage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stamp:
    """The input fingerprint, output size and report of a completed step. `version` changes on every rebuild."""

    inputs: str
    stored_bytes: int
    version: str
    report: Any


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the path, size and modification time of every file under `paths` without reading file contents."""
    existing_paths = [path for path in paths if storage.exists(spark, path)]
    files_df = spark.read.load(
        existing_paths, format="binaryFile", recursiveFileLookup=True
    )
    return files_df.selectExpr(
        "concat_ws('-', count(*), bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def _read_stamp(spark: SparkSession, path: str) -> Stamp | None:
    try:
        return (
            Stamp(**json.loads(storage.read_text(spark, path)))
            if storage.exists(spark, path)
            else None
        )
    except json.JSONDecodeError:
        return None


def produce_if_stale(
    spark: SparkSession,
    output_path: str,
    input_fingerprint: str,
    build: Callable[[], Any],
) -> Stamp:
    """Call `build` to write `output_path`, unless complete output already exists for `input_fingerprint`."""
    stamp_path = f"{output_path}.stamp.json"
    stamp = _read_stamp(spark, stamp_path)
    output_bytes = (
        storage.stored_bytes(spark, output_path)
        if storage.exists(spark, output_path)
        else None
    )
    if stamp and (stamp.inputs, stamp.stored_bytes) == (
        input_fingerprint,
        output_bytes,
    ):
        log.info("reusing %s", output_path)
        return stamp
    if stamp:
        storage.write_text(spark, stamp_path, "")
    report = build()
    stamp = Stamp(
        input_fingerprint,
        storage.stored_bytes(spark, output_path),
        uuid.uuid4().hex,
        report,
    )
    storage.write_text(spark, stamp_path, json.dumps(asdict(stamp), indent=2))
    return stamp

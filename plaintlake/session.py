"""Spark sessions, shared scratch space and checkpointing."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from plaintlake.sources import filesystem

R = TypeVar("R")

# Thread-local Spark property that holds the folder for temporary intermediate results.
_INTERMEDIATES_KEY = "plaintlake.intermediates"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20

# Performance and cleanup settings. No result depends on them, nor on the session's time zone.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or reuse a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("plaintlake").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="plaintlake-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a temporary folder under the shared folder. It is deleted when the application ends."""
    return filesystem.make_temporary_folder(
        spark, f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def working_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a temporary folder under the shared folder. It is deleted when the context exits."""
    with filesystem.folder_for_block(spark, get_shared_folder(spark), prefix) as folder:
        yield folder


def materialize(df: DataFrame, split_by: str | None = None) -> DataFrame:
    """Compute ``df`` once and store it in the shared folder, so that the result survives executor loss.

    Short-lived intermediates are partitioned by the string column ``split_by`` to allow partition pruning.
    """
    if folder := df.sparkSession.sparkContext.getLocalProperty(_INTERMEDIATES_KEY):
        df.write.parquet(path := f"{folder}/{uuid.uuid4().hex}", partitionBy=split_by)
        return (
            df.sparkSession.read.schema(df.schema)
            .parquet(filesystem.escape_glob(path))
            .select(df.columns)
        )
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def short_lived_intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete results materialized in this context on exit, so that they don't accumulate across micro-batches."""
    with working_folder(spark, "batch") as folder:
        previous_folder = spark.sparkContext.getLocalProperty(_INTERMEDIATES_KEY)
        spark.sparkContext.setLocalProperty(_INTERMEDIATES_KEY, folder)
        try:
            yield
        finally:
            spark.sparkContext.setLocalProperty(_INTERMEDIATES_KEY, previous_folder)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the Arrow batch size in the session of ``df``, unless already configured, and return ``df``.

    By default a batch takes up to 64 MB, and both the JVM and Python retain the memory allocated for it.
    """
    conf = df.sparkSession.conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, str(_BATCH_BYTES)))
    return df


def run_concurrently(
    spark: SparkSession, action: Callable[..., R], *iterables: Iterable
) -> list[R]:
    """Like ``map``, but run independent Spark actions concurrently, so that stragglers don't idle the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), *args)
            for args in zip(*iterables)
        ]
        return [future.result() for future in futures]

"""Spark session setup, the shared scratch directory, and helpers for truncating DataFrame lineage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from mixlake.sources.files import FileSystemClient

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Local mode needs few shuffle partitions and no separate Spark job for listing directories.
LOCAL_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. All jobs also work with an externally created session."""
    builder = SparkSession.builder.appName("mixlake").config(map=SPARK_CONF)
    if master is not None:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_SPARK_CONF)
    return builder.config(map=dict(extra_conf or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_checkpoint_dir
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="mixlake-")
    if current_checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so its data survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet, by default in the shared directory, and read it back.

    Unlike a checkpoint, this supports column pruning and lets the optimizer use actual file sizes instead of
    estimates whose errors compound across iterations.
    """
    spark = df.sparkSession
    path = path or make_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` and delete its files on exit, so long-running streams don't accumulate temporary data."""
    shared_dir = get_shared_dir(df.sparkSession)
    with FileSystemClient(df.sparkSession, shared_dir).own_folder(
        shared_dir, "step"
    ) as path:
        yield materialize(df, path)


class IterativeMaterializer:
    """Materialize loop iterations that each depend only on the previous one, keeping just the latest files."""

    def __init__(self) -> None:
        self._held = ExitStack()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, then delete the previous iteration's files."""
        previous_stack, self._held = self._held, ExitStack()
        with previous_stack:
            return self._held.enter_context(materialized(df))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Submit independent jobs concurrently, so that one job's straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]

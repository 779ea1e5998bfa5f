"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tierhouse.errors import TierhouseError
from tierhouse.sources.folders import Folder

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Pending cleanup callbacks for each SparkContext, keyed by scratch folder path.
_cleanup_callbacks: weakref.WeakKeyDictionary[
    SparkContext, dict[str, Callable[[], None]]
] = weakref.WeakKeyDictionary()


def generate_unique_suffix() -> str:
    """Return a short random suffix that prevents folder name collisions between writes."""
    return uuid.uuid4().hex[:12]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Where the setting is missing, a single-machine session gets a temporary folder and a cluster
    gets an error, since its executors could not see each other's files.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise TierhouseError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tierhouse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def register_scratch(
    spark: SparkSession, folder: Folder, cleanup: Callable[[], None] | None = None
) -> None:
    """Register a folder this session created for removal by `release_scratch`, with an optional custom `cleanup`."""
    _cleanup_callbacks.setdefault(spark.sparkContext, {})[folder.path] = (
        cleanup or folder.remove
    )


def release_scratch(spark: SparkSession) -> None:
    """Remove this session's intermediate results and scratch lakehouses.

    Call this between jobs, after saving their results: the DataFrames they returned may still read scratch data.
    """
    for cleanup in _cleanup_callbacks.pop(spark.sparkContext, {}).values():
        cleanup()


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage, preserving partitioning and row order."""
    spark = rows.sparkSession
    get_checkpoint_dir(spark)
    checkpointed = rows.checkpoint()
    register_scratch(
        spark,
        Folder(
            spark,
            checkpointed._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get(),
        ),
    )
    return checkpointed


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files as soon as it finishes, for the duration of the `with` block.

    Otherwise Spark keeps them until the next garbage collection, so disk usage grows over a long job.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


class StagingArea:
    """A private folder of intermediate Parquet tables.

    A staged table is computed once and gives Spark accurate size statistics for join planning.
    When used as a context manager, the folder is removed on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = (
            Folder(spark, get_checkpoint_dir(spark))
            / f"staging-{generate_unique_suffix()}"
        )
        register_scratch(spark, self._folder)

    def __enter__(self) -> StagingArea:
        return self

    def __exit__(self, *_exc_info) -> None:
        self._folder.remove()
        _cleanup_callbacks.get(self._spark.sparkContext, {}).pop(
            self._folder.path, None
        )

    def store(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to Parquet and return a DataFrame that reads the written files."""
        folder = self._folder / generate_unique_suffix()
        rows.write.parquet(folder.path)
        return self._spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` on shared storage for the duration of a `with` block."""
    with StagingArea(rows.sparkSession) as staging:
        yield staging.store(rows)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` on shared storage for later reads. The files are kept until `release_scratch`."""
    return StagingArea(rows.sparkSession).store(rows)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is the total size of its files."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the session's broadcast join threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def ensure_size_stats(
    join_input: DataFrame, staging: StagingArea | None = None
) -> DataFrame:
    """Materialize a join input if needed, so Spark has accurate size statistics when planning the join.

    Spark estimates the size of a filtered or aggregated DataFrame from its source, so it may shuffle the
    entire other side before finding that this one could have been broadcast. An input estimated above the
    broadcast threshold is therefore written to `staging`, or to a new area kept until `release_scratch`.
    """
    return (
        join_input
        if fits_broadcast(join_input)
        else (staging or StagingArea(join_input.sparkSession)).store(join_input)
    )

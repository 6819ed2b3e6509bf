"""Spark session setup and scratch storage that survives executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from driftwell.files import HadoopFileSystem

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
MAX_CONCURRENT_JOBS = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # Loading ICU case mappings takes seconds per executor, and only column names are ever lowercased.
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_active_scratch_scope: ContextVar[ExitStack | None] = ContextVar(
    "scratch_scope", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("driftwell").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int) -> Iterator[None]:
    """Enable concurrent output writers so each task can write up to `folders` partitions without sorting."""
    with session_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(folders + 1)
    ):
        yield


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_shuffle_partitions(spark: SparkSession, min_partitions: int) -> None:
    """Raise the session's initial shuffle partition count to at least `min_partitions`.

    The setting is not restored, because a DataFrame is only planned when the caller runs an action. Adaptive query
    execution coalesces small partitions, so smaller jobs still run with few tasks.
    """
    if min_partitions > int(
        spark.conf.get(INITIAL_PARTITIONS_CONF, None) or get_shuffle_partitions(spark)
    ):
        spark.conf.set(INITIAL_PARTITIONS_CONF, str(min_partitions))


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory under the cluster's shared checkpoint directory.

    It is deleted when the enclosing `scratch_scope` exits or, if there is none, when the application ends.
    """
    base_dir = _get_checkpoint_dir(spark)
    return HadoopFileSystem(spark, base_dir).temporary_folder(
        base_dir, f"driftwell-{label}", _active_scratch_scope.get()
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in this context. Streams need this after each micro-batch."""
    with ExitStack() as scope:
        scope.callback(_active_scratch_scope.reset, _active_scratch_scope.set(scope))
        yield


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="driftwell-"))
    return sc.getCheckpointDir()


def materialize(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, to truncate lineage and get size statistics."""
    path = f"{create_scratch_dir(frame.sparkSession, 'step')}/rows"
    frame.write.parquet(path, partitionBy=partition_by)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def stored_briefly(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for reuse across multiple actions, and delete its files on exit."""
    with scratch_scope():
        yield materialize(frame)


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]

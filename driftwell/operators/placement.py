"""Choose broadcast hints, split sizes and partitioning based on input file sizes."""

import math
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, spark_partition_id
from pyspark.sql.types import StructType

from driftwell.files import MEGABYTE, HadoopFileSystem
from driftwell.functions.syntax import column_list, quoted
from driftwell.session import ensure_min_shuffle_partitions

BROADCAST_BYTES = 8 * MEGABYTE
# Below this range a shuffle costs more than it saves; above it a scan already has enough tasks.
REBALANCE_BYTES_RANGE = range(MEGABYTE // 16, 1024 * MEGABYTE)
SPREAD_MAX_FILES = 32
# Target rows per scan task and per shuffle partition sized by this module. Both are small enough to sort in memory.
ROWS_PER_SPLIT = 2_000_000
ROWS_PER_TASK = 500_000

_SMALLEST_SPLIT_BYTES = 4 * MEGABYTE
_MIN_TASKS = 8
_RUNS_PER_TASK = 2
_MIN_ROWS_PER_TASK = 25_000
_FILES_PER_SPLIT = 32
_SAMPLED_FILES = 8
# Splits end on row group boundaries, so a split may reach this multiple of its target size before it is subdivided.
_SPLIT_TOLERANCE = 1.5
# Each key bucket decodes the whole scan, so the bucket count must not grow with the input size.
_MAX_KEY_BUCKETS = 8
_RUNS_PER_SPLIT = 16


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a file-backed DataFrame is small enough to broadcast."""
    return _estimate_size_bytes(df) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a file-backed DataFrame if it is small, to avoid shuffling skewed join keys.

    Larger DataFrames use a shuffle join, where adaptive query execution splits the skewed partitions.
    """
    return broadcast(df) if is_broadcastable(df) else df


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """Read Parquet files, limiting each task to roughly ROWS_PER_SPLIT rows where row group sizes allow.

    Spark splits files by bytes, and a default 128 MB split can hold over 20 million rows, which take gigabytes to sort.
    """

    def read(session: SparkSession) -> DataFrame:
        return (
            session.read if schema is None else session.read.schema(schema)
        ).parquet(*paths)

    df = read(spark)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    default_split_bytes = min(
        max_partition_bytes,
        _estimate_size_bytes(df) / spark.sparkContext.defaultParallelism,
    )
    if default_split_bytes <= _SMALLEST_SPLIT_BYTES or rebalance_scan(df) is not df:
        return df
    uris = sorted(df.inputFiles())
    sample_paths = [
        unquote(uri) for uri in uris[:: math.ceil(len(uris) / _SAMPLED_FILES)]
    ]
    sample_bytes = sum(
        HadoopFileSystem(spark, path).size(path) for path in sample_paths
    )
    sample_rows = sum(
        sum(HadoopFileSystem(spark, path).rows_per_row_group(path))
        for path in sample_paths
    )
    split_bytes = math.ceil(sample_bytes * ROWS_PER_SPLIT / max(sample_rows, 1))
    return (
        read_with_split_size(spark, split_bytes, read)
        if split_bytes < default_split_bytes
        else df
    )


def read_with_split_size(
    spark: SparkSession, split_bytes: int, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return the batch or streaming DataFrame created by `read`, with at most `split_bytes` of input per task.

    A scan takes its split size from the session that created it. Creating it in a separate session and sharing it
    through a global temp view leaves other jobs in the caller's session unaffected.
    """
    scan_session = spark.newSession()
    split_settings = {
        "maxPartitionBytes": split_bytes,
        "openCostInBytes": split_bytes // _FILES_PER_SPLIT,
    }
    settings = spark.conf.getAll | {
        f"spark.sql.files.{name}": str(size) for name, size in split_settings.items()
    }
    for key, value in settings.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    view_name = f"driftwell_scan_{uuid.uuid4().hex}"
    read(scan_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that caps tasks at ROWS_PER_TASK rows and uses as many cores as the row count justifies."""
    useful_cores = min(
        spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_TASK
    )
    return max(1, useful_cores, math.ceil(rows / ROWS_PER_TASK))


def repartition_by_key_range(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Range-partition rows evenly by `keys`, so that grouping by those keys needs no further shuffle.

    Unlike hash partitioning, this keeps adjacent keys together, so rows compress well and each task covers few days.
    The input is counted and sampled first, so it should be materialized.
    """
    return df.repartitionByRange(
        estimate_task_count(df.sparkSession, df.count()), *map(quoted, keys)
    )


def rebalance_scan(df: DataFrame, min_tasks: int = 1) -> DataFrame:
    """Repartition a Parquet scan that would leave most cores idle during expensive per-row work.

    Each row group is read by one task, and a few well-compressed megabytes can hold a million rows. Rows are distributed
    in contiguous runs by row index, which avoids key skew. Any other DataFrame is returned unchanged.
    """
    if (
        df.isStreaming
        or not _is_single_file_scan(df)
        or _estimate_size_bytes(df) not in REBALANCE_BYTES_RANGE
    ):
        return df
    paths = [unquote(uri) for uri in df.inputFiles()]
    if not 0 < len(paths) <= SPREAD_MAX_FILES or not all(
        path.endswith(".parquet") for path in paths
    ):
        return df
    sizes = {path: HadoopFileSystem(df.sparkSession, path).size(path) for path in paths}
    total_bytes = sum(sizes.values())
    largest_path = max(sizes, key=sizes.get)
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        _MIN_TASKS + total_bytes // MEGABYTE,
    )

    row_groups = HadoopFileSystem(df.sparkSession, largest_path).rows_per_row_group(
        largest_path
    )
    max_task_bytes = max(
        min(sizes[largest_path], _SMALLEST_SPLIT_BYTES),
        sizes[largest_path] / max(len(row_groups), 1),
    )
    if not row_groups or max_task_bytes < 2 * total_bytes / num_tasks:
        return df
    num_tasks = max(
        num_tasks,
        min_tasks,
        math.ceil(sum(row_groups) * total_bytes / sizes[largest_path] / ROWS_PER_SPLIT),
    )
    rows_per_run = math.ceil(sum(row_groups) / (num_tasks * _RUNS_PER_TASK))
    return df.repartitionById(
        num_tasks, expr(f"int(_metadata.row_index div {rows_per_run})")
    )


def rebalance_for_sort(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply `rebalance_scan` and limit the tasks that sort a large scan by `keys` to about ROWS_PER_SPLIT rows each.

    Small splits are not enough: a row group can hold 20 million rows and cannot be split, and the shuffle partition count
    is fixed. This counts the rows per task and raises the session's shuffle partition count to match the total. Large row
    groups are read by several tasks, each keeping one hash bucket of the keys. Decoding is cheap compared with sorting,
    and this avoids shuffling rows before partial aggregation unless a bucket is still too large for one task.
    """
    if df.isStreaming or not is_plain_scan(df) or is_broadcastable(df):
        return rebalance_scan(df)
    partition_counts_df = df.groupBy(spark_partition_id()).count()
    total_rows, max_partition_rows = partition_counts_df.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    num_tasks = math.ceil(total_rows / ROWS_PER_SPLIT)
    ensure_min_shuffle_partitions(df.sparkSession, num_tasks)
    rebalanced_df = rebalance_scan(df, num_tasks)
    if (
        rebalanced_df is not df
        or max_partition_rows <= _SPLIT_TOLERANCE * ROWS_PER_SPLIT
    ):
        return rebalanced_df
    return _scan_by_key_bucket(
        df, keys, min(math.ceil(max_partition_rows / ROWS_PER_SPLIT), _MAX_KEY_BUCKETS)
    )


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether a DataFrame only projects and filters a file scan, so its partition contents are deterministic."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation" and bool(df.inputFiles())


def _scan_by_key_bucket(
    df: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Scan the input once per key hash bucket, repartitioning any bucket that still has an oversized partition.

    Duplicate rows compress to almost nothing, so a split can hold any number of them, and they all hash to one bucket.
    """
    bucket_expr = f"pmod(xxhash64({column_list(keys)}), {num_buckets})"
    bucket_dfs = [
        df.filter(f"{bucket_expr} = {bucket_id}") for bucket_id in range(num_buckets)
    ]
    partition_counts_df = df.groupBy(
        spark_partition_id(), expr(bucket_expr).alias("share")
    ).count()
    bucket_stats_df = partition_counts_df.groupBy("share").agg(
        F.sum("count"), F.max("count")
    )
    for bucket_id, total_rows, max_partition_rows in bucket_stats_df.collect():
        if max_partition_rows > _SPLIT_TOLERANCE * ROWS_PER_SPLIT:
            bucket_dfs[bucket_id] = _repartition_round_robin(
                bucket_dfs[bucket_id], math.ceil(total_rows / ROWS_PER_SPLIT)
            )
    return reduce(DataFrame.union, bucket_dfs)


def _repartition_round_robin(df: DataFrame, num_tasks: int) -> DataFrame:
    """Distribute runs of rows from a plain scan round-robin. Using `repartition` would sort each entire split first."""
    run_id_expr = f"monotonically_increasing_id() div {math.ceil(ROWS_PER_SPLIT / _RUNS_PER_SPLIT)}"
    return df.repartitionById(
        num_tasks,
        expr(f"int(pmod(hash(spark_partition_id()) + {run_id_expr}, {num_tasks}))"),
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate for a DataFrame. For a file scan, this is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _is_single_file_scan(df: DataFrame) -> bool:
    """Return whether the plan has a single source and still exposes the file metadata column with the row index."""
    plan = df._jdf.queryExecution().analyzed()
    return plan.metadataOutput().size() == 1 and plan.collectLeaves().size() == 1

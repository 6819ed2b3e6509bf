"""Permute rows uniformly at random into shards of exact sizes, shuffling each row only once.

In a uniform permutation, the row counts sent from each source partition to each target follow a multivariate
hypergeometric distribution (Gustedt, "Efficient sampling of random permutations", 2008). This count matrix is sampled
first. Each partition then randomly assigns its rows according to its row of the matrix, and each target permutes the
rows it receives.

Targets are cells of roughly one partition's size. A shard consists of consecutive cells, so no task holds a whole
shard. The full matrix is never materialised either: each task samples its own matrix row from the shared seed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from driftwell.llm.steps import nest_row, store, unnest_row
from driftwell.llm.words import offsets_from_sizes
from driftwell.operators.placement import is_plain_scan
from driftwell.session import scratch_scope, session_setting

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"


def write_shuffled_shards(
    rows: DataFrame, output_dir: str, num_shards: int, seed: int = 0
) -> DataFrame:
    """Write the rows in uniformly random order to `shard=N` Parquet partitions in a new directory, and return them.

    Each row gets a `shard` and a `slot` within it, both zero-based and contiguous. Shard row counts differ by at most
    one, so some shards are empty if there are fewer rows than shards. The order is deterministic for the same seed,
    files and input splits.

    Column values are never inspected, so nulls, long texts and duplicate rows need no special handling. Existing
    `shard` or `slot` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    spark = rows.sparkSession
    # The count and assignment passes must see the same partitions, even if the cluster scales down between them.
    min_partitions = spark.conf.get(_MIN_PARTITIONS_CONF, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with scratch_scope(), session_setting(spark, _MIN_PARTITIONS_CONF, min_partitions):
        sharded_df = _assign_shards(
            nest_row(rows if is_plain_scan(rows) else store(rows)), num_shards, seed
        )
        written_df = store(sharded_df, output_dir, partition_by="shard")
    return written_df.to(sharded_df.schema.toNullable())


def matrix_line(
    sources: np.ndarray, targets: np.ndarray, source: int, seed: int
) -> np.ndarray:
    """Sample how many rows `source` sends to each target, given the row counts of all sources and targets.

    The source range is repeatedly bisected, splitting the target capacities between the halves. Each split is seeded
    by its range, so the matrix rows sampled by different tasks are consistent with each other.
    """
    low, high, capacities = 0, len(sources), targets
    while high - low > 1:
        middle = (low + high) // 2
        left_counts = sample_without_replacement(
            np.random.default_rng([seed, low, high]),
            capacities,
            sources[low:middle].sum(),
        )
        low, high, capacities = (
            (low, middle, left_counts)
            if source < middle
            else (middle, high, capacities - left_counts)
        )
    return capacities


def sample_without_replacement(
    rng: np.random.Generator, category_sizes: np.ndarray, count: int
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample of `count` items and return the number drawn from each category.

    NumPy's implementation is limited to a population of one billion. This one samples each item independently, then
    corrects any surplus or shortfall the same way. All items are treated symmetrically, so the distribution is exact.
    """
    sampled = np.zeros_like(category_sizes)
    while shortfall := count - sampled.sum():
        pool = category_sizes - sampled if shortfall > 0 else sampled
        sampled += np.sign(shortfall) * rng.binomial(pool, abs(shortfall) / pool.sum())
    return sampled


def _assign_shards(rows: DataFrame, num_shards: int, seed: int) -> DataFrame:
    partition_counts = dict(rows.groupBy(spark_partition_id()).count().collect())
    source_sizes = np.array(
        [
            partition_counts.get(source, 0)
            for source in range(max(partition_counts, default=0) + 1)
        ],
        np.int64,
    )
    cells_per_shard = math.ceil(len(source_sizes) / num_shards)
    cell_sizes = np.array(
        [
            _even_split_sizes(size, cells_per_shard)
            for size in _even_split_sizes(source_sizes.sum(), num_shards)
        ]
    )
    cell_offsets = np.concatenate(
        [offsets_from_sizes(sizes)[:-1] for sizes in cell_sizes]
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = TaskContext.get().partitionId()
        rng = np.random.default_rng([seed, source, source])
        target_counts = (
            matrix_line(source_sizes, cell_sizes.ravel(), source, seed)
            if source < len(source_sizes)
            else 0
        )
        remaining_ids = rng.permutation(
            np.repeat(np.arange(cell_sizes.size, dtype=np.int32), target_counts)
        )
        for batch in batches:
            cell_ids, remaining_ids = np.split(remaining_ids, [len(batch)])
            if len(cell_ids) < len(batch):
                raise RuntimeError(f"Partition {source} has grown since it was counted")
            sort_keys = rng.integers(2**63, size=len(batch))
            yield pa.record_batch(
                [batch["row"], cell_ids, cell_offsets[cell_ids], sort_keys],
                ["row", "cell", "first", "ticket"],
            )
        if len(remaining_ids):
            raise RuntimeError(f"Partition {source} has shrunk since it was counted")

    assigned_df = rows.mapInArrow(
        assign_cells,
        rows.selectExpr("row", "0 AS cell", "0L AS first", "0L AS ticket").schema,
    )
    shuffled_df = assigned_df.repartitionById(int(cell_sizes.size), "cell")
    ranked_df = shuffled_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY cell ORDER BY ticket) AS place"
    )
    return unnest_row(
        ranked_df, shard=f"int(cell div {cells_per_shard})", slot="first + place - 1"
    ).sortWithinPartitions("shard", "slot")


def _even_split_sizes(total: int, parts: int) -> np.ndarray:
    return total // parts + (np.arange(parts) < total % parts)

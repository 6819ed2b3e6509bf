"""Find hashed keys shared by multiple owners, at a scale of roughly one key per word in a corpus.

Keys are packed into binary blocks and shuffled into buckets of bounded size. Each input chunk sends only the minimum
and maximum owner of a key to that key's bucket. The owners in between are already confirmed to share the key, so they
are salted across separate buckets. This limits skew: even a key that is in every document adds only two entries per
chunk to its bucket.

With very many buckets, a chunk would emit nearly one block per key. In that case the shuffle has two stages: chunks
first partition entries into a few bucket groups, and the tasks that receive a group buffer entries from many chunks
before repartitioning them into its buckets.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from driftwell.llm.words import GOLDEN_RATIO_64
from driftwell.session import get_shuffle_partitions

KEYS_PER_BUCKET = range(250_000, 2_000_000)
# Above this many buckets, the per-row overhead of tiny blocks costs more than a second shuffle of full blocks.
MAX_FAN_OUT = 65_536

_BUCKETS_PER_PARTITION = 4
_RELAY_THRESHOLD_BYTES = 16 << 20
_OWNER, _KEY = 0, 1


def find_shared_keys(
    rows: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    expected_keys: int,
    *,
    key_columns: int = 1,
    except_lowest: bool = False,
) -> DataFrame:
    """Return (owner, key) rows for keys with multiple owners. `except_lowest` omits each key's lowest owner.

    `extract_entries` converts a batch to int64 matrices with the owner in the first column and the key in the rest.
    The output `key` is the first key column. An owner whose rows span several chunks may produce duplicate rows.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    keys_per_bucket = expected_keys / (_BUCKETS_PER_PARTITION * num_partitions)
    fan_out = num_buckets = 1 + int(
        expected_keys
        / np.clip(keys_per_bucket, KEYS_PER_BUCKET.start, KEYS_PER_BUCKET.stop)
    )
    if num_buckets > MAX_FAN_OUT:
        # Round up to a perfect square so that the buckets divide evenly among the bucket groups.
        fan_out = math.isqrt(num_buckets) + 1
        num_buckets = fan_out**2
    entry_width = 1 + key_columns

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _partition_entries(entries, fan_out, fan_out, num_buckets)
                for entries in extract_entries(batch)
                if len(entries)
            )

    def find_shared_in_bucket(
        group_key: tuple[pa.Scalar, ...], blocks: pa.Table
    ) -> pa.Table:
        entries = _unpack_entries(blocks["entries"].to_numpy(), entry_width)
        unique, shared = _split_unique_and_shared(entries)
        if group_key[0].as_py() < 0:
            shared = np.concatenate([unique, shared])
        elif except_lowest:
            shared = shared[~_run_starts(shared[:, _KEY:])]
        return pa.table({"owner": shared[:, _OWNER], "key": shared[:, _KEY]})

    num_tasks, blocks = min(num_partitions, num_buckets), rows.mapInArrow(
        partition_batches, "bucket long, entries binary"
    )
    if fan_out < num_buckets:
        blocks = _repartition_to_buckets(blocks, fan_out, entry_width)
    blocks = blocks.selectExpr("*", f"int(pmod(bucket, {num_tasks})) AS task")
    return (
        blocks.repartitionById(num_tasks, "task")
        .groupBy("bucket", "task")
        .applyInArrow(find_shared_in_bucket, "owner long, key long")
    )


def _repartition_to_buckets(
    blocks: DataFrame, fan_out: int, entry_width: int
) -> DataFrame:
    """Repartition each bucket group into its `fan_out` buckets. Entries confirmed as shared pass through unchanged."""

    def rebucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = bytearray()
        for batch in batches:
            is_confirmed = batch["bucket"].to_numpy() < 0
            yield batch.filter(is_confirmed)
            for block in (
                batch["entries"].filter(~is_confirmed).to_numpy(zero_copy_only=False)
            ):
                buffer += block
                if len(buffer) >= _RELAY_THRESHOLD_BYTES:
                    yield _partition_entries(
                        _unpack_entries([buffer], entry_width),
                        fan_out**2,
                        fan_out,
                        fan_out**2,
                    )
                    buffer.clear()
        if buffer:
            yield _partition_entries(
                _unpack_entries([buffer], entry_width), fan_out**2, fan_out, fan_out**2
            )

    num_tasks = get_shuffle_partitions(blocks.sparkSession)
    tasks_per_group = math.ceil(num_tasks / fan_out)
    partition_id = expr(
        f"int(pmod(bucket * {tasks_per_group} + pmod(xxhash64(entries), {tasks_per_group}), {num_tasks}))"
    )
    return blocks.repartitionById(num_tasks, partition_id).mapInArrow(
        rebucket, blocks.schema
    )


def _unpack_entries(blocks: Iterable[bytes], entry_width: int) -> np.ndarray:
    return np.frombuffer(b"".join(blocks), np.int64).reshape(-1, entry_width)


def _partition_entries(
    entries: np.ndarray, modulus: int, fan_out: int, num_buckets: int
) -> pa.RecordBatch:
    """Partition entries by key modulo `modulus`, emitting one binary block per bucket.

    Entries already confirmed as shared are salted across `fan_out` of the `num_buckets` negative bucket IDs.
    """
    unique, shared = _split_unique_and_shared(entries)
    is_min_owner = _run_starts(shared[:, _KEY:])
    is_middle_owner = ~(is_min_owner | np.roll(is_min_owner, -1))
    unresolved = np.concatenate([unique, shared[~is_middle_owner]])
    confirmed = shared[is_middle_owner]
    salted_keys = (confirmed[:, _KEY] + confirmed[:, _OWNER] * GOLDEN_RATIO_64) >> 16
    bucket_offset = entries.sum() % (num_buckets // fan_out) * fan_out
    bucket_ids = np.concatenate(
        [unresolved[:, _KEY] % modulus, -1 - bucket_offset - salted_keys % fan_out]
    )

    order = np.argsort(bucket_ids)
    packed = np.concatenate([unresolved, confirmed]).take(order, axis=0)
    bucket_ids = bucket_ids[order]
    starts = np.flatnonzero(_run_starts(bucket_ids[:, None]))
    offsets = np.append(starts, len(packed)) * packed[0].nbytes
    blocks = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(packed)],
    )
    return pa.record_batch(
        {"bucket": bucket_ids[starts], "entries": blocks.cast(pa.binary())}
    )


def _split_unique_and_shared(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate entries and split them into single-owner and multi-owner keys, the latter sorted by key and owner."""
    entries = entries.take(np.argsort(entries[:, _KEY]), axis=0)
    # Most keys occur only once and can skip the slower sort on all columns.
    is_singleton = _singleton_mask(entries[:, _KEY : _KEY + 1])
    repeated = entries[~is_singleton]
    repeated = repeated.take(np.lexsort(repeated.T), axis=0)
    repeated = repeated[_run_starts(repeated)]
    has_single_owner = _singleton_mask(repeated[:, _KEY:])
    return (
        np.concatenate(
            [entries.compress(is_singleton, axis=0), repeated[has_single_owner]]
        ),
        repeated[~has_single_owner],
    )


def _run_starts(rows: np.ndarray) -> np.ndarray:
    is_start = np.zeros(len(rows), bool)
    is_start[:1] = True
    for column in rows.T:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def _singleton_mask(rows: np.ndarray) -> np.ndarray:
    is_start = _run_starts(rows)
    return is_start & np.roll(is_start, -1)

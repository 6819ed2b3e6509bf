"""Pack documents into training sequences of several allowed lengths using best-fit bin packing.

Implements best-fit decreasing for bins of variable size and cost (Crainic, Perboli, Rei and Tadei, "Efficient lower
bounds and heuristics for the variable cost and size bin packing problem", 2011). Document pieces are hash-partitioned
into groups that are packed independently. A group of tens of thousands of pieces offers as good a mix of lengths as
the full corpus.
"""

import bisect
import math
from collections import deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from driftwell.llm.steps import store, total
from driftwell.operators.frames import named_columns

# Cost of each allowed sequence length: a linear token term, a quadratic attention term and a fixed overhead.
DEFAULT_BIN_COSTS = {
    length: length * (1 + length / 65_536) + 64
    for length in (512, 1_024, 2_048, 4_096, 8_192)
}
PIECES_PER_GROUP = 50_000

_PIECE_COLUMNS = ["doc_id", "piece", "token_start", "n_tokens"]


class Packing(NamedTuple):
    """Bin packing result: the bin index and offset of each item, and the capacity of each bin."""

    bins: np.ndarray
    offsets: np.ndarray
    capacities: np.ndarray


def pack_documents(
    lengths_df: DataFrame, costs: Mapping[int, float] = DEFAULT_BIN_COSTS
) -> DataFrame:
    """Assign documents (`doc_id`, `n_tokens`) to bins. `costs` maps each allowed bin capacity to its cost.

    Only documents that exceed the largest capacity are split, into full-size pieces and a remainder. Returns one row
    per piece: `doc_id`, the zero-based `piece` index, its `token_start` and `n_tokens` in the document, its `bin_id`,
    the bin's `capacity` and its `offset` in the bin. The result is independent of row order and partitioning.

    Rows with a null or non-positive length are dropped. Rows with duplicate or null doc_ids are packed normally, and
    pieces of equal length are ordered by doc_id. Other columns are ignored.
    """
    costs = dict(costs)
    if not costs or min(costs) < 1:
        raise ValueError("Give at least one capacity, and only positive ones")
    max_capacity = max(costs)
    documents_df = lengths_df.selectExpr(
        "bigint(doc_id) AS doc_id", "bigint(n_tokens) AS length"
    )
    documents_df = store(documents_df).filter("length > 0")
    num_groups = max(
        math.ceil(
            total(documents_df, f"ceil(length / {max_capacity})") / PIECES_PER_GROUP
        ),
        1,
    )
    pieces_df = documents_df.selectExpr(
        "*",
        f"posexplode(sequence(0L, length - 1, {max_capacity}L)) AS (piece, token_start)",
    )
    pieces_df = pieces_df.withColumn(
        "n_tokens", expr(f"least(length - token_start, {max_capacity})")
    )

    def pack_group(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        first_bin = 0
        for table in _bounded_tables(batches, 2 * PIECES_PER_GROUP):
            table = table.select(_PIECE_COLUMNS).sort_by(
                [
                    ("n_tokens", "descending"),
                    *((name, "ascending") for name in _PIECE_COLUMNS),
                ]
            )
            bins, offsets, capacities = pack_best_fit(
                table["n_tokens"].to_pylist(), costs
            )
            bin_columns = [
                (first_bin + bins) * num_groups + group_key[0].as_py(),
                capacities[bins],
                offsets,
            ]
            yield from pa.table(
                [*table.columns, *bin_columns],
                [*_PIECE_COLUMNS, "bin_id", "capacity", "offset"],
            ).to_batches()
            first_bin += len(capacities)

    grouped = pieces_df.select(
        *_PIECE_COLUMNS,
        *named_columns(group=f"pmod(xxhash64(doc_id, piece, length), {num_groups})"),
    ).groupBy("group")
    schema = "doc_id long, piece int, token_start long, n_tokens long, bin_id long, capacity long, offset long"
    return grouped.applyInArrow(pack_group, schema)


def build_packed_sequences(
    placements_df: DataFrame, tokens: DataFrame, pad_id: int
) -> DataFrame:
    """Build training sequences from the output of `pack_documents` and each document's token `ids`.

    `tokens` must have one row per doc_id, as in a token store. Returns one row per `bin_id`, with its `ids` padded to
    the bin's capacity and the start `offsets` of its pieces.
    """
    doc_placements_df = placements_df.groupBy("doc_id").agg(
        *named_columns(pieces="collect_list(struct(*))")
    )
    piece_expr = "struct(at.bin_id, at.capacity, at.offset, slice(ids, int(at.token_start) + 1, int(at.n_tokens)))"
    pieces_df = tokens.select("doc_id", "ids").join(doc_placements_df, "doc_id")
    pieces_df = pieces_df.selectExpr(
        f"inline(transform(pieces, at -> {piece_expr})) AS (bin_id, capacity, offset, ids)"
    )
    bins_df = pieces_df.groupBy("bin_id", "capacity").agg(
        *named_columns(
            parts="sort_array(collect_list(struct(offset, ids)))", used="sum(size(ids))"
        )
    )
    padding_expr = f"array_repeat({pad_id}, int(capacity - used))"
    return bins_df.select(
        "bin_id",
        *named_columns(
            ids=f"concat(flatten(parts.ids), {padding_expr})", offsets="parts.offset"
        ),
    )


def pack_best_fit(lengths: list[int], costs: Mapping[int, float]) -> Packing:
    """Pack items using best-fit decreasing. `lengths` must be sorted in descending order.

    Each item goes into the open bin where it leaves the least free space. If none fits, a new bin is opened with the
    size that has the lowest cost per token, assuming it is filled greedily from the remaining items. Finally, each bin
    is resized to the cheapest capacity that holds its contents.
    """
    bin_sizes, pending = sorted(costs), lengths[::-1]
    free_spaces, bins_by_free_space = [], {}
    loads, bins, offsets = [], [], []
    while pending:
        length = pending.pop()
        if (best_fit_idx := bisect.bisect_left(free_spaces, length)) < len(free_spaces):
            free_space = free_spaces[best_fit_idx]
            bin_id = bins_by_free_space[free_space].popleft()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_idx], bins_by_free_space[free_space]
        else:
            candidate_sizes = bin_sizes[bisect.bisect_left(bin_sizes, length) :]
            free_space = min(
                candidate_sizes,
                key=lambda size: costs[size]
                / (length + _greedy_fill(pending, size - length)),
            )
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += length
        if free_space := free_space - length:
            if free_space not in bins_by_free_space:
                bisect.insort(free_spaces, free_space)
            bins_by_free_space.setdefault(free_space, deque()).append(bin_id)
    capacities = [
        min(bin_sizes[bisect.bisect_left(bin_sizes, load) :], key=costs.get)
        for load in loads
    ]
    return Packing(
        *(np.array(values, np.int64) for values in (bins, offsets, capacities))
    )


def _greedy_fill(ascending: list[int], free_space: int) -> int:
    """Return how much of `free_space` is filled by repeatedly taking the longest item that still fits."""
    remaining, end = free_space, len(ascending)
    while (end := bisect.bisect_right(ascending, remaining, 0, end) - 1) >= 0:
        remaining -= ascending[end]
    return free_space - remaining


def _bounded_tables(
    batches: Iterator[pa.RecordBatch], row_threshold: int
) -> Iterator[pa.Table]:
    """Yield a group's batches as one table, or as several if duplicate rows have skewed it past `row_threshold`."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= row_threshold:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)

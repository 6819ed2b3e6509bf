"""Deduplicate rows by keeping the highest-ranked row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData

from driftwell.functions.syntax import column_list, struct_of
from driftwell.operators.frames import named_columns


def group_by_key(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by key for struct aggregates, which Spark runs as sort-based aggregations.

    Grouping by a hash of the key first lets the sort resolve nearly every comparison from its 8-byte prefix. The
    result includes the hash as `_key_hash`.
    """
    return rows.groupBy(
        *named_columns(_key_hash=f"xxhash64({column_list(keys)})"), *keys
    )


def keep_latest(rows: DataFrame, keys: Sequence[str], rank: Sequence[str]) -> DataFrame:
    """Return the top row per key, ordered by the `rank` columns descending with nulls last.

    The remaining columns break ties, so the result is independent of row order. Null keys form their own group.
    Partial aggregation means each task shuffles one row per key, however many revisions a hot key has.
    """
    tiebreak_cols = [
        name for name in rows.columns if name not in keys and name not in rank
    ]
    latest_df = group_by_key(rows, keys).agg(
        *named_columns(_best=f"max({struct_of([*rank, *tiebreak_cols])})")
    )
    return latest_df.select(*keys, "_best.*").select(*rows.columns)


def latest_before_and_after(
    rows: DataFrame, keys: Sequence[str], rank: Sequence[str], before_condition: str
) -> DataFrame:
    """Compute each key's previous and current state in one pass, as structs of the `rank` columns.

    `new` is the maximum over all of the key's rows; `old` is the maximum over those matching `before_condition`.
    """
    rank_struct = struct_of(rank)
    aggregates = named_columns(
        old=f"max({rank_struct}) FILTER (WHERE {before_condition})",
        new=f"max({rank_struct})",
    )
    return group_by_key(rows, keys).agg(*aggregates).drop("_key_hash")

"""Lookup joins that stay parallel under key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from driftwell.functions.syntax import quoted, struct_of
from driftwell.operators.frames import named_columns
from driftwell.operators.placement import is_broadcastable, estimate_task_count
from driftwell.session import materialize, get_shuffle_partitions

# A group is hot if it holds more than 1 / HOT_KEY_DIVISOR of the rows, so this also bounds the number of hot groups.
HOT_KEY_DIVISOR = 10_000


def join_groups(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Enrich rows with their group's columns, using an "inner" or "left" join.

    `groups` must be materialized, with one narrow row per key and the group size in `members`. If small enough, it is
    broadcast in full. Otherwise only the hot groups are broadcast, and rows with a hot or null key are salted by the
    expression `spread_by` for the shuffle. `rows` is read once.
    """
    value_columns = [name for name in groups.columns if name not in keys]
    if is_broadcastable(groups):
        return rows.join(broadcast(groups), list(keys), how).select(
            *rows.columns, *value_columns
        )
    total_rows = groups.agg(F.sum("members")).first()[0] or 0
    is_hot = f"members > {total_rows // HOT_KEY_DIVISOR}"
    group_struct = struct_of(value_columns)
    hot_groups = groups.filter(is_hot).select(*keys, *named_columns(_hot=group_struct))
    shuffle_lookup = groups.select(
        *keys, *named_columns(_other=group_struct, _salt=f"IF({is_hot}, NULL, 0L)")
    )

    salted = rows.join(broadcast(hot_groups), list(keys), "left")
    needs_lookup = " AND ".join(
        ["_hot IS NULL", *(f"{quoted(key)} IS NOT NULL" for key in keys)]
    )
    salted = salted.select(
        "*", *named_columns(_salt=f"IF({needs_lookup}, 0L, xxhash64({spread_by}))")
    )
    joined = salted.join(shuffle_lookup, [*keys, "_salt"], "left").select(
        "*", *named_columns(_group="coalesce(_hot, _other)")
    )
    result = joined if how == "left" else joined.filter("_group IS NOT NULL")
    return result.select(*rows.columns, "_group.*")


def join_salted(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join rows to a lookup table with one row per key, whose rows may be too wide to broadcast.

    Rows are salted by the expression `spread_by`, and each lookup row is replicated once per salt used by its
    key. `rows` is read twice, so it should be materialized.
    """
    salted = rows.select(
        "*",
        *named_columns(
            _salt=f"pmod(xxhash64({spread_by}), {get_shuffle_partitions(rows.sparkSession)})"
        ),
    )
    replicated = salted.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def salted_join(
    rows: DataFrame, table: DataFrame, key: str, group_expr: str, how: str = "inner"
) -> DataFrame:
    """Join rows to a narrow table of any size, co-locating rows with the same `group_expr` in one partition.

    Shuffling by `key` would scatter each group, defeating downstream partial aggregation and shuffling all rows
    again. Instead, groups are hash-partitioned, and each lookup row is replicated to the partitions that need it.
    Groups larger than half a partition are salted by `key`, so fewer than two per partition are broadcast as hot.

    `how` is "inner" or "left". `rows` is read twice, so it should be materialized.
    """
    hashed = rows.select("*", *named_columns(_group=f"xxhash64({group_expr})"))
    key_counts = materialize(hashed.groupBy("_group", key).count())
    total_rows = key_counts.agg(F.sum("count")).first()[0] or 0
    num_partitions = estimate_task_count(rows.sparkSession, total_rows)
    salt_count = named_columns(
        _salts=f"ceil(sum(count) / {total_rows // (2 * num_partitions) + 1})"
    )
    hot_groups = broadcast(
        key_counts.groupBy("_group").agg(*salt_count).filter("_salts > 1")
    )
    partition_id = named_columns(
        _lane=f"int(pmod(xxhash64(_group, pmod(xxhash64({quoted(key)}), nvl(_salts, 1))), {num_partitions}))"
    )

    key_partitions = (
        key_counts.join(hot_groups, "_group", "left")
        .select(key, *partition_id)
        .repartition(key)
        .distinct()
    )
    replicated = (
        key_partitions.join(table, key)
        .repartitionById(num_partitions, "_lane")
        .hint("shuffle_hash")
    )
    salted = (
        hashed.join(hot_groups, "_group", "left")
        .select("*", *partition_id)
        .drop("_group", "_salts")
    )
    return (
        salted.repartitionById(num_partitions, "_lane")
        .join(replicated, ["_lane", key], how)
        .drop("_lane")
    )

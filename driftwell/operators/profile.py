"""Profile, preview and sample any table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StructField

from driftwell.functions.syntax import literal, quoted, struct_of
from driftwell.operators.frames import named_columns
from driftwell.operators.placement import broadcast_if_small
from driftwell.operators.schemas import type_name
from driftwell.session import materialize

PREVIEW_ROWS = 500
PREVIEW_LIMITS = range(50, 2001)
# HyperLogLog sketches with 2^15 buckets have a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15


def preview(df: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return up to `limit` arbitrary rows. Spark stops reading once it reaches the limit."""
    if limit not in PREVIEW_LIMITS:
        raise ValueError(
            f"A preview has {PREVIEW_LIMITS[0]} to {PREVIEW_LIMITS[-1]} rows, not {limit}"
        )
    return df.limit(limit)


def sample_per_group(
    df: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample each group uniformly without replacement. The result depends only on the seed and the row values.

    Each row gets an exponentially distributed score from a hash of its values, and the lowest scores are kept.
    Duplicates would all get the same score, so they are counted instead: the k-th smallest of n scores is the previous
    one plus a new draw divided by n - k + 1. A row needs at most `size` draws, however many duplicates it has. Only
    keys and hashes are shuffled for ranking; the sampled rows are then retrieved with a join.
    """
    columns = [quoted(name) for name in df.columns]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(f"{column}, isnull({column})" for column in columns)
    hashed_df = df.select(
        "*",
        *named_columns(
            _group=struct_of(keys), _hash=f"xxhash64({seed}L, {hash_inputs})"
        ),
    )
    counts_df = hashed_df.groupBy("_group", "_hash").agg(
        *named_columns(_copies="count(1)")
    )
    candidates_df = counts_df.selectExpr(
        "*", f"explode(sequence(1, least(_copies, {size}))) AS _copy"
    )

    def increment_expr(k: str) -> str:
        return f"-ln((shiftrightunsigned(xxhash64(_hash, {k}), 11) + 1) / {2**53}D) / (_copies - {k} + 1)"

    score = f"IF(_copy = 1, {increment_expr('1L')}, aggregate(sequence(1, _copy), 0D, (sum, k) -> sum + {increment_expr('k')}))"
    ranked_df = candidates_df.select(
        "*",
        *named_columns(
            _rank=f"row_number() OVER (PARTITION BY _group ORDER BY {score}, _hash)"
        ),
    )
    selected_df = materialize(
        ranked_df.filter(f"_rank <= {size}")
        .groupBy("_group", "_hash")
        .agg(*named_columns(_wins="count(1)"))
    )
    sampled_df = hashed_df.join(
        broadcast_if_small(selected_df), ["_group", "_hash"]
    ).distinct()
    return sampled_df.selectExpr(*columns, "explode(sequence(1, _wins)) AS _copy").drop(
        "_copy"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, null count, exact distinct count and numeric range.

    Each column is scanned separately, which for a columnar format adds up to one full table scan.
    """
    return reduce(
        DataFrame.union,
        (
            _profile_column(df, position, field)
            for position, field in enumerate(df.schema, 1)
        ),
    )


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Return one row per column with its approximate distinct count. Only fixed-size sketches are shuffled."""
    estimate_exprs = ", ".join(map(_cardinality_expr, df.columns))
    return df.agg(*named_columns(estimates=f"array({estimate_exprs})")).selectExpr(
        "inline(estimates)"
    )


def _cardinality_expr(name: str) -> str:
    column = quoted(name)
    sketch = f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {_HLL_LG_CONFIG_K})"
    return f"""struct({literal(name)} AS column_name, count({column}) AS filled_count,
        hll_sketch_estimate({sketch}) AS distinct_estimate)"""


def _profile_column(df: DataFrame, position: int, field: StructField) -> DataFrame:
    numeric_expr = (
        "double(value)" if isinstance(field.dataType, NumericType) else "double(NULL)"
    )
    counts_df = df.groupBy(*named_columns(value=quoted(field.name))).count()
    return counts_df.agg(
        *named_columns(
            column_name=literal(field.name),
            column_no=str(position),
            data_type=literal(type_name(field.dataType)),
            row_count="coalesce(sum(count), 0)",
            null_count="coalesce(sum(count) FILTER (WHERE value IS NULL), 0)",
            distinct_count="count(value)",
            min_number=f"min({numeric_expr})",
            max_number=f"max({numeric_expr})",
        )
    )

"""Shared helpers for corpus operators: materialising intermediate results, nesting rows and caching worker state."""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from driftwell.session import create_scratch_dir, scratch_scope, session_setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(
    frame: DataFrame, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to a new Parquet directory, in shared scratch space by default, and read it back.

    Upstream shuffle files are cleaned up immediately, so a job keeps only one step's shuffle data on disk at a time.
    """
    spark = frame.sparkSession
    path = path or _scratch_path(spark)
    with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        frame.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(frame.schema).parquet(path)


def stored_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialise its result and then clean up its intermediate data."""

    @functools.wraps(job)
    def wrapper(df: DataFrame, *arguments, **kwargs) -> DataFrame:
        path = _scratch_path(df.sparkSession)
        with scratch_scope():
            return store(job(df, *arguments, **kwargs), path)

    return wrapper


def _scratch_path(spark: SparkSession) -> str:
    return f"{create_scratch_dir(spark, 'corpus')}/rows"


def total(df: DataFrame, expression: str) -> int:
    return df.selectExpr(f"sum({expression})").first()[0] or 0


def hint_shuffle_hash(narrow_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the narrow side, to avoid sorting the text side and keep the same plan at any size."""
    return narrow_df.hint("shuffle_hash")


def nest_row(df: DataFrame) -> DataFrame:
    """Nest all columns in a single `row` struct to avoid name collisions with temporary columns."""
    return df.select(struct("*").alias("row"))


def unnest_row(frame: DataFrame, **results: str) -> DataFrame:
    """Flatten the `row` struct into columns, adding or overwriting columns with the SQL expressions in `results`."""
    row = col("row")
    for name, expression in results.items():
        row = row.withField(name, expr(expression))
    return frame.select(row.alias("row")).select("row.*")


class WorkerSingleton:
    """An object built lazily from broadcast arguments, once per Python worker, and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *arguments):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]

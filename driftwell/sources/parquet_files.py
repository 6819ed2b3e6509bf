"""Read and write Parquet datasets with evolving schemas or Hive-style (key=value) partitions."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, sort_array
from pyspark.sql.types import StructType

from driftwell.errors import TableNotFoundError
from driftwell.files import reader_path, get_arrow_file_system
from driftwell.functions.names import fold_case
from driftwell.functions.syntax import quoted
from driftwell.operators.schemas import (
    column_types,
    common_type,
    normalize_column_types,
    build_schema,
)

_FOOTER_SCHEMA = "path string, base string, signature string, nanosecond array<string>, unsigned array<string>"


def read_parquet_tree(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read Parquet files into one DataFrame, matching columns by name. Other files are ignored.

    Missing columns are null, and conflicting types are widened, falling back to string. `mergeSchema` cannot widen
    types, so footers are read on the executors and files are scanned in groups that share a schema. Partition
    columns are added from key=value directories.
    """
    listing = (
        spark.read.format("binaryFile")
        .options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
        .load(root)
    )
    footers = listing.select("_metadata.file_path").mapInPandas(
        _read_footers, _FOOTER_SCHEMA
    )
    by_schema = footers.groupBy("base", "signature", "nanosecond", "unsigned")
    groups = by_schema.agg(sort_array(collect_list("path")).alias("paths")).collect()
    if not groups:
        raise TableNotFoundError(f"There are no Parquet files under {root}")

    dfs = []
    for group in sorted(groups, key=lambda group: group.paths[0]):
        reader = (
            spark.read.option("basePath", reader_path(group.base))
            if group.base
            else spark.read
        )
        df = reader.parquet(*map(reader_path, group.paths))
        signed_df = df.withColumns(
            {name: col(quoted(name)).cast("long") for name in group.unsigned}
        )
        dfs.append(normalize_column_types(signed_df, group.nanosecond))
    return union_with_type_promotion(dfs)


def union_with_type_promotion(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name using the narrowest common types. Inputs must use supported table types."""
    canonical_names, types = {}, defaultdict(set)
    for df in dfs:
        for name, data_type in column_types(df.schema).items():
            types[canonical_names.setdefault(fold_case(name), name)].add(data_type)
    schema = build_schema(
        (name, common_type(data_types)) for name, data_types in types.items()
    )
    return reduce(DataFrame.union, (df.to(schema) for df in dfs))


def write_partitioned(df: DataFrame, root: str, column: str) -> None:
    """Write Parquet partitioned by `column`. Rebalancing avoids small files and splits skewed partitions."""
    df.hint("rebalance", column).write.parquet(root, partitionBy=column)


def read_partitioned(
    spark: SparkSession, root: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Hive-partitioned Parquet dataset. Filters on partition columns use partition pruning."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(root)


def _parse_partition_path(path: str) -> tuple[str | None, tuple[str, ...]]:
    """Return a file's partition base path (None if unpartitioned) and its partition keys."""
    directories = path.split("/")[:-1]
    keys = []
    while "=" in directories[-1]:
        keys.append(directories.pop().partition("=")[0])
    return "/".join(directories) if keys else None, tuple(keys)


def _read_footers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame([_read_footer(uri) for uri in batch["file_path"]])


def _read_footer(uri: str) -> dict:
    file_system, path = get_arrow_file_system(uri)
    footer = pq.read_metadata(path, filesystem=file_system)
    schema = footer.schema.to_arrow_schema()
    # Arrow also reports legacy INT96 timestamps as nanoseconds, but Spark reads those natively.
    int96 = {column.path for column in footer.schema if column.physical_type == "INT96"}
    timestamp_fields = [
        field
        for field in schema
        if pa.types.is_timestamp(field.type) and field.name not in int96
    ]
    base_path, partition_keys = _parse_partition_path(uri)
    columns = sorted(
        (field.name, str(field.type), field.name in int96) for field in schema
    )
    return {
        "path": uri,
        "base": base_path,
        "signature": repr((partition_keys, columns)),
        "nanosecond": [
            field.name for field in timestamp_fields if field.type.unit == "ns"
        ],
        "unsigned": [field.name for field in schema if pa.types.is_uint64(field.type)],
    }

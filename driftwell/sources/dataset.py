"""Read a data lake export: a directory with one Parquet file or subdirectory per table."""

from pyspark.sql import DataFrame, SparkSession

from driftwell.errors import TableNotFoundError
from driftwell.files import HadoopFileSystem
from driftwell.functions.syntax import literal
from driftwell.operators.placement import read_parquet
from driftwell.tables.warehouse import DEFAULT_NAMESPACE


def dataset_path(data_dir: str, table_name: str) -> str:
    """Return a table's path. Tables in the default namespace are stored under their unqualified name."""
    return f"{data_dir.rstrip('/')}/{table_name.removeprefix(f'{DEFAULT_NAMESPACE}.')}.parquet"


def has_dataset(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    return HadoopFileSystem(spark, data_dir).exists(dataset_path(data_dir, table_name))


def read_dataset(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from `data_dir`. Raise `TableNotFoundError` if it does not exist."""
    if not has_dataset(spark, data_dir, table_name):
        raise TableNotFoundError(f"Table {table_name} does not exist in {data_dir}")
    return read_parquet(spark, [dataset_path(data_dir, table_name)])


def read_log(spark: SparkSession, data_dir: str, full_name: str) -> DataFrame:
    """Read one table's committed loads from the snapshot log."""
    return read_dataset(spark, data_dir, "table_snapshots").filter(
        f"full_name = {literal(full_name)}"
    )

"""Load a whole folder of large CSV and JSON files as a single batch."""

from collections.abc import Mapping

from pyspark.sql.functions import lit

from driftwell.errors import EmptyBatchError
from driftwell.operators.schemas import TABLE_TYPES, column_types
from driftwell.session import scratch_scope
from driftwell.sources.folders import read_folder
from driftwell.tables.table import AppendResult, Table


def load_folder(
    table: Table,
    path: str,
    file_format: str | None = None,
    types: Mapping[str, str] | None = None,
    blank_types: Mapping[str, str] | None = None,
    infer_times: bool = False,
) -> AppendResult:
    """Read, validate and cast the files under `path` with `read_folder`, and append them to the table.

    Nothing is written if any file is unparsable or there are no rows. `blank_types` applies only to all-null
    columns, which otherwise take the table's type or default to string.
    """
    with scratch_scope():
        df = read_folder(table.spark, path, file_format, types, infer_times)
        null_columns = [
            name
            for name, dtype in column_types(df.schema).items()
            if dtype == "unknown"
        ]
        if null_columns == df.columns and df.isEmpty():
            raise EmptyBatchError(f"The batch for {table.name} has no rows")
        overrides = {
            name: dtype
            for name, dtype in (blank_types or {}).items()
            if name in null_columns
        }
        return table.append(
            df.withColumns(
                {
                    name: lit(None).cast(TABLE_TYPES[overrides[name]])
                    for name in overrides
                }
            )
        )

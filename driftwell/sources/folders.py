"""Read a directory of CSV and JSON files as one batch."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from driftwell.functions.syntax import literal
from driftwell.session import run_concurrently
from driftwell.sources.csv_files import read_csv_rows
from driftwell.sources.json_files import read_json_rows
from driftwell.sources.text_batch import build_typed_batch

FORMATS = ("csv", "json")

_IS_JSON = "_metadata.file_name RLIKE " + literal(
    r"\.(json|jsonl|ndjson)(\.gz|\.bz2)?\z"
)


def read_folder(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    types: Mapping[str, str] | None = None,
    infer_times: bool = False,
) -> DataFrame:
    """Read the files under `path`, matching columns by name. Raise if any file is malformed or not UTF-8.

    If `file_format` is omitted, JSON files are detected by extension and all others are read as CSV. Columns not listed
    in `types` are inferred as the narrowest type that fits all their values. Temporal values in CSV files remain
    strings unless `infer_times` is set.
    """
    readers = {
        "csv": lambda: read_csv_rows(
            spark, path, "true" if file_format else f"NOT {_IS_JSON}", infer_times
        ),
        "json": lambda: read_json_rows(
            spark, path, "true" if file_format else _IS_JSON
        ),
    }
    results = run_concurrently(
        spark, [readers[file_format]] if file_format else readers.values()
    )
    return build_typed_batch([part for parts in results for part in parts], types)

"""Predefined queries that run the jobs against a directory of Parquet tables.

Each query takes `(spark, data_dir)` and returns a DataFrame. Queries that write tables use a temporary warehouse.
Reference times and other settings are keyword arguments, with defaults chosen for data from February and March 2024.

The `sql` directory contains DuckDB reference implementations of most queries, which the tests use as expected results.
"""

import re
from importlib import resources


def load_expected_sql(query_name: str) -> str:
    """Load `sql/<query_name>.sql`, recursively inlining each `{{other}}` placeholder as a subquery."""
    statement = (resources.files(__name__) / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_expected_sql(match[1])})", statement
    )

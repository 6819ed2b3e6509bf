"""Read CSV lines and assemble them into records, as rows of (path, position, record)."""

from pyspark.sql import DataFrame, SparkSession

from driftwell.errors import BatchParseError
from driftwell.functions import csv_text
from driftwell.operators.frames import named_columns
from driftwell.operators.sequences import RangePartitionedWindow, sample_for_boundaries
from driftwell.session import materialize


def read_lines(spark: SparkSession, path: str, file_filter: str) -> DataFrame:
    """Read the lines of files matching `file_filter`: raw in `line`, and without the line ending in `record`."""
    raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).filter(
        file_filter
    )
    return raw_df.selectExpr(
        "_metadata.file_path AS path",
        "struct(_metadata.file_block_start AS split, monotonically_increasing_id() AS line) AS position",
        "value AS line",
        f"{_strip_trailing_cr('value')} AS record",
    )


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble lines read in parallel into CSV records, numbered from 0 per file. Supports files of any size.

    Each line is evaluated as if it started both outside and inside quotes. If both give the same end state, the line
    resets the quote state to that value; otherwise it preserves or toggles the state. Record boundaries are derived
    from the most recent reset and the number of toggles since.
    """
    quote_states = named_columns(
        opens=csv_text.ends_inside_quotes("line", starts_inside=False),
        stays_open=csv_text.ends_inside_quotes("line", starts_inside=True),
    )
    lines_df = materialize(lines_df.select("path", "position", "line", *quote_states))
    file_window = RangePartitionedWindow(
        sample_for_boundaries(lines_df), ["path"], ["position"]
    )

    toggle_counts_df = file_window.scan(
        lines_df, running={"flips": ("sum", "int(opens AND NOT stays_open)")}
    )
    state_reset_expr = (
        "IF(opens = stays_open, struct(position, int(opens) - flips AS base), NULL)"
    )
    boundaries_df = materialize(
        file_window.scan(
            toggle_counts_df, running={"settled": ("max", state_reset_expr)}
        )
        .selectExpr(
            "path",
            "position",
            "line",
            "1 - pmod(coalesce(settled.base, 0) + flips, 2) AS closes",
        )
        .filter(f"closes = 0 OR {_strip_trailing_cr('line')} != ''")
    )
    # An unclosed quote would merge the rest of the file into a single record.
    final_states_df = boundaries_df.groupBy("path").agg(
        *named_columns(closes="max_by(closes, position)")
    )
    if malformed_file := final_states_df.filter("closes = 0").first():
        raise BatchParseError(f"{malformed_file.path} has an unclosed quote")
    return materialize(
        file_window.scan(boundaries_df, running={"closed": ("sum", "closes")})
        .groupBy("path", *named_columns(record_no="closed - closes"))
        .agg(
            *named_columns(
                text="array_join(sort_array(collect_list(struct(position, line))).line, '\\n')"
            )
        )
        .select(
            "path",
            *named_columns(position="record_no", record=_strip_trailing_cr("text")),
        )
    )


def _strip_trailing_cr(text: str) -> str:
    return f"IF(endswith({text}, '\\r'), left({text}, length({text}) - 1), {text})"

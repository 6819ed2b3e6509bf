"""Read a directory of CSV files as one batch, resolving columns from each file's own header.

On its own, Spark's CSV reader matches reordered columns by position and ignores malformed quoting. A first pass over
the lines therefore extracts each file's header, validates the file and collects type inference flags. Files with one
record per line then use Spark's reader, and files with quoted newlines use `csv_records`. Both paths split files of
any size across tasks. Only distinct headers are collected to the driver, and rows are joined to their file's header.
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import DoubleType, FloatType

from driftwell.errors import BatchParseError
from driftwell.functions import csv_text
from driftwell.functions.inference import csv_type_flags
from driftwell.functions.numbers import finite_or_null
from driftwell.functions.syntax import quoted
from driftwell.operators.frames import named_columns, with_computed
from driftwell.operators.placement import broadcast_if_small
from driftwell.operators.schemas import normalize_column_types, build_schema
from driftwell.session import materialize
from driftwell.sources.csv_records import read_lines, assemble_records
from driftwell.sources.text_batch import TextRows, positional_column_names

RECORDS_PER_FILE = 250_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark's reader drops NUL characters inside quotes, ends a record at a lone carriage return and skips blank lines.
_IS_READER_COMPATIBLE = r"NOT contains(record, char(0)) AND NOT contains(record, '\r') AND record RLIKE r'[^\x00- ]'"
_PARSE_ERROR_EXPR = f"""CASE WHEN NOT is_utf8 THEN 'bytes that are not UTF-8'
    WHEN NOT is_well_formed THEN 'an unclosed quote, or text after a closed one'
    WHEN NOT {csv_text.is_header("header")} THEN 'an empty or repeated column name'
    WHEN size(evidence) > size(header) THEN 'a record longer than its header' END"""


def write_csv_files(
    df: DataFrame, output_dir: str, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Append rows to a directory as UTF-8 CSV files with headers. Nulls, NaN and infinities become empty fields."""
    df = normalize_column_types(df)
    column_exprs = [
        (
            finite_or_null(quoted(field.name))
            if isinstance(field.dataType, DoubleType | FloatType)
            else quoted(field.name)
        )
        for field in df.schema
    ]
    df.selectExpr(*column_exprs).toDF(*df.columns).write.options(
        maxRecordsPerFile=records_per_file,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        # In a single-column file, an unquoted null would be an empty line, which is skipped on read.
        quoteAll=len(column_exprs) == 1,
        **_CSV_OPTIONS,
    ).csv(output_dir, mode="append")


def read_csv_rows(
    spark: SparkSession, path: str, file_filter: str = "true", infer_times: bool = False
) -> list[TextRows]:
    """Read the CSV files under `path` that match `file_filter`. Raise if any is malformed or not UTF-8."""
    lines_df = read_lines(spark, path, file_filter)
    files_df = _inspect_files(lines_df, infer_times)
    groups = _group_files(files_df)
    parts = {}
    if native_groups := _validate_file_groups(
        [group for group in groups if group.suits_reader]
    ):
        columns = positional_column_names(
            max(len(group.header) for group in native_groups)
        )
        max_fields = max(
            len(fields) for group in groups for fields in (group.header, group.evidence)
        )
        reader = spark.read.options(
            **_CSV_OPTIONS,
            recursiveFileLookup=True,
            maxColumns=max(2 * max_fields, 20_480),
        )
        raw_df = reader.csv(
            path, schema=build_schema((name, "string") for name in columns)
        ).filter(file_filter)
        fields_df = raw_df.selectExpr("_metadata.file_path AS path", *columns)
        parts[native_groups[0].example] = _map_fields_to_columns(
            fields_df, native_groups, files_df if len(groups) > 1 else None
        )
    if len(native_groups) < len(groups):
        fallback_files_df = broadcast_if_small(files_df).filter("NOT suits_reader")
        records_df = assemble_records(
            lines_df.join(fallback_files_df, "path", "left_semi")
            if native_groups
            else lines_df
        )
        files_df = _inspect_files(records_df, infer_times)
        groups = _validate_file_groups(_group_files(files_df))
        split_df = with_computed(
            records_df.filter("position > 0"), fields=csv_text.split_fields("record")
        )
        columns = positional_column_names(max(len(group.header) for group in groups))
        fields_df = split_df.selectExpr(
            "path", *(f"get(fields, {i}) AS {name}" for i, name in enumerate(columns))
        )
        parts[groups[0].example] = _map_fields_to_columns(
            fields_df, groups, files_df if len(groups) > 1 else None
        )
    return [parts[first_file] for first_file in sorted(parts)]


def _inspect_files(records_df: DataFrame, infer_times: bool) -> DataFrame:
    """Return one row per file with its header, per-column type flags (`evidence`) and parse error, if any.

    Records are pre-aggregated by file, validation results and type flags. The header is the first record of the first
    group, so that group's type flags are only included if it also contains a data record.
    """
    is_well_formed = csv_text.is_well_formed("record")
    values_expr = f"transform({csv_text.split_fields('record')}, field -> {csv_text.value('field')})"
    flag_exprs = {
        "is_utf8": "is_valid_utf8(record)",
        "is_well_formed": is_well_formed,
        "suits_reader": _IS_READER_COMPATIBLE,
        "evidence": f"transform({values_expr}, value -> {csv_type_flags('value', str(infer_times))})",
    }
    grouped_by_flags = with_computed(
        records_df.filter("record != ''"), **flag_exprs
    ).groupBy("path", *flag_exprs)
    groups_df = grouped_by_flags.agg(
        *named_columns(earliest="min(struct(position, record))", records="count(*)")
    )
    is_header = "records = 1 AND earliest = min(earliest) OVER (PARTITION BY path)"
    grouped_by_file = groups_df.select(
        "*", *named_columns(is_header=is_header)
    ).groupBy("path")
    aggregations = named_columns(
        header=csv_text.split_fields("min(earliest).record"),
        is_utf8="bool_and(is_utf8)",
        is_well_formed="bool_and(is_well_formed)",
        suits_reader="bool_and(is_well_formed AND suits_reader)",
        evidence=_merge_type_evidence("IF(is_header, NULL, evidence)"),
    )
    derived_columns = named_columns(
        problem=_PARSE_ERROR_EXPR, kind="xxhash64(header, size(header), suits_reader)"
    )
    return materialize(
        grouped_by_file.agg(*aggregations).select(
            "path", "header", "suits_reader", "evidence", *derived_columns
        )
    )


def _merge_type_evidence(flags_expr: str) -> str:
    """Build an aggregate expression that merges arrays of type flags with an element-wise bitwise OR."""
    merge_expr = "zip_with(seen, more, (a, b) -> coalesce(a | b, a, b))"
    return f"aggregate(collect_set({flags_expr}), CAST(array() AS array<int>), (seen, more) -> {merge_expr})"


def _group_files(files_df: DataFrame) -> list[Row]:
    """Group files by header, reader compatibility and parse error, with each group's first path as `example`."""
    grouped = files_df.groupBy("kind", "header", "suits_reader", "problem")
    groups = grouped.agg(
        *named_columns(example="min(path)", evidence=_merge_type_evidence("evidence"))
    ).collect()
    return sorted(groups, key=lambda group: group.example)


def _validate_file_groups(groups: list[Row]) -> list[Row]:
    for group in groups:
        if group.problem:
            raise BatchParseError(f"{group.example} has {group.problem}")
    return groups


def _map_fields_to_columns(
    fields_df: DataFrame, groups: list[Row], files_df: DataFrame | None
) -> TextRows:
    """Map positional fields to named columns. `files_df` maps paths to groups, or is None if there is one group."""
    type_flags, cases_by_column = {}, {}
    for group in groups:
        group_flags = dict(zip(group.header, group.evidence))
        for name, source_column in zip(
            group.header, positional_column_names(len(group.header))
        ):
            type_flags[name] = type_flags.get(name, 0) | group_flags.get(name, 0)
            cases_by_column.setdefault(name, []).append(
                f"WHEN {group.kind}L THEN {source_column}"
            )
    if files_df is None:
        return TextRows(
            fields_df.selectExpr(
                *map(csv_text.value, positional_column_names(len(type_flags)))
            ),
            type_flags,
        )
    lookup_df = (
        broadcast_if_small(files_df)
        .filter(files_df.kind.isin([group.kind for group in groups]))
        .select("path", "kind")
    )
    aligned_df = fields_df.join(lookup_df, "path").selectExpr(
        *(f"CASE kind {' '.join(cases)} END" for cases in cases_by_column.values())
    )
    columns = positional_column_names(len(type_flags))
    return TextRows(
        aligned_df.toDF(*columns).selectExpr(*map(csv_text.value, columns)), type_flags
    )

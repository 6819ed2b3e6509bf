"""Parse uploaded files in parallel, one file per row.

An *uploads* DataFrame has upload_id (unique), received_at, target_namespace, target_table, file_name, content_type
and payload (the file contents as text). Each file has its own schema, so it is parsed into arrays within its row,
without a shuffle. Use `csv_files` or `json_files` for files too large to fit in a row.
"""

import pyarrow as pa
from pyspark.sql import DataFrame

from driftwell.functions import csv_text, inference, json_text
from driftwell.functions.syntax import literal
from driftwell.functions.times import timestamp_literal, to_utc_ntz
from driftwell.operators.frames import named_columns, with_computed
from driftwell.operators.placement import rebalance_scan
from driftwell.tables.warehouse import DEFAULT_NAMESPACE

DEFAULT_TABLE = "events"
UPLOADS_SCHEMA = """upload_id long, received_at timestamp_ntz, target_namespace string, target_table string,
    file_name string, content_type string, payload string"""
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

TARGET_TABLE_EXPR = f"concat(coalesce(target_namespace, '{DEFAULT_NAMESPACE}'), '.', coalesce(target_table, '{DEFAULT_TABLE}'))"

_STRIP_SCHEME_TEMPLATE = "regexp_replace({}, '^[^/]*/+', '')"
_FILE_FORMAT_EXPR = (
    "IF(contains(content_type, 'json') OR endswith(file_name, '.json'), 'json', 'csv')"
)

_LAYOUT_EXPR = f"""CASE
    WHEN {csv_text.is_header("get(csv_rows, 0)")} AND forall(csv_rows, record -> size(record) <= size(csv_rows[0]))
        THEN 'csv'
    WHEN forall(json_elements, element -> startswith(element, '{{')) THEN 'records'
    WHEN forall(map_values(json_members), member -> startswith(member, '[')) THEN 'arrays'
    WHEN forall(map_values(json_members), member -> startswith(member, '{{')) THEN 'labels' END"""

# Convert each layout to columns with a consistent row order. Labelled columns are aligned by sorting on their labels.
_COLUMNS_EXPR = f"""CASE layout
    WHEN 'csv' THEN transform(csv_rows[0], (name, place) -> struct(name AS name,
        transform(slice(csv_rows, 2, size(csv_rows)), record -> {csv_text.value("get(record, place)")}) AS cells))
    WHEN 'records' THEN transform(inner_keys, name -> struct(name AS name,
        transform(objects, record -> record[name]) AS cells))
    WHEN 'arrays' THEN transform(map_entries(json_members), member -> struct(member.key AS name,
        {json_text.elements("member.value")} AS cells))
    WHEN 'labels' THEN zip_with(map_keys(json_members), objects, (name, labelled) -> struct(name AS name,
        sort_array(map_entries(labelled) || transform(
            array_except(inner_keys, map_keys(labelled)),
            label -> struct(label AS key, string(NULL) AS value))).value AS cells))
    END"""

_PARSE_ERROR_EXPR = f"""CASE
    WHEN text IS NULL THEN 'not_utf8'
    WHEN layout IS NULL AND file_format = 'csv' THEN CASE
        WHEN csv_rows IS NULL THEN 'bad_quoting'
        WHEN size(csv_rows) = 0 THEN 'no_header'
        WHEN NOT {csv_text.is_header("csv_rows[0]")} THEN 'bad_header'
        ELSE 'long_record' END
    WHEN layout IS NULL THEN IF(document IS NULL, 'bad_json', 'not_a_table')
    WHEN exists(columns, column -> size(column.cells) != size(columns[0].cells)) THEN 'ragged_arrays'
    WHEN coalesce(array_size(get(columns, 0).cells), 0) = 0 THEN 'no_data' END"""
_STATUS_EXPR = "CASE WHEN problem IS NULL THEN 'ok' WHEN problem = 'no_data' THEN 'empty' ELSE 'unparsable' END"


def files_as_uploads(
    files: DataFrame,
    namespace: str,
    table: str,
    delivery: str,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Convert a binaryFile scan to uploads for one table, using the modification time as received_at.

    upload_id is a hash of the file path and `delivery` name, so a redelivered file counts as a new upload.
    The scan skips zero-byte files, but they still need a receipt, so they are recovered from the `uri` column of
    `listing`. Only streaming micro-batches need to pass `listing` explicitly.
    """
    if listing is None:
        listing = files.sparkSession.createDataFrame(
            pa.table({"uri": pa.array(files.inputFiles(), pa.string())})
        )
    scanned = files.selectExpr(
        f"{_STRIP_SCHEME_TEMPLATE.format('path')} AS path",
        f"{to_utc_ntz('modificationTime')} AS received_at",
        "try_validate_utf8(string(content)) AS payload",
    )
    listed = listing.selectExpr(
        f"url_decode(replace({_STRIP_SCHEME_TEMPLATE.format('uri')}, '+', '%2B')) AS path",
        f"{timestamp_literal()} AS received_at",
        "'' AS payload",
    )
    return scanned.union(listed.join(scanned, "path", "left_anti")).selectExpr(
        f"shiftrightunsigned(xxhash64({literal(delivery)}, path), 1) AS upload_id",
        "received_at",
        f"{literal(namespace)} AS target_namespace",
        f"{literal(table)} AS target_table",
        "substring_index(path, '/', -1) AS file_name",
        "string(NULL) AS content_type",
        "payload",
    )


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse each upload, adding full_name, file_format, status (ok, empty or unparsable) and `problem` (null if ok).

    Valid files also get layout, row_count, `columns` (each column's name and array of cells) and, for the labels
    layout, row_labels. CSV cells are strings, and JSON cells are tagged values (see `json_text`).
    """
    files = with_computed(
        rebalance_scan(uploads),
        file_format=_FILE_FORMAT_EXPR,
        text=csv_text.strip_bom("payload"),
    )
    csv_rows_expr = f"transform({csv_text.records('text')}, record -> {csv_text.split_fields('record')})"
    files = with_computed(
        files,
        csv_rows=f"IF(file_format = 'csv' AND {csv_text.is_well_formed('text')}, {csv_rows_expr}, NULL)",
        document=f"IF(file_format = 'json', {json_text.parse('text')}, NULL)",
    )
    files = with_computed(
        files,
        json_elements=json_text.elements("document"),
        json_members=json_text.parse_object("document"),
    )
    values_expr = "coalesce(json_elements, map_values(json_members))"
    files = with_computed(
        files,
        layout=_LAYOUT_EXPR,
        objects=f"transform({values_expr}, part -> {json_text.parse_object('part')})",
    )
    files = with_computed(
        files,
        inner_keys="array_distinct(flatten(transform(objects, part -> map_keys(part))))",
    )
    files = with_computed(files, columns=_COLUMNS_EXPR)
    files = with_computed(files, problem=_PARSE_ERROR_EXPR).selectExpr(
        "*", f"{_STATUS_EXPR} AS status"
    )
    return files.select(
        *uploads.columns,
        "file_format",
        "status",
        "problem",
        *named_columns(
            full_name=TARGET_TABLE_EXPR,
            layout="IF(status = 'ok', layout, NULL)",
            row_count="IF(status = 'ok', bigint(size(columns[0].cells)), NULL)",
            columns="IF(status = 'ok', columns, NULL)",
            row_labels="IF(layout = 'labels', sort_array(inner_keys), NULL)",
        ),
    )


def with_inferred_fields(parsed: DataFrame) -> DataFrame:
    """Add `fields` with each column's name, inferred type and null_count, computed over all of its cells."""
    json_flags_expr = inference.json_type_flags(
        json_text.kind("cell"),
        json_text.text("cell"),
        inference.is_time_column_name("column.name"),
    )
    flags_expr = f"""aggregate(array_distinct(column.cells), 0,
        (seen, cell) -> seen | IF(file_format = 'csv', {inference.csv_type_flags("cell")}, {json_flags_expr}))"""
    return with_computed(
        parsed,
        fields=f"""transform(columns, column -> struct(
            column.name AS name,
            {inference.inferred_type(flags_expr)} AS type,
            row_count - size(array_compact(column.cells)) AS null_count))""",
    )


def cells_to_text(cells: str) -> str:
    """Return a SQL expression that converts a parsed upload's cell array to the uploaded text values."""
    return f"IF(file_format = 'csv', {cells}, transform({cells}, cell -> {json_text.text('cell')}))"


def build_validation_report(parsed: DataFrame) -> DataFrame:
    """Return one row per file with its format, parse status, layout, and row and column counts."""
    return parsed.selectExpr(
        "upload_id",
        "file_format",
        "status",
        "layout",
        "row_count",
        "array_size(columns) AS column_count",
    )


def build_schema_report(parsed: DataFrame) -> DataFrame:
    """Return one row per file and column with the inferred type and null count."""
    fields = with_inferred_fields(parsed).selectExpr(
        "upload_id", "posexplode(fields) AS (place, field)"
    )
    return fields.select(
        "upload_id",
        *named_columns(
            field_id="place + 1", column_name="field.name", data_type="field.type"
        ),
        "field.null_count",
    )


def explode_csv_cells(uploads: DataFrame) -> DataFrame:
    """Explode valid CSV uploads into one row per record and column."""
    return _explode_cells(uploads, "csv", "csv").selectExpr(
        "upload_id",
        "row_place + 1L AS row_no",
        "column_no",
        "column_name",
        "cell AS cell_text",
    )


def explode_json_record_cells(uploads: DataFrame) -> DataFrame:
    """Explode valid JSON arrays of objects into one row per element and column."""
    return _decode_json_cells(
        _explode_cells(uploads, "json", "records"), "row_place + 1L AS row_no"
    )


def explode_json_column_cells(uploads: DataFrame) -> DataFrame:
    """Explode valid column-oriented JSON uploads into one row per row label and column."""
    return _decode_json_cells(
        _explode_cells(uploads, "json", "arrays", "labels"),
        "coalesce(label, string(row_place)) AS row_label",
    )


def _explode_cells(uploads: DataFrame, file_format: str, *layouts: str) -> DataFrame:
    parsed = parse_uploads(uploads.filter(f"{_FILE_FORMAT_EXPR} = '{file_format}'"))
    return (
        parsed.filter(parsed.layout.isin(*layouts))
        .selectExpr(
            "upload_id",
            "coalesce(row_labels, array()) AS labels",
            "posexplode(columns) AS (place, column)",
        )
        .selectExpr(
            "upload_id",
            "labels",
            "place + 1 AS column_no",
            "column.name AS column_name",
            "column.cells",
        )
        .selectExpr("*", "posexplode(arrays_zip(labels, cells)) AS (row_place, entry)")
        .selectExpr("*", "entry.labels AS label", "entry.cells AS cell")
    )


def _decode_json_cells(cells: DataFrame, row_key_expr: str) -> DataFrame:
    number_expr = json_text.number_text("cell")
    return cells.selectExpr(
        "upload_id",
        row_key_expr,
        "column_no",
        "column_name",
        f"{json_text.kind('cell')} AS value_kind",
        f"IF({number_expr} IS NULL, {json_text.text('cell')}, NULL) AS cell_text",
        f"double({number_expr}) AS number_value",
    )

"""Sequential pure-Python reference implementation of upload parsing and loading, used to verify the Spark jobs."""

import csv
import io
import json
import re
from dataclasses import dataclass, field
from datetime import UTC, datetime

NULL_VALUES = {
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "#N/A",
    "<NA>",
}
TIMESTAMP_PATTERN = re.compile(
    r" *\d{4}-\d\d-\d\d([T ](?!24)\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)? *",
    re.ASCII,
)


class JsonNumber(str):
    """A JSON number stored as its original text."""


@dataclass
class ParsedFile:
    upload_id: int
    table: str
    file_format: str
    status: str = "unparsable"
    layout: str | None = None
    labels: list = field(default_factory=list)
    columns: dict[str, list] = field(default_factory=dict)

    def types(self) -> dict[str, str]:
        return {
            name: _infer_column_type(name, cells, self.file_format)
            for name, cells in self.columns.items()
        }


@dataclass
class IngestResult:
    receipts: list[tuple] = field(default_factory=list)
    drift: list[tuple] = field(default_factory=list)
    schemas: dict[str, dict[str, tuple[str, int]]] = field(default_factory=dict)
    rows: dict[str, list[tuple[int, dict]]] = field(default_factory=dict)


def parse(upload: dict) -> ParsedFile:
    is_json = "json" in (upload["content_type"] or "") or upload["file_name"].endswith(
        ".json"
    )
    namespace = upload["target_namespace"]
    table = upload["target_table"]
    full_name = f"{'raw' if namespace is None else namespace}.{'events' if table is None else table}"
    file = ParsedFile(upload["upload_id"], full_name, "json" if is_json else "csv")
    try:
        layout, labels, columns = (_parse_json if is_json else _parse_csv)(
            upload["payload"].removeprefix("\ufeff")
        )
    except (ValueError, csv.Error):
        return file
    file.status = "empty"
    if labels and columns:
        file.status, file.layout, file.labels, file.columns = (
            "ok",
            layout,
            list(labels),
            columns,
        )
    return file


def load(uploads: list[dict]) -> IngestResult:
    result = IngestResult()
    for file in map(
        parse,
        sorted(
            uploads, key=lambda upload: (upload["received_at"], upload["upload_id"])
        ),
    ):
        if file.status != "ok":
            result.receipts.append(
                (file.upload_id, file.table, file.status, 0, None, None)
            )
            continue
        table_schema = {
            name: dtype
            for name, (dtype, _) in result.schemas.get(file.table, {}).items()
        }
        file_schema = file.types()
        changes = _diff_schemas(table_schema, file_schema) if table_schema else []
        result.drift += [
            (file.upload_id, name, file.table, *rest) for name, *rest in changes
        ]
        is_compatible = _is_schema_compatible(table_schema, file_schema)
        status, row_count = (
            ("loaded", len(file.labels)) if is_compatible else ("conflict", 0)
        )
        result.receipts.append(
            (
                file.upload_id,
                file.table,
                status,
                row_count,
                ",".join(file_schema),
                bool(changes) if table_schema else None,
            )
        )
        if is_compatible:
            merged_schema = result.schemas.setdefault(file.table, {})
            for name, dtype in file_schema.items():
                merged_schema.setdefault(
                    name, (dtype.replace("unknown", "string"), file.upload_id)
                )
            for cells in zip(*file.columns.values()):
                row = {
                    name: _cast_cell(cell, merged_schema[name][0])
                    for name, cell in zip(file_schema, cells)
                }
                result.rows.setdefault(file.table, []).append((file.upload_id, row))
    return result


def parse_json_cell(value) -> tuple:
    """Return the (type, text value, numeric value) tuple for a JSON value."""
    if value is None:
        return "missing", None, None
    if isinstance(value, JsonNumber):
        return "number", None, float(value)
    return (
        {str: "string", bool: "boolean"}.get(type(value), "nested"),
        _text(value),
        None,
    )


def parse_time(value) -> datetime | None:
    if type(value) is not str or not TIMESTAMP_PATTERN.fullmatch(value):
        return None
    try:
        timestamp = datetime.fromisoformat(value.strip())
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _parse_csv(text: str):
    # Mask bare carriage returns: they are data, but the csv module would treat them as line terminators.
    masked = re.sub(r"\r(?!\n)", "\ue000", text)
    reader = csv.reader(io.StringIO(masked, newline=""), strict=True)
    header, *records = [
        [cell.replace("\ue000", "\r") for cell in record] for record in reader if record
    ]
    if (
        "" in header
        or len(set(header)) < len(header)
        or any(len(record) > len(header) for record in records)
    ):
        raise ValueError("bad header")
    padded_rows = [
        [None if cell in NULL_VALUES else cell for cell in record]
        + [None] * len(header)
        for record in records
    ]
    columns = {
        name: [row[index] for row in padded_rows] for index, name in enumerate(header)
    }
    return "csv", range(1, len(records) + 1), columns


def _parse_json(text: str):
    document = json.loads(
        text, parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
    )
    if isinstance(document, list) and all(
        isinstance(record, dict) for record in document
    ):
        names = dict.fromkeys(name for record in document for name in record)
        return (
            "records",
            range(1, len(document) + 1),
            {name: [row.get(name) for row in document] for name in names},
        )
    if isinstance(document, dict) and all(
        isinstance(cells, list) for cells in document.values()
    ):
        (row_count,) = {len(cells) for cells in document.values()} or {0}
        return "arrays", [str(index) for index in range(row_count)], document
    if isinstance(document, dict) and all(
        isinstance(cells, dict) for cells in document.values()
    ):
        labels = sorted({label for cells in document.values() for label in cells})
        return (
            "labels",
            labels,
            {
                name: [cells.get(label) for label in labels]
                for name, cells in document.items()
            },
        )
    raise ValueError("no table")


def _infer_column_type(name: str, cells: list, file_format: str) -> str:
    values = [cell for cell in cells if cell is not None]
    if file_format == "csv":
        all_numbers = all(
            re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", cell, re.ASCII)
            for cell in values
        )
        all_booleans = all(cell.lower() in ("true", "false") for cell in values)
    else:
        all_numbers = all(isinstance(cell, JsonNumber) for cell in values)
        all_booleans = all(isinstance(cell, bool) for cell in values)
    if not values:
        return "unknown"
    if all_numbers:
        all_longs = all(
            not re.search("[.eE]", cell) and -(2**63) <= int(cell) < 2**63
            for cell in values
        )
        return "long" if all_longs else "double"
    if all_booleans:
        return "boolean"
    lower_name = name.lower()
    has_timestamp_name = (
        lower_name.endswith(("_at", "_time"))
        or lower_name[:9] == "timestamp"
        or lower_name in ("date", "datetime", "modified")
    )
    return (
        "timestamp"
        if file_format == "json" and has_timestamp_name and all(map(parse_time, values))
        else "string"
    )


def _diff_schemas(
    table_schema: dict[str, str], file_schema: dict[str, str]
) -> list[tuple]:
    known_types = {
        name: dtype for name, dtype in file_schema.items() if dtype != "unknown"
    }
    changes_by_type = {
        "new": [
            (name, None, known_types.get(name, "string"))
            for name in file_schema
            if name not in table_schema
        ],
        "removed": [
            (name, dtype, None)
            for name, dtype in table_schema.items()
            if name not in file_schema
        ],
        "retyped": [
            (name, dtype, known_types[name])
            for name, dtype in table_schema.items()
            if known_types.get(name, dtype) != dtype
        ],
    }
    return [
        (name, change_type, position, old_type, new_type)
        for change_type, changes in changes_by_type.items()
        for position, (name, old_type, new_type) in enumerate(changes, 1)
    ]


def _is_schema_compatible(
    table_schema: dict[str, str], file_schema: dict[str, str]
) -> bool:
    names = {*table_schema, *file_schema}
    return len({name.lower() for name in names}) == len(names) and all(
        dtype in ("unknown", table_schema[name])
        or table_schema[name] == "string"
        or (dtype, table_schema[name]) == ("long", "double")
        for name, dtype in file_schema.items()
        if name in table_schema
    )


def _cast_cell(cell, dtype: str):
    converters = {
        "long": int,
        "double": float,
        "timestamp": parse_time,
        "boolean": lambda text: text.lower() == "true",
    }
    return None if cell is None else converters.get(dtype, str)(_text(cell))


def _text(value) -> str:
    return str(value) if isinstance(value, str) else _to_compact_json(value)


def _to_compact_json(value) -> str:
    if isinstance(value, JsonNumber):
        return str(value)
    if isinstance(value, list):
        return f"[{','.join(map(_to_compact_json, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_compact_json(key)}:{_to_compact_json(member)}"
                for key, member in value.items()
            )
            + "}"
        )
    return json.dumps(value, ensure_ascii=False)

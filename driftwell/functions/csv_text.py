"""Parse CSV stored in a string column, where each file has its own header.

Fields are comma-delimited and records end with LF or CRLF. A double-quoted field may contain commas,
line breaks and doubled quotes. `from_csv` is unsuitable because it requires a single schema for all rows and
silently repairs malformed quoting that should be reported.
"""

from driftwell.functions.syntax import literal

# Field values that are treated as null.
NULL_TOKENS = (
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
)

_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")(?:[^,\r\n]++|\r(?!\n))*+)'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"
_WELL_FORMED = rf"\A{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z"
_UNCLOSED_QUOTE = rf'\A(?:{_FIELD},)*+"(?:[^"]++|"")*+\z'


def strip_bom(text: str) -> str:
    return f"IF(startswith({text}, '\\uFEFF'), substr({text}, 2), {text})"


def is_well_formed(text: str) -> str:
    """Check that the CSV has no unclosed quotes and no field has trailing text after its closing quote."""
    return f"""(NOT contains({text}, '"') OR {text} RLIKE {literal(_WELL_FORMED)})"""


def ends_inside_quotes(line: str, starts_inside: bool) -> str:
    """Check whether a line ends inside a quoted field, given whether it starts inside one."""
    text = f"""('"' || {line})""" if starts_inside else line
    return f"""IF(contains({line}, '"'), {text} RLIKE {literal(_UNCLOSED_QUOTE)}, {starts_inside})"""


def records(text: str) -> str:
    """Split well-formed CSV into an array of record strings, skipping empty lines."""
    return f"""array_remove(IF(contains({text}, '"'),
        regexp_extract_all({text}, {literal(_RECORD)}, 1),
        split(replace({text}, '\\r\\n', '\\n'), '\\n')), '')"""


def split_fields(record: str) -> str:
    """Split a well-formed record into an array of unquoted field strings."""
    return f"""IF(contains({record}, '"'),
        transform(
            regexp_extract_all({record} || ',', {literal(f"({_FIELD}),")}, 1),
            field -> IF(startswith(field, '"'), replace(substr(field, 2, length(field) - 2), '""', '"'), field)),
        split({record}, ','))"""


def is_header(names: str) -> str:
    """Check whether the fields form a valid header, with no empty or duplicate names."""
    return f"(NOT array_contains({names}, '') AND size(array_distinct({names})) = size({names}))"


def value(field: str) -> str:
    """Return the field value, or null if it is in `NULL_TOKENS`."""
    max_token_length = max(len(token) for token in NULL_TOKENS)
    tokens = ", ".join(literal(token) for token in NULL_TOKENS)
    return f"IF(octet_length({field}) <= {max_token_length} AND array_contains(array({tokens}), {field}), NULL, {field})"

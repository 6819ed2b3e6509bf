"""Helpers for building SQL expression strings."""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text, such as a regular expression, as a SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def column_list(names: Iterable[str]) -> str:
    return ", ".join(quoted(name) for name in names)


def struct_of(names: Iterable[str]) -> str:
    """Combine columns into a struct. Structs compare field by field, with nulls first and null-safe equality."""
    return f"struct({column_list(names)})"


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` within `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"

"""Case folding that matches Spark's case-insensitive column name comparison.

Spark's resolver compares each character by uppercasing and then lowercasing it, so the micro sign equals the Greek mu.
Other code paths lowercase the whole name, which expands the dotted capital I to two characters. Two names fold to the
same value here if either comparison treats them as equal.
"""

from driftwell.functions.syntax import literal

_DOTTED_I = "i\u0307"


def fold_case(name: str) -> str:
    upper_chars = (char.upper() if len(char.upper()) == 1 else char for char in name)
    return "".join(char.lower() for char in upper_chars).replace(_DOTTED_I, "i")


def fold_case_expression(name: str) -> str:
    """Build the SQL equivalent of `fold_case`."""
    chars = f"regexp_extract_all({name}, '(?s).', 0)"
    lower_chars = f"transform({chars}, letter -> lower(IF(length(upper(letter)) = 1, upper(letter), letter)))"
    non_ascii_expr = (
        f"replace(array_join({lower_chars}, ''), {literal(_DOTTED_I)}, 'i')"
    )
    return f"IF(octet_length({name}) = length({name}), lower({name}), {non_ascii_expr})"

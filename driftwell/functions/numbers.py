"""Safe numeric casts that return null for invalid values instead of failing the job."""

from driftwell.functions.syntax import literal

# An optional sign, digits with an optional decimal point, and an optional exponent.
_NUMBER_TEXT = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def is_number(text: str) -> str:
    """Check whether a string is numeric. Stricter than a cast, which also accepts `7d`, `NaN` and `inf`."""
    return f"({text} RLIKE {literal(_NUMBER_TEXT)})"


def is_long(number_text: str) -> str:
    """Check whether a valid numeric string is an integer literal that fits in 64 bits."""
    is_float_literal = " OR ".join(
        f"contains({number_text}, '{char}')" for char in ".eE"
    )
    return (
        f"IF({is_float_literal}, false, try_cast({number_text} AS bigint) IS NOT NULL)"
    )


def finite_or_null(number: str) -> str:
    """Return the number, or null if it is NaN or infinite."""
    return f"IF(abs({number}) < double('infinity'), {number}, NULL)"


def to_double(number: str) -> str:
    """Cast a number or valid numeric string to the nearest double, or null if the result is not finite."""
    value = f"cast({number} AS double)"
    # Infinity minus itself is NaN. Avoiding a conditional lets Spark evaluate the cast only once.
    return f"nanvl({value} - ({value} - {value}), NULL)"


def to_long(number: str) -> str:
    """Cast a number or valid numeric string to a long, rounding half away from zero. Returns null on overflow.

    Rounding uses a decimal to avoid precision loss. The magnitude is checked first, because casting
    `1e-999999999` to decimal would expand every digit.
    """
    magnitude = f"abs(cast({number} AS double))"
    return f"""CASE WHEN {magnitude} < 0.1 THEN 0L
        WHEN {magnitude} < 1e19 THEN try_cast(try_cast({number} AS decimal(20, 0)) AS bigint) END"""


def parse_double(text: str) -> str:
    """Parse a string as a finite double. Returns null for invalid input."""
    return f"IF({is_number(text)}, {to_double(text)}, NULL)"


def parse_long(text: str) -> str:
    """Parse a string as a long, rounding half away from zero. Returns null for invalid input."""
    return f"IF({is_number(text)}, {to_long(text)}, NULL)"


def floor_double(number: str) -> str:
    """Round down and return a double. The built-in `floor` is limited to the 64-bit integer range."""
    return f"IF(abs({number}) < 1e18, cast(floor({number}) AS double), {number})"


def format_decimal(number: str) -> str:
    """Format a double in its shortest form with at least one decimal place and no exponent, e.g. 51.0 or 0.0001."""
    return f"""CASE WHEN {number} = 0 THEN '0.0'
        WHEN abs({number}) >= 1e-3 AND abs({number}) < 1e7 THEN cast({number} AS string)
        ELSE format_number({number}, '0.0' || repeat('#', 339)) END"""


def format_with_unit(number: str, unit: str) -> str:
    """Format a number for display with one decimal place and a unit suffix."""
    return f"IF({number} IS NULL, NULL, format_string('%.1f %s', {number}, {literal(unit)}))"

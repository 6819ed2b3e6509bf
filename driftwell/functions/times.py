"""Timestamp helpers. All timestamps in this package are UTC, stored as `timestamp_ntz` with microsecond precision."""

from datetime import UTC, datetime, timedelta

from driftwell.functions.syntax import literal

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"

# Accepted format: yyyy-MM-dd, optionally followed by T or a space and HH:mm[:ss[.fraction]][Z|+HH:mm|-HH:mm].
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_TEXT = rf"\A *+(?!0000)\d\d\d\d-\d\d-\d\d(?:[T ]{_HOUR_MINUTE}(?::[0-5]\d(?:\.\d++)?)?(?:Z|[+-]{_HOUR_MINUTE})?)? *+\z"


def is_time(text: str) -> str:
    """Check whether `parse_time` can parse the string."""
    return f"({text} RLIKE {literal(_TIME_TEXT)} AND try_cast(left(ltrim({text}), 10) AS date) IS NOT NULL)"


def parse_time(text: str) -> str:
    """Parse a string as a UTC timestamp. Returns null for unsupported formats and invalid dates.

    A plain cast is not enough: it also accepts `2024` or `10:30`, and drops the UTC offset without applying it.
    """
    return f"coalesce({_parse_time_fast(text)}, {_parse_time_general(text)})"


def _parse_time_fast(text: str) -> str:
    """The feed's own spellings, 2024-03-01T05:00 and 2024-03-01T04:35:01.250000+00:00, without a pattern match.

    With the length and two separators in place, the cast accepts nothing but digits between them. The appended
    zeros make it refuse trailing blanks and zone names too.
    """

    def has_char_at(char: str, position: int) -> str:
        return f"substr(binary({text}), {position}, 1) = binary('{char}')"

    return f"""CASE WHEN {text} >= '1' AND {has_char_at("-", 5)} THEN try_cast(CASE
        WHEN octet_length({text}) = 16 AND {has_char_at(":", 14)} THEN {text} || ':00'
        WHEN octet_length({text}) = 32 AND {has_char_at(".", 20)} AND endswith({text}, '+00:00')
            THEN string(substr(binary({text}), 1, 26)) || '0000000'
        END AS timestamp_ntz) END"""


def _parse_time_general(text: str) -> str:
    has_offset = f"contains({text}, '+') OR substring_index({text}, '-', 3) != {text}"
    local_timestamp = (
        f"try_cast(left({text}, length(rtrim({text})) - 6) AS timestamp_ntz)"
    )
    return f"""CASE WHEN {text} RLIKE {literal(_TIME_TEXT)} THEN IF({has_offset},
        {local_timestamp} - try_cast(substr(rtrim({text}), -6) AS interval hour to minute),
        try_cast(substring_index({text}, 'Z', 1) AS timestamp_ntz)) END"""


def micros_between(start: str, end: str) -> str:
    """Return the number of microseconds from `start` to `end`."""
    return f"(({end} - {start}) div {_MICROSECOND})"


def epoch_micros(timestamp: str) -> str:
    return micros_between(_EPOCH, timestamp)


def from_epoch_micros(micros: str) -> str:
    return f"({_EPOCH} + ({micros}) * {_MICROSECOND})"


def from_epoch_nanos(nanos: str) -> str:
    """Convert epoch nanoseconds to a timestamp, rounding down to the microsecond even for negative values."""
    return from_epoch_micros(_floor_div(nanos, 1000))


def epoch_millis(timestamp: str) -> str:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return _floor_div(epoch_micros(timestamp), 1000)


def epoch_hour(timestamp: str) -> str:
    """Convert a timestamp to hours since the Unix epoch, rounding down."""
    return f"(unix_date(cast({timestamp} AS date)) * 24L + hour({timestamp}))"


def from_epoch_hour(hour: str) -> str:
    return from_epoch_micros(f"({hour}) * {HOUR}L")


def floor_to_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour. Unlike `date_trunc`, this is independent of the session time zone."""
    return from_epoch_hour(epoch_hour(timestamp))


def to_utc_ntz(timestamp: str) -> str:
    """Convert a time-zone-aware timestamp to a UTC `timestamp_ntz`."""
    return from_epoch_micros(f"unix_micros({timestamp})")


def format_iso_timestamp(timestamp: str) -> str:
    """Format a timestamp as yyyy-MM-ddTHH:mm:ss.ffffff."""
    iso_seconds = (
        f"replace(substring_index(cast({timestamp} AS string), '.', 1), ' ', 'T')"
    )
    return f"concat({iso_seconds}, '.', lpad(cast(pmod({epoch_micros(timestamp)}, {SECOND}) AS string), 6, '0'))"


def _floor_div(dividend: str, divisor: int) -> str:
    return f"(({dividend}) div {divisor} - IF(({dividend}) % {divisor} < 0, 1, 0))"


def utc_clock(moment: datetime | None = None) -> datetime:
    """Convert `moment` (default: now) to a naive UTC datetime. Naive input is assumed to be UTC."""
    moment = moment or datetime.now(UTC)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def timestamp_literal(moment: datetime | None = None) -> str:
    """Format `moment` (default: now) as a SQL `TIMESTAMP_NTZ` literal."""
    return f"TIMESTAMP_NTZ '{utc_clock(moment).isoformat(' ')}'"


def timestamp_millis(moment: datetime | None = None) -> int:
    """Convert `moment` (default: now) to epoch milliseconds."""
    return (utc_clock(moment) - datetime(1970, 1, 1)) // timedelta(milliseconds=1)

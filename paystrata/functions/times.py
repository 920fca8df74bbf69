"""Event time helpers. Dates and hours are in UTC, and durations are integer microseconds."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from paystrata.functions.columns import ColumnOrName, column

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Regex components of an ISO 8601 date-time.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_MINUTES_PATTERN = rf"{_DATE_PATTERN}[T ]\d\d:\d\d"
_SECONDS_PATTERN = rf"{_MINUTES_PATTERN}:\d\d(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def parse_event_time(text: ColumnOrName) -> Column:
    """Parse an ISO date or date-time as a timestamp, defaulting to UTC; return null if invalid.

    A plain cast would use the session time zone and read ``10:15`` as that time today, so each
    accepted format is first normalized to include seconds and an offset.
    """
    text = F.trim(text)

    def matches_format(pattern: str) -> Column:
        return text.rlike(rf"^{pattern}\z")

    normalized = (
        F.when(matches_format(_SECONDS_PATTERN), F.concat(text, F.lit("Z")))
        .when(matches_format(_SECONDS_PATTERN + _OFFSET_PATTERN), text)
        .when(matches_format(_DATE_PATTERN), F.concat(text, F.lit("T00:00:00Z")))
        .when(matches_format(_MINUTES_PATTERN), F.concat(text, F.lit(":00Z")))
        .when(
            matches_format(_MINUTES_PATTERN + _OFFSET_PATTERN),
            F.regexp_replace(text, f"^{_MINUTES_PATTERN}", "$0:00"),
        )
    )
    return normalized.try_cast("timestamp")


def parse_utc_time(text: str) -> datetime:
    """Parse an ISO date or date-time parameter, assuming UTC unless it has an offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def is_before(timestamp: ColumnOrName, cutoff: str) -> Column:
    """Check whether a timestamp precedes ``cutoff``, as parsed by ``parse_utc_time``."""
    return column(timestamp) < F.lit(parse_utc_time(cutoff))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform integer division, rounding toward negative infinity."""
    value = column(value)
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def period_index(timestamp: ColumnOrName, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, from the Unix epoch."""
    return floor_div(F.unix_micros(timestamp), period_micros)


def period_start(period: ColumnOrName, period_micros: int) -> Column:
    """Return the start timestamp of a period numbered by ``period_index``."""
    return F.timestamp_micros(column(period) * period_micros)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(period_index(timestamp, HOUR), F.lit(24))


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday of the week containing a date."""
    return F.date_sub(date, F.weekday(date))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)

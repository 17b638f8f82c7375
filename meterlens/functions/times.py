"""Date and timestamp helpers. Readings are in UTC, and nothing here depends on the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_seconds,
    unix_seconds,
    when,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

# In a slot code DDDTT, DDD is the 1-based day number and TT is the number of half hours since midnight.
FIRST_CODED_DAY = datetime(2009, 1, 1, tzinfo=UTC)
SLOT_CODE_RANGE = (100, 99_999)
SLOT_SECONDS = 1800
N_CODED_DAYS = (
    SLOT_CODE_RANGE[1] // 100 + SLOT_CODE_RANGE[1] % 100 * SLOT_SECONDS // DAY_SECONDS
)

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def slot_to_timestamp(code: Column) -> Column:
    """Convert a slot code to a timestamp, or null if out of range. Slots 48 and above roll over to a later day."""
    seconds = (floor(code / 100) - 1) * DAY_SECONDS + code % 100 * SLOT_SECONDS
    return when(
        code.between(*SLOT_CODE_RANGE),
        timestamp_seconds(seconds + int(FIRST_CODED_DAY.timestamp())),
    )


def parse_time(text: Column) -> Column:
    """Parse a timestamp in strict `yyyy-MM-dd HH:mm:ss` format, returning null if invalid."""
    seconds = (text.try_cast("timestamp_ntz") - _unix_epoch()).cast("bigint")
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} \d\d:\d\d:\d\d\z"), timestamp_seconds(seconds)
    )


def format_time(ts: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`, the inverse of `parse_time`."""
    return timestamp_add("SECOND", unix_seconds(ts), _unix_epoch()).cast("string")


def parse_day(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` date with an optional ` 00:00:00` suffix, returning null if invalid."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN}(?: 00:00:00)?\z"),
        text.substr(1, 10).try_cast("date"),
    )


def day_from_parts(year: Column, month: Column, day: Column) -> Column:
    """Build a date from a four-digit year and a one- or two-digit month and day, returning null if invalid."""
    text = concat(year, lit("-"), month, lit("-"), day)
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"), text.try_cast("date"))


def periods_since_epoch(ts: Column, seconds: int) -> Column:
    """Return the number of whole periods of length `seconds` between the Unix epoch and `ts`."""
    return floor(unix_seconds(ts) / seconds)


def truncate_to_hour(ts: Column) -> Column:
    return timestamp_seconds(periods_since_epoch(ts, HOUR_SECONDS) * HOUR_SECONDS)


def hour_of_day(ts: Column) -> Column:
    return pmod(periods_since_epoch(ts, HOUR_SECONDS), 24).cast("int")


def truncate_to_date(ts: Column) -> Column:
    return date_from_unix_date(periods_since_epoch(ts, DAY_SECONDS).cast("int"))


def _unix_epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")

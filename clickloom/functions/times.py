"""Time expressions. All of them use UTC, regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# The format that nearly all producers use, and that Spark can cast directly.
_STRICT_ISO_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
)

# Any ISO-8601 calendar date with a time: separators, seconds, fraction and offset are optional.
_LENIENT_ISO_PATTERN = (
    r"^(?!0000)(\d{4})-?(\d\d)-?(\d\d)[T ](\d\d):?(\d\d)"
    r"(?::?(\d\d)(?:[.,](?<fraction>\d+))?)?(?<zone>Z|[+-]\d\d(?::?\d\d)?)?\z"
)


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for other input.

    A plain cast would also accept bare dates and years, and apply the session time zone.
    """
    expanded = F.regexp_replace(
        text, _LENIENT_ISO_PATTERN, "$1-$2-$3T$4:$5:$6.${fraction}0${zone}"
    )
    with_seconds = F.replace(expanded, F.lit(":."), F.lit(":00."))
    with_zone = F.regexp_replace(with_seconds, r"(\.\d+)\z", "$1Z")
    normalized = F.when(text.rlike(_STRICT_ISO_PATTERN), text).when(
        text.rlike(_LENIENT_ISO_PATTERN), with_zone
    )
    return normalized.try_cast("timestamp")


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of periods since the epoch, rounded down; negative before the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = F.lit(to_micros(period))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def period_start(index: Column, period: timedelta) -> Column:
    return F.timestamp_micros(index * to_micros(period))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))

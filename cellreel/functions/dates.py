"""UTC calendar fields that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
    year,
)

from cellreel.functions.numbers import parse_integer

SECONDS_PER_DAY = 86_400
# 2100-01-01 UTC. Larger values are epoch milliseconds or invalid.
LATEST_EPOCH_SECOND = 4_102_444_800


def parse_epoch_seconds(text: Column) -> Column:
    """Parse integer epoch seconds as a timestamp, or return null if invalid or out of range."""
    seconds = parse_integer(text)
    return timestamp_seconds(when(seconds.between(0, LATEST_EPOCH_SECOND), seconds))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC calendar year of a timestamp."""
    return year(utc_date(timestamp))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_week(timestamp: Column | str) -> Column:
    """Return the first day (Monday) of a timestamp's UTC week."""
    return trunc(utc_date(timestamp), "week")

"""Date and timestamp expressions in UTC, independent of the session time zone."""

from __future__ import annotations

import calendar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR

# The storable timestamp range in epoch seconds: about 262,000 years either side of year 0.
EARLIEST_SECONDS = -8334601228800
LATEST_SECONDS = 8210266876799

# Creation timestamps outside these years are fallback values or invalid data.
FIRST_PLAUSIBLE_YEAR = 1990
LAST_PLAUSIBLE_YEAR = 2099


def year_start(year: int) -> Column:
    return F.timestamp_seconds(F.lit(calendar.timegm((year, 1, 1, 0, 0, 0))))


def is_plausible_time(ts_col: str = "created_utc") -> Column:
    """Check whether the timestamp is within the plausible year range. Null input returns null."""
    return (F.col(ts_col) >= year_start(FIRST_PLAUSIBLE_YEAR)) & (
        F.col(ts_col) < year_start(LAST_PLAUSIBLE_YEAR + 1)
    )


def is_too_early(
    ts_col: str = "created_utc", year: int = FIRST_PLAUSIBLE_YEAR
) -> Column:
    """Check whether the timestamp is before the start of ``year``, e.g. the 1970 fallback value."""
    return F.col(ts_col) < year_start(year)


def to_plausible_seconds(ts_col: str = "created_utc") -> Column:
    """Convert the timestamp to epoch seconds, or null if it is outside the plausible range."""
    return F.when(is_plausible_time(ts_col), F.unix_seconds(ts_col))


def is_storable(epoch_seconds: Column) -> Column:
    """Check whether the epoch seconds are within the storable range. Null input returns false."""
    return epoch_seconds.isNotNull() & epoch_seconds.between(
        EARLIEST_SECONDS, LATEST_SECONDS
    )


def to_storable_timestamp(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if they are outside the storable range."""
    return F.when(is_storable(epoch_seconds), F.timestamp_seconds(epoch_seconds))


def utc_day(ts_col: str = "created_utc") -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts_col) / DAY).cast("int"))


def utc_month(ts_col: str = "created_utc") -> Column:
    """Truncate the timestamp to the first day of its month."""
    return F.trunc(utc_day(ts_col), "month")


def month_label(ts_col: str = "created_utc") -> Column:
    """Format the timestamp as ``YYYY-MM``, or null if it is outside the plausible range."""
    return F.when(
        is_plausible_time(ts_col),
        F.substring(utc_day(ts_col).cast("string"), 1, len("YYYY-MM")),
    )


def timestamps_to_seconds(df: DataFrame) -> DataFrame:
    """Convert every timestamp column to epoch seconds, which any client can represent regardless of the year."""
    return df.withColumns(
        {
            name: F.unix_seconds(name)
            for name, dtype in df.dtypes
            if dtype == "timestamp"
        }
    )

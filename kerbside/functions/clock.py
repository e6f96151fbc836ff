"""Date and time functions that are independent of the session time zone.

The warehouse stores local wall-clock times as if they were UTC. Spark's ``date_trunc``, ``to_date`` and
``hour`` would convert them to the session time zone, so these functions use epoch arithmetic instead. This
gives the same result in every session and avoids a time zone lookup per row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
SECONDS_PER_WEEK = 604_800


def find_timestamp_column(df: DataFrame) -> str | None:
    """Return the name of the first timestamp column, if any. It is used for file clustering and data skipping."""
    return next((name for name, sql_type in df.dtypes if sql_type == "timestamp"), None)


def hour_start(time: Column | str) -> Column:
    """Truncate the timestamp to the hour."""
    return F.timestamp_seconds(_epoch_hour(time) * SECONDS_PER_HOUR)


def hour_of_day(time: Column | str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.pmod(_epoch_hour(time), 24).cast("int")


def calendar_date(time: Column | str) -> Column:
    """Return the date part of the timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / SECONDS_PER_DAY).cast("int")
    )


def epoch_week(time: Column | str) -> Column:
    """Return the number of whole weeks since the Unix epoch."""
    return F.floor(F.unix_seconds(time) / SECONDS_PER_WEEK)


def month_start(time: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(calendar_date(time), "month")


def weekday_name(time: Column | str) -> Column:
    """Return the abbreviated weekday name, from 'Mon' to 'Sun'."""
    return F.dayname(calendar_date(time))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, truncated toward zero."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(MICROS_PER_SECOND)
    )


def _epoch_hour(time: Column | str) -> Column:
    return F.floor(F.unix_seconds(time) / SECONDS_PER_HOUR)

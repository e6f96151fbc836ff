"""Strict parsers for source fields. Malformed values become null instead of failing the job.

Spark's casts are too permissive for incoming data: they accept '1f', 'NaN', tabs, and dates without a day.
Each parser therefore validates the format first. All parsers take source field names as arguments.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted input formats.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
NUMBER_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
DATE_AND_TIME_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]\z"
)
DATE_AND_HOUR_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} (?:[01]?[0-9]|2[0-3])\z"
)


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, so that column names can contain spaces and dots."""
    return "`" + name.replace("`", "``") + "`"


def text_or_null(field: str) -> Column:
    """Return the field as an unmodified string, or null if it is empty."""
    return F.expr(f"nullif(CAST({quote_identifier(field)} AS string), '')")


def integer_from_text(field: str, sql_type: str = "int") -> Column:
    """Parse an optionally signed, space-padded integer. Decimals like '85.0' and ``sql_type`` overflows become null."""
    column = quote_identifier(field)
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{INTEGER_PATTERN}' THEN try_cast({column} AS {sql_type}) END"
    )


def is_numeric_string(field: str) -> Column:
    """Check whether the field is numeric, allowing a sign, decimal point, exponent and surrounding spaces."""
    return F.expr(f"{quote_identifier(field)} RLIKE r'{NUMBER_PATTERN}'")


def finite(field: str, sql_type: str = "double") -> Column:
    """Cast the field to float or double, returning null for NaN, infinity and overflow."""
    cast_expr = f"try_cast({quote_identifier(field)} AS {sql_type})"
    # Spark sorts NaN above infinity, so one comparison excludes both.
    return F.expr(
        f"CASE WHEN abs({cast_expr}) < {sql_type}('Infinity') THEN {cast_expr} END"
    )


def number_from_text(field: str, sql_type: str = "double") -> Column:
    """Parse a numeric string as a finite float or double."""
    return F.when(is_numeric_string(field), finite(field, sql_type))


def ntz_to_utc_timestamp(field: str) -> Column:
    """Interpret a timestamp without a time zone as UTC, regardless of the session time zone."""
    since_epoch = f"try_cast({quote_identifier(field)} AS timestamp_ntz) - timestamp_ntz'1970-01-01'"
    return F.expr(f"timestamp_micros(({since_epoch}) DIV INTERVAL '0.000001' SECOND)")


def timestamp_from_date_and_time(date: str, time: str) -> Column:
    """Parse a yyyy-MM-dd date and an HH:mm time into a UTC timestamp."""
    date = quote_identifier(date)
    time = quote_identifier(time)
    seconds = f"try_cast(left({time}, 2) AS int) * 3600 + try_cast(right({time}, 2) AS int) * 60"
    return _parse_timestamp(date, time, seconds, DATE_AND_TIME_PATTERN)


def timestamp_from_parts(year: str, month: str, day: str, hour: str) -> Column:
    """Parse a four-digit year and a one- or two-digit month, day and hour into a UTC timestamp."""
    date = f"concat({quote_identifier(year)}, '-', {quote_identifier(month)}, '-', {quote_identifier(day)})"
    return _parse_timestamp(
        date,
        quote_identifier(hour),
        f"try_cast({quote_identifier(hour)} AS int) * 3600",
        DATE_AND_HOUR_PATTERN,
    )


def _parse_timestamp(date: str, time: str, seconds_of_day: str, pattern: str) -> Column:
    midnight = f"unix_date(try_cast({date} AS date)) * 86400L"
    return F.expr(
        f"CASE WHEN concat({date}, ' ', {time}) RLIKE r'{pattern}' "
        f"THEN timestamp_seconds({midnight} + {seconds_of_day}) END"
    )

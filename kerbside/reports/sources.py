"""Profile the raw sources before cleaning, including fields that the warehouse does not store."""

from pyspark.sql import Column, DataFrame

from kerbside.functions import parsing
from kerbside.operators.numbering import add_row_index
from kerbside.operators.profiling import numeric_profile, value_counts
from kerbside.tables import AIR_QUALITY, WEATHER

TRIP_TIMES = ("tpep_pickup_datetime", "tpep_dropoff_datetime")

# CSV fields are untyped, so these lists define how to parse them. Unlisted fields remain strings.
WEATHER_TIME_PARTS = ("obs_year", "obs_month", "obs_day", "obs_hour")
WEATHER_DECIMALS = ("temp_c", "prcp", "snwd", "wspd", "pres")
WEATHER_INTEGERS = ("rhum", "wdir", "cldc", "coco")
AIR_TIME_PARTS = ("date_local", "time_local")
AIR_DECIMALS = ("sample_measurement", "mdl")

# Monitor metadata fields of an air-quality reading.
MONITOR_FIELDS = (
    "state_code",
    "county_code",
    "site_num",
    "parameter_code",
    "poc",
    "latitude",
    "longitude",
    "datum",
    "parameter_name",
    "units_of_measure",
    "uncertainty",
    "qualifier",
    "method_type",
    "method_code",
    "method_name",
    "state_name",
    "county_name",
)


def weather_time() -> Column:
    return parsing.timestamp_from_parts(*WEATHER_TIME_PARTS)


def air_time() -> Column:
    return parsing.timestamp_from_date_and_time(*AIR_TIME_PARTS)


def weather_values(raw_weather: DataFrame) -> DataFrame:
    """Select all fields except the timestamp parts, parsing each to its target type."""
    parsers = {
        **dict.fromkeys(WEATHER_DECIMALS, parsing.number_from_text),
        **dict.fromkeys(WEATHER_INTEGERS, parsing.integer_from_text),
    }
    columns = [name for name in raw_weather.columns if name not in WEATHER_TIME_PARTS]
    return raw_weather.select(
        *(parsers.get(name, parsing.text_or_null)(name).alias(name) for name in columns)
    )


def air_values(raw_air: DataFrame) -> DataFrame:
    """Select the measurement fields, parsed as doubles."""
    return raw_air.select(
        *(parsing.number_from_text(name).alias(name) for name in AIR_DECIMALS)
    )


def profile_decimals(raw_df: DataFrame, table_name: str) -> DataFrame:
    """Compute count, mean, standard deviation and range for each double column, ignoring non-finite values."""
    typed_df = _cast_source_fields(raw_df, table_name)
    columns = [name for name, sql_type in typed_df.dtypes if sql_type == "double"]
    return numeric_profile(
        typed_df.select(*(parsing.finite(name).alias(name) for name in columns))
    )


def profile_categories(raw_df: DataFrame, table_name: str) -> DataFrame:
    """Compute value counts for each integer and string column, treating empty strings as null."""
    typed_df = _cast_source_fields(raw_df, table_name)
    columns = [
        name
        for name, sql_type in typed_df.dtypes
        if sql_type in ("int", "bigint", "string")
    ]
    return value_counts(
        typed_df.select(*(parsing.text_or_null(name).alias(name) for name in columns))
    )


def index_monitors(raw_air: DataFrame) -> DataFrame:
    """Return distinct monitor metadata rows with a zero-based ``idx`` column."""
    return add_row_index(
        raw_air.select(
            *(parsing.text_or_null(name).alias(name) for name in MONITOR_FIELDS)
        ).distinct()
    )


def _cast_source_fields(raw_df: DataFrame, table_name: str) -> DataFrame:
    if table_name == WEATHER:
        return weather_values(raw_df)
    if table_name == AIR_QUALITY:
        return raw_df.withColumns(
            {name: parsing.number_from_text(name) for name in AIR_DECIMALS}
        )
    return raw_df

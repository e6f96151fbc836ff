"""Profiling and sampling of the raw sources, and synthetic update batches generated from the profiles."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.parsing import ntz_to_utc_timestamp
from kerbside.jobs import batches
from kerbside.operators import profiling
from kerbside.operators.reshape import union_with_label, union_all
from kerbside.operators.sampling import sample_file_rows
from kerbside.plans.archive import SOURCES, Archive
from kerbside.reports import sources
from kerbside.session import materialize
from kerbside.sources.files import read_csv, read_source
from kerbside.tables import AIR_QUALITY, TRIPS, WEATHER


def profile_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation and range of each decimal column in the raw sources."""
    archive = Archive(spark, data_dir)
    tables = (TRIPS, WEATHER, AIR_QUALITY)
    return _union_source_profiles(
        {table: sources.profile_decimals(archive.raw(table), table) for table in tables}
    )


def profile_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each integer and string column in the raw trip and weather data."""
    archive = Archive(spark, data_dir)
    return _union_source_profiles(
        {
            table: sources.profile_categories(archive.raw(table), table)
            for table in (TRIPS, WEATHER)
        }
    )


def profile_time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw source's time range and latest date, which determines where its next batch starts."""
    archive = Archive(spark, data_dir)
    trip_times = archive.raw(TRIPS).select(
        *(ntz_to_utc_timestamp(name).alias(name) for name in sources.TRIP_TIMES)
    )
    return _union_source_profiles(
        {
            TRIPS: union_all(
                profiling.time_coverage(trip_times, name) for name in sources.TRIP_TIMES
            ),
            WEATHER: profiling.time_coverage(archive.converted(WEATHER), "datetime"),
            AIR_QUALITY: profiling.time_coverage(
                archive.converted(AIR_QUALITY), "datetime"
            ),
        }
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw trip and air quality column to identify categorical candidates."""
    archive = Archive(spark, data_dir)
    return _union_source_profiles(
        {
            table: profiling.distinct_estimates(archive.raw(table))
            for table in (TRIPS, AIR_QUALITY)
        }
    )


def infer_weather_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each weather CSV column and count the values that cannot be parsed as numbers."""
    return profiling.infer_column_types(
        read_source(spark, Archive(spark, data_dir).deliver(WEATHER))
    )


def describe_inferred_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather CSV column's inferred type and summary statistics, without a configured schema."""
    spec = Archive(spark, data_dir).deliver(WEATHER)
    return profiling.describe_columns(
        read_csv(spark, spec.source, line_breaks=spec.line_breaks)
    )


def index_air_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive indices to the distinct monitor descriptions in the air quality readings."""
    return sources.index_monitors(Archive(spark, data_dir).raw(AIR_QUALITY))


def sample_trips(
    spark: SparkSession, data_dir: str, fraction: float = 0.02
) -> DataFrame:
    """Return a reproducible random sample of the raw trips."""
    return sample_file_rows(Archive(spark, data_dir).raw(TRIPS), fraction)


def synthesize_trip_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an update batch of synthetic new trips and duplicates, and return its rows labelled by origin."""
    archive = Archive(spark, data_dir)
    batch = materialize(batches.trip_batch(archive.raw(TRIPS)))
    batches.replace_update_folder(
        archive.new_warehouse(), archive.update_specs[TRIPS], batch
    )
    return batch


def synthesize_weather_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back a CSV batch that extends the hourly weather series and adds a humidity column."""
    archive = Archive(spark, data_dir)
    return _round_trip_csv(
        archive, WEATHER, batches.weather_batch(archive.raw(WEATHER))
    )


def synthesize_air_quality_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back a CSV batch that extends existing monitors' hourly readings and adds an AQI column."""
    archive = Archive(spark, data_dir)
    return _round_trip_csv(
        archive, AIR_QUALITY, batches.air_quality_batch(archive.raw(AIR_QUALITY))
    )


def _round_trip_csv(archive: Archive, table: str, batch: DataFrame) -> DataFrame:
    spec = batches.replace_update_folder(
        archive.new_warehouse(), archive.update_specs[table], batch
    )
    return read_csv(archive.spark, spec.source, batch.schema, spec.line_breaks)


def _union_source_profiles(profiles: dict[str, DataFrame]) -> DataFrame:
    return union_with_label(
        "table_name", {SOURCES[table]: df for table, df in profiles.items()}
    )

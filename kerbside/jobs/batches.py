"""Generate synthetic update batches modelled on the sources, to test incremental loads and schema evolution."""

import dataclasses
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.config import TableSpec
from kerbside.functions import clock, draws, parsing
from kerbside.functions.draws import DEFAULT_SEED
from kerbside.operators.broadcast import broadcast_if_small
from kerbside.operators.sampling import sample_file_rows
from kerbside.operators.synthesis import (
    ROW_NO,
    generate_synthetic_rows,
    profile_table,
    join_random_row,
)
from kerbside.reports import sources
from kerbside.session import run_concurrently
from kerbside.sources.files import export_files, read_raw_source
from kerbside.sources.storage import VersionedFolder
from kerbside.sources.warehouse import Warehouse
from kerbside.tables import AIR_QUALITY, TRIPS, WEATHER

SOURCE_ROWS_PER_NEW_ROW = 10
DUPLICATE_FRACTION = 0.02
HUMIDITY_RANGE = (20, 100)
AQI_LEVELS = 500
LOCAL_HOURS_BEHIND_GMT = 6


def trip_batch(raw_trips: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate synthetic trips (10% of the source row count) plus duplicates (a 2% sample of the source).

    The ``origin`` column distinguishes the two. Every synthetic trip has the source's mean trip duration.
    """
    pickup, dropoff = sources.TRIP_TIMES
    duration = F.unix_micros(parsing.ntz_to_utc_timestamp(dropoff)) - F.unix_micros(
        parsing.ntz_to_utc_timestamp(pickup)
    )
    spark = raw_trips.sparkSession
    stats_df = raw_trips.agg(
        F.count("*"), F.round(F.avg(duration) / clock.MICROS_PER_SECOND)
    )
    (row_count, mean_seconds), profile = run_concurrently(
        spark, stats_df.first, lambda: profile_table(raw_trips.drop(dropoff))
    )

    synthetic_df = generate_synthetic_rows(
        spark, profile, row_count // SOURCE_ROWS_PER_NEW_ROW, seed
    )
    new_trips = synthetic_df.withColumn(
        dropoff, F.timestamp_add("SECOND", F.lit(mean_seconds).cast("bigint"), pickup)
    )
    duplicate_trips = sample_file_rows(raw_trips, DUPLICATE_FRACTION, seed)
    return new_trips.select(
        *raw_trips.columns, F.lit("new").alias("origin")
    ).unionByName(duplicate_trips.withColumn("origin", F.lit("copied")))


def weather_batch(raw_weather: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate one synthetic hourly weather record per source row, starting on the source's latest date.

    The batch sets snow depth to zero and adds a ``humidity`` column.
    """
    spark = raw_weather.sparkSession
    (row_count, max_date), profile = run_concurrently(
        spark,
        lambda: _get_row_count_and_max_date(raw_weather, sources.weather_time()),
        lambda: profile_table(sources.weather_values(raw_weather).drop("snwd")),
    )
    day, hour = _day_and_hour(max_date, F.col(ROW_NO))
    time_parts = zip(
        sources.WEATHER_TIME_PARTS,
        (F.year(day), F.month(day), F.day(day), hour),
        strict=True,
    )
    return (
        generate_synthetic_rows(spark, profile, row_count, seed)
        .withColumns(
            {
                **dict(time_parts),
                "snwd": F.lit(0.0),
                "humidity": draws.clamp(F.col("rhum"), *HUMIDITY_RANGE),
            }
        )
        .select(*raw_weather.columns, "humidity")
    )


def air_quality_batch(raw_air: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate synthetic hourly readings (10% of the source row count), starting on the source's latest date.

    The batch adds an ``aqi`` column. Each reading uses an existing monitor to keep the monitor's attributes
    consistent with each other.
    """
    spark = raw_air.sparkSession
    (row_count, max_date), profile, monitors = run_concurrently(
        spark,
        lambda: _get_row_count_and_max_date(raw_air, sources.air_time()),
        lambda: profile_table(sources.air_values(raw_air)),
        lambda: broadcast_if_small(sources.index_monitors(raw_air)),
    )
    readings = generate_synthetic_rows(
        spark, profile, row_count // SOURCE_ROWS_PER_NEW_ROW, seed
    )
    gmt_day, gmt_hour = _day_and_hour(max_date, F.col(ROW_NO))
    local_day, local_hour = _day_and_hour(
        max_date, F.col(ROW_NO) - LOCAL_HOURS_BEHIND_GMT
    )
    return (
        join_random_row(readings, monitors, monitors.count(), "monitor", seed)
        .withColumns(
            {
                "date_gmt": gmt_day,
                "time_gmt": F.format_string("%02d:00", gmt_hour),
                "date_local": local_day,
                "time_local": F.format_string("%02d:00", local_hour),
                "date_of_last_change": F.current_date(),
                "aqi": draws.uniform_index(AQI_LEVELS, seed, "aqi", ROW_NO).cast("int"),
            }
        )
        .select(*raw_air.columns, "aqi")
    )


def write_synthetic_batch(
    warehouse: Warehouse,
    source_spec: TableSpec,
    update_spec: TableSpec,
    seed: int = DEFAULT_SEED,
) -> str:
    """Profile a source, overwrite its table's synthetic update folder with a new batch, and return the batch path."""
    generate_batch = {
        TRIPS: trip_batch,
        WEATHER: weather_batch,
        AIR_QUALITY: air_quality_batch,
    }[source_spec.name]
    return replace_update_folder(
        warehouse,
        update_spec,
        generate_batch(read_raw_source(warehouse.spark, source_spec), seed),
    ).source


def replace_update_folder(
    warehouse: Warehouse, spec: TableSpec, batch_df: DataFrame
) -> TableSpec:
    """Overwrite the table's synthetic update folder with ``batch_df`` and return the update spec that reads it.

    The folder is inside the warehouse, so synthetic data can never overwrite real source files.
    """
    _update_folder(warehouse, spec).replace(
        lambda folder: export_files(batch_df.drop("origin"), folder, spec.format)
    )
    return get_synthetic_batch_spec(warehouse, spec)


def get_synthetic_batch_spec(warehouse: Warehouse, spec: TableSpec) -> TableSpec:
    """Return a copy of the update spec that points to the table's latest synthetic batch."""
    return dataclasses.replace(
        spec, source=_update_folder(warehouse, spec).path(), line_breaks=True
    )


def _update_folder(warehouse: Warehouse, spec: TableSpec) -> VersionedFolder:
    return warehouse.folder(f"{spec.name}_updates")


def _get_row_count_and_max_date(
    raw_df: DataFrame, time: Column
) -> tuple[int, date | None]:
    """Return the row count and latest date, or ``(0, None)`` if there is no valid timestamp to start a batch from."""
    row_count, max_date = raw_df.agg(
        F.count("*"), clock.calendar_date(F.max(time))
    ).first()
    return (row_count if max_date else 0), max_date


def _day_and_hour(
    start_date: date | None, hour_offset: Column
) -> tuple[Column, Column]:
    day = F.date_add(
        F.lit(start_date).cast("date"), F.floor(hour_offset / 24).cast("int")
    )
    return day, F.pmod(hour_offset, 24).cast("int")

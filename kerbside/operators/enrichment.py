"""Enrich trips with zones, air quality readings and weather.

Every lookup is unique on its join key and is left-joined by default, so no trip is dropped or duplicated.
The functions also accept trips pre-aggregated by location or hour; reports aggregate first so that far
fewer rows are joined.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kerbside.functions.clock import hour_start
from kerbside.operators.broadcast import MAX_BROADCAST_BYTES, broadcast_if_small
from kerbside.operators.readings import first_reading_per_hour
from kerbside.session import map_concurrently


@dataclass(frozen=True)
class BaseTables:
    """The four cleaned base tables."""

    trips: DataFrame
    zones: DataFrame
    weather: DataFrame
    air: DataFrame


@dataclass(frozen=True)
class Lookups:
    """Lookup tables for trip enrichment: zones, plus one weather row and one air quality reading per hour."""

    zones: DataFrame
    weather: DataFrame
    hourly_air: DataFrame


def prepare_lookups(
    zones: DataFrame,
    weather: DataFrame,
    air: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> Lookups:
    """Materialize the lookups and broadcast those that fit. They scale with zones and hours, not trips or monitors."""
    lookup_dfs = [zones, weather, first_reading_per_hour(air).drop("reading_time")]
    return Lookups(
        *map_concurrently(
            zones.sparkSession,
            lambda df: broadcast_if_small(df, max_broadcast_bytes),
            lookup_dfs,
        )
    )


def enrich(trips: DataFrame, lookups: Lookups) -> DataFrame:
    """Join trips to all lookups. New weather or air quality columns are included automatically."""
    enriched_df = with_zones(trips, lookups.zones, ends=("pu", "do")).withColumn(
        "hour_start", hour_start("pu_datetime")
    )
    enriched_df = with_weather(
        with_air(enriched_df, lookups.hourly_air), lookups.weather
    )
    return enriched_df.drop("pu_location_id", "do_location_id", "hour_start")


def enrich_with_county_air(
    trips: DataFrame, zones: DataFrame, air: DataFrame
) -> DataFrame:
    """Add the earliest air quality reading for each trip's pickup county and hour, including its timestamp."""
    # Readings are nationwide, but only counties with taxi zones can match.
    local_air = air.join(zones, "county", "left_semi")
    readings = broadcast_if_small(first_reading_per_hour(local_air, per=["county"]))
    trips_with_zones = with_zones(trips, zones).withColumn(
        "hour_start", hour_start("pu_datetime")
    )
    return with_air(trips_with_zones, readings).drop("hour_start")


def with_zones(
    trips: DataFrame, zones: DataFrame, ends: Sequence[str] = ("pu",)
) -> DataFrame:
    """Add ``<prefix>_zone`` and ``<prefix>_county`` for each of ``ends``: pickup (``pu``) or dropoff (``do``)."""
    for prefix in ends:
        lookup_df = zones.selectExpr(
            f"location_id AS {prefix}_location_id",
            f"zone AS {prefix}_zone",
            f"county AS {prefix}_county",
        )
        trips = _join_lookup(trips, lookup_df, [f"{prefix}_location_id"])
    return trips


def with_weather(trips: DataFrame, weather: DataFrame, how: str = "left") -> DataFrame:
    """Join weather on ``hour_start``. Use ``how="inner"`` to drop hours without an observation."""
    return _join_lookup(
        trips, weather.withColumnRenamed("datetime", "hour_start"), ["hour_start"], how
    )


def with_air(trips: DataFrame, hourly_air: DataFrame) -> DataFrame:
    """Left-join hourly air quality readings on ``hour_start`` and pickup county."""
    return _join_lookup(
        trips,
        hourly_air.withColumnRenamed("county", "pu_county"),
        ["hour_start", "pu_county"],
    )


def _join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str = "left"
) -> DataFrame:
    lookup_columns = [name for name in lookup_df.columns if name not in join_keys]
    return df.join(lookup_df, join_keys, how).selectExpr(*df.columns, *lookup_columns)

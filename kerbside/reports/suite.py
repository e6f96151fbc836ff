"""The six standard demand queries, run against the base tables or the wide table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from kerbside.functions.weather import CLASS_INPUTS
from kerbside.operators.broadcast import with_join_hint
from kerbside.operators.enrichment import (
    BaseTables,
    Lookups,
    with_air,
    with_weather,
    with_zones,
)
from kerbside.operators.readings import last_reading_per_hour
from kerbside.operators.reshape import union_with_label
from kerbside.reports import demand
from kerbside.reports.trips import county_hours, hourly_totals, zone_month_trips
from kerbside.session import materialize

JOIN_QUERIES = (
    "zone_month_trips",
    "wet_dry_trips",
    "trips_per_last_air_reading",
    "weather_demand_observed_hours",
)
NO_JOIN_QUERIES = ("weekday_hour_trips", "month_trips")
QUERY_NAMES = JOIN_QUERIES + NO_JOIN_QUERIES


def trips_per_last_air_reading(hours: DataFrame, air: DataFrame) -> DataFrame:
    """Count trips per air-quality measurement, using each hour's last reading nationwide."""
    return demand.trips_per_measurement(with_air(hours, last_reading_per_hour(air)))


def weather_demand_observed_hours(hours: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute trips per active hour by county and weather class, excluding hours with no weather observation."""
    return demand.weather_demand_ranking(with_weather(hours, weather, how="inner"))


def answer(
    base: BaseTables, query_name: str, join_strategy: str | None = None
) -> DataFrame:
    """Build one query from ``QUERY_NAMES``, joining lookups by 'broadcast', 'shuffle' or Spark's default strategy."""
    return build_queries(base, join_strategy)[query_name]


def build_queries(
    base: BaseTables, join_strategy: str | None = None
) -> dict[str, DataFrame]:
    """Return the queries keyed by name, each with its own scan of only the data it needs."""
    lookups = _build_lookups(base, join_strategy)
    return _build_reports(
        base.trips,
        lookups,
        hourly_totals(base.trips),
        county_hours(base.trips, lookups.zones),
    )


def build_combined_query(base: BaseTables) -> DataFrame:
    """Union the results of all six queries, labelled by ``query_name``. Five share a single scan of the trips."""
    hours = materialize(county_hours(base.trips, base.zones))
    return _union_results(
        _build_reports(base.trips, _build_lookups(base), hours, hours)
    )


def answer_from_wide_table(wide: DataFrame) -> DataFrame:
    """Like ``build_combined_query``, but uses each hour's first air reading and includes hours without weather data."""
    hours = materialize(hourly_totals(wide, "pu_county", "measurement", *CLASS_INPUTS))
    return _union_results(
        {
            "zone_month_trips": zone_month_trips(wide),
            "wet_dry_trips": demand.wet_dry_trips(hours),
            "trips_per_air_reading": demand.trips_per_known_measurement(hours),
            "weather_impact_demand": demand.weather_impact_demand(hours),
            "weekday_hour_trips": demand.weekday_hour_trips(hours),
            "month_trips": demand.month_trips(hours),
        }
    )


def _build_lookups(base: BaseTables, join_strategy: str | None = None) -> Lookups:
    lookup_dfs = (base.zones, base.weather, last_reading_per_hour(base.air))
    return Lookups(*(with_join_hint(df, join_strategy) for df in lookup_dfs))


def _build_reports(
    trips: DataFrame, lookups: Lookups, hours: DataFrame, per_county: DataFrame
) -> dict[str, DataFrame]:
    return {
        "zone_month_trips": zone_month_trips(with_zones(trips, lookups.zones)),
        "wet_dry_trips": demand.wet_dry_trips(with_weather(hours, lookups.weather)),
        "trips_per_last_air_reading": demand.trips_per_measurement(
            with_air(per_county, lookups.hourly_air)
        ),
        "weather_demand_observed_hours": weather_demand_observed_hours(
            per_county, lookups.weather
        ),
        "weekday_hour_trips": demand.weekday_hour_trips(hours),
        "month_trips": demand.month_trips(hours),
    }


def _union_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union results, null-filling missing columns. Rename the string ``month`` to avoid a clash with the numeric one."""
    month_trips_df = results["month_trips"].withColumnRenamed("month", "month_name")
    return union_with_label("query_name", {**results, "month_trips": month_trips_df})

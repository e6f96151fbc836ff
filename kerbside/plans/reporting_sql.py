"""DuckDB reference queries for the reporting plans."""

from kerbside.plans.archive_sql import (
    WEATHER_CLASS,
    per_hour_rounded,
    union_all_sql,
    with_stage_ctes,
)
from kerbside.plans.publishing_sql import WEATHER_IMPACT_DEMAND_SQL

_WITH_WEATHER = "JOIN clean_weather ON datetime = date_trunc('hour', pu_datetime)"
_COUNT_AND_DISTANCE = "count(*) AS cnt, avg(trip_distance) AS avg_trip_distance"

_QUESTIONS = {
    "zone_month_trips": """
        SELECT pu_zone, CAST(month(pu_datetime) AS INTEGER) AS month, count(*) AS row_count
        FROM located_trips GROUP BY ALL""",
    "wet_dry_trips": f"""
        SELECT if(prcp > 0, 'greater_than_0', 'zero_or_null') AS column_group, {_COUNT_AND_DISTANCE}
        FROM clean_trips LEFT {_WITH_WEATHER} GROUP BY ALL""",
    "trips_per_last_air_reading": """
        SELECT measurement, count(pu_county) AS trips
        FROM located_trips
        LEFT JOIN (SELECT DISTINCT ON (date_trunc('hour', datetime)) * FROM clean_air ORDER BY datetime DESC, county)
               ON date_trunc('hour', datetime) = date_trunc('hour', pu_datetime) AND county = pu_county
        GROUP BY ALL""",
    "weather_demand_observed_hours": f"""
        SELECT pu_county AS county, {WEATHER_CLASS} AS weather_cond, count(DISTINCT datetime) AS weather_hours,
               {per_hour_rounded("count(*)", "count(DISTINCT datetime)")} AS trips_per_hour
        FROM located_trips {_WITH_WEATHER} WHERE pu_county IS NOT NULL GROUP BY ALL""",
    "weekday_hour_trips": """
        SELECT strftime(pu_datetime, '%a') AS day, CAST(hour(pu_datetime) AS INTEGER) AS hour, count(*) AS trips
        FROM clean_trips GROUP BY ALL""",
    "month_trips": "SELECT strftime(pu_datetime, '%b') AS month_name, count(*) AS trips FROM clean_trips GROUP BY ALL",
}

ZONE_MONTH_TRIPS_SQL = with_stage_ctes(_QUESTIONS["zone_month_trips"])
WET_DRY_TRIPS_SQL = with_stage_ctes(_QUESTIONS["wet_dry_trips"])
TRIPS_PER_LAST_AIR_READING_SQL = with_stage_ctes(
    _QUESTIONS["trips_per_last_air_reading"]
)
WEATHER_DEMAND_OBSERVED_HOURS_SQL = with_stage_ctes(
    _QUESTIONS["weather_demand_observed_hours"]
)
WEEKDAY_HOUR_TRIPS_SQL = with_stage_ctes(_QUESTIONS["weekday_hour_trips"])
MONTH_TRIPS_SQL = with_stage_ctes(
    f"SELECT month_name AS month, trips FROM ({_QUESTIONS['month_trips']})"
)

DEMAND_QUERY_SUITE_SQL = with_stage_ctes(
    union_all_sql(
        f"SELECT '{name}' AS query_name, * FROM ({query})"
        for name, query in _QUESTIONS.items()
    )
)

ONE_ZONE_MONTHLY_TRIPS_SQL = with_stage_ctes(
    f"FROM ({_QUESTIONS['zone_month_trips']}) WHERE pu_zone = 'Tessomere Park'"
)

TRIPS_PER_COUNTY_SQL = with_stage_ctes(
    """
    SELECT pu_county AS county, count(*) AS row_count FROM located_trips WHERE pu_county IS NOT NULL GROUP BY ALL"""
)

MEAN_FARE_PER_COUNTY_SQL = with_stage_ctes("""
    SELECT pu_county AS county, avg(fare_amount) AS avg_fare_amount
    FROM located_trips WHERE pu_county IS NOT NULL GROUP BY ALL""")

MEAN_TRIP_SECONDS_PER_DAY_SQL = with_stage_ctes("""
    SELECT CAST(pu_datetime AS DATE) AS trip_date, avg(date_sub('second', pu_datetime, do_datetime)) AS avg_trip_seconds
    FROM clean_trips WHERE do_datetime IS NOT NULL GROUP BY ALL""")

PRECIPITATION_RANGE_SQL = with_stage_ctes(
    f"SELECT max(prcp) AS max_prcp, min(prcp) AS min_prcp FROM clean_trips {_WITH_WEATHER}"
)

PRECIPITATION_BUCKETS_SQL = with_stage_ctes(f"""
    SELECT if(prcp >= 2 ** 63, 9223372036854775807, try_cast(floor(prcp) AS BIGINT)) AS prcp_interval,
           {_COUNT_AND_DISTANCE}
    FROM clean_trips LEFT {_WITH_WEATHER} GROUP BY ALL""")

TRIPS_PER_AIR_READING_SQL = with_stage_ctes(
    "SELECT measurement, count(*) AS trips FROM wide_trips WHERE measurement IS NOT NULL GROUP BY ALL"
)

WIDE_TABLE_QUERY_SUITE_SQL = union_all_sql(
    f"SELECT '{name}' AS query_name, * FROM ({query})"
    for name, query in {
        "zone_month_trips": ZONE_MONTH_TRIPS_SQL,
        "wet_dry_trips": WET_DRY_TRIPS_SQL,
        "trips_per_air_reading": TRIPS_PER_AIR_READING_SQL,
        "weather_impact_demand": WEATHER_IMPACT_DEMAND_SQL,
        "weekday_hour_trips": WEEKDAY_HOUR_TRIPS_SQL,
        "month_trips": with_stage_ctes(_QUESTIONS["month_trips"]),
    }.items()
)

ZONE_FLOW_RANK_SQL = with_stage_ctes(
    """
    WITH RECURSIVE
    places AS (SELECT pu_location_id AS location_id FROM clean_trips UNION SELECT do_location_id FROM clean_trips),
    moves AS (
        SELECT pu_location_id AS origin, do_location_id AS destination,
               count(*) / sum(count(*)) OVER (PARTITION BY pu_location_id) AS share
        FROM clean_trips GROUP BY pu_location_id, do_location_id),
    scores(step, location_id, score) AS (
        SELECT 0, location_id, 1 / count(*) OVER () FROM places
        UNION ALL
        SELECT s.step + 1, s.location_id,
               0.85 * coalesce(r.received, 0)
               + (0.15 + 0.85 * sum(if(s.location_id IN (SELECT origin FROM moves), 0, s.score)) OVER ())
                 / count(*) OVER ()
        FROM scores s
        LEFT JOIN (SELECT destination, sum(score * share) AS received
                   FROM scores JOIN moves ON origin = location_id GROUP BY destination) r
               ON r.destination = s.location_id
        WHERE s.step < 20)
    SELECT location_id, zone, county, score FROM scores LEFT JOIN clean_zones USING (location_id) WHERE step = 20"""
)

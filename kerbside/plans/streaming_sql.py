"""DuckDB reference queries for the streaming plans."""

from kerbside.plans.archive_sql import (
    AIR_RULES,
    TRIP_RULES,
    any_rule_violated,
    wide_table_sql,
    with_stage_ctes,
)

STREAM_TRIP_UPDATES_SQL = with_stage_ctes(
    "FROM clean_trips UNION ALL SELECT DISTINCT * FROM inserted_trips"
)

STREAM_ENRICH_TRIPS_SQL = with_stage_ctes(
    wide_table_sql(
        f"(FROM typed_trips WHERE NOT {any_rule_violated(TRIP_RULES)})",
        "clean_weather",
        "clean_air",
    )
)

STREAM_HOURLY_COUNTY_DEMAND_SQL = with_stage_ctes(
    """
    SELECT date_trunc('hour', pu_datetime) AS hour_start, pu_county, count(*) AS demand
    FROM located_trips WHERE pu_datetime IS NOT NULL AND pu_county IS NOT NULL GROUP BY ALL"""
)

STREAM_COUNTY_AIR_READINGS_SQL = with_stage_ctes(
    f"""
    SELECT county, date_trunc('hour', datetime) AS hour_start, min(datetime) AS reading_time,
           first(measurement ORDER BY datetime, measurement) AS measurement, count(*) AS readings
    FROM (FROM typed_air UNION ALL BY NAME FROM batch_air) WHERE NOT {any_rule_violated(AIR_RULES)} GROUP BY ALL"""
)

"""DuckDB reference queries for the loading plans."""

from kerbside.plans.archive_sql import (
    AIR_RULES,
    TRIP_KEY,
    TRIP_RULES,
    WEATHER_RULES,
    WEATHER_VALUES,
    ZONE_RULES,
    any_rule_violated,
    union_all_sql,
    with_stage_ctes,
)

# Table name -> (CTE name suffix, cleaning rules, required columns).
_TABLES = {
    "taxi_trips": ("trips", TRIP_RULES, ["pu_datetime", "do_datetime"]),
    "taxi_zone_lookup": ("zones", ZONE_RULES, ["location_id", "county", "zone"]),
    "weather": ("weather", WEATHER_RULES, ["datetime"]),
    "air_quality": ("air", AIR_RULES, ["county", "datetime"]),
}

# Converted column -> source string expression, treated as null if any input field is null or empty.
_WEATHER_FIELDS = {
    "datetime": "nullif(obs_year, '') || nullif(obs_month, '') || nullif(obs_day, '') || nullif(obs_hour, '')",
    "temp": "temp_c",
    **{name: name for name in ("rhum", "prcp", "snwd", "wdir", "wspd", "cldc", "coco")},
}
_AIR_FIELDS = {
    "datetime": "nullif(date_local, '') || nullif(time_local, '')",
    "measurement": "sample_measurement",
}

INGEST_TRIPS_SQL = with_stage_ctes("FROM typed_trips")
INGEST_ZONES_SQL = with_stage_ctes("FROM typed_zones")
INGEST_WEATHER_SQL = with_stage_ctes("FROM typed_weather")
INGEST_AIR_QUALITY_SQL = with_stage_ctes("FROM typed_air")

CLEAN_TRIPS_SQL = with_stage_ctes("FROM clean_trips")
CLEAN_ZONES_SQL = with_stage_ctes("FROM clean_zones")
CLEAN_WEATHER_SQL = with_stage_ctes("FROM clean_weather")
CLEAN_AIR_QUALITY_SQL = with_stage_ctes("FROM clean_air")

ENRICH_TRIPS_SQL = with_stage_ctes("FROM wide_trips")

BUILD_WAREHOUSE_SQL = with_stage_ctes(
    union_all_sql(f"""
        SELECT '{table}' AS table_name, count(*) AS source_rows, count(*) FILTER ({any_rule_violated(rules)}) AS invalid_rows,
               source_rows - invalid_rows - (SELECT count(*) FROM clean_{suffix}) AS repeated_rows,
               (SELECT count(*) FROM clean_{suffix}) AS stored_rows
        FROM typed_{suffix}""" for table, (suffix, rules, _) in _TABLES.items())
    + " UNION ALL SELECT 'integrated_taxi_trips', count(*), 0, 0, (SELECT count(*) FROM wide_trips) FROM clean_trips"
)

_CHECKS = union_all_sql(
    f"""
    SELECT '{table}' AS table_name, '{check}' AS check_name, '{column}' AS column_name,
           CAST({violations} AS BIGINT) AS violations, count(*) AS checked
    FROM typed_{suffix}"""
    for table, (suffix, _, required_cols) in _TABLES.items()
    for check, column, violations in [
        ("not_empty", "*", "count(*) = 0"),
        ("columns_present", "*", "0"),
        ("column_types", "*", "0"),
        *(("not_null", name, f"count(*) - count({name})") for name in required_cols),
    ]
)
VALIDATE_TABLES_SQL = with_stage_ctes(
    f"SELECT * EXCLUDE (checked), violations = 0 AS passed FROM ({_CHECKS})"
)

RULE_VIOLATION_COUNTS_SQL = with_stage_ctes(
    union_all_sql(
        f"""
        SELECT '{table}' AS table_name, '{rule}' AS rule_name, count(*) FILTER ({predicate}) AS violations,
               count(*) AS checked_rows
        FROM typed_{suffix}"""
        for table, (suffix, rules, _) in _TABLES.items()
        for rule, predicate in rules.items()
    )
)

UNREADABLE_VALUE_COUNTS_SQL = with_stage_ctes(
    union_all_sql(
        f"""
        SELECT '{source}' AS table_name, '{column}' AS column_name,
               count(*) - count(nullif({source_expr}, '')) AS missing_count,
               count(nullif({source_expr}, '')) - (SELECT count({column}) FROM {stage}) AS unreadable_count,
               (SELECT count({column}) FROM {stage}) AS readable_count
        FROM {source}"""
        for source, stage, fields in [
            ("raw_weather", "typed_weather", _WEATHER_FIELDS),
            (
                "weather_updates",
                "batch_weather",
                {**_WEATHER_FIELDS, "humidity": "humidity"},
            ),
            ("raw_air_quality", "typed_air", _AIR_FIELDS),
            ("air_quality_updates", "batch_air", {**_AIR_FIELDS, "aqi": "aqi"}),
        ]
        for column, source_expr in fields.items()
    )
)

_FAILED_RULES = ", ".join(
    f"CASE WHEN {predicate} THEN '{rule}' END" for rule, predicate in TRIP_RULES.items()
)
QUARANTINE_TRIPS_SQL = with_stage_ctes(
    f"SELECT *, concat_ws(',', {_FAILED_RULES}) AS failed_rules FROM typed_trips WHERE {any_rule_violated(TRIP_RULES)}"
)

DUPLICATE_TRIP_KEYS_SQL = with_stage_ctes(f"""
    SELECT {TRIP_KEY}, count(*) AS row_count, count(DISTINCT (fare_amount, trip_distance)) AS variants
    FROM typed_trips WHERE NOT {any_rule_violated(TRIP_RULES)}
    GROUP BY ALL HAVING count(*) > 1""")

ENRICH_TRIPS_COUNTY_AIR_SQL = with_stage_ctes(
    f"""
    SELECT {TRIP_KEY}, pu_county, a.datetime AS reading_time, measurement
    FROM located_trips t
    LEFT JOIN (SELECT DISTINCT ON (county, date_trunc('hour', datetime)) * FROM clean_air ORDER BY datetime) a
           ON a.county = t.pu_county AND date_trunc('hour', a.datetime) = date_trunc('hour', t.pu_datetime)"""
)

FIRST_LAST_AIR_READING_PER_HOUR_SQL = with_stage_ctes("""
    SELECT date_trunc('hour', a.datetime) AS datetime,
           first(county ORDER BY a.datetime, county) AS first_county,
           first(measurement ORDER BY a.datetime, county) AS first_measurement,
           first(county ORDER BY a.datetime DESC, county) AS last_county,
           first(measurement ORDER BY a.datetime DESC, county) AS last_measurement
    FROM clean_air a GROUP BY 1""")

RECONCILE_WIDE_TABLE_SQL = with_stage_ctes(f"""
    SELECT (SELECT count(*) FROM clean_trips) AS base_rows, count(*) AS wide_rows,
           count(*) - count(pu_county) AS without_pu_county, count(*) - count(do_county) AS without_do_county,
           count(*) - count(measurement) AS without_measurement,
           count(*) - count(coalesce({WEATHER_VALUES})) AS without_weather
    FROM wide_trips""")

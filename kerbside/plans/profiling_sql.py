"""DuckDB reference queries for the profiling plans."""

from kerbside.plans.archive_sql import (
    NUMBER_PATTERN,
    finite,
    integer,
    number,
    union_all_sql,
    with_stage_ctes,
)

_TRIP_DECIMALS = (
    "trip_distance fare_amount extra mta_tax tip_amount tolls_amount improvement_surcharge total_amount "
    "congestion_surcharge airport_fee"
)
_TRIP_CATEGORIES = "vendorid passenger_count ratecodeid store_and_fwd_flag pulocationid dolocationid payment_type"
_WEATHER_TEXTS = (
    "wpgt temp_source rhum_source prcp_source snwd_source wdir_source wspd_source wpgt_source pres_source "
    "cldc_source coco_source"
)

PROFILE_NUMERIC_COLUMNS_SQL = union_all_sql(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(x) AS value_count,
           count(*) - count(x) AS skipped_count, avg(x) AS mean, stddev_samp(x) AS stddev,
           min(x) AS min_value, max(x) AS max_value
    FROM (SELECT {parse_sql(column, "DOUBLE")} AS x FROM {table})"""
    for table, parse_sql, columns in [
        ("raw_trips", finite, _TRIP_DECIMALS),
        ("raw_weather", number, "temp_c prcp snwd wspd pres"),
        ("raw_air_quality", number, "sample_measurement mdl"),
    ]
    for column in columns.split()
)

PROFILE_CATEGORY_VALUES_SQL = union_all_sql(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
           nullif(CAST({parse_sql(column)} AS VARCHAR), '') AS value_text, count(*) AS row_count
    FROM {table} GROUP BY value_text"""
    for table, parse_sql, columns in [
        ("raw_trips", str, _TRIP_CATEGORIES),
        ("raw_weather", integer, "rhum wdir cldc coco"),
        ("raw_weather", str, _WEATHER_TEXTS),
    ]
    for column in columns.split()
)

PROFILE_TIME_COVERAGE_SQL = with_stage_ctes(
    union_all_sql(
        f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS value_count,
               count(*) - count({column}) AS null_count, min({column}) AS earliest, max({column}) AS latest,
               CAST(max({column}) AS DATE) AS latest_date, count(DISTINCT date_trunc('hour', {column})) AS hours_covered
        FROM {relation}"""
        for table, relation, column in [
            ("raw_trips", "raw_trips", "tpep_pickup_datetime"),
            ("raw_trips", "raw_trips", "tpep_dropoff_datetime"),
            ("raw_weather", "typed_weather", "datetime"),
            ("raw_air_quality", "typed_air", "datetime"),
        ]
    )
)

INFER_WEATHER_COLUMN_TYPES_SQL = f"""
    WITH kinds AS (
        SELECT column_name,
               CASE WHEN coalesce(field, '') = '' THEN 'empty' WHEN {integer("field")} IS NOT NULL THEN 'integer'
                    WHEN regexp_full_match(field, '{NUMBER_PATTERN}') THEN 'decimal' ELSE 'text' END AS kind
        FROM raw_weather UNPIVOT INCLUDE NULLS (field FOR column_name IN (COLUMNS(*)))),
    counts AS (
        SELECT column_name, count(*) FILTER (kind = 'empty') AS empty_count,
               count(*) FILTER (kind = 'integer') AS integer_count, count(*) FILTER (kind = 'decimal') AS decimal_count,
               count(*) FILTER (kind = 'text') AS text_count
        FROM (DESCRIBE raw_weather) LEFT JOIN kinds USING (column_name) GROUP BY column_name)
    SELECT column_name,
           CASE WHEN text_count > 0 THEN 'string' WHEN decimal_count > 0 THEN 'double'
                WHEN integer_count > 0 THEN 'int' ELSE 'string' END AS inferred_type,
           * EXCLUDE (column_name)
    FROM counts"""

"""DuckDB common table expressions (CTEs) for each processing stage of the archived data."""

import re
from collections.abc import Iterable

INTEGER_PATTERN = " *[+-]?[0-9]+ *"
NUMBER_PATTERN = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"

TRIP_KEY = "pu_datetime, do_datetime, pu_location_id, do_location_id"
TRIP_COLUMNS = f"{TRIP_KEY}, fare_amount, trip_distance"
WEATHER_VALUES = "temp, rhum, prcp, snwd, wdir, wspd, cldc, coco"
WEATHER_COLUMNS = f"datetime, {WEATHER_VALUES}"
AIR_COLUMNS = "county, datetime, measurement"

# Each cleaning rule maps to the predicate that matches its violations.
TRIP_RULES = {
    "range:fare_amount": "fare_amount < 0",
    "range:trip_distance": "trip_distance < 0",
    "order:pu_datetime": "pu_datetime > do_datetime",
    "missing:pu_location_id": "pu_location_id IS NULL",
    "missing:do_location_id": "do_location_id IS NULL",
}
ZONE_RULES = {
    "missing:location_id": "location_id IS NULL",
    "missing:county": "county IS NULL",
}
WEATHER_RULES = {
    "range:rhum": "rhum < 0 OR rhum > 100",
    "range:prcp": "prcp < 0",
    "range:snwd": "snwd < 0",
    "range:wdir": "wdir < 0 OR wdir > 360",
    "range:wspd": "wspd < 0",
    "range:cldc": "cldc < 0 OR cldc > 100",
    "missing:datetime": "datetime IS NULL",
}
AIR_RULES = {
    "range:measurement": "measurement < 0",
    "missing:county": "county IS NULL",
    "missing:datetime": "datetime IS NULL",
}

WEATHER_CLASS = """
    CASE WHEN prcp > 3 THEN 'rain' WHEN temp > 25 THEN 'heatwave' WHEN temp < 0 THEN 'cold'
         WHEN rhum > 65 THEN 'humid' WHEN rhum < 25 THEN 'dry' WHEN wspd > 8 THEN 'stormy'
         ELSE 'moderate' END"""


def finite(value: str, sql_type: str = "FLOAT") -> str:
    return f"CASE WHEN isfinite(try_cast({value} AS {sql_type})) THEN try_cast({value} AS {sql_type}) END"


def number(text: str, sql_type: str = "FLOAT") -> str:
    return f"CASE WHEN regexp_full_match({text}, '{NUMBER_PATTERN}') THEN {finite(f'trim({text})', sql_type)} END"


def integer(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{INTEGER_PATTERN}') THEN try_cast(trim({text}) AS INTEGER) END"


def any_rule_violated(rules: dict[str, str]) -> str:
    return f"coalesce({' OR '.join(rules.values())}, false)"


def null_safe_equals(columns: str, left: str, right: str) -> str:
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in columns.split(", ")
    )


def per_hour_rounded(trips: str, hours: str) -> str:
    """Return SQL for trips per hour, rounded half up to two decimals. Integer arithmetic keeps ties exact."""
    return f"CAST((200 * {trips} + {hours}) // nullif(2 * {hours}, 0) AS DOUBLE) / 100"


def _typed_trips(source: str, extra_cols: str = "") -> str:
    return f"""
        SELECT tpep_pickup_datetime AS pu_datetime, tpep_dropoff_datetime AS do_datetime,
               try_cast(pulocationid AS INTEGER) AS pu_location_id,
               try_cast(dolocationid AS INTEGER) AS do_location_id,
               {finite("fare_amount")} AS fare_amount, {finite("trip_distance")} AS trip_distance {extra_cols}
        FROM {source}"""


def _typed_weather(source: str, extra_cols: str = "") -> str:
    return f"""
        SELECT CASE WHEN regexp_full_match(obs_year, '[0-9]{{4}}') AND obs_year != '0000'
                     AND regexp_full_match(obs_month, '[0-9][0-9]?') AND regexp_full_match(obs_day, '[0-9][0-9]?')
                     AND regexp_full_match(obs_hour, '[0-9][0-9]?') AND try_cast(obs_hour AS INTEGER) < 24
                    THEN try(make_timestamp(obs_year::INT, obs_month::INT, obs_day::INT, obs_hour::INT, 0, 0))
               END AS datetime,
               {number("temp_c")} AS temp, {integer("rhum")} AS rhum, {number("prcp")} AS prcp,
               {number("snwd")} AS snwd, {integer("wdir")} AS wdir, {number("wspd")} AS wspd,
               {integer("cldc")} AS cldc, {integer("coco")} AS coco {extra_cols}
        FROM {source}"""


def _typed_air(source: str, extra_cols: str = "") -> str:
    return f"""
        SELECT nullif(county_name, '') AS county,
               CASE WHEN regexp_full_match(date_local, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND date_local >= '0001'
                     AND regexp_full_match(time_local, '[0-9]{{2}}:[0-9]{{2}}') AND time_local < '24'
                    THEN try_strptime(date_local || ' ' || time_local, '%Y-%m-%d %H:%M')
               END AS datetime,
               {number("sample_measurement")} AS measurement {extra_cols}
        FROM {source}"""


def _clean_rows_sql(
    source: str, rules: dict[str, str], key_cols: str, order_by: str
) -> str:
    """Return SQL that drops invalid rows and deduplicates by key. DuckDB sorts nulls last."""
    return f"""
        SELECT * FROM {source} WHERE NOT {any_rule_violated(rules)}
        QUALIFY row_number() OVER (PARTITION BY {key_cols} ORDER BY {order_by}) = 1"""


def _inserted_rows_sql(batch: str, target: str, columns: str) -> str:
    return f"""
        SELECT * EXCLUDE (drop_no) FROM {batch} b
        WHERE NOT EXISTS (FROM {target} t WHERE {null_safe_equals(columns, "b", "t")})"""


def wide_table_sql(trips: str, weather: str, air: str) -> str:
    return f"""
        SELECT t.* EXCLUDE (pu_location_id, do_location_id),
               p.zone AS pu_zone, p.county AS pu_county, d.zone AS do_zone, d.county AS do_county,
               a.* EXCLUDE (county, datetime), w.* EXCLUDE (datetime)
        FROM {trips} t
        LEFT JOIN clean_zones p ON p.location_id = t.pu_location_id
        LEFT JOIN clean_zones d ON d.location_id = t.do_location_id
        LEFT JOIN (SELECT DISTINCT ON (date_trunc('hour', datetime)) * FROM {air} ORDER BY datetime, county) a
               ON date_trunc('hour', a.datetime) = date_trunc('hour', t.pu_datetime) AND a.county = p.county
        LEFT JOIN {weather} w ON w.datetime = date_trunc('hour', t.pu_datetime)"""


# Listed in dependency order: each stage reads only archive tables and earlier stages.
STAGES = {
    "typed_trips": _typed_trips("raw_trips"),
    "typed_zones": """
        SELECT try_cast(locationid AS INTEGER) AS location_id, nullif(borough, '') AS county,
               nullif(zone_name, '') AS zone
        FROM raw_zones""",
    "typed_weather": _typed_weather("raw_weather"),
    "typed_air": _typed_air("raw_air_quality"),
    "batch_trips": _typed_trips("trip_updates", ", drop_no"),
    "batch_weather": _typed_weather(
        "weather_updates", f", {integer('humidity')} AS humidity, drop_no"
    ),
    "batch_air": _typed_air(
        "air_quality_updates", f", {number('aqi')} AS aqi, drop_no"
    ),
    "clean_trips": _clean_rows_sql(
        "typed_trips", TRIP_RULES, TRIP_KEY, "fare_amount, trip_distance"
    ),
    "clean_zones": _clean_rows_sql(
        "typed_zones", ZONE_RULES, "location_id", "county, zone"
    ),
    "clean_weather": _clean_rows_sql(
        "typed_weather", WEATHER_RULES, "datetime", WEATHER_VALUES
    ),
    "clean_air": _clean_rows_sql(
        "typed_air", AIR_RULES, "county, datetime", "measurement"
    ),
    "located_trips": """
        SELECT t.*, z.zone AS pu_zone, z.county AS pu_county
        FROM clean_trips t LEFT JOIN clean_zones z ON z.location_id = t.pu_location_id""",
    "wide_trips": wide_table_sql("clean_trips", "clean_weather", "clean_air"),
    "inserted_trips": _inserted_rows_sql("batch_trips", "clean_trips", TRIP_COLUMNS),
    "inserted_weather": _inserted_rows_sql(
        "batch_weather", "clean_weather", WEATHER_COLUMNS
    ),
    "inserted_air": _inserted_rows_sql("batch_air", "clean_air", AIR_COLUMNS),
    "merged_trips": "FROM clean_trips UNION ALL BY NAME FROM inserted_trips",
    "merged_weather": "FROM clean_weather UNION ALL BY NAME FROM inserted_weather",
    "merged_air": "FROM clean_air UNION ALL BY NAME FROM inserted_air",
    "updated_trips": _clean_rows_sql(
        "merged_trips", TRIP_RULES, TRIP_KEY, "fare_amount, trip_distance"
    ),
    "updated_weather": _clean_rows_sql(
        "merged_weather", WEATHER_RULES, "datetime", f"{WEATHER_VALUES}, humidity"
    ),
    "updated_air": _clean_rows_sql(
        "merged_air", AIR_RULES, "county, datetime", "measurement, aqi"
    ),
    "updated_wide_trips": wide_table_sql(
        "updated_trips", "updated_weather", "updated_air"
    ),
}


def with_stage_ctes(query: str) -> str:
    """Prepend the CTEs that ``query`` depends on, directly or transitively."""
    ctes: list[str] = []
    for name, body in reversed(STAGES.items()):
        if re.search(rf"\b{name}\b", " ".join([query, *ctes])):
            ctes.insert(0, f"{name} AS ({body})")
    return f"WITH {', '.join(ctes)} FROM ({query})"


def union_all_sql(queries: Iterable[str]) -> str:
    return " UNION ALL BY NAME ".join(f"({query})" for query in queries)

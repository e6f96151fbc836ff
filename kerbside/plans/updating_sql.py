"""DuckDB SQL for the expected results of the update plans."""

from kerbside.plans.archive_sql import (
    AIR_RULES,
    TRIP_COLUMNS,
    TRIP_RULES,
    WEATHER_COLUMNS,
    WEATHER_RULES,
    any_rule_violated,
    null_safe_equals,
    union_all_sql,
    with_stage_ctes,
)

# Table name -> (stage CTE name suffix, validation rules).
_TABLES = {
    "taxi_trips": ("trips", TRIP_RULES),
    "weather": ("weather", WEATHER_RULES),
    "air_quality": ("air", AIR_RULES),
}
_WARNINGS = {
    "taxi_trips": {
        "missing:pu_datetime": "pu_datetime IS NULL",
        "missing:do_datetime": "do_datetime IS NULL",
    }
}

MERGE_TRIP_UPDATES_SQL = with_stage_ctes("FROM merged_trips")
MERGE_WEATHER_UPDATES_SQL = with_stage_ctes("FROM merged_weather")
MERGE_AIR_QUALITY_UPDATES_SQL = with_stage_ctes("FROM merged_air")
REBUILD_WIDE_AFTER_UPDATES_SQL = with_stage_ctes("FROM updated_wide_trips")

VALIDATE_UPDATE_BATCHES_SQL = with_stage_ctes(
    union_all_sql(
        f"""
        SELECT '{table}' AS table_name, drop_no, '{rule}' AS rule_name, count(*) FILTER ({predicate}) AS violations,
               count(*) AS checked_rows
        FROM batch_{suffix} GROUP BY drop_no"""
        for table, (suffix, rules) in _TABLES.items()
        for rule, predicate in (rules | _WARNINGS.get(table, {})).items()
    )
)

# After the first batch, a row is inserted only if it is in neither the table as of that batch nor an intervening batch.
LOAD_WEATHER_DROPS_IN_ORDER_SQL = with_stage_ctes(f"""
    WITH after_first AS (
        FROM clean_weather UNION ALL BY NAME
        SELECT * EXCLUDE (drop_no) FROM batch_weather b
        WHERE drop_no = (SELECT min(drop_no) FROM batch_weather)
          AND NOT EXISTS (FROM clean_weather t WHERE {null_safe_equals(WEATHER_COLUMNS, "b", "t")}))
    FROM after_first UNION ALL BY NAME
    SELECT * EXCLUDE (drop_no) FROM batch_weather b
    WHERE drop_no > (SELECT min(drop_no) FROM batch_weather)
      AND NOT EXISTS (FROM after_first t WHERE {null_safe_equals(f"{WEATHER_COLUMNS}, humidity", "b", "t")})
    QUALIFY drop_no = min(drop_no) OVER (PARTITION BY {WEATHER_COLUMNS}, humidity)""")

RESUME_TRIP_LOADS_SQL = with_stage_ctes(f"""
    WITH judged AS (
        SELECT drop_no, drop_no = min(drop_no) OVER (PARTITION BY {TRIP_COLUMNS})
                        AND NOT EXISTS (FROM clean_trips t WHERE {null_safe_equals(TRIP_COLUMNS, "b", "t")}) AS is_new
        FROM batch_trips b),
    drops AS (
        SELECT drop_no, count(*) AS processed_records, count(*) FILTER (is_new) AS inserted_records,
               count(*) FILTER (NOT is_new) AS rejected_records
        FROM judged GROUP BY drop_no)
    SELECT *, CAST((SELECT count(*) FROM clean_trips) + sum(inserted_records) OVER (ORDER BY drop_no) AS BIGINT)
              AS rows_after
    FROM drops""")

# Load monitor metrics after one update cycle, excluding load timestamps.
LOAD_COUNTS_SQL = with_stage_ctes(
    union_all_sql(
        f"""
        SELECT '{table}' AS table_name, count(*) AS processed_records,
               (SELECT count(*) FROM inserted_{suffix}) AS inserted_records,
               count(*) - (SELECT count(*) FROM inserted_{suffix}) AS rejected_records,
               count(*) FILTER ({any_rule_violated(rules)}) AS validation_failures,
               CAST('{table}' != 'taxi_trips' AS BIGINT) AS schema_version, CAST(1 AS BIGINT) AS table_version
        FROM batch_{suffix} HAVING '{table}' != 'taxi_trips' OR EXISTS (FROM inserted_{suffix})"""
        for table, (suffix, rules) in _TABLES.items()
    )
)

_SIZES = union_all_sql(
    f"SELECT '{table}' AS table_name, {step} AS step, '{operation}' AS operation, count(*) AS rows_after FROM {source}"
    for table, (suffix, rules) in _TABLES.items()
    for step, operation, source in [
        (0, "ingest", f"typed_{suffix}"),
        (1, "delete_invalid", f"typed_{suffix} WHERE NOT {any_rule_violated(rules)}"),
        (2, "deduplicate", f"clean_{suffix}"),
        (3, "merge", f"merged_{suffix}"),
    ]
)
# Commit history of the step-by-step writes, excluding commit timestamps.
COMMIT_COUNTS_SQL = with_stage_ctes(
    f"""
    WITH changes AS (
        SELECT *, rows_after - lag(rows_after, 1, 0) OVER (PARTITION BY table_name ORDER BY step) AS growth
        FROM ({_SIZES}))
    SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY step) - 1 AS table_version, operation,
           greatest(growth, 0) AS rows_added, greatest(-growth, 0) AS rows_removed, rows_after
    FROM changes WHERE step = 0 OR growth != 0 OR (operation = 'merge' AND table_name != 'taxi_trips')"""
)

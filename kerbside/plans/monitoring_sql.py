"""DuckDB reference queries for the monitoring plans."""

LOAD_FAILURES_PER_TABLE_SQL = """
    SELECT table_name, count(*) FILTER (validation_failures > 0) AS failure_count
    FROM load_runs GROUP BY ALL HAVING failure_count > 0"""

LOAD_SECONDS_PER_TABLE_SQL = """
    SELECT table_name, avg(date_sub('second', execution_start_time, execution_end_time)) AS average_execution_time
    FROM load_runs GROUP BY ALL"""

SCHEMA_VERSIONS_FROM_HISTORY_SQL = """
    SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY table_version) - 1 AS schema_version,
           table_version, sha256(schema_json) AS schema_hash, committed_at AS created_at
    FROM (
        FROM table_commits
        QUALIFY schema_json IS DISTINCT FROM lag(schema_json) OVER (PARTITION BY table_name ORDER BY table_version))"""

SCHEMA_COLUMN_CHANGES_SQL = """
    WITH parsed AS MATERIALIZED (
        SELECT table_name, table_version, committed_at, TRY_CAST(schema_json AS JSON) -> '$.fields' AS listed,
               [{'name': if(json_type(f, '$.name') = 'VARCHAR', f ->> '$.name', NULL),
                 'type': if(json_type(f, '$.type') = 'VARCHAR', f ->> '$.type', f ->> '$.type.type')}
                FOR f IN json_extract(listed, '$[*]')] AS fields
        FROM table_commits
    ), steps AS MATERIALIZED (
        SELECT table_name, table_version, committed_at, fields,
               lag(fields) OVER (PARTITION BY table_name ORDER BY table_version) AS earlier
        FROM parsed
        WHERE json_type(listed) = 'ARRAY' AND len([f FOR f IN fields IF f.name IS NULL OR f.type IS NULL]) = 0
    ), columns AS (
        SELECT *, unnest(list_distinct([f.name FOR f IN earlier || fields])) AS column_name
        FROM steps WHERE earlier != fields
    ), types AS (
        SELECT *, [f.type FOR f IN earlier IF f.name = column_name][1] AS old_type,
               [f.type FOR f IN fields IF f.name = column_name][1] AS new_type
        FROM columns)
    SELECT table_name, table_version, committed_at, column_name,
           CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'retyped' END
           AS change_kind, old_type, new_type
    FROM types WHERE old_type IS DISTINCT FROM new_type"""

UNLOGGED_TABLE_CHANGES_SQL = """
    WITH commits AS (
        SELECT *, (SELECT coalesce(max(r.table_version), -1) FROM load_runs r WHERE r.table_name = c.table_name)
                  AS logged
        FROM table_commits c)
    SELECT table_name, max(table_version) AS current_version, logged AS last_logged_version,
           max(table_version) > logged AS needs_log, count(*) FILTER (table_version > logged) AS unlogged_commits,
           CAST(coalesce(sum(operation_metrics.deleted_rows)
                         FILTER (table_version > logged AND operation_name = 'DELETE'), 0) AS BIGINT) AS deleted_rows,
           arg_max(coalesce(operation_metrics.inserted_rows, 0), table_version) AS last_inserted_rows
    FROM commits GROUP BY table_name, logged"""

"""DuckDB reference queries for the modelling plans that have exact results."""

from kerbside.plans.archive_sql import union_all_sql, with_stage_ctes

_FEATURES = """
    SELECT CAST(started AS DATE) AS pu_date, strftime(started, '%a') AS pu_weekday,
           CAST(hour(started) AS INTEGER) AS pu_hour, pu_county, temp, rhum, prcp, cldc, demand
    FROM (SELECT date_trunc('hour', pu_datetime) AS started, pu_county, count(*) AS demand
          FROM located_trips GROUP BY ALL)
    LEFT JOIN clean_weather ON datetime = started"""

DEMAND_FEATURES_SQL = with_stage_ctes(_FEATURES)

# Hourly demand used for model training after the updates are applied to the wide table.
UPDATED_HOURLY_DEMAND_SQL = with_stage_ctes("""
    SELECT CAST(pu_datetime AS DATE) AS pu_date, CAST(hour(pu_datetime) AS INTEGER) AS pu_hour, pu_county,
           count(*) AS demand
    FROM updated_wide_trips GROUP BY ALL""")

# The zero-weight row ensures the null category is present even if no feature row has a null value.
_CATEGORY_COUNTS = union_all_sql(f"""
    SELECT '{column}' AS column_name, category, CAST(sum(weight) AS BIGINT) AS row_count
    FROM (SELECT CAST({column} AS VARCHAR) AS category, 1 AS weight FROM features UNION ALL SELECT NULL, 0)
    GROUP BY category""" for column in ("pu_weekday", "pu_hour", "pu_county", "cldc"))
INDEX_FEATURE_CATEGORIES_SQL = with_stage_ctes(f"""
    WITH features AS ({_FEATURES})
    SELECT column_name, category,
           CAST(row_number() OVER (PARTITION BY column_name ORDER BY category IS NULL, row_count DESC, category) - 1
                AS INTEGER) AS category_index,
           row_count
    FROM ({_CATEGORY_COUNTS})""")

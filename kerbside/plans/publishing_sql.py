"""DuckDB reference queries for the publishing plans."""

from kerbside.plans.archive_sql import (
    WEATHER_CLASS,
    per_hour_rounded,
    union_all_sql,
    with_stage_ctes,
)

_ACTIVE_HOURS = "count(DISTINCT date_trunc('hour', pu_datetime))"

# Product name -> (trip count column, query template over a wide table).
_PRODUCTS = {
    "daily_county_demand": (
        "total_trips",
        """
        SELECT CAST(pu_datetime AS DATE) AS trip_date, pu_county, count(*) AS total_trips
        FROM {wide} GROUP BY ALL HAVING pu_county IS NOT NULL""",
    ),
    "weather_impact_demand": (
        "trips",
        f"""
        SELECT {WEATHER_CLASS} AS weather_cond, pu_county, count(*) AS trips, {_ACTIVE_HOURS} AS weather_hours,
               {per_hour_rounded("count(*)", _ACTIVE_HOURS)} AS trips_per_hour
        FROM {{wide}} GROUP BY ALL HAVING pu_county IS NOT NULL""",
    ),
    "weekday_demand": (
        "trips",
        "SELECT strftime(pu_datetime, '%a') AS day, count(*) AS trips FROM {wide} GROUP BY ALL",
    ),
    "county_trip_flow": (
        "exits",
        """
        SELECT county, count(*) FILTER (county = pu_county) AS exits, count(*) FILTER (county = do_county) AS entries,
               nullif(exits, 0) - nullif(entries, 0) AS net
        FROM (SELECT pu_county, do_county, unnest([pu_county, do_county]) AS county FROM {wide})
        WHERE pu_county != do_county GROUP BY county""",
    ),
}


def _product_rows_sql(product: str, wide: str = "wide_trips") -> str:
    return _PRODUCTS[product][1].format(wide=wide)


def _product_totals_sql(product: str) -> str:
    return f"count(*) AS row_count, CAST(coalesce(sum({_PRODUCTS[product][0]}), 0) AS BIGINT) AS trip_total"


DAILY_COUNTY_DEMAND_SQL = with_stage_ctes(_product_rows_sql("daily_county_demand"))
WEATHER_IMPACT_DEMAND_SQL = with_stage_ctes(_product_rows_sql("weather_impact_demand"))
WEEKDAY_DEMAND_SQL = with_stage_ctes(_product_rows_sql("weekday_demand"))
COUNTY_TRIP_FLOW_SQL = with_stage_ctes(_product_rows_sql("county_trip_flow"))

PUBLISH_PRODUCTS_SQL = with_stage_ctes(union_all_sql(f"""
        SELECT '{product}' AS product, {_product_totals_sql(product)}, 'integrated_taxi_trips' AS source_table,
               if(product = 'daily_county_demand', '1.1.0', '1.0.0') AS schema_version,
               if(product = 'daily_county_demand', 'trip_date', NULL) AS partition_column
        FROM ({_product_rows_sql(product)})""" for product in _PRODUCTS))

REFRESH_STALE_PRODUCTS_SQL = with_stage_ctes(
    union_all_sql(
        f"""
        SELECT {run_no} AS run_no, '{product}' AS product, '{action}' AS action,
               CAST({version} AS BIGINT) AS source_version, CAST({version} AS BIGINT) AS source_schema_version,
               {_product_totals_sql(product)}
        FROM ({_product_rows_sql(product, wide)})"""
        for run_no, action, version, wide in [
            (1, "rebuilt", 0, "wide_trips"),
            (2, "skipped", 0, "wide_trips"),
            (3, "skipped", 0, "wide_trips"),
            (4, "rebuilt", 1, "updated_wide_trips"),
        ]
        for product in _PRODUCTS
    )
)

DAILY_DEMAND_AFTER_UPDATES_SQL = with_stage_ctes(f"""
    SELECT a.trip_date, a.pu_county, coalesce(b.total_trips, 0) AS trips_before, a.total_trips AS trips_after,
           trips_after - trips_before AS added_trips
    FROM ({_product_rows_sql("daily_county_demand", "updated_wide_trips")}) a
    LEFT JOIN ({_product_rows_sql("daily_county_demand")}) b
           ON a.trip_date IS NOT DISTINCT FROM b.trip_date AND a.pu_county = b.pu_county
    WHERE added_trips != 0""")

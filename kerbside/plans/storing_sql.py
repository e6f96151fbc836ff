"""DuckDB reference queries for the storage layout plans."""

from kerbside.plans.archive_sql import TRIP_KEY, union_all_sql, with_stage_ctes

_MEAN_SECONDS = "avg(date_sub('second', pu_datetime, do_datetime))"

PARTITION_TRIPS_BY_DATE_SQL = with_stage_ctes(
    "SELECT *, CAST(pu_datetime AS DATE) AS trip_date FROM clean_trips"
)

PARTITION_TRIPS_BY_COUNTY_SQL = with_stage_ctes(
    f"SELECT {TRIP_KEY}, fare_amount, pu_county AS county FROM located_trips WHERE pu_county IS NOT NULL"
)

DATE_RANGE_REPORT_SQL = with_stage_ctes(
    f"""
    SELECT CAST(pu_datetime AS DATE) AS trip_date, pu_county AS county, count(*) AS trips,
           avg(fare_amount) AS avg_fare_amount, {_MEAN_SECONDS} AS avg_trip_seconds
    FROM located_trips WHERE trip_date BETWEEN DATE '2024-03-04' AND DATE '2024-03-10' GROUP BY ALL"""
)

REPORTS_ACROSS_LAYOUTS_SQL = with_stage_ctes(
    union_all_sql(
        f"""
        SELECT '{layout}' AS layout, '{report}' AS report, {group_expr} AS group_value,
               CAST({agg_expr} AS DOUBLE) AS result_value
        FROM located_trips WHERE {layout_filter} AND {required_column} IS NOT NULL GROUP BY {group_expr}"""
        for layout, layout_filter in [
            ("plain", "true"),
            ("by_date", "true"),
            ("by_county", "pu_county IS NOT NULL"),
        ]
        for report, group_expr, agg_expr, required_column in [
            ("trips_per_county", "pu_county", "count(*)", "pu_county"),
            (
                "mean_trip_seconds_per_day",
                "strftime(pu_datetime, '%Y-%m-%d')",
                _MEAN_SECONDS,
                "do_datetime",
            ),
            ("mean_fare_per_county", "pu_county", "avg(fare_amount)", "pu_county"),
        ]
    )
)

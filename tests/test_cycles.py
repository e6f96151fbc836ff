"""Delivery cycles match a sequential DuckDB reference implementation, regardless of where they are interrupted."""

import duckdb

from kerbside.jobs import cycles, products
from kerbside.plans import updating
from kerbside.plans.archive_sql import STAGES, null_safe_equals
from kerbside.tables import (
    AIR_QUALITY,
    BASE_TABLES,
    TRIPS,
    UPDATED_TABLES,
    WEATHER,
    WIDE_TRIPS,
)
from tests.compare import row_multiset

STAGE_SUFFIXES = {TRIPS: "trips", WEATHER: "weather", AIR_QUALITY: "air"}
ARCHIVE_TABLES = "raw_trips raw_zones raw_weather raw_air_quality trip_updates weather_updates air_quality_updates".split()
DERIVED_TABLE_SQL = {
    WIDE_TRIPS: "SELECT count(*), NULL FROM wide_trips",
    "weekday_demand": "SELECT count(DISTINCT [dayofweek(pu_datetime)]), count(*) FROM wide_trips",
    "daily_county_demand": """
        SELECT count(DISTINCT (pu_datetime::DATE, pu_county)), count(*) FROM wide_trips WHERE pu_county IS NOT NULL""",
}


def compute_expected_cycles(archive_dir):
    with duckdb.connect() as conn:

        def materialize(name, query):
            return conn.execute(
                f"CREATE OR REPLACE TABLE {name} AS {query}"
            ).fetchall()[0][0]

        for name in ARCHIVE_TABLES:
            materialize(name, f"FROM '{archive_dir}/{name}.parquet'")
        row_counts = {name: materialize(name, query) for name, query in STAGES.items()}
        drop_numbers_sql = " UNION ".join(
            f"SELECT drop_no FROM batch_{suffix}" for suffix in STAGE_SUFFIXES.values()
        )
        for (drop_no,) in sorted(conn.sql(drop_numbers_sql).fetchall()):
            for table, suffix in STAGE_SUFFIXES.items():
                target, inserted = f"clean_{suffix}", 0
                rows_before = row_counts[target]
                if processed := materialize(
                    "batch", f"FROM batch_{suffix} WHERE drop_no = {drop_no}"
                ):
                    join_condition = null_safe_equals(
                        ", ".join(conn.table(target).columns), "b", "t"
                    )
                    new_rows_sql = f"SELECT * EXCLUDE (drop_no) FROM batch b ANTI JOIN {target} t ON {join_condition}"
                    inserted = materialize(f"inserted_{suffix}", new_rows_sql)
                    materialize(f"merged_{suffix}", STAGES[f"merged_{suffix}"])
                    row_counts[target] = materialize(
                        target, STAGES[f"updated_{suffix}"]
                    )
                yield drop_no, table, processed, inserted, rows_before + inserted - row_counts[
                    target
                ], row_counts[
                    target
                ], None
            materialize("wide_trips", STAGES["wide_trips"])
            for table, query in DERIVED_TABLE_SQL.items():
                yield drop_no, table, None, None, None, *conn.sql(query).fetchall()[0]


def assert_log_matches_expected(log_df, archive_dir):
    expected = list(compute_expected_cycles(archive_dir))
    assert row_multiset(
        log_df.filter(log_df.table_name.isin(*STAGE_SUFFIXES, *DERIVED_TABLE_SQL))
    ) == dict.fromkeys(expected, 1)
    assert log_df.count() == len({row[0] for row in expected}) * (
        len(STAGE_SUFFIXES) + 1 + len(products.PRODUCTS)
    )


def test_batches_are_merged_cleaned_and_published_in_order(spark, sample_dir):
    assert_log_matches_expected(
        updating.run_weekly_deliveries(spark, sample_dir), sample_dir
    )


def test_no_cycles_run_without_batches(spark, empty_dir):
    assert updating.run_weekly_deliveries(spark, empty_dir).isEmpty()


def test_interrupted_cycles_resume_and_rerun_is_idempotent(odd, stopped_after):
    warehouse = odd.new_warehouse(*BASE_TABLES)
    specs = [odd.deliver_drops(table) for table in UPDATED_TABLES]
    for commits in (9, 4, 7, 9, 5, 6, 8):
        with stopped_after(commits):
            cycles.run_delivery_cycles(warehouse, specs)
    assert_log_matches_expected(
        cycles.run_delivery_cycles(warehouse, specs), odd.folder
    )

    commits_before = [table.commit() for table in warehouse.tables()]
    cycles.run_delivery_cycles(warehouse, specs)
    assert [table.commit() for table in warehouse.tables()] == commits_before

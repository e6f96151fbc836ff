"""Test that streaming output is independent of how rows are split across files and when a query is interrupted."""

import dataclasses
import os
import shutil
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbside.jobs import ledgers
from kerbside.jobs.cleaning import get_quarantine_table
from kerbside.plans import loading_sql, streaming, streaming_sql
from kerbside.plans.archive import DROP_NO, UPDATES
from kerbside.sources.files import export_files
from kerbside.streaming import air, trips
from kerbside.streaming.runner import MONTH, MicroBatch, TriggerConfig
from kerbside.tables import AIR_QUALITY, TRIPS, ZONES
from tests.compare import assert_matches_sql, row_multiset

NUM_FILES = 3
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def write_round_robin_files(df, spec, folder):
    """Write rows round-robin to spread duplicates across files, and return a spec that reads those files."""
    bucket_col = F.col("_metadata.row_index") % NUM_FILES
    for bucket in range(NUM_FILES):
        export_files(
            df.filter(bucket_col == bucket).drop(DROP_NO),
            f"{folder}/{bucket}",
            spec.format,
            files=1,
        )
    return dataclasses.replace(spec, source=f"{folder}/*")


@pytest.fixture(scope="module")
def trip_files(odd, tmp_path_factory):
    return write_round_robin_files(
        odd.raw(TRIPS), odd.specs[TRIPS], tmp_path_factory.mktemp("trips")
    )


@pytest.fixture
def run_with_a_stop(stopped_after):
    def interrupt_and_restart(start_query, commits):
        with stopped_after(commits):
            start_query().awaitTermination()
        start_query().awaitTermination()

    return interrupt_and_restart


def assert_one_valid_row_per_key(actual_df, archive):
    keys = archive.specs[TRIPS].primary_keys
    assert row_multiset(actual_df.select(*keys)) == row_multiset(
        archive.clean(TRIPS).select(*keys)
    )
    assert row_multiset(actual_df) <= row_multiset(archive.valid(TRIPS))


@pytest.mark.parametrize("commits", [1, 6])
def test_updates_are_inserted_and_logged_exactly_once(
    odd, tmp_path, run_with_a_stop, commits
):
    warehouse = odd.new_warehouse(TRIPS)
    initial_count = warehouse.read(TRIPS).count()
    spec = write_round_robin_files(
        odd.read(UPDATES[TRIPS]), odd.update_specs[TRIPS], tmp_path
    )

    run_with_a_stop(
        lambda: trips.stream_updates(warehouse, spec, ONE_FILE_PER_BATCH), commits
    )

    assert_matches_sql(
        warehouse.read(TRIPS), odd.folder, streaming_sql.STREAM_TRIP_UPDATES_SQL
    )
    loads = ledgers.read_monitor(warehouse).collect()
    assert (
        sum(load.inserted_records for load in loads)
        == warehouse.read(TRIPS).count() - initial_count
    )
    assert all(
        load.processed_records == load.inserted_records + load.rejected_records == 4
        for load in loads
    )


@pytest.mark.parametrize("commits", [3, 4, 6])
def test_cleaning_stream_deduplicates_trips_and_quarantines_invalid_rows(
    odd, warehouse, trip_files, run_with_a_stop, commits
):
    run_with_a_stop(
        lambda: trips.stream_clean_trips(warehouse, trip_files, ONE_FILE_PER_BATCH),
        commits,
    )
    assert_one_valid_row_per_key(warehouse.read(trips.CLEAN_TRIPS).drop(MONTH), odd)
    assert_matches_sql(
        get_quarantine_table(warehouse, trips.CLEAN_TRIPS).read(),
        odd.folder,
        loading_sql.QUARANTINE_TRIPS_SQL,
    )


def test_cleaning_stream_keeps_same_keys_as_batch_job(spark, sample):
    assert_one_valid_row_per_key(
        streaming.stream_clean_trips(spark, sample.folder), sample
    )


def test_running_stream_ingests_late_files_regardless_of_modification_time(
    odd, warehouse, trip_files, tmp_path
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    spec = dataclasses.replace(trip_files, source=str(landing_dir))
    query = trips.stream_clean_trips(
        warehouse, spec, TriggerConfig(interval="100 milliseconds")
    )
    try:
        for age_years, source_file in enumerate(
            Path(trip_files.source).parent.glob("*/*.parquet")
        ):
            staged_file = Path(shutil.copy(source_file, tmp_path))
            os.utime(
                staged_file,
                (0, time.time() - timedelta(days=365 * age_years).total_seconds()),
            )
            staged_file.rename(landing_dir / staged_file.name)
            query.processAllAvailable()
        # A file listing that started before the last file arrived may have ended the previous wait early.
        query.processAllAvailable()
    finally:
        query.stop()
    assert_one_valid_row_per_key(warehouse.read(trips.CLEAN_TRIPS).drop(MONTH), odd)


def test_trip_records_are_enriched_exactly_once(
    odd, warehouse, trip_files, run_with_a_stop
):
    lookups = odd.lookups()
    run_with_a_stop(
        lambda: trips.stream_enriched_trips(
            warehouse, trip_files, lookups, ONE_FILE_PER_BATCH
        ),
        commits=3,
    )
    assert_matches_sql(
        warehouse.read(trips.WIDE_TRIPS),
        odd.folder,
        streaming_sql.STREAM_ENRICH_TRIPS_SQL,
    )


@pytest.mark.parametrize("commits", [3, 6, 7])
def test_hourly_demand_counts_each_trip_exactly_once(
    odd, trip_files, run_with_a_stop, commits
):
    warehouse = odd.new_warehouse(ZONES)
    zones_df = warehouse.read(ZONES)
    run_with_a_stop(
        lambda: trips.stream_hourly_demand(
            warehouse, trip_files, zones_df, ONE_FILE_PER_BATCH
        ),
        commits,
    )
    demand_df = warehouse.read(trips.HOURLY_DEMAND)
    assert_matches_sql(
        demand_df, odd.folder, streaming_sql.STREAM_HOURLY_COUNTY_DEMAND_SQL
    )


def test_dropping_either_demand_table_recomputes_counts(odd, trip_files):
    warehouse = odd.new_warehouse(ZONES)
    trips.stream_hourly_demand(
        warehouse, trip_files, warehouse.read(ZONES)
    ).awaitTermination()
    for name in (trips.COUNTED_TRIPS, trips.HOURLY_DEMAND):
        warehouse.table(name).drop()
        trips.stream_hourly_demand(
            warehouse, trip_files, warehouse.read(ZONES)
        ).awaitTermination()
        demand_df = warehouse.read(trips.HOURLY_DEMAND)
        assert_matches_sql(
            demand_df, odd.folder, streaming_sql.STREAM_HOURLY_COUNTY_DEMAND_SQL
        )


def test_dropping_clean_trips_table_resets_quarantine(odd, warehouse, trip_files):
    for _ in range(2):
        warehouse.table(trips.CLEAN_TRIPS).drop()
        trips.stream_clean_trips(warehouse, trip_files).awaitTermination()
    assert_matches_sql(
        get_quarantine_table(warehouse, trips.CLEAN_TRIPS).read(),
        odd.folder,
        loading_sql.QUARANTINE_TRIPS_SQL,
    )


def test_rewrite_between_runs_does_not_double_count_trips(
    odd, trip_files, stopped_after
):
    warehouse = odd.new_warehouse(ZONES)
    with stopped_after(commits=5):
        trips.stream_hourly_demand(
            warehouse, trip_files, warehouse.read(ZONES), ONE_FILE_PER_BATCH
        ).awaitTermination()
    for name in (trips.COUNTED_TRIPS, trips.HOURLY_DEMAND):
        warehouse.table(name).rewrite(lambda df: df, "gather")
    trips.stream_hourly_demand(
        warehouse, trip_files, warehouse.read(ZONES), ONE_FILE_PER_BATCH
    ).awaitTermination()
    demand_df = warehouse.read(trips.HOURLY_DEMAND)
    assert_matches_sql(
        demand_df, odd.folder, streaming_sql.STREAM_HOURLY_COUNTY_DEMAND_SQL
    )


@pytest.mark.parametrize("commits", [2, 3])
def test_readings_from_two_sources_are_aggregated_exactly_once(
    odd, warehouse, tmp_path, run_with_a_stop, commits
):
    specs = [
        write_round_robin_files(
            odd.raw(AIR_QUALITY), odd.specs[AIR_QUALITY], tmp_path / "source"
        ),
        write_round_robin_files(
            odd.read(UPDATES[AIR_QUALITY]),
            odd.update_specs[AIR_QUALITY],
            tmp_path / "updates",
        ),
    ]
    run_with_a_stop(
        lambda: air.stream_county_readings(warehouse, specs, ONE_FILE_PER_BATCH),
        commits,
    )
    expected_sql = streaming_sql.STREAM_COUNTY_AIR_READINGS_SQL
    assert_matches_sql(air.current_county_readings(warehouse), odd.folder, expected_sql)
    air.compact_county_readings(warehouse)
    assert_matches_sql(warehouse.read(air.COUNTY_READINGS), odd.folder, expected_sql)


def test_late_readings_do_not_cause_write_amplification(
    sample, warehouse, tmp_path, stopped_after
):
    update_spec = dataclasses.replace(
        sample.update_specs[AIR_QUALITY], source=f"{tmp_path}/drops/*"
    )
    specs = [sample.deliver(AIR_QUALITY), update_spec]

    def ingest_and_count_written_rows():
        air.stream_county_readings(warehouse, specs).awaitTermination()
        return sum(
            pq.read_metadata(path).num_rows
            for path in Path(warehouse.root).rglob("*.parquet")
        )

    written_count = ingest_and_count_written_rows()
    for drop_no in range(1, 5):
        batch_df = (
            sample.read(UPDATES[AIR_QUALITY])
            .filter(F.col(DROP_NO) == drop_no)
            .drop(DROP_NO)
        )
        export_files(batch_df, f"{tmp_path}/drops/{drop_no}", "csv")
        previous_count = written_count
        written_count = ingest_and_count_written_rows()
        assert 0 < written_count - previous_count <= batch_df.count()

    with stopped_after(commits=1):
        air.compact_county_readings(warehouse)
    air.compact_county_readings(warehouse)
    assert_matches_sql(
        warehouse.read(air.COUNTY_READINGS),
        sample.folder,
        streaming_sql.STREAM_COUNTY_AIR_READINGS_SQL,
    )


def test_lost_checkpoint_raises_instead_of_skipping_rows(spark, warehouse):
    table = warehouse.table("numbers")
    table.create_if_absent(spark.range(1).schema)
    MicroBatch(spark.range(1), "numbers", 5).append_once(table, spark.range(1))
    with pytest.raises(RuntimeError, match="progress folder was lost"):
        MicroBatch(spark.range(1), "numbers", 0).append_once(table, spark.range(1))

"""Test that incremental loads insert only new rows, exactly once, regardless of when a run is interrupted."""

import dataclasses
import hashlib
import json
import os
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside.jobs import cleaning, ledgers, updates
from kerbside.operators.broadcast import MAX_BROADCAST_BYTES
from kerbside.operators.merge import MAX_TIME_RANGES, find_new_rows
from kerbside.operators.rules import rejected_rows
from kerbside.plans import updating, updating_sql
from kerbside.plans.archive import DROP_NO, UPDATES
from kerbside.sources.files import export_files, from_records
from kerbside.tables import AIR_QUALITY, TRIPS, WEATHER, WIDE_TRIPS
from tests.compare import assert_matches_sql, row_multiset

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
COLUMNS = "at timestamp, a int, b int"
# Spark's hash skips nulls, so (1, null) and (null, 1) collide and only the final comparison tells them apart.
RECORDS = st.lists(
    st.fixed_dictionaries(
        {
            "at": st.sampled_from(
                [
                    None,
                    EPOCH,
                    EPOCH - timedelta(microseconds=1),
                    EPOCH + timedelta(weeks=900),
                ]
            ),
            "a": st.sampled_from([None, 1]),
            "b": st.sampled_from([None, 0, 1]),
        }
    ),
    max_size=15,
)


@pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_BYTES, 0], ids=["small batch", "large batch"]
)
@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(batch=RECORDS, target=RECORDS)
def test_find_new_rows_returns_rows_missing_from_target(spark, limit, batch, target):
    new_df = find_new_rows(
        from_records(spark, batch, COLUMNS), from_records(spark, target, COLUMNS), limit
    )
    expected = Counter(
        frozenset(record.items()) for record in batch if record not in target
    )
    assert (
        Counter(frozenset(record.items()) for record in new_df.toArrow().to_pylist())
        == expected
    )


def test_batch_exceeding_max_time_ranges_is_fully_compared(spark):
    records = [
        {"at": EPOCH + timedelta(weeks=i * i)} for i in range(3 * MAX_TIME_RANGES)
    ]
    assert (
        find_new_rows(
            from_records(spark, records, COLUMNS),
            from_records(spark, records[1:], COLUMNS),
        ).count()
        == 1
    )


def test_column_missing_from_batch_is_treated_as_null(spark):
    target_df = from_records(spark, [{"a": 1}, {"a": 2, "b": 2}], "a int, b int")
    assert row_multiset(find_new_rows(target_df.select("a"), target_df)) == {
        (2, None): 1
    }


@pytest.mark.parametrize("commits", [1, 2, 3, 4, 5, 6, 8])
def test_file_drops_are_loaded_and_logged_exactly_once_after_restart(
    odd, stopped_after, commits
):
    warehouse = odd.new_warehouse(TRIPS)
    spec = odd.deliver_drops(TRIPS)
    with stopped_after(commits):
        updates.load_drops(warehouse, spec)
    log_df = updates.load_drops(warehouse, spec)
    assert_matches_sql(log_df, odd.folder, updating_sql.RESUME_TRIP_LOADS_SQL)
    assert warehouse.read(TRIPS).count() == max(
        entry.rows_after for entry in log_df.collect()
    )


@pytest.mark.parametrize("commits", [2, 4, 5, 6, 7, 8, 9])
def test_restarted_cycle_applies_and_logs_batch_exactly_once(
    odd, stopped_after, commits
):
    warehouse = odd.new_warehouse(WEATHER)
    specs = [odd.deliver_updates(WEATHER)]
    with stopped_after(commits):
        updates.run_update_cycle(warehouse, specs)
    monitor_df = updates.run_update_cycle(warehouse, specs)
    assert_matches_sql(
        warehouse.read(WEATHER), odd.folder, updating_sql.MERGE_WEATHER_UPDATES_SQL
    )
    assert row_multiset(monitor_df.select("schema_version", "table_version")) == {
        (1, 1): 1
    }
    assert row_multiset(ledgers.read_registry(warehouse).select("schema_version")) == {
        (0,): 1,
        (1,): 1,
    }


def test_source_files_are_loaded_once_until_table_is_replaced(sample, tmp_path):
    warehouse = sample.new_warehouse(WEATHER)
    updates_df = sample.read(UPDATES[WEATHER])
    landing_dir = tmp_path / "in box"
    spec = dataclasses.replace(sample.update_specs[WEATHER], source=str(landing_dir))
    first_df, second_df = (
        updates_df.filter(condition).drop(DROP_NO)
        for condition in ("drop_no < 4", "drop_no = 4")
    )

    def run_and_get_counts():
        return [
            load.processed_records
            for load in updates.run_update_cycle(warehouse, [spec]).collect()
        ]

    export_files(first_df, f"{landing_dir}/first", "csv")
    assert run_and_get_counts() == [first_df.count()]
    cleaning_commit = cleaning.clean_table(warehouse, spec)

    (landing_dir / "only a header 100%.csv").write_text(
        ",".join(first_df.columns) + "\n"
    )
    for source_file in landing_dir.glob("first/*.csv"):
        os.utime(source_file, (0, 0))
    assert run_and_get_counts() == [first_df.count()]
    assert warehouse.table(WEATHER).commit() == cleaning_commit

    export_files(second_df, f"{landing_dir}/second", "csv")
    assert (
        run_and_get_counts()
        == run_and_get_counts()
        == [first_df.count(), second_df.count()]
    )

    warehouse.table(WEATHER).replace(sample.clean(WEATHER), change_schema=True)
    assert run_and_get_counts() == [
        first_df.count(),
        second_df.count(),
        updates_df.count(),
    ]


def test_empty_source_folder_logs_no_load(odd, tmp_path):
    empty_source_spec = dataclasses.replace(
        odd.update_specs[TRIPS], source=f"{tmp_path}/*.parquet"
    )
    assert updates.run_update_cycle(
        odd.new_warehouse(TRIPS), [empty_source_spec]
    ).isEmpty()


def test_merge_with_only_valid_excludes_invalid_rows(odd):
    warehouse = odd.new_warehouse(TRIPS)
    merge_result = updates.merge_update_folder(
        warehouse, odd.deliver_updates(TRIPS), only_valid=True
    )
    assert (merge_result.processed_records, merge_result.inserted_records) == (12, 6)
    assert rejected_rows(warehouse.read(TRIPS), odd.specs[TRIPS]).isEmpty()


@pytest.mark.parametrize("archive", ["sample_dir", "odd_dir", "empty_dir"])
def test_monitor_records_counts_for_each_applied_load(spark, request, archive):
    folder = request.getfixturevalue(archive)
    monitor_df = updating.run_update_cycle(spark, folder).filter(
        "execution_start_time <= execution_end_time"
    )
    assert_matches_sql(
        monitor_df.drop("execution_start_time", "execution_end_time"),
        folder,
        updating_sql.LOAD_COUNTS_SQL,
    )


@pytest.mark.parametrize("archive", ["sample_dir", "odd_dir", "empty_dir"])
def test_history_records_row_counts_for_each_commit(spark, request, archive):
    folder = request.getfixturevalue(archive)
    history_df = updating.record_commit_history(spark, folder).filter(
        "committed_at <= current_timestamp()"
    )
    assert_matches_sql(
        history_df.drop("committed_at"), folder, updating_sql.COMMIT_COUNTS_SQL
    )


def test_schema_version_increments_only_for_tables_with_new_columns(spark, odd_dir):
    registry = updating.register_schema_versions(spark, odd_dir).collect()
    assert sorted(entry[:4] for entry in registry) == [
        (AIR_QUALITY, 0, 0, 3),
        (AIR_QUALITY, 1, 1, 4),
        (WIDE_TRIPS, 0, 0, 17),
        (TRIPS, 0, 0, 6),
        (WEATHER, 0, 0, 9),
        (WEATHER, 1, 1, 10),
    ]
    for entry in registry:
        assert (
            entry.schema_hash == hashlib.sha256(entry.schema_json.encode()).hexdigest()
        )
        assert entry.column_count == len(json.loads(entry.schema_json)["fields"])


def test_reverting_to_earlier_schema_creates_new_version(spark, warehouse):
    versions = []
    for columns in (["id"], ["nullif(id, 5) AS id"], ["id", "1 AS more"], ["id"]):
        warehouse.table("numbers").replace(
            spark.range(1).selectExpr(*columns), change_schema=True
        )
        versions.append(ledgers.current_schema_version(warehouse, "numbers"))
    assert versions == [0, 0, 1, 2]
    registry_df = ledgers.read_registry(warehouse).select(
        "schema_version", "table_version"
    )
    assert sorted(registry_df.collect()) == [(0, 0), (1, 2), (2, 3)]

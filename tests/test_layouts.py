"""Tests for partitioned copies of the trips table and the benchmarks that compare them."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from kerbside.jobs import layouts, tuning
from kerbside.jobs.layouts import (
    BY_COUNTY,
    BY_DATE,
    PARTITIONED_LAYOUTS,
    LAYOUT_TABLES,
    PLAIN,
)
from kerbside.plans import reporting, reporting_sql, storing, storing_sql
from kerbside.tables import BASE_TABLES, TRIPS, ZONES
from tests.compare import assert_matches_sql, input_file_paths, run_sql


@pytest.fixture(scope="module")
def stored(odd):
    warehouse = odd.new_warehouse(*BASE_TABLES)
    for layout in PARTITIONED_LAYOUTS:
        layouts.store_copy(warehouse, layout)
    return warehouse


@pytest.mark.parametrize(
    ("layout", "column"), [(BY_DATE, "trip_date"), (BY_COUNTY, "county")]
)
def test_partition_values_map_one_to_one_to_directories(stored, layout, column):
    partition_dir = F.regexp_extract(F.input_file_name(), "(.*)/", 1)
    pairs = set(
        layouts.read_layout(stored, layout).select(column, partition_dir).collect()
    )
    values, directories = zip(*pairs, strict=True)
    assert len(pairs) == len(set(values)) == len(set(directories)) > 5


def corrupt_files(df, unless):
    """Corrupt the input files not matched by ``unless``, so that any query that opens one fails."""
    paths_to_corrupt = [path for path in input_file_paths(df) if not unless(path)]
    assert paths_to_corrupt
    for path in paths_to_corrupt:
        path.write_bytes(b"not Parquet")


def test_date_range_report_prunes_other_partitions(odd, warehouse):
    layouts.partition_by_date(warehouse, odd.clean(TRIPS))
    partitions_in_range = {"trip_date=2024-03-04", "trip_date=2024-03-10"}
    corrupt_files(
        layouts.read_layout(warehouse, BY_DATE),
        unless=lambda path: path.parent.name in partitions_in_range,
    )
    report_df = layouts.report_date_range(
        warehouse, odd.clean(ZONES), date(2024, 3, 4), date(2024, 3, 10)
    )
    assert_matches_sql(report_df, odd.folder, storing_sql.DATE_RANGE_REPORT_SQL)


def test_county_layout_preserves_names_and_prunes_partitions(spark, warehouse, plan_of):
    names = [
        "Doña Ana",
        "Doéa Ana",
        "Kings, East",
        "x" * 300,
        "x" * 299,
        " a/b ",
        "007",
    ]
    zones_df = spark.createDataFrame(list(enumerate(names)), ["location_id", "county"])
    layouts.partition_by_county(
        warehouse, spark.range(len(names)).toDF("pu_location_id"), zones_df
    )
    warehouse.register_views()
    for row in enumerate(names):
        query = f"SELECT pu_location_id, county FROM {LAYOUT_TABLES[BY_COUNTY]} WHERE county = ?"
        assert spark.sql(query, [row[1]]).collect() == [row]

    corrupt_files(
        layouts.read_layout(warehouse, BY_COUNTY),
        unless=lambda path: "Kings" in path.parent.name,
    )
    county_df = layouts.read_county(warehouse, "Kings, East")
    assert re.search(
        r"PartitionFilters: \[.*county_key#\d+ = Kings__East-", plan_of(county_df)
    )
    assert county_df.collect() == [(2, "Kings, East")]


def test_overwriting_copy_removes_stale_partitions(odd, warehouse):
    layouts.partition_by_date(warehouse, odd.clean(TRIPS))
    layouts.partition_by_date(warehouse, odd.clean(TRIPS).filter("pu_datetime IS NULL"))
    assert {
        row.trip_date for row in layouts.read_layout(warehouse, BY_DATE).collect()
    } == {None}
    for layout in PARTITIONED_LAYOUTS:
        layouts.drop_copy(warehouse, layout)
        assert not warehouse.table(LAYOUT_TABLES[layout]).exists()


def test_drop_copy_rejects_base_trips_table(stored):
    with pytest.raises(ValueError, match="copies"):
        layouts.drop_copy(stored, PLAIN)


def test_storage_report_counts_rows_and_partitions(spark, odd):
    report = {
        row.layout: row
        for row in storing.layout_storage_report(spark, odd.folder).collect()
    }
    trips = odd.located_trips().toArrow().to_pylist()
    days = {trip["pu_datetime"] and trip["pu_datetime"].date() for trip in trips}
    counties = [trip["pu_county"] for trip in trips if trip["pu_county"]]
    assert {
        layout: (row.row_count, row.partition_count) for layout, row in report.items()
    } == {
        PLAIN: (len(trips), 0),
        BY_DATE: (len(trips), len(days)),
        BY_COUNTY: (len(counties), len(set(counties))),
    }
    assert all(
        row.size_bytes > row.file_count >= max(row.partition_count, 1)
        for row in report.values()
    )


def test_storage_report_includes_empty_layouts(spark, empty_dir):
    report = storing.layout_storage_report(spark, empty_dir).collect()
    assert sorted(report) == sorted((layout, 0, 0, 0, 0) for layout in LAYOUT_TABLES)


def test_query_suite_results_are_independent_of_layout_and_join_strategy(
    spark, odd_dir
):
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    results_df = reporting.demand_query_suite(
        no_broadcast_session, odd_dir, by_date=True
    )
    assert_matches_sql(results_df, odd_dir, reporting_sql.DEMAND_QUERY_SUITE_SQL)


@pytest.fixture
def timed_plans(spark, stored, plan_of, monkeypatch):
    """Return a function that runs a benchmark and pairs each case's labels with the query plan that was timed."""
    labels = []
    plans = []
    original_seconds = tuning.BenchmarkCase.seconds
    original_evaluate = tuning.evaluate

    def capture_labels(case):
        labels.append(case.labels)
        return original_seconds(case)

    def capture_plan(df):
        plans.append(
            f"{plan_of(df.select('*'))} split={spark.conf.get('spark.sql.files.maxPartitionBytes')}"
        )
        original_evaluate(df)

    def run_benchmark(benchmark, expected_case_count):
        conf_before = spark.conf.getAll
        timings = benchmark(stored, runs=1).collect()
        assert (
            len({row[:-4] for row in timings})
            == len(timings)
            == len(plans)
            == expected_case_count
        )
        assert all(
            0 < row.min_seconds <= row.mean_seconds <= row.max_seconds
            for row in timings
        )
        assert spark.conf.getAll == conf_before
        assert not stored.read(TRIPS).storageLevel.useMemory
        return zip(labels, plans, strict=True)

    monkeypatch.setattr(tuning.BenchmarkCase, "seconds", capture_labels)
    monkeypatch.setattr(tuning, "evaluate", capture_plan)
    return run_benchmark


def test_layout_benchmark_scans_matching_table(timed_plans):
    for labels, plan in timed_plans(tuning.benchmark_layouts, 12):
        assert (LAYOUT_TABLES[BY_DATE] in plan) == (labels["layout"] == BY_DATE)


def test_join_and_cache_benchmark_plans_match_labels(timed_plans):
    for labels, plan in timed_plans(tuning.benchmark_joins_and_cache, 20):
        assert ("BroadcastHashJoin" in plan) == (labels["join_method"] == "broadcast")
        assert ("SortMergeJoin" in plan) == (labels["join_method"] == "shuffle")
        assert ("InMemoryTableScan" in plan) == labels["cached"]


def test_benchmark_runs_with_and_without_adaptive_execution(timed_plans):
    for labels, plan in timed_plans(tuning.benchmark_adaptive_execution, 12):
        assert ("AdaptiveSparkPlan" in plan) == labels["adaptive"]
        assert "Broadcast" not in plan


def test_sweep_applies_each_split_size_and_shuffle_partition_count(timed_plans):
    for labels, plan in timed_plans(tuning.sweep_scan_and_shuffle, 16):
        assert re.search(
            rf"Exchange hashpartitioning\(.*, {labels['shuffle_partitions']}\)", plan
        )
        assert plan.endswith(f"split={labels['split_megabytes']}m")


@pytest.mark.parametrize("archive", ["odd_dir", "empty_dir"])
def test_county_benchmark_times_full_writes_and_reports(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    report_rows = run_sql(data_dir, storing_sql.REPORTS_ACROSS_LAYOUTS_SQL).to_pylist()
    expected = Counter((row["layout"], row["report"]) for row in report_rows)
    for layout in (PLAIN, BY_DATE):
        expected[layout, "write"] = len(
            run_sql(data_dir, storing_sql.PARTITION_TRIPS_BY_DATE_SQL)
        )
    expected[BY_COUNTY, "write"] = len(
        run_sql(data_dir, storing_sql.PARTITION_TRIPS_BY_COUNTY_SQL)
    )
    steps = storing.county_layout_benchmark(spark, data_dir).collect()
    assert len({step[:2] for step in steps}) == len(steps) == 12
    assert all(
        step.row_count == expected[step[:2]] and step.seconds > 0 for step in steps
    )

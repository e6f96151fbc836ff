"""Tests for approximate profiling error bounds, unbiased and reproducible sampling, and deterministic row indexing."""

import json
import math
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from kerbside.operators.numbering import add_row_index
from kerbside.operators.profiling import describe_columns
from kerbside.operators.sampling import sample_file_rows
from kerbside.plans import monitoring_sql, profiling, reporting
from kerbside.plans.archive import Archive
from kerbside.plans.monitoring import TABLE_COMMITS
from kerbside.reports.monitoring import schema_versions
from kerbside.reports.schemas import column_changes
from kerbside.reports.sources import MONITOR_FIELDS
from kerbside.session import session_settings
from kerbside.sources.files import read_csv
from kerbside.tables import AIR_QUALITY, TRIPS
from tests.compare import (
    assert_matches_sql,
    assert_summary_matches,
    row_multiset,
    run_sql,
)


@pytest.mark.parametrize("archive", ["larger_sample_dir", "odd_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    estimates = profiling.approx_distinct_profile(spark, data_dir).collect()
    count_sql = "SELECT [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM "
    exact = {
        table: run_sql(data_dir, count_sql + table).to_pylist()[0]
        for table in ("raw_trips", "raw_air_quality")
    }
    assert len(estimates) == sum(map(len, exact.values()))
    for row in estimates:
        value_count, distinct_count = exact[row.table_name][row.column_name]
        assert row.value_count == value_count
        assert abs(row.distinct_estimate - distinct_count) <= 0.05 * distinct_count


@pytest.mark.parametrize("archive", ["sample", "odd"])
def test_county_summary_statistics_match_trips(spark, request, archive):
    archive = request.getfixturevalue(archive)
    seconds = F.timestamp_diff("SECOND", "pu_datetime", "do_datetime")
    trips = (
        archive.located_trips()
        .filter("pu_county IS NOT NULL")
        .withColumn("trip_seconds", seconds)
        .collect()
    )
    summaries = reporting.summarize_trips_per_county(spark, archive.folder).collect()
    assert len(summaries) == 3 * len({trip.pu_county for trip in trips})
    for summary in summaries:
        assert_summary_matches(
            summary,
            [
                trip[summary.column_name]
                for trip in trips
                if trip.pu_county == summary.county
            ],
        )


@pytest.mark.parametrize("archive", ["sample_dir", "odd_dir", "empty_dir"])
def test_every_monitor_gets_unique_sequential_index(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    readings = (
        Archive(spark, data_dir).raw(AIR_QUALITY).select(*MONITOR_FIELDS).collect()
    )
    monitors = {tuple(field or None for field in reading) for reading in readings}
    indexed_rows = profiling.index_air_monitors(spark, data_dir).collect()
    assert {row[:-1] for row in indexed_rows} == monitors
    assert sorted(row.idx for row in indexed_rows) == list(range(len(monitors)))


def test_row_index_restarts_per_group_and_is_partition_invariant(spark):
    df = spark.range(300).selectExpr("IF(id < 200, 'large', 'small') AS kind", "id")
    indexed_rows = row_multiset(add_row_index(df, within=["kind"], buckets=7))
    assert indexed_rows == row_multiset(
        add_row_index(df.repartition(5), within=["kind"], buckets=7)
    )
    expected = [("large", idx) for idx in range(200)] + [
        ("small", idx) for idx in range(100)
    ]
    assert sorted((kind, idx) for kind, _, idx in indexed_rows) == expected


def test_samples_two_percent_per_zone_regardless_of_file_splits(
    spark, larger_sample_dir
):
    raw_df = Archive(spark, larger_sample_dir).raw(TRIPS)
    sampled_df = profiling.sample_trips(spark, larger_sample_dir)
    for group_col in (F.lit(1), F.col("pulocationid"), F.month("tpep_pickup_datetime")):
        sampled_counts = row_multiset(sampled_df.select(group_col))
        for value, row_count in row_multiset(raw_df.select(group_col)).items():
            assert abs(
                sampled_counts[value] - 0.02 * row_count
            ) <= 3 + 0.84 * math.sqrt(row_count)
    sampled_rows = row_multiset(sampled_df)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "64k"}):
        assert (
            row_multiset(profiling.sample_trips(spark, larger_sample_dir))
            == sampled_rows
        )
    assert sampled_rows <= row_multiset(raw_df)


def test_duplicate_rows_are_sampled_independently(spark, tmp_path):
    spark.range(10_000).selectExpr("'same' AS text").write.parquet(f"{tmp_path}/copies")
    assert (
        900
        < sample_file_rows(spark.read.parquet(f"{tmp_path}/copies"), 0.1).count()
        < 1_100
    )


@pytest.mark.parametrize("versions_per_block", [1, 3])
def test_detects_schema_changes_across_block_boundaries(
    spark, larger_sample_dir, versions_per_block
):
    versions_df = schema_versions(
        Archive(spark, larger_sample_dir).read(TABLE_COMMITS), versions_per_block
    )
    assert_matches_sql(
        versions_df, larger_sample_dir, monitoring_sql.SCHEMA_VERSIONS_FROM_HISTORY_SQL
    )


@pytest.mark.parametrize("archive", ["sample_dir", "odd_dir", "empty_dir"])
def test_schema_inference_preserves_all_values(spark, request, archive):
    data_dir = request.getfixturevalue(archive)
    raw_columns = run_sql(data_dir, "FROM raw_weather").to_pydict()
    column_stats = profiling.describe_inferred_weather(spark, data_dir).collect()
    assert [row.column_name for row in column_stats] == list(raw_columns)
    for row in column_stats:
        values = [value for value in raw_columns[row.column_name] if value]
        assert row.value_count == len(values)
        expected_mean = (
            None
            if row.data_type == "string"
            else pytest.approx(fmean(map(float, values)))
        )
        assert row.mean == expected_mean


def test_types_are_inferred_from_all_values(spark, tmp_path):
    lines = [
        "whole,decimal,word,comma,none,huge",
        "+1,85.0,1,1.5,,1e200",
        '-3, 1e1 ,trace,"12,5",,-1e200',
        ",,,,,",
    ]
    (tmp_path / "weather.csv").write_text("\n".join(lines))
    assert describe_columns(read_csv(spark, str(tmp_path))).collect() == [
        ("whole", "int", 2, -1, pytest.approx(8**0.5), -3, 1),
        ("decimal", "double", 2, 47.5, pytest.approx(75 / 2**0.5), 10, 85),
        ("word", "string", 2, None, None, None, None),
        ("comma", "string", 2, None, None, None, None),
        ("none", "string", 0, None, None, None, None),
        ("huge", "double", 2, 0, pytest.approx(2**0.5 * 1e200), -1e200, 1e200),
    ]


@pytest.mark.parametrize("versions_per_block", [1, 3, 100])
def test_column_changes_skip_malformed_schemas_for_any_block_size(
    spark, versions_per_block
):
    def make_schema_json(*fields):
        return json.dumps(
            {"fields": [{"name": name, "type": sql_type} for name, sql_type in fields]}
        )

    history = [
        "not JSON",
        make_schema_json(("a", "integer"), ("b", "string")),
        make_schema_json(("b", "string"), ("a", "integer"), ("a", "long")),
        '{"fields": [{"name": "a"}]}',
        '{"fields": 7}',
        make_schema_json(("A", "integer"), ("b", {"type": "struct", "fields": []})),
        make_schema_json(
            ("A", "integer"),
            ("b", {"type": "struct", "fields": [{"name": "c", "type": "long"}]}),
        ),
        f"[{make_schema_json()}]",
        make_schema_json(),
    ]
    commits_df = spark.createDataFrame(
        list(enumerate(history)), "table_version long, schema_json string"
    )
    commits_df = commits_df.selectExpr(
        "*", "'fares' AS table_name", "table_version AS committed_at"
    )
    assert sorted(
        row[2:] for row in column_changes(commits_df, versions_per_block).collect()
    ) == [
        (5, "A", "added", None, "integer"),
        (5, "a", "removed", "integer", None),
        (5, "b", "retyped", "string", "struct"),
        (8, "A", "removed", "integer", None),
        (8, "b", "removed", "struct", None),
    ]

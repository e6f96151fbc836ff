"""Test that writes to warehouse tables are atomic."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from kerbside.reports.storage import measure_warehouse, retired_files
from kerbside.sources.storage import ConcurrentWriteError, FileSystem, VersionLog
from kerbside.sources.warehouse import SchemaChangeError, TableNotFoundError
from tests.compare import row_multiset


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(4))
    return table


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize("write", ["replace", "append", "retain"])
def test_failed_write_leaves_table_unchanged(spark, table, write):
    failing_df = spark.range(9).selectExpr(
        "IF(id = 8, raise_error('executor lost'), id) AS id"
    )
    with pytest.raises(Exception, match="executor lost"):
        getattr(table, write)(
            (lambda _: failing_df) if write == "retain" else failing_df, write
        )
    assert (collect_sorted_ids(table.read()), table.commit().table_version) == (
        [0, 1, 2, 3],
        0,
    )


@pytest.mark.parametrize("partition_by", [None, "odd"])
def test_retried_task_rows_are_written_and_counted_exactly_once(
    spark, warehouse, partition_by
):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(50_000).selectExpr("id", "id % 2 AS odd")
    table = warehouse.table("retried")
    table.replace(
        df.mapInArrow(fail_at_end_of_first_attempt, df.schema),
        partition_by=partition_by,
    )
    assert table.commit().rows_after == table.read().count() == 50_000


def test_rewrite_preserves_stream_progress(spark, table):
    table.append(spark.range(3), properties={"stream": 7})
    original_rows = row_multiset(table.read())
    assert table.rewrite(lambda df: df.coalesce(1), "gather").properties == {
        "stream": 7
    }
    assert (row_multiset(table.read()), len(table.read().inputFiles())) == (
        original_rows,
        1,
    )


def test_commit_file_size_does_not_grow_with_history(spark, table):
    for batch_id in range(12):
        table.append(spark.range(1), properties={"stream": batch_id})
    sizes = [
        commit_file.stat().st_size
        for commit_file in sorted(Path(table.location, "versions").glob("*.json"))
    ]
    assert sizes[-1] - sizes[1] < 5


@pytest.mark.parametrize(
    ("commits", "expected"), [(0, [0, 1, 2, 3, 9]), (1, [0, 1, 2, 3, 8, 9])]
)
def test_direct_parquet_read_matches_committed_rows(
    spark, table, stopped_after, commits, expected
):
    with stopped_after(commits):
        table.append(spark.range(8, 9))
    table.append(spark.range(9, 10))
    assert collect_sorted_ids(spark.read.parquet(table.path())) == expected


def test_table_is_registered_as_view_until_dropped(spark, warehouse, table):
    warehouse.register_views()
    assert collect_sorted_ids(spark.table("numbers")) == [0, 1, 2, 3]
    table.drop()
    warehouse.register_views()
    assert not spark.catalog.tableExists("numbers")


def test_rewriting_table_from_itself_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    table.retain(lambda df: df.filter("id > 1"), "delete")
    assert collect_sorted_ids(table.read()) == [2, 3]
    assert collect_sorted_ids(snapshot_df) == [0, 1, 2, 3]


def test_rewrite_fails_on_concurrent_append_without_data_loss(spark, table):
    def filter_with_concurrent_append(df):
        table.append(spark.range(9, 10))
        return df.filter("id > 1")

    with pytest.raises(ConcurrentWriteError):
        table.retain(filter_with_concurrent_append, "delete")
    assert collect_sorted_ids(table.read()) == [0, 1, 2, 3, 9]


def test_incompatible_schema_is_rejected_unless_change_schema_is_set(spark, table):
    string_id_df = spark.range(1).selectExpr("'one' AS id")
    for write in (table.replace, table.append):
        with pytest.raises(SchemaChangeError):
            write(string_id_df)
    assert table.replace(string_id_df, change_schema=True).schema_version == 1


def test_append_evolves_schema_and_fills_missing_columns_with_null(spark, table):
    assert (
        table.append(spark.range(7, 8).selectExpr("'new' AS note", "id")).schema_version
        == 1
    )
    assert table.append(spark.range(8, 9)).schema_version == 1
    assert row_multiset(table.read().filter("id > 2")) == {
        (3, None): 1,
        (7, "new"): 1,
        (8, None): 1,
    }


def test_history_excludes_noop_writes(spark, table):
    assert table.append(spark.range(0)) is None
    assert table.retain(lambda df: df, "delete") is None
    table.append(spark.range(2))
    table.retain(lambda df: df.filter("id > 0"), "delete")
    history = (
        table.history()
        .orderBy("committed_at")
        .drop("table_name", "committed_at")
        .collect()
    )
    assert history == [
        (0, "replace", 4, 0, 4),
        (1, "append", 2, 0, 6),
        (2, "delete", 0, 2, 4),
    ]


def test_partitioned_append_preserves_existing_files(spark, warehouse):
    table = warehouse.table("parts")
    table.replace(
        spark.range(6).selectExpr("id", "nullif(id % 3, 0) AS part"),
        partition_by="part",
    )
    existing_files = table.read().inputFiles()

    commit = table.append(
        spark.range(9, 10).selectExpr("id", "CAST(NULL AS bigint) AS part")
    )

    assert (
        collect_sorted_ids(table.read().filter("part IS NULL")),
        commit.rows_after,
    ) == ([0, 3, 9], 7)
    assert set(existing_files) < set(table.read().inputFiles())


def test_drop_is_idempotent_and_deletes_no_files(spark, warehouse, table):
    file_count = len(table.read().inputFiles())
    table.drop()
    table.drop()
    warehouse.table("absent").drop()
    with pytest.raises(TableNotFoundError):
        table.read()
    assert warehouse.tables() == []
    assert retired_files(warehouse).count() == file_count
    assert table.replace(spark.range(1)).table_version == 2


def test_storage_metrics_include_only_current_files(spark, warehouse, table):
    table.replace(spark.range(100))
    sizes = [
        Path(uri.removeprefix("file://")).stat().st_size
        for uri in table.read().inputFiles()
    ]
    assert measure_warehouse(warehouse).collect() == [
        ("numbers", 100, 0, len(sizes), sum(sizes))
    ]


def test_version_log_length_matches_commit_count(spark, tmp_path):
    log = VersionLog(FileSystem(spark, str(tmp_path)), str(tmp_path))
    for version in range(20):
        assert len(log) == version
        log.add(version, {})


def test_version_cannot_be_committed_twice(spark, tmp_path):
    log = VersionLog(FileSystem(spark, str(tmp_path)), str(tmp_path))
    log.add(0, {"writer": "first"})
    with pytest.raises(ConcurrentWriteError):
        log.add(0, {"writer": "second"})
    assert log.latest() == {"writer": "first"}


def test_failed_folder_replace_keeps_current_version(warehouse):
    def fail_write(folder):
        raise OSError(f"No room in {folder}")

    model_folder = warehouse.folder("model")
    original_path = model_folder.replace(
        lambda folder: Path(folder).mkdir(parents=True)
    )
    with pytest.raises(OSError):
        model_folder.replace(fail_write)
    assert model_folder.path() == original_path

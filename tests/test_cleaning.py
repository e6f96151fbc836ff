"""Cleaning keeps only the first valid row per key in ascending sort order; validation only reports violations."""

import dataclasses
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbside.config import ColumnSpec, TableSpec
from kerbside.jobs import build, cleaning
from kerbside.operators.dedupe import clean_rows
from kerbside.operators.validation import check_table
from kerbside.plans import loading, loading_sql
from kerbside.plans.archive import SOURCES
from kerbside.sources.files import export_files, from_records
from kerbside.sources.warehouse import SchemaChangeError
from kerbside.tables import BASE_TABLES, TRIPS, WEATHER, ZONES
from tests.compare import assert_matches_sql, row_multiset

SPEC = TableSpec(
    name="fares",
    source="unused",
    format="csv",
    columns=(
        ColumnSpec("id", "int", ("id",)),
        ColumnSpec("fare", "float", ("fare",), expr="fare >= 0"),
        ColumnSpec("note", "string", ("note",)),
    ),
    primary_keys=("id",),
)
ROWS = st.tuples(
    st.sampled_from([None, 1, 2, 3]),
    st.sampled_from([None, -1.0, 0.0, 2.5]),
    st.sampled_from([None, "B", "a", "é"]),
)


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(ROWS, max_size=25))
def test_cleaning_matches_python_reference(spark, rows):
    valid_rows = [row for row in rows if row[1] is None or row[1] >= 0]
    rows_desc = sorted(
        valid_rows,
        key=lambda row: [(value is None, value) for value in row],
        reverse=True,
    )
    expected = {row[0]: row for row in rows_desc}.values()

    records = [dict(zip(SPEC.column_names, row, strict=True)) for row in rows]
    assert row_multiset(
        clean_rows(
            from_records(spark, records, "id int, fare float, note string"), SPEC
        )
    ) == Counter(expected)


def test_cleaning_is_noop_on_clean_table(odd):
    warehouse = odd.new_warehouse(TRIPS)
    for step in (cleaning.clean_table, cleaning.delete_invalid, cleaning.deduplicate):
        assert step(warehouse, odd.specs[TRIPS]) is None
    assert warehouse.table(TRIPS).retired_files().isEmpty()


def fares(spark, *rows):
    records = [dict(zip(SPEC.column_names, row, strict=True)) for row in rows]
    return from_records(spark, records, "id int, fare float, note string")


def test_deduplicates_appended_rows_within_batch_and_against_existing_rows(
    spark, warehouse
):
    table = warehouse.table(SPEC.name)
    table.replace(
        fares(
            spark,
            (None, 5, "a"),
            (1, 5, "a"),
            (1, 6, "a"),
            (2, 5, "a"),
            (3, 5, "a"),
            (4, 5, "a"),
        )
    )
    cleaning.clean_table(warehouse, SPEC)
    batch = fares(
        spark,
        (None, 4, "b"),
        (1, 4, "b"),
        (2, 5, "a"),
        (3, -1, "b"),
        (5, 1, "b"),
        (5, 1, "b"),
    )
    table.append(batch.withColumn("tip", F.lit(7)))
    assert cleaning.clean_table(warehouse, SPEC).rows_removed == 5
    assert row_multiset(table.read()) == Counter(
        [
            (None, 4, "b", 7),
            (1, 4, "b", 7),
            (2, 5, "a", 7),
            (3, 5, "a", None),
            (4, 5, "a", None),
            (5, 1, "b", 7),
        ]
    )


def test_cleaning_rescans_full_table_after_rules_keys_or_rows_change(spark, warehouse):
    table = warehouse.table(SPEC.name)
    table.replace(fares(spark, (1, 1, "a"), (1, 2, "a"), (2, 2, "a"), (3, 9, "b")))
    cleaning.clean_table(warehouse, SPEC)
    assert (
        cleaning.clean_table(
            warehouse, dataclasses.replace(SPEC, row_rules={"cap": "fare < 9"})
        ).rows_removed
        == 1
    )
    note_key_spec = dataclasses.replace(SPEC, primary_keys=("note",))
    assert cleaning.clean_table(warehouse, note_key_spec).rows_removed == 1
    table.rewrite(lambda df: df.union(df), "double")
    assert cleaning.clean_table(warehouse, note_key_spec).rows_removed == 1
    assert row_multiset(table.read()) == {(1, 1, "a"): 1}


def test_append_and_clean_work_after_cleaning_empties_table(spark, warehouse):
    table = warehouse.table(SPEC.name)
    table.replace(fares(spark, (1, -1, "a")))
    assert cleaning.clean_table(warehouse, SPEC).rows_after == 0
    assert cleaning.clean_table(warehouse, SPEC) is None
    table.append(fares(spark, (1, 2, "a"), (1, 1, "a")))
    cleaning.clean_table(warehouse, SPEC)
    assert row_multiset(table.read()) == {(1, 1, "a"): 1}


def test_union_of_quarantined_and_valid_rows_equals_input(odd, warehouse):
    quarantined_df = cleaning.write_with_quarantine(
        warehouse, odd.converted(TRIPS), odd.specs[TRIPS]
    )
    assert row_multiset(quarantined_df.drop("failed_rules")) + row_multiset(
        warehouse.read(TRIPS)
    ) == row_multiset(odd.converted(TRIPS))


def test_validation_reports_missing_columns_and_type_mismatches(spark, odd):
    df = spark.range(2).selectExpr(
        "id AS location_id", "'North' AS county", "1 AS extra"
    )
    failed_checks = (
        check_table(df, odd.specs[ZONES]).filter("NOT passed").drop("passed")
    )
    assert set(row_multiset(failed_checks)) == {
        ("columns_present", "*", 1),
        ("column_types", "*", 1),
        ("not_null", "zone", 2),
    }


def test_validation_reports_source_schema_drift(spark, odd, tmp_path):
    drifted_sources = {
        WEATHER: odd.raw(WEATHER).drop("coco"),
        TRIPS: odd.raw(TRIPS).withColumn("fare_amount", F.array("fare_amount")),
    }
    for table, source in SOURCES.items():
        drifted_sources.get(table, odd.raw(table)).write.parquet(
            f"{tmp_path}/{source}.parquet"
        )
    checks = loading.validate_tables(spark, str(tmp_path))
    assert checks.count() == 20
    assert set(
        row_multiset(checks.filter("check_name LIKE 'column%' AND NOT passed"))
    ) == {
        (WEATHER, "columns_present", "*", 1, False),
        (TRIPS, "column_types", "*", 1, False),
    }


def test_load_warns_on_missing_column_and_fails_on_missing_key(
    odd, warehouse, tmp_path, caplog
):
    def load_without(field):
        export_files(odd.raw(WEATHER).drop(field), f"{tmp_path}/{field}", "csv")
        build.load_clean_tables(
            warehouse,
            [dataclasses.replace(odd.specs[WEATHER], source=f"{tmp_path}/{field}")],
        )

    load_without("coco")
    with pytest.raises(SchemaChangeError, match="datetime"):
        load_without("obs_hour")
    assert "columns_present" in caplog.text
    assert row_multiset(warehouse.read(WEATHER)) == row_multiset(
        odd.clean(WEATHER).withColumn("coco", F.lit(None))
    )


def test_interrupted_build_can_be_rerun(odd, warehouse, stopped_after, caplog):
    specs = [odd.deliver(name) for name in BASE_TABLES]
    with stopped_after(commits=2):
        build.build_warehouse(warehouse, specs)
    assert_matches_sql(
        build.build_warehouse(warehouse, specs),
        odd.folder,
        loading_sql.BUILD_WAREHOUSE_SQL,
    )
    assert "range:fare_amount" in caplog.text


def test_storage_report_covers_all_built_tables(spark, odd_dir):
    report = loading.warehouse_storage_report(spark, odd_dir).filter(
        "file_count > 0 AND size_bytes > 0"
    )
    row_counts_sql = f"SELECT table_name, stored_rows AS row_count FROM ({loading_sql.BUILD_WAREHOUSE_SQL})"
    assert_matches_sql(
        report.select("table_name", "row_count"), odd_dir, row_counts_sql
    )

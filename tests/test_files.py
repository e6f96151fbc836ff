"""Tests that source file I/O preserves text exactly and never silently misreads a file."""

import dataclasses
import itertools

import pytest

from kerbside.config import table_specs
from kerbside.session import session_settings
from kerbside.sources.files import (
    export_files,
    from_records,
    read_csv,
    read_source,
    read_source_stream,
)
from kerbside.tables import AIR_QUALITY, ZONES
from tests.compare import row_multiset


def make_zones_spec(source):
    return dataclasses.replace(table_specs()[ZONES], source=str(source))


def test_csv_round_trip_preserves_text(spark, tmp_path):
    # Generate every short combination of characters that need special handling in CSV.
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product('a ,"\\\n\r\t#é', repeat=length)
    ]
    records = [
        {"first": text, "last": text} for text in [*texts, "x" * 100_000, "null", None]
    ]
    df = from_records(spark, records, "first string, last string")
    export_files(df, str(tmp_path / "out"), "csv")
    assert row_multiset(
        read_source(spark, make_zones_spec(tmp_path / "out"))
    ) == row_multiset(df)


def test_glob_reads_crlf_and_lf_files(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"id,name\r\n1,one\r\n")
    (tmp_path / "b.csv").write_bytes(b"id,name\n2,two\n")
    (tmp_path / "notes.txt").write_text("not a delivery")
    assert row_multiset(read_source(spark, make_zones_spec(tmp_path / "*.csv"))) == {
        ("1", "one"): 1,
        ("2", "two"): 1,
    }


def test_mismatched_column_order_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,name\n1,one\n")
    (tmp_path / "b.csv").write_text("name,id\ntwo,2\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_source(spark, make_zones_spec(tmp_path)).collect()


def test_export_respects_file_count_and_supports_schema_inference(spark, tmp_path):
    output_dir = tmp_path / "out"
    export_files(
        spark.range(10).selectExpr("id", "id / 4 AS share"),
        str(output_dir),
        "csv",
        files=1,
    )
    assert len(list(output_dir.glob("*.csv"))) == 1
    assert read_csv(spark, str(output_dir)).dtypes == [
        ("id", "int"),
        ("share", "double"),
    ]


def test_export_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("kept")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        export_files(spark.range(1), str(tmp_path), "csv")
    assert (tmp_path / "kept.txt").exists()


def test_large_air_quality_file_is_split_across_partitions(spark, sample, tmp_path):
    spec = table_specs(str(tmp_path))[AIR_QUALITY]
    df = sample.raw(AIR_QUALITY)
    export_files(df, spec.source, spec.format, files=1)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        rows_per_partition = row_multiset(
            read_source(spark, spec).selectExpr("spark_partition_id()")
        )
    assert len(rows_per_partition) > 3
    assert rows_per_partition.total() == df.count()


def test_explicit_file_paths_are_not_expanded_as_globs(spark, tmp_path):
    for name in ("a", "[a]"):
        (tmp_path / f"{name}.csv").write_text(f"id\n{name}\n")
    spec = dataclasses.replace(
        table_specs()[AIR_QUALITY], files=(f"{tmp_path}/[a].csv",)
    )
    assert row_multiset(read_source(spark, spec)) == {("[a]",): 1}


def test_streaming_read_requires_explicit_schema(spark, tmp_path):
    with pytest.raises(ValueError, match="source_fields"):
        read_source_stream(spark, make_zones_spec(tmp_path), files_per_batch=1)

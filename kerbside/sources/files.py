"""Read and write source files in Parquet or CSV (with header) format."""

import re
from collections.abc import Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from kerbside.config import TableSpec
from kerbside.functions.parsing import finite, quote_identifier
from kerbside.session import WRITE_SETTINGS, session_settings

CSV_DIALECT = {"header": True, "escape": '"'}
# Fail on a mismatched header instead of silently misaligning the file's columns.
CSV_READ_OPTIONS = {**CSV_DIALECT, "enforceSchema": False}
CSV_WRITE_OPTIONS = {
    **CSV_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_ROWS_PER_FILE = 200_000


def read_raw_source(
    spark: SparkSession, spec: TableSpec, schema: StructType | None = None
) -> DataFrame:
    """Read the spec's file, directory or glob without type conversion. CSV fields are read as strings."""
    paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in spec.files] or [
        spec.source
    ]
    return spark.read.load(paths, spec.format, schema, **_reader_options(spec))


def read_source(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Read the raw source, interpreting timezone-naive timestamps as UTC."""
    df = read_raw_source(spark, spec)
    # Given TimestampType in the read schema, the Parquet reader does this natively, avoiding a per-row cast.
    fields = [
        StructField(f.name, TimestampType()) if f.dataType == TimestampNTZType() else f
        for f in df.schema
    ]
    return (
        df
        if fields == df.schema.fields
        else read_raw_source(spark, spec, StructType(fields))
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    line_breaks: bool = False,
) -> DataFrame:
    """Read CSV files with headers, using the given schema or inferring one from all rows.

    Spark infers a numeric type for 'NaN' and for some strings it then fails to parse, such as '12,5'. Columns
    containing such values are kept as strings.
    """

    def load(**options):
        return spark.read.options(**CSV_READ_OPTIONS, multiLine=line_breaks).csv(
            path, **options
        )

    def count_valid_values(df):
        values = (
            finite(name, sql_type) if sql_type == "double" else quote_identifier(name)
            for name, sql_type in df.dtypes
        )
        return df.agg(*map(F.count, values)).first()

    if schema is None:
        inferred_df = load(inferSchema=True)
        counts = zip(
            inferred_df.schema,
            count_valid_values(inferred_df),
            count_valid_values(load()),
            strict=True,
        )
        schema = StructType(
            [
                f if parsed == total else StructField(f.name, StringType())
                for f, parsed, total in counts
            ]
        )
    return load(schema=schema)


def read_source_stream(
    spark: SparkSession, spec: TableSpec, files_per_batch: int
) -> DataFrame:
    """Stream the spec's files, including those in subdirectories, using the declared schema."""
    if spec.source_schema is None:
        raise ValueError(
            f"{spec.name}: a streamed source must declare its source_fields"
        )
    return (
        spark.readStream.format(spec.format)
        .schema(spec.source_schema)
        .options(
            **_reader_options(spec),
            maxFilesPerTrigger=files_per_batch,
            recursiveFileLookup=True,
        )
        # By default Spark ignores files more than a week older than the latest file it has seen.
        .option("maxFileAge", "36500d")
        .load(_as_glob(spec.source))
    )


def export_files(
    df: DataFrame,
    output_dir: str,
    file_format: str,
    *,
    partition_by: Sequence[str] = (),
    files: int | None = None,
) -> None:
    """Write ``df`` to a new directory, split into ``files`` files if specified. Strings are preserved exactly."""
    writer = (df.repartition(files) if files else df).write.format(file_format)
    if file_format == "csv":
        writer = writer.options(
            **CSV_WRITE_OPTIONS, maxRecordsPerFile=0 if files else CSV_ROWS_PER_FILE
        )
    with session_settings(df.sparkSession, WRITE_SETTINGS):
        writer.partitionBy(*partition_by).save(output_dir)


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List the path, length and modification time of data files under ``paths`` without reading their contents."""
    with batched_file_listing(spark):
        files = spark.read.format("binaryFile").load(
            list(paths), recursiveFileLookup=True
        )
    return files.select("path", "length", "modificationTime")


def batched_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit parallel file listing to one task per core instead of one per directory."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from ledger or summary records, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def _reader_options(spec: TableSpec) -> dict[str, Any]:
    csv_options = {**CSV_READ_OPTIONS, "multiLine": spec.line_breaks}
    return {**(csv_options if spec.format == "csv" else {}), **spec.options}


def _as_glob(path: str) -> str:
    """Convert ``path`` to a glob. Streams reject single-file paths but accept globs matching a file or directory."""
    return f"{path[:-1]}[{path[-1]}]" if path[-1].isalnum() else path

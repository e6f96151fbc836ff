"""Convert source rows to a table's configured schema."""

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import ColumnSpec, TableSpec
from kerbside.functions import parsing
from kerbside.operators.reshape import aggregate_to_rows
from kerbside.sources.files import read_source

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOAT_TYPES = ("float", "double")


def read_converted(
    spark: SparkSession, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Read the spec's source files and convert them to the table schema."""
    return convert(read_source(spark, spec), spec, keep)


def convert(raw: DataFrame, spec: TableSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Cast rows to the table schema. Unparseable values become null; extra fields not in ``keep`` are dropped."""
    field_types = _field_types(raw)
    return raw.select(
        *(
            _convert_column(column, field_types).alias(column.name)
            for column in spec.columns
        ),
        *keep,
    )


def convert_lenient(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert for validation. Columns with a missing source are omitted; those that cannot be cast keep their type."""
    field_types = _field_types(raw)

    def try_convert(column: ColumnSpec) -> Column:
        converted = _convert_column(column, field_types)
        try:
            raw.select(converted)
        except AnalysisException:
            return F.col(parsing.quote_identifier(column.sources[0]))
        return converted

    available_columns = [
        column
        for column in spec.columns
        if all(source.lower() in field_types for source in column.sources)
    ]
    return raw.select(
        [try_convert(column).alias(column.name) for column in available_columns]
    )


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Add a no-op step that blocks predicate pushdown.

    Without it, Spark inlines the conversion into any filter on a converted column and parses the text again.
    """
    return df.selectExpr("inline(array(struct(*)))")


def conversion_losses(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the missing, unparseable and successfully parsed values in each non-string column."""
    field_types = _field_types(raw)
    columns = [column for column in spec.columns if column.type != "string"]
    status_df = raw.select(
        *(
            F.when(_any_empty(column.sources), "missing")
            .when(_convert_column(column, field_types).isNull(), "unreadable")
            .otherwise("readable")
            .alias(column.name)
            for column in columns
        )
    )
    return aggregate_to_rows(
        status_df,
        (
            {
                "column_name": name,
                "missing_count": F.count_if(status_df[name] == "missing"),
                "unreadable_count": F.count_if(status_df[name] == "unreadable"),
                "readable_count": F.count_if(status_df[name] == "readable"),
            }
            for name in status_df.columns
        ),
    )


def _convert_column(column: ColumnSpec, field_types: Mapping[str, str]) -> Column:
    if len(column.sources) == 4:
        return parsing.timestamp_from_parts(*column.sources)
    if len(column.sources) == 2:
        return parsing.timestamp_from_date_and_time(*column.sources)

    (source,) = column.sources
    source_type = field_types.get(source.lower())
    if column.type == "string":
        return parsing.text_or_null(source)
    if column.type == "timestamp" and source_type != "timestamp":
        return parsing.ntz_to_utc_timestamp(source)
    if column.type in FLOAT_TYPES:
        parse = parsing.number_from_text if source_type == "string" else parsing.finite
        return parse(source, column.type)
    if column.type in INTEGER_TYPES and source_type == "string":
        return parsing.integer_from_text(source, column.type)
    return F.expr(f"try_cast({parsing.quote_identifier(source)} AS {column.type})")


def _field_types(raw: DataFrame) -> dict[str, str]:
    return {name.lower(): sql_type for name, sql_type in raw.dtypes}


def _any_empty(fields: Sequence[str]) -> Column:
    return F.concat(*map(parsing.text_or_null, fields)).isNull()

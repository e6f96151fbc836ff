"""Column-level schema evolution derived from table commit histories."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.reports.monitoring import VERSIONS_PER_BLOCK
from kerbside.session import materialize


def column_changes(
    commits: DataFrame, versions_per_block: int = VERSIONS_PER_BLOCK
) -> DataFrame:
    """Return one row per column that a commit 'added', 'removed' or 'retyped' relative to the table's previous commit.

    Commits without a parseable schema are skipped. Nested types are compared by top-level type name, such as 'struct',
    and duplicate column names use the first occurrence. Commits may be skewed towards one table, so no window spans a
    full history: they are compared within version blocks, and each block's first schema with the previous block's last.
    """
    block_keys = ["table_name", "block"]
    block_window = Window.partitionBy(*block_keys).orderBy("table_version")
    # Most commits leave the schema JSON unchanged, so filter them out before parsing.
    parsed = materialize(
        commits.withColumn(
            "block", F.floor(F.col("table_version") / versions_per_block)
        )
        .withColumn("previous_json", F.lag("schema_json").over(block_window))
        .filter("schema_json IS DISTINCT FROM previous_json")
        .select(
            *block_keys,
            "table_version",
            "committed_at",
            _parse_schema_fields(F.col("schema_json")).alias("fields")
        )
    )
    valid_df = parsed.filter(
        F.forall(
            "fields",
            lambda field: field["name"].isNotNull() & field["type"].isNotNull(),
        )
    )
    last_schemas = valid_df.groupBy(*block_keys).agg(
        F.max_by("fields", "table_version").alias("last")
    )
    previous_block_schema = (
        F.lag("last")
        .over(Window.partitionBy("table_name").orderBy("block"))
        .alias("inherited")
    )
    schema_history = valid_df.join(
        last_schemas.select(*block_keys, previous_block_schema), block_keys
    )

    change_kind = (
        F.when(F.isnull("old_type"), "added")
        .when(F.isnull("new_type"), "removed")
        .otherwise("retyped")
    )
    return (
        schema_history.withColumn(
            "earlier", F.coalesce(F.lag("fields").over(block_window), "inherited")
        )
        .withColumn(
            "column_name", F.explode(F.array_union("earlier.name", "fields.name"))
        )
        .withColumns(
            {
                "old_type": _lookup_field_type("earlier"),
                "new_type": _lookup_field_type("fields"),
            }
        )
        .filter("old_type IS DISTINCT FROM new_type")
        .withColumn("change_kind", change_kind)
        .select(
            "table_name",
            "table_version",
            "committed_at",
            "column_name",
            "change_kind",
            "old_type",
            "new_type",
        )
    )


def _parse_schema_fields(schema_json: Column) -> Column:
    """Extract each field's name and type (null if missing). Return null if the JSON has no ``fields`` array."""

    def get_string(field, path):
        value = F.try_variant_get(field, path, "variant")
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))

    def parse_field(field):
        sql_type = F.coalesce(
            get_string(field, "$.type"), get_string(field, "$.type.type")
        )
        return F.struct(
            get_string(field, "$.name").alias("name"), sql_type.alias("type")
        )

    return F.transform(
        F.try_variant_get(F.try_parse_json(schema_json), "$.fields", "array<variant>"),
        parse_field,
    )


def _lookup_field_type(fields_col: str) -> Column:
    return F.get(
        F.filter(fields_col, lambda field: field["name"] == F.col("column_name")), 0
    )["type"]

"""Validate data against its table spec. Validation only reports issues; it never drops or rejects rows."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from kerbside.config import TableSpec
from kerbside.operators.reshape import aggregate_to_rows, with_all_columns
from kerbside.operators.rules import cleaning_rules, passes_all

log = logging.getLogger(__name__)

WHOLE_TABLE = "*"


@dataclass(frozen=True)
class AuditResult:
    """Result of auditing a load. ``issues`` maps each failed check or rule to its violation count."""

    rows: int
    invalid_rows: int
    issues: dict[str, int]


def check_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one pass/fail row per check. Missing columns and type mismatches are reported without raising."""
    records = (
        {
            "check_name": check,
            "column_name": column,
            "violations": violations.cast("bigint"),
        }
        for (check, column), violations in _build_checks(df, spec).items()
    )
    return aggregate_to_rows(df, records).withColumn("passed", F.col("violations") == 0)


def audit(converted_df: DataFrame, spec: TableSpec) -> AuditResult:
    """Run all checks and cleaning rules on converted rows in a single scan, and log a warning if any fail."""
    rules = cleaning_rules(spec)
    agg_exprs = {
        f"{check}:{column}": count
        for (check, column), count in _build_checks(converted_df, spec).items()
    }
    agg_exprs |= {rule.name: F.count_if(rule.broken()) for rule in rules}
    total_count, invalid_count, *violation_counts = (
        with_all_columns(converted_df, spec.column_types)
        .agg(F.count("*"), F.count_if(~passes_all(rules)), *agg_exprs.values())
        .first()
    )
    issues = {
        name: count
        for name, count in zip(agg_exprs, violation_counts, strict=True)
        if count
    }
    if issues:
        log.warning(
            "%s: %d of %d rows are invalid; issues: %s",
            spec.name,
            invalid_count,
            total_count,
            issues,
        )
    return AuditResult(total_count, invalid_count, issues)


def _build_checks(df: DataFrame, spec: TableSpec) -> dict[tuple[str, str], Column]:
    """Map each (check, column) pair to the aggregate expression that counts its violations."""
    dtypes = {column.name: column.dataType for column in df.schema}
    present_cols = [column for column in spec.columns if column.name in dtypes]
    type_mismatches = [
        column
        for column in present_cols
        if dtypes[column.name] != DataType.fromDDL(column.type)
    ]
    total = F.count("*")
    return {
        ("not_empty", WHOLE_TABLE): (total == 0).cast("int"),
        ("columns_present", WHOLE_TABLE): F.lit(len(spec.columns) - len(present_cols)),
        ("column_types", WHOLE_TABLE): F.lit(len(type_mismatches)),
        **{
            ("not_null", name): total - F.count(name) if name in dtypes else total
            for name in spec.required_columns
        },
    }

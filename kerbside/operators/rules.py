"""Build a table's cleaning rules and use them to filter rows and count violations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.config import TableSpec
from kerbside.operators.reshape import aggregate_to_rows


@dataclass(frozen=True)
class Rule:
    """A named SQL condition that is violated only when it evaluates to false. A null result passes."""

    name: str
    condition: str

    def broken(self) -> Column:
        return F.expr(f"({self.condition}) IS FALSE")


def cleaning_rules(spec: TableSpec) -> list[Rule]:
    """Return the rules a valid row must pass, in order: value ranges, row rules and non-null foreign keys."""
    range_rules = [
        Rule(
            f"range:{column.name}",
            column.expr if column.nullable else _and_not_null(column.expr, column.name),
        )
        for column in spec.columns
        if column.expr
    ]
    row_rules = [Rule(name, condition) for name, condition in spec.row_rules.items()]
    return [*range_rules, *row_rules, *map(_not_null_rule, spec.foreign_keys)]


def reported_rules(spec: TableSpec) -> list[Rule]:
    """Return the cleaning rules plus warning-only not-null rules for required columns that are not foreign keys."""
    warn_only_cols = [
        name for name in spec.required_columns if name not in spec.foreign_keys
    ]
    return [*cleaning_rules(spec), *map(_not_null_rule, warn_only_cols)]


def passes_all(rules: Sequence[Rule]) -> Column:
    """Return a predicate that is true when a row violates none of the rules. It never evaluates to null."""
    return F.expr(
        " AND ".join(f"({rule.condition}) IS NOT FALSE" for rule in rules) or "true"
    )


def valid_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.filter(passes_all(cleaning_rules(spec)))


def rejected_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return exactly the rows that ``valid_rows`` drops, with the violated rule names in ``failed_rules``."""
    rules = cleaning_rules(spec)
    failed_rules = F.concat_ws(
        ",", *(F.when(rule.broken(), rule.name) for rule in rules)
    )
    return df.filter(~passes_all(rules)).withColumn("failed_rules", failed_rules)


def count_violations(
    df: DataFrame, rules: Sequence[Rule], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count violations and checked rows per rule and group in a single scan."""
    return aggregate_to_rows(
        df,
        (
            {
                "rule_name": rule.name,
                "violations": F.count_if(rule.broken()),
                "checked_rows": F.count("*"),
            }
            for rule in rules
        ),
        group_cols,
    )


def _not_null_rule(column: str) -> Rule:
    return Rule(f"missing:{column}", f"{column} IS NOT NULL")


def _and_not_null(condition: str, column: str) -> str:
    return f"({condition}) AND {column} IS NOT NULL"

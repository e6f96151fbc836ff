"""Table configurations: source locations, schemas and validation rules."""

from kerbside.config.specs import (
    SHIPPED_CONFIGS,
    ColumnSpec,
    TableSpec,
    inherit,
    parse_spec,
    table_specs,
    update_specs,
)

__all__ = [
    "SHIPPED_CONFIGS",
    "ColumnSpec",
    "TableSpec",
    "inherit",
    "parse_spec",
    "table_specs",
    "update_specs",
]

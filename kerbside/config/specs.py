"""Load the JSON table configurations.

A config directory has one file per table in ``tables/`` and one per table that receives updates in
``updates/``. An update config contains only overrides of its base table's config.
"""

import json
import posixpath
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

SHIPPED_CONFIGS = resources.files(__package__)
FORMATS = ("csv", "parquet")

Config = Mapping[str, Any]


@dataclass(frozen=True)
class ColumnSpec:
    """A target column, the source fields it is derived from, and an optional SQL constraint on its values."""

    name: str
    type: str
    sources: tuple[str, ...]
    nullable: bool = True
    expr: str | None = None

    def __post_init__(self) -> None:
        if not (self.name.isascii() and self.name.isidentifier()):
            raise ValueError(
                f"{self.name!r}: a stored column's name has only letters, digits and underscores"
            )
        if len(self.sources) > 1 and self.type != "timestamp":
            raise ValueError(
                f"{self.name}: only a timestamp can have several sources, not a {self.type}"
            )
        if len(self.sources) not in (1, 2, 4):
            raise ValueError(
                f"{self.name}: give one source, (date, time) or (year, month, day, hour)"
            )


@dataclass(frozen=True)
class TableSpec:
    """Configuration for a data source and its target table.

    ``primary_keys`` uniquely identify a row. ``foreign_keys`` reference other tables, so rows missing them are
    invalid. ``row_rules`` are named cross-column SQL constraints. ``source_schema`` declares the file schema for
    streaming reads, which need it before the first file arrives. ``line_breaks`` allows multiline quoted CSV
    fields; such files cannot be split across tasks. ``files`` restricts the source to the listed files.
    """

    name: str
    source: str
    format: str
    columns: tuple[ColumnSpec, ...]
    primary_keys: tuple[str, ...] = ()
    foreign_keys: tuple[str, ...] = ()
    row_rules: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, Any] = field(default_factory=dict)
    source_schema: str | None = None
    line_breaks: bool = False
    files: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"{self.name}: format must be one of {FORMATS}, not {self.format!r}"
            )
        unknown_keys = {*self.primary_keys, *self.foreign_keys} - set(self.column_names)
        if unknown_keys:
            raise ValueError(
                f"{self.name}: keys {sorted(unknown_keys)} are not among its columns"
            )

    @property
    def column_names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def column_types(self) -> list[tuple[str, str]]:
        return [(column.name, column.type) for column in self.columns]

    @property
    def required_columns(self) -> list[str]:
        return [column.name for column in self.columns if not column.nullable]


def table_specs(
    landing_dir: str = "", config_dir: Traversable = SHIPPED_CONFIGS
) -> dict[str, TableSpec]:
    """Load the base table specs, keyed by name, resolving relative source paths against ``landing_dir``."""
    return {
        config["name"]: parse_spec(config, landing_dir)
        for config in _read_json_configs(config_dir / "tables")
    }


def update_specs(
    landing_dir: str = "", config_dir: Traversable = SHIPPED_CONFIGS
) -> dict[str, TableSpec]:
    """Load the update specs, keyed by table name. Each inherits its base table's columns, keys and rules."""
    base_configs = {
        config["name"]: config for config in _read_json_configs(config_dir / "tables")
    }
    return {
        update_config["name"]: parse_spec(
            inherit(update_config, base_configs[update_config["name"]]), landing_dir
        )
        for update_config in _read_json_configs(config_dir / "updates")
    }


def inherit(overrides: Config, base: Config) -> Config:
    """Return ``base`` with ``overrides`` applied, merging column definitions by name."""
    columns = {column["name"]: column for column in base["columns"]}
    for column in overrides.get("columns", ()):
        columns[column["name"]] = {**columns.get(column["name"], {}), **column}
    return {**base, **overrides, "columns": list(columns.values())}


def parse_spec(config: Config, landing_dir: str = "") -> TableSpec:
    """Validate a config and parse it into a ``TableSpec``. Columns without a source are skipped."""
    source = config["source"]
    row_rules = config.get("row_expr", {})
    fields = [
        entry if " " in entry else f"{entry} string"
        for entry in config.get("source_fields", ())
    ]
    return TableSpec(
        name=config["name"],
        source=source if ":/" in source else posixpath.join(landing_dir, source),
        format=config.get(
            "format", "parquet" if source.endswith(".parquet") else "csv"
        ),
        columns=tuple(
            _parse_column(column) for column in config["columns"] if column["source"]
        ),
        primary_keys=tuple(config.get("primary_keys", ())),
        foreign_keys=tuple(config.get("foreign_keys", ())),
        row_rules=(
            row_rules
            if isinstance(row_rules, Mapping)
            else _name_row_conditions(row_rules)
        ),
        options=config.get("options", {}),
        source_schema=", ".join(fields) or None,
        line_breaks=config.get("line_breaks", False),
    )


def _parse_column(column: Config) -> ColumnSpec:
    source = column["source"]
    return ColumnSpec(
        name=column["name"],
        type=column["type"],
        sources=(source,) if isinstance(source, str) else tuple(source),
        nullable=column.get("nullable", True),
        expr=column.get("expr"),
    )


def _name_row_conditions(conditions: list[str]) -> dict[str, str]:
    return {
        f"row:{index}": condition for index, condition in enumerate(conditions, start=1)
    }


def _read_json_configs(directory: Traversable) -> Iterator[Config]:
    for entry in sorted(
        directory.iterdir() if directory.is_dir() else (), key=lambda entry: entry.name
    ):
        if entry.name.endswith(".json"):
            yield json.loads(entry.read_text(encoding="utf-8"))

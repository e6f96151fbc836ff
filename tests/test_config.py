"""Table configs are validated on load, and update configs inherit from their base tables."""

import json

import pytest

from kerbside.config import inherit, parse_spec, table_specs, update_specs
from kerbside.jobs.build import ingest_table
from kerbside.jobs.cleaning import clean_table
from kerbside.operators.rules import cleaning_rules
from kerbside.tables import TRIPS, WEATHER
from tests.compare import row_multiset

TOLLS_CONFIG = {
    "name": "tolls",
    "source": "tolls.csv",
    "primary_keys": ["gate"],
    "row_expr": ["paid <= due"],
    "columns": [
        {"name": "gate", "type": "int", "source": "Gate No."},
        {
            "name": "due",
            "type": "float",
            "source": "Due",
            "nullable": False,
            "expr": "due > 0",
        },
        {"name": "paid", "type": "double", "source": "PAID"},
    ],
}


def with_column(**overrides):
    return {
        **TOLLS_CONFIG,
        "columns": [
            *TOLLS_CONFIG["columns"],
            {"name": "extra", "type": "int", "source": "x", **overrides},
        ],
    }


def test_column_without_source_is_not_stored():
    assert "trip_id" not in table_specs()[TRIPS].column_names


@pytest.mark.parametrize(
    ("config", "complaint"),
    [
        (with_column(source=["a", "b"]), "only a timestamp"),
        (with_column(type="timestamp", source=["a", "b", "c"]), "give one source"),
        (with_column(name="two words"), "letters, digits and underscores"),
        ({**TOLLS_CONFIG, "foreign_keys": ["road"]}, "not among its columns"),
        ({**TOLLS_CONFIG, "format": "xml"}, "format must be"),
    ],
)
def test_rejects_invalid_config(config, complaint):
    with pytest.raises(ValueError, match=complaint):
        parse_spec(config)


@pytest.mark.parametrize(
    ("source", "path", "file_format"),
    [
        ("tolls.csv", "/landing/tolls.csv", "csv"),
        ("/elsewhere/*.parquet", "/elsewhere/*.parquet", "parquet"),
        ("hdfs:///tolls", "hdfs:///tolls", "csv"),
    ],
)
def test_only_relative_sources_resolve_against_landing_dir(source, path, file_format):
    spec = parse_spec({**TOLLS_CONFIG, "source": source}, "/landing")
    assert (spec.source, spec.format) == (path, file_format)


def test_update_spec_inherits_keys_and_rules_and_adds_column():
    base = table_specs()[WEATHER]
    update = update_specs()[WEATHER]
    assert update.column_names == [*base.column_names, "humidity"]
    assert (update.primary_keys, cleaning_rules(update)) == (
        base.primary_keys,
        cleaning_rules(base),
    )


def test_update_config_overrides_inherited_values():
    due_column = parse_spec(
        inherit({"columns": [{"name": "due", "expr": "due > 5"}]}, TOLLS_CONFIG)
    ).columns[1]
    assert (due_column.expr, due_column.sources, due_column.nullable) == (
        "due > 5",
        ("Due",),
        False,
    )


def test_new_table_requires_only_config(warehouse, tmp_path):
    (tmp_path / "tables").mkdir()
    (tmp_path / "tables/tolls.json").write_text(json.dumps(TOLLS_CONFIG))
    (tmp_path / "tolls.csv").write_text(
        "Gate No.,Due,Paid\n1,3,2\n1,2,2\n2,,0\n3,1,4\n4,1,\n"
    )
    spec = table_specs(str(tmp_path), tmp_path)["tolls"]

    ingest_table(warehouse, spec)
    clean_table(warehouse, spec)

    assert row_multiset(warehouse.read("tolls")) == {
        (1, 2.0, 2.0): 1,
        (4, 1.0, None): 1,
    }
    assert update_specs(str(tmp_path), tmp_path) == {}

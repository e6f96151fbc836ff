"""Compare results with each other and with DuckDB's."""

from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame


def row_multiset(rows: DataFrame) -> Counter:
    """How often each row occurs."""
    return Counter(map(tuple, rows.collect()))


def input_file_paths(rows: DataFrame) -> list[Path]:
    return [Path(unquote(urlparse(name).path)) for name in rows.inputFiles()]


def is_approx_quantile(value, values, share: float, tolerance: float) -> bool:
    """Whether ``value`` has a place among the sorted values within ``tolerance`` of the ``share``-th."""
    places = [
        place for place, each in enumerate(sorted(values), start=1) if each == value
    ]
    return any(
        abs(place - share * len(values)) <= tolerance * len(values) + 1
        for place in places
    )


def assert_summary_matches(summary, values) -> None:
    """The summary row has the exact count, moments and range of the values that aren't null, and their quartiles."""
    values = [float(value) for value in values if value is not None]
    assert summary.value_count == len(values)
    assert (summary.min_value, summary.max_value) == (
        min(values, default=None),
        max(values, default=None),
    )
    assert summary.mean == (pytest.approx(np.mean(values)) if values else None)
    assert summary.stddev == (
        pytest.approx(np.std(values, ddof=1)) if len(values) > 1 else None
    )
    for share, quartile in [
        (0.25, summary.p25),
        (0.5, summary.p50),
        (0.75, summary.p75),
    ]:
        assert (
            is_approx_quantile(quartile, values, share, 0.001)
            if values
            else quartile is None
        )


def run_sql(archive: str, query: str) -> pa.Table:
    """The query's result, with each of the archive's tables as a view."""
    with duckdb.connect() as connection:
        for path in Path(archive).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, archive: str, query: str) -> None:
    assert_same_table(result.toArrow(), run_sql(archive, query))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Same columns, types and rows, in any order. Doubles may differ by the order of their additions."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n--- expected:\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for name, got, wanted in zip(
        actual.column_names, actual.columns, expected.columns, strict=True
    ):
        assert got.is_null() == wanted.is_null(), f"{name} is null in other rows"
        if got.type == pa.float64():
            np.testing.assert_allclose(
                got.to_numpy(), wanted.to_numpy(), rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            differing = pc.not_equal(got, wanted)
            assert not pc.any(
                differing
            ).as_py(), f"{name}: {actual.filter(differing)[:2].to_pylist()} != {expected.filter(differing)[:2].to_pylist()}"


def _normalize_table(table: pa.Table) -> pa.Table:
    """Without zones and nullability, and sorted by the exact columns first."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        for field in table.schema
    ]
    table = table.cast(pa.schema(zip(table.column_names, types, strict=True)))
    order = sorted(
        table.column_names, key=lambda name: table[name].type == pa.float64()
    )
    return table.sort_by([(name, "ascending") for name in order])

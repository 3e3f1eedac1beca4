"""Helpers for building small tables and comparing results."""

import os
import re
from collections.abc import Iterator, Mapping
from concurrent.futures import Future
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession

from vitalspark import definitions, runtime
from vitalspark.sources.schemas import SCHEMAS

# Low thresholds let a few hundred rows exercise the code paths for very long series and hot keys.
TIGHT_LIMITS = {
    runtime.CHUNK_ROWS: 16,
    runtime.GROUP_ROWS: 60,
    runtime.BROADCAST_ROWS: 3,
    runtime.BUCKET_ROWS: 900,
}

TableLike = DataFrame | pa.Table | pd.DataFrame
ResultFutures = dict[tuple[str, str], Future[pa.Table]]


def get_shared_data_dir(scale: str) -> str:
    """Return the directory of the shared test dataset for the given scale."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@cache
def run_definition(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return the result as an Arrow table."""
    with duckdb.connect(config={"temp_directory": "", "threads": 2}) as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(definitions.build_query(name)).to_arrow_table()


def run_definition_as_pandas(name: str, data_dir: str) -> pd.DataFrame:
    """Return the result of ``run_definition`` as a pandas DataFrame."""
    return run_definition(name, data_dir).to_pandas()


def _as_arrow(table: TableLike) -> pa.Table:
    if isinstance(table, pd.DataFrame):
        return pa.Table.from_pandas(table, preserve_index=False)
    return table if isinstance(table, pa.Table) else table.toArrow()


def _get_column_types(table: pa.Table) -> list[str]:
    """Return each column's type, ignoring width. Decimals map to int because DuckDB returns integer sums as decimals."""
    base_types = (
        re.sub(r"^large_|^u(?=int)|[\d\[(<].*", "", str(field.type))
        for field in table.schema
    )
    return ["int" if base_type == "decimal" else base_type for base_type in base_types]


def assert_same_rows(
    actual: TableLike, expected: TableLike, tolerance: float = 1e-10
) -> None:
    """Assert that two tables have the same columns, base types and rows, ignoring row order. NaN never compares equal."""
    # Skip the type check for pandas inputs, since pandas casts integer columns with nulls to float.
    check_types = not any(
        isinstance(table, pd.DataFrame) for table in (actual, expected)
    )
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert actual.column_names == expected.column_names
    assert not check_types or _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)}, expected {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name].cast(actual[name].type)
        if name in float_columns:
            is_equal = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-10, atol=0
            )
            is_equal |= np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=0, atol=tolerance
            )
        else:
            is_equal = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        for row_index in np.flatnonzero(
            ~(
                is_equal
                | actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy()
            )
        ):
            pytest.fail(
                f"{name} differs: {actual.slice(row_index, 1).to_pylist()}, expected {expected.slice(row_index, 1).to_pylist()}"
            )


def collect_column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect a column's values, sorted by the ``order_by`` columns (``seq`` by default)."""
    return [row[name] for row in df.orderBy(*(order_by or ["seq"])).collect()]


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    """Write text files under ``directory`` without newline translation and return the directory path."""
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def read_files(directory: str | Path) -> dict[str, str]:
    """Return file contents keyed and sorted by file name, skipping names that start with ``.`` or ``_``."""
    paths = sorted(Path(str(directory).removeprefix("file:")).iterdir())
    return {
        path.name: path.read_bytes().decode()
        for path in paths
        if path.name[0] not in "._"
    }

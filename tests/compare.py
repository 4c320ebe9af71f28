"""Helpers for comparing Spark results with DuckDB reference queries."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from hirelens.sources.schemas import TABLES


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'"
                )
        return connection.sql(sql).to_arrow_table()


def to_multiset(rows: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    columns = (
        [tuple(v) if isinstance(v, list) else v for v in column.to_pylist()]
        for column in table.columns
    )
    return Counter(zip(*columns, strict=True))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles may differ by a relative ``tolerance``."""
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra, missing = (
        sorted(diff.elements(), key=_row_sort_key)
        for diff in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert len(extra) == len(
        missing
    ), f"{actual_rows.total()} rows, not {expected_rows.total()}: {extra[:3]} for {missing[:3]}"
    for row, expected_row in zip(extra, missing, strict=True):
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(row, expected_row, strict=True)
        ), f"{row} != {expected_row}"


def assert_matches_sql(
    actual: DataFrame, data_dir: str, sql: str, tolerance: float = 1e-9
) -> None:
    """Assert that ``actual`` has the same schema and rows as the result of ``sql``."""
    expected = run_sql(data_dir, sql)
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    assert_same_rows(actual, expected, tolerance)


def list_parquet_files(*folders: str) -> set[str]:
    """Recursively list the Parquet files under ``folders`` as ``<parent folder>/<file name>``."""
    return {
        f"{path.parent.name}/{path.name}"
        for folder in folders
        for path in Path(folder).rglob("*.parquet")
    }


def list_input_files(df: DataFrame) -> set[str]:
    """List the input files of ``df`` in the same format as :func:`list_parquet_files`."""
    return {"/".join(uri.split("/")[-2:]) for uri in df.inputFiles()}


def _row_sort_key(row: tuple) -> tuple:
    return [repr(v) if not isinstance(v, float) else "" for v in row], [
        v for v in row if isinstance(v, float)
    ]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12)
    return a == b

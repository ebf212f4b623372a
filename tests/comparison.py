"""Helpers for comparing Spark results with SQL definitions and expected rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from waymark.sql_definitions import get_sql_definition


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def get_reference_rows(name: str, data_dir: str, clause: str = "") -> list[dict]:
    """Return the rows of a SQL definition, optionally filtered by a clause such as ``WHERE ...``."""
    return run_sql(f"{get_sql_definition(name)} {clause}", data_dir).to_pylist()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the query result, ignoring row order."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that both lists contain the same rows, ignoring order. Floats are compared with a tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(_sort_rows(actual), _sort_rows(expected)):
        assert all(
            map(_values_match, got, wanted)
        ), f"\n   found {got}\nexpected {wanted}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_rows(rows) -> list[tuple]:
    def sort_key(value):
        if isinstance(value, list):
            return True, [sort_key(element) for element in value]
        return value is not None, round(value, 6) if isinstance(value, float) else value

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))

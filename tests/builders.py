"""Helpers for building small test inputs. All people, companies and texts in the tests are fictional."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from waymark.operators.graphs import GRAPH_ROWS_PER_TASK
from waymark.operators.skew import HOT_KEY_ROWS, SMALL_INPUT_BYTES
from waymark.sources import tables as stored_tables
from waymark.sources.catalog import SCHEMAS

FORCE_DISTRIBUTED_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    SMALL_INPUT_BYTES: "0",
    HOT_KEY_ROWS: "5",
    GRAPH_ROWS_PER_TASK: "40",
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
}


def day(number: float) -> datetime:
    """Return the timestamp ``number`` days after noon on 2021-06-01."""
    return datetime(2021, 6, 1, 12) + timedelta(days=number)


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from dicts or from tuples in column order. Missing values are null."""
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(", "))
    ]
    records = [
        (
            row
            if isinstance(row, dict)
            else {name: value for (name, _), value in zip(fields, row)}
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    """Build a DataFrame from rows in the format accepted by ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_source_rows(
    data_dir: Path | str, table_name: str, rows: Iterable[tuple | dict]
) -> None:
    """Append rows to a source table in ``data_dir`` as a new Parquet file."""
    table_path = Path(data_dir, f"{table_name}.parquet")
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[table_name], rows),
        table_path / f"{uuid.uuid4().hex}.parquet",
    )


def write_tables(data_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write all source tables to ``data_dir``. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        append_source_rows(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a source table."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def forbid_in_plans(*operators: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Fail any Parquet or CSV write whose physical plan contains one of ``operators``.

    Yields the check function so it can also be applied to DataFrames that are not written.
    """

    def check_plan(df: DataFrame) -> DataFrame:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not [operator for operator in operators if operator in plan], plan
        return df

    def with_plan_check(write: Callable) -> Callable:
        def wrapper(writer: DataFrameWriter, *args, **kwargs) -> None:
            check_plan(writer._df)
            write(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "csv"):
            patch.setattr(
                DataFrameWriter, name, with_plan_check(getattr(DataFrameWriter, name))
            )
        yield check_plan


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at_commit(table: str, *, committed: bool = False) -> Iterator[None]:
    """Interrupt a job just before it commits to the table directory named ``table``, or just after if ``committed``."""
    create_marker = stored_tables.create_marker

    def interrupt_commit(spark: SparkSession, marker_path: str) -> None:
        is_target_table = f"/{table}/_commits/" in marker_path
        if committed or not is_target_table:
            create_marker(spark, marker_path)
        if is_target_table:
            raise Stopped

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(stored_tables, "create_marker", interrupt_commit)
        yield

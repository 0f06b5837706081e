"""Shared test helpers for Spark session setup, test data and result comparison against DuckDB."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.session import build_session
from tallylake.sources.schemas import TABLES

SENSOR_START = datetime(2025, 6, 29, tzinfo=UTC)
ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(38,2)": pa.decimal128(38, 2),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def start_session(folder: Path) -> SparkSession:
    """Start a local Spark session that writes only under ``folder``.

    The session time zone is deliberately not UTC, because results must not depend on it.
    """
    spark = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def sample_data_dir(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_arrow_table(columns: Mapping[str, str], rows: Iterable) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in columns.items()]
    )
    return pa.Table.from_pylist(
        [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows],
        schema,
    )


def make_df(
    spark: SparkSession, schema: str | Mapping[str, str], rows: Iterable
) -> DataFrame:
    """Build a test DataFrame. ``schema`` is a mapping or a DDL string such as ``"id bigint, name string"``."""
    if isinstance(schema, str):
        schema = dict(column.split() for column in schema.split(", "))
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, **tables: Iterable) -> str:
    """Write all source tables to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLES.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def append_table_file(folder: Path, table_name: str, rows: Iterable | pa.Table) -> Path:
    """Append a Parquet part file to a table directory and return its path.

    Each file gets a later modification time so that streams read the files in append order.
    """
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    part_file = table_dir / f"part-{part_number:04}.parquet"
    pq.write_table(
        (
            rows
            if isinstance(rows, pa.Table)
            else make_arrow_table(TABLES[table_name], rows)
        ),
        part_file,
    )
    os.utime(part_file, (1_700_000_000 + part_number,) * 2)
    return part_file


def make_sensor_message(
    offset: int,
    elapsed_seconds: int,
    temperature: float | None,
    delay_seconds: float = 0,
) -> tuple:
    """Build a message log row for sensor ``s``.

    The event time is ``elapsed_seconds`` after ``SENSOR_START``, and the message arrives ``delay_seconds`` later.
    """
    event_time = SENSOR_START + timedelta(seconds=elapsed_seconds)
    value = {"sensor_id": "s", "temperature": temperature}
    payload = json.dumps(
        {"id": str(offset), "timestamp": event_time.isoformat(), "value": value}
    )
    return offset, 0, event_time + timedelta(seconds=delay_seconds), payload.encode()


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in (Path(data_dir) / f"{name}.parquet" for name in TABLES):
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, with nulls first and timezone-aware timestamps converted to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [
            value.astimezone(UTC) if getattr(value, "tzinfo", None) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    ]
    return sort_rows(zip(*columns))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the order used by ``collect_sorted_rows``.

    Floats are compared last so that small rounding errors do not reorder rows.
    """

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (
                value is not None,
                {float: 0, dict: repr(value), list: repr(value)}.get(
                    type(value), value
                ),
            )
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order.

    Floats are compared with a tolerance to allow for differences in summation order.
    """

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"got {schemas[0]}, expected {schemas[1]}"
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def inject_failure_at_call(
    monkeypatch, target: object, attr_name: str, call_number: int
) -> None:
    """Patch a function to raise ``RuntimeError("stopped")`` on call ``call_number`` (1-based)."""
    original, calls = getattr(target, attr_name), []

    def wrapper(*args):
        calls.append(args)
        if len(calls) == call_number:
            raise RuntimeError("stopped")
        return original(*args)

    monkeypatch.setattr(target, attr_name, wrapper)


def uri_to_path(uri: str) -> Path:
    """Convert a ``file:`` URI to a local path."""
    return Path(urlparse(uri).path)


def with_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema in which any task that processes a row fails with "stopped"."""
    return df.repartition(1).filter(
        F.assert_true(F.spark_partition_id() < 0, "stopped").isNull()
    )

"""Helpers to build test inputs and compare results. All users, IDs and addresses are synthetic."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from shoptrail import registry
from shoptrail.operators import cleaning
from shoptrail.schemas import (
    CATALOG_COLUMNS,
    DELIVERY_COLUMNS,
    ERASURE_COLUMNS,
    LINE_COLUMNS,
    WAREHOUSE_TABLES,
    Columns,
    ddl,
)

DAY = dt.date(2026, 6, 19)

TABLE_COLUMNS = {
    "bronze_events": DELIVERY_COLUMNS,
    "bronze_redelivered": DELIVERY_COLUMNS,
    "bronze_lines": LINE_COLUMNS,
    "product_catalog": CATALOG_COLUMNS,
    "erasure_requests": ERASURE_COLUMNS,
    **{f"wh_{table.name}": table.columns for table in WAREHOUSE_TABLES},
}
ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
}

_event_counter = itertools.count()


def day(offset: int) -> dt.date:
    return DAY + dt.timedelta(days=offset)


def make_timestamp(seconds: float = 0, on: dt.date = DAY) -> dt.datetime:
    return dt.datetime.combine(on, dt.time()) + dt.timedelta(seconds=seconds)


def make_event(
    event_type: str | None = "page_view", at: float = 0, on: dt.date = DAY, **fields
) -> dict:
    """Build a valid raw event ``at`` seconds into date ``on``, delivered on its event date."""
    event_time = make_timestamp(at, on)
    return {
        "event_id": f"e{next(_event_counter)}",
        "user_id": "ann",
        "event_type": event_type,
        "timestamp": event_time.isoformat(timespec="milliseconds") + "Z",
        "product_id": "kettle",
        "category": "kitchen",
        "price": 10.0,
        "device": "desktop",
        "ip_address": "192.0.2.1",
        "run_date": event_time.date(),
        **fields,
    }


def line(record: Mapping) -> str:
    return json.dumps(
        {name: value for name, value in record.items() if name != "run_date"}
    )


def make_arrow_table(rows: Iterable[Mapping | Sequence], columns: Columns) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(records, schema)


def make_dataframe(
    spark, rows: Iterable[Mapping | Sequence], columns: Columns
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, columns), ddl(columns))


def bronze(spark, events: Iterable[Mapping]) -> DataFrame:
    return make_dataframe(spark, events, DELIVERY_COLUMNS)


def make_timed_events(spark, events: Iterable[Mapping]) -> DataFrame:
    return cleaning.timed_events(bronze(spark, events))


def write_raw_file(lake, run_date: dt.date, lines: Iterable[Mapping | str]) -> None:
    """Write a raw file to the run date's bronze partition, simulating an upstream producer."""
    partition_dir = Path(lake.bronze.path(run_date))
    partition_dir.mkdir(parents=True, exist_ok=True)
    texts = (item if isinstance(item, str) else line(item) for item in lines)
    (partition_dir / "events.json").write_text(
        "".join(text + "\n" for text in texts), encoding="utf-8"
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLE_COLUMNS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), columns),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_COLUMNS:
        path = Path(data_dir) / f"{name}.parquet"
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{source}')")
    return connection


def query_duckdb(data_dir: Path | str, sql: str) -> list[tuple]:
    """Query the input tables in DuckDB, expanding placeholders for the library's SQL definitions."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(registry.expand_placeholders(sql)).fetchall()


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first so that rounding errors do not reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    float_values = [value for value in row if isinstance(value, float)]
    return exact_values, [
        math.inf if math.isnan(value) else value for value in float_values
    ]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    records = map(tuple, selected_df.collect())
    return sorted(records, key=lambda row: [(value is None, value) for value in row])


def gold_rows(lake) -> list[list[tuple]]:
    return [
        rows(dataset.read(), *table.columns) for table, dataset in lake.gold.items()
    ]


def read_warehouse_rows(warehouse) -> list[list[tuple]]:
    return [rows(warehouse.read(table)) for table in WAREHOUSE_TABLES]


def list_data_files(root: Path | str, dir_substring: str = "") -> set[Path]:
    """Return the data files under ``root``. Every write generates new file names."""
    return {
        file for file in Path(root).rglob("part-*") if dir_substring in str(file.parent)
    }


def fail_once(
    monkeypatch, target: object, name: str, *, afterwards: bool = False
) -> None:
    """Patch a function to raise on its next call, running it first if ``afterwards`` is set."""
    original = getattr(target, name)

    def restore_and_raise(*args, **kwargs):
        monkeypatch.setattr(target, name, original)
        if afterwards:
            original(*args, **kwargs)
        raise OSError("simulated outage")

    monkeypatch.setattr(target, name, restore_and_raise)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, tolerating only floating-point rounding errors."""
    actual, expected = (
        sorted(map(tuple, records), key=_sort_key) for records in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that the DataFrame's columns, types and rows match DuckDB's result for ``sql``."""
    spark_types = {"varchar": "string", "integer": "int", "varchar[]": "array<string>"}
    with connect_duckdb(data_dir) as connection:
        cursor = connection.execute(sql)
        duckdb_types = [
            (name, str(dtype).lower()) for name, dtype, *_ in cursor.description
        ]
        assert df.dtypes == [
            (name, spark_types.get(dtype, dtype)) for name, dtype in duckdb_types
        ]
        assert_same_rows(df.collect(), cursor.fetchall())

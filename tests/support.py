"""Shared test helpers."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epochlab.sources.tables import SCHEMAS

LABELS_SCHEMA = "file string, frame bigint, label string"


def at(minute: int) -> datetime:
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(minutes=minute)


def _to_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame given a study table name or DDL schema, padding short rows with nulls."""
    return SparkSession.active().createDataFrame(
        _to_arrow_table(SCHEMAS.get(schema, schema), rows)
    )


def write_rows(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(SCHEMAS[table_name], rows), path)


def write_study(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all study tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def listed(path: str, size: int = 1, minute: int = 0) -> tuple:
    """Build a row for the `file_listing` table."""
    filename = path.rpartition("/")[2]
    return path, filename.rpartition(".")[0] or filename, size, at(minute)


def rows_of(result: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only `columns`."""
    return Counter(
        map(tuple, (result.select(*columns) if columns else result).collect())
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_mtimes(directory: Path) -> dict[str, int]:
    """Map the relative path of each file under `directory` to its mtime in nanoseconds."""
    files = (path for path in directory.rglob("*") if path.is_file())
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in files}


def count_parquet_rows(directory: Path) -> int:
    """Count rows in all Parquet part files under `directory`, even those no table references."""
    return sum(
        pq.read_metadata(path).num_rows for path in directory.rglob("part-*.parquet")
    )


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each study table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def _sort_rows(connection: duckdb.DuckDBPyConnection, table: pa.Table) -> pa.Table:
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return (
        connection.from_arrow(table)
        .order(", ".join(f'"{n}"' for n in sort_columns))
        .to_arrow_table()
    )


def _equal_values(
    column_name: str, left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    if not pa.types.is_floating(left.type):
        return np.array([a == b for a, b in zip(left.to_pylist(), right.to_pylist())])
    rtol = 0 if "ts_micro" in column_name else 1e-9
    is_close = np.isclose(
        left.to_numpy(), right.to_numpy(), rtol, 1e-12, equal_nan=True
    )
    return is_close & (left.is_null().to_numpy() == right.is_null().to_numpy())


def assert_same_rows(
    connection: duckdb.DuckDBPyConnection, actual: pa.Table, sql: str
) -> None:
    """Assert that schema and rows match the SQL result, in any row order (floats to nine digits)."""
    sorted_actual = _sort_rows(connection, actual)
    expected = _sort_rows(connection, connection.sql(sql).to_arrow_table())
    assert (
        sorted_actual.schema == expected.schema
    ), f"{sorted_actual.schema}\nis not\n{expected.schema}"
    assert (
        sorted_actual.num_rows == expected.num_rows
    ), f"{sorted_actual.num_rows} rows, not {expected.num_rows}"
    for name in sorted_actual.column_names:
        if not sorted_actual[name].equals(expected[name]):
            mismatches = np.flatnonzero(
                ~_equal_values(name, sorted_actual[name], expected[name])
            )[:2]
            examples = f"{sorted_actual.take(mismatches).to_pylist()} != {expected.take(mismatches).to_pylist()}"
            assert not mismatches.size, f"{name}: {examples}"

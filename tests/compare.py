"""Helpers for comparing Spark results with DuckDB results, expected rows and earlier snapshots."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillstone.sql import prepend_shared_ctes


def run_sql_statement(data_dir: str, statement: str) -> pa.Table:
    """Run a complete SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(statement))


def query_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query that may reference the library's shared CTEs and return its rows."""
    return _to_tuples(run_sql_statement(data_dir, prepend_shared_ctes(query)))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sort_rows(_to_tuples(df.toArrow()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=_sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
        assert len(actual_row) == len(expected_row)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql_statement(data_dir, statement)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} is not {_get_column_types(expected)}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def fingerprint(folder: Path) -> dict[str, tuple[int, bytes]]:
    """Map the path of each file under ``folder`` to its modification time and contents."""
    files = (path for path in folder.rglob("*") if path.is_file())
    return {str(path): (path.stat().st_mtime_ns, path.read_bytes()) for path in files}


def capture_executed_plans(spark: SparkSession, action: Callable[[], object]) -> str:
    """Run ``action`` and return the physical plans of the queries it executes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return [
            executions.apply(n)
            for n in range(max(0, executions.size() - 60), executions.size())
        ]

    last_execution_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    action()
    return "\n".join(
        e.physicalPlanDescription()
        for e in get_recent_executions()
        if e.executionId() > last_execution_id
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_key), [
        f"{value + 0.0:.9e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(one: object, other: object) -> bool:
    if not (isinstance(one, float) and isinstance(other, float)):
        return one == other
    both_nan = math.isnan(one) and math.isnan(other)
    return both_nan or math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-11)

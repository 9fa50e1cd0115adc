"""Helpers for comparing Spark results with reference SQL and with each other."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "user_logs",
    "departments",
    "log_updates",
    "log_csv_lines",
    "department_csv_lines",
)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with the tables of a data directory registered as views."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql).to_arrow_table()


def get_explain_output(df: DataFrame, mode: str = "simple") -> str:
    """Return the query plan printed by ``DataFrame.explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples, preserving order. Timestamps become epoch microseconds."""
    table = _to_arrow_table(result)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows in ascending order, nulls last."""
    return sorted(
        collect_rows(result), key=lambda row: [(value is None, value) for value in row]
    )


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert equal schemas and row multisets. Doubles get a tolerance for summation order."""
    actual = _to_arrow_table(actual)
    expected = _to_arrow_table(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    if not ordered:
        fields_doubles_last = sorted(
            actual.schema, key=lambda field: field.type == pa.float64()
        )
        sort_keys = [(field.name, "ascending") for field in fields_doubles_last]
        actual = actual.sort_by(sort_keys)
        expected = expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        is_double = actual[name].type == pa.float64()
        for index, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            is_close = (
                is_double and None not in pair and math.isclose(*pair, abs_tol=1e-11)
            )
            assert (
                is_close or pair[0] == pair[1]
            ), f"{name}: {collect_rows(actual.slice(index, 1))} != {collect_rows(expected.slice(index, 1))}"


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _get_column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]

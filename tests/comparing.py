"""Helpers for comparing Spark results with expected rows or DuckDB query results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
        return pa.table(connection.sql(query))


def collect_records(data: DataFrame | pa.Table) -> list[dict]:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    return _sort_rows(tuple(record.values()) for record in collect_records(data))


def _sort_rows(rows) -> list[tuple]:
    """Sort by non-float scalars first, so rounding errors cannot change which rows are compared."""

    def sort_key(row: tuple) -> tuple[list[str], list[float]]:
        exact_values = [
            str(value) for value in row if not isinstance(value, (float, list))
        ]
        return exact_values, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(actual: DataFrame | pa.Table, expected) -> None:
    """Assert that the rows match in any order, comparing floats within a tolerance."""
    actual_rows = collect_tuples(actual)
    expected_rows = _sort_rows(map(tuple, expected))
    mismatches = [
        pair for pair in zip(actual_rows, expected_rows) if not _values_match(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first (found, wanted): {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of rows read by its Parquet scans."""

    def sum_scan_rows(node) -> int:
        name = node.nodeName()
        if name.startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return sum_scan_rows(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_matches_sql(actual: DataFrame | pa.Table, query: str, data_dir: str) -> None:
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = run_sql(query, data_dir)
    schemas = [
        [(f.name, _type_name(f.type)) for f in table.schema]
        for table in (actual_table, expected_table)
    ]
    assert schemas[0] == schemas[1], schemas
    assert_rows_equal(actual_table, collect_tuples(expected_table))

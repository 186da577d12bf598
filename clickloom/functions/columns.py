"""General-purpose helpers for building query plans."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(**columns: Column) -> Column:
    """Wrap expensive expressions in a generator so they are evaluated once per row.

    The optimizer inlines a projected expression into every filter that references it, but never
    pushes a filter below the generator that produces its input.
    """
    return F.inline(
        F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def distinct_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return distinct join keys for the right side of a semi or anti join.

    The rebalance hint puts a plain shuffle on both sides of the join, which lets adaptive query
    execution (AQE) split skewed partitions on the left side.
    """
    return df.select(*key_cols).distinct().hint("rebalance")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_reports(*reports: DataFrame) -> DataFrame:
    """Combine one-row reports with different columns into one row."""
    combined = union_by_name(*reports)
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))

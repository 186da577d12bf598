"""Expressions over factor vectors, unrolled so that Spark can generate code for them."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pairwise_sum_sql(terms: list[str]) -> str:
    """Build SQL that sums terms pairwise, keeping the expression tree shallow at any rank."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({_pairwise_sum_sql(terms[:mid])} + {_pairwise_sum_sql(terms[mid:])})"


def dot(left: str, right: str, rank: int) -> Column:
    """Return the double-precision dot product of two array columns; null if an element is missing."""
    return F.expr(
        _pairwise_sum_sql(
            [f"double(get({left}, {i})) * get({right}, {i})" for i in range(rank)]
        )
    )


def norm(vector: str, rank: int) -> Column:
    return F.sqrt(dot(vector, vector, rank))


def is_valid_vector(vector: str, rank: int) -> Column:
    """Return true if an array column holds exactly ``rank`` finite values, otherwise false or null."""
    infinity = F.lit(math.inf).cast("float")
    # Spark orders NaN above infinity. Without a match, array_contains is null if any element is null.
    is_finite = (F.array_max(vector) < infinity) & ~F.array_contains(vector, -infinity)
    return (F.size(vector) == rank) & is_finite

"""DuckDB SQL equivalents of the queries in ``evaluation``."""

from clickloom.queries.ratings_sql import (
    FITTING_PAIRS,
    NEW_RATINGS,
    SPLIT_PAIRS,
    USER_SUPPORT,
)
from clickloom.queries.recommendations_sql import (
    TOP_UNSEEN_FOR_TEST_USERS,
    CANDIDATE_ENTRIES,
    TEST_PAIRS,
    top_k_sql,
    predictions_sql,
)

_RELEVANT_PAIRS = f"SELECT user_id, item_id FROM ({NEW_RATINGS}) WHERE is_positive = 1"
_RANKED_ITEMS = (
    f"SELECT user_id, list_position AS rank, item_id FROM ({CANDIDATE_ENTRIES})"
)


def _rmse(predicate: str = "true") -> str:
    return f"coalesce(sqrt(avg((rating - prediction) ** 2) FILTER ({predicate})), 'infinity'::double)"


def _hits_sql(ranked_sql: str, relevant_sql: str, k: int) -> str:
    return f"""
    WITH relevant AS (SELECT user_id, item_id, true AS wanted FROM ({relevant_sql})),
    marked AS (
        SELECT user_id, rank, item_id,
            wanted IS NOT NULL AND rank = min(rank) OVER (PARTITION BY user_id, item_id) AS is_hit
        FROM ({ranked_sql}) LEFT JOIN relevant USING (user_id, item_id)
        WHERE rank <= {k}
    )
    SELECT marked.*,
        count(*) FILTER (is_hit) OVER (PARTITION BY user_id ORDER BY rank) AS hits_so_far,
        relevant_count
    FROM marked
    JOIN (SELECT user_id, count(*) AS relevant_count FROM relevant GROUP BY user_id) USING (user_id)
    """


def _user_metrics_sql(ranked_sql: str, relevant_sql: str, k: int) -> str:
    return f"""
    SELECT user_id, relevant_count, count(*) FILTER (is_hit) AS hits,
        hits / {k} AS precision_at_{k},
        hits / relevant_count AS recall_at_{k},
        sum(is_hit::int * hits_so_far / rank) / least(relevant_count, {k})
            AS average_precision_at_{k},
        sum(is_hit::int / log2(2 + rank))
            / list_sum([1 / log2(2 + r) FOR r IN generate_series(1, least(relevant_count, {k}))])
            AS ndcg_at_{k}
    FROM ({_hits_sql(ranked_sql, relevant_sql, k)})
    GROUP BY user_id, relevant_count
    """


def _mean_metric_columns_sql(k: int = 5, suffix: str = "5") -> str:
    return f"""count(*) AS evaluated_users,
        coalesce(avg(precision_at_{k}), 0) AS precision_at_{suffix},
        coalesce(avg(recall_at_{k}), 0) AS recall_at_{suffix},
        coalesce(avg(average_precision_at_{k}), 0) AS map_at_{suffix},
        coalesce(avg(ndcg_at_{k}), 0) AS ndcg_at_{suffix}"""


def _mean_metrics_sql(
    ranked_sql: str, relevant_sql: str, k: int = 5, suffix: str = "5"
) -> str:
    return f"SELECT {_mean_metric_columns_sql(k, suffix)} FROM ({_user_metrics_sql(ranked_sql, relevant_sql, k)})"


RELEVANT_SETS = f"""
SELECT user_id, list(item_id ORDER BY item_id) AS relevant_items, count(*) AS relevant_count
FROM ({_RELEVANT_PAIRS})
GROUP BY user_id
"""

LIST_HITS = _hits_sql(_RANKED_ITEMS, _RELEVANT_PAIRS, 5)
USER_METRICS = _user_metrics_sql(_RANKED_ITEMS, _RELEVANT_PAIRS, 5)
MEAN_METRICS = _mean_metrics_sql(_RANKED_ITEMS, _RELEVANT_PAIRS)

METRICS_BY_CUTOFF = " UNION ALL ".join(
    f"SELECT {k} AS k, * FROM ({_mean_metrics_sql(_RANKED_ITEMS, _RELEVANT_PAIRS, k, 'k')})"
    for k in (1, 3, 5, 10, 20)
)

METRICS_BY_HISTORY = f"""
SELECT coalesce(2 ** floor(log2(user_pair_count)), 0)::bigint AS min_known_items, {_mean_metric_columns_sql()}
FROM ({USER_METRICS}) LEFT JOIN ({USER_SUPPORT}) USING (user_id)
GROUP BY 1
"""

ITEM_EXPOSURE = f"""
SELECT item_id, count(shown) AS shown_users, count(wanted) AS relevant_users,
    count(*) FILTER (shown AND wanted) AS hit_users, hit_users / nullif(shown_users, 0) AS hit_rate
FROM (
    SELECT DISTINCT user_id, item_id, true AS shown
    FROM ({_RANKED_ITEMS})
    WHERE rank <= 5 AND item_id IS NOT NULL
)
FULL JOIN (SELECT *, true AS wanted FROM ({_RELEVANT_PAIRS})) USING (user_id, item_id)
GROUP BY item_id
"""

DEPLOYED_MODEL_ERROR = f"""
SELECT count(prediction) AS scored_pairs, count(*) - count(prediction) AS dropped_pairs,
    {_rmse()} AS rmse
FROM ({predictions_sql(NEW_RATINGS)})
"""

DEPLOYED_MODEL_ON_HOLDOUT = f"""
FROM (
    SELECT {_rmse("split = 'validation'")} AS validation_rmse,
        {_rmse("split = 'test'")} AS test_rmse
    FROM ({predictions_sql(SPLIT_PAIRS)})
)
POSITIONAL JOIN ({_mean_metrics_sql(TOP_UNSEEN_FOR_TEST_USERS, TEST_PAIRS)})
"""

_POPULAR_UNSEEN = top_k_sql("""(
        SELECT user_id, unnest((SELECT list(popularity) FROM popularity), recursive := true)
        FROM test
    ) ANTI JOIN fitting USING (user_id, item_id)""")

POPULARITY_ON_HOLDOUT = f"""
WITH fitting AS ({FITTING_PAIRS}), test AS ({TEST_PAIRS}),
popularity AS (SELECT item_id, count(*) AS score FROM fitting GROUP BY item_id)
FROM (
    SELECT any_value(prediction) AS mean_rating, {_rmse()} AS test_rmse
    FROM (SELECT rating, (SELECT avg(rating) FROM fitting) AS prediction FROM test)
)
POSITIONAL JOIN ({_mean_metrics_sql(_POPULAR_UNSEEN, "FROM test")})
"""

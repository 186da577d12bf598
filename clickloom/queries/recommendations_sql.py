"""DuckDB reference SQL for the expected results of the ``recommendations`` queries."""

from clickloom.queries.ratings_sql import (
    ALL_RATINGS,
    FITTING_PAIRS,
    NEW_RATINGS,
    PAIR_RATINGS,
    SPLIT_PAIRS,
)


def _vectors_sql(entity: str) -> str:
    return f"""(
        SELECT {entity}_id, list_resize(finite, 32, 0)::double[] AS {entity}_vector
        FROM (SELECT *, [x FOR x IN features IF isfinite(x)] AS finite FROM {entity}_factors)
        WHERE len(features) = 32 AND len(finite) = 32
    )"""


def predictions_sql(pairs: str) -> str:
    """Build SQL to score user-item pairs with the deployed model (null if a vector is missing)."""
    return f"""
    SELECT pairs.*, list_dot_product(user_vector, item_vector) AS prediction
    FROM ({pairs}) pairs
    LEFT JOIN {_vectors_sql("user")} USING (user_id)
    LEFT JOIN {_vectors_sql("item")} USING (item_id)
    """


def top_k_sql(scored_pairs: str, count: int = 5) -> str:
    return f"""
    SELECT user_id,
        (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id))::int AS rank,
        item_id, score
    FROM {scored_pairs}
    QUALIFY rank <= {count}
    """


def _all_scores_sql(users: str = "user_factors") -> str:
    """Build SQL to score every item for the given users by brute force."""
    return f"""(
        SELECT user_id, item.item_id, list_dot_product(user_vector, item.item_vector) AS score
        FROM (
            SELECT *, unnest((SELECT list(item) FROM {_vectors_sql("item")} item)) AS item
            FROM {_vectors_sql("user")} SEMI JOIN {users} USING (user_id)
        )
    )"""


def _top_unseen_sql(users: str, seen_pairs: str) -> str:
    return top_k_sql(
        f"{_all_scores_sql(users)} ANTI JOIN ({seen_pairs}) USING (user_id, item_id)"
    )


def _collect_lists_sql(ranked_items: str) -> str:
    return f"""
    SELECT user_id, list(item_id ORDER BY rank) AS item_ids, list(score ORDER BY rank) AS scores
    FROM ({ranked_items})
    GROUP BY user_id
    """


TEST_PAIRS = (
    f"SELECT user_id, item_id, rating FROM ({SPLIT_PAIRS}) WHERE split = 'test'"
)

SCORED_PAIRS = f"""
FROM ({predictions_sql("SELECT DISTINCT user_id, item_id FROM app_events")}) WHERE prediction IS NOT NULL
"""

TOP_ITEM_LISTS = f"""
SELECT user_id, coalesce(item_ids, []) AS item_ids, coalesce(scores, []) AS scores
FROM {_vectors_sql("user")} LEFT JOIN ({_collect_lists_sql(top_k_sql(_all_scores_sql(), 500))}) USING (user_id)
"""

TOP_UNSEEN = _top_unseen_sql("user_factors", PAIR_RATINGS)

TOP_UNSEEN_FOR_ACTIVE_USERS = _top_unseen_sql(f"({NEW_RATINGS})", ALL_RATINGS)

TOP_UNSEEN_FOR_TEST_USERS = f"""
SELECT best.*, test.rating IS NOT NULL AS is_hit
FROM ({_top_unseen_sql(f"({TEST_PAIRS})", FITTING_PAIRS)}) best
LEFT JOIN ({TEST_PAIRS}) test USING (user_id, item_id)
"""

CANDIDATE_ENTRIES = """
SELECT user_id, list_position::int AS list_position, entry.item_id, entry.rating AS score
FROM (
    SELECT user_id, unnest(recommendations) AS entry,
        generate_subscripts(recommendations, 1) AS list_position
    FROM candidate_lists
)
"""

UNSEEN_CANDIDATES = f"""
SELECT user_id, item_id, max(score) AS score
FROM ({CANDIDATE_ENTRIES}) ANTI JOIN ({PAIR_RATINGS}) USING (user_id, item_id)
WHERE item_id IS NOT NULL AND isfinite(score)
GROUP BY user_id, item_id
"""

TOP_CANDIDATE_LISTS = _collect_lists_sql(top_k_sql(f"({UNSEEN_CANDIDATES})"))

RELATED_ITEMS = f"""
WITH engaged AS (
    SELECT user_id, item_id, count(*) OVER (PARTITION BY item_id) AS size
    FROM ({PAIR_RATINGS}) WHERE is_positive = 1
),
scored AS (
    SELECT own.item_id, other.item_id AS related_item_id, count(*) AS shared_users,
        count(*) / (own.size + other.size - count(*)) AS score
    FROM engaged own
    JOIN engaged other ON own.user_id = other.user_id AND own.item_id <> other.item_id
    GROUP BY own.item_id, other.item_id, own.size, other.size
    HAVING count(*) >= 2
)
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, related_item_id))::int AS rank,
    related_item_id, shared_users, score
FROM scored
QUALIFY rank <= 5
"""

SIMILAR_ITEMS = f"""
WITH items AS (
    SELECT *, sqrt(list_dot_product(item_vector, item_vector)) AS length
    FROM {_vectors_sql("item")} WHERE length > 0
),
scored AS (
    SELECT item_id, other.item_id AS similar_item_id,
        list_dot_product(item_vector, other.item_vector) / (length * other.length) AS similarity
    FROM (SELECT *, unnest((SELECT list(items) FROM items)) AS other FROM items)
    WHERE item_id <> other.item_id
)
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_item_id))::int
        AS rank,
    similar_item_id, similarity
FROM scored
QUALIFY rank <= 5
"""

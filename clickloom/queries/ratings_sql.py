"""DuckDB SQL equivalents of the queries in ``ratings``."""

from clickloom.queries.topic_sql import IS_COMPLETE, RAW_INTERACTIONS

_RATED_TYPE_FILTER = (
    "event_type IN ('view', 'click', 'search', 'add_to_cart', 'purchase')"
)


def weighted_events_sql(events: str) -> str:
    return f"""
    SELECT user_id, item_id, event_type, event_time,
        (CASE event_type WHEN 'view' THEN 1 WHEN 'click' THEN 2 WHEN 'search' THEN 2
            WHEN 'add_to_cart' THEN 3 WHEN 'purchase' THEN 5 END)::double AS event_weight,
        (event_type IN ('click', 'add_to_cart', 'purchase'))::int AS is_positive
    FROM {events}
    WHERE {IS_COMPLETE} AND {_RATED_TYPE_FILTER}
    """


def ratings_sql(events: str) -> str:
    return f"""
    SELECT user_id, item_id, least(sum(event_weight), 5) AS rating,
        max(event_time) AS last_event_time, max(is_positive) AS is_positive
    FROM ({weighted_events_sql(events)})
    GROUP BY user_id, item_id
    """


WEIGHTED_EVENTS = weighted_events_sql("interactions")
PAIR_RATINGS = ratings_sql("interactions")
NEW_RATINGS = ratings_sql("app_events")
TOPIC_RATINGS = ratings_sql(f"({RAW_INTERACTIONS})")
ALL_RATINGS = ratings_sql("(FROM interactions UNION ALL BY NAME FROM app_events)")

QUALITY_BY_TYPE = f"""
SELECT event_type, count(*) AS total_rows,
    count(*) - count(user_id) AS null_users,
    count(*) - count(item_id) AS null_items,
    count(*) - count(event_time) AS null_times,
    count(*) FILTER ({IS_COMPLETE}) AS complete_rows,
    complete_rows - count(DISTINCT (user_id, item_id, event_time)) FILTER ({IS_COMPLETE})
        AS repeated_rows,
    count(*) FILTER ({IS_COMPLETE} AND {_RATED_TYPE_FILTER}) AS rated_rows
FROM interactions
GROUP BY event_type
"""

USER_SUPPORT = f"""
SELECT user_id, count(*) AS user_pair_count, sum(is_positive)::bigint AS positive_pair_count
FROM ({PAIR_RATINGS})
GROUP BY user_id
"""

ITEM_SUPPORT = f"""
SELECT item_id, count(*) AS item_pair_count, sum(is_positive)::bigint AS positive_pair_count,
    avg(rating) AS mean_rating
FROM ({PAIR_RATINGS})
GROUP BY item_id
"""

MERGED_RATINGS = f"""
SELECT merged.*,
    CASE WHEN stored.rating IS NULL THEN 'inserted' WHEN batch.rating IS NULL THEN 'kept'
        ELSE 'updated' END AS merge_action
FROM ({ALL_RATINGS}) merged
LEFT JOIN ({PAIR_RATINGS}) stored USING (user_id, item_id)
LEFT JOIN ({NEW_RATINGS}) batch USING (user_id, item_id)
"""

COLD_START_IDS = " UNION ALL ".join(f"""
    SELECT '{entity}' AS side, {entity}_id AS entity_id, count(*) AS event_count,
        count(DISTINCT (user_id, item_id)) AS pair_count, min(event_time) AS first_event_time
    FROM ({weighted_events_sql("app_events")})
    WHERE {entity}_id NOT IN (SELECT {entity}_id FROM ({WEIGHTED_EVENTS}))
    GROUP BY {entity}_id
    """ for entity in ("user", "item"))

RANKED_ELIGIBLE_PAIRS = f"""
SELECT user_id, item_id, last_event_time, user_pair_count, item_pair_count,
    (row_number() OVER (PARTITION BY user_id ORDER BY last_event_time DESC, item_id DESC))::int
        AS positive_rank
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS user_pair_count,
        count(*) OVER (PARTITION BY item_id) AS item_pair_count
    FROM ({PAIR_RATINGS})
)
WHERE is_positive = 1 AND user_pair_count >= 2 AND item_pair_count >= 2
"""

HOLDOUT_CANDIDATES = f"""
SELECT user_id, item_id, last_event_time, positive_rank,
    (row_number() OVER (PARTITION BY item_id ORDER BY last_event_time DESC, user_id DESC))::int
        AS item_candidate_rank,
    CASE WHEN item_candidate_rank > 1 THEN NULL WHEN positive_rank = 1 THEN 'test'
        WHEN user_pair_count >= 3 THEN 'validation' END AS split
FROM ({RANKED_ELIGIBLE_PAIRS})
WHERE positive_rank <= 2
"""

SPLIT_PAIRS = f"""
SELECT pairs.*, coalesce(split, 'train') AS split
FROM ({PAIR_RATINGS}) pairs
LEFT JOIN ({HOLDOUT_CANDIDATES}) USING (user_id, item_id)
"""

FITTING_PAIRS = (
    f"SELECT user_id, item_id, rating FROM ({SPLIT_PAIRS}) WHERE split <> 'test'"
)

DATASET_SIZES = f"""
WITH events AS (FROM interactions WHERE {IS_COMPLETE}), pairs AS ({SPLIT_PAIRS})
SELECT count(*) AS total_interactions,
    count(DISTINCT user_id) AS unique_users, count(DISTINCT item_id) AS unique_items,
    (SELECT count(*) FROM pairs WHERE split = 'train') AS train_pairs,
    (SELECT count(*) FROM pairs WHERE split = 'validation') AS validation_pairs,
    (SELECT count(*) FROM pairs WHERE split = 'test') AS test_pairs,
    (SELECT count(DISTINCT user_id) FROM pairs WHERE split = 'test') AS test_users
FROM events
"""

SPLIT_INTEGRITY = f"""
WITH pairs AS ({SPLIT_PAIRS}),
marked AS (
    SELECT *,
        bool_or(split = 'train') OVER (PARTITION BY user_id) AS user_trained,
        bool_or(split = 'train') OVER (PARTITION BY item_id) AS item_trained,
        count(DISTINCT split) OVER (PARTITION BY user_id, item_id) AS set_count
    FROM pairs
)
SELECT split, count(user_id) AS pair_count, count(*) FILTER (is_positive = 1) AS positive_pairs,
    count(DISTINCT user_id) AS unique_users, count(DISTINCT item_id) AS unique_items,
    count(DISTINCT user_id) FILTER (NOT user_trained) AS users_missing_from_train,
    count(DISTINCT item_id) FILTER (NOT item_trained) AS items_missing_from_train,
    count(*) FILTER (set_count > 1) AS shared_pairs
FROM (VALUES ('train'), ('validation'), ('test')) names(split)
LEFT JOIN marked USING (split)
GROUP BY split
"""

"""Per-session metrics and purchase funnel depth."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import all_not_null, union_by_name
from clickloom.sources.workspace import materialize

SESSION_KEYS = ["user_id", "session_id"]
FUNNEL_STEPS = ("view", "click", "add_to_cart", "purchase")


def compute_session_funnels(
    events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    """Return one row per session, with ``funnel_depth`` counting the ``steps`` completed in order.

    A step is completed by the first event of its type at or after the previous step. This needs
    only a min aggregate per step, so no task collects a session's events, however long it is.
    """
    valid_events = events.where(all_not_null([*SESSION_KEYS, "event_time"]))
    reached, depth_dfs = None, []
    for depth, step in enumerate(steps, 1):
        step_events = valid_events.where(F.col("event_type") == step)
        if reached is not None:
            step_events = step_events.join(reached, SESSION_KEYS).where(
                "event_time >= reached_at"
            )
        reached = step_events.groupBy(*SESSION_KEYS).agg(
            F.min("event_time").alias("reached_at")
        )
        reached = materialize(reached, "funnel-step")
        depth_dfs.append(reached.select(*SESSION_KEYS, F.lit(depth).alias("depth")))
    return (
        union_by_name(valid_events, *depth_dfs)
        .groupBy(*SESSION_KEYS)
        .agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            F.count("event_time").alias("event_count"),
            F.count_distinct("item_id").alias("unique_items"),
            F.bool_or(F.col("event_type").eqNullSafe("purchase")).alias("has_purchase"),
            F.zeroifnull(F.max("depth")).alias("funnel_depth"),
        )
    )

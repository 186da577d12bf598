"""Expressions over the ``event_type`` column. Matching is case- and whitespace-sensitive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickloom.settings import COUNTERS, RatingConfig


def type_flags() -> dict[str, Column]:
    """Map each counter column to a predicate matching its event type."""
    event_type = F.col("event_type")
    return {counter: event_type == type_name for type_name, counter in COUNTERS.items()}


def is_counted_event() -> Column:
    return F.col("event_type").isin(*COUNTERS)


def type_counts() -> list[Column]:
    """Return one count aggregate per counter column, ignoring null and untracked event types."""
    return [F.count_if(flag).alias(counter) for counter, flag in type_flags().items()]


def event_weight(config: RatingConfig) -> Column:
    """Return the configured weight for the row's event type, defaulting to zero."""
    event_type = F.col("event_type")
    cases = (
        F.when(event_type == name, float(weight))
        for name, weight in config.weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def has_weight(config: RatingConfig) -> Column:
    return F.col("event_type").isin(*config.weights)


def is_positive(config: RatingConfig) -> Column:
    return F.col("event_type").isin(*config.positive_types)

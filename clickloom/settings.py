"""Configurable business rules for jobs, and their defaults."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from clickloom.errors import SettingsError

# Feedback weight of each event type. Any other type carries no weight.
EVENT_WEIGHTS = {
    "view": 1.0,
    "click": 2.0,
    "search": 2.0,
    "add_to_cart": 3.0,
    "purchase": 5.0,
}

# Event types that show interest in the item, and so serve as ground truth for rankings.
POSITIVE_TYPES = ("click", "add_to_cart", "purchase")

# Feature column that counts each event type. The names stay the same for any window length.
COUNTERS = {
    "view": "views_5m",
    "click": "clicks_5m",
    "search": "searches_5m",
    "add_to_cart": "add_to_carts_5m",
    "purchase": "purchases_5m",
}
COUNTER_COLUMNS = tuple(COUNTERS.values())

# Number of items recommended to each user.
DEFAULT_TOP_K = 5


@dataclass(frozen=True)
class RatingConfig:
    """Settings for aggregating events into one capped rating per user-item pair."""

    weights: Mapping[str, float] = field(default_factory=EVENT_WEIGHTS.copy)
    positive_types: tuple[str, ...] = POSITIVE_TYPES
    cap: float = 5.0

    def __post_init__(self) -> None:
        # Capped ratings can only be merged exactly if no event ever lowers a sum.
        if not self.weights or min(self.weights.values()) <= 0 or self.cap <= 0:
            raise SettingsError("event weights and the rating cap must be positive")


@dataclass(frozen=True)
class WindowConfig:
    """Window length, slide interval and allowed lateness for sliding-window features."""

    length: timedelta = timedelta(minutes=5)
    slide: timedelta = timedelta(minutes=1)
    lateness: timedelta = timedelta(seconds=30)

    def __post_init__(self) -> None:
        if not timedelta(0) < self.slide <= self.length or self.length % self.slide:
            raise SettingsError(
                "the window length must be a positive multiple of the slide"
            )
        if self.lateness < timedelta(0):
            raise SettingsError("the allowed lateness cannot be negative")


@dataclass(frozen=True)
class SplitConfig:
    """Minimum numbers of rated pairs a user or item needs before one can be held out."""

    min_user_pairs: int = 2
    min_item_pairs: int = 2
    min_user_pairs_for_validation: int = 3


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters of the explicit-feedback ALS model."""

    rank: int = 32
    reg_param: float = 0.2
    max_iter: int = 20
    seed: int = 0

    def __post_init__(self) -> None:
        if self.rank < 1 or self.max_iter < 1 or self.reg_param <= 0:
            raise SettingsError("rank, reg_param and max_iter must be positive")

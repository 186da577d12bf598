"""Per-user watermarks and trailing counts, equivalent to processing events in arrival order.

Each user has an event-time clock: the maximum event time seen so far. Events that lag it by more
than the allowed lateness are dropped. All others are stored in state and counted while they are
within the window length of the clock, with both bounds inclusive.

No iteration is needed. The clock is a running maximum, and each counter is a running sum of
deltas: +1 when a stored event arrives and -1 at the clock time when it expires. Both are computed
in segments, so even a single user's events are distributed across many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import all_not_null, union_by_name
from clickloom.functions.events import is_counted_event, type_counts, type_flags
from clickloom.functions.times import to_micros, shift_timestamp
from clickloom.operators.messages import ACTIVITY_FIELDS
from clickloom.operators.skew import Segments, overall_max, running_max, running_sum
from clickloom.operators.windows import COUNTERS_SCHEMA
from clickloom.settings import COUNTER_COLUMNS, WindowConfig
from clickloom.sources.tables import create_empty_df
from clickloom.sources.workspace import materialize

USERS_SCHEMA = (
    "user_id bigint, max_event_time timestamp, watermark timestamp, stored_events bigint, "
    f"oldest_event_time timestamp, {COUNTERS_SCHEMA}"
)
STORED_EVENTS_SCHEMA = (
    "user_id bigint, event_type string, event_time timestamp, arrival array<bigint>"
)

# Timeline row kinds, in their sort order when clock times are equal.
_SAVED_USER, _SAVED_EVENT, _ARRIVAL, _EXPIRY = range(4)

_UNSET_EVENT_TIME = -(2**63)


@dataclass(frozen=True)
class UserState:
    """Per-user state persisted between runs.

    ``users`` has one row per user. ``events`` has one row per stored event, so row size does not
    grow with a user's activity; its ``arrival`` column breaks ties on event time.
    """

    users: DataFrame
    events: DataFrame

    @classmethod
    def of_clocks(cls, max_event_times: DataFrame) -> "UserState":
        """Build state from ``user_id, max_event_time`` alone, which is enough for watermarks."""
        users = max_event_times.withColumns(
            {name: F.lit(0) for name in COUNTER_COLUMNS}
        )
        return cls(
            users, create_empty_df(max_event_times.sparkSession, STORED_EVENTS_SCHEMA)
        )

    def for_users(self, user_ids: DataFrame) -> "UserState":
        """Filter the state to the users in ``user_ids``, which should be materialized."""
        tables = (self.users, self.events)
        return UserState(*(df.join(user_ids, "user_id", "left_semi") for df in tables))


class UserTimelines:
    """A batch of events, ordered per user and appended to any previously saved state.

    ``arrival_keys`` lists the integer expressions that order the events, without ties. Events with
    a null user, type or time are dropped; additional columns are passed through. Events and state
    are read several times, so materialize them first.
    """

    def __init__(
        self,
        events: DataFrame,
        arrival_keys: Sequence[Column],
        config: WindowConfig = WindowConfig(),
        state: UserState | None = None,
    ) -> None:
        self._rules = config
        self._is_stored = False
        self._resumed = state is not None
        self._columns = events.columns
        self._arrival = [f"_arrival_{i}" for i in range(len(arrival_keys))]
        # ``_tick`` is the time a row advances its user's clock to; it is null for saved events.
        timeline = events.where(all_not_null(ACTIVITY_FIELDS)).select(
            "*",
            *(
                value.cast("bigint").alias(name)
                for name, value in zip(self._arrival, arrival_keys)
            ),
            F.lit(_ARRIVAL).alias("_kind"),
            F.col("event_time").alias("_tick"),
        )
        if state is not None:
            timeline = union_by_name(timeline, *self._saved_rows(state))
        self._segments = Segments.plan(timeline, "user_id", ["_kind", *self._arrival])
        with_max_times = self._segments.scan(
            timeline,
            max_event_time=running_max(F.col("_tick")),
            _final_clock=overall_max(F.col("_tick")),
            _newest_arrival=overall_max(F.when(_is_kind(_ARRIVAL), F.col("_tick"))),
        )
        watermark = shift_timestamp("max_event_time", -config.lateness)
        is_late = _is_kind(_ARRIVAL) & (F.col("event_time") < watermark)
        self._rows = with_max_times.withColumns(
            {"watermark": watermark, "is_late": is_late}
        )

    def _saved_rows(self, state: UserState) -> tuple[DataFrame, DataFrame]:
        users = state.users.selectExpr(
            "user_id",
            f"{_SAVED_USER} AS _kind",
            "max_event_time AS _tick",
            *(f"0L AS {name}" for name in self._arrival),
            *(f"{name} AS _saved_{name}" for name in COUNTER_COLUMNS),
        )
        events = state.events.selectExpr(
            *ACTIVITY_FIELDS,
            f"{_SAVED_EVENT} AS _kind",
            *(
                f"zeroifnull(get(arrival, {i})) AS {name}"
                for i, name in enumerate(self._arrival)
            ),
        )
        return users, events

    def store(self) -> None:
        """Materialize the timelines once so that multiple outputs can reuse them."""
        if not self._is_stored:
            self._rows, self._is_stored = materialize(self._rows, "timelines"), True

    def watermarks(self) -> DataFrame:
        """Return each event with ``is_late`` and its user's ``max_event_time`` and ``watermark``."""
        return self._arrivals(self._rows)

    def trailing_counts(self) -> DataFrame:
        """Return the ``watermarks`` output plus the user's counters after each event."""
        if self._segments.cuts:
            # Materialize first, as re-segmenting the hot users reads the timelines three times.
            self.store()
        deltas, delta = self._steps(), F.col("_step")
        aggregates = {
            name: running_sum(F.when(flag, delta))
            for name, flag in type_flags().items()
        }
        output_cols = [F.col(name) for name in COUNTER_COLUMNS]
        if self._resumed:
            # Emit the saved counters unchanged until the user's first accepted event.
            aggregates["_recounted"] = running_max(
                _is_kind(_ARRIVAL) & ~F.col("is_late")
            )
            aggregates |= {
                f"_was_{n}": running_max(F.col(f"_saved_{n}")) for n in COUNTER_COLUMNS
            }
            output_cols = [
                F.expr(f"if(_recounted, {n}, _was_{n}) AS {n}") for n in COUNTER_COLUMNS
            ]
        segments = self._segments.replan(deltas, ["_clock", "_kind", *self._arrival])
        return self._arrivals(segments.scan(deltas, **aggregates), *output_cols)

    def _steps(self) -> DataFrame:
        """Add each row's counter delta (``_step``) and the time it takes effect (``_clock``).

        A counted event produces two rows: +1 on arrival and -1 on expiry.
        """
        is_counted = (
            _is_stored() & self._in_window("max_event_time") & is_counted_event()
        )
        delta = F.explode(F.when(is_counted, F.lit([1, -1])).otherwise(F.lit([0])))
        is_expiry = F.col("_step") < 0
        expiry_us = F.unix_micros("event_time") + to_micros(self._rules.length)
        clock_us = F.coalesce(F.unix_micros("max_event_time"), F.lit(_UNSET_EVENT_TIME))
        return self._rows.withColumn("_step", delta).withColumns(
            {
                "_clock": F.when(is_expiry, expiry_us).otherwise(clock_us),
                "_kind": F.when(is_expiry, _EXPIRY).otherwise(F.col("_kind")),
            }
        )

    def next_state(self) -> UserState:
        """Return the end-of-batch state for users with events in this batch.

        If all of a user's events were late, their stored events and counters are unchanged.
        """
        # If any of a user's new events was accepted, the one with the latest event time was too.
        has_accepted_event = F.col("_newest_arrival") >= shift_timestamp(
            "_final_clock", -self._rules.lateness
        )
        is_retained = _is_stored() & (
            self._in_window("_final_clock") | ~has_accepted_event
        )
        active_user_rows = self._rows.where("_newest_arrival IS NOT NULL")
        retained = active_user_rows.where(is_retained | _is_kind(_SAVED_USER)).select(
            *ACTIVITY_FIELDS,
            F.array(*self._arrival).alias("arrival"),
            F.col("_final_clock").alias("clock"),
            has_accepted_event.alias("recounted"),
            *(f"_saved_{name}" for name in COUNTER_COLUMNS if self._resumed),
        )
        state_rows = materialize(retained, "next-state")

        def build_counter(name: str, flag: Column) -> Column:
            count = F.count_if(flag)
            if self._resumed:
                count = F.when(F.bool_or("recounted"), count).otherwise(
                    F.max(f"_saved_{name}")
                )
            return count.alias(name)

        users = state_rows.groupBy("user_id").agg(
            F.max("clock").alias("max_event_time"),
            shift_timestamp(F.max("clock"), -self._rules.lateness).alias("watermark"),
            F.count("event_time").alias("stored_events"),
            F.min("event_time").alias("oldest_event_time"),
            *(build_counter(name, flag) for name, flag in type_flags().items()),
        )
        events = state_rows.where("event_time IS NOT NULL").select(
            *ACTIVITY_FIELDS, "arrival"
        )
        return UserState(users, events)

    def _in_window(self, clock_col: str) -> Column:
        return F.col(clock_col).isNull() | (
            F.col("event_time") >= shift_timestamp(clock_col, -self._rules.length)
        )

    def _arrivals(self, df: DataFrame, *extra_cols: Column) -> DataFrame:
        arrivals = df.where(_is_kind(_ARRIVAL))
        return arrivals.select(
            *self._columns, "max_event_time", "watermark", "is_late", *extra_cols
        )


def _is_kind(kind: int) -> Column:
    return F.col("_kind") == kind


def _is_stored() -> Column:
    return ~_is_kind(_SAVED_USER) & ~F.col("is_late")


def summarize_state(
    stored_events: DataFrame, config: WindowConfig = WindowConfig()
) -> DataFrame:
    """Summarize stored events in one row per user, listing event types oldest first."""
    sorted_events = F.sort_array(
        F.collect_list(F.struct("event_time", "arrival", "event_type"))
    )
    return stored_events.groupBy("user_id").agg(
        F.max("event_time").alias("max_event_time"),
        shift_timestamp(F.max("event_time"), -config.lateness).alias("watermark"),
        F.count("*").alias("stored_events"),
        sorted_events["event_type"].alias("stored_types"),
        *type_counts(),
    )


def late_events(watermarked: DataFrame) -> DataFrame:
    """Return the late events, with each one's lag behind its watermark in microseconds."""
    late_by_us = F.unix_micros("watermark") - F.unix_micros("event_time")
    return watermarked.where("is_late").withColumn("late_by_us", late_by_us)


def count_late_events_by_threshold(
    watermarked: DataFrame, lateness_seconds: Sequence[int] = (0, 10, 30, 60, 300, 3600)
) -> DataFrame:
    """Count late events and affected users for each allowed-lateness threshold in one pass."""
    lag_us = F.unix_micros("max_event_time") - F.unix_micros("event_time")
    per_user = watermarked.groupBy("user_id").agg(
        F.count("*").alias("events"),
        F.array(
            *(F.count_if(lag_us > threshold * 10**6) for threshold in lateness_seconds)
        ).alias("late"),
    )
    threshold_stats = (
        F.struct(
            F.lit(threshold).alias("allowance_seconds"),
            F.zeroifnull(F.sum("events")).alias("total_events"),
            F.zeroifnull(F.sum(F.col("late")[i])).alias("late_events"),
            F.count_if(F.col("late")[i] > 0).alias("users_affected"),
        )
        for i, threshold in enumerate(lateness_seconds)
    )
    return (
        per_user.agg(F.array(*threshold_stats).alias("lines"))
        .select(F.inline("lines"))
        .withColumn(
            "late_share", F.zeroifnull(F.try_divide("late_events", "total_events"))
        )
    )

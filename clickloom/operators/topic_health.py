"""Topic health reports: consumer progress, message keys, latency and delivery reconciliation."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.columns import all_not_null
from clickloom.functions.times import period_index, period_start, utc_date
from clickloom.operators.messages import ACTIVITY_FIELDS, EVENT_FIELDS, decode

PROGRESS_KEYS = ("topic", "msg_partition")
PROGRESS_SCHEMA = (
    "topic string, msg_partition int, messages bigint, first_offset bigint, next_offset bigint, "
    "skipped_messages bigint, last_msg_time timestamp, max_event_time timestamp"
)

# KLL sketch size: rank error is under 0.04% with 99% confidence, using 200 kB per sketch.
_SKETCH_SIZE = 8192


def compute_partition_progress(messages: DataFrame) -> DataFrame:
    """Return messages read, the resume offset and skipped message counts per topic partition."""
    is_valid = all_not_null(ACTIVITY_FIELDS)
    return (
        decode(messages, ACTIVITY_FIELDS)
        .groupBy(*PROGRESS_KEYS)
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            (F.max("msg_offset") + 1).alias("next_offset"),
            F.count_if(~is_valid).alias("skipped_messages"),
            F.max("msg_time").alias("last_msg_time"),
            F.max(F.when(is_valid, F.col("event_time"))).alias("max_event_time"),
        )
    )


def find_miskeyed_users(messages: DataFrame) -> DataFrame:
    """Return users whose messages span multiple partitions or have a missing or mismatched key."""
    expected_key = F.col("user_id").cast("string").cast("binary")
    return (
        decode(messages, ["user_id"])
        .where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("msg_partition").alias("partition_count"),
            F.count_if(F.col("msg_key").isNull()).alias("missing_keys"),
            F.count_if(F.col("msg_key") != expected_key).alias("wrong_keys"),
        )
        .where("partition_count > 1 OR missing_keys > 0 OR wrong_keys > 0")
    )


def estimate_delay_quantiles(
    messages: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate event-to-broker delay quantiles per partition and UTC arrival hour.

    Each quantile is an observed delay. ``percentile_approx`` cannot guarantee that: it uses
    doubles, which lose precision when a faulty clock is off by centuries.
    """
    hour = timedelta(hours=1)
    arrival_hour = period_start(period_index("msg_time", hour), hour).alias(
        "arrival_hour"
    )
    delay_us = F.unix_micros("msg_time") - F.unix_micros("event_time")
    quantiles = (
        F.kll_sketch_get_quantile_bigint("delays", F.lit(percentile / 100)).alias(
            f"p{percentile}_delay_us"
        )
        for percentile in percentiles
    )
    return (
        decode(messages, ["event_time"])
        .where("event_time IS NOT NULL")
        .groupBy("msg_partition", arrival_hour)
        .agg(
            F.count("*").alias("messages"),
            F.kll_sketch_agg_bigint(delay_us, _SKETCH_SIZE).alias("delays"),
            F.max(delay_us).alias("max_delay_us"),
        )
        .select("msg_partition", "arrival_hour", "messages", *quantiles, "max_delay_us")
    )


def build_delivery_report(events: DataFrame, messages: DataFrame) -> DataFrame:
    """Reconcile the publisher's input events with the messages on its topic, per UTC event date.

    Events are matched on all fields, and duplicates are counted individually. An event altered in
    transit is therefore reported as both missing and unexpected.
    """
    sent = events.select(*EVENT_FIELDS, F.lit(1).alias("sent"), F.lit(0).alias("found"))
    received = decode(messages).select(*EVENT_FIELDS, F.lit(0), F.lit(1))
    matched = F.least("sent", "found")
    return (
        sent.union(received)
        .groupBy(*EVENT_FIELDS)
        .agg(F.sum("sent").alias("sent"), F.sum("found").alias("found"))
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(
            F.sum("sent").alias("sent_events"),
            F.sum(matched).alias("delivered_events"),
            F.sum(F.col("sent") - matched).alias("missing_events"),
            F.sum(F.col("found") - matched).alias("unexpected_messages"),
        )
    )

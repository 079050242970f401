"""Filter, validate and label rows of the raw event log."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when

from fairtouch.functions.channels import (
    PLATFORMS,
    TAGS_ONLY,
    channel_key,
    is_from_platform,
    is_missing,
)
from fairtouch.functions.times import DAY_MS, HOUR_MS, epoch_ms_ceiling, epoch_ms_floor
from fairtouch.options import ANY_PRODUCT, ReportWindow

# Goal codes for no goal reached, a signed contract and an application.
NO_GOAL = "0"
CONTRACT_GOALS = ("1",)
APPLICATION_GOALS = ("2",)

# How far event time may be before or after arrival time and still be considered valid.
_MAX_ARRIVAL_DELAY_MS = 30 * DAY_MS
_MAX_CLOCK_AHEAD_MS = HOUR_MS


def drop_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``columns``."""
    for column in columns:
        df = df.filter(~is_missing(column))
    return df


def filter_by_window(events: DataFrame, window: ReportWindow) -> DataFrame:
    """Filter events to the report window, including its lookback period."""
    return events.filter(
        (col("ts_ms") >= window.hold_ms) & (col("ts_ms") < window.finish_ms)
    )


def filter_by_scope(
    events: DataFrame, platforms: Iterable[str], products: Sequence[str]
) -> DataFrame:
    """Filter events to the given platforms and products."""
    if ANY_PRODUCT not in products:
        events = events.filter(col("product_name").isin(*products))
    return events.filter(col("src").isin(*platforms))


def find_unknown_platform_events(events: DataFrame) -> DataFrame:
    """The distinct events whose ``src`` has no channel rule."""
    invalid_events = events.filter(~is_from_platform(PLATFORMS))
    return invalid_events.select("event_id", "user_id", "ts_ms", "src").distinct()


def require_known_platforms(events: DataFrame) -> DataFrame:
    """Return ``events`` unchanged, or fail at once if any has no channel rule."""
    invalid_event = (
        events.filter(~is_from_platform(PLATFORMS)).select("event_id", "src").first()
    )
    if invalid_event:
        raise ValueError(
            f"event {invalid_event.event_id} has the unknown platform {invalid_event.src!r}"
        )
    return events


def filter_attributable(events: DataFrame) -> DataFrame:
    """Keep the events that have a user and a channel rule."""
    return events.filter(isnotnull("user_id") & is_from_platform(PLATFORMS))


def unattributable_reason() -> Column:
    """Return the reason :func:`filter_attributable` drops an event, or null if it is kept."""
    return when(~is_from_platform(PLATFORMS), "unknown_source").when(
        isnull("user_id"), "no_user"
    )


def matches_goals(goals: Iterable[str]) -> Column:
    """Check whether an event reached one of ``goals``. The result is never null."""
    return isnotnull("goal") & col("goal").isin(
        *(goal for goal in goals if goal != NO_GOAL)
    )


def is_late_arrival(threshold_ms: int) -> Column:
    """Check whether arrival time is more than ``threshold_ms`` after event time."""
    return col("ts_ms") < epoch_ms_ceiling("received_at") - threshold_ms


def is_future_dated(threshold_ms: int = 0) -> Column:
    """Check whether event time is more than ``threshold_ms`` after arrival time."""
    return col("ts_ms") > epoch_ms_floor("received_at") + threshold_ms


def has_invalid_timestamp() -> Column:
    """Check whether event time is implausibly far from arrival time, e.g. if logged in seconds."""
    return is_late_arrival(_MAX_ARRIVAL_DELAY_MS) | is_future_dated(_MAX_CLOCK_AHEAD_MS)


def repair_timestamps(events: DataFrame) -> DataFrame:
    """Replace invalid event timestamps with the arrival time."""
    repaired_ts = when(
        has_invalid_timestamp(), epoch_ms_floor("received_at")
    ).otherwise(col("ts_ms"))
    return events.withColumn("ts_ms", repaired_ts)


def flag_conversions(
    events: DataFrame, *columns: str | Column, goals: Iterable[str] = CONTRACT_GOALS
) -> DataFrame:
    """Project events that have a user to the journey operators' input schema, plus ``columns``."""
    return events.filter(isnotnull("user_id")).select(
        "user_id",
        "ts_ms",
        "event_id",
        matches_goals(goals).alias("is_conversion"),
        *columns,
    )


def add_channel_keys(
    events: DataFrame,
    *columns: str | Column,
    goals: Iterable[str] = CONTRACT_GOALS,
    depth: str = TAGS_ONLY,
) -> DataFrame:
    """Return attributable events with ``is_conversion``, ``channel`` and any extra ``columns``.

    Duplicates are kept because the journey operators deduplicate in a shuffle they already need.
    """
    channel = channel_key(depth).alias("channel")
    return flag_conversions(filter_attributable(events), channel, *columns, goals=goals)

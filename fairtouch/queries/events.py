"""Queries exposing each stage of the pipeline from raw events to encoded journeys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fairtouch.functions.channels import (
    DEPTHS,
    PLATFORMS,
    TAGS_ONLY,
    channel_key,
    is_from_platform,
)
from fairtouch.operators.events import (
    drop_nulls,
    flag_conversions,
    add_channel_keys,
    matches_goals,
    find_unknown_platform_events,
    filter_by_scope,
    filter_by_window,
)
from fairtouch.operators.journeys import encode_journeys, number_journeys, trim_carry_in
from fairtouch.queries.presets import (
    BANKING_PRODUCTS,
    CONTRACT_OR_APPLICATION_GOALS,
    STANDARD_WINDOW,
    touch_events,
)
from fairtouch.reports.feed_quality import feed_quality

_JOURNEY_KEY = ("user_id", "journey_no")


def missing_value_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop events with a missing ``utm_source`` or ``utm_content``."""
    utm_columns = ("utm_source", "utm_content")
    return drop_nulls(touch_events(spark, data_dir), utm_columns).select(
        "event_id", *utm_columns
    )


def report_window_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter events to the standard report window."""
    window_events = filter_by_window(touch_events(spark, data_dir), STANDARD_WINDOW)
    return window_events.select("event_id", "user_id", "ts_ms")


def scope_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter events to banking products on the ``dcm`` and ``ga`` platforms."""
    scoped_events = filter_by_scope(
        touch_events(spark, data_dir), ("dcm", "ga"), BANKING_PRODUCTS
    )
    return scoped_events.select("event_id", "src", "product_name")


def conversion_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contract and application events as conversions."""
    is_conversion = matches_goals(CONTRACT_OR_APPLICATION_GOALS).alias("is_conversion")
    return touch_events(spark, data_dir).select("event_id", is_conversion)


def unknown_source_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events whose platform has no channel rule."""
    return find_unknown_platform_events(touch_events(spark, data_dir))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, missing users and tags, and late events per platform and day."""
    return feed_quality(touch_events(spark, data_dir))


def channel_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's channel key at every depth."""
    keys = [
        channel_key(depth).alias(f"channel_{depth}") for depth in (TAGS_ONLY, *DEPTHS)
    ]
    # The keys repeat the same fields, so deduplicate the narrow rows before building them.
    fields = sorted({field for _, fields in DEPTHS.values() for field in fields})
    return _read_known_platform_events(spark, data_dir, "src", *fields).select(
        "event_id", *keys
    )


def channel_key_utm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's channel key built from UTM tags only."""
    return _read_known_platform_events(
        spark, data_dir, channel_key(TAGS_ONLY).alias("channel")
    )


def channel_key_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's channel key, including the session number for web events."""
    return _read_known_platform_events(
        spark, data_dir, channel_key("session").alias("channel")
    )


def channel_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's channel key, at placement level for ad events."""
    return _read_known_platform_events(
        spark, data_dir, channel_key("profile").alias("channel")
    )


def channel_key_ad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's channel key, at ad level for ad events."""
    return _read_known_platform_events(
        spark, data_dir, channel_key("ad").alias("channel")
    )


def channel_key_creative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's channel key, at creative level for ad events."""
    return _read_known_platform_events(
        spark, data_dir, channel_key("creative").alias("channel")
    )


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequence numbers to each user's events."""
    numbered = number_journeys(flag_conversions(touch_events(spark, data_dir)))
    return numbered.select("user_id", "seq", "event_id", "ts_ms")


def journey_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a journey number to each event, splitting at contracts and applications."""
    flagged = flag_conversions(
        touch_events(spark, data_dir), goals=CONTRACT_OR_APPLICATION_GOALS
    )
    columns = ("event_id", "user_id", "seq", "is_conversion", "journey_no", "converted")
    return number_journeys(flagged).select(*columns)


def carry_in_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events in the standard window, plus earlier touches of journeys open at its start."""
    window_events = filter_by_window(touch_events(spark, data_dir), STANDARD_WINDOW)
    trimmed = trim_carry_in(flag_conversions(window_events), STANDARD_WINDOW.start_ms)
    return trimmed.select("event_id", "user_id", "ts_ms", "carried_in")


def converting_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and time span of each journey that ends in a contract."""
    return _aggregate_journey_spans(
        _read_numbered_events(spark, data_dir).filter("converted")
    )


def open_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and time span of each user's last journey, if unconverted."""
    return _aggregate_journey_spans(
        _read_numbered_events(spark, data_dir).filter("NOT converted")
    )


def drop_terminal_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the last event of each journey, leaving only its touches."""
    return (
        _read_numbered_events(spark, data_dir)
        .filter("is_touch")
        .select(*_JOURNEY_KEY, "event_id", "channel")
    )


def encode_channel_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each journey's channels as a path string, flagging paths that parse ambiguously."""
    encoded = encode_journeys(_read_numbered_events(spark, data_dir), _JOURNEY_KEY)
    return encoded.select(*_JOURNEY_KEY, "user_pathr", "ambiguous")


def encode_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each journey's touch timestamps as a timeline string."""
    return encode_journeys(_read_numbered_events(spark, data_dir), _JOURNEY_KEY).select(
        *_JOURNEY_KEY, "timeline"
    )


def _read_known_platform_events(
    spark: SparkSession, data_dir: str, *columns: str | Column
) -> DataFrame:
    known_platform_events = touch_events(spark, data_dir).filter(
        is_from_platform(PLATFORMS)
    )
    return known_platform_events.select("event_id", *columns).distinct()


def _read_numbered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return number_journeys(add_channel_keys(touch_events(spark, data_dir)))


def _aggregate_journey_spans(events: DataFrame) -> DataFrame:
    return events.groupBy(*_JOURNEY_KEY).agg(
        count("*").alias("events"),
        F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("end_ms"),
    )

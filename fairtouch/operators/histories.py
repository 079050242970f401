"""Parse archived histories: per-user arrays of single-entry maps from tagged channel to timestamp.

Array position defines event order. Each history is already a single row, so no grouping is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    element_at,
    expr,
    forall,
    get,
    isnotnull,
    length,
    lit,
    map_keys,
    map_values,
    posexplode,
    size,
    struct,
    substring,
    transform,
    when,
)

from fairtouch.functions.arrays import bind, items_after
from fairtouch.functions.paths import path_columns
from fairtouch.runtime import repartition_if_few_files

# Key suffixes that mark an item as a conversion or a regular touch.
CONVERSION_TAG = "::_get@conv"
NO_CONVERSION_TAG = "::_get@no_conv"


def find_malformed_histories(histories: DataFrame) -> DataFrame:
    """Return histories containing an item that isn't exactly one tagged channel with a timestamp."""
    return histories.filter(~_is_well_formed())


def explode_histories(histories: DataFrame) -> DataFrame:
    """Explode well-formed histories into one row per item, with a 1-based ``position``."""
    items = histories.filter(_is_well_formed()).select("user_id", posexplode("history"))
    return items.select(
        "user_id", expr("pos + 1L AS position"), *_parse_event_fields(col("col"))
    )


def encode_history_journeys(histories: DataFrame, start_ms: int) -> DataFrame:
    """Encode each journey that was still open at ``start_ms`` or began later.

    The output has ``user_id``, a zero-based ``journey_no``, ``converted`` and the columns from
    :func:`~fairtouch.functions.paths.path_columns`.
    """
    events = transform("history", lambda item: struct(*_parse_event_fields(item)))
    journeys = bind(
        bind(events, lambda history: _trim_history(history, start_ms)),
        _split_after_conversions,
    )
    return (
        repartition_if_few_files(histories.filter(_is_well_formed()))
        .select("user_id", posexplode(journeys).alias("journey_no", "events"))
        .select(
            "user_id",
            col("journey_no").cast("long"),
            element_at("events", -1)["is_conversion"].alias("converted"),
            F.slice("events", 1, size("events") - 1).alias("touches"),
        )
        .withColumns(path_columns(col("touches")))
        .drop("touches")
    )


def _is_well_formed() -> Column:
    """Check that all items are valid. A null history yields null and is neither parsed nor rejected."""

    def is_valid_event(item: Column) -> Column:
        key, ts_ms = _unpack_map_entry(item)
        has_tag = key.endswith(CONVERSION_TAG) | key.endswith(NO_CONVERSION_TAG)
        return ts_ms.isNotNull() & (size(item) == 1) & has_tag

    return forall("history", is_valid_event)


def _unpack_map_entry(item: Column) -> tuple[Column, Column]:
    return get(map_keys(item), 0), get(map_values(item), 0)


def _parse_event_fields(item: Column) -> list[Column]:
    key, ts_ms = _unpack_map_entry(item)
    is_conversion = key.endswith(CONVERSION_TAG)
    tag_length = when(is_conversion, len(CONVERSION_TAG)).otherwise(
        len(NO_CONVERSION_TAG)
    )
    return [
        substring(key, lit(1), length(key) - tag_length).alias("channel"),
        ts_ms.alias("ts_ms"),
        is_conversion.alias("is_conversion"),
    ]


def _conversion_positions(events: Column) -> Column:
    positions = transform(
        events, lambda event, index: when(event["is_conversion"], index + 1)
    )
    return F.filter(positions, isnotnull)


def _trim_history(events: Column, start_ms: int) -> Column:
    """Return prior events of the journey open at ``start_ms``, followed by all events from then on."""

    def get_open_journey(prior_events: Column) -> Column:
        return items_after(
            prior_events,
            coalesce(array_max(_conversion_positions(prior_events)), lit(0)),
        )

    return concat(
        bind(
            F.filter(events, lambda event: event["ts_ms"] < start_ms), get_open_journey
        ),
        F.filter(events, lambda event: event["ts_ms"] >= start_ms),
    )


def _split_after_conversions(events: Column) -> Column:
    boundaries = concat(
        array(lit(0)), _conversion_positions(events), array(size(events))
    )
    return bind(
        array_distinct(boundaries),
        lambda offsets: transform(
            items_after(offsets, lit(1)),
            lambda end, index: F.slice(
                events, offsets[index] + 1, end - offsets[index]
            ),
        ),
    )

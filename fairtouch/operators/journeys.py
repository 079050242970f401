"""Sessionize each user's ordered events into journeys.

A journey ends with a conversion or, if it is still open, with the user's last event. That terminal
event belongs to the journey but is not one of its touches. The operators expect an
``is_conversion`` column, deduplicate redelivered events, and split hot users across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from fairtouch.functions.paths import (
    NO_TOUCH_CHANNEL,
    concat_path_fragments,
    path_columns,
)
from fairtouch.operators.events import (
    add_channel_keys,
    require_known_platforms,
    filter_by_scope,
    filter_by_window,
)
from fairtouch.operators.running import (
    RunningAggregate,
    before,
    onward,
    overall,
    with_running_aggregates,
    with_sliced_running_aggregates,
)
from fairtouch.operators.skew import SLICE, is_sliced
from fairtouch.options import PathOptions

USER_KEY = ("user_id",)
EVENT_ORDER = ("ts_ms", "event_id")
JOURNEY_KEY = ("user_id", "terminal")


def next_terminal(
    is_terminal: Column, columns: Sequence[str] = EVENT_ORDER
) -> RunningAggregate:
    """Find the first terminal event at or after each row; ``columns`` start with the sort keys."""
    return onward(F.min, when(is_terminal, struct(*columns)))


def link_conversions(
    events: DataFrame,
    keys: Sequence[str] = USER_KEY,
    order: Sequence[str] = EVENT_ORDER,
    carry: Sequence[str] = (),
    sure_end: str = "is_conversion",
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add ``terminal``, the conversion that closes each event's journey, and ``is_touch``.

    ``terminal`` is a struct of the conversion's ``order`` and ``carry`` columns, so it identifies
    the journey. It is null for open journeys. Extra ``aggregates`` are evaluated in the same pass.
    Callers that later ignore some conversions must pass a ``sure_end`` predicate matching the rest.
    """
    terminal = next_terminal(col("is_conversion"), [*order, *carry])
    linked_df = with_sliced_running_aggregates(
        events, keys, order, expr(sure_end), terminal=terminal, **aggregates
    )
    return linked_df.withColumn("is_touch", ~col("is_conversion"))


def get_converting_events(
    events: DataFrame,
    keys: Sequence[str] = USER_KEY,
    order: Sequence[str] = EVENT_ORDER,
    carry: Sequence[str] = (),
    sure_end: str = "is_conversion",
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Return the rows of :func:`link_conversions` whose journey converted."""
    linked_df = link_conversions(events, keys, order, carry, sure_end, **aggregates)
    return linked_df.filter(isnotnull("terminal"))


def touch_lag_ms() -> Column:
    """Return the milliseconds between an event and its journey's ``terminal`` event."""
    return expr("terminal.ts_ms - ts_ms")


def select_report_events(
    events: DataFrame,
    converting: Column,
    start_ms: Column,
    keys: Sequence[str] = USER_KEY,
) -> DataFrame:
    """Select the events of the journeys a report covers, adding ``terminal`` and ``is_touch``.

    Where ``converting`` is true, keep journeys that convert at or after ``start_ms``. Otherwise,
    keep open journeys.
    """
    sort_key = struct(*EVENT_ORDER)
    linked_df = link_conversions(events, keys, last_event=overall(F.max, sort_key))
    in_report = when(converting, col("terminal.ts_ms") >= start_ms).otherwise(
        isnull("terminal")
    )
    terminal = when(converting, col("terminal")).otherwise(col("last_event"))
    return (
        linked_df.filter(in_report)
        .withColumns({"terminal": terminal, "is_touch": sort_key != terminal})
        .drop("last_event")
    )


def build_window_journeys(events: DataFrame, options: PathOptions) -> DataFrame:
    """Filter the raw event log to the journeys matching ``options``, adding channel keys."""
    if options.strict:
        require_known_platforms(events)
    in_scope_df = filter_by_scope(events, options.platforms, options.products)
    in_window_df = filter_by_window(in_scope_df, options.window)
    keyed_df = add_channel_keys(in_window_df, goals=options.goals, depth=options.depth)
    return select_report_events(
        keyed_df, lit(options.converting), lit(options.window.start_ms)
    )


def number_journeys(events: DataFrame, keys: Sequence[str] = USER_KEY) -> DataFrame:
    """Add ``seq`` (1-based), ``journey_no`` (0-based), ``converted`` and ``is_touch``."""
    conversion_flag = col("is_conversion").cast("long")
    sort_key = struct(*EVENT_ORDER)
    aggregates = {
        "earlier_events": before(F.sum, lit(1)),
        "earlier_conversions": before(F.sum, conversion_flag),
        "all_conversions": overall(F.sum, conversion_flag),
        "last_event": overall(F.max, sort_key),
    }
    journey_no = zeroifnull("earlier_conversions")
    journey_cols = {
        "seq": zeroifnull("earlier_events") + 1,
        "journey_no": journey_no,
        "converted": journey_no < col("all_conversions"),
        "is_touch": ~col("is_conversion") & (sort_key != col("last_event")),
    }
    return (
        with_sliced_running_aggregates(events, keys, EVENT_ORDER, **aggregates)
        .withColumns(journey_cols)
        .drop(*aggregates)
    )


def trim_carry_in(events: DataFrame, start_ms: int) -> DataFrame:
    """Drop journeys converted before ``start_ms``; flag other earlier events as ``carried_in``."""
    is_before_start = col("ts_ms") < start_ms
    converted_before_start = onward(F.max, is_before_start & col("is_conversion"))
    return (
        with_running_aggregates(
            events, USER_KEY, EVENT_ORDER, closed_early=converted_before_start
        )
        .filter("NOT closed_early")
        .select(*events.columns, is_before_start.alias("carried_in"))
    )


def encode_journeys(
    events: DataFrame, journey_keys: Sequence[str], greatest: Sequence[str] = ()
) -> DataFrame:
    """Return one row per journey with its path columns and the max of each ``greatest`` column.

    The text format stores a whole journey in one value. A hot user's slices are sorted and encoded
    locally, so only the encoded fragments are shuffled. Credit calculation does not use this step.
    """

    def collect_sorted(df: DataFrame, keys: Sequence[str], item: Column) -> DataFrame:
        max_exprs = (F.max(name).alias(name) for name in greatest)
        return df.groupBy(*keys).agg(
            sort_array(collect_list(item)).alias("_items"), *max_exprs
        )

    touch = when(col("is_touch"), struct(*EVENT_ORDER, "channel"))
    encoded_cols = path_columns(col("_items"))
    if not is_sliced(events):
        return (
            collect_sorted(events, journey_keys, touch)
            .withColumns(encoded_cols)
            .drop("_items")
        )
    fragments_df = collect_sorted(events, [*journey_keys, SLICE], touch).withColumns(
        encoded_cols
    )
    journeys_df = collect_sorted(
        fragments_df,
        journey_keys,
        when(col("touches") > 0, struct(SLICE, *encoded_cols)),
    )
    return journeys_df.withColumns(concat_path_fragments(col("_items"))).drop("_items")


def conversion_paths(linked_df: DataFrame, greatest: Sequence[str] = ()) -> DataFrame:
    """Encode converted journeys, keyed by the conversion's ``event_id``."""
    encoded_df = encode_journeys(linked_df, JOURNEY_KEY, greatest)
    return encoded_df.select("terminal.event_id", "*").drop("terminal", "ambiguous")


def summarize_journeys(numbered_df: DataFrame) -> DataFrame:
    """Compute counts, time span and first/last channel per journey of :func:`number_journeys`."""
    journey_keys = ["user_id", "journey_no", "converted"]
    is_touch = col("is_touch")
    channel_stats_df = numbered_df.groupBy(
        *journey_keys, when(is_touch, col("channel")).alias("channel")
    ).agg(
        F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("end_ms"),
        count_if(is_touch).alias("touches"),
        F.min(when(is_touch, col("seq"))).alias("first_seq"),
        F.max(when(is_touch, col("seq"))).alias("last_seq"),
    )
    default_channel = lit(NO_TOUCH_CHANNEL)
    return channel_stats_df.groupBy(*journey_keys).agg(
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.sum("touches").alias("touches"),
        count("channel").alias("distinct_channels"),
        coalesce(min_by("channel", "first_seq"), default_channel).alias(
            "first_channel"
        ),
        coalesce(max_by("channel", "last_seq"), default_channel).alias("last_channel"),
    )

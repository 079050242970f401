"""Append-only event history, from which each load reads only the events it can affect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    exists,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from fairtouch.functions.times import DAY_MS
from fairtouch.operators.journeys import (
    EVENT_ORDER,
    USER_KEY,
    conversion_paths,
    get_converting_events,
)
from fairtouch.operators.ranking import top_n_per_group
from fairtouch.operators.running import before
from fairtouch.operators.skew import Lookup
from fairtouch.runtime import materialize
from fairtouch.sources.ledger import Load, get_partition_values

EVENTS = "events"


def with_nearby_events(
    new_events: DataFrame, load: Load, lookback_ms: int
) -> DataFrame:
    """Append ``new_events`` by day and return them with the stored events of affected conversions.

    An event affects its user's conversions up to ``lookback_ms`` later. Stored events are therefore
    read around new conversions, and around new touches in the lookback window of a stored day.

    The ``load`` column holds the number of the load that ingested each row. Only day partitions in
    range are read. ``new_events`` is scanned several times, so it should be materialized.
    """
    day = floor(col("ts_ms") / DAY_MS)
    lookback_days = -(-lookback_ms // DAY_MS)
    new_events = new_events.withColumn("load", lit(load.number))
    load.append(EVENTS, new_events, day)
    if not load.has(EVENTS):
        return new_events
    covered_days = {
        int(label) - offset
        for label in load.labels(EVENTS)
        for offset in range(lookback_days + 1)
    }
    relevant_events = new_events.filter(
        col("is_conversion") | day.isin(sorted(covered_days))
    )
    users = Lookup(
        relevant_events.groupBy(*USER_KEY).agg(collect_set(day).alias("days"))
    )
    active_days = get_partition_values(users.table, explode("days"))
    days_to_read = {
        d + offset
        for d in active_days
        for offset in range(-lookback_days, lookback_days + 1)
    }
    history = users.join(load.stored(EVENTS, new_events, days_to_read), USER_KEY)
    events_in_range = history.filter(
        exists("days", lambda d: F.abs(d - day) <= lookback_days)
    )
    return materialize(events_in_range.select(new_events.columns)).union(new_events)


def with_reopened_journeys(
    new_events: DataFrame, load: Load, converted_only: bool
) -> DataFrame:
    """Append ``new_events`` by user and return their users' journeys ending at or after a new event.

    The ``load`` column holds the number of the load that ingested each row. A small conversions
    table provides the journey boundaries, and only the affected users' buckets are read.
    ``new_events`` is scanned several times, so it should be materialized or read from a table.
    """
    bucket = load.bucket(*USER_KEY)
    sort_key = struct(*EVENT_ORDER)
    new_events = new_events.withColumn("load", lit(load.number))
    conversions = new_events.filter("is_conversion").select(*USER_KEY, *EVENT_ORDER)
    load.append(EVENTS, new_events, bucket)
    load.append("conversions", conversions, bucket)
    if not load.has(EVENTS):
        return new_events

    users = Lookup(
        new_events.groupBy(*USER_KEY).agg(F.min("ts_ms").alias("earliest_ms"))
    )
    buckets = get_partition_values(users.table, bucket)
    stored_conversions = load.stored("conversions", conversions, buckets)
    by_user = (
        users.join(
            (
                stored_conversions.union(conversions)
                if converted_only
                else stored_conversions
            ),
            USER_KEY,
        )
        .unionByName(users.table, allowMissingColumns=True)
        .groupBy(*USER_KEY)
    )
    is_unaffected = col("ts_ms") < col("earliest_ms")
    lower_bound = F.max(when(is_unaffected, sort_key)).alias("settled")
    is_reopened = isnull("settled") | (sort_key > col("settled"))
    if not converted_only:
        # New events with a timestamp are past the lower bound, so skip joining and materializing them.
        history = load.stored(EVENTS, new_events, buckets).union(
            new_events.filter(isnull("ts_ms"))
        )
        joined = (
            Lookup(by_user.agg(lower_bound)).join(history, USER_KEY).filter(is_reopened)
        )
        return materialize(joined.select(new_events.columns)).union(
            new_events.filter(isnotnull("ts_ms"))
        )

    upper_bound = F.max(when(~is_unaffected, col("ts_ms"))).alias("until_ms")
    ranges = Lookup(by_user.agg(lower_bound, upper_bound).dropna(subset="until_ms"))
    in_range = is_reopened & expr("ts_ms <= until_ms")
    history = load.stored(
        EVENTS, new_events, get_partition_values(ranges.table, bucket)
    ).union(new_events)
    return materialize(
        ranges.join(history, USER_KEY).filter(in_range).select(new_events.columns)
    )


def get_changed_paths(keyed_events: DataFrame, load: Load) -> DataFrame:
    """Append keyed events and return a new version of each conversion path they change."""
    reopened = with_reopened_journeys(keyed_events, load, converted_only=True)
    # A path changes if it gains an event or a new conversion truncates its start.
    previous_conversion = before(
        F.max, when(col("is_conversion"), struct(*EVENT_ORDER, "load"))
    )
    converting_events = get_converting_events(reopened, opener=previous_conversion)
    versioned = converting_events.withColumn("load", greatest("load", "opener.load"))
    return conversion_paths(versioned, greatest=["load", "ts_ms"]).filter(
        col("load") == load.number
    )


def build_signed_snapshots(events: DataFrame, load: Load) -> DataFrame:
    """Return all events with ``sign`` 1, plus a copy of earlier loads' events with ``sign`` -1.

    Computing a result per sign and taking the signed sum gives the delta for this load.
    """
    signs = when(col("load") == load.number, lit([1])).otherwise(lit([1, -1]))
    return events.withColumn("sign", explode(signs)).drop("load")


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the row with the latest ``load`` for each ``event_id``."""
    return top_n_per_group(versions, ["event_id"], [desc("load")], places=1).drop(
        "place"
    )

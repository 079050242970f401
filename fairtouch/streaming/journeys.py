"""Streaming jobs that process each user's raw events in event-time order.

Spark's per-key state would put all of a user's events in one task, and a shared default ID can
cause heavy skew. These jobs append their events to a table instead. Each micro-batch reads the
stored events it can affect, runs the sliced batch operators on them, and writes only the changes.
Events are never buffered or expired, so late-arriving files correct earlier results.
"""

import time
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    trunc,
    when,
    zeroifnull,
)

from fairtouch.functions.channels import (
    AD_SERVERS,
    WEB_ANALYTICS,
    channel_columns,
    is_from_platform,
)
from fairtouch.functions.times import HOUR_MS, WEEK_MS, day_of, epoch_ms_ceiling
from fairtouch.operators.credit import journey_shares
from fairtouch.operators.events import flag_conversions, add_channel_keys, matches_goals
from fairtouch.operators.journeys import (
    EVENT_ORDER,
    USER_KEY,
    get_converting_events,
    touch_lag_ms,
)
from fairtouch.operators.running import after, before, overall, with_running_aggregates
from fairtouch.plans.history import (
    build_signed_snapshots,
    get_changed_paths,
    get_latest_versions,
    with_nearby_events,
    with_reopened_journeys,
)
from fairtouch.runtime import materialize, materialize_with_metrics, release
from fairtouch.sources.ledger import Load
from fairtouch.streaming.events import EventStreamJob

_WATERMARK = "watermark_ms"
_INITIAL_WATERMARK_MS = -(2**62)
_SIGNED_USER_KEY = (*USER_KEY, "sign")


class MaterializedBatchJob(EventStreamJob):
    """Base job that scans each micro-batch once and materializes the required columns.

    Spark does not prune columns in a micro-batch, so every pass would decode the files in full.
    Only invalid rows, which go to the side output, keep all their columns. The materialized data
    is released when the micro-batch ends.
    """

    def _columns(self) -> tuple[str, ...]:
        """Return the columns the job requires from valid events."""
        return (*USER_KEY, *EVENT_ORDER, "goal")

    def _store(self, batch_df: DataFrame, load: Load) -> DataFrame:
        """Materialize the micro-batch. This is the only scan of the source files."""
        return materialize(batch_df)

    def _split(self, batch_df: DataFrame, load: Load) -> tuple[DataFrame, DataFrame]:
        invalid_record = when(isnotnull("reason"), struct(*batch_df.columns)).alias(
            "unusable"
        )
        materialized_df = self._store(
            batch_df.select(*self._columns(), invalid_record), load
        )
        self._cleanup.callback(release, materialized_df)
        valid_df = materialized_df.filter(isnull("unusable")).drop("unusable")
        return valid_df, materialized_df.filter(isnotnull("unusable")).select(
            "unusable.*"
        )

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        with ExitStack() as self._cleanup:
            super()._commit(batch_df, batch_id)


class WatermarkedJob(MaterializedBatchJob):
    """Base job that tracks a watermark: the latest arrival time minus the allowed lateness.

    The watermark only filters stored results and never drops an event. Arrival times more than
    an hour in the future do not advance it.
    """

    def watermark_ms(self) -> int:
        """Return the watermark as of the latest micro-batch."""
        return self.ledger.state()["notes"].get(_WATERMARK, _INITIAL_WATERMARK_MS)

    def _columns(self) -> tuple[str, ...]:
        return (*super()._columns(), "received_at")

    def _store(self, batch_df: DataFrame, load: Load) -> DataFrame:
        arrival_ms = epoch_ms_ceiling("received_at")
        batch_watermark = F.max(
            when(
                arrival_ms <= 1000 * time.time() + HOUR_MS,
                arrival_ms - self.lateness_ms,
            )
        )
        previous_watermark = lit(load.notes.get(_WATERMARK, _INITIAL_WATERMARK_MS))
        materialized_df, metrics = materialize_with_metrics(
            batch_df, watermark=greatest(batch_watermark, previous_watermark)
        )
        load.notes[_WATERMARK] = metrics["watermark"]
        return materialized_df


class JourneyPathStream(WatermarkedJob):
    """Incrementally maintain the path for each conversion."""

    def read(self) -> DataFrame:
        """Return the latest version of each path."""
        return get_latest_versions(self.ledger.read("paths")).drop("load", "ts_ms")

    def read_final(self) -> DataFrame:
        """Return paths older than the watermark. Only late-arriving files can still change them."""
        finalized_df = self.ledger.read("paths").filter(
            col("ts_ms") < self.watermark_ms()
        )
        return get_latest_versions(finalized_df).drop("load", "ts_ms")

    def _columns(self) -> tuple[str, ...]:
        return (*super()._columns(), *channel_columns(self.depth))

    def _take(self, events_df: DataFrame, load: Load) -> None:
        keyed_df = add_channel_keys(events_df, goals=self.goals, depth=self.depth)
        load.append("paths", get_changed_paths(keyed_df, load))


@dataclass
class DailyCreditStream(MaterializedBatchJob):
    """Aggregate credit by channel and UTC conversion date for touches in the lookback window.

    The report stores a count per share value, so credit can be retracted without rounding error.
    """

    lookback_ms: int = WEEK_MS

    def read(self) -> DataFrame:
        """Return the accumulated credit by channel and conversion date."""
        return (
            self.ledger.read("shares")
            .filter("times != 0")
            .groupBy("channel", "conversion_date")
            .agg(expr("sum(share * times) AS credit"))
        )

    def _columns(self) -> tuple[str, ...]:
        return (*super()._columns(), *channel_columns(self.depth))

    def _take(self, events_df: DataFrame, load: Load) -> None:
        keyed_df = add_channel_keys(events_df, goals=self.goals, depth=self.depth)
        signed_df = build_signed_snapshots(
            with_nearby_events(keyed_df, load, self.lookback_ms), load
        )
        converting_df = get_converting_events(signed_df, _SIGNED_USER_KEY).filter(
            touch_lag_ms() <= self.lookback_ms
        )
        group_keys = ("channel", "conversion_date", "share")
        deltas_df = (
            journey_shares(
                converting_df, [*_SIGNED_USER_KEY, "terminal"], read_once=True
            )
            .withColumn("conversion_date", day_of(col("terminal.ts_ms")))
            .groupBy(*group_keys)
            .agg(F.sum("sign").alias("times"))
        )
        load.add(
            "shares",
            deltas_df.filter("times != 0"),
            group_keys,
            trunc("conversion_date", "week"),
        )


@dataclass
class PostClickStream(EventStreamJob):
    """Match each web conversion to the user's latest ad click within the click window, if any.

    A range join would pair each of a user's conversions with each of their clicks. Instead, both
    event types are sorted together by time, and each conversion takes the last preceding click.
    """

    click_window_ms: int = WEEK_MS

    def read(self) -> DataFrame:
        """Return all conversions with their current click match."""
        return get_latest_versions(self.ledger.read("matches")).drop("load")

    def _take(self, events_df: DataFrame, load: Load) -> None:
        is_conversion = is_from_platform(WEB_ANALYTICS) & matches_goals(self.goals)
        is_click = is_from_platform(AD_SERVERS) & (col("interaction_type") == "click")
        new_events_df = events_df.filter(is_conversion | is_click).select(
            *USER_KEY,
            *EVENT_ORDER,
            is_conversion.alias("is_conversion"),
            "utm_campaign"
        )
        nearby_df = with_nearby_events(
            materialize(new_events_df), load, self.click_window_ms
        )
        click = when(
            ~col("is_conversion"), struct(*EVENT_ORDER, "utm_campaign", "load")
        )
        # Sort clicks before conversions on timestamp ties so that they can match.
        order_by = ("ts_ms", "is_conversion", "event_id")
        in_window = expr("ts_ms - click.ts_ms") <= self.click_window_ms
        matches_df = (
            with_running_aggregates(
                nearby_df, USER_KEY, order_by, click=before(F.max, click)
            )
            .filter("is_conversion")
            .withColumn("click", when(in_window, col("click")))
            .selectExpr(
                "event_id",
                "user_id",
                "click.event_id AS click_id",
                "click.utm_campaign",
                "ts_ms - click.ts_ms AS lag_ms",
                "greatest(load, click.load) AS load",
            )
        )
        load.append("matches", matches_df.filter(col("load") == load.number))


@dataclass
class AbandonedJourneyStream(WatermarkedJob):
    """Emit a signal for each touch followed by user inactivity, once the watermark confirms it.

    A signal is stored as soon as a touch is the user's latest, and is retracted if another event
    follows within the inactivity timeout.
    """

    silence_ms: int = WEEK_MS

    def read(self) -> DataFrame:
        """Return signals whose inactivity timeout has elapsed as of the watermark."""
        is_timed_out = col("ts_ms") < self.watermark_ms() - self.silence_ms
        return _drop_retracted_signals(
            self.ledger.read("signals").filter(is_timed_out)
        ).drop("sign")

    def _take(self, events_df: DataFrame, load: Load) -> None:
        new_events_df = flag_conversions(events_df, goals=self.goals)
        signed_df = build_signed_snapshots(
            with_reopened_journeys(new_events_df, load, converted_only=False), load
        )
        # Count events from the end so that the same sort also finds the next event.
        aggregates = {
            "events": overall(F.sum, lit(1)),
            "later": after(F.sum, lit(1)),
            "next_ms": after(F.min, col("ts_ms")),
        }
        precedes_inactivity = isnull("next_ms") | (
            expr("next_ms - ts_ms") > self.silence_ms
        )
        end_events_df = materialize(
            with_running_aggregates(
                signed_df, _SIGNED_USER_KEY, EVENT_ORDER, **aggregates
            )
            .filter(col("is_conversion") | precedes_inactivity)
            .withColumn("seq", col("events") - zeroifnull("later"))
            .drop(*aggregates)
        )
        previous_conversion_seq = before(F.max, when(col("is_conversion"), col("seq")))
        signals_df = (
            with_running_aggregates(
                end_events_df, _SIGNED_USER_KEY, ["seq"], opened=previous_conversion_seq
            )
            .filter("NOT is_conversion")
            .withColumn("touches", col("seq") - zeroifnull("opened"))
        )
        load.append("signals", _drop_retracted_signals(signals_df))


def _drop_retracted_signals(signals_df: DataFrame) -> DataFrame:
    """Sum the signs for each signal and drop those whose inserts and retractions cancel out."""
    grouped = signals_df.groupBy("event_id", "user_id", "ts_ms", "touches")
    return grouped.agg(F.sum("sign").alias("sign")).filter("sign != 0")

"""Order-independent jobs on the raw event stream: channel key assignment and hourly counts."""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, isnull, when

from fairtouch.functions.channels import (
    AD_SERVERS,
    TAGS_ONLY,
    channel_key,
    is_from_platform,
    fill_null_text,
)
from fairtouch.functions.times import HOUR_MS, bucket_label, month_of_label, time_bucket
from fairtouch.operators.events import (
    CONTRACT_GOALS,
    matches_goals,
    is_late_arrival,
    unattributable_reason,
)
from fairtouch.runtime import materialize
from fairtouch.sources.ledger import Load, get_partition_values
from fairtouch.streaming.job import StreamJob

_SET_ASIDE, _SEEN = "set_aside", "seen"


@dataclass
class EventStreamJob(StreamJob):
    """Base class for jobs on raw events, whose files may arrive out of order or more than once.

    Events without a user or a channel rule, and those received more than ``lateness_ms`` after
    their event time, go to a side output. All other events are processed.
    """

    table = "touch_events"
    arrival_column = "received_at"

    goals: Sequence[str] = CONTRACT_GOALS
    depth: str = TAGS_ONLY
    lateness_ms: int = 72 * HOUR_MS

    def set_aside(self) -> DataFrame:
        """Read the side output: the original rejected rows, with the rejection ``reason``."""
        return self.ledger.read(_SET_ASIDE)

    @abstractmethod
    def _take(self, events: DataFrame, load: Load) -> None:
        """Stage the writes for a micro-batch's valid events."""

    def _stage(self, batch: DataFrame, load: Load) -> None:
        reason = unattributable_reason().when(
            is_late_arrival(self.lateness_ms), "too_late"
        )
        valid_df, rejected_df = self._split(batch.withColumn("reason", reason), load)
        load.append(_SET_ASIDE, rejected_df)
        self._take(valid_df, load)

    def _split(self, batch: DataFrame, load: Load) -> tuple[DataFrame, DataFrame]:
        """Split a micro-batch into valid events and events with a rejection ``reason``."""
        return batch.filter(isnull("reason")).drop("reason"), batch.dropna(
            subset="reason"
        )


class KeyedEventStream(EventStreamJob):
    """Appends every valid event exactly once, with its channel key and conversion flag."""

    def read(self) -> DataFrame:
        """Read all committed events."""
        return self.ledger.read("events")

    def _take(self, events: DataFrame, load: Load) -> None:
        channel = channel_key(self.depth).alias("channel")
        is_conversion = matches_goals(self.goals).alias("is_conversion")
        load.append(
            "events", _unseen(events, load, "user_id", "ts_ms", channel, is_conversion)
        )


class HourlyActivityStream(EventStreamJob):
    """Counts events, ad views, ad clicks and conversions per source and UTC hour of event time."""

    def read(self) -> DataFrame:
        """Read the committed counts, including those for incomplete hours."""
        return self.ledger.read("activity")

    def _take(self, events: DataFrame, load: Load) -> None:
        columns = [
            fill_null_text("utm_source").alias("utm_source"),
            time_bucket(col("ts_ms"), "hour").alias("hour"),
            when(is_from_platform(AD_SERVERS), col("interaction_type")).alias(
                "ad_contact"
            ),
            matches_goals(self.goals).alias("is_conversion"),
        ]
        counts_df = (
            _unseen(events, load, *columns)
            .groupBy("utm_source", "hour")
            .agg(
                count("*").alias("events"),
                expr("count_if(ad_contact = 'view') AS ad_views"),
                expr("count_if(ad_contact = 'click') AS ad_clicks"),
                count_if("is_conversion").alias("conversions"),
            )
            .withColumn("hour", bucket_label(col("hour"), "hour"))
        )
        load.add("activity", counts_df, ["utm_source", "hour"], month_of_label("hour"))


def _unseen(events: DataFrame, load: Load, *columns: str | Column) -> DataFrame:
    """Deduplicate events within and across micro-batches, returning ``event_id`` and ``columns``.

    Duplicates share an arrival time, so IDs are partitioned by arrival day and only the batch's
    days are scanned. Unlike watermark-based state, this never drops a late event as a duplicate.
    """
    arrival_day = col("arrival_day")
    events = events.withColumn("arrival_day", expr("string(date(received_at))"))
    new_df = events.select("event_id", *columns, arrival_day).distinct()
    if load.has(_SEEN):
        seen_df = load.stored(
            _SEEN, new_df.select("event_id"), get_partition_values(events, arrival_day)
        )
        new_df = new_df.join(seen_df, "event_id", "anti")
    new_df = materialize(new_df)
    load.append(_SEEN, new_df.select("event_id", arrival_day), arrival_day)
    return new_df.drop("arrival_day")

"""Resumable backfill of weekly channel reports."""

from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, isnotnull

from fairtouch.functions.times import ADVERTISER_ZONE
from fairtouch.operators.credit import journey_shares
from fairtouch.operators.events import (
    CONTRACT_GOALS,
    add_channel_keys,
    filter_by_window,
)
from fairtouch.operators.journeys import JOURNEY_KEY, get_converting_events
from fairtouch.options import ReportWindow
from fairtouch.runtime import create_local_df, materialize, run_concurrently
from fairtouch.sources.csv_files import csv_reader, csv_writer
from fairtouch.sources.files import Folder

_REPORT_SCHEMA = "channels string, shapley_value double, week_start date"
_COMPLETION_MARKER = "_FINISHED"
# Weeks processed per pass over the events. An interrupted run loses at most this much work.
_WEEKS_PER_PASS = 8


def consecutive_weeks(start_date: date, num_weeks: int) -> list[date]:
    """Return the start dates of ``num_weeks`` consecutive weeks."""
    return [start_date + timedelta(weeks=offset) for offset in range(num_weeks)]


def compute_windowed_credit(
    events: DataFrame,
    windows: dict[date, ReportWindow],
    goals: Iterable[str] = CONTRACT_GOALS,
) -> DataFrame:
    """Compute channel credit for several windows, keyed by ``week_start``, shuffling events once.

    A lookback only removes a journey's early touches, so journeys are built once for all windows.
    """
    combined_window = ReportWindow(
        min(window.hold_ms for window in windows.values()),
        min(window.start_ms for window in windows.values()),
        max(window.finish_ms for window in windows.values()),
    )
    reporting_weeks = [
        expr(
            f"IF(ts_ms >= {window.hold_ms} AND terminal.ts_ms >= {window.start_ms} "
            f"AND terminal.ts_ms < {window.finish_ms}, DATE '{week}', NULL)"
        )
        for week, window in windows.items()
    ]
    weekly_events_df = (
        get_converting_events(
            add_channel_keys(filter_by_window(events, combined_window), goals=goals)
        )
        .withColumn("week_start", explode(array(*reporting_weeks)))
        .filter(isnotnull("week_start"))
    )
    return (
        journey_shares(weekly_events_df, [*JOURNEY_KEY, "week_start"])
        .groupBy("week_start", col("channel").alias("channels"))
        .agg(F.sum("share").alias("shapley_value"))
    )


class WeeklyReportStore:
    """Weekly CSV reports in ``week_start=<date>`` partitions, each with a completion marker."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lookback_days: int = 7,
        zone: str = ADVERTISER_ZONE,
    ):
        self._spark = spark
        self._folder = Folder(spark, root)
        self._lookback = timedelta(days=lookback_days)
        self._zone = zone

    def backfill(
        self, events: DataFrame, weeks: Sequence[date], redo: bool = False
    ) -> list[date]:
        """Write the incomplete ``weeks``, or all with ``redo``, and return the weeks written."""
        pending_weeks = sorted(
            week
            for week in set(weeks)
            if redo or not self._is_finished(_partition_name(week))
        )
        for offset in range(0, len(pending_weeks), _WEEKS_PER_PASS):
            windows = {
                week: self._window(week)
                for week in pending_weeks[offset : offset + _WEEKS_PER_PASS]
            }
            credit_df = materialize(compute_windowed_credit(events, windows))
            run_concurrently(
                self._spark, [partial(self._write, credit_df, week) for week in windows]
            )
        return pending_weeks

    def read(self) -> DataFrame:
        """Read all completed weekly partitions."""
        completed_paths = list(
            map(self._folder.child, filter(self._is_finished, self._folder.names()))
        )
        if completed_paths:
            reader = (
                csv_reader(self._spark)
                .schema(_REPORT_SCHEMA)
                .option("basePath", self._folder.uri)
            )
            df = reader.csv(completed_paths)
        else:
            df = create_local_df(self._spark, [], _REPORT_SCHEMA)
        return df.select("week_start", "channels", "shapley_value")

    def _window(self, week: date) -> ReportWindow:
        week_end = week + timedelta(weeks=1)
        return ReportWindow.parse(week - self._lookback, week, week_end, self._zone)

    def _is_finished(self, partition: str) -> bool:
        return self._folder.has(f"{partition}/{_COMPLETION_MARKER}")

    def _write(self, credit_df: DataFrame, week: date) -> None:
        report_df = credit_df.filter(col("week_start") == week).drop("week_start")
        csv_writer(report_df).csv(self._folder.child(_partition_name(week)))
        self._folder.publish_text(f"{_partition_name(week)}/{_COMPLETION_MARKER}")


def _partition_name(week: date) -> str:
    return f"week_start={week}"

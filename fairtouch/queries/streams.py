"""Queries that run streaming jobs by replaying a stored table in arrival order.

Each job stops and restarts between deliveries to simulate scheduled runs.
"""

from dataclasses import replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from fairtouch.functions.channels import TAGS_ONLY
from fairtouch.options import ANY_PRODUCT, ReportWindow
from fairtouch.plans.path_export import deliver_event_paths
from fairtouch.queries.presets import (
    CONTRACT_OR_APPLICATION_GOALS,
    STANDARD_OPTIONS,
    STANDARD_WINDOW,
    resolve_output_folder,
    touch_events,
)
from fairtouch.sources.tables import read_table
from fairtouch.streaming import events, journeys
from fairtouch.streaming.job import StreamJob
from fairtouch.streaming.path_reports import CsvPathReportStream, PathReportStream

_EARLIEST_MS, _LATEST_MS = -(2**63), 2**63 - 1


def stream_path_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the three credit reports at hourly grain."""
    return _replay_stream(PathReportStream, spark, data_dir, output, grain="hour")


def stream_exported_paths(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build daily reports by streaming CSV exports before, during and after the standard window."""
    folder = resolve_output_folder(spark, output, "exported-paths")
    input_folder = f"{folder}/arrivals"
    job = CsvPathReportStream(
        spark, input_folder, f"{folder}/results", "day", multiline=True
    )
    boundaries = (
        _EARLIEST_MS,
        STANDARD_WINDOW.start_ms,
        STANDARD_WINDOW.finish_ms,
        _LATEST_MS,
    )
    for start_ms, finish_ms in pairwise(boundaries):
        window = ReportWindow(_EARLIEST_MS, start_ms, finish_ms)
        options = replace(
            STANDARD_OPTIONS, window=window, products=(ANY_PRODUCT,), depth=TAGS_ONLY
        )
        deliver_event_paths(touch_events(spark, data_dir), input_folder, options)
        job.catch_up()
    return job.read()


def stream_keyed_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate valid events and key them at ad depth, with contract and application goals."""
    settings = {"goals": CONTRACT_OR_APPLICATION_GOALS, "depth": "ad"}
    return _replay_stream(events.KeyedEventStream, spark, data_dir, output, **settings)


def stream_hourly_source_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count events, ad views, ad clicks and contracts per source and hour."""
    return _replay_stream(events.HourlyActivityStream, spark, data_dir, output)


def stream_journey_paths(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the conversion path for each contract."""
    return _replay_stream(journeys.JourneyPathStream, spark, data_dir, output)


def stream_event_attribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute daily channel credit with a seven-day lookback window."""
    return _replay_stream(journeys.DailyCreditStream, spark, data_dir, output)


def stream_post_click_conversions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each web contract to the user's latest ad click in the preceding seven days."""
    return _replay_stream(journeys.PostClickStream, spark, data_dir, output)


def stream_abandoned_journeys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return touches followed by seven days of inactivity."""
    return _replay_stream(journeys.AbandonedJourneyStream, spark, data_dir, output)


def _replay_stream(
    kind: type[StreamJob],
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    **settings,
) -> DataFrame:
    folder = resolve_output_folder(spark, output, kind.__name__)
    job = kind(spark, f"{folder}/arrivals", f"{folder}/results", **settings)
    job.replay(read_table(spark, data_dir, kind.table))
    return job.read()

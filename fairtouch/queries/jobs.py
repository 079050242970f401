"""Queries that run a batch or incremental job and return the output it wrote."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fairtouch.functions.channels import TAGS_ONLY, WEB_ANALYTICS
from fairtouch.options import PathOptions
from fairtouch.plans import attribution, incremental, publishing
from fairtouch.plans.backfill import WeeklyReportStore, consecutive_weeks
from fairtouch.plans.ingest import EventStore
from fairtouch.plans.path_export import export_event_paths, export_history_paths
from fairtouch.plans.requests import run_requests
from fairtouch.queries.presets import (
    BANKING_PRODUCTS,
    CONTRACT_OR_APPLICATION_GOALS,
    STANDARD_OPTIONS,
    STANDARD_WINDOW,
    read_converting_paths,
    resolve_output_folder,
    touch_events,
)
from fairtouch.runtime import new_work_folder
from fairtouch.sources.csv_files import (
    read_paths,
    read_reports,
    write_paths,
    write_reports,
)
from fairtouch.sources.deliveries import write_deliveries, extract_file_id
from fairtouch.sources.tables import read_table, table_path


def attribution_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write converting paths to CSV and run the attribution job on them at daily grain."""
    folder = resolve_output_folder(spark, output, "attribution")
    write_paths(read_converting_paths(spark, data_dir), f"{folder}/paths")
    reports_folder = f"{folder}/reports"
    attribution.attribute_path_files(
        spark, f"{folder}/paths", reports_folder, "day", multiline=True
    )
    return read_reports(spark, reports_folder)


def delivered_csv_attribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run daily attribution on delivered files; count credited and quarantined records per file."""
    input_folder = new_work_folder(spark, "delivered-files")
    folder = resolve_output_folder(spark, output, "delivered-reports")
    write_deliveries(read_table(spark, data_dir, "path_files"), input_folder)
    audit = attribution.attribute_delivered_files(spark, input_folder, folder, "day")
    return audit.select(
        extract_file_id("file").alias("file_id"), "status", "records", "touches"
    )


def events_to_attribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the three daily reports from raw events for the standard window at profile depth."""
    folder = resolve_output_folder(spark, output, "event-reports")
    events_path = table_path(data_dir, "touch_events")
    attribution.attribute_events(spark, events_path, folder, STANDARD_OPTIONS, "day")
    return read_reports(spark, folder)


def converting_paths_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export paths that end in a banking contract or application, at creative depth."""
    options = replace(
        STANDARD_OPTIONS,
        goals=CONTRACT_OR_APPLICATION_GOALS,
        products=BANKING_PRODUCTS,
        depth="creative",
    )
    return _export_and_read_paths(spark, data_dir, output, options)


def open_paths_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export banking journeys still open at the end of the window, at session depth."""
    options = replace(
        STANDARD_OPTIONS,
        products=BANKING_PRODUCTS,
        platforms=("dcm", *WEB_ANALYTICS),
        converting=False,
        depth="session",
    )
    return _export_and_read_paths(spark, data_dir, output, options)


def paths_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export paths that end in a contract for any product, using UTM tags as the channel key."""
    return _export_and_read_paths(
        spark, data_dir, output, replace(STANDARD_OPTIONS, depth=TAGS_ONLY)
    )


def paths_csv_scan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Round-trip converting paths losslessly through CSV, using the attribution job's reader."""
    folder = resolve_output_folder(spark, output, "path-files")
    write_paths(read_converting_paths(spark, data_dir), folder)
    return read_paths(spark, folder, multiline=True)


def report_csv_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the three monthly reports for converting paths to CSV."""
    folder = resolve_output_folder(spark, output, "monthly-reports")
    write_reports(
        attribution.build_path_reports(read_converting_paths(spark, data_dir), "month"),
        folder,
    )
    return read_reports(spark, folder)


def histories_to_paths(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export archived histories as converting and open paths, from the standard window's start."""
    histories = read_table(spark, data_dir, "tagged_histories")
    folder = resolve_output_folder(spark, output, "history-paths")
    return export_history_paths(histories, folder, STANDARD_WINDOW.start_ms)


def decode_tagged_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode archived histories and publish them as one row per event."""
    histories = read_table(spark, data_dir, "tagged_histories")
    folder = resolve_output_folder(spark, output, "history-events")
    return publishing.publish_history_events(histories, folder)


def request_batch_attribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the channel report for each valid saved request."""
    requests = read_table(spark, data_dir, "report_requests")
    folder = resolve_output_folder(spark, output, "requests")
    return run_requests(requests, touch_events(spark, data_dir), folder)


def path_files_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the records from all delivered path files."""
    deliveries = read_table(spark, data_dir, "path_files")
    folder = resolve_output_folder(spark, output, "deliveries")
    return publishing.publish_delivered_paths(deliveries, folder)


def touch_credit_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each touch in converting paths with its credit, date and path's last touch date."""
    folder = resolve_output_folder(spark, output, "touch-credit")
    return publishing.publish_touch_credit(
        read_converting_paths(spark, data_dir), folder, "day"
    )


def journey_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish contract and open journeys with their length, time span and first/last channels."""
    folder = resolve_output_folder(spark, output, "journeys")
    return publishing.publish_journeys(touch_events(spark, data_dir), folder)


def event_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the raw log into an event store and return a reconciliation of all events."""
    store = EventStore(spark, resolve_output_folder(spark, output, "event-store"))
    store.load(touch_events(spark, data_dir))
    return store.account()


def weekly_report_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill channel reports for the first five weeks of 2024."""
    store = WeeklyReportStore(
        spark, resolve_output_folder(spark, output, "weekly-reports")
    )
    store.backfill(
        touch_events(spark, data_dir), consecutive_weeks(date(2024, 1, 1), 5)
    )
    return store.read()


def incremental_report_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the touch-date report incrementally, merging one export at a time."""
    return _replay_loads(incremental.TouchDateReport, spark, data_dir, output)


def redelivered_files_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally merge delivered files and their corrections into the channel report."""
    return _replay_loads(incremental.DeliveredCredit, spark, data_dir, output)


def incremental_journey_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each contract's conversion path as events arrive."""
    return _replay_loads(incremental.ConversionPathTable, spark, data_dir, output)


def _export_and_read_paths(
    spark: SparkSession, data_dir: str, output: str | None, options: PathOptions
) -> DataFrame:
    folder = resolve_output_folder(spark, output, "path-export")
    export_event_paths(spark, table_path(data_dir, "touch_events"), folder, options)
    return read_paths(spark, folder, multiline=True)


def _replay_loads(
    kind: type[incremental.IncrementalTable],
    spark: SparkSession,
    data_dir: str,
    output: str | None,
) -> DataFrame:
    target = kind(spark, resolve_output_folder(spark, output, kind.__name__))
    target.replay(read_table(spark, data_dir, kind.table))
    return target.read()

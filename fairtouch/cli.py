"""Command-line interface with one subcommand per job. Spark uses its standard configuration."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fairtouch.functions.channels import DEPTHS, PLATFORMS, TAGS_ONLY
from fairtouch.functions.times import ADVERTISER_ZONE, GRAINS, UTC
from fairtouch.models.propensity import PropensityModel
from fairtouch.operators.events import CONTRACT_GOALS
from fairtouch.options import ANY_PRODUCT, PathOptions, find_date, listed, midnight_ms
from fairtouch.plans import (
    attribution,
    backfill,
    incremental,
    ingest,
    path_export,
    requests,
)
from fairtouch.plans.erasure import ErasableStore
from fairtouch.queries import (
    event_reports,
    events,
    jobs,
    models,
    path_reports,
    paths,
    streams,
)
from fairtouch.sources.files import require_no_path_overlap
from fairtouch.sources.ledger import Ledger
from fairtouch.sources.tables import read_with_schema, write_table
from fairtouch.streaming import journeys
from fairtouch.streaming.events import HourlyActivityStream, KeyedEventStream
from fairtouch.streaming.job import StreamJob
from fairtouch.streaming.path_reports import CsvPathReportStream, PathReportStream

_INCREMENTAL_TABLES = {
    "touch-dates": incremental.TouchDateReport,
    "deliveries": incremental.DeliveredCredit,
    "conversion-paths": incremental.ConversionPathTable,
}
_EVENT_STREAMS = {
    "keyed-events": KeyedEventStream,
    "hourly-activity": HourlyActivityStream,
    "journey-paths": journeys.JourneyPathStream,
    "daily-credit": journeys.DailyCreditStream,
    "post-click": journeys.PostClickStream,
    "abandoned": journeys.AbandonedJourneyStream,
}
_PATH_OPTIONS = {
    "hold": "first day of the look-back",
    "start": "first day on which conversions count",
    "finish": "first day after the report",
    "goals": "comma-separated goals that convert",
    "products": f"comma-separated products, or {ANY_PRODUCT} for all",
    "platforms": f"comma-separated, out of {', '.join(PLATFORMS)}",
    "mode": "true for converting journeys, false for open ones",
    "depth": f"{', '.join(DEPTHS)} or {TAGS_ONLY}",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "mode" in args:
        try:
            raw_options = {name: getattr(args, name) for name in _PATH_OPTIONS}
            args.options = PathOptions.parse(
                **raw_options, zone=args.window_zone, strict=args.strict
            )
        except ValueError as error:
            parser.error(str(error))
    builder = SparkSession.builder.appName(f"fairtouch {args.command}")
    # Without checkpoint cleanup, streams would retain every micro-batch's intermediate results.
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    args.run(SparkSession.getActiveSession() or builder.getOrCreate(), args)


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions in :mod:`fairtouch.queries`, keyed by name."""
    return {
        name: function
        for module in (
            jobs,
            events,
            paths,
            path_reports,
            event_reports,
            models,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _attribute_paths(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the three credit reports for a directory of CSV path files."""
    attribution.attribute_path_files(
        spark, args.input, args.output, args.grain, args.zone, args.multiline
    )


def _attribute_deliveries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the credit reports for path files with differing headers, auditing every record."""
    attribution.attribute_delivered_files(
        spark, args.input, args.output, args.grain, args.zone
    )


def _attribute_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the three credit reports for a table of raw events."""
    attribution.attribute_events(
        spark, args.input, args.output, args.options, args.grain, args.zone
    )


def _export_paths(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build paths from raw events and export them as CSV."""
    path_export.export_event_paths(spark, args.input, args.output, args.options)


def _deliver_paths(spark: SparkSession, args: argparse.Namespace) -> None:
    """Idempotently add one window's paths to the stream-paths input directory."""
    raw_events = read_with_schema(spark, args.input, "touch_events")
    path_export.deliver_event_paths(raw_events, args.output, args.options)


def _export_histories(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export archived histories to CSV directories of converting and open paths."""
    histories = read_with_schema(spark, args.input, "tagged_histories")
    path_export.export_history_paths(histories, args.output, args.start)


def _run_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a channel report for each saved request."""
    requests_df = read_with_schema(spark, args.requests, "report_requests")
    requests.run_requests(
        requests_df, read_with_schema(spark, args.input, "touch_events"), args.output
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest raw events into a validated, deduplicated table."""
    ingest.EventStore(spark, args.output).load(spark.read.parquet(args.input))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill missing weekly channel reports."""
    weeks = backfill.consecutive_weeks(args.first_week, args.weeks)
    raw_events = read_with_schema(spark, args.input, "touch_events")
    backfill.WeeklyReportStore(spark, args.output).backfill(
        raw_events, weeks, args.redo
    )


def _apply(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply one load to an incrementally maintained table."""
    target = _INCREMENTAL_TABLES[args.table](spark, args.output)
    target.apply(
        read_with_schema(spark, args.input, target.table), args.load_id or args.input
    )


def _stream_paths(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update the three credit reports from a stream of Parquet or CSV path files."""
    common_args = (spark, args.input, args.output, args.grain, args.zone)
    if args.format == "csv":
        _run_streaming_job(
            CsvPathReportStream(*common_args, args.multiline), args.every
        )
    else:
        _run_streaming_job(PathReportStream(*common_args), args.every)


def _stream_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over incoming Parquet files of raw events."""
    job = _EVENT_STREAMS[args.job](
        spark, args.input, args.output, args.goals, args.depth
    )
    _run_streaming_job(job, args.every)


def _store_erasable(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write events, identity links and their channel report to a store supporting user erasure."""
    raw_events = read_with_schema(spark, args.input, "touch_events")
    ErasableStore(spark, args.output).fill(raw_events, spark.read.parquet(args.links))


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase the input table's user ids, and all linked ids, from an erasable store."""
    print(ErasableStore(spark, args.output).erase(spark.read.parquet(args.input)))


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a table of paths with a saved propensity model and write to OUTPUT/scores."""
    require_no_path_overlap(spark, args.input, f"{args.output}/scores")
    model = PropensityModel.load(spark, args.model)
    scores = model.score(read_with_schema(spark, args.input, "open_paths"), "path_id")
    write_table(scores, f"{args.output}/scores", replace=True)


def _list_unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List directories no longer referenced by an incremental or streaming job's results."""
    for folder in Ledger(spark, args.input).unused_folders():
        print(folder)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query on a table directory; write rows to OUTPUT/result, files to OUTPUT."""
    require_no_path_overlap(spark, args.input, f"{args.output}/result")
    query = get_builtin_queries()[args.name]
    writes_files = "output" in inspect.signature(query).parameters
    result = (
        query(spark, args.input, args.output)
        if writes_files
        else query(spark, args.input)
    )
    write_table(result, f"{args.output}/result", replace=True)


def _run_streaming_job(job: StreamJob, interval: str | None) -> None:
    if interval is None:
        job.catch_up()
    else:
        job.start(processingTime=interval)
        job.spark.streams.awaitAnyTermination()


def _build_parser() -> argparse.ArgumentParser:
    io_parser, label_parser, path_parser, trigger_parser, csv_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    io_parser.add_argument("--input", required=True, help="path or URI to read")
    io_parser.add_argument("--output", required=True, help="path or URI to write")
    label_parser.add_argument("--grain", required=True, type=str.lower, choices=GRAINS)
    label_parser.add_argument("--zone", default=UTC, help="time zone of the labels")
    for name, help_text in _PATH_OPTIONS.items():
        path_parser.add_argument(f"--{name}", required=True, help=help_text)
    path_parser.add_argument(
        "--window-zone", default=ADVERTISER_ZONE, help="time zone of the dates"
    )
    path_parser.add_argument(
        "--strict", action="store_true", help="fail on an unknown platform"
    )
    csv_parser.add_argument(
        "--multiline", action="store_true", help="quoted CSV values may span lines"
    )
    trigger_parser.add_argument(
        "--every", help="such as '10 minutes'; without it, catch up and stop"
    )

    parser = argparse.ArgumentParser(
        prog="fairtouch", description="Multi-touch attribution jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, parents=[io_parser, *parents], help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("attribute-paths", _attribute_paths, label_parser, csv_parser)
    add_command("attribute-deliveries", _attribute_deliveries, label_parser)
    add_command("attribute-events", _attribute_events, path_parser, label_parser)
    add_command("export-paths", _export_paths, path_parser)
    add_command("deliver-paths", _deliver_paths, path_parser)
    histories_cmd = add_command("export-histories", _export_histories)
    histories_cmd.add_argument(
        "--start", required=True, type=midnight_ms, help=_PATH_OPTIONS["start"]
    )
    requests_cmd = add_command("run-requests", _run_requests)
    requests_cmd.add_argument(
        "--requests", required=True, help="table of saved option sets"
    )
    add_command("ingest", _ingest)
    backfill_cmd = add_command("backfill", _backfill)
    backfill_cmd.add_argument(
        "--first-week", required=True, type=find_date, help="its first day"
    )
    backfill_cmd.add_argument("--weeks", required=True, type=int)
    backfill_cmd.add_argument(
        "--redo", action="store_true", help="replace finished weeks too"
    )
    apply_cmd = add_command("apply", _apply)
    apply_cmd.add_argument("table", choices=_INCREMENTAL_TABLES)
    apply_cmd.add_argument(
        "--load-id", help="names the load; by default its input path"
    )
    stream_paths_cmd = add_command(
        "stream-paths", _stream_paths, label_parser, trigger_parser, csv_parser
    )
    stream_paths_cmd.add_argument(
        "--format", choices=("parquet", "csv"), default="parquet"
    )
    stream_events_cmd = add_command("stream-events", _stream_events, trigger_parser)
    stream_events_cmd.add_argument("job", choices=_EVENT_STREAMS)
    stream_events_cmd.add_argument(
        "--goals", type=listed, default=CONTRACT_GOALS, help=_PATH_OPTIONS["goals"]
    )
    stream_events_cmd.add_argument(
        "--depth", default=TAGS_ONLY, help=_PATH_OPTIONS["depth"]
    )
    store_cmd = add_command("store-erasable", _store_erasable)
    store_cmd.add_argument("--links", required=True, help="table of identity links")
    add_command("erase", _erase)
    score_cmd = add_command("score", _score)
    score_cmd.add_argument(
        "--model", required=True, help="as conversion_propensity saves it"
    )
    list_unused_cmd = subparsers.add_parser("list-unused", help=_list_unused.__doc__)
    list_unused_cmd.add_argument(
        "--input", required=True, help="the job's output folder"
    )
    list_unused_cmd.set_defaults(run=_list_unused)
    query_cmd = add_command("query", _query)
    query_names = sorted(get_builtin_queries())
    query_cmd.add_argument(
        "name", choices=query_names, metavar="name", help="one of: %(choices)s"
    )
    return parser

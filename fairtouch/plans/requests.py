"""Batch execution of all saved report requests in a single pass over the events."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    exists,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    regexp_extract,
    split,
    timestamp_millis,
    to_utc_timestamp,
    transform,
    trim,
    unix_date,
    unix_millis,
    when,
)

from fairtouch.functions.arrays import sorted_distinct
from fairtouch.functions.channels import PLATFORMS, channel_key
from fairtouch.functions.times import ADVERTISER_ZONE, DAY_MS
from fairtouch.operators.credit import journey_shares
from fairtouch.operators.events import NO_GOAL, filter_attributable
from fairtouch.operators.journeys import EVENT_ORDER, select_report_events
from fairtouch.operators.skew import Lookup
from fairtouch.options import DATE_PATTERN
from fairtouch.runtime import materialize, materialize_with_metrics, run_concurrently
from fairtouch.sources.csv_files import csv_writer
from fairtouch.sources.files import Folder

_WINDOW_COLUMNS = ("hold_ms", "start_ms", "finish_ms")
_OPTION_COLUMNS = (
    *_WINDOW_COLUMNS,
    "goals",
    "products",
    "platforms",
    "converting",
    "depth",
)


def parse_requests(requests: DataFrame, zone: str = ADVERTISER_ZONE) -> DataFrame:
    """Parse each request into typed options and a skip ``reason``, which is null if it is valid."""
    parsed = requests.select(
        "request_id",
        _midnight_ms("date_thold", zone).alias("hold_ms"),
        _midnight_ms("date_start", zone).alias("start_ms"),
        _midnight_ms("date_finish", zone).alias("finish_ms"),
        array_remove(_parse_list("target_numbers"), NO_GOAL).alias("goals"),
        _parse_list("product_name").alias("products"),
        _parse_list("source_platform").alias("platforms"),
        when(col("achieve_mode").rlike(r"(?i)\A(true|false)\z"), col("achieve_mode"))
        .try_cast("boolean")
        .alias("converting"),
        col("channel_depth").alias("depth"),
        greatest(*map(isnull, requests.columns)).alias("incomplete"),
    )
    reason = (
        when(col("incomplete"), "missing_option")
        .when(
            expr("hold_ms IS NULL OR start_ms IS NULL OR finish_ms IS NULL"), "bad_date"
        )
        .when(expr("hold_ms > start_ms OR start_ms >= finish_ms"), "date_order")
        .when(isnull("converting"), "bad_mode")
        .when(
            exists("platforms", lambda platform: ~platform.isin(*PLATFORMS)),
            "unknown_platform",
        )
    )
    return parsed.select("request_id", *_OPTION_COLUMNS, reason.alias("reason"))


def compute_request_credit(parsed: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the channel report for each valid request, running identical option sets only once."""
    by_options = parsed.filter(isnull("reason")).groupBy(*_OPTION_COLUMNS)
    runs, time_range = materialize_with_metrics(
        by_options.agg(F.min("request_id").alias("run")),
        begin=F.min("hold_ms"),
        end=F.max("finish_ms"),
    )
    run_filters = (
        runs.withColumn("product_name", explode("products"))
        .withColumn("src", explode("platforms"))
        .drop("products", "platforms")
    )
    events_in_range = filter_attributable(events).filter(
        col("ts_ms").between(time_range["begin"], time_range["end"])
    )
    keys = ("user_id", "run")
    keyed_events = (
        Lookup(run_filters)
        .join(events_in_range, ["product_name", "src"], rescanned=True)
        .filter("ts_ms >= hold_ms AND ts_ms < finish_ms")
        .select(
            *keys,
            *EVENT_ORDER,
            "converting",
            "start_ms",
            expr("array_contains(goals, goal) IS TRUE AS is_conversion"),
            channel_key(col("depth")).alias("channel"),
        )
    )
    journeys = select_report_events(
        keyed_events, col("converting"), col("start_ms"), keys
    )
    credit = (
        journey_shares(journeys, [*keys, "terminal"])
        .groupBy("run", col("channel").alias("channels"))
        .agg(F.sum("share").alias("shapley_value"))
    )
    request_runs = parsed.filter(isnull("reason")).join(runs, list(_OPTION_COLUMNS))
    return credit.join(request_runs, "run").select(
        "request_id", "channels", "shapley_value"
    )


def run_requests(requests: DataFrame, events: DataFrame, output_root: str) -> DataFrame:
    """Overwrite ``reports/request_id=<id>`` for each valid request and list the rest in ``skipped``.

    Both outputs are CSV. A request with no credit produces a header-only report. Returns the rows
    of all reports.
    """
    spark = requests.sparkSession
    parsed = materialize(parse_requests(requests))
    credit = materialize(compute_request_credit(parsed, events))
    reports = Folder(spark, f"{output_root}/reports")
    csv_writer(credit).partitionBy("request_id").csv(reports.uri)

    skipped = parsed.filter(isnotnull("reason")).select("request_id", "reason")
    writes = [partial(csv_writer(skipped).csv, f"{output_root}/skipped")]
    empty_report = credit.drop("request_id").limit(0)
    for row in parsed.filter(isnull("reason")).select("request_id").toLocalIterator():
        partition_dir = f"request_id={row.request_id}"
        if not reports.has(partition_dir):
            writes.append(
                partial(csv_writer(empty_report).csv, reports.child(partition_dir))
            )
    run_concurrently(spark, writes)
    return credit


def _midnight_ms(column: str, zone: str) -> Column:
    day = regexp_extract(column, DATE_PATTERN, 0).try_cast("date")
    local_midnight = timestamp_millis(unix_date(day).cast("long") * DAY_MS)
    return unix_millis(to_utc_timestamp(local_midnight, zone))


def _parse_list(column: str) -> Column:
    return sorted_distinct(transform(split(column, ","), lambda item: trim(item)))

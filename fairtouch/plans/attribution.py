"""Main attribution jobs: build the three credit reports from path files or raw events.

Each job overwrites the CSV folders ``general`` (by channel), ``date_touch`` (by channel and touch
time) and ``date_conv`` (by channel and time of the path's last touch) under the output root.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size, when

from fairtouch.functions.paths import split_items
from fairtouch.functions.times import UTC, parse_grain
from fairtouch.operators.credit import (
    REPORTS,
    bucket_journey_touches,
    explode_bucketed_touches,
    credit_reports,
)
from fairtouch.operators.journeys import JOURNEY_KEY, build_window_journeys
from fairtouch.operators.paths import (
    decode_paths,
    find_rejected_paths,
    rejection_reason,
)
from fairtouch.options import PathOptions
from fairtouch.runtime import materialize
from fairtouch.sources.csv_files import read_paths, write_reports
from fairtouch.sources.deliveries import read_records
from fairtouch.sources.files import require_no_path_overlap
from fairtouch.sources.tables import (
    QUARANTINE,
    read_with_schema,
    write_table,
    write_tables,
)

CREDITED = "credited"
_RECONCILIATION = "account"


def build_path_reports(paths: DataFrame, grain: str, zone: str = UTC) -> DataFrame:
    """Build the three credit reports from a table of paths, as a single DataFrame."""
    return credit_reports(
        explode_bucketed_touches(decode_paths(paths), grain, zone=zone), grain
    )


def build_event_reports(
    events: DataFrame, options: PathOptions, grain: str, zone: str = UTC
) -> DataFrame:
    """Build the three credit reports from a raw event log, as a single DataFrame."""
    journeys = build_window_journeys(events, options)
    return credit_reports(
        bucket_journey_touches(journeys, JOURNEY_KEY, grain, zone), grain
    )


def attribute_path_files(
    spark: SparkSession,
    input_path: str,
    output_root: str,
    grain: str,
    zone: str = UTC,
    multiline: bool = False,
) -> None:
    """Write reports for a CSV file or folder of paths. Malformed rows go to ``quarantine``."""
    _validate_job_args(spark, input_path, output_root, grain)
    paths = read_paths(spark, input_path, multiline)
    write_reports(build_path_reports(paths, grain, zone), output_root)
    write_table(find_rejected_paths(paths), f"{output_root}/{QUARANTINE}", replace=True)


def attribute_delivered_files(
    spark: SparkSession, input_path: str, output_root: str, grain: str, zone: str = UTC
) -> DataFrame:
    """Write reports for CSV files with per-file headers, and reconcile the record counts.

    Rejected records go to ``quarantine`` with their file, text and status. Returns the persisted
    reconciliation table ``account``: record and credited touch counts per file and status.
    """
    _validate_job_args(spark, input_path, output_root, grain)
    error_reason = when(~col("has_columns"), "bad_header").otherwise(rejection_reason())
    is_credited = col("status") == CREDITED
    records = materialize(
        read_records(spark, input_path)
        .withColumn("status", coalesce(error_reason, lit(CREDITED)))
        .withColumn("text", when(~is_credited, col("text")))
    )
    write_reports(
        build_path_reports(records.filter(is_credited), grain, zone), output_root
    )
    touch_count = F.sum(when(is_credited, size(split_items("user_pathr"))).otherwise(0))
    reconciliation_df = records.groupBy("file", "status").agg(
        count("*").alias("records"), touch_count.alias("touches")
    )
    quarantined_df = records.filter(~is_credited).select("file", "text", "status")
    return write_tables(
        output_root, {_RECONCILIATION: reconciliation_df, QUARANTINE: quarantined_df}
    )[_RECONCILIATION]


def attribute_events(
    spark: SparkSession,
    input_path: str,
    output_root: str,
    options: PathOptions,
    grain: str,
    zone: str = UTC,
) -> None:
    """Write reports for a Parquet table of raw events, without intermediate path strings."""
    _validate_job_args(spark, input_path, output_root, grain)
    events = read_with_schema(spark, input_path, "touch_events")
    write_reports(build_event_reports(events, options, grain, zone), output_root)


def _validate_job_args(
    spark: SparkSession, input_path: str, output_root: str, grain: str
) -> None:
    parse_grain(grain)
    outputs = (*REPORTS, QUARANTINE, _RECONCILIATION)
    require_no_path_overlap(
        spark, input_path, *(f"{output_root}/{name}" for name in outputs)
    )

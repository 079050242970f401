"""Queries exposing each stage of the pipeline from exported paths to the three credit reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, posexplode_outer

from fairtouch.functions.sql import register_sql_functions
from fairtouch.functions.times import LABELLED_GRAINS, RAW, time_label
from fairtouch.operators import paths
from fairtouch.operators.credit import (
    explode_bucketed_touches,
    credit_report,
    explode_labelled_touches,
    path_touches,
)
from fairtouch.queries.presets import read_converting_paths, read_all_paths


def path_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invalid converting or open path with its most severe validation error."""
    columns = ("converted", "path_id", "reason", "channel_count", "time_count")
    return paths.audit_paths(read_all_paths(spark, data_dir)).select(*columns)


def decode_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channel and timestamp at each position of every parseable path."""
    touches = path_touches(_read_decoded_paths(spark, data_dir), "path_id", timed=True)
    return touches.select("path_id", "position", "channel", "ts_ms")


def bucket_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each timestamp in parseable paths with its UTC time bucket at every grain."""
    timestamps = _read_decoded_paths(spark, data_dir).select(
        "path_id", posexplode_outer("times")
    )
    labels = (time_label(col("col"), grain).alias(grain) for grain in LABELLED_GRAINS)
    return timestamps.select("path_id", expr("pos + 1L AS position"), *labels)


def shapley_touch_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Shapley credit per touch, even for paths with an invalid timeline."""
    touches = path_touches(
        paths.with_channels(read_converting_paths(spark, data_dir)), "path_id"
    )
    return touches.withColumnRenamed("credit", "shapley_value")


def conversion_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each parseable path's reported conversion date from its last listed timestamp."""
    day = time_label(paths.last_listed_time(), "day").alias("date_conv")
    return _read_decoded_paths(spark, data_dir).select("path_id", day)


def explode_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each credited touch with its timestamp and its path's last timestamp, in epoch ms."""
    return explode_labelled_touches(
        _read_decoded_paths(spark, data_dir), RAW, "path_id"
    )


def credit_by_touch_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit by channel and touch date."""
    return _build_daily_report(spark, data_dir, "date_touch")


def credit_by_conversion_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit by channel and the date of the path's last touch."""
    return _build_daily_report(spark, data_dir, "date_conv")


def credit_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit by channel."""
    return _build_daily_report(spark, data_dir, "general")


def sql_shapley_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Shapley credit per touch using the registered SQL function."""
    register_sql_functions(spark)
    return spark.sql(
        """
        SELECT path_id, index + 1L AS position, shapley_value
        FROM (SELECT path_id, shapley_anchor_udf(user_pathr, '=>') AS credits FROM {paths})
        LATERAL VIEW OUTER posexplode(credits) AS index, shapley_value
        WHERE index IS NOT NULL
        """,
        paths=read_converting_paths(spark, data_dir),
    )


def sql_bucket_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each touch with its UTC hour using the registered SQL function."""
    register_sql_functions(spark)
    return spark.sql(
        """
        SELECT path_id, index + 1L AS position, label
        FROM (SELECT path_id, unix_to_date_udf(timeline, '=>', 'yyyy-MM-dd:HH') AS labels
              FROM {paths})
        LATERAL VIEW OUTER posexplode(labels) AS index, label
        WHERE index IS NOT NULL
        """,
        paths=read_converting_paths(spark, data_dir),
    )


def _read_decoded_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return paths.decode_paths(read_converting_paths(spark, data_dir))


def _build_daily_report(spark: SparkSession, data_dir: str, report: str) -> DataFrame:
    return credit_report(
        explode_bucketed_touches(_read_decoded_paths(spark, data_dir), "day"),
        report,
        "day",
    )

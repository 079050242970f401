"""Data quality metrics for each platform's daily feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, isnull

from fairtouch.functions.channels import FIELD_SEPARATOR, UTM_TAGS, is_missing
from fairtouch.functions.paths import PATH_SEPARATOR
from fairtouch.functions.times import DAY_MS
from fairtouch.operators.events import is_late_arrival, is_future_dated


def feed_quality(events: DataFrame, late_after_ms: int = DAY_MS) -> DataFrame:
    """Count raw rows, distinct events and events failing each check, by platform and arrival date."""
    tags = concat_ws(" ", *UTM_TAGS)
    quality_checks = {
        "no_user": isnull("user_id"),
        "no_source": is_missing("utm_source"),
        "has_separator": tags.contains(PATH_SEPARATOR) | tags.contains(FIELD_SEPARATOR),
        "late": is_late_arrival(late_after_ms),
        "ahead": is_future_dated(),
    }
    feed_keys = ["src", "received_date"]
    deduplicated = (
        events.withColumns(
            quality_checks | {"received_date": col("received_at").cast("date")}
        )
        .groupBy("event_id", *feed_keys, *quality_checks)
        .agg(count("*").alias("copies"))
    )
    return deduplicated.groupBy(*feed_keys).agg(
        F.sum("copies").alias("raw_rows"),
        count("*").alias("events"),
        *(count_if(check).alias(check) for check in quality_checks),
    )

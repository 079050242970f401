"""Parse and validate exported paths: the delimited strings ``user_pathr`` and ``timeline``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    element_at,
    endswith,
    explode,
    isnotnull,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from fairtouch.functions.arrays import sorted_distinct
from fairtouch.functions.channels import source_of
from fairtouch.functions.paths import (
    PATH_SEPARATOR,
    TIME_PATTERN,
    has_items,
    is_timeline,
    split_items,
)


def union_paths(converted_df: DataFrame, unconverted_df: DataFrame) -> DataFrame:
    """Union converted and unconverted paths, adding a ``converted`` flag."""
    return converted_df.withColumn("converted", lit(True)).unionByName(
        unconverted_df.withColumn("converted", lit(False))
    )


def with_channels(paths: DataFrame) -> DataFrame:
    """Drop empty paths and add the ``channels`` array. The timeline is not checked."""
    return paths.filter(has_items("user_pathr")).withColumn(
        "channels", split_items("user_pathr")
    )


def with_sources(paths: DataFrame) -> DataFrame:
    """Apply :func:`with_channels` and add a ``sources`` array with each touch's source."""
    return with_channels(paths).withColumn("sources", transform("channels", source_of))


def count_outcomes(paths: DataFrame, *keys: str | Column) -> DataFrame:
    """Count ``paths`` and ``conversions``, grouped by ``keys``."""
    return paths.groupBy(*keys).agg(
        count("*").alias("paths"), count_if("converted").alias("conversions")
    )


def aggregate_source_sets(paths: DataFrame) -> DataFrame:
    """Apply :func:`count_outcomes` per sorted set of ``sources``, yielding far fewer rows."""
    return count_outcomes(
        with_sources(paths), sorted_distinct("sources").alias("sources")
    )


def count_paths_per_source(source_sets_df: DataFrame) -> DataFrame:
    """Count the ``paths`` containing each ``source``, from :func:`aggregate_source_sets` output."""
    exploded_df = source_sets_df.select(explode("sources").alias("source"), "paths")
    return exploded_df.groupBy("source").agg(F.sum("paths").alias("paths"))


def decode_paths(paths: DataFrame, time_pattern: str = TIME_PATTERN) -> DataFrame:
    """Parse the ``channels`` and ``times`` arrays, dropping empty paths and invalid timelines."""
    return (
        with_channels(paths)
        .filter(is_timeline("timeline", time_pattern))
        .withColumn("times", _parse_timeline())
    )


def decode_aligned_paths(paths: DataFrame) -> DataFrame:
    """Return the rows of :func:`decode_paths` with equal numbers of channels and timestamps."""
    return decode_paths(paths).filter(
        _item_count("user_pathr") == _item_count("timeline")
    )


def last_listed_time() -> Column:
    """Return a decoded path's last timestamp, a proxy for its unrecorded conversion time."""
    return element_at("times", -1)


def rejection_reason(time_pattern: str = TIME_PATTERN) -> Column:
    """Return the reason :func:`decode_paths` rejects a row, or null if it is accepted."""
    return (
        when(~has_items("user_pathr"), "no_path")
        .when(~has_items("timeline"), "no_timeline")
        .when(~is_timeline("timeline", time_pattern), "bad_time")
    )


def find_rejected_paths(
    paths: DataFrame, time_pattern: str = TIME_PATTERN
) -> DataFrame:
    """Return the rows that :func:`decode_paths` rejects, with the ``reason``."""
    return paths.withColumn("reason", rejection_reason(time_pattern)).filter(
        isnotnull("reason")
    )


def audit_paths(paths: DataFrame) -> DataFrame:
    """Return rows with any issue, fatal or not, with the most severe ``reason`` and item counts."""
    with_counts_df = paths.withColumns(
        {
            "channel_count": _item_count("user_pathr"),
            "time_count": _item_count("timeline"),
        }
    )
    separator = lit(PATH_SEPARATOR)
    reason = (
        rejection_reason()
        .when(col("channel_count") != col("time_count"), "length_mismatch")
        .when(array_contains(split_items("user_pathr"), ""), "empty_channel")
        .when(_parse_timeline() != sort_array(_parse_timeline()), "time_order")
        .when(
            endswith("user_pathr", separator) | endswith("timeline", separator),
            "trailing_separator",
        )
    )
    return with_counts_df.withColumn("reason", reason).filter(isnotnull("reason"))


def _parse_timeline() -> Column:
    return split_items("timeline").try_cast("array<bigint>")


def _item_count(column: str) -> Column:
    return when(has_items(column), size(split_items(column))).otherwise(0).cast("long")

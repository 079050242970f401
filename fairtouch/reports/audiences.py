"""Audience reports: identity resolution, retargeting audiences and sketch-based reach estimates."""

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from fairtouch.functions.channels import fill_null_text
from fairtouch.functions.times import day_of, monday_of
from fairtouch.operators.components import connected_components
from fairtouch.operators.events import CONTRACT_GOALS, drop_nulls, add_channel_keys
from fairtouch.operators.journeys import link_conversions
from fairtouch.operators.running import after, overall
from fairtouch.runtime import materialize_with_metrics, get_parallelism

# 2**14 registers or samples give a relative standard error of about 0.8%.
_SKETCH_BITS = 14
# A block of full sketches takes 32 MiB.
_SOURCES_PER_BLOCK = 256


def resolve_identities(links: DataFrame) -> DataFrame:
    """Map each linked ID to its connected component's min ID (``person_id``) and ``person_size``."""
    components = connected_components(links, "user_id", "linked_user_id")
    return components.toDF("user_id", "person_id", "person_size")


def open_journey_audience(
    events: DataFrame,
    active_since_ms: int,
    as_of_ms: int,
    goals: Iterable[str] = CONTRACT_GOALS,
) -> DataFrame:
    """Return recently active users with an open journey at ``as_of_ms``, per product."""
    keys = ("user_id", "product_name")
    prior_events = drop_nulls(events.filter(col("ts_ms") < as_of_ms), ["product_name"])
    linked_events = link_conversions(
        add_channel_keys(prior_events, "product_name", goals=goals),
        keys,
        converted_before=overall(F.max, col("is_conversion")),
        last_ms=overall(F.max, col("ts_ms")),
        followed=after(F.max, lit(True)),
    )
    journey_columns = [*keys, "last_ms", "converted_before"]
    channel_stats = (
        linked_events.filter(isnull("terminal") & (col("last_ms") >= active_since_ms))
        .groupBy(*journey_columns, "channel")
        .agg(count("*").alias("events"), bool_or(isnull("followed")).alias("is_last"))
    )
    return (
        channel_stats.groupBy(*journey_columns)
        .agg(
            F.sum("events").alias("events"),
            count("*").alias("distinct_channels"),
            max_by("channel", "is_last").alias("last_channel"),
        )
        .select(
            *keys,
            "events",
            "distinct_channels",
            "last_ms",
            "last_channel",
            "converted_before",
        )
    )


def build_daily_reach_sketches(events: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of users per ``utm_source`` and UTC ``day``."""
    return (
        events.filter(isnotnull("user_id"))
        .withColumns(
            {"utm_source": fill_null_text("utm_source"), "day": day_of(col("ts_ms"))}
        )
        .groupBy("utm_source", "day")
        .agg(hll_sketch_agg("user_id", _SKETCH_BITS).alias("sketch"))
    )


def estimate_reach_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct users per source over an inclusive date range."""
    sketches_in_range = sketches.filter(col("day").between(start_date, end_date))
    return sketches_in_range.groupBy("utm_source").agg(_merged_reach())


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate each source's distinct users per ``day``, per ``week`` and over ``all`` days."""
    period_starts = {
        "day": col("day"),
        "week": monday_of("day"),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(period).alias("period"), start.alias("period_start"))
        for period, start in period_starts.items()
    ]
    return (
        sketches.select("utm_source", "sketch", inline(array(*periods)))
        .groupBy("utm_source", "period", "period_start")
        .agg(_merged_reach())
    )


def estimate_audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of sources.

    Events are aggregated into one theta sketch per source in a single pass, so only sketches are
    self-joined. Sources are hashed into blocks, with the block count based on the source count and
    cluster parallelism. Each pair of blocks produces a task-sized batch of source pairs.
    """
    sketches, metrics = materialize_with_metrics(
        drop_nulls(events.filter(isnotnull("user_id")), ["utm_source"])
        .groupBy("utm_source")
        .agg(theta_sketch_agg("user_id", _SKETCH_BITS).alias("sketch")),
        sources=count("*"),
    )
    num_partitions = get_parallelism(events.sparkSession)
    num_blocks = max(
        math.isqrt(8 * num_partitions),
        math.ceil(metrics["sources"] / _SOURCES_PER_BLOCK),
    )
    sketches = sketches.withColumn("block", pmod(F.hash("utm_source"), num_blocks))

    def build_join_side(
        suffix: str, other_suffix: str, block_range_sql: str
    ) -> DataFrame:
        return sketches.selectExpr(
            f"utm_source AS name_{suffix}",
            f"sketch AS sketch_{suffix}",
            f"block AS block_{suffix}",
            f"explode(sequence({block_range_sql})) AS block_{other_suffix}",
        ).repartition(num_partitions, "block_a", "block_b")

    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _SKETCH_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        build_join_side("a", "b", f"block, {num_blocks - 1}")
        .join(
            build_join_side("b", "a", "0, block").hint("merge"), ["block_a", "block_b"]
        )
        .filter("block_a < block_b OR name_a < name_b")
        .select(
            least("name_a", "name_b").alias("source_a"),
            greatest("name_a", "name_b").alias("source_b"),
            union_size.alias("either_users"),
            least(intersection_size, union_size).alias("both_users"),
        )
    )


def _merged_reach() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch")).alias("reach")

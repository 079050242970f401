"""Campaign incrementality from randomized holdouts, compared with attributed credit."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, lit

from fairtouch.functions.channels import fill_null_text
from fairtouch.functions.times import WEEK_MS
from fairtouch.operators.credit import journey_shares
from fairtouch.operators.events import (
    CONTRACT_GOALS,
    filter_attributable,
    flag_conversions,
)
from fairtouch.operators.journeys import JOURNEY_KEY, get_converting_events


def calibrated_credit(
    events: DataFrame,
    assignments: DataFrame,
    window_ms: int = WEEK_MS,
    goals: Iterable[str] = CONTRACT_GOALS,
) -> DataFrame:
    """Compute credit, group conversion rates and incremental conversions per tested campaign.

    The analysis is intent-to-treat: users count in their assigned group regardless of ad exposure,
    and as converted if they convert within ``window_ms`` after assignment. ``calibration`` is the
    ratio of incremental to attributed conversions. Metrics with a zero denominator are null.
    """
    campaign = fill_null_text("utm_campaign").alias("utm_campaign")
    flagged_events = flag_conversions(
        filter_attributable(events), campaign, goals=goals
    )
    credit = (
        journey_shares(
            get_converting_events(flagged_events),
            JOURNEY_KEY,
            "utm_campaign",
            untouched=lit(None),
        )
        .groupBy("utm_campaign")
        .agg(F.sum("share").alias("earned"))
    )
    group_stats = (
        _with_outcomes(assignments, flagged_events.filter("is_conversion"), window_ms)
        .groupBy("utm_campaign")
        .agg(
            expr("count_if(NOT held_out) AS treated_users"),
            expr("count_if(held_out) AS held_out_users"),
            expr("avg(int(converted)) FILTER (WHERE NOT held_out) AS treated_rate"),
            expr("avg(int(converted)) FILTER (WHERE held_out) AS held_out_rate"),
        )
    )
    variances = [
        f"try_divide({group}_rate * (1 - {group}_rate), {group}_users)"
        for group in ("treated", "held_out")
    ]
    return group_stats.join(credit, "utm_campaign", "left").selectExpr(
        "utm_campaign",
        "zeroifnull(earned) AS credit",
        *group_stats.columns[1:],
        "treated_users * (treated_rate - held_out_rate) AS extra_conversions",
        f"treated_users * sqrt({' + '.join(variances)}) AS standard_error",
        "try_divide(extra_conversions, earned) AS calibration",
    )


def _with_outcomes(
    assignments: DataFrame, conversions: DataFrame, window_ms: int
) -> DataFrame:
    """Flag whether the user of each distinct assignment ``converted`` within the outcome window.

    Time buckets are as long as the window, so a window covers the end of one bucket and the start
    of the next. This lets a user's conversions be pre-aggregated to one row per bucket.
    """
    bucket_bounds = (
        conversions.withColumn("ahead", explode(lit([0, 1])))
        .groupBy("user_id", expr(f"floor(ts_ms / {window_ms}) - ahead AS span"))
        .agg(
            expr("max(ts_ms) FILTER (WHERE ahead = 0) AS last_ms"),
            expr("min(ts_ms) FILTER (WHERE ahead = 1) AS next_ms"),
        )
    )
    converted_in_window = expr(
        f"(last_ms > assigned_ms OR next_ms - assigned_ms <= {window_ms}) IS TRUE"
    )
    return (
        assignments.dropna(subset="held_out")
        .distinct()
        .withColumn("span", floor(col("assigned_ms") / window_ms))
        .join(bucket_bounds, ["user_id", "span"], "left")
        .withColumn("converted", converted_in_window)
    )

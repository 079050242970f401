"""Conversion funnel and time-to-conversion reports."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    percentile_approx,
    product,
    struct,
    try_divide,
    when,
)

from fairtouch.functions.channels import fill_null_text
from fairtouch.functions.times import DAY_MS
from fairtouch.operators.events import (
    APPLICATION_GOALS,
    CONTRACT_GOALS,
    filter_attributable,
    flag_conversions,
    matches_goals,
)
from fairtouch.operators.journeys import (
    EVENT_ORDER,
    JOURNEY_KEY,
    get_converting_events,
    link_conversions,
    touch_lag_ms,
)

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def survival_curve(
    events: DataFrame, goals: Iterable[str] = CONTRACT_GOALS
) -> DataFrame:
    """Estimate the Kaplan-Meier share of journeys ``still_open`` by age and first-touch medium.

    Open journeys are right-censored at the latest timestamp in the log.
    """
    flagged_events = flag_conversions(
        events, fill_null_text("utm_medium").alias("medium"), goals=goals
    )
    journeys = (
        link_conversions(flagged_events)
        .groupBy(*JOURNEY_KEY)
        .agg(F.min(struct(*EVENT_ORDER, "medium")).alias("opening"))
    )
    end_ms = coalesce("terminal.ts_ms", events.select(F.max("ts_ms")).scalar())
    counts_by_age = (
        journeys.withColumn("age_days", floor((end_ms - col("opening.ts_ms")) / DAY_MS))
        .groupBy("opening.medium", "age_days")
        .agg(count("*").alias("journeys"), count("terminal").alias("conversions"))
    )
    medium_window = Window.partitionBy("medium")
    survival_rate = product(expr("1 - conversions / at_risk")).over(
        medium_window.orderBy("age_days")
    )
    return (
        counts_by_age.withColumn(
            "at_risk", F.sum("journeys").over(medium_window.orderBy(desc("age_days")))
        )
        .filter("conversions > 0")
        .select(
            "medium",
            "age_days",
            "at_risk",
            "conversions",
            survival_rate.alias("still_open"),
        )
    )


def lag_percentiles(
    events: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    goals: Iterable[str] = CONTRACT_GOALS,
) -> DataFrame:
    """Compute the touch count and approximate time-to-conversion percentiles per source."""
    source = fill_null_text("utm_source").alias("utm_source")
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        get_converting_events(
            flag_conversions(filter_attributable(events), source, goals=goals)
        )
        .filter("is_touch")
        .groupBy("utm_source")
        .agg(
            count("*").alias("touches"),
            percentile_approx(touch_lag_ms(), quantiles, _PERCENTILE_ACCURACY).alias(
                "lags"
            ),
        )
        .selectExpr(
            "utm_source",
            "touches",
            *(
                f"lags[{index}] AS p{percentile}_ms"
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def goal_funnel(
    events: DataFrame,
    application_goals: Iterable[str] = APPLICATION_GOALS,
    goals: Iterable[str] = CONTRACT_GOALS,
) -> DataFrame:
    """Count the users who applied, and those who then signed, by first-touch source.

    Only each user's earliest and latest events matter, so no sort or deduplication is needed.
    """
    sort_key = struct(*EVENT_ORDER)
    sort_key_with_source = struct(
        *EVENT_ORDER, fill_null_text("utm_source").alias("utm_source")
    )
    users = (
        filter_attributable(events)
        .groupBy("user_id")
        .agg(
            F.min(sort_key_with_source).alias("opening"),
            F.min(when(matches_goals(application_goals), sort_key)).alias("applied"),
            F.max(when(matches_goals(goals), sort_key)).alias("signed"),
        )
    )
    return (
        users.groupBy("opening.utm_source")
        .agg(
            count("*").alias("users"),
            count("applied").alias("applicants"),
            count("signed").alias("customers"),
            expr("count_if(signed > applied) AS signed_after_applying"),
        )
        .withColumn("close_rate", try_divide("signed_after_applying", "applicants"))
    )

"""Attributed conversions and revenue compared with campaign spend."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnotnull,
    lit,
    ln,
    max_by,
    regr_slope,
    struct,
    when,
    zeroifnull,
)

from fairtouch.functions.channels import (
    CAMPAIGN_TAGS,
    campaign_columns,
    parse_campaign_fields,
)
from fairtouch.functions.times import day_of
from fairtouch.operators.credit import path_touches
from fairtouch.operators.events import filter_attributable, flag_conversions
from fairtouch.operators.paths import decode_aligned_paths
from fairtouch.reports.event_credit import revenue_shares

_NEGLIGIBLE_SLOPE = 1e-9


def get_latest_costs(costs: DataFrame) -> DataFrame:
    """Return the latest record per ``cost_id``, with campaign tags formatted as in channel keys."""
    cost = zeroifnull("cost_cents").alias("cost_cents")
    latest = max_by(struct(*campaign_columns(), "spend_date", cost), "reported_at")
    return costs.groupBy("cost_id").agg(latest.alias("line")).select("line.*")


def return_on_spend(events: DataFrame, costs: DataFrame) -> DataFrame:
    """Compute credit, revenue, cost, cost per conversion and return on ad spend per campaign."""
    campaign = struct(*campaign_columns()).alias("campaign")
    keyed_events = flag_conversions(
        filter_attributable(events), campaign, "revenue_cents"
    )
    attributed = (
        revenue_shares(keyed_events, "campaign", untouched=lit(None))
        .filter(isnotnull("campaign"))
        .selectExpr("campaign.*", "share AS credit", "revenue_cents")
    )
    metric_cols = ("credit", "revenue_cents", "cost_cents")
    return (
        attributed.unionByName(get_latest_costs(costs), allowMissingColumns=True)
        .groupBy(*CAMPAIGN_TAGS)
        .agg(*(zeroifnull(F.sum(metric)).alias(metric) for metric in metric_cols))
        .selectExpr(
            "*",
            "try_divide(cost_cents, credit) AS cost_per_conversion",
            "IF(cost_cents > 0, revenue_cents / cost_cents, NULL) AS return_on_spend",
        )
    )


def response_curves(paths: DataFrame, costs: DataFrame, min_days: int = 3) -> DataFrame:
    """Fit a power law per campaign that relates daily cost to the credit of that day's touches.

    ``elasticity`` is the exponent. The curve passes through the geometric means of cost and credit.
    """
    daily_credit = (
        path_touches(decode_aligned_paths(paths), timed=True)
        .groupBy("channel", day_of(col("ts_ms")).alias("spend_date"))
        .agg(F.sum("credit").alias("credit"))
        .withColumns(parse_campaign_fields("channel"))
    )
    daily_totals = (
        daily_credit.unionByName(get_latest_costs(costs), allowMissingColumns=True)
        .groupBy(*CAMPAIGN_TAGS, "spend_date")
        .agg(F.sum("credit").alias("credit"), F.sum("cost_cents").alias("cost"))
        .filter("credit > 0 AND cost > 0")
    )
    slope = regr_slope(ln("credit"), ln("cost"))
    return (
        daily_totals.groupBy(*CAMPAIGN_TAGS)
        .agg(
            count("*").alias("days"),
            when(F.abs(slope) < _NEGLIGIBLE_SLOPE, 0.0)
            .otherwise(slope)
            .alias("elasticity"),
            expr("exp(avg(ln(cost))) AS typical_cost_cents"),
            expr("exp(avg(ln(credit))) AS typical_credit"),
            expr("min(cost) < max(cost) AS cost_varies"),
        )
        .filter(col("cost_varies") & (col("days") >= min_days))
        .drop("cost_varies")
    )

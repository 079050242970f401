"""Analyses of the raw event log."""

from pyspark.sql import DataFrame, SparkSession

from fairtouch.options import midnight_ms
from fairtouch.plans.publishing import publish_audiences
from fairtouch.queries.presets import (
    STANDARD_WINDOW,
    save_output_table,
    resolve_output_folder,
    touch_events,
)
from fairtouch.reports import audiences, event_credit, holdouts, spend, timing
from fairtouch.sources.tables import read_table


def event_type_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to the event types in a generic event log."""
    return event_credit.event_type_credit(read_table(spark, data_dir, "events"))


def late_event_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how late-arriving events change the report run at the end of the standard window."""
    return event_credit.restated_credit(
        touch_events(spark, data_dir), STANDARD_WINDOW.finish_ms
    )


def bot_filtered_attribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the detected bots and return credit split by bot and human traffic."""
    events = touch_events(spark, data_dir)
    bots = save_output_table(event_credit.detect_bots(events), output, "robots")
    return event_credit.human_and_bot_credit(events, bots)


def credit_by_product_goal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel credit per product and goal."""
    return event_credit.product_goal_credit(touch_events(spark, data_dir))


def credit_by_session_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each source's credit by web session number."""
    return event_credit.session_number_credit(touch_events(spark, data_dir))


def top_creatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's top three creatives by credit."""
    return event_credit.top_creatives(touch_events(spark, data_dir))


def revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit and revenue per channel and contract date."""
    return event_credit.revenue_credit(touch_events(spark, data_dir))


def campaign_return_on_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's cost per conversion and return on ad spend (ROAS)."""
    costs = read_table(spark, data_dir, "ad_costs")
    return spend.return_on_spend(touch_events(spark, data_dir), costs)


def holdout_calibrated_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incremental contracts with attributed credit for each campaign in the holdout test."""
    assignments = read_table(spark, data_dir, "campaign_holdouts")
    return holdouts.calibrated_credit(
        read_table(spark, data_dir, "trial_events"), assignments
    )


def first_and_repeat_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare credit for customer acquisition with credit for repeat contracts."""
    return event_credit.first_and_repeat_credit(touch_events(spark, data_dir))


def lookback_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel credit for lookback windows of 1, 7, 14 and 30 days."""
    return event_credit.lookback_credit(touch_events(spark, data_dir))


def view_through_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit for impressions within a day of the contract, separate from clicks and visits."""
    return event_credit.view_through_credit(touch_events(spark, data_dir))


def identity_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and return the mapping from linked user IDs to person IDs."""
    identities = audiences.resolve_identities(
        read_table(spark, data_dir, "identity_links")
    )
    return save_output_table(identities, output, "persons")


def cross_device_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare credit from journeys stitched across a person's IDs with single-ID credit."""
    identities = audiences.resolve_identities(
        read_table(spark, data_dir, "identity_links")
    )
    return event_credit.cross_device_credit(touch_events(spark, data_dir), identities)


def open_journey_audience(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and return retargeting lists as of 2024-02-05: open journeys from the prior two weeks."""
    audience = audiences.open_journey_audience(
        touch_events(spark, data_dir),
        active_since_ms=midnight_ms("2024-01-22"),
        as_of_ms=midnight_ms("2024-02-05"),
    )
    return publish_audiences(
        audience, resolve_output_folder(spark, output, "audiences")
    )


def approx_source_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each source's daily, weekly and total distinct users from stored daily sketches."""
    sketches = audiences.build_daily_reach_sketches(touch_events(spark, data_dir))
    return audiences.estimate_reach_by_period(
        save_output_table(sketches, output, "reach")
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of sources."""
    return audiences.estimate_audience_overlap(touch_events(spark, data_dir))


def conversion_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-to-conversion survival curve by first-touch medium."""
    return timing.survival_curve(touch_events(spark, data_dir))


def goal_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who applied, and those who then signed, per acquisition source."""
    return timing.goal_funnel(touch_events(spark, data_dir))


def approx_conversion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the touch-to-contract lag for each source."""
    return timing.lag_percentiles(touch_events(spark, data_dir))

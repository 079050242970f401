"""Incremental conversions from ad campaigns, estimated by matching exposed users with controls.

Each user's first exposure to a campaign is matched with all points in time at which users were not
yet exposed, were last seen on the same day, and had a similar recency and frequency of visits, ads
and conversions (Iacus, King and Porro, "Causal Inference without Balance Checking: Coarsened Exact
Matching", 2012). Covariates use only earlier events, and outcomes use only later events. The
estimate is observational: targeting on attributes missing from the event log still counts as lift,
and controls who are exposed soon afterwards bias it toward zero.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log2,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fairtouch.functions.channels import AD_SERVERS, campaign_columns, is_from_platform
from fairtouch.functions.times import DAY_MS, HOUR_MS, WEEK_MS
from fairtouch.operators.events import (
    CONTRACT_GOALS,
    filter_attributable,
    flag_conversions,
    matches_goals,
    repair_timestamps,
)
from fairtouch.operators.journeys import EVENT_ORDER, USER_KEY
from fairtouch.operators.running import after, before, with_running_aggregates
from fairtouch.operators.skew import Lookup
from fairtouch.runtime import materialize, materialize_with_metrics

_Z_95 = 1.96
# Inflates the variance because a control user appears in several strata with correlated outcomes.
_STRATA_PER_USER = 4
_EVENT_KIND_CONDITIONS = {
    "visit": "campaign IS NULL",
    "ad": "campaign IS NOT NULL",
    "conversion": "is_conversion",
}


def exposure_lift(
    events: DataFrame, outcome_ms: int = WEEK_MS, goals: Iterable[str] = CONTRACT_GOALS
) -> DataFrame:
    """Estimate each campaign's lift in conversion rate within ``outcome_ms`` of first exposure.

    ``lift`` is ``exposed_rate`` minus ``control_rate``. It is measured on the ``matched_users``:
    those with events before their exposure, matching controls and a fully observed outcome window.
    ``extra_conversions`` extrapolates it to all ``exposed_users``, with a 95% confidence interval.
    """
    history, metrics = materialize_with_metrics(
        _with_event_history(events, goals), end=zeroifnull(F.max("ts_ms"))
    )
    cutoff_ms = metrics["end"] - outcome_ms
    converted = expr(f"(next_conversion_ms - moment <= {outcome_ms}) IS TRUE").cast(
        "int"
    )

    stratum = when(col("moment") < cutoff_ms, _stratum())
    exposure = struct(*EVENT_ORDER, stratum.alias("stratum"), converted.alias("won"))
    first_exposures = materialize(
        history.dropna(subset="campaign")
        .withColumn("moment", col("ts_ms"))
        .groupBy(*USER_KEY, "campaign")
        .agg(F.min(exposure).alias("contact"))
        .select(*USER_KEY, "campaign", "contact.*")
    )
    # Aggregate to a few rows per user and hour, regardless of how many events the user has.
    panel = materialize(
        _inactivity_intervals(history, cutoff_ms)
        .groupBy(*USER_KEY, _hour().alias("hour"), _stratum().alias("stratum"))
        .agg(
            F.sum("hours").alias("hours"), F.sum(col("hours") * converted).alias("won")
        )
    )

    # A campaign's controls are all panel rows except those in or after the user's exposure hour.
    exposure_lookup = Lookup(
        first_exposures.select(*USER_KEY, "campaign", _hour().alias("exposure_hour"))
    )
    post_exposure = exposure_lookup.join(panel, USER_KEY).filter(
        "hour >= exposure_hour"
    )
    post_exposure = post_exposure.groupBy("campaign", "stratum").agg(
        _panel_totals("spoiled")
    )
    strata = (
        first_exposures.dropna(subset="stratum")
        .groupBy("campaign", "stratum")
        .agg(count("*").alias("exposed"), F.sum("won").alias("exposed_won"))
        .join(post_exposure, ["campaign", "stratum"], "left")
    )
    control_totals = {
        name: expr(f"everyone.{name} - zeroifnull(spoiled.{name})")
        for name in ("spells", "hours", "won", "squares")
    }
    campaign_lift = (
        Lookup(panel.groupBy("stratum").agg(_panel_totals("everyone")))
        .join(strata, ["stratum"])
        .withColumns(control_totals)
        .filter("spells > 0")
        .withColumn("rate", expr("least(greatest(try_divide(won, hours), 0), 1)"))
        .withColumn("weight", try_divide("exposed", "hours"))
        .groupBy("campaign")
        .agg(
            F.sum("exposed").alias("matched_users"),
            expr("sum(exposed_won) / sum(exposed) AS exposed_rate"),
            expr("sum(exposed * rate) / sum(exposed) AS control_rate"),
            expr("sum(rate * (1 - rate) * squares * weight * weight) AS spread"),
        )
        .withColumn("lift", expr("exposed_rate - control_rate"))
    )
    # Laplace smoothing avoids zero variance for small samples with identical outcomes.
    smoothed_rate = "((exposed_rate * matched_users + 1) / (matched_users + 2))"
    variance = f"{_STRATA_PER_USER} * spread + matched_users * {smoothed_rate} * (1 - {smoothed_rate})"
    margin = f"{_Z_95} * sqrt({variance}) / matched_users"
    return (
        first_exposures.groupBy("campaign")
        .agg(count("*").alias("exposed_users"))
        .join(campaign_lift, "campaign", "left")
        .selectExpr(
            "campaign.*",
            "exposed_users",
            "zeroifnull(matched_users) AS matched_users",
            "exposed_rate",
            "control_rate",
            "lift",
            "lift * exposed_users AS extra_conversions",
            f"(lift - {margin}) * exposed_users AS extra_low",
            f"(lift + {margin}) * exposed_users AS extra_high",
        )
    )


def _with_event_history(events: DataFrame, goals: Iterable[str]) -> DataFrame:
    """Add the count and latest timestamp of the user's prior events of each kind.

    Also adds the timestamps of the user's next event and next conversion.
    """
    campaign = when(
        is_from_platform(AD_SERVERS) & ~matches_goals(goals),
        struct(*campaign_columns()),
    )
    attributable = repair_timestamps(filter_attributable(events))
    event_ms = col("ts_ms")
    aggregates = {
        "next_ms": after(F.min, event_ms),
        "next_conversion_ms": after(F.min, when(col("is_conversion"), event_ms)),
    }
    for kind, condition in _EVENT_KIND_CONDITIONS.items():
        aggregates[f"{kind}_ms"] = before(F.max, when(expr(condition), event_ms))
        aggregates[f"{kind}s"] = before(F.sum, expr(f"int({condition})"))
    flagged = flag_conversions(attributable, campaign.alias("campaign"), goals=goals)
    return with_running_aggregates(flagged, USER_KEY, EVENT_ORDER, **aggregates)


def _inactivity_intervals(history: DataFrame, cutoff_ms: int) -> DataFrame:
    """Split the inactive period after each event into intervals of doubling length.

    Each interval has a midpoint (``moment``) and a duration (``hours``).
    """
    inclusive_aggregates = {}
    for kind, condition in _EVENT_KIND_CONDITIONS.items():
        inclusive_aggregates[f"{kind}_ms"] = expr(f"IF({condition}, ts_ms, {kind}_ms)")
        inclusive_aggregates[f"{kind}s"] = expr(
            f"zeroifnull({kind}s) + int({condition})"
        )
    inactive_hours = (least("next_ms", lit(cutoff_ms)) - col("ts_ms")) / HOUR_MS
    start = F.pow(2, "spell") - 1
    end = least(2 * start + 1, inactive_hours)
    return (
        history.filter(inactive_hours > 0)
        .withColumns(inclusive_aggregates)
        .withColumn("spell", explode(sequence(lit(0), floor(log2(1 + inactive_hours)))))
        .withColumns(
            {"hours": end - start, "moment": col("ts_ms") + (start + end) / 2 * HOUR_MS}
        )
        .filter("hours > 0")
    )


def _stratum() -> Column:
    """Return the user's binned covariates as of ``moment``, constant within each interval."""
    last_event_ms = greatest("visit_ms", "ad_ms")

    def bin_duration(duration_ms: Column, base: float) -> Column:
        return floor(log(base, 1 + duration_ms / HOUR_MS))

    def bin_count(count_col: str, base: float) -> Column:
        return floor(log(base, 1.5 + zeroifnull(count_col)))

    return struct(
        floor(last_event_ms / DAY_MS).alias("day"),
        bin_duration(col("moment") - last_event_ms, 2.0).alias("silence"),
        bin_duration(last_event_ms - col("visit_ms"), 8.0).alias("since_visit"),
        bin_duration(last_event_ms - col("conversion_ms"), 32.0).alias(
            "since_conversion"
        ),
        bin_count("visits", 2.0).alias("visits"),
        bin_count("ads", 2.0).alias("ads"),
    )


def _hour() -> Column:
    return floor(col("ts_ms") / HOUR_MS)


def _panel_totals(alias: str) -> Column:
    """Aggregate panel rows into a struct of totals named ``alias``."""
    sums = "count(*) AS spells, sum(hours) AS hours, sum(won) AS won, sum(hours * hours) AS squares"
    return expr(f"struct({sums}) AS {alias}")

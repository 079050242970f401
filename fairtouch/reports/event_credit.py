"""Attribution reports on the raw event log, which has the users, revenue and types that paths lack.

Unless a report says otherwise, an event is a conversion if it matches one of ``goals``, and its
touches are the user's other events since the previous conversion.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from fairtouch.functions.channels import (
    AD_SERVERS,
    WEB_ANALYTICS,
    is_from_platform,
    is_missing,
    fill_null_text,
)
from fairtouch.functions.paths import NO_TOUCH_CHANNEL
from fairtouch.functions.times import (
    ADVERTISER_ZONE,
    DAY_MS,
    day_of,
    epoch_micros,
    epoch_ms_floor,
    time_bucket,
)
from fairtouch.operators.credit import sum_credit_where, journey_shares, touch_shares
from fairtouch.operators.events import (
    CONTRACT_GOALS,
    NO_GOAL,
    filter_attributable,
    add_channel_keys,
)
from fairtouch.operators.journeys import (
    EVENT_ORDER,
    JOURNEY_KEY,
    get_converting_events,
    next_terminal,
    touch_lag_ms,
)
from fairtouch.operators.ranking import top_n_per_group
from fairtouch.operators.running import overall
from fairtouch.operators.skew import Lookup


def event_type_credit(
    event_log: DataFrame, conversion_type: str = "purchase"
) -> DataFrame:
    """Compute Shapley credit for a generic event log, using the event type as the channel."""
    events = event_log.dropna(subset=["user_id", "ts", "event_type"]).select(
        "user_id",
        epoch_micros("ts").alias("micros"),
        "event_id",
        col("event_type").alias("channels"),
        (col("event_type") == conversion_type).alias("is_conversion"),
    )
    journey_events = get_converting_events(
        events, order=("micros", "event_id", "channels")
    )
    shares = journey_shares(journey_events, JOURNEY_KEY, "channels")
    return shares.groupBy("channels").agg(F.sum("share").alias("shapley_value"))


def restated_credit(
    events: DataFrame, cutoff_ms: int, goals: Iterable[str] = CONTRACT_GOALS
) -> DataFrame:
    """Compare credit as reported at a cutoff with final credit that includes late-arriving events.

    Late conversions shift journey boundaries, so each event is assigned to both its reported and
    its final journey in a single pass.
    """
    on_time = (epoch_ms_floor("received_at") < cutoff_ms).alias("on_time")
    keyed_events = add_channel_keys(
        events.filter(col("ts_ms") < cutoff_ms), on_time, goals=goals
    )
    is_reported = "is_conversion AND on_time"
    journey_events = get_converting_events(
        keyed_events, sure_end=is_reported, reported=next_terminal(expr(is_reported))
    )
    reported_and_final = (
        journey_events.withColumn("is_final", expr("explode(array(true, false))"))
        .filter("is_final OR (on_time AND reported IS NOT NULL)")
        .withColumn("terminal", expr("IF(is_final, terminal, reported)"))
    )
    return (
        journey_shares(reported_and_final, [*JOURNEY_KEY, "is_final"])
        .groupBy("channel")
        .agg(
            sum_credit_where("NOT is_final").alias("reported_credit"),
            sum_credit_where("is_final").alias("final_credit"),
        )
    )


def detect_bots(events: DataFrame, max_events_per_hour: int = 60) -> DataFrame:
    """Return each ``user_id`` with over ``max_events_per_hour`` distinct events in a clock hour."""
    return (
        filter_attributable(events)
        .groupBy("user_id", time_bucket(col("ts_ms"), "hour"))
        .agg(count_distinct("event_id").alias("events"))
        .filter(col("events") > max_events_per_hour)
        .select("user_id")
        .distinct()
    )


def human_and_bot_credit(
    events: DataFrame, bots: DataFrame, goals: Iterable[str] = CONTRACT_GOALS
) -> DataFrame:
    """Split each channel's credit between humans and bots. ``bots`` must have one row per user."""
    shares = journey_shares(
        get_converting_events(add_channel_keys(events, goals=goals)), JOURNEY_KEY
    )
    flagged_shares = Lookup(bots.withColumn("robot", lit(True))).join(
        shares, ["user_id"], "left"
    )
    return flagged_shares.groupBy("channel").agg(
        sum_credit_where("robot IS NULL").alias("human_credit"),
        sum_credit_where("robot").alias("robot_credit"),
    )


def product_goal_credit(events: DataFrame) -> DataFrame:
    """Compute credit per channel, building separate journeys for each product and goal.

    An event is replicated only for the goals that its user went on to reach for that product.
    """
    keyed_events = add_channel_keys(
        events, "product_name", col("goal").alias("reached")
    )
    keys = ("user_id", "product_name", "goal")
    reached_goals = (
        filter_attributable(events)
        .filter(
            ~is_missing("product_name") & ~is_missing("goal") & (col("goal") != NO_GOAL)
        )
        .groupBy(*keys)
        .agg(F.max("ts_ms").alias("last_reached_ms"))
    )
    events_per_goal = (
        Lookup(reached_goals)
        .join(keyed_events, ["user_id", "product_name"], rescanned=True)
        .filter("ts_ms <= last_reached_ms")
        .withColumn("is_conversion", expr("reached <=> goal"))
        .drop("reached", "last_reached_ms")
    )
    shares = journey_shares(
        get_converting_events(events_per_goal, keys), [*keys, "terminal"]
    )
    return shares.groupBy("product_name", "goal", "channel").agg(_total_credit())


def session_number_credit(
    events: DataFrame, goals: Iterable[str] = CONTRACT_GOALS
) -> DataFrame:
    """Aggregate the touches and credit of web events by source and session number."""
    tags = [
        fill_null_text(name).alias(name) for name in ("utm_source", "ga_sessioncount")
    ]
    visit = when(is_from_platform(WEB_ANALYTICS), struct(*tags)).alias("visit")
    journey_events = get_converting_events(
        add_channel_keys(events, visit, goals=goals, depth="session")
    )
    return (
        touch_shares(journey_events, JOURNEY_KEY, "visit")
        .filter(isnotnull("visit"))
        .groupBy("visit.utm_source", "visit.ga_sessioncount")
        .agg(F.sum("touches").alias("touches"), F.sum("credit").alias("credit"))
    )


def top_creatives(
    events: DataFrame, top_n: int = 3, goals: Iterable[str] = CONTRACT_GOALS
) -> DataFrame:
    """Return each campaign's top creatives by credit. Ties at six decimals go to the lower ID."""
    is_tagged_ad = (
        is_from_platform(AD_SERVERS)
        & ~is_missing("utm_campaign")
        & ~is_missing("creative_id")
    )
    creative = when(is_tagged_ad, struct("utm_campaign", "creative_id")).alias(
        "creative"
    )
    journey_events = get_converting_events(
        add_channel_keys(events, creative, goals=goals, depth="creative")
    )
    credit = (
        touch_shares(journey_events, JOURNEY_KEY, "creative")
        .filter(isnotnull("creative"))
        .groupBy("creative.utm_campaign", "creative.creative_id")
        .agg(F.sum("credit").alias("credit"))
    )
    order = [F.round("credit", 6).desc(), "creative_id"]
    top_ranked = top_n_per_group(credit, ["utm_campaign"], order, top_n)
    return top_ranked.select("utm_campaign", "place", "creative_id", "credit")


def revenue_shares(
    keyed_events: DataFrame, channel_col: str = "channel", **options: Column
) -> DataFrame:
    """Compute :func:`journey_shares` and allocate ``revenue_cents`` in the same proportions."""
    journey_events = get_converting_events(keyed_events, carry=["revenue_cents"])
    return journey_shares(
        journey_events, JOURNEY_KEY, channel_col, **options
    ).withColumn("revenue_cents", expr("share * zeroifnull(terminal.revenue_cents)"))


def revenue_credit(
    events: DataFrame,
    time_zone: str = ADVERTISER_ZONE,
    goals: Iterable[str] = CONTRACT_GOALS,
) -> DataFrame:
    """Aggregate credit and revenue by channel and conversion date."""
    return (
        revenue_shares(add_channel_keys(events, "revenue_cents", goals=goals))
        .groupBy(
            "channel", day_of(col("terminal.ts_ms"), time_zone).alias("conversion_date")
        )
        .agg(_total_credit(), F.sum("revenue_cents").alias("revenue_cents"))
    )


def first_and_repeat_credit(
    events: DataFrame, goals: Iterable[str] = CONTRACT_GOALS
) -> DataFrame:
    """Split each channel's credit between first and repeat conversions, and count its users."""
    first_conversion = overall(F.min, when(col("is_conversion"), struct(*EVENT_ORDER)))
    journey_events = get_converting_events(
        add_channel_keys(events, goals=goals), earliest=first_conversion
    )
    flagged_events = journey_events.withColumn("is_first", expr("terminal = earliest"))
    return (
        journey_shares(flagged_events, [*JOURNEY_KEY, "is_first"])
        .groupBy("channel")
        .agg(
            sum_credit_where("is_first").alias("first_credit"),
            sum_credit_where("NOT is_first").alias("repeat_credit"),
            count_distinct("user_id").alias("users"),
        )
    )


def lookback_credit(
    events: DataFrame,
    lookback_days: Sequence[int] = (1, 7, 14, 30),
    goals: Iterable[str] = CONTRACT_GOALS,
) -> DataFrame:
    """Compute credit per channel for each lookback window in ``lookback_days``."""
    events_in_window = (
        get_converting_events(add_channel_keys(events, goals=goals))
        .withColumn(
            "lookback_days", explode(lit(list(lookback_days)).cast("array<bigint>"))
        )
        .filter(touch_lag_ms() <= col("lookback_days") * DAY_MS)
    )
    shares = journey_shares(events_in_window, [*JOURNEY_KEY, "lookback_days"])
    return shares.groupBy("lookback_days", "channel").agg(_total_credit())


def view_through_credit(
    events: DataFrame,
    view_window_ms: int = DAY_MS,
    goals: Iterable[str] = CONTRACT_GOALS,
) -> DataFrame:
    """Compute credit per channel for visits, ad clicks, and ad views in the view-through window."""
    touch_type = (
        when(is_from_platform(WEB_ANALYTICS), "visit")
        .when(col("interaction_type") == "click", "click")
        .otherwise("view")
    )
    eligible_events = (
        get_converting_events(
            add_channel_keys(events, touch_type.alias("kind"), goals=goals)
        )
        .filter((col("kind") != "view") | (touch_lag_ms() <= view_window_ms))
        .withColumn("contact", struct("channel", "kind"))
    )
    no_touch_key = struct(
        lit(NO_TOUCH_CHANNEL).alias("channel"), lit("none").alias("kind")
    )
    shares = journey_shares(eligible_events, JOURNEY_KEY, "contact", no_touch_key)
    return shares.groupBy("contact.channel", "contact.kind").agg(_total_credit())


def cross_device_credit(
    events: DataFrame, identity_map: DataFrame, goals: Iterable[str] = CONTRACT_GOALS
) -> DataFrame:
    """Compute credit per channel before and after cross-device identity stitching.

    ``identity_map`` maps ``user_id`` to ``person_id``; an unmapped ID counts as a separate person.
    """
    device_events = add_channel_keys(events, goals=goals)
    person_events = (
        Lookup(
            identity_map.filter("user_id != person_id").select("user_id", "person_id")
        )
        .join(device_events, ["user_id"], "left", rescanned=True)
        .withColumn("user_id", coalesce("person_id", "user_id"))
        .drop("person_id")
    )
    device_shares, person_shares = (
        journey_shares(get_converting_events(keyed_events), JOURNEY_KEY).withColumn(
            "stitched", lit(stitched)
        )
        for keyed_events, stitched in ((device_events, False), (person_events, True))
    )
    return (
        device_shares.unionByName(person_shares)
        .groupBy("channel")
        .agg(
            sum_credit_where("NOT stitched").alias("device_credit"),
            sum_credit_where("stitched").alias("person_credit"),
        )
    )


def _total_credit() -> Column:
    return F.sum("share").alias("credit")

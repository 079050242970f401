"""Attribution reports on exported paths, broken down by time, position and campaign hierarchy."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    grouping_id,
    inline,
    inline_outer,
    isnotnull,
    lit,
    max_by,
    size,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from fairtouch.functions.channels import (
    CAMPAIGN_TAGS,
    parse_campaign_fields,
    fill_null_text,
    source_of,
)
from fairtouch.functions.credit import touch_credits
from fairtouch.functions.spelling import normalize_channels
from fairtouch.functions.times import (
    bucket_label,
    day_of,
    is_within_minute,
    time_bucket,
)
from fairtouch.operators.credit import sum_credit_where, path_shares, path_touches
from fairtouch.operators.paths import (
    decode_aligned_paths,
    decode_paths,
    last_listed_time,
    with_channels,
)
from fairtouch.operators.skew import (
    CROSSES_SLICES,
    SLICE,
    repartition_by_key,
    with_group_totals,
)
from fairtouch.runtime import materialize, repartition_if_few_files


def credit_by_grain(
    paths: DataFrame, grains: Iterable[str], time_zone: str
) -> DataFrame:
    """Build the touch-date report at several time grains, formatting labels after aggregation.

    Fine grains have nearly one row per touch, so touches are shuffled once, by channel and minute,
    and those grains are aggregated within partitions. Only the partial sums for coarser grains and
    skewed minutes are shuffled again.
    """
    grains = list(grains)
    touches = path_touches(
        decode_paths(repartition_if_few_files(paths)), timed=True
    ).select(
        "channel",
        time_bucket(col("ts_ms"), "minute", time_zone).alias("minute"),
        "ts_ms",
        "credit",
    )
    repartitioned = repartition_by_key(touches, ["channel", "minute"])
    is_unsplit_minute = isnotnull("minute") & ~col(CROSSES_SLICES)

    def build_buckets(grain_filter: Callable[[str], bool]) -> Column:
        pairs = (
            struct(
                lit(index), time_bucket(col("ts_ms"), grain, time_zone).alias("bucket")
            )
            for index, grain in enumerate(grains)
            if grain_filter(grain)
        )
        return array(*pairs).cast("array<struct<number: int, bucket: bigint>>")

    def sum_by_bucket(buckets: Column, *partition_cols: str) -> DataFrame:
        exploded = repartitioned.select("*", inline(buckets))
        grouped = exploded.groupBy("number", "channel", "bucket", *partition_cols)
        return grouped.agg(F.sum("credit").alias("shapley_value")).drop(*partition_cols)

    # Use conditional expressions: filters would be pushed below the shuffle and duplicate it.
    local_buckets = when(is_unsplit_minute, build_buckets(is_within_minute))
    coarse_buckets = build_buckets(lambda grain: not is_within_minute(grain))
    shuffled_buckets = when(is_unsplit_minute, coarse_buckets).otherwise(
        build_buckets(lambda grain: True)
    )
    grain_index = col("number")
    bucket = col("bucket")
    labels = (
        when(grain_index == index, bucket_label(bucket, grain))
        for index, grain in enumerate(grains)
    )
    return (
        sum_by_bucket(local_buckets, "minute", SLICE)
        .unionByName(sum_by_bucket(shuffled_buckets))
        .select(
            lit(grains)[grain_index].alias("grain"),
            col("channel").alias("channels"),
            coalesce(*labels).alias("date_touch"),
            "shapley_value",
        )
    )


def normalized_credit(paths: DataFrame) -> DataFrame:
    """Compute credit per normalized channel and count the spelling variants merged into it."""
    normalized = (
        with_channels(paths)
        .select(array_distinct("channels").alias("spelling"))
        .withColumn("channel", normalize_channels("spelling"))
    )
    credit = touch_credits("channel").alias("credit")
    return (
        normalized.select(inline(arrays_zip("channel", "spelling", credit)))
        .groupBy("channel")
        .agg(
            F.sum("credit").alias("credit"),
            count_distinct("spelling").alias("spellings"),
        )
    )


def utm_rollup(paths: DataFrame) -> DataFrame:
    """Roll up credit by campaign (level 3), medium, source and total (level 0), with share of parent."""
    shares = path_shares(with_channels(paths))
    channel_credit = shares.groupBy("channel").agg(F.sum("share").alias("credit"))
    tags = {
        tag: fill_null_text(field)
        for tag, field in parse_campaign_fields("channel").items()
    }
    level = len(CAMPAIGN_TAGS) - bit_count(grouping_id()).cast("long")
    rolled_up = (
        channel_credit.withColumns(tags)
        .rollup(*CAMPAIGN_TAGS)
        .agg(level.alias("level"), F.sum("credit").alias("credit"))
    )
    parent_keys = [
        when(col("level") > depth, col(tag))
        for depth, tag in enumerate(CAMPAIGN_TAGS, 1)
    ]
    share = col("credit") / F.sum("credit").over(
        Window.partitionBy("level", *parent_keys)
    )
    return rolled_up.select("level", *CAMPAIGN_TAGS, "credit", share.alias("share"))


def lag_cohorts(paths: DataFrame) -> DataFrame:
    """Compute daily and cumulative credit by conversion date for each source and touch date."""
    cohort_window = Window.partitionBy("source", "date_touch").orderBy("date_conv")
    return (
        path_touches(decode_aligned_paths(paths), _conversion_day(), timed=True)
        .groupBy(
            source_of("channel").alias("source"),
            day_of(col("ts_ms")).alias("date_touch"),
            "date_conv",
        )
        .agg(F.sum("credit").alias("credit"))
        .withColumn("credit_to_date", F.sum("credit").over(cohort_window))
    )


def credit_by_position(paths: DataFrame) -> DataFrame:
    """Aggregate touches and credit by channel and position, with share of the channel's credit."""
    return (
        path_touches(with_channels(paths))
        .groupBy("channel", "position")
        .agg(count("*").alias("touches"), F.sum("credit").alias("credit"))
        .withColumn(
            "share", col("credit") / F.sum("credit").over(Window.partitionBy("channel"))
        )
    )


def credit_trend(paths: DataFrame) -> DataFrame:
    """Compute each channel's daily credit, daily share, and current and previous 7-day totals."""
    date_window = Window.partitionBy("channel").orderBy(unix_date("date_conv"))
    total = F.sum("credit")
    daily_credit = materialize(
        path_shares(decode_aligned_paths(paths), _conversion_day())
        .groupBy("channel", "date_conv")
        .agg(F.sum("share").alias("credit"))
    )
    return with_group_totals(daily_credit, ["date_conv"], day_total=total).select(
        *daily_credit.columns,
        expr("credit / day_total AS day_share"),
        total.over(date_window.rangeBetween(-6, 0)).alias("credit_7d"),
        zeroifnull(total.over(date_window.rangeBetween(-13, -7))).alias("previous_7d"),
    )


def credit_anomalies(
    paths: DataFrame,
    baseline_days: int = 14,
    threshold: float = 3,
    max_run_days: int = 7,
) -> DataFrame:
    """Find days when a source's credit is at least ``threshold`` standard deviations from baseline.

    Days without credit count as 0, so feed outages are detected. A low-volume source may need
    several low days to reach the threshold, so runs of up to ``max_run_days`` low days are also
    tested by their mean, and the most extreme is reported with its length in ``days``. The daily
    standard deviation is floored at both the Poisson standard deviation and one conversion. A
    baseline is valid only if the source had credit on its first day or in the ``baseline_days``
    before that.
    """
    daily_credit = materialize(
        path_shares(decode_aligned_paths(paths), _conversion_day())
        .groupBy(source_of("channel").alias("source"), "date_conv")
        .agg(F.sum("share").alias("earned"))
    )
    # Age is counted back from the last baseline day, so days in the tested run have negative ages.
    run_credit = "IF(age < 0, earned, 0)"
    baseline_credit = f"IF(age >= 0 AND age < {baseline_days}, earned, 0)"
    variance = f"sum(pow({baseline_credit}, 2)) / {baseline_days} - expected * expected"
    abs_z_score = F.round(F.abs("score"), 6)
    alerts = (
        daily_credit.withColumn("days", expr(f"explode(sequence(1, {max_run_days}))"))
        .withColumn("age", expr(f"explode(sequence(-days, {2 * baseline_days - 1}))"))
        .withColumn("date_conv", expr("date_conv + (age + days)"))
        .filter(col("date_conv") <= daily_credit.select(F.max("date_conv")).scalar())
        .groupBy("source", "date_conv", "days")
        .agg(
            expr(f"sum({run_credit}) / days AS credit"),
            expr(f"sum({baseline_credit}) / {baseline_days} AS expected"),
            expr(f"sqrt(greatest({variance}, expected, 1) / days) AS deviation"),
            expr(f"max(age) >= {baseline_days - 1} AS established"),
            expr(f"round(max({run_credit}) - expected, 6) < 0 AS all_low"),
        )
        .withColumn("score", expr("(credit - expected) / deviation"))
        .filter(
            expr("established AND (days = 1 OR all_low)") & (abs_z_score >= threshold)
        )
    )
    alert = struct(
        "credit", "expected", "deviation", "score", expr("bigint(days) AS days")
    )
    top_alert = max_by(alert, struct(abs_z_score, -col("days"))).alias("alert")
    group_keys = ("source", "date_conv")
    return alerts.groupBy(*group_keys).agg(top_alert).select(*group_keys, "alert.*")


def compare_converted_and_open(pooled_paths: DataFrame) -> DataFrame:
    """Compute each channel's credit in converted and open paths, with its success rate and lift."""
    credit = (
        path_shares(with_channels(pooled_paths), "converted")
        .groupBy("channel")
        .agg(
            sum_credit_where("converted").alias("converted_credit"),
            sum_credit_where("NOT converted").alias("open_credit"),
        )
    )
    # Each path's credit sums to 1, so total credit gives the path count without another scan.
    overall_rate = credit.selectExpr(
        "sum(converted_credit) / sum(converted_credit + open_credit)"
    )
    return credit.withColumn(
        "success_rate", expr("converted_credit / (converted_credit + open_credit)")
    ).withColumn("lift", try_divide("success_rate", overall_rate.scalar()))


def nested_credit(paths: DataFrame) -> DataFrame:
    """Compute the Owen value (credit split by source, then by channel) alongside flat credit.

    This reuses the touch credit rule, treating a path's distinct channels as its sources' touches.
    """
    path_channels = (
        with_channels(paths)
        .select(array_distinct("channels").alias("channel"))
        .withColumn("source", transform("channel", source_of))
    )
    owen_values = touch_credits("source").alias("nested")
    return (
        path_channels.select(
            (1 / size("channel")).alias("flat"),
            arrays_zip("channel", "source", owen_values).alias("members"),
        )
        .select("flat", inline_outer("members"))
        .groupBy("channel", "source")
        .agg(F.sum("nested").alias("nested_credit"), F.sum("flat").alias("flat_credit"))
    )


def _conversion_day() -> Column:
    return day_of(last_listed_time()).alias("date_conv")

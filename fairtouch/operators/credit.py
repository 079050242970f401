"""Allocate one unit of attribution credit per journey, from decoded paths or event rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    count,
    explode_outer,
    expr,
    grouping,
    isnotnull,
    lit,
    posexplode_outer,
    rint,
    size,
    when,
)

from fairtouch.functions.credit import touch_credits
from fairtouch.functions.paths import NO_TOUCH_CHANNEL, NO_TOUCH_TIME
from fairtouch.functions.times import UTC, bucket_label, time_bucket
from fairtouch.operators.paths import last_listed_time
from fairtouch.operators.skew import apply_per_group

# Maps each report to its date column, if any.
REPORTS = {"date_touch": "date_touch", "date_conv": "date_conv", "general": None}
REPORT_KEY = ("report", "channels", "bucket")


def path_shares(paths: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per distinct ``channel`` in each path, with an equal ``share`` of 1/k."""
    return (
        paths.select(*columns, array_distinct("channels").alias("channel"))
        .withColumn("share", 1 / size("channel"))
        .withColumn("channel", explode_outer("channel"))
    )


def path_touches(
    paths: DataFrame, *columns: str | Column, timed: bool = False
) -> DataFrame:
    """Explode paths into one row per touch, with 1-based ``position``, ``channel`` and ``credit``.

    If ``timed`` is set, also include ``ts_ms``. The shorter of a path's channel and time arrays is
    padded with nulls.
    """
    arrays = {"channel": col("channels"), "credit": touch_credits("channels")}
    if timed:
        arrays["ts_ms"] = col("times")
    zipped_df = paths.select(
        *columns,
        arrays_zip(*(array.alias(name) for name, array in arrays.items())).alias(
            "_touches"
        ),
    )
    passthrough_cols = zipped_df.columns[:-1]
    # Paths are never empty. posexplode_outer avoids Spark's empty-array check, which would
    # evaluate the expression twice.
    touches = zipped_df.select(
        *passthrough_cols, posexplode_outer("_touches").alias("_index", "_touch")
    )
    return touches.select(
        *passthrough_cols, expr("_index + 1L AS position"), "_touch.*"
    )


def explode_bucketed_touches(
    decoded_paths: DataFrame, grain: str, *columns: str, zone: str = UTC
) -> DataFrame:
    """Explode decoded paths into touches for reporting, bucketing touch and conversion times."""
    date_conv = time_bucket(last_listed_time(), grain, zone).alias("date_conv")
    return path_touches(decoded_paths, *columns, date_conv, timed=True).select(
        *columns,
        "position",
        col("channel").alias("channels"),
        time_bucket(col("ts_ms"), grain, zone).alias("date_touch"),
        "date_conv",
        col("credit").alias("shapley_value"),
    )


def explode_labelled_touches(
    decoded_paths: DataFrame, grain: str, *columns: str, zone: str = UTC
) -> DataFrame:
    """Return :func:`explode_bucketed_touches` with the time buckets formatted as labels.

    Formatting is slow, so reports apply it after aggregation instead.
    """
    return label_dates(
        explode_bucketed_touches(decoded_paths, grain, *columns, zone=zone), grain
    )


def label_dates(df: DataFrame, grain: str) -> DataFrame:
    """Format the time buckets in a report's date columns as labels."""
    date_cols = [
        name for name in df.columns if name in ("date_touch", "date_conv", "bucket")
    ]
    return df.withColumns({name: bucket_label(col(name), grain) for name in date_cols})


def journey_shares(
    events: DataFrame,
    journey_keys: Sequence[str],
    player: str = "channel",
    untouched: Column | None = None,
    read_once: bool = False,
) -> DataFrame:
    """Return one row per journey and distinct ``player`` in its touches, with a ``share`` of 1/k.

    Journeys with no ``is_touch`` rows assign all credit to ``untouched``, which defaults to the
    placeholder channel. Rows are deduplicated per player first, so journey length doesn't matter.
    If a skewed user was split, ``read_once`` materializes the deduplicated rows to avoid a second
    scan of ``events``.
    """

    def count_players(
        df: DataFrame, keys: Sequence[str], with_totals: Callable
    ) -> DataFrame:
        players = df.select(*keys, player).distinct()
        return with_totals(players, keys, _players=count(player))

    touches = events.withColumn(player, _if_touch(player))
    return _share_equally(
        apply_per_group(touches, journey_keys, count_players, read_once),
        player,
        untouched,
    )


def touch_shares(
    events: DataFrame,
    journey_keys: Sequence[str],
    detail_col: str,
    **journey_aggs: Column
) -> DataFrame:
    """Aggregate ``touches`` and ``credit`` by journey, channel and ``detail_col``.

    A journey without touches produces one row, with the placeholder channel and a null detail.
    ``journey_aggs`` are additional journey-level aggregates over the detail values.
    """

    def compute_weights(
        df: DataFrame, keys: Sequence[str], with_totals: Callable
    ) -> DataFrame:
        groups = df.groupBy(*keys, _if_touch("channel"), _if_touch(detail_col))
        groups = groups.agg(count("*").alias("touches"))
        weights = with_totals(groups, [*keys, "channel"], _frequency=F.sum("touches"))
        weights = weights.withColumn("_part", expr("touches / _frequency")).drop(
            "_frequency"
        )
        # Weights sum to one within each channel, so their total is the distinct channel count.
        channel_count = expr("sum(IF(channel IS NULL, 0, _part))")
        return with_totals(weights, keys, _players=channel_count, **journey_aggs)

    weighted_df = apply_per_group(events, journey_keys, compute_weights)
    shares = _share_equally(
        weighted_df.withColumn("_players", rint("_players")), "channel", None
    )
    return shares.withColumn("credit", expr("share * _part")).drop("share", "_part")


def bucket_journey_touches(
    events: DataFrame, journey_keys: Sequence[str], grain: str, zone: str = UTC
) -> DataFrame:
    """Compute the same credit as :func:`explode_bucketed_touches` without building paths."""

    def to_time_bucket(ts_col: str) -> Column:
        return time_bucket(coalesce(ts_col, lit(NO_TOUCH_TIME)), grain, zone)

    return touch_shares(events, journey_keys, "ts_ms", last_ms=F.max("ts_ms")).select(
        col("channel").alias("channels"),
        to_time_bucket("ts_ms").alias("date_touch"),
        to_time_bucket("last_ms").alias("date_conv"),
        col("credit").alias("shapley_value"),
    )


def credit_report(touches: DataFrame, report: str, grain: str) -> DataFrame:
    """Build one of the three reports from touches bucketed at ``grain``."""
    keys = filter(None, ("channels", REPORTS[report]))
    totals = touches.groupBy(*keys).agg(F.sum("shapley_value").alias("shapley_value"))
    return label_dates(totals, grain)


def credit_reports(touches: DataFrame, grain: str) -> DataFrame:
    """Build all three reports with one scan and one shuffle, keyed by :data:`REPORT_KEY`."""
    grouping_sets = [
        ["channels", "date_touch"],
        ["channels", "date_conv"],
        ["channels"],
    ]
    report = (
        when(grouping("date_touch") == 0, "date_touch")
        .when(grouping("date_conv") == 0, "date_conv")
        .otherwise("general")
    )
    totals = touches.groupingSets(
        grouping_sets, "channels", "date_touch", "date_conv"
    ).agg(report.alias("report"), F.sum("shapley_value").alias("shapley_value"))
    bucket = coalesce("date_touch", "date_conv").alias("bucket")
    return label_dates(
        totals.select("report", "channels", bucket, "shapley_value"), grain
    )


def sum_credit_where(condition: str | Column) -> Column:
    """Sum ``share`` over the rows matching ``condition``, returning 0 if none match."""
    condition = expr(condition) if isinstance(condition, str) else condition
    return F.sum(when(condition, col("share")).otherwise(0.0))


def _if_touch(column: str) -> Column:
    return when(col("is_touch"), col(column)).alias(column)


def _share_equally(df: DataFrame, player: str, untouched: Column | None) -> DataFrame:
    """Compute equal shares from each journey's ``_players`` count. A null player is a non-touch."""
    untouched = lit(NO_TOUCH_CHANNEL) if untouched is None else untouched
    return (
        df.filter(isnotnull(player) | expr("_players = 0"))
        .withColumn(player, coalesce(player, untouched))
        .withColumn("share", expr("1D / greatest(_players, 1)"))
        .drop("_players")
    )

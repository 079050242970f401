"""Game-theoretic attribution reports: channel interactions, coalition worth and Shapley values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    array_position,
    bit_count,
    bit_get,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    factorial,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from fairtouch.functions.arrays import sorted_distinct
from fairtouch.functions.paths import PATH_SEPARATOR
from fairtouch.operators.paths import (
    count_paths_per_source,
    aggregate_source_sets,
    with_channels,
)
from fairtouch.operators.skew import Lookup
from fairtouch.runtime import materialize, materialize_with_metrics, get_parallelism

OTHER_SOURCES = "(other)"

_MAX_TOP_SOURCES = 14
_TILE_WIDTH = 64


def pair_interaction(paths: DataFrame) -> DataFrame:
    """Compute the path count, interaction index and lift for each co-occurring channel pair.

    Paths are first grouped by channel set, and each channel is joined to its total path count.
    Pairs are generated last and aggregated map-side, so only aggregated pairs are shuffled.
    """
    channel_sets = with_channels(paths).groupBy(
        sorted_distinct("channels").alias("members")
    )
    channel_sets = channel_sets.agg(count("*").alias("paths")).withColumn(
        "set", monotonically_increasing_id()
    )
    channel_sets, metrics = materialize_with_metrics(
        channel_sets, paths=zeroifnull(F.sum("paths"))
    )
    members = channel_sets.select("set", "paths", explode("members").alias("channel"))
    path_count_lookup = Lookup(
        members.groupBy("channel").agg(F.sum("paths").alias("holders"))
    )
    multi_channel_sets = materialize(
        path_count_lookup.join(members, ["channel"])
        .groupBy("set", "paths")
        .agg(sort_array(collect_list(struct("channel", "holders"))).alias("members"))
        .filter("size(members) > 1")
        .selectExpr("members", "paths", "paths / (size(members) - 1) AS interaction")
    )
    return (
        _build_pair_tiles(multi_channel_sets)
        .select("*", inline("rows").alias("channel_a", "holders_a"))
        .select("*", inline("columns").alias("channel_b", "holders_b"))
        .filter("channel_a < channel_b")
        .groupBy("channel_a", "channel_b")
        .agg(
            F.sum("paths").alias("paths"),
            F.sum("interaction").alias("interaction"),
            (expr("sum(paths / holders_a / holders_b)") * metrics["paths"]).alias(
                "lift"
            ),
        )
    )


def coalition_worth(paths: DataFrame, top_n: int = 10) -> DataFrame:
    """For each coalition of top sources, count paths whose sources equal it or are a subset of it."""
    players, game = _build_coalition_game(
        paths.withColumn("converted", lit(True)), top_n
    )
    members = F.filter(players, lambda _, index: _is_member(index))
    return game.select(
        array_join(members, PATH_SEPARATOR).alias("coalition"),
        bit_count("coalition").cast("long").alias("players"),
        "exact_paths",
        col("paths").alias("worth"),
    )


def conversion_rate_shapley(paths: DataFrame, top_n: int = 10) -> DataFrame:
    """Compute exact Shapley values for the top sources.

    A coalition's worth is the conversion rate of the paths whose sources are a subset of it.
    """
    players, game = _build_coalition_game(paths, top_n)
    coalition_player_pairs = game.select(
        "*", posexplode(players).alias("index", "player")
    )
    is_member = _is_member(col("index"))
    # In marginal contributions, a coalition's worth is added for members and subtracted for others.
    num_predecessors = bit_count("coalition") - is_member.cast("int")
    num_players = size(players)
    weight = (
        factorial(num_predecessors)
        * factorial(num_players - num_predecessors - 1)
        / factorial(num_players)
    )
    contribution = when(is_member, weight).otherwise(-weight) * try_divide(
        "conversions", "paths"
    )
    return coalition_player_pairs.groupBy("player").agg(
        F.sum(when(is_member, col("exact_paths"))).alias("paths"),
        F.sum(contribution).alias("shapley_value"),
    )


def _build_pair_tiles(channel_sets: DataFrame) -> DataFrame:
    """Tile the upper triangle of each set's pair matrix and repartition the tiles of large sets."""
    is_large = size("members") > _TILE_WIDTH
    small_set_tiles = channel_sets.filter(~is_large).withColumns(
        dict.fromkeys(("rows", "columns"), col("members"))
    )
    large_set_tiles = (
        channel_sets.filter(is_large)
        .withColumn("top", expr(f"explode(sequence(1, size(members), {_TILE_WIDTH}))"))
        .withColumn(
            "left", expr(f"explode(sequence(top, size(members), {_TILE_WIDTH}))")
        )
        .withColumn("rows", F.slice("members", col("top"), _TILE_WIDTH))
        .withColumn("columns", F.slice("members", col("left"), _TILE_WIDTH))
        .drop("members", "top", "left")
        .repartition(get_parallelism(channel_sets.sparkSession), "rows", "columns")
    )
    return small_set_tiles.drop("members").unionByName(large_set_tiles)


def _build_coalition_game(paths: DataFrame, top_n: int) -> tuple[Column, DataFrame]:
    """Return the sorted players and the path and conversion counts per ``coalition`` bitmask."""
    if not 0 < top_n <= _MAX_TOP_SOURCES:
        raise ValueError(
            f"all coalitions are listed, so leaders must be 1 to {_MAX_TOP_SOURCES}"
        )
    source_sets = materialize(aggregate_source_sets(paths))
    ranked_sources = (
        count_paths_per_source(source_sets)
        .orderBy(desc("paths"), "source")
        .head(top_n + 1)
    )
    player_names = {row.source for row in ranked_sources[:top_n]}
    if len(ranked_sources) > top_n:
        player_names.add(OTHER_SOURCES)
    players = lit(sorted(player_names)).cast("array<string>")

    def set_player_bit(mask: Column, source: Column) -> Column:
        player = when(array_contains(players, source), source).otherwise(OTHER_SOURCES)
        return mask.bitwiseOR(F.pow(2, array_position(players, player) - 1).cast("int"))

    observed_coalitions = source_sets.groupBy(
        aggregate("sources", lit(0), set_player_bit).alias("mask")
    ).agg(F.sum("paths").alias("paths"), F.sum("conversions").alias("conversions"))
    supersets = expr(
        f"aggregate(sequence(0, {len(player_names) - 1}), array(mask), (found, bit) -> "
        "array_union(found, transform(found, subset -> subset | shiftleft(1, bit))))"
    )
    all_coalitions = paths.sparkSession.range(
        1, 2 ** len(player_names), numPartitions=1
    )
    game = (
        observed_coalitions.withColumn("coalition", explode(supersets))
        .unionByName(all_coalitions.toDF("coalition"), allowMissingColumns=True)
        .groupBy("coalition")
        .agg(
            expr("sum(IF(mask = coalition, paths, 0)) AS exact_paths"),
            expr("zeroifnull(sum(paths)) AS paths"),
            F.sum("conversions").alias("conversions"),
        )
    )
    return players, game


def _is_member(index: Column) -> Column:
    return bit_get("coalition", index) == 1

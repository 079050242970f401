"""Mix sources to target weights using only DataFrame operations.

Each source gets a target size, which is first filled with as many complete epochs as fit. The
remainder is a weighted sample without replacement (Efraimidis and Spirakis, 2006): each document's
sort key is an exponential variate divided by its quality, and a source's documents are selected in
key order until their cumulative size reaches the remaining target. Documents that are too long are
skipped so that later, shorter ones can fill the gap.

Per-source state is held in DataFrames, so both high source cardinality and heavy skew are supported.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    monotonically_increasing_id,
    nanvl,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fairtouch.llm.frames import (
    unique_column_name,
    lookup_join,
    with_exclusive_prefix_sums,
)
from fairtouch.runtime import materialize, materialize_with_metrics

_MIN_QUALITY = 1e-9
# Fraction of a document that must fit in the remaining target, per pass over unsampled documents.
_FILL_PASS_FRACTIONS = (1, 1, 0.5)
_SYMBOL_RUNS = r"[!#$%&*+<=>@\\^_`{|}~]+"
_BYTES_PER_SYMBOL_AT_HALF_WEIGHT = 100


def prose_weight(text: Column) -> Column:
    """Return a cheap quality weight: 1 for plain prose, approaching 0 as symbol density rises."""
    symbol_density = try_divide(
        regexp_count(text, lit(_SYMBOL_RUNS)), octet_length(text)
    )
    return 1 / (1 + _BYTES_PER_SYMBOL_AT_HALF_WEIGHT * zeroifnull(symbol_density))


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in sorted order, nulls last."""
    sources = (
        docs.select("source").distinct().withColumn("absent", col("source").isNull())
    )
    ranked = with_exclusive_prefix_sums(sources, [], ["absent", "source"], rank=lit(1))
    weight = get(lit(list(map(float, cycle))), (col("rank") % len(cycle)).cast("int"))
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    quality: Column,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row of ``docs`` (``doc_id``, ``source``) appears in the mix.

    The budget, ``budget_share`` of the total size, is allocated to sources by their ``weight`` in
    ``weights``. Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed by weight. Adds ``size``, ``source_size``, ``target`` and ``copies``. Each source's
    sampled size is within half a document of its target, and the same ``seed`` selects the same
    documents regardless of partitioning.

    Null is treated as a regular source. Sources without a positive weight are not sampled. Null or
    negative sizes count as 0, and rows without a positive quality are sampled last. Rows with
    duplicate or null ids are counted and sampled independently.
    """
    size = greatest(size.cast("long"), lit(0))
    quality = greatest(nanvl(quality, lit(0)), lit(_MIN_QUALITY))
    # Use a separate projection so each text is read once, however often its size and key are used.
    temp_cols = [
        unique_column_name(docs, name) for name in ("measures", "copy", "plan")
    ]
    metrics, copy_index, plan = map(col, temp_cols)
    scored = docs.withColumn(
        temp_cols[0], struct(size.alias("size"), quality.alias("quality"))
    )
    scored = _number_duplicate_ids(scored, temp_cols[1])
    sample_key = (_exponential_draw(copy_index, seed) / metrics["quality"]).alias(
        "draw"
    )
    scored = scored.withColumn(
        temp_cols[0], struct(sample_key, metrics["size"].alias("size"))
    )

    source_key = struct("source")
    candidates = materialize(
        scored.select(source_key.alias("source"), f"{temp_cols[0]}.*")
    )
    weights = weights.groupBy(source_key.alias("source")).agg(
        F.max("weight").alias("weight")
    )
    plans = materialize(
        _compute_source_targets(candidates, weights, budget_share, max_epochs)
    )
    for fit_fraction in _FILL_PASS_FRACTIONS:
        plans = materialize(_run_fill_pass(candidates, plans, fit_fraction))
    plans = plans.select("source", struct("source_size", "target", "epochs", "passes"))

    output_cols = {
        "size": metrics["size"],
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": plan["epochs"]
        + _is_sampled(plan["passes"], metrics["draw"], metrics["size"]).cast("int"),
    }
    return (
        lookup_join(scored, source_key, plans, temp_cols[2])
        .withColumns(output_cols)
        .drop(*temp_cols)
    )


def repeat_rows(df: DataFrame, copies: Column) -> DataFrame:
    """Repeat each row ``copies`` times."""
    temp_col = unique_column_name(df, "copy")
    return df.withColumn(temp_col, explode(array_repeat(lit(0), copies))).drop(temp_col)


def _number_duplicate_ids(docs: DataFrame, output_col: str) -> DataFrame:
    """Number the rows with duplicate or null ids within each source. All other rows get null.

    Rows are ordered by content hash, so only identical rows can swap numbers between runs.
    """
    key = struct("source", "doc_id").alias("key")
    duplicate_keys, metrics = materialize_with_metrics(
        docs.groupBy("source", "doc_id")
        .count()
        .filter("count > 1 OR doc_id IS NULL")
        .select(key, "count"),
        ids=count("*"),
    )
    if not metrics["ids"]:
        return docs.withColumn(output_col, lit(None).cast("long"))
    flagged = lookup_join(docs, key, duplicate_keys, output_col)
    duplicates = flagged.filter(col(output_col).isNotNull()).select(
        key, struct("*").alias("row")
    )
    # The "place" tiebreaker lets a large group of identical rows be split across tasks.
    sort_cols = {
        "digest": xxhash64(col("row").cast("string")),
        "place": monotonically_increasing_id(),
    }
    numbered = with_exclusive_prefix_sums(
        materialize(duplicates.withColumns(sort_cols)),
        ["key"],
        [*sort_cols],
        copy=lit(1),
    )
    numbered = numbered.select(
        col("row").withField(output_col, col("copy")).alias("row")
    )
    return flagged.filter(col(output_col).isNull()).union(numbered.select("row.*"))


def _exponential_draw(copy_index: Column, seed: int) -> Column:
    """Return a standard exponential variate determined only by the row, copy index and seed."""
    copy_key = when(copy_index.isNotNull(), struct(lit("copy"), "source", copy_index))
    row_hash = xxhash64(lit(seed), "doc_id", copy_key)
    return -log((shiftrightunsigned(row_hash, 12) + 0.5) / 2**52)


def _is_sampled(passes: Column, sample_key: Column, size: Column) -> Column:
    """Return whether a document is within the key and size limits of any of its source's passes."""
    is_selected = lit(False)
    for pass_index in range(len(_FILL_PASS_FRACTIONS)):
        limits = get(passes, pass_index)
        is_selected |= (
            limits.isNotNull()
            & (sample_key <= limits["draw"])
            & (size <= limits["size"])
        )
    return is_selected


def _run_fill_pass(
    candidates: DataFrame, plans: DataFrame, fit_fraction: float
) -> DataFrame:
    """Reduce each source's ``gap`` by selecting its next unsampled documents.

    A document is selected only if at least ``fit_fraction`` of its size fits in the gap.
    """
    gap, size = col("plan.gap"), col("size")
    progress = plans.select("source", struct("gap", "passes"))
    joined = lookup_join(candidates, col("source"), progress, "plan")
    is_eligible = ~_is_sampled(col("plan.passes"), col("draw"), size) & (
        fit_fraction * size <= gap
    )
    eligible = joined.filter(is_eligible & (gap > 0)).select(*candidates.columns, gap)
    limits = struct(F.max("draw").alias("draw"), F.max("size").alias("size"))
    pass_stats = (
        with_exclusive_prefix_sums(eligible, ["source"], ["draw", "size"], before=size)
        .filter(col("before") + fit_fraction * size <= col("gap"))
        .groupBy("source")
        .agg(limits.alias("limits"), F.sum("size").alias("taken"))
    )
    passes = concat("passes", array("limits"))
    updated_cols = {"gap": col("gap") - zeroifnull("taken"), "passes": passes}
    return (
        plans.join(pass_stats, "source", "left")
        .withColumns(updated_cols)
        .drop("limits", "taken")
    )


def _compute_source_targets(
    candidates: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, target, complete epochs and remaining ``gap``.

    Targets are allocated by water-filling: each is the minimum of the source's cap and its weight
    times a common scale factor. Sources reach their caps in order of cap / weight. Treating any
    prefix of that order as capped gives a lower bound on the scale factor, so the true value is
    the maximum over all prefixes.
    """
    weight = greatest(nanvl(col("weight").cast("double"), lit(0)), lit(0))
    sources, totals = materialize_with_metrics(
        candidates.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "source", "left")
        .withColumns({"weight": weight, "cap": max_epochs * col("source_size")}),
        size=zeroifnull(F.sum("source_size")),
        weight=zeroifnull(F.sum("weight")),
    )
    weighted = sources.filter("weight > 0").withColumn("full_at", expr("cap / weight"))
    prefix_sums = with_exclusive_prefix_sums(
        weighted, [], ["full_at", "source"], caps=col("cap"), weights=col("weight")
    )
    scale_bounds = try_divide(
        budget_share * totals["size"] - col("caps"), totals["weight"] - col("weights")
    )
    scale = prefix_sums.agg(zeroifnull(F.max(scale_bounds))).first()[0]

    target = least(col("cap").cast("double"), scale * col("weight"))
    epochs = zeroifnull(floor(try_divide(target, "source_size"))).cast("int")
    plan_cols = {
        "target": target,
        "epochs": epochs,
        "gap": target - epochs * col("source_size"),
        "passes": array().cast("array<struct<draw: double, size: long>>"),
    }
    return sources.withColumns(plan_cols).drop("weight", "cap")

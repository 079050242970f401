"""Skew-tolerant running sums, minima and maxima over each key's ordered rows.

A plain window sends all rows of a key to one task. Here a hot key is split into ordered slices,
each its own window partition, and one summary row per slice propagates aggregates between them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    least,
    lit,
    struct,
    when,
)

from fairtouch.operators.skew import CROSSES_SLICES, SLICE, Slicing

Aggregate = Callable[[Column], Column]

_IS_DUPLICATE = "_copy"


@dataclass(frozen=True)
class RunningAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` of a value, over the window frame named by ``span``."""

    aggregate: Aggregate
    value: Column
    span: str

    def combine(self, within_slice: Column, cross_slice: Column) -> Column:
        """Merge the within-slice and cross-slice results; null means that part had no values."""
        if self.span == "overall":
            return coalesce(cross_slice, within_slice)
        if self.aggregate is F.sum:
            return coalesce(within_slice + cross_slice, within_slice, cross_slice)
        return {F.min: least, F.max: greatest}[self.aggregate](
            within_slice, cross_slice
        )


def before(aggregate: Aggregate, value: Column) -> RunningAggregate:
    """Aggregate over the key's preceding rows."""
    return RunningAggregate(aggregate, value, "before")


def onward(aggregate: Aggregate, value: Column) -> RunningAggregate:
    """Aggregate over the current row and the key's following rows."""
    return RunningAggregate(aggregate, value, "onward")


def after(aggregate: Aggregate, value: Column) -> RunningAggregate:
    """Aggregate over the key's following rows."""
    return RunningAggregate(aggregate, value, "after")


def overall(aggregate: Aggregate, value: Column) -> RunningAggregate:
    """Aggregate over all rows of the key."""
    return RunningAggregate(aggregate, value, "overall")


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    /,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Deduplicate and add one column per aggregate, in a single shuffle of ``rows``.

    Rows are deduplicated on the ``keys`` and ``order`` columns, which must not be null. An
    aggregate over no values is null. ``rows`` is scanned several times for its key and order
    columns, so it should be a table or a filter on one.
    """
    return with_sliced_running_aggregates(rows, keys, order, **aggregates).drop(
        SLICE, CROSSES_SLICES
    )


def with_sliced_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    is_group_end: Column | None = None,
    /,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Like :func:`with_running_aggregates`, but keep the slice number if any key is hot.

    If a key's rows form groups that each end with a row matching ``is_group_end``, rows between
    two group ends in the same slice are flagged as not crossing a slice boundary.
    """
    slicing = Slicing.measure(rows, keys, order)
    if slicing.cuts is None:
        return _deduplicate_and_aggregate(
            slicing.shuffle(rows, keys), keys, order, aggregates
        )

    partition_cols = [*keys, SLICE]
    input_df = rows.distinct() if slicing.heavy_copies else rows
    aggregated_df = _deduplicate_and_aggregate(
        slicing.shuffle(slicing.split(input_df), partition_cols),
        partition_cols,
        order,
        aggregates,
    )
    if not aggregates:
        return aggregated_df
    sort_key = struct(*order)
    group_end = when(lit(False) if is_group_end is None else is_group_end, sort_key)
    group_end_aggs = {
        "first_end": RunningAggregate(F.min, group_end, "own"),
        "last_end": RunningAggregate(F.max, group_end, "own"),
    }
    # Safe to broadcast: one row per hot-key slice, and the number of slices is bounded.
    cross_slice_df = _aggregate_other_slices(
        rows, slicing, aggregates | group_end_aggs
    ).withColumn("_hot", lit(True))
    is_within_slice = (sort_key > col("_first_end")) & (sort_key <= col("_last_end"))
    return aggregated_df.join(broadcast(cross_slice_df), partition_cols, "left").select(
        *rows.columns,
        SLICE,
        coalesce(~is_within_slice, "_hot", lit(False)).alias(CROSSES_SLICES),
        *(
            agg.combine(col(name), col(f"_{name}")).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def _deduplicate_and_aggregate(
    rows: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    # Spark recomputes an unbounded-following frame for every row, so aggregates over following
    # rows use an expanding frame on a descending sort instead.
    asc_window = Window.partitionBy(*partition_cols).orderBy(*order)
    desc_window = Window.partitionBy(*partition_cols).orderBy(*map(desc, order))
    has_lookahead = any(agg.span in ("onward", "after") for agg in aggregates.values())
    main_window = desc_window if has_lookahead else asc_window

    is_duplicate = reduce(
        and_, (lag(name).over(main_window).eqNullSafe(col(name)) for name in order)
    )
    agg_cols = {
        name: agg.aggregate(agg.value).over(
            _window_frame(agg.span, asc_window, desc_window, main_window)
        )
        for name, agg in aggregates.items()
    }
    needs_two_sorts = has_lookahead and any(
        agg.span == "before" for agg in aggregates.values()
    )
    if _has_sum_aggregate(aggregates) or needs_two_sorts:
        deduplicated_df = (
            rows.withColumn(_IS_DUPLICATE, is_duplicate)
            .filter(~col(_IS_DUPLICATE))
            .drop(_IS_DUPLICATE)
        )
        return deduplicated_df.withColumns(agg_cols)
    # Duplicates sort after the retained row and don't affect min or max, so one pass is enough.
    return (
        rows.withColumns(agg_cols | {_IS_DUPLICATE: is_duplicate})
        .filter(~col(_IS_DUPLICATE))
        .drop(_IS_DUPLICATE)
    )


def _aggregate_other_slices(
    rows: DataFrame, slicing: Slicing, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    """Compute the cross-slice contribution to each aggregate for every slice of a hot key."""
    partition_cols = [*slicing.keys, SLICE]
    non_null_df = rows.filter(
        reduce(or_, (agg.value.isNotNull() for agg in aggregates.values()))
    )
    values_df = slicing.split(non_null_df, hot_only=True).select(
        *partition_cols,
        *slicing.order,
        *(agg.value.alias(f"_{name}") for name, agg in aggregates.items()),
    )
    if _has_sum_aggregate(aggregates):
        values_df = values_df.distinct()
    # Include slices with no values, since they still need the other slices' aggregates.
    summaries_df = (
        values_df.unionByName(slicing.hot_slices(), allowMissingColumns=True)
        .groupBy(*partition_cols)
        .agg(
            *(
                agg.aggregate(col(f"_{name}")).alias(name)
                for name, agg in aggregates.items()
            )
        )
    )

    asc_window = Window.partitionBy(*slicing.keys).orderBy(SLICE)
    desc_window = Window.partitionBy(*slicing.keys).orderBy(desc(SLICE))
    cross_slice_cols = []
    for name, agg in aggregates.items():
        span = "after" if agg.span == "onward" else agg.span
        frame = _window_frame(span, asc_window, desc_window, asc_window)
        cross_slice_cols.append(agg.aggregate(col(name)).over(frame).alias(f"_{name}"))
    return summaries_df.select(*partition_cols, *cross_slice_cols)


def _has_sum_aggregate(aggregates: dict[str, RunningAggregate]) -> bool:
    return any(agg.aggregate is F.sum for agg in aggregates.values())


def _window_frame(
    span: str, asc_window: WindowSpec, desc_window: WindowSpec, main_window: WindowSpec
) -> WindowSpec:
    if span == "own":
        return main_window.rowsBetween(Window.currentRow, Window.currentRow)
    window, frame_end = {
        "before": (asc_window, -1),
        "onward": (desc_window, Window.currentRow),
        "after": (desc_window, -1),
        "overall": (main_window, Window.unboundedFollowing),
    }[span]
    return window.rowsBetween(Window.unboundedPreceding, frame_end)

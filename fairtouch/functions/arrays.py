"""Array expressions that stay linear in the length of the array."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``.

    An expression that is used inside the lambda of an array function is otherwise evaluated again
    for every element, even if it was given a column of its own.
    """
    return transform(array(value), body)[0]


def deduplicate_consecutive(items: Column) -> Column:
    """Keep one item of each run of equal neighbours."""
    return bind(
        items, lambda own: F.filter(own, lambda x, i: ~x.eqNullSafe(get(own, i - 1)))
    )


def items_after(items: Column, position: Column) -> Column:
    """The items behind a position that counts from 1."""
    return F.slice(items, position.cast("int") + 1, size(items))


def sorted_distinct(items: str | Column) -> Column:
    """The distinct items in ascending order, so that equal sets compare equal."""
    return sort_array(array_distinct(items))


def item_counts(items: str | Column) -> Column:
    """One ``(item, count)`` struct per distinct item of a non-empty array, in ascending order."""

    def count_runs(ordered: Column) -> Column:
        borders = F.filter(
            sequence(lit(0), size(ordered)),
            lambda i: ~get(ordered, i).eqNullSafe(get(ordered, i - 1)),
        )
        return bind(
            borders,
            lambda at: transform(
                F.slice(at, 2, size(at)),
                lambda end, run: struct(
                    ordered[at[run]].alias("item"), (end - at[run]).alias("count")
                ),
            ),
        )

    return bind(sort_array(items), count_runs)

"""Handle data skew from keys too large for one task, such as a default user id or a bot.

A small sample identifies hot keys and the boundaries that split each into slices of similar size.
Other keys are not split, so sampling is the only overhead for evenly distributed data. The sample
is also used to estimate how many tasks are needed to keep each one small.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType, StringType, StructField

from fairtouch import settings
from fairtouch.runtime import (
    create_local_df,
    materialize,
    materialize_with_metrics,
    get_parallelism,
)

SLICE = "_slice"
# Whether a row's group, such as its journey, may span multiple slices.
CROSSES_SLICES = "_crosses"

_SLICE_BOUNDARIES = "_cuts"
_GROUP = "_group"
_KEY_HASH = "_key_hash"
_SALT = "_salt"
# Slices are hash-partitioned, so many are needed per task to balance the load.
_SLICES_PER_TASK = 32
_HOT_KEY_THRESHOLD_SLICES = 4
_SAMPLES_PER_SLICE = 12
# Caps the broadcast boundaries and, times _SAMPLES_PER_SLICE, the collected sample, for any input.
_MAX_SLICES = 16_384


@dataclass(frozen=True)
class Slicing:
    """Range boundaries on the ``order`` columns that split each hot key's rows into slices."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    # Number of shuffle partitions, or None if one per core is enough.
    tasks: int | None = None
    cuts: DataFrame | None = None
    most_cuts: int = 0
    # Whether duplicates of a single row are enough to make a key hot. No boundary can split them.
    heavy_copies: bool = False

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Slicing":
        """Sample ``rows`` to find hot keys. The key and order columns must not be null.

        Slice boundaries are computed once, so a retried task assigns every row to the same slice.
        They affect only how work is distributed, never the result.
        """
        spark = rows.sparkSession
        keys = tuple(keys)
        order = tuple(order)
        min_slice_rows = settings.MIN_SLICE_ROWS.get(spark)
        stride = min(_SAMPLES_PER_SLICE, min_slice_rows)
        # In one scan, materialize a sample dense enough for the smallest slices. Its row count
        # determines how much to downsample before collecting to the driver.
        sample_df = rows.select(*keys, *order).sample(stride / min_slice_rows, seed=0)
        sample_df, metrics = materialize_with_metrics(sample_df, rows=count("*"))
        num_tasks = _estimate_task_count(
            spark, metrics["rows"] * min_slice_rows / stride
        )
        hot_threshold = _HOT_KEY_THRESHOLD_SLICES * stride
        if metrics["rows"] < hot_threshold:
            return cls(keys, order, num_tasks)

        num_slices = min(
            _SLICES_PER_TASK * max(get_parallelism(spark), num_tasks or 0), _MAX_SLICES
        )
        samples_by_key = defaultdict(list)
        for row in sample_df.sample(
            min(stride * num_slices / metrics["rows"], 1.0), seed=1
        ).collect():
            samples_by_key[row[: len(keys)]].append(row[len(keys) :])
        hot_key_samples = {
            key: sorted(samples)
            for key, samples in samples_by_key.items()
            if len(samples) >= hot_threshold
        }
        if not hot_key_samples:
            return cls(keys, order, num_tasks)

        boundaries = [
            (*key, samples[stride::stride]) for key, samples in hot_key_samples.items()
        ]
        schema = rows.select(
            *keys, array(struct(*order)).alias(_SLICE_BOUNDARIES)
        ).schema
        return cls(
            keys,
            order,
            num_tasks,
            cuts=create_local_df(spark, boundaries, schema),
            most_cuts=max(len(row[-1]) for row in boundaries),
            heavy_copies=any(
                max(Counter(samples).values()) >= hot_threshold
                for samples in hot_key_samples.values()
            ),
        )

    def split(self, rows: DataFrame, hot_only: bool = False) -> DataFrame:
        """Assign each row a slice number, which is 0 for keys that aren't hot."""
        rows = rows.join(
            broadcast(self.cuts), list(self.keys), "inner" if hot_only else "left"
        )
        rows = rows.withColumn(SLICE, lit(0))
        order_sql = ", ".join(f"`{name}`" for name in self.order)
        # Binary search for the number of boundaries at or before the row.
        for power in reversed(range(self.most_cuts.bit_length())):
            reached_boundary = f"get({_SLICE_BOUNDARIES}, {SLICE} + {2**power - 1}) <= struct({order_sql})"
            rows = rows.withColumn(
                SLICE, expr(f"{SLICE} + IF({reached_boundary}, {2**power}, 0)")
            )
        return rows.drop(_SLICE_BOUNDARIES)

    def shuffle(self, rows: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        """Repartition by ``partition_cols``, keeping partition size bounded as the input grows.

        Spark sizes partitions by compressed bytes, a poor estimate of the memory needed to sort
        and aggregate the rows, and never exceeds ``spark.sql.shuffle.partitions``.
        """
        return (
            rows.repartition(self.tasks, *partition_cols)
            if self.tasks
            else rows.repartition(*partition_cols)
        )

    def hot_slices(self) -> DataFrame:
        """Return one row per hot-key slice, with its key columns and slice number."""
        slice_numbers = explode(sequence(lit(0), size(_SLICE_BOUNDARIES)))
        return self.cuts.select(*self.keys, slice_numbers.alias(SLICE))


class Lookup:
    """A lookup table with few rows per key, materialized and sized for joins with skewed data."""

    def __init__(self, table: DataFrame, **metrics: Column):
        size_bytes = expr(
            f"zeroifnull(sum(16L + {' + '.join(map(_column_size_sql, table.schema))}))"
        )
        self.table, self.metrics = materialize_with_metrics(
            table, rows=count("*"), size=size_bytes, **metrics
        )
        self.row_count = self.metrics["rows"]
        self.is_small = self.metrics["size"] <= settings.BROADCAST_BYTES.get(
            table.sparkSession
        )

    def join(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        rescanned: bool = False,
    ) -> DataFrame:
        """Join ``rows`` to the table; ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.

        A small table is broadcast. A large one uses a shuffle join that salts the hot keys of
        ``rows``; if the result will be ``rescanned``, it is materialized to shuffle only once.
        """
        if self.is_small:
            return rows.join(broadcast(self.table), list(on), how)
        joined_df = self._salted_join(rows, on, how)
        return materialize(joined_df) if rescanned else joined_df

    def _salted_join(self, rows: DataFrame, on: Sequence[str], how: str) -> DataFrame:
        salted_df = _with_salt(rows, on)
        slicing = Slicing.measure(salted_df, [_KEY_HASH], [_SALT])
        sides, join_keys = (rows, self.table), list(on)
        if slicing.cuts is not None:
            replicated_df = (
                self.table.withColumn(_KEY_HASH, xxhash64(*on))
                .join(broadcast(slicing.hot_slices()), _KEY_HASH, "left")
                .fillna({SLICE: 0})
            )
            sides, join_keys = (slicing.split(salted_df), replicated_df), [
                *on,
                _KEY_HASH,
                SLICE,
            ]
        # Choose the partition count for the larger side, which may be the lookup table.
        num_tasks = max(
            slicing.tasks or 0,
            _estimate_task_count(rows.sparkSession, self.row_count) or 0,
        )
        left, right = (
            side.repartition(num_tasks, *join_keys) if num_tasks else side
            for side in sides
        )
        joined_df = left.join(right, join_keys, how)
        return (
            joined_df
            if slicing.cuts is None
            else joined_df.drop(_KEY_HASH, _SALT, SLICE)
        )


def repartition_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition into small partitions so grouping by ``keys`` and slice needs no extra shuffle.

    Keys may be null. A hot key's rows span several slices and are flagged with ``CROSSES_SLICES``.
    """
    salted_df = _with_salt(rows, keys)
    slicing = Slicing.measure(salted_df, [_KEY_HASH], [_SALT])
    if slicing.cuts is None:
        return slicing.shuffle(rows, keys).withColumns(
            {SLICE: lit(0), CROSSES_SLICES: lit(False)}
        )
    hot_keys_df = broadcast(
        slicing.cuts.select(_KEY_HASH, lit(True).alias(CROSSES_SLICES))
    )
    sliced_df = slicing.split(salted_df).join(hot_keys_df, _KEY_HASH, "left")
    flagged_df = sliced_df.select(
        *rows.columns, SLICE, isnotnull(CROSSES_SLICES).alias(CROSSES_SLICES)
    )
    return slicing.shuffle(flagged_df, [*keys, SLICE])


def is_sliced(rows: DataFrame) -> bool:
    """Return whether ``rows`` has the slice column added by upstream hot-key splitting."""
    return SLICE in rows.columns


def with_window_totals(
    rows: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Add group aggregates to each row using a window. Every group must fit in one task."""
    window = Window.partitionBy(*keys)
    return rows.withColumns(
        {name: total.over(window) for name, total in totals.items()}
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Add group aggregates to each row using a salted join. Groups may be of any size.

    ``rows`` is read twice, so it should be materialized or come directly from an aggregation.
    """
    # Exclude doubles from the salt: floating-point sums may differ between the two reads.
    deterministic_cols = [name for name, dtype in rows.dtypes if dtype != "double"]
    salt = pmod(
        xxhash64(*deterministic_cols),
        _HOT_KEY_THRESHOLD_SLICES * get_parallelism(rows.sparkSession),
    )
    salted_df = rows.withColumns({_GROUP: struct(*keys), _SALT: salt})
    aggregates = [total.alias(name) for name, total in totals.items()]
    totals_df = salted_df.groupBy(_GROUP).agg(
        collect_set(_SALT).alias(_SALT), *aggregates
    )
    joined_df = salted_df.join(
        totals_df.withColumn(_SALT, explode(_SALT)), [_GROUP, _SALT], "left"
    )
    return joined_df.drop(_GROUP, _SALT)


def apply_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[..., DataFrame],
    read_once: bool = False,
) -> DataFrame:
    """Apply ``transform(rows, keys, with_totals)``, reshuffling only groups that may span slices.

    All other groups lie within one slice and get their totals from a partition-local window.
    Sliced ``rows`` are computed twice, once for each kind of group. With ``read_once``, per-slice
    results are materialized instead, and ``transform`` must be able to merge its partial results.
    """
    if not is_sliced(rows):
        return transform(rows, keys, with_window_totals)
    if read_once:
        rows = materialize(
            transform(rows, [*keys, SLICE, CROSSES_SLICES], with_window_totals)
        )
        within_slice_df = rows.filter(~col(CROSSES_SLICES)).drop(CROSSES_SLICES)
    else:
        within_slice_df = transform(
            rows.filter(~col(CROSSES_SLICES)), [*keys, SLICE], with_window_totals
        )
    return within_slice_df.drop(SLICE).unionByName(
        transform(rows.filter(CROSSES_SLICES), keys, with_group_totals)
    )


def _with_salt(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    # The partition id spreads duplicates. A retried task gets the same rows, so salts are stable.
    hashable_cols = [
        name for name, dtype in rows.dtypes if not re.search("map<|variant", dtype)
    ]
    salt = xxhash64(*hashable_cols, spark_partition_id())
    return rows.withColumns({_KEY_HASH: xxhash64(*keys), _SALT: salt})


def _estimate_task_count(spark: SparkSession, rows: float) -> int | None:
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(rows / settings.TASK_ROWS.get(spark) / cores)
    return waves * cores if waves > 1 else None


def _column_size_sql(field: StructField) -> str:
    """Return a SQL expression that estimates a column's size in bytes per row."""
    if isinstance(field.dataType, StringType):
        return f"8 + zeroifnull(octet_length(`{field.name}`))"
    if isinstance(field.dataType, AtomicType):
        return "8"
    return f"16 + zeroifnull(octet_length(to_json(`{field.name}`)))"

"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from fairtouch.operators.skew import Lookup
from fairtouch.runtime import (
    configured,
    materialize,
    materialize_with_metrics,
    get_parallelism,
)

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": 4 * 2**20}


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct expression as columns, replacing those of the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def lookup_join(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join a (key, value) lookup table on ``key``, adding the value as ``output_col``.

    The lookup table's size is measured: it is broadcast if small, and otherwise joined with hot
    keys salted. For null-safe matching, wrap the join key in a struct on both sides.
    """
    lookup = Lookup(lookup_df.toDF("key", "value"))
    return _unpack_row(lookup.join(_pack_row(df, key), ["key"], "left"), output_col)


def shuffle_lookup_join(
    df: DataFrame, key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Like :func:`lookup_join`, but always shuffles. Use for tables with one row per document."""
    lookup = lookup_df.toDF("key", "value").hint("shuffle_hash")
    return _unpack_row(_pack_row(df, key).join(lookup, "key", "left"), output_col)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit the Arrow batch size to keep Python worker memory low on text data."""
    return configured(spark, _SMALL_ARROW_BATCH_CONF)


def materialize_and_clean_shuffles(
    df: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` with optional metrics and immediately delete its shuffle files."""
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF | _SMALL_ARROW_BATCH_CONF):
        return (
            materialize_with_metrics(df, **metrics)
            if metrics
            else (materialize(df), {})
        )


def task_count(spark: SparkSession, total: int, max_per_task: int) -> int:
    """Return a task count that uses the session's full parallelism and respects ``max_per_task``."""
    return max(get_parallelism(spark), math.ceil(total / max_per_task))


def sample_by_hash(df: DataFrame, key: str, max_rows: int, seed: int = 0) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of ``key``, independently of partitioning."""
    key_hash = xxhash64(key, lit(seed))
    # Prefilter, or every task would send its own top rows to the task that applies the limit.
    fraction = (1.1 * max_rows + 100) / max(df.count(), 1)
    if fraction < 1:
        df = df.filter(key_hash < int((2 * fraction - 1) * 2**63))
    return df.orderBy(key_hash).limit(max_rows)


def with_exclusive_prefix_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], /, **values: Column
) -> DataFrame:
    """Add a column per value holding its sum over the preceding rows with the same ``keys``.

    Rows are range partitioned into roughly equal sizes regardless of key skew, then materialized
    to fix the boundaries. Each partition computes its own prefix sums. Only its first key can
    start in an earlier partition, so one offset row per partition is enough to complete the sums.
    Null is treated as a regular key and sorts first.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    ).withColumn("_key", F.struct(lit(0), *keys))

    def prefix_window(partition_cols: Sequence[str], order_cols: Sequence[str]):
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    offset_window = prefix_window(["_key"], ["_range"])
    local_window = prefix_window(["_key", "_range"], order_by)
    offset_cols = [f"_{name}" for name in values]
    offsets = (
        partitioned.groupBy("_key", "_range")
        .agg(*(F.sum(value).alias(f"_{name}") for name, value in values.items()))
        .withColumns(
            {column: F.sum(column).over(offset_window) for column in offset_cols}
        )
        .dropna(how="all", subset=offset_cols)
    )
    return (
        partitioned.withColumns(
            {name: F.sum(value).over(local_window) for name, value in values.items()}
        )
        .join(broadcast(offsets), ["_key", "_range"], "left")
        .withColumns(
            {name: zeroifnull(name) + zeroifnull(f"_{name}") for name in values}
        )
        .drop("_key", "_range", *offset_cols)
    )


def _pack_row(df: DataFrame, key: Column) -> DataFrame:
    return df.select(key.alias("key"), F.struct("*").alias("row"))


def _unpack_row(joined: DataFrame, output_col: str) -> DataFrame:
    return joined.select(
        col("row").withField(output_col, col("value")).alias("row")
    ).select("row.*")

"""Spark session utilities: shared scratch space, checkpointing and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.util import inheritable_thread_target

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_MAX_CONCURRENT_ACTIONS = 8
_METRICS = "materialized"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fairtouch-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/fairtouch/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows``, and evaluate numeric aggregates over them in the same pass."""
    observed = rows.observe(
        _METRICS, *(metric.alias(name) for name, metric in metrics.items())
    )
    stored = materialize(observed)
    # Avoid Observation: in Spark 4.1 using one makes the session unserializable, which then breaks
    # fitted MLlib models in that session.
    values = observed._jdf.queryExecution().observedMetrics().apply(_METRICS)
    return stored, {name: values.get(index) for index, name in enumerate(metrics)}


def release(stored: DataFrame) -> None:
    """Delete the checkpoint files of a :func:`materialize` result. Call only after its last read."""
    spark = stored.sparkSession
    checkpoint_file = (
        stored._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    checkpoint_path = spark._jvm.org.apache.hadoop.fs.Path(checkpoint_file)
    checkpoint_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        checkpoint_path, True
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that scanning it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def configured(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Override the session configuration for the duration of a ``with`` block."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_if_few_files(rows: DataFrame) -> DataFrame:
    """Repartition rows that are expensive to decode if there are fewer input files than cores.

    A file is read by at most one task per row group, and writers size row groups by row count,
    regardless of how large the rows are.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if len(rows._jdf.inputFiles()) >= num_cores
        else rows.repartition(num_cores)
    )

"""Test data builders and assertions that ignore row order and floating-point error."""

import math
import os
from contextlib import contextmanager
from datetime import datetime, timedelta
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fairtouch import settings
from fairtouch.runtime import create_local_df
from fairtouch.sources.ledger import Ledger
from fairtouch.sources.tables import SCHEMAS, table_path

# Midnight UTC on 1 January 2024.
T0 = 1_704_067_200_000

LARGE_DATA_CONF = {
    settings.MIN_SLICE_ROWS.key: 2,
    settings.BROADCAST_BYTES.key: 0,
    settings.MAX_LOCAL_EDGES.key: 3,
    settings.MAX_LOCAL_TRANSITIONS.key: 0,
}


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def ms_to_datetime(ms: float) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=ms)


def make_event(
    event_id: int,
    user_id: int | None,
    ts_ms: int,
    source: str | None = "s",
    **overrides,
) -> dict:
    """Build an on-time, non-converting web event, applying any field ``overrides``."""
    return {
        "event_id": event_id,
        "user_id": user_id,
        "ts_ms": ts_ms,
        "received_at": ms_to_datetime(ts_ms),
        "src": "ga",
        "utm_source": source,
        "product_name": "cards",
        "goal": "0",
    } | overrides


def make_channel(source: str) -> str:
    """Return the channel key for a :func:`make_event` record with only a UTM source."""
    return "_>>_".join([source, "null", "null", "null", "null"])


def create_table_df(spark: SparkSession, table: str, records: list[dict]) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[table])
    return create_local_df(
        spark, [[row.get(name) for name in schema.names] for row in records], schema
    )


def create_paths_df(
    spark: SparkSession, paths: list[tuple[str | None, str | None]]
) -> DataFrame:
    records = [
        {
            "path_id": path_id,
            "user_pathr": path,
            "timeline": timeline,
            "exported_at": ms_to_datetime(T0),
        }
        for path_id, (path, timeline) in enumerate(paths, 1)
    ]
    return create_table_df(spark, "conversion_paths", records)


def create_pooled_paths_df(
    spark: SparkSession, converted: list[str], unconverted: list[str]
) -> DataFrame:
    labelled_paths = [(path, True) for path in converted] + [
        (path, False) for path in unconverted
    ]
    rows = [(path_id, *row) for path_id, row in enumerate(labelled_paths, 1)]
    return create_local_df(
        spark, rows, "path_id long, user_pathr string, converted boolean"
    )


@contextmanager
def stopping_at_commit(published: bool):
    """Inject a failure at commit time and assert that the block raises it.

    The failure occurs just after the commit if ``published`` is true, otherwise just before.
    """
    original_publish = Ledger.publish

    def fail_publish(*args):
        if published:
            original_publish(*args)
        raise RuntimeError("stopped by the test")

    with patch.object(Ledger, "publish", fail_publish), pytest.raises(
        Exception, match="stopped by the"
    ):
        yield


@contextmanager
def scanned_folders():
    """Record the folders read by ``Ledger.scan`` within the block."""
    original_scan, scanned = Ledger.scan, set()

    def record_scan(store, folders, schema):
        scanned.update(folders)
        return original_scan(store, folders, schema)

    with patch.object(Ledger, "scan", record_scan):
        yield scanned


def count_parquet_rows(root, folders) -> int:
    """Count Parquet rows in ``folders`` (paths or glob patterns relative to ``root``)."""
    files = {file for folder in folders for file in root.glob(f"{folder}/**/*.parquet")}
    return sum(pq.read_metadata(file).num_rows for file in files)


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run DuckDB SQL over a folder of tables."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(folder, table)}'"
            )
        return pa.table(connection.sql(statement))


def to_tuples(rows: DataFrame | pa.Table | list) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        matches = [
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ]
        assert all(matches), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    actual_schema, expected_schema = (
        list(zip(table.schema.names, table.schema.types))
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_same_rows(actual, expected)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected

"""Input table schemas and readers that validate against them.

Timestamps are timezone-naive and represent UTC.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fairtouch.functions.times import EPOCH_SQL
from fairtouch.runtime import run_concurrently

SCHEMAS = {
    "touch_events": (
        "event_id bigint, user_id bigint, ts_ms bigint, received_at timestamp_ntz, src string, "
        "interaction_type string, utm_source string, utm_medium string, utm_campaign string, "
        "utm_content string, utm_term string, profile_id string, ga_sessioncount string, "
        "creative_id string, ad_id string, product_name string, goal string, revenue_cents bigint"
    ),
    "conversion_paths": (
        "path_id bigint, user_pathr string, timeline string, product_name string, "
        "exported_at timestamp_ntz"
    ),
    "path_files": "file_id bigint, file_name string, delivered_at timestamp_ntz, csv_text string",
    "tagged_histories": "user_id bigint, history array<map<string, bigint>>",
    "identity_links": "user_id bigint, linked_user_id bigint",
    "ad_costs": (
        "cost_id bigint, reported_at timestamp_ntz, spend_date date, utm_source string, "
        "utm_medium string, utm_campaign string, cost_cents bigint"
    ),
    "report_requests": (
        "request_id bigint, date_thold string, date_start string, date_finish string, "
        "target_numbers string, product_name string, source_platform string, "
        "achieve_mode string, channel_depth string"
    ),
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
    "trial_events": (
        "event_id bigint, user_id bigint, ts_ms bigint, received_at timestamp_ntz, src string, "
        "interaction_type string, utm_source string, utm_medium string, utm_campaign string, "
        "goal string"
    ),
    "campaign_holdouts": (
        "user_id bigint, utm_campaign string, assigned_ms bigint, held_out boolean"
    ),
}
SCHEMAS["open_paths"] = SCHEMAS["conversion_paths"]

# SQL conversions for equivalent types used by other writers, keyed by (actual, expected) type.
_LOSSLESS_CASTS = {
    ("int", "bigint"): "bigint({})",
    (
        "timestamp",
        "timestamp_ntz",
    ): f"timestampadd(MICROSECOND, unix_micros({{}}), {EPOCH_SQL})",
}

# The table in which a job stores rejected input.
QUARANTINE = "quarantine"


def conform_to_schema(rows: DataFrame, table: str) -> DataFrame:
    """Select and cast the columns of ``table``. Fails on missing columns or incompatible types."""
    actual_types = {name.lower(): dtype for name, dtype in rows.dtypes}
    columns, errors = [], []
    for field in StructType.fromDDL(SCHEMAS[table]):
        name, expected_type = field.name, field.dataType.simpleString()
        actual_type = actual_types.get(name, "absent")
        if actual_type == expected_type:
            columns.append(name)
        elif (actual_type, expected_type) in _LOSSLESS_CASTS:
            columns.append(
                f"{_LOSSLESS_CASTS[actual_type, expected_type].format(name)} AS {name}"
            )
        else:
            errors.append(f"{name} must be {expected_type} but is {actual_type}")
    if errors:
        raise ValueError(f"not a {table} table: {'; '.join(errors)}")
    return rows.selectExpr(*columns)


def read_with_schema(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` and conform it to the schema of ``table``."""
    return conform_to_schema(spark.read.parquet(path), table)


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``<table>.parquet`` under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table`` from ``data_dir`` and validate its schema."""
    return read_with_schema(spark, table_path(data_dir, table), table)


def write_table(rows: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write a Parquet table and read it back. Fails if ``path`` exists unless ``replace`` is set."""
    rows.write.parquet(path, mode="overwrite" if replace else "errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(root: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Overwrite several tables under ``root`` concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_table, df, f"{root}/{name}", True) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes)))

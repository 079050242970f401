"""Ingestion of the raw event log into a validated, deduplicated table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnotnull, lit

from fairtouch.functions.times import ADVERTISER_ZONE, day_of
from fairtouch.operators.events import (
    CONTRACT_GOALS,
    has_invalid_timestamp,
    matches_goals,
    unattributable_reason,
)
from fairtouch.operators.journeys import EVENT_ORDER
from fairtouch.operators.running import with_running_aggregates
from fairtouch.runtime import create_local_df, materialize, run_concurrently
from fairtouch.sources.files import Folder
from fairtouch.sources.tables import QUARANTINE, SCHEMAS, conform_to_schema

ACCEPTED = "accepted"

# DDL of each table's partition column.
_PARTITION_SCHEMAS = {ACCEPTED: "event_date date", QUARANTINE: "status string"}


class EventStore:
    """Plain Parquet tables: ``accepted``, partitioned by event date, and ``quarantine``, by status."""

    def __init__(self, spark: SparkSession, root: str, zone: str = ADVERTISER_ZONE):
        self._spark = spark
        self._folder = Folder(spark, root)
        self._zone = zone

    def load(self, raw_events: DataFrame) -> None:
        """Append only events that are not yet stored, so a load can be rerun or resumed."""
        status = unattributable_reason().when(has_invalid_timestamp(), "bad_time")
        events = conform_to_schema(raw_events, "touch_events")
        valid = events.filter(status.isNull()).withColumn(
            "event_date", day_of(col("ts_ms"), self._zone)
        )
        # A single shuffle deduplicates and clusters by date, splitting skewed dates into time ranges.
        accepted = with_running_aggregates(
            self._unseen(ACCEPTED, valid, "event_date"), ["event_date"], EVENT_ORDER
        )
        rejected = events.withColumn("status", status).filter(isnotnull("status"))
        quarantined = self._unseen(QUARANTINE, rejected, "event_id").distinct()
        run_concurrently(
            self._spark,
            [
                partial(self._append, ACCEPTED, accepted),
                partial(self._append, QUARANTINE, quarantined),
            ],
        )

    def read(self, table: str = ACCEPTED) -> DataFrame:
        """Read the ``accepted`` or ``quarantine`` table."""
        schema = f"{SCHEMAS['touch_events']}, {_PARTITION_SCHEMAS[table]}"
        if not self._folder.has(table):
            return create_local_df(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(self._folder.child(table))

    def account(self) -> DataFrame:
        """Count stored events, users and conversions by status and, for accepted events, by date."""
        accepted = self.read(ACCEPTED).withColumn("status", lit(ACCEPTED))
        return (
            accepted.unionByName(self.read(QUARANTINE), allowMissingColumns=True)
            .groupBy("status", "event_date")
            .agg(
                count("*").alias("events"),
                count_distinct("user_id").alias("users"),
                count_if(matches_goals(CONTRACT_GOALS)).alias("conversions"),
            )
        )

    def _unseen(self, table: str, df: DataFrame, cluster_column: str) -> DataFrame:
        """Drop already stored events, scanning only IDs in the load's ``cluster_column`` range."""
        if not self._folder.has(table):
            return df
        min_value, max_value = df.select(
            F.min(cluster_column), F.max(cluster_column)
        ).first()
        existing = self.read(table).filter(
            col(cluster_column).between(min_value, max_value)
        )
        new_events = df.distinct().join(existing.select("event_id"), "event_id", "anti")
        return materialize(new_events)

    def _append(self, table: str, df: DataFrame) -> None:
        partition_column = _PARTITION_SCHEMAS[table].split()[0]
        df.write.parquet(
            self._folder.child(table), mode="append", partitionBy=partition_column
        )

"""Tables that are updated incrementally, without reprocessing earlier loads."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from fairtouch.functions.times import month_of_label
from fairtouch.operators.credit import (
    explode_bucketed_touches,
    label_dates,
    path_shares,
)
from fairtouch.operators.events import add_channel_keys
from fairtouch.operators.paths import decode_paths, find_rejected_paths, with_channels
from fairtouch.plans.history import get_changed_paths, get_latest_versions
from fairtouch.runtime import materialize
from fairtouch.sources.deliveries import (
    parse_delivery_records,
    find_invalid_deliveries,
    filter_valid_deliveries,
)
from fairtouch.sources.ledger import Ledger, Load, get_partition_values
from fairtouch.sources.replay import DEFAULT_LOADS, split_by_arrival
from fairtouch.sources.tables import QUARANTINE


class IncrementalTable(ABC):
    """Base class for a result stored under ``root`` and updated by loads of one input ``table``."""

    table: ClassVar[str]
    arrival_column: ClassVar[str]

    def __init__(self, spark: SparkSession, root: str):
        self.ledger = Ledger(spark, root)

    def apply(self, df: DataFrame, load_id: str) -> None:
        """Apply a load atomically. No-op if ``load_id`` is already committed."""
        load = self.ledger.begin(load_id)
        if load is not None:
            self._stage(df, load)
            load.commit()

    def replay(self, df: DataFrame, loads: int = DEFAULT_LOADS) -> None:
        """Backfill from a stored table in arrival order, skipping rows already replayed."""
        committed_loads = self.ledger.state()["loads"]
        for load_id, batch_df in split_by_arrival(
            df, self.arrival_column, loads, committed_loads
        ):
            self.apply(batch_df, load_id)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result of all committed loads."""

    @abstractmethod
    def _stage(self, df: DataFrame, load: Load) -> None:
        """Stage the changes for a load."""


class TouchDateReport(IncrementalTable):
    """Daily touch-date report. A load rewrites only the month partitions containing its touches."""

    table = "conversion_paths"
    arrival_column = "exported_at"

    def _stage(self, paths: DataFrame, load: Load) -> None:
        decoded = decode_paths(paths).withColumn(
            "last_export", col("exported_at").cast("date")
        )
        keys = ("channels", "date_touch")
        credit_delta = (
            explode_bucketed_touches(decoded, "day", "last_export")
            .groupBy(*keys)
            .agg(
                F.sum("shapley_value").alias("shapley_value"),
                F.max("last_export").alias("last_export"),
            )
        )
        credit_delta = label_dates(credit_delta, "day")
        load.add(
            "report",
            credit_delta,
            keys,
            month_of_label("date_touch"),
            last_export=F.max,
        )
        load.append(QUARANTINE, find_rejected_paths(paths))

    def read(self) -> DataFrame:
        """Return credit per channel and touch date, with the latest contributing export date."""
        return self.ledger.read("report")


class DeliveredCredit(IncrementalTable):
    """Channel report over delivered files, using only the latest delivery of each file name.

    Each delivery's contribution is stored so it can be retracted when the file is redelivered.
    Amounts are decimals, so retractions stay exact over any number of loads. Versions and
    contributions are append-only and bucketed by file name; a load reads only its files' buckets.
    """

    table = "path_files"
    arrival_column = "delivered_at"
    _AMOUNT = "decimal(38, 18)"

    def _stage(self, deliveries: DataFrame, load: Load) -> None:
        """Add new deliveries and retract superseded ones, regardless of arrival order."""
        incoming = filter_valid_deliveries(deliveries).select(
            "file_name", struct("delivered_at", "file_id").alias("version")
        )
        bucket = load.bucket("file_name")
        changed_files = materialize(
            load.stored("files", incoming, get_partition_values(incoming, bucket))
            .join(incoming.select("file_name").distinct(), "file_name", "semi")
            .withColumn("previous", col("version"))
            .unionByName(incoming, allowMissingColumns=True)
            .groupBy("file_name")
            .agg(F.max("version").alias("version"), F.max("previous").alias("previous"))
            .filter("NOT version <=> previous")
        )
        latest_deliveries = deliveries.join(
            changed_files.select("version.file_id"), "file_id", "semi"
        )
        additions = materialize(self._contributions(latest_deliveries))
        redelivered = changed_files.dropna(subset="previous")
        retractions = load.stored(
            "contributions", additions, get_partition_values(redelivered, bucket)
        ).join(redelivered.select("previous.file_id"), "file_id", "semi")
        changes = additions.selectExpr("channels", "amount", "1L AS files").unionByName(
            retractions.selectExpr("channels", "-amount AS amount", "-1L AS files")
        )
        report = (
            load.stored("report", like=changes)
            .unionByName(changes)
            .groupBy("channels")
            .agg(F.sum("amount").alias("amount"), F.sum("files").alias("files"))
        )
        load.append("files", changed_files.drop("previous"), bucket)
        load.append("contributions", additions, bucket)
        load.replace("report", report.filter("files > 0"))
        load.append(QUARANTINE, find_invalid_deliveries(deliveries))

    def read(self) -> DataFrame:
        """Return the credit and number of contributing files per channel."""
        report = self.ledger.read("report")
        return report.selectExpr("channels", "double(amount) AS shapley_value", "files")

    def _contributions(self, deliveries: DataFrame) -> DataFrame:
        file_keys = ("file_id", "file_name")
        return (
            path_shares(
                with_channels(parse_delivery_records(deliveries, *file_keys)),
                *file_keys
            )
            .groupBy(*file_keys, col("channel").alias("channels"))
            .agg(F.sum("share").cast(self._AMOUNT).alias("amount"))
        )


class ConversionPathTable(IncrementalTable):
    """One path per conversion, rebuilt whenever an event within it arrives, however late.

    Events and path versions are append-only. A load rebuilds each user's paths from the last
    conversion before their earliest new event, and writes only the paths that changed.
    """

    table = "touch_events"
    arrival_column = "received_at"

    def _stage(self, events: DataFrame, load: Load) -> None:
        load.append("paths", get_changed_paths(add_channel_keys(events), load))

    def compact(self, load_id: str) -> None:
        """Rewrite the paths without superseded versions to speed up reads."""
        load = self.ledger.begin(load_id)
        if load is not None:
            load.replace("paths", self._latest())
            load.commit()

    def read(self) -> DataFrame:
        """Return the latest path for each conversion."""
        return self._latest().select(
            "event_id", "user_id", "touches", "user_pathr", "timeline"
        )

    def _latest(self) -> DataFrame:
        return get_latest_versions(self.ledger.read("paths"))

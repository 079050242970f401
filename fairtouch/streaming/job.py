"""Base class for streaming jobs that read files from a folder and commit results to tables."""

import json
from abc import ABC, abstractmethod
from dataclasses import dataclass, field, fields
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from fairtouch.sources.files import Folder
from fairtouch.sources.ledger import Ledger, Load
from fairtouch.sources.replay import DEFAULT_LOADS, split_by_arrival
from fairtouch.sources.tables import SCHEMAS

_SETTINGS = "settings"


@dataclass
class StreamJob(ABC):
    """Streams files from an input folder and stores results and checkpoints under ``root``.

    Each micro-batch is committed as one :class:`Ledger` load, so a job restarted on the same
    folders resumes where it stopped without losing or duplicating rows.
    """

    table: ClassVar[str]
    arrival_column: ClassVar[str]

    spark: SparkSession
    input_folder: str
    root: str
    # Options for Spark's file source, such as maxBytesPerTrigger.
    reader_options: dict[str, str] = field(default_factory=dict, kw_only=True)

    def __post_init__(self) -> None:
        self.ledger = Ledger(self.spark, self.root)

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the job with a trigger such as ``processingTime="10 minutes"``."""
        stored_settings = self.ledger.state()["notes"].get(_SETTINGS, self._settings())
        if stored_settings != self._settings():
            raise ValueError(
                f"{self.root} holds results for other settings: {stored_settings}"
            )
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, **self.reader_options
        )
        writer = (
            self._source(reader)
            .writeStream.foreachBatch(self._commit)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.ledger.folder.child("_checkpoint"))

    def catch_up(self) -> None:
        """Process all available files, then stop."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def replay(self, df: DataFrame, loads: int = DEFAULT_LOADS) -> None:
        """Backfill from a stored table, delivering each row once, in arrival order."""
        input_folder = Folder(self.spark, self.input_folder)
        if delivered_ids := input_folder.names():
            self.catch_up()
        for load_id, load_df in split_by_arrival(
            df, self.arrival_column, loads, delivered_ids
        ):
            input_folder.publish_folder(load_id, load_df.write.parquet)
            self.catch_up()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the results as of the latest committed micro-batch."""

    @abstractmethod
    def _stage(self, batch: DataFrame, load: Load) -> None:
        """Stage the writes for a micro-batch."""

    def _source(self, reader: DataStreamReader) -> DataFrame:
        return reader.schema(SCHEMAS[self.table]).parquet(self.input_folder)

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        # Skip committed batches. Spark retries one if the job stopped between our commit and its own.
        if load := self.ledger.begin(f"batch {batch_id}"):
            load.notes[_SETTINGS] = self._settings()
            self._stage(batch, load)
            load.commit()

    def _settings(self) -> str:
        """Serialize the class name and subclass fields, which must not change once results exist."""
        subclass_fields = fields(self)[len(fields(StreamJob)) :]
        return json.dumps(
            {
                type(self).__name__: {
                    f.name: getattr(self, f.name) for f in subclass_fields
                }
            }
        )

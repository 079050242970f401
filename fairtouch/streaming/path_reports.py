"""Streaming jobs that incrementally update the three credit reports as path files arrive."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader

from fairtouch.functions.paths import ANY_TIME_PATTERN, TIME_PATTERN
from fairtouch.functions.times import UTC, parse_grain, month_of_label
from fairtouch.operators.credit import (
    REPORT_KEY,
    explode_bucketed_touches,
    credit_reports,
)
from fairtouch.operators.paths import decode_paths, find_rejected_paths
from fairtouch.sources.csv_files import stream_paths
from fairtouch.sources.ledger import Load
from fairtouch.sources.tables import QUARANTINE
from fairtouch.streaming.job import StreamJob


@dataclass
class PathReportStream(StreamJob):
    """Aggregate credit in the stored reports, not in streaming state, as lateness is unbounded.

    Each micro-batch rewrites only the month partitions that it updates.
    """

    table = "conversion_paths"
    arrival_column = "exported_at"
    time_pattern = TIME_PATTERN

    grain: str = "hour"
    zone: str = UTC

    def __post_init__(self) -> None:
        super().__post_init__()
        self.grain = parse_grain(self.grain)

    def read(self) -> DataFrame:
        """Return the union of the credit reports."""
        return self.ledger.read("reports")

    def quarantined(self) -> DataFrame:
        """Return malformed paths with their rejection ``reason``."""
        return self.ledger.read(QUARANTINE)

    def _stage(self, batch_df: DataFrame, load: Load) -> None:
        paths_df = decode_paths(batch_df, self.time_pattern)
        deltas_df = credit_reports(
            explode_bucketed_touches(paths_df, self.grain, zone=self.zone), self.grain
        )
        load.add("reports", deltas_df, REPORT_KEY, month_of_label("bucket"))
        load.append(QUARANTINE, find_rejected_paths(batch_df, self.time_pattern))


@dataclass
class CsvPathReportStream(PathReportStream):
    """Maintain the credit reports from incoming path CSV files, such as path builder exports."""

    time_pattern = ANY_TIME_PATTERN

    multiline: bool = False

    def _source(self, reader: DataStreamReader) -> DataFrame:
        return stream_paths(reader, self.input_folder, self.multiline)

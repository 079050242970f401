"""Replay a stored table in arrival order to backfill an incremental or streaming job."""

import re
from collections.abc import Iterable, Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

DEFAULT_LOADS = 3

# A load ID encodes the load's arrival time cutoff and the cumulative row count up to it.
_LOAD_ID_PATTERN = re.compile(r"replay-(\d{8}T\d{12})-(\d+)")
_TIME_FORMAT = "%Y%m%dT%H%M%S%f"
_MIN_ARRIVAL_TIME = datetime(1900, 1, 1)


def split_by_arrival(
    df: DataFrame,
    arrival_column: str,
    num_loads: int = DEFAULT_LOADS,
    completed_ids: Iterable[str] = (),
) -> Iterator[tuple[str, DataFrame]]:
    """Yield a load ID and DataFrame for each of up to ``num_loads`` equal arrival time ranges.

    Only rows after the loads in ``completed_ids`` are included, so a replay can be repeated,
    resumed, or rerun once the table has grown. Raises ValueError if the row count of the already
    replayed range has changed. The ranges are plain filters, which are pushed down to the scan.
    """

    def arrived_by(cutoff: datetime | None) -> Column:
        return (
            col(arrival_column) <= lit(str(cutoff)).cast("timestamp_ntz")
            if cutoff
            else lit(False)
        )

    matches = filter(None, map(_LOAD_ID_PATTERN.fullmatch, completed_ids))
    checkpoints = [
        (datetime.strptime(match[1], _TIME_FORMAT), int(match[2])) for match in matches
    ]
    start, expected_count = max(checkpoints, default=(None, 0))
    pending_ts = when(~arrived_by(start), col(arrival_column))
    min_ts, max_ts, actual_count = df.agg(
        F.min(pending_ts), F.max(pending_ts), count_if(arrived_by(start))
    ).first()
    if actual_count != expected_count:
        raise ValueError(
            f"{expected_count} rows up to {start} were replayed, but now there are {actual_count}"
        )
    if min_ts is None:
        if checkpoints:
            return
        # Emit an empty first load so the job still creates its tables.
        min_ts = max_ts = _MIN_ARRIVAL_TIME

    cutoffs = sorted(
        {min_ts + (max_ts - min_ts) * i / num_loads for i in range(1, num_loads + 1)}
    )
    for end, count in zip(
        cutoffs, df.select(*(count_if(arrived_by(end)) for end in cutoffs)).first()
    ):
        yield f"replay-{end:{_TIME_FORMAT}}-{count}", df.filter(
            ~arrived_by(start) & arrived_by(end)
        )
        start = end

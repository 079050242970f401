"""Convert epoch milliseconds to dates and report labels, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    regexp_substr,
    struct,
    timestamp_millis,
    to_csv,
    trunc,
    unix_date,
    unix_millis,
    when,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
UTC = "UTC"
# Default time zone for report window and business day boundaries.
ADVERTISER_ZONE = "+03:00"

# Label format for each grain. The legacy spelling "milisecond" repeats the minute and second.
LABELLED_GRAINS = {
    "year": "yyyy",
    "month": "yyyy-MM",
    "day": "yyyy-MM-dd",
    "hour": "yyyy-MM-dd:HH",
    "minute": "yyyy-MM-dd:HH-mm",
    "second": "yyyy-MM-dd:HH-mm-ss",
    "milisecond": "yyyy-MM-dd:HH-mm-ss=ms",
    "millisecond": "yyyy-MM-dd:HH-mm-ss=SSS",
}
# This grain leaves timestamps as epoch milliseconds.
RAW = "raw"
GRAINS = (*LABELLED_GRAINS, RAW)

_GRAIN_DURATIONS_MS = {
    "day": DAY_MS,
    "hour": HOUR_MS,
    "minute": MINUTE_MS,
    "second": SECOND_MS,
    "milisecond": SECOND_MS,
    "millisecond": 1,
}


def parse_grain(name: str) -> str:
    """Validate a case-insensitive grain name and return it in lowercase."""
    grain = str(name).lower()
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {name!r}; choose from {', '.join(GRAINS)}")
    return grain


def is_within_minute(grain: str) -> bool:
    """Check if a grain is one minute or finer."""
    grain = parse_grain(grain)
    return grain == RAW or _GRAIN_DURATIONS_MS.get(grain, DAY_MS) <= MINUTE_MS


def epoch_micros(column: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` column, interpreted as UTC, to epoch microseconds."""
    return expr(f"(`{column}` - {EPOCH_SQL}) div INTERVAL 1 MICROSECOND")


def epoch_ms_floor(column: str) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    return floor(epoch_micros(column) / 1000)


def epoch_ms_ceiling(column: str) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding up."""
    return ceil(epoch_micros(column) / 1000)


def day_of(ts_ms: Column, zone: str = UTC) -> Column:
    """Convert epoch milliseconds to a calendar date in ``zone``."""
    return date_from_unix_date(floor(_to_local_ms(ts_ms, zone) / DAY_MS).cast("int"))


def monday_of(day: str | Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def time_bucket(ts_ms: Column, grain: str, zone: str = UTC) -> Column:
    """Truncate a timestamp to ``grain`` in local time, as a number to group by before formatting."""
    grain = parse_grain(grain)
    if grain == RAW:
        return ts_ms
    if grain in ("year", "month"):
        return unix_date(trunc(day_of(ts_ms, zone), grain)).cast("long") * DAY_MS
    local_ms = _to_local_ms(ts_ms, zone)
    return local_ms - pmod(local_ms, _GRAIN_DURATIONS_MS[grain])


def bucket_label(bucket: Column, grain: str) -> Column:
    """Format a :func:`time_bucket` as a report label."""
    grain = parse_grain(grain)
    if grain == RAW:
        return bucket.cast("string")
    # to_csv accepts an explicit time zone, whereas date_format would use the session's.
    options = {"timestampFormat": LABELLED_GRAINS[grain], "timeZone": UTC}
    return when(bucket.isNotNull(), to_csv(struct(timestamp_millis(bucket)), options))


def time_label(ts_ms: Column, grain: str, zone: str = UTC) -> Column:
    """Format epoch milliseconds as a report label. Returns null for null input."""
    return bucket_label(time_bucket(ts_ms, grain, zone), grain)


def month_of_label(label: str) -> Column:
    """Extract a label's ``yyyy-MM`` prefix, or null if it has none."""
    return regexp_substr(label, lit(r"\A\d{4}-\d\d"))


def _to_local_ms(ts_ms: Column, zone: str) -> Column:
    if zone == UTC:
        return ts_ms
    return unix_millis(from_utc_timestamp(timestamp_millis(ts_ms), zone))

"""Journey serialization: ``=>``-delimited strings of channels and of epoch milliseconds."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_join,
    col,
    exists,
    expr,
    regexp_replace,
    size,
    split,
    when,
)

# Delimiter between touches, and the placeholder channel and time for a journey with no touches.
PATH_SEPARATOR = "=>"
NO_TOUCH_CHANNEL = "singleGoal"
NO_TOUCH_TIME = 0

TIME_PATTERN = "[0-9]{1,13}"
# More permissive, because our own exports pass event timestamps through unchanged.
ANY_TIME_PATTERN = "-?[0-9]{1,15}"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long paths.
_ONLY_SEPARATORS = rf"\A(?:{PATH_SEPARATOR})++\z"
_TRAILING_SEPARATORS = rf"(?<!{PATH_SEPARATOR})(?:{PATH_SEPARATOR})++\z"


def has_items(column: str) -> Column:
    """Check if a delimited string contains anything besides separators. False for null."""
    text = col(column)
    only_separators = text.startswith(PATH_SEPARATOR) & text.rlike(_ONLY_SEPARATORS)
    return text.isNotNull() & (text != "") & ~only_separators


def split_items(column: str) -> Column:
    """Split a delimited string, dropping trailing empty items. Assumes :func:`has_items`."""
    text = col(column)
    stripped = regexp_replace(text, _TRAILING_SEPARATORS, "")
    return split(
        when(text.endswith(PATH_SEPARATOR), stripped).otherwise(text), PATH_SEPARATOR
    )


def is_timeline(column: str, pattern: str = TIME_PATTERN) -> Column:
    """Check if every item of a delimited string is epoch milliseconds (1-13 digits by default)."""
    return col(column).rlike(
        rf"\A{pattern}(?:{PATH_SEPARATOR}{pattern})*+(?:{PATH_SEPARATOR})*+\z"
    )


def path_columns(touches: Column) -> dict[str, Column]:
    """Encode an ordered array of ``(channel, ts_ms)`` structs as ``user_pathr`` and ``timeline``.

    The ``touches`` output is the touch count. The format has no escaping, so ``ambiguous`` flags
    paths that would not round-trip because a channel contains the separator.
    """
    channels = touches["channel"]
    times = touches["ts_ms"].cast("array<string>")
    return {
        "touches": size(touches).cast("long"),
        "user_pathr": _join_or_placeholder(channels, NO_TOUCH_CHANNEL),
        "timeline": _join_or_placeholder(times, NO_TOUCH_TIME),
        "ambiguous": exists(channels, lambda channel: channel.contains(PATH_SEPARATOR)),
    }


def concat_path_fragments(fragments: Column) -> dict[str, Column]:
    """Merge the :func:`path_columns` of an array of non-empty fragments into a single journey."""
    return {
        "touches": aggregate(fragments["touches"], expr("0L"), lambda acc, x: acc + x),
        "user_pathr": _join_or_placeholder(fragments["user_pathr"], NO_TOUCH_CHANNEL),
        "timeline": _join_or_placeholder(fragments["timeline"], NO_TOUCH_TIME),
        "ambiguous": array_contains(fragments["ambiguous"], True),
    }


def _join_or_placeholder(items: Column, placeholder: object) -> Column:
    joined = array_join(items, PATH_SEPARATOR)
    return when(size(items) > 0, joined).otherwise(str(placeholder))

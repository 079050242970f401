"""Expressions that derive channel keys from an event's platform and campaign tags."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    get,
    lit,
    raise_error,
    split,
    substring_index,
    when,
)

# Platforms that have a channel rule.
AD_SERVERS = ("adriver", "dcm")
WEB_ANALYTICS = ("ga", "bq")
PLATFORMS = AD_SERVERS + WEB_ANALYTICS

# Field delimiter and null placeholder used in channel keys.
FIELD_SEPARATOR = "_>>_"
NULL_TEXT = "null"

UTM_TAGS = ("utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term")
CAMPAIGN_TAGS = UTM_TAGS[:3]

# Maps each depth to (applicable platforms, key fields). All other keys use only the UTM tags.
DEPTHS = {
    "session": (WEB_ANALYTICS, (*UTM_TAGS, "ga_sessioncount")),
    "profile": (AD_SERVERS, ("interaction_type", *UTM_TAGS, "profile_id")),
    "ad": (AD_SERVERS, ("interaction_type", *UTM_TAGS, "profile_id", "ad_id")),
    "creative": (
        AD_SERVERS,
        ("interaction_type", *UTM_TAGS, "profile_id", "ad_id", "creative_id"),
    ),
}
TAGS_ONLY = "utm"


def is_missing(column: str) -> Column:
    """Check if a value is null, empty or ``"null"``. Whitespace and ``"NULL"`` are not missing."""
    return col(column).isNull() | col(column).isin("", NULL_TEXT)


def fill_null_text(column: str | Column) -> Column:
    """Replace nulls with the placeholder used in channel keys."""
    return coalesce(column, lit(NULL_TEXT))


def is_from_platform(platforms: tuple[str, ...]) -> Column:
    """Check if an event's ``src`` exactly matches one of ``platforms``. Never returns null."""
    src = col("src")
    return src.isNotNull() & src.isin(*platforms)


def channel_key(depth: str | Column = TAGS_ONLY, strict: bool = False) -> Column:
    """Build an event's channel key at ``depth``, which may be a column to vary by row.

    Falls back to the UTM tags if the depth is unknown or doesn't apply to the event's platform.
    With ``strict``, an event from a platform without a channel rule fails the job.
    """
    key = _join_fields(UTM_TAGS)
    for name, (platforms, fields) in DEPTHS.items():
        if isinstance(depth, Column):
            rule_applies = is_from_platform(platforms) & (depth == name)
            key = when(rule_applies, _join_fields(fields)).otherwise(key)
        elif depth == name:
            key = when(is_from_platform(platforms), _join_fields(fields)).otherwise(key)
    if not strict:
        return key
    message = concat(lit("no channel rule for platform "), fill_null_text("src"))
    return when(is_from_platform(PLATFORMS), key).otherwise(raise_error(message))


def channel_columns(depth: str = TAGS_ONLY) -> tuple[str, ...]:
    """Return the event columns that :func:`channel_key` requires at ``depth``."""
    _, fields = DEPTHS.get(depth, (PLATFORMS, UTM_TAGS))
    return ("src", *fields)


def source_of(channel: str | Column) -> Column:
    """Extract the first field of a channel key."""
    return substring_index(channel, FIELD_SEPARATOR, 1)


def parse_campaign_fields(channel: str) -> dict[str, Column]:
    """Parse source, medium and campaign from a tags-only channel key. Missing fields are null."""
    fields = split(channel, FIELD_SEPARATOR)
    return {tag: get(fields, index) for index, tag in enumerate(CAMPAIGN_TAGS)}


def campaign_columns() -> list[Column]:
    """Return the source, medium and campaign columns, with nulls filled as in a channel key."""
    return [fill_null_text(tag).alias(tag) for tag in CAMPAIGN_TAGS]


def _join_fields(fields: tuple[str, ...]) -> Column:
    return array_join(array(*fields), FIELD_SEPARATOR, NULL_TEXT)

"""Normalize channel keys that differ only in case, space padding, Unicode form or blank tags."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from fairtouch.functions.channels import FIELD_SEPARATOR, NULL_TEXT


def normalize_channel(channel: str) -> str:
    """Trim spaces from, lowercase and NFC-normalize each field of a channel key."""
    fields = (field.strip(" ").lower() for field in channel.split(FIELD_SEPARATOR))
    return FIELD_SEPARATOR.join(
        unicodedata.normalize("NFC", text) or NULL_TEXT for text in fields
    )


def normalize_channels(channels: str) -> Column:
    """Normalize an array of channels. Uses a Python UDF, as Spark has no Unicode normalization."""
    return arrow_udf(_normalize_lists, "array<string>")(channels)


def _normalize_lists(lists: pa.Array) -> pa.Array:
    """Normalize each distinct channel in Python once per batch, doing all other work in Arrow."""
    encoded = lists.flatten().dictionary_encode()
    normalized = pa.array(
        map(normalize_channel, encoded.dictionary.to_pylist()), pa.string()
    )
    offsets = pc.subtract(lists.offsets, lists.offsets[0])
    return pa.ListArray.from_arrays(offsets, normalized.take(encoded.indices))

"""Cleaning tables of embedding vectors, and preparing them for products."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, forall, lit, struct

from fairtouch.operators.skew import Lookup

_MAX_PRODUCTS_PER_BLOCK = 2**20


def is_finite(vector: Column) -> Column:
    """Whether a vector is there, and none of its components is null, NaN or infinite."""
    # NaN sorts above infinity.
    bounded = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce(bounded, lit(False))


def deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Drop rows without an ``id``, and keep the least of the rows that share one.

    The ids alone are shuffled to find those, so a table without any moves no vector.
    """
    rows = rows.dropna(subset="id")
    repeated = Lookup(rows.groupBy("id").count().filter("count > 1").select("id"))
    if not repeated.row_count:
        return rows
    rest = struct(*(name for name in rows.columns if name != "id"))
    least = (
        repeated.join(rows, ["id"], "semi").groupBy("id").agg(F.min(rest).alias("rest"))
    )
    return repeated.join(rows, ["id"], "anti").unionByName(least.select("id", "rest.*"))


def product_blocks(rows: int, columns: int) -> Iterator[slice]:
    """Slices of ``rows`` whose products with so many ``columns`` take little memory."""
    step = max(1, _MAX_PRODUCTS_PER_BLOCK // columns)
    return (slice(start, start + step) for start in range(0, rows, step))


def normalize_rows(points: np.ndarray) -> np.ndarray:
    """Rows scaled to length one in double precision, however large or small. Zero stays zero."""
    points = points.astype(np.float64)
    largest = np.abs(points).max(axis=1, keepdims=True, initial=0)
    points /= np.where(largest > 0, largest, 1)
    return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)

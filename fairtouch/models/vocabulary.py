"""Map vocabulary terms to model parameter indices without collecting the terms to the driver."""

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from fairtouch.operators.running import before, with_running_aggregates
from fairtouch.operators.skew import Lookup
from fairtouch.runtime import materialize


def build_vocabulary_index(terms: DataFrame, column: str) -> Lookup:
    """Assign each row a deterministic zero-based index, ``number``. ``column`` must be unique."""
    hashed_df = materialize(
        terms.withColumns({"_all": lit(0), "_hash": xxhash64(column)})
    )
    indexed_df = with_running_aggregates(
        hashed_df, ["_all"], ["_hash", column], number=before(F.sum, lit(1))
    )
    return Lookup(
        indexed_df.selectExpr(*terms.columns, "int(zeroifnull(number)) AS number")
    )


def with_values(vocabulary: Lookup, **values: np.ndarray) -> DataFrame:
    """Join the ``values`` arrays by index to the rows from :func:`build_vocabulary_index`."""
    table = pa.table(
        {"number": np.arange(vocabulary.row_count, dtype=np.int32), **values}
    )
    return vocabulary.join(
        vocabulary.table.sparkSession.createDataFrame(table), ["number"]
    )


def sparse_vector(size: int, value: Column) -> Column:
    """Aggregate rows with distinct ``number`` indices into a sparse MLlib vector."""
    entries = sort_array(
        collect_list(struct("number", value.cast("double").alias("value")))
    )
    fields = {
        "type": 0,
        "size": size,
        "indices": entries["number"],
        "values": entries["value"],
    }
    vector_struct = struct(*(lit(field).alias(name) for name, field in fields.items()))
    # A JSON round trip is the only way to convert a struct to a vector without a Python worker.
    vector_json = to_json(struct(vector_struct.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]

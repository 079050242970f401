"""Order statistics of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from fairtouch.operators.running import before, overall, with_running_aggregates
from fairtouch.runtime import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], places: int
) -> DataFrame:
    """Return the top ``places`` rows of each group, with their 1-based rank in ``place``.

    Spark optimizes this pattern by applying the limit within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_df = df.withColumn("place", row_number).filter(col("place") <= places)
    return top_df.withColumn("place", col("place").cast("long"))


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's row count (``rows``) and the exact ``median`` of a non-null column.

    The built-in median collects a group's values in one task, so this uses a running count instead.
    """
    counts_df = materialize(df.groupBy(*keys, value_col).agg(count("*").alias("equal")))
    frequency = col("equal")
    ranked_df = with_running_aggregates(
        counts_df,
        keys,
        [value_col],
        below=before(F.sum, frequency),
        rows=overall(F.sum, frequency),
    )
    # A middle value has at most half of the rows on either side. Each group has one or two.
    is_middle_value = (
        "2 * zeroifnull(below) <= rows AND 2 * (zeroifnull(below) + equal) >= rows"
    )
    return (
        ranked_df.filter(is_middle_value)
        .groupBy(*keys, "rows")
        .agg(avg(value_col).alias("median"))
    )

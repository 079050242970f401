"""Credit and date functions for Spark SQL. They are pure SQL and need no Python worker."""

from pyspark.sql import SparkSession

from fairtouch.functions.credit import touch_credits_sql
from fairtouch.functions.paths import TIME_PATTERN
from fairtouch.functions.times import UTC
from fairtouch.runtime import configured

# Splits `text` on `sep`, drops trailing empty items, and binds the result to `items` in `body`.
_SPLIT_ITEMS_SQL_TEMPLATE = """
transform(
  transform(array(split({text}, sep)), parts ->
    slice(parts, 1, array_max(transform(parts, (part, i) -> IF(part = '', 0, i + 1))))),
  items -> {body}
)[0]"""

_TIME_LABELS_SQL = rf"""
IF(forall(items, item -> item RLIKE r'\A{TIME_PATTERN}\z'),
   transform(items, item -> date_format(timestamp_millis(CAST(item AS BIGINT)), pattern)),
   NULL)"""


def register_sql_functions(spark: SparkSession, zone: str = UTC) -> None:
    """Register two temporary SQL functions. In both, ``sep`` is a regular expression.

    ``shapley_anchor_udf(chain, sep)`` returns each touch's credit in path order.

    ``unix_to_date_udf(timeline, sep, pattern)`` formats each timestamp in ``zone``. It returns null
    if any item isn't epoch milliseconds.
    """
    credits_sql = _SPLIT_ITEMS_SQL_TEMPLATE.format(
        text="chain", body=touch_credits_sql("items")
    )
    labels_sql = _SPLIT_ITEMS_SQL_TEMPLATE.format(
        text="timeline", body=_TIME_LABELS_SQL
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION shapley_anchor_udf(chain STRING, sep STRING) "
        f"RETURNS ARRAY<DOUBLE> RETURN {credits_sql}"
    )
    # A SQL function captures the session time zone at definition time.
    with configured(spark, {"spark.sql.session.timeZone": zone}):
        spark.sql(
            "CREATE OR REPLACE TEMPORARY FUNCTION "
            "unix_to_date_udf(timeline STRING, sep STRING, pattern STRING) "
            f"RETURNS ARRAY<STRING> RETURN {labels_sql}"
        )

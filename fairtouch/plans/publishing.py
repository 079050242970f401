"""Jobs that overwrite a derived table and any quarantined input, then return the stored table."""

from pyspark.sql import DataFrame

from fairtouch.functions.times import UTC
from fairtouch.operators.credit import explode_labelled_touches
from fairtouch.operators.events import add_channel_keys
from fairtouch.operators.histories import explode_histories, find_malformed_histories
from fairtouch.operators.journeys import number_journeys, summarize_journeys
from fairtouch.operators.paths import decode_paths, find_rejected_paths
from fairtouch.sources.deliveries import parse_delivery_records, find_invalid_deliveries
from fairtouch.sources.tables import QUARANTINE, write_tables


def publish_delivered_paths(deliveries: DataFrame, root: str) -> DataFrame:
    """Write the records of all delivered files to ``paths``, each with its ``file_id``."""
    tables = {
        "paths": parse_delivery_records(deliveries, "file_id"),
        QUARANTINE: find_invalid_deliveries(deliveries),
    }
    return write_tables(root, tables)["paths"]


def publish_history_events(histories: DataFrame, root: str) -> DataFrame:
    """Explode archived histories and write the rows to ``events``."""
    tables = {
        "events": explode_histories(histories),
        QUARANTINE: find_malformed_histories(histories),
    }
    return write_tables(root, tables)["events"]


def publish_touch_credit(
    paths: DataFrame, root: str, grain: str, zone: str = UTC
) -> DataFrame:
    """Write ``touches``, the reports' detail table: one row per touch with its credit and date."""
    tables = {
        "touches": explode_labelled_touches(
            decode_paths(paths), grain, "path_id", zone=zone
        ),
        QUARANTINE: find_rejected_paths(paths),
    }
    return write_tables(root, tables)["touches"]


def publish_journeys(events: DataFrame, root: str) -> DataFrame:
    """Write one row per converting or open journey in a raw event log to ``journeys``."""
    journeys = summarize_journeys(number_journeys(add_channel_keys(events)))
    return write_tables(root, {"journeys": journeys})["journeys"]


def publish_audiences(audience: DataFrame, path: str) -> DataFrame:
    """Write one ``list=<product>`` partition per product, removing those of absent products.

    A product name that is not path-safe is hashed in the partition path; rows keep the original.
    """
    output_df = audience.selectExpr(
        "*",
        r"IF(product_name RLIKE r'\A[a-z][a-z0-9_-]{0,62}\z', product_name, "
        "concat('_', sha2(product_name, 256))) AS list",
    )
    writer = output_df.hint("rebalance", "list").write.option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, mode="overwrite", partitionBy="list")
    return (
        audience.sparkSession.read.schema(output_df.schema).parquet(path).drop("list")
    )

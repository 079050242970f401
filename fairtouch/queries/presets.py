"""Shared I/O helpers and standard settings for queries."""

from pyspark.sql import DataFrame, SparkSession

from fairtouch.functions.channels import PLATFORMS
from fairtouch.operators.events import APPLICATION_GOALS, CONTRACT_GOALS
from fairtouch.operators.paths import union_paths
from fairtouch.options import PathOptions, ReportWindow
from fairtouch.runtime import new_work_folder
from fairtouch.sources.tables import read_table, write_table

CONTRACT_OR_APPLICATION_GOALS = CONTRACT_GOALS + APPLICATION_GOALS
BANKING_PRODUCTS = ("cards", "loans", "deposits")
ALL_PRODUCTS = (*BANKING_PRODUCTS, "insurance", "leasing")

STANDARD_WINDOW = ReportWindow.parse(
    hold="2024-01-03", start="2024-01-10", finish="2024-01-25"
)
STANDARD_OPTIONS = PathOptions(
    STANDARD_WINDOW,
    CONTRACT_GOALS,
    ALL_PRODUCTS,
    PLATFORMS,
    converting=True,
    depth="profile",
)


def touch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event log."""
    return read_table(spark, data_dir, "touch_events")


def read_converting_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exported paths that ended in a conversion."""
    return read_table(spark, data_dir, "conversion_paths")


def read_all_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union converting and open paths, adding a ``converted`` flag."""
    return union_paths(
        read_converting_paths(spark, data_dir),
        read_table(spark, data_dir, "open_paths"),
    )


def resolve_output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """Return the ``name`` subfolder of ``output``, or a new work folder if ``output`` is unset."""
    return f"{output}/{name}" if output else new_work_folder(spark, name)


def save_output_table(df: DataFrame, output: str | None, name: str) -> DataFrame:
    """Overwrite the query's output table ``name`` and return the saved table."""
    return write_table(
        df, resolve_output_folder(df.sparkSession, output, name), replace=True
    )

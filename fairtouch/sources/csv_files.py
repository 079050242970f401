"""Read and write path and report CSVs. Round trips preserve all text and distinguish empty from null.

Path files are read line by line, so large files are splittable and a malformed line does not
affect others. Line breaks inside quoted values, which our own exports write, require ``multiline``.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from fairtouch.operators.credit import REPORTS
from fairtouch.runtime import materialize, run_concurrently

# Maps table column names to their header names in path files.
PATH_HEADER = {"user_pathr": "user_pathR", "timeline": "timeline"}

# The default nullValue also reads quoted empty fields as null, so use one absent from real data.
_NULL_SENTINEL = "\x00no value\x00"
_READER_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "columnPruning": False,
    "nullValue": _NULL_SENTINEL,
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the entire target, adds a header and preserves whitespace."""
    return df.write.mode("overwrite").options(
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        partitionOverwriteMode="static",
    )


def csv_reader(spark: SparkSession, multiline: bool = True) -> DataFrameReader:
    """Return a reader for :func:`csv_writer` output that fails on mismatched headers."""
    return spark.read.options(**_READER_OPTIONS, multiLine=multiline)


def write_paths(paths: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with the ``user_pathr`` and ``timeline`` columns as CSV."""
    csv_writer(paths.select(*PATH_HEADER).toDF(*PATH_HEADER.values())).csv(folder)


def read_paths(spark: SparkSession, folder: str, multiline: bool = False) -> DataFrame:
    """Read ``user_pathr`` and ``timeline`` from a CSV file or folder, ignoring other columns."""
    df = csv_reader(spark, multiline).csv(folder)
    source_columns = {name.lower(): name for name in df.columns}
    missing = [
        header for name, header in PATH_HEADER.items() if name not in source_columns
    ]
    if missing:
        raise ValueError(
            f"the CSV files in {folder} lack the column {' and '.join(missing)}"
        )
    return df.select(*(source_columns[name] for name in PATH_HEADER)).toDF(*PATH_HEADER)


def stream_paths(
    reader: DataStreamReader, folder: str, multiline: bool = False
) -> DataFrame:
    """Stream a folder of CSV files that contain only the two path columns, as exports do."""
    reader = reader.schema(", ".join(f"{name} string" for name in PATH_HEADER.values()))
    return (
        reader.options(**_READER_OPTIONS, multiLine=multiline)
        .csv(folder)
        .toDF(*PATH_HEADER)
    )


def write_reports(reports: DataFrame, root: str) -> None:
    """Overwrite the three report folders. Existing reports are preserved if computation fails."""
    reports = materialize(reports)

    def write_report(report: str, date_column: str | None) -> None:
        date_cols = [col("bucket").alias(date_column)] if date_column else []
        df = reports.filter(col("report") == report)
        csv_writer(df.select("channels", *date_cols, "shapley_value")).csv(
            f"{root}/{report}"
        )

    run_concurrently(
        reports.sparkSession,
        [partial(write_report, *entry) for entry in REPORTS.items()],
    )


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """Read the three report folders as ``report``, ``channels``, ``bucket``, ``shapley_value``."""

    def read_report(report: str, date_column: str | None) -> DataFrame:
        date_ddl = f"{date_column} string," if date_column else ""
        reader = csv_reader(spark).schema(
            f"channels string, {date_ddl} shapley_value double"
        )
        return reader.csv(f"{root}/{report}").selectExpr(
            f"'{report}' AS report",
            "channels",
            f"string({date_column or 'NULL'}) AS bucket",
            "shapley_value",
        )

    return reduce(
        DataFrame.unionByName, (read_report(*entry) for entry in REPORTS.items())
    )

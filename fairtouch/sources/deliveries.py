"""Path files from agencies, as a folder or as table rows with a whole CSV file in ``csv_text``.

Headers can differ between files, which Spark's CSV reader does not support.
"""

import os

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring,
    transform,
    when,
)

from fairtouch.functions.arrays import bind, items_after
from fairtouch.operators.skew import Lookup
from fairtouch.runtime import configured, materialize, repartition_if_few_files
from fairtouch.sources.csv_files import PATH_HEADER
from fairtouch.sources.files import Folder

_FIRST_LINE_PATTERN = r"\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
# Matches a field and its trailing comma. Quoted fields allow commas and backslash-escaped quotes.
_FIELD_PATTERN = r'("(?:\\"|[^"])*+"|[^,]*+),'
# Spark's default open cost of 4 MiB limits a task to 32 small files. Allow a few hundred, but no
# more, because a task retains each file's reader until it finishes.
_SMALL_FILES_CONF = {"spark.sql.files.openCostInBytes": 256 * 2**10}


def filter_valid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return deliveries whose header contains both path columns, in any order and case."""
    return deliveries.filter(isnull(_header_error()))


def find_invalid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return deliveries whose header is missing a path column, with the rejection ``reason``."""
    return deliveries.withColumn("reason", _header_error()).filter(isnotnull("reason"))


def parse_delivery_records(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Parse valid deliveries into one row per record: ``columns``, ``user_pathr`` and ``timeline``.

    Empty lines are skipped and extra fields ignored. Empty and missing fields become null.
    """
    text = replace("csv_text", lit("\r\n"), lit("\n"))
    lines = array_remove(split(text, "\n"), "").alias("_lines")
    # Parse lines before exploding them, or a downstream filter on a value would parse them again.
    records = transform(items_after(col("_lines"), lit(1)), _extract_path_fields)
    return (
        repartition_if_few_files(deliveries)
        .select(*columns, *_header_positions(_first_line()), lines)
        .select(*columns, inline(when(_has_required_columns(), records)))
        .withColumns({name: _unquote(col(name)) for name in PATH_HEADER})
    )


def write_deliveries(deliveries: DataFrame, folder: str) -> None:
    """Write each ``csv_text`` as a file under a new ``folder``, with a harmless trailing CRLF.

    Each file's path encodes its ID, which :func:`extract_file_id` recovers.
    """
    files_df = repartition_if_few_files(deliveries.select("csv_text", "file_id"))
    mounted_path = Folder(deliveries.sparkSession, folder).mounted_path()
    if mounted_path:
        _write_to_mounted_fs(files_df, mounted_path)
    else:
        files_df.write.partitionBy("file_id").text(folder, lineSep="\r\n")


def extract_file_id(path_column: str) -> Column:
    """Extract the ``file_id`` from the path of a file written by :func:`write_deliveries`."""
    return regexp_extract(path_column, r"/file_id=(-?[0-9]+)[/.][^/=]*$", 1).try_cast(
        "bigint"
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read records under ``folder`` as ``file``, ``text``, ``has_columns`` and both path columns.

    Lines end in LF or CRLF and are parsed independently, using each file's first non-empty line as
    its header. Files are read once: large ones are split across tasks, and small ones share a task.
    """
    lines_df = spark.read.text(
        folder, lineSep="\n", recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS file",
        "IF(endswith(value, '\\r'), left(value, length(value) - 1), value) AS text",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
    )
    with configured(spark, _SMALL_FILES_CONF):
        lines_df = materialize(lines_df.filter("text != ''"))
    headers_df = lines_df.groupBy("file").agg(
        F.min(struct("place", "text")).alias("header")
    )
    headers_df = headers_df.select(
        "file",
        col("header.place").alias("header_place"),
        *_header_positions(col("header.text")),
    )
    return (
        Lookup(headers_df)
        .join(lines_df, ["file"])
        .filter("place != header_place")
        .select(
            "file",
            "text",
            _has_required_columns(),
            inline(array(_extract_path_fields(col("text")))),
        )
        .withColumns({name: _unquote(col(name)) for name in PATH_HEADER})
    )


def _write_to_mounted_fs(files_df: DataFrame, root: str) -> None:
    """Write each partition's files to one subfolder and commit it with an atomic rename.

    Spark's writer needs a folder per file and commits them sequentially. On a mounted file system,
    Hadoop without its native library also spawns a process for every folder, file and checksum.
    """

    def write_partition(rows) -> None:
        task = TaskContext.get()
        temp_dir = f"{root}/.draft-{task.taskAttemptId()}"
        target_dir = f"{root}/{task.partitionId()}"
        os.mkdir(temp_dir)
        for index, (file_id, content) in enumerate(rows):
            with open(f"{temp_dir}/file_id={file_id}.{index}.csv", "xb") as file:
                file.writelines([content or b"", b"\r\n"])
        try:
            os.rename(temp_dir, target_dir)
        except OSError:
            # Another attempt at this task may have finished first.
            if not os.path.isdir(target_dir):
                raise

    os.makedirs(root)
    files_df.select("file_id", col("csv_text").cast("binary")).foreachPartition(
        write_partition
    )


def _header_error() -> Column:
    positions = zip(PATH_HEADER, _header_positions(_first_line()))
    return coalesce(
        *(when(position == 0, f"no_{name}") for name, position in positions)
    )


def _first_line() -> Column:
    return regexp_extract("csv_text", _FIRST_LINE_PATTERN, 1)


def _header_positions(header_line: Column) -> list[Column]:
    """Return the first 1-based position of each path column in the header, or 0 if missing."""

    def find_position(header: str) -> Column:
        pattern = rf'(?i)\A("?){header}\1\z'
        return array_position(
            transform(_split_csv_line(header_line), lambda x: x.rlike(pattern)), True
        )

    return [
        find_position(header).cast("int").alias(f"_{name}")
        for name, header in PATH_HEADER.items()
    ]


def _has_required_columns() -> Column:
    return (least(*(f"_{name}" for name in PATH_HEADER)) > 0).alias("has_columns")


def _extract_path_fields(line: Column) -> Column:
    """Extract the fields of a line at the row's :func:`_header_positions`."""

    def build_struct(fields: Column) -> Column:
        return struct(
            *(get(fields, col(f"_{name}") - 1).alias(name) for name in PATH_HEADER)
        )

    return bind(_split_csv_line(line), build_struct)


def _split_csv_line(line: Column) -> Column:
    quote_aware_split = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
    return when(line.contains('"'), quote_aware_split).otherwise(split(line, ","))


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = replace(
        substring(field, lit(2), length(field) - 2), lit('\\"'), lit('"')
    )
    return nullif(when(is_quoted, unquoted).otherwise(field), lit(""))

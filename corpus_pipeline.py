"""Pipeline that turns a raw corpus into packed training windows.

The stages filter toxic documents, drop near-duplicates, remove repeated passages, resample sources
by weight, and pack the result. Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the
input table directory, and all but the last preserve their input columns. All columns are nullable,
and an empty corpus produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, min_by, struct, when

from fairtouch.llm import queries
from fairtouch.llm.frames import unique_column_name, lookup_join
from fairtouch.llm.mixing import cyclic_weights, mix_sources, prose_weight, repeat_rows
from fairtouch.llm.packing import assemble_windows
from fairtouch.llm.simhash_dedup import simhash_groups
from fairtouch.llm.substring_dedup import remove_repeated_passages
from fairtouch.llm.words import word_count
from fairtouch.runtime import (
    materialize_with_metrics,
    new_work_folder,
    repartition_if_few_files,
)
from fairtouch.sources.tables import table_path, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows classified as toxic. Null text is scored as an empty string."""
    score = queries.toxicity_model(spark, sf_dir).score(col("text"))
    return repartition_if_few_files(docs).filter(score < queries.DECISION_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each SimHash group, ordered by ``doc_id`` and then ``text``.

    Rows with a null id are not grouped and are always kept. Null and empty texts share one group.
    """
    groups = simhash_groups(docs, shingle_words=3, max_distance=3).dropna(
        subset="doc_id"
    )
    duplicate_ids, metrics = materialize_with_metrics(
        groups.groupBy("doc_id", expr("doc_id = component_id AS leads"))
        .count()
        .filter("NOT leads OR count > 1"),
        repeated_leaders=count_if("leads"),
    )
    leader_col = unique_column_name(docs, "leads")
    flagged = lookup_join(docs, col("doc_id"), duplicate_ids.drop("count"), leader_col)
    unique_docs = flagged.filter(col(leader_col).isNull()).drop(leader_col)
    if not metrics["repeated_leaders"]:
        return unique_docs
    first_row = min_by(struct("*"), struct("text")).alias("row")
    return unique_docs.union(
        flagged.filter(leader_col)
        .drop(leader_col)
        .groupBy("doc_id")
        .agg(first_row)
        .select("row.*")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word passages seen in earlier documents, dropping documents that lose all words."""
    deduped = remove_repeated_passages(
        _wrap_row_as_struct(docs, "doc_id", "text"), window=13
    )
    is_modified = col("n_removed") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = when(is_modified, F.length("text")).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", length)
    remaining = deduped.filter(~is_modified | expr("n_removed < n_words"))
    return remaining.select(row.alias("row")).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents get one row per copy."""
    text = col("row.text")
    weights = cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    wrapped = _wrap_row_as_struct(docs, "doc_id", "source")
    mixed = mix_sources(wrapped, weights, word_count(text), prose_weight(text))
    return repeat_rows(mixed, col("copies")).select("row.*")


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including repeats, into 1,024-token windows; return each piece with its ids."""
    return queries.packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents``, materializing each stage's output for the next."""
    work_dir = new_work_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write the training windows to a new Parquet table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="where to write the windows")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    write_table(assemble_windows(run(spark, args.tables)), args.output)


def _wrap_row_as_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a full ``row`` struct, avoiding collisions with operator columns."""
    return docs.select(*columns, struct("*").alias("row"))


if __name__ == "__main__":
    main()

"""Predefined queries that run the corpus operators on a directory of ``<table>.parquet`` tables."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    expr,
    floor,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    sha2,
    transform,
    trim,
)

from fairtouch.llm.embedding_dedup import embedding_groups
from fairtouch.llm.learning import is_held_out
from fairtouch.llm.mixing import cyclic_weights, mix_sources, prose_weight
from fairtouch.llm.packing import pack_documents
from fairtouch.llm.quality import score_quality, train_quality
from fairtouch.llm.simhash_dedup import simhash_groups
from fairtouch.llm.substring_dedup import remove_repeated_passages
from fairtouch.llm.token_files import read_documents, write_token_files
from fairtouch.llm.tokens import tokenizer_file
from fairtouch.llm.top_k import exact_top_k
from fairtouch.llm.toxicity import ToxicityModel, train_toxicity
from fairtouch.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    url_host,
    url_path,
)
from fairtouch.llm.vectors import is_finite
from fairtouch.llm.words import WHITESPACE_CHARS, word_count
from fairtouch.operators.skew import Lookup
from fairtouch.runtime import materialize, new_work_folder, repartition_if_few_files
from fairtouch.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (1, 2, 3)
DECISION_SCORE = 0.5
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages found in earlier documents and return a hash of the remaining text."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir), window=13)
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), f"[{WHITESPACE_CHARS}]+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label vectors at a cosine similarity of 0.93 and pick one to keep per group."""
    return embedding_groups(
        _read_table(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a reweighted mix the size of the corpus."""
    text = col("text")
    docs = repartition_if_few_files(
        _read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )
    metric_columns = {"size": word_count(text), "quality": prose_weight(text)}
    docs = materialize(docs.withColumns(metric_columns).drop("text"))
    mixed = mix_sources(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), *map(col, metric_columns)
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def token_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token ids, then read back each document's offset and checksum."""
    output_dir = new_work_folder(spark, "token-files")
    write_token_files(
        _read_table(spark, data_dir, "documents"), output_dir, tokenizer_file(TOKENIZER)
    )
    return read_documents(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, using source as host and language as path since there is no URL."""
    docs = repartition_if_few_files(_read_table(spark, data_dir, "documents"))
    model = train_quality(docs, _training_labels(spark, data_dir, "quality"))
    scored = score_quality(docs, model, col("source"), concat("lang", lit("/")))
    return scored.select(
        "doc_id",
        (col("score") >= DECISION_SCORE).alias("kept"),
        "score",
        "text_score",
        "host_posterior",
        "path_posterior",
    )


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each web page's text, with a prior from its URL's host and folder."""
    model = train_quality(
        _read_texts(spark, data_dir), _training_labels(spark, data_dir, "quality")
    )
    pages = _read_table(spark, data_dir, "pages").withColumn(
        "text", _extract_page_text(col("html"))
    )
    url = col("url")
    scored = score_quality(
        pages, model, url_host(url), url_path(url), id_column="page_id"
    )
    return scored.withColumn("kept", col("score") >= DECISION_SCORE)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its path template.

    A page whose path ends in the id of a labelled document inherits that document's quality label.
    """
    doc_id = regexp_extract(url_path(col("url")), "/([0-9]++)[^0-9]*+$", 1).try_cast(
        "long"
    )
    pages = _read_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    labels = (
        _read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("good"))
    )
    labelled = Lookup(labels).join(pages, ["doc_id"], "left", rescanned=True)
    classified = classify_urls(labelled, expr("good = 0"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "bad_share"
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    score = toxicity_model(spark, data_dir).score(col("text"))
    scored = _read_texts(spark, data_dir).select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= DECISION_SCORE).cast("int"))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint documents over 3-word shingles and group them within a Hamming distance of 3."""
    groups = simhash_groups(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize vectors to steps of 1/256 and find every 50th one's top 5 dot-product neighbours."""
    quantized = transform("embedding", lambda x: floor(256 * x.cast("double")))
    vectors = _read_table(spark, data_dir, "embeddings").filter(
        is_finite(col("embedding"))
    )
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    return exact_top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences that each reflect the corpus's source mix."""
    return packed_pieces(_read_table(spark, data_dir, "documents")).drop("ids")


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 1,024-token sequences and return each chunk's token ids and checksum."""
    return pack_documents(docs, tokenizer_file(TOKENIZER), window=1024).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "copy",
        "ids",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents that aren't held out."""
    docs = _read_table(spark, data_dir, "documents")
    return train_toxicity(docs, _training_labels(spark, data_dir, "toxic"))


def get_duckdb_sql(name: str) -> str:
    """Return a query's DuckDB SQL equivalent. Only available for queries expressible in SQL."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_few_files(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    labels = _read_table(spark, data_dir, "labels").filter(~is_held_out(col("doc_id")))
    return labels.select("doc_id", col(column).alias("label"))


def _extract_page_text(html: Column) -> Column:
    """Extract a page's text by stripping its head, scripts, navigation, comments and tags."""
    boilerplate_pattern = r"(?is)<!--.*?(?:-->|\z)|<(head|script|style|nav|aside|footer)\b.*?(?:</\1\s*>|\z)"
    content = regexp_replace(
        regexp_replace(html, boilerplate_pattern, ""), r"(?i)<(p|br|div)\b[^<>]*>", "\n"
    )
    return regexp_replace(content, "<[^<>]*>", "")

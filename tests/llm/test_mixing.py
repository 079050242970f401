import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from fairtouch.llm.frames import with_exclusive_prefix_sums
from fairtouch.llm.mixing import cyclic_weights, mix_sources, prose_weight, repeat_rows
from fairtouch.llm.words import word_count
from fairtouch.runtime import configured, create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    uses_python_udf,
    split_words,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def mix(docs_df, weights_df=None, **options):
    weights_df = (
        cyclic_weights(docs_df, (1, 2, 3)) if weights_df is None else weights_df
    )
    text = col("text")
    return mix_sources(
        docs_df, weights_df, word_count(text), prose_weight(text), **options
    )


def water_filling(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        level = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            source
            for source, weight in uncapped_weights.items()
            if level * weight > 3 * source_sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: level * weight for source, weight in uncapped_weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * source_sizes[source]
            del uncapped_weights[source]


def generate_corpus():
    rng = random.Random(1)
    doc_counts = {
        "web": 500,
        "Zeta": 60,
        "books": 45,
        "": 2,
        "é": 20,
        "\uffff": 90,
        "🙂": 30,
        None: 70,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (i, generate_text(rng, rng.randrange(1, 30)), source)
        for i, source in enumerate(sources)
    ]
    rows += [(-i - 1, text, "web") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [*rows, (-20, None, "hollow"), (None, "no id", "web"), rows[0]]


def test_mix_meets_targets_caps_epochs_and_is_deterministic(spark, either_size):
    rows, source_sizes = generate_corpus(), Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    with configured(spark, NO_COALESCE_CONF):
        mixed_df = mix(documents(spark, rows))
        result = mixed_df.collect()
    assert not uses_python_udf(mixed_df)
    assert len(result) == len(rows)
    for source, target in water_filling(source_sizes).items():
        source_rows = [row for row in result if row.source == source]
        assert all(
            row.size == len(split_words(row.text)) and row.plan == "extra"
            for row in source_rows
        )
        assert {row.source_size for row in source_rows} == {source_sizes[source]}
        assert source_rows[0].target == pytest.approx(target)
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= 15
        epochs = target // max(source_sizes[source], 1)
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 3)}
    rerun_df = repeat_rows(
        mix(documents(spark, rows[::-1], partitions=7)), col("copies")
    )
    expected_copies = Counter(row.doc_id for row in result for _ in range(row.copies))
    assert Counter(row.doc_id for row in rerun_df.collect()) == expected_copies


def test_sampling_probability_is_weighted_by_quality(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'web' AS source", "id % 3 AS kind"
    )
    weights_df = create_local_df(spark, [("web", 1.0)], "source string, weight double")
    quality = expr("CASE kind WHEN 0 THEN 1D WHEN 1 THEN 4D END")
    mixed_df = mix_sources(docs_df, weights_df, lit(1), quality, budget_share=0.1)
    sample_counts = dict(mixed_df.groupBy("kind").sum("copies").collect())
    assert (sum(sample_counts.values()), sample_counts[2]) == (3000, 0)
    assert 1 - sample_counts[1] / 10_000 == pytest.approx(
        (1 - sample_counts[0] / 10_000) ** 4, abs=0.03
    )


def test_downweights_low_quality_text_and_skips_unweighted_sources(spark):
    docs_df = documents(spark, [(1, "a " * 100_000, "web"), (2, "b### c$$$", "junk")])
    prose_row, low_quality_row = (
        docs_df.orderBy("doc_id").select(prose_weight(col("text"))).collect()
    )
    assert prose_row[0] == 1 > 10 * low_quality_row[0]
    weights_df = create_local_df(
        spark, [("web", 2), ("absent", 5)], "source string, weight int"
    )
    assert dict(mix(docs_df, weights_df).select("source", "copies").collect()) == {
        "web": 1,
        "junk": 0,
    }


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_empty_or_null_input(spark, rows):
    assert mix(documents(spark, rows)).select("target", "copies").collect() == [
        (0, 0)
    ] * len(rows)


def test_prefix_sums_carry_across_range_partitions(spark):
    df = spark.range(3000).selectExpr("id", "IF(id % 2 = 0, NULL, id % 7) AS key")
    with configured(spark, NO_COALESCE_CONF):
        result = (
            with_exclusive_prefix_sums(df, ["key"], ["id"], before=col("id"))
            .orderBy("id")
            .collect()
        )
    expected_sums = Counter()
    for row in result:
        assert row.before == expected_sums[row.key]
        expected_sums[row.key] += row.id


def test_skips_long_documents_that_exceed_remaining_budget(spark):
    docs_df = spark.range(4000).selectExpr("id AS doc_id", "id DIV 200 AS source")
    size = expr("IF(doc_id % 50 = 0, 5000, 5 + doc_id % 40)")
    mixed_df = mix_sources(
        docs_df, cyclic_weights(docs_df, [1]), size, lit(1.0), budget_share=0.05
    )
    target_error = F.abs(F.sum(expr("copies * size")) - F.max("target"))
    assert (
        max(row[1] for row in mixed_df.groupBy("source").agg(target_error).collect())
        <= 22
    )


def test_partially_samples_large_groups_with_duplicate_ids(spark, either_size):
    rows = [(7, "a b c d", "one id")] * 300 + [
        (i, "a b", "one id") for i in range(10, 30)
    ]
    rows += [(None, f"a b c w{i}", "no id") for i in range(300)]
    rows += [(8, "a " * (i % 4 + 1), None) for i in range(300)]

    def collect_mix(rows, partitions):
        return mix(documents(spark, rows, partitions), budget_share=0.4).collect()

    with configured(spark, NO_COALESCE_CONF):
        result = collect_mix(rows, 3)
    assert Counter((row.doc_id, row.text, row.source) for row in result) == Counter(
        rows
    )
    for source in ("one id", "no id", None):
        source_rows = [row for row in result if row.source == source]
        assert (
            abs(
                sum(row.copies * row.size for row in source_rows)
                - source_rows[0].target
            )
            <= 2
        )
    assert sorted(map(str, collect_mix(rows[::-1], 7))) == sorted(map(str, result))

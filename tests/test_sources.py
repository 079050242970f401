"""Test CSV I/O, schema validation, the table store and scratch directories."""

import random
from datetime import datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, lit, raise_error, spark_partition_id

from fairtouch.runtime import CHECKPOINT_SETTING, configured, get_shared_folder
from fairtouch.settings import SMALL_FILE_BYTES
from fairtouch.sources.csv_files import read_paths, write_paths
from fairtouch.sources.deliveries import read_records, write_deliveries, extract_file_id
from fairtouch.sources.files import Folder
from fairtouch.sources.ledger import Ledger
from fairtouch.sources.tables import conform_to_schema
from tests.support import (
    assert_same_rows,
    create_table_df,
    create_paths_df,
    physical_plan,
    stopping_at_commit,
)


@pytest.mark.parametrize(
    ("breaks", "multiline"), [([], False), (["\n", "\r", "\r\n"], True)]
)
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path, breaks, multiline):
    # Generate random strings from characters that have special meaning in CSV.
    rng, tokens = random.Random(5), [
        "a",
        " ",
        "\t",
        '"',
        "\\",
        ",",
        "#",
        "я",
        "null",
        *breaks,
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(600)]
    texts += [None, ""] * 20
    paths = [(rng.choice(texts), rng.choice(texts)) for _ in range(1500)]
    write_paths(create_paths_df(spark, paths).coalesce(2), str(tmp_path / "paths"))
    assert_same_rows(read_paths(spark, str(tmp_path / "paths"), multiline), paths)


@pytest.mark.parametrize("read", [read_paths, read_records])
@pytest.mark.parametrize("repeats", [1, 3_000])
def test_malformed_csv_parses_consistently_across_file_sizes(
    spark, tmp_path, read, repeats
):
    # Include mixed line endings and a line truncated inside a quoted field.
    csv_body = 'A,1\n"B,x",2\r\n"cut\nC,3\n' * repeats
    (tmp_path / "paths.csv").write_bytes(f"user_pathR,timeline\r\n{csv_body}".encode())
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        paths = (
            read(spark, str(tmp_path))
            .withColumn("task", spark_partition_id())
            .collect()
        )
    complete_rows = [(row.user_pathr, row.timeline) for row in paths if row.timeline]
    assert_same_rows(complete_rows, [("A", "1"), ("B,x", "2"), ("C", "3")] * repeats)
    assert len(paths) == 4 * repeats
    assert (len({row.task for row in paths}) > 1) == (repeats > 1)


def test_small_files_share_partitions_and_are_not_rescanned(
    spark, tmp_path, either_size
):
    parallelism = spark.sparkContext.defaultParallelism
    for i in range(100 * parallelism):
        (tmp_path / f"{i}.csv").write_text(f"timeline,user_pathR\n{i},A\n")
    records_df = read_records(spark, str(tmp_path)).select("user_pathr", "timeline")
    assert "FileScan" not in physical_plan(records_df)
    assert records_df.rdd.getNumPartitions() <= 2 * parallelism
    assert_same_rows(records_df, [("A", str(i)) for i in range(100 * parallelism)])


def test_writes_one_file_per_delivery_in_shared_directories(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    texts = [f"user_pathR,timeline\r\nя,{i}\n" for i in range(5 * parallelism)]
    rows = [
        {"file_id": file_id, "csv_text": text} for file_id, text in enumerate(texts)
    ]
    write_deliveries(
        create_table_df(spark, "path_files", rows), str(tmp_path / "new files")
    )
    files = [path for path in (tmp_path / "new files").rglob("*") if path.is_file()]
    assert len({file.parent for file in files}) <= parallelism
    assert sorted(file.read_bytes().decode() for file in files) == sorted(
        f"{x}\r\n" for x in texts
    )


@pytest.mark.parametrize("mounted", [True, False])
def test_delivery_ids_are_preserved_across_filesystems(spark, tmp_path, mounted):
    texts = {
        -1: "user_pathR,timeline\nA,1",
        2: "\ntimeline,user_pathR\n2,B\r",
        3: "",
        4: None,
    }
    rows = [{"file_id": file_id, "csv_text": text} for file_id, text in texts.items()]
    output_dir = str(tmp_path / "files") if mounted else "viewfs://deliveries/in/files"
    with configured(
        spark, {"fs.viewfs.mounttable.deliveries.link./in": tmp_path.as_uri()}
    ):
        write_deliveries(create_table_df(spark, "path_files", rows), output_dir)
        records_df = read_records(spark, output_dir).select(
            extract_file_id("file"), "user_pathr"
        )
        assert_same_rows(records_df, [(-1, "A"), (2, "B\r")])


def test_conform_to_schema_reports_missing_columns_and_type_mismatches(spark):
    events_df = (
        create_table_df(spark, "touch_events", [])
        .drop("goal")
        .withColumn("ts_ms", lit("1"))
    )
    with pytest.raises(
        ValueError, match="ts_ms must be bigint but is string; goal .* absent"
    ):
        conform_to_schema(events_df, "touch_events")


def test_conform_to_schema_casts_zoned_timestamps_and_narrow_integers(spark):
    events_df = spark.sql(
        "SELECT 1 event_id, timestamp_micros(1710037800000001) ts, 2 user_id"
    )
    conformed_df = conform_to_schema(
        events_df.withColumn("event_type", lit("view")), "events"
    )
    assert conformed_df.dtypes == create_table_df(spark, "events", []).dtypes
    assert conformed_df.first().ts == datetime(2024, 3, 10, 2, 30, microsecond=1)


def test_cluster_requires_shared_checkpoint_directory():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(
            make_cluster_session({CHECKPOINT_SETTING: "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_cluster_session({}))


def test_folder_discards_only_children_with_generated_names(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    generated_name = folder.new_child("own")
    for name in (generated_name, "foreign"):
        (tmp_path / name).mkdir()
        folder.discard(name)
    assert folder.names() == ["foreign"]


def test_failed_load_leaves_tables_unchanged_and_can_be_retried(spark, tmp_path):
    store = Ledger(spark, tmp_path)
    load = store.begin("first")
    load.append("log", spark.range(1))
    load.commit()

    load = store.begin("second")
    load.append("log", spark.range(1, 2))
    load.replace("state", spark.range(1).select(raise_error("stopped").cast("long")))
    with pytest.raises(Exception, match="stopped"):
        load.commit()
    assert_same_rows(store.read("log"), [[0]])
    assert store.begin("first") is None
    assert store.begin("second") is not None


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path):
    first_load, second_load = (
        Ledger(spark, tmp_path).begin(load_id) for load_id in "ab"
    )
    first_load.commit()
    with pytest.raises(FileExistsError):
        second_load.commit()


def test_add_rewrites_only_affected_partitions(spark, tmp_path):
    store = Ledger(spark, tmp_path)
    for load_id, ids_df in {
        "first": spark.range(4),
        "second": spark.range(3, 5),
    }.items():
        load = store.begin(load_id)
        load.add(
            "sums",
            ids_df.withColumn("value", lit(1).cast("long")),
            ["id"],
            expr("id div 2"),
        )
        load.commit()
    assert_same_rows(store.read("sums"), [(0, 1), (1, 1), (2, 1), (3, 2), (4, 1)])
    assert len(list(tmp_path.glob("sums/*/part=0"))) == 1


def test_long_running_store_cleans_up_old_state_versions(spark, tmp_path):
    store = Ledger(spark, tmp_path)
    for i in range(14):
        load = store.begin(str(i))
        load.replace("state", spark.range(i, i + 1, numPartitions=1))
        load.commit()
    assert_same_rows(store.read("state"), [[13]])
    assert (
        len(list(tmp_path.glob("state/*")))
        == len(list(tmp_path.glob("_commits/0*")))
        == 11
    )


def test_expired_versions_from_previous_runs_are_listed_as_unused(spark, tmp_path):
    for i in range(13):
        load = Ledger(spark, tmp_path).begin(str(i))
        load.replace("state", spark.range(1, numPartitions=1))
        load.commit()
    oldest_dirs = sorted(map(str, tmp_path.glob("state/*")))[:2]
    assert Ledger(spark, tmp_path).unused_folders() == oldest_dirs


def test_compaction_merges_small_appends_and_skips_large_files(spark, tmp_path):
    def append(df, load_id):
        load = Ledger(spark, tmp_path).begin(load_id)
        load.append("whole", df)
        load.append("divided", df, expr("pmod(id, 2)"))
        load.commit()

    with configured(spark, {SMALL_FILE_BYTES.key: 2_000}):
        append(spark.range(-5_000, 0, numPartitions=1), "backfill")
        for i in range(14):
            append(spark.range(i, i + 1, numPartitions=1), str(i))
        with stopping_at_commit(published=False):
            append(spark.range(14, 15), "last")
        append(spark.range(14, 15), "last")

    store = Ledger(spark, tmp_path)
    for table, num_partitions in {"whole": 1, "divided": 2}.items():
        table_df = store.read(table)
        assert_same_rows(table_df, spark.range(-5_000, 15))
        versions = sorted(
            int(file.split(f"/{table}/")[1][:6]) for file in table_df.inputFiles()
        )
        assert versions == [1] * num_partitions + [16] * num_partitions
    even_ids_df = store.begin("next").stored("divided", spark.range(0), parts=[0])
    assert_same_rows(even_ids_df, spark.range(-5_000, 15, 2))

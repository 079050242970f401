"""Incremental tables match a full recompute after retries and interrupted loads."""

import pytest

from fairtouch.plans.incremental import (
    ConversionPathTable,
    DeliveredCredit,
    TouchDateReport,
)
from fairtouch.queries.definitions import load_statements
from fairtouch.sources.replay import split_by_arrival
from fairtouch.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_channel,
    data_dir,
    make_event,
    create_table_df,
    ms_to_datetime,
    count_parquet_rows,
    run_sql,
    scanned_folders,
    stopping_at_commit,
)

TABLES = [
    (TouchDateReport, "incremental_report_merge"),
    (DeliveredCredit, "redelivered_files_merge"),
    (ConversionPathTable, "incremental_journey_upsert"),
]


@pytest.mark.parametrize(("kind", "definition"), TABLES)
def test_handles_interrupted_duplicate_and_out_of_order_loads(
    spark, tmp_path, kind, definition
):
    source_df = read_table(spark, data_dir("sf0.001"), kind.table)
    (first_id, first_df), (second_id, second_df) = split_by_arrival(
        source_df, kind.arrival_column, 2
    )
    kind(spark, tmp_path).apply(second_df, second_id)
    with stopping_at_commit(published=False):
        kind(spark, tmp_path).apply(first_df, first_id)
    for load_df, load_id in ((first_df, first_id), (second_df, second_id)):
        kind(spark, tmp_path).apply(load_df, load_id)
    kind(spark, tmp_path).replay(source_df, loads=2)

    expected = run_sql(load_statements()[definition], data_dir("sf0.001"))
    assert_same_rows(kind(spark, tmp_path).read(), expected)


@pytest.mark.parametrize(("kind", "definition"), TABLES)
def test_small_file_compaction_preserves_results(
    spark, tmp_path, monkeypatch, kind, definition
):
    monkeypatch.setattr("fairtouch.sources.ledger._MERGED_LOADS", (4, 2))
    table = kind(spark, tmp_path)
    table.replay(read_table(spark, data_dir("sf0.001"), kind.table), loads=5)
    assert_same_rows(
        table.read(), run_sql(load_statements()[definition], data_dir("sf0.001"))
    )


def test_redelivered_file_retracts_its_previous_credit(spark, tmp_path):
    report = DeliveredCredit(spark, tmp_path)

    def deliver_file(file_id, name, text):
        row = {
            "file_id": file_id,
            "file_name": name,
            "delivered_at": ms_to_datetime(0),
            "csv_text": text,
        }
        report.apply(create_table_df(spark, "path_files", [row]), str(file_id))

    deliver_file(1, "x", "user_pathR,timeline\nA=>B=>C,1")
    deliver_file(2, "y", "user_pathR,timeline\nA,1")
    deliver_file(3, "y", "no,header")
    assert_same_rows(report.read(), [("A", 4 / 3, 2), ("B", 1 / 3, 1), ("C", 1 / 3, 1)])
    assert_same_rows(report.ledger.read("quarantine").select("file_id"), [[3]])
    deliver_file(4, "x", "user_pathR,timeline\n")
    assert report.read().collect() == [("A", 1.0, 1)]


def test_late_events_rebuild_only_affected_paths(spark, tmp_path):
    table = ConversionPathTable(spark, tmp_path)
    touches = [
        make_event(ts_ms, 1, ts_ms, source)
        for ts_ms, source in {10: "a", 30: "b", 50: "c"}.items()
    ]
    conversions = [make_event(ts_ms, 1, ts_ms, goal="1") for ts_ms in (20, 40, 60)]
    table.apply(
        create_table_df(spark, "touch_events", touches + conversions[1:]), "on time"
    )
    table.apply(create_table_df(spark, "touch_events", conversions[:1]), "late")

    expected = [
        (ms + 10, 1, 1, make_channel(s), str(ms)) for ms, s in zip((10, 30, 50), "abc")
    ]
    assert_same_rows(table.read(), expected)
    assert_same_rows(
        table.ledger.read("paths").filter("load = 2").select("event_id"), [[20], [40]]
    )
    table.compact("compaction")
    assert table.ledger.read("paths").count() == 3
    assert_same_rows(table.read(), expected)


def test_replay_processes_only_new_rows(spark, tmp_path):
    source_df = read_table(spark, data_dir("sf0.001"), "conversion_paths")
    with stopping_at_commit(published=True):
        TouchDateReport(spark, tmp_path).replay(
            source_df.filter("exported_at < '2024-01-20'")
        )
    report = TouchDateReport(spark, tmp_path)
    for _ in range(2):
        report.replay(source_df, loads=2)
    expected = run_sql(
        load_statements()["incremental_report_merge"], data_dir("sf0.001")
    )
    assert_same_rows(report.read(), expected)
    with pytest.raises(ValueError, match="were replayed"):
        report.replay(source_df.union(source_df.limit(1)))


@pytest.mark.parametrize(
    ("kind", "latest"),
    [
        (ConversionPathTable, "goal = '1' AND src = 'ga'"),
        (DeliveredCredit, "length(csv_text) > 500"),
    ],
)
def test_small_load_reads_and_writes_only_a_fraction_of_history(
    spark, tmp_path, kind, latest
):
    source_df = read_table(spark, data_dir("sf0.01"), kind.table)
    table = kind(spark, tmp_path)
    key = source_df.columns[0]
    table.apply(source_df, "history")
    new_row = source_df.filter(latest).orderBy(key).tail(1)[0].asDict() | {key: 2**60}
    with scanned_folders() as scanned:
        table.apply(create_table_df(spark, kind.table, [new_row]), "small")
    history_count = count_parquet_rows(tmp_path, ["*/000001-*"]) - count_parquet_rows(
        tmp_path, ["report/000001-*"]
    )
    scanned_history = [name for name in scanned if not name.startswith("report")]
    assert 0 < count_parquet_rows(tmp_path, scanned_history) < history_count / 5
    assert (
        count_parquet_rows(tmp_path, ["*/000002-*"])
        - count_parquet_rows(tmp_path, ["report/000002-*"])
        < history_count / 20
    )

"""Tests for batch job output, input validation and rerun behavior."""

from dataclasses import replace
from datetime import date

import pytest

from fairtouch.functions.times import DAY_MS
from fairtouch.options import ReportWindow
from fairtouch.plans import publishing
from fairtouch.plans.attribution import (
    attribute_delivered_files,
    attribute_events,
    attribute_path_files,
    build_event_reports,
)
from fairtouch.plans.backfill import WeeklyReportStore, consecutive_weeks
from fairtouch.plans.ingest import EventStore
from fairtouch.plans.path_export import export_event_paths, export_history_paths
from fairtouch.plans.requests import run_requests
from fairtouch.queries.presets import STANDARD_OPTIONS
from fairtouch.runtime import configured, create_local_df
from fairtouch.sources.csv_files import csv_reader, read_paths, read_reports
from fairtouch.sources.tables import read_table
from tests.support import (
    T0,
    assert_same_rows,
    make_channel,
    data_dir,
    make_event,
    create_table_df,
)

IN_WINDOW = T0 + 12 * DAY_MS


def write_csv_files(folder, *contents):
    folder.mkdir()
    for index, text in enumerate(contents):
        (folder / f"{index}.csv").write_bytes(text.encode())
    return str(folder)


def read_csv_headers(folder):
    return {file.read_text().splitlines()[0] for file in folder.glob("*.csv")}


def test_main_job_overwrites_reports_and_quarantines_invalid_rows(spark, tmp_path):
    output_dir = tmp_path / "out"
    first_input = write_csv_files(tmp_path / "earlier", "user_pathR,timeline\nZ,0\n")
    second_input = write_csv_files(
        tmp_path / "later", "id,Timeline,user_pathR\r\n1,0,A\r\n2,x,B\r\n", ""
    )
    for input_dir in (first_input, second_input):
        attribute_path_files(spark, input_dir, str(output_dir), "YEAR")

    assert_same_rows(
        read_reports(spark, str(output_dir)),
        [
            ("general", "A", None, 1.0),
            ("date_touch", "A", "1970", 1.0),
            ("date_conv", "A", "1970", 1.0),
        ],
    )
    assert read_csv_headers(output_dir / "general") == {"channels,shapley_value"}
    assert read_csv_headers(output_dir / "date_touch") == {
        "channels,date_touch,shapley_value"
    }
    assert read_csv_headers(output_dir / "date_conv") == {
        "channels,date_conv,shapley_value"
    }
    assert_same_rows(
        spark.read.parquet(str(output_dir / "quarantine")), [("B", "x", "bad_time")]
    )


@pytest.mark.parametrize(
    ("files", "grain", "complaint"),
    [
        (["user_pathR,timeline\nA,0\n"], "week", "unknown grain"),
        (["user_path,timeline\nA,0\n"], "day", "lack the column user_pathR"),
        (
            ["user_pathR,timeline\nA,0\n", "timeline,user_pathR\n0,A\n"],
            "day",
            "CSV header",
        ),
        (["user_pathR,timeline\nA,0\n", "user_pathR\nA\n"], "day", "CSV header"),
    ],
)
def test_main_job_rejects_invalid_input_before_writing(
    spark, tmp_path, files, grain, complaint
):
    input_dir = write_csv_files(tmp_path / "in", *files)
    with pytest.raises(Exception, match=complaint):
        attribute_path_files(spark, input_dir, str(tmp_path / "out"), grain)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("converting", [True, False])
def test_event_reports_match_exported_path_reports(spark, tmp_path, converting):
    raw_dir, paths_dir, event_reports_dir, path_reports_dir = (
        str(tmp_path / name) for name in "abcd"
    )
    events = read_table(spark, data_dir("sf0.001"), "touch_events")
    events.filter("NOT contains(to_json(struct(*)), '=>')").write.parquet(raw_dir)
    options = replace(STANDARD_OPTIONS, converting=converting, depth="ad")

    attribute_events(spark, raw_dir, event_reports_dir, options, "second", "Asia/Tokyo")
    export_event_paths(spark, raw_dir, paths_dir, options)
    attribute_path_files(spark, paths_dir, path_reports_dir, "second", "Asia/Tokyo")
    assert read_reports(spark, event_reports_dir).count() > 50
    assert_same_rows(
        read_reports(spark, event_reports_dir), read_reports(spark, path_reports_dir)
    )


def test_export_quarantines_ambiguous_paths_and_overwrites_output(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    output_dir = tmp_path / "out"
    events = [make_event(1, 1, IN_WINDOW, "a=>b"), make_event(2, 2, IN_WINDOW, "a")]
    events += [
        make_event(2 + user, user, IN_WINDOW, "x=>y", goal="1") for user in (1, 2)
    ]
    create_table_df(spark, "touch_events", events).write.parquet(raw_dir)
    for _ in range(2):
        export_event_paths(spark, raw_dir, str(output_dir), STANDARD_OPTIONS)

    assert read_csv_headers(output_dir) == {"user_pathR,timeline"}
    assert_same_rows(
        read_paths(spark, str(output_dir)), [(make_channel("a"), str(IN_WINDOW))]
    )
    assert_same_rows(
        spark.read.parquet(str(output_dir / "_quarantine")).select("user_id"), [[1]]
    )


def test_jobs_reject_input_inside_output_directory(spark, tmp_path):
    input_dir = write_csv_files(tmp_path / "general", "user_pathR,timeline\nA,0\n")
    with pytest.raises(ValueError, match="inside the output"):
        attribute_path_files(spark, input_dir, tmp_path.as_uri(), "day")
    with pytest.raises(ValueError, match="inside the output"):
        export_event_paths(spark, input_dir, str(tmp_path), STANDARD_OPTIONS)


def test_history_export_splits_by_outcome_and_quarantines_invalid_rows(spark, tmp_path):
    histories = {
        1: [{"A::_get@no_conv": 1}, {"X::_get@conv": 2}, {"B::_get@no_conv": 3}],
        2: [{"A": 1}],
        3: [{"A=>B::_get@no_conv": 1}, {"X::_get@conv": 2}],
        4: None,
    }
    rows = [{"user_id": user, "history": items} for user, items in histories.items()]
    export_history_paths(
        create_table_df(spark, "tagged_histories", rows), str(tmp_path), start_ms=0
    )

    assert_same_rows(read_paths(spark, str(tmp_path / "converting")), [("A", "1")])
    assert_same_rows(read_paths(spark, str(tmp_path / "open")), [("singleGoal", "0")])
    for table, user in {"histories": 2, "journeys": 3}.items():
        quarantined = spark.read.parquet(str(tmp_path / "quarantine" / table))
        assert_same_rows(quarantined.select("user_id"), [[user]])


def test_each_delivered_file_is_parsed_with_its_own_header(spark, tmp_path):
    irregular_csv = '\r\nv,TIMELINE,"user_pathR"\r\n1,2," a,\\"b",z\r\n\r\n1,""'
    contents = [irregular_csv, "user_path,timeline\nA,1", ""]
    rows = [
        {"file_id": file_id, "csv_text": text} for file_id, text in enumerate(contents)
    ]
    paths = publishing.publish_delivered_paths(
        create_table_df(spark, "path_files", rows), str(tmp_path)
    )

    assert_same_rows(paths, [(0, ' a,"b', "2"), (0, None, None)])
    quarantined = spark.read.parquet(str(tmp_path / "quarantine")).select(
        "file_id", "reason"
    )
    assert_same_rows(quarantined, [(1, "no_user_pathr"), (2, "no_user_pathr")])


def test_every_delivered_record_is_credited_or_quarantined(spark, tmp_path):
    header = "TIMELINE,user_pathR"
    contents = [
        f"\n{header}\r\n0=>0,A=>B\n{header}\n\n0,\n,A\n0\r,A",
        "user_path,timeline\nA,0\n",
        "",
    ]
    input_dir = write_csv_files(tmp_path / "in", *contents)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        status_counts = attribute_delivered_files(spark, input_dir, output_dir, "year")

    expected_counts = [("credited", 1, 2), ("bad_time", 2, 0)]
    expected_counts += [
        (status, 1, 0) for status in ("no_path", "no_timeline", "bad_header")
    ]
    assert_same_rows(status_counts.drop("file"), expected_counts)
    quarantined = spark.read.parquet(f"{output_dir}/quarantine").selectExpr(
        "right(file, 5)", "text"
    )
    invalid_rows = [("0.csv", text) for text in (header, "0,", ",A", "0\r,A")] + [
        ("1.csv", "A,0")
    ]
    assert_same_rows(quarantined, invalid_rows)
    assert_same_rows(
        read_reports(spark, output_dir).select("shapley_value"), [[0.5]] * 6
    )


def test_conversion_bucket_uses_last_touch_when_dst_ends(spark):
    dst_end_ms = 1_729_990_800_000
    events = [
        make_event(1, 1, dst_end_ms - 600_000),
        make_event(2, 1, dst_end_ms + 600_000),
    ]
    events.append(make_event(3, 1, dst_end_ms + 700_000, goal="1"))
    options = replace(STANDARD_OPTIONS, window=ReportWindow(0, 0, 2 * dst_end_ms))
    events_df = create_table_df(spark, "touch_events", events)
    reports = build_event_reports(events_df, options, "minute", "Europe/Berlin")
    assert reports.filter("report = 'date_conv'").first().bucket == "2024-10-27:02-10"


def test_every_request_has_a_report_or_skip_reason(spark, tmp_path):
    requests = read_table(spark, data_dir("sf0.001"), "report_requests")
    events = read_table(spark, data_dir("sf0.001"), "touch_events")
    (tmp_path / "reports" / "request_id=1").mkdir(parents=True)
    credit = run_requests(requests, events, str(tmp_path))

    skipped = csv_reader(spark).csv(str(tmp_path / "skipped")).collect()
    report_dirs = list(tmp_path.glob("reports/request_id=*"))
    handled_ids = [row.request_id for row in skipped] + [
        path.name.split("=")[1] for path in report_dirs
    ]
    assert sorted(map(int, handled_ids)) == sorted(
        row.request_id for row in requests.collect()
    )
    assert all(row.reason for row in skipped)
    assert all(
        read_csv_headers(path) == {"channels,shapley_value"} for path in report_dirs
    )
    written_df = csv_reader(spark).schema(credit.schema).csv(str(tmp_path / "reports"))
    assert_same_rows(written_df.select(credit.columns), credit)


def test_ingest_deduplicates_overlapping_loads(spark, tmp_path, either_size):
    events = [make_event(i, i % 3 or None, T0 + i * DAY_MS // 4) for i in range(12)]
    store = EventStore(spark, str(tmp_path))
    for batch in (events[3:7], events + events[:4], events):
        store.load(create_table_df(spark, "touch_events", batch))

    assert_same_rows(store.read().select("event_id"), [[n] for n in range(12) if n % 3])
    assert_same_rows(store.read("quarantine").select("event_id"), [[0], [3], [6], [9]])
    assert (tmp_path / "accepted" / "event_date=2024-01-02").is_dir()


def test_backfill_skips_completed_weeks_and_reruns_incomplete_weeks(spark, tmp_path):
    def create_converting_events(source):
        rows = [
            make_event(2 * week, 1, T0 + 7 * week * DAY_MS, source) for week in range(3)
        ]
        rows += [
            make_event(2 * week + 1, 1, T0 + 7 * week * DAY_MS, goal="1")
            for week in range(3)
        ]
        return create_table_df(spark, "touch_events", rows)

    weeks = consecutive_weeks(date(2024, 1, 1), 4)
    store = WeeklyReportStore(spark, str(tmp_path))
    store.backfill(create_converting_events("first"), weeks[:1])
    write_csv_files(
        tmp_path / f"week_start={weeks[1]}", "channels,shapley_value\nhalf-written,9\n"
    )
    assert store.read().count() == 1

    assert store.backfill(create_converting_events("second"), weeks) == weeks[1:]
    assert store.backfill(create_converting_events("unused"), weeks) == []
    store.backfill(create_converting_events("third"), [weeks[2]], redo=True)
    sources = ("first", "second", "third")
    assert_same_rows(
        store.read(), [(week, make_channel(s), 1.0) for week, s in zip(weeks, sources)]
    )


def test_publish_audiences_overwrites_lists_and_preserves_product_names(
    spark, tmp_path
):
    schema = "user_id long, product_name string"
    latest_rows = list(enumerate(["cards", "Cards", "007", "../x", " ", "я" * 400]))
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for rows in ([(9, "loans")], latest_rows):
            audience = create_local_df(spark, rows, schema)
            published_df = publishing.publish_audiences(audience, str(tmp_path / "a"))
    assert_same_rows(published_df, latest_rows)
    assert len(list(tmp_path.glob("a/list=*"))) == len(latest_rows)
    assert (tmp_path / "a" / "list=cards").is_dir()

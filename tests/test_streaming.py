"""Test that streaming results are consistent across restarts, redeliveries and batch boundaries."""

from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from fairtouch.functions.channels import DEPTHS, channel_columns, channel_key
from fairtouch.functions.times import DAY_MS, HOUR_MS
from fairtouch.plans.path_export import deliver_event_paths
from fairtouch.queries.definitions import load_statements
from fairtouch.queries.presets import STANDARD_OPTIONS
from fairtouch.runtime import materialize
from fairtouch.sources.files import Folder
from fairtouch.sources.ledger import Load
from fairtouch.sources.tables import read_table
from fairtouch.streaming.events import HourlyActivityStream, KeyedEventStream
from fairtouch.streaming.journeys import (
    AbandonedJourneyStream,
    DailyCreditStream,
    JourneyPathStream,
    PostClickStream,
)
from fairtouch.streaming.path_reports import CsvPathReportStream, PathReportStream
from tests.support import (
    T0,
    assert_same_rows,
    make_channel,
    make_event,
    create_table_df,
    ms_to_datetime,
    create_paths_df,
    physical_plan,
    count_parquet_rows,
    scanned_folders,
    stopping_at_commit,
)


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "arrivals"), str(tmp_path / "results")


@pytest.fixture
def deliver(spark, folders):
    def write_and_process(job, *events):
        create_table_df(spark, "touch_events", events).coalesce(1).write.parquet(
            folders[0], mode="append"
        )
        job.catch_up()

    return write_and_process


parametrize_jobs = pytest.mark.parametrize(
    ("kind", "settings", "definition"),
    [
        (PathReportStream, {}, "stream_path_reports"),
        (KeyedEventStream, {"goals": ["1", "2"], "depth": "ad"}, "stream_keyed_events"),
        (HourlyActivityStream, {}, "stream_hourly_source_activity"),
        (JourneyPathStream, {}, "stream_journey_paths"),
        (DailyCreditStream, {}, "stream_event_attribution"),
        (PostClickStream, {}, "stream_post_click_conversions"),
        (AbandonedJourneyStream, {}, "stream_abandoned_journeys"),
    ],
)


@pytest.mark.parametrize(
    ("kind", "column", "expected"),
    [
        (DailyCreditStream, "channel", [[make_channel("a")]]),
        (AbandonedJourneyStream, "event_id", []),
    ],
)
def test_far_future_arrival_does_not_affect_results(
    spark, folders, deliver, kind, column, expected
):
    job = kind(spark, *folders)
    deliver(
        job, make_event(1, None, T0, received_at=ms_to_datetime(T0 + 40_000 * DAY_MS))
    )
    deliver(
        job,
        make_event(2, 1, T0, "a"),
        make_event(3, 1, T0 + 1, goal="1"),
        make_event(4, 2, T0),
    )
    assert_same_rows(job.read().select(column), expected)
    assert_same_rows(job.set_aside().select("event_id"), [[1]])


def test_small_batch_avoids_full_history_scan_and_rewrite(
    spark, tmp_path, folders, deliver
):
    job = DailyCreditStream(spark, *folders)
    history = [
        make_event(n, n % 9, T0 + n * DAY_MS // 10, goal=str(n % 2))
        for n in range(1000)
    ]
    deliver(job, *history)
    with scanned_folders() as scanned_dirs:
        deliver(job, make_event(-1, 1, T0 + 100 * DAY_MS, goal="1"))
    assert 0 < count_parquet_rows(tmp_path / "results", scanned_dirs) < 100
    assert count_parquet_rows(tmp_path / "results", ["*/000002-*"]) < 20
    assert job.read().agg(F.sum("credit")).first()[0] == 501


def test_touches_after_last_stored_day_skip_history_scan(
    spark, tmp_path, folders, deliver
):
    job = DailyCreditStream(spark, *folders)
    deliver(job, make_event(1, 1, T0, "a"))
    with scanned_folders() as scanned_dirs:
        deliver(job, make_event(2, 1, T0 + DAY_MS, "b"))
    assert count_parquet_rows(tmp_path / "results", scanned_dirs) == 0
    deliver(job, make_event(3, 1, T0 + 2 * DAY_MS, goal="1"))
    expected_credits = [(make_channel("a"), 0.5), (make_channel("b"), 0.5)]
    assert_same_rows(job.read().select("channel", "credit"), expected_credits)


@pytest.mark.parametrize(
    ("kind", "column", "expected"),
    [
        (DailyCreditStream, "channel", [[make_channel("null")], ["singleGoal"]]),
        (PostClickStream, "click_id", [[3], [None]]),
    ],
)
def test_late_touch_is_attributed_within_seven_day_lookback(
    spark, folders, deliver, kind, column, expected
):
    job = kind(spark, *folders)
    click_fields = {"src": "dcm", "interaction_type": "click"}
    deliver(job, make_event(0, 1, T0, **click_fields) | {"ts_ms": None})
    deliver(
        job,
        *(
            make_event(user_id, user_id, T0 + 7 * DAY_MS, goal="1")
            for user_id in (1, 2)
        ),
    )
    deliver(
        job,
        *[make_event(3, 1, T0, None, **click_fields)] * 2,
        make_event(4, 2, T0 - 1, **click_fields),
    )
    assert_same_rows(job.read().select(column), expected)


@pytest.mark.parametrize(
    "kind", [JourneyPathStream, DailyCreditStream, AbandonedJourneyStream]
)
def test_batch_input_files_are_read_once(spark, folders, kind):
    job = kind(spark, *folders)
    for n in (10, 20):
        events = [
            make_event(n, 1, T0 + n),
            make_event(n + 1, 1, T0 + n, goal="1"),
            make_event(n + 2, None, T0),
        ]
        create_table_df(spark, "touch_events", events).write.parquet(
            folders[0], mode="append"
        )
        query = job.start(availableNow=True)
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            events
        )


def test_batch_checkpoint_is_deleted_even_after_failed_commit(spark, folders, deliver):
    job = JourneyPathStream(spark, *folders)
    original_store, checkpoint_paths = job._store, []

    def record_checkpoint(batch_df, load):
        stored_df = original_store(batch_df, load)
        checkpoint_paths.append(
            stored_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        return stored_df

    with patch.object(job, "_store", record_checkpoint):
        with stopping_at_commit(published=False):
            deliver(job, make_event(1, 1, T0, goal="1"))
        job.catch_up()
    assert [Folder(spark, path).has() for path in checkpoint_paths] == [False, False]
    assert_same_rows(job.read(), [(1, 1, 0, "singleGoal", "0")])


@pytest.mark.parametrize("depth", [*DEPTHS, "unknown"])
def test_column_pruning_preserves_channel_key(spark, depth):
    id_fields = {
        "ga_sessioncount": "2",
        "profile_id": "p",
        "ad_id": "d",
        "creative_id": "c",
    }
    events = [
        make_event(1, 1, T0, src=src, interaction_type="view", **id_fields)
        for src in ("ga", "dcm")
    ]
    events_df = create_table_df(spark, "touch_events", events)
    pruned_df = events_df.select(*channel_columns(depth))
    assert_same_rows(
        pruned_df.select(channel_key(depth)), events_df.select(channel_key(depth))
    )


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (JourneyPathStream, [(2, 1, 1, make_channel("null") + "_>>_7", str(T0))]),
        (
            DailyCreditStream,
            [(make_channel("null") + "_>>_7", ms_to_datetime(T0).date(), 1.0)],
        ),
        (AbandonedJourneyStream, [(3, 1, T0 + 2, 1)]),
    ],
)
def test_handles_nulls_duplicates_and_batches_without_valid_events(
    spark, folders, deliver, kind, expected
):
    job = kind(spark, *folders, depth="session")
    untagged = make_event(1, 1, T0, None, goal=None, ga_sessioncount="7")
    invalid_events = [
        make_event(4, None, T0 + 30 * DAY_MS, revenue_cents=5, ad_id=""),
        *[make_event(5, 1, T0, src=None)] * 2,
        make_event(6, 1, T0, received_at=ms_to_datetime(T0 + 4 * DAY_MS)),
        {},
    ]
    deliver(job)
    deliver(
        job,
        untagged,
        untagged,
        *[make_event(2, 1, T0 + 1, goal="1")] * 2,
        make_event(3, 1, T0 + 2, ""),
    )
    deliver(job, *invalid_events)
    assert_same_rows(job.read(), expected)
    assert_same_rows(
        job.set_aside().drop("reason"),
        create_table_df(spark, "touch_events", invalid_events),
    )


def test_event_with_null_timestamp_belongs_to_first_journey(
    spark, folders, deliver, either_size
):
    job = AbandonedJourneyStream(spark, *folders)
    deliver(job, make_event(1, 1, T0, goal="1"), make_event(2, None, T0 + 30 * DAY_MS))
    null_ts_events = [
        make_event(2 + user_id, user_id, T0) | {"ts_ms": None} for user_id in (1, 2)
    ]
    deliver(job, *null_ts_events, make_event(5, 1, T0 + 1), make_event(6, 2, T0 + 1))
    assert_same_rows(job.read().select("event_id", "touches"), [(5, 1), (6, 2)])


def test_window_export_is_idempotent(spark, tmp_path, folders):
    ts_ms = T0 + 12 * DAY_MS
    events = [
        make_event(1, 1, ts_ms, 'a,"\n'),
        make_event(2, 2, ts_ms, "x=>y"),
        make_event(5, 3, ts_ms, src=None),
    ]
    events += [make_event(2 + user_id, user_id, ts_ms, goal="1") for user_id in (1, 2)]
    events_df = create_table_df(spark, "touch_events", events)
    with pytest.raises(ValueError, match="unknown platform"):
        deliver_event_paths(
            events_df, folders[0], replace(STANDARD_OPTIONS, strict=True)
        )
    assert not (tmp_path / "arrivals").exists()

    job = CsvPathReportStream(spark, *folders, multiline=True)
    for is_new in (True, False):
        assert deliver_event_paths(events_df, folders[0], STANDARD_OPTIONS) == is_new
        job.catch_up()
    assert_same_rows(
        job.read().select("channels", "shapley_value"),
        [(make_channel('a,"\n'), 1.0)] * 3,
    )
    assert count_parquet_rows(tmp_path / "arrivals", ["*/_quarantine"]) == 1
    with pytest.raises(ValueError, match="other paths"):
        deliver_event_paths(
            events_df.filter("event_id > 1"), folders[0], STANDARD_OPTIONS
        )


def test_invalid_events_are_routed_to_side_output(spark, folders, deliver):
    job = KeyedEventStream(spark, *folders)
    lateness_cutoff_ms = T0 + 72 * HOUR_MS
    deliver(
        job,
        make_event(1, 1, T0, received_at=ms_to_datetime(lateness_cutoff_ms)),
        make_event(2, 1, T0, received_at=ms_to_datetime(lateness_cutoff_ms + 0.001)),
        make_event(3, None, T0),
        make_event(4, 1, T0, src="crm"),
    )
    assert_same_rows(job.read().select("event_id"), [[1]])
    expected_reasons = [(2, "too_late"), (3, "no_user"), (4, "unknown_source")]
    assert_same_rows(job.set_aside().select("event_id", "reason"), expected_reasons)


def test_path_stays_provisional_within_allowed_lateness(spark, folders, deliver):
    job = JourneyPathStream(spark, *folders)
    deliver(job, make_event(1, 1, T0, goal="1"))
    assert_same_rows(job.read(), [(1, 1, 0, "singleGoal", "0")])
    assert job.read_final().isEmpty()

    late_touch = make_event(2, 1, T0 - 5, "a", received_at=ms_to_datetime(T0 + DAY_MS))
    deliver(job, late_touch, make_event(3, 2, T0 + 4 * DAY_MS))
    assert_same_rows(job.read_final(), [(1, 1, 1, make_channel("a"), str(T0 - 5))])


def test_old_touch_is_assigned_to_exactly_one_conversion(spark, folders, deliver):
    job = JourneyPathStream(spark, *folders)
    deliver(job, make_event(1, 1, T0, "a"), make_event(2, None, T0 + 10 * DAY_MS))
    assert job.read().isEmpty()
    for event_id in (3, 4, 5):
        deliver(job, make_event(event_id, 1, T0 + 10 * event_id * DAY_MS, goal="1"))
    expected_paths = [(3, make_channel("a")), (4, "singleGoal"), (5, "singleGoal")]
    assert_same_rows(job.read().select("event_id", "user_pathr"), expected_paths)


def test_resumed_journey_is_emitted_again_with_all_touches(spark, folders, deliver):
    job = AbandonedJourneyStream(spark, *folders)
    deliver(
        job,
        make_event(1, 1, T0),
        make_event(2, 1, T0 + 7 * DAY_MS),
        make_event(3, 1, T0 + 20 * DAY_MS),
    )
    assert_same_rows(job.read().select("event_id", "touches"), [(2, 2)])
    deliver(job, make_event(4, None, T0 + 40 * DAY_MS))
    assert_same_rows(job.read().select("event_id", "touches"), [(2, 2), (3, 3)])


def test_inactivity_detection_uses_single_sort(spark, folders, deliver):
    with patch(
        "fairtouch.streaming.journeys.materialize", wraps=materialize
    ) as materialize_spy:
        deliver(
            AbandonedJourneyStream(spark, *folders),
            make_event(1, 1, T0),
            make_event(2, 1, T0 + 1),
        )
    (journey_ends_df,) = materialize_spy.call_args.args
    assert (
        physical_plan(journey_ends_df).partition("Initial Plan")[0].count("Sort [") == 1
    )


def test_touches_are_counted_once_with_tied_timestamps_and_duplicates(
    spark, folders, deliver, either_size
):
    job = AbandonedJourneyStream(spark, *folders)
    # Three bursts of 20 events, each sharing one timestamp. The second contains a conversion.
    events = [
        make_event(n, 1, T0 + n // 20 * 10 * DAY_MS, None, goal=None) for n in range(60)
    ]
    events[24]["goal"] = "1"
    deliver(job, *events[::2], *events[::4])
    deliver(job, *events[1::2], *events[::3], make_event(60, None, T0 + 40 * DAY_MS))
    assert_same_rows(
        job.read().select("event_id", "touches"), [(19, 20), (39, 15), (59, 35)]
    )


def test_skewed_user_is_attributed_without_recomputing_journeys(
    spark, folders, deliver, as_if_large
):
    job = DailyCreditStream(spark, *folders)
    # One journey spanning many slices, many single-touch journeys, and one with no touches.
    long_journey = [
        make_event(n, 1, T0 + n, ["a", None][n % 2], goal=None) for n in range(30)
    ]
    short_journeys = [
        make_event(n, 1, T0 + n, "b", goal=str(1 - n % 2)) for n in range(30, 51)
    ]
    other_events = [
        make_event(60, 2, T0, "a"),
        make_event(61, 2, T0, goal="1"),
        make_event(62, 3, T0),
    ]
    with patch.object(Load, "add", autospec=True, side_effect=Load.add) as add_spy:
        deliver(
            job,
            *long_journey,
            *long_journey[::3],
            *short_journeys,
            make_event(51, 1, T0 + 51, goal="1"),
            *other_events * 2,
        )
    expected_credits = [
        (make_channel("a"), 1.5),
        (make_channel("null"), 0.5),
        (make_channel("b"), 10.0),
    ]
    assert_same_rows(
        job.read().select("channel", "credit"), [*expected_credits, ("singleGoal", 1.0)]
    )
    _, _, deltas_df, *_ = add_spy.call_args.args
    assert "Window" not in physical_plan(deltas_df)


def test_running_job_updates_tables_and_restart_rejects_changed_settings(
    spark, folders
):
    create_paths_df(spark, [("A", "0"), ("B", "x")]).coalesce(1).write.parquet(
        folders[0]
    )
    job = PathReportStream(spark, *folders, grain="year")
    query = job.start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        create_paths_df(spark, [("A=>B", "0=>0")]).write.parquet(
            folders[0], mode="append"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    general_report_df = (
        job.read().filter("report = 'general'").select("channels", "shapley_value")
    )
    assert_same_rows(general_report_df, [("A", 1.5), ("B", 0.5)])
    assert_same_rows(job.quarantined().select("reason"), [["bad_time"]])
    with pytest.raises(ValueError, match="other settings"):
        PathReportStream(spark, *folders, grain="day").catch_up()
